"""Dashboard and serving-table queries: searches, histograms, top lists, lookups.

Every limited result has a total order, so a query repeats exactly.  Top-n
queries compile to ``TakeOrderedAndProject``: each task keeps its own n best
rows and only those are merged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenaflow.functions import metrics as M


def _with_event_time(live: DataFrame) -> DataFrame:
    return live.withColumn("event_time", M.event_time("timestamp"))


def search_documents(
    live: DataFrame,
    start: dt.datetime | str,
    end: dt.datetime | str,
    word: str | None = None,
) -> DataFrame:
    """Documents whose event time lies in ``[start, end)``, optionally matching a word.

    A word matches when, lower-cased, it equals one of the whitespace-separated
    words of the lower-cased player or champion name.
    """
    rows = _with_event_time(live).where(
        (F.col("event_time") >= F.lit(start).cast("timestamp")) & (F.col("event_time") < F.lit(end).cast("timestamp"))
    )
    if word is not None:
        w = F.lit(word.lower())

        def has_word(name: str):
            words = F.array_remove(F.split(F.lower(F.col(name)), r"(?U)\s+"), "")
            return F.coalesce(F.array_contains(words, w), F.lit(False))

        rows = rows.where(has_word("summoner_name") | has_word("champion_name"))
    return rows.select(
        "match_id", "event_time", "participant_id", "summoner_name", "champion_name", "team_id", "position", "win", "kda"
    )


def count_over_time(live: DataFrame, interval: str = "1 hour") -> DataFrame:
    """Documents and distinct matches per event-time bucket aligned on the epoch."""
    return (
        _with_event_time(live)
        .where(F.col("event_time").isNotNull())
        .groupBy(F.window("event_time", interval).alias("w"))
        .agg(F.count(F.lit(1)).alias("documents"), F.count_distinct("match_id").alias("matches"))
        .select(F.col("w.start").alias("bucket_start"), "documents", "matches")
    )


def approx_distinct_matches_over_time(live: DataFrame, interval: str = "1 hour", rsd: float = 0.01) -> DataFrame:
    """Documents (exact) and estimated distinct matches per event-time bucket.

    HyperLogLog++ sketches merge across tasks; ``rsd`` 0.01 keeps the estimate
    well inside 5% of the exact count.
    """
    return (
        _with_event_time(live)
        .where(F.col("event_time").isNotNull())
        .groupBy(F.window("event_time", interval).alias("w"))
        .agg(F.count(F.lit(1)).alias("documents"), F.approx_count_distinct("match_id", rsd).alias("matches_est"))
        .select(F.col("w.start").alias("bucket_start"), "documents", "matches_est")
    )


def approx_daily_players(live: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players and exact documents per UTC day of play."""
    return (
        live.withColumn("play_date", M.utc_date("timestamp"))
        .where(F.col("play_date").isNotNull())
        .groupBy("play_date")
        .agg(
            F.approx_count_distinct("summoner_name", rsd).alias("players_est"),
            F.count(F.lit(1)).alias("documents"),
        )
    )


def top_champions(live: DataFrame, n: int = 10) -> DataFrame:
    """The n most picked champions, ties by name in binary order."""
    picks = live.where(F.col("champion_name").isNotNull()).groupBy("champion_name").agg(F.count(F.lit(1)).alias("picks"))
    ranked = picks.orderBy(F.desc("picks"), F.asc("champion_name")).limit(n)
    order = Window.orderBy(F.desc("picks"), F.asc("champion_name"))
    # The ranking window runs over at most n rows.
    return ranked.select(F.row_number().over(order).alias("rank"), "champion_name", "picks")


def blue_team_wins(live: DataFrame) -> DataFrame:
    """Winning blue-side documents and their share of blue-side documents."""
    blue = F.col("team_id") == 100
    return live.agg(
        F.count_if(blue & F.col("win")).alias("blue_wins"),
        F.count_if(blue).alias("blue_rows"),
    ).select("blue_wins", "blue_rows", M.pct(F.col("blue_wins"), F.col("blue_rows")).alias("blue_win_pct"))


def win_rate_over_time(live: DataFrame) -> DataFrame:
    """Games, wins and win rate per UTC day of play and champion."""
    return (
        live.where(F.col("win").isNotNull())
        .withColumn("day", M.utc_date("timestamp"))
        .where(F.col("day").isNotNull())
        .groupBy("day", "champion_name")
        .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("win")).alias("wins"))
        .withColumn("win_rate", M.pct(F.col("wins"), F.col("games")))
    )


def pick_rates(live: DataFrame) -> DataFrame:
    """Share of all matches in which each champion appears.

    The all-match total is a scalar subquery: computed once, then used as a
    constant, with no join.
    """
    rows = live.where(F.col("match_id").isNotNull() & F.col("champion_name").isNotNull())
    per_champion = rows.groupBy("champion_name").agg(F.count_distinct("match_id").alias("matches"))
    total = rows.agg(F.count_distinct("match_id")).scalar()
    return per_champion.select("champion_name", "matches", M.pct(F.col("matches"), total).alias("pick_rate"))


def time_of_day_heatmap(live: DataFrame) -> DataFrame:
    """Games, mean KDA and mean gold per minute per UTC weekday (Sunday = 1) and hour."""
    return (
        live.where(F.col("timestamp").isNotNull())
        .groupBy(M.utc_day_of_week("timestamp").alias("day_of_week"), M.utc_hour("timestamp").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.round(M.exact_mean_2dp("kda"), 2).alias("avg_kda"),
            F.round(M.exact_mean_2dp("gold_per_minute"), 2).alias("avg_gpm"),
        )
    )


def recent_matches(summaries: DataFrame, n: int = 20) -> DataFrame:
    """The n latest match summaries by stored match time (nulls last), ties by match id."""
    order = [F.desc_nulls_last("match_timestamp"), F.asc("match_id")]
    top = summaries.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "match_id", "match_timestamp", "match_duration", "match_date", "blue_team_win",
        "blue_kills", "red_kills", "blue_gold", "red_gold", "total_players",
    )


# --------------------------------------------------------------------------
# Keyed player table lookups
# --------------------------------------------------------------------------

LOOKUP_ATTRIBUTES = ("champion_name", "position", "summoner_name", "match_date")


def match_roster(players: DataFrame, match_id: str) -> DataFrame:
    """Rows of one match, ordered by player name in binary order."""
    return players.where(F.col("match_id") == F.lit(match_id)).orderBy("summoner_name")


def attribute_lookup(players: DataFrame, attribute: str, value: str) -> DataFrame:
    """Rows whose ``attribute`` equals ``value`` exactly (a null never matches).

    The equality is pushed to the Parquet scan; with the table sorted or
    partitioned by the attribute, row groups and folders are skipped.
    """
    if attribute not in LOOKUP_ATTRIBUTES:
        raise ValueError(f"lookup attribute must be one of {LOOKUP_ATTRIBUTES}, got {attribute!r}")
    return players.where(F.col(attribute) == F.lit(value))


def preview(players: DataFrame, n: int = 10) -> DataFrame:
    """The first n rows by key (match_id, summoner_name)."""
    return players.orderBy("match_id", "summoner_name").limit(n)
