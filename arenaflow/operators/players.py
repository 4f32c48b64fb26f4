"""Player and champion analytics over landed participants.

Inputs are cleaned lake rows with each landed participant counted once
(:func:`arenaflow.operators.quality.distinct_participants`).

Per-player sequences use :mod:`arenaflow.operators.sequences`, so a heavily
played account is split across tasks.  Champion pairs are counted from
per-(match, side, champion) aggregates rather than by pairing rows, so a match
id shared by many rows (such as ``unknown``) costs at most one row per
champion on each side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenaflow.functions import metrics as M
from arenaflow.operators import quality, sequences


def _ratio_kda(kills: Column, deaths: Column, assists: Column) -> Column:
    """(kills + assists) / deaths, or kills + assists when deaths is 0; unrounded."""
    takedowns = kills.cast("long") + assists
    return F.when(deaths == 0, takedowns.cast("double")).otherwise(F.try_divide(takedowns, deaths))


def _win_rate_of_known(win: str = "win") -> Column:
    return M.pct(F.sum(M.win_flag(win)), F.count(F.col(win)))


def player_career_stats(rows: DataFrame) -> DataFrame:
    """Per player: games, distinct matches, wins, win rate, totals, career KDA, GPM, first and last game."""
    t = M.event_time("match_timestamp")
    gpm = F.try_divide(F.col("gold_earned").cast("double"), F.try_divide(F.col("match_duration"), F.lit(60.0)))
    agg = rows.groupBy("summoner_name").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_distinct("match_id").alias("matches"),
        F.count_if(F.col("win")).alias("wins"),
        _win_rate_of_known().alias("win_rate"),
        F.sum(F.col("kills").cast("long")).alias("total_kills"),
        F.sum(F.col("deaths").cast("long")).alias("total_deaths"),
        F.sum(F.col("assists").cast("long")).alias("total_assists"),
        M.rounded_mean(gpm).alias("avg_gpm"),
        F.min(t).alias("first_played"),
        F.max(t).alias("last_played"),
    )
    career = F.round(_ratio_kda(F.col("total_kills"), F.col("total_deaths"), F.col("total_assists")), 2)
    return agg.select(
        "summoner_name", "games", "matches", "wins", "win_rate", "total_kills", "total_deaths", "total_assists",
        career.alias("career_kda"), "avg_gpm", "first_played", "last_played",
    )


def player_champion_mastery(rows: DataFrame) -> DataFrame:
    """Per player and champion: games, wins, win rate, mean KDA and the champion's rank for the player.

    Rank 1 is the most played champion, ties by higher win rate (nulls last)
    then name.  The ranking window runs over the aggregated rows: one per
    champion a player has played.
    """
    agg = rows.groupBy("summoner_name", "champion_name").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("win")).alias("wins"),
        _win_rate_of_known().alias("win_rate"),
        M.rounded_mean(_ratio_kda(F.col("kills"), F.col("deaths"), F.col("assists"))).alias("avg_kda"),
    )
    order = Window.partitionBy("summoner_name").orderBy(
        F.desc("games"), F.desc_nulls_last("win_rate"), F.asc("champion_name")
    )
    return agg.withColumn("rank", F.row_number().over(order))


#: Further content columns that break ties between games equal on the primary order.
_TIEBREAK = [
    "win", "team_id", "position", "gold_earned", "total_damage", "cs", "vision_score", "kda", "match_duration",
    "match_timestamp", "match_date",
]


def player_recent_form(rows: DataFrame, window: int = 10) -> DataFrame:
    """For each game, KDA and win rate over the player's last ``window`` games up to it.

    Games are ordered by match time (ms above 1e12, else seconds), match id,
    champion and counts, nulls first; the remaining content columns break
    any tie, so the result is the same on every run.
    """
    order = [F.asc_nulls_first(c) for c in ["_t", "match_id", "champion_name", "kills", "deaths", "assists", *_TIEBREAK]]
    timed = rows.select(
        "summoner_name", "match_id", "champion_name", "kills", "deaths", "assists", *_TIEBREAK,
        M.epoch_millis("match_timestamp").alias("_t"),
    )
    numbered = sequences.ordinal(timed, ["summoner_name"], order, F.floor(F.col("_t") / F.lit(60_000)), "_k")
    sums = {
        "games_in_window": F.count(F.lit(1)),
        "_sk": F.sum(F.col("kills").cast("long")),
        "_sd": F.sum(F.col("deaths").cast("long")),
        "_sa": F.sum(F.col("assists").cast("long")),
        "_sw": F.sum(M.win_flag("win")),
        "_known": F.count(F.col("win")),
    }
    rolled = sequences.rolling_sums(numbered, ["summoner_name"], "_k", sums, window)
    return rolled.select(
        "summoner_name",
        "match_id",
        M.event_time("match_timestamp").alias("match_time"),
        "champion_name",
        "kills",
        "deaths",
        "assists",
        F.col("games_in_window").cast("int").alias("games_in_window"),
        _ratio_kda(F.col("_sk"), F.col("_sd"), F.col("_sa")).alias("rolling_kda"),
        F.try_divide(F.col("_sw").cast("double") * F.lit(100.0), F.col("_known")).alias("rolling_win_rate"),
    )


def player_win_streaks(rows: DataFrame) -> DataFrame:
    """Longest win and loss streaks and the current streak (+wins / -losses) per player.

    Rows tied on (match time, match id) are one game, a win if any is.  Runs
    are found as islands: a game's ordinal among all the player's games minus
    its ordinal among games of the same result is constant along a run.
    """
    games = (
        rows.where(F.col("win").isNotNull() & F.col("match_timestamp").isNotNull())
        .withColumn("_t", M.epoch_millis("match_timestamp"))
        .groupBy("summoner_name", "_t", "match_id")
        .agg(F.max("win").alias("win"))
    )
    # One prefix pass gives both ordinals: games before this one, and wins before it.
    before = sequences.earlier_sums(
        games,
        ["summoner_name"],
        ["_t", "match_id"],
        F.floor(F.col("_t") / F.lit(60_000)),
        {"_n": F.lit(1), "_w": M.win_flag("win")},
    )
    overall = F.col("_n") + 1
    same = F.when(F.col("win"), F.col("_w") + 1).otherwise(F.col("_n") - F.col("_w") + 1)
    numbered = before.select("summoner_name", "win", overall.alias("_all"), same.alias("_same"))
    runs = numbered.groupBy("summoner_name", "win", (F.col("_all") - F.col("_same")).alias("_island")).agg(
        F.count(F.lit(1)).alias("_len"), F.max("_all").alias("_last")
    )
    signed = F.when(F.col("win"), F.col("_len")).otherwise(-F.col("_len"))
    return runs.groupBy("summoner_name").agg(
        F.sum("_len").alias("games"),
        F.coalesce(F.max(F.when(F.col("win"), F.col("_len"))), F.lit(0)).cast("int").alias("longest_win_streak"),
        F.coalesce(F.max(F.when(~F.col("win"), F.col("_len"))), F.lit(0)).cast("int").alias("longest_loss_streak"),
        F.max_by(signed, F.col("_last")).cast("int").alias("current_streak"),
    )


# --------------------------------------------------------------------------
# Champion pairs
# --------------------------------------------------------------------------


def _side_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows and wins per (keys, champion) with a known result."""
    return (
        rows.where(F.col("champion_name").isNotNull() & F.col("win").isNotNull())
        .groupBy(*keys, "champion_name")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("win")).alias("w"))
    )


def champion_matchups(rows: DataFrame) -> DataFrame:
    """Head-to-head games and wins of champions facing each other in the same position.

    Each blue-red pair of rows of one match and position counts once from each
    side.  Pair counts are products of per-side counts, so no rows are paired.
    """
    laned = rows.where(F.col("position").isNotNull() & (F.col("position") != "") & F.col("team_id").isin(100, 200))
    sides = _side_counts(laned, ["match_id", "position", "team_id"])
    blue = sides.where(F.col("team_id") == 100).select(
        "match_id", "position", F.col("champion_name").alias("blue_champ"), F.col("n").alias("bn"), F.col("w").alias("bw")
    )
    red = sides.where(F.col("team_id") == 200).select(
        "match_id", "position", F.col("champion_name").alias("red_champ"), F.col("n").alias("rn"), F.col("w").alias("rw")
    )
    faced = blue.join(red, ["match_id", "position"])
    both_ways = faced.select(
        F.explode(
            F.array(
                F.struct(F.col("blue_champ").alias("c"), F.col("red_champ").alias("o"),
                         (F.col("bn") * F.col("rn")).alias("g"), (F.col("bw") * F.col("rn")).alias("wn")),
                F.struct(F.col("red_champ").alias("c"), F.col("blue_champ").alias("o"),
                         (F.col("bn") * F.col("rn")).alias("g"), (F.col("rw") * F.col("bn")).alias("wn")),
            )
        ).alias("x")
    )
    out = both_ways.groupBy(F.col("x.c").alias("champion_name"), F.col("x.o").alias("opponent_name")).agg(
        F.sum("x.g").alias("games"), F.sum("x.wn").alias("wins")
    )
    return out.withColumn("win_rate", M.pct(F.col("wins"), F.col("games")))


def champion_synergy(rows: DataFrame) -> DataFrame:
    """Games and wins of champion pairs on the same team of one match.

    Pairs are (a, b) with a < b in binary order; equal names are skipped.  A
    pair's win counts when the row of champion a won.
    """
    sides = _side_counts(rows, ["match_id", "team_id"])
    a = sides.select("match_id", "team_id", F.col("champion_name").alias("champion_a"), F.col("n").alias("an"), F.col("w").alias("aw"))
    b = sides.select("match_id", "team_id", F.col("champion_name").alias("champion_b"), F.col("n").alias("bn"))
    together = a.join(b, ["match_id", "team_id"]).where(F.col("champion_a") < F.col("champion_b"))
    out = together.groupBy("champion_a", "champion_b").agg(
        F.sum(F.col("an") * F.col("bn")).alias("games"),
        F.sum(F.col("aw") * F.col("bn")).alias("wins"),
    )
    return out.withColumn("win_rate", M.pct(F.col("wins"), F.col("games")))


def gold_lead_outcome(rows: DataFrame) -> DataFrame:
    """Blue win rate by blue's share of the match's gold, in ten-point buckets.

    The bucket uses integer arithmetic (``10 * blue // total``), so a share of
    exactly 30% lands in bucket 30; a 100% share goes to bucket 90.
    """
    per_match = rows.groupBy("match_id").agg(
        F.sum(F.when(F.col("team_id") == 100, F.col("gold_earned").cast("long"))).alias("blue"),
        F.sum(F.when(F.col("team_id") == 200, F.col("gold_earned").cast("long"))).alias("red"),
        F.count_if(F.col("team_id") == 100).alias("blue_rows"),
        F.count_if(F.col("team_id") == 200).alias("red_rows"),
        F.coalesce(F.max((F.col("team_id") == 100) & F.col("win")), F.lit(False)).alias("blue_won"),
    )
    both = per_match.where((F.col("blue_rows") > 0) & (F.col("red_rows") > 0))
    blue = F.coalesce(F.col("blue"), F.lit(0))
    total = blue + F.coalesce(F.col("red"), F.lit(0))
    tenths = F.when(total > 0, (blue * F.lit(10)).cast("long")).cast("long")
    bucket = (F.least(F.expr("tenths div total_gold"), F.lit(9)) * 10).cast("int")
    both = both.withColumn("tenths", tenths).withColumn("total_gold", total).where(F.col("total_gold") > 0)
    out = both.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(F.col("blue_won")).alias("blue_wins")
    )
    return out.withColumn("blue_win_rate", M.pct(F.col("blue_wins"), F.col("matches")))


def distinct_clean(lake: DataFrame) -> DataFrame:
    """Cleaned lake rows, each landed participant once."""
    return quality.distinct_participants(quality.clean(lake))
