"""Games that a player played in one go."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.functions import metrics as M
from arenaflow.operators import sequences


def player_sittings(rows: DataFrame, longest_break_s: int = 1800) -> DataFrame:
    """Games, wins and time played of each sitting: a run of games with no break longer than ``longest_break_s``.

    Players can share a name, so games may overlap; a break is time in which none of them is under
    way.  Games without a time within the years 1 to 9999 are left out.

    Spark's session windows would bring all games of a player into one task.  Here each day of a
    player is worked on by itself, and only the days' totals are put in order.
    """
    begun = F.unix_millis(M.event_time("match_timestamp"))
    games = (
        rows.withColumn("_start", begun)
        .where("_start is not null")
        .withColumn("_end", F.col("_start") + F.col("match_duration").cast("long") * 1000)
        .groupBy("summoner_name", "_start")
        .agg(
            F.max("_end").alias("_end"),
            F.count(F.lit(1)).alias("games"),
            F.count_if("win").alias("wins"),
            F.sum(F.col("match_duration").cast("long")).alias("played_s"),
        )
    )
    by_day = {"by": "summoner_name", "order": "_start", "stretch": M.MS_PER_DAY}
    known = sequences.over_earlier(games, {"_busy_until": ("max", "_end")}, **by_day)
    goes_on = F.coalesce(F.col("_start") - F.col("_busy_until") <= longest_break_s * 1000, F.lit(False))
    opened = known.withColumn("_opened", F.when(~goes_on, F.col("_start")))
    placed = sequences.over_earlier(opened, {"_running": ("max", "_opened")}, **by_day)
    return (
        placed.groupBy("summoner_name", F.coalesce("_opened", "_running").alias("_sitting"))
        .agg(
            F.max("_end").alias("_end"), F.sum("games").alias("games"), F.sum("wins").alias("wins"),
            F.sum("played_s").alias("played_s"),
        )
        .select(
            "summoner_name", F.timestamp_millis("_sitting").alias("started_at"), F.timestamp_millis("_end").alias("ended_at"),
            "games", "wins", "played_s",
        )
    )
