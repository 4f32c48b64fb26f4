"""Team objectives: how taking an objective first relates to winning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow.functions import metrics as M
from arenaflow.operators import flatten

#: Objectives recorded per team in a match document.
OBJECTIVES = ["baron", "dragon", "tower"]

_OBJECTIVE = T.StructType([T.StructField("first", T.BooleanType()), T.StructField("kills", T.IntegerType())])
TEAMS_MATCH = T.StructType(
    [
        T.StructField("metadata", T.StructType([T.StructField("matchId", T.StringType())])),
        T.StructField(
            "info",
            T.StructType(
                [
                    T.StructField(
                        "teams",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("teamId", T.IntegerType()),
                                    T.StructField("win", T.BooleanType()),
                                    T.StructField(
                                        "objectives", T.StructType([T.StructField(o, _OBJECTIVE) for o in OBJECTIVES])
                                    ),
                                ]
                            )
                        ),
                    )
                ]
            ),
        ),
    ]
)


def objective_control(messages: DataFrame, topic: str | None = flatten.MAIN_TOPIC) -> DataFrame:
    """Per objective: teams that took it first, how many of them won, and mean kills of winners and losers.

    Each match counts once, from its earliest delivery (smallest partition,
    offset); ``min_by`` picks it in a partial aggregate.  A team entry counts
    for winners or losers only when its result is known.
    """
    parsed = flatten.parse_matches(flatten.topic_messages(messages, topic), TEAMS_MATCH)
    teams = F.col("match")["info"]["teams"]
    per_match = (
        parsed.where(F.col("match")["metadata"]["matchId"].isNotNull() & (F.coalesce(F.size(teams), F.lit(0)) > 0))
        .groupBy(F.col("match")["metadata"]["matchId"].alias("match_id"))
        .agg(F.min_by(teams, F.struct("partition", "offset")).alias("teams"))
    )
    team = per_match.select("match_id", F.explode("teams").alias("t"))
    rows = team.select(
        "match_id",
        F.col("t")["win"].alias("win"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(o).alias("objective"),
                        F.col("t")["objectives"][o]["first"].alias("first"),
                        F.col("t")["objectives"][o]["kills"].alias("kills"),
                    )
                    for o in OBJECTIVES
                ]
            )
        ).alias("o"),
    ).select("match_id", "win", "o.objective", "o.first", "o.kills")
    first = F.coalesce(F.col("first"), F.lit(False))
    out = rows.groupBy("objective").agg(
        F.count_distinct("match_id").alias("matches"),
        F.count_if(first).alias("first_teams"),
        F.count_if(first & F.coalesce(F.col("win"), F.lit(False))).alias("first_wins"),
        M.exact_mean_int(F.when(F.col("win"), F.col("kills"))).alias("avg_kills_winners"),
        M.exact_mean_int(F.when(~F.col("win"), F.col("kills"))).alias("avg_kills_losers"),
    )
    return out.select(
        "objective", "matches", "first_teams", "first_wins",
        M.pct(F.col("first_wins"), F.col("first_teams")).alias("first_win_rate"),
        "avg_kills_winners", "avg_kills_losers",
    )
