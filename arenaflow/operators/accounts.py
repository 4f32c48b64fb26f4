"""The names that accounts have played under.

Stored tables know players by name alone, while an account keeps its id through
every change of name.  Match documents carry both, so they tell whose games a
name stands for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow.functions import metrics as M
from arenaflow.operators import flatten

#: The fields of a match document that say who played when.
IDENTITIES = (
    T.StructType()
    .add("metadata", T.StructType().add("matchId", T.StringType()))
    .add(
        "info",
        T.StructType()
        .add("gameCreation", T.LongType())
        .add("gameDuration", T.IntegerType())
        .add("participants", T.ArrayType(T.StructType().add("puuid", T.StringType()).add("summonerName", T.StringType()))),
    )
)


def match_documents(messages: DataFrame, responses: DataFrame) -> DataFrame:
    """``value``: the text of every message of the match topic and of every successful fetch."""
    sent = flatten.topic_messages(messages).select(flatten.message_text().alias("value"))
    return sent.union(responses.where("http_status = 200").select("body"))


def player_names(documents: DataFrame) -> DataFrame:
    """One row for each account and each name it has played under.

    A match counts once, however often it was delivered or fetched.  The current name is the one
    played under last; names without any usable time come behind all others, and of equal ones the
    least counts.  Documents without a match id, and players without an id or a name, are left out.

    The latest name of an account and the accounts of a name are aggregates that are joined back, so
    neither a name that everybody takes nor an account with countless names fills one task.
    """
    played = (
        flatten.participants(flatten.parse_matches(documents, IDENTITIES))
        .where("_match_id is not null and p.puuid != '' and p.summonerName != ''")
        .select("p.puuid", F.col("p.summonerName").alias("summoner_name"), "_match_id", M.event_time("_creation").alias("at"))
    )
    names = played.groupBy("puuid", "summoner_name").agg(
        F.count_distinct("_match_id").alias("matches"), F.min("at").alias("first_played"), F.max("at").alias("last_played")
    )
    newest_first = F.struct(F.col("last_played").isNull(), -F.unix_micros("last_played"), "summoner_name")
    current = names.groupBy("puuid").agg(F.min_by("summoner_name", newest_first).alias("current"))
    shared = names.groupBy("summoner_name").agg(F.count(F.lit(1)).alias("accounts"))
    return (
        names.join(current, "puuid")
        .join(shared, "summoner_name")
        .select(
            "puuid", "summoner_name", "matches", "first_played", "last_played",
            (F.col("summoner_name") == F.col("current")).alias("is_current"), "accounts",
        )
    )
