"""Cleaning, de-duplication and data-quality audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow import schemas
from arenaflow.functions import metrics as M
from arenaflow.operators import flatten

KEY_FIELDS = ["match_id", "summoner_name", "champion_name"]

POSITIONS = ["TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY"]  # the five roles of a side
BLUE, RED = 100, 200


def has_keys() -> Column:
    """Match id, player and champion are all present (empty strings pass)."""
    cond = F.lit(True)
    for c in KEY_FIELDS:
        cond = cond & F.col(c).isNotNull()
    return cond


def valid_stats() -> Column:
    """Counts are non-negative and gold and duration positive; a null fails."""
    cond = (
        (F.col("kills") >= 0)
        & (F.col("deaths") >= 0)
        & (F.col("assists") >= 0)
        & (F.col("gold_earned") > 0)
        & (F.col("match_duration") > 0)
    )
    return F.coalesce(cond, F.lit(False))


def drop_null_keys(rows: DataFrame) -> DataFrame:
    return rows.where(has_keys())


def filter_valid_stats(rows: DataFrame) -> DataFrame:
    return rows.where(valid_stats())


def clean(rows: DataFrame) -> DataFrame:
    """Landed rows fit for the serving tables: keys present and stats valid.

    Repeated rows are kept; callers that need each participant once use
    :func:`distinct_participants`.
    """
    return rows.where(has_keys() & valid_stats())


def distinct_participants(rows: DataFrame) -> DataFrame:
    """Count each landed participant once, however often its match was landed.

    Rows equal in every column but the message lineage (offset, partition,
    broker time, ingest date) are replays of one participant.  The shuffle is
    keyed on the content columns, which include the match id, so a popular
    champion or player does not concentrate the work.
    """
    return rows.dropDuplicates(schemas.CONTENT_COLUMNS)


def with_features(rows: DataFrame) -> DataFrame:
    """Per-minute rates, KDA and calendar features of cleaned rows.

    ``kill_participation`` divides by a constant 10, so it can exceed 1.
    Calendar fields read the match epoch per row as ms above 1e12, else seconds.
    """
    day = M.utc_day_of_week("match_timestamp")
    return rows.withColumns(
        {
            "participant_id": F.col("summoner_name"),
            "kda_calculated": M.kda_calculated("kills", "deaths", "assists"),
            "gold_per_minute": M.per_minute("gold_earned", "match_duration"),
            "damage_per_minute": M.per_minute("total_damage", "match_duration"),
            "cs_per_minute": M.per_minute("cs", "match_duration"),
            "kill_participation": M.kill_participation("kills", "assists"),
            "match_hour": M.utc_hour("match_timestamp"),
            "match_day_of_week": day,
            "is_weekend": F.coalesce(day.isin(1, 7), F.lit(False)),
        }
    )


def cleaning_report(lake: DataFrame) -> DataFrame:
    """Per ingest date: rows read, removed for missing keys, removed as invalid, kept.

    One pass with conditional counts; partial aggregation keeps the shuffle to
    one row per date and task.
    """
    keyed = has_keys()
    return lake.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~keyed).alias("removed_null_key"),
        F.count_if(keyed & ~valid_stats()).alias("removed_invalid"),
        F.count_if(keyed & valid_stats()).alias("rows_kept"),
    ).select(
        "ingest_date",
        "rows_read",
        "removed_null_key",
        "removed_invalid",
        (F.col("removed_null_key") + F.col("removed_invalid")).alias("rows_removed"),
        "rows_kept",
    )


# --------------------------------------------------------------------------
# Roster audit
# --------------------------------------------------------------------------

AUDIT_REQUIRED = [
    "puuid", "summonerName", "championName", "teamPosition", "teamId", "win", "kills",
    "deaths", "assists", "goldEarned", "totalDamageDealtToChampions",
    "totalMinionsKilled", "visionScore", "champLevel",
]


def match_integrity(messages: DataFrame, topic: str | None = flatten.MAIN_TOPIC) -> DataFrame:
    """Audit every parsed match message for roster shape.

    Checks ten players, two teams, five per side, ten distinct champions, every
    required field present, each player's result equal to its team's, and
    each side holding each position exactly once.  Everything is evaluated
    with array functions on the message itself: no shuffle.
    """
    parsed = flatten.parse_matches(flatten.topic_messages(messages, topic), schemas.AUDIT_MATCH)
    info = F.col("match")["info"]
    roster = F.coalesce(info["participants"], F.array())
    teams = F.coalesce(info["teams"], F.array())

    def side(team: int) -> Column:
        return F.size(F.filter(roster, lambda p: p["teamId"] == team))

    def fields_present(p: Column) -> Column:
        cond = p.isNotNull()
        for f in AUDIT_REQUIRED:
            cond = cond & p[f].isNotNull()
        return cond

    def agrees(p: Column) -> Column:
        team_win = F.get(F.filter(teams, lambda t: t["teamId"] == p["teamId"]), 0)["win"]
        return F.coalesce(p["win"] == team_win, F.lit(False))

    positions_ok = F.lit(True)
    for team in (BLUE, RED):
        for pos in POSITIONS:
            count = F.size(F.filter(roster, lambda p: (p["teamId"] == team) & (p["teamPosition"] == pos)))
            positions_ok = positions_ok & (count == 1)

    audited = parsed.where(info.isNotNull()).select(
        "partition",
        "offset",
        F.col("match")["metadata"]["matchId"].alias("match_id"),
        F.size(roster).alias("participants"),
        F.size(teams).alias("teams"),
        side(BLUE).alias("blue_players"),
        side(RED).alias("red_players"),
        F.size(F.array_distinct(F.filter(F.transform(roster, lambda p: p["championName"]), lambda c: c.isNotNull()))).alias(
            "distinct_champions"
        ),
        F.coalesce(F.forall(roster, fields_present), F.lit(False)).alias("fields_ok"),
        F.coalesce(F.forall(roster, agrees), F.lit(False)).alias("wins_agree"),
        positions_ok.alias("positions_ok"),
    )
    valid = (
        (F.col("participants") == 10)
        & (F.col("teams") == 2)
        & (F.col("blue_players") == 5)
        & (F.col("red_players") == 5)
        & (F.col("distinct_champions") == 10)
        & F.col("fields_ok")
        & F.col("wins_agree")
        & F.col("positions_ok")
    )
    return audited.withColumn("valid", valid)


# --------------------------------------------------------------------------
# Delivery and date audits
# --------------------------------------------------------------------------


def duplicate_delivery_report(messages: DataFrame, topic: str | None = flatten.MAIN_TOPIC) -> DataFrame:
    """Matches delivered more than once: deliveries, distinct payloads, first and last broker time.

    Payloads are compared by a 256-bit digest rather than by the bytes, so the
    distinct count shuffles 32 bytes per message instead of the whole match.
    """
    parsed = flatten.parse_matches(flatten.topic_messages(messages, topic), schemas.MATCH_ID)
    msgs = parsed.select(
        F.col("match")["metadata"]["matchId"].alias("match_id"),
        F.sha2(F.col("value"), 256).alias("digest"),
        "timestamp",
    )
    return (
        msgs.where(F.col("match_id").isNotNull())
        .groupBy("match_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("digest").alias("distinct_values"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .where(F.col("deliveries") >= 2)
    )


def match_date_audit(lake: DataFrame) -> DataFrame:
    """Landed matches whose stored date differs from the date their epoch gives.

    Catches second-resolution times read as milliseconds (which land in 1970).
    """
    derived = M.utc_date("match_timestamp")
    return (
        lake.where(~F.col("match_date").eqNullSafe(derived))
        .groupBy("match_id", "match_timestamp", F.col("match_date").alias("stored_date"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("match_id", "match_timestamp", "stored_date", M.utc_date("match_timestamp").alias("derived_date"), "rows")
    )
