"""Declared schemas of every table the library reads or writes.

Schemas are declared once here and never inferred: inferring per file lets
files of one table disagree (a missing integer turns into a float column).
"""

from __future__ import annotations

from pyspark.sql import types as T

# --------------------------------------------------------------------------
# Match documents as they arrive on the match topic (UTF-8 JSON).
# --------------------------------------------------------------------------

#: Participant fields read by the flatteners.  Extra JSON fields are ignored;
#: absent, null and wrongly typed fields all read as null.
PARTICIPANT = T.StructType(
    [
        T.StructField("participantId", T.IntegerType()),
        T.StructField("summonerName", T.StringType()),
        T.StructField("championName", T.StringType()),
        T.StructField("teamId", T.IntegerType()),
        T.StructField("teamPosition", T.StringType()),
        T.StructField("win", T.BooleanType()),
        T.StructField("kills", T.IntegerType()),
        T.StructField("deaths", T.IntegerType()),
        T.StructField("assists", T.IntegerType()),
        T.StructField("totalDamageDealtToChampions", T.LongType()),
        T.StructField("goldEarned", T.IntegerType()),
        T.StructField("totalMinionsKilled", T.IntegerType()),
        T.StructField("neutralMinionsKilled", T.IntegerType()),
        T.StructField("visionScore", T.IntegerType()),
    ]
)

#: The match id alone.
MATCH_ID = T.StructType([T.StructField("metadata", T.StructType([T.StructField("matchId", T.StringType())]))])

#: The narrow match document: match id, creation time, duration, roster.
MATCH = T.StructType(
    [
        T.StructField("metadata", T.StructType([T.StructField("matchId", T.StringType())])),
        T.StructField(
            "info",
            T.StructType(
                [
                    T.StructField("gameCreation", T.LongType()),
                    T.StructField("gameDuration", T.IntegerType()),
                    T.StructField("participants", T.ArrayType(PARTICIPANT)),
                ]
            ),
        ),
    ]
)

#: The full roster shape used by the integrity audit.
AUDIT_PARTICIPANT = T.StructType(
    [
        T.StructField("puuid", T.StringType()),
        T.StructField("summonerName", T.StringType()),
        T.StructField("championName", T.StringType()),
        T.StructField("champLevel", T.IntegerType()),
        T.StructField("teamId", T.IntegerType()),
        T.StructField("teamPosition", T.StringType()),
        T.StructField("win", T.BooleanType()),
        T.StructField("kills", T.IntegerType()),
        T.StructField("deaths", T.IntegerType()),
        T.StructField("assists", T.IntegerType()),
        T.StructField("totalDamageDealtToChampions", T.LongType()),
        T.StructField("goldEarned", T.IntegerType()),
        T.StructField("totalMinionsKilled", T.IntegerType()),
        T.StructField("visionScore", T.IntegerType()),
    ]
)

AUDIT_MATCH = T.StructType(
    [
        T.StructField("metadata", T.StructType([T.StructField("matchId", T.StringType())])),
        T.StructField(
            "info",
            T.StructType(
                [
                    T.StructField("participants", T.ArrayType(AUDIT_PARTICIPANT)),
                    T.StructField(
                        "teams",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("teamId", T.IntegerType()),
                                    T.StructField("win", T.BooleanType()),
                                ]
                            )
                        ),
                    ),
                ]
            ),
        ),
    ]
)

# --------------------------------------------------------------------------
# Raw tables.
# --------------------------------------------------------------------------

#: The match topic as a log: one row per message.
TOPIC_LOG = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

#: Lake row: one participant of one landed message, with message lineage.
LAKE_ROW = T.StructType(
    [
        T.StructField("match_id", T.StringType()),
        T.StructField("match_timestamp", T.LongType()),
        T.StructField("match_duration", T.IntegerType()),
        T.StructField("summoner_name", T.StringType()),
        T.StructField("champion_name", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("team_id", T.IntegerType()),
        T.StructField("win", T.BooleanType()),
        T.StructField("kills", T.IntegerType()),
        T.StructField("deaths", T.IntegerType()),
        T.StructField("assists", T.IntegerType()),
        T.StructField("kda", T.DoubleType()),
        T.StructField("gold_earned", T.IntegerType()),
        T.StructField("total_damage", T.LongType()),
        T.StructField("cs", T.IntegerType()),
        T.StructField("vision_score", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("ingestion_timestamp", T.StringType()),
        T.StructField("match_date", T.DateType()),
        T.StructField("ingest_date", T.DateType()),
    ]
)

LAKE_COLUMNS = [f.name for f in LAKE_ROW.fields]

#: Columns that identify where a lake row came from rather than what it says.
LINEAGE_COLUMNS = ["kafka_offset", "kafka_partition", "ingestion_timestamp", "ingest_date"]

#: Lake columns that describe the participant itself; replays agree on all of them.
CONTENT_COLUMNS = [c for c in LAKE_COLUMNS if c not in LINEAGE_COLUMNS]

API_RESPONSES = T.StructType(
    [
        T.StructField("match_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

PUBLISHED_IDS = T.StructType(
    [
        T.StructField("match_id", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

OFFSET_COMMITS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

#: The keyed player serving table, key (match_id, summoner_name).
PLAYER_PERFORMANCE = T.StructType(
    [
        T.StructField("match_id", T.StringType()),
        T.StructField("summoner_name", T.StringType()),
        T.StructField("champion_name", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("team_id", T.IntegerType()),
        T.StructField("win", T.BooleanType()),
        T.StructField("kills", T.IntegerType()),
        T.StructField("deaths", T.IntegerType()),
        T.StructField("assists", T.IntegerType()),
        T.StructField("kda", T.DoubleType()),
        T.StructField("gold_earned", T.IntegerType()),
        T.StructField("total_damage", T.LongType()),
        T.StructField("cs", T.IntegerType()),
        T.StructField("vision_score", T.IntegerType()),
        T.StructField("match_timestamp", T.LongType()),
        T.StructField("match_duration", T.IntegerType()),
        T.StructField("match_date", T.StringType()),
    ]
)

PLAYER_PERFORMANCE_COLUMNS = [f.name for f in PLAYER_PERFORMANCE.fields]
PLAYER_KEY = ["match_id", "summoner_name"]

SCORING_CASES = T.StructType(
    [
        T.StructField("case_id", T.LongType()),
        T.StructField("kills", T.IntegerType()),
        T.StructField("deaths", T.IntegerType()),
        T.StructField("assists", T.IntegerType()),
        T.StructField("gold_earned", T.IntegerType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

#: Declared schema of each raw table, by table name.
TABLES = {
    "match_messages": TOPIC_LOG,
    "lake_rows": LAKE_ROW,
    "api_responses": API_RESPONSES,
    "published_ids": PUBLISHED_IDS,
    "offset_commits": OFFSET_COMMITS,
    "stored_performance": PLAYER_PERFORMANCE,
    "scoring_cases": SCORING_CASES,
}

# --------------------------------------------------------------------------
# Derived tables.
# --------------------------------------------------------------------------

#: The 20 fields of a live document, in index order.
DOCUMENT_FIELDS = [
    ("match_id", T.StringType()),
    ("timestamp", T.LongType()),
    ("game_duration", T.IntegerType()),
    ("participant_id", T.StringType()),
    ("summoner_name", T.StringType()),
    ("champion_name", T.StringType()),
    ("team_id", T.IntegerType()),
    ("position", T.StringType()),
    ("win", T.BooleanType()),
    ("kills", T.IntegerType()),
    ("deaths", T.IntegerType()),
    ("assists", T.IntegerType()),
    ("kda", T.DoubleType()),
    ("total_damage_dealt", T.LongType()),
    ("gold_earned", T.IntegerType()),
    ("cs", T.IntegerType()),
    ("vision_score", T.IntegerType()),
    ("gold_per_minute", T.DoubleType()),
    ("damage_per_minute", T.DoubleType()),
    ("cs_per_minute", T.DoubleType()),
]
DOCUMENT_COLUMNS = [name for name, _ in DOCUMENT_FIELDS]



def _table(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in types.items()])


_TEXT, _FLAG, _INT, _LONG = T.StringType(), T.BooleanType(), T.IntegerType(), T.LongType()
_DOUBLE, _DATE, _TIME = T.DoubleType(), T.DateType(), T.TimestampType()

#: Feature row of the match_participants table, key (match_date, match_id, participant_id).
MATCH_PARTICIPANTS = _table(
    match_date=_DATE, match_id=_TEXT, participant_id=_TEXT, match_timestamp=_LONG, match_duration=_INT,
    summoner_name=_TEXT, champion_name=_TEXT, position=_TEXT, team_id=_INT, win=_FLAG, kills=_INT, deaths=_INT,
    assists=_INT, kda=_DOUBLE, kda_calculated=_DOUBLE, gold_earned=_INT, gold_per_minute=_DOUBLE, total_damage=_LONG,
    damage_per_minute=_DOUBLE, cs=_INT, cs_per_minute=_DOUBLE, vision_score=_INT, kill_participation=_DOUBLE,
    match_hour=_INT, match_day_of_week=_INT, is_weekend=_FLAG, kafka_offset=_LONG, kafka_partition=_INT,
)
MATCH_PARTICIPANTS_COLUMNS = MATCH_PARTICIPANTS.names
MATCH_PARTICIPANTS_KEY = ["match_date", "match_id", "participant_id"]

#: Team totals of a match.
MATCH_SUMMARY = _table(
    match_id=_TEXT, match_timestamp=_LONG, match_duration=_INT, match_date=_DATE, blue_team_win=_FLAG,
    blue_kills=_LONG, blue_deaths=_LONG, blue_assists=_LONG, blue_gold=_LONG, blue_damage=_LONG,
    red_kills=_LONG, red_deaths=_LONG, red_assists=_LONG, red_gold=_LONG, red_damage=_LONG,
    total_players=_LONG, created_at=_TIME,
)
MATCH_SUMMARY_KEY = ["match_id", "match_timestamp", "match_duration", "match_date"]

CHAMPION_STATS = _table(
    champion_name=_TEXT, games_played=_LONG, win_rate=_DOUBLE, avg_kills=_DOUBLE, avg_deaths=_DOUBLE,
    avg_assists=_DOUBLE, avg_kda=_DOUBLE, avg_gpm=_DOUBLE, avg_dpm=_DOUBLE, last_updated=_TIME,
)
POSITION_STATS = _table(
    position=_TEXT, games_played=_LONG, win_rate=_DOUBLE, avg_kda=_DOUBLE, avg_gpm=_DOUBLE, last_updated=_TIME
)
