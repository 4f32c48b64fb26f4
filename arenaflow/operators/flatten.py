"""Parse match messages and flatten them to one row per participant.

One parse (``from_json`` with a fixed schema) and one shared explode feed four
thin projections, each with its own policy for missing fields:

* :func:`live_rows`     - dashboard documents; missing fields stay null.
* :func:`strict_rows`   - drops a whole match when a required field is missing.
* :func:`landed_rows`   - lake rows with defaults, KDA and message lineage.
* :func:`api_rows`      - flat crawler records; drops incomplete matches.

All functions are ``DataFrame -> DataFrame`` and work on batch and streaming
frames alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow import schemas
from arenaflow.functions import metrics as M

MAIN_TOPIC = "game_matches"
FLAT_TOPIC = "game-matches"

#: Follows every message in its parse; it is found again only when the message is one whole JSON value.
_END = "_end"


def message_text(value: Column | str = "value") -> Column:
    """Message bytes as text (UTF-8)."""
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


def _as_read(dtype: T.DataType) -> T.DataType:
    """``dtype`` with text read as VARIANT, which keeps the JSON type (a plain text field takes numbers too)."""
    if isinstance(dtype, T.StringType):
        return T.VariantType()
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_as_read(dtype.elementType))
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _as_read(f.dataType)) for f in dtype.fields])
    return dtype


def _as_declared(value: Column, dtype: T.DataType) -> Column:
    """A value read as :func:`_as_read` says, as ``dtype``; null where text is declared and something else is found."""
    if isinstance(dtype, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    if isinstance(dtype, T.StructType):
        fields = [_as_declared(value[f.name], f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.ArrayType) and _as_read(dtype) != dtype:
        return F.transform(value, lambda e: _as_declared(e, dtype.elementType))
    return value


def parse_matches(
    messages: DataFrame,
    schema: T.StructType = schemas.MATCH,
    value_col: str = "value",
    out_col: str = "match",
) -> DataFrame:
    """Add ``out_col``: the message value parsed as a match document.

    The value must be one JSON object with nothing but white space around it;
    any other value gives null.  Extra JSON fields are ignored; absent, null or
    wrongly typed fields read as null; of a repeated key the last value counts.
    """
    parse_schema = T.StructType([*_as_read(schema).fields, T.StructField(_END, T.BooleanType())])
    # The parser stops after the first value of a text, so the message is parsed as an
    # array with a known last element: stray text breaks the array or moves that element.
    wrapped = F.concat(F.lit("["), message_text(value_col), F.lit(f',{{"{_END}":true}}]'))
    elements = F.from_json(wrapped, T.ArrayType(parse_schema), {"mode": "PERMISSIVE"})
    whole = lambda e: (F.size(e) == 2) & F.get(e, F.lit(1))[_END]
    parsed = F.transform(F.array(elements), lambda e: F.when(whole(e), _as_declared(F.get(e, F.lit(0)), schema)))
    # Exploding a one-element array keeps filters on parsed fields above the
    # parse: the optimizer cannot push them below a generator and inline the
    # parse into each predicate, so every message is parsed exactly once.
    return messages.select("*", F.explode(parsed).alias(out_col))


def participants(parsed: DataFrame, keep: Sequence[str] = (), match_col: str = "match") -> DataFrame:
    """One row per roster element: match fields, ``pos`` (0-based) and ``p``.

    ``posexplode_outer`` plus a non-null position keeps a single parse in the
    plan; a plain ``explode`` makes the optimizer infer a filter that parses
    the message again.
    """
    m = F.col(match_col)
    return (
        parsed.select(
            *[F.col(c) for c in keep],
            m["metadata"]["matchId"].alias("_match_id"),
            m["info"]["gameCreation"].alias("_creation"),
            m["info"]["gameDuration"].alias("_duration"),
            F.posexplode_outer(m["info"]["participants"]).alias("pos", "p"),
        )
        .where(F.col("pos").isNotNull())
    )


def topic_messages(messages: DataFrame, topic: str | None = MAIN_TOPIC) -> DataFrame:
    """Messages of one topic (all topics when ``topic`` is None)."""
    return messages if topic is None else messages.where(F.col("topic") == F.lit(topic))


# --------------------------------------------------------------------------
# Live documents
# --------------------------------------------------------------------------


def live_rows(messages: DataFrame, keep: Sequence[str] = (), topic: str | None = MAIN_TOPIC) -> DataFrame:
    """Match messages to live documents: 20 fields plus ``@timestamp``.

    Missing participant fields stay null (so does ``cs`` when either minion
    count is missing).  KDA and per-minute rates are rounded to 2 places; a
    zero duration gives null rates.  ``@timestamp`` copies the match time.
    Re-delivered messages give their rows again, as an index without
    document ids would hold them.
    """
    return documents(participants(parse_matches(topic_messages(messages, topic)), keep), keep)


def documents(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Roster elements, as :func:`participants` gives them, as live documents."""
    p = F.col("p")
    base = rows.select(
        *[F.col(c) for c in keep],
        F.col("_match_id").alias("match_id"),
        F.col("_creation").alias("timestamp"),
        F.col("_duration").alias("game_duration"),
        p["participantId"].cast("string").alias("participant_id"),
        p["summonerName"].alias("summoner_name"),
        p["championName"].alias("champion_name"),
        p["teamId"].alias("team_id"),
        p["teamPosition"].alias("position"),
        p["win"].alias("win"),
        p["kills"].alias("kills"),
        p["deaths"].alias("deaths"),
        p["assists"].alias("assists"),
        p["totalDamageDealtToChampions"].alias("total_damage_dealt"),
        p["goldEarned"].alias("gold_earned"),
        M.creep_score(p["totalMinionsKilled"], p["neutralMinionsKilled"]).alias("cs"),
        p["visionScore"].alias("vision_score"),
    )
    return base.select(
        *[F.col(c) for c in keep],
        *[F.col(c) for c in schemas.DOCUMENT_COLUMNS[:12]],
        M.kda("kills", "deaths", "assists").alias("kda"),
        "total_damage_dealt",
        "gold_earned",
        "cs",
        "vision_score",
        M.per_minute("gold_earned", "game_duration").alias("gold_per_minute"),
        M.per_minute("total_damage_dealt", "game_duration").alias("damage_per_minute"),
        M.per_minute("cs", "game_duration").alias("cs_per_minute"),
        F.col("timestamp").alias("@timestamp"),
    )


# --------------------------------------------------------------------------
# Strict flattening
# --------------------------------------------------------------------------

STRICT_REQUIRED = [
    "participantId", "summonerName", "championName", "teamId", "teamPosition", "win",
    "kills", "deaths", "assists", "totalDamageDealtToChampions", "goldEarned",
    "totalMinionsKilled", "visionScore",
]


def _all_present(array: Column, fields: Sequence[str]) -> Column:
    def ok(p: Column) -> Column:
        cond = p.isNotNull()
        for f in fields:
            cond = cond & p[f].isNotNull()
        return cond

    return F.forall(array, ok)


def strict_rows(messages: DataFrame, topic: str | None = MAIN_TOPIC) -> DataFrame:
    """Flatten matches whose every participant carries every required field.

    One absent, null or wrongly typed required field drops the whole match, as
    does a missing match id, creation time or duration.  A missing neutral
    minion count reads as 0.
    """
    parsed = parse_matches(topic_messages(messages, topic))
    m = F.col("match")
    complete = (
        m["metadata"]["matchId"].isNotNull()
        & m["info"]["gameCreation"].isNotNull()
        & m["info"]["gameDuration"].isNotNull()
        & _all_present(m["info"]["participants"], STRICT_REQUIRED)
    )
    rows = participants(parsed.where(complete))
    p = F.col("p")
    return rows.select(
        F.col("_match_id").alias("match_id"),
        F.col("_creation").alias("timestamp"),
        F.col("_duration").alias("game_duration"),
        p["participantId"].cast("string").alias("participant_id"),
        p["summonerName"].alias("summoner_name"),
        p["championName"].alias("champion_name"),
        p["teamId"].alias("team_id"),
        p["teamPosition"].alias("position"),
        p["win"].alias("win"),
        p["kills"].alias("kills"),
        p["deaths"].alias("deaths"),
        p["assists"].alias("assists"),
        p["totalDamageDealtToChampions"].alias("total_damage_dealt"),
        p["goldEarned"].alias("gold_earned"),
        M.creep_score(p["totalMinionsKilled"], F.coalesce(p["neutralMinionsKilled"], F.lit(0))).alias("cs"),
        p["visionScore"].alias("vision_score"),
    )


# --------------------------------------------------------------------------
# Lake rows
# --------------------------------------------------------------------------


def landed_rows(messages: DataFrame, topic: str | None = MAIN_TOPIC) -> DataFrame:
    """Match messages to lake rows: defaults, KDA, dates and message lineage.

    Absent or null match ids become ``unknown``; absent or null kills, deaths,
    assists and minion counts become 0; other fields stay null.  ``match_date``
    reads the creation epoch per row as ms above 1e12, else seconds.
    ``ingest_date`` is the UTC date of the broker time, so a replayed message
    lands in the same folder whenever it is processed.
    """
    rows = participants(parse_matches(topic_messages(messages, topic)), keep=["partition", "offset", "timestamp"])
    p = F.col("p")
    zero = F.lit(0)
    kills = F.coalesce(p["kills"], zero)
    deaths = F.coalesce(p["deaths"], zero)
    assists = F.coalesce(p["assists"], zero)
    return rows.select(
        F.coalesce(F.col("_match_id"), F.lit("unknown")).alias("match_id"),
        F.col("_creation").alias("match_timestamp"),
        F.col("_duration").alias("match_duration"),
        p["summonerName"].alias("summoner_name"),
        p["championName"].alias("champion_name"),
        p["teamPosition"].alias("position"),
        p["teamId"].alias("team_id"),
        p["win"].alias("win"),
        kills.alias("kills"),
        deaths.alias("deaths"),
        assists.alias("assists"),
        M.kda_landed(kills, deaths, assists).alias("kda"),
        p["goldEarned"].alias("gold_earned"),
        p["totalDamageDealtToChampions"].alias("total_damage"),
        M.creep_score(F.coalesce(p["totalMinionsKilled"], zero), F.coalesce(p["neutralMinionsKilled"], zero)).alias("cs"),
        p["visionScore"].alias("vision_score"),
        F.col("offset").alias("kafka_offset"),
        F.col("partition").alias("kafka_partition"),
        M.utc_iso_text("timestamp").alias("ingestion_timestamp"),
        M.utc_date(F.col("_creation")).alias("match_date"),
        M.utc_date_of_instant("timestamp").alias("ingest_date"),
    )


# --------------------------------------------------------------------------
# Crawler records
# --------------------------------------------------------------------------

API_REQUIRED = [
    "summonerName", "championName", "teamId", "win", "kills", "deaths", "assists",
    "goldEarned", "totalDamageDealtToChampions", "totalMinionsKilled",
    "neutralMinionsKilled", "visionScore",
]

API_COLUMNS = [
    "match_id", "match_timestamp", "match_duration", "summoner_name", "champion_name",
    "position", "team_id", "win", "kills", "deaths", "assists", "kda", "gold_earned",
    "total_damage", "cs", "vision_score", "kafka_offset", "kafka_partition",
    "ingestion_timestamp", "match_date",
]


def api_rows(matches: DataFrame, run_time: Column | None = None, match_col: str = "match") -> DataFrame:
    """Parsed crawler matches to flat participant records.

    A match is dropped whole when its id, creation time, duration or roster is
    missing, or when any participant lacks a required field.  The creation
    time is floored to seconds; the position is cut to its first 3 letters
    (``UNK`` when absent); lineage columns are 0 and the ingestion time is the
    run time.
    """
    m = F.col(match_col)
    complete = (
        m["metadata"]["matchId"].isNotNull()
        & m["info"]["gameCreation"].isNotNull()
        & m["info"]["gameDuration"].isNotNull()
        & m["info"]["participants"].isNotNull()
        & _all_present(m["info"]["participants"], API_REQUIRED)
    )
    rows = participants(matches.where(complete), match_col=match_col)
    p = F.col("p")
    seconds = F.floor(F.col("_creation") / F.lit(1000)).cast("long")
    now = run_time if run_time is not None else F.current_timestamp()
    return rows.select(
        F.col("_match_id").alias("match_id"),
        seconds.alias("match_timestamp"),
        F.col("_duration").alias("match_duration"),
        p["summonerName"].alias("summoner_name"),
        p["championName"].alias("champion_name"),
        M.position_code(p["teamPosition"]).alias("position"),
        p["teamId"].alias("team_id"),
        p["win"].alias("win"),
        p["kills"].alias("kills"),
        p["deaths"].alias("deaths"),
        p["assists"].alias("assists"),
        M.kda_api(p["kills"], p["deaths"], p["assists"]).alias("kda"),
        p["goldEarned"].alias("gold_earned"),
        p["totalDamageDealtToChampions"].alias("total_damage"),
        M.creep_score(p["totalMinionsKilled"], p["neutralMinionsKilled"]).alias("cs"),
        p["visionScore"].alias("vision_score"),
        F.lit(0).cast("long").alias("kafka_offset"),
        F.lit(0).alias("kafka_partition"),
        M.utc_iso_text(now).alias("ingestion_timestamp"),
        F.date_format(M.utc_date_of_seconds(seconds), "yyyy-MM-dd").alias("match_date"),
    )


# --------------------------------------------------------------------------
# Flat records forced into the document shape
# --------------------------------------------------------------------------

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _typed_field(raw: Column, dtype: T.DataType) -> Column:
    """The value of a VARIANT field if its JSON type fits ``dtype``.

    Absent gives the type's default; present but null or of another JSON type
    gives null.
    """
    kind = F.schema_of_variant(raw)
    if isinstance(dtype, T.StringType):
        fits, default = kind == "STRING", F.lit("")
    elif isinstance(dtype, T.BooleanType):
        fits, default = kind == "BOOLEAN", F.lit(False)
    elif isinstance(dtype, T.DoubleType):
        fits = kind.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        default = F.lit(0.0)
    elif isinstance(dtype, T.IntegerType):
        fits = kind.isin(*_INTEGER_TYPES) & F.try_variant_get(raw, "$", "int").isNotNull()
        default = F.lit(0)
    elif isinstance(dtype, T.LongType):
        fits = kind.isin(*_INTEGER_TYPES)
        default = F.lit(0).cast("long")
    else:
        raise TypeError(dtype)
    value = F.try_variant_get(raw, "$", dtype.simpleString())
    return F.when(raw.isNull(), default.cast(dtype)).when(fits, value).otherwise(F.lit(None).cast(dtype))


def conform_documents(messages: DataFrame, topic: str | None = FLAT_TOPIC) -> DataFrame:
    """Force flat JSON records into exactly the 20 document fields.

    Messages whose value is not a JSON object give no rows.  Other keys are
    dropped.  A field present with the right JSON type keeps its value;
    present but null or of another type gives null; absent gives '' for
    text, 0 for integers, 0.0 for doubles and false for booleans.
    """
    anything = T.StructType([T.StructField(name, T.VariantType()) for name, _ in schemas.DOCUMENT_FIELDS])
    docs = parse_matches(topic_messages(messages, topic), anything, out_col="_doc").where(F.col("_doc").isNotNull())
    return docs.select(*[_typed_field(F.col("_doc")[name], dtype).alias(name) for name, dtype in schemas.DOCUMENT_FIELDS])


# --------------------------------------------------------------------------
# Quarantine
# --------------------------------------------------------------------------


def quarantine(messages: DataFrame, topic: str | None = MAIN_TOPIC) -> DataFrame:
    """Messages that give no live rows, with the reason, for inspection and replay.

    ``null_value`` for a null value, ``not_json`` when the value is not a JSON
    object (truncated, invalid, or another JSON type), else
    ``no_participants`` (roster absent, null, not an array, or empty).
    """
    msgs = topic_messages(messages, topic)
    text = message_text("value")
    gives_rows = F.coalesce(F.size(F.col("match")["info"]["participants"]), F.lit(0)) > 0
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(gives_rows, F.lit(None).cast("string"))
        .when(F.col("match").isNull(), F.lit("not_json"))
        .otherwise(F.lit("no_participants"))
    )
    return (
        parse_matches(msgs)
        .select("partition", "offset", "timestamp", reason.alias("reason"), F.make_valid_utf8(text).alias("value_text"))
        .where(F.col("reason").isNotNull())
    )
