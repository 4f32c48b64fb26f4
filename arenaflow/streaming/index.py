"""Write live documents to a strictly typed index, and count those it refuses.

The index takes numbers as whole JSON numbers of the right size and ``win`` as true or
false; absent and null values fit too.  A document that breaks this is left
out and counted, and all others of the same message arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from arenaflow import schemas
from arenaflow.operators import flatten
from arenaflow.sources import sinks
from arenaflow.streaming import ingest

REPORT = "partition int, offset long, written int, rejected int"

_RAW = T.StructType(
    [
        T.StructField("metadata", T.StructType([T.StructField("matchId", T.StringType())])),
        T.StructField(
            "info",
            T.StructType(
                [
                    T.StructField("gameCreation", T.VariantType()),
                    T.StructField("gameDuration", T.VariantType()),
                    T.StructField("participants", T.ArrayType(T.VariantType())),
                ]
            ),
        ),
    ]
)


def _fits(value: Column, dtype: T.DataType) -> Column:
    """Whether the index takes a JSON value where ``dtype`` is declared."""
    kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    if isinstance(dtype, T.BooleanType):
        return kind.isin("VOID", "BOOLEAN")
    whole = kind == "BIGINT"
    if isinstance(dtype, T.IntegerType):
        whole = whole & F.try_variant_get(value, "$", "int").isNotNull()
    return (kind == "VOID") | whole


def _field(player: Column, name: str) -> Column:
    return F.try_variant_get(player, f"$.{name}", "variant")


#: Fields that must fit; all others may hold anything.
_CHECKED = [f for f in schemas.PARTICIPANT.fields if f.name != "participantId" and not isinstance(f.dataType, T.StringType)]


def _accepted(player: Column) -> Column:
    """Whether a roster element is an object whose checked fields all fit."""
    fits = F.coalesce(F.schema_of_variant(player), F.lit("")).startswith("OBJECT")
    for f in _CHECKED:
        fits = fits & _fits(_field(player, f.name), f.dataType)
    return fits


def _typed(player: Column) -> Column:
    """An accepted roster element in the declared types; text fields and the id that hold something else are null."""
    fields = []
    for f in schemas.PARTICIPANT.fields:
        value = _field(player, f.name)
        kind = {"string": "STRING", "boolean": "BOOLEAN"}.get(f.dataType.simpleString(), "BIGINT")
        fields.append(F.when(F.schema_of_variant(value) == kind, F.try_variant_get(value, "$", f.dataType.simpleString())).alias(f.name))
    return F.struct(*fields)


def judged_messages(messages: DataFrame) -> DataFrame:
    """Messages with a roster: its elements, and for each whether the index takes it."""
    parsed = flatten.parse_matches(messages, _RAW)
    info = F.col("match")["info"]
    sound = _fits(info["gameCreation"], T.LongType()) & _fits(info["gameDuration"], T.IntegerType())
    return parsed.where(F.size(info["participants"]) > 0).select(
        "partition",
        "offset",
        F.col("match")["metadata"]["matchId"].alias("_match_id"),
        F.try_variant_get(info["gameCreation"], "$", "long").alias("_creation"),
        F.try_variant_get(info["gameDuration"], "$", "int").alias("_duration"),
        info["participants"].alias("players"),
        F.transform(info["participants"], lambda p: F.lit(True) & sound & _accepted(p)).alias("accepted"),
    )


def accepted_documents(judged: DataFrame) -> DataFrame:
    """The documents that the index takes; ``partition``, ``offset`` and ``pos`` identify each delivery of one."""
    keep = ["partition", "offset", "pos"]
    each = judged.select("*", F.posexplode("players").alias("pos", "_player")).where(F.get("accepted", F.col("pos")))
    return flatten.documents(each.withColumn("p", _typed(F.col("_player"))), keep)


def delivery_report(judged: DataFrame) -> DataFrame:
    """Documents written and rejected, by message."""
    written = F.size(F.filter("accepted", lambda ok: ok))
    return judged.select("partition", "offset", written.alias("written"), (F.size("accepted") - written).alias("rejected"))


def index_documents(
    spark: SparkSession,
    log_path: str,
    index_path: str,
    report_path: str,
    checkpoint: str,
    max_per_trigger: int | None = None,
    bootstrap_servers: str | None = None,
) -> StreamingQuery:
    """Start writing the topic's documents to the index, with a report on every message of each micro-batch.

    A batch that runs again after a stop replaces its own documents, so each delivery is held once.
    """
    stream = ingest.topic_stream_df(spark, log_path, max_per_trigger=max_per_trigger, bootstrap_servers=bootstrap_servers)
    tag = ingest.stream_tag(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        judged = judged_messages(batch).persist()
        try:
            for rows, path in ((accepted_documents(judged), index_path), (delivery_report(judged), report_path)):
                own = rows.withColumns({"stream": F.lit(tag), "batch_id": F.lit(batch_id)})
                sinks.write_partitions(own, path, ["stream", "batch_id"])
        finally:
            judged.unpersist()

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint}/query").start()
