"""Find messages of the topic that never reached the lake.

Offsets of a partition are whole numbers in a row, so missing ones are found from
intervals: what is there is folded into runs of neighbouring offsets, and what lies
between two runs is missing.  No list of all offsets is ever made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenaflow.operators import flatten

#: Offsets are examined in stretches of this length, each by itself, and then stitched together.
STRETCH = 1 << 20


def known_offsets(messages: DataFrame, lake: DataFrame, topic: str = flatten.MAIN_TOPIC) -> DataFrame:
    """Every offset that the topic or the lake holds, once, with ``waiting``: it should be in the lake and isn't.

    Messages that give no participant rows aren't expected in the lake.
    """
    gives_rows = F.coalesce(F.size(F.col("match")["info"]["participants"]), F.lit(0)) > 0
    held = flatten.parse_matches(flatten.topic_messages(messages, topic)).select("partition", "offset", gives_rows.alias("waiting"))
    landed = lake.select(F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"), F.lit(False).alias("waiting"))
    return held.union(landed).groupBy("partition", "offset").agg(F.min("waiting").alias("waiting"))


def landing_audit(messages: DataFrame, lake: DataFrame, topic: str = flatten.MAIN_TOPIC, stretch: int = STRETCH) -> DataFrame:
    """The longest runs of missing offsets, by partition.

    ``waiting``: the topic still holds the messages, so they can be landed;
    ``gone``: neither the topic nor the lake has them.
    """
    at = ["partition", "stretch"]
    known = known_offsets(messages, lake, topic).withColumn("stretch", F.call_function("div", "offset", F.lit(stretch)))
    # Neighbouring offsets grow in step with their rank, so the difference names their run.
    rank = F.row_number().over(Window.partitionBy(*at, "waiting").orderBy("offset"))
    runs = (
        known.withColumn("run", F.col("offset") - rank)
        .groupBy(*at, "waiting", "run")
        .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    )
    missing = _between(runs, at).union(_between(_outlines(runs, at), ["partition"])).withColumn("status", F.lit("gone"))
    waiting = _stitched(runs.where("waiting"), stretch).withColumn("status", F.lit("waiting"))
    return missing.union(waiting).select(
        "partition",
        F.col("first").alias("first_offset"),
        F.col("last").alias("last_offset"),
        "status",
        (F.col("last") - F.col("first") + 1).alias("messages"),
    )


def _outlines(runs: DataFrame, at: list[str]) -> DataFrame:
    """One interval for each stretch, from its first to its last known offset."""
    return runs.groupBy(*at).agg(F.min("first").alias("first"), F.max("last").alias("last"))


def _between(intervals: DataFrame, by: list[str]) -> DataFrame:
    """What lies between neighbouring intervals of one group."""
    following = F.lead("first").over(Window.partitionBy(*by).orderBy("first"))
    gaps = intervals.select("partition", (F.col("last") + 1).alias("first"), (following - 1).alias("last"))
    return gaps.where(F.col("first") <= F.col("last"))


def _stitched(runs: DataFrame, stretch: int) -> DataFrame:
    """Join runs that go on across the border of two stretches.

    Only runs that touch a border take part, at most two for each stretch.
    """
    touches = (F.col("first") % stretch == 0) | (F.col("last") % stretch == stretch - 1)
    in_order = Window.partitionBy("partition").orderBy("first")
    begins = F.coalesce(F.col("first") != F.lag("last").over(in_order) + 1, F.lit(True))
    joined = (
        runs.where(touches)
        .withColumn("begins", begins.cast("int"))
        .withColumn("whole", F.sum("begins").over(in_order))
        .groupBy("partition", "whole")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    return runs.where(~touches).select("partition", "first", "last").union(joined.select("partition", "first", "last"))
