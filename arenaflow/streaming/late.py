"""Close event-time windows once their data is overdue, and count what arrives too late.

A partition's mark is the latest event time seen in it so far.  Rows more than ten
minutes behind the mark of their own partition are late.  A window is put out once,
when the marks of all partitions have left it that far behind.  Lateness is
decided message by message from offsets, so the result doesn't depend on how the stream is cut
into batches.  Marks and open windows are kept beside the checkpoint, one folder for each batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arenaflow.functions import metrics as M
from arenaflow.operators import flatten, sequences
from arenaflow.sources import sinks
from arenaflow.streaming import ingest

WINDOWS = "window_start timestamp, window_end timestamp, champion_name string, total_matches long, total_wins long"
MARKS = "partition int, mark long, late_rows long"


def _state(spark: SparkSession, checkpoint: str, name: str, batch_id: int, schema: str) -> DataFrame:
    """What a batch left for the next one; nothing before the first."""
    path = f"{checkpoint}/{name}/{batch_id}"
    return spark.read.schema(schema).parquet(path) if batch_id >= 0 else spark.createDataFrame([], schema)


def champion_events(messages: DataFrame) -> DataFrame:
    """Live rows with an event time, in microseconds, and ``sound_time``, which is null where a clock ran ahead.

    An event later than the broker's own time for the message comes from a wrong clock and moves no mark.
    """
    rows = flatten.live_rows(messages.withColumnRenamed("timestamp", "arrived"), ["partition", "offset", "arrived"], topic=None)
    event = F.unix_micros(M.event_time("timestamp"))
    return rows.select(
        "partition", "offset", "champion_name", "win", event.alias("event"),
        F.when(event <= F.unix_micros("arrived"), event).alias("sound_time"),
    ).where(F.col("event").isNotNull())


def close_windows(
    spark: SparkSession,
    log_path: str,
    out_path: str,
    checkpoint: str,
    partitions: Sequence[int],
    window: str = "5 minutes",
    lateness_s: int = 600,
    max_per_trigger: int | None = None,
    bootstrap_servers: str | None = None,
) -> StreamingQuery:
    """Start counting games and wins by window and champion, writing windows to ``out_path`` as they close.

    ``partitions`` are those of the topic: as long as one of them hasn't sent anything,
    it may still send rows for any window, so none closes.
    """
    stream = ingest.topic_stream_df(spark, log_path, max_per_trigger=max_per_trigger, bootstrap_servers=bootstrap_servers)
    tag = ingest.stream_tag(checkpoint)
    lateness = lateness_s * 1_000_000

    def advance(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        marks = _state(session, checkpoint, "marks", batch_id - 1, MARKS)
        events = sequences.over_earlier(champion_events(batch), {"mark": ("max", "sound_time")}, "partition", "offset")
        known = marks.select(F.col("partition").alias("_partition"), F.col("mark").alias("_mark"))
        judged = (
            events.join(known, F.col("partition") == F.col("_partition"), "left")
            .withColumn("late", F.coalesce(F.col("event") < F.greatest("mark", "_mark") - lateness, F.lit(False)))
            .persist()
        )
        try:
            moved = judged.groupBy("partition").agg(F.max("sound_time").alias("mark"), F.count_if("late").alias("late_rows"))
            marks = marks.union(moved).groupBy("partition").agg(F.max("mark").alias("mark"), F.sum("late_rows").alias("late_rows"))
            marks.write.mode("overwrite").parquet(f"{checkpoint}/marks/{batch_id}")
            reached = {r["partition"]: r["mark"] for r in _state(session, checkpoint, "marks", batch_id, MARKS).collect()}
            lowest = [reached.get(p) for p in partitions]

            span = F.window(F.timestamp_micros("event"), window)
            counts = judged.where(~F.col("late")).groupBy(
                span["start"].alias("window_start"), span["end"].alias("window_end"), "champion_name"
            ).agg(F.count(F.lit(1)).alias("total_matches"), F.count_if("win").alias("total_wins"))
            earlier = _state(session, checkpoint, "open", batch_id - 1, WINDOWS)
            counts = earlier.union(counts).groupBy("window_start", "window_end", "champion_name").agg(
                F.sum("total_matches").alias("total_matches"), F.sum("total_wins").alias("total_wins")
            )
            overdue = F.lit(False) if None in lowest or not lowest else F.unix_micros("window_end") <= min(lowest) - lateness
            counts = counts.withColumn("closed", overdue).persist()
            try:
                closed = counts.where("closed").drop("closed").withColumns({"stream": F.lit(tag), "batch_id": F.lit(batch_id)})
                sinks.write_partitions(closed, out_path, ["stream", "batch_id"])
                counts.where("not closed").drop("closed").write.mode("overwrite").parquet(f"{checkpoint}/open/{batch_id}")
            finally:
                counts.unpersist()
        finally:
            judged.unpersist()

    return stream.writeStream.foreachBatch(advance).option("checkpointLocation", f"{checkpoint}/query").start()


def _last_batch(spark: SparkSession, checkpoint: str) -> int:
    return max((int(name) for name in sinks.list_dirs(spark, f"{checkpoint}/open")), default=-1)


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The windows that are still open; at the end of a topic, nothing more will come for them."""
    return _state(spark, checkpoint, "open", _last_batch(spark, checkpoint), WINDOWS)


def late_rows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """For each partition, its mark and how many rows came too late so far."""
    return _state(spark, checkpoint, "marks", _last_batch(spark, checkpoint), MARKS)
