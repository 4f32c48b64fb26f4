"""Alerts on live performances far outside what history shows for the position.

The baseline is a small table made from the lake: mean and standard deviation of
each metric by position.  The stream of live documents is joined with it, and the
alerts raised so far are kept in the checkpoint, so a match that is delivered
again, even after a restart, raises no second alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arenaflow.operators import flatten, quality
from arenaflow.sources import sinks
from arenaflow.streaming import ingest

#: Metrics that are watched: the live document's column, and the clean lake row's.
METRICS = {
    "kda": "kda_calculated",
    "gold_per_minute": "gold_per_minute",
    "damage_per_minute": "damage_per_minute",
    "cs_per_minute": "cs_per_minute",
}
ALERT = (
    "match_id string, participant_id string, summoner_name string, champion_name string, position string, "
    "metric string, value double, z_score double"
)


def _by_metric(rows: DataFrame, keep: list[str], columns: dict[str, str]) -> DataFrame:
    """One row for each watched metric of a row that has a position and a value."""
    values = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(c).alias("value")) for name, c in columns.items()])
    each = rows.where(F.col("position") != "").select(*keep, F.inline(values))
    return each.where(F.col("value").isNotNull())


def position_baseline(lake: DataFrame) -> DataFrame:
    """Mean and sample deviation of each metric by position, over clean lake rows counted once.

    Metrics without any spread are left out: no distance can be measured in them.
    """
    history = quality.with_features(quality.distinct_participants(quality.clean(lake)))
    return (
        _by_metric(history, ["position"], METRICS)
        .groupBy("position", "metric")
        .agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("deviation"))
        .where(F.col("deviation") > 0)
    )


def anomalies(live: DataFrame, baseline: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Live values more than ``threshold`` deviations from their position's mean; equal alerts appear once."""
    who = ["match_id", "participant_id", "summoner_name", "champion_name", "position"]
    distance = F.col("value") - F.col("mean")
    return (
        _by_metric(live, who, {name: name for name in METRICS})
        .join(baseline, ["position", "metric"])
        .where(F.abs(distance) > F.lit(float(threshold)) * F.col("deviation"))
        .select(*who, "metric", "value", (distance / F.col("deviation")).alias("z_score"))
        .dropDuplicates()
    )


def stream_alerts(
    spark: SparkSession,
    log_path: str,
    lake: DataFrame,
    out_path: str,
    checkpoint: str,
    threshold: float = 3.0,
    max_per_trigger: int | None = None,
    bootstrap_servers: str | None = None,
) -> StreamingQuery:
    """Raise alerts on the topic as it arrives, against the baseline that ``lake`` gives when the stream first starts.

    The baseline is stored beside the checkpoint.  Scores of one value thus stay equal
    across restarts, and Spark knows the table's size when it chooses how to join.
    """
    stored = f"{checkpoint}/baseline"
    if not sinks.path_exists(spark, f"{stored}/_SUCCESS"):
        position_baseline(lake).write.mode("overwrite").parquet(stored)
    baseline = spark.read.schema("position string, metric string, mean double, deviation double").parquet(stored)
    stream = ingest.topic_stream_df(spark, log_path, max_per_trigger=max_per_trigger, bootstrap_servers=bootstrap_servers)
    alerts = anomalies(flatten.live_rows(stream, topic=None), baseline, threshold)
    return (
        alerts.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", f"{checkpoint}/query")
        .outputMode("append")
        .start()
    )
