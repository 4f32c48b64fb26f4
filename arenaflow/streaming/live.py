"""Streaming jobs on the live path: documents, de-duplication, running counts, scoring.

Each job reads the match topic as a stream, applies the same DataFrame
functions as the batch jobs, and writes through a sink that is exactly-once
with its checkpoint: the Parquet file sink (committed files are listed in the
sink's own log, so readers never see a half-written batch) or
``foreachBatch`` writes keyed by the batch id.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arenaflow.functions import metrics as M
from arenaflow.operators import flatten
from arenaflow.plans import models
from arenaflow.sources import sinks
from arenaflow.streaming import ingest


def _file_sink(df: DataFrame, out_path: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    if every:
        writer = writer.trigger(processingTime=every)
    return writer.outputMode("append").start()


def live_documents(
    spark: SparkSession,
    log_path: str,
    out_path: str,
    checkpoint: str,
    max_per_trigger: int | None = None,
    every: str | None = None,
    bootstrap_servers: str | None = None,
) -> StreamingQuery:
    """Index the topic as live documents (20 fields plus ``@timestamp``).

    Documents carry no id, so a re-delivered message adds its rows again, as
    the dashboards expect.  The file sink commits each batch exactly once.
    ``max_per_trigger`` caps a micro-batch and ``every`` (such as ``"30 seconds"``)
    sets the trigger interval; together they bound the load per batch.
    """
    stream = ingest.topic_stream_df(
        spark, log_path, max_per_trigger=max_per_trigger, bootstrap_servers=bootstrap_servers
    )
    docs = flatten.live_rows(stream, topic=None)
    return _file_sink(docs, out_path, f"{checkpoint}/query", every)


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Each match once, however often it is delivered: match id, kept delivery, participant count.

    Only messages that give live rows and carry a match id count.  Without a
    watermark the de-duplication state keeps every match id seen, in the
    checkpoint, so a copy delivered hours later or after a restart is still
    dropped; pass the stream through ``withWatermark`` and
    ``dropDuplicatesWithinWatermark`` instead to bound the state when copies
    are known to arrive within a horizon.
    """
    parsed = flatten.parse_matches(messages)
    roster = F.size(F.col("match")["info"]["participants"])
    return (
        parsed.select(
            F.col("match")["metadata"]["matchId"].alias("match_id"),
            "partition",
            "offset",
            roster.alias("participants"),
        )
        .where(F.col("match_id").isNotNull() & (F.coalesce(F.col("participants"), F.lit(0)) > 0))
        .dropDuplicates(["match_id"])
    )


def stream_dedup(
    spark: SparkSession, log_path: str, out_path: str, checkpoint: str, bootstrap_servers: str | None = None
) -> StreamingQuery:
    """Emit each match of the topic once, keeping the seen ids in the checkpoint."""
    stream = ingest.topic_stream_df(spark, log_path, bootstrap_servers=bootstrap_servers)
    return _file_sink(first_deliveries(stream), out_path, f"{checkpoint}/query")


def champion_counts(live: DataFrame) -> DataFrame:
    """Picks, wins and win rate per champion (null is one group); a null result is a loss."""
    return live.groupBy("champion_name").agg(
        F.count(F.lit(1)).alias("picks"), F.count_if(F.col("win")).alias("wins")
    ).withColumn("win_rate", M.pct(F.col("wins"), F.col("picks")))


def stream_champion_counts(
    spark: SparkSession, log_path: str, out_path: str, checkpoint: str, max_per_trigger: int | None = None,
    bootstrap_servers: str | None = None,
) -> StreamingQuery:
    """Keep running per-champion counts; each batch writes the full state under its batch id.

    The aggregation state lives in the checkpoint, so a restart continues the
    counts.  The result table is small (one row per champion); the latest
    batch id holds the current figures.
    """
    stream = ingest.topic_stream_df(
        spark, log_path, max_per_trigger=max_per_trigger, bootstrap_servers=bootstrap_servers
    )
    counts = champion_counts(flatten.live_rows(stream, topic=None))

    tag = ingest.stream_tag(checkpoint)

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumns({"stream": F.lit(tag), "batch_id": F.lit(batch_id).cast("long")})
        sinks.write_partitions(out, out_path, ["stream", "batch_id"])

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(snapshot)
        .option("checkpointLocation", f"{checkpoint}/query")
        .start()
    )


def latest_snapshot(spark: SparkSession, out_path: str) -> DataFrame:
    """The rows of the newest batch written by :func:`stream_champion_counts`."""
    snaps = spark.read.parquet(out_path)
    newest = snaps.agg(F.max("batch_id")).scalar()
    return snaps.where(F.col("batch_id") == newest).drop("batch_id", "stream")


def score_documents(model: PipelineModel, live: DataFrame) -> DataFrame:
    """Score live documents with the logistic win model; rows missing a feature get null scores."""
    scored = models.win_probability(model, live)
    p = F.col("win_probability")
    return scored.select(
        "match_id", "participant_id", "summoner_name", "win", *models.BASE_FEATURES, p.alias("win_probability"),
        F.when(models.predicted_win(p), F.lit("WIN")).when(p.isNotNull(), F.lit("LOSS")).alias("prediction"),
    )


def stream_predict(
    spark: SparkSession, log_path: str, model_path: str, out_path: str, checkpoint: str,
    bootstrap_servers: str | None = None,
) -> StreamingQuery:
    """Score every live document with the saved model as the stream arrives."""
    model = models.load_model(model_path)
    stream = ingest.topic_stream_df(spark, log_path, bootstrap_servers=bootstrap_servers)
    return _file_sink(score_documents(model, flatten.live_rows(stream, topic=None)), out_path, f"{checkpoint}/query")


# --------------------------------------------------------------------------
# Event-time windows
# --------------------------------------------------------------------------


def windowed_champion_stats(
    live: DataFrame,
    window: str = "5 minutes",
    slide: str | None = None,
    watermark: str | None = None,
) -> DataFrame:
    """Per event-time window and champion: games, wins, win rate, mean kills, deaths, assists, gold, damage.

    Event time is the match creation epoch (ms above 1e12, else seconds).
    Windows start at multiples of ``slide`` (or ``window``) since the epoch.
    On a stream, ``watermark`` bounds the state: windows close once event time
    passes their end by that much, and later rows for them are dropped.
    Without it, every row counts however late it is.
    """
    rows = live.withColumn("event_time", M.event_time("timestamp")).where(F.col("event_time").isNotNull())
    if watermark:
        rows = rows.withWatermark("event_time", watermark)
    w = F.window("event_time", window, slide) if slide else F.window("event_time", window)
    out = rows.groupBy(w.alias("w"), "champion_name").agg(
        F.count(F.lit(1)).alias("total_matches"),
        F.count_if(F.col("win")).alias("total_wins"),
        M.exact_mean_int("kills").alias("avg_kills"),
        M.exact_mean_int("deaths").alias("avg_deaths"),
        M.exact_mean_int("assists").alias("avg_assists"),
        M.exact_mean_int("gold_earned").alias("avg_gold"),
        M.exact_mean_int("total_damage_dealt").alias("avg_damage"),
    )
    return out.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "champion_name",
        "total_matches",
        "total_wins",
        M.pct(F.col("total_wins"), F.col("total_matches")).alias("win_rate"),
        "avg_kills", "avg_deaths", "avg_assists", "avg_gold", "avg_damage",
    )
