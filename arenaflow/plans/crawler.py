"""Crawler ingestion: stored API responses to published flat records.

Each match is published once: matches already in the published-id table are
skipped, each remaining match is taken from its earliest successful fetch,
its records are written as JSON messages, and its id is recorded as
published.  Re-running publishes nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow import schemas
from arenaflow.operators import flatten
from arenaflow.sources import sinks


def first_fetches(responses: DataFrame) -> DataFrame:
    """The earliest successful fetch of each match whose body is a match object with an ``info`` object.

    A match is known by the id in its body; of fetches at the same time, the one
    with the smallest body counts.  ``min_by`` is a partial aggregate, so a match fetched many times costs one
    row per task before the shuffle.
    """
    parsed = flatten.parse_matches(
        responses.where(F.col("http_status") == 200).withColumn("value", F.col("body")), schemas.MATCH
    )
    usable = parsed.where(F.col("match")["info"].isNotNull())
    body_id = F.col("match")["metadata"]["matchId"]
    return usable.groupBy(body_id.alias("match_id")).agg(F.min_by("match", F.struct("fetched_at", "body")).alias("match"))


def unpublished_records(responses: DataFrame, published: DataFrame, run_time=None) -> DataFrame:
    """Flat records of fetched matches whose id has not been published."""
    fetched = first_fetches(responses)
    fresh = fetched.join(
        published.select(F.col("match_id").alias("_published")),
        fetched["match"]["metadata"]["matchId"] == F.col("_published"),
        "left_anti",
    )
    return flatten.api_rows(fresh, run_time)


def _ids(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Distinct values of one column of what was written at ``path``; none when nothing was."""
    if not sinks.path_exists(spark, path):
        return spark.createDataFrame([], "match_id string")
    return spark.read.schema(f"{column} string").parquet(path).select(F.col(column).alias("match_id")).distinct()


def ingest_responses(
    spark: SparkSession, responses: DataFrame, published: DataFrame, topic_path: str, published_path: str
) -> DataFrame:
    """Publish each new record once as a JSON message and record the published match ids.

    Besides ``published``, the matches of all messages at ``topic_path`` count as
    published.  A run that stops after it wrote its messages therefore publishes nothing
    twice when it is started again, and the ids it couldn't record are recorded then.
    """
    sent = _ids(spark, topic_path, "key")
    records = unpublished_records(responses, published.select("match_id").union(sent), F.current_timestamp())
    staged = sinks.new_run_dir(spark, "crawler-records")
    records.write.parquet(staged)
    written = spark.read.schema(records.schema).parquet(staged).select(*flatten.API_COLUMNS)
    sinks.publish_json(written, F.col("match_id")).write.mode("append").parquet(topic_path)
    unrecorded = _ids(spark, topic_path, "key").join(_ids(spark, published_path, "match_id"), "match_id", "left_anti")
    unrecorded.withColumn("published_at", F.current_timestamp()).write.mode("append").parquet(published_path)
    return written
