"""Operational reports over the topic log, consumer commits and crawler fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.functions import metrics as M
from arenaflow.operators import flatten


def latest_commits(commits: DataFrame, group_id: str | None = None) -> DataFrame:
    """The latest commit per (group, topic, partition): greatest commit time, ties to the greater offset.

    A later rewind to a smaller offset counts.  ``max_by`` over a struct keeps
    this a partial aggregate: one row per key and task crosses the shuffle.
    """
    rows = commits if group_id is None else commits.where(F.col("group_id") == F.lit(group_id))
    latest = F.max_by(F.col("committed_offset"), F.struct("committed_at", "committed_offset"))
    return rows.groupBy("group_id", "topic", "partition").agg(latest.alias("committed_offset"))


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Per consumer group and partition: committed position, log end and unread messages."""
    ends = messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end_offset"))
    return (
        latest_commits(commits)
        .join(ends, ["topic", "partition"], "left")
        .select(
            "group_id", "topic", "partition", "committed_offset", "log_end_offset",
            (F.col("log_end_offset") - F.col("committed_offset")).alias("lag"),
        )
    )


def arrival_lag_report(messages: DataFrame, topic: str = flatten.MAIN_TOPIC) -> DataFrame:
    """Per UTC day of play: messages, deliveries over 10 minutes late, worst and mean delay.

    Delay is broker time minus match end (creation + duration), in seconds.
    Only messages that give live rows and carry both times count, the first one within the
    years 1 to 9999; every delivery counts.
    """
    parsed = flatten.parse_matches(flatten.topic_messages(messages, topic))
    info = F.col("match")["info"]
    usable = parsed.where(
        (F.coalesce(F.size(info["participants"]), F.lit(0)) > 0)
        & M.event_time(info["gameCreation"]).isNotNull()
        & info["gameDuration"].isNotNull()
    )
    end_us = F.unix_micros(M.event_time(info["gameCreation"])) + info["gameDuration"].cast("long") * F.lit(1_000_000)
    delay_us = F.unix_micros(F.col("timestamp")) - end_us
    rows = usable.select(M.utc_date(info["gameCreation"]).alias("play_date"), delay_us.alias("delay_us"))
    # Delays are summed exactly in microseconds, so the mean does not depend on summation order.
    return rows.groupBy("play_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("delay_us") > 600_000_000).alias("late_10m"),
        F.floor(F.max("delay_us") / F.lit(1_000_000)).cast("long").alias("max_delay_s"),
        (F.sum(F.col("delay_us").cast("decimal(20,0)")).cast("double") / F.count(F.lit(1)) / F.lit(1_000_000.0)).alias("mean_delay_s"),
    )


def crawler_fetch_stats(responses: DataFrame) -> DataFrame:
    """Per region and HTTP status: fetches, distinct matches, fetches with a body."""
    return responses.groupBy("region", "http_status").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("match_id").alias("matches"),
        F.count(F.col("body")).alias("with_body"),
    )


def unpublished_matches(responses: DataFrame, published: DataFrame) -> DataFrame:
    """Successfully fetched matches not yet published: earliest fetch time and fetch count.

    The published ids grow with the data, so the anti join is left to the
    planner; adaptive execution broadcasts that side only when its measured
    size is under the broadcast threshold.
    """
    ok = responses.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    fetched = ok.groupBy("match_id").agg(F.min("fetched_at").alias("fetched_at"), F.count(F.lit(1)).alias("fetches"))
    return fetched.join(published.select("match_id"), "match_id", "left_anti")
