"""Batch jobs from the lake to the serving tables.

* :func:`match_etl`  - one ingest date: clean, upsert ``player_performance``
  and ``match_summary``.
* :func:`stats_etl`  - one ingest date: clean, add features, upsert
  ``match_participants``, replace the day's ``champion_stats`` and
  ``position_stats`` rows.
* :func:`backfill`   - a range of ingest dates, with the end state of running
  both day jobs date by date, computed in one distributed pass: every
  per-day result is built at once with the ingest date as an extra grouping
  key, and each key keeps the row of its latest date.

Counts of rows read, removed and kept are logged from a footer-only Parquet
count and a count of the cached clean rows: no extra pass over the data.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow import schemas
from arenaflow.operators import quality, stats
from arenaflow.sources import keyed, tables

log = logging.getLogger(__name__)

MATCH_SUMMARY_COLUMNS = schemas.MATCH_SUMMARY.names


@dataclass
class ServingTables:
    """The five serving tables under one root folder."""

    root: str

    @property
    def player_performance(self) -> keyed.KeyedTable:
        return keyed.KeyedTable(f"{self.root}/player_performance", schemas.PLAYER_KEY, schemas.PLAYER_PERFORMANCE, "match_date")

    @property
    def match_summary(self) -> keyed.KeyedTable:
        return keyed.KeyedTable(f"{self.root}/match_summary", ["match_id"], schemas.MATCH_SUMMARY, "match_date")

    @property
    def match_participants(self) -> keyed.KeyedTable:
        return keyed.KeyedTable(
            f"{self.root}/match_participants", schemas.MATCH_PARTICIPANTS_KEY, schemas.MATCH_PARTICIPANTS, "match_date"
        )

    @property
    def champion_stats(self) -> keyed.KeyedTable:
        return keyed.KeyedTable(f"{self.root}/champion_stats", ["champion_name"], schemas.CHAMPION_STATS)

    @property
    def position_stats(self) -> keyed.KeyedTable:
        return keyed.KeyedTable(f"{self.root}/position_stats", ["position"], schemas.POSITION_STATS)


def player_rows(clean_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 17 ``player_performance`` columns; ``match_date`` as yyyy-MM-dd text."""
    return clean_rows.withColumn("match_date", F.date_format("match_date", "yyyy-MM-dd")).select(
        *keep, *schemas.PLAYER_PERFORMANCE_COLUMNS
    )


def _log_counts(day: DataFrame, clean_rows: DataFrame, what: str) -> None:
    """Log rows read, removed and kept.

    Rows read is a Parquet count, answered from file footers; rows kept is
    counted on the cached clean rows.
    """
    read, kept = day.count(), clean_rows.count()
    log.info("%s: read %d rows, removed %d, kept %d", what, read, read - kept, kept)


def match_etl(
    spark: SparkSession, lake: DataFrame, ingest_date: str | dt.date, out: ServingTables, created_at: Column | None = None
) -> None:
    """One ingest date: upsert ``player_performance`` and ``match_summary``.

    The cleaned day is cached once and written twice.  Re-running a date
    leaves both tables unchanged.
    """
    day = tables.lake_day(lake, ingest_date)
    clean_rows = quality.clean(day).persist()
    try:
        _log_counts(day, clean_rows, f"match_etl {ingest_date}")
        merge_matches(spark, clean_rows, out, created_at)
    finally:
        clean_rows.unpersist()


def merge_matches(spark: SparkSession, clean_rows: DataFrame, out: ServingTables, created_at: Column | None = None) -> None:
    """Merge cleaned rows into ``player_performance`` and their team totals into ``match_summary``."""
    out.player_performance.upsert(spark, player_rows(clean_rows))
    out.match_summary.upsert(spark, stats.match_summary(clean_rows, created_at), clock=["created_at"])


def stats_etl(
    spark: SparkSession, lake: DataFrame, ingest_date: str | dt.date, out: ServingTables, created_at: Column | None = None
) -> None:
    """One ingest date: upsert ``match_participants``; replace the day's champion and position rows."""
    day = tables.lake_day(lake, ingest_date)
    features = quality.with_features(quality.clean(day)).persist()
    try:
        _log_counts(day, features, f"stats_etl {ingest_date}")
        out.match_participants.upsert(spark, features)
        now = created_at if created_at is not None else F.current_timestamp()
        champ = stats.champion_stats(features).withColumn("last_updated", now)
        out.champion_stats.upsert(spark, champ, clock=["last_updated"])
        pos = stats.position_stats(features).withColumn("last_updated", now)
        out.position_stats.upsert(spark, pos, clock=["last_updated"])
    finally:
        features.unpersist()


def backfill(
    spark: SparkSession,
    lake: DataFrame,
    first: str | dt.date,
    last: str | dt.date,
    out: ServingTables,
    created_at: Column | None = None,
    cache: bool = False,
) -> None:
    """Serving tables for a range of ingest dates, as if each day were run in date order.

    A day run replaces the rows of the keys it writes, so the end state keeps,
    per key, the row of the latest date that has one.  Running the backfill
    again merges the same rows and leaves the tables unchanged.

    The range can be most of the lake, so by default nothing is cached: each
    table re-scans the lake reading only the columns it needs.  ``cache``
    keeps the cleaned rows instead, for ranges that fit the cluster.
    """
    day = ("ingest_date",)
    clean_rows = quality.clean(tables.lake_days(lake, first, last))
    if cache:
        clean_rows = clean_rows.persist()
    try:
        features = quality.with_features(clean_rows)
        now = created_at if created_at is not None else F.current_timestamp()
        _upsert_latest(spark, out.player_performance, player_rows(clean_rows, day))
        out.match_summary.upsert(
            spark, latest_match_summaries(clean_rows, now), clock=["created_at"], unique=True
        )
        _upsert_latest(spark, out.match_participants, features)
        champ = stats.champion_stats(features, day).withColumn("last_updated", now)
        _upsert_latest(spark, out.champion_stats, champ, ["last_updated"])
        pos = stats.position_stats(features, day).withColumn("last_updated", now)
        _upsert_latest(spark, out.position_stats, pos, ["last_updated"])
    finally:
        clean_rows.unpersist()


def latest_match_summaries(clean_rows: DataFrame, created_at: Column | None = None) -> DataFrame:
    """One summary per match over a range of days: the one of the latest ingest date with clean rows.

    This is the ``match_summary`` table a date-ordered run of the daily jobs
    leaves behind, computed in one aggregate per day and one pick per match.
    """
    daily = stats.match_summary(clean_rows, created_at, ("ingest_date",))
    latest = keyed.one_per_key(daily.select("ingest_date", *MATCH_SUMMARY_COLUMNS), ["match_id"], prefer=["ingest_date"])
    return latest.drop("ingest_date")


def latest_rows(rows: DataFrame, table: keyed.KeyedTable) -> DataFrame:
    """The latest ingest date's row of each key, in the table's columns."""
    return keyed.one_per_key(rows.select("ingest_date", *table.schema.names), table.key, prefer=["ingest_date"]).drop("ingest_date")


def _upsert_latest(spark: SparkSession, table: keyed.KeyedTable, rows: DataFrame, clock: Sequence[str] = ()) -> None:
    table.upsert(spark, latest_rows(rows, table), clock=clock, unique=True)
