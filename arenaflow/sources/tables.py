"""Batch scans of the raw tables with their declared schemas.

A table lives at ``<tables_dir>/<name>.parquet``, which may be one file or a
folder of files (for the lake, ``ingest_date=...`` sub-folders).  Reading with
the declared schema keeps files that disagree in physical types (an int32
column written by one producer, int64 by another) readable as one table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Scan an archived topic log at a path of its own."""
    return spark.read.schema(schemas.TABLES["match_messages"]).parquet(log_path)


def read_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """Scan a lake table (a file, or a folder partitioned by ``ingest_date``) in the declared columns.

    Folders below the date (the landing stream and batch) are left out of the result.
    """
    return spark.read.schema(schemas.LAKE_ROW).parquet(lake_path).select(*schemas.LAKE_COLUMNS)


def lake_day(lake: DataFrame, ingest_date: str | dt.date) -> DataFrame:
    """Rows of one ingest date.

    On a folder partitioned by ``ingest_date`` this prunes to one folder; on a
    single file the predicate is pushed to the Parquet reader's row groups.
    """
    return lake.where(F.col("ingest_date") == F.lit(_as_date(ingest_date)))


def lake_days(lake: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Rows of an inclusive range of ingest dates."""
    return lake.where(F.col("ingest_date").between(F.lit(_as_date(first)), F.lit(_as_date(last))))


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def latest_ingest_date(lake: DataFrame) -> dt.date | None:
    """The newest ingest date present: the default day for the daily jobs.

    One scalar aggregate over a single column; the Parquet footers' statistics
    answer most of it.
    """
    row = lake.agg(F.max("ingest_date").alias("d")).first()
    return None if row is None else row["d"]
