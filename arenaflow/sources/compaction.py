"""Rewrite days of the lake as few files, without repeated rows.

Compacted days are partitions of a catalog table.  :func:`whole_lake` takes them from
there, and all other days from the folders that streams land in.  Compaction writes days to a new
folder and adds them to the table only when all of them are complete.  A stop
before that leaves the lake as it was, and a reader sees a day either as it was or as it is
now.  Old files are left for whoever keeps the storage.

Compact days that no stream lands in any more.  Where the table should outlast the session,
the session needs a lasting catalog.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow import schemas
from arenaflow.sources import sinks

DAY = "ingest_date"


def create_table(spark: SparkSession, table: str, path: str) -> None:
    """Create the table of compacted days, empty, at ``path``; nothing happens when it exists."""
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.LAKE_ROW.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({types}) USING parquet PARTITIONED BY ({DAY}) LOCATION '{path}'")


def compacted_days(spark: SparkSession, table: str) -> set[str]:
    """The days in the table, from the catalog alone: one short text for each."""
    return {r["partition"].partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def whole_lake(landed: DataFrame, table: str) -> DataFrame:
    """All lake rows: compacted days from ``table``, the others from ``landed``."""
    spark = landed.sparkSession
    days = [dt.date.fromisoformat(day) for day in compacted_days(spark, table)]
    rest = landed.select(*schemas.LAKE_COLUMNS).where(~F.col(DAY).isin(days))
    return spark.table(table).select(*schemas.LAKE_COLUMNS).union(rest)


def compact_days(spark: SparkSession, lake: DataFrame, table: str, folder: str, days: list[dt.date] | None = None) -> None:
    """Rewrite ``days`` of ``lake`` (all by default) under the new ``folder`` and put them in ``table``.

    Rows that are equal in every column are kept once; all others stay as they are.
    Adaptive execution sizes the files: a small day gets one, a large day several.
    """
    rows = lake if days is None else lake.where(F.col(DAY).isin(days))
    rows.select(*schemas.LAKE_COLUMNS).dropDuplicates().hint("rebalance", DAY).write.partitionBy(DAY).parquet(folder)
    known = compacted_days(spark, table)
    for name in sinks.list_dirs(spark, folder):
        day = name.partition("=")[2]
        partition = f"PARTITION ({DAY} = '{day}')"
        change = f"{partition} SET LOCATION" if day in known else f"ADD {partition} LOCATION"
        spark.sql(f"ALTER TABLE {table} {change} '{folder}/{name}'")
