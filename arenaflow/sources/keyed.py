"""Keyed serving tables: Parquet with one row per key, kept in a folder for each day.

An upsert merges new rows by key with the stored rows of the days they belong to,
and replaces those days by dynamic partition overwrite; all other days stay
as they are.  A key keeps the day under which it was first stored, so a
corrected date never leaves an old row behind in another folder.

The merged days are first written beside the table.  If a run stops while it
replaces days, the next upsert begins by replacing them again, so no stored row is lost.
A table has one writer at a time.

Merging takes one row per key from the new rows by an explicit total order
(the greatest row), so merging the same rows again always picks the same
survivor and leaves the table unchanged.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow.sources import sinks

#: The folder column: the day under which a key was first stored.
STORED_DAY = "stored_day"


def one_per_key(rows: DataFrame, key: Sequence[str], prefer: Sequence[str] = ()) -> DataFrame:
    """One row per key: the greatest by (``prefer`` columns, then all other columns).

    ``max`` over a struct is an ordinary aggregate, so it combines partially
    before the shuffle and a repeated key costs one row per task.
    """
    key = list(key)
    others = [c for c in rows.columns if c not in key]
    order = list(prefer) + [c for c in others if c not in prefer]
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    return rows.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}").alias(c) for c in others]).select(
        *rows.columns
    )


@dataclass
class KeyedTable:
    """A Parquet table with one row per ``key``, in folders by the ``day`` column (one folder without it)."""

    path: str
    key: Sequence[str]
    schema: T.StructType
    day: str | None = None

    def exists(self, spark: SparkSession) -> bool:
        return sinks.path_exists(spark, self.path)

    def _stored(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(STORED_DAY, T.StringType())])
        if not self.exists(spark):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table's rows; none when nothing was stored yet."""
        return self._stored(spark).drop(STORED_DAY)

    def upsert(
        self, spark: SparkSession, rows: DataFrame, prefer: Sequence[str] = (), clock: Sequence[str] = (), unique: bool = False
    ) -> None:
        """Merge ``rows`` by key: their keys take the new row, all other rows stay.

        A new row equal to the stored one in every column but the ``clock``
        columns (write times) changes nothing, and a day without changes isn't
        written.  ``unique`` says ``rows`` already hold one row per key, which saves a shuffle.
        """
        self._finish_last_merge(spark)
        columns = self.schema.names
        new = rows.select(*columns) if unique else one_per_key(rows.select(*columns), self.key, prefer)
        day = F.coalesce(F.col(self.day).cast("string"), F.lit("none")) if self.day else F.lit("all")
        new = new.select(F.struct(*columns).alias("new"), day.alias("_day"))
        if not self.exists(spark):
            self._replace_days(new.select("new.*", F.col("_day").alias(STORED_DAY)).hint("rebalance", STORED_DAY))
            return

        merge = f"{self.path}-merges/{time.time_ns()}"
        stored = self._stored(spark)
        # The day of each known key: a scan of the key columns alone.
        homes = stored.select(*[F.col(k).alias(f"_{k}") for k in self.key], F.col(STORED_DAY).alias("_home"))
        same_key = self._same_key(lambda k: F.col(f"new.{k}"), lambda k: F.col(f"_{k}"))
        new.join(homes, same_key, "left").select("new", F.coalesce("_home", "_day").alias("_day")).write.parquet(f"{merge}/new")
        new = spark.read.schema(T.StructType().add("new", self.schema).add("_day", "string")).parquet(f"{merge}/new")
        days = self._days(new, "_day")

        old = stored.where(F.col(STORED_DAY).isin(days)).select(F.struct(*columns).alias("old"), STORED_DAY)
        same_key = self._same_key(lambda k: F.col(f"new.{k}"), lambda k: F.col(f"old.{k}"))
        content = [c for c in columns if c not in clock]
        side = lambda name: F.struct(*[F.col(f"{name}.{c}") for c in content])
        changed = F.col("new").isNotNull() & (F.col("old").isNull() | ~side("new").eqNullSafe(side("old")))
        merged = old.join(new, same_key & (F.col(STORED_DAY) == F.col("_day")), "full_outer").select(
            F.when(changed, F.col("new")).otherwise(F.col("old")).alias("row"),
            F.coalesce(STORED_DAY, "_day").alias(STORED_DAY),
            changed.alias("changed"),
        )
        # Each day's files get their final size here and are then taken over as they are.
        merged.hint("rebalance", STORED_DAY).write.partitionBy(STORED_DAY).parquet(f"{merge}/rows")
        self._apply(spark, merge)
        sinks.remove(spark, merge)

    def _same_key(self, left, right) -> Column:
        same = F.lit(True)
        for k in self.key:
            same = same & left(k).eqNullSafe(right(k))
        return same

    @staticmethod
    def _days(rows: DataFrame, column: str) -> list[str]:
        """The distinct days of ``rows``: one short text for each."""
        return [r[0] for r in rows.select(column).distinct().collect()]

    def _replace_days(self, rows: DataFrame) -> None:
        sinks.write_partitions(rows, self.path, [STORED_DAY])

    def _apply(self, spark: SparkSession, merge: str) -> None:
        """Replace the days that a merge changed by its rows."""
        schema = T.StructType().add("row", self.schema).add("changed", "boolean").add(STORED_DAY, "string")
        merged = spark.read.schema(schema).parquet(f"{merge}/rows")
        days = self._days(merged.where("changed"), STORED_DAY)
        if days:
            self._replace_days(merged.where(F.col(STORED_DAY).isin(days)).select("row.*", STORED_DAY))
        sinks.touch(spark, f"{merge}/applied")

    def _finish_last_merge(self, spark: SparkSession) -> None:
        """Apply a merge that was written whole but whose run stopped before all its days were replaced."""
        for name in sorted(sinks.list_dirs(spark, f"{self.path}-merges"))[-1:]:
            merge = f"{self.path}-merges/{name}"
            if sinks.path_exists(spark, f"{merge}/rows/_SUCCESS") and not sinks.path_exists(spark, f"{merge}/applied"):
                self._apply(spark, merge)
