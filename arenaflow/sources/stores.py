"""Write tables to outside stores of any format that Spark knows, and confirm what arrived.

A store is a format name with options, such as a wide-column database, a search index or
a topic, whose connector is on the class path, or plain files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Store:
    """Where rows go: ``options`` for writing, ``read_options`` for reading back where those differ.

    ``declare_schema`` says that the format takes the rows' schema when it is read, as files do.
    """

    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    read_options: dict[str, str] | None = None
    declare_schema: bool = True

    def read(self, like: DataFrame) -> DataFrame:
        reader = like.sparkSession.read.format(self.format)
        if self.declare_schema:
            reader = reader.schema(like.schema)
        return reader.options(**(self.options if self.read_options is None else self.read_options)).load()

    def _count(self, like: DataFrame) -> int:
        """Rows in the store; 0 when it doesn't exist yet."""
        try:
            return self.read(like).count()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0

    def put(self, rows: DataFrame, key: Sequence[str] = ()) -> int:
        """Write ``rows`` and return how many of them the store holds, as found by reading it back.

        A keyed store replaces rows of equal ``key``, so the keys are looked up; else
        the store's growth counts.  Anything that fails on the way is raised.
        """
        before = 0 if key else self._count(rows)
        rows.write.format(self.format).options(**self.options).mode("append").save()
        if key:
            return rows.select(*key).join(self.read(rows).select(*key), list(key), "left_semi").count()
        return self._count(rows) - before


def export(spark: SparkSession, products: dict[str, tuple[DataFrame, Sequence[str]]], stores: dict[str, Store]) -> DataFrame:
    """Write each product, rows and their key, to its store; one row for each with the rows that arrived."""
    written = [(name, stores[name].put(rows, key)) for name, (rows, key) in products.items()]
    return spark.createDataFrame(written, "product string, rows_written long")
