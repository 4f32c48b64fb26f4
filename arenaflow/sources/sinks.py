"""Sinks and working folders.

Working data (stream checkpoints, staged tables, saved models) goes under the
shared folder named by the session's ``spark.checkpoint.dir``, so executors
on any host can read it and a lost executor's work can be recomputed from it.
Each job run takes a fresh sub-folder and never deletes anything it did not
create in the same run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Raises when none is configured: a machine-local default would break on a
    cluster, so the caller must choose one.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("no shared checkpoint folder: set spark.checkpoint.dir for this session")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/arenaflow/{job}-{uuid.uuid4().hex[:12]}"


def _located(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it knows it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that holds it."""
    fs, hadoop_path = _located(spark, path)
    return bool(fs.exists(hadoop_path))


def any_matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder fits a path pattern."""
    fs, hadoop_pattern = _located(spark, pattern)
    return len(fs.globStatus(hadoop_pattern) or []) > 0


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file rather than a folder of files."""
    fs, hadoop_path = _located(spark, path)
    return bool(fs.getFileStatus(hadoop_path).isFile())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file as a marker."""
    fs, hadoop_path = _located(spark, path)
    fs.create(hadoop_path).close()


def remove(spark: SparkSession, path: str) -> None:
    """Delete a working folder; only for folders that the same run has made."""
    fs, hadoop_path = _located(spark, path)
    fs.delete(hadoop_path, True)


def set_file_times(spark: SparkSession, folder: str, millis: Callable[[str], int]) -> None:
    """Give every file in ``folder`` the modification time that ``millis`` finds for its name."""
    fs, hadoop_path = _located(spark, folder)
    for status in fs.listStatus(hadoop_path):
        fs.setTimes(status.getPath(), millis(status.getPath().getName()), -1)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (a listing, no data read); empty when absent."""
    if not path_exists(spark, path):
        return []
    fs, hadoop_path = _located(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(hadoop_path) if st.isDirectory()]


def write_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Write ``df``, replacing only the partitions it holds.

    Dynamic partition overwrite makes a rewrite of the same partitions (a
    replayed micro-batch, a re-run day) replace them instead of adding copies.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def publish_json(records: DataFrame, key: Column | None = None) -> DataFrame:
    """Each record as one UTF-8 JSON message, null fields kept.

    Returns ``(key, value)`` rows ready for ``write.format("kafka")`` or a
    text sink.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in records.columns]), {"ignoreNullFields": "false"})
    k = key if key is not None else F.lit(None).cast("string")
    return records.select(k.alias("key"), F.encode(value, "UTF-8").alias("value"))
