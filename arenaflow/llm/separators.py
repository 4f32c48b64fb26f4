"""Documents of flat token files, found by their end-of-document identifiers.

The files hold nothing but token ids of a fixed width, without an index.  They
are read in blocks by many tasks; each searches its block for the identifier in
one vectorised comparison.  A prefix scan over the blocks' summaries then tells
where the document begins that a block's first separator ends, and its number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 2_000_000


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path that Spark names, and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def token_blocks(spark: SparkSession, folder: str, width: int, block: int) -> DataFrame:
    """Every file of ``folder`` cut into blocks of at most ``block`` tokens: ``file``, ``number``, ``first``, ``size``.

    Only names and lengths are read.  A file's length must be a multiple of ``width``.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length")
    tokens = F.call_function("div", F.col("length"), F.lit(width))
    last = F.call_function("div", F.greatest(tokens - 1, F.lit(0)), F.lit(block))
    whole = F.when(F.col("length") % width == 0, tokens).otherwise(F.raise_error(F.lit("a token is cut off at the end of a file")))
    cut = files.select(F.col("path").alias("file"), whole.alias("tokens"), F.explode(F.sequence(F.lit(0), last)).alias("number"))
    first = F.col("number") * block
    return cut.select("file", "number", first.alias("first"), F.least(F.lit(block), F.col("tokens") - first).alias("size"))


def find_documents(
    spark: SparkSession, folder: str, end_id: int, dtype: str = "<u2", block: int = BLOCK_TOKENS
) -> DataFrame:
    """Every document in the token files of ``folder``.

    Returns ``file``, ``ordinal`` (from 0 in its file), ``start``, ``n_tokens``
    (without the identifier) and ``ended``, which is false for tokens after a
    file's last identifier.  Two identifiers in a row enclose an empty document;
    an empty file has none.
    """
    kind = np.dtype(dtype)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, number, first, size in zip(*(c.to_pylist() for c in batch.columns)):
                system, path = file_system(file)
                with system.open_input_file(path) as source:
                    source.seek(first * kind.itemsize)
                    tokens = np.frombuffer(source.read(size * kind.itemsize), kind)
                ends = first + np.flatnonzero(tokens == end_id)
                columns = ([file], [number], [first + size], [ends])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["file", "number", "stop", "ends"])

    blocks = token_blocks(spark, folder, kind.itemsize, block)
    dealt = blocks.repartition(max(1, blocks.count()), "file", "number")
    found = dealt.mapInArrow(search, "file string, number long, stop long, ends array<long>")
    before = Window.partitionBy("file").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    final = F.lead("number").over(Window.partitionBy("file").orderBy("number")).isNull()
    last_end = F.when(F.size("ends") > 0, F.element_at("ends", -1))
    stitched = found.select(
        "file",
        "stop",
        "ends",
        final.alias("final"),
        (F.coalesce(F.max(last_end).over(before), F.lit(-1)) + 1).alias("start"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("ordinal"),
    )
    starts = F.concat(F.array("start"), F.transform("ends", lambda e: e + 1))
    open_end = F.when(F.col("final") & (F.element_at(starts, -1) < F.col("stop")), F.array("stop")).otherwise(F.array().cast("array<long>"))
    documents = stitched.select(
        "file", "ordinal", F.size("ends").alias("n"), starts.alias("starts"), F.posexplode(F.concat("ends", open_end)).alias("k", "end")
    )
    start = F.get("starts", F.col("k"))
    return documents.select(
        "file",
        (F.col("ordinal") + F.col("k")).alias("ordinal"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        (F.col("k") < F.col("n")).alias("ended"),
    )
