"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.sources.sinks import new_run_dir
from arenaflow.sources.tables import table_path

#: Characters that separate words, as a character class for Java regular expressions.
WORD_BREAKS = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table with the schema its files declare."""
    return spark.read.parquet(table_path(tables_dir, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder that all machines share, and read back.

    What follows reads the files, so a lost executor never repeats the work before.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The text, null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def as_bytes(texts: Sequence[str | None]) -> list[bytes]:
    """UTF-8 of each text, null as empty.

    ``bytes.split()`` then gives words (it breaks at the ASCII white space of
    :data:`WORD_BREAKS` only) and ``bytes.lower()`` lower-cases A-Z only.
    """
    return [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]


def portions(sizes: Sequence[int], limit: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Cut a run of items into consecutive ranges of about ``limit`` in total size.

    Vectorised steps then work on a few megabytes at a time, however long the
    batch; one item larger than the limit gets a range of its own.
    """
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


class Remembered(dict):
    """Results of ``compute`` by word, for use with ``map(remembered.__getitem__, words)``.

    At most twice ``limit`` results are held: when it is reached, those not used
    since the last time are forgotten.
    """

    def __init__(self, compute: Callable[[str], bytes | None], limit: int = 300_000):
        super().__init__()
        self._compute, self._limit = compute, limit
        self._older: dict[str, bytes | None] = {}

    def __missing__(self, word: str) -> bytes | None:
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
        value = self[word] = self._older[word] if word in self._older else self._compute(word)
        return value


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int, label: str = "quality") -> DataFrame:
    """Texts of at most ``per_class`` labelled documents of each class, as ``(label, text)``.

    The rows with the smallest hash of their id are taken, so the sample is the
    same at every run and partitioning.  Its size is bounded, so it is broadcast.
    """
    ids = None
    for value in (0, 1):
        one = (
            labels.where(F.col(label) == value)
            .select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_label"))
            .orderBy(F.xxhash64("_id"), "_id")
            .limit(per_class)
        )
        ids = one if ids is None else ids.union(one)
    chosen = docs.select(F.col("doc_id").alias("_id"), whole_text().alias("text"))
    return chosen.join(F.broadcast(ids), "_id").select(F.col("_label").alias("label"), "text")


#: Classes of bytes counted by :func:`line_shapes`; every byte over 127 counts as a lower-case letter.
BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": bytes([*range(97, 123), *range(128, 256)]),
    "digit": b"0123456789",
    "symbol": b"#*$%&|<>",
    "stop": b".,;:?",
    "shout": b"!",
}


def _indicator(chars: bytes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[np.frombuffer(chars, np.uint8)] = 1
    return table


_TABLES = [_indicator(chars) for chars in BYTE_CLASSES.values()]
_SPACE = _indicator(b" \t\n\r\x0b\x0c")


def line_shapes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per line of all texts: counts of each byte class, and the number of words; then the lines of each text."""
    joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(joined == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    counts = np.stack([np.add.reduceat(t[joined], starts, dtype=np.int32) for t in _TABLES], axis=1)
    space = _SPACE[joined]
    first = (space == 0) & (np.concatenate([[1], space[:-1]]) == 1)
    words = np.add.reduceat(first, starts, dtype=np.int32)
    lines = np.fromiter((t.count(b"\n") + 1 for t in texts), np.int64, len(texts))
    return counts, words, lines
