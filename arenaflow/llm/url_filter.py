"""Allow and block web pages by rules on hosts and paths, looked up in a sorted array of digests.

A rule is a host and the start of a path, such as ``example.com/en/``; it fits
the host itself and every host below it.  The rules are stored in one file: their
64-bit xxHash digests in ascending order, then the rules themselves.  Spark hands
that file to every executor, where tasks map it into memory instead of loading
it, so a long list costs disk space and no heap.  For each URL the host's suffixes
and the path's starts are digested and searched for together, by vectorised binary search.
Equal digests are only candidates: the stored text decides, so a collision never
changes a verdict.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm import texts
from arenaflow.sources import sinks

ALLOW, BLOCK = "allow", "block"

#: Pages of these sites are judged: what a rule says of a place holds below it until a longer one says otherwise.
RULES = [
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleFile:
    """Rules in a file, mapped into memory.

    The file holds five counts and then arrays: digests in ascending order, where each
    rule's text ends, whether it blocks, the lengths that rules' paths have, and all texts.
    """

    def __init__(self, name: str):
        data = np.memmap(name, np.uint8, "r")
        n, lengths, size = data[:24].view(np.int64).tolist()
        cuts = np.cumsum([24, 8 * n, 8 * n, 8 * lengths, n, size])
        part = [data[a:b] for a, b in zip(cuts, cuts[1:])]
        self.digests, self.ends, self.lengths = part[0].view(np.uint64), part[1].view(np.int64), part[2].view(np.int64)
        self.blocks, self.text = part[3], part[4]

    @staticmethod
    def pack(rules: Iterable[tuple[str, str]]) -> bytes:
        """The file's content; of a rule given twice the last verdict counts."""
        known = {rule.encode(): verdict == BLOCK for verdict, rule in rules}
        order = sorted((xxhash.xxh64_intdigest(rule), rule) for rule in known)
        lengths = np.unique(np.array([len(rule) - rule.index(b"/") for rule in known], np.int64))
        text = b"".join(rule for _, rule in order)
        return b"".join(
            [
                np.array([len(order), len(lengths), len(text)], np.int64).tobytes(),
                np.array([digest for digest, _ in order], np.uint64).tobytes(),
                np.cumsum([len(rule) for _, rule in order], dtype=np.int64).tobytes(),
                lengths.tobytes(),
                np.array([known[rule] for _, rule in order], np.uint8).tobytes(),
                text,
            ]
        )

    def rule(self, i: int) -> bytes:
        return self.text[self.ends[i - 1] if i else 0 : self.ends[i]].tobytes()

    def find(self, keys: list[bytes]) -> np.ndarray:
        """The number of the rule that equals each key, or -1."""
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        at = np.searchsorted(self.digests, wanted)
        found = np.full(len(keys), -1)
        hits = np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == wanted) if len(self.digests) else []
        for k in hits:
            i = at[k]
            while i < len(self.digests) and self.digests[i] == wanted[k] and found[k] < 0:
                if self.rule(i) == keys[k]:
                    found[k] = i
                i += 1
        return found

    def longest(self, hosts: list[bytes], paths: list[bytes]) -> list[int]:
        """The number of the longest rule that fits each host and path, or -1; of equally long ones, that of the longest host."""
        keys, owner = [], []
        for row, (name, place) in enumerate(zip(hosts, paths)):
            starts = [place[:n] for n in self.lengths.tolist() if n <= len(place)]
            while starts and name:
                keys += [name + start for start in starts]
                owner += [row] * len(starts)
                name = name.partition(b".")[2]
        best = [-1] * len(hosts)
        found = self.find(keys)
        for k in np.flatnonzero(found >= 0).tolist():
            row = owner[k]
            if best[row] < 0 or len(keys[k]) > len(self.rule(best[row])):
                best[row] = int(found[k])
        return best


@lru_cache(maxsize=4)
def _mapped(name: str) -> RuleFile:
    return RuleFile(SparkFiles.get(name))


def publish(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> str:
    """Write the rules to the shared folder and have Spark hand the file to every executor, later ones included.

    The list is given by the caller and doesn't grow with the pages.  It is put
    together on the driver: about 40 bytes for each rule and its text.
    """
    name = f"url-rules-{uuid.uuid4().hex}"
    target = f"{sinks.new_run_dir(spark, 'url-filter')}/{name}"
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    out = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(where)
    try:
        content = RuleFile.pack(rules)
        for start in range(0, len(content), 1 << 24):
            out.write(bytearray(content[start : start + (1 << 24)]))
    finally:
        out.close()
    spark.sparkContext.addFile(where.toString())
    return os.path.basename(name)


def judge(pages: DataFrame, rules: Iterable[tuple[str, str]] = RULES, otherwise: str = ALLOW) -> DataFrame:
    """Host, path, rule and verdict of every page of ``pages`` (``page_id``, ``url``).

    The longest rule that fits decides; without one, ``rule`` is null and the
    verdict is ``otherwise``.  A null URL, or one without ``://``, has an empty host
    and path, which no rule fits; nor does any rule fit a URL without a path.
    Repeated rows are judged each; other columns are left out.
    """
    name = publish(pages.sparkSession, rules)

    @F.pandas_udf("rule string, block boolean")
    def lookup(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        known = _mapped(name)
        for hosts, paths in batches:
            best = known.longest([h.encode() for h in hosts], [p.encode() for p in paths])
            yield pd.DataFrame(
                {
                    "rule": pd.Series([known.rule(i).decode() if i >= 0 else None for i in best], dtype=object),
                    "block": pd.Series([bool(known.blocks[i]) if i >= 0 else None for i in best], dtype=object),
                }
            )

    parts = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    found = parts.withColumn("found", lookup("host", "path"))
    verdict = F.when(F.col("found.block"), BLOCK).when(~F.col("found.block"), ALLOW).otherwise(otherwise)
    return found.select("page_id", "host", "path", "found.rule", verdict.alias("verdict"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with the rule that decides on it and its verdict."""
    return judge(texts.read(spark, tables_dir, "pages"))
