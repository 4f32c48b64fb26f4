"""Packing by power-of-two lengths.

Every document is cut into pieces whose lengths are powers of two: as many of
the longest length as fit, then one for each binary digit of the rest.  Pieces
of equal length form a bucket and are training sequences as they stand, so no
sequence needs padding and none holds tokens of two documents.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm import texts

LONGEST = 2048
END_ID = 1

SCHEMA = "doc_id long, start long, length long, tokens binary, doc_tokens long"

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in order, as characters from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizer:
    """Token ids of whole texts, as little-endian unsigned 32-bit integers.

    A word with one space before it is always merged on its own, so its ids are
    looked up once and remembered.  ``path`` is a byte-level BPE vocabulary in
    the JSON format of the ``tokenizers`` library; ids equal that library's.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte_of = _byte_of()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._words = texts.Remembered(self._after_space, 50_000)
        self._line_starts = texts.Remembered(lambda word: self.ids("\n") + self.ids(word), 10_000)

    def ids(self, text: str) -> bytes:
        return array("I", self._encoding.encode(text, allowed_special="all")).tobytes()

    def _after_space(self, word: str) -> bytes | None:
        """None where the space before ``word`` or after it may merge with other white space."""
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        first, *more = word.split("\n")
        if more and not any(not part or part[0].isspace() or part[-1].isspace() for part in (first, *more)):
            return b"".join([self._words[first], *map(self._line_starts.__getitem__, more)])
        return self.ids(" " + word)

    def __call__(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if first and not first[-1].isspace():
            units = [*map(self._words.__getitem__, rest)]
            if None not in units:
                return b"".join([self.ids(first), *units])
        return self.ids(text)


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    return Tokenizer(path)


def piece_lengths(n: int, longest: int = LONGEST) -> list[int]:
    """Cut ``n`` tokens into powers of two of at most ``longest``, the longest first."""
    whole, rest = divmod(n, longest)
    return [longest] * whole + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def cut(docs: DataFrame, tokenizer_path: str, longest: int = LONGEST, end_id: int = END_ID) -> DataFrame:
    """Token pieces of every document (``doc_id``, ``text``), each a sequence of its own.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers; every
    document ends with ``end_id``, so an empty or null text is one piece of one
    token.  Repeated rows are documents of their own.  ``sequence_id`` is unique,
    and ``length`` names the bucket.  ``longest`` must be a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest length must be a power of two")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(tokenizer_path)
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            ids, docs_of = batch.column(0).to_pylist(), batch.column(1)
            for start, stop in texts.portions([len(t.as_py() or "") for t in docs_of]):
                out = []
                for doc_id, text in zip(ids[start:stop], docs_of[start:stop].to_pylist()):
                    tokens, at = encode(text) + end, 0
                    for length in piece_lengths(len(tokens) // 4, longest):
                        out.append((doc_id, at, length, tokens[4 * at : 4 * (at + length)], len(tokens) // 4))
                        at += length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()))],
                    ["doc_id", "start", "length", "tokens", "doc_tokens"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), texts.whole_text()).mapInArrow(pieces, SCHEMA)
    return rows.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its tokens.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and defaults to ``TOKENIZER_DIR``.
    """
    return piece_digests(texts.read(spark, tables_dir, "documents"), tokenizer_dir)


def piece_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of ``docs`` with the CRC-32 of their tokens in place of the tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return cut(docs, path).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
