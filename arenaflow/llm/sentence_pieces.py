"""SentencePiece encoding and decoding with an automaton and a single Viterbi pass.

An Aho-Corasick automaton over all pieces reads a text once.  At each position
its output links name every piece that ends there, and each of them may improve
the best score of that position.  The best path gives the ids.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow.llm import texts

#: Stands for a space inside pieces.
SPACE = "▁"
#: An unknown character costs this much more than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Pieces with scores below this are never worth using.
UNUSABLE = -1e8


def _automaton(pieces: list[tuple[int, str, float]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for i, piece, score in pieces:
        automaton.add_word(piece, (len(piece), score, i))
    automaton.make_automaton()
    return automaton


class Pieces:
    """A vocabulary of scored pieces with byte fallback.

    A text is read with one space before it, and every space becomes
    :data:`SPACE`.  Characters without a piece are written as their UTF-8 bytes,
    and so is a literal :data:`SPACE`; decoding therefore gives back every text.
    Where no usable piece holds a space after its first character, the best path
    passes through the start of every word, so words are encoded one by one and
    remembered.  Pieces that shorter ones spell out at a better score are on no best
    path, so the automaton leaves them out.
    """

    def __init__(self, pieces: list[tuple[int, str, float]], byte_ids: list[int]):
        self._byte_ids = byte_ids
        usable = [(i, p, s) for i, p, s in pieces if s > UNUSABLE]
        self._unknown = (1, min(s for _, _, s in usable) - UNKNOWN_PENALTY, -1)
        self.by_word = not any(SPACE in p[1:] for _, p, _ in usable)
        size = max([*byte_ids, *(i for i, _, _ in pieces)]) + 1
        self._bytes = [b""] * size
        for i, piece, _ in pieces:
            self._bytes[i] = piece.replace(SPACE, " ").encode()
        for value, i in enumerate(byte_ids):
            self._bytes[i] = bytes([value])
        self._chars = set("".join(p for _, p, _ in usable))
        self._single = {p for _, p, _ in usable if len(p) == 1}
        self._automaton = _automaton(usable)
        self._automaton = _automaton([u for u in usable if self.path(u[1].replace(SPACE, " ")) == [u[0]]])
        self._words = texts.Remembered(self._after_space, 100_000)
        self._line_starts = texts.Remembered(lambda word: self._path("\n" + word), 20_000)

    @classmethod
    def load(cls, path: str) -> Pieces:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        of_bytes = [i for i in ids if model.is_byte(i)]
        by_value = sorted(of_bytes, key=lambda i: int(model.id_to_piece(i)[3:-1], 16))
        skipped = {*of_bytes, *(i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        return cls([(i, model.id_to_piece(i), model.get_score(i)) for i in ids if i not in skipped], by_value)

    def _after_space(self, word: str) -> bytes:
        """Line breaks have no piece, so every path passes through both of their ends."""
        first, *more = word.split("\n") if "\n" not in self._chars else [word]
        if not more:
            return self._path(" " + word)
        return b"".join([self._words[first], *map(self._line_starts.__getitem__, more)])

    def _path(self, text: str) -> bytes:
        return array("i", self.path(text)).tobytes()

    def path(self, text: str) -> list[int]:
        """Ids of the best path through ``text``.

        Of equally good ways to reach a position, the one whose last piece is
        longest is taken.
        """
        # A literal space mark must not match pieces; no piece holds this noncharacter.
        shown = text.replace(SPACE, "\uffff").replace(" ", SPACE)
        best = [0.0] + [-np.inf] * len(shown)
        last = [self._unknown] * len(best)
        # An unknown character costs more than any piece, so only characters without one need a bridge.
        if shown[:1] not in self._single:
            self._bridge(best, last, 0, min(1, len(shown)))
        gaps = not self._single.issuperset(shown[1:])
        ready = 0
        for at, piece in self._automaton.iter(shown):
            if gaps:
                self._bridge(best, last, ready, at)
                ready = at
            length, gain, _ = piece
            at += 1
            score = best[at - length] + gain
            if score > best[at]:
                best[at] = score
                last[at] = piece
        if gaps:
            self._bridge(best, last, ready, len(shown))
        out: list[int] = []
        at = len(shown)
        while at:
            length, _, i = last[at]
            if i >= 0:
                out.append(i)
            else:
                raw = text[at - 1].encode("utf-8", "surrogatepass")
                out += [self._byte_ids[b] for b in reversed(raw)]
            at -= length
        return out[::-1]

    def _bridge(self, best: list[float], last: list[tuple[int, float, int]], start: int, stop: int) -> None:
        """Let positions after ``start`` up to ``stop`` be reached by an unknown character as well."""
        for at in range(start + 1, stop + 1):
            score = best[at - 1] + self._unknown[1]
            if score > best[at]:
                best[at], last[at] = score, self._unknown

    def encode(self, text: str) -> np.ndarray:
        if not self.by_word:
            return np.array(self.path(" " + text), np.int32)
        return np.frombuffer(b"".join(map(self._words.__getitem__, text.split(" "))), np.int32)

    def decode(self, ids: Iterator[int]) -> str:
        """The text of ``ids``, without the space that encoding puts first."""
        return b"".join(map(self._bytes.__getitem__, ids))[1:].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Pieces:
    return Pieces.load(path)


def encode(text: Column | str, model_path: str) -> Column:
    """Piece ids of each text; null gives null, an empty text the id of a lone space."""

    @F.pandas_udf("array<int>")
    def ids(batch: pd.Series) -> pd.Series:
        pieces = vocabulary(model_path)
        return pd.Series([None if t is None else pieces.encode(t) for t in batch], dtype=object)

    return ids(text)


def decode(ids: Column | str, model_path: str) -> Column:
    """The text that ``ids`` encode; null gives null."""

    @F.pandas_udf("string")
    def text(batch: pd.Series) -> pd.Series:
        pieces = vocabulary(model_path)
        return pd.Series([None if i is None else pieces.decode(i.tolist()) for i in batch], dtype=object)

    return text(ids)


def encode_batches(batches: Iterator[pa.RecordBatch], pieces: Pieces) -> Iterator[pa.RecordBatch]:
    """Batches with the last column, a text, replaced by its ids and whether decoding them gives it back.

    What comes out is cut to about a megabyte of text, however large a batch comes in.
    """
    for batch in batches:
        names = [*batch.schema.names[:-1], "ids", "round_trip"]
        lengths = pa.compute.binary_length(batch.column(batch.num_columns - 1)).to_pylist()
        for start, stop in texts.portions(lengths, 1_000_000):
            *others, part = batch.slice(start, stop - start).columns
            found, same = [], []
            for text in part.to_pylist():
                found.append(pieces.encode(text))
                same.append(pieces.decode(found[-1].tolist()) == text)
            ends = pa.array(np.cumsum([0, *map(len, found)], dtype=np.int32))
            ids = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([*others, ids, pa.array(same)], names)


def encoded(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with the piece ids of ``text`` as ``ids`` in its place, and ``round_trip``: decoding gives the text back.

    A null text counts as empty.
    """
    kept = docs.drop("text")
    schema = T.StructType([*kept.schema, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("round_trip", T.BooleanType())])
    whole = docs.select(*kept.columns, texts.whole_text().alias("text"))
    return whole.mapInArrow(lambda batches: encode_batches(batches, vocabulary(model_path)), schema)


def piece_encoding(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, how many pieces its text takes, a hash of them, and whether decoding gives the text back.

    ``tokenizer_dir`` holds ``piece_bpe_32k.model`` and defaults to
    ``TOKENIZER_DIR``.  A null text counts as empty.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    n_chars = F.length(texts.whole_text()).cast("long").alias("n_chars")
    docs = texts.read(spark, tables_dir, "documents").select("doc_id", n_chars, "text")
    return encoded(docs, path).select(
        "doc_id", "n_chars", F.size("ids").cast("long").alias("n_pieces"), F.xxhash64("ids").alias("ids_hash"), "round_trip"
    )
