"""Chat formatting with a loss mask aligned by offsets.

A conversation is rendered whole and encoded once.  The character spans of the
turns and of the tokens are both sorted, so binary search finds the tokens of
every assistant text: those are under the loss mask, and nothing else is.

The template is ``<turn>role<text>text</turn>`` for each turn.  The three control
strings become tokens of their own, so no token lies partly in a text.  Inside a
role or text they get a backslash after their ``<`` (and one more where there
are some already), which is undone by :func:`unescape`.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<turn>", "<text>", "</turn>"
_CONTROL = re.compile(r"<(\\*)(turn>|text>|/turn>)")
_ESCAPED = re.compile(r"<\\(\\*)(turn>|text>|/turn>)")
_RENDERED = re.compile(f"{TURN}(.*?){TEXT}(.*?){END}", re.DOTALL)

SCHEMA = "conv_id long, formatted string, tokens array<int>, loss_tokens array<struct<first:int,stop:int>>, loss_chars array<struct<start:int,stop:int>>"


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\\\1\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1\2", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The formatted conversation and the character span of each turn's text."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        spans.append((at + len(head), at + len(head) + len(body)))
        at = spans[-1][1] + len(END)
        out += [head, body, END]
    return "".join(out), np.array(spans, np.int64).reshape(-1, 2)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns that :func:`render` was given."""
    return [(unescape(role), unescape(text)) for role, text in _RENDERED.findall(formatted)]


@lru_cache(maxsize=2)
def chat_tokenizer(path: str) -> tokenizers.Tokenizer:
    """The vocabulary at ``path`` with the control strings added; its own special tokens are plain text."""
    tok = tokenizers.Tokenizer.from_file(path)
    tok.add_tokens([tokenizers.AddedToken(s, normalized=False, special=False) for s in (TURN, TEXT, END)])
    tok.encode_special_tokens = True
    return tok


def mask(spans: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ranges that lie in ``spans``, and the character ranges those tokens cover.

    Both inputs are sorted.  A character may take several tokens, which then
    share its offsets.  Empty spans have no tokens and are left out.
    """
    if not len(offsets):
        return np.empty((0, 2), np.int64), np.empty((0, 2), np.int64)
    first = np.searchsorted(offsets[:, 0], spans[:, 0], "left")
    stop = np.searchsorted(offsets[:, 1], spans[:, 1], "right")
    full = (stop > first) & (spans[:, 1] > spans[:, 0])
    first, stop = first[full], stop[full]
    return np.column_stack([first, stop]), np.column_stack([offsets[first, 0], offsets[stop - 1, 1]])


def format_conversations(turns: DataFrame, tokenizer_path: str, learned_role: str = "assistant") -> DataFrame:
    """One row for each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``formatted`` is the whole conversation, ``tokens`` its ids, ``loss_tokens``
    the token ranges under the loss mask and ``loss_chars`` the characters they
    cover.  Turns are in order of ``turn``; rows of the same turn, repeated ones
    included, follow each other by role and text.  A null turn comes first, a
    null role or text is empty, and rows without ``conv_id`` form one
    conversation.  Other columns are left out.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok = chat_tokenizer(tokenizer_path)
        for batch in batches:
            out, size = [], 0
            for conv_id, rows in zip(batch.column(0).to_pylist(), batch.column(1)):
                said = [(r["role"], r["text"]) for r in rows.as_py()]
                formatted, spans = render(said)
                learned = spans[[role == learned_role for role, _ in said]]
                encoded = tok.encode(formatted, add_special_tokens=False)
                tokens, chars = mask(learned, np.array(encoded.offsets, np.int64).reshape(-1, 2))
                out.append(
                    {
                        "conv_id": conv_id,
                        "formatted": formatted,
                        "tokens": encoded.ids,
                        "loss_tokens": [{"first": a, "stop": b} for a, b in tokens.tolist()],
                        "loss_chars": [{"start": a, "stop": b} for a, b in chars.tolist()],
                    }
                )
                size += len(formatted)
                if size > 1_000_000:
                    yield pa.RecordBatch.from_pylist(out, schema=_arrow_schema())
                    out, size = [], 0
            yield pa.RecordBatch.from_pylist(out, schema=_arrow_schema())

    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("turn"),
                    F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                    F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                )
            )
        ).alias("turns")
    )
    return whole.mapInArrow(build, SCHEMA)


def _arrow_schema() -> pa.Schema:
    pair = lambda a, b: pa.list_(pa.struct([(a, pa.int32()), (b, pa.int32())]))
    return pa.schema(
        [
            ("conv_id", pa.int64()),
            ("formatted", pa.string()),
            ("tokens", pa.list_(pa.int32())),
            ("loss_tokens", pair("first", "stop")),
            ("loss_chars", pair("start", "stop")),
        ]
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold: their turns, and the text under the loss mask."""

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digests(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, marked in zip(text, spans):
            turns = parse(whole)
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            learned = "".join(unescape(whole[s["start"] : s["stop"]]) for s in marked)
            sha = [hashlib.sha256(t.encode()).hexdigest() for t in (said, learned)]
            rows.append((len(turns), sha[0], len(learned), sha[1], len(whole)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", digests("formatted", "loss_chars").alias("d")).select("conv_id", "d.*")


def conversation_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format ``turns`` and digest the output; ``tokenizer_dir`` holds ``byte_bpe_50k.json``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_back(format_conversations(turns, path))
