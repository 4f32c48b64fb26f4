"""Repair the order of speakers in damaged conversations with the fewest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn.  Turns can be kept (K), given to the user or the assistant (R, cost 2) or
deleted (D, cost 3), and empty user or assistant turns inserted (I, cost 2).  Blank and repeated turns
must go; a turn that breaks off costs 1 more if it stays.  Of equally cheap repairs, the one
whose letters come first in ASCII order is taken.

Dynamic programming with square-root checkpoints: turns are cut into blocks of
about the square root of their number.  The vector of costs from each state to the end is kept only
at the ends of blocks.  Walking forward, each block computes its vectors again and emits the
edits that lie on a cheapest path.  Blocks are worked on in parallel, so one
conversation may hold a large part of all turns: a task sees one block, or one small summary for
each block of a conversation.

Turns are in order of ``turn``, null first; rows of the same turn follow each other by role and text,
so repeated rows are neighbours.  A null role or text is one space.  Rows without
``conv_id`` form one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow.llm import texts

REROLE, DELETE, INSERT, BROKEN_OFF = 2, 3, 2, 1

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_NEXT = np.array([2, 2, 3, 2])  # where the one role that may be inserted or assigned leads
_AT_END = np.array([0, 2 * INSERT, INSERT, 0])  # cost of the turns that are still missing
_NEVER = 1 << 40
_COSTS, _STATES = T.ArrayType(T.LongType()), T.ArrayType(T.IntegerType())

# A turn's kind is its role's initial (system, user, assistant, other) plus 4 if it must go and 8 if it breaks off.
_MUST_GO, _BREAKS_OFF, _PADDING = 4, 8, 16
_KEPT_TO = np.array([1, 2, 3, 0] * 4 + [0])
_KEEP = np.full((17, 4), _NEVER)
_ASSIGN = np.full(17, _NEVER)
for _kind in (0, 1, 2, 3, 8, 9, 10, 11):
    _extra = BROKEN_OFF if _kind & _BREAKS_OFF else 0
    _ASSIGN[_kind] = REROLE + _extra
    _KEEP[_kind, ([0], [0, 1, 3], [2], [])[_kind % 4]] = _extra


def _before(kinds: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Costs to the end from before one turn of each block, given those from after it (blocks x any x states)."""
    keep = _KEEP[kinds][:, None, :] + after[np.arange(len(kinds)), :, _KEPT_TO[kinds]][:, :, None]
    costs = np.minimum(np.minimum(DELETE + after, keep), _ASSIGN[kinds][:, None, None] + after[..., _NEXT])
    for _ in range(2):
        costs = np.minimum(costs, INSERT + costs[..., _NEXT])
    return np.where((kinds == _PADDING)[:, None, None], after, costs)


def _of_like_length(blocks: Sequence[np.ndarray], cells: int = 200_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks as padded matrices of at most ``cells`` turns (or one block), with their places."""
    sizes = np.array([len(b) for b in blocks])
    order = np.argsort(sizes)
    while len(order):
        fitting = np.flatnonzero(sizes[order] * np.arange(1, len(order) + 1) <= cells)
        chosen, order = np.split(order, [max(1, len(fitting))])
        kinds = np.full((len(chosen), sizes[chosen[-1]]), _PADDING)
        for row, i in enumerate(chosen):
            kinds[row, : sizes[i]] = blocks[i]
        yield chosen, kinds


@F.pandas_udf(_COSTS)
def _crossing(blocks: pd.Series) -> pd.Series:
    """Cheapest way through each block from every state before it (rows) to every state after it (columns)."""
    out = [None] * len(blocks)
    for places, kinds in _of_like_length(blocks.tolist()):
        costs = np.broadcast_to(np.where(np.eye(4, dtype=bool), 0, _NEVER), (len(kinds), 4, 4))
        for column in kinds.T[::-1]:
            costs = np.minimum(_before(column, costs), _NEVER)
        for i, cost in zip(places, costs.transpose(0, 2, 1).reshape(-1, 16)):
            out[i] = cost
    return pd.Series(out)


@F.pandas_udf(T.ArrayType(_COSTS))
def _checkpoints(crossings: pd.Series) -> pd.Series:
    """For a conversation's blocks in order, the vector of costs at the end of each."""
    out = []
    for blocks in crossings:
        costs, kept = _AT_END, []
        for block in blocks[::-1]:
            kept.append(costs)
            costs = (np.reshape(block, (4, 4)) + costs).min(axis=1)
        out.append(kept[::-1])
    return pd.Series(out)


@F.pandas_udf(T.StructType().add("edits", T.ArrayType(T.ArrayType(T.ShortType()))).add("exits", _STATES))
def _walk(blocks: pd.Series, ends: pd.Series) -> pd.DataFrame:
    """For each state before a block, the edit of every turn and the state after the block.

    An edit is a number: 9 times the state before it, 3 times the turns inserted
    first, and 0, 1 or 2 for deleted, kept or assigned.
    """
    edits, exits = [None] * len(blocks), [None] * len(blocks)
    for places, kinds in _of_like_length(blocks.tolist()):
        costs = [np.stack([ends[i] for i in places])]
        for column in kinds.T[::-1]:
            costs.append(_before(column, costs[-1][:, None, :])[:, 0])
        costs.reverse()
        state = np.broadcast_to(np.arange(4), (len(kinds), 4))
        done = np.zeros((len(kinds), 4, kinds.shape[1]), np.int16)
        at = lambda costs, state: np.take_along_axis(costs, state, 1)
        for i, column in enumerate(kinds.T):
            here, after, start, inserted = costs[i], costs[i + 1], state, 0
            for _ in range(3):
                rest = at(here, state)
                delete = DELETE + at(after, state) == rest
                insert = ~delete & (INSERT + at(here, _NEXT[state]) == rest) & (column != _PADDING)[:, None]
                state, inserted = np.where(insert, _NEXT[state], state), inserted + insert
            kept_to = np.broadcast_to(_KEPT_TO[column][:, None], state.shape)
            keep = ~delete & (at(_KEEP[column], state) + at(after, kept_to) == rest)
            done[:, :, i] = 9 * start + 3 * inserted + np.where(delete, 0, np.where(keep, 1, 2))
            moved = np.where(delete, state, np.where(keep, kept_to, _NEXT[state]))
            state = np.where((column == _PADDING)[:, None], state, moved)
        for row, i in enumerate(places):
            edits[i], exits[i] = list(done[row, :, : len(blocks[i])]), state[row]
    return pd.DataFrame({"edits": edits, "exits": exits})


@F.pandas_udf(_STATES)
def _entries(exits: pd.Series) -> pd.Series:
    """For a conversation's blocks in order, the state before each, and the last state of all."""
    out = []
    for blocks in exits:
        states = [0]
        for block in blocks:
            states.append(block[states[-1]])
        out.append(states)
    return pd.Series(out)


def examined(turns: DataFrame) -> DataFrame:
    """Turns in order of ``place``, each with its first ``fault``: blank, duplicate, truncated or null.

    The order is made by one distributed sort, and repeats are found by an
    aggregate over digests, so the size of a conversation doesn't matter.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    order = ["conv_id", "turn", "role", "text"]
    whole = texts.saved(turns.select("conv_id", "turn", text("role"), text("text")), "repair-turns")
    placed = texts.saved(
        whole.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()),
        "repair-order",
    )
    same = F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)
    firsts = placed.groupBy("conv_id", same.alias("_same")).agg(F.min("place").alias("_first")).select("_first")
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("_first").isNull(), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return placed.join(firsts, F.col("place") == F.col("_first"), "left").withColumn("fault", fault).drop("_first")


def repair(turns: DataFrame, block: int | None = None) -> DataFrame:
    """:func:`examined` turns with their ``letters``, ``cost`` and ``repaired`` turns (role and text, in order).

    ``block``, a power of two, is the number of turns in a block; by default about the square root of all.
    """
    found = texts.saved(examined(turns), "repair-faults")
    block = block or 1 << max(6, (found.count().bit_length() + 1) // 2)
    initial = F.substring("role", 1, 1)
    kind = (
        F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
        + F.when(F.col("fault").isin("blank", "duplicate"), _MUST_GO).when(F.col("fault") == "truncated", _BREAKS_OFF).otherwise(0)
    )
    blocks = texts.saved(
        found.groupBy("conv_id", F.call_function("div", "place", F.lit(block)).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("place", kind.alias("kind")))).alias("_turns"))
        .select("conv_id", "block", F.col("_turns")[0]["place"].alias("first"), F.col("_turns")["kind"].alias("kinds")),
        "repair-blocks",
    )

    def along(summaries: DataFrame, column: str, chain, name: str) -> DataFrame:
        """``chain`` of a conversation's block summaries, dealt back to the blocks."""
        whole = summaries.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", column))).alias("_all"))
        linked = whole.select("conv_id", F.col("_all")["block"].alias("_blocks"), chain(F.col("_all")[column]).alias("_links"))
        return linked.select(
            F.col("conv_id").alias("_conv"), F.posexplode("_blocks").alias("_i", "_block"), "_links"
        ).select("_conv", "_block", F.get("_links", F.col("_i")).alias(name), F.get("_links", F.col("_i") + 1).alias("_next"),
                 (F.col("_i") == F.size("_links") - 2).alias("_last"))

    own = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("_block"))
    ends = along(blocks.select("conv_id", "block", _crossing("kinds").alias("crossing")), "crossing", _checkpoints, "end")
    walked = texts.saved(
        blocks.join(ends, own).select("conv_id", "block", "first", _walk("kinds", "end").alias("w")).select("conv_id", "block", "first", "w.*"),
        "repair-edits",
    )
    entries = along(walked.select("conv_id", "block", "exits"), "exits", _entries, "entry")
    edits = (
        walked.join(entries, own)
        .withColumn("chosen", F.get("edits", F.col("entry")))
        .select(
            "first", F.posexplode("chosen").alias("i", "edit"),
            F.when(F.col("_last"), F.col("_next")).alias("_final"), F.size("chosen").alias("_size"),
        )
        .select(
            (F.col("first") + F.col("i")).alias("_place"), "edit",
            F.when(F.col("i") == F.col("_size") - 1, F.col("_final")).alias("final"),
        )
    )
    return _applied(found.join(edits, F.col("place") == F.col("_place")).drop("_place"))


def _applied(rows: DataFrame) -> DataFrame:
    """Spell out the ``edit`` of each turn, and what is still missing after a ``final`` state."""
    roles = F.array(*[F.lit(r) for r in ("user", "assistant") * 2])
    state = F.call_function("div", "edit", F.lit(9)).cast("int")
    inserted, action = F.call_function("div", F.col("edit") % 9, F.lit(3)).cast("int"), F.col("edit") % 3
    first = F.when(state == 2, 2).otherwise(1)
    missing = F.when(F.col("final") == 1, 2).when(F.col("final") == 2, 1).otherwise(0)
    empty = lambda names: F.transform(names, lambda r: F.struct(r.alias("role"), F.lit("").alias("text")))
    role = F.when(action == 2, F.element_at(roles, first + inserted)).otherwise(F.col("role"))
    stays = F.when(action > 0, F.array(F.struct(role.alias("role"), F.col("text").alias("text"))))
    nothing = F.lit([]).cast("array<struct<role:string,text:string>>")
    late = F.slice(roles, F.when(F.col("final") == 2, 2).otherwise(1), missing)
    letters = F.concat(F.repeat(F.lit("I"), inserted), F.element_at(F.array(*map(F.lit, "DKR")), (action + 1).cast("int")), F.repeat(F.lit("I"), missing))
    price = F.when(action == 0, DELETE).when(action == 2, REROLE).otherwise(0)
    broken = F.when((action > 0) & (F.col("fault") == "truncated"), BROKEN_OFF).otherwise(0)
    return rows.select(
        "conv_id", "turn", "role", "text", "place", "fault", letters.alias("letters"),
        (price + broken + INSERT * (inserted + missing)).cast("long").alias("cost"),
        F.concat(empty(F.slice(roles, first, inserted)), F.coalesce(stays, nothing), empty(late)).alias("repaired"),
    )


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` and ``part`` for their order, ``role``, ``text``."""
    return repaired.select("conv_id", "place", F.posexplode("repaired").alias("part", "_turn")).select(
        "conv_id", "place", "part", "_turn.role", "_turn.text"
    )


_DIGESTS = pa.schema([("_conv", pa.int64()), ("illegal", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read sorted turns and give one row for each conversation; its texts pass by and aren't kept."""
    current, started = None, False
    for batch in batches:
        done = []
        for conv, initial, letters, lines in zip(*[c.to_pylist() for c in batch.columns]):
            if not started or conv != current:
                if started:
                    done.append((current, illegal, "".join(audit), digest.hexdigest()))
                current, started, last, illegal, audit, digest, fresh = conv, True, None, 0, [], hashlib.sha256(), True
            illegal += last is not None and last + initial not in ("su", "ua", "au")
            last = initial
            audit.append(letters)
            if lines is not None:
                digest.update((lines if fresh else "\n" + lines).encode())
                fresh = False
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done) if done else [[]] * 4, _DIGESTS)], schema=_DIGESTS)
    if started:
        last_row = (current, illegal, "".join(audit), digest.hexdigest())
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(last_row, _DIGESTS)], schema=_DIGESTS)


def repair_report(turns: DataFrame, conversations: DataFrame, block: int | None = None) -> DataFrame:
    """Faults, cost and edits of each conversation, and a digest of its repaired turns.

    ``conversations`` lists the ids to report on, those without turns included.
    A SHA-256 has to read a conversation in order, so its turns stream through one task, in constant memory.
    """
    repaired = texts.saved(repair(turns, block), "repaired-turns")
    spoken = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    digests = (
        repaired.select(
            F.col("conv_id").cast("long"), "place", F.substring("role", 1, 1).alias("initial"), "letters",
            F.when(F.size("repaired") > 0, spoken).alias("lines"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
        .select("conv_id", "initial", "letters", "lines")
        .mapInArrow(_digests, "_conv long, illegal long, audit string, repaired_sha256 string")
    )
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    facts = repaired.groupBy(F.col("conv_id").alias("_id")).agg(
        span.alias("gaps"), *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")], F.sum("cost").alias("cost")
    )
    ids = conversations.select("conv_id").distinct()
    all_of = ids.join(facts, F.col("conv_id").eqNullSafe(F.col("_id")), "left").join(
        digests, F.col("conv_id").eqNullSafe(F.col("_conv")), "left"
    )
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    return all_of.select(
        "conv_id", *[count(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
