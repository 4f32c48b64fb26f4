"""Repairs against a search over all edits, with blocks so small that they cut conversations."""

import hashlib
import heapq
import random

import pytest

from arenaflow.llm import conversation_repair as repair

SPACE = " \t\n\x0b\x0c\r"
FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def faults(turns):
    seen, out = set(), []
    for turn in turns:
        text = turn[1].strip(SPACE)
        out.append("blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in ".!?" else None)
        seen.add(turn)
    return out


def cheapest(turns, found):
    """Lowest cost, then least letters, by trying edits in that order."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, i, state, said = heapq.heappop(heap)
        if i == len(turns) and state in ("", "a"):
            return cost, letters, said
        if (i, state) in done:
            continue
        done.add((i, state))
        needed = [(name, FOLLOWS[state, name[0]]) for name in ("user", "assistant") if (state, name[0]) in FOLLOWS]
        for name, after in needed:
            heapq.heappush(heap, (cost + 2, letters + "I", i, after, (*said, (name, ""))))
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(heap, (cost + 3, letters + "D", i + 1, state, said))
            if found[i] in (None, "truncated"):
                extra = found[i] is not None
                if (state, role[:1]) in FOLLOWS:
                    heapq.heappush(heap, (cost + extra, letters + "K", i + 1, FOLLOWS[state, role[:1]], (*said, (role, text))))
                for name, after in needed:
                    heapq.heappush(heap, (cost + 2 + extra, letters + "R", i + 1, after, (*said, (name, text))))


def expected(rows):
    groups = {}
    for conv, turn, role, text, *_ in rows:
        groups.setdefault(conv, []).append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    out = []
    for conv, group in groups.items():
        group.sort()
        turns, numbers = [g[2:] for g in group], [g[1] for g in group if g[0]]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        found = faults(turns)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, letters, said = cheapest(turns, found)
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in said).encode()).hexdigest()
        counts = [found.count(f) for f in ("blank", "duplicate", "truncated")]
        out.append((conv, gaps, *counts, illegal, cost, letters, digest))
    return sorted(out, key=repr)


SCHEMA = "conv_id long, turn int, role string, text string, place int, cost string, letters string"


def made_up(spark, conversations, longest, seed=3):
    """Invented turns with every kind of damage, null turns, roles and texts, repeated rows and clashing columns."""
    draw, rows = random.Random(seed), []
    for conv in [None, *range(conversations)]:
        for turn in range(draw.randint(1, longest)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = draw.choice(["Yes.", f"No {turn}.", f"Why {turn}", " \n", "", None, f"{turn}! \t", "é" * 9 + "?"])
            rows += [(conv, None if draw.random() < 0.1 else turn + turn // 5, role, text, 1, "a", "b")] * draw.choice([1, 1, 1, 2])
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("block, conversations, longest", [(None, 60, 12), (1, 30, 9), (4, 20, 60), (64, 2, 900)])
def test_repairs_equal_a_search_over_all_edits(spark, block, conversations, longest):
    turns = made_up(spark, conversations, longest)
    found = sorted(map(tuple, repair.repair_report(turns, turns, block).collect()), key=repr)
    assert found == expected(turns.collect())


def test_conversations_without_turns_are_reported_and_repaired_turns_are_sound(spark):
    turns = made_up(spark, 10, 12)
    (row,) = repair.repair_report(turns.where("false"), turns.where("conv_id = 3")).collect()
    assert tuple(row) == (3, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    roles = {}
    for r in repair.repaired_turns(repair.repair(turns)).orderBy("place", "part").collect():
        roles[r["conv_id"]] = roles.get(r["conv_id"], "") + r["role"][0]
    assert all(r.removeprefix("s") == "ua" * (len(r) // 2) for r in roles.values())


def test_a_very_long_text_is_one_turn(spark):
    turns = spark.createDataFrame([(1, 0, "user", "word " * 500_000 + "."), (1, 1, "assistant", "Yes.")], "conv_id long, turn int, role string, text string")
    (row,) = repair.repair_report(turns, turns).collect()
    assert (row["cost"], row["audit"]) == (0, "KK")
