"""The typed index takes what fits, counts the rest, and holds each delivery once."""

from __future__ import annotations

import json

import pytest

from arenaflow import jobs
from arenaflow.operators import flatten
from arenaflow.sources import tables
from arenaflow.streaming import index

INTS = ["teamId", "kills", "deaths", "assists", "goldEarned", "totalMinionsKilled", "neutralMinionsKilled", "visionScore"]


def fits(doc: dict, name: str, bits: int) -> bool:
    value = doc.get(name)
    return value is None or (type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1))


def accepted(info: dict, p) -> bool:
    return (
        isinstance(p, dict)
        and fits(info, "gameCreation", 64)
        and fits(info, "gameDuration", 32)
        and fits(p, "totalDamageDealtToChampions", 64)
        and all(fits(p, name, 32) for name in INTS)
        and p.get("win") in (None, True, False)
        and type(p.get("win")) in (type(None), bool)
    )


def expected(messages):
    out = {}
    for partition, offset, value in messages:
        try:
            doc = json.loads(value)
            players = doc["info"]["participants"]
            assert isinstance(players, list) and players
        except (TypeError, ValueError, KeyError, AssertionError):
            continue
        good = sum(accepted(doc["info"], p) for p in players)
        out[partition, offset] = good, len(players) - good
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_counts_equal_a_check_in_plain_python(spark, folder, request):
    d = request.getfixturevalue(folder)
    topic = tables.read_table(spark, d, "match_messages").where("topic = 'game_matches'").select("partition", "offset", "value")
    report = {(r["partition"], r["offset"]): (r["written"], r["rejected"]) for r in jobs.document_sink(spark, d).collect()}
    assert report == expected([(r["partition"], r["offset"], r["value"] and bytes(r["value"]).decode(errors="replace")) for r in topic.collect()])


def test_accepted_documents_equal_the_live_rows(spark, small_dir):
    messages = tables.read_table(spark, small_dir, "match_messages").where("topic = 'game_matches'")
    held = index.accepted_documents(index.judged_messages(messages)).drop("pos")
    every = flatten.live_rows(messages, ["partition", "offset"])
    assert held.count() > 0 and held.exceptAll(every).count() == 0
