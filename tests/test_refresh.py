"""The serving tables after a refresh that was stopped at each of its steps."""

from __future__ import annotations

import pytest

from arenaflow import jobs, schemas
from arenaflow.operators import flatten, quality
from arenaflow.plans import etl
from arenaflow.sources import keyed, tables
from arenaflow.streaming import refresh
from made_up import START, match, player, write_log

#: What a run may do last before it dies: land rows, merge players, merge summaries, write the manifest.
STEPS = ["lake", "player_performance", "match_summary", "manifest"]


def made_up_log(folder):
    """Two files of invented matches: the second corrects one match, repeats another and brings a new one."""
    say = lambda name, kills: match(name, START, [player("a", kills=kills), player("b", teamId=200, win=False)])
    write_log(folder, [(0, 0, START, say("m0", 1)), (0, 1, START, say("m1", 1))])
    write_log(folder, [(0, 2, START, say("m1", 7)), (0, 3, START, say("m0", 1)), (0, 4, START, say("m2", 2)), (0, 5, START, b"{")])


def test_refreshed_table_holds_stored_and_new_rows(spark, odd_dir):
    table = jobs.serving_refresh(spark, odd_dir)
    stored = tables.read_table(spark, odd_dir, "stored_performance")
    new = etl.player_rows(quality.clean(jobs.stream_restart(spark, odd_dir)))
    key = schemas.PLAYER_KEY
    assert new.count() > 0 and table.count() == stored.select(key).union(new.select(key)).distinct().count()
    untouched = stored.join(new, key, "left_anti").select(*table.columns)
    assert table.join(new, key, "left_anti").select(*table.columns).exceptAll(untouched).count() == 0
    assert table.join(new, key, "left_semi").select(*table.columns).exceptAll(new).count() == 0
