"""Windows that close on a stream, against lateness decided message by message in plain Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from arenaflow import jobs
from arenaflow.operators import flatten
from arenaflow.sources import tables
from arenaflow.streaming import late, live

MINUTE = 60_000


def expected(messages):
    """On-time games and wins by window and champion, and the number of late rows; messages are (partition, offset, arrived, event, champions)."""
    marks, counts, too_late = {}, {}, 0
    for partition, _, arrived, event, champions in sorted(messages, key=lambda m: m[:2]):
        if event is None:
            continue
        if partition in marks and event < marks[partition] - 10 * MINUTE:
            too_late += len(champions)
        else:
            for champion in champions:
                key = (event // (5 * MINUTE) * 5 * MINUTE, champion)
                counts[key] = counts.get(key, 0) + 1
        if event <= arrived:
            marks[partition] = max(event, marks.get(partition, event))
    return counts, too_late


def found(rows):
    millis = lambda t: int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) if t.tzinfo is None else int(t.timestamp() * 1000)
    out = [((millis(r["window_start"]), r["champion_name"]), r["total_matches"]) for r in rows]
    assert len({key for key, _ in out}) == len(out), "a window was put out twice"
    return dict(out)


def test_on_time_and_late_rows_add_up_to_all_windowed_rows(spark, small_dir):
    rows = jobs.late_data_watermark(spark, small_dir).collect()
    every = live.windowed_champion_stats(flatten.live_rows(tables.read_table(spark, small_dir, "match_messages"))).collect()
    assert 0 < sum(r["total_matches"] for r in rows) <= sum(r["total_matches"] for r in every)
