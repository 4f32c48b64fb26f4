"""Serving tables: upserts replace by key, and re-running a job changes nothing."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow import schemas
from arenaflow.plans import etl
from arenaflow.sources import keyed, tables


def snapshot(spark, table: keyed.KeyedTable):
    df = table.read(spark)
    return sorted(map(tuple, df.collect()), key=repr)


def files_of(path):
    return sorted(os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet"))


def test_day_jobs_rerun_leaves_tables_unchanged(spark, small_dir, workdir):
    lake = tables.read_table(spark, small_dir, "lake_rows")
    out = etl.ServingTables(f"{workdir}/serving")
    day = "2024-03-10"
    etl.match_etl(spark, lake, day, out)
    etl.stats_etl(spark, lake, day, out)
    tables_ = [out.player_performance, out.match_summary, out.match_participants, out.champion_stats, out.position_stats]
    before = [snapshot(spark, t) for t in tables_]
    files = [files_of(t.path) for t in tables_]
    etl.match_etl(spark, lake, day, out)
    etl.stats_etl(spark, lake, day, out)
    assert [snapshot(spark, t) for t in tables_] == before
    assert [files_of(t.path) for t in tables_] == files


def test_backfill_equals_day_by_day_and_reruns_cleanly(spark, small_dir, workdir):
    lake = tables.read_table(spark, small_dir, "lake_rows")
    days = ["2024-03-08", "2024-03-09", "2024-03-10"]
    by_day = etl.ServingTables(f"{workdir}/by_day")
    for d in days:
        etl.match_etl(spark, lake, d, by_day)
        etl.stats_etl(spark, lake, d, by_day)
    at_once = etl.ServingTables(f"{workdir}/at_once")
    etl.backfill(spark, lake, days[0], days[-1], at_once)
    drop_clock = lambda rows: sorted(rows, key=repr)
    for name in ("player_performance", "match_participants"):
        a, b = getattr(by_day, name), getattr(at_once, name)
        assert a.read(spark).count() == b.read(spark).count()
        assert a.read(spark).select(*a.key).distinct().count() == b.read(spark).select(*b.key).distinct().count()
    champs_a = by_day.champion_stats.read(spark).drop("last_updated")
    champs_b = at_once.champion_stats.read(spark).drop("last_updated")
    assert drop_clock(map(tuple, champs_a.collect())) == drop_clock(map(tuple, champs_b.collect()))
    before = [snapshot(spark, getattr(at_once, n)) for n in ("player_performance", "match_summary")]
    etl.backfill(spark, lake, days[0], days[-1], at_once)
    assert [snapshot(spark, getattr(at_once, n)) for n in ("player_performance", "match_summary")] == before


NUMBERS = T.StructType().add("k", "string").add("day", "date").add("v", "integer")


def dated(workdir):
    """An empty keyed table with a folder for each day."""
    return keyed.KeyedTable(f"{workdir}/t", ["k"], NUMBERS, "day")


def numbers(spark, *rows):
    return spark.createDataFrame([(k, day and dt.date(2024, 3, day), v) for k, day, v in rows], NUMBERS)


def stored(spark, table):
    return sorted(((r["k"], r["day"] and r["day"].day, r["v"]) for r in table.read(spark).collect()), key=repr)


def test_upsert_replaces_only_given_keys_and_writes_only_their_days(spark, workdir):
    table = dated(workdir)
    table.upsert(spark, numbers(spark, ("a", 1, 1), ("b", 1, 2), ("c", 2, 3), (None, None, 4)))
    other_day = files_of(f"{table.path}/stored_day=2024-03-02")
    table.upsert(spark, numbers(spark, ("b", 1, 20), ("b", 1, 21), ("d", 3, 4), (None, None, 5)))
    assert stored(spark, table) == sorted([("a", 1, 1), ("b", 1, 21), ("c", 2, 3), ("d", 3, 4), (None, None, 5)], key=repr)
    assert files_of(f"{table.path}/stored_day=2024-03-02") == other_day


def test_a_key_with_another_date_replaces_its_old_row(spark, workdir):
    table = dated(workdir)
    table.upsert(spark, numbers(spark, ("a", 1, 1), ("b", 2, 2)))
    table.upsert(spark, numbers(spark, ("a", 2, 10), ("b", None, 20)))
    assert stored(spark, table) == [("a", 2, 10), ("b", None, 20)]


@pytest.mark.parametrize("lost", [0, 1])
def test_a_merge_that_stopped_while_replacing_days_is_finished(spark, workdir, monkeypatch, lost):
    table = dated(workdir)
    table.upsert(spark, numbers(spark, ("a", 1, 1), ("b", 2, 2), ("c", 3, 3)))

    def stop(self, rows):
        # As when a run dies after it removed some of the days it replaces.
        for day in range(1, 1 + lost):
            shutil.rmtree(f"{table.path}/stored_day=2024-03-0{day}")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(keyed.KeyedTable, "_replace_days", stop)
        with pytest.raises(RuntimeError):
            table.upsert(spark, numbers(spark, ("a", 1, 10), ("b", 2, 20)))
    table.upsert(spark, numbers(spark, ("d", 4, 4)))
    assert stored(spark, table) == [("a", 1, 10), ("b", 2, 20), ("c", 3, 3), ("d", 4, 4)]


def test_player_rows_use_text_dates(spark, small_dir):
    lake = tables.read_table(spark, small_dir, "lake_rows")
    row = etl.player_rows(lake.where(F.col("match_date").isNotNull()).limit(1)).first()
    assert list(row.asDict()) == schemas.PLAYER_PERFORMANCE_COLUMNS
    assert isinstance(row["match_date"], str) and len(row["match_date"]) == 10


def test_recent_matches_read_the_backfilled_summaries(spark, small_dir):
    from arenaflow import jobs
    from arenaflow.operators import dashboard

    backfilled = jobs.lake_backfill(spark, small_dir)
    expected = dashboard.recent_matches(backfilled, 20).collect()
    got = jobs.recent_matches(spark, small_dir).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in expected]


def test_a_day_without_rows_gives_an_empty_table(spark, small_dir, workdir):
    lake = tables.read_table(spark, small_dir, "lake_rows")
    out = etl.ServingTables(f"{workdir}/serving")
    for _ in range(2):
        etl.match_etl(spark, lake, "1999-01-01", out)
    assert out.player_performance.read(spark).columns == schemas.PLAYER_PERFORMANCE_COLUMNS
    assert out.player_performance.read(spark).count() == out.match_summary.read(spark).count() == 0
