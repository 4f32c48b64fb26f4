"""Laws the results must satisfy on the real and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arenaflow import jobs, schemas
from arenaflow.operators import quality, stats
from arenaflow.sources import tables


@pytest.fixture(params=["small_dir", "odd_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_cleaning_report_adds_up(spark, tables_dir):
    report = jobs.cleaning_report(spark, tables_dir).collect()
    lake = tables.read_table(spark, tables_dir, "lake_rows")
    assert sum(r["rows_read"] for r in report) == lake.count()
    for r in report:
        assert r["rows_read"] == r["removed_null_key"] + r["removed_invalid"] + r["rows_kept"]
        assert r["rows_removed"] == r["removed_null_key"] + r["removed_invalid"]
    assert sum(r["rows_kept"] for r in report) == quality.clean(lake).count()


def test_all_time_stats_ignore_replays(spark, tables_dir):
    lake = tables.read_table(spark, tables_dir, "lake_rows")
    replayed = lake.unionByName(
        lake.withColumn("kafka_offset", F.col("kafka_offset") + 1_000_000).withColumn(
            "ingest_date", F.date_add("ingest_date", 1)
        )
    )
    once = sorted(map(tuple, stats.all_time_champion_stats(lake).collect()), key=repr)
    twice = sorted(map(tuple, stats.all_time_champion_stats(replayed).collect()), key=repr)
    assert once == twice


def test_match_summary_sides_add_up(spark, tables_dir):
    lake = tables.read_table(spark, tables_dir, "lake_rows")
    clean = quality.clean(lake)
    summary = stats.match_summary(clean).agg(F.sum("blue_kills"), F.sum("red_kills"), F.sum("total_players")).first()
    sides = clean.agg(
        F.sum(F.when(F.col("team_id") == 100, F.col("kills"))),
        F.sum(F.when(F.col("team_id") == 200, F.col("kills"))),
        F.count(F.lit(1)),
    ).first()
    assert tuple(summary) == tuple(sides)


def test_position_games_sum_to_clean_rows(spark, tables_dir):
    lake = tables.read_table(spark, tables_dir, "lake_rows")
    day = tables.latest_ingest_date(lake)
    total = sum(r["games_played"] for r in jobs.position_stats(spark, tables_dir).collect())
    assert total == quality.clean(tables.lake_day(lake, day)).count()


def test_crawler_fetches_sum_to_rows(spark, tables_dir):
    fetched = sum(r["fetches"] for r in jobs.crawler_fetch_stats(spark, tables_dir).collect())
    assert fetched == tables.read_table(spark, tables_dir, "api_responses").count()


def test_quarantine_plus_live_messages_is_the_topic(spark, tables_dir):
    msgs = tables.read_table(spark, tables_dir, "match_messages")
    topic = msgs.where(F.col("topic") == "game_matches")
    from arenaflow.operators import flatten

    giving = flatten.live_rows(topic, keep=["partition", "offset"]).select("partition", "offset").distinct().count()
    quarantined = flatten.quarantine(topic).count()
    assert giving + quarantined == topic.count()


def test_champion_pairs_are_symmetric(spark, tables_dir):
    rows = {(r["champion_name"], r["opponent_name"]): r for r in jobs.champion_matchups(spark, tables_dir).collect()}
    for (a, b), r in rows.items():
        back = rows[(b, a)]
        assert back["games"] == r["games"]


def test_keyed_upsert_has_one_row_per_key(spark, tables_dir):
    merged = jobs.keyed_upsert(spark, tables_dir)
    assert merged.count() == merged.select(*schemas.PLAYER_KEY).distinct().count()
    stored_keys = tables.read_table(spark, tables_dir, "stored_performance").select(*schemas.PLAYER_KEY)
    lake_keys = quality.clean(tables.read_table(spark, tables_dir, "lake_rows")).select(*schemas.PLAYER_KEY)
    assert merged.count() == stored_keys.unionByName(lake_keys).distinct().count()
