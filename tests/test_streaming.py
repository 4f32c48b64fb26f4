"""Streams: same rows as batch, bounded batches, resume after a stop, de-duplication state."""

from __future__ import annotations

import json
import os
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from arenaflow import jobs
from arenaflow.operators import dashboard, flatten, operations, players, quality, stats
from arenaflow.plans import crawler
from arenaflow.sources import tables
from arenaflow.streaming import alerts, late, live


def test_bounded_batches_cover_every_offset_once(spark, small_dir):
    ranges = jobs.bounded_ingest(spark, small_dir).collect()
    per_batch = {}
    for r in ranges:
        per_batch[r["batch_id"]] = per_batch.get(r["batch_id"], 0) + r["messages"]
        assert r["last_offset"] - r["first_offset"] + 1 == r["messages"]
    assert max(per_batch.values()) <= 50
    topic = tables.read_table(spark, small_dir, "match_messages").where("topic = 'game_matches'")
    assert sum(per_batch.values()) == topic.count()
    by_partition = {}
    for r in sorted(ranges, key=lambda r: r["batch_id"]):
        prev = by_partition.get(r["partition"])
        assert prev is None or r["first_offset"] == prev + 1
        by_partition[r["partition"]] = r["last_offset"]


@pytest.fixture(scope="module")
def extreme_messages(spark):
    """Invented matches with epochs in nanoseconds, at zero and at the limit, and counts near the limits of int and bigint."""
    good = json.loads(made_up_match("ok", 1_709_251_200_000, "Ahri"))
    values = [json.dumps(good).encode()]
    for k, created in enumerate((1_709_251_200_000_000_000, 0, 2**63 - 1, -(2**63))):
        odd = json.loads(json.dumps(good))
        odd["metadata"]["matchId"], odd["info"]["gameCreation"] = f"odd{k}", created
        player = odd["info"]["participants"][0]
        player |= {name: 2**31 - 1 for name in ("kills", "assists", "totalMinionsKilled", "neutralMinionsKilled")}
        player["totalDamageDealtToChampions"] = 2**63 - 1
        values.append(json.dumps(odd).encode())
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_log(f"{folder}/part-0.parquet", 0, values)
    return tables.read_log(spark, folder)


def responses(messages):
    """The same matches as fetched by the crawler."""
    return messages.select(
        F.lit("x").alias("match_id"), F.lit("EUW").alias("region"), F.col("timestamp").alias("fetched_at"),
        F.lit(200).alias("http_status"), F.col("value").cast("string").alias("body"),
    )


ON_LIVE_ROWS = [
    stats.champion_stats_live, stats.position_stats_live, stats.document_count, live.windowed_champion_stats, live.champion_counts,
    dashboard.approx_daily_players, lambda rows: dashboard.count_over_time(rows, "1 hour"), dashboard.time_of_day_heatmap,
    dashboard.win_rate_over_time, dashboard.pick_rates,
]
ON_LAKE_ROWS = [
    stats.match_summary, stats.all_time_champion_stats, stats.daily_activity, quality.match_date_audit, quality.with_features,
    alerts.position_baseline, players.player_career_stats, lambda rows: players.player_recent_form(rows, 10), players.player_win_streaks,
    players.player_champion_mastery, lambda rows: stats.position_stats(quality.with_features(rows)), players.gold_lead_outcome,
]
ON_MESSAGES = [
    flatten.live_rows, flatten.landed_rows, flatten.strict_rows, operations.arrival_lag_report, quality.match_integrity,
    late.champion_events, lambda m: crawler.unpublished_records(responses(m), m.select(F.lit("y").alias("match_id"))),
]


@pytest.mark.parametrize("job", range(len(ON_MESSAGES)))
def test_extreme_numbers_do_not_stop_reading(extreme_messages, job):
    assert len(ON_MESSAGES[job](extreme_messages).collect()) >= 1


@pytest.mark.parametrize("job", range(len(ON_LIVE_ROWS)))
def test_extreme_numbers_do_not_stop_live_queries(extreme_messages, job):
    assert len(ON_LIVE_ROWS[job](flatten.live_rows(extreme_messages)).collect()) >= 1


@pytest.mark.parametrize("job", range(len(ON_LAKE_ROWS)))
def test_extreme_numbers_do_not_stop_lake_queries(extreme_messages, job):
    ON_LAKE_ROWS[job](flatten.landed_rows(extreme_messages)).collect()


def test_running_counts_equal_batch_stats(spark, small_dir):
    running = {r["champion_name"]: (r["picks"], r["wins"], r["win_rate"]) for r in jobs.stream_champion_counts(spark, small_dir).collect()}
    batch = stats.champion_stats_live(flatten.live_rows(tables.read_table(spark, small_dir, "match_messages")))
    assert running == {r["champion_name"]: (r["games_played"], r["wins"], r["win_rate"]) for r in batch.collect()}


def made_up_match(match_id: str, created_ms: int, champion: str) -> bytes:
    """An invented one-player match document for the late-data test."""
    doc = {"metadata": {"matchId": match_id}, "info": {"gameCreation": created_ms, "gameDuration": 1800, "participants": [
        {"participantId": 1, "summonerName": "p", "championName": champion, "teamId": 100, "teamPosition": "TOP",
         "win": True, "kills": 1, "deaths": 1, "assists": 1, "totalDamageDealtToChampions": 100, "goldEarned": 100,
         "totalMinionsKilled": 1, "neutralMinionsKilled": 1, "visionScore": 1}]}}
    return json.dumps(doc).encode()


def write_log(path: str, first_offset: int, values: list[bytes]) -> None:
    import datetime as dt

    import pyarrow as pa

    n = len(values)
    pq.write_table(pa.table({
        "topic": ["game_matches"] * n,
        "partition": pa.array([0] * n, pa.int32()),
        "offset": pa.array(range(first_offset, first_offset + n), pa.int64()),
        "timestamp": pa.array([dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)] * n, pa.timestamp("us", tz="UTC")),
        "value": pa.array(values, pa.binary()),
    }), path)
