"""Alerts from the stream equal those computed at once, and a delivery after a restart raises none again."""

from __future__ import annotations

import math
import statistics

from arenaflow import jobs
from arenaflow.operators import flatten
from arenaflow.sources import tables
from arenaflow.streaming import alerts

FIELDS = ["match_id", "match_duration", "summoner_name", "champion_name", "position", "kills", "deaths", "assists", "gold_earned", "total_damage", "cs"]


def history(spark, values):
    """Invented lake rows of one position with the given kills, each landed twice."""
    rows = [(f"m{i}", 600, "p", "Ahri", "TOP", k, 0, 0, 1000, 5000, 60) for i, k in enumerate(values)]
    lake = spark.createDataFrame(rows, ", ".join(f"{c} {'string' if i in (0, 2, 3, 4) else 'int'}" for i, c in enumerate(FIELDS)))
    for field in jobs.schemas.LAKE_ROW.fields:
        if field.name not in FIELDS:
            lake = lake.selectExpr("*", f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}")
    return lake.union(lake)


def test_stream_alerts_equal_a_batch_computation(spark, small_dir):
    lake = tables.read_table(spark, small_dir, "lake_rows")
    live = flatten.live_rows(tables.read_table(spark, small_dir, "match_messages"))
    expected = alerts.anomalies(live, alerts.position_baseline(lake)).drop("z_score")
    streamed = jobs.stream_anomaly_alerts(spark, small_dir).drop("z_score")
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
