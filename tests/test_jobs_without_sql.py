"""Queries whose results plain SQL cannot fix exactly: checked against a batch twin, laws or held-out figures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arenaflow import jobs, schemas
from arenaflow.operators import flatten, quality, stats
from arenaflow.plans import models
from arenaflow.sources import tables
from compare import assert_same_rows, duckdb_rows


@pytest.fixture(params=["small_dir", "odd_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_live_stream_equals_batch_documents(spark, tables_dir):
    streamed = jobs.live_enrich_stream(spark, tables_dir)
    batch = flatten.live_rows(tables.read_table(spark, tables_dir, "match_messages"))
    assert streamed.columns == batch.columns
    assert_same_rows([tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()], batch.columns)


def test_match_summary_team_totals(spark, tables_dir):
    got = jobs.match_summary(spark, tables_dir).drop("created_at")
    cols, expected = duckdb_rows(stats.MATCH_TEAM_TOTALS_SQL, tables_dir)
    assert got.columns == cols
    assert_same_rows([tuple(r) for r in got.collect()], expected, cols)


def test_match_etl_keeps_one_clean_row_per_key(spark, tables_dir):
    got = jobs.match_etl(spark, tables_dir)
    lake = tables.read_table(spark, tables_dir, "lake_rows")
    day = tables.latest_ingest_date(lake)
    clean = quality.clean(tables.lake_day(lake, day)).withColumn("match_date", F.date_format("match_date", "yyyy-MM-dd"))
    clean = clean.select(*schemas.PLAYER_PERFORMANCE_COLUMNS)
    assert got.count() == got.select(*schemas.PLAYER_KEY).distinct().count()
    assert got.count() == clean.select(*schemas.PLAYER_KEY).distinct().count()
    clean_rows = {tuple(r) for r in clean.collect()}
    assert all(tuple(r) in clean_rows for r in got.collect())


def test_stats_etl_keeps_one_clean_row_per_key(spark, tables_dir):
    got = jobs.stats_etl(spark, tables_dir)
    lake = tables.read_table(spark, tables_dir, "lake_rows")
    day = tables.latest_ingest_date(lake)
    feats = quality.with_features(quality.clean(tables.lake_day(lake, day))).select(*schemas.MATCH_PARTICIPANTS_COLUMNS)
    key = schemas.MATCH_PARTICIPANTS_KEY
    assert got.count() == got.select(*key).distinct().count() == feats.select(*key).distinct().count()
    feat_rows = {tuple(r) for r in feats.collect()}
    assert all(tuple(r) in feat_rows for r in got.collect())


def test_stream_scores_equal_batch_scores(spark, small_dir):
    streamed = jobs.stream_predict(spark, small_dir)
    live = flatten.live_rows(tables.read_table(spark, small_dir, "match_messages"))
    assert streamed.count() == live.count()
    scored = streamed.where(F.col("win_probability").isNotNull())
    complete = models.complete_rows(live, models.BASE_FEATURES)
    assert scored.count() == complete.count()
    assert scored.where(
        (F.col("prediction") == "WIN") != (F.col("win_probability") >= 0.5)
    ).count() == 0


def test_hourly_match_estimates_within_five_percent(spark, small_dir):
    est = {r["bucket_start"]: r for r in jobs.approx_distinct_matches_over_time(spark, small_dir).collect()}
    exact = {r["bucket_start"]: r for r in jobs.count_over_time(spark, small_dir).collect()}
    assert est.keys() == exact.keys()
    for k, r in est.items():
        assert r["documents"] == exact[k]["documents"]
        assert abs(r["matches_est"] - exact[k]["matches"]) <= 0.05 * exact[k]["matches"]


def test_model_accuracy_counts(spark, small_dir):
    r = jobs.model_accuracy(spark, small_dir).first()
    assert r["true_pos"] + r["false_pos"] + r["true_neg"] + r["false_neg"] == r["n_test"]
    split = jobs.train_test_split(spark, small_dir).where("split = 'test'")
    assert r["n_test"] == split.count()
    assert r["true_pos"] + r["false_neg"] == split.where("label = 1.0").count()
    assert r["accuracy"] > 0.5 and r["above_chance"]


def test_forest_sizes_and_held_out_accuracy(spark, small_dir):
    r = jobs.train_forest(spark, small_dir).first()
    assert r["n_train"] + r["n_test"] == r["rows_used"]
    assert abs(r["n_test"] - 0.2 * r["rows_used"]) <= 4 * (r["rows_used"] * 0.16) ** 0.5
    assert r["accuracy"] > 0.5
