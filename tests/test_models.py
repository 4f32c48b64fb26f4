"""Models: the fit against an independent solver, split stability, save and load, scoring labels."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from arenaflow import jobs
from arenaflow.plans import models
from arenaflow.sources import tables


def newton_logistic(x: np.ndarray, y: np.ndarray, iters: int = 50) -> np.ndarray:
    """Minimise sum of log-loss + ||w||^2 / 2 (intercept unpenalised) by Newton's method."""
    xb = np.hstack([np.ones((len(x), 1)), x])
    beta = np.zeros(xb.shape[1])
    penalty = np.eye(xb.shape[1])
    penalty[0, 0] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-(xb @ beta)))
        grad = xb.T @ (p - y) + penalty @ beta
        hess = (xb * (p * (1 - p))[:, None]).T @ xb + penalty
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_coefficients_match_newton_solver(spark, small_dir):
    rows = models.training_set(tables.read_table(spark, small_dir, "lake_rows"))
    data = np.array(rows.select(*models.BASE_FEATURES, "label").collect(), dtype=float)
    expected = newton_logistic(data[:, :4], data[:, 4])
    got = [c for _, c in models.coefficients(models.fit_logistic(rows))]
    np.testing.assert_allclose(got, expected, rtol=1e-4, atol=1e-7)


def test_split_does_not_depend_on_partitioning(spark, small_dir):
    rows = models.training_rows(tables.read_table(spark, small_dir, "lake_rows"))
    a = models.train_test_split(rows.repartition(1)).groupBy("split").count().collect()
    b = models.train_test_split(rows.repartition(7)).groupBy("split").count().collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    n = rows.count()
    test = dict(map(tuple, a))["test"]
    assert abs(test - 0.3 * n) <= 4 * (n * 0.3 * 0.7) ** 0.5


def test_roundtrip_scores_equal(spark, small_dir):
    rows = jobs.model_roundtrip(spark, small_dir).collect()
    assert rows and all(r["saved_probability"] == r["loaded_probability"] for r in rows)


def test_prediction_labels_and_nulls(spark, small_dir):
    model = models.fit_logistic(models.training_set(tables.read_table(spark, small_dir, "lake_rows")))
    # Made-up stat lines: one complete, one with a null feature, one negative count.
    cases = spark.createDataFrame(
        [(1, 15, 1, 20, 15000), (2, None, 3, 4, 9000), (3, 2, -2, 1, 1200)],
        "case_id bigint, kills int, deaths int, assists int, gold_earned int",
    )
    out = {r["case_id"]: r for r in models.predictions(model, cases).collect()}
    assert out[1]["stats_label"] == "15K/1D/20A" and out[1]["gold_label"] == "15,000g"
    assert out[1]["confidence"] >= 50.0 and out[1]["prediction"] in ("WIN", "LOSS")
    assert out[2]["prediction"] is None and out[2]["win_probability"] is None and out[2]["stats_label"] is None
    assert out[3]["stats_label"] == "2K/-2D/1A" and out[3]["win_probability"] is not None


def test_empty_training_set_fails(spark, small_dir):
    lake = tables.read_table(spark, small_dir, "lake_rows").where(F.lit(False))
    with pytest.raises(models.EmptyTrainingSet):
        models.require_rows(models.training_set(lake))


def test_missing_model_fails(spark, workdir):
    with pytest.raises(Exception):
        models.load_model(f"{workdir}/no-model-here")


def test_summary_adds_up(spark, small_dir):
    s = jobs.prediction_summary(spark, small_dir).first()
    assert s["predicted_wins"] + s["predicted_losses"] == s["cases"]
    assert abs(s["win_pct"] + s["loss_pct"] - 100.0) < 1e-9


def brute_auc(pairs):
    """Share of (positive, negative) pairs ranked correctly, ties counting one half."""
    pos = [p for p, y in pairs if y == 1.0]
    neg = [p for p, y in pairs if y == 0.0]
    score = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return score / (len(pos) * len(neg))


def test_classifier_metrics_against_brute_force(spark):
    # Made-up scores with ties and both classes.
    rows = [(0.9, 1.0), (0.8, 1.0), (0.8, 0.0), (0.6, 0.0), (0.6, 1.0), (0.55, 0.0), (0.3, 1.0), (0.2, 0.0), (0.2, 0.0)]
    scored = spark.createDataFrame(rows, "win_probability double, label double")
    m = models.classifier_metrics(scored, "made-up").first()
    assert abs(m["roc_auc"] - brute_auc(rows)) < 1e-12
    tp = sum(1 for p, y in rows if p >= 0.5 and y == 1.0)
    fp = sum(1 for p, y in rows if p >= 0.5 and y == 0.0)
    fn = sum(1 for p, y in rows if p < 0.5 and y == 1.0)
    assert m["precision"] == tp / (tp + fp) and m["recall"] == tp / (tp + fn)


def test_feature_importance_is_a_ranking(spark, small_dir):
    rows = jobs.feature_importance(spark, small_dir).collect()
    assert sorted(r["feature"] for r in rows) == sorted(models.EXTENDED_FEATURES)
    assert abs(sum(r["importance"] for r in rows) - 1.0) < 1e-9
    assert sorted(r["rank"] for r in rows) == list(range(1, 10))
    ranked = sorted(rows, key=lambda r: r["rank"])
    assert all(a["importance"] >= b["importance"] for a, b in zip(ranked, ranked[1:]))
