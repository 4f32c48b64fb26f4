"""The forest: its counts and splits against direct computation, what it sends, and its saved copy."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from arenaflow.plans import forest, models


def made_up_rows(spark, n):
    """Made-up rows: the label is 1 where exactly one of x and y is large; z says nothing."""
    rows = spark.range(n).select(*[(F.pmod(F.xxhash64("id", F.lit(c)), F.lit(1000)) / 10.0).alias(c) for c in "xyz"])
    return rows.withColumn("label", ((F.col("x") > 50) != (F.col("y") > 30)).cast("double"))


def test_best_split_equals_brute_force():
    counts = np.random.default_rng(1).integers(0, 4, (3, 5, forest.BINS, 2)).astype(float)
    counts[1:] = counts[0, :, ::-1], np.roll(counts[0], 7, axis=1)
    tried, edge, gain, *sides = forest.best_splits(counts)
    gini = lambda c: c.sum() * (1 - ((c / c.sum()) ** 2).sum()) if c.sum() else 0.0
    for node in range(5):
        cuts = {(i, e): (counts[i, node, : e + 1].sum(0), counts[i, node, e + 1 :].sum(0)) for i in range(3) for e in range(forest.BINS)}
        gains = {k: gini(a + b) - gini(a) - gini(b) for k, (a, b) in cuts.items()}
        assert abs(gain[node] - max(gains.values())) < 1e-9
        a, b = cuts[int(tried[node]), int(edge[node])]
        assert [s[node] for s in sides] == [a.sum(), a[1], b.sum(), b[1]]


def test_small_or_pure_nodes_are_not_split():
    counts = np.zeros((1, 2, forest.BINS, 2))
    counts[0, 0, 3, 0] = counts[0, 0, 9, 1] = 2
    counts[0, 1, 3, 1] = counts[0, 1, 9, 1] = 50
    assert forest.best_splits(counts)[2].tolist() == [0, 0]


def test_what_a_level_sends_does_not_grow_with_the_rows(spark):
    features, chosen = ["x", "y", "z"], np.zeros((4, 2, 1), int)
    sent = []
    for n in (4_000, 40_000):
        rows = made_up_rows(spark, n)
        data = forest.blocks(rows, features, "label", forest.bin_edges(rows, features))
        assert data.agg(F.sum(F.length("data"))).first()[0] == 4 * n
        found = forest.class_counts(data, forest.Trees(4, 3), 0, chosen, 3, 7).collect()
        sent.append(sum(len(r["counts"]) for r in found))
        drawn = sum(np.frombuffer(r["counts"]).sum() for r in found) / 8
        assert abs(drawn - n) < 5 * (n / 4) ** 0.5
    assert sent[0] == sent[1]


def test_forest_learns_and_its_saved_copy_scores_alike(spark, workdir):
    rows = made_up_rows(spark, 6_000)
    model = Pipeline(stages=[forest.Forest(featureCols=["x", "y", "z"], numTrees=20, maxDepth=5)]).fit(rows.where("z < 70"))
    model.write().save(f"{workdir}/forest")
    test = rows.where("z >= 70").withColumn("x", F.when(F.col("x") != 3, F.col("x")))
    scored, again = (models.win_probability(m, test, ["x", "y", "z"]).collect() for m in (model, models.load_model(f"{workdir}/forest")))
    assert scored == again and all((r["win_probability"] is None) == (r["x"] is None) for r in scored)
    right = [(r["win_probability"] >= 0.5) == (r["label"] == 1) for r in scored if r["x"] is not None]
    assert np.mean(right) > 0.95
    importances = model.stages[-1].featureImportances
    assert abs(sum(importances) - 1) < 1e-9 and importances[2] < 0.1
