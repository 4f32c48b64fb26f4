"""A random forest for two classes, grown on Spark level by level.

Rows are cut into bins once and cached as blocks of bytes.  For each level, every
task counts the classes in each bin of each node over its blocks; the counts are
summed by tree, and the best split of each node follows from the sums.  The work
is in proportion to the rows.  What is sent between machines depends on the
trees and the number of tasks, not on the rows.
"""

from __future__ import annotations

import base64
import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32
#: Rows of a block at most.
BLOCK = 1 << 16
#: A node is split only if it holds this many rows.
MIN_ROWS = 5

#: How often a row is drawn for a tree, by a random number of 16 bits: a bootstrap sample, as Poisson counts of mean 1.
_DRAWS = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 9)])), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def bin_edges(rows: DataFrame, features: list[str]) -> list[np.ndarray]:
    """At most ``BINS - 1`` edges for each feature: between all of its values if they are few, else at its quantiles."""
    edges = []
    for found in rows.approxQuantile(features, np.linspace(0, 1, 1001).tolist(), 0.0005):
        values = np.unique(found)
        if len(values) > BINS:
            values = np.unique(np.array(found)[np.linspace(0, 1000, BINS).astype(int)])
        edges.append((values[:-1] + values[1:]) / 2)
    return edges


def binned(columns: list[np.ndarray], edges: list[np.ndarray]) -> np.ndarray:
    """The bin of each value, a row for each row; missing values fall in the last bin."""
    return np.stack([np.searchsorted(e, c).astype(np.uint8) for e, c in zip(edges, columns)], axis=1)


class Trees:
    """Nodes of all trees as arrays, in the order of a full binary tree; a leaf is its own left child."""

    def __init__(self, trees: int, depth: int):
        shape = trees, (2 << depth) - 1
        self.feature = np.zeros(shape, np.int64)
        self.edge = np.full(shape, 255, np.uint8)
        self.left = np.tile(np.arange(shape[1]), (trees, 1))
        self.share = np.full(shape, 0.5)

    def leaves(self, tree: int, values: np.ndarray, at: np.ndarray, levels: int) -> np.ndarray:
        """The node that each row reaches after ``levels`` steps; ``at`` is where its bins start in ``values``."""
        feature, edge, left = self.feature[tree], self.edge[tree], self.left[tree]
        node = np.zeros(len(at), np.int64)
        for _ in range(levels):
            right = values.take(at + feature.take(node)) > edge.take(node)
            node = left.take(node)
            node += right
        return node


def blocks(rows: DataFrame, features: list[str], label: str, edges: list[np.ndarray]) -> DataFrame:
    """``rows`` as blocks of bytes: for each row its bins, then its label.

    Later every task sends counts for all nodes, so there are no more partitions than can run at once.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for batch in batches:
            columns = [batch[c].to_numpy(float) for c in features]
            held.append(np.column_stack([binned(columns, edges), batch[label].to_numpy(np.uint8)]))
            n += len(batch)
            if n >= BLOCK:
                full = np.concatenate(held)
                yield pd.DataFrame({"data": [full[i : i + BLOCK].tobytes() for i in range(0, n - n % BLOCK, BLOCK)]})
                held, n = [full[n - n % BLOCK :]], n % BLOCK
        if n:
            yield pd.DataFrame({"data": [np.concatenate(held).tobytes()]})

    numbered = F.monotonically_increasing_id().alias("block")
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    return rows.select(*features, label).coalesce(tasks).mapInPandas(pack, "data binary").select(numbered, "data")


def class_counts(data: DataFrame, trees: Trees, level: int, chosen: np.ndarray, width: int, seed: int) -> DataFrame:
    """For each task and tree, the rows of each class by node of ``level``, chosen feature and bin.

    ``chosen`` holds the features to try, by tree, try and node; ``width`` is the number of features.
    """
    n_trees, tries, nodes = chosen.shape
    size = nodes * BINS * 2

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((n_trees, tries, size))
        for batch in batches:
            for block, data in zip(batch["block"], batch["data"]):
                values = np.frombuffer(data, np.uint8)
                for tree in range(n_trees):
                    rng = np.random.default_rng([seed, block, tree])
                    drawn = _DRAWS.take(rng.integers(0, 1 << 16, len(values) // (width + 1), np.uint16))
                    rows = np.flatnonzero(drawn != 0)
                    at = rows * (width + 1)
                    node = trees.leaves(tree, values, at, level) - (nodes - 1)
                    weight = drawn.take(rows).astype(float)
                    if node.min(initial=0) < 0:  # rows in leaves of earlier levels
                        inside = np.flatnonzero(node >= 0)
                        node, at, weight = node.take(inside), at.take(inside), weight.take(inside)
                    place = node * (BINS * 2) + values.take(at + width)
                    for i in range(tries):
                        bins = values.take(at + chosen[tree, i].take(node))
                        counts[tree, i] += np.bincount(place + 2 * bins, weight, size)
        for tree in range(n_trees):
            yield pd.DataFrame({"tree": [tree], "counts": [counts[tree].tobytes()]})

    return data.mapInPandas(count, "tree int, counts binary")


def best_splits(counts: np.ndarray) -> np.ndarray:
    """For each node its best split by Gini impurity.

    ``counts`` are rows by try, node, bin and class.  Returns, in this order: the
    try, the edge, the decrease of impurity times rows (0: no split), rows and
    rows of class 1 on the left, and those on the right.
    """
    left = counts.cumsum(axis=2)
    right = left[:, :, -1:] - left

    def impurity(side: np.ndarray) -> np.ndarray:
        return 2 * side[..., 0] * side[..., 1] / np.maximum(side.sum(-1), 1)

    whole = left[:, :, -1:]
    gain = impurity(whole) - impurity(left) - impurity(right)
    rows = whole.sum(-1)
    gain[(left.sum(-1) == 0) | (right.sum(-1) == 0) | (rows < MIN_ROWS) | (gain < 1e-12 * rows)] = 0
    flat = gain.transpose(1, 0, 2).reshape(gain.shape[1], -1)
    tried, edge = np.divmod(flat.argmax(axis=1), BINS)
    node = np.arange(len(flat))
    sides = [s[tried, node, edge] for s in (left, right)]
    return np.stack([tried, edge, flat.max(axis=1), *[x for s in sides for x in (s.sum(-1), s[:, 1])]])


class _Columns(Params):
    featureCols = Param(Params._dummy(), "featureCols", "numeric columns to learn from", TypeConverters.toListString)


class Forest(Estimator, _Columns):
    """Learns a 0/1 column from numeric columns without nulls, with ceil(sqrt(features)) of them tried at each node."""

    labelCol = Param(Params._dummy(), "labelCol", "column with 0 or 1", TypeConverters.toString)
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "levels of splits at most", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of all random choices", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, featureCols: list[str], labelCol: str = "label", numTrees: int = 100, maxDepth: int = 10, seed: int = 42):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(labelCol="label", numTrees=100, maxDepth=10, seed=42)

    def _fit(self, rows: DataFrame) -> ForestModel:
        features, n_trees, depth, seed = (self.getOrDefault(p) for p in ("featureCols", "numTrees", "maxDepth", "seed"))
        if rows.isEmpty():
            raise ValueError("no rows to grow a forest from")
        edges = bin_edges(rows, features)
        data = blocks(rows, features, self.getOrDefault("labelCol"), edges).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            trees, importances = self._grow(data, len(features), n_trees, depth, seed)
        finally:
            data.unpersist()
        return ForestModel()._with(features, edges, trees, importances)

    def _grow(self, data: DataFrame, width: int, n_trees: int, depth: int, seed: int) -> tuple[Trees, np.ndarray]:
        trees, gains = Trees(n_trees, depth), np.zeros((n_trees, width))
        tries = int(np.ceil(np.sqrt(width)))

        def split(group: pd.DataFrame) -> pd.DataFrame:
            total = sum(np.frombuffer(c) for c in group["counts"])
            return pd.DataFrame({"tree": group["tree"][:1], "splits": [best_splits(total.reshape(tries, -1, BINS, 2)).tobytes()]})

        for level in range(depth):
            nodes = 1 << level
            rng = np.random.default_rng([seed, level])
            chosen = rng.random((n_trees, width, nodes)).argsort(axis=1)[:, :tries]
            counts = class_counts(data, trees, level, chosen, width, seed)
            # One row of splits for each tree.
            found = counts.groupBy("tree").applyInPandas(split, "tree int, splits binary").collect()
            grown = False
            for tree, splits in found:
                tried, edge, gain, *sides = np.frombuffer(splits).reshape(7, nodes)
                if level == 0:
                    trees.share[tree, 0] = (sides[1] + sides[3])[0] / max(1, (sides[0] + sides[2])[0])
                at = np.flatnonzero(gain > 0)
                node, feature = at + nodes - 1, chosen[tree, tried[at].astype(int), at]
                trees.feature[tree, node], trees.edge[tree, node], trees.left[tree, node] = feature, edge[at], 2 * node + 1
                for side in (0, 1):
                    trees.share[tree, 2 * node + 1 + side] = sides[2 * side + 1][at] / sides[2 * side][at]
                np.add.at(gains[tree], feature, gain[at])
                grown = grown or len(at) > 0
            if not grown:
                break
        shares = gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)
        return trees, shares.sum(axis=0) / max(shares.sum(), 1e-300)


class ForestModel(Model, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability``, the mean over the trees of the shares of both classes in the row's leaf."""

    grown = Param(Params._dummy(), "grown", "edges, trees and importances, as a NumPy archive in base 64", TypeConverters.toString)

    def _with(self, features: list[str], edges: list[np.ndarray], trees: Trees, importances: np.ndarray) -> ForestModel:
        archive = io.BytesIO()
        np.savez_compressed(archive, *edges, importances=importances, **vars(trees))
        return self._set(featureCols=features, grown=base64.b64encode(archive.getvalue()).decode())

    def _arrays(self) -> dict[str, np.ndarray]:
        return dict(np.load(io.BytesIO(base64.b64decode(self.getOrDefault("grown")))))

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share in the decrease of impurity, averaged over the trees."""
        return Vectors.dense(self._arrays()["importances"])

    def _transform(self, rows: DataFrame) -> DataFrame:
        features, arrays = self.getOrDefault("featureCols"), self._arrays()
        edges = [arrays[f"arr_{i}"] for i in range(len(features))]
        trees = Trees(1, 0)
        vars(trees).update({name: arrays[name] for name in vars(trees)})
        n_trees, nodes = trees.share.shape

        @F.pandas_udf("double")
        def share(*columns: pd.Series) -> pd.Series:
            values = binned([c.to_numpy(float) for c in columns], edges)
            at = np.arange(len(values)) * len(edges)
            total = np.zeros(len(values))
            for tree in range(n_trees):
                total += trees.share[tree].take(trees.leaves(tree, values.ravel(), at, nodes.bit_length() - 1))
            return pd.Series(total / n_trees)

        scored = rows.withColumn("_share", share(*[F.col(f).cast("double") for f in features]))
        return scored.withColumn("probability", array_to_vector(F.array(1 - F.col("_share"), "_share"))).drop("_share")
