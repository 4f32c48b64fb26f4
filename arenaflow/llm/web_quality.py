"""Document quality learned from trusted positives and unlabelled text.

Negative examples are neither needed nor used.  A linear model over the shape of
a document minimises the non-negative unbiased risk: what the unlabelled texts
would lose as negatives, less the part that the positives among them cause, and
never below zero.  That part needs the share of positives in unlabelled text,
which is estimated first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm import texts

MAX_POSITIVES, MAX_UNLABELLED = 6000, 12000
THRESHOLD = 0.7


@dataclass
class QualityModel:
    """Weights for standardised document shapes."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def scores(self, shapes: np.ndarray) -> np.ndarray:
        z = np.clip((shapes - self.centre) / self.spread, -4, 4)
        return 1 / (1 + np.exp(-np.clip(_with_one(z) @ self.weights, -30, 30)))


def _with_one(z: np.ndarray) -> np.ndarray:
    return np.column_stack([z, np.ones(len(z))])


def document_shapes(docs: list[bytes]) -> np.ndarray:
    """Numbers that describe how each text looks, whatever it says; an empty text has all zeros."""
    out = []
    for start, stop in texts.portions([len(d) for d in docs]):
        part = docs[start:stop]
        counts, words, lines = texts.line_shapes(part)
        firsts = np.cumsum(lines) - lines
        chars = np.maximum(np.add.reduceat(counts, firsts), 0)
        n_words = np.add.reduceat(words, firsts)
        total = np.maximum(chars.sum(1), 1)
        loud = counts[:, 0] > counts[:, 1]
        distinct = np.array([len(set(d.split())) for d in part])
        again = np.array([len(split) - len(set(split)) for split in (d.split(b"\n") for d in part)])
        per_word = np.maximum(n_words, 1)
        shares = np.sqrt(chars / total[:, None])
        out.append(
            np.column_stack(
                [
                    shares,
                    np.add.reduceat(loud * words, firsts) / per_word,
                    np.minimum(total / per_word, 20) * (n_words > 0),
                    (1 - distinct / per_word) * (n_words > 0),
                    again / lines,
                    chars[:, 4] / per_word,
                    np.log1p(n_words),
                ]
            )
        )
    return np.concatenate(out) if out else np.empty((0, 12))


def positive_share(positive: np.ndarray, unlabelled: np.ndarray, least: float = 0.3) -> float:
    """Estimate the share of positives in unlabelled text from scores of both.

    Above any threshold, unlabelled texts are at least as frequent as that share
    of the positives.  The bound is tightest where only positives lie; thresholds
    that fewer than ``least`` of the positives pass are too noisy to count.
    """
    at = np.quantile(positive, np.linspace(0, 1 - least, 60))
    ratios = (unlabelled[:, None] >= at).mean(0) / (positive[:, None] >= at).mean(0)
    return float(np.clip(ratios.min(), 0.05, 0.99))


def fit(positive: np.ndarray, unlabelled: np.ndarray, share: float | None = None, steps: int = 800, rate: float = 0.05) -> QualityModel:
    """Minimise the non-negative risk by gradient steps (Adam); without ``share`` it is estimated first."""
    if not len(positive) or not len(unlabelled):
        width = positive.shape[1]
        return QualityModel(np.zeros(width), np.ones(width), np.append(np.zeros(width), 4.0))
    centre, spread = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    model = QualityModel(centre, spread, np.zeros(len(centre) + 1))
    if share is None:
        rough = fit(positive, unlabelled, 0.5, steps // 2, rate)
        share = positive_share(rough.scores(positive), rough.scores(unlabelled))
    p, u = (_with_one(np.clip((x - centre) / spread, -4, 4)) for x in (positive, unlabelled))
    mean, square = np.zeros(p.shape[1]), np.zeros(p.shape[1])
    for step in range(1, steps + 1):
        at_p, at_u = p @ model.weights, u @ model.weights
        as_negative = np.logaddexp(0, at_u).mean() - share * np.logaddexp(0, at_p).mean()
        up, uu = 1 / (1 + np.exp(-at_p)), 1 / (1 + np.exp(-at_u))
        unbiased = uu @ u / len(u) - share * (up @ p) / len(p)
        # Below zero the model has begun to tell the sampled positives apart; step back from that.
        slope = share * ((up - 1) @ p) / len(p) + unbiased if as_negative >= 0 else -unbiased
        slope = slope + 1e-4 * model.weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        model.weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return model


def held_out() -> Column:
    """Documents whose labels are kept for testing: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(
    docs: DataFrame, labels: DataFrame, max_positives: int = MAX_POSITIVES, max_unlabelled: int = MAX_UNLABELLED
) -> QualityModel:
    """Fit on at most ``max_positives`` labelled good texts and ``max_unlabelled`` texts of any kind.

    Both samples take the rows with the smallest hash of their id.
    """
    good = labels.where((F.col("quality") == 1) & ~held_out()).select("doc_id", F.lit(1).alias("quality"))
    some = docs.select("doc_id", F.lit(0).alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_unlabelled)
    shapes = [
        document_shapes(texts.as_bytes(texts.labelled_sample(docs, ids, most).toPandas()["text"]))
        for ids, most in ((good, max_positives), (some, max_unlabelled))
    ]
    return fit(*shapes)


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """How likely each text is a good one, from 0 to 1; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def score(batch: pd.Series) -> pd.Series:
        return pd.Series(model.scores(document_shapes(texts.as_bytes(batch))))

    return score(text)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, and the class it gives."""
    docs = texts.read(spark, tables_dir, "documents")
    model = train(docs, texts.read(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
