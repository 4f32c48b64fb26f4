"""How far the stat lines sent for prediction have moved from what the win model learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow.functions import metrics as M
from arenaflow.operators import sequences
from arenaflow.plans import models

#: Training values are cut into bins that hold about equal shares of them.
BINS = 10
#: Stands for the share of an empty bin, whose logarithm would not exist.
EMPTY_SHARE = 0.0001


def cut_points(training: DataFrame) -> DataFrame:
    """Per ``feature``, the least values that one tenth, two tenths and so on of the training values do not exceed.

    ``training`` holds ``feature`` and ``value``.  Values are counted first and the counts added up
    by ranges of values, so nothing is sorted as a whole.  There are at most nine cut points.
    """
    counts = training.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    below = sequences.over_earlier(counts, {"below": ("sum", "n")}, "feature", "value")
    totals = counts.groupBy("feature").agg(F.sum("n").alias("total"))

    def tenths(reached: Column) -> Column:
        return F.least(F.call_function("div", reached * BINS, F.col("total")), F.lit(BINS - 1))

    before = F.coalesce("below", F.lit(0))
    passes = tenths(before + F.col("n")) > tenths(before)
    return below.join(F.broadcast(totals), "feature").where(passes).groupBy("feature").agg(F.collect_set("value").alias("cuts"))


def _binned(rows: DataFrame, cuts: DataFrame, by: list[str]) -> DataFrame:
    """Per group: ``rows``, ``missing`` values, the ``mean`` of the others, and how many lie in each bin."""
    place = F.when(F.col("value").isNotNull(), F.size(F.filter("cuts", lambda cut: cut < F.col("value"))))
    return rows.join(F.broadcast(cuts), "feature", "left").withColumn("bin", place).groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        M.exact_mean_int("value").alias("mean"),
        F.array(*[F.count_if(F.col("bin") == b) for b in range(BINS)]).alias("bins"),
    )


def scoring_drift(cases: DataFrame, lake: DataFrame) -> DataFrame:
    """Per UTC day of submission and feature: missing values, means, and the population stability index.

    The index adds up, over bins, the difference of both shares times the logarithm of their ratio: 0
    where the day looks like the training data.  It is null for a day without values, and so is
    everything that needs training rows where there are none.
    """
    training = models.training_set(lake).unpivot([], models.BASE_FEATURES, "feature", "value")
    days = cases.withColumn("submitted_on", M.utc_date_of_instant("submitted_at"))
    submitted = days.unpivot(["submitted_on"], models.BASE_FEATURES, "feature", "value")
    # One row for each of the four features.
    cuts = cut_points(training)
    learned = _binned(training, cuts, ["feature"]).select(
        "feature", F.col("mean").alias("training_mean"), F.col("bins").alias("learned"), F.col("rows").alias("learned_rows")
    )

    def share(count: Column, total: Column) -> Column:
        return F.when(count == 0, EMPTY_SHARE).otherwise(F.try_divide(count, total))

    def moved(now: Column, then: Column) -> Column:
        q, p = share(now, F.col("rows") - F.col("missing")), share(then, F.col("learned_rows"))
        return (q - p) * F.ln(q / p)

    drift = F.aggregate(F.zip_with("bins", "learned", moved), F.lit(0.0), lambda total, one: total + one)
    return (
        _binned(submitted, cuts, ["submitted_on", "feature"])
        .join(F.broadcast(learned), "feature", "left")
        .select(
            "submitted_on", "feature", F.col("rows").alias("cases"), "missing", "training_mean", F.col("mean").alias("case_mean"),
            F.when(F.col("rows") > F.col("missing"), drift).alias("drift"),
        )
    )
