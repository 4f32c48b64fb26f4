"""Win-prediction models.

* A logistic regression on four raw stat features (kills, deaths, assists,
  gold), fitted on cleaned participant rows and saved as a ``PipelineModel``.
* A random forest on richer per-participant features: champion and role
  codes, the player's averages over earlier games, per-minute rates, vision.

Splits are a pure function of a seed and the row's content, so the same seed
gives the same split at any partitioning.  Training, scoring and metrics are
distributed: no table rows pass through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow.functions import metrics as M
from arenaflow.operators import quality, sequences
from arenaflow.plans.forest import Forest

BASE_FEATURES = ["kills", "deaths", "assists", "gold_earned"]
EXTENDED_FEATURES = [
    "champion_id", "role_encoded", "avg_kills", "avg_deaths", "avg_assists",
    "gold_per_minute", "damage_per_minute", "cs_per_minute", "vision_score",
]


class EmptyTrainingSet(ValueError):
    """Raised when there are no rows to train on."""


# --------------------------------------------------------------------------
# Training rows and split
# --------------------------------------------------------------------------


def training_rows(lake: DataFrame) -> DataFrame:
    """Cleaned lake rows with a known result: four features, label and lineage.

    Repeats are kept: each landed row is one training example.
    """
    return (
        quality.clean(lake)
        .where(F.col("win").isNotNull())
        .select(
            "kafka_partition", "kafka_offset", "summoner_name", *BASE_FEATURES,
            F.col("win").cast("double").alias("label"),
        )
    )


def training_set(lake: DataFrame) -> DataFrame:
    """The four features and the label of every training row."""
    return training_rows(lake).select(*BASE_FEATURES, "label")


def require_rows(rows: DataFrame) -> DataFrame:
    """Fail when ``rows`` is empty (one row is fetched to check)."""
    if rows.isEmpty():
        raise EmptyTrainingSet("no training rows: the cleaned input has no rows with a known result")
    return rows


def split_flag(columns: list[str], seed: int, test_share: float) -> Column:
    """True for rows drawn into the test side.

    A 64-bit hash of the seed and the row's values gives a uniform draw in
    [0, 1); equal rows land on the same side at any partitioning.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    draw = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return draw < F.lit(test_share)


def train_test_split(rows: DataFrame, seed: int = 42, test_share: float = 0.3) -> DataFrame:
    """Add ``split``: 'test' with probability ``test_share``, else 'train'."""
    flag = split_flag(rows.columns, seed, test_share)
    return rows.withColumn("split", F.when(flag, F.lit("test")).otherwise(F.lit("train")))


# --------------------------------------------------------------------------
# Logistic win model
# --------------------------------------------------------------------------


def logistic_pipeline(n_rows: int, features: list[str] = BASE_FEATURES, max_iter: int = 1000) -> Pipeline:
    """Logistic regression minimising summed log-loss + ||w||^2 / 2 on raw features.

    MLlib minimises the mean log-loss + regParam/2 ||w||^2, so ``regParam`` =
    1/n gives the same minimiser; ``standardization=False`` penalises the raw
    weights and the intercept is not penalised.
    """
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=max_iter, regParam=1.0 / max(n_rows, 1),
        elasticNetParam=0.0, standardization=False, fitIntercept=True, tol=1e-10,
    )
    return Pipeline(stages=[assembler, lr])


def fit_logistic(rows: DataFrame, max_iter: int = 1000) -> PipelineModel:
    """Fit the logistic win model on ``rows`` (features and ``label``)."""
    rows = rows.persist()
    try:
        n = rows.count()
        if n == 0:
            raise EmptyTrainingSet("no training rows")
        return logistic_pipeline(n, max_iter=max_iter).fit(rows)
    finally:
        rows.unpersist()


def coefficients(model: PipelineModel, features: list[str] = BASE_FEATURES) -> list[tuple[str, float]]:
    """(term, coefficient) pairs: the intercept, then one weight per feature."""
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + [(f, float(w)) for f, w in zip(features, lr.coefficients.toArray())]


def win_probability(model: PipelineModel, rows: DataFrame, features: list[str] = BASE_FEATURES) -> DataFrame:
    """Add ``win_probability``; null when any feature is null."""
    complete = F.lit(True)
    for f in features:
        complete = complete & F.col(f).isNotNull()
    scored = model.transform(rows)
    p = vector_to_array("probability")[1]
    out = scored.withColumn("win_probability", F.when(complete, p))
    return out.drop("features", "rawPrediction", "probability", "prediction")


def predicted_win(probability: Column | str = "win_probability") -> Column:
    """A win is predicted when its probability is at least 0.5."""
    p = F.col(probability) if isinstance(probability, str) else probability
    return p >= F.lit(0.5)


def accuracy_report(scored: DataFrame) -> DataFrame:
    """Test rows, confusion counts, accuracy and whether it beats chance."""
    pred, actual = predicted_win(), F.col("label") == 1.0
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(pred & actual).alias("true_pos"),
        F.count_if(pred & ~actual).alias("false_pos"),
        F.count_if(~pred & ~actual).alias("true_neg"),
        F.count_if(~pred & actual).alias("false_neg"),
    ).withColumn(
        "accuracy", F.try_divide((F.col("true_pos") + F.col("true_neg")).cast("double"), F.col("n_test"))
    ).withColumn("above_chance", F.coalesce(F.col("accuracy") > 0.5, F.lit(False)))


def predictions(model: PipelineModel, cases: DataFrame) -> DataFrame:
    """Score stat lines: outcome, confidence and display labels.

    Confidence is 100 times the probability of the predicted class.  Values are
    scored as given, negatives included; a null feature gives null scores.
    """
    scored = win_probability(model, cases)
    p = F.col("win_probability")
    win = predicted_win(p)
    return scored.select(
        "case_id",
        F.when(win, F.lit("WIN")).when(p.isNotNull(), F.lit("LOSS")).alias("prediction"),
        p.alias("win_probability"),
        (F.when(win, p).otherwise(F.lit(1.0) - p) * F.lit(100.0)).alias("confidence"),
        F.concat(
            F.col("kills").cast("string"), F.lit("K/"), F.col("deaths").cast("string"), F.lit("D/"),
            F.col("assists").cast("string"), F.lit("A"),
        ).alias("stats_label"),
        F.concat(F.format_number(F.col("gold_earned"), 0), F.lit("g")).alias("gold_label"),
    )


def prediction_summary(predicted: DataFrame) -> DataFrame:
    """Cases scored, skipped, predicted wins and losses with shares, mean confidence."""
    scored = F.col("prediction").isNotNull()
    agg = predicted.agg(
        F.count_if(scored).alias("cases"),
        F.count_if(~scored | F.col("prediction").isNull()).alias("skipped"),
        F.count_if(F.col("prediction") == "WIN").alias("predicted_wins"),
        F.count_if(F.col("prediction") == "LOSS").alias("predicted_losses"),
        F.avg(F.when(scored, F.col("confidence"))).alias("mean_confidence"),
    )
    return agg.select(
        "cases", "skipped", "predicted_wins", "predicted_losses",
        F.try_divide(F.col("predicted_wins") * F.lit(100.0), F.col("cases")).alias("win_pct"),
        F.try_divide(F.col("predicted_losses") * F.lit(100.0), F.col("cases")).alias("loss_pct"),
        "mean_confidence",
    )


def load_model(path: str, session: SparkSession | None = None) -> PipelineModel:
    """Load a saved model, into ``session`` where one is given; fails when nothing is saved at ``path``."""
    reader = PipelineModel.read()
    return (reader.session(session) if session else reader).load(path)


# --------------------------------------------------------------------------
# Extended features and the forest
# --------------------------------------------------------------------------


def _code(rows: DataFrame, column: str) -> Column:
    """0-based rank of a value among the distinct non-null values of ``column``, in binary order.

    The sorted distinct values (one per champion or role) are gathered by a
    partial aggregate into one array, used as a scalar subquery; no row is
    joined or moved to a single task.
    """
    names = rows.select(F.array_sort(F.collect_set(column))).scalar()
    return (F.array_position(names, F.col(column)) - 1).cast("int")


def extended_features(lake: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Richer per-participant model features (each landed participant once), with the lake's columns ``keep``.

    ``avg_kills``, ``avg_deaths`` and ``avg_assists`` cover the same player's
    strictly earlier games by (match time, match id), 0 when there are none.
    """
    known = quality.clean(lake).where(F.col("win").isNotNull())
    rows = quality.with_features(quality.distinct_participants(known))
    rows = rows.withColumn("_t", M.epoch_millis("match_timestamp"))
    history = sequences.earlier_sums(
        rows,
        ["summoner_name"],
        ["_t", "match_id"],
        F.floor(F.col("_t") / F.lit(60_000)),
        {"_n": F.lit(1), "_k": F.col("kills").cast("long"), "_d": F.col("deaths").cast("long"),
         "_a": F.col("assists").cast("long")},
    )

    def mean(total: str) -> Column:
        return F.coalesce(F.try_divide(F.col(total).cast("double"), F.col("_n")), F.lit(0.0))

    return history.select(
        "match_id",
        "summoner_name",
        # Replays do not change the set of names, so the codes skip de-duplication.
        _code(known, "champion_name").alias("champion_id"),
        _code(known, "position").alias("role_encoded"),
        mean("_k").alias("avg_kills"),
        mean("_d").alias("avg_deaths"),
        mean("_a").alias("avg_assists"),
        "gold_per_minute",
        "damage_per_minute",
        "cs_per_minute",
        "vision_score",
        F.col("win").cast("double").alias("label"),
        *keep,
    )


def complete_rows(rows: DataFrame, features: list[str]) -> DataFrame:
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return rows.where(cond)


def forest_pipeline(num_trees: int = 100, max_depth: int = 10, seed: int = 42) -> Pipeline:
    """Random forest on the extended features; nodes of fewer than five rows are not split.

    MLlib's own forest keeps two numbers for every row and tree, which do not
    fit in memory for large tables, so :mod:`arenaflow.plans.forest` grows the trees.
    """
    return Pipeline(stages=[Forest(featureCols=EXTENDED_FEATURES, labelCol="label", numTrees=num_trees, maxDepth=max_depth, seed=seed)])


def feature_importance(model: PipelineModel, spark: SparkSession) -> DataFrame:
    """Features ranked by the forest's impurity-decrease importance (ties by name)."""
    from pyspark.sql import Window

    weights = model.stages[-1].featureImportances.toArray()
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())])
    # One row per model feature: nine values read from the fitted model.
    df = spark.createDataFrame([(f, float(w)) for f, w in zip(EXTENDED_FEATURES, weights)], schema)
    order = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return df.withColumn("rank", F.row_number().over(order).cast("int"))


def classifier_metrics(scored: DataFrame, model_name: str) -> DataFrame:
    """Precision, recall, F1 and exact ROC-AUC (ties count one half) of test predictions.

    ``scored`` holds ``label`` and ``win_probability``.  The AUC uses MLlib's
    distributed ROC with no down-sampling of thresholds.
    """
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="win_probability", labelCol="label", metricName="areaUnderROC", numBins=0
    )
    auc = evaluator.evaluate(scored.where(F.col("win_probability").isNotNull()))
    pred, actual = predicted_win(), F.col("label") == 1.0
    counts = scored.agg(
        F.count_if(pred & actual).alias("tp"), F.count_if(pred & ~actual).alias("fp"),
        F.count_if(~pred & actual).alias("fn"),
    )
    precision = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))
    return (
        counts.select(precision.alias("precision"), recall.alias("recall"))
        .select(
            F.lit(model_name).alias("model"), "precision", "recall",
            F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")).alias(
                "f1"
            ),
            F.lit(auc).cast("double").alias("roc_auc"),
        )
    )


def roc_auc(scored: DataFrame) -> float | None:
    """Chance that a won row gets a higher win probability than a lost one, ties counting half; null without both."""
    classes = scored.agg(F.count_distinct("label")).first()[0]
    if classes < 2:
        return None
    # No bins: every distinct probability is a threshold.
    return BinaryClassificationEvaluator(rawPredictionCol="win_probability", labelCol="label", numBins=0).evaluate(scored)


def select_model(lake: DataFrame, path: str, seed: int = 42, test_share: float = 0.3) -> DataFrame:
    """Fit the logistic and the forest model on the same matches, compare them on the others, save the better one.

    Matches are drawn whole: players of one match share its result, so a match on both sides would
    give it away.  The model that ranks unseen rows better is saved to ``path``, the logistic one where
    they rank alike or cannot be compared.  Fails when there are no training rows.
    """
    rows = complete_rows(extended_features(lake, BASE_FEATURES), EXTENDED_FEATURES)
    split = rows.withColumn("test", split_flag(["match_id"], seed, test_share)).persist()
    try:
        train, test = require_rows(split.where("not test")), split.where("test")
        fitted = {
            "logistic": (fit_logistic(train.select(*BASE_FEATURES, "label")), BASE_FEATURES),
            "forest": (forest_pipeline().fit(train), EXTENDED_FEATURES),
        }
        scored = {name: win_probability(model, test, features) for name, (model, features) in fitted.items()}
        quality_of = {name: (accuracy_report(s).first()["accuracy"], roc_auc(s)) for name, s in scored.items()}
        sizes = (train.count(), test.count())
    finally:
        split.unpersist()
    better = "forest" if (quality_of["forest"][1] or 0.0) > (quality_of["logistic"][1] or 0.0) else "logistic"
    fitted[better][0].write().save(path)
    # Two rows of figures, one for each model.
    return lake.sparkSession.createDataFrame(
        [(name, *sizes, *figures, name == better) for name, figures in quality_of.items()],
        "model string, n_train bigint, n_test bigint, accuracy double, roc_auc double, chosen boolean",
    )
