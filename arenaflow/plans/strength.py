"""How much each champion adds to its team's chance of winning.

A match compares two teams, so the model is a logistic regression on signed
counts: +1 for each blue champion, -1 for each red one.  A champion's weight
then allows for its teammates, its opponents and the side it played on.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.operators import quality

TEAM_SIZE = 5
STRENGTH = "champion_name string, games long, win_chance double"


def complete_matches(lake: DataFrame) -> DataFrame:
    """Rows of matches with exactly five players on each side and every champion known, with ``blue_won``.

    Rows that a match left when it was landed again count once.  Matches are chosen by
    counts before their rows meet, so an id that thousands of rows share costs one row for each task.
    """
    rows = quality.distinct_participants(lake).select("match_id", "team_id", "champion_name", "win")
    blue, red = F.col("team_id") == quality.BLUE, F.col("team_id") == quality.RED
    chosen = (
        rows.groupBy("match_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(blue).alias("_blue"),
            F.count_if(red).alias("_red"),
            F.count("champion_name").alias("_named"),
            F.coalesce(F.max(blue & F.col("win")), F.lit(False)).alias("blue_won"),
        )
        .where((F.col("_blue") == TEAM_SIZE) & (F.col("_red") == TEAM_SIZE) & (F.col("_rows") == 2 * TEAM_SIZE))
        .where(F.col("_named") == 2 * TEAM_SIZE)
    )
    return rows.join(chosen.select("match_id", "blue_won"), "match_id")


def champion_strength(lake: DataFrame, tolerance: float = 1e-13) -> DataFrame:
    """Per champion its games, and the chance in percent of a team that has it against an otherwise even one.

    Weights minimise summed log-loss plus half their sum of squares; the intercept,
    which is blue's advantage, is free.  They add up to 0.  Only the weights, one for each champion, pass through the driver.
    """
    spark = lake.sparkSession
    rows = complete_matches(lake).persist()
    try:
        if rows.isEmpty():
            return spark.createDataFrame([], STRENGTH)
        names = StringIndexer(inputCol="champion_name", outputCol="champion", stringOrderType="alphabetAsc").fit(rows)
        size = len(names.labels)

        @F.udf(VectorUDT())
        def signed_counts(entries):
            return Vectors.sparse(size, [(int(e["champion"]), float(e["n"])) for e in entries])

        sign = F.when(F.col("team_id") == quality.BLUE, 1).otherwise(-1)
        matches = (
            names.transform(rows)
            .groupBy("match_id", "blue_won", "champion")
            .agg(F.sum(sign).alias("n"))
            .groupBy("match_id", "blue_won")
            .agg(F.sort_array(F.collect_list(F.struct("champion", "n"))).alias("entries"))
            .select(F.col("blue_won").cast("double").alias("label"), signed_counts("entries").alias("features"))
            .persist()
        )
        try:
            model = LogisticRegression(
                regParam=1.0 / matches.count(), elasticNetParam=0.0, standardization=False, maxIter=1000, tol=tolerance
            ).fit(matches)
        finally:
            matches.unpersist()
        weights = spark.createDataFrame(
            list(zip(names.labels, map(float, model.coefficients.toArray()))), "champion_name string, weight double"
        )
        games = rows.groupBy("champion_name").agg(F.count(F.lit(1)).alias("games")).collect()  # one row for each champion
        counted = spark.createDataFrame(games, "champion_name string, games long")
    finally:
        rows.unpersist()
    return counted.join(weights, "champion_name").select(
        "champion_name", "games", (100 / (1 + F.exp(-F.col("weight")))).alias("win_chance")
    )
