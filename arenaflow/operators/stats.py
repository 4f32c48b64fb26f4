"""Grouped statistics over cleaned lake rows and live documents.

All are single ``groupBy`` aggregates: Spark aggregates partially inside each
task before the shuffle, so a champion played in a tenth of all rows costs one
partial row per task, not a tenth of the data in one task.

Means of values that carry 2 decimals are summed exactly in hundredths (see
:func:`arenaflow.functions.metrics.exact_mean_2dp`), so results do not depend on
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenaflow import schemas
from arenaflow.functions import metrics as M
from arenaflow.operators import flatten, quality


def _r2(c: Column) -> Column:
    return F.round(c, 2)


def _win_rate_of_known(win: str = "win") -> Column:
    """``round(100 * mean(win as 1/0), 2)`` over rows with a known result."""
    return _r2(F.try_divide(F.sum(M.win_flag(win)).cast("double") * F.lit(100.0), F.count(F.col(win))))


# --------------------------------------------------------------------------
# Daily serving statistics (cleaned, featured lake rows)
# --------------------------------------------------------------------------


def champion_stats(features: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per champion: games, win rate, and rounded mean kills, deaths, assists, KDA, GPM, DPM.

    A null result is left out of the win rate; a champion with none has a null
    rate.  ``by`` adds grouping columns (such as the ingest date) in front.
    """
    return features.groupBy(*by, "champion_name").agg(
        F.count(F.lit(1)).alias("games_played"),
        _win_rate_of_known().alias("win_rate"),
        _r2(M.exact_mean_int("kills")).alias("avg_kills"),
        _r2(M.exact_mean_int("deaths")).alias("avg_deaths"),
        _r2(M.exact_mean_int("assists")).alias("avg_assists"),
        _r2(M.exact_mean_2dp("kda_calculated")).alias("avg_kda"),
        _r2(M.exact_mean_2dp("gold_per_minute")).alias("avg_gpm"),
        _r2(M.exact_mean_2dp("damage_per_minute")).alias("avg_dpm"),
    )


def position_stats(features: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per position (null and '' are separate groups): games, win rate, mean KDA and GPM."""
    return features.groupBy(*by, "position").agg(
        F.count(F.lit(1)).alias("games_played"),
        _win_rate_of_known().alias("win_rate"),
        _r2(M.exact_mean_2dp("kda_calculated")).alias("avg_kda"),
        _r2(M.exact_mean_2dp("gold_per_minute")).alias("avg_gpm"),
    )


def all_time_champion_stats(lake: DataFrame) -> DataFrame:
    """Champion statistics over every ingest date, each landed participant counted once."""
    rows = quality.with_features(quality.distinct_participants(quality.clean(lake)))
    return champion_stats(rows)


def current_champion_stats(lake: DataFrame, messages: DataFrame) -> DataFrame:
    """All-time champion statistics up to now: the lake, and matches of the topic that have not reached it.

    ``live_games`` counts participants that only the topic holds; one that both hold counts as landed.
    Rates and means are not rounded.  A message has landed when the lake names its partition and offset.
    """
    landed = lake.select(F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset")).distinct()
    waiting = flatten.landed_rows(messages.join(landed, ["partition", "offset"], "left_anti"))
    content = [*schemas.CONTENT_COLUMNS]
    both = quality.clean(lake).select(*content, F.lit(False).alias("live")).unionByName(
        quality.clean(waiting).select(*content, F.lit(True).alias("live"))
    )
    once = both.groupBy(*content).agg(F.min("live").alias("live"))
    return quality.with_features(once).groupBy("champion_name").agg(
        F.count(F.lit(1)).alias("games_played"),
        F.count_if("live").alias("live_games"),
        F.try_divide(F.count_if("win") * F.lit(100.0), F.count("win")).alias("win_rate"),
        M.exact_mean_int("kills").alias("avg_kills"),
        M.exact_mean_int("deaths").alias("avg_deaths"),
        M.exact_mean_int("assists").alias("avg_assists"),
        M.exact_mean_2dp("kda_calculated").alias("avg_kda"),
        M.exact_mean_2dp("gold_per_minute").alias("avg_gpm"),
        M.exact_mean_2dp("damage_per_minute").alias("avg_dpm"),
    )


#: Team totals of ``match_summary`` for the newest ingest date, in DuckDB SQL over the raw
#: lake table (everything but the run-time ``created_at`` column).
MATCH_TEAM_TOTALS_SQL = """
WITH clean AS (
    SELECT * FROM lake_rows
    WHERE ingest_date = (SELECT max(ingest_date) FROM lake_rows)
      AND match_id IS NOT NULL AND summoner_name IS NOT NULL AND champion_name IS NOT NULL
      AND coalesce(kills >= 0 AND deaths >= 0 AND assists >= 0 AND gold_earned > 0 AND match_duration > 0, false)
)
SELECT match_id, match_timestamp, match_duration, match_date,
    coalesce(bool_or(team_id = 100 AND win), false) AS blue_team_win,
    CAST(coalesce(sum(kills) FILTER (WHERE team_id = 100), 0) AS BIGINT) AS blue_kills,
    CAST(coalesce(sum(deaths) FILTER (WHERE team_id = 100), 0) AS BIGINT) AS blue_deaths,
    CAST(coalesce(sum(assists) FILTER (WHERE team_id = 100), 0) AS BIGINT) AS blue_assists,
    CAST(coalesce(sum(gold_earned) FILTER (WHERE team_id = 100), 0) AS BIGINT) AS blue_gold,
    CAST(coalesce(sum(total_damage) FILTER (WHERE team_id = 100), 0) AS BIGINT) AS blue_damage,
    CAST(coalesce(sum(kills) FILTER (WHERE team_id = 200), 0) AS BIGINT) AS red_kills,
    CAST(coalesce(sum(deaths) FILTER (WHERE team_id = 200), 0) AS BIGINT) AS red_deaths,
    CAST(coalesce(sum(assists) FILTER (WHERE team_id = 200), 0) AS BIGINT) AS red_assists,
    CAST(coalesce(sum(gold_earned) FILTER (WHERE team_id = 200), 0) AS BIGINT) AS red_gold,
    CAST(coalesce(sum(total_damage) FILTER (WHERE team_id = 200), 0) AS BIGINT) AS red_damage,
    count(*) AS total_players
FROM clean
GROUP BY match_id, match_timestamp, match_duration, match_date
"""


def match_summary(clean_rows: DataFrame, created_at: Column | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Per match: blue and red sums of kills, deaths, assists, gold and damage.

    One pass with conditional sums.  A side without rows sums to 0; rows of
    another team count only in ``total_players``.  ``blue_team_win`` is true
    when some blue row won.
    """
    def side_sum(team: int, col: str) -> Column:
        total = F.sum(F.when(F.col("team_id") == team, F.col(col).cast("decimal(20,0)")))
        # Null where a sum no longer fits the column, instead of a failed job.
        return F.when(total.isNull(), F.lit(0)).otherwise(total.try_cast("long"))

    stats = {"kills": "kills", "deaths": "deaths", "assists": "assists", "gold": "gold_earned", "damage": "total_damage"}
    aggs = [F.coalesce(F.max((F.col("team_id") == quality.BLUE) & F.col("win")), F.lit(False)).alias("blue_team_win")]
    for team, prefix in ((quality.BLUE, "blue"), (quality.RED, "red")):
        aggs += [side_sum(team, col).alias(f"{prefix}_{name}") for name, col in stats.items()]
    aggs.append(F.count(F.lit(1)).alias("total_players"))
    out = clean_rows.groupBy(*by, "match_id", "match_timestamp", "match_duration", "match_date").agg(*aggs)
    return out.withColumn("created_at", created_at if created_at is not None else F.current_timestamp())


# --------------------------------------------------------------------------
# Live document statistics
# --------------------------------------------------------------------------


def champion_stats_live(live: DataFrame) -> DataFrame:
    """Per champion over live documents: games, wins, win rate and unrounded means.

    A null result counts as a loss here, as the dashboard counts it.
    """
    return live.groupBy("champion_name").agg(
        F.count(F.lit(1)).alias("games_played"),
        F.count_if(F.col("win")).alias("wins"),
        M.pct(F.count_if(F.col("win")), F.count(F.lit(1))).alias("win_rate"),
        M.exact_mean_int("kills").alias("avg_kills"),
        M.exact_mean_int("deaths").alias("avg_deaths"),
        M.exact_mean_int("assists").alias("avg_assists"),
        M.exact_mean_2dp("kda").alias("avg_kda"),
        M.exact_mean_2dp("gold_per_minute").alias("avg_gpm"),
        M.exact_mean_2dp("damage_per_minute").alias("avg_dpm"),
        M.exact_mean_2dp("cs_per_minute").alias("avg_cspm"),
    )


def position_stats_live(live: DataFrame) -> DataFrame:
    """Per position over live documents: games and unrounded means; no win rate."""
    return live.groupBy("position").agg(
        F.count(F.lit(1)).alias("games_played"),
        M.exact_mean_int("kills").alias("avg_kills"),
        M.exact_mean_int("deaths").alias("avg_deaths"),
        M.exact_mean_int("assists").alias("avg_assists"),
        M.exact_mean_2dp("gold_per_minute").alias("avg_gpm"),
        M.exact_mean_2dp("damage_per_minute").alias("avg_dpm"),
    )


def document_count(live: DataFrame) -> DataFrame:
    """Documents held (re-deliveries included) and distinct matches among them."""
    return live.agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("match_id").alias("matches"),
    )


# --------------------------------------------------------------------------
# Other all-time statistics over landed rows
# --------------------------------------------------------------------------


def champion_position_matrix(distinct_clean: DataFrame) -> DataFrame:
    """Games of each champion in each position, its share of the champion's games, and win rate there.

    The champion totals come from a window over the already aggregated
    (champion, position) rows, a handful per champion.
    """
    per_cell = distinct_clean.groupBy("champion_name", "position").agg(
        F.count(F.lit(1)).alias("games"),
        _win_rate_of_known().alias("win_rate"),
    )
    total = F.sum("games").over(Window.partitionBy("champion_name"))
    return per_cell.select(
        "champion_name", "position", "games", M.pct(F.col("games"), total).alias("share"), "win_rate"
    )


def gold_percentiles_by_position(features: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of gold per minute by position.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a large position never gathers its values in one task.  With
    ``accuracy`` 10,000 the rank error is at most 1/10,000 of the group size.
    """
    q = F.percentile_approx("gold_per_minute", [0.5, 0.9], accuracy)
    return (
        features.where(F.col("gold_per_minute").isNotNull())
        .groupBy("position")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("position", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def daily_activity(lake: DataFrame) -> DataFrame:
    """Per day of play: lake rows, distinct matches and players, and rows landed after that day."""
    play_date = M.utc_date("match_timestamp")
    return (
        lake.where(F.col("match_timestamp").isNotNull())
        .withColumn("play_date", play_date)
        .groupBy("play_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("match_id").alias("matches"),
            F.count_distinct("summoner_name").alias("players"),
            F.count_if(F.col("ingest_date") > F.col("play_date")).alias("landed_late"),
        )
    )
