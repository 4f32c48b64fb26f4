"""Runnable jobs: one function per query, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the raw tables as ``<name>.parquet`` (see
:mod:`arenaflow.sources.tables`).  Every job returns a DataFrame.  Jobs that
write (streams, serving tables, models) do so in a fresh folder under the
session's shared checkpoint folder (``spark.checkpoint.dir``) and return what
they wrote, read back.

Parameterised queries use the defaults below when called with
``(spark, tables_dir)`` only; the underlying functions in
:mod:`arenaflow.operators`, :mod:`arenaflow.plans` and
:mod:`arenaflow.streaming` take every parameter explicitly.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow import schemas
from arenaflow.operators import (
    accounts, dashboard, flatten, landing, objectives, operations, players, quality, reconcile, sittings, stats,
)
from arenaflow.plans import crawler, drift, etl, models, strength
from arenaflow.sources import compaction, sinks, stores, tables
from arenaflow.streaming import alerts, backlog, index, ingest, late, live, refresh

#: Default search window and word of the document search.
SEARCH_START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
SEARCH_END = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
SEARCH_WORD = "vexmora"
#: Default attribute lookup: the most played champion.
LOOKUP_ATTRIBUTE, LOOKUP_VALUE = "champion_name", "Vexmora"
BOUNDED_BATCH = 50
BATCH_BYTES = 16_000_000
SPLIT_SEED = 42


# --------------------------------------------------------------------------
# Inputs
# --------------------------------------------------------------------------


def _messages(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_table(spark, d, "match_messages")


def _lake(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_table(spark, d, "lake_rows")


def _stored(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_table(spark, d, "stored_performance")


def _live(spark: SparkSession, d: str) -> DataFrame:
    return flatten.live_rows(_messages(spark, d))


def _default_day(lake: DataFrame) -> dt.date:
    """The newest ingest date: the day a daily run without a date processes."""
    day = tables.latest_ingest_date(lake)
    if day is None:
        raise ValueError("the lake is empty")
    return day


def _clean_day(lake: DataFrame, day: dt.date) -> DataFrame:
    return quality.clean(tables.lake_day(lake, day))


def _distinct_clean(spark: SparkSession, d: str) -> DataFrame:
    return players.distinct_clean(_lake(spark, d))


def _run(spark: SparkSession, job: str) -> str:
    return sinks.new_run_dir(spark, job)


def _read_output(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A job's output table in the columns of ``schema``; empty when the job wrote nothing."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not sinks.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*[f"`{name}`" for name in schema.names])


RANGES = backlog.RANGES
MANIFEST = "batch_id bigint, processed_at timestamp, output_path string, message_count bigint, consumer_group string"
DELIVERIES = "match_id string, partition int, offset bigint, participants int"
SCORED = (
    "match_id string, participant_id string, summoner_name string, win boolean, kills int, deaths int, "
    "assists int, gold_earned int, win_probability double, prediction string"
)


# --------------------------------------------------------------------------
# Live documents
# --------------------------------------------------------------------------


def live_enrich_stream(spark: SparkSession, d: str) -> DataFrame:
    """Stream the topic into live documents (20 fields and ``@timestamp``) and return them."""
    run = _run(spark, "live_enrich_stream")
    ingest.run_until_caught_up(live.live_documents(spark, tables.table_path(d, "match_messages"), f"{run}/docs", run))
    return _read_output(spark, f"{run}/docs", flatten.live_rows(_messages(spark, d)).schema)


def champion_stats_live(spark: SparkSession, d: str) -> DataFrame:
    """Per champion over all live documents: games, wins, win rate and unrounded means."""
    return stats.champion_stats_live(_live(spark, d))


def position_stats_live(spark: SparkSession, d: str) -> DataFrame:
    """Per position over all live documents: games and unrounded means."""
    return stats.position_stats_live(_live(spark, d))


def document_count(spark: SparkSession, d: str) -> DataFrame:
    """Documents the live index holds after the whole topic, and distinct matches among them."""
    return stats.document_count(_live(spark, d))


def approx_daily_players(spark: SparkSession, d: str) -> DataFrame:
    """Estimated distinct players per UTC day of play, as a dashboard unique count gives it."""
    return dashboard.approx_daily_players(_live(spark, d))


def approx_distinct_matches_over_time(spark: SparkSession, d: str) -> DataFrame:
    """Documents and estimated distinct matches per hour of play."""
    return dashboard.approx_distinct_matches_over_time(_live(spark, d))


def search_documents(spark: SparkSession, d: str) -> DataFrame:
    """Live documents in the default time range whose player or champion name has the default word."""
    return dashboard.search_documents(_live(spark, d), SEARCH_START, SEARCH_END, SEARCH_WORD)


def count_over_time(spark: SparkSession, d: str) -> DataFrame:
    """Documents and distinct matches per hour of play, for the match-count histogram."""
    return dashboard.count_over_time(_live(spark, d), "1 hour")


def top_champions(spark: SparkSession, d: str) -> DataFrame:
    """The ten most picked champions among live documents."""
    return dashboard.top_champions(_live(spark, d), 10)


def blue_team_wins(spark: SparkSession, d: str) -> DataFrame:
    """Winning blue-side documents and their share of blue-side documents."""
    return dashboard.blue_team_wins(_live(spark, d))


def win_rate_over_time(spark: SparkSession, d: str) -> DataFrame:
    """Daily win rate per champion among live documents."""
    return dashboard.win_rate_over_time(_live(spark, d))


def pick_rates(spark: SparkSession, d: str) -> DataFrame:
    """Share of matches in which each champion appears."""
    return dashboard.pick_rates(_live(spark, d))


def time_of_day_heatmap(spark: SparkSession, d: str) -> DataFrame:
    """Games, mean KDA and mean gold per minute per weekday and hour of play."""
    return dashboard.time_of_day_heatmap(_live(spark, d))


def objective_control(spark: SparkSession, d: str) -> DataFrame:
    """Per team objective, how often the team that took it first won."""
    return objectives.objective_control(_messages(spark, d))


def tumbling_champion_stats(spark: SparkSession, d: str) -> DataFrame:
    """Per five-minute event-time window and champion: live games, wins and means."""
    return live.windowed_champion_stats(_live(spark, d), "5 minutes")


def sliding_champion_stats(spark: SparkSession, d: str) -> DataFrame:
    """Per five-minute window sliding every minute and champion: live games, wins and means."""
    return live.windowed_champion_stats(_live(spark, d), "5 minutes", "1 minute")


# --------------------------------------------------------------------------
# Message audits
# --------------------------------------------------------------------------


def flatten_strict(spark: SparkSession, d: str) -> DataFrame:
    """Participant rows of matches whose every participant has every required field."""
    return flatten.strict_rows(_messages(spark, d))


def conform_documents(spark: SparkSession, d: str) -> DataFrame:
    """Flat crawler records forced into the 20 document fields with typed defaults."""
    return flatten.conform_documents(_messages(spark, d))


def quarantine_bad_messages(spark: SparkSession, d: str) -> DataFrame:
    """Write the messages that give no rows to their own table and return it."""
    run = _run(spark, "quarantine")
    flatten.quarantine(_messages(spark, d)).write.parquet(f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


def match_integrity(spark: SparkSession, d: str) -> DataFrame:
    """Roster audit of every parsed match message."""
    return quality.match_integrity(_messages(spark, d))


def duplicate_delivery_report(spark: SparkSession, d: str) -> DataFrame:
    """Matches delivered more than once, with counts, span and whether copies differ."""
    return quality.duplicate_delivery_report(_messages(spark, d))


def arrival_lag_report(spark: SparkSession, d: str) -> DataFrame:
    """Per day of play, how late messages reach the topic after the match ends."""
    return operations.arrival_lag_report(_messages(spark, d))


def consumer_lag(spark: SparkSession, d: str) -> DataFrame:
    """Per consumer group and partition: committed position, log end and unread messages."""
    return operations.consumer_lag(tables.read_table(spark, d, "offset_commits"), _messages(spark, d))


# --------------------------------------------------------------------------
# Streams from the topic
# --------------------------------------------------------------------------


def _batches(spark: SparkSession, d: str, job: str, cut) -> DataFrame:
    """Read the topic in the batches that ``cut`` gives; per batch and partition, what was read."""
    run = _run(spark, job)
    streams = backlog.read_partitions_in_batches(spark, tables.table_path(d, "match_messages"), f"{run}/ranges", run, cut)
    ingest.run_until_caught_up(*streams.values())
    return reduce(DataFrame.union, [_read_output(spark, path, RANGES) for path in streams] or [spark.createDataFrame([], RANGES)])


def bounded_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Read the topic in micro-batches of at most 50 messages; per batch and partition, the range read."""
    return _batches(spark, d, "bounded_ingest", lambda m: backlog.cut_by_count(m, BOUNDED_BATCH)).drop("value_bytes")


def stream_rate_limit(spark: SparkSession, d: str) -> DataFrame:
    """Read the topic in micro-batches of at most 16 MB; per batch and partition, the range and bytes read."""
    return _batches(spark, d, "stream_rate_limit", lambda m: backlog.cut_by_volume(m, BATCH_BYTES))


def late_data_watermark(spark: SparkSession, d: str) -> DataFrame:
    """Games and wins by five-minute window and champion, without rows more than ten minutes overdue."""
    run = _run(spark, "late_data_watermark")
    topic = flatten.topic_messages(_messages(spark, d))
    partitions = [r["partition"] for r in topic.select("partition").distinct().collect()]
    query = late.close_windows(spark, tables.table_path(d, "match_messages"), f"{run}/closed", run, partitions)
    ingest.run_until_caught_up(query)
    return _read_output(spark, f"{run}/closed", late.WINDOWS).union(late.open_windows(spark, run))


def document_sink(spark: SparkSession, d: str) -> DataFrame:
    """Write live documents to a strictly typed index; per message, documents written and rejected."""
    run = _run(spark, "document_sink")
    query = index.index_documents(spark, tables.table_path(d, "match_messages"), f"{run}/index", f"{run}/report", run)
    ingest.run_until_caught_up(query)
    return _read_output(spark, f"{run}/report", index.REPORT)


def landing_audit(spark: SparkSession, d: str) -> DataFrame:
    """Runs of topic offsets that are missing in the lake, and whether the topic still holds them."""
    return landing.landing_audit(_messages(spark, d), _lake(spark, d))


def _land(spark: SparkSession, d: str, job: str, starting="earliest") -> str:
    run = _run(spark, job)
    query = ingest.land_topic(
        spark, tables.table_path(d, "match_messages"), f"{run}/lake", f"{run}/manifest", f"{run}/commits", run,
        starting_offsets=starting,
    )
    ingest.run_until_caught_up(query)
    return run


def lake_landing(spark: SparkSession, d: str) -> DataFrame:
    """Land the topic into a lake partitioned by ingest date; return the lake rows."""
    return ingest.read_landed(spark, f"{_land(spark, d, 'lake_landing')}/lake")


def batch_manifest(spark: SparkSession, d: str) -> DataFrame:
    """The manifest rows written while landing the topic."""
    run = _land(spark, d, "batch_manifest")
    return _read_output(spark, f"{run}/manifest", MANIFEST)


def stream_restart(spark: SparkSession, d: str) -> DataFrame:
    """Resume landing from the batch consumer group's latest commits; return what was landed."""
    start = ingest.resume_offsets(tables.read_table(spark, d, "offset_commits"), ingest.DEFAULT_GROUP)
    return ingest.read_landed(spark, f"{_land(spark, d, 'stream_restart', start)}/lake")


def serving_refresh(spark: SparkSession, d: str) -> DataFrame:
    """Copy the stored player table, merge what the consumer group has not read yet, return the table."""
    run = _run(spark, "serving_refresh")
    out = etl.ServingTables(f"{run}/serving")
    out.player_performance.upsert(spark, _stored(spark, d), unique=True)
    start = ingest.resume_offsets(tables.read_table(spark, d, "offset_commits"), ingest.DEFAULT_GROUP)
    query = refresh.refresh_serving(spark, tables.table_path(d, "match_messages"), run, out, starting_offsets=start)
    ingest.run_until_caught_up(query)
    return out.player_performance.read(spark)


def stream_anomaly_alerts(spark: SparkSession, d: str) -> DataFrame:
    """Live performances more than three deviations from what the lake shows for their position."""
    run = _run(spark, "stream_anomaly_alerts")
    query = alerts.stream_alerts(spark, tables.table_path(d, "match_messages"), _lake(spark, d), f"{run}/alerts", run)
    ingest.run_until_caught_up(query)
    return _read_output(spark, f"{run}/alerts", alerts.ALERT)


def stream_dedup(spark: SparkSession, d: str) -> DataFrame:
    """Each match of the topic once, streamed with the seen ids kept in the checkpoint."""
    run = _run(spark, "stream_dedup")
    ingest.run_until_caught_up(live.stream_dedup(spark, tables.table_path(d, "match_messages"), f"{run}/out", run))
    return _read_output(spark, f"{run}/out", DELIVERIES)


def stream_champion_counts(spark: SparkSession, d: str) -> DataFrame:
    """Running per-champion pick and win counts kept in stream state; the final counts."""
    run = _run(spark, "stream_champion_counts")
    query = live.stream_champion_counts(spark, tables.table_path(d, "match_messages"), f"{run}/counts", run)
    ingest.run_until_caught_up(query)
    return live.latest_snapshot(spark, f"{run}/counts")


def stream_predict(spark: SparkSession, d: str) -> DataFrame:
    """Train and save the logistic model, then score the topic as a stream with the saved model."""
    run = _run(spark, "stream_predict")
    _train_and_save(spark, d, f"{run}/model")
    query = live.stream_predict(spark, tables.table_path(d, "match_messages"), f"{run}/model", f"{run}/out", run)
    ingest.run_until_caught_up(query)
    return _read_output(spark, f"{run}/out", SCORED)


# --------------------------------------------------------------------------
# Daily serving jobs
# --------------------------------------------------------------------------


def match_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per match of the newest ingest date: team totals, blue win flag and player count."""
    lake = _lake(spark, d)
    return stats.match_summary(_clean_day(lake, _default_day(lake)))


def champion_stats(spark: SparkSession, d: str) -> DataFrame:
    """Per champion over the newest ingest date's cleaned rows: games, win rate, rounded means."""
    lake = _lake(spark, d)
    return stats.champion_stats(quality.with_features(_clean_day(lake, _default_day(lake))))


def position_stats(spark: SparkSession, d: str) -> DataFrame:
    """Per position over the newest ingest date's cleaned rows: games, win rate, KDA, GPM."""
    lake = _lake(spark, d)
    return stats.position_stats(quality.with_features(_clean_day(lake, _default_day(lake))))


def cleaning_report(spark: SparkSession, d: str) -> DataFrame:
    """Per ingest date: rows read, removed for missing keys, removed as invalid, kept."""
    return quality.cleaning_report(_lake(spark, d))


def match_etl(spark: SparkSession, d: str) -> DataFrame:
    """Run the day job into fresh serving tables; return ``player_performance``."""
    lake = _lake(spark, d)
    out = etl.ServingTables(f"{_run(spark, 'match_etl')}/serving")
    etl.match_etl(spark, lake, _default_day(lake), out)
    return out.player_performance.read(spark).select(*schemas.PLAYER_PERFORMANCE_COLUMNS)


def stats_etl(spark: SparkSession, d: str) -> DataFrame:
    """Run the day's stats job into fresh serving tables; return ``match_participants``."""
    lake = _lake(spark, d)
    out = etl.ServingTables(f"{_run(spark, 'stats_etl')}/serving")
    etl.stats_etl(spark, lake, _default_day(lake), out)
    return out.match_participants.read(spark).select(*schemas.MATCH_PARTICIPANTS_COLUMNS)


def _backfilled(spark: SparkSession, d: str, job: str) -> etl.ServingTables:
    lake = _lake(spark, d)
    bounds = lake.agg(F.min("ingest_date").alias("lo"), F.max("ingest_date").alias("hi")).first()
    out = etl.ServingTables(f"{_run(spark, job)}/serving")
    etl.backfill(spark, lake, bounds["lo"], bounds["hi"], out)
    return out


def lake_backfill(spark: SparkSession, d: str) -> DataFrame:
    """Backfill every ingest date; return ``match_summary`` without ``created_at``."""
    out = _backfilled(spark, d, "lake_backfill")
    return out.match_summary.read(spark).select(*[c for c in etl.MATCH_SUMMARY_COLUMNS if c != "created_at"])


def recent_matches(spark: SparkSession, d: str) -> DataFrame:
    """The 20 latest match summaries of the backfilled table over every ingest date."""
    summaries = etl.latest_match_summaries(quality.clean(_lake(spark, d)))
    return dashboard.recent_matches(summaries, 20)


def keyed_upsert(spark: SparkSession, d: str) -> DataFrame:
    """Copy the stored player table, merge all cleaned lake rows into it, return the result."""
    table = etl.ServingTables(_run(spark, "keyed_upsert")).player_performance
    table.upsert(spark, _stored(spark, d), unique=True)
    table.upsert(spark, etl.player_rows(quality.clean(_lake(spark, d))))
    return table.read(spark)


def lake_compaction(spark: SparkSession, d: str) -> DataFrame:
    """Rewrite the lake as few files for each ingest date, without repeated rows, and return it."""
    run = _run(spark, "lake_compaction")
    table, lake = f"lake_{run[-12:]}", _lake(spark, d)
    compaction.create_table(spark, table, f"{run}/table")
    compaction.compact_days(spark, lake, table, f"{run}/days")
    return compaction.whole_lake(lake, table)


def store_export(spark: SparkSession, d: str, targets: dict[str, stores.Store] | None = None) -> DataFrame:
    """Write tables, live documents and crawler records to ``targets`` by product name, by default to files."""
    run = _run(spark, "store_export")
    clean_rows = quality.clean(_lake(spark, d))
    tables_ = etl.ServingTables(run)
    players_table = tables_.player_performance
    records = crawler.unpublished_records(
        tables.read_table(spark, d, "api_responses"), tables.read_table(spark, d, "published_ids"), F.current_timestamp()
    )
    products = {
        "player_performance": (etl.latest_rows(etl.player_rows(clean_rows, ("ingest_date",)), players_table), players_table.key),
        "match_summary": (etl.latest_match_summaries(clean_rows), tables_.match_summary.key),
        "live_documents": (_live(spark, d), ()),
        "crawler_records": (sinks.publish_json(records, F.col("match_id")), ()),
    }
    files = {name: stores.Store(options={"path": f"{run}/{name}"}) for name in products}
    return stores.export(spark, products, files | (targets or {}))


def serving_reconcile(spark: SparkSession, d: str) -> DataFrame:
    """Keys of the lake's matches missing from, extra in or different in the stored table."""
    return reconcile.serving_reconcile(_stored(spark, d), quality.clean(_lake(spark, d)))


# --------------------------------------------------------------------------
# Stored-table lookups
# --------------------------------------------------------------------------


def match_roster(spark: SparkSession, d: str) -> DataFrame:
    """Roster of the first stored match by id (the query's default match)."""
    stored = _stored(spark, d)
    first = stored.agg(F.min("match_id").alias("m")).first()["m"]
    return dashboard.match_roster(stored, first)


def attribute_lookup(spark: SparkSession, d: str) -> DataFrame:
    """Stored player rows of the default champion."""
    return dashboard.attribute_lookup(_stored(spark, d), LOOKUP_ATTRIBUTE, LOOKUP_VALUE)


def preview(spark: SparkSession, d: str) -> DataFrame:
    """The first ten stored player rows in key order."""
    return dashboard.preview(_stored(spark, d), 10)


# --------------------------------------------------------------------------
# Landed-row analytics
# --------------------------------------------------------------------------


def all_time_champion_stats(spark: SparkSession, d: str) -> DataFrame:
    """Champion statistics over every ingest date, each landed participant counted once."""
    return stats.all_time_champion_stats(_lake(spark, d))


def current_champion_stats(spark: SparkSession, d: str) -> DataFrame:
    """Champion statistics up to now: the lake together with matches that have not reached it yet."""
    return stats.current_champion_stats(_lake(spark, d), _messages(spark, d))


def gold_percentiles_by_position(spark: SparkSession, d: str) -> DataFrame:
    """Approximate median and 90th percentile of gold per minute by position."""
    return stats.gold_percentiles_by_position(quality.with_features(quality.clean(_lake(spark, d))))


def match_date_audit(spark: SparkSession, d: str) -> DataFrame:
    """Landed matches whose stored date disagrees with the date their timestamp gives."""
    return quality.match_date_audit(_lake(spark, d))


def daily_activity(spark: SparkSession, d: str) -> DataFrame:
    """Per day of play: landed rows, matches, players and late landings."""
    return stats.daily_activity(_lake(spark, d))


def champion_position_matrix(spark: SparkSession, d: str) -> DataFrame:
    """Games, share and win rate of each champion in each position."""
    return stats.champion_position_matrix(_distinct_clean(spark, d))


def player_career_stats(spark: SparkSession, d: str) -> DataFrame:
    """Per player: career totals, KDA, win rate, gold per minute, first and last game."""
    return players.player_career_stats(_distinct_clean(spark, d))


def player_recent_form(spark: SparkSession, d: str) -> DataFrame:
    """For each game, the player's KDA and win rate over the last ten games."""
    return players.player_recent_form(_distinct_clean(spark, d), 10)


def player_win_streaks(spark: SparkSession, d: str) -> DataFrame:
    """Longest and current win and loss streaks per player."""
    return players.player_win_streaks(_distinct_clean(spark, d))


def player_sittings(spark: SparkSession, d: str) -> DataFrame:
    """Games that players played in one go, without a break of more than half an hour."""
    return sittings.player_sittings(_distinct_clean(spark, d))


def player_names(spark: SparkSession, d: str) -> DataFrame:
    """The names each account has played under, and which one is current."""
    return accounts.player_names(accounts.match_documents(_messages(spark, d), tables.read_table(spark, d, "api_responses")))


def player_champion_mastery(spark: SparkSession, d: str) -> DataFrame:
    """Per player and champion: games, wins, win rate, KDA and the champion's rank."""
    return players.player_champion_mastery(_distinct_clean(spark, d))


def champion_matchups(spark: SparkSession, d: str) -> DataFrame:
    """Head-to-head games and wins of champions facing each other in one position."""
    return players.champion_matchups(_distinct_clean(spark, d))


def champion_synergy(spark: SparkSession, d: str) -> DataFrame:
    """Games and wins of champion pairs on the same team."""
    return players.champion_synergy(_distinct_clean(spark, d))


def champion_strength(spark: SparkSession, d: str) -> DataFrame:
    """Games of each champion and how likely it makes an otherwise even team to win."""
    return strength.champion_strength(_lake(spark, d))


def gold_lead_outcome(spark: SparkSession, d: str) -> DataFrame:
    """Blue win rate by blue's share of the match's gold, in ten-point buckets."""
    return players.gold_lead_outcome(_distinct_clean(spark, d))


# --------------------------------------------------------------------------
# Crawler
# --------------------------------------------------------------------------


def crawler_fetch_stats(spark: SparkSession, d: str) -> DataFrame:
    """Per region and HTTP status: fetches, matches and fetches with a body."""
    return operations.crawler_fetch_stats(tables.read_table(spark, d, "api_responses"))


def unpublished_matches(spark: SparkSession, d: str) -> DataFrame:
    """Fetched matches not yet published, once each, with their earliest fetch."""
    return operations.unpublished_matches(
        tables.read_table(spark, d, "api_responses"), tables.read_table(spark, d, "published_ids")
    )


def api_match_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Flatten unpublished fetched matches, publish each record once as JSON, record the ids."""
    run = _run(spark, "api_match_ingest")
    return crawler.ingest_responses(
        spark,
        tables.read_table(spark, d, "api_responses"),
        tables.read_table(spark, d, "published_ids"),
        f"{run}/topic",
        f"{run}/published",
    )


# --------------------------------------------------------------------------
# Models
# --------------------------------------------------------------------------


def training_set(spark: SparkSession, d: str) -> DataFrame:
    """The model's training rows: four stat features and the win label; fails when empty."""
    return models.require_rows(models.training_set(_lake(spark, d)))


def train_test_split(spark: SparkSession, d: str) -> DataFrame:
    """Training rows with a seeded 70/30 split that does not depend on partitioning."""
    return models.train_test_split(models.training_rows(_lake(spark, d)), SPLIT_SEED, 0.3)


def _split(spark: SparkSession, d: str) -> DataFrame:
    return train_test_split(spark, d)


def _train_and_save(spark: SparkSession, d: str, path: str) -> DataFrame:
    """Fit the logistic model on the train side, save it to ``path``, return the split rows."""
    split = models.require_rows(_split(spark, d))
    model = models.fit_logistic(split.where(F.col("split") == "train"))
    model.write().save(path)
    return split


def win_model_training(spark: SparkSession, d: str) -> DataFrame:
    """Fit on the train side, save the model, report held-out accuracy."""
    run = _run(spark, "win_model_training")
    split = _train_and_save(spark, d, f"{run}/model")
    model = models.load_model(f"{run}/model")
    report = models.accuracy_report(models.win_probability(model, split.where(F.col("split") == "test")))
    sizes = split.agg(
        F.count(F.lit(1)).alias("rows_used"),
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    )
    return _one_row(sizes, report.select("accuracy", "above_chance"))


def _one_row(left: DataFrame, right: DataFrame) -> DataFrame:
    """Place two one-row results side by side."""
    return left.withColumn("_one", F.lit(1)).join(right.withColumn("_one", F.lit(1)), "_one").drop("_one")


def win_model_coefficients(spark: SparkSession, d: str) -> DataFrame:
    """Intercept and weights of the logistic win model fitted on all training rows."""
    model = models.fit_logistic(models.require_rows(models.training_set(_lake(spark, d))))
    # Five values read from the fitted model: the intercept and four weights.
    return spark.createDataFrame(models.coefficients(model), "term string, coefficient double")


def model_accuracy(spark: SparkSession, d: str) -> DataFrame:
    """Held-out confusion counts and accuracy of the logistic win model."""
    run = _run(spark, "model_accuracy")
    split = _train_and_save(spark, d, f"{run}/model")
    model = models.load_model(f"{run}/model")
    return models.accuracy_report(models.win_probability(model, split.where(F.col("split") == "test")))


def model_roundtrip(spark: SparkSession, d: str) -> DataFrame:
    """Score the complete scoring cases with the fitted model and with its saved-and-loaded copy."""
    run = _run(spark, "model_roundtrip")
    split = models.require_rows(_split(spark, d))
    model = models.fit_logistic(split.where(F.col("split") == "train"))
    model.write().save(f"{run}/model")
    other = spark.newSession()
    loaded = models.load_model(f"{run}/model", other)
    cases = tables.read_table(spark, d, "scoring_cases")
    complete = models.complete_rows(cases, models.BASE_FEATURES)
    saved_p = models.win_probability(model, complete).select("case_id", F.col("win_probability").alias("saved_probability"))
    loaded_cases = tables.read_table(other, d, "scoring_cases")
    loaded_p = models.win_probability(loaded, models.complete_rows(loaded_cases, models.BASE_FEATURES)).select(
        "case_id", F.col("win_probability").alias("loaded_probability")
    )
    # Both sessions share one context, so their results join directly.
    return saved_p.join(loaded_p, "case_id")


def win_prediction(spark: SparkSession, d: str) -> DataFrame:
    """Score every submitted case with the saved model (trained and saved first)."""
    run = _run(spark, "win_prediction")
    _train_and_save(spark, d, f"{run}/model")
    return models.predictions(models.load_model(f"{run}/model"), tables.read_table(spark, d, "scoring_cases"))


def prediction_summary(spark: SparkSession, d: str) -> DataFrame:
    """Summary of a scoring run: cases, predicted wins and losses, mean confidence."""
    return models.prediction_summary(win_prediction(spark, d))


def extended_features(spark: SparkSession, d: str) -> DataFrame:
    """Richer per-participant model features, including the player's earlier averages."""
    return models.extended_features(_lake(spark, d))


def _forest(spark: SparkSession, d: str, run: str):
    """Fit and save the forest; returns the split rows (cached; the caller releases them) and the model."""
    rows = models.complete_rows(models.extended_features(_lake(spark, d)), models.EXTENDED_FEATURES)
    split = models.train_test_split(rows, SPLIT_SEED, 0.2).persist()
    model = models.forest_pipeline().fit(split.where(F.col("split") == "train"))
    model.write().save(f"{run}/forest")
    return split, model


def _settled(spark: SparkSession, result: DataFrame, *cached: DataFrame) -> DataFrame:
    """Compute a small result, release the cached inputs, and return the result rows."""
    rows = result.collect()
    for df in cached:
        df.unpersist()
    return spark.createDataFrame(rows, result.schema)


def train_forest(spark: SparkSession, d: str) -> DataFrame:
    """Random-forest win classifier on the extended features: split sizes and held-out accuracy."""
    run = _run(spark, "train_forest")
    split, model = _forest(spark, d, run)
    scored = models.win_probability(model, split.where(F.col("split") == "test"), models.EXTENDED_FEATURES)
    acc = models.accuracy_report(scored).select("accuracy")
    sizes = split.agg(
        F.count(F.lit(1)).alias("rows_used"),
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    )
    return _settled(spark, _one_row(sizes, acc), split)


def classifier_metrics(spark: SparkSession, d: str) -> DataFrame:
    """Precision, recall, F1 and ROC-AUC of the logistic and the forest model on their test rows."""
    run = _run(spark, "classifier_metrics")
    split = _train_and_save(spark, d, f"{run}/model")
    logistic = models.win_probability(models.load_model(f"{run}/model"), split.where(F.col("split") == "test"))
    fsplit, forest = _forest(spark, d, run)
    fscored = models.win_probability(forest, fsplit.where(F.col("split") == "test"), models.EXTENDED_FEATURES)
    both = models.classifier_metrics(logistic, "logistic").unionByName(models.classifier_metrics(fscored, "forest"))
    return _settled(spark, both, fsplit)


def feature_importance(spark: SparkSession, d: str) -> DataFrame:
    """Extended features ranked by the forest's importance."""
    run = _run(spark, "feature_importance")
    split, forest = _forest(spark, d, run)
    split.unpersist()
    return models.feature_importance(forest, spark)


def model_selection(spark: SparkSession, d: str) -> DataFrame:
    """The logistic and the forest model compared on the same unseen matches; the better one is saved."""
    return models.select_model(_lake(spark, d), f"{_run(spark, 'model_selection')}/model", SPLIT_SEED, 0.3)


def scoring_drift(spark: SparkSession, d: str) -> DataFrame:
    """Per day and feature, how far submitted stat lines have moved from the training data."""
    return drift.scoring_drift(tables.read_table(spark, d, "scoring_cases"), _lake(spark, d))
