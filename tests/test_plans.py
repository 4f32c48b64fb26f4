"""Physical plans: pruning and pushdown reach the scan, one JSON parse, no Python in batch operators."""

from __future__ import annotations

from arenaflow import jobs
from arenaflow.operators import flatten, quality
from arenaflow.sources import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_prunes_lake_partitions(spark, small_dir, workdir):
    lake = tables.read_table(spark, small_dir, "lake_rows")
    lake.write.partitionBy("ingest_date").parquet(f"{workdir}/lake")
    day = tables.lake_day(tables.read_lake(spark, f"{workdir}/lake"), "2024-03-10")
    plan = plan_of(quality.clean(day))
    assert "PartitionFilters: [isnotnull(ingest_date" in plan and "2024-03-10" in plan
    assert day.count() == lake.where("ingest_date = date'2024-03-10'").count()


def test_day_filter_is_pushed_to_a_single_file(spark, small_dir):
    day = tables.lake_day(tables.read_table(spark, small_dir, "lake_rows"), "2024-03-10")
    assert "PushedFilters: [IsNotNull(ingest_date), EqualTo(ingest_date" in plan_of(day)


def test_live_rows_parse_once_and_read_two_columns(spark, small_dir):
    plan = plan_of(jobs.champion_stats_live(spark, small_dir))
    assert plan.count("from_json(") == 1
    assert "ReadSchema: struct<topic:string,value:binary>" in plan
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,game_matches)]" in plan


def test_batch_operators_stay_in_the_jvm(spark, small_dir):
    for name in ("champion_stats_live", "all_time_champion_stats", "player_recent_form", "champion_matchups",
                 "match_integrity", "extended_features", "keyed_upsert"):
        plan = plan_of(getattr(jobs, name)(spark, small_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_stats_aggregate_partially_before_the_shuffle(spark, small_dir):
    plan = plan_of(jobs.all_time_champion_stats(spark, small_dir))
    assert "partial_" in plan


def test_every_message_reader_parses_once(spark, small_dir):
    from arenaflow.operators import objectives, operations

    msgs = tables.read_table(spark, small_dir, "match_messages")
    for df in (flatten.landed_rows(msgs), flatten.strict_rows(msgs), flatten.quarantine(msgs),
               operations.arrival_lag_report(msgs), quality.match_integrity(msgs), objectives.objective_control(msgs),
               flatten.conform_documents(msgs), quality.duplicate_delivery_report(msgs)):
        assert plan_of(df).count("from_json(") == 1


def test_topic_filter_in_flatten(spark, small_dir):
    msgs = tables.read_table(spark, small_dir, "match_messages")
    assert "EqualTo(topic,game_matches)" in plan_of(flatten.strict_rows(msgs))
