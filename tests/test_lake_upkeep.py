"""Missing messages, compaction and exports of the lake."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from arenaflow import jobs, schemas
from arenaflow.operators import flatten, landing
from arenaflow.sources import compaction, stores, tables


def missing_runs(held, silent, landed):
    """Runs of missing offsets found by looking at every offset."""
    runs = []
    for partition in sorted({p for p, _ in held | landed}):
        offsets = [o for p, o in held | landed if p == partition]
        last = None
        for offset in range(min(offsets), max(offsets) + 1):
            at = (partition, offset)
            status = None if at in landed or at in silent else "waiting" if at in held else "gone"
            if status and last == status:
                runs[-1][2] = offset
            elif status:
                runs.append([partition, offset, offset, status])
            last = status
    return [(*r, r[2] - r[1] + 1) for r in runs]


@pytest.mark.parametrize("stretch", [1, 3, landing.STRETCH])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_missing_offsets_equal_a_look_at_every_offset(spark, request, folder, stretch):
    d = request.getfixturevalue(folder)
    messages, lake = tables.read_table(spark, d, "match_messages"), tables.read_table(spark, d, "lake_rows")
    topic = messages.where("topic = 'game_matches'")
    # Cuts that leave gaps of both kinds, single ones too.
    topic, lake = topic.where("offset % 17 > 1"), lake.union(lake).where("kafka_offset % 13 > 2")
    some = flatten.landed_rows(topic.where("offset % 5 < 3"))
    lake = lake.union(some.select(*lake.columns))
    pairs = lambda df: {tuple(r) for r in df.distinct().collect()}
    held, landed = pairs(topic.select("partition", "offset")), pairs(lake.select("kafka_partition", "kafka_offset"))
    silent = held - pairs(flatten.live_rows(topic, ["partition", "offset"]).select("partition", "offset"))
    found = sorted(map(tuple, landing.landing_audit(topic, lake, stretch=stretch).collect()))
    assert found == missing_runs(held, silent, landed) and {r[3] for r in found} == {"waiting", "gone"}


@pytest.fixture()
def batches(spark, odd_dir, workdir):
    """A lake in many small files, some of them landed twice, and an empty table for its compacted days."""
    rows = tables.read_table(spark, odd_dir, "lake_rows")
    rows = rows.union(rows.where("kafka_offset % 7 = 0")).withColumn("batch_id", F.col("kafka_offset") % 5)
    rows.write.partitionBy("ingest_date", "batch_id").parquet(f"{workdir}/lake")
    compaction.create_table(spark, "compacted", f"{workdir}/table")
    yield tables.read_lake(spark, f"{workdir}/lake")
    spark.sql("DROP TABLE compacted")


def in_order(rows):
    return sorted(map(tuple, rows.collect()), key=repr)


def test_compaction_keeps_every_distinct_row_in_few_files(spark, batches, workdir):
    lake = compaction.whole_lake(batches, "compacted")
    distinct = in_order(batches.distinct())
    assert lake.count() == batches.count() > len(distinct) and len(lake.inputFiles()) > 100
    for run in range(2):  # the second run changes nothing
        compaction.compact_days(spark, compaction.whole_lake(batches, "compacted"), "compacted", f"{workdir}/days-{run}")
        lake = compaction.whole_lake(batches, "compacted")
        assert in_order(lake) == distinct
        assert sum("/days-" in f for f in lake.inputFiles()) == batches.select("ingest_date").distinct().count()


def test_one_day_is_compacted_and_a_stop_leaves_the_lake_as_it_was(spark, batches, workdir):
    stop = F.when(F.col("ingest_date") > "2024-03-20", F.raise_error(F.lit("stopped"))).otherwise(F.col("kills"))
    with pytest.raises(Exception, match="stopped"):
        compaction.compact_days(spark, batches.withColumn("kills", stop), "compacted", f"{workdir}/stopped")
    assert in_order(compaction.whole_lake(batches, "compacted")) == in_order(batches)
    day = F.col("ingest_date") == "2024-03-10"
    compaction.compact_days(spark, batches, "compacted", f"{workdir}/day", [dt.date(2024, 3, 10)])
    lake = compaction.whole_lake(batches, "compacted")
    assert in_order(lake.where(~day)) == in_order(batches.where(~day))
    assert in_order(lake.where(day)) == in_order(batches.where(day).distinct())


def test_exports_confirm_what_arrived(spark, small_dir, workdir):
    targets = {
        "live_documents": stores.Store("json", {"path": f"{workdir}/documents"}),
        "crawler_records": stores.Store("orc", {"path": f"{workdir}/topic", "compression": "none"}),
        "match_summary": stores.Store("csv", {"path": f"{workdir}/summaries", "header": "true"}),
    }
    expected = {
        "player_performance": jobs.quality.clean(tables.read_table(spark, small_dir, "lake_rows")).select(schemas.PLAYER_KEY).distinct().count(),
        "match_summary": jobs.lake_backfill(spark, small_dir).count(),
        "live_documents": flatten.live_rows(tables.read_table(spark, small_dir, "match_messages")).count(),
        "crawler_records": jobs.api_match_ingest(spark, small_dir).count(),
    }
    for _ in range(2):  # a store that holds earlier rows counts only what is new
        assert {r["product"]: r["rows_written"] for r in jobs.store_export(spark, small_dir, targets).collect()} == expected
    record = json.loads(bytes(spark.read.format("orc").load(f"{workdir}/topic").first()["value"]))
    assert list(record) == flatten.API_COLUMNS


def test_an_empty_product_counts_0_and_a_failed_write_is_raised(spark, workdir):
    nothing = spark.createDataFrame([], "a int")
    assert stores.Store(options={"path": f"{workdir}/none"}).put(nothing) == 0
    assert stores.Store(options={"path": f"{workdir}/keyed"}).put(nothing, ["a"]) == 0
    with pytest.raises(Exception):
        stores.Store("no-such-format").put(nothing)
