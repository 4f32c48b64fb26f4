"""Keep the serving tables up to date from the topic, batch by batch.

Each micro-batch is landed in the lake, cleaned and merged into
``player_performance`` and ``match_summary``; only then are its offsets committed.
Every step replaces what it wrote for the same batch before, so a run that stopped
anywhere is simply started again: no message is lost and none counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from arenaflow.operators import quality
from arenaflow.plans import etl
from arenaflow.streaming import ingest


def refresh_serving(
    spark: SparkSession,
    log_path: str,
    root: str,
    out: etl.ServingTables,
    group_id: str = ingest.DEFAULT_GROUP,
    starting_offsets: str | dict[int, int] = "earliest",
    max_per_trigger: int | None = None,
    bootstrap_servers: str | None = None,
) -> StreamingQuery:
    """Start landing the topic under ``root`` and merging its clean rows into ``out``.

    ``root`` gets the lake, the manifest, the offset commits and the checkpoint.
    ``starting_offsets`` counts when the checkpoint is new; later runs go on where the last one stopped.
    """

    def merge(landed: DataFrame) -> None:
        clean_rows = quality.clean(landed).persist()
        try:
            etl.merge_matches(landed.sparkSession, clean_rows, out)
        finally:
            clean_rows.unpersist()

    return ingest.land_topic(
        spark, log_path, f"{root}/lake", f"{root}/manifest", f"{root}/commits", f"{root}/checkpoint", group_id,
        starting_offsets=starting_offsets, max_per_trigger=max_per_trigger, bootstrap_servers=bootstrap_servers, use=merge,
    )
