"""arenaflow: match analytics on Spark.

Raw five-versus-five match documents from a topic become participant rows,
metrics, a date-partitioned lake, keyed serving tables, dashboard answers and
win-prediction models.  Every transform is a ``DataFrame -> DataFrame``
function usable on batch and streaming frames.

* :mod:`arenaflow.jobs` - one runnable job per query, taking ``(spark, tables_dir)``.
* :mod:`arenaflow.operators` - parsing, flattening, audits, statistics, analytics.
* :mod:`arenaflow.functions` - column expressions for metrics and time.
* :mod:`arenaflow.sources` - table scans, the topic archive stream, keyed tables, sinks.
* :mod:`arenaflow.plans` - serving-table ETL, crawler ingestion, models.
* :mod:`arenaflow.streaming` - checkpointed streaming jobs.
"""
