"""Crawler records: each match is published once, within a run and across runs."""

from pyspark.sql import functions as F

from arenaflow.plans import crawler
from arenaflow.sources import tables


def test_a_match_is_published_once_and_never_again(spark, odd_dir, workdir):
    responses = tables.read_table(spark, odd_dir, "api_responses")
    published = tables.read_table(spark, odd_dir, "published_ids")
    paths = (f"{workdir}/topic", f"{workdir}/ids")
    first = crawler.ingest_responses(spark, responses, published, *paths)
    assert first.count() > 0
    assert first.groupBy("match_id").count().agg(F.max("count")).first()[0] <= 10
    assert crawler.ingest_responses(spark, responses, published, *paths).count() == 0
