"""The corpus pipeline keeps the columns of documents until it packs them."""

import corpus_pipeline
from arenaflow.llm import texts


def test_stages_filter_and_keep_columns(spark, odd_dir):
    docs = texts.read(spark, odd_dir, "documents")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = texts.saved(stage(spark, docs, odd_dir), "stage")
        assert left.columns == docs.columns and 0 < left.count() <= before
        docs, before = left, left.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_copies_with_four_fifths_in_common_are_dropped(spark):
    # Five changed words of 300, far apart, touch 25 of 296 runs of five words: 271 of 321 are shared, 84 percent.
    words = [f"w{k}" for k in range(300)]
    copy = [f"new{k}" if k % 60 == 30 else w for k, w in enumerate(words)]
    # Made up for the test: nine changes leave 251 of 341 runs, 74 percent.
    other = [f"other{k}" if k % 33 == 20 else w for k, w in enumerate(words)]
    rows = [(1, " ".join(words)), (2, " ".join(copy)), (3, " ".join(other))]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r["doc_id"] for r in left.collect()} == {1, 3}
