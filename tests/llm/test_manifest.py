"""Manifest digests and proofs against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from arenaflow.llm import manifest


def joint(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    fields = (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)
    return joint(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields])


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([joint(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, i):
    out = []
    for level in levels[:-1]:
        start = i // 8 * 8
        out.append((level[start:i], level[i + 1 : start + 8]))
        i //= 8
    return out


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append((row["doc_id"], leaf(row, row["text"]), row))
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in langs:
        groups[lang].sort(key=lambda x: x[:2])
        trees[lang] = tree([x[1] for x in groups[lang]])
    top = tree([trees[lang][-1][0] for lang in langs])
    root, out = top[-1][0], []
    for j, lang in enumerate(langs):
        for i, (doc_id, own, row) in enumerate(groups[lang]):
            path = siblings(trees[lang], i) + siblings(top, j)
            node = leaf(row, row["shown"])
            for before, after in path:
                node = joint(*before, node, *after)
            proof = joint(*[s for before, after in path for s in before + after])
            out.append((doc_id, own, trees[lang][-1][0], root, proof, node, node == root))
    return sorted(out)


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, shown string, root string, index int"


def documents(spark, sizes):
    """Groups of the given sizes, some rows with null fields, every fifth text shown with a change, and clashing columns."""
    rows, n = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            n += 1
            text = None if n % 7 == 0 else f"tëxt {n}" * (n % 4)
            rows.append((n * 31 % 1009, None if n % 3 else "web", lang, n if n % 2 else None, text, "x" if n % 5 == 0 else text, "r", 1))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize(
    "sizes", [{"de": 1}, {"de": 1, None: 1}, {"de": 8, "": 9, None: 65}, {"en": 1100, "zh": 1}, {f"l{i}": 1 for i in range(20)}], ids=str
)
def test_proofs_equal_a_tree_in_plain_python(spark, sizes):
    docs = documents(spark, sizes)
    assert sorted(map(tuple, manifest.checked_documents(docs, "shown").collect())) == expected(docs.collect())


def test_repeated_rows_have_a_leaf_each_and_no_rows_have_no_root(spark):
    docs = documents(spark, {"de": 5, "fr": 3})
    twice = docs.union(docs)
    assert sorted(map(tuple, manifest.checked_documents(twice, "shown").collect())) == expected(twice.collect())
    assert manifest.checked_documents(docs.where("false")).count() == 0


def test_a_very_long_text_is_covered_to_its_end(spark):
    docs = documents(spark, {"de": 9}).withColumn("text", F.repeat(F.lit("long "), 400_000))
    shown = docs.withColumn("shown", F.when(F.col("doc_id") == 31, F.concat("text", F.lit("."))).otherwise(F.col("text")))
    verified = {r["doc_id"]: r["verified"] for r in manifest.checked_documents(shown, "shown").collect()}
    assert [i for i, ok in verified.items() if not ok] == [31]
