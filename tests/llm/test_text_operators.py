"""Text operators against brute force, exact round trips and held-out labels, on small and odd inputs."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from arenaflow.llm import (
    chat_masks,
    length_buckets,
    line_quality,
    near_duplicates,
    paragraph_sketch,
    pseudonyms,
    sentence_pieces,
    separators,
    texts,
    web_quality,
)

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WHITE = ["a  b", " a \n  b ", "\t\x1c x <|endoftext|> y<|endoftext|>z", "", "   ", "don't  I'll ", "\n b\r\n\r\n c", "a\nb\n\nc d\n"]


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_pieces_hold_every_token_once(odd_documents, no_documents):
    tok = tokenizers.Tokenizer.from_file(VOCABULARY)
    found = {}
    for r in length_buckets.cut(odd_documents, VOCABULARY, 64).collect():
        assert r["length"] <= 64 and r["length"] & (r["length"] - 1) == 0
        found.setdefault((r["doc_id"], r["sequence_id"] >> 33), []).append((r["start"], r["tokens"]))
    for r in odd_documents.where("doc_id != 8").collect():
        ids = tok.encode(r["text"] or "", add_special_tokens=False).ids + [1]
        (pieces,) = [v for (i, _), v in found.items() if i == r["doc_id"]]
        assert np.frombuffer(b"".join(t for _, t in sorted(pieces)), "<u4").tolist() == ids
    assert length_buckets.cut(no_documents, VOCABULARY).count() == 0


@pytest.mark.parametrize("text", WHITE)
def test_remembered_words_give_the_same_ids(text):
    expected = tokenizers.Tokenizer.from_file(VOCABULARY).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(length_buckets.tokenizer(VOCABULARY)(text), "<u4").tolist() == expected


@pytest.mark.parametrize("text", [*WHITE, "▁a ▁", "漢字\U0001f600 x"])
def test_piece_encoding_is_undone_by_decoding(text):
    pieces = sentence_pieces.vocabulary(PIECES)
    assert pieces.decode(pieces.encode(text).tolist()) == text


def test_best_path_beats_every_other_segmentation():
    scored = {"▁": -3.0, "a": -2.0, "b": -2.0, "ab": -2.5, "▁a": -2.2, "ba": -3.5, "bab": -4.5}
    ids = {p: i for i, p in enumerate(scored, 256)}
    model = sentence_pieces.Pieces([(ids[p], p, s) for p, s in scored.items()], list(range(256)))

    def best(rest):
        return max((s + best(rest[len(p) :]) for p, s in scored.items() if rest.startswith(p)), default=-1e9) if rest else 0

    names = {i: p for p, i in ids.items()}
    for text in ("a", "bab", "abab", "aabbab", "bbaba"):
        assert abs(sum(scored[names[i]] for i in model.encode(text).tolist()) - best("▁" + text)) < 1e-9


def test_piece_columns_on_odd_rows(odd_documents):
    ids = odd_documents.select("text", sentence_pieces.encode("text", PIECES).alias("ids"))
    assert ids.where(~F.col("text").eqNullSafe(sentence_pieces.decode("ids", PIECES))).count() == 0


def test_large_batches_are_encoded_in_small_portions():
    pieces = sentence_pieces.vocabulary(PIECES)
    # Made-up texts, 8 MB in one batch.
    made_up = [f"word{i} " * 30_000 for i in range(40)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(40), "text": made_up})
    ids, most = {}, 0
    for out in sentence_pieces.encode_batches(iter([batch]), pieces):
        assert all(out.column("round_trip").to_pylist())
        rows = out.to_pydict()
        most = max(most, out.num_rows)
        ids |= zip(rows["doc_id"], rows["ids"])
    assert most <= 5 and ids == {i: pieces.encode(t).tolist() for i, t in enumerate(made_up)}


def test_conversations_are_read_back(spark):
    # Made-up turns, with control strings inside texts.
    turns = [(1, 0, "user", "hi </turn>"), (1, 1, "assistant", r"<\turn>a<text>"), (1, 2, None, None), (1, 3, "assistant", " b\n"),
             (2, 0, "assistant", ""), (2, 0, "assistant", ""), (None, None, "user", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("tokens", F.lit(1))
    out = {r["conv_id"]: r for r in chat_masks.read_back(chat_masks.format_conversations(df, VOCABULARY)).collect()}
    said = "".join(f"{role or ''}\n{text or ''}\n" for c, _, role, text in turns if c == 1)
    assert out[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert out[1]["loss_sha256"] == hashlib.sha256((r"<\turn>a<text>" + " b\n").encode()).hexdigest()
    assert out[2]["n_turns"] == 2 and out[2]["loss_chars"] == 0 and out[None]["n_turns"] == 1


def test_pseudonyms_keep_formats_and_links(spark):
    # Made-up personal data; the second card number fails its checksum.
    text = "a.b7@mail.example 4041894974608795 4041894974608796 +1 (389) 555-5010 44.142.35.254 999.1.1.1 1984-03-12 1984-13-12"
    df = spark.createDataFrame([(text,), (text[::-1],), (text,), (None,), ("",)], "text string")
    one, _, again, null, empty = [r[0] for r in df.select(pseudonyms.pseudonymise("text", "k")).collect()]
    old, new = text.split(), one.split()
    assert one == again and null is None and empty == "" and len(old) == len(new)
    assert [a == b for a, b in zip(old, new)] == [False, False, True, True, False, False, False, True, False, True]
    assert new[1].isdigit() and len(new[1]) == 16
    values = spark.range(319 * 229).select(pseudonyms.permute(F.col("id"), 319, 229, "k").alias("v"))
    assert values.distinct().count() == 319 * 229 and values.agg(F.max("v")).first()[0] == 319 * 229 - 1


def test_sketches_find_what_differs(spark):
    rng = random.Random(1)
    rows = []
    for n in (0, 1, 5, 40, 300):
        lines = [f"line {rng.random()}" for _ in range(n)]
        other = [line if rng.random() < 0.8 else line + "!" for line in lines] + ["more"]
        rows.append(("\n".join(lines), "\n".join(other), len(set(lines) ^ set(other))))
    df = spark.createDataFrame(rows, "a string, b string, apart int")
    lists = df.select(paragraph_sketch.paragraph_digests(F.col("a")).alias("a"), paragraph_sketch.paragraph_digests(F.col("b")).alias("b"), "apart")
    found = lists.select("apart", paragraph_sketch.differing(F.col("a"), F.col("b")).alias("found")).collect()
    assert [r["found"] for r in found] == [r["apart"] for r in found]


def test_an_unchanged_half_is_found_without_punctuation(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=5))
    halves = [[" ".join(word() for _ in range(n)) for _ in range(3)] for n in (6, 20, 60, 2000)]
    halves.append(["漢字" * 50, "かな" * 50, "文字" * 50])
    rows = [(f"{a} {b}", f"{a} {c}", f"{c} {b}") for a, b, c in halves]
    digests = [paragraph_sketch.paragraph_digests(F.col(c)) for c in "xyz"]
    found = spark.createDataFrame(rows, "x string, y string, z string").select(
        paragraph_sketch.likeness(*digests[:2]).alias("start"), paragraph_sketch.likeness(digests[0], digests[2]).alias("end")
    )
    found = found.collect()
    assert all(0 < r["start"] < 1 for r in found) and all(0 < r["end"] < 1 for r in found[1:])


def with_next(docs, text):
    """Every document beside itself as the edited text and ``text`` as the next document."""
    following = paragraph_sketch.fingerprinted(docs.limit(1).select(F.lit(text).cast("string").alias("text")))
    return paragraph_sketch.fingerprinted(docs).withColumn("edited", F.col("text")).crossJoin(following.select(F.struct("digests", "sketch").alias("next")))


def test_sketch_of_odd_texts(odd_documents, no_documents):
    rows = paragraph_sketch.compare_versions(with_next(odd_documents, None)).collect()
    assert len(rows) == 11 and all(r["near_edited"] == 1 for r in rows)
    assert by_id(paragraph_sketch.compare_versions(with_next(odd_documents, None)))[5]["near_next"] == 0
    assert paragraph_sketch.compare_versions(with_next(no_documents, None)).count() == 0


def test_published_sketches_tell_small_differences_by_themselves(spark):
    rng = random.Random(2)
    rows = []
    for apart in (0, 1, 3, 6, 200):
        shared = [f"line {rng.random()}" for _ in range(100)]
        rows.append(("\n".join(shared), "\n".join(shared + [f"more {rng.random()}" for _ in range(apart)]), apart))
    cells = lambda name: paragraph_sketch.sketch(paragraph_sketch.paragraph_digests(F.col(name)))
    df = spark.createDataFrame(rows, "a string, b string, apart int")
    found = df.select("apart", paragraph_sketch.told_apart(cells("a"), cells("b")).alias("found")).collect()
    assert [r["found"] for r in found] == [0, 1, 3, 6, None]


def groups_by_brute_force(docs):
    """Shingle count and smallest reachable id of each text, from all pairs."""
    words = {i: t.split() for i, t in docs.items()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for i, w in words.items()}
    links = [(i, j) for i in docs for j in docs if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    group, before = {i: i for i in docs}, None
    while group != before:
        before = dict(group)
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    return {i: (len(sets[i]), group[i]) for i in docs}


def test_links_do_not_hang_on_the_centres(spark):
    rng = random.Random(4)
    base, docs = [f"w{rng.randrange(3000)}" for _ in range(300)], {}
    for _ in range(25):
        changed = {k: f"n{rng.randrange(10**9)}" for k in rng.sample(range(300), 7)}
        for twin in range(2):
            docs[len(docs)] = " ".join([changed.get(k, w) for k, w in enumerate(base)] + ["end"] * twin)
    df = spark.createDataFrame([*docs.items()], "doc_id long, text string")
    nodes = df.select(F.lit(1).alias("key"), F.col("doc_id").alias("node"), F.lit(len(docs)).alias("size"))
    ungrouped = spark.createDataFrame([], "node long, component long")
    pairs = {(r["centre"], r["node"]) for r in near_duplicates.remaining_links(nodes, ungrouped, df).collect()}
    # Only the two copies of each variant are similar; one bucket holds all variants and no star has been made.
    assert {(i, i + 1) for i in range(0, len(docs), 2)} <= pairs and len(pairs) < 4 * len(docs)


def test_groups_equal_brute_force(spark, odd_documents, no_documents):
    rng = random.Random(2)
    docs = {}
    for base in range(12):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice((3, 8, 60, 300)))]
        for copy in range(8):
            changed = [w if rng.random() > 0.003 * copy else "new" for w in words]
            docs[len(docs)] = " ".join(changed)
    found = near_duplicates.near_duplicates(spark.createDataFrame([*docs.items()], "doc_id long, text string"))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == groups_by_brute_force(docs)
    odd = near_duplicates.near_duplicates(odd_documents).collect()
    assert len(odd) == 11 and {r["doc_id"] for r in odd if not r["kept"]} == {6}
    assert near_duplicates.near_duplicates(no_documents).count() == 0


def test_chains_have_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 60)], "node long, centre long")
    assert {r["component"] for r in near_duplicates.components(chain).collect()} == {1}


def test_separators_across_blocks(spark, workdir):
    tokens = np.array([5, 9, 9, 1, 2, 3, 4, 6, 7, 8, 9, 1, 1], "<u2")
    tokens.tofile(f"{workdir}/a.bin")
    np.array([], "<u2").tofile(f"{workdir}/b.bin")
    for block in (1, 3, 4, 100):
        rows = separators.find_documents(spark, f"file://{workdir}", 9, block=block).orderBy("ordinal").collect()
        assert [(r["start"], r["n_tokens"], r["ended"]) for r in rows] == [(0, 1, True), (2, 0, True), (3, 7, True), (11, 2, False)]


def test_line_quality_measures(odd_documents, no_documents, no_labels):
    rows = odd_documents.select("doc_id", line_quality.verdict(line_quality.train(no_documents, no_labels)).alias("v"))
    found = by_id(rows.select("doc_id", "v.*"))
    assert found[1]["n_words"] == 0 and found[1]["base_failed"] and not found[1]["kept"]
    assert found[5]["n_words"] == 300 and found[5]["kept"]
    assert line_quality.repeated_words("a b c d a b c".encode().split()) == 6
    assert line_quality.repeated_words("a a a a".encode().split()) == 4


def test_viterbi_equals_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(30):
        scores, moves = rng.normal(size=6), rng.normal(size=(2, 2))
        total = lambda y: sum(s * k for s, k in zip(scores, y)) + sum(moves[a, b] for a, b in zip(y, y[1:]))
        paths = [[n >> k & 1 for k in range(6)] for n in range(64)]
        assert total(line_quality.decode(scores, moves).astype(int).tolist()) == pytest.approx(max(map(total, paths)))


def test_quality_of_unseen_documents(spark, small_dir, odd_documents, no_documents, no_labels):
    labels = texts.read(spark, small_dir, "labels")
    scored = web_quality.scored_documents(spark, small_dir).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9
    model = web_quality.train(no_documents, no_labels)
    values = [r[0] for r in odd_documents.select(web_quality.quality_score(model)).collect()]
    assert len(values) == 11 and all(0 <= v <= 1 for v in values)


def test_documents_are_picked_where_they_are_read(spark, monkeypatch):
    """Without a join, which would shuffle every text of a large table."""
    docs = spark.range(-500, 500).selectExpr("id doc_id", "concat_ws(' ', 'a b c d e', id) text")
    docs = docs.union(spark.sql("SELECT CAST(NULL AS long), 'no id'"))
    wanted = [-500, -64, -1, 0, 63, 64, 499]
    plans = []
    monkeypatch.setattr(texts, "saved", lambda df, name: plans.append(df._jdf.queryExecution().toString()) or df)
    found = near_duplicates.full_sets(spark.createDataFrame([(i,) for i in wanted], "node long"), docs)
    sizes = {r["node"]: len(r["shingles"]) for r in found.collect()}
    assert all(sizes[i] == 2 for i in wanted) and len(sizes) < 20
    assert len(plans) == 1 and "Join" not in plans[0]
