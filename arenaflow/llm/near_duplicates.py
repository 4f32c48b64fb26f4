"""Near-duplicate documents by one-permutation MinHash.

Each document is the set of its runs of five words.  One hash function deals the
set into bins and keeps the least value of each bin; an empty bin borrows from
another one, chosen by a fixed random order, so small sets give full signatures
too.  Bands of the signature are bucket keys, and similar documents meet in some
bucket.

A bucket gives a few stars, not all its pairs: every member is compared with the
members that share most buckets with others, which are the likely originals of a
group of copies.  Members that this leaves in different groups meet again by
their rarest runs of words, so no link hangs on the choice of centres.  Every candidate link is confirmed on the full sets, and linked
documents form components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenaflow.llm import texts

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 85
BINS = 256
#: At most this part of the pairs right at the limit may share no bucket.
MISSED = 1e-5
#: Centres of stars in each bucket.
CENTRES = 8
#: Bytes of text that are hashed together; working memory is about thirty times as much.
PORTION = 500_000
#: Bits of the bitmap that picks documents by id.
PICKING_BITS = 1 << 24

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others, one to one."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingle_sets(docs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, one after the other, and the size of each set.

    Words are hashed as polynomials of their bytes, read off running sums over
    the whole input, so nothing is done word by word.
    """
    joined = np.frombuffer(b"\n".join(docs).lower() + b"\n", np.uint8)
    space = (joined == 32) | ((joined >= 9) & (joined <= 13))
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    powers = np.full(len(joined) + 1, _ODD)
    powers[0] = 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(joined * np.cumprod(powers)[:-1], dtype=np.uint64)])
    powers[1:] = _INVERSE
    words = mixed((sums[ends] - sums[starts]) * np.cumprod(powers)[starts])
    doc_ends = np.cumsum([len(d) + 1 for d in docs])
    owner = np.searchsorted(doc_ends, starts, "right")
    n_words = np.bincount(owner, minlength=len(docs))
    first = np.cumsum(n_words) - n_words
    width = np.minimum(n_words, SHINGLE_WORDS)
    place = np.arange(len(words)) - first[owner]
    begins = np.flatnonzero(place <= (n_words - width)[owner])
    hashes = np.zeros(len(begins), np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = width[owner[begins]] > k
        at = np.minimum(begins + k, len(words) - 1)
        hashes = np.where(inside, mixed(hashes + words[at]), hashes) if len(words) else hashes
    of = owner[begins]
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    new = np.ones(len(of), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
    return hashes[new], np.bincount(of[new], minlength=len(docs))


#: For each bin, the order in which it looks for a bin to borrow from.
_BORROW = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)
_BORROW_FIRST = _BORROW[:, :16].copy()


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least hash of each bin of a sorted set that is not empty, empty bins filled from others."""
    bins = (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    out, full = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    out[bins[first]], full[bins[first]] = hashes[first], True
    source = np.arange(BINS)
    empty = np.flatnonzero(~full)
    for order in (_BORROW_FIRST, _BORROW):
        if len(empty):
            found = full[order[empty]]
            source[empty] = order[empty, found.argmax(1)]
            empty = empty[~found.any(1)]
    return out[source]


def band_rows(percent: int) -> int:
    """The longest bands by which sets with ``percent`` of their union in common still meet, but for :data:`MISSED`."""
    fits = [r for r in range(1, BINS + 1) if (1 - (percent / 100) ** r) ** (BINS // r) <= MISSED]
    return max(fits, default=1)


def bands(signatures: np.ndarray, length: int) -> np.ndarray:
    """Bucket keys: one 64-bit hash for each band of ``length`` values of each signature."""
    count = BINS // length
    rows = signatures[:, : count * length].reshape(len(signatures), count, length)
    keys = np.arange(count, dtype=np.uint64)[None, :] * _ODD
    for k in range(length):
        keys = mixed(keys + rows[:, :, k])
    return keys.view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, docs = batch.column(0), texts.as_bytes(batch.column(1).to_pylist())
        for start, stop in texts.portions([len(d) for d in docs], PORTION):
            hashes, sizes = shingle_sets(docs[start:stop])
            ends = np.cumsum(sizes)
            signatures = np.zeros((len(sizes), BINS), np.uint64)
            digests = np.zeros((len(sizes), 2), np.uint64)
            for i, (end, n) in enumerate(zip(ends.tolist(), sizes.tolist())):
                if n:
                    own = hashes[end - n : end]
                    signatures[i] = signature(own)
                    digests[i] = own.sum(), mixed(own ^ _ODD).sum()
            keys = bands(signatures, length)
            flat, ends = pa.array(keys.ravel()), np.arange(len(sizes) + 1, dtype=np.int32) * keys.shape[1]
            digests = digests.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    ids[start:stop],
                    pa.array(sizes),
                    pa.array(digests[:, 0]),
                    pa.array(digests[:, 1]),
                    pa.ListArray.from_arrays(pa.array(ends), flat),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, docs = batch.column(0), texts.as_bytes(batch.column(1).to_pylist())
        for start, stop in texts.portions([len(d) for d in docs], PORTION):
            hashes, sizes = shingle_sets(docs[start:stop])
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            shingles = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([ids[start:stop], shingles], ["node", "shingles"])


def shared_buckets(keys: DataFrame) -> DataFrame:
    """Members of every bucket that holds at least two, as ``key``, ``node`` and the bucket's ``size``."""
    dealt = keys.select("node", F.explode("bands").alias("key"))
    sizes = dealt.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    return texts.saved(dealt.join(sizes, "key"), "shared-buckets")


def candidate_links(shared: DataFrame, centres: int = CENTRES) -> DataFrame:
    """Pairs ``centre``, ``node`` to compare, from the result of :func:`shared_buckets`, and how many buckets they share.

    At most ``centres`` pairs come from each member of a bucket, whatever its size.
    """
    weight = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    by_weight = Window.partitionBy("key").orderBy(F.desc("weight"), "node")
    stars = (
        shared.join(weight, "node")
        .withColumn("rank", F.row_number().over(by_weight))
        .where(F.col("rank") <= centres)
        .select("key", F.col("node").alias("centre"))
    )
    pairs = shared.join(stars, "key").where("node != centre")
    both = F.greatest("node", "centre").alias("node"), F.least("node", "centre").alias("centre")
    return pairs.groupBy(*both).agg(F.count_distinct("key").alias("common"))


def of_like_size(pairs: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sets (``node``, ``n``) could have ``percent`` of their union in common, going by their sizes."""
    other = sizes.select(F.col("node").alias("centre"), F.col("n").alias("m"))
    near = 100 * F.least("n", "m") >= percent * F.greatest("n", "m")
    return pairs.join(sizes, "node").join(other, "centre").where(near).select(*pairs.columns)


def linked_by_stars(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Groups (``node``, ``component``) that the candidate ``pairs`` lead to.

    Each member is first compared with the one other it shares most buckets with.
    That settles nearly all members of a large family, and of the other
    pairs only those between different groups are still compared.
    """
    sets = full_sets(pairs.select("node").union(pairs.select("centre")).distinct(), docs)
    either = pairs.union(pairs.select("centre", "node", "common"))
    best = F.max_by("centre", F.struct("common", -F.col("centre"))).alias("centre")
    groups = components(confirmed(either.groupBy("node").agg(best), sets, percent))
    own = pairs.join(groups, "node", "left").withColumn("own", F.coalesce("component", "node")).drop("component")
    theirs = groups.select(F.col("node").alias("centre"), "component")
    open_pairs = own.join(theirs, "centre", "left").where(F.col("own") != F.coalesce("component", "centre"))
    found = confirmed(open_pairs.select("node", "centre"), sets, percent)
    return components(found.union(groups.select("node", F.col("component").alias("centre"))))


def picked(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Id as ``node`` and ``text`` of all documents in ``nodes``, and of a few others whose ids hash alike.

    A join would shuffle the texts of all documents to find these.  Instead a
    bitmap of the hashed ids, of fixed size, goes to where the texts are read.
    """
    bit = F.pmod(F.xxhash64("node"), F.lit(PICKING_BITS))
    word, within = F.shiftright(bit, 6), (bit % 64).cast("int")
    blank = docs.sparkSession.range(PICKING_BITS // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    wanted = nodes.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), within).alias("bits"))
    words = blank.union(wanted).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bitmap = words.select(F.array_sort(F.collect_list(F.struct("word", "bits")))["bits"]).scalar()
    rows = docs.select(F.col("doc_id").alias("node"), "text")
    return rows.where(F.col("node").isNotNull() & (F.getbit(F.get(bitmap, word.cast("int")), within) == 1))


def full_sets(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The whole shingle set of each ``node``, and of a few other documents, saved because it is read more than once."""
    chosen = picked(docs, nodes)
    return texts.saved(chosen.mapInArrow(_sets, "node long, shingles array<long>"), "shingle-sets")


def remaining_links(
    shared: DataFrame, groups: DataFrame, docs: DataFrame, percent: int = SIMILAR_PERCENT, centres: int = CENTRES
) -> DataFrame:
    """Pairs that the stars of a large bucket left in different ``groups`` though they may be similar.

    Two sets with ``percent`` of their union in common must share one of their
    rarest shingles, those that are left when ``percent`` of either set is put
    aside.  So members of buckets with several groups meet again by their rarest
    shingles, and members of different groups are paired there, if what follows
    in both sets could still reach the limit.  A family of texts that differ by
    more than that gives hardly any pairs.
    """
    group = F.coalesce("component", "node").alias("component")
    members = shared.where(F.col("size") > centres + 1).join(groups, "node", "left").select("key", "node", group)
    mixed = members.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    unsettled = texts.saved(members.join(mixed, "key", "left_semi").select("node", "component").distinct(), "unsettled")
    # Sets of other documents only add to the counts that order the shingles; the join with ``unsettled`` drops them.
    sets = full_sets(unsettled, docs).withColumn("text", F.xxhash64("shingles")).withColumn("n", F.size("shingles"))
    dealt = sets.select("node", "text", "n", F.explode("shingles").alias("key"))
    common = dealt.groupBy("key").agg(F.count("*").alias("texts"))
    rarest = Window.partitionBy("node", "text").orderBy("texts", "key")
    rare = (
        dealt.join(common, "key")
        .withColumn("rank", F.row_number().over(rarest))
        .where((F.col("rank") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1) & (F.col("texts") > 1))
        .join(unsettled, "node")
        .select("key", "node", "component", "n", "rank")
    )
    rare = texts.saved(rare, "rare-shingles")
    parts = rare.groupBy("key", "component").agg(F.count("*").alias("size"))
    main = parts.groupBy("key").agg(F.max(F.struct("size", "component"))["component"].alias("main"))
    others = rare.join(main, "key").where("component != main")
    others = others.selectExpr("key", "node centre", "component own", "n m", "rank other_rank")
    # At the rarest shingle that two sets share, only what both hold from there on can be common.
    most = 1 + F.least(F.col("n") - F.col("rank"), F.col("m") - F.col("other_rank"))
    enough = most * (100 + percent) >= (F.col("n") + F.col("m")) * percent
    pairs = rare.join(others, "key").where((F.col("component") != F.col("own")) & enough)
    return pairs.select(F.greatest("node", "centre").alias("node"), F.least("node", "centre").alias("centre")).distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Pairs whose full shingle sets, as :func:`full_sets` gives them, have at least ``percent`` of their union in common."""
    other = sets.select(F.col("node").alias("centre"), F.col("shingles").alias("other"))
    shared = F.size(F.array_intersect("shingles", "other"))
    union = F.size("shingles") + F.size("other") - F.col("shared")
    both = pairs.join(sets, "node").join(other, "centre").withColumn("shared", shared)
    return both.where(100 * F.col("shared") >= percent * union).select("node", "centre")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked ``node`` can reach, as ``component``.

    Every round joins each node's larger neighbours, then its smaller ones, to
    its smallest neighbour, which at least halves the depth of chains, until only
    stars are left.  ``links`` has pairs ``node``, ``centre``.
    """
    edges = links.select(F.greatest("node", "centre").alias("u"), F.least("node", "centre").alias("v")).where("u != v")
    edges, before = texts.saved(edges.distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = texts.saved(small.union(least.select("u", F.col("m").alias("v"))).distinct(), "links")


def near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT, centres: int = CENTRES) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): ``n_shingles``, ``component_id`` and ``kept``.

    Documents with equal sets are compared once, as their smallest id.  Texts
    without words, null ones included, have an empty set and are linked with
    nothing.  Rows that repeat an id share its component, and all are ``kept`` if
    it is; rows without an id stay by themselves.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    length = band_rows(percent)
    signed = texts.saved(docs.mapInArrow(lambda batches: _signed(batches, length), schema), "signatures")
    same = ("n_shingles", "set_a", "set_b")
    full = signed.where("n_shingles > 0 and doc_id is not null")
    distinct = full.groupBy(*same).agg(F.min("doc_id").alias("node"))
    keys = full.join(distinct.select("node"), full["doc_id"] == F.col("node"), "left_semi")
    shared = shared_buckets(keys.select(F.col("doc_id").alias("node"), "bands"))
    sizes = keys.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"))
    pairs = texts.saved(of_like_size(candidate_links(shared, centres), sizes, percent), "candidates")
    groups = linked_by_stars(pairs, docs, percent)
    rest = texts.saved(remaining_links(shared, groups, docs, percent, centres), "remaining-candidates")
    if not rest.isEmpty():
        found = confirmed(rest, full_sets(rest.select("node").union(rest.select("centre")).distinct(), docs), percent)
        groups = components(found.union(groups.select("node", F.col("component").alias("centre"))))
    of_set = distinct.join(groups, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    found = signed.drop("bands").join(of_set, list(same), "left")
    own = F.when(F.col("doc_id").isNull(), None).otherwise(F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", own.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and the one document of each group to keep."""
    return near_duplicates(texts.read(spark, tables_dir, "documents"))
