"""Merkle manifest of a dataset: one digest that stands for every document, and proofs for each.

A document's leaf is the SHA-256 of its fields.  Leaves of one group (a language)
are in order of id; every :data:`RUN` neighbours have their joint digest as
parent, up to the group's subroot, and the subroots lead to the root in the same
way.  A proof holds the digests beside the path from one leaf to the root, so
whoever knows the root can check one document without the others.

Checkpoint and recompute: of the inner nodes, only each :data:`KEPT`-th level is
stored, about one digest for 512 documents.  The levels between are computed
again from the stored nodes below when proofs are drawn up, one subtree of at
most 512 nodes at a time, and dropped at once.  Everything runs as joins and
aggregates keyed by subtree, so a group may be as large as the dataset.

Null fields count as ``-``, which no value gives; a null group is a group of its own and the
first one.  Rows with equal ids follow each other by digest, and repeated rows
have a leaf each.  Without rows there is no root and no proof.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenaflow.llm import texts

#: Fields of a document that its leaf covers, in order.
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: Children of an inner node.
RUN = 8
#: Levels from one stored level to the next.
KEPT = 3
SUBTREE = RUN**KEPT

_PART_BITS = 33  # monotonically_increasing_id keeps the partition above the lowest 33 bits


def _no_siblings() -> Column:
    return F.array().cast("array<struct<left:string,right:string>>")


def joint_digest(*values: Column) -> Column:
    """Lower-case hex SHA-256 of the values' UTF-8 bytes, one after the other."""
    return F.sha2(F.concat(*values), 256)


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row: each field as its length in bytes, ``:`` and its text, or ``-`` for null."""
    return joint_digest(
        *[F.coalesce(F.concat(F.octet_length(f.cast("string")), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    )


def numbered(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``leaves`` with ``index``, their place in ``group`` by ``order``, and ``total``, the size of the group.

    Rows are sorted across the cluster; a group that spans several partitions is
    numbered from the sizes of its parts, never in one task.
    """
    placed = texts.saved(
        leaves.repartitionByRange("group", *order)
        .sortWithinPartitions("group", *order)
        .withColumn("place", F.monotonically_increasing_id()),
        "manifest-order",
    )
    part = F.shiftright("place", _PART_BITS)
    group = Window.partitionBy("_group")
    parts = (
        placed.groupBy(F.col("group").alias("_group"), part.alias("_part"))
        .agg(F.min("place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
        .withColumn("total", F.sum("_rows").over(group))
        .withColumn("_before", F.sum("_rows").over(group.orderBy("_part")) - F.col("_rows"))
    )
    same = F.col("group").eqNullSafe(F.col("_group")) & (part == F.col("_part"))
    return (
        placed.join(parts, same)
        .withColumn("index", F.col("place") - F.col("_first") + F.col("_before"))
        .drop("place", "_group", "_part", "_first", "_rows", "_before")
    )


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Nodes of one stored level gathered by the stored node above them, with the levels between.

    ``level0`` to ``level3`` hold the digests of each level of the subtree; once
    the group is down to one node, it stays as it is.
    """
    span = F.call_function("div", F.col("index"), F.lit(SUBTREE))
    own = [c for c in nodes.columns if c not in ("group", "total")]
    trees = nodes.groupBy("group", "total", span.alias("span")).agg(
        F.array_sort(F.collect_list(F.struct("index", *[c for c in own if c != "index"]))).alias("nodes")
    )
    trees = trees.withColumn("level0", F.col("nodes")["digest"])
    for k in range(KEPT):
        level = F.col(f"level{k}")
        runs = F.sequence(F.lit(0), F.call_function("div", F.size(level) - 1, F.lit(RUN)).cast("int"))
        parents = F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(level, i * RUN + 1, F.lit(RUN)), ""), 256))
        trees = trees.withColumn(f"level{k + 1}", F.when(_has_parents(k), parents).otherwise(level))
    return trees


def _has_parents(k: int) -> Column:
    """Whether the group still has several nodes ``k`` levels above the stored one."""
    return F.col("total") > RUN**k


def build(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels over numbered ``leaves`` (``group``, ``total``, ``index``, ``digest``), leaves first.

    The last level has one node for each group, its root.
    """
    levels = [texts.saved(leaves, "manifest-level")]
    while (levels[-1].agg(F.max("total")).first()[0] or 1) > 1:
        above = _subtrees(levels[-1]).select(
            "group",
            F.ceil(F.col("total") / SUBTREE).alias("total"),
            F.col("span").alias("index"),
            F.get(f"level{KEPT}", F.lit(0)).alias("digest"),
        )
        levels.append(texts.saved(above, "manifest-level"))
    return levels


def _beside(k: int, place: Column) -> Column:
    """Siblings of the ancestor ``k`` levels above the subtree's node at ``place``: joined digests before and after it."""
    level = F.col(f"level{k}")
    at = F.call_function("div", place, F.lit(RUN**k)).cast("int")
    before = at % RUN
    pair = F.struct(
        F.array_join(F.slice(level, at - before + 1, before), "").alias("left"),
        F.array_join(F.slice(level, at + 2, F.lit(RUN - 1) - before), "").alias("right"),
    )
    return F.when(_has_parents(k), F.array(pair)).otherwise(_no_siblings())


def proofs(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Every leaf with its ``siblings``, from its own level up.

    ``roots`` gives, for each ``group``, the ``siblings`` above the group's root
    (an empty array where nothing is) and any further columns, which all leaves
    of the group take over.
    """
    passed = [c for c in roots.columns if c not in ("group", "siblings")]
    above = roots.withColumn("index", F.lit(0).cast("long"))
    for nodes in reversed(levels[:-1]):
        over = above.select(
            F.col("group").alias("_group"), F.col("index").alias("_index"), F.col("siblings").alias("_above"), *passed
        )
        trees = _subtrees(nodes).join(over, F.col("group").eqNullSafe(F.col("_group")) & (F.col("span") == F.col("_index")))
        path = F.transform(
            "nodes",
            lambda node, place: F.struct(
                node.alias("node"), F.concat(*[_beside(k, place) for k in range(KEPT)], F.col("_above")).alias("siblings")
            ),
        )
        each = trees.select("group", *passed, F.explode(path).alias("p"))
        above = each.select("group", *passed, "p.node.*", "p.siblings")
    if len(levels) == 1:
        over = above.withColumnRenamed("group", "_group").drop("index")
        above = levels[0].join(over, F.col("group").eqNullSafe(F.col("_group"))).drop("_group", "total")
    return above


def fold(digest: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(siblings, digest, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def siblings_digest(siblings: Column) -> Column:
    """Digest of all siblings of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def document_proofs(docs: DataFrame, presented: str = "text") -> DataFrame:
    """For every document its ``leaf``, ``subroot``, ``root`` and ``siblings``, and ``presented_leaf``.

    ``presented`` names a column with the text that somebody shows as the
    document's; its leaf leads to the root only if the text is unchanged.
    """
    shown = [F.col(presented if f == "text" else f) for f in FIELDS]
    leaf = leaf_digest([F.col(f) for f in FIELDS])
    same = F.col(presented).eqNullSafe(F.col("text"))
    leaves = docs.select(F.col("lang").alias("group"), "doc_id", leaf.alias("digest"), F.when(~same, leaf_digest(shown)).alias("other"))
    levels = build(numbered(texts.saved(leaves, "manifest-leaves"), ["doc_id", "digest"]))
    subroots = levels[-1].select(F.lit(0).alias("group"), F.col("group").alias("lang"), "digest")
    top = build(numbered(subroots, ["lang"]))
    over = top[-1].select("group", F.col("digest").alias("root"), _no_siblings().alias("siblings"))
    groups = proofs(top, over).select(F.col("lang").alias("group"), F.col("digest").alias("subroot"), "root", "siblings")
    return proofs(levels, groups).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "siblings",
        F.coalesce("other", "digest").alias("presented_leaf"),
    )


def checked_documents(docs: DataFrame, presented: str = "text") -> DataFrame:
    """Fold each presented text up to a root and say whether that is the dataset's."""
    return (
        document_proofs(docs, presented)
        .withColumn("folded_root", fold(F.col("presented_leaf"), F.col("siblings")))
        .select(
            "doc_id", "leaf", "subroot", "root", siblings_digest(F.col("siblings")).alias("proof_sha256"), "folded_root",
            (F.col("folded_root") == F.col("root")).alias("verified"),
        )
    )
