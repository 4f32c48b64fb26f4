"""Fingerprints that tell how much two versions of a document differ.

A fingerprint is an invertible Bloom lookup sketch of the pieces of a document's
paragraphs.  Lines are cut after words chosen by their hash, so that a change
moves only the cuts next to it, whatever the punctuation.  Each piece's digest is added to one cell in each of three tables, and a cell
holds a count and two exclusive-or sums.  Subtracting two sketches cancels what
both versions share.  Cells left with a single digest give it away; taking it out
of its other cells frees more, until all differing digests are known.  Where that
gets stuck, the sketch was too small for the difference, and it is made again
with larger tables.

All work is done by built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow.llm import texts

TABLES = 3
#: Cells in each table of the published fingerprint.
WIDTH = 8
#: Digests in a group that is compared by sketches of its own, on average, and the cells of its first tables.
GROUP = 4
#: Each retry has tables this many times as wide.
GROWTH, RETRIES = 4, 8
#: White space and punctuation within a line.
BREAKS = r"[\s\p{P}&&[^\n]]"
#: A word with the breaks before it; long runs without breaks count as several words.  Lines of up to 32
#: characters count as one word, and so do the first 16 characters of a text that starts with a longer line.
WORD = rf"(?<![^\n])[^\n]{{1,32}}+(?![^\n])|\A[^\n]{{16}}|{BREAKS}*+[^\s\p{{P}}]{{1,16}}+|{BREAKS}++|\n++"
#: A line is cut after one word in so many, and after the first word of the text.
WORDS = 16
#: What the cuts leave, up to a length that any half of a text reaches soon.
PIECE = r"[^\n]{1,128}+"


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of the pieces of ``text``; none where it has no characters but line breaks."""

    def with_cut(word: Column, number: Column) -> Column:
        chosen = (number == 0) | (F.pmod(F.xxhash64(word), F.lit(WORDS)) == 0)
        return F.when(chosen, F.concat(word, F.lit("\n"))).otherwise(word)

    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    found = F.regexp_extract_all(F.array_join(F.transform(words, with_cut), ""), F.lit(PIECE), F.lit(0))
    return F.array_distinct(F.transform(found, lambda p: F.xxhash64(p)))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _empty_cell() -> Column:
    zero = F.lit(0).cast("long")
    return F.struct(zero.alias("n"), zero.alias("digest"), zero.alias("check"))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit("check"))


def _cells(items: Column, width: Column) -> Column:
    """All cells, table after table, for an array of ``digest`` with ``n``, the times it is added."""

    def placed(item: Column) -> Column:
        at = [(F.pmod(F.xxhash64(item["digest"], F.lit(t)), width)).alias(f"at{t}") for t in range(TABLES)]
        return F.struct(item["digest"].alias("digest"), item["n"].alias("n"), _check(item["digest"]).alias("check"), *at)

    def merge(cell: Column, item: Column) -> Column:
        return F.struct(
            (cell["n"] + item["n"]).alias("n"),
            cell["digest"].bitwiseXOR(item["digest"]).alias("digest"),
            cell["check"].bitwiseXOR(item["check"]).alias("check"),
        )

    def filled(items: Column, table: int) -> Column:
        inside = lambda i: F.filter(items, lambda x: x[f"at{table}"] == i)
        return F.transform(F.sequence(F.lit(0).cast("long"), width - 1), lambda i: F.aggregate(inside(i), _empty_cell(), merge))

    return _let(F.transform(items, placed), lambda items: F.concat(*[filled(items, t) for t in range(TABLES)]))


def sketch(digests: Column, width: Column | int = WIDTH) -> Column:
    """The cells of all tables, one table after the other."""
    once = F.transform(digests, lambda d: F.struct(d.alias("digest"), F.lit(1).cast("long").alias("n")))
    return _cells(once, F.lit(width).cast("long") if isinstance(width, int) else width)


def subtract(one: Column, other: Column) -> Column:
    """What is left of two sketches of equal width after cancelling the digests they share."""
    return F.zip_with(
        one,
        other,
        lambda a, b: F.struct(
            (a["n"] - b["n"]).alias("n"),
            a["digest"].bitwiseXOR(b["digest"]).alias("digest"),
            a["check"].bitwiseXOR(b["check"]).alias("check"),
        ),
    )


def _singles(cells: Column) -> Column:
    """Digests that are alone in a cell, each once, with the side they are on."""
    alone = F.filter(cells, lambda c: (F.abs(c["n"]) == 1) & (c["check"] == _check(c["digest"])))
    return F.array_distinct(F.transform(alone, lambda c: F.struct(c["digest"].alias("digest"), c["n"].alias("n"))))


def peel(cells: Column, width: Column | int = WIDTH, rounds: int = 12) -> Column:
    """Digests that only one of two subtracted sketches holds, or null where the cells are too few to tell."""
    width = F.lit(width).cast("long") if isinstance(width, int) else width

    def state(cells: Column, found: Column) -> Column:
        return F.struct(cells.alias("cells"), _singles(cells).alias("singles"), found.alias("found"))

    def step(s: Column, _: Column) -> Column:
        rest = subtract(s["cells"], _cells(s["singles"], width))
        found = F.concat(s["found"], F.transform(s["singles"], lambda one: one["digest"]))
        return F.when(F.size(s["singles"]) > 0, _let(rest, lambda left: state(left, found))).otherwise(s)

    empty = lambda c: (c["n"] == 0) & (c["digest"] == 0) & (c["check"] == 0)
    start = _let(cells, lambda c: state(c, F.array().cast("array<bigint>")))
    turns = F.array_repeat(F.lit(0), rounds)
    return F.aggregate(turns, start, step, lambda s: F.when(F.forall(s["cells"], empty), s["found"]))


def told_apart(one: Column, other: Column) -> Column:
    """How many digests only one of two sketches of :data:`WIDTH` holds, or null where they differ in too many.

    Differing digests fill cells, so cells that stay empty tell whether taking them out can succeed.
    """
    is_empty = lambda c: (c["n"] == 0) & (c["digest"] == 0) & (c["check"] == 0)
    hopeful = lambda cells: F.size(F.filter(cells, is_empty)) >= TABLES * WIDTH / 6
    return _let(subtract(one, other), lambda cells: F.when(hopeful(cells), F.array_size(peel(cells))))


def differing(one: Column, other: Column) -> Column:
    """How many digests only one of two paragraph lists holds, by sketches that grow until they can be peeled.

    Digests are dealt by value into groups of a few, each with sketches of its
    own.  They are dealt in two steps, so a long document's digests are not gone
    through once for every group.
    """
    parts = F.ceil(F.sqrt((F.size(one) + F.size(other)) / GROUP + 1))

    def attempt(a: Column, b: Column) -> Callable[[Column, Column], Column]:
        def larger(found: Column, k: Column) -> Column:
            width = (F.lit(GROUP) * F.pow(F.lit(GROWTH), k)).cast("long")
            return F.coalesce(found, F.array_size(peel(subtract(sketch(a, width), sketch(b, width)), width)))

        return larger

    def dealt(sides: Column, place: Callable[[Column], Column], use: Callable[[Column], Column]) -> Callable[[Column], Column]:
        """``use`` of the digests of both ``sides`` that have a given place."""

        def at(g: Column) -> Column:
            mine = lambda digests: F.filter(digests, lambda d: place(d) == g)
            return _let(F.struct(mine(sides["one"]).alias("one"), mine(sides["other"]).alias("other")), use)

        return at

    def in_group(s: Column) -> Column:
        tries = F.sequence(F.lit(0), F.lit(RETRIES))
        return F.aggregate(tries, F.lit(None).cast("int"), attempt(s["one"], s["other"]))

    def counted(all_: Column) -> Column:
        n = all_["parts"]
        each = F.sequence(F.lit(0).cast("long"), n - 1)
        total = lambda found: F.aggregate(found, F.lit(0), lambda total, more: total + more)
        inner = lambda s: total(F.transform(each, dealt(s, lambda d: F.pmod(F.call_function("div", d, n), n), in_group)))
        return total(F.transform(each, dealt(all_, lambda d: F.pmod(d, n), inner)))

    return _let(F.struct(one.alias("one"), other.alias("other"), parts.alias("parts")), counted)


def likeness(one: Column, other: Column, apart: Column | None = None) -> Column:
    """Shared paragraphs as a part of all paragraphs of two lists: 1 for equal lists, two empty ones included.

    ``apart`` is the number that only one list holds, where it is known already.
    """
    total = F.size(one) + F.size(other)
    found = differing(one, other) if apart is None else F.coalesce(apart, differing(one, other))
    return F.when(total == 0, 1.0).otherwise(_let(found, lambda apart: (total - apart) / (total + apart)))


def written(cells: Column) -> Column:
    """A sketch as text: count, digest and check sum of each cell."""
    cell = lambda c: F.concat_ws(":", c["n"].cast("string"), F.hex(c["digest"]), F.hex(c["check"]))
    return F.array_join(F.transform(cells, cell), " ")


def fingerprinted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``digests`` of the pieces of ``text`` and their ``sketch``.  A null text counts as empty."""
    return docs.withColumn("digests", paragraph_digests(texts.whole_text())).withColumn("sketch", sketch(F.col("digests")))


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints and likeness for rows of ``doc_id``, ``text``, ``edited`` and the ``next`` document.

    ``digests`` and ``sketch`` come from :func:`fingerprinted`, and ``next`` is a struct of those of
    the next document, so each text is digested once.  Fingerprints are compared as they are
    published; only where they differ in too much are larger sketches made of the digests.  Null
    texts count as empty.  Each row stands for itself, repeated ones too.
    """
    edited = versions.withColumn("edited_digests", paragraph_digests(texts.whole_text("edited"))).withColumn(
        "edited_sketch", sketch(F.col("edited_digests"))
    )

    def likeness_to(digests: str, cells: str) -> Column:
        return likeness(F.col("digests"), F.col(digests), told_apart(F.col("sketch"), F.col(cells)))

    return edited.select(
        "doc_id",
        F.length(texts.whole_text()).cast("long").alias("n_chars"),
        F.sha2(texts.whole_text("edited").cast("binary"), 256).alias("edited_sha256"),
        written(F.col("sketch")).alias("fingerprint"),
        written(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness_to("edited_digests", "edited_sketch").alias("near_edited"),
        likeness_to("next.digests", "next.sketch").alias("near_next"),
    )
