"""Ordered per-key computations that stay parallel when one key is huge.

A plain ``Window.partitionBy(player)`` puts every game of a player in one
task, so one account holding a third of all rows would hold a third of the
work.  The helpers here never partition by the bare key:

* :func:`ordinal` numbers rows 1, 2, ... per key in a total order.  It counts
  rows per (key, time bucket) with a partial aggregate, turns the counts into
  offsets with a window over the buckets of one key (bounded by the number of
  buckets in the data's time span, not by the rows), and numbers rows within a
  (key, bucket) cell.
* :func:`rolling_sums` sums each row's last ``n`` rows (itself included) by
  ordinal.  Rows are cut into blocks of ``n`` ordinals; each block is processed
  with a copy of the previous block as context, so every window partition
  holds at most ``2n`` rows and the data is copied only twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows whose bucket is null (no time) share the lowest bucket, so they come
# first and survive the equi-joins on the bucket.
_NULL_BUCKET = -(2**63)


def _bucket_of(bucket: Column) -> Column:
    return F.coalesce(bucket.cast("long"), F.lit(_NULL_BUCKET))


def ordinal(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    name: str = "ordinal",
) -> DataFrame:
    """Add ``name``: 1-based position of each row among rows of its key.

    ``bucket`` must be a coarse, non-decreasing function of ``order`` (for
    example the minute of the match time, null for null times when nulls sort
    first).  Ties within ``order`` are broken arbitrarily.
    """
    keys = list(keys)
    bucketed = rows.withColumn("_bucket", _bucket_of(bucket))
    counts = bucketed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_bucket")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    within = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order))
    numbered = bucketed.withColumn("_within", within)
    return (
        numbered.join(offsets, [*keys, "_bucket"], "inner")
        .withColumn(name, (F.col("_base") + F.col("_within")).cast("long"))
        .drop("_bucket", "_base", "_within")
    )


def rolling_sums(
    rows: DataFrame,
    keys: Sequence[str],
    ordinal_col: str,
    sums: dict[str, Column],
    n: int,
) -> DataFrame:
    """Add, per row, aggregates over the rows of its key with ordinal in ``(k - n, k]``.

    ``sums`` maps output names to aggregate expressions (``F.sum(...)``,
    ``F.count(...)``) evaluated over that frame.
    """
    keys = list(keys)
    block = F.floor((F.col(ordinal_col) - 1) / F.lit(n))
    copies = F.explode(
        F.array(
            F.struct(block.alias("blk"), F.lit(True).alias("own")),
            F.struct((block + 1).alias("blk"), F.lit(False).alias("own")),
        )
    )
    spread = rows.select("*", copies.alias("_copy")).select("*", "_copy.blk", "_copy.own").drop("_copy")
    frame = Window.partitionBy(*keys, "blk").orderBy(ordinal_col).rowsBetween(-(n - 1), 0)
    out = spread.select("*", *[agg.over(frame).alias(name) for name, agg in sums.items()])
    return out.where(F.col("own")).drop("blk", "own")


def earlier_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    sums: dict[str, Column],
) -> DataFrame:
    """Add, per row, aggregates over the rows of its key that come strictly before it.

    Rows tied on every ``order`` column are not before one another.  ``sums``
    maps output names to column expressions that are summed (use
    ``F.lit(1)`` for a count).  The work is split like :func:`ordinal`: one
    row per (key, order values) is aggregated, prefix sums run over the
    buckets of a key and inside each (key, bucket) cell, and the result is
    joined back on (key, order values).
    """
    keys, order = list(keys), list(order)
    names = list(sums)
    groups = rows.withColumn("_bucket", _bucket_of(bucket)).groupBy(*keys, "_bucket", *order).agg(
        *[F.sum(expr).alias(f"_g_{n}") for n, expr in sums.items()]
    )
    totals = groups.groupBy(*keys, "_bucket").agg(*[F.sum(f"_g_{n}").alias(f"_b_{n}") for n in names])
    before_bucket = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_bucket")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    base = totals.select(
        *keys, "_bucket", *[F.coalesce(F.sum(f"_b_{n}").over(before_bucket), F.lit(0)).alias(f"_base_{n}") for n in names]
    )
    before_group = Window.partitionBy(*keys, "_bucket").orderBy(*[F.asc_nulls_first(c) for c in order]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = groups.select(
        *keys, "_bucket", *order,
        *[F.coalesce(F.sum(f"_g_{n}").over(before_group), F.lit(0)).alias(f"_in_{n}") for n in names],
    )
    prefix = within.join(base, [*keys, "_bucket"]).select(
        *keys, *order, *[(F.col(f"_base_{n}") + F.col(f"_in_{n}")).alias(n) for n in names]
    )
    cond = F.lit(True)
    left = rows.alias("_l")
    right = prefix.alias("_r")
    for c in keys + order:
        cond = cond & F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}"))
    return left.join(right, cond, "left").select("_l.*", *[F.col(f"_r.{n}").alias(n) for n in names])


def over_earlier(
    rows: DataFrame, values: dict[str, tuple[str, str]], by: str, order: str, stretch: int = 1 << 16
) -> DataFrame:
    """Add, for each name, the ``sum`` or ``max`` of a column over rows of the same ``by`` with a smaller ``order``.

    ``order`` is a whole number.  Its range is cut into stretches, each worked on by itself, and only
    the totals of stretches are added up along the whole range.  Null where there is no earlier value.
    """
    apply = {"sum": F.sum, "max": F.max}
    join_up = {"sum": lambda a, b: F.coalesce(a + b, a, b), "max": F.greatest}
    cut = rows.withColumn("_stretch", F.call_function("div", order, F.lit(stretch)))
    totals = cut.groupBy(by, "_stretch").agg(*[apply[how](c).alias(f"_{name}") for name, (how, c) in values.items()])
    before = Window.partitionBy(by).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(by, "_stretch").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    sums = totals.select(
        F.col(by).alias("_by"), F.col("_stretch").alias("_at"), *[apply[how](f"_{n}").over(before).alias(f"_{n}") for n, (how, _) in values.items()]
    )
    own = F.col(by).eqNullSafe(F.col("_by")) & (F.col("_stretch") == F.col("_at"))
    inside = cut.withColumns({name: apply[how](c).over(within) for name, (how, c) in values.items()})
    joined = inside.join(sums, own).withColumns({n: join_up[how](F.col(n), F.col(f"_{n}")) for n, (how, _) in values.items()})
    return joined.select(*rows.columns, *values)
