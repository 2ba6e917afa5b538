"""Ordering operators: gap-free row positions, sorts and top-k, all distributed.

``row_positions`` numbers rows 0..n-1 per group in a given order without a window over a
whole group (which would put a hot group into one task). The rows are range-partitioned
by the sort (Spark samples the key distribution, so a large group spans many tasks), each
row is tagged with its partition and offset, and that tagged copy is written once to the
shared scratch folder so the range cut is fixed. Per (partition, group) block counts, at
most one row per partition and group, then give every block its starting position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankwise.session import broadcast_if_small, materialize

ColumnLike = str | Column

_BLOCK_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def row_positions(df: DataFrame, order_by: Sequence[ColumnLike], by: Sequence[str] = (),
                  out: str = "pos") -> DataFrame:
    """``df`` plus ``out``: the 0-based position of each row within its group in ``order_by`` order.

    Rows equal in every sort key take consecutive positions in an arbitrary order.
    """
    by = list(by)
    tagged = df.orderBy(*[F.col(c) for c in by], *order_by).withColumn("_rid", F.monotonically_increasing_id())
    tagged = materialize(tagged, "positions")
    tagged = tagged.withColumn("_block", F.shiftright("_rid", _BLOCK_SHIFT))
    blocks = tagged.groupBy(*by, "_block").agg(F.count("*").alias("_bn"), F.min("_rid").alias("_first"))
    blocks = materialize(blocks, "position-blocks")
    n_blocks = blocks.count()
    w = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = blocks.withColumn("_start", F.sum("_bn").over(w) - F.col("_bn"))
    return (
        tagged.join(broadcast_if_small(blocks, n_blocks), [*by, "_block"])
        .withColumn(out, (F.col("_start") + F.col("_rid") - F.col("_first")).cast("bigint"))
        .drop("_rid", "_block", "_bn", "_first", "_start")
    )


def row_index(df: DataFrame, order_by: Sequence[ColumnLike], out: str = "row_id") -> DataFrame:
    """Numbers all rows 0..n-1 in ``order_by`` order (a global ``zipWithIndex``)."""
    return row_positions(df, order_by, (), out)


def sort_by_key(df: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Ascending global order by ``keys`` (range-partitioned sort)."""
    return df.orderBy(*keys)


def top_k(df: DataFrame, k: int, order_by: Sequence[Column], by: Sequence[str] = (),
          out: str = "rank", first: int = 0) -> DataFrame:
    """The first ``k`` rows per group in ``order_by`` order, numbered from ``first``.

    Per-group limits plan as a partial per-partition limit before the shuffle, and a global
    limit as a per-partition top-k merged in one small step, so only k rows per partition
    and group ever move.
    """
    if by:
        w = Window.partitionBy(*by).orderBy(*order_by)
        return (
            df.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") <= k)
            .withColumn(out, (F.col("_rn") - 1 + first).cast("int"))
            .drop("_rn")
        )
    head = df.orderBy(*order_by).limit(k)
    w = Window.orderBy(*order_by)
    return head.withColumn(out, (F.row_number().over(w) - 1 + first).cast("bigint"))


def median_sorted(df: DataFrame, col: str) -> DataFrame:
    """Median from a full distributed ranking (the sort-based baseline): ``n``, ``median``.

    Every value is ranked with ``row_index`` and the middle one or two ranks are kept. It
    is exact but moves all values through a range-partitioned sort; the selection
    engine (``median_exact``) answers the same question reading only bucket counts.
    """
    values = df.select(F.col(col).cast("double").alias("value")).filter(F.col("value").isNotNull())
    ranked = row_index(values, [F.col("value")], "rank")
    n = ranked.count()
    lower, upper = (n - 1) // 2, n // 2
    middle = ranked.filter(F.col("rank").isin(lower, upper)).agg(
        F.min("value").alias("a"), F.max("value").alias("b")
    )
    total = F.lit(n).cast("bigint").alias("n")
    s = F.col("a") + F.col("b")
    mid = F.when(F.abs(s) < F.lit(float("inf")), s / 2).otherwise(F.col("a") / 2 + F.col("b") / 2)
    return middle.select(total, F.when(F.lit(n) > 0, mid).alias("median"))


def running_sums(df: DataFrame, order_by: str, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``df`` with ``columns`` replaced by their sums over the rows of the same group up to and including each
    one, in ``order_by`` order. Every value of ``order_by`` occurs once in its group.

    A group of any size spreads over many tasks: each block of the sorted table is summed by itself, and what
    comes before it is added from a table with one row per block and group. Adds ``block``, the block's number.
    """
    by = list(by)
    sorted_rows = materialize(df.orderBy(*by, order_by).withColumn("block", F.spark_partition_id()), "running-sums")
    totals = sorted_rows.groupBy(*by, "block").agg(*[F.sum(c).alias(c) for c in columns])
    before = Window.partitionBy(*by).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "block", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_before_{c}") for c in columns])
    within = Window.partitionBy(*by, "block").orderBy(order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = sorted_rows.withColumns({c: F.sum(c).over(within) for c in columns})
    others = [c for c in df.columns if c not in columns]
    return summed.join(offsets, [*by, "block"]).select(*others, *[(F.col(c) + F.col(f"_before_{c}")).alias(c) for c in columns], "block")
