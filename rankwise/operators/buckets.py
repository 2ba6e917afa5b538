"""Range statistics and the equal-width bucket family (normalize, assign, histogram, offsets).

Every operator works per group (``by``, possibly empty). Group ranges come from one
partially aggregated ``groupBy`` and are joined back; that table has one row per group
and is sent to the values, so that a large group's values stay in many tasks. No operator
here gathers a group's values into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankwise.functions.buckets import DEFAULT_BUCKETS, bucket_of, normalized
from rankwise.session import broadcast_if_small, pin


def row_count(df: DataFrame) -> DataFrame:
    """Number of rows: one row ``n``."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def value_range(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Minimum and maximum of ``col`` per group: ``by``, ``lo``, ``hi`` (one fused aggregate)."""
    return df.groupBy(*by).agg(F.min(col).alias("lo"), F.max(col).alias("hi"))


def with_range(df: DataFrame, col: str, by: Sequence[str] = (), range_of: DataFrame | None = None) -> DataFrame:
    """``df`` plus its group's ``lo`` and ``hi`` of ``col`` (null values ignored).

    ``range_of`` may supply the rows the range is taken from, for example the same rows
    before de-duplication: copies change no minimum or maximum, and that side then needs
    only a partial aggregate instead of a second de-duplication shuffle.
    """
    stats = value_range(df if range_of is None else range_of, col, by)
    if by:
        stats, n_groups = pin(stats, "ranges")
        return df.join(broadcast_if_small(stats, n_groups), list(by))
    return df.crossJoin(F.broadcast(stats))


def minmax_normalize(df: DataFrame, col: str, by: Sequence[str] = (), out: str = "norm",
                     range_of: DataFrame | None = None) -> DataFrame:
    """Adds ``out`` = (x - lo) / (hi - lo) within the group; 0 when the group is constant."""
    r = with_range(df, col, by, range_of)
    return r.withColumn(out, normalized(F.col(col), F.col("lo"), F.col("hi"))).drop("lo", "hi")


def bucket_assign(df: DataFrame, col: str, by: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS,
                  out: str = "bucket", keep_norm: bool = False, range_of: DataFrame | None = None) -> DataFrame:
    """Adds the equal-width bucket id 0..buckets of ``col`` within the group's range."""
    r = with_range(df, col, by, range_of)
    norm = normalized(F.col(col), F.col("lo"), F.col("hi"))
    if keep_norm:
        r = r.withColumn("norm", norm)
    return r.withColumn(out, bucket_of(F.col(col), F.col("lo"), F.col("hi"), buckets)).drop("lo", "hi")


def bucket_histogram(df: DataFrame, col: str, by: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS,
                     range_of: DataFrame | None = None) -> DataFrame:
    """Count per group and non-empty bucket: ``by``, ``bucket``, ``n``."""
    valued = df.filter(F.col(col).isNotNull())
    return bucket_assign(valued, col, by, buckets, range_of=range_of).groupBy(*by, "bucket").agg(
        F.count("*").alias("n")
    )


def bucket_offsets(hist: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Adds ``start_rank``: the number of values in lower buckets of the same group.

    The running sum is partitioned by group and bounded by the bucket count per group.
    """
    w = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.withColumn("start_rank", (F.sum("n").over(w) - F.col("n")).cast("bigint"))


def bucket_of_rank(offsets: DataFrame, k: Column, by: Sequence[str] = ()) -> DataFrame:
    """The bucket that holds rank ``k`` (a column over ``offsets``) and the rank inside it."""
    return offsets.withColumn("k", k.cast("bigint")).filter(
        (F.col("start_rank") <= F.col("k")) & (F.col("k") < F.col("start_rank") + F.col("n"))
    ).select(*by, "k", "bucket", "start_rank", (F.col("k") - F.col("start_rank")).alias("local_rank"))


def bucket_group(df: DataFrame, col: str, by: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS,
                 range_of: DataFrame | None = None) -> DataFrame:
    """Each bucket's multiset: ``by``, ``bucket``, ``value``, ``n`` (value with its multiplicity).

    Distinct values and their counts are aggregated, so a bucket is never held as a list.
    """
    valued = df.filter(F.col(col).isNotNull())
    return (
        bucket_assign(valued, col, by, buckets, range_of=range_of)
        .groupBy(*by, "bucket", F.col(col).alias("value"))
        .agg(F.count("*").alias("n"))
    )


def bucket_lookup(bucketed: DataFrame, bucket: int, col: str = "bucket") -> DataFrame:
    """Rows of one bucket."""
    return bucketed.filter(F.col(col) == F.lit(bucket))
