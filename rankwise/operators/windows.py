"""Exact statistics over moving windows and over all pairs in time, for series of any length.

A series is cut into blocks of consecutive rows, each handled by one task with NumPy. The kernels work on
whole arrays: they go through the bits of the values' ranks, from the highest to the lowest.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankwise.operators.ranking import row_positions
from rankwise.session import materialize

# The kernels run in Python workers that may not have this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 200_000


def ranked_in_windows(ranks: np.ndarray, start: np.ndarray, end: np.ndarray, position: np.ndarray) -> np.ndarray:
    """For each window ``ranks[start:end]``, the element at ``position`` of its ascending order.

    All windows descend a wavelet matrix together: each bit splits the array stably into zeros and ones, and
    counts of zeros say on which side a window's element lies and where the window continues.
    """
    out = np.zeros(len(start), dtype=np.int64)
    for bit in reversed(range(int(ranks.max(initial=0)).bit_length())):
        ones = (ranks >> bit & 1).astype(bool)
        zeros = np.concatenate([[0], np.cumsum(~ones)])
        low, high = zeros[start], zeros[end]
        up = position >= high - low
        position = np.where(up, position - (high - low), position)
        start, end = np.where(up, zeros[-1] + start - low, low), np.where(up, zeros[-1] + end - high, high)
        out |= up.astype(np.int64) << bit
        ranks = np.concatenate([ranks[~ones], ranks[ones]])
    return out


def rising_pairs(values: np.ndarray) -> int:
    """Number of pairs i < j with ``values[i] < values[j]``."""
    _, ranks = np.unique(values, return_inverse=True)
    total = 0
    for bit in reversed(range(int(ranks.max(initial=0)).bit_length())):
        high, ones = ranks >> bit + 1, (ranks >> bit & 1).astype(bool)  # equal high bits lie side by side
        zeros = np.concatenate([[0], np.cumsum(~ones)])
        first = np.searchsorted(high, high[ones], side="left")
        total += int((zeros[:-1][ones] - zeros[first]).sum())
        ranks = ranks[np.argsort(ranks >> bit, kind="stable")]
    return total


def moving_median(rows: DataFrame, series: str, time: str, value: str, length: int, block: int = BLOCK) -> DataFrame:
    """``rows`` with ``n`` and ``median``: number and exact median of the values of the same series that are at
    most as late as the row and less than ``length`` microseconds earlier. ``rows`` has no nulls there.

    Each block also gets the other rows that its windows reach, so a row is copied once for each block that
    begins within ``length`` after it.
    """
    keyed = rows.withColumn("_at", F.unix_micros(time))
    placed = row_positions(keyed, [F.col("_at")], [series], "_pos").withColumn("_block", F.floor(F.col("_pos") / block).cast("int"))
    ends = materialize(placed.groupBy(series, "_block").agg(F.min("_at").alias("_from"), F.max("_at").alias("_to")), "window-blocks")
    near = ends.select(F.col(series).alias("_series"), F.col("_block").alias("_goes"), F.col("_from").alias("_after"), F.col("_to").alias("_until"))
    # Blocks whose windows reach into a block. The rows of one instant may lie in two blocks and belong to both.
    reached = ends.join(near, (F.col(series) == F.col("_series")) & (F.col("_after") - length < F.col("_to")) & (F.col("_until") >= F.col("_from")))
    dealt = placed.join(reached.drop("_series", "_from", "_to"), [series, "_block"]).filter((F.col("_at") > F.col("_after") - length) & (F.col("_at") <= F.col("_until")))
    dealt = dealt.withColumn("_own", F.col("_goes") == F.col("_block")).withColumn("_block", F.col("_goes"))
    kept = rows.columns

    def smooth(part: pa.Table) -> pa.Table:
        part = part.sort_by("_at")
        at, values, own = (part.column(c).to_numpy() for c in ("_at", value, "_own"))
        distinct, ranks = np.unique(values, return_inverse=True)
        start, end = np.searchsorted(at, at[own] - length, side="right"), np.searchsorted(at, at[own], side="right")
        n = end - start
        low, high = (distinct[ranked_in_windows(ranks, start, end, k)] for k in ((n - 1) // 2, n // 2))
        with np.errstate(over="ignore"):
            middle = np.where(np.isfinite(low + high), (low + high) / 2, low / 2 + high / 2)
        return part.filter(pa.array(own)).select(kept).append_column("n", pa.array(n, pa.int64())).append_column("median", pa.array(middle))

    schema = T.StructType([*rows.schema.fields, T.StructField("n", T.LongType()), T.StructField("median", T.DoubleType())])
    return dealt.select(*kept, "_at", "_own", "_block").groupBy(series, "_block").applyInArrow(smooth, schema)


def time_trend(rows: DataFrame, series: str, time: str, value: str, block: int = BLOCK) -> DataFrame:
    """Kendall's rank correlation of ``value`` with ``time`` in each series: ``series``, ``n``, the numbers of
    ``rising`` and ``falling`` pairs, and ``tau`` (null if all times or all values are equal).

    Rows get a place in time and one by value, ties placed so that they never look like rising pairs. Both
    orders are cut into blocks. Pairs within a block of time, and pairs within a block of values from
    different blocks of time, are counted by one task for each block; all others from the numbers of rows in
    each pair of blocks. Falling pairs are what ties and rising pairs leave.
    """
    rows = rows.select(F.col(series).alias("_s"), F.unix_micros(time).alias("_t"), F.col(value).cast("double").alias("_v"))
    in_time = row_positions(rows, [F.col("_t"), F.col("_v").desc()], ["_s"], "_i")
    both = row_positions(in_time, [F.col("_v"), F.col("_i").desc()], ["_s"], "_r")
    both = materialize(both.select("_s", "_i", "_r", F.floor(F.col("_i") / block).alias("_a"), F.floor(F.col("_r") / block).alias("_c")), "two-orders")
    counted = T.StructType([both.schema["_s"], T.StructField("pairs", T.DecimalType(38, 0))])

    def count(order: str, of: str):
        def run(part: pa.Table) -> pa.Table:
            part = part.sort_by(order)
            return pa.table({"_s": part.column("_s")[:1], "pairs": pa.array([rising_pairs(part.column(of).to_numpy())]).cast(pa.decimal128(38, 0))})
        return run

    def between(part: pa.Table) -> pa.Table:
        a, c, n = (part.column(x).to_numpy() for x in ("_a", "_c", "n"))
        rows_of, columns_of = (np.unique(x, return_inverse=True)[1] for x in (a, c))
        grid = np.zeros((rows_of.max() + 1, columns_of.max() + 1), dtype=object)  # exact whole numbers of any size
        grid[rows_of, columns_of] = n.tolist()
        before = np.cumsum(np.cumsum(grid, axis=0), axis=1)
        return pa.table({"_s": part.column("_s")[:1], "pairs": pa.array([int((grid[1:, 1:] * before[:-1, :-1]).sum())]).cast(pa.decimal128(38, 0))})

    found = (both.groupBy("_s", "_a").applyInArrow(count("_i", "_r"), counted)
             .unionByName(both.groupBy("_s", "_c").applyInArrow(count("_r", "_a"), counted))
             .unionByName(both.groupBy("_s", "_a", "_c").agg(F.count("*").alias("n")).groupBy("_s").applyInArrow(between, counted)))
    pairs = lambda n: (n.cast("decimal(38,0)") * (n - 1) / 2).cast("decimal(38,0)")
    ties = lambda *of: rows.groupBy("_s", *of).agg(F.count("*").alias("m")).groupBy("_s").agg(F.sum(pairs(F.col("m"))).alias("_".join(("tied", *of))))
    known = (rows.groupBy("_s").agg(F.count("*").alias("n")).join(found.groupBy("_s").agg(F.sum("pairs").alias("rising")), "_s")
             .join(ties("_t"), "_s").join(ties("_v"), "_s").join(ties("_t", "_v"), "_s"))
    times, values = pairs(F.col("n")) - F.col("tied__t"), pairs(F.col("n")) - F.col("tied__v")
    falling = times - F.col("tied__v") + F.col("tied__t__v") - F.col("rising")
    spread = F.sqrt(times.cast("double")) * F.sqrt(values.cast("double"))
    return known.select(F.col("_s").alias(series), "n", F.col("rising").cast("long").alias("rising"), falling.cast("long").alias("falling"),
                        F.when(spread > 0, (F.col("rising") - falling).cast("double") / spread).alias("tau"))
