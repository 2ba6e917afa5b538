"""AᵀA whose cells are exact sums rounded once, so no order of rows or tasks changes a bit.

Every number is cut into slices of ``BITS`` bits on one fixed grid. Products of slices, summed over a few
thousand rows, fit into a double without rounding, so an ordinary matrix product adds them up exactly. The
sums are whole numbers on the grid; Spark adds these up as decimals, and each cell is rounded at last.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The kernels run in Python workers that may not have this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 20
ROWS = 4096   # rows multiplied at once: 2 * BITS + 12 bits, below the 53 of a double
HELD = 512    # products added up before they could outgrow 64 bits


def slices(x: np.ndarray) -> dict[int, np.ndarray]:
    """Whole numbers below 2**BITS in size that, times 2**(BITS * t), add up to ``x`` exactly, by t."""
    out: dict[int, np.ndarray] = {}
    while (largest := np.abs(x).max(initial=0)) > 0:
        t = int(np.frexp(largest)[1] - 1) // BITS
        out[t] = np.trunc(np.ldexp(x, -BITS * t))
        x = x - np.ldexp(out[t], BITS * t)
    return out


def products(x: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(w, whole numbers) whose sum, times 2**(BITS * w), is XᵀX exactly. ``x`` has at most ``ROWS`` rows."""
    parts = slices(x)
    for t, a in parts.items():
        for u, b in parts.items():
            yield t + u, (a.T @ b).astype(np.int64)


def rounded(grid: Sequence[int], totals: Sequence[int]) -> float:
    """The double nearest to the sum of ``totals`` times 2**(BITS * grid), ties to even."""
    low = min(grid, default=0)
    total = sum(int(n) << BITS * (w - low) for w, n in zip(grid, totals, strict=True))
    try:
        return float(total << BITS * low) if low >= 0 else total / (1 << -BITS * low)
    except OverflowError:
        return float("inf") if total > 0 else float("-inf")


def exact_gram(rows: DataFrame, by: Sequence[str] = ("matrix",), vec: str = "vec") -> DataFrame:
    """AᵀA of each matrix as cells: ``by``, ``i``, ``j``, ``value``. ``rows`` holds valid matrices of finite numbers."""
    by = list(by)
    fields = [rows.schema[c] for c in by]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        types: dict = {}

        def release(key: tuple) -> Iterator[pa.RecordBatch]:
            for w, total in held.pop(key)[1].items():
                i, j = np.nonzero(np.triu(total))
                if len(i):
                    names = {c: pa.array([v] * len(i), types[c]) for c, v in zip(by, key, strict=True)}
                    yield pa.RecordBatch.from_pydict(names | {"i": i.astype(np.int32), "j": j.astype(np.int32), "w": np.full(len(i), w, np.int32), "n": total[i, j]})

        for batch in batches:
            types = {c: batch.schema.field(c).type for c in by}
            groups: dict = {}
            for at, key in enumerate(zip(*(batch.column(c).to_pylist() for c in by), strict=True)):
                groups.setdefault(key, []).append(at)
            for key, own in groups.items():
                for k in range(0, len(own), ROWS):
                    chosen = batch.column(vec).take(pa.array(own[k:k + ROWS]))
                    x = chosen.flatten().to_numpy(zero_copy_only=False).reshape(len(chosen), -1)
                    state = held.setdefault(key, [0, {}])
                    for w, total in products(x):
                        state[0] += 1
                        state[1][w] = state[1][w] + total if w in state[1] else total
                    if state[0] >= HELD:
                        yield from release(key)
        for key in list(held):
            yield from release(key)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [rounded([p["w"] for p in cell], [p["n"] for p in cell]) for cell in batch.column("parts").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in (*by, "i", "j")), pa.array(sums, pa.float64())], [*by, "i", "j", "value"])

    part = T.StructType([*fields, *(T.StructField(c, T.IntegerType()) for c in ("i", "j", "w")), T.StructField("n", T.LongType())])
    parts = rows.select(*by, vec).mapInArrow(multiply, part).groupBy(*by, "i", "j", "w").agg(F.sum(F.col("n").cast("decimal(38,0)")).alias("n"))
    cells = parts.groupBy(*by, "i", "j").agg(F.collect_list(F.struct("w", "n")).alias("parts"))  # one part for each step of the grid
    schema = T.StructType([*fields, T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()), T.StructField("value", T.DoubleType())])
    upper = cells.mapInArrow(finish, schema)
    # Cells without any part are exactly zero.
    size = rows.groupBy(*by).agg(F.max(F.size(vec)).alias("_d"))
    every = size.select(*by, F.explode(F.sequence(F.lit(0), F.col("_d") - 1)).alias("i"), "_d").select(*by, "i", F.explode(F.sequence(F.lit(0), F.col("_d") - 1)).alias("j"))
    known = upper.select(*by, F.col("i").alias("_i"), F.col("j").alias("_j"), "value")
    every = every.withColumns({"_i": F.least("i", "j"), "_j": F.greatest("i", "j")})
    return every.join(known, [*by, "_i", "_j"], "left").select(*by, "i", "j", F.coalesce("value", F.lit(0.0)).alias("value"))
