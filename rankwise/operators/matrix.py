"""Dense matrix operators on row-form matrices: ``key``, ``row_id``, ``vec ARRAY<DOUBLE>``.

A table may hold many matrices side by side, told apart by a key column. The heavy
products never shuffle the rows:

* ``gram_matrix`` (AᵀA): every task accumulates XᵀX of its rows per matrix with NumPy
  inside ``mapInArrow`` and emits d partial rows per matrix; a second pass adds these up as
  they arrive, per (matrix, row of G). The transpose is never formed and no n × n object exists.
* ``multiply_rows`` (A·M for a small M): M, whose size depends on A's width alone, is sent to
  the tasks as a broadcast variable, and each Arrow batch is multiplied in one BLAS call.
* ``aata`` evaluates A·Aᵀ·A as A·(AᵀA): two passes over A and an intermediate of d² cells.

Validity (no null or empty rows, no null cells, one width) is computed per matrix with one
aggregate; invalid matrices are dropped or, on request, fail the job.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankwise.operators.ranking import row_positions, top_k
from rankwise.session import broadcast_if_small, materialize, pin, spread

# The NumPy kernels below run in Python workers that may not have this package on their
# path, so this module's functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Cells of small matrices (G, Gᵏ) that a broadcast may hold: 16 M doubles, 128 MB.
BROADCAST_CELLS = 16_000_000
# Cells of a matrix that one task multiplies where rows move to meet their AᵀA.
PART_CELLS = 4_000_000
# Cells of a batch of rows that are multiplied at a time.
SLICE_CELLS = 1_000_000

# ---------------------------------------------------------------------------------------
# Shape and validity
# ---------------------------------------------------------------------------------------

def matrix_shape(rows: DataFrame, by: Sequence[str] = ("matrix",), vec: str = "vec") -> DataFrame:
    """Per matrix: ``n_rows``, ``min_width``, ``max_width`` (over non-null rows), ``n_null_rows``,
    ``n_null_cells``. Rows are counted as given; de-duplicate first."""
    v = F.col(vec)
    width = F.when(v.isNotNull(), F.size(v))
    null_cells = F.when(v.isNotNull(), F.size(F.filter(v, lambda x: x.isNull()))).otherwise(F.lit(0))
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(width).cast("int").alias("min_width"),
        F.max(width).cast("int").alias("max_width"),
        F.count(F.when(v.isNull(), 1)).alias("n_null_rows"),
        F.coalesce(F.sum(null_cells), F.lit(0)).cast("bigint").alias("n_null_cells"),
    )


def _is_valid(shape: DataFrame) -> Column:
    return (
        (F.col("n_null_rows") == 0)
        & (F.col("n_null_cells") == 0)
        & (F.col("min_width") == F.col("max_width"))
        & (F.col("min_width") > 0)
    )


def matrix_dims(rows: DataFrame, by: Sequence[str] = ("matrix",), vec: str = "vec") -> DataFrame:
    """Valid matrices only: ``by``, ``n`` (rows) and ``d`` (the common width)."""
    shape = matrix_shape(rows, by, vec)
    return shape.filter(_is_valid(shape)).select(*by, F.col("n_rows").alias("n"), F.col("min_width").alias("d"))


def valid_rows(rows: DataFrame, by: Sequence[str] = ("matrix",), vec: str = "vec", seen: DataFrame | None = None) -> DataFrame:
    """The rows of valid matrices.

    The shapes are counted first, one row for each matrix, and broadcast if there are few, so no vector moves.
    ``seen`` may hold the same rows with copies left in, which is cheaper to judge by where ``rows`` is the
    result of a de-duplication.
    """
    valid, n = pin(matrix_dims(rows if seen is None else seen, by, vec).select(*by), "valid-matrices")
    return rows.join(broadcast_if_small(valid, n), list(by), "left_semi")


def require_valid(rows: DataFrame, vec: str = "vec") -> DataFrame:
    """Rows unchanged, failing the job on a null row or a null cell (widths: ``width_of``)."""
    v = F.col(vec)
    return rows.withColumn(
        vec,
        F.when(v.isNull(), F.raise_error(F.lit("matrix has a null row")))
        .when(F.exists(v, lambda x: x.isNull()), F.raise_error(F.lit("matrix has a null cell")))
        .otherwise(v),
    )


def width_of(rows: DataFrame, vec: str = "vec") -> int:
    """The common width of a single matrix, failing when rows are null, ragged or empty."""
    v = F.col(vec)
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(v.isNull(), 1)).alias("nulls"),
        F.min(F.size(v)).alias("lo"),
        F.max(F.size(v)).alias("hi"),
        F.count(F.when(F.exists(v, lambda x: x.isNull()), 1)).alias("null_cells"),
    ).first()
    if stats["n"] == 0:
        return 0
    if stats["nulls"] or stats["null_cells"]:
        raise ValueError("matrix has null rows or null cells")
    if stats["lo"] != stats["hi"]:
        raise ValueError(f"matrix rows have different widths: {stats['lo']} and {stats['hi']}")
    if stats["lo"] < 1:
        raise ValueError("matrix rows are empty")
    return int(stats["lo"])


# ---------------------------------------------------------------------------------------
# NumPy kernels (run inside Python workers on Arrow batches)
# ---------------------------------------------------------------------------------------

def _batch_rows(batch: pa.RecordBatch, vec_index: int):
    """The list column of a batch as a dense (rows × d) array, grouped rows must share d."""
    col = batch.column(vec_index)
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    # ``values`` and ``offsets`` both address the unsliced child array.
    flat = col.values.to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    offsets = col.offsets.to_numpy()
    return flat, offsets


def _in_slices(batches, vec: str):
    """Record batches cut into slices of bounded cells: a batch of wide rows is large, and products copy it."""
    for batch in batches:
        cells = len(batch.column(batch.schema.names.index(vec)).flatten())
        step = max(1, batch.num_rows * SLICE_CELLS // max(cells, SLICE_CELLS))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def _list_column(rows: np.ndarray) -> pa.ListArray:
    """A 2-D array as an Arrow list column (one list per row) without per-row objects."""
    n, width = rows.shape
    offsets = pa.array(np.arange(0, (n + 1) * width, width, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(rows.ravel(), type=pa.float64()))


def _gram_partials(key_cols: Sequence[str], vec: str):
    """Per-partition XᵀX per matrix, as d partial rows each."""
    key_cols = list(key_cols)

    def run(batches):
        acc: dict = {}
        ktypes: dict = {}
        for batch in _in_slices(batches, vec):
            names = batch.schema.names
            ktypes = {k: batch.schema.field(k).type for k in key_cols}
            keys = [batch.column(names.index(k)).to_pylist() for k in key_cols]
            flat, offsets = _batch_rows(batch, names.index(vec))
            groups: dict = {}
            for r, kv in enumerate(zip(*keys)):
                groups.setdefault(kv, []).append(r)
            for kv, idx in groups.items():
                idx = np.asarray(idx)
                starts = offsets[idx]
                widths = offsets[idx + 1] - starts
                d = int(widths[0])
                if (widths != d).any() or (kv in acc and acc[kv].shape[0] != d):
                    raise ValueError(f"matrix {kv} has rows of different widths")
                x = flat[(starts[:, None] + np.arange(d)[None, :])]
                g = x.T @ x
                if kv in acc:
                    acc[kv] += g
                else:
                    acc[kv] = g
        for kv, g in acc.items():
            d = g.shape[0]
            cols = {k: pa.array([kv[n]] * d, type=ktypes[k]) for n, k in enumerate(key_cols)}
            cols["i"] = np.arange(d, dtype=np.int32)
            cols["part"] = _list_column(np.ascontiguousarray(g))
            yield pa.RecordBatch.from_pydict(cols)

    return run


def _add_partials(key_cols: Sequence[str]):
    """Adds up partial rows as they arrive; a task keeps one running row per matrix and index."""
    names = [*key_cols, "i"]

    def run(batches):
        acc: dict = {}
        types: dict = {}
        for batch in batches:
            types = {k: batch.schema.field(k).type for k in names}
            flat, offsets = _batch_rows(batch, batch.schema.names.index("part"))
            for r, kv in enumerate(zip(*(batch.column(k).to_pylist() for k in names))):
                part = flat[offsets[r]:offsets[r + 1]]
                if kv in acc and len(acc[kv]) != len(part):
                    raise ValueError(f"matrix {kv[:-1]} has rows of different widths")
                if kv in acc:
                    acc[kv] += part
                else:
                    acc[kv] = part.copy()
        for kv, row in acc.items():
            cols = {k: pa.array([v], type=types[k]) for k, v in zip(names, kv)}
            yield pa.RecordBatch.from_pydict(cols | {"row": _list_column(row[None, :])})

    return run


def _row_products(key_cols: Sequence[str], id_col: str, vec: str, factors):
    """Each row times its matrix's broadcast factor, one BLAS call per batch and matrix."""
    key_cols = list(key_cols)

    def run(batches):
        mats = factors.value
        for batch in _in_slices(batches, vec):
            names = batch.schema.names
            keys = [batch.column(names.index(k)).to_pylist() for k in key_cols]
            ids = batch.column(names.index(id_col)).to_numpy(zero_copy_only=False)
            flat, offsets = _batch_rows(batch, names.index(vec))
            groups: dict = {}
            for r, kv in enumerate(zip(*keys)):
                groups.setdefault(kv, []).append(r)
            for kv, idx in groups.items():
                m = mats.get(kv)
                if m is None:
                    continue
                idx_arr = np.asarray(idx)
                starts = offsets[idx_arr]
                d = m.shape[0]
                x = flat[(starts[:, None] + np.arange(d)[None, :])]
                y = np.ascontiguousarray(x @ m)
                cols = {k: pa.array([kv[n]] * len(idx), type=batch.schema.field(k).type)
                        for n, k in enumerate(key_cols)}
                cols[id_col] = ids[idx_arr]
                cols[vec] = _list_column(y)
                yield pa.RecordBatch.from_pydict(cols)

    return run


# ---------------------------------------------------------------------------------------
# Gram matrix and products
# ---------------------------------------------------------------------------------------

def _key_fields(df: DataFrame, by: Sequence[str]) -> list[T.StructField]:
    return [df.schema[c] for c in by]


def gram_rows(rows: DataFrame, by: Sequence[str] = ("matrix",), vec: str = "vec") -> DataFrame:
    """AᵀA per matrix in row form: ``by``, ``i``, ``row`` (array of d sums).

    ``rows`` must hold valid matrices only (see ``valid_rows``).
    """
    by = list(by)
    part_schema = T.StructType(
        _key_fields(rows, by) + [T.StructField("i", T.IntegerType()),
                                 T.StructField("part", T.ArrayType(T.DoubleType()))]
    )
    partials = rows.select(*by, vec).mapInArrow(_gram_partials(by, vec), part_schema)
    row_schema = T.StructType(part_schema.fields[:-1] + [T.StructField("row", T.ArrayType(T.DoubleType()))])
    return partials.repartition(*by, "i").mapInArrow(_add_partials(by), row_schema)


def gram_matrix(rows: DataFrame, by: Sequence[str] = ("matrix",), vec: str = "vec") -> DataFrame:
    """AᵀA per matrix as cells: ``by``, ``i``, ``j``, ``value`` (zero cells included)."""
    g = gram_rows(rows, by, vec)
    return g.select(*by, "i", F.posexplode("row").alias("j", "value")).select(
        *by, "i", F.col("j").cast("int").alias("j"), "value"
    )


def collect_small(cells_rows: DataFrame, by: Sequence[str], label: str = "matrix", square: bool = False) -> dict:
    """Collect row-form small matrices (``by``, ``i``, ``row``) into {key tuple: ndarray}.

    These are d × d summaries whose size does not grow with the number of rows.
    """
    by = list(by)
    mats: dict = {}
    for r in cells_rows.collect():
        kv = tuple(r[c] for c in by)
        mats.setdefault(kv, {})[r["i"]] = r["row"]
    out = {}
    for kv, rows in mats.items():
        widths = {len(r) for r in rows.values()}
        if (len(widths) != 1 or (square and widths != {len(rows)})
                or any(x is None for r in rows.values() for x in r)):
            raise ValueError(f"{label} of {kv} has rows of different widths")
        out[kv] = np.array([rows[i] for i in range(len(rows))], dtype=np.float64)
    return out


def multiply_rows(rows: DataFrame, factors: Mapping, by: Sequence[str] = ("matrix",),
                  id_col: str = "row_id", vec: str = "vec") -> DataFrame:
    """Each row of each matrix times that matrix's factor (a NumPy array keyed by key tuple).

    Rows whose matrix has no factor are dropped. The factors are broadcast to the tasks.
    """
    by = list(by)
    spark = rows.sparkSession
    bc = spark.sparkContext.broadcast({k: np.ascontiguousarray(m) for k, m in factors.items()})
    schema = T.StructType(
        _key_fields(rows, by)
        + [rows.select(id_col).schema[0], T.StructField(vec, T.ArrayType(T.DoubleType()))]
    )
    return rows.select(*by, id_col, vec).mapInArrow(_row_products(by, id_col, vec, bc), schema)


def _rows_by_gram(by: Sequence[str], id_col: str, vec: str, power: int):
    """A part of one matrix's rows times the power of its AᵀA, which arrives as rows beside them."""

    def run(rows: pa.Table, gram: pa.Table) -> pa.Table:
        out = rows.select([*by, id_col])
        if not rows.num_rows:
            return out.append_column(vec, pa.array([], pa.list_(pa.float64())))
        g = np.array(gram.sort_by("i").column("row").to_pylist(), dtype=np.float64)
        x = rows.column(vec).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)
        return out.append_column(vec, _list_column(np.ascontiguousarray(x @ np.linalg.matrix_power(g, power))))

    return run


def aata(rows: DataFrame, by: Sequence[str] = ("matrix",), id_col: str = "row_id",
         vec: str = "vec", power: int = 1, unsorted: DataFrame | None = None) -> DataFrame:
    """A·(AᵀA)ᵏ per valid matrix, one output row per input row (``power`` = k >= 1).

    A is read twice, once for AᵀA and once for the products, however many matrices there are. If all AᵀA fit
    into one broadcast, the rows stay where they are; otherwise bounded parts of each matrix's rows move to
    meet their AᵀA.

    If ``rows`` are sorted by ``id_col``, ``unsorted`` may give the same rows before the sort. AᵀA is then made
    from those, and the result is sorted by ``id_col`` too.
    """
    if power < 1:
        raise ValueError("power must be at least 1")
    by = list(by)
    any_order = rows if unsorted is None else unsorted
    grams = materialize(gram_rows(any_order, by, vec), "gram")
    if (grams.agg(F.sum(F.size("row"))).first()[0] or 0) <= BROADCAST_CELLS:
        factors = {kv: np.linalg.matrix_power(m, power) for kv, m in collect_small(grams, by, "AᵀA", square=True).items()}
        return multiply_rows(rows, factors, by, id_col, vec)
    cells = F.sum(F.size(vec).cast("long"))
    parts = materialize(any_order.groupBy(*by).agg(F.ceil(cells / PART_CELLS).cast("int").alias("_parts")), "matrix-parts")
    own = any_order.join(parts, by).withColumn("_part", F.pmod(F.xxhash64(id_col), F.col("_parts")).cast("int")).drop("_parts")
    copies = grams.join(parts, by).withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
    schema = T.StructType([*_key_fields(rows, by), rows.schema[id_col], T.StructField(vec, T.ArrayType(T.DoubleType()))])
    result = own.groupBy(*by, "_part").cogroup(copies.groupBy(*by, "_part")).applyInArrow(_rows_by_gram(by, id_col, vec, power), schema)
    return result if unsorted is None else result.orderBy(id_col)


def _triangles(by: Sequence[str], vec: str):
    """Per task and matrix, the triangular factor R of its rows, which has the same RᵀR as they have."""

    def run(batches):
        found: dict = {}
        types: dict = {}
        for batch in batches:
            types = {k: batch.schema.field(k).type for k in by}
            flat, offsets = _batch_rows(batch, batch.schema.names.index(vec))
            groups: dict = {}
            for r, kv in enumerate(zip(*(batch.column(k).to_pylist() for k in by))):
                groups.setdefault(kv, []).append(flat[offsets[r]:offsets[r + 1]])
            for kv, rows in groups.items():
                found[kv] = np.linalg.qr(np.vstack([*found.get(kv, ()), *rows]), mode="r")
        for kv, triangle in found.items():
            cols = {k: pa.array([v] * len(triangle), type=types[k]) for k, v in zip(by, kv)}
            yield pa.RecordBatch.from_pydict(cols | {vec: _list_column(np.ascontiguousarray(triangle))})

    return run


def ridge_weights(rows: DataFrame, penalty: float = 1.0, by: Sequence[str] = ("matrix",), vec: str = "vec") -> DataFrame:
    """Weights that predict the last column of each valid matrix from the others: ``by``, ``j``, ``weight``.

    They minimise the squared error plus ``penalty`` (above 0) times their own squares. Rows are reduced to
    triangular factors, in each task and then in groups of tasks, which keeps twice the digits that AᵀA would.
    """
    if penalty <= 0:
        raise ValueError("penalty must be above 0")
    by = list(by)
    schema = T.StructType([*_key_fields(rows, by), T.StructField(vec, T.ArrayType(T.DoubleType()))])
    parts = rows.filter(F.size(vec) > 1).select(*by, vec).mapInArrow(_triangles(by, vec), schema)
    parts = parts.repartition(*by, F.spark_partition_id() % 64).mapInArrow(_triangles(by, vec), schema)

    def solve(key, pdf):
        import pandas as pd

        a = np.vstack(pdf[vec].to_list())
        d = a.shape[1] - 1
        r = np.linalg.qr(np.vstack([a, np.sqrt(penalty) * np.eye(d, d + 1)]), mode="r")
        weights = np.linalg.solve(r[:d, :d], r[:d, d])
        return pd.DataFrame({**dict(zip(by, key)), "j": np.arange(d, dtype=np.int32), "weight": weights})

    out = T.StructType([*_key_fields(rows, by), T.StructField("j", T.IntegerType()), T.StructField("weight", T.DoubleType())])
    return parts.groupBy(*by).applyInPandas(solve, out)


def truncated_svd(rows: DataFrame, k: int = 5, least: float = 0.001, by: Sequence[str] = ("matrix",), vec: str = "vec") -> DataFrame:
    """The leading singular values of each valid matrix and their right singular vectors: ``by``, ``i`` (from 0),
    ``sigma``, ``vec``. At most ``k`` of them, and only those above ``least`` times the largest.

    Rows are reduced to triangular factors, in each task and then in groups of tasks, which have the singular
    values and directions of all rows. AᵀA, which would lose half of the digits, is never formed.
    """
    by = list(by)
    schema = T.StructType([*_key_fields(rows, by), T.StructField(vec, T.ArrayType(T.DoubleType()))])
    parts = rows.select(*by, vec).mapInArrow(_triangles(by, vec), schema)
    parts = parts.repartition(*by, F.spark_partition_id() % 64).mapInArrow(_triangles(by, vec), schema)

    def decompose(key, pdf):
        import pandas as pd

        _, sigma, directions = np.linalg.svd(np.linalg.qr(np.vstack(pdf[vec].to_list()), mode="r"))
        n = int((sigma[:k] > least * sigma[0]).sum())
        return pd.DataFrame({**dict(zip(by, key)), "i": np.arange(n, dtype=np.int32), "sigma": sigma[:n], vec: pd.Series(list(directions[:n]), dtype=object)})

    out = T.StructType([*_key_fields(rows, by), T.StructField("i", T.IntegerType()), T.StructField("sigma", T.DoubleType()), T.StructField(vec, T.ArrayType(T.DoubleType()))])
    return parts.groupBy(*by).applyInPandas(decompose, out)


# ---------------------------------------------------------------------------------------
# Cell-wise operators
# ---------------------------------------------------------------------------------------

def row_outer(rows: DataFrame, by: Sequence[str] = (), id_col: str = "row_id", vec: str = "vec") -> DataFrame:
    """Outer product of each row with itself: ``by``, ``id_col``, ``i``, ``j``, ``value``."""
    by = list(by)
    a = rows.select(*by, id_col, F.posexplode(vec).alias("i", "xi"), F.col(vec).alias("_v"))
    b = a.select(*by, id_col, "i", "xi", F.posexplode("_v").alias("j", "xj"))
    return b.select(*by, id_col, F.col("i").cast("int").alias("i"), F.col("j").cast("int").alias("j"),
                    (F.col("xi") * F.col("xj")).alias("value"))


def matrix_sum(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Element-wise sum of many same-shape matrices given as cells (``by``, ``i``, ``j``, ``value``)."""
    return cells.groupBy(*by, "i", "j").agg(F.sum("value").alias("value"))


def sparse_gram(cells: DataFrame, row: str, column: str, value: str) -> DataFrame:
    """AᵀA of a sparse matrix given as its filled cells: ``i`` <= ``j``, ``n_rows`` (rows that fill both columns)
    and ``value``. Cells of one row and column are added up first; pairs of columns that no row fills are left out.

    Cells meet through their rows only, and the sums stay distributed, so the number of columns has no limit.
    """
    summed = spread(cells, cells.count(), row).groupBy(F.col(row).alias("r"), F.col(column).alias("c")).agg(F.sum(value).alias("x"))
    a, b = summed.select("r", F.col("c").alias("i"), F.col("x").alias("a")), summed.select("r", F.col("c").alias("j"), F.col("x").alias("b"))
    return a.join(b, "r").filter(F.col("i") <= F.col("j")).groupBy("i", "j").agg(F.count("*").alias("n_rows"), F.sum(F.col("a") * F.col("b")).alias("value"))


def column_sums(rows: DataFrame, by: Sequence[str] = ("matrix",), vec: str = "vec",
                extra: Sequence[str] = ()) -> DataFrame:
    """Sum of element j over the rows of each group: ``by``, ``extra``, ``j``, ``value``."""
    by = [*by, *extra]
    return (
        rows.select(*by, F.posexplode(vec).alias("j", "x"))
        .groupBy(*by, F.col("j").cast("int").alias("j"))
        .agg(F.sum("x").alias("value"))
    )


def head_rows(rows: DataFrame, k: int = 1, by: Sequence[str] = ("matrix",), id_col: str = "row_id") -> DataFrame:
    """The ``k`` rows with the smallest ``id_col`` of each matrix."""
    return top_k(rows, k, [F.col(id_col).asc()], by, out="_rank").drop("_rank")


def renumber_rows(rows: DataFrame, by: Sequence[str] = ("matrix",), id_col: str = "row_id",
                  out: str = "pos") -> DataFrame:
    """Gap-free positions 0..n-1 per matrix in ``id_col`` order."""
    return row_positions(rows, [F.col(id_col)], by, out)


def row_norms(rows: DataFrame, vec: str = "vec", out: str = "norm") -> DataFrame:
    """Adds the Euclidean norm of each row."""
    return rows.withColumn(out, F.sqrt(F.aggregate(F.col(vec), F.lit(0.0), lambda acc, x: acc + x * x)))


def covariance(rows: DataFrame, by: Sequence[str] = ("matrix",), vec: str = "vec") -> DataFrame:
    """Sample covariance of the columns per matrix with n >= 2: ``by``, ``i``, ``j``, ``value``.

    Two passes: column means, then the Gram matrix of centered rows, which avoids the
    cancellation of the one-pass formula. The means are a table with one row per matrix, broadcast if small.
    """
    by = list(by)
    counts = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2)
    ordered = F.array_sort(F.collect_list(F.struct("j", (F.col("value") / F.col("_n")).alias("m"))))  # one for each column
    means = column_sums(rows, by, vec).join(counts, by).groupBy(*by, "_n").agg(F.transform(ordered, lambda c: c["m"]).alias("_mean"))
    means, n = pin(means, "column-means")
    centered = rows.join(broadcast_if_small(means, n), by).withColumn(vec, F.zip_with(vec, "_mean", lambda x, m: x - m))
    return gram_matrix(centered, by, vec).join(means, by).select(*by, "i", "j", (F.col("value") / (F.col("_n") - 1)).alias("value"))


def _eigen_kernel(by: Sequence[str], what: str, gap: float):
    by = list(by)

    def run(pdf):
        import numpy as np
        import pandas as pd

        d = int(pdf["i"].max()) + 1
        g = np.zeros((d, d))
        g[pdf["i"].to_numpy(), pdf["j"].to_numpy()] = pdf["value"].to_numpy()
        g = (g + g.T) / 2
        w, v = np.linalg.eigh(g)
        key = {c: pdf[c].iloc[0] for c in by}
        s = np.sqrt(np.clip(w[::-1], 0, None))
        if what == "value":
            return pd.DataFrame([{**key, "sigma": float(s[0])}])
        if d > 1 and not (s[0] > s[1] and s[1] <= gap * s[0]):
            return pd.DataFrame(columns=[*by, "j", "value"])
        vec = v[:, -1]
        if vec[np.argmax(np.abs(vec))] < 0:
            vec = -vec
        vec = vec / np.linalg.norm(vec)
        out = pd.DataFrame({"j": np.arange(d, dtype=np.int32), "value": vec})
        for c in by:
            out.insert(0, c, key[c])
        return out[[*by, "j", "value"]]

    return run


def top_singular_value(gram_cells: DataFrame, by: Sequence[str] = ("matrix",)) -> DataFrame:
    """Largest singular value per matrix from its Gram cells: ``by``, ``sigma``."""
    by = list(by)
    schema = T.StructType(_key_fields(gram_cells, by) + [T.StructField("sigma", T.DoubleType())])
    return gram_cells.groupBy(*by).applyInPandas(_eigen_kernel(by, "value", 0.0), schema)


def top_singular_vector(gram_cells: DataFrame, by: Sequence[str] = ("matrix",), gap: float = 0.999) -> DataFrame:
    """Leading right singular vector per matrix whose second singular value is at most
    ``gap`` times the first: ``by``, ``j``, ``value`` (unit length, largest entry positive)."""
    by = list(by)
    schema = T.StructType(
        _key_fields(gram_cells, by) + [T.StructField("j", T.IntegerType()), T.StructField("value", T.DoubleType())]
    )
    return gram_cells.groupBy(*by).applyInPandas(_eigen_kernel(by, "vector", gap), schema)


def _gram_shape_partials(key_cols: Sequence[str], vec: str):
    """Per-partition shape statistics and partial XᵀX per matrix, for incremental updates.

    Emits one shape row per matrix (``i = j = -1``: rows, smallest and largest width, null
    rows, null cells) and the partial Gram cells of its clean rows, grouped by width so
    that ragged rows never mix (such a matrix is invalid anyway).
    """
    key_cols = list(key_cols)

    def run(batches):
        shape: dict = {}
        acc: dict = {}
        ktypes: dict = {}
        for batch in _in_slices(batches, vec):
            names = batch.schema.names
            ktypes = {k: batch.schema.field(k).type for k in key_cols}
            keys = [batch.column(names.index(k)).to_pylist() for k in key_cols]
            column = batch.column(names.index(vec))
            absent = column.is_null().to_numpy(zero_copy_only=False)
            widths = np.where(absent, 0, column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            offsets = column.offsets.to_numpy()[:-1]
            missing = np.concatenate([[0], np.cumsum(column.values.is_null().to_numpy(zero_copy_only=False))])
            nulls = missing[offsets + widths] - missing[offsets]
            flat = column.values.to_numpy(zero_copy_only=False)
            groups: dict = {}
            for r, kv in enumerate(zip(*keys)):
                groups.setdefault(kv, []).append(r)
            for kv, own in groups.items():
                own = np.array(own)
                there = own[~absent[own]]
                s = shape.setdefault(kv, [0, None, None, 0, 0])
                s[0] += len(own)
                s[3] += len(own) - len(there)
                s[4] += int(nulls[there].sum())
                if len(there):
                    low, high = int(widths[there].min()), int(widths[there].max())
                    s[1] = low if s[1] is None else min(s[1], low)
                    s[2] = high if s[2] is None else max(s[2], high)
                clean = there[(nulls[there] == 0) & (widths[there] > 0)]
                for w in np.unique(widths[clean]).tolist():
                    x = flat[offsets[clean[widths[clean] == w]][:, None] + np.arange(w)].astype(np.float64)
                    acc[kv, w] = acc[kv, w] + x.T @ x if (kv, w) in acc else x.T @ x
        out = {k: [] for k in key_cols}
        for name in ("i", "j", "value", "n_rows", "min_width", "max_width", "n_null_rows", "n_null_cells"):
            out[name] = []
        for kv, s in shape.items():
            for n, k in enumerate(key_cols):
                out[k].append(kv[n])
            for name, val in zip(("i", "j", "value", "n_rows", "min_width", "max_width", "n_null_rows",
                                  "n_null_cells"), (-1, -1, None, s[0], s[1], s[2], s[3], s[4])):
                out[name].append(val)
        for (kv, w), g in acc.items():
            ii, jj = np.meshgrid(np.arange(w), np.arange(w), indexing="ij")
            cnt = w * w
            for n, k in enumerate(key_cols):
                out[k].extend([kv[n]] * cnt)
            out["i"].extend(ii.ravel().tolist())
            out["j"].extend(jj.ravel().tolist())
            out["value"].extend(g.ravel().tolist())
            for name in ("n_rows", "min_width", "max_width", "n_null_rows", "n_null_cells"):
                out[name].extend([None] * cnt)
        if out["i"]:
            types = {**ktypes, "i": pa.int32(), "j": pa.int32(), "value": pa.float64(), "n_rows": pa.int64(),
                     "min_width": pa.int32(), "max_width": pa.int32(), "n_null_rows": pa.int64(),
                     "n_null_cells": pa.int64()}
            yield pa.RecordBatch.from_pydict({k: pa.array(v, type=types.get(k)) for k, v in out.items()})

    return run


def gram_shape_partials(rows: DataFrame, by: Sequence[str] = ("matrix",), vec: str = "vec") -> DataFrame:
    """Shape rows and partial Gram cells of ``rows`` (see ``_gram_shape_partials``); summing
    them per (matrix, i, j) gives shape statistics and AᵀA, so they can be folded into
    streaming state batch by batch."""
    by = list(by)
    schema = T.StructType(
        _key_fields(rows, by)
        + [T.StructField(n, t) for n, t in (
            ("i", T.IntegerType()), ("j", T.IntegerType()), ("value", T.DoubleType()),
            ("n_rows", T.LongType()), ("min_width", T.IntegerType()), ("max_width", T.IntegerType()),
            ("n_null_rows", T.LongType()), ("n_null_cells", T.LongType()))]
    )
    return rows.select(*by, vec).mapInArrow(_gram_shape_partials(by, vec), schema)
