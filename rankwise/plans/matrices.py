"""Jobs over row-form matrices stored in ``matrix_rows`` and the shared ``embeddings`` table.

A matrix counts each (matrix, row_id) once and is valid when every row is a non-null,
non-empty vector without null elements and all rows share one width d. Invalid matrices
produce no output rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.operators import matrix as M
from rankwise.operators.exact_gram import exact_gram
from rankwise.operators.selection import grouped_median
from rankwise.session import scratch_path
from rankwise.sources.tables import distinct_matrix_rows, read_table
from rankwise.sources.text import matrix_lines, write_matrix_text

KEY = ["matrix"]


def _valid(spark: SparkSession, folder: str, *matrices: str) -> DataFrame:
    seen = read_table(spark, folder, "matrix_rows")
    seen = seen.filter(F.col("matrix").isin(*matrices)) if matrices else seen
    return M.valid_rows(distinct_matrix_rows(spark, folder, *matrices), KEY, seen=seen)


def matrix_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Per matrix: distinct rows, smallest and largest width, null rows and null cells."""
    return M.matrix_shape(distinct_matrix_rows(spark, folder), KEY)


def matrix_head(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` rows with the smallest row ids of each valid matrix."""
    return M.head_rows(_valid(spark, folder), k, KEY).select("matrix", "row_id", "vec")


def row_outer_products(spark: SparkSession, folder: str, matrix: str = "r_small") -> DataFrame:
    """Outer product of every row of one valid matrix with itself, as cells."""
    rows = _valid(spark, folder, matrix)
    return M.row_outer(rows).select("row_id", "i", "j", "value")


def matrix_column_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Element-wise sum of the rows of each valid matrix: ``matrix``, ``j``, ``value``."""
    return M.column_sums(_valid(spark, folder), KEY)


def matrix_block_sums(spark: SparkSession, folder: str, block: int = 10) -> DataFrame:
    """Sums of consecutive blocks of ``block`` rows (by row id) of each valid matrix."""
    pos = M.renumber_rows(_valid(spark, folder), KEY)
    blocks = pos.withColumn("block", F.floor(F.col("pos") / F.lit(block)).cast("bigint"))
    return M.column_sums(blocks, KEY, extra=["block"]).select("matrix", "block", "j", "value")


def matrix_row_renumber(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free positions 0..n-1 of the rows of every matrix in row id order."""
    ids = read_table(spark, folder, "matrix_rows").select("matrix", "row_id").distinct()
    return M.renumber_rows(ids, KEY).select("matrix", "row_id", "pos")


def gram_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """AᵀA of each valid matrix as cells: ``matrix``, ``i``, ``j``, ``value``."""
    return M.gram_matrix(_valid(spark, folder), KEY)


def aata_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A·Aᵀ·A of each valid matrix, one row per input row: ``matrix``, ``row_id``, ``vec``."""
    return M.aata(_valid(spark, folder), KEY)


def gram_power_product(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """A·(AᵀA)ᵏ of each valid matrix, one row per input row."""
    return M.aata(_valid(spark, folder), KEY, power=k)


def matrix_multiply(spark: SparkSession, folder: str, a: str = "r_embed", b: str = "r_basis") -> DataFrame:
    """Every row of matrix ``a`` times matrix ``b`` (rows in row id order): ``row_id``, ``vec``."""
    valid = _valid(spark, folder, a, b)
    dims = {r["matrix"]: (r["n"], r["d"]) for r in M.matrix_dims(distinct_matrix_rows(spark, folder, a, b), KEY)
            .collect()}
    if a not in dims or b not in dims or dims[a][1] != dims[b][0]:
        return spark.createDataFrame([], "row_id BIGINT, vec ARRAY<DOUBLE>")
    right = valid.filter(F.col("matrix") == F.lit(b)).select("row_id", "vec")
    left = valid.filter(F.col("matrix") == F.lit(a))
    # B is as tall as A is wide, so its size doesn't grow with A's rows: order it on the driver and broadcast it.
    factor = np.array([r["vec"] for r in sorted(right.collect(), key=lambda r: r["row_id"])], dtype=np.float64)
    return M.multiply_rows(left, {(a,): factor}, KEY).select("row_id", "vec")


def column_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of every column of each valid matrix: ``matrix``, ``j``, ``median``."""
    cells = _valid(spark, folder).select("matrix", F.posexplode("vec").alias("j", "x"))
    cells = cells.withColumn("j", F.col("j").cast("int"))
    return grouped_median(cells, ["matrix", "j"], "x").select("matrix", "j", "median")


def row_norm_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of the Euclidean row norms of each valid matrix."""
    norms = M.row_norms(_valid(spark, folder))
    med = grouped_median(norms, KEY, "norm", out="median_norm")
    return med.select("matrix", F.col("n").alias("n_rows"), "median_norm")


def column_covariance(spark: SparkSession, folder: str) -> DataFrame:
    """Sample covariance matrix of the columns of each valid matrix with at least two rows."""
    return M.covariance(_valid(spark, folder), KEY).select("matrix", "i", "j", "value")


def top_singular_value(spark: SparkSession, folder: str) -> DataFrame:
    """Largest singular value of each valid matrix: ``matrix``, ``sigma``."""
    return M.top_singular_value(M.gram_matrix(_valid(spark, folder), KEY), KEY)


def top_singular_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Leading right singular vector of each valid matrix with a clear spectral gap."""
    return M.top_singular_vector(M.gram_matrix(_valid(spark, folder), KEY), KEY)


def matrix_truncated_svd(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` leading singular values and directions of each valid matrix: ``matrix``, ``i``, ``sigma``, ``vec``."""
    return M.truncated_svd(_valid(spark, folder), k, by=KEY)


def gram_reproducible(spark: SparkSession, folder: str) -> DataFrame:
    """AᵀA of each valid matrix, every cell the exact sum rounded once: ``matrix``, ``i``, ``j``, ``value``."""
    real = F.forall("vec", lambda x: ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = _valid(spark, folder)
    endless = rows.filter(~real).select("matrix").distinct()
    return exact_gram(rows.join(endless, "matrix", "left_anti"), KEY)


def matrix_ridge_fit(spark: SparkSession, folder: str, penalty: float = 1.0) -> DataFrame:
    """Ridge regression of each valid matrix's last column on its others: ``matrix``, ``j``, ``weight``."""
    return M.ridge_weights(_valid(spark, folder), penalty, KEY)


def matrix_text_export(spark: SparkSession, folder: str, out_dir: str | None = None,
                       write: bool = True) -> DataFrame:
    """Each valid matrix as text lines (numbers separated by single spaces) in row id order.

    One text output per matrix is written under ``out_dir/matrix=<name>/`` (a fresh scratch
    folder without ``out_dir``; nothing with ``write=False``).
    """
    lines = matrix_lines(_valid(spark, folder), KEY)
    if write:
        write_matrix_text(lines, out_dir or scratch_path(spark, "matrix-export"), KEY)
    return lines.select("matrix", "row_id", "line")


# Shared embeddings table: one matrix whose rows are the embeddings widened to double.

def _embeddings(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "embeddings").select(
        F.col("vec_id"), F.col("embedding").cast("array<double>").alias("vec")
    )
    M.width_of(rows)  # fails on null, empty or ragged embeddings
    return M.require_valid(rows).withColumn("matrix", F.lit("embeddings"))


def embeddings_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, widths, null rows and null cells of the embeddings matrix."""
    rows = read_table(spark, folder, "embeddings").select(F.lit(1).alias("_k"), F.col("embedding").alias("vec"))
    return M.matrix_shape(rows, ["_k"]).drop("_k")


def embeddings_gram(spark: SparkSession, folder: str) -> DataFrame:
    """AᵀA of the embeddings matrix: ``i``, ``j``, ``value``."""
    return M.gram_matrix(_embeddings(spark, folder), KEY).select("i", "j", "value")


def embeddings_aata(spark: SparkSession, folder: str) -> DataFrame:
    """A·Aᵀ·A of the embeddings matrix, one row per embedding: ``vec_id``, ``vec``."""
    return M.aata(_embeddings(spark, folder), KEY, id_col="vec_id").select("vec_id", "vec")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests: valid matrices exploded into cells.
# ---------------------------------------------------------------------------------------

_DISTINCT_ROWS = "SELECT DISTINCT matrix, row_id, vec FROM matrix_rows"
_SHAPE = f"""
SELECT matrix, count(*) AS n_rows, min(len(vec))::INT AS min_width, max(len(vec))::INT AS max_width,
       (count(*) - count(vec))::BIGINT AS n_null_rows,
       coalesce(sum(CASE WHEN vec IS NULL THEN 0 ELSE len(list_filter(vec, lambda x: x IS NULL)) END), 0)::BIGINT AS n_null_cells
FROM ({_DISTINCT_ROWS}) GROUP BY matrix
"""
_VALID = f"""
SELECT d.matrix, d.row_id, d.vec FROM ({_DISTINCT_ROWS}) d JOIN ({_SHAPE}) s USING (matrix)
WHERE s.n_null_rows = 0 AND s.n_null_cells = 0 AND s.min_width = s.max_width AND s.min_width > 0
"""
_CELLS = f"""
SELECT matrix, row_id, (generate_subscripts(vec, 1) - 1)::INT AS j, unnest(vec) AS x FROM ({_VALID})
"""
_GRAM = f"""
SELECT a.matrix, a.j AS i, b.j AS j, sum(a.x * b.x) AS value
FROM ({_CELLS}) a JOIN ({_CELLS}) b USING (matrix, row_id) GROUP BY 1, 2, 3
"""

MATRIX_SHAPE_SQL = _SHAPE

MATRIX_HEAD_SQL = f"""
SELECT matrix, row_id, vec FROM ({_VALID})
QUALIFY row_number() OVER (PARTITION BY matrix ORDER BY row_id) <= 3
"""

ROW_OUTER_PRODUCTS_SQL = f"""
SELECT a.row_id, a.j AS i, b.j AS j, a.x * b.x AS value
FROM ({_CELLS}) a JOIN ({_CELLS}) b USING (matrix, row_id) WHERE a.matrix = 'r_small'
"""

MATRIX_COLUMN_SUMS_SQL = f"SELECT matrix, j, sum(x) AS value FROM ({_CELLS}) GROUP BY 1, 2"

MATRIX_BLOCK_SUMS_SQL = f"""
WITH p AS (SELECT matrix, row_id, (row_number() OVER (PARTITION BY matrix ORDER BY row_id) - 1) // 10 AS block
           FROM ({_VALID}))
SELECT matrix, block::BIGINT AS block, j, sum(x) AS value FROM ({_CELLS}) JOIN p USING (matrix, row_id) GROUP BY 1, 2, 3
"""

MATRIX_ROW_RENUMBER_SQL = """
SELECT matrix, row_id, row_number() OVER (PARTITION BY matrix ORDER BY row_id) - 1 AS pos
FROM (SELECT DISTINCT matrix, row_id FROM matrix_rows)
"""

GRAM_MATRIX_SQL = _GRAM

_PRODUCT = f"""
SELECT a.matrix, a.row_id, g.j, sum(a.x * g.value) AS value
FROM ({_CELLS}) a JOIN ({{right}}) g ON a.matrix = g.matrix AND a.j = g.i GROUP BY 1, 2, 3
"""

AATA_ROWS_SQL = f"""
SELECT matrix, row_id, list(value ORDER BY j) AS vec FROM ({_PRODUCT.format(right=_GRAM)}) GROUP BY 1, 2
"""

_G2 = f"""
SELECT x.matrix, x.i, y.j, sum(x.value * y.value) AS value
FROM ({_GRAM}) x JOIN ({_GRAM}) y ON x.matrix = y.matrix AND x.j = y.i GROUP BY 1, 2, 3
"""
_G3 = f"""
SELECT x.matrix, x.i, y.j, sum(x.value * y.value) AS value
FROM ({_G2}) x JOIN ({_GRAM}) y ON x.matrix = y.matrix AND x.j = y.i GROUP BY 1, 2, 3
"""

GRAM_POWER_PRODUCT_SQL = f"""
SELECT matrix, row_id, list(value ORDER BY j) AS vec FROM ({_PRODUCT.format(right=_G3)}) GROUP BY 1, 2
"""

MATRIX_MULTIPLY_SQL = f"""
WITH b AS (SELECT (row_number() OVER (ORDER BY row_id) - 1)::INT AS i, vec FROM ({_VALID}) WHERE matrix = 'r_basis'),
bc AS (SELECT i, (generate_subscripts(vec, 1) - 1)::INT AS j, unnest(vec) AS value FROM b),
a AS (SELECT * FROM ({_CELLS}) WHERE matrix = 'r_embed'),
ok AS (SELECT 1 FROM (SELECT max(j) + 1 AS d FROM a), (SELECT count(*) AS k FROM b) WHERE d = k)
SELECT row_id, list(value ORDER BY j) AS vec FROM (
  SELECT a.row_id, bc.j, sum(a.x * bc.value) AS value FROM a JOIN bc ON a.j = bc.i, ok GROUP BY 1, 2
) GROUP BY row_id
"""

COLUMN_MEDIANS_SQL = f"SELECT matrix, j, median(x) AS median FROM ({_CELLS}) GROUP BY 1, 2"

ROW_NORM_MEDIAN_SQL = f"""
SELECT matrix, count(*) AS n_rows, median(sqrt(list_sum(list_transform(vec, lambda x: x * x)))) AS median_norm
FROM ({_VALID}) GROUP BY matrix
"""

COLUMN_COVARIANCE_SQL = f"""
SELECT a.matrix, a.j AS i, b.j AS j, covar_samp(a.x, b.x) AS value
FROM ({_CELLS}) a JOIN ({_CELLS}) b USING (matrix, row_id) GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

_EMB_CELLS = """
SELECT vec_id, (generate_subscripts(embedding, 1) - 1)::INT AS j, unnest(embedding)::DOUBLE AS x FROM embeddings
"""
_EMB_GRAM = f"""
SELECT a.j AS i, b.j AS j, sum(a.x * b.x) AS value FROM ({_EMB_CELLS}) a JOIN ({_EMB_CELLS}) b USING (vec_id) GROUP BY 1, 2
"""

EMBEDDINGS_SHAPE_SQL = """
SELECT count(*) AS n_rows, min(len(embedding))::INT AS min_width, max(len(embedding))::INT AS max_width,
       (count(*) - count(embedding))::BIGINT AS n_null_rows,
       coalesce(sum(CASE WHEN embedding IS NULL THEN 0 ELSE len(list_filter(embedding, lambda x: x IS NULL)) END), 0)::BIGINT
         AS n_null_cells
FROM embeddings
"""

EMBEDDINGS_GRAM_SQL = _EMB_GRAM

EMBEDDINGS_AATA_SQL = f"""
SELECT vec_id, list(value ORDER BY j) AS vec FROM (
  SELECT a.vec_id, g.j, sum(a.x * g.value) AS value FROM ({_EMB_CELLS}) a JOIN ({_EMB_GRAM}) g ON a.j = g.i GROUP BY 1, 2
) GROUP BY vec_id
"""
