"""Jobs over landed matrix text: validation, row-form ingest, AᵀA, A·Aᵀ·A and text round trips.

Matrix files are landed files of catalog entries of kind 'matrix'. A data set's rows are
its non-blank lines in file path, then line order; it is accepted when it has a row,
every token is a valid finite number and all rows share one width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.functions.numbers import is_blank, with_line_vectors
from rankwise.operators import matrix as M
from rankwise.session import materialize, scratch_path
from rankwise.sources import landed as L
from rankwise.sources.tables import read_table
from rankwise.sources.text import matrix_lines, read_matrix, write_matrix, write_matrix_text

KEY = ["dataset"]


def matrix_text_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per matrix data set: ``dataset``, ``n_rows``, ``n_cols``, ``status``."""
    return L.matrix_text_validation(spark, folder)


def matrix_text_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted text matrices in row form: ``dataset``, ``row_id``, ``vec``.

    Reads the table that ``run_matrix_ingest`` writes, beside the rejected data sets, to a fresh scratch folder.
    """
    return spark.read.parquet(run_matrix_ingest(spark, folder, scratch_path(spark, "matrix-ingest"))["rows"])


def run_matrix_ingest(spark: SparkSession, folder: str, out_dir: str, mode: str = "errorifexists") -> dict:
    """Writes accepted matrices to ``out_dir/rows`` and rejected data sets to ``out_dir/rejected``."""
    out = out_dir.rstrip("/")
    report = L.matrix_text_validation(spark, folder)
    L.matrix_text_ingest(spark, folder, validation=report).write.mode(mode).parquet(f"{out}/rows")
    L.rejected_matrix_sets(spark, folder, report).write.mode(mode).parquet(f"{out}/rejected")
    return {"rows": f"{out}/rows", "rejected": f"{out}/rejected"}


def gram_text_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """AᵀA of every accepted text matrix: ``dataset``, ``i``, ``j``, ``value`` (row order is irrelevant)."""
    rows = L.matrix_text_ingest(spark, folder, with_positions=False)
    return M.gram_matrix(rows, KEY)


def aata_from_text_files(spark: SparkSession, folder: str, out_dir: str | None = None,
                         mode: str = "errorifexists", write: bool = True) -> DataFrame:
    """A·Aᵀ·A of every accepted text matrix, one row per input row: ``dataset``, ``row_id``, ``vec``.

    It writes ``out_dir/result/dataset=<name>/`` in the input text format (space-separated
    numbers, one line per row in row order) and ``out_dir/rejected`` (data sets that failed
    validation, with the reason); without ``out_dir`` a fresh scratch folder is used, and
    ``write=False`` skips the files.
    """
    report = L.matrix_text_validation(spark, folder)
    rows = L.matrix_text_ingest(spark, folder, validation=report)
    result = M.aata(rows, KEY)
    if write:
        result = materialize(result, "aata")  # computed once, for the text and for the caller
        out = (out_dir or scratch_path(spark, "aata-from-text")).rstrip("/")
        write_matrix_text(matrix_lines(result, KEY), f"{out}/result", KEY, mode=mode)
        L.rejected_matrix_sets(spark, folder, report).write.mode(mode).parquet(f"{out}/rejected")
    return result


def aata_wide_text(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """A·Aᵀ·A of the wide text matrix whose lines were loaded as ``wide_lines``: ``row_id``, ``vec``.

    The product is written as text in line order to ``out_dir``, or to a fresh scratch folder, and read back
    from there, which numbers its rows. Invalid tokens and unequal widths fail the job. For a matrix that is
    still a text file, see ``aata_text``.
    """
    lines = read_table(spark, folder, "wide_lines").filter(~is_blank(F.col("text")))
    rows, in_order = (
        with_line_vectors(some, "text", "vec", strict=True).select(F.lit(0).alias("matrix"), "line_id", "vec")
        for some in (lines, lines.orderBy("line_id"))
    )
    out = out_dir or scratch_path(spark, "wide-product")
    write_matrix(M.aata(in_order, ["matrix"], id_col="line_id", unsorted=rows), out, id_col="line_id", is_sorted=True)
    return read_matrix(spark, out, validate=False)


def matrix_text_roundtrip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Writes each accepted matrix as text, reads the folder back and compares:
    ``dataset``, ``n_rows``, ``n_cols``, ``equal`` (identical doubles in the same order)."""
    rows = L.matrix_text_ingest(spark, folder)
    out = (out_dir or scratch_path(spark, "matrix-roundtrip")).rstrip("/")
    write_matrix_text(matrix_lines(rows, KEY), out, KEY)
    back = read_matrix(spark, out, KEY).withColumnRenamed("vec", "_back")
    joined = rows.join(back, [*KEY, "row_id"], "full")
    return joined.groupBy(*KEY).agg(
        F.count(F.col("vec")).alias("n_rows"),
        F.max(F.size("vec")).cast("int").alias("n_cols"),
        (
            (F.count(F.when(F.col("vec").isNull() | F.col("_back").isNull(), 1)) == 0)
            & (F.count(F.when(F.col("vec") != F.col("_back"), 1)) == 0)
        ).alias("equal"),
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.
# ---------------------------------------------------------------------------------------

_LIT = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_MATRIX_FILES = """
SELECT l.file_id, l.dataset, l.path FROM landed_files l JOIN datasets d ON l.dataset = d.dataset WHERE d.kind = 'matrix'
"""
_TOKENS = f"""
SELECT f.dataset, file_id, f.path, line_no, tok, len(tok) AS n_tok,
       list_bool_and(list_transform(tok, lambda x: coalesce(regexp_full_match(x, {_LIT}) AND isfinite(TRY_CAST(x AS DOUBLE)), false))) AS ok
FROM (SELECT DISTINCT file_id, line_no, text, regexp_extract_all(text, '[^ ' || chr(9) || chr(13) || ']+') AS tok
      FROM matrix_lines) JOIN ({_MATRIX_FILES}) f USING (file_id)
WHERE len(tok) > 0
"""
MATRIX_TEXT_VALIDATION_SQL = f"""
SELECT s.dataset, count(t.file_id) AS n_rows,
       CASE WHEN count(t.file_id) > 0 AND bool_and(t.ok) AND min(t.n_tok) = max(t.n_tok) THEN min(t.n_tok)::INT END AS n_cols,
       CASE WHEN count(t.file_id) = 0 THEN 'empty' WHEN NOT bool_and(t.ok) THEN 'bad_token'
            WHEN min(t.n_tok) <> max(t.n_tok) THEN 'ragged' ELSE 'ok' END AS status
FROM (SELECT DISTINCT dataset FROM ({_MATRIX_FILES})) s LEFT JOIN ({_TOKENS}) t USING (dataset)
GROUP BY s.dataset
"""
_ACCEPTED = f"""
SELECT t.dataset, row_number() OVER (PARTITION BY t.dataset ORDER BY t.path, t.line_no) - 1 AS row_id,
       list_transform(t.tok, lambda x: TRY_CAST(x AS DOUBLE) + 0.0) AS vec
FROM ({_TOKENS}) t JOIN ({MATRIX_TEXT_VALIDATION_SQL}) v USING (dataset) WHERE v.status = 'ok'
"""
MATRIX_TEXT_INGEST_SQL = _ACCEPTED

_TCELLS = f"SELECT dataset, row_id, (generate_subscripts(vec, 1) - 1)::INT AS j, unnest(vec) AS x FROM ({_ACCEPTED})"
_TGRAM = f"""
SELECT a.dataset, a.j AS i, b.j AS j, sum(a.x * b.x) AS value FROM ({_TCELLS}) a JOIN ({_TCELLS}) b USING (dataset, row_id)
GROUP BY 1, 2, 3
"""
GRAM_TEXT_MATRICES_SQL = _TGRAM

AATA_FROM_TEXT_FILES_SQL = f"""
SELECT dataset, row_id, list(value ORDER BY j) AS vec FROM (
  SELECT a.dataset, a.row_id, g.j, sum(a.x * g.value) AS value
  FROM ({_TCELLS}) a JOIN ({_TGRAM}) g ON a.dataset = g.dataset AND a.j = g.i GROUP BY 1, 2, 3
) GROUP BY 1, 2
"""

MATRIX_TEXT_ROUNDTRIP_SQL = f"""
SELECT dataset, n_rows, n_cols, true AS equal FROM ({MATRIX_TEXT_VALIDATION_SQL}) WHERE status = 'ok'
"""


def aata_text(spark: SparkSession, in_path: str, out_path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """A·Aᵀ·A of one text matrix (a file or folder, rows in path then line order).

    Returns ``row_id``, ``vec``; with ``out_path`` the product is also written in the
    input format, one line per row in row order.
    """
    # Two passes over the text (AᵀA, then the row products); re-parsing costs less than
    # caching parsed arrays. The Gram kernel rejects rows of different widths.
    rows = read_matrix(spark, in_path, validate=False).withColumn("matrix", F.lit(0))
    result = M.aata(rows, ["matrix"]).select("row_id", "vec")
    if out_path is not None:
        write_matrix(result, out_path, mode=mode)
    return result
