"""Ingest bookkeeping over landed files: per data set and per file line counts, and reloads.

These reports read both line tables in full, so every count is one partially aggregated
``groupBy``; nothing is gathered per file or per data set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.functions.numbers import is_blank, line_is_vector, parse_number
from rankwise.session import spread
from rankwise.sources.tables import read_table


def _all_lines(spark: SparkSession, folder: str, *cols: Column | str) -> DataFrame:
    """Both line tables, tagged with their source: ``source``, ``file_id``, ``line_no`` and ``cols`` made of ``text``.

    All copies of a line are in one task, and a task has a bounded number of lines.
    """
    series, matrix = (read_table(spark, folder, f"{kind}_lines") for kind in ("series", "matrix"))
    both = series.withColumn("source", F.lit("series")).unionByName(matrix.withColumn("source", F.lit("matrix")))
    return spread(both.select("source", "file_id", "line_no", *cols), both.count(), "file_id", "line_no")


def reloaded_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines stored more than once: ``source``, ``file_id``, ``line_no``, ``copies``, ``differing``."""
    return (
        _all_lines(spark, folder, "text")
        .groupBy("source", "file_id", "line_no")
        .agg(F.count("*").alias("copies"), (F.count_distinct("text") > 1).alias("differing"))
        .filter(F.col("copies") > 1)
    )


def file_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: stored rows, distinct lines, blank lines, last line number and gaps."""
    blank = is_blank(F.col("text")).cast("int").alias("_blank")
    per_line = _all_lines(spark, folder, blank).groupBy("file_id", "line_no").agg(
        F.count("*").alias("_copies"), F.max("_blank").alias("_blank")
    )
    per_file = per_line.groupBy("file_id").agg(
        F.sum("_copies").alias("n_rows"),
        F.count("*").alias("n_lines"),
        F.sum("_blank").alias("n_blank"),
        F.max("line_no").alias("max_line_no"),
    )
    files = read_table(spark, folder, "landed_files").select("file_id", "dataset")
    return files.join(per_file, "file_id", "left").select(
        "file_id", "dataset",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("n_blank", F.lit(0)).cast("bigint").alias("n_blank"),
        F.col("max_line_no").cast("bigint").alias("max_line_no"),
        F.coalesce(F.col("max_line_no") + 1 - F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_missing"),
    )


def ingest_report_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed data set name: kind (null when not in the catalog), files, lines, repeated,
    blank, valid and invalid lines."""
    catalog = read_table(spark, folder, "datasets").select("dataset", "kind")
    files = read_table(spark, folder, "landed_files").select("file_id", "dataset").join(catalog, "dataset", "left")
    per_line = (
        _all_lines(spark, folder, "text")
        .groupBy("file_id", "line_no")
        .agg(F.count("*").alias("_copies"), F.first("text").alias("text"))
    )
    text = F.col("text")
    blank = is_blank(text)
    series_ok = parse_number(text).isNotNull()
    matrix_ok = line_is_vector(text)
    valid = F.when(F.col("kind") == "series", series_ok).when(F.col("kind") == "matrix", matrix_ok)
    lines = per_line.join(files.select("file_id", "dataset", "kind"), "file_id").select(
        "dataset", "_copies", blank.alias("_blank"), valid.alias("_valid")
    )
    per_set = lines.groupBy("dataset").agg(
        F.count("*").alias("n_lines"),
        F.sum(F.col("_copies") - 1).alias("n_repeated"),
        F.count(F.when(F.col("_blank"), 1)).alias("n_blank"),
        F.count(F.when(~F.col("_blank") & F.col("_valid"), 1)).alias("_ok"),
        F.count(F.when(~F.col("_blank") & ~F.col("_valid"), 1)).alias("_bad"),
    )
    n_files = files.groupBy("dataset", "kind").agg(F.count("*").alias("n_files"))
    return n_files.join(per_set, "dataset", "left").select(
        "dataset", "kind", "n_files",
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("n_repeated", F.lit(0)).cast("bigint").alias("n_repeated"),
        F.coalesce("n_blank", F.lit(0)).cast("bigint").alias("n_blank"),
        F.when(F.col("kind").isNotNull(), F.coalesce("_ok", F.lit(0))).cast("bigint").alias("n_valid"),
        F.when(F.col("kind").isNotNull(), F.coalesce("_bad", F.lit(0))).cast("bigint").alias("n_invalid"),
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.
# ---------------------------------------------------------------------------------------

_LINES = """
SELECT 'series' AS source, file_id, line_no, text FROM series_lines
UNION ALL SELECT 'matrix' AS source, file_id, line_no, text FROM matrix_lines
"""
_BLANK = "trim(text, ' ' || chr(9) || chr(13)) = ''"
_LIT = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"

RELOADED_LINES_SQL = f"""
SELECT source, file_id, line_no, count(*) AS copies, count(DISTINCT text) > 1 AS differing
FROM ({_LINES}) GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

FILE_LINE_REPORT_SQL = f"""
WITH l AS (SELECT file_id, line_no, count(*) AS copies, max(CASE WHEN {_BLANK} THEN 1 ELSE 0 END) AS blank
           FROM ({_LINES}) GROUP BY 1, 2),
p AS (SELECT file_id, sum(copies) AS n_rows, count(*) AS n_lines, sum(blank) AS n_blank, max(line_no) AS max_line_no
      FROM l GROUP BY file_id)
SELECT f.file_id, f.dataset, coalesce(p.n_rows, 0)::BIGINT AS n_rows, coalesce(p.n_lines, 0)::BIGINT AS n_lines,
       coalesce(p.n_blank, 0)::BIGINT AS n_blank, p.max_line_no,
       coalesce(p.max_line_no + 1 - p.n_lines, 0)::BIGINT AS n_missing
FROM landed_files f LEFT JOIN p USING (file_id)
"""

INGEST_REPORT_BY_DATASET_SQL = f"""
WITH f AS (SELECT l.file_id, l.dataset, d.kind FROM landed_files l LEFT JOIN datasets d ON l.dataset = d.dataset),
l AS (SELECT file_id, line_no, count(*) AS copies, first(text) AS text, trim(first(text), ' ' || chr(9) || chr(13)) AS tt
      FROM ({_LINES}) GROUP BY 1, 2),
j AS (SELECT f.dataset, f.kind, l.copies, l.tt = '' AS blank,
             CASE WHEN f.kind = 'series' THEN coalesce(regexp_full_match(l.tt, {_LIT}) AND isfinite(TRY_CAST(l.tt AS DOUBLE)), false)
                  WHEN f.kind = 'matrix' THEN list_bool_and(list_transform(
                      regexp_extract_all(l.text, '[^ ' || chr(9) || chr(13) || ']+'),
                      lambda x: coalesce(regexp_full_match(x, {_LIT}) AND isfinite(TRY_CAST(x AS DOUBLE)), false))) END AS ok
      FROM l JOIN f USING (file_id)),
s AS (SELECT dataset, count(*) AS n_lines, sum(copies - 1) AS n_repeated, count(*) FILTER (WHERE blank) AS n_blank,
             count(*) FILTER (WHERE NOT blank AND ok) AS n_ok, count(*) FILTER (WHERE NOT blank AND NOT ok) AS n_bad
      FROM j GROUP BY dataset),
n AS (SELECT dataset, kind, count(*) AS n_files FROM f GROUP BY 1, 2)
SELECT n.dataset, n.kind, n.n_files, coalesce(s.n_lines, 0)::BIGINT AS n_lines,
       coalesce(s.n_repeated, 0)::BIGINT AS n_repeated, coalesce(s.n_blank, 0)::BIGINT AS n_blank,
       CASE WHEN n.kind IS NOT NULL THEN coalesce(s.n_ok, 0) END::BIGINT AS n_valid,
       CASE WHEN n.kind IS NOT NULL THEN coalesce(s.n_bad, 0) END::BIGINT AS n_invalid
FROM n LEFT JOIN s USING (dataset)
"""
