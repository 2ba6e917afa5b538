"""Jobs over landed series text: typed values, a quarantine, medians and histograms.

Series files are landed files of catalog entries of kind 'series'. Each (file_id,
line_no) counts once, blank lines are skipped, and a valid line holds exactly one
finite decimal literal (see ``rankwise.functions.numbers``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.functions.buckets import DEFAULT_BUCKETS
from rankwise.operators import buckets as B
from rankwise.operators.selection import grouped_median, median_exact
from rankwise.session import pin, scratch_path
from rankwise.sources.landed import SERIES, files_of_kind, series_lines, series_quarantine, series_values, valid_lines
from rankwise.sources.tables import read_table
from rankwise.sources.text import number_text, read_values, write_values


def series_text_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per valid series line: ``file_id``, ``line_no``, ``dataset``, ``value``.

    Reads the table that ``run_series_ingest`` writes, beside its quarantine, to a fresh scratch folder.
    """
    return spark.read.parquet(run_series_ingest(spark, folder, scratch_path(spark, "series-ingest"))["values"])


def series_text_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank series lines that are not one valid finite number, with a reason."""
    return series_quarantine(spark, folder)


def run_series_ingest(spark: SparkSession, folder: str, out_dir: str, mode: str = "errorifexists") -> dict:
    """Writes the typed values to ``out_dir/values`` and invalid lines to ``out_dir/quarantine``."""
    out = out_dir.rstrip("/")
    series_values(spark, folder).write.mode(mode).parquet(f"{out}/values")
    series_quarantine(spark, folder).write.mode(mode).parquet(f"{out}/quarantine")
    return {"values": f"{out}/values", "quarantine": f"{out}/quarantine"}


def median_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of the valid values of each series file: ``file_id``, ``dataset``, ``n``, ``median``."""
    return grouped_median(series_values(spark, folder), ["file_id", "dataset"], "value")


def _series_sets(spark: SparkSession, folder: str) -> DataFrame:
    return files_of_kind(spark, folder, SERIES).select("dataset").distinct()


def median_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median per series data set with a landed file: ``dataset``, ``n``, ``median``."""
    med = grouped_median(series_values(spark, folder), ["dataset"], "value")
    return _series_sets(spark, folder).join(med, "dataset", "left").select(
        "dataset", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "median"
    )


def median_from_text_files(spark: SparkSession, folder: str, out_dir: str | None = None,
                           mode: str = "errorifexists") -> DataFrame:
    """Exact median of every text series data set, with invalid lines set aside.

    Writes ``out_dir/quarantine`` (Parquet: file_id, line_no, text, reason) and
    ``out_dir/medians/dataset=<name>/`` holding the median as one text line that parses
    back to the same double. Returns ``dataset``, ``n``, ``median``. Without ``out_dir``
    the outputs go to a fresh folder in the session's scratch space.
    """
    out = (out_dir or scratch_path(spark, "median-from-text")).rstrip("/")
    # Typed lines are parsed once and feed both the quarantine and the medians.
    lines = series_lines(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    lines.filter(F.col("value").isNull()).select("file_id", "line_no", "text", "reason").write.mode(mode).parquet(
        f"{out}/quarantine"
    )
    med = grouped_median(lines.filter(F.col("value").isNotNull()), ["dataset"], "value")
    result, _ = pin(
        _series_sets(spark, folder).join(med, "dataset", "left").select(
            "dataset", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "median"
        ),
        "text-medians",
    )
    lines.unpersist()
    (
        result.filter(F.col("median").isNotNull())
        .select("dataset", number_text(F.col("median")).alias("value"))
        .repartition("dataset")
        .write.mode(mode)
        .partitionBy("dataset")
        .text(f"{out}/medians")
    )
    return result


def median_text(spark: SparkSession, in_path: str, out_path: str, mode: str = "errorifexists") -> DataFrame:
    """Exact median of a text file or folder with one number per line: ``n``, ``median``.

    Writes the median to ``out_path`` as one line that parses back to the same double, or no line when there
    are no numbers. A line that isn't a number fails the job.
    """
    return _written_median(read_values(spark, in_path), out_path, mode)


def median_scale_uniform(spark: SparkSession, folder: str, dataset: str = "grid_uniform", out_dir: str | None = None) -> DataFrame:
    """Exact median of the valid lines of one landed data set, however large: ``n``, ``median``.

    The median is also written as text to ``out_dir``, or to a fresh scratch folder.
    """
    files = read_table(spark, folder, "landed_files").filter(F.col("dataset") == dataset).select("file_id", "dataset")
    values = valid_lines(read_table(spark, folder, "series_lines"), files).select("value")
    return _written_median(values, out_dir or scratch_path(spark, "median-text"), "errorifexists")


def _written_median(values: DataFrame, path: str, mode: str) -> DataFrame:
    result, _ = pin(median_exact(values, "value"), "median")
    write_values(result.filter(F.col("median").isNotNull()).coalesce(1), "median", path, mode)
    return result


def text_series_histogram(spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Equal-width 11-bucket histogram of each text series data set: ``dataset``, ``bucket``, ``n``."""
    return B.bucket_histogram(series_values(spark, folder), "value", ["dataset"], buckets)


def text_series_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per series data set with a landed file: valid and distinct values, minimum, maximum."""
    stats = series_values(spark, folder).groupBy("dataset").agg(
        F.count("*").alias("n_valid"),
        F.count_distinct("value").alias("n_distinct"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    )
    return _series_sets(spark, folder).join(stats, "dataset", "left").select(
        "dataset",
        F.coalesce(F.col("n_valid"), F.lit(0)).cast("bigint").alias("n_valid"),
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
        "lo", "hi",
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.
# ---------------------------------------------------------------------------------------

_TRIM = "trim(text, ' ' || chr(9) || chr(13))"
LITERAL_SQL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_VALUE = f"CASE WHEN regexp_full_match(tt, {LITERAL_SQL}) AND isfinite(TRY_CAST(tt AS DOUBLE)) THEN TRY_CAST(tt AS DOUBLE) + 0.0 END"
_SERIES_FILES = """
SELECT l.file_id, l.dataset FROM landed_files l JOIN datasets d ON l.dataset = d.dataset WHERE d.kind = 'series'
"""
SERIES_LINES_SQL = f"""
SELECT file_id, line_no, f.dataset, text, tt, {_VALUE} AS value
FROM (SELECT DISTINCT file_id, line_no, text, {_TRIM} AS tt FROM series_lines) JOIN ({_SERIES_FILES}) f USING (file_id)
WHERE tt <> ''
"""

SERIES_TEXT_INGEST_SQL = f"SELECT file_id, line_no, dataset, value FROM ({SERIES_LINES_SQL}) WHERE value IS NOT NULL"

SERIES_TEXT_QUARANTINE_SQL = f"""
SELECT file_id, line_no, text,
       CASE WHEN regexp_full_match(tt, {LITERAL_SQL}) THEN 'non_finite' ELSE 'malformed' END AS reason
FROM ({SERIES_LINES_SQL}) WHERE value IS NULL
"""

MEDIAN_BY_FILE_SQL = f"""
SELECT file_id, dataset, count(*) AS n, median(value) AS median
FROM ({SERIES_LINES_SQL}) WHERE value IS NOT NULL GROUP BY 1, 2
"""

MEDIAN_FROM_TEXT_FILES_SQL = f"""
SELECT s.dataset, count(v.value) AS n, median(v.value) AS median
FROM (SELECT DISTINCT dataset FROM ({_SERIES_FILES})) s
LEFT JOIN (SELECT dataset, value FROM ({SERIES_LINES_SQL}) WHERE value IS NOT NULL) v USING (dataset)
GROUP BY s.dataset
"""

MEDIAN_SCALE_UNIFORM_SQL = f"""
SELECT count(value) AS n, median(value) AS median FROM (
  SELECT file_id, line_no, {_VALUE} AS value FROM (SELECT DISTINCT file_id, line_no, {_TRIM} AS tt FROM series_lines)
  WHERE file_id IN (SELECT file_id FROM landed_files WHERE dataset = 'grid_uniform'))
"""

TEXT_SERIES_HISTOGRAM_SQL = f"""
WITH v AS (SELECT dataset, value FROM ({SERIES_LINES_SQL}) WHERE value IS NOT NULL),
r AS (SELECT dataset, min(value) AS lo, max(value) AS hi FROM v GROUP BY dataset)
SELECT dataset, floor(CASE WHEN hi = lo THEN 0.0
                          WHEN isinf(hi - lo) THEN (value / 2 - lo / 2) / (hi / 2 - lo / 2)
                          ELSE (value - lo) / (hi - lo) END * 10)::INT AS bucket, count(*) AS n
FROM v JOIN r USING (dataset) GROUP BY 1, 2
"""

TEXT_SERIES_PROFILE_SQL = f"""
SELECT s.dataset, count(v.value) AS n_valid, count(DISTINCT v.value) AS n_distinct, min(v.value) AS lo, max(v.value) AS hi
FROM (SELECT DISTINCT dataset FROM ({_SERIES_FILES})) s
LEFT JOIN (SELECT dataset, value FROM ({SERIES_LINES_SQL}) WHERE value IS NOT NULL) v USING (dataset)
GROUP BY s.dataset
"""
