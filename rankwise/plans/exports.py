"""Readings written as plain text, and read back to show that nothing was lost on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.session import scratch_path
from rankwise.sources.tables import distinct_readings, reading_values
from rankwise.sources.text import number_text, read_lines, read_values

LINE_SCHEMA = "reading_id BIGINT, series STRING, value DOUBLE, taken_at BIGINT, arrived_at BIGINT"


def series_text_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Writes each series' values as text, one number per line, and counts what the text holds:
    ``series``, ``value``, ``n``.

    A series' lines are in ``out_dir/values/name=<digest>/``, and the table ``out_dir/names`` holds the
    series of each digest: a name may be empty, too long for a folder, or differ from another in case only.
    Without ``out_dir`` the text goes to a fresh scratch folder.
    """
    out = (out_dir or scratch_path(spark, "series-text")).rstrip("/")
    # The letter in front keeps a digest from being read as a number.
    values = reading_values(spark, folder).withColumn("name", F.concat(F.lit("s"), F.sha2("series", 256)))
    values.select("name", "series").distinct().write.parquet(f"{out}/names")
    (
        values.repartitionByRange("name", "reading_id")  # a large series spreads over many files
        .select("name", number_text(F.col("value")).alias("value"))
        .write.partitionBy("name")
        .text(f"{out}/values")
    )
    counts = read_values(spark, f"{out}/values", ["name"]).groupBy("name", "value").agg(F.count("*").alias("n"))
    return counts.join(spark.read.parquet(f"{out}/names"), "name").select("series", "value", "n")


def readings_export_time_order(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Writes all readings as JSON lines whose file name order, then line order, is the order of measurement
    (ties by ``reading_id``), and reads them back with their place ``pos`` over all files.

    Times are written as microseconds since 1970. Without ``out_dir`` the files go to a fresh scratch folder.
    """
    out = out_dir or scratch_path(spark, "readings-replay")
    rows = distinct_readings(spark, folder, "series", "value", "taken_at", "arrived_at").orderBy("taken_at", "reading_id")
    line = F.to_json(F.struct("reading_id", "series", "value", F.unix_micros("taken_at").alias("taken_at"),
                              F.unix_micros("arrived_at").alias("arrived_at")))
    rows.select(line.alias("value")).write.text(out)
    back = read_lines(spark, out).select("pos", F.from_json("text", LINE_SCHEMA).alias("r"))
    return back.select("pos", "r.reading_id", "r.series", "r.value", F.timestamp_micros("r.taken_at").alias("taken_at"),
                       F.timestamp_micros("r.arrived_at").alias("arrived_at"))


# Reference SQL (DuckDB) for the tests.

SERIES_TEXT_EXPORT_SQL = """
SELECT series, value + 0.0 AS value, count(*) AS n
FROM (SELECT DISTINCT reading_id, series, value FROM readings WHERE series IS NOT NULL AND value IS NOT NULL) GROUP BY 1, 2
"""

READINGS_EXPORT_TIME_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY taken_at, reading_id) - 1 AS pos, reading_id, series, value, taken_at, arrived_at
FROM (SELECT DISTINCT reading_id, series, value, taken_at, arrived_at FROM readings)
"""
