"""Streaming jobs over sensor readings arriving as Parquet files.

Each reading_id is counted once across the whole stream (a repeated reading arriving in
a later batch is dropped by the de-duplication state), null values are ignored and
per-series results skip readings without a series.

Every ``start_*`` function starts a query on a landing folder and returns it; the
same-named job without the prefix runs it to completion over the table and returns the
final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankwise.streaming.common import (
    latest_version,
    read_batches,
    run_until_caught_up,
    scratch_locations,
    table_stream,
    write_batch,
    write_version,
)
from rankwise.streaming.kept_medians import start_kept_medians

HISTOGRAM_SCHEMA = "series STRING, bucket BIGINT, n BIGINT"
PROFILE_SCHEMA = "series STRING, n_readings BIGINT, n_values BIGINT, lo DOUBLE, hi DOUBLE"
MEDIAN_SCHEMA = "series STRING, n BIGINT, median DOUBLE"
HOURLY_SCHEMA = "series STRING, hour TIMESTAMP, n BIGINT, median DOUBLE"


def _distinct_readings(spark: SparkSession, landing: str, max_files: int | None) -> DataFrame:
    src = table_stream(spark, landing, "readings", max_files)
    return src.select("reading_id", "series", "value", "taken_at").dropDuplicates(["reading_id"])


def _complete(agg: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    return (
        agg.writeStream.outputMode("complete")
        .foreachBatch(lambda df, batch_id: write_version(df, out, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_histogram_fixed_width(spark: SparkSession, landing: str, out: str, checkpoint: str,
                                width: float = 10.0, max_files: int | None = None,
                                trigger: dict | None = None) -> StreamingQuery:
    """Counts per series and bucket ``floor(value / width)``, updated every batch."""
    rows = _distinct_readings(spark, landing, max_files).filter(
        F.col("series").isNotNull() & F.col("value").isNotNull()
    )
    agg = rows.groupBy("series", F.floor(F.col("value") / F.lit(width)).cast("bigint").alias("bucket")).agg(
        F.count("*").alias("n")
    )
    return _complete(agg, out, checkpoint, trigger or {"availableNow": True})


def start_series_profile(spark: SparkSession, landing: str, out: str, checkpoint: str,
                         max_files: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Per-series reading count, value count, minimum and maximum, updated every batch."""
    rows = _distinct_readings(spark, landing, max_files).filter(F.col("series").isNotNull())
    agg = rows.groupBy("series").agg(
        F.count("*").alias("n_readings"),
        F.count("value").alias("n_values"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    )
    return _complete(agg, out, checkpoint, trigger or {"availableNow": True})


def start_median_by_series(spark: SparkSession, landing: str, out: str, checkpoint: str,
                           max_files: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Exact median per series, kept current as readings arrive."""
    rows = _distinct_readings(spark, landing, max_files).filter(
        F.col("series").isNotNull() & F.col("value").isNotNull()
    ).select("series", "value")
    return start_kept_medians(rows, "series", f"{out}/result", checkpoint, MEDIAN_SCHEMA, trigger)


def start_hourly_median_late(spark: SparkSession, landing: str, out: str, checkpoint: str,
                             lateness: str = "3 hours", max_files: int | None = None,
                             trigger: dict | None = None) -> StreamingQuery:
    """Exact median per series and hour of measurement, emitted once the hour is closed.

    An hour closes when the event-time watermark (the latest measurement time seen minus
    ``lateness``) passes its end; readings for a closed hour are dropped. The per-hour
    state is Spark's exact percentile buffer (a map from distinct value to count), and
    repeated readings are de-duplicated within the same watermark.
    """
    src = table_stream(spark, landing, "readings", max_files)
    rows = (
        src.select("reading_id", "series", "value", "taken_at")
        .withWatermark("taken_at", lateness)
        .dropDuplicatesWithinWatermark(["reading_id"])
        .filter(F.col("series").isNotNull() & F.col("value").isNotNull())
    )
    agg = rows.groupBy("series", F.window("taken_at", "1 hour")).agg(
        F.count("*").alias("n"), F.median("value").alias("median")
    ).select("series", F.col("window.start").alias("hour"), "n", "median")
    return (
        agg.writeStream.outputMode("append")
        .foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def stream_histogram_fixed_width(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the readings table once and returns the final width-10 histogram."""
    out, checkpoint = scratch_locations(spark, "stream-histogram")
    run_until_caught_up(start_histogram_fixed_width(spark, folder, out, checkpoint))
    return latest_version(spark, out, HISTOGRAM_SCHEMA)


def stream_series_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the readings table once and returns the final per-series profile."""
    out, checkpoint = scratch_locations(spark, "stream-profile")
    run_until_caught_up(start_series_profile(spark, folder, out, checkpoint))
    return latest_version(spark, out, PROFILE_SCHEMA)


def stream_median_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the readings table once and returns the final exact medians."""
    out, checkpoint = scratch_locations(spark, "stream-median")
    run_until_caught_up(start_median_by_series(spark, folder, out, checkpoint))
    return latest_version(spark, f"{out}/result", MEDIAN_SCHEMA)


def stream_hourly_median_late(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the readings table once and returns the closed hours with their exact medians."""
    out, checkpoint = scratch_locations(spark, "stream-hourly")
    run_until_caught_up(start_hourly_median_late(spark, folder, out, checkpoint))
    return read_batches(spark, out, HOURLY_SCHEMA)


# Reference SQL (DuckDB) for the final results of the streams above.

_STREAM_READINGS = "SELECT DISTINCT reading_id, series, value FROM readings WHERE series IS NOT NULL"

STREAM_MEDIAN_BY_SERIES_SQL = f"""
SELECT series, count(value) AS n, median(value) AS median FROM ({_STREAM_READINGS}) WHERE value IS NOT NULL GROUP BY series
"""

STREAM_HISTOGRAM_FIXED_WIDTH_SQL = f"""
SELECT series, floor(value / 10)::BIGINT AS bucket, count(*) AS n
FROM ({_STREAM_READINGS}) WHERE value IS NOT NULL GROUP BY 1, 2
"""

STREAM_SERIES_PROFILE_SQL = f"""
SELECT series, count(*) AS n_readings, count(value) AS n_values, min(value) AS lo, max(value) AS hi
FROM ({_STREAM_READINGS}) GROUP BY series
"""
