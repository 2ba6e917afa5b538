"""Stored summaries of reading series that answer later questions without the readings.

Each reading counts once; readings without a value or a series are left out. Jobs that write take an optional
output folder and otherwise write to a fresh folder in the scratch space.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.operators.rank_index import group_sizes, values_at, write_rank_index
from rankwise.operators.ranking import row_index
from rankwise.operators.selection import grouped_median
from rankwise.operators.sketches import rolling_quantiles, write_daily_sketches
from rankwise.session import materialize, scratch_path
from rankwise.sources.tables import reading_values
from rankwise.sources.text import write_matrix

DAY = 86_400_000_000
ROLLING_FRACTIONS = (0.05, 0.5, 0.95)


def series_rank_index(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Writes an index of all values of all series, and reads every percentile from it: ``series``, ``percent``,
    ``n``, ``position``, ``value``."""
    path = out_dir or scratch_path(spark, "rank-index")
    write_rank_index(reading_values(spark, folder), ["series"], "value", path)
    percent = F.explode(F.sequence(F.lit(0), F.lit(100))).alias("percent")
    questions = group_sizes(spark, path).select("series", percent, "n").withColumn("position", F.expr("percent * (n - 1) div 100"))
    return values_at(spark, path, questions)


def rolling_quantiles_by_day(spark: SparkSession, folder: str, days: int = 28, fractions: Sequence[float] = ROLLING_FRACTIONS,
                             out_dir: str | None = None) -> DataFrame:
    """Writes a sketch for each series and day, and answers from them the quantiles of the latest ``days`` days
    for every day: ``series``, ``day``, ``p``, ``n``, ``value``."""
    path = out_dir or scratch_path(spark, "daily-sketches")
    day = F.date_from_unix_date(F.floor(F.unix_micros("taken_at") / F.lit(DAY)).cast("int"))
    write_daily_sketches(reading_values(spark, folder, "taken_at").withColumn("day", day), ["series"], "day", "value", path)
    return rolling_quantiles(spark.read.parquet(path), ["series"], "day", days, fractions)


def readings_to_matrix_text(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """All series as one dense matrix of hourly medians, a column for each series in name order and a row for
    each hour in which any has a value: ``row_id``, ``hour``, ``vec``.

    A series without a value in some hour keeps its last one, or takes its first one before that. The matrix is
    written as text under ``matrix``, and its columns' names under ``columns``.
    """
    hour = F.timestamp_micros((F.floor(F.unix_micros("taken_at") / F.lit(DAY // 24)) * (DAY // 24)).cast("long"))
    medians = materialize(grouped_median(reading_values(spark, folder, "taken_at").withColumn("hour", hour), ["series", "hour"], "value"), "hourly-medians")
    hours = materialize(row_index(medians.select("hour").distinct(), ["hour"]), "hours")
    in_time = Window.partitionBy("series").orderBy("row_id")  # one row for each hour, however many readings
    first = F.when(F.lag("row_id").over(in_time).isNull(), 0).otherwise(F.col("row_id"))
    last = F.coalesce(F.lead("row_id").over(in_time), F.lit(hours.count())) - 1
    spans = medians.join(hours, "hour").select("series", "median", first.alias("first"), last.alias("last"))
    cells = spans.select("series", "median", F.explode(F.sequence("first", "last")).alias("row_id"))
    ordered = F.array_sort(F.collect_list(F.struct("series", "median")))
    vectors = cells.groupBy("row_id").agg(F.transform(ordered, lambda c: c["median"]).alias("vec"))
    rows = materialize(hours.join(vectors, "row_id").select("row_id", "hour", "vec"), "hourly-matrix")
    names = medians.select("series").distinct()
    path = out_dir or scratch_path(spark, "hourly-matrix-text")
    write_matrix(rows, f"{path}/matrix")
    row_index(names, ["series"], "column").orderBy("column").coalesce(1).write.json(f"{path}/columns")
    return rows


# Reference SQL (DuckDB) for the tests.

_VALUES = "SELECT DISTINCT reading_id, series, value + 0.0 AS value, taken_at FROM readings WHERE series IS NOT NULL AND value IS NOT NULL"

SERIES_RANK_INDEX_SQL = f"""
WITH s AS (SELECT series, count(*) AS n, list(value ORDER BY value) AS v FROM ({_VALUES}) GROUP BY series)
SELECT series, percent::INT AS percent, n, percent * (n - 1) // 100 AS position, v[percent * (n - 1) // 100 + 1] AS value
FROM s, range(0, 101) r(percent)
"""

READINGS_TO_MATRIX_TEXT_SQL = f"""
WITH m AS (SELECT series, date_trunc('hour', taken_at) AS hour, median(value) AS x FROM ({_VALUES}) GROUP BY 1, 2),
g AS (SELECT * FROM (SELECT DISTINCT hour FROM m), (SELECT DISTINCT series FROM m)),
c AS (SELECT g.hour, g.series, coalesce(last_value(x IGNORE NULLS) OVER (PARTITION BY g.series ORDER BY g.hour),
             first_value(x IGNORE NULLS) OVER (PARTITION BY g.series ORDER BY g.hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS x
      FROM g LEFT JOIN m ON m.hour = g.hour AND m.series = g.series)
SELECT row_number() OVER (ORDER BY hour) - 1 AS row_id, hour, vec FROM (SELECT hour, list(x ORDER BY series) AS vec FROM c GROUP BY hour)
"""
