"""Readings as signals over time: removing spikes, and finding series that move together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.operators.ranking import row_positions
from rankwise.operators.selection import grouped_median, midpoint
from rankwise.sources.tables import reading_values

BLOCK = 100_000  # consecutive readings of one series that a task filters together
HOUR = 3_600_000_000


def _middle(values: Column) -> Column:
    """Median of a short array."""
    ordered, n = F.array_sort(values), F.size(values)
    return midpoint(F.element_at(ordered, F.floor((n + 1) / 2).cast("int")), F.element_at(ordered, F.floor(n / 2).cast("int") + 1))


def readings_outlier_repair(spark: SparkSession, folder: str, reach: int = 3, limit: float = 3.0) -> DataFrame:
    """Replaces spikes by the median of their neighbourhood (Hampel filter): ``reading_id``, ``series``,
    ``value``, ``replaced``.

    A neighbourhood is a reading and the ``reach`` readings before and after it in its series. A spike is
    further from their median than ``limit`` standard deviations, estimated as 1.4826 times the median
    distance. Series are cut into blocks that share ``reach`` readings at each border, so a series of any
    length spreads over many tasks.
    """
    rows = row_positions(reading_values(spark, folder, "taken_at"), [F.col("taken_at"), F.col("reading_id")], ["series"])
    block = F.floor(F.col("pos") / BLOCK)
    blocks = F.array_distinct(F.array(block, F.floor((F.col("pos") - reach) / BLOCK), F.floor((F.col("pos") + reach) / BLOCK)))
    near = Window.partitionBy("series", "block").orderBy("pos").rowsBetween(-reach, reach)
    seen = (
        rows.withColumn("own", block).withColumn("block", F.explode(blocks))
        .withColumn("near", F.collect_list("value").over(near))
        .filter(F.col("block") == F.col("own"))
        .withColumn("m", _middle(F.col("near")))
        .withColumn("s", _middle(F.transform("near", lambda x: F.abs(x - F.col("m")))))
    )
    spike = F.abs(F.col("value") - F.col("m")) > F.lit(limit * 1.4826) * F.col("s")
    return seen.select("reading_id", "series", F.when(spike, F.col("m")).otherwise(F.col("value")).alias("value"),
                       spike.alias("replaced"))


def series_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every two series' hourly medians: ``series_a``, ``series_b``, ``n`` shared
    hours, ``r`` (null when a series has one distinct median in them).

    Only medians are paired, at most one per series and hour, whatever the number of readings.
    """
    hour = F.floor(F.unix_micros("taken_at") / F.lit(HOUR))
    medians = grouped_median(reading_values(spark, folder, "taken_at").withColumn("hour", hour), ["series", "hour"], "value", out="x")
    a = medians.select(F.col("series").alias("series_a"), "hour", F.col("x").alias("a"))
    b = medians.select(F.col("series").alias("series_b"), "hour", F.col("x").alias("b"))
    pairs = a.join(b, "hour").filter(F.col("series_a") < F.col("series_b"))
    # Correlation ignores scale; dividing by the largest median of the shared hours keeps squares of extreme values finite.
    tops = pairs.groupBy("series_a", "series_b").agg(F.max(F.abs("a")).alias("top_a"), F.max(F.abs("b")).alias("top_b"))
    scaled = lambda x: F.coalesce(F.try_divide(F.col(x), F.col(f"top_{x}")), F.lit(0.0)).alias(x)
    pairs = pairs.join(tops, ["series_a", "series_b"]).select("series_a", "series_b", scaled("a"), scaled("b"))
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    r = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return pairs.groupBy("series_a", "series_b").agg(F.count("*").alias("n"), F.when(varies, r).alias("r"))


# Reference SQL (DuckDB) for the tests.

_VALUES = "SELECT DISTINCT reading_id, series, value, taken_at FROM readings WHERE series IS NOT NULL AND value IS NOT NULL"

READINGS_OUTLIER_REPAIR_SQL = f"""
WITH w AS (SELECT *, list(value) OVER (PARTITION BY series ORDER BY taken_at, reading_id ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS near
           FROM ({_VALUES})),
m AS (SELECT *, list_median(near) AS m FROM w),
s AS (SELECT *, abs(value - m) > 3::DOUBLE * 1.4826::DOUBLE * list_median(list_transform(near, lambda x: abs(x - m))) AS replaced FROM m)
SELECT reading_id, series, CASE WHEN replaced THEN m ELSE value END AS value, replaced FROM s
"""

SERIES_CORRELATION_SQL = f"""
WITH h AS (SELECT series, epoch_us(taken_at) // {HOUR} AS hour, median(value) AS x FROM ({_VALUES}) GROUP BY 1, 2),
p AS (SELECT a.series AS series_a, b.series AS series_b, a.x / greatest(max(abs(a.x)) OVER w, 1e-300) AS a, b.x / greatest(max(abs(b.x)) OVER w, 1e-300) AS b
      FROM h a JOIN h b ON a.hour = b.hour AND a.series < b.series WINDOW w AS (PARTITION BY a.series, b.series))
SELECT series_a, series_b, count(*) AS n, CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS r FROM p GROUP BY 1, 2
"""
