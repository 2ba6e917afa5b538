"""How reading series change over time: moving medians, drift, and shifts from month to month.

Each reading counts once; readings without a value or a series are left out. No series is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.functions.numbers import unsigned_zero
from rankwise.operators.ranking import running_sums
from rankwise.operators.windows import moving_median, time_trend
from rankwise.sources.tables import reading_values

HOUR = 3_600_000_000


def moving_median_by_day(spark: SparkSession, folder: str, hours: int = 24) -> DataFrame:
    """Each reading with the exact median of its series over the ``hours`` up to it: ``reading_id``, ``series``,
    ``n`` readings in that time, ``median``."""
    rows = reading_values(spark, folder, "taken_at")
    return moving_median(rows, "series", "taken_at", "value", hours * HOUR).select("reading_id", "series", "n", "median")


def series_trend_test(spark: SparkSession, folder: str) -> DataFrame:
    """Which sensors drift: Kendall's correlation of value and time for each series, with the numbers of rising
    and falling pairs of readings."""
    rows = reading_values(spark, folder, "taken_at")
    return time_trend(rows.withColumn("value", unsigned_zero(F.col("value"))), "series", "taken_at", "value")


def series_distribution_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Which sensors change their behaviour: the largest gap between the value distributions of consecutive
    months (Kolmogorov-Smirnov distance): ``series``, ``month``, ``n``, ``n_before``, ``distance``."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("taken_at") / F.lit(24 * HOUR)).cast("int"))
    counts = (reading_values(spark, folder, "taken_at").groupBy("series", F.trunc(day, "month").alias("month"), unsigned_zero(F.col("value")).alias("value"))
              .agg(F.count("*").alias("m")))
    # A month's values count for itself and, as those before, for the next one.
    own, before = F.struct("month", F.col("m").alias("now"), F.lit(0).cast("long").alias("earlier")), F.struct(F.add_months("month", 1).alias("month"), F.lit(0).cast("long").alias("now"), F.col("m").alias("earlier"))
    both = counts.select("series", "value", F.explode(F.array(own, before)).alias("c")).groupBy("series", "c.month", "value").agg(F.sum("c.now").alias("now"), F.sum("c.earlier").alias("earlier"))
    sums = running_sums(both, "value", ["now", "earlier"], ["series", "month"])
    totals = both.groupBy("series", "month").agg(F.sum("now").alias("n"), F.sum("earlier").alias("n_before")).filter("n > 0 and n_before > 0")
    gap = F.abs(F.col("now") / F.col("n") - F.col("earlier") / F.col("n_before"))
    return sums.join(totals, ["series", "month"]).groupBy("series", "month", "n", "n_before").agg(F.max(gap).alias("distance"))


# Reference SQL (DuckDB) for the tests.

_VALUES = "SELECT DISTINCT reading_id, series, value + 0.0 AS value, taken_at FROM readings WHERE series IS NOT NULL AND value IS NOT NULL"

MOVING_MEDIAN_BY_DAY_SQL = f"""
SELECT reading_id, series, count(*) OVER w AS n, median(value) OVER w AS median FROM ({_VALUES})
WINDOW w AS (PARTITION BY series ORDER BY epoch_us(taken_at) RANGE BETWEEN {24 * HOUR - 1} PRECEDING AND CURRENT ROW)
"""

SERIES_TREND_TEST_SQL = f"""
WITH v AS MATERIALIZED ({_VALUES}),
p AS (SELECT a.series, count(*) FILTER (b.value > a.value AND b.taken_at > a.taken_at) AS rising,
             count(*) FILTER (b.value < a.value AND b.taken_at > a.taken_at) AS falling,
             count(*) FILTER (b.taken_at > a.taken_at) AS t, count(*) FILTER (b.value > a.value) AS x
      FROM v a JOIN v b USING (series) GROUP BY 1)
SELECT series, n, rising, falling, CASE WHEN t > 0 AND x > 0 THEN (rising - falling) / (sqrt(t) * sqrt(x)) END AS tau
FROM p JOIN (SELECT series, count(*) AS n FROM v GROUP BY 1) USING (series)
"""

SERIES_DISTRIBUTION_SHIFT_SQL = f"""
WITH v AS MATERIALIZED (SELECT series, date_trunc('month', taken_at)::DATE AS month, value FROM ({_VALUES})),
s AS (SELECT series, month, count(*) AS n FROM v GROUP BY 1, 2),
c AS (SELECT series, month, value, 1 AS a, 0 AS b FROM v
      UNION ALL SELECT series, (month + INTERVAL 1 MONTH)::DATE, value, 0, 1 FROM v),
f AS (SELECT *, sum(a) OVER w AS fa, sum(b) OVER w AS fb FROM c WINDOW w AS (PARTITION BY series, month ORDER BY value))
SELECT f.series, f.month, x.n, y.n AS n_before, max(abs(fa / x.n - fb / y.n)) AS distance
FROM f JOIN s x ON x.series = f.series AND x.month = f.month
JOIN s y ON y.series = f.series AND y.month + INTERVAL 1 MONTH = f.month GROUP BY 1, 2, 3, 4
"""
