"""Order statistics and bucket reports over typed sensor readings.

Every job reads ``readings`` from the given folder, counts each ``reading_id`` once and
ignores null values; per-series jobs skip readings without a series. Exact statistics
use the distributed selection engine, so a series holding a large share of all readings
is never sorted or gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.functions.buckets import DEFAULT_BUCKETS
from rankwise.functions.numbers import unsigned_zero
from rankwise.operators import buckets as B
from rankwise.operators.ranking import row_positions, top_k
from rankwise.operators.selection import (
    grouped_median,
    grouped_quantiles,
    median_exact as _median_exact,
    select_ranks,
    value_at_rank as _value_at_rank,
)
from rankwise.operators.sketches import approx_quantiles
from rankwise.sources.tables import distinct_readings, reading_values

QUANTILE_FRACTIONS = (0.0, 0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0)
APPROX_FRACTIONS = (0.01, 0.25, 0.5, 0.75, 0.99)


def median_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of all reading values, every series (and none) included: ``n``, ``median``."""
    values = distinct_readings(spark, folder, "value")
    return _median_exact(values, "value")


def median_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median per series: ``series``, ``n``, ``median``."""
    return grouped_median(reading_values(spark, folder), ["series"], "value")


def median_by_series_day(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median per series and UTC day of measurement: ``series``, ``day``, ``n``, ``median``."""
    # UTC calendar day from epoch microseconds, independent of the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("taken_at")) / F.lit(86_400_000_000)).cast("int"))
    values = reading_values(spark, folder, "taken_at").withColumn("day", day)
    return grouped_median(values, ["series", "day"], "value")


def series_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: readings, values, nulls, minimum, maximum and exact median."""
    rows = distinct_readings(spark, folder, "series", "value").filter(F.col("series").isNotNull())
    counts = rows.groupBy("series").agg(
        F.count("*").alias("n_readings"),
        F.count("value").alias("n_values"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    )
    medians = grouped_median(rows.filter(F.col("value").isNotNull()), ["series"], "value")
    return counts.join(medians.select("series", "median"), "series", "left").select(
        "series", "n_readings", "n_values", (F.col("n_readings") - F.col("n_values")).alias("n_null"),
        "lo", "hi", "median",
    )


def value_at_rank(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    """The reading value at 0-based rank ``k`` over all series (default floor(9n/10))."""
    return _value_at_rank(distinct_readings(spark, folder, "value"), "value", k)


def kth_value_by_series(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Per series with more than ``k`` values, the value at 0-based rank ``k``."""
    sel = select_ranks(reading_values(spark, folder), ["series"], "value", {"value": lambda n: F.lit(k)})
    return sel.filter(F.col("n") > k).select("series", "n", "value")


def exact_quantiles_by_series(spark: SparkSession, folder: str,
                              fractions=QUANTILE_FRACTIONS) -> DataFrame:
    """Exact interpolated quantiles per series: ``series``, ``p``, ``value``."""
    q = grouped_quantiles(reading_values(spark, folder), ["series"], "value", fractions)
    return q.select("series", "p", "value")


def median_absolute_deviation_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per series the exact median ``m`` and the exact median of |x - m|."""
    values = reading_values(spark, folder)
    med = grouped_median(values, ["series"], "value")
    dev = values.join(med.select("series", F.col("median").alias("m")), "series").select(
        "series", F.abs(F.col("value") - F.col("m")).alias("dev")
    )
    mad = grouped_median(dev, ["series"], "dev", out="mad")
    return med.join(mad.select("series", "mad"), "series").select("series", "n", "median", "mad")


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Readings outside q1 - 1.5 r and q3 + 1.5 r of their series (r = q3 - q1, exact)."""
    values = reading_values(spark, folder)
    q = grouped_quantiles(values, ["series"], "value", (0.25, 0.75))
    fences = q.groupBy("series").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    )
    r = F.col("q3") - F.col("q1")
    low = F.col("q1") - F.lit(1.5) * r
    high = F.col("q3") + F.lit(1.5) * r
    return (
        values.join(fences, "series")
        .withColumn("side", F.when(F.col("value") < low, "low").when(F.col("value") > high, "high"))
        .filter(F.col("side").isNotNull())
        .select("reading_id", "series", "value", "side")
    )


def trimmed_mean_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, count and mean of the values between its exact 5% and 95% quantiles."""
    values = reading_values(spark, folder)
    q = grouped_quantiles(values, ["series"], "value", (0.05, 0.95))
    bounds = q.groupBy("series").agg(
        F.max(F.when(F.col("p") == 0.05, F.col("value"))).alias("a"),
        F.max(F.when(F.col("p") == 0.95, F.col("value"))).alias("b"),
    )
    kept = values.join(bounds, "series").filter(F.col("value").between(F.col("a"), F.col("b")))
    return kept.groupBy("series").agg(
        F.count("*").alias("n_kept"), F.avg("value").alias("trimmed_mean")
    )


def approx_median_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median per series, within one percent of the count in rank."""
    q = approx_quantiles(reading_values(spark, folder), ["series"], "value", (0.5,))
    return q.select("series", "n", F.col("value").alias("median"))


def approx_quantiles_by_series(spark: SparkSession, folder: str, fractions=APPROX_FRACTIONS) -> DataFrame:
    """Approximate quantiles per series, within one percent of the count in rank."""
    return approx_quantiles(reading_values(spark, folder), ["series"], "value", fractions).select(
        "series", "p", "value"
    )


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    """The same readings before de-duplication, for group ranges (copies change no extreme)."""
    return reading_values(spark, folder, distinct=False)


def minmax_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading scaled to [0, 1] by its series' range: ``reading_id``, ``series``, ``norm``."""
    return B.minmax_normalize(reading_values(spark, folder), "value", ["series"], range_of=_raw(spark, folder)).select(
        "reading_id", "series", "norm"
    )


def bucket_assign(spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Each reading's equal-width bucket 0..10 within its series' range."""
    return B.bucket_assign(reading_values(spark, folder), "value", ["series"], buckets,
                           range_of=_raw(spark, folder)).select(
        "reading_id", "series", "bucket"
    )


def bucket_histogram(spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Count per series and non-empty bucket: ``series``, ``bucket``, ``n``."""
    return B.bucket_histogram(reading_values(spark, folder), "value", ["series"], buckets, range_of=_raw(spark, folder))


def bucket_offsets(spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per series and non-empty bucket: ``n`` and ``start_rank`` (values in lower buckets)."""
    hist = B.bucket_histogram(reading_values(spark, folder), "value", ["series"], buckets, range_of=_raw(spark, folder))
    return B.bucket_offsets(hist, ["series"]).select("series", "bucket", "n", "start_rank")


def bucket_of_rank(spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per series, the bucket holding the lower median rank floor((n - 1) / 2) and the rank inside it."""
    hist = B.bucket_histogram(reading_values(spark, folder), "value", ["series"], buckets, range_of=_raw(spark, folder))
    offsets = B.bucket_offsets(hist, ["series"])
    total = F.sum("n").over(Window.partitionBy("series"))
    k = F.floor((total - 1) / 2)
    return B.bucket_of_rank(offsets, k, ["series"]).select(
        "series", "k", "bucket", "start_rank", "local_rank"
    )


def bucket_group(spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Every distinct value of each series with its bucket and multiplicity."""
    values = reading_values(spark, folder).withColumn("value", unsigned_zero(F.col("value")))
    return B.bucket_group(values, "value", ["series"], buckets, range_of=_raw(spark, folder)).select("series", "bucket", "value", "n")


def _one_series_bucket(spark: SparkSession, folder: str, series: str, bucket: int) -> DataFrame:
    values = reading_values(spark, folder, series=series)
    raw = reading_values(spark, folder, series=series, distinct=False)
    return B.bucket_lookup(B.bucket_assign(values, "value", ["series"], range_of=raw), bucket)


def bucket_lookup(spark: SparkSession, folder: str, series: str = "pump_current", bucket: int = 1) -> DataFrame:
    """Every reading of one series in one bucket: ``reading_id``, ``value``."""
    return _one_series_bucket(spark, folder, series, bucket).select("reading_id", "value")


def bucket_sort(spark: SparkSession, folder: str, series: str = "pump_current", bucket: int = 1) -> DataFrame:
    """The readings of one bucket of one series numbered by value, ties by reading_id."""
    rows = _one_series_bucket(spark, folder, series, bucket).select("reading_id", "value")
    ranked = row_positions(rows, [F.col("value"), F.col("reading_id")], (), "local_rank")
    return ranked.select("reading_id", "value", "local_rank")


def value_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading numbered 0..n-1 within its series by value, ties by reading_id."""
    rows = reading_values(spark, folder)
    ranked = row_positions(rows, [F.col("value"), F.col("reading_id")], ["series"], "rank")
    return ranked.select("reading_id", "series", "value", "rank")


def lowest_readings(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` readings with the smallest values over all series, ranked from 0."""
    rows = distinct_readings(spark, folder, "series", "value").filter(F.col("value").isNotNull())
    top = top_k(rows, k, [F.col("value").asc(), F.col("reading_id").asc()])
    return top.select("rank", "reading_id", "series", "value")


def highest_readings_by_series(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` readings with the largest values per series, ranked from 1."""
    top = top_k(reading_values(spark, folder), k, [F.col("value").desc(), F.col("reading_id").asc()],
                ["series"], first=1)
    return top.select("series", "rank", "reading_id", "value")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names), used by the tests
# to check the distributed jobs above against a straightforward single-node statement.
# ---------------------------------------------------------------------------------------

_DISTINCT_READINGS = "SELECT DISTINCT reading_id, series, value, taken_at FROM readings"
_SERIES_VALUES = f"SELECT * FROM ({_DISTINCT_READINGS}) WHERE series IS NOT NULL AND value IS NOT NULL"

MEDIAN_EXACT_SQL = f"""
SELECT count(value) AS n, median(value) AS median FROM ({_DISTINCT_READINGS})
"""

MEDIAN_BY_SERIES_SQL = f"""
SELECT series, count(*) AS n, median(value) AS median FROM ({_SERIES_VALUES}) GROUP BY series
"""

MEDIAN_BY_SERIES_DAY_SQL = f"""
SELECT series, CAST(taken_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n, median(value) AS median
FROM ({_SERIES_VALUES}) GROUP BY 1, 2
"""

SERIES_PROFILE_SQL = f"""
SELECT series, count(*) AS n_readings, count(value) AS n_values, count(*) - count(value) AS n_null,
       min(value) AS lo, max(value) AS hi, median(value) AS median
FROM ({_DISTINCT_READINGS}) WHERE series IS NOT NULL GROUP BY series
"""

VALUE_AT_RANK_SQL = f"""
WITH r AS (SELECT value FROM ({_DISTINCT_READINGS}) WHERE value IS NOT NULL),
k AS (SELECT count(*) * 9 // 10 AS k FROM r),
p AS (SELECT value, row_number() OVER (ORDER BY value) - 1 AS pos FROM r)
SELECT k.k::BIGINT AS k, p.value FROM p, k WHERE p.pos = k.k
"""

KTH_VALUE_BY_SERIES_SQL = f"""
WITH p AS (SELECT series, value, row_number() OVER (PARTITION BY series ORDER BY value) - 1 AS pos,
                  count(*) OVER (PARTITION BY series) AS n FROM ({_SERIES_VALUES}))
SELECT series, n, value FROM p WHERE pos = 100 AND n > 100
"""

_FRACTIONS = "[0.0, 0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]"
EXACT_QUANTILES_BY_SERIES_SQL = f"""
WITH q AS (SELECT series, quantile_cont(value, {_FRACTIONS}) AS qs FROM ({_SERIES_VALUES}) GROUP BY series)
SELECT series, unnest({_FRACTIONS}) AS p, unnest(qs) AS value FROM q
"""

MEDIAN_ABSOLUTE_DEVIATION_BY_SERIES_SQL = f"""
WITH r AS ({_SERIES_VALUES}),
m AS (SELECT series, count(*) AS n, median(value) AS median FROM r GROUP BY series)
SELECT m.series, m.n, m.median, median(abs(r.value - m.median)) AS mad
FROM r JOIN m USING (series) GROUP BY m.series, m.n, m.median
"""

IQR_OUTLIERS_SQL = f"""
WITH r AS ({_SERIES_VALUES}),
q AS (SELECT series, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM r GROUP BY series)
SELECT reading_id, series, value, CASE WHEN value < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM r JOIN q USING (series)
WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)
"""

TRIMMED_MEAN_BY_SERIES_SQL = f"""
WITH r AS ({_SERIES_VALUES}),
q AS (SELECT series, quantile_cont(value, 0.05) AS a, quantile_cont(value, 0.95) AS b FROM r GROUP BY series)
SELECT series, count(*) AS n_kept, avg(value) AS trimmed_mean
FROM r JOIN q USING (series) WHERE value BETWEEN a AND b GROUP BY series
"""

_NORMED = f"""
SELECT r.*, CASE WHEN hi = lo THEN 0.0 ELSE (value - lo) / (hi - lo) END AS norm,
       floor(CASE WHEN hi = lo THEN 0.0 ELSE (value - lo) / (hi - lo) END * 10)::INT AS bucket
FROM ({_SERIES_VALUES}) r
JOIN (SELECT series, min(value) AS lo, max(value) AS hi FROM ({_SERIES_VALUES}) GROUP BY series) USING (series)
"""

MINMAX_NORMALIZE_SQL = f"SELECT reading_id, series, norm FROM ({_NORMED})"

BUCKET_ASSIGN_SQL = f"SELECT reading_id, series, bucket FROM ({_NORMED})"

BUCKET_HISTOGRAM_SQL = f"SELECT series, bucket, count(*) AS n FROM ({_NORMED}) GROUP BY 1, 2"

BUCKET_OFFSETS_SQL = f"""
SELECT series, bucket, n, (sum(n) OVER (PARTITION BY series ORDER BY bucket) - n)::BIGINT AS start_rank
FROM ({BUCKET_HISTOGRAM_SQL})
"""

BUCKET_OF_RANK_SQL = f"""
WITH o AS (SELECT *, sum(n) OVER (PARTITION BY series) AS total FROM ({BUCKET_OFFSETS_SQL}))
SELECT series, ((total - 1) // 2)::BIGINT AS k, bucket, start_rank,
       ((total - 1) // 2 - start_rank)::BIGINT AS local_rank
FROM o WHERE start_rank <= (total - 1) // 2 AND (total - 1) // 2 < start_rank + n
"""

BUCKET_GROUP_SQL = f"""
SELECT series, bucket, CASE WHEN value = 0 THEN 0.0 ELSE value END AS value, count(*) AS n
FROM ({_NORMED}) GROUP BY 1, 2, 3
"""

_ONE_SERIES = _NORMED.replace("WHERE series IS NOT NULL", "WHERE series = 'pump_current'")

BUCKET_LOOKUP_SQL = f"SELECT reading_id, value FROM ({_ONE_SERIES}) WHERE bucket = 1"

BUCKET_SORT_SQL = f"""
SELECT reading_id, value, row_number() OVER (ORDER BY value, reading_id) - 1 AS local_rank
FROM ({_ONE_SERIES}) WHERE bucket = 1
"""

VALUE_RANK_SQL = f"""
SELECT reading_id, series, value, row_number() OVER (PARTITION BY series ORDER BY value, reading_id) - 1 AS rank
FROM ({_SERIES_VALUES})
"""

LOWEST_READINGS_SQL = f"""
SELECT row_number() OVER (ORDER BY value, reading_id) - 1 AS rank, reading_id, series, value
FROM ({_DISTINCT_READINGS}) WHERE value IS NOT NULL QUALIFY rank < 100
"""

HIGHEST_READINGS_BY_SERIES_SQL = f"""
SELECT series, (row_number() OVER (PARTITION BY series ORDER BY value DESC, reading_id))::INT AS rank,
       reading_id, value
FROM ({_SERIES_VALUES}) QUALIFY rank <= 10
"""
