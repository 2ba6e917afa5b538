"""Order statistics and buckets over the shared warehouse tables (lineitem, events, customer).

Every row counts, repeated rows included; null values are ignored, and a NaN or infinite
value fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.functions.numbers import require_finite
from rankwise.operators import buckets as B
from rankwise.operators.matrix import sparse_gram
from rankwise.operators.ranking import median_sorted as _median_sorted
from rankwise.operators.ranking import row_positions
from rankwise.operators.selection import grouped_median, median_exact
from rankwise.operators.selection import median_agg as _median_agg
from rankwise.sources.tables import read_table


def _column(spark: SparkSession, folder: str, table: str, col: str, *extra: str) -> DataFrame:
    df = read_table(spark, folder, table).select(*extra, col)
    return df.withColumn(col, require_finite(F.col(col), f"{table}.{col}"))


def lineitem_price_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of ``lineitem.l_extendedprice``: ``n``, ``median``."""
    return median_exact(_column(spark, folder, "lineitem", "l_extendedprice"), "l_extendedprice")


def lineitem_discount_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of ``lineitem.l_discount`` (few distinct values, many ties): ``n``, ``median``."""
    return median_exact(_column(spark, folder, "lineitem", "l_discount"), "l_discount")


def median_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Median of lineitem discounts through Spark's built-in exact ``median`` aggregate.

    A cross-check for the selection engine on a column with few distinct values, where the
    built-in aggregate's per-value map stays small.
    """
    return _median_agg(_column(spark, folder, "lineitem", "l_discount"), "l_discount")


def median_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Median of customer account balances from a full distributed ranking (the baseline)."""
    return _median_sorted(_column(spark, folder, "customer", "c_acctbal"), "c_acctbal")


def lineitem_price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width 11-bucket histogram of extended prices: ``bucket``, ``n``, ``start_rank``."""
    hist = B.bucket_histogram(_column(spark, folder, "lineitem", "l_extendedprice"), "l_extendedprice")
    return B.bucket_offsets(hist).select("bucket", "n", "start_rank")


def event_value_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of ``events.value``: ``n``, ``median``."""
    return median_exact(_column(spark, folder, "events", "value"), "value")


def event_value_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Each event value normalized to [0, 1] with its bucket: ``event_id``, ``value``, ``norm``, ``bucket``."""
    rows = _column(spark, folder, "events", "value", "event_id").filter(F.col("value").isNotNull())
    return B.bucket_assign(rows, "value", keep_norm=True).select("event_id", "value", "norm", "bucket")


def event_value_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Events numbered 0..n-1 by value, ties by event id: ``event_id``, ``value``, ``row_id``."""
    rows = _column(spark, folder, "events", "value", "event_id").filter(F.col("value").isNotNull())
    return row_positions(rows, [F.col("value"), F.col("event_id")], (), "row_id").select(
        "event_id", "value", "row_id"
    )


def customer_balance_median_by_nation(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median account balance per nation: ``n_nationkey``, ``n_name``, ``n``, ``median``."""
    cust = _column(spark, folder, "customer", "c_acctbal", "c_nationkey")
    nation = read_table(spark, folder, "nation").select("n_nationkey", "n_name")
    joined = cust.join(nation, cust["c_nationkey"] == nation["n_nationkey"]).select(
        "n_nationkey", "n_name", "c_acctbal"
    )
    return grouped_median(joined, ["n_nationkey", "n_name"], "c_acctbal")


def order_part_gram(spark: SparkSession, folder: str) -> DataFrame:
    """Parts bought together: AᵀA of the sparse matrix of quantities by order and part: ``part_i`` <= ``part_j``,
    ``n_orders`` that contain both, ``value``."""
    cells = _column(spark, folder, "lineitem", "l_quantity", "l_orderkey", "l_partkey").filter("l_partkey is not null and l_quantity is not null")
    found = sparse_gram(cells, "l_orderkey", "l_partkey", "l_quantity")
    return found.select(F.col("i").alias("part_i"), F.col("j").alias("part_j"), F.col("n_rows").alias("n_orders"), "value")


# Reference SQL (DuckDB) for the tests.

LINEITEM_PRICE_MEDIAN_SQL = "SELECT count(l_extendedprice) AS n, median(l_extendedprice) AS median FROM lineitem"

LINEITEM_DISCOUNT_MEDIAN_SQL = "SELECT count(l_discount) AS n, median(l_discount) AS median FROM lineitem"

_PRICE_BUCKETS = """
SELECT floor(CASE WHEN hi = lo THEN 0.0 ELSE (l_extendedprice - lo) / (hi - lo) END * 10)::INT AS bucket
FROM lineitem, (SELECT min(l_extendedprice) AS lo, max(l_extendedprice) AS hi FROM lineitem)
WHERE l_extendedprice IS NOT NULL
"""

LINEITEM_PRICE_HISTOGRAM_SQL = f"""
SELECT bucket, count(*) AS n, (sum(count(*)) OVER (ORDER BY bucket) - count(*))::BIGINT AS start_rank
FROM ({_PRICE_BUCKETS}) GROUP BY bucket
"""

EVENT_VALUE_MEDIAN_SQL = "SELECT count(value) AS n, median(value) AS median FROM events"

EVENT_VALUE_BUCKETS_SQL = """
SELECT event_id, value, CASE WHEN hi = lo THEN 0.0 ELSE (value - lo) / (hi - lo) END AS norm,
       floor(CASE WHEN hi = lo THEN 0.0 ELSE (value - lo) / (hi - lo) END * 10)::INT AS bucket
FROM events, (SELECT min(value) AS lo, max(value) AS hi FROM events) WHERE value IS NOT NULL
"""

EVENT_VALUE_RANK_SQL = """
SELECT event_id, value, row_number() OVER (ORDER BY value, event_id) - 1 AS row_id
FROM events WHERE value IS NOT NULL
"""

CUSTOMER_BALANCE_MEDIAN_BY_NATION_SQL = """
SELECT n_nationkey, n_name, count(c_acctbal) AS n, median(c_acctbal) AS median
FROM customer JOIN nation ON c_nationkey = n_nationkey
WHERE c_acctbal IS NOT NULL GROUP BY n_nationkey, n_name
"""

MEDIAN_AGG_SQL = LINEITEM_DISCOUNT_MEDIAN_SQL

MEDIAN_SORTED_SQL = "SELECT count(c_acctbal) AS n, median(c_acctbal) AS median FROM customer"

ORDER_PART_GRAM_SQL = """
WITH c AS (SELECT l_orderkey AS o, l_partkey AS p, sum(l_quantity) AS x FROM lineitem WHERE l_partkey IS NOT NULL AND l_quantity IS NOT NULL GROUP BY 1, 2)
SELECT a.p AS part_i, b.p AS part_j, count(*) AS n_orders, sum(a.x * b.x) AS value FROM c a JOIN c b ON a.o = b.o AND a.p <= b.p GROUP BY 1, 2
"""
