"""Loading the lake's tables and the de-duplication rules that come with them.

Every loader takes the folder that holds the tables as an argument. Reloaded rows are
exact copies of earlier ones, so de-duplicating on the identifying key keeps one copy.
Each loader selects only the columns its callers need, so the Parquet scan is pruned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the lake, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def distinct_readings(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """``readings`` with each ``reading_id`` once, restricted to ``reading_id`` plus ``cols``."""
    wanted = ["reading_id", *[c for c in cols if c != "reading_id"]]
    return read_table(spark, folder, "readings").select(*wanted).dropDuplicates(["reading_id"])


def reading_values(spark: SparkSession, folder: str, *cols: str, with_series: bool = True,
                   series: str | None = None, distinct: bool = True) -> DataFrame:
    """Distinct readings that carry a value (and, by default, a series; optionally one series).

    Copies of a reading are identical, so the filters run before the de-duplication and
    reach the Parquet scan. ``distinct=False`` skips the de-duplication, for statistics
    that copies cannot change (minimum, maximum).
    """
    wanted = ["reading_id", "series", "value", *[c for c in cols if c not in ("reading_id", "series", "value")]]
    df = read_table(spark, folder, "readings").select(*wanted).filter(F.col("value").isNotNull())
    if with_series or series is not None:
        df = df.filter(F.col("series").isNotNull())
    if series is not None:
        df = df.filter(F.col("series") == F.lit(series))
    return df.dropDuplicates(["reading_id"]) if distinct else df


def distinct_matrix_rows(spark: SparkSession, folder: str, *matrices: str) -> DataFrame:
    """``matrix_rows`` with each (matrix, row_id) once: ``matrix``, ``row_id``, ``vec``
    (only the named matrices when given; that filter reaches the scan)."""
    df = read_table(spark, folder, "matrix_rows").select("matrix", "row_id", "vec")
    if matrices:
        df = df.filter(F.col("matrix").isin(*matrices))
    return df.dropDuplicates(["matrix", "row_id"])
