"""Session-level helpers: shared scratch space, materialization and size-checked broadcasts.

Multi-pass operators (exact selection, distributed ranking, streaming state) cut their
lineage by writing small intermediate tables under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage on a cluster; this module
never invents a machine-local fallback.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count of a derived table that may be hinted for a broadcast join.
# Every caller counts the table (or bounds it by construction) before hinting.
BROADCAST_ROW_LIMIT = 2_000_000


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    When ``spark.checkpoint.dir`` is unset, a local-mode session (one machine, nothing to
    share) gets a fresh temporary folder; any other session raises instead of silently
    writing to a machine-local path.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "rankwise needs a shared folder for intermediate tables: set spark.checkpoint.dir "
                "(or call SparkContext.setCheckpointDir) before running multi-pass operators"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rankwise-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the scratch root."""
    return f"{scratch_root(spark)}/rankwise/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the scratch folder and return a scan of it.

    Used to pin intermediate results that later passes read more than once, so that the
    plan does not grow per round and a lost executor only re-reads files.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# Largest row count of a summary table (group statistics, per-round selection state,
# block sizes) kept as a local relation on the driver instead of a file in the scratch
# folder. Such tables hold a few rows per group, never the data itself.
LOCAL_ROW_LIMIT = 20_000


def pin(df: DataFrame, label: str, limit: int | None = None) -> tuple[DataFrame, int]:
    """Compute a summary table once and return it with its row count.

    Up to ``limit`` rows it becomes a local relation (no file, and trivially broadcast);
    larger tables are written to the scratch folder. Either way later passes never
    recompute its lineage.
    """
    limit = LOCAL_ROW_LIMIT if limit is None else limit
    rows = df.limit(limit + 1).collect()
    if len(rows) <= limit:
        return df.sparkSession.createDataFrame(rows, schema=df.schema), len(rows)
    pinned = materialize(df, label)
    return pinned, pinned.count()


def pin_rows(df: DataFrame, label: str, limit: int | None = None):
    """Like ``pin``, and also returns the rows themselves when they were kept locally
    (``None`` when the table went to the scratch folder), so small bookkeeping can be done
    without another Spark job."""
    limit = LOCAL_ROW_LIMIT if limit is None else limit
    rows = df.limit(limit + 1).collect()
    if len(rows) <= limit:
        return df.sparkSession.createDataFrame(rows, schema=df.schema), len(rows), rows
    pinned = materialize(df, label)
    return pinned, pinned.count(), None


def broadcast_if_small(df: DataFrame, n_rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when the caller has counted the table and it is under ``limit``.

    Beyond the limit the table is returned unchanged and Spark plans a shuffle join
    (adaptive execution may still convert it once it sees the real size).
    """
    return F.broadcast(df) if n_rows <= limit else df


# Rows that one task groups at a time where a job chooses the number of tasks.
ROWS_PER_TASK = 500_000


def spread(df: DataFrame, n_rows: int, *cols: str) -> DataFrame:
    """``df`` dealt out by ``cols`` to tasks of about ``ROWS_PER_TASK`` rows, however many of its ``n_rows`` there are.

    Spark sizes the tasks of its own shuffles by compressed bytes. Short, similar rows can take a hundred times
    that in a hash table, so a job that groups nearly every row by itself bounds the rows of a task instead.
    """
    return df.repartition(max(1, math.ceil(n_rows / ROWS_PER_TASK)), *cols)


def count_rows(df: DataFrame) -> int:
    """Row count of a (small, materialized) table."""
    return int(df.count())
