"""Streaming AᵀA per row-form matrix as rows arrive.

Each (matrix, row_id) is counted once across the stream. Every batch contributes, per
task, one shape row per matrix and the partial Gram cells of its clean rows (NumPy inside
``mapInArrow``); a stateful aggregation sums them per (matrix, i, j). Validity is judged
on all rows seen so far, so a matrix that receives a bad row later drops out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankwise.operators.matrix import gram_shape_partials
from rankwise.streaming.common import (
    latest_version,
    run_until_caught_up,
    scratch_locations,
    table_stream,
    write_version,
)

STATE_SCHEMA = (
    "matrix STRING, i INT, j INT, value DOUBLE, n_rows BIGINT, min_width INT, max_width INT, "
    "n_null_rows BIGINT, n_null_cells BIGINT"
)


def start_gram_by_matrix(spark: SparkSession, landing: str, out: str, checkpoint: str,
                         max_files: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keeps shape statistics and AᵀA cells of every matrix current (versions under ``out``)."""
    src = table_stream(spark, landing, "matrix_rows", max_files)
    rows = src.select("matrix", "row_id", "vec").dropDuplicates(["matrix", "row_id"])
    agg = gram_shape_partials(rows, ["matrix"]).groupBy("matrix", "i", "j").agg(
        F.sum("value").alias("value"),
        F.sum("n_rows").alias("n_rows"),
        F.min("min_width").alias("min_width"),
        F.max("max_width").alias("max_width"),
        F.sum("n_null_rows").alias("n_null_rows"),
        F.sum("n_null_cells").alias("n_null_cells"),
    )
    return (
        agg.writeStream.outputMode("complete")
        .foreachBatch(lambda df, batch_id: write_version(df, out, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def gram_from_state(state: DataFrame) -> DataFrame:
    """AᵀA cells of the valid matrices in a state version: ``matrix``, ``i``, ``j``, ``value``."""
    shape = state.filter(F.col("i") == -1).filter(
        (F.col("n_null_rows") == 0) & (F.col("n_null_cells") == 0)
        & (F.col("min_width") == F.col("max_width")) & (F.col("min_width") > 0)
    ).select("matrix", F.col("min_width").alias("d"))
    cells = state.filter(F.col("i") >= 0).join(shape, "matrix")
    return cells.filter((F.col("i") < F.col("d")) & (F.col("j") < F.col("d"))).select("matrix", "i", "j", "value")


def stream_gram_by_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the matrix rows once and returns AᵀA of every valid matrix."""
    out, checkpoint = scratch_locations(spark, "stream-gram")
    run_until_caught_up(start_gram_by_matrix(spark, folder, out, checkpoint))
    return gram_from_state(latest_version(spark, out, STATE_SCHEMA))


# Reference SQL (DuckDB) for the final result: AᵀA of every valid matrix.

STREAM_GRAM_BY_MATRIX_SQL = """
WITH d AS (SELECT DISTINCT matrix, row_id, vec FROM matrix_rows),
s AS (SELECT matrix FROM d GROUP BY matrix
      HAVING count(vec) = count(*) AND min(len(vec)) = max(len(vec)) AND min(len(vec)) > 0
         AND coalesce(sum(len(list_filter(vec, lambda x: x IS NULL))), 0) = 0),
c AS (SELECT matrix, row_id, (generate_subscripts(vec, 1) - 1)::INT AS j, unnest(vec) AS x FROM d JOIN s USING (matrix))
SELECT a.matrix, a.j AS i, b.j AS j, sum(a.x * b.x) AS value FROM c a JOIN c b USING (matrix, row_id) GROUP BY 1, 2, 3
"""
