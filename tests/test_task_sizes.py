"""What one task holds stays bounded while tables, batches and streams grow."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from rankwise import session
from rankwise.operators import buckets, matrix
from rankwise.plans import ingest_reports
from rankwise.streaming.common import run_until_caught_up


def most_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def lake(spark, n: int) -> str:
    """Made-up tables: one series file of ``n`` lines, each stored twice."""
    folder = tempfile.mkdtemp(prefix="rankwise-lake-")
    spark.createDataFrame([("a", "series")], "dataset string, kind string").write.parquet(f"{folder}/datasets.parquet")
    spark.createDataFrame([(1, "a", "a/1")], "file_id long, dataset string, path string").write.parquet(f"{folder}/landed_files.parquet")
    lines = spark.range(n).select(F.lit(1).cast("long").alias("file_id"), F.col("id").alias("line_no"), F.col("id").cast("string").alias("text"))
    lines.union(lines).write.parquet(f"{folder}/series_lines.parquet")
    lines.limit(0).write.parquet(f"{folder}/matrix_lines.parquet")
    return folder


def test_a_task_reports_on_a_bounded_number_of_lines(spark, monkeypatch):
    folder = lake(spark, 20_000)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1000, raising=False)
    assert most_rows(ingest_reports._all_lines(spark, folder, "text")) < 2000
    assert [r["n_rows"] for r in ingest_reports.file_line_report(spark, folder).collect()] == [40_000]


def test_values_meet_their_range_without_moving(spark):
    values = spark.range(0, 20_000, 1, 4).selectExpr("cast(id div 20000 as string) as series", "cast(id as double) as value")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert most_rows(buckets.with_range(values, "value", ["series"])) == 5000
        assert [r["n"] for r in buckets.bucket_histogram(values, "value", ["series"]).orderBy("bucket").collect()] == [2000] * 9 + [1999, 1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_wide_rows_are_multiplied_in_slices(monkeypatch):
    monkeypatch.setattr(matrix, "SLICE_CELLS", 100)
    batch = pa.RecordBatch.from_pydict({"id": np.arange(95), "vec": pa.array([[float(i)] * 20 for i in range(95)])})
    slices = list(matrix._in_slices([batch, batch.slice(0, 0)], "vec"))
    assert max(s.num_rows for s in slices) == 5
    assert [x for s in slices for x in s.column("id").to_pylist()] == list(range(95))


def test_sparse_products_take_more_tasks_for_more_cells(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10, raising=False)
    cells = spark.range(600).selectExpr("id div 3 as r", "id % 3 as c", "1.0D as x")
    product = matrix.sparse_gram(cells, "r", "c", "x")
    assert "REPARTITION_BY_NUM" in product._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, product.collect())) == [(i, j, 200, 200.0) for i in range(3) for j in range(i, 3)]
