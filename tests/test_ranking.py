"""Distributed row positions agree with a plain window, whatever the partitioning."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from rankwise.operators.ranking import row_positions, top_k


def test_positions_match_window(spark):
    rng = np.random.default_rng(5)
    data = [(int(g), float(v), i) for i, (g, v) in enumerate(zip(rng.integers(0, 3, 3000), rng.integers(0, 50, 3000)))]
    for parts in (1, 3, 16):
        df = spark.createDataFrame(data, "g INT, v DOUBLE, id BIGINT").repartition(parts)
        got = row_positions(df, [F.col("v"), F.col("id")], ["g"], "pos")
        w = Window.partitionBy("g").orderBy("v", "id")
        ref = df.withColumn("ref", F.row_number().over(w) - 1)
        joined = got.join(ref, ["g", "v", "id"])
        assert joined.count() == len(data)
        assert joined.filter(F.col("pos") != F.col("ref")).count() == 0


def test_top_k_per_group_and_global(spark):
    df = spark.createDataFrame([(g, float(v)) for g in ("a", "b") for v in range(20)], "g STRING, v DOUBLE")
    per = top_k(df, 3, [F.col("v").desc()], ["g"], first=1).collect()
    assert sorted((r["g"], r["rank"], r["v"]) for r in per) == [
        ("a", 1, 19.0), ("a", 2, 18.0), ("a", 3, 17.0), ("b", 1, 19.0), ("b", 2, 18.0), ("b", 3, 17.0)]
    glob = top_k(df, 2, [F.col("v").asc(), F.col("g").asc()]).collect()
    assert sorted((r["rank"], r["g"], r["v"]) for r in glob) == [(0, "a", 0.0), (1, "b", 0.0)]


def test_sort_by_key_and_row_count(spark):
    from rankwise.operators.buckets import row_count, value_range
    from rankwise.operators.ranking import sort_by_key

    df = spark.createDataFrame([(3.0,), (1.0,), (2.0,)], "v DOUBLE").repartition(3)
    assert [r["v"] for r in sort_by_key(df, "v").collect()] == [1.0, 2.0, 3.0]
    assert row_count(df).first()["n"] == 3
    r = value_range(df, "v").first()
    assert (r["lo"], r["hi"]) == (1.0, 3.0)
