"""Properties: lossless number text, Gram symmetry and trace, partial top-k limits."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rankwise.functions.numbers import parse_number, with_line_vectors
from rankwise.operators import matrix as M
from rankwise.operators.ranking import top_k
from rankwise.sources.text import number_text, vector_text

finite = st.floats(allow_nan=False, allow_infinity=False, width=64)
RELAXED = dict(deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@settings(max_examples=10, **RELAXED)
@given(values=st.lists(finite, min_size=1, max_size=40))
def test_number_text_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    back = df.select("x", parse_number(number_text(F.col("x"))).alias("y")).collect()
    assert all(r["y"] == r["x"] + 0.0 for r in back)


@settings(max_examples=8, **RELAXED)
@given(rows=st.lists(st.lists(finite, min_size=3, max_size=3), min_size=1, max_size=12))
def test_vector_text_round_trip(spark, rows):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i INT, vec ARRAY<DOUBLE>")
    text = df.select("i", "vec", vector_text(F.col("vec")).alias("text"))
    back = with_line_vectors(text, "text", "again").collect()
    assert all(r["again"] == [x + 0.0 for x in r["vec"]] for r in back)
    assert all("[" not in r["text"] and "," not in r["text"] for r in back)


@settings(max_examples=6, **RELAXED)
@given(n=st.integers(1, 30), d=st.integers(1, 6), seed=st.integers(0, 10_000), parts=st.integers(1, 5))
def test_gram_symmetric_with_trace_of_squares(spark, n, d, seed, parts):
    a = np.random.default_rng(seed).normal(size=(n, d))
    df = spark.createDataFrame([("m", i, r.tolist()) for i, r in enumerate(a)],
                               "matrix STRING, row_id BIGINT, vec ARRAY<DOUBLE>").repartition(parts)
    g = np.zeros((d, d))
    for r in M.gram_matrix(df).collect():
        g[r["i"], r["j"]] = r["value"]
    assert np.allclose(g, g.T, rtol=1e-12, atol=1e-12)
    assert np.isclose(np.trace(g), float((a * a).sum()), rtol=1e-12)
    assert np.allclose(g, a.T @ a, rtol=1e-12, atol=1e-10)


def test_per_group_top_k_limits_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("g"), F.col("id").cast("double").alias("v"))
    plan = top_k(df, 10, [F.col("v").desc()], ["g"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
