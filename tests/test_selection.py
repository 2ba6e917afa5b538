"""Exact selection: the small series fixtures, forced extra rounds, and random inputs."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rankwise.operators.selection import (
    grouped_median,
    grouped_quantiles,
    median_agg,
    median_exact,
    select_ranks,
    value_at_rank,
)

SERIES = {
    "V1": ([3.01316363, 16.41347991, 11.73966247, 74.71116433, 29.53299636, 5.91881846, 21.12204071], 16.41347991),
    "V2": ([0, 1, 2, 100], 1.5),
    "V3": ([0, 5, 15, 100], 10.0),
    "V4": ([0, 21, 22, 31, 32, 33, 34, 100], 31.5),
    "V5": ([0, 15, 25, 35, 45, 55, 65, 75, 85, 95] + [100] * 14, 100.0),
    "V6": ([7, 7, 7, 7], 7.0),
    "V7": ([42], 42.0),
    "V8": ([-9, -3, None, -1, 4], -2.0),
    "V9": (list(range(1000)) + [1e12], 500.0),
    "V10": ([-1e308, 1, 3, 1e308], 2.0),
}


def frame(spark, values, parts=3):
    rows = [(None if v is None else float(v),) for v in values]
    return spark.createDataFrame(rows, "value DOUBLE").repartition(parts)


@pytest.mark.parametrize("fixture", sorted(SERIES))
def test_series_fixture_medians(spark, fixture):
    values, expected = SERIES[fixture]
    row = median_exact(frame(spark, values), "value").first()
    assert row["median"] == expected
    assert row["n"] == sum(v is not None for v in values)


def test_forced_extra_rounds(spark):
    values, expected = SERIES["V9"]
    row = median_exact(frame(spark, values), "value", buckets=2, candidate_limit=10).first()
    assert row["median"] == expected


def test_empty_input_gives_null_median(spark):
    row = median_exact(spark.createDataFrame([], "value DOUBLE"), "value").first()
    assert row["n"] == 0 and row["median"] is None


def test_value_at_rank_outside_range_raises(spark):
    with pytest.raises(ValueError):
        value_at_rank(frame(spark, [1, 2, 3]), "value", 3)


def test_spark_median_cross_check(spark):
    df = frame(spark, SERIES["V4"][0])
    assert median_agg(df, "value").first()["median"] == median_exact(df, "value").first()["median"]


def test_grouped_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    data = [(g, float(x)) for g in ("a", "b", "c") for x in rng.lognormal(size=500 if g != "c" else 3)]
    df = spark.createDataFrame(data, "g STRING, value DOUBLE")
    fractions = (0.0, 0.01, 0.25, 0.5, 0.9, 1.0)
    got = {(r["g"], r["p"]): r["value"] for r in grouped_quantiles(df, ["g"], "value", fractions).collect()}
    for g in ("a", "b", "c"):
        xs = np.array([x for k, x in data if k == g])
        for p in fractions:
            assert got[(g, p)] == pytest.approx(np.quantile(xs, p), rel=1e-12)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    values=st.lists(
        st.one_of(st.floats(allow_nan=False, allow_infinity=False, width=64),
                  st.sampled_from([0.0, -0.0, 1.0, 1e-300, -1e300])),
        min_size=1, max_size=60,
    ),
    parts=st.integers(min_value=1, max_value=5),
    buckets=st.sampled_from([2, 3, 16]),
)
def test_ranks_agree_with_sorting(spark, values, parts, buckets):
    df = frame(spark, values, parts)
    n = len(values)
    ranks = {"lo": lambda c: F.lit(0), "mid": lambda c: F.floor((c - 1) / 2).cast("bigint"),
             "hi": lambda c: c - 1}
    row = select_ranks(df, [], "value", ranks, buckets=buckets, candidate_limit=4).first()
    ordered = sorted(values)
    assert row["n"] == n
    assert row["lo"] == ordered[0] and row["hi"] == ordered[-1] and row["mid"] == ordered[(n - 1) // 2]


def test_grouped_median_independent_of_partitioning(spark):
    rng = np.random.default_rng(3)
    data = [(int(g), float(x)) for g, x in zip(rng.integers(0, 4, 2000), rng.exponential(size=2000))]
    base = None
    for parts in (1, 3, 16):
        df = spark.createDataFrame(data, "g INT, value DOUBLE").repartition(parts)
        got = sorted(tuple(r) for r in grouped_median(df, ["g"], "value", candidate_limit=50).collect())
        base = base or got
        assert got == base
    for g, n, med in base:
        xs = [x for k, x in data if k == g]
        assert n == len(xs) and med == pytest.approx(float(np.median(xs)), rel=1e-15)


def test_large_state_goes_through_the_scratch_folder(spark, monkeypatch):
    """With the local-size limit lowered, state and block tables are written as files."""
    import rankwise.session as session

    monkeypatch.setattr(session, "LOCAL_ROW_LIMIT", 3)
    rng = np.random.default_rng(11)
    data = [(int(g), float(x)) for g, x in zip(rng.integers(0, 12, 3000), rng.normal(size=3000))]
    df = spark.createDataFrame(data, "g INT, value DOUBLE").repartition(4)
    got = {r["g"]: (r["n"], r["median"]) for r in grouped_median(df, ["g"], "value", candidate_limit=20).collect()}
    for g in range(12):
        xs = [x for k, x in data if k == g]
        assert got[g][0] == len(xs) and got[g][1] == pytest.approx(float(np.median(xs)), rel=1e-15)
    from rankwise.operators.ranking import row_positions

    ranked = row_positions(df.withColumn("id", F.monotonically_increasing_id()), [F.col("value"), F.col("id")], ["g"])
    assert ranked.groupBy("g").agg(F.max("pos").alias("m"), F.count("*").alias("c")).filter("m != c - 1").count() == 0


def test_converges_on_values_spanning_every_magnitude(spark):
    """Exponentially spaced values of both signs, down to subnormals: many log-space
    rounds, then linear ones, and still the exact order statistics."""
    values = [2.0 ** e for e in range(-1070, 1020, 41)] + [-(2.0 ** e) for e in range(-1000, 1000, 53)] + [0.0, 5e-324]
    df = frame(spark, values, parts=4)
    ordered = sorted(values)
    n = len(ordered)
    ranks = {f"r{i}": (lambda c, i=i: F.lit(i)) for i in (0, 1, n // 3, n // 2, n - 2, n - 1)}
    row = select_ranks(df, [], "value", ranks, buckets=3, candidate_limit=4).first()
    for i in (0, 1, n // 3, n // 2, n - 2, n - 1):
        assert row[f"r{i}"] == ordered[i]


@pytest.mark.parametrize("bad", [float("inf"), float("-inf"), float("nan")])
def test_values_without_a_rank_are_refused(spark, bad):
    with pytest.raises(ValueError, match="infinite"):
        grouped_median(spark.createDataFrame([(1.0,), (bad,), (2.0,)], "x double"), [], "x", candidate_limit=1)


def test_null_groups_and_any_column_name(spark):
    rows = [(None, 1, 1.0), (None, 1, 3.0), ("a", 1, 5.0), ("a", None, 7.0)]
    got = grouped_median(spark.createDataFrame(rows, "k string, lo int, name double"), ["k", "lo"], "name").collect()
    assert {(r["k"], r["lo"]): r["median"] for r in got} == {(None, 1): 2.0, ("a", 1): 5.0, ("a", None): 7.0}
