"""Stored indexes and sketches, moving medians, trends and exact products, against plain computations."""

from __future__ import annotations

import datetime as dt
import json
import random
import shutil
from bisect import bisect_left, bisect_right
from collections import defaultdict
from fractions import Fraction
from pathlib import Path
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankwise.operators import matrix as M
from rankwise.operators.exact_gram import exact_gram
from rankwise.operators.rank_index import value_at, values_at, write_rank_index
from rankwise.operators.selection import grouped_median, grouped_quantiles
from rankwise.operators.windows import moving_median, ranked_in_windows, rising_pairs, time_trend
from rankwise.plans.signals import series_correlation
from rankwise.plans.summaries import readings_to_matrix_text
from rankwise.sources.text import read_matrix

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_rank_index_answers_any_position(spark, tmp_path):
    rng = random.Random(1)
    groups = {("a", ""): [rng.gauss(0, 1) for _ in range(3000)], ("a", "x "): [1.0] * 500 + [-0.0, 0.0, 2.0], ("b", "x"): [7.0]}
    rows = [(*k, v) for k, values in groups.items() for v in values] + [("b", "x", None)]
    path = str(tmp_path / "index")
    write_rank_index(spark.createDataFrame(rows, "site string, sensor string, v double").repartition(5), ["site", "sensor"], "v", path)
    questions = [(*k, p) for k, values in groups.items() for p in {0, len(values) // 3, len(values) - 1}]
    found = values_at(spark, path, spark.createDataFrame(questions, "site string, sensor string, position long")).collect()
    assert sorted((r["site"], r["sensor"], r["position"], r["value"]) for r in found) == sorted((a, b, p, sorted(groups[a, b])[p]) for a, b, p in questions)
    assert value_at(spark, path, {"site": "a", "sensor": ""}, 1234) == sorted(groups["a", ""])[1234]
    for position in (-1, 1):
        with pytest.raises(ValueError, match="no position"):
            value_at(spark, path, {"site": "b", "sensor": "x"}, position)
    with pytest.raises(Exception, match="no such position"):
        values_at(spark, path, spark.createDataFrame([("b", "x", 1)], "site string, sensor string, position long")).collect()


def test_one_rank_reads_one_folder(spark, tmp_path):
    path, part = tmp_path / "index", tmp_path / "part"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else this small table takes one folder
    try:
        write_rank_index(spark.range(20_000).select(F.lit("s").alias("series"), F.col("id").cast("double").alias("v")), ["series"], "v", str(path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list(path.glob("values/block=*"))) > 2
    block = spark.read.parquet(f"{path}/fences").filter("first <= 15000 and upto > 15000").first()["block"]
    shutil.copytree(path / "fences", part / "fences")  # the fences and this folder are enough
    shutil.copytree(path / f"values/block={block}", part / f"values/block={block}")
    assert value_at(spark, str(part), {"series": "s"}, 15_000) == 15_000


def within_a_percent(values: list[float], p: float, value: float) -> bool:
    values, wanted = sorted(values), p * (len(values) - 1)
    low, high = bisect_left(values, value), bisect_right(values, value) - 1
    return low <= high and max(0, low - wanted, wanted - high) <= max(0.5, 0.01 * len(values)) + 1e-9


def test_kernels_against_plain_loops():
    rng = np.random.default_rng(5)
    for size in (1, 2, 7, 200):
        x = rng.integers(0, rng.integers(1, 40), size)
        start = rng.integers(0, size, 300)
        end = start + 1 + (rng.random(300) * (size - start)).astype(int)
        position = (rng.random(300) * (end - start)).astype(int)
        assert ranked_in_windows(x, start, end, position).tolist() == [sorted(x[a:b])[k] for a, b, k in zip(start, end, position)]
        assert rising_pairs(x) == sum(int((x[i + 1:] > x[i]).sum()) for i in range(size))


def test_moving_median_and_trend_across_blocks(spark):
    rng = random.Random(6)
    hours = {"long": 400, "tied": 90, "one": 1, "flat": 20}
    rows = [(i, s, START + dt.timedelta(hours=rng.randint(0, h)), 1.5 if s == "flat" else float(rng.randint(0, 30)) + (h == 400) * rng.random(), "extra")
            for i, (s, h) in enumerate((s, h) for s, h in hours.items() for _ in range(h))]
    frame = spark.createDataFrame(rows, "id long, series string, t timestamp, v double, other string")
    by = defaultdict(list)
    for r in rows:
        by[r[1]].append(r)
    day = 24 * 3_600_000_000
    found = {r["id"]: (r["n"], r["median"]) for r in moving_median(frame, "series", "t", "v", day, block=50).collect()}
    for i, s, t, _, _ in rows:
        own = [v for _, _, u, v, _ in by[s] if dt.timedelta(0) <= t - u < dt.timedelta(1)]
        assert found[i] == (len(own), median(own))
    for r in time_trend(frame, "series", "t", "v", block=30).collect():
        pairs = [(a, b) for a in by[r["series"]] for b in by[r["series"]] if a[2] < b[2]]
        rising, falling = sum(a[3] < b[3] for a, b in pairs), sum(a[3] > b[3] for a, b in pairs)
        assert (r["n"], r["rising"], r["falling"]) == (len(by[r["series"]]), rising, falling)
        assert (r["tau"] is None) == (r["series"] in ("one", "flat"))


def test_exact_products_are_rounded_once(spark):
    rng = np.random.default_rng(7)
    x = rng.standard_normal((300, 3)) * 10.0 ** rng.integers(-12, 12, (300, 3))
    x[0], x[1] = (1e200, 1e-300, 5e-324), (1e200, 3.0, 0.0)
    x = np.vstack([x, [[1e16, 1.0, 0.0], [-1e16, 1.0, 0.0]]])
    small = np.array([[5e-324, 0.5], [0.1, -0.2], [-0.1, 0.2]])
    rows = [(name, i, v.tolist()) for name, m in (("wide", x), ("small", small), ("zero", np.zeros((2, 2)))) for i, v in enumerate(m)]
    frame = spark.createDataFrame(rows, "matrix string, row_id long, vec array<double>")
    found = [{(r["matrix"], r["i"], r["j"]): r["value"] for r in exact_gram(f).collect()} for f in (frame.repartition(7), frame.orderBy(F.desc("row_id")).coalesce(1))]
    assert found[0] == found[1]
    for name, m in (("wide", x), ("small", small), ("zero", np.zeros((2, 2)))):
        for i in range(m.shape[1]):
            for j in range(m.shape[1]):
                exact = sum((Fraction(a) * Fraction(b) for a, b in zip(m[:, i].tolist(), m[:, j].tolist())), Fraction(0))
                try:
                    expected = float(exact)
                except OverflowError:
                    expected = float("inf") if exact > 0 else float("-inf")
                assert found[0][name, i, j] == expected, (name, i, j)


def test_singular_values_and_directions(spark):
    rng = np.random.default_rng(8)
    made = {"flat": rng.standard_normal((500, 20)), "thin": rng.standard_normal((2, 6)), "rank1": np.outer(np.arange(1.0, 40), [1.0, 2, 3]),
            "steep": rng.standard_normal((90, 4)) * [1e6, 1, 1e4, 1e5], "zero": np.zeros((3, 3))}
    rows = [(name, i, v.tolist()) for name, m in made.items() for i, v in enumerate(m)]
    found = defaultdict(dict)
    for r in M.truncated_svd(spark.createDataFrame(rows, "matrix string, row_id long, vec array<double>").repartition(6)).collect():
        found[r["matrix"]][r["i"]] = (r["sigma"], np.array(r["vec"]))
    assert "zero" not in found
    for name, own in found.items():
        a = made[name]
        sigma = np.linalg.svd(a, compute_uv=False)[:5]
        assert np.allclose([own[i][0] for i in range(len(own))], sigma[sigma > 0.001 * sigma[0]], rtol=1e-9)
        v = np.array([own[i][1] for i in range(len(own))])
        assert np.allclose(v @ v.T, np.eye(len(v)), atol=1e-9)
        assert all(np.linalg.norm(a.T @ (a @ d) - s * s * d) <= 1e-9 * sigma[0] ** 2 for s, d in own.values())


def test_groups_may_have_a_column_n(spark):
    values = spark.createDataFrame([(1, 2.0), (1, 4.0), (2, 5.0)], "n int, v double")
    assert sorted(map(tuple, grouped_median(values, ["n"], "v", count="size").collect())) == [(1, 2, 3.0), (2, 1, 5.0)]
    assert sorted(map(tuple, grouped_quantiles(values, ["n"], "v", [0.5], count="size").collect())) == [(1, 2, 0.5, 3.0), (2, 1, 0.5, 5.0)]
    with pytest.raises(ValueError, match="count="):
        grouped_median(values, ["n"], "v")


def made_readings(spark, folder: Path, rows: list[tuple]) -> str:
    schema = "reading_id long, series string, value double, taken_at timestamp, arrived_at timestamp"
    spark.createDataFrame([(i, s, v, START + dt.timedelta(hours=h), START) for i, (s, h, v) in enumerate(rows)], schema).write.parquet(f"{folder}/readings.parquet")
    return str(folder)


def test_correlation_ignores_hours_that_are_not_shared(spark, tmp_path):
    rows = [(s, h, v * f) for h, v in enumerate((1.0, 2.0, 3.0, 5.0)) for s, f in (("a", 1), ("b", -2))] + [("a", 9, 1.7e308), ("b", 10, -1.7e308)]
    found = series_correlation(spark, made_readings(spark, tmp_path, rows)).collect()
    assert [(r["series_a"], r["series_b"], r["n"]) for r in found] == [("a", "b", 4)] and abs(found[0]["r"] + 1) < 1e-9


def test_hourly_matrix_reads_back(spark, tmp_path):
    folder = made_readings(spark, tmp_path / "lake", [("b", 1, 0.1), ("a", 3, 2.0), ("a", 3, 3.0), ("b", 5, 1e-300), ("a ", 5, None), (None, 6, 1.0)])
    rows = readings_to_matrix_text(spark, folder, str(tmp_path / "out")).orderBy("row_id").collect()
    assert [r["vec"] for r in rows] == [[2.5, 0.1], [2.5, 0.1], [2.5, 1e-300]] and [r["row_id"] for r in rows] == [0, 1, 2]
    assert [r["vec"] for r in read_matrix(spark, str(tmp_path / "out/matrix")).orderBy("row_id").collect()] == [r["vec"] for r in rows]
    names = [json.loads(line) for f in Path(tmp_path, "out/columns").glob("part-*") for line in f.read_text().splitlines()]
    assert [n["series"] for n in names] == ["a", "b"]


def test_many_matrices_meet_their_products_in_one_pass(spark, monkeypatch):
    rng = np.random.default_rng(9)
    made = {f"m{k}": rng.standard_normal((30 + k, 3 + k)) for k in range(6)}
    frame = spark.createDataFrame([(name, i, v.tolist()) for name, m in made.items() for i, v in enumerate(m)], "matrix string, row_id long, vec array<double>")
    monkeypatch.setattr(M, "BROADCAST_CELLS", 50)
    monkeypatch.setattr(M, "PART_CELLS", 40)
    found = M.aata(frame.repartition(4), power=2).collect()
    assert len(found) == sum(map(len, made.values()))
    for r in found:
        a = made[r["matrix"]]
        assert np.allclose(r["vec"], a[r["row_id"]] @ np.linalg.matrix_power(a.T @ a, 2))
