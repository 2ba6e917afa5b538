"""What the text jobs write: medians, values in quarantine, products in line order."""

from __future__ import annotations

import glob
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from rankwise.operators import matrix
from rankwise.operators.matrix import ridge_weights
from rankwise.plans.text_matrices import aata_wide_text, run_matrix_ingest
from rankwise.plans.text_series import median_text, run_series_ingest


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="rankwise-jobs-")


def written_lines(path: str) -> list[str]:
    lines = []
    for name in sorted(glob.glob(os.path.join(path, "part-*.txt"))):
        with open(name, encoding="utf-8") as file:
            lines += file.read().splitlines()
    return lines


@pytest.mark.parametrize(("text", "n", "median"), [
    ("3\n1\n\n2\r\n", 3, 2.0), ("4\n 0.1\n2\n1e3", 4, 3.0), ("1.7e308\n1.7e308\n", 2, 1.7e308), ("\n", 0, None)])
def test_median_of_a_text_file(spark, text, n, median):
    folder = new_folder()
    with open(f"{folder}/in.txt", "w", encoding="utf-8", newline="") as file:
        file.write(text)
    assert [tuple(r) for r in median_text(spark, f"{folder}/in.txt", f"{folder}/out").collect()] == [(n, median)]
    assert [float(x) for x in written_lines(f"{folder}/out")] == ([] if median is None else [median])


def wide_lines(spark, rows) -> str:
    folder = new_folder()
    spark.createDataFrame(rows, "line_id long, text string").repartition(5).write.parquet(f"{folder}/wide_lines.parquet")
    return folder


def test_product_of_loaded_lines(spark):
    a = np.array([[1, 2, 0.5], [0, 0, 0], [3, -1, 4], [1, 2, 0.5], [7, 0, 1]])
    rows = [(90 - 7 * i, "\t".join(map(str, row)) + " \r") for i, row in enumerate(a[::-1])] + [(75, " \t")]
    folder = wide_lines(spark, rows)
    got = sorted(aata_wide_text(spark, folder, f"{folder}/out").collect())
    assert [r["row_id"] for r in got] == list(range(5))
    assert np.allclose([r["vec"] for r in got], a @ a.T @ a)
    assert np.array_equal([[float(x) for x in line.split(" ")] for line in written_lines(f"{folder}/out")], [r["vec"] for r in got])
    assert aata_wide_text(spark, wide_lines(spark, [(1, "")])).collect() == []


def test_lines_are_sorted_before_they_are_multiplied(spark, monkeypatch):
    written, write = [], DataFrameWriter.text
    monkeypatch.setattr(DataFrameWriter, "text", lambda self, path, **options: (written.append(self._df), write(self, path, **options)))
    aata_wide_text(spark, wide_lines(spark, [(2, "3 4"), (1, "1 2")]))
    plan = written[0]._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.find("MapInArrow") < plan.find("Sort")  # Spark computes what it sorts twice


@pytest.mark.parametrize("broadcast_cells", [100, 0])
def test_products_stand_in_line_order(spark, monkeypatch, broadcast_cells):
    monkeypatch.setattr(matrix, "BROADCAST_CELLS", broadcast_cells)
    monkeypatch.setattr(matrix, "PART_CELLS", 200)
    rng = np.random.default_rng(4)
    a, ids = rng.integers(-9, 9, (400, 3)), rng.permutation(5000)[:400]
    folder = wide_lines(spark, [(int(i), " ".join(map(str, row))) for i, row in zip(ids, a.tolist(), strict=True)])
    got = sorted(aata_wide_text(spark, folder, f"{folder}/out").collect())
    a = a[np.argsort(ids)]
    assert [r["row_id"] for r in got] == list(range(400))
    assert np.array_equal([r["vec"] for r in got], a @ a.T @ a)


@pytest.mark.parametrize("bad", ["5", "1 2 3", "1 x", "1 NaN"])
def test_product_refuses_uneven_or_invalid_lines(spark, bad):
    folder = wide_lines(spark, [(1, "1 2"), (2, bad), (3, "4 5")])
    with pytest.raises(Exception, match="widths|invalid token"):
        aata_wide_text(spark, folder).collect()


def test_ingest_writes_tables_and_what_it_refused(spark, sf0001):
    out = new_folder()
    series, matrices = run_series_ingest(spark, sf0001, f"{out}/s"), run_matrix_ingest(spark, sf0001, f"{out}/m")
    values, refused = spark.read.parquet(series["values"]), spark.read.parquet(series["quarantine"])
    assert values.filter("value IS NULL").isEmpty() and not values.isEmpty()
    assert refused.filter("text IS NULL OR reason IS NULL").isEmpty() and not refused.isEmpty()
    assert values.join(refused, ["file_id", "line_no"]).isEmpty()
    rows, rejected = spark.read.parquet(matrices["rows"]), spark.read.parquet(matrices["rejected"])
    assert {r["reason"] for r in rejected.collect()} <= {"empty", "bad_token", "ragged"}
    assert not rows.isEmpty() and rows.join(rejected, "dataset").isEmpty()


def test_ridge_weights_equal_least_squares(spark):
    rng = np.random.default_rng(3)
    sets = {"tall": rng.normal(size=(400, 6)) * [1, 1e4, 1e-3, 1, 5, 1], "short": rng.normal(size=(2, 5)), "single": np.ones((3, 1))}
    sets["tall"][:, 2] = sets["tall"][:, 0] + 1e-7 * rng.normal(size=400)  # nearly the same column twice
    rows = spark.createDataFrame([(k, x.tolist()) for k, m in sets.items() for x in m], "matrix string, vec array<double>").repartition(9)
    got = {(r["matrix"], r["j"]): r["weight"] for r in ridge_weights(rows, 0.5).collect()}
    assert len(got) == 5 + 4
    for name in ("tall", "short"):
        m, d = sets[name], sets[name].shape[1] - 1
        system = np.vstack([m, np.sqrt(0.5) * np.eye(d, d + 1)])
        expected = np.linalg.lstsq(system[:, :d], system[:, d], rcond=None)[0]
        assert np.allclose([got[name, j] for j in range(d)], expected, rtol=0, atol=1e-8 * np.linalg.norm(expected))
