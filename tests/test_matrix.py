"""Matrix operators on the small matrix fixtures, cross-checked with NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from rankwise.operators import matrix as M

FIXTURES = {
    "M1": [[1, 2, 3], [4, 5, 6]],
    "M2": [[1, 2], [3, 4], [5, 6]],
    "M3": [[1, -1], [0, 0], [1, -1]],
    "M4": [[2]],
}


def rows(spark, name, matrix, parts=4):
    data = [(name, i, [float(x) for x in r]) for i, r in enumerate(matrix)]
    return spark.createDataFrame(data, "matrix STRING, row_id BIGINT, vec ARRAY<DOUBLE>").repartition(parts)


@pytest.mark.parametrize("name", sorted(FIXTURES))
def test_gram_and_aata(spark, name):
    a = np.array(FIXTURES[name], dtype=float)
    df = rows(spark, name, FIXTURES[name])
    g = np.zeros((a.shape[1], a.shape[1]))
    for r in M.gram_matrix(df).collect():
        g[r["i"], r["j"]] = r["value"]
    assert np.array_equal(g, a.T @ a)
    out = {r["row_id"]: r["vec"] for r in M.aata(df).collect()}
    assert np.array_equal(np.array([out[i] for i in range(len(a))]), a @ a.T @ a)


def test_outer_products_sum_to_gram(spark):
    df = rows(spark, "M2", FIXTURES["M2"])
    summed = {(r["i"], r["j"]): r["value"] for r in M.matrix_sum(M.row_outer(df, ["matrix"]), ["matrix"]).collect()}
    gram = {(r["i"], r["j"]): r["value"] for r in M.gram_matrix(df).collect()}
    assert summed == gram


def test_shape_and_validity(spark):
    # Made-up rows: one matrix is ragged, one has a null cell.
    data = [("ragged", 0, [1.0, 2.0]), ("ragged", 1, [3.0]), ("holes", 0, [1.0, None]), ("ok", 0, [1.0, 2.0])]
    df = spark.createDataFrame(data, "matrix STRING, row_id BIGINT, vec ARRAY<DOUBLE>")
    shape = {r["matrix"]: r for r in M.matrix_shape(df).collect()}
    assert shape["ragged"]["min_width"] == 1 and shape["ragged"]["max_width"] == 2
    assert shape["holes"]["n_null_cells"] == 1
    assert [r["matrix"] for r in M.matrix_dims(df).collect()] == ["ok"]
    with pytest.raises(ValueError):
        M.width_of(df.filter("matrix = 'ragged'"))


def test_top_singular_value_and_vector(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(size=(40, 5)) @ np.diag([5, 2, 1, 0.5, 0.1])
    df = rows(spark, "r", a.tolist())
    cells = M.gram_matrix(df)
    sigma = M.top_singular_value(cells).first()["sigma"]
    assert sigma == pytest.approx(np.linalg.svd(a, compute_uv=False)[0], rel=1e-9)
    v = np.array([r["value"] for r in sorted(M.top_singular_vector(cells).collect(), key=lambda r: r["j"])])
    ref = np.linalg.svd(a)[2][0]
    ref = ref if ref[np.argmax(np.abs(ref))] > 0 else -ref
    assert np.allclose(v, ref, atol=1e-8)


def test_covariance_matches_numpy(spark):
    rng = np.random.default_rng(2)
    a = 1e6 + rng.normal(size=(30, 4))
    got = {(r["i"], r["j"]): r["value"] for r in M.covariance(rows(spark, "c", a.tolist())).collect()}
    ref = np.cov(a, rowvar=False)
    for (i, j), v in got.items():
        assert v == pytest.approx(ref[i, j], rel=1e-9, abs=1e-9)


def test_many_wide_matrices_exceed_no_limit(spark):
    """Seventeen one-row matrices, 1,000 wide: more cells of AᵀA than one broadcast holds."""
    data = spark.range(17).selectExpr("concat('w', id) AS matrix", "id AS row_id", "transform(sequence(1, 1000), x -> double(x % 7 + id)) AS vec")
    out = {r["row_id"]: r["vec"] for r in M.aata(data.repartition(5)).collect()}
    assert len(out) == 17
    for i, vec in out.items():
        a = np.arange(1, 1001) % 7 + float(i)
        assert np.allclose(vec, a * (a @ a))


def test_gram_adds_partials_of_many_partitions(spark):
    a = np.random.default_rng(5).normal(size=(300, 3))
    data = rows(spark, "p", a.tolist()).repartition(60)
    plan = M.gram_rows(data)
    assert "collect_list" not in plan._jdf.queryExecution().toString()
    got = {r["i"]: r["row"] for r in plan.collect()}
    assert np.allclose([got[i] for i in range(3)], a.T @ a)
