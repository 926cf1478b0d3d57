"""Block products, least squares and principal components against NumPy on random shapes."""

import os
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from statframe.operators import matrix as mx
from statframe.operators.factors import row_factors
from statframe.plans import matrix_jobs, model_jobs
from statframe.sources.tables import SCHEMAS
from tests.conftest import write_table

TS = datetime(2026, 1, 1)


def write_matrices(spark, folder, matrices):
    rows = [(mid, i, [None if v is None else float(v) for v in row], TS)
            for mid, matrix in matrices.items() for i, row in enumerate(matrix)]
    write_table(spark, folder, "matrix_rows", rows, SCHEMAS["matrix_rows"])


@pytest.mark.parametrize("m,k,n", [(1, 1, 1), (3, 9, 2), (5, 1, 7), (13, 17, 11)])
def test_blocks_multiply_like_numpy(spark, monkeypatch, m, k, n):
    monkeypatch.setattr(mx, "BLOCK", 4)
    monkeypatch.setattr(mx, "BLOCKS_SUMMED", 2)
    rng = np.random.default_rng(m)
    a, b = rng.normal(size=(m, k)), rng.normal(size=(k, n))

    def cells(x):
        return spark.createDataFrame([(8, i, j, float(x[i, j])) for i, j in np.ndindex(x.shape)],
                                     "matrix_id bigint, i bigint, j bigint, v double")

    found = {(r.i, r.j): r.v for r in mx.multiply(cells(a), cells(b)).collect()}
    assert found == {at: pytest.approx(v, rel=1e-12, abs=1e-12) for at, v in np.ndenumerate(a @ b)}


def test_no_join_makes_a_row_per_multiplication(spark, sf001):
    """A join row holds whole blocks, so there are far fewer of them than cells."""
    plan = matrix_jobs.matrix_gram(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapGroupsInPandas" in plan and "of_a" in plan


def test_linear_models_equal_numpy(spark, scratch, monkeypatch):
    rng = np.random.default_rng(1)
    matrices = {k: rng.normal(size=shape) * 10.0 ** rng.integers(-3, 4, shape[1])
                for k, shape in enumerate([(3, 2), (50, 7), (900, 5), (33, 32), (400, 3)])}
    matrices[10] = np.column_stack([matrices[1][:, 0], 2 * matrices[1][:, 0], matrices[1][:, 1]])
    matrices |= {11: np.ones((3, 4)), 12: np.ones((4, 1)), 13: [[1, 2], [3, None]],
                 14: [[1, 2], [3, float("inf")]], 15: [[1, 2], [3]], 16: np.zeros((5, 3))}
    write_matrices(spark, scratch, matrices)
    found = model_jobs.linear_model_fit(spark, scratch, f"{scratch}/out").toPandas()
    assert sorted(found["matrix_id"].unique()) == [0, 1, 2, 3, 4]
    for mid, rows in found.groupby("matrix_id"):
        x, y = matrices[mid][:, :-1], matrices[mid][:, -1]
        beta = np.linalg.lstsq(x, y, rcond=None)[0]
        rows = rows.sort_values("j")
        assert rows["j"].tolist() == list(range(x.shape[1])) and (rows["m"] == len(x)).all()
        assert np.allclose(rows["beta"], beta, rtol=1e-8, atol=1e-12 * np.abs(beta).max())
        sigma = np.sqrt(((y - x @ beta) ** 2).sum() / (len(x) - x.shape[1]))
        assert np.allclose(rows["sigma"], sigma, rtol=1e-7)
    unfitted = {r.matrix_id: r.reason for r in spark.read.parquet(f"{scratch}/out/unfitted").collect()}
    assert unfitted == {
        10: "dependent_columns", 11: "too_few_rows", 12: "too_few_columns",
        13: "null_or_infinite_values", 14: "null_or_infinite_values", 15: "ragged_rows",
        16: "dependent_columns"}


@pytest.mark.parametrize("centred", [False, True])
def test_factors_do_not_depend_on_blocks(spark, centred):
    x = np.random.default_rng(5).normal(size=(203, 4)) + 1e6
    rows = spark.createDataFrame([(1, i, row.tolist(), 203, 4) for i, row in enumerate(x)],
                                 "matrix_id long, i long, values array<double>, m long, n long")
    inner = x - x.mean(axis=0) if centred else x
    for cells in (1, 100, 10_000):
        row = row_factors(rows, centred, block_cells=cells, fan_in=3).first()
        r = np.array(row.factor).reshape(-1, 4)
        assert row["count"] == 203
        assert np.allclose(r.T @ r, inner.T @ inner, rtol=1e-9, atol=1e-6)


def test_components_are_eigenvectors(spark, scratch):
    rng = np.random.default_rng(2)
    matrices = {1: rng.normal(size=(60, 5)) * [5, 3, 3, 1, 1e-7] + 1e7, 2: rng.normal(size=(3, 8)),
                3: np.full((7, 3), 0.1), 4: np.ones((1, 3)), 5: np.vstack([np.eye(4), -np.eye(4)]),
                6: [[1.0], [4.0]], 7: [[1, None], [2, 3]]}
    write_matrices(spark, scratch, matrices)
    found = model_jobs.principal_components(spark, scratch).toPandas()
    assert sorted(found["matrix_id"].unique()) == [1, 2, 5, 6]
    for mid, rows in found.groupby("matrix_id"):
        c = np.atleast_2d(np.cov(np.asarray(matrices[mid]), rowvar=False))
        total = np.trace(c)
        rows = rows.sort_values(["component", "j"])
        w = rows["loading"].to_numpy().reshape(-1, len(c))
        variances = rows.groupby("component")["variance"].first()
        assert variances.index.tolist() == list(range(1, len(w) + 1))
        assert variances.is_monotonic_decreasing and abs(variances.sum() / total - 1) < 1e-6
        assert np.abs(c @ w.T - w.T * variances.to_numpy()).max() <= 1e-8 * total
        assert np.allclose(w @ w.T, np.eye(len(w)), atol=1e-9)
        assert (w[np.arange(len(w)), np.abs(w).argmax(axis=1)] > 0).all() or mid == 5
        assert np.allclose(rows["share"], rows["variance"] / total)


def assert_sparse_fit(x, y, beta, penalty):
    """No small change of any coefficient makes the fit better."""
    left = x.T @ (y - x @ beta)
    assert penalty == pytest.approx(0.1 * np.abs(x.T @ y).max(), rel=1e-9)
    used = beta != 0
    assert np.all(np.abs(left[used] - penalty * np.sign(beta[used])) <= 1e-6 * penalty)
    assert np.all(np.abs(left[~used]) <= (1 + 1e-6) * penalty)


def test_sparse_models_are_optimal(spark, scratch):
    rng = np.random.default_rng(3)
    matrices = {k: rng.normal(size=shape) * 10.0 ** rng.integers(-2, 3, shape[1])
                for k, shape in enumerate([(3, 2), (50, 7), (900, 5), (12, 60), (1, 4), (200, 64)])}
    few = rng.normal(size=(300, 20))
    matrices[6] = np.column_stack([few, few[:, 3] * 5 - few[:, 11] * 4])
    # Equal columns, nearly equal ones, and one without any value.
    matrices[7] = few[:, [0, 0, 1, 1, 2, 5]] + np.eye(1, 6, 3) * few[:, [9]] * 1e-3
    matrices[8] = np.column_stack([few[:, 0], np.zeros(300), few[:, 1]])
    matrices |= {9: np.zeros((4, 3)), 10: np.ones((4, 1)), 11: [[1, 2], [3, None]], 12: [[1, 2], [3]]}
    write_matrices(spark, scratch, matrices)
    found = model_jobs.sparse_model_fit(spark, scratch).toPandas()
    assert sorted(found["matrix_id"].unique()) == list(range(10))
    for mid, rows in found.groupby("matrix_id"):
        x, y = matrices[mid][:, :-1], matrices[mid][:, -1]
        rows = rows.sort_values("j")
        assert rows["j"].tolist() == list(range(x.shape[1]))
        assert_sparse_fit(x, y, rows["beta"].to_numpy(), rows["penalty"].iloc[0])
    of_few = found[(found["matrix_id"] == 6) & (found["beta"] != 0)]
    assert {3, 11} <= set(of_few["j"]) and len(of_few) < 8


def test_jobs_run_on_odd_tables(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if os.path.isdir(odd):
        assert model_jobs.linear_model_fit(spark, odd).filter(F.isnan("beta")).count() == 0
        assert model_jobs.principal_components(spark, odd).filter("variance <= 0").count() == 0
        assert model_jobs.sparse_model_fit(spark, odd).filter("isnan(beta)").count() == 0
