"""Orthogonal factors of tall matrices, from row blocks merged in a tree.

The triangular factor R of a matrix X has R^T R = X^T X, yet it is found without
squaring X, so small differences between large numbers survive.  Each block of
rows gives a factor of its own; stacked factors are factored again, a few at a
time, until one is left.  A task thus holds a bounded number of rows however tall
the matrix is, and moves n x n numbers per block for n columns.

A centred factor is that of X less its column means.  Blocks are centred on their
own means, and the differences between these enter as rows when blocks merge.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements in one block of rows; a block has at least twice as many rows as columns.
BLOCK_CELLS = 1_000_000
# Factors merged at a time.
FAN_IN = 8
# Turns of a sparse fit over all coefficients, and those after which it may end.
MAX_SWEEPS, SWEEPS_BETWEEN_CHECKS = 100_000, 10

_SCHEMA = "matrix_id long, part long, count long, mean array<double>, factor array<double>"


def _row(part: pd.DataFrame, at: int, count: int, mean: np.ndarray, rows: np.ndarray) -> pd.DataFrame:
    factor = np.linalg.qr(rows, mode="r")
    return pd.DataFrame({"matrix_id": part["matrix_id"].iloc[:1], "part": at, "count": count,
                         "mean": [mean], "factor": [factor.ravel()]})


def row_factors(rows: DataFrame, centred: bool = False, block_cells: int = BLOCK_CELLS,
                fan_in: int = FAN_IN) -> DataFrame:
    """Per matrix its number of rows ``count``, column ``mean`` and triangular ``factor``.

    ``rows`` holds dense, finite matrices as (matrix_id, i, values, m, n).  The
    factor is an array in row order, of n columns and at most n rows.  Means are 0
    unless ``centred``.
    """
    height = F.greatest(F.col("n") * 2, F.floor(F.lit(block_cells) / F.col("n")))
    blocks = rows.select("matrix_id", "values", F.floor(F.col("i") / height).alias("part"))
    most = rows.agg(F.max(F.ceil(F.col("m") / height))).first()[0] or 1

    def first(block: pd.DataFrame) -> pd.DataFrame:
        x = np.vstack(block["values"])
        # Measured from the first row, equal values have no deviation at all.
        start = x[0] if centred else np.zeros(x.shape[1])
        mean = start + (x - start).mean(axis=0) if centred else start
        return _row(block, block["part"].iloc[0], len(x), mean, x - mean)

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        count, means = parts["count"].to_numpy(), np.vstack(parts["mean"])
        mean = means[0] + count @ (means - means[0]) / count.sum()
        between = np.sqrt(count)[:, None] * (means - mean)
        stacked = [f.reshape(-1, means.shape[1]) for f in parts["factor"]]
        return _row(parts, parts["part"].iloc[0] // fan_in, count.sum(), mean,
                    np.vstack([*stacked, between] if centred else stacked))

    factors = blocks.groupBy("matrix_id", "part").applyInPandas(first, _SCHEMA)
    while most > 1:
        factors = factors.groupBy("matrix_id", F.floor(F.col("part") / fan_in)).applyInPandas(
            merge, _SCHEMA)
        most = -(-most // fan_in)
    return factors.drop("part")


def fit_factor(factor: np.ndarray, n: int, rows: int,
               least_ratio: float) -> tuple[np.ndarray, float] | None:
    """Least-squares coefficients of the last column on the others, and the residual deviation.

    None if the other columns depend on each other: their smallest singular value
    is at most ``least_ratio`` times the largest.
    """
    r = factor.reshape(-1, n)
    x, y = r[:n - 1, :n - 1], r[:n - 1, n - 1]
    singular = np.linalg.svd(x, compute_uv=False)
    if not singular[-1] > least_ratio * singular[0]:
        return None
    return np.linalg.solve(x, y), abs(r[n - 1, n - 1]) / np.sqrt(rows - n + 1)


def factor_components(factor: np.ndarray, n: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Variances in falling order and unit directions (rows) of a centred factor.

    The entry of greatest magnitude in each direction is positive, the first of
    them if several are equal up to rounding.
    """
    _, singular, directions = np.linalg.svd(factor.reshape(-1, n), full_matrices=False)
    size = np.abs(directions)
    largest = (size >= size.max(axis=1, keepdims=True) * (1 - 1e-9)).argmax(axis=1)
    signs = np.sign(directions[np.arange(len(directions)), largest])
    return singular ** 2 / (rows - 1), directions * signs[:, None]


def fit_sparse(factor: np.ndarray, n: int, penalty_share: float,
               tolerance: float = 1e-8) -> tuple[np.ndarray, float]:
    """Coefficients of the last column on the others, most of them 0, and their penalty.

    They minimise half the squared residuals plus the penalty times the sum of their
    magnitudes.  The penalty is a share of the least one that makes all of them 0.
    One coefficient after another is set to its best value; once the signs settle,
    those that aren't 0 are solved for together, which ends the search.
    """
    r = factor.reshape(-1, n)
    x, y = r[:, :n - 1], r[:, n - 1]
    gram = x.T @ x
    beta, pull = np.zeros(n - 1), x.T @ y
    penalty = penalty_share * np.abs(pull).max()
    moving = np.flatnonzero(gram.diagonal() > 0)
    for sweep in range(MAX_SWEEPS if penalty else 0):
        for j in moving:
            alone = pull[j] + gram[j, j] * beta[j]
            new = np.sign(alone) * max(abs(alone) - penalty, 0.0) / gram[j, j]
            if new != beta[j]:
                pull -= gram[j] * (new - beta[j])
                beta[j] = new
        if sweep % SWEEPS_BETWEEN_CHECKS == 0:
            for found in (_solved_together(x, y, beta, penalty), beta):
                left = x.T @ (y - x @ found)
                error = np.where(found == 0, np.abs(left) - penalty,
                                 np.abs(left - penalty * np.sign(found)))
                if error.max() <= tolerance * penalty:
                    return found, penalty
            # Rounding errors of many small steps are left behind.
            pull = left
    return beta, penalty


def _solved_together(x: np.ndarray, y: np.ndarray, beta: np.ndarray, penalty: float) -> np.ndarray:
    """The best coefficients among those with the signs that ``beta`` has, if they keep them."""
    used = np.flatnonzero(beta)
    q, r = np.linalg.qr(x[:, used])
    if not len(used) or r.shape[0] < len(used) or not np.abs(r.diagonal()).min() > 0:
        return beta
    signs = np.sign(beta[used])
    found = np.zeros_like(beta)
    found[used] = np.linalg.solve(r, q.T @ y - penalty * np.linalg.solve(r.T, signs))
    return found if (np.sign(found[used]) == signs).all() else beta
