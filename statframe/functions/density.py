"""Target densities: the floored polynomial and the binomial likelihood.

The polynomial target is f(x) = (2 - x)^2 (x^3 + 1)^3 on [0, 2] (both bounds
inclusive) and the floor 1e-8 elsewhere, NaN and the infinities included.
Powers are written as products so that every engine computes the same bits.
The binomial target x^k (1 - x)^(n - k) on the open interval (0, 1), and 0
elsewhere, is evaluated in log space so that ratios stay exact when the
density itself underflows.  So is that of a mean amount.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Value of the polynomial target outside [0, 2].
FLOOR = 1e-8


def polynomial_density(x: Column) -> Column:
    """Column expression for the floored polynomial; null stays null."""
    two_minus = F.lit(2.0) - x
    cube_plus_one = x * x * x + F.lit(1.0)
    poly = (two_minus * two_minus) * (cube_plus_one * cube_plus_one * cube_plus_one)
    inside = (x >= F.lit(0.0)) & (x <= F.lit(2.0))
    return (F.when(x.isNull(), F.lit(None).cast("double"))
            .when(inside, poly)
            .otherwise(F.lit(FLOOR)))


def polynomial_density_np(x: np.ndarray) -> np.ndarray:
    """NumPy twin of :func:`polynomial_density` (NaN takes the floor)."""
    x = np.asarray(x, dtype=np.float64)
    two_minus = 2.0 - x
    cube_plus_one = x * x * x + 1.0
    with np.errstate(invalid="ignore", over="ignore"):
        poly = (two_minus * two_minus) * (cube_plus_one * cube_plus_one * cube_plus_one)
        inside = (x >= 0.0) & (x <= 2.0)
    return np.where(inside, poly, FLOOR)


def polynomial_log_density_np(x: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(polynomial_density_np(x))


def binomial_log_density_np(x: np.ndarray, n: np.ndarray, k: np.ndarray) -> np.ndarray:
    """log(x^k (1 - x)^(n - k)) on (0, 1); -inf outside it."""
    x = np.asarray(x, dtype=np.float64)
    n = np.asarray(n, dtype=np.float64)
    k = np.asarray(k, dtype=np.float64)
    inside = (x > 0.0) & (x < 1.0)
    safe = np.where(inside, x, 0.5)
    with np.errstate(divide="ignore", invalid="ignore"):
        logp = k * np.log(safe) + (n - k) * np.log1p(-safe)
    return np.where(inside, logp, -np.inf)


def mean_amount_log_density_np(x: np.ndarray, count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Log density of the log of a mean, given exponential amounts by their count and total."""
    return -count * x - total * np.exp(-x)
