"""The gamma function's logarithm and its first two derivatives, for NumPy arrays above 0,
and the logarithm of factorials for columns.

Small arguments are raised by a recurrence to where a short series is exact to
rounding.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import mul

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.column import Column

_RAISED_BY = 10


def log_gamma(x: np.ndarray) -> np.ndarray:
    x = np.asarray(x, dtype=np.float64)
    below = sum(np.log(x + k) for k in range(_RAISED_BY))
    z = x + _RAISED_BY
    s = 1 / (z * z)
    series = (1 / 12 - s * (1 / 360 - s * (1 / 1260 - s / 1680))) / z
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + series - below


def digamma(x: np.ndarray) -> np.ndarray:
    x = np.asarray(x, dtype=np.float64)
    below = sum(1 / (x + k) for k in range(_RAISED_BY))
    z = x + _RAISED_BY
    s = 1 / (z * z)
    return np.log(z) - 0.5 / z - s * (1 / 12 - s * (1 / 120 - s * (1 / 252 - s / 240))) - below


def trigamma(x: np.ndarray) -> np.ndarray:
    x = np.asarray(x, dtype=np.float64)
    below = sum(1 / (x + k) ** 2 for k in range(_RAISED_BY))
    z = x + _RAISED_BY
    s = 1 / (z * z)
    return 1 / z + 0.5 * s + s * (1 / 6 - s * (1 / 30 - s * (1 / 42 - s / 30))) / z + below


def log_factorial(n: Column) -> Column:
    """The logarithm of n! for whole numbers of at least 0."""
    raised = reduce(mul, [n + F.lit(float(k)) for k in range(1, _RAISED_BY + 1)])
    z = n + F.lit(_RAISED_BY + 1.0)
    s = 1 / (z * z)
    series = (1 / 12 - s * (1 / 360 - s * (1 / 1260 - s / 1680))) / z
    return (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + series - F.log(raised)
