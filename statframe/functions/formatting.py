"""Doubles as text, the way the JVM prints them, with the shortest digits.

A value prints with the fewest significant digits that read back to the same
double, and at least one digit after the point.  Magnitudes in [1e-3, 1e7)
print as plain decimals (``2.0``, ``0.001``, ``1234.5``); others print as
``d.dddE<n>`` (``1.0E-8``, ``1.0E23``).  ``NaN``, ``Infinity``, ``-Infinity``
and ``-0.0`` keep their JVM spellings.  Spark's own cast follows the running
JDK, whose older releases sometimes print extra digits, so the encoding is
done here from Python's shortest round-trip representation.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


# Text that ``format_double`` can have written.
WRITTEN_DOUBLE = r"^(NaN|-?Infinity|-?[0-9]+\.[0-9]+(E-?[0-9]+)?)$"


def format_double(x: float) -> str:
    if x != x:
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    mantissa, _, exp = repr(abs(x)).partition("e")
    whole, _, frac = mantissa.partition(".")
    digits = (whole + frac).lstrip("0")
    # Decimal exponent of the first significant digit.
    if whole.strip("0"):
        point = len(whole) - 1
    else:
        point = -(len(frac) - len(frac.lstrip("0")) + 1)
    point += int(exp) if exp else 0
    digits = digits.rstrip("0") or "0"
    ax = abs(x)
    if 1e-3 <= ax < 1e7:
        if point >= 0:
            int_part = digits[:point + 1].ljust(point + 1, "0")
            frac_part = digits[point + 1:] or "0"
        else:
            int_part = "0"
            frac_part = "0" * (-point - 1) + digits
        return f"{sign}{int_part}.{frac_part}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{point}"


@F.pandas_udf(StringType())
def format_double_udf(values: pd.Series) -> pd.Series:
    """Arrow-batched scalar formatter.

    Arrow hands nulls to pandas as NaN, so callers pass non-null values only.
    """
    return values.map(format_double)


@F.pandas_udf(StringType())
def format_double_array_udf(arrays: pd.Series) -> pd.Series:
    """Join an array of doubles with single spaces, each printed as the JVM does."""
    def join(arr):
        if arr is None:
            return None
        return " ".join(map(format_double, arr.tolist()))
    return arrays.map(join)
