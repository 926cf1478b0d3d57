"""Scoring a column with the floored polynomial target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.functions.density import polynomial_density


def score_density(df: DataFrame, x_col: str = "x") -> DataFrame:
    """``df`` with a ``density`` column: (2 - x)^2 (x^3 + 1)^3 on [0, 2], 1e-8 elsewhere."""
    return df.withColumn("density", polynomial_density(F.col(x_col)))
