"""Linear models and principal components of row-delivered matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.operators import matrix as mx
from statframe.operators.factors import (
    factor_components,
    fit_factor,
    fit_sparse,
    row_factors,
)
from statframe.session import scratch_path
from statframe.sources.staging import staged
from statframe.sources.tables import read_table

# Columns depend on each other if their smallest singular value is at most this share of the largest.
LEAST_SINGULAR_RATIO = 1e-10
# Components with at most this share of the total variance are left out.
LEAST_VARIANCE_SHARE = 1e-9
# Penalty of a sparse model as a share of the least one that leaves no column in it.
PENALTY_SHARE = 0.1


def _checked_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Current rows, and per matrix m, n and what keeps it from being dense and finite, if anything."""
    rows = staged(mx.current_rows(read_table(spark, data_dir, "matrix_rows")), "current-rows")
    odd = F.exists("values", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    shape = rows.groupBy("matrix_id").agg(
        F.count(F.lit(1)).alias("m"), F.min("i").alias("low"), F.max("i").alias("high"),
        F.min(F.size("values")).alias("n"), F.max(F.size("values")).alias("widest"),
        F.count_if(odd).alias("odd"))
    reason = (F.when((F.col("low") != 0) | (F.col("high") + 1 != F.col("m")), "missing_rows")
              .when(F.col("n") != F.col("widest"), "ragged_rows")
              .when(F.col("odd") > 0, "null_or_infinite_values"))
    return rows, staged(shape.select("matrix_id", "m", "n", reason.alias("reason")), "row-shapes")


def linear_model_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each matrix's last column explained by the others, by least squares without intercept.

    One row per explaining column j: beta, and sigma, the deviation of the residuals,
    and m, the number of rows, with it.  Matrices that can't be fitted are written to
    ``out_dir``/unfitted with the reason: missing_rows, ragged_rows,
    null_or_infinite_values, too_few_columns, too_few_rows or dependent_columns.
    """
    rows, shapes = _checked_rows(spark, data_dir)
    shapes = shapes.withColumn("reason", F.coalesce(
        "reason", F.when(F.col("n") < 2, "too_few_columns")
        .when(F.col("m") < F.col("n"), "too_few_rows")))
    sound = shapes.filter("reason IS NULL").drop("reason")
    factors = row_factors(rows.join(sound, "matrix_id"))

    def fit(factor: pd.DataFrame) -> pd.DataFrame:
        row = factor.iloc[0]
        found = fit_factor(row["factor"], len(row["mean"]), row["count"], LEAST_SINGULAR_RATIO)
        beta, sigma = found or (None, np.nan)
        return pd.DataFrame({"matrix_id": [row["matrix_id"]], "beta": [beta], "sigma": [sigma],
                             "m": [row["count"]]})

    fitted = staged(factors.groupBy("matrix_id").applyInPandas(
        fit, "matrix_id long, beta array<double>, sigma double, m long"), "linear-models")
    dependent = fitted.filter("beta IS NULL").select(
        "matrix_id", F.lit("dependent_columns").alias("reason"))
    unfitted = shapes.filter("reason IS NOT NULL").select("matrix_id", "reason").union(dependent)
    out = out_dir or scratch_path(spark, "linear_model_fit")
    unfitted.write.mode("errorifexists").parquet(f"{out}/unfitted")
    found = fitted.select("matrix_id", F.posexplode("beta").alias("j", "beta"), "sigma", "m")
    return found.withColumn("j", F.col("j").cast("bigint"))


def sparse_model_fit(spark: SparkSession, data_dir: str,
                     penalty_share: float = PENALTY_SHARE) -> DataFrame:
    """The few columns that explain each matrix's last column, also with more columns than rows.

    One row per explaining column j: beta, mostly 0, and the penalty on its magnitude.
    Matrices with missing or ragged rows, with values that are null or not finite, or
    with a single column are left out.
    """
    rows, shapes = _checked_rows(spark, data_dir)
    sound = shapes.filter("reason IS NULL AND n >= 2").drop("reason")

    def fit(factor: pd.DataFrame) -> pd.DataFrame:
        row = factor.iloc[0]
        beta, penalty = fit_sparse(row["factor"], len(row["mean"]), penalty_share)
        return pd.DataFrame({"matrix_id": row["matrix_id"], "j": np.arange(len(beta)), "beta": beta,
                             "penalty": penalty})

    return row_factors(rows.join(sound, "matrix_id")).groupBy("matrix_id").applyInPandas(
        fit, "matrix_id long, j long, beta double, penalty double")


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The directions in which each matrix's rows vary most, with their variance and share of it.

    Components are numbered from 1 by falling variance.  Those with next to none are
    left out, and so are matrices whose rows are all equal.
    """
    rows, shapes = _checked_rows(spark, data_dir)
    sound = shapes.filter("reason IS NULL AND m >= 2 AND n >= 1").drop("reason")
    factors = row_factors(rows.join(sound, "matrix_id"), centred=True)

    def components(factor: pd.DataFrame) -> pd.DataFrame:
        row = factor.iloc[0]
        n = len(row["mean"])
        variances, directions = factor_components(row["factor"], n, row["count"])
        total = variances.sum()
        kept = np.flatnonzero(variances > LEAST_VARIANCE_SHARE * total)
        return pd.DataFrame({
            "matrix_id": row["matrix_id"], "component": np.repeat(kept + 1, n).astype(np.int32),
            "j": np.tile(np.arange(n), len(kept)), "variance": np.repeat(variances[kept], n),
            "share": np.repeat(variances[kept] / (total or 1.0), n),
            "loading": directions[kept].ravel()})

    return factors.groupBy("matrix_id").applyInPandas(
        components, "matrix_id long, component int, j long, variance double, share double, "
                    "loading double")
