"""Matrices as tables: cells (matrix_id, i, j, v) and rows (matrix_id, i, values).

A cell matrix is valid when, after collapsing repeated cells, its cells are
exactly every (i, j) of its m x n shape (m = max i + 1, n = max j + 1) and
no value is null.  A row matrix is valid when its current rows are exactly
i = 0..m-1, all of one length n >= 1, with no null element.

Products cut both matrices into square blocks and join those on the shared index,
so that each number moves once per block of the other matrix, not once per cell.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.operators.latest import latest_per_key

MATRIX_KEYS = ["matrix_id", "i", "j"]
# Rows and columns of a block, and pairs of blocks that one task multiplies and adds up.
BLOCK = 256
BLOCKS_SUMMED = 16


def per_cell(cells: DataFrame) -> DataFrame:
    """One row per (matrix_id, i, j) with its value and number of copies.

    Repeated cells are identical copies.  The report and the distinct cells
    both derive from this one aggregate, so Spark shuffles the cells once and
    reuses the exchange.
    """
    return cells.groupBy(*MATRIX_KEYS).agg(
        F.count(F.lit(1)).alias("copies"), F.first("v").alias("v"))


def distinct_cells(cells: DataFrame) -> DataFrame:
    return per_cell(cells).select(*MATRIX_KEYS, "v")


def cell_report(cells: DataFrame) -> DataFrame:
    """Per matrix: rows, cells, m, n, missing, negative, null and NaN cells, valid."""
    per_cell_rows = per_cell(cells)
    neg = (F.col("i") < 0) | (F.col("j") < 0)
    agg = per_cell_rows.groupBy("matrix_id").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("cells"),
        (F.max("i") + 1).alias("m"), (F.max("j") + 1).alias("n"),
        F.count_if(~neg).alias("inside"),
        F.count_if(neg).alias("negative"),
        F.count_if(F.col("v").isNull()).alias("null_cells"),
        F.count_if(F.isnan("v")).alias("nan_cells"))
    area = F.greatest(F.col("m"), F.lit(0)) * F.greatest(F.col("n"), F.lit(0))
    missing = F.greatest(F.lit(0), area - F.col("inside")).cast("bigint")
    out = agg.select("matrix_id", "rows", "cells", "m", "n", missing.alias("missing"),
                     "negative", "null_cells", "nan_cells")
    valid = (F.col("missing") == 0) & (F.col("negative") == 0) & (F.col("null_cells") == 0)
    return out.withColumn("valid", valid)


def valid_cells(cells: DataFrame) -> DataFrame:
    """Distinct cells of valid matrices, with the shape columns m and n."""
    shapes = cell_report(cells).filter("valid").select("matrix_id", "m", "n")
    return distinct_cells(cells).join(shapes, "matrix_id")


def transpose(cells: DataFrame) -> DataFrame:
    """Swap row and column indices: a projection, no shuffle."""
    return cells.select("matrix_id", F.col("j").alias("i"), F.col("i").alias("j"), "v")


def _blocks(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Square blocks of a dense matrix: block row and column, width, and values in row order."""
    return cells.groupBy(*keys, F.floor(F.col("i") / BLOCK).alias("block_i"),
                         F.floor(F.col("j") / BLOCK).alias("block_j")).agg(
        (F.max("j") - F.min("j") + 1).alias("width"),
        F.sort_array(F.collect_list(F.struct("i", "j", "v")))["v"].alias("values"))


def multiply(a: DataFrame, b: DataFrame, key: str | None = "matrix_id") -> DataFrame:
    """C[i, j] = sum over t of A[i, t] * B[t, j], per ``key`` when given, for dense matrices.

    Blocks that share t are joined and multiplied by NumPy, up to ``BLOCKS_SUMMED``
    of them for one block of C, so a task's memory does not depend on the shapes.
    """
    keys = [key] if key else []
    left = _blocks(a, keys).select(*keys, "block_i", F.col("block_j").alias("t"),
                                   F.col("width").alias("inner"), F.col("values").alias("of_a"))
    right = _blocks(b, keys).select(*keys, F.col("block_i").alias("t"), "block_j", "width",
                                    F.col("values").alias("of_b"))

    def product(pairs: pd.DataFrame) -> pd.DataFrame:
        # Infinite and missing numbers spread as they do in plain sums.
        with np.errstate(all="ignore"):
            c = sum(x.reshape(-1, inner) @ y.reshape(inner, -1) for x, y, inner in zip(
                pairs["of_a"], pairs["of_b"], pairs["inner"]))
        first = pairs.iloc[0]
        i, j = np.indices(c.shape)
        found = {k: first[k] for k in keys} | {
            "i": i.ravel() + first["block_i"] * BLOCK, "j": j.ravel() + first["block_j"] * BLOCK,
            "v": c.ravel()}
        return pd.DataFrame(found)

    schema = ", ".join([f"{k} bigint" for k in keys] + ["i bigint, j bigint, v double"])
    parts = left.join(right, keys + ["t"]).groupBy(
        *keys, "block_i", "block_j", F.floor(F.col("t") / BLOCKS_SUMMED)).applyInPandas(
        product, schema)
    return parts.groupBy(*keys, "i", "j").agg(F.sum("v").alias("v"))


def gram(cells: DataFrame, key: str = "matrix_id") -> DataFrame:
    """G = M^T M per key."""
    own = cells.select(F.col(key).alias("matrix_id"), "i", "j", "v")
    return multiply(transpose(own), own).withColumnRenamed("matrix_id", key)


def add(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Cell-wise sum of two matrices with identical cell sets."""
    return (a.select(*keys, F.col("v").alias("va"))
            .join(b.select(*keys, F.col("v").alias("vb")), keys)
            .select(*keys, (F.col("va") + F.col("vb")).alias("v")))


def current_rows(matrix_rows: DataFrame) -> DataFrame:
    """Per (matrix_id, i) the row with the greatest loaded_ts."""
    return latest_per_key(matrix_rows, ["matrix_id", "i"], ["loaded_ts"], ["values"])


def row_report(rows: DataFrame) -> DataFrame:
    """Per row matrix: m, n and validity of its current rows."""
    agg = rows.groupBy("matrix_id").agg(
        F.count(F.lit(1)).alias("cnt"), F.min("i").alias("lo"), F.max("i").alias("hi"),
        F.min(F.size("values")).alias("n_min"), F.max(F.size("values")).alias("n_max"),
        F.count_if(F.exists("values", lambda x: x.isNull())).alias("with_nulls"))
    valid = ((F.col("lo") == 0) & (F.col("cnt") == F.col("hi") + 1)
             & (F.col("n_min") == F.col("n_max")) & (F.col("n_min") >= 1)
             & (F.col("with_nulls") == 0))
    return agg.select("matrix_id", F.col("cnt").alias("m"), F.col("n_min").alias("n"),
                      valid.alias("valid"))


def valid_rows(rows: DataFrame) -> DataFrame:
    shapes = row_report(rows).filter("valid").select("matrix_id", "m", "n")
    return rows.join(shapes, "matrix_id")


def rows_to_cells(rows: DataFrame) -> DataFrame:
    """One cell per array element; null elements stay null."""
    cols = [c for c in ("m", "n") if c in rows.columns]
    out = rows.select("matrix_id", "i", *cols, F.posexplode("values").alias("j", "v"))
    return out.select("matrix_id", "i", F.col("j").cast("bigint").alias("j"), "v", *cols)


def cells_to_rows(cells: DataFrame) -> DataFrame:
    """Gather each matrix row into an array ordered by column."""
    grouped = cells.groupBy("matrix_id", "i").agg(
        F.sort_array(F.collect_list(F.struct("j", "v"))).alias("p"))
    return grouped.select("matrix_id", "i", F.transform("p", lambda e: e["v"]).alias("values"))


def column_means(cells: DataFrame) -> DataFrame:
    return cells.groupBy("matrix_id", "j").agg(F.avg("v").alias("mean"))


def center(cells: DataFrame) -> DataFrame:
    """Subtract each column's mean; the means are joined back on (matrix_id, j)."""
    means = column_means(cells)
    return (cells.join(means, ["matrix_id", "j"])
            .select("matrix_id", "i", "j", (F.col("v") - F.col("mean")).alias("v"), "m", "n"))


def matrix_from_rows(df: DataFrame, id_col: str = "i", cols: list[str] | None = None,
                     array_col: str | None = None) -> DataFrame:
    """Cells (i, j, v) from numeric columns ``cols`` or one array column.

    Values are widened to double; column order (or array position) gives j.
    """
    if array_col is not None:
        values = F.col(array_col).cast("array<double>")
    else:
        values = F.array(*[F.col(c).cast("double") for c in (cols or [])])
    out = df.select(F.col(id_col).cast("bigint").alias("i"), F.posexplode(values).alias("j", "v"))
    return out.select("i", F.col("j").cast("bigint").alias("j"), "v")
