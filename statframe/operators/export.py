"""Operators behind coefficient exports: blocks, vectors, shared parameters, lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.functions.formatting import format_double_array_udf


def block_index(spark: SparkSession, n: int) -> DataFrame:
    """Block ids 0..n-1, one per partition, so each block is its own task."""
    return spark.range(0, n, 1, max(n, 1)).select(F.col("id").alias("block_id"))


def coefficient_table(spark: SparkSession, n_col_blocks: int, block_width: int, n_nonzero: int,
                      value: float) -> DataFrame:
    """(i, v) for i < n_col_blocks * block_width: ``value`` for i < n_nonzero, else 0.0."""
    p = n_col_blocks * block_width
    return spark.range(0, max(p, 0)).select(
        F.col("id").alias("i"),
        F.when(F.col("id") < n_nonzero, F.lit(float(value))).otherwise(F.lit(0.0)).alias("v"))


def attach_params(df: DataFrame, params: DataFrame) -> DataFrame:
    """Every row of ``df`` with the columns of the one-row ``params`` table.

    The parameters are evaluated once as a scalar subquery and inlined into
    the projection, so ``df`` keeps its partitioning and no join runs.  A
    ``params`` table with more than one row fails when evaluated.
    """
    packed = params.select(F.struct(*params.columns).alias("p")).scalar()
    return df.select("*", *[packed[c].alias(c) for c in params.columns])


def encode_vector_lines(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """'<id>,<v0> <v1> ...' per row of an id column and an array-of-doubles column.

    Values print with the JVM layout and their shortest round-trip digits;
    a null element fails the encoding rather than vanishing from the line.
    """
    has_null = F.exists(vec_col, lambda x: x.isNull())
    text = F.when(~has_null, format_double_array_udf(F.col(vec_col))).otherwise(
        F.raise_error(F.lit("null element in a vector to encode")))
    return df.select(F.concat(F.col(id_col).cast("string"), F.lit(","), text).alias("value"))
