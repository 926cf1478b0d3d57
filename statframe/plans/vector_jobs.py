"""Jobs over dense vectors delivered as (vector_id, i, v) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.operators import vectors as vec
from statframe.session import scratch_path
from statframe.sources.tables import read_table
from statframe.sources.text import read_lines, write_lines

# Copies of the vector placed side by side by vector_to_matrix.
TILE_REPEAT = 3


class VectorError(ValueError):
    """A requested vector is missing or not dense."""


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vectors")


def vector_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: rows, positions, length and its defects, and whether it is dense."""
    return vec.vector_report(_vectors(spark, data_dir))


VECTOR_VALIDATE_SQL = """
WITH per_pos AS (
  SELECT vector_id, i, count(*) AS copies, any_value(v) AS v FROM vectors GROUP BY vector_id, i),
agg AS (
  SELECT vector_id, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS positions,
         max(i) + 1 AS length, count(*) FILTER (WHERE i >= 0) AS nonneg,
         CAST(count(*) FILTER (WHERE i < 0) AS BIGINT) AS negative,
         CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_values,
         CAST(count(*) FILTER (WHERE isnan(v)) AS BIGINT) AS nan_values
  FROM per_pos GROUP BY vector_id)
SELECT vector_id, rows, positions, length,
       CAST(greatest(0, length - nonneg) AS BIGINT) AS missing, negative, null_values, nan_values,
       (greatest(0, length - nonneg) = 0 AND negative = 0 AND null_values = 0) AS valid
FROM agg
"""

VALID_VECTORS_CTE = """
per_pos AS (SELECT vector_id, i, any_value(v) AS v FROM vectors GROUP BY vector_id, i),
ok AS (SELECT vector_id, max(i) + 1 AS n FROM per_pos GROUP BY vector_id
       HAVING min(i) >= 0 AND count(*) = max(i) + 1 AND count(*) FILTER (WHERE v IS NULL) = 0),
vv AS (SELECT p.vector_id, p.i, p.v, ok.n FROM per_pos p JOIN ok USING (vector_id))"""


def encode_vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid vector as one line '<vector_id>,<v0> <v1> ...'."""
    return vec.encode_lines(vec.valid_vectors(_vectors(spark, data_dir)), "vector_id")


def parse_vector_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the encoded lines as text, read them back and parse them to rows.

    Lines that do not parse are written to the run's quarantine.  Doubles are
    printed with their shortest round-trip digits, so parsing gives back
    bit-identical values, NaN and negative zero included.
    """
    out = out_dir or scratch_path(spark, "vector_lines")
    lines = encode_vector_lines(spark, data_dir).select(F.col("line").alias("value"))
    write_lines(lines, f"{out}/text")
    rows, bad = vec.parse_lines(read_lines(spark, f"{out}/text"), "vector_id")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return rows


VALID_VECTOR_ROWS_SQL = f"""
WITH {VALID_VECTORS_CTE}
SELECT vector_id, i, v FROM vv
"""


def vector_to_matrix(spark: SparkSession, data_dir: str, orientation: str = "column",
                     repeat: int = TILE_REPEAT) -> DataFrame:
    """Every valid vector as an n x repeat matrix of copies (or its transpose).

    Tiling is an explode of a literal sequence, so no join is needed.
    """
    rows = vec.valid_vectors(_vectors(spark, data_dir))
    copies = F.sequence(F.lit(0).cast("bigint"), F.lit(repeat - 1).cast("bigint"))
    tiled = rows.select("vector_id", "i", "v", F.explode(copies).alias("t"))
    if orientation == "row":
        return tiled.select("vector_id", F.col("t").alias("i"), F.col("i").alias("j"), "v")
    return tiled.select("vector_id", "i", F.col("t").alias("j"), "v")


VECTOR_TO_MATRIX_SQL = f"""
WITH {VALID_VECTORS_CTE}
SELECT vector_id, i, CAST(t.range AS BIGINT) AS j, v FROM vv, range(3) t
"""


def outer_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A[i, j] = u[i] + u[j] for every valid vector u."""
    rows = vec.valid_vectors(_vectors(spark, data_dir))
    return vec.outer_pairs(rows, rows, "sum", key="vector_id")


OUTER_SUM_JOB_SQL = f"""
WITH {VALID_VECTORS_CTE}
SELECT a.vector_id, a.i, b.i AS j, a.v + b.v AS v FROM vv a JOIN vv b USING (vector_id)
"""


def outer_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """B[i, j] = u[i] * u[j] for every valid vector u."""
    rows = vec.valid_vectors(_vectors(spark, data_dir))
    return vec.outer_pairs(rows, rows, "product", key="vector_id")


OUTER_PRODUCT_JOB_SQL = f"""
WITH {VALID_VECTORS_CTE}
SELECT a.vector_id, a.i, b.i AS j, a.v * b.v AS v FROM vv a JOIN vv b USING (vector_id)
"""


def _pair(spark: SparkSession, data_dir: str, u_id: int | None, w_id: int | None):
    vectors = _vectors(spark, data_dir)
    if u_id is None or w_id is None:
        ids = (vec.vector_report(vectors).filter("valid").select("vector_id")
               .orderBy("vector_id").limit(2).collect())
        if not ids:
            raise VectorError("no valid vector exists")
        free = [row.vector_id for row in ids if row.vector_id not in (u_id, w_id)]
        u_id = free.pop(0) if u_id is None else u_id
        w_id = (free[0] if free else u_id) if w_id is None else w_id
    chosen = vectors.filter(F.col("vector_id").isin(u_id, w_id))
    report = {r.vector_id: r for r in vec.vector_report(chosen).collect()}
    for name, vid in (("u", u_id), ("w", w_id)):
        if vid not in report:
            raise VectorError(f"vector {name} = {vid} does not exist")
        if not report[vid].valid:
            raise VectorError(f"vector {name} = {vid} is not dense")
    rows = vec.distinct_positions(chosen)
    return rows.filter(F.col("vector_id") == u_id), rows.filter(F.col("vector_id") == w_id)


def outer_sum_pair(spark: SparkSession, data_dir: str, u_id: int | None = None,
                   w_id: int | None = None) -> DataFrame:
    """A[i, j] = u[i] + w[j] for two chosen vectors (default: the two smallest valid ids)."""
    u, w = _pair(spark, data_dir, u_id, w_id)
    return vec.outer_pairs(u, w, "sum")


def outer_product_pair(spark: SparkSession, data_dir: str, u_id: int | None = None,
                       w_id: int | None = None) -> DataFrame:
    """B[i, j] = u[i] * w[j] for two chosen vectors (default: the two smallest valid ids)."""
    u, w = _pair(spark, data_dir, u_id, w_id)
    return vec.outer_pairs(u, w, "product")
