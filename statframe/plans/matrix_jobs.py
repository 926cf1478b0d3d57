"""Jobs over matrices delivered as cells, as rows, and over the embeddings.

Cell-delivered matrices (matrix_cells) repeat and omit cells; row-delivered
matrices (matrix_rows) reload rows, the latest load winning.  Jobs that need
a whole matrix use only valid ones (see :mod:`statframe.operators.matrix`).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.functions.formatting import format_double_array_udf
from statframe.operators import matrix as mx
from statframe.operators.latest import latest_per_key
from statframe.session import scratch_path
from statframe.sources.loads import merge_load
from statframe.sources.tables import read_table


class ShapeError(ValueError):
    """Matrices whose shapes do not fit the requested operation."""


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_cells")


def matrix_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density, duplicate and bad-value report per cell-delivered matrix."""
    return mx.cell_report(_cells(spark, data_dir))


MATRIX_VALIDATE_SQL = """
WITH per_cell AS (
  SELECT matrix_id, i, j, count(*) AS copies, any_value(v) AS v
  FROM matrix_cells GROUP BY matrix_id, i, j),
agg AS (
  SELECT matrix_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS cells,
         max(i) + 1 AS m, max(j) + 1 AS n,
         count(*) FILTER (WHERE i >= 0 AND j >= 0) AS inside,
         count(*) FILTER (WHERE i < 0 OR j < 0) AS negative,
         count(*) FILTER (WHERE v IS NULL) AS null_cells,
         count(*) FILTER (WHERE isnan(v)) AS nan_cells
  FROM per_cell GROUP BY matrix_id)
SELECT matrix_id, rows, CAST(cells AS BIGINT) AS cells, m, n,
       CAST(greatest(0, greatest(m, 0) * greatest(n, 0) - inside) AS BIGINT) AS missing,
       CAST(negative AS BIGINT) AS negative, CAST(null_cells AS BIGINT) AS null_cells,
       CAST(nan_cells AS BIGINT) AS nan_cells,
       (greatest(0, greatest(m, 0) * greatest(n, 0) - inside) = 0 AND negative = 0
        AND null_cells = 0) AS valid
FROM agg
"""

VALID_CELLS_CTE = """
per_cell AS (
  SELECT matrix_id, i, j, any_value(v) AS v FROM matrix_cells GROUP BY matrix_id, i, j),
shape AS (
  SELECT matrix_id, max(i) + 1 AS m, max(j) + 1 AS n FROM per_cell GROUP BY matrix_id
  HAVING count(*) FILTER (WHERE i < 0 OR j < 0) = 0
     AND count(*) FILTER (WHERE v IS NULL) = 0
     AND count(*) = (max(i) + 1) * (max(j) + 1)),
vc AS (SELECT c.matrix_id, c.i, c.j, c.v, s.m, s.n FROM per_cell c JOIN shape s USING (matrix_id))"""


def matrix_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct cell with row and column swapped; no validation."""
    return mx.transpose(mx.distinct_cells(_cells(spark, data_dir)))


MATRIX_TRANSPOSE_SQL = """
SELECT DISTINCT matrix_id, j AS i, i AS j, v FROM matrix_cells
"""


def _pick_same_shape(report: DataFrame) -> tuple[int, int] | None:
    """The two smallest ids of one shape, over the shape with the smallest first id."""
    valid = report.filter("valid").select("matrix_id", "m", "n")
    first = valid.groupBy("m", "n").agg(F.min("matrix_id").alias("a"))
    second = (valid.join(first, ["m", "n"]).filter(F.col("matrix_id") > F.col("a"))
              .groupBy("m", "n", "a").agg(F.min("matrix_id").alias("b")))
    row = second.orderBy("a", "b").select("a", "b").first()
    return (row.a, row.b) if row else None


def _pick_chain_shape(report: DataFrame) -> tuple[int, int] | None:
    """The smallest A with a distinct B whose row count equals A's column count."""
    valid = report.filter("valid").select("matrix_id", "m", "n")
    a = valid.select(F.col("matrix_id").alias("a"), F.col("n").alias("k"))
    b = valid.select(F.col("matrix_id").alias("b"), F.col("m").alias("k"))
    pairs = a.join(b, "k").filter(F.col("a") != F.col("b")).groupBy("a").agg(F.min("b").alias("b"))
    row = pairs.orderBy("a").first()
    return (row.a, row.b) if row else None


def _partner(report: DataFrame, known: int, fits: str) -> int:
    """The smallest other valid matrix whose shape ``fits`` that of a known one (m0 x n0)."""
    own = report.filter(F.col("matrix_id") == known).first()
    if own is None or not own.valid:
        raise ShapeError(f"matrix {known} does not exist or is not a valid dense matrix")
    others = report.filter("valid").filter(F.col("matrix_id") != known).withColumns(
        {"m0": F.lit(own.m), "n0": F.lit(own.n)})
    row = others.filter(fits).orderBy("matrix_id").first()
    if row is None:
        raise ShapeError(f"no valid matrix has a shape that fits matrix {known}")
    return row.matrix_id


def _shape_of(report_rows: dict, mid: int, name: str) -> tuple[int, int]:
    row = report_rows.get(mid)
    if row is None:
        raise ShapeError(f"matrix {name} = {mid} does not exist")
    if not row.valid:
        raise ShapeError(f"matrix {name} = {mid} is not a valid dense matrix")
    return row.m, row.n


def _two(spark: SparkSession, data_dir: str, a_id: int, b_id: int):
    cells = _cells(spark, data_dir).filter(F.col("matrix_id").isin(a_id, b_id))
    report = {r.matrix_id: r for r in mx.cell_report(cells).collect()}
    return cells, report


def matrix_add(spark: SparkSession, data_dir: str, a_id: int | None = None,
               b_id: int | None = None) -> DataFrame:
    """A + B for two matrices of one shape; raises :class:`ShapeError` otherwise.

    Without ids, the two smallest valid ids of one shape are used.  The id
    filter reaches the Parquet scan, so only the two matrices are read.
    """
    if (a_id is None) != (b_id is None):
        other = _partner(mx.cell_report(_cells(spark, data_dir)),
                         b_id if a_id is None else a_id, "m = m0 AND n = n0")
        a_id, b_id = (other, b_id) if a_id is None else (a_id, other)
    elif a_id is None:
        picked = _pick_same_shape(mx.cell_report(_cells(spark, data_dir)))
        if picked is None:
            raise ShapeError("no two valid matrices share a shape")
        a_id, b_id = picked
    cells, report = _two(spark, data_dir, a_id, b_id)
    sa, sb = _shape_of(report, a_id, "a"), _shape_of(report, b_id, "b")
    if sa != sb:
        raise ShapeError(f"shapes differ: a is {sa[0]}x{sa[1]}, b is {sb[0]}x{sb[1]}")
    distinct = mx.distinct_cells(cells)
    a = distinct.filter(F.col("matrix_id") == a_id).drop("matrix_id")
    b = distinct.filter(F.col("matrix_id") == b_id).drop("matrix_id")
    return mx.add(a, b, ["i", "j"])


def matrix_multiply(spark: SparkSession, data_dir: str, a_id: int | None = None,
                    b_id: int | None = None) -> DataFrame:
    """A B; raises :class:`ShapeError` when A's columns differ from B's rows.

    Without ids, the smallest valid A with a valid partner B of matching
    inner dimension is used.
    """
    if (a_id is None) != (b_id is None):
        other = _partner(mx.cell_report(_cells(spark, data_dir)),
                         b_id if a_id is None else a_id, "n = m0" if a_id is None else "m = n0")
        a_id, b_id = (other, b_id) if a_id is None else (a_id, other)
    elif a_id is None:
        picked = _pick_chain_shape(mx.cell_report(_cells(spark, data_dir)))
        if picked is None:
            raise ShapeError("no two valid matrices have matching inner dimensions")
        a_id, b_id = picked
    cells, report = _two(spark, data_dir, a_id, b_id)
    sa, sb = _shape_of(report, a_id, "a"), _shape_of(report, b_id, "b")
    if sa[1] != sb[0]:
        raise ShapeError(f"inner dimensions differ: a is {sa[0]}x{sa[1]}, b is {sb[0]}x{sb[1]}")
    distinct = mx.distinct_cells(cells)
    a = distinct.filter(F.col("matrix_id") == a_id)
    b = distinct.filter(F.col("matrix_id") == b_id)
    return mx.multiply(a.drop("matrix_id"), b.drop("matrix_id"), key=None)


def _square_cells(spark: SparkSession, data_dir: str, out_dir: str | None, job: str):
    """Valid square matrices' cells; non-square ones are written as shape errors."""
    report = mx.cell_report(_cells(spark, data_dir))
    errors = report.filter(F.col("valid") & (F.col("m") != F.col("n"))).select(
        "matrix_id", "m", "n", F.lit("not_square").alias("error"))
    out = out_dir or scratch_path(spark, job)
    errors.write.mode("overwrite").parquet(f"{out}/shape_errors")
    square = report.filter(F.col("valid") & (F.col("m") == F.col("n"))).select("matrix_id")
    return mx.distinct_cells(_cells(spark, data_dir)).join(square, "matrix_id")


def matrix_symmetrize(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """M + M^T for every valid square matrix; non-square ones are reported."""
    cells = _square_cells(spark, data_dir, out_dir, "matrix_symmetrize")
    return mx.add(cells, mx.transpose(cells), mx.MATRIX_KEYS)


def matrix_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """M^T M for every valid cell-delivered matrix."""
    cells = mx.valid_cells(_cells(spark, data_dir)).select("matrix_id", "i", "j", "v")
    return mx.gram(cells)


MATRIX_GRAM_SQL = f"""
WITH {VALID_CELLS_CTE}
SELECT a.matrix_id, a.j AS i, b.j AS j, sum(a.v * b.v) AS v
FROM vc a JOIN vc b ON a.matrix_id = b.matrix_id AND a.i = b.i
GROUP BY a.matrix_id, a.j, b.j
"""


def matrix_square(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """M M for every valid square matrix; non-square ones are reported."""
    cells = _square_cells(spark, data_dir, out_dir, "matrix_square")
    return mx.multiply(cells, cells)


MATRIX_SQUARE_SQL = f"""
WITH {VALID_CELLS_CTE}
SELECT a.matrix_id, a.i, b.j, sum(a.v * b.v) AS v
FROM vc a JOIN vc b ON a.matrix_id = b.matrix_id AND a.j = b.i
WHERE a.m = a.n
GROUP BY a.matrix_id, a.i, b.j
"""

MATRIX_SYMMETRIZE_SQL = f"""
WITH {VALID_CELLS_CTE}
SELECT a.matrix_id, a.i, a.j, a.v + b.v AS v
FROM vc a JOIN vc b ON a.matrix_id = b.matrix_id AND a.i = b.j AND a.j = b.i
WHERE a.m = a.n
"""


def column_means_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every column of every valid cell-delivered matrix."""
    return mx.column_means(mx.valid_cells(_cells(spark, data_dir)))


COLUMN_MEANS_CELLS_SQL = f"""
WITH {VALID_CELLS_CTE}
SELECT matrix_id, j, avg(v) AS mean FROM vc GROUP BY matrix_id, j
"""


def matrix_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid cell-delivered matrix laid out as one array per row."""
    return mx.cells_to_rows(mx.valid_cells(_cells(spark, data_dir)))


MATRIX_TO_ROWS_SQL = f"""
WITH {VALID_CELLS_CTE}
SELECT matrix_id, i, list(v ORDER BY j) AS values FROM vc GROUP BY matrix_id, i
"""


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_rows")


def current_rows_frame(deliveries: DataFrame) -> DataFrame:
    """Current matrix rows with ``versions`` and ``first_loaded_ts``.

    One hash partitioning on (matrix_id, i) serves both collapsing copies and
    picking the latest load.
    """
    rows = deliveries.repartition("matrix_id", "i").dropDuplicates(
        ["matrix_id", "i", "loaded_ts"])
    cur = latest_per_key(rows, ["matrix_id", "i"], ["loaded_ts"], ["values"],
                            extra=[F.count(F.lit(1)).alias("versions"),
                                   F.min("loaded_ts").alias("first_loaded_ts")])
    return cur.select("matrix_id", "i", "values", "loaded_ts", "versions", "first_loaded_ts")


def matrix_rows_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge row deliveries into the current table keyed by (matrix_id, i).

    Earlier loads into ``out_dir`` are kept.  Loading the same rows again, in
    any order or batching, gives the same table.
    """
    out = out_dir or scratch_path(spark, "matrix_rows_current")
    return merge_load(_rows(spark, data_dir), out, current_rows_frame)


CURRENT_ROWS_CTE = """
cur AS (
  SELECT matrix_id, i, values FROM (
    SELECT *, row_number() OVER (PARTITION BY matrix_id, i ORDER BY loaded_ts DESC) AS rn
    FROM matrix_rows) WHERE rn = 1)"""

VALID_ROWS_CTE = CURRENT_ROWS_CTE + """,
shape AS (
  SELECT matrix_id, count(*) AS m, min(len(values)) AS n FROM cur GROUP BY matrix_id
  HAVING min(i) = 0 AND count(*) = max(i) + 1 AND min(len(values)) = max(len(values))
     AND min(len(values)) >= 1
     AND count(*) FILTER (WHERE list_count(values) < len(values)) = 0),
vcells AS (
  SELECT c.matrix_id, c.i, s.m, s.n, unnest(generate_series(0, s.n - 1)) AS j,
         unnest(c.values) AS v
  FROM cur c JOIN shape s USING (matrix_id))"""

MATRIX_ROWS_UPSERT_SQL = """
SELECT matrix_id, i, values, loaded_ts, CAST(versions AS BIGINT) AS versions, first_loaded_ts
FROM (SELECT *, row_number() OVER (PARTITION BY matrix_id, i ORDER BY loaded_ts DESC) AS rn,
             count(DISTINCT loaded_ts) OVER (PARTITION BY matrix_id, i) AS versions,
             min(loaded_ts) OVER (PARTITION BY matrix_id, i) AS first_loaded_ts
      FROM matrix_rows) WHERE rn = 1
"""


def matrix_from_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cell per element of each current row array; no other validation."""
    return mx.rows_to_cells(mx.current_rows(_rows(spark, data_dir)))


MATRIX_FROM_ROWS_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT matrix_id, i, CAST(unnest(generate_series(0, len(values) - 1)) AS BIGINT) AS j,
       unnest(values) AS v
FROM cur
"""


def _valid_row_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.rows_to_cells(mx.valid_rows(mx.current_rows(_rows(spark, data_dir))))


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every column of every valid row-delivered matrix."""
    return mx.column_means(_valid_row_cells(spark, data_dir))


COLUMN_MEANS_SQL = f"""
WITH {VALID_ROWS_CTE}
SELECT matrix_id, CAST(j AS BIGINT) AS j, avg(v) AS mean FROM vcells GROUP BY matrix_id, j
"""


def column_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid row-delivered matrix with each column's mean subtracted."""
    return mx.center(_valid_row_cells(spark, data_dir)).select("matrix_id", "i", "j", "v")


COLUMN_CENTER_SQL = f"""
WITH {VALID_ROWS_CTE},
means AS (SELECT matrix_id, j, avg(v) AS mean FROM vcells GROUP BY matrix_id, j)
SELECT c.matrix_id, c.i, CAST(c.j AS BIGINT) AS j, c.v - m.mean AS v
FROM vcells c JOIN means m ON c.matrix_id = m.matrix_id AND c.j = m.j
"""


def covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample covariance of the columns of every valid row matrix with m >= 2."""
    cells = _valid_row_cells(spark, data_dir).filter(F.col("m") >= 2)
    centered = mx.center(cells)
    g = mx.gram(centered.select("matrix_id", "i", "j", "v"))
    m = cells.groupBy("matrix_id").agg(F.max("m").alias("m"))
    return g.join(m, "matrix_id").select("matrix_id", "i", "j",
                                         (F.col("v") / (F.col("m") - 1)).alias("v"))


COVARIANCE_MATRIX_SQL = f"""
WITH {VALID_ROWS_CTE},
means AS (SELECT matrix_id, j, avg(v) AS mean FROM vcells GROUP BY matrix_id, j),
cen AS (SELECT c.matrix_id, c.i, c.j, c.m, c.v - m.mean AS v
        FROM vcells c JOIN means m ON c.matrix_id = m.matrix_id AND c.j = m.j WHERE c.m >= 2)
SELECT a.matrix_id, CAST(a.j AS BIGINT) AS i, CAST(b.j AS BIGINT) AS j,
       sum(a.v * b.v) / (max(a.m) - 1) AS v
FROM cen a JOIN cen b ON a.matrix_id = b.matrix_id AND a.i = b.i
GROUP BY a.matrix_id, a.j, b.j
"""


def matrix_rows_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every valid row matrix as '<i>,<values>' lines, one folder per matrix.

    The export root is new for every run and the writer refuses an existing
    path.  Returns the lines written, one row per matrix row.
    """
    rows = mx.valid_rows(mx.current_rows(_rows(spark, data_dir)))
    lines = rows.select("matrix_id", "i", F.concat(
        F.col("i").cast("string"), F.lit(","), format_double_array_udf("values")).alias("line"))
    out = out_dir or scratch_path(spark, "matrix_rows_export")
    staged = f"{out}/_lines"
    lines.write.mode("errorifexists").parquet(staged)
    written = spark.read.parquet(staged)
    # Range partitioning on (matrix_id, i) splits a large matrix over several
    # ordered part files in its folder instead of one task.
    (written.repartitionByRange("matrix_id", "i").sortWithinPartitions("matrix_id", "i")
     .select(F.col("line").alias("value"), "matrix_id")
     .write.mode("errorifexists").partitionBy("matrix_id").text(f"{out}/text"))
    return written


def _embedding_rows(spark: SparkSession, data_dir: str):
    emb = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    sized = emb.filter(F.col("embedding").isNotNull()).withColumn("d", F.size("embedding"))
    mode = sized.groupBy("d").count().orderBy(F.col("count").desc(), F.col("d")).first()
    if mode is None:
        return sized.limit(0), 0
    return sized.filter(F.col("d") == mode.d), int(mode.d)


def embedding_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """G = E^T E over embeddings of the most common length.

    Each task multiplies its block of rows with NumPy (one d x d partial per
    task) and the partials are summed by a grouped aggregate: the shuffle
    carries d^2 values per task whatever the number of rows.  A null
    element contributes nothing to its sums; NaN and infinities do.
    """
    rows, d = _embedding_rows(spark, data_dir)
    if d == 0:
        return spark.createDataFrame([], "i bigint, j bigint, v double")

    def partial(batches):
        acc = np.zeros((d, d))
        for pdf in batches:
            if len(pdf):
                block = np.stack(pdf["embedding"].to_numpy()).astype(np.float64)
                acc += block.T @ block
        ii, jj = np.meshgrid(np.arange(d), np.arange(d), indexing="ij")
        yield pd.DataFrame({"i": ii.ravel(), "j": jj.ravel(), "v": acc.ravel()})

    whole = F.transform("embedding", lambda x: F.coalesce(x, F.lit(0.0).cast("float")))
    parts = rows.select(whole.alias("embedding")).mapInPandas(partial, "i bigint, j bigint, v double")
    return parts.groupBy("i", "j").agg(F.sum("v").alias("v"))


EMBEDDING_DIM_CTE = """
sized AS (SELECT vec_id, embedding, len(embedding) AS d FROM embeddings WHERE embedding IS NOT NULL),
mode AS (SELECT d FROM sized GROUP BY d ORDER BY count(*) DESC, d LIMIT 1),
cells AS (SELECT vec_id, unnest(generate_series(0, s.d - 1)) AS j,
                 CAST(unnest(embedding) AS DOUBLE) AS v
          FROM sized s JOIN mode USING (d))"""

EMBEDDING_GRAM_SQL = f"""
WITH {EMBEDDING_DIM_CTE}
SELECT CAST(a.j AS BIGINT) AS i, CAST(b.j AS BIGINT) AS j, sum(a.v * b.v) AS v
FROM cells a JOIN cells b ON a.vec_id = b.vec_id GROUP BY a.j, b.j
"""


def embedding_column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each embedding position over embeddings of the most common length."""
    rows, d = _embedding_rows(spark, data_dir)
    cells = rows.select(F.posexplode("embedding").alias("j", "v"))
    return cells.groupBy(F.col("j").cast("bigint").alias("j")).agg(
        F.avg(F.col("v").cast("double")).alias("mean"))


EMBEDDING_COLUMN_MEANS_SQL = f"""
WITH {EMBEDDING_DIM_CTE}
SELECT CAST(j AS BIGINT) AS j, avg(v) AS mean FROM cells GROUP BY j
"""


def matrix_rows_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity report per row-delivered matrix, over its current rows.

    deliveries counts all delivered rows; rows the current ones; m is
    max i + 1 and missing the row indices in 0..m-1 without a current row;
    n_min and n_max the shortest and longest arrays; null_rows the rows with
    a null element; nan_values the NaN elements; valid follows the rule the
    row-matrix jobs use.
    """
    raw = _rows(spark, data_dir)
    deliveries = raw.groupBy("matrix_id").agg(F.count(F.lit(1)).alias("deliveries"))
    cur = mx.current_rows(raw)
    stats = cur.groupBy("matrix_id").agg(
        F.count(F.lit(1)).alias("rows"), (F.max("i") + 1).alias("m"),
        F.count_if(F.col("i") >= 0).alias("nonneg"), F.min("i").alias("lo"),
        F.min(F.size("values")).cast("bigint").alias("n_min"),
        F.max(F.size("values")).cast("bigint").alias("n_max"),
        F.count_if(F.exists("values", lambda x: x.isNull())).alias("null_rows"),
        F.sum(F.size(F.filter("values", lambda x: F.isnan(x)))).cast("bigint").alias("nan_values"))
    valid = mx.row_report(cur).select("matrix_id", "valid")
    missing = F.greatest(F.lit(0), F.col("m") - F.col("nonneg")).cast("bigint")
    return (stats.join(deliveries, "matrix_id").join(valid, "matrix_id")
            .select("matrix_id", "deliveries", "rows", "m", missing.alias("missing"), "n_min",
                    "n_max", "null_rows", "nan_values", "valid"))


MATRIX_ROWS_VALIDATE_SQL = f"""
WITH {CURRENT_ROWS_CTE},
stats AS (
  SELECT matrix_id, CAST(count(*) AS BIGINT) AS rows, max(i) + 1 AS m,
         count(*) FILTER (WHERE i >= 0) AS nonneg, min(i) AS lo,
         CAST(min(len(values)) AS BIGINT) AS n_min, CAST(max(len(values)) AS BIGINT) AS n_max,
         CAST(count(*) FILTER (WHERE list_count(values) < len(values)) AS BIGINT) AS null_rows,
         CAST(sum(len(list_filter(values, lambda x: isnan(x)))) AS BIGINT) AS nan_values
  FROM cur GROUP BY matrix_id),
d AS (SELECT matrix_id, CAST(count(*) AS BIGINT) AS deliveries FROM matrix_rows GROUP BY matrix_id)
SELECT s.matrix_id, d.deliveries, s.rows, s.m, CAST(greatest(0, s.m - s.nonneg) AS BIGINT) AS missing,
       s.n_min, s.n_max, s.null_rows, s.nan_values,
       (s.lo = 0 AND s.rows = s.m AND s.n_min = s.n_max AND s.n_min >= 1 AND s.null_rows = 0) AS valid
FROM stats s JOIN d USING (matrix_id)
"""
