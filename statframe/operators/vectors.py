"""Dense vectors stored as (vector_id, i, v) rows.

A vector is valid when, after collapsing repeated rows, its positions are
exactly 0..n-1 and no value is null (NaN counts as a value).  Validation is
a two-level aggregate - per position, then per vector - so a long vector is
spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.functions.formatting import WRITTEN_DOUBLE, format_double_udf

# Entries of a vector that are paired in one go, and cells that a task makes on average.
PIECE = 500
CELLS_PER_TASK = 1_000_000


def per_position(vectors: DataFrame) -> DataFrame:
    """One row per (vector_id, i) with its value and number of copies.

    Repeated positions are identical copies; the report and the distinct
    rows share this aggregate, so the vectors are shuffled once.
    """
    return vectors.groupBy("vector_id", "i").agg(
        F.count(F.lit(1)).alias("copies"), F.first("v").alias("v"))


def distinct_positions(vectors: DataFrame) -> DataFrame:
    """Repeated (vector_id, i) rows are identical copies: keep one of each."""
    return per_position(vectors).select("vector_id", "i", "v")


def vector_report(vectors: DataFrame) -> DataFrame:
    """Per vector: rows, positions, length, missing, negative, null and NaN values, valid."""
    per_pos = per_position(vectors)
    agg = per_pos.groupBy("vector_id").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("positions"),
        (F.max("i") + 1).alias("length"),
        F.count_if(F.col("i") >= 0).alias("nonneg"),
        F.count_if(F.col("i") < 0).alias("negative"),
        F.count_if(F.col("v").isNull()).alias("null_values"),
        F.count_if(F.isnan("v")).alias("nan_values"))
    missing = F.greatest(F.lit(0), F.col("length") - F.col("nonneg")).cast("bigint")
    out = agg.select("vector_id", "rows", "positions", "length", missing.alias("missing"),
                     "negative", "null_values", "nan_values")
    valid = (F.col("missing") == 0) & (F.col("negative") == 0) & (F.col("null_values") == 0)
    return out.withColumn("valid", valid)


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vector_id, i, v, n) of valid vectors only, one per position."""
    report = vector_report(vectors).filter("valid").select("vector_id", F.col("length").alias("n"))
    return distinct_positions(vectors).join(report, "vector_id")


def _pieces(v: DataFrame, key: str | None, name: str) -> DataFrame:
    """The vector cut into arrays of at most ``PIECE`` entries: key, <name>_piece, <name>."""
    piece = F.floor(F.col("i") / PIECE).alias(f"{name}_piece")
    return v.groupBy(*([key] if key else []), piece).agg(
        F.collect_list(F.struct("i", "v")).alias(name))


def outer_pairs(u: DataFrame, w: DataFrame, op: str, key: str | None = None) -> DataFrame:
    """A[i, j] = u[i] (+ or *) w[j]; with ``key`` the pairs stay within each key.

    Only pieces of the vectors are joined.  Each pair of pieces stands for at most
    ``PIECE`` squared cells.  The pairs are dealt to tasks before the cells are made,
    so a long vector's output is spread however small its input is.
    """
    keys = [key] if key else []
    a, b = _pieces(u, key, "u"), _pieces(w, key, "w")
    pairs = a.join(b, key) if key else a.crossJoin(b)
    # The number of tasks follows the output: from its input Spark would choose one.
    n_cells = pairs.agg(F.sum(F.size("u").cast("bigint") * F.size("w"))).first()[0] or 0
    dealt = pairs.repartition(1 + n_cells // CELLS_PER_TASK, *keys, "u_piece", "w_piece")
    cells = dealt.select(*keys, "w", F.explode("u").alias("a")).select(
        *keys, "a", F.explode("w").alias("b"))
    value = F.col("a.v") + F.col("b.v") if op == "sum" else F.col("a.v") * F.col("b.v")
    return cells.select(*keys, F.col("a.i").alias("i"), F.col("b.i").alias("j"), value.alias("v"))


def encode_lines(rows: DataFrame, key: str, pos: str = "i", value: str = "v") -> DataFrame:
    """One line '<key>,<v0> <v1> ...' per key, values in position order.

    Values are printed per cell before grouping, so the formatting work is
    spread evenly; only the finished strings of one line meet in one row.
    """
    printed = rows.select(key, pos, format_double_udf(F.col(value)).alias("s"))
    grouped = printed.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(pos, "s"))).alias("p"))
    text = F.array_join(F.transform("p", lambda e: e["s"]), " ")
    return grouped.select(key, F.concat(F.col(key).cast("string"), F.lit(","), text).alias("line"))


def parse_lines(lines: DataFrame, key: str = "vector_id") -> tuple[DataFrame, DataFrame]:
    """Parse '<id>,<v0> <v1> ...' lines into (key, i, v) rows.

    Returns (rows, quarantine): a line whose id is not an integer or whose
    values are not all numbers goes to the quarantine whole.
    """
    comma = F.instr("value", ",")
    head = F.when(comma > 0, F.substring_index("value", ",", 1))
    tail = F.when(comma > 0, F.expr("substring(value, instr(value, ',') + 1)"))
    parsed = lines.select(
        "value", F.when(head.rlike("^-?[0-9]+$"), head.try_cast("bigint")).alias("id"),
        F.split(tail, " ", -1).alias("tokens"))
    parsed = parsed.withColumn("nums", F.transform(
        "tokens", lambda t: F.when(t.rlike(WRITTEN_DOUBLE), t.try_cast("double"))))
    ok = (F.col("id").isNotNull() & F.col("tokens").isNotNull()
          & F.forall("nums", lambda x: x.isNotNull()))
    good = parsed.filter(ok)
    rows = good.select(F.col("id").alias(key), F.posexplode("nums").alias("i", "v"))
    rows = rows.select(key, F.col("i").cast("bigint").alias("i"), "v")
    bad = parsed.filter(~F.coalesce(ok, F.lit(False))).select("value")
    return rows, bad


def vector_to_matrix(v: DataFrame, orient: str = "column", repeat: int = 1) -> DataFrame:
    """Lift (i, v) to a column (n x repeat) or row (repeat x n) matrix of copies.

    The copies come from exploding a literal sequence: no join.
    """
    copies = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(repeat - 1).cast("bigint")))
    tiled = v.select("i", "v", copies.alias("t"))
    if orient == "row":
        return tiled.select(F.col("t").alias("i"), F.col("i").alias("j"), "v")
    return tiled.select("i", F.col("t").alias("j"), "v")
