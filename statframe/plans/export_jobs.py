"""Coefficient-vector export: build each spec's vector and write it per block.

A spec describes a vector of length p = n_col_blocks * block_width whose
first n_nonzero entries equal ``value`` and whose others are 0.0.  The
export writes the whole vector once per block as '<block_id>,<c0> ... ',
one block per task and one text file per block.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statframe.functions.formatting import format_double_udf
from statframe.session import scratch_path
from statframe.sources.files import folder_names
from statframe.sources.staging import staged
from statframe.sources.tables import read_table

# Positions generated per task when a coefficient vector is expanded.
POSITION_CHUNK = 1_000_000


def _specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "coef_specs")


def _length() -> Column:
    return (F.col("n_col_blocks").cast("bigint") * F.col("block_width").cast("bigint"))


def coefficient_table(spark: SparkSession, data_dir: str, chunk: int = POSITION_CHUNK) -> DataFrame:
    """Each spec's coefficient vector as (spec_id, i, v) rows.

    Positions are generated in chunks of ``chunk``: the chunk rows are
    spread over as many partitions as there are chunks, and each task
    expands its chunks, so a very long vector is built by many tasks.
    """
    specs = _specs(spark, data_dir).filter(F.col("value").isNotNull() & (_length() > 0))
    specs = specs.select("spec_id", "value", "n_nonzero", _length().alias("p"))
    n_chunks = F.ceil(F.col("p") / F.lit(chunk)).cast("bigint")
    chunks = specs.select("spec_id", "value", "n_nonzero", "p",
                          F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks - 1)).alias("c"))
    total = chunks.count()
    if total == 0:
        return spark.createDataFrame([], "spec_id bigint, i bigint, v double")
    spread = chunks.repartition(int(total), "spec_id", "c")
    start = F.col("c") * F.lit(chunk)
    stop = F.least(F.col("p"), start + F.lit(chunk)) - 1
    rows = spread.select("spec_id", "value", "n_nonzero", F.explode(F.sequence(start, stop)).alias("i"))
    v = F.when(F.col("i") < F.col("n_nonzero"), F.col("value")).otherwise(F.lit(0.0))
    return rows.select("spec_id", "i", v.alias("v"))


COEFFICIENT_TABLE_SQL = """
SELECT spec_id, CAST(r.range AS BIGINT) AS i,
       CASE WHEN r.range < n_nonzero THEN value ELSE 0.0 END::DOUBLE AS v
FROM coef_specs, range(CAST(n_col_blocks AS BIGINT) * block_width) r
WHERE value IS NOT NULL
"""


def _blocks(specs: DataFrame) -> DataFrame:
    """One row per block of every spec, with the spec's columns, each in a partition of its own.

    Blocks are numbered over all specs, and the number is the partition.  Only the
    specs themselves, one small row each, pass through one task to be numbered.
    """
    first = F.sum("n_blocks").over(Window.orderBy("spec_id")) - F.col("n_blocks")
    numbered = staged(specs.withColumn("first", first), "export-specs")
    total = numbered.agg(F.sum("n_blocks")).first()[0] or 0
    blocks = numbered.select("*", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.col("n_blocks").cast("bigint") - 1)).alias("block_id"))
    number = (F.col("first") + F.col("block_id")).cast("int")
    return blocks.repartitionById(max(1, int(total)), number).drop("first")


def block_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block ids 0..n_blocks-1 of every spec with n_blocks >= 1, one block per task."""
    specs = _specs(spark, data_dir).filter("n_blocks >= 1").select("spec_id", "n_blocks")
    return _blocks(specs).select("spec_id", "block_id")


BLOCK_INDEX_SQL = """
SELECT spec_id, CAST(r.range AS BIGINT) AS block_id FROM coef_specs, range(n_blocks) r
WHERE n_blocks >= 1
"""


def _existing_folders(spark: SparkSession, root: str) -> DataFrame:
    """The output paths that have a folder under ``root`` already."""
    names = [(unquote(name.partition("=")[2]),) for name in folder_names(spark, root, "output_path=*")]
    return spark.createDataFrame(names, "output_path string")


def _export(spark: SparkSession, data_dir: str, root: str) -> tuple[DataFrame, str]:
    """Write all folders in one job; return the specs written and the folder of the run's reports."""
    run = f"{root}/_runs/{uuid.uuid4().hex[:12]}"
    reason = (F.when(F.col("value").isNull(), "no_value").when(F.col("n_blocks") < 1, "no_blocks"))
    specs = _specs(spark, data_dir).withColumn("reason", reason)
    specs.filter("reason IS NOT NULL").select("spec_id", "reason").write.parquet(f"{run}/quarantine")
    valid = specs.filter("reason IS NULL")
    owners = valid.groupBy("output_path").agg(F.min("spec_id").alias("owner"))
    taken = _existing_folders(spark, root).withColumn("taken", F.lit(True))
    refusal = (F.when(F.col("spec_id") != F.col("owner"), "shared_path")
               .when(F.col("taken"), "path_exists"))
    judged = staged(valid.join(owners, "output_path").join(taken, "output_path", "left")
                    .withColumn("reason", refusal), "export-judged")
    judged.filter("reason IS NOT NULL").select("spec_id", "output_path", "reason").write.parquet(
        f"{run}/refused")
    written = judged.filter("reason IS NULL").select("spec_id", "output_path", "n_blocks", "value",
                                                     "n_nonzero", _length().alias("p"))
    # The vector holds only the value and 0.0, so the value is printed once for all places.
    printed = _blocks(written.withColumn("value", format_double_udf("value")))
    n_nonzero = F.greatest(F.least("n_nonzero", "p"), F.lit(0)).cast("int")
    body = F.array_join(F.concat(F.array_repeat("value", n_nonzero), F.array_repeat(
        F.lit("0.0"), F.greatest("p", F.lit(0)).cast("int") - n_nonzero)), " ")
    line = F.concat(F.col("block_id").cast("string"), F.lit(","), body)
    printed.select(line.alias("value"), "output_path").write.mode("append").partitionBy(
        "output_path").text(root)
    return written.select("spec_id", "output_path", "p"), run


def _read_lines(spark: SparkSession, root: str, written: DataFrame) -> DataFrame:
    """The lines found in the folders of the written specs: spec_id, p and value."""
    if written.isEmpty():
        return spark.createDataFrame([], "spec_id bigint, p bigint, value string")
    lines = spark.read.schema("value string, output_path string").text(root)
    return lines.join(written, "output_path").select("spec_id", "p", "value")


def coefficient_export(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write every valid spec's blocks as text; return the written lines.

    Valid specs have a non-null value and n_blocks >= 1.  Each output_path is a
    folder of its own under ``out_root`` (by default a fresh folder under the
    checkpoint root), written as a partition named ``output_path=...``.  All
    folders are written by one job, in which each block is one task and one file.

    When valid specs share an output_path only the smallest spec_id writes; the
    others, like specs whose folder exists, are refused.  The run's reports lie
    in ``out_root``/_runs: ``refused`` and, for invalid specs, ``quarantine``.
    """
    root = out_root or scratch_path(spark, "coefficient_export")
    written, _ = _export(spark, data_dir, root)
    block_id = F.substring_index("value", ",", 1).cast("bigint")
    return _read_lines(spark, root, written).select("spec_id", block_id.alias("block_id"),
                                                    F.col("value").alias("line"))


def read_coefficient_lines(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Export the specs, read the folders back and parse each line into values.

    Each folder is read as text with one string column; every line
    '<block_id>,<v0> <v1> ...' becomes one row per value.  Lines that do not
    parse, or whose length differs from the spec's, are written to the run's
    ``malformed`` report.  Output: spec_id, block_id, i, v.
    """
    root = out_root or scratch_path(spark, "coefficient_export")
    written, run = _export(spark, data_dir, root)
    comma = F.instr("value", ",")
    nums = F.transform(F.split(F.expr("substring(value, instr(value, ',') + 1)"), " ", -1),
                       lambda t: t.try_cast("double"))
    lines = _read_lines(spark, root, written).select(
        "spec_id", "p", "value",
        F.when(comma > 0, F.substring_index("value", ",", 1)).try_cast("bigint").alias("block_id"),
        F.when(comma > 0, nums).alias("nums"))
    ok = (F.col("block_id").isNotNull() & F.col("nums").isNotNull()
          & F.forall("nums", lambda x: x.isNotNull()) & (F.size("nums") == F.col("p")))
    lines.filter(~F.coalesce(ok, F.lit(False))).select("spec_id", "value").write.parquet(
        f"{run}/malformed")
    out = lines.filter(ok).select("spec_id", "block_id", F.posexplode("nums").alias("i", "v"))
    return out.select("spec_id", "block_id", F.col("i").cast("bigint").alias("i"), "v")
