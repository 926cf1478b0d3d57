"""Coefficient vectors, block ids and the per-block text export."""

import glob
import os
from datetime import datetime

from pyspark.sql import functions as F

from statframe.plans import export_jobs
from statframe.sources.tables import SCHEMAS
from tests.conftest import write_table
from tests.oracle import assert_same

T0 = datetime(2026, 1, 1)


def _specs_dir(spark, folder):
    rows = [
        # The classic export: 4 blocks of 5 x 1000 values, the first 10 equal to 2.0.
        (1, 5, 1000, 10, 2.0, 4, 200, 1.0, "hdfs://nn.invalid/sim/one", T0),
        # Shares a path with spec 1: refused, the smaller id writes.
        (2, 1, 3, 1, 1.0, 1, 1, 1.0, "hdfs://nn.invalid/sim/one", T0),
        # A null value and a spec without blocks give no lines.
        (3, 1, 3, 1, None, 2, 1, 1.0, "hdfs://nn.invalid/sim/three", T0),
        (4, 1, 3, 1, 1.0, 0, 1, 1.0, "hdfs://nn.invalid/sim/four", T0),
        # More non-zero entries than positions, and values printed the JVM way.
        (5, 1, 3, 9, -0.5, 2, 1, 1.0, "hdfs://nn.invalid/sim/f %ive=5", T0),
        (6, 2, 2, 1, 1e-8, 1, 1, 1.0, "hdfs://nn.invalid/sim/six", T0),
    ]
    write_table(spark, folder, "coef_specs", rows, SCHEMAS["coef_specs"])
    return folder


def test_coefficient_table(spark, scratch):
    data = _specs_dir(spark, scratch)
    rows = export_jobs.coefficient_table(spark, data)
    per = {r.spec_id: (r.n, r.nz) for r in rows.groupBy("spec_id").agg(
        F.count("*").alias("n"), F.count_if(F.col("v") != 0).alias("nz")).collect()}
    assert per == {1: (5000, 10), 2: (3, 1), 4: (3, 1), 5: (3, 3), 6: (4, 1)}


def test_block_index_one_task_per_block(spark, scratch):
    data = _specs_dir(spark, scratch)
    blocks = export_jobs.block_index(spark, data)
    got = sorted((r.spec_id, r.block_id) for r in blocks.collect())
    assert got == [(1, b) for b in range(4)] + [(2, 0), (3, 0), (3, 1), (5, 0), (5, 1), (6, 0)]
    sizes = blocks.rdd.glom().map(len).collect()
    assert sorted(sizes, reverse=True)[:len(got)] == [1] * len(got)


def test_export_writes_each_block_byte_for_byte(spark, scratch):
    data = _specs_dir(spark, scratch)
    root = os.path.join(scratch, "export")
    lines = {(r.spec_id, r.block_id): r.line
             for r in export_jobs.coefficient_export(spark, data, root).collect()}
    assert {k[0] for k in lines} == {1, 5, 6}
    body = " ".join(["2.0"] * 10 + ["0.0"] * 4990)
    for b in range(4):
        assert lines[(1, b)] == f"{b},{body}"
    assert lines[(5, 1)] == "1,-0.5 -0.5 -0.5"
    assert lines[(6, 0)] == "0,1.0E-8 0.0 0.0 0.0"
    files = sorted(glob.glob(os.path.join(root, "output_path=*one", "part-*")))
    assert len(files) == 4
    assert [os.path.getsize(f) for f in files] == [20002] * 4
    contents = sorted(open(f, encoding="utf-8").read() for f in files)
    assert contents == sorted(f"{b},{body}\n" for b in range(4))
    again = export_jobs.coefficient_export(spark, data, root)
    assert again.count() == 0
    reports = {name: {(r.spec_id, r.reason) for r in spark.read.parquet(
        f"{root}/_runs/*/{name}").collect()} for name in ("refused", "quarantine")}
    assert reports["quarantine"] == {(3, "no_value"), (4, "no_blocks")}
    assert reports["refused"] == {(2, "shared_path")} | {(k, "path_exists") for k in (1, 5, 6)}


def test_any_number_of_specs_in_one_job(spark, scratch):
    """600 small specs, written as one folder each by one job with a task for each block."""
    rows = [(k, 1, 2, 1, float(k), 1 + k % 2, 1, 1.0, f"hdfs://nn.invalid/many/{k}", T0)
            for k in range(600)]
    write_table(spark, scratch, "coef_specs", rows, SCHEMAS["coef_specs"])
    blocks = export_jobs.block_index(spark, scratch)
    assert blocks.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] == 1
    lines = export_jobs.coefficient_export(spark, scratch, os.path.join(scratch, "many")).collect()
    assert sorted((r.spec_id, r.line) for r in lines) == [
        (k, f"{b},{float(k)} 0.0") for k in range(600) for b in range(1 + k % 2)]


def test_read_back_equals_coefficient_table(spark, scratch):
    data = _specs_dir(spark, scratch)
    back = export_jobs.read_coefficient_lines(spark, data, os.path.join(scratch, "export"))
    table = export_jobs.coefficient_table(spark, data)
    blocks = export_jobs.block_index(spark, data)
    expect = table.join(blocks, "spec_id").filter(F.col("spec_id").isin(1, 5, 6))
    assert sorted(back.collect()) == sorted(expect.select("spec_id", "block_id", "i", "v").collect())


def test_export_sql(spark, sf001):
    assert_same(export_jobs.coefficient_table(spark, sf001), sf001, export_jobs.COEFFICIENT_TABLE_SQL)
    assert_same(export_jobs.block_index(spark, sf001), sf001, export_jobs.BLOCK_INDEX_SQL)


def test_coefficient_table_in_small_chunks(spark, scratch):
    data = _specs_dir(spark, scratch)
    whole = sorted(export_jobs.coefficient_table(spark, data).collect())
    assert sorted(export_jobs.coefficient_table(spark, data, chunk=7).collect()) == whole
