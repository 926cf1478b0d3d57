"""The table operators on small inputs built here, odd rows included."""

import pytest
from pyspark.sql import functions as F

from statframe.operators import export, matrix, vectors
from statframe.operators.density import score_density


def test_block_index_one_block_per_partition(spark):
    blocks = export.block_index(spark, 4)
    assert blocks.rdd.getNumPartitions() == 4
    assert blocks.rdd.glom().map(lambda rows: [r.block_id for r in rows]).collect() == \
        [[0], [1], [2], [3]]


def test_classic_export_pipeline(spark):
    coef = export.coefficient_table(spark, 5, 1000, 10, 2.0)
    assert coef.count() == 5000 and coef.filter("v = 2.0").count() == 10
    vector = coef.agg(F.sort_array(F.collect_list(F.struct("i", "v"))).alias("p")).select(
        F.transform("p", lambda e: e["v"]).alias("beta"))
    rows = export.attach_params(export.block_index(spark, 4), vector)
    lines = sorted(r.value for r in export.encode_vector_lines(rows, "block_id", "beta").collect())
    body = " ".join(["2.0"] * 10 + ["0.0"] * 4990)
    assert lines == [f"{b},{body}" for b in range(4)]
    assert all(len(line) + 1 == 20002 for line in lines)


def test_attach_params_keeps_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "a int")
    params = spark.createDataFrame([(0.5, None)], "lo double, hi double")
    out = export.attach_params(df, params).collect()
    assert [(r.a, r.lo, r.hi) for r in out] == [(1, 0.5, None), (1, 0.5, None), (None, 0.5, None)]


def test_encode_refuses_null_elements(spark):
    df = spark.createDataFrame([(1, [1.0, None])], "id bigint, vec array<double>")
    with pytest.raises(Exception):
        export.encode_vector_lines(df, "id", "vec").collect()


def test_matrix_from_columns_and_arrays(spark):
    df = spark.createDataFrame([(0, -1, -2, -3), (1, 4, 5, 6)], "i bigint, c0 int, c1 int, c2 int")
    cells = matrix.matrix_from_rows(df, "i", ["c0", "c1", "c2"])
    assert sorted((r.i, r.j, r.v) for r in cells.collect()) == [
        (0, 0, -1.0), (0, 1, -2.0), (0, 2, -3.0), (1, 0, 4.0), (1, 1, 5.0), (1, 2, 6.0)]
    arr = spark.createDataFrame([(0, [1.0, None])], "i bigint, values array<double>")
    assert sorted(((r.j, r.v) for r in matrix.matrix_from_rows(arr, array_col="values").collect()),
                  key=lambda t: t[0]) == [(0, 1.0), (1, None)]


def test_vector_to_matrix_orientations(spark):
    v = spark.createDataFrame([(0, 1.0), (1, 2.0)], "i bigint, v double")
    col = sorted((r.i, r.j, r.v) for r in vectors.vector_to_matrix(v, "column", 3).collect())
    row = sorted((r.i, r.j, r.v) for r in vectors.vector_to_matrix(v, "row", 3).collect())
    assert len(col) == 6 and row == sorted((j, i, x) for i, j, x in col)


def test_score_density_operator(spark):
    df = spark.createDataFrame([(0.5,), (None,), (float("nan"),)], "x double")
    got = [r.density for r in score_density(df).collect()]
    assert got[0] == 3.20361328125 and got[1] is None and got[2] == 1e-8


def test_only_written_numbers_are_parsed(spark):
    from statframe.operators.vectors import parse_lines
    lines = ["7,1.0 -2.5 1.0E-8 NaN", " 8 ,1.0", "9,1.0d", "10,2.5f", "11,inf"]
    rows, bad = parse_lines(spark.createDataFrame([(v,) for v in lines], "value string"))
    assert rows.count() == 4
    assert {r.value for r in bad.collect()} == set(lines[1:])
