"""Exported text lines against lines built in plain Python from the same tables."""

import os

import pandas as pd
import pytest
import pyarrow.parquet as pq

from statframe.functions.formatting import format_double
from statframe.plans import export_jobs, matrix_jobs, vector_jobs


def _table(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def _rows(data_dir, name):
    """Table rows as dicts; nulls stay None and NaN stays NaN."""
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def _dir(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@FOLDERS
def test_vector_lines_match_python(spark, folder):
    sf001 = _dir(folder)
    values = {}
    for r in _rows(sf001, "vectors"):
        values.setdefault(r["vector_id"], {})[r["i"]] = r["v"]
    want = {}
    for vid, pos in values.items():
        n = max(pos) + 1
        if min(pos) < 0 or len(pos) != n or any(v is None for v in pos.values()):
            continue
        want[vid] = f"{vid}," + " ".join(format_double(pos[i]) for i in range(n))
    got = {r.vector_id: r.line for r in vector_jobs.encode_vector_lines(spark, sf001).collect()}
    assert got == want


@FOLDERS
def test_coefficient_lines_match_python(spark, folder, scratch):
    sf001 = _dir(folder)
    specs = _table(sf001, "coef_specs").sort_values("spec_id")
    valid = specs[specs["value"].notna() & (specs["n_blocks"] >= 1)]
    writers = valid.drop_duplicates("output_path", keep="first")
    want = {}
    for spec in writers.itertuples():
        p = spec.n_col_blocks * spec.block_width
        nz = min(max(spec.n_nonzero, 0), p)
        body = " ".join([format_double(float(spec.value))] * nz + ["0.0"] * (p - nz))
        for b in range(spec.n_blocks):
            want[(spec.spec_id, b)] = f"{b},{body}"
    got = {(r.spec_id, r.block_id): r.line
           for r in export_jobs.coefficient_export(spark, sf001, os.path.join(scratch, "x")).collect()}
    assert got == want


@FOLDERS
def test_row_matrix_lines_match_python(spark, folder):
    sf001 = _dir(folder)
    current = {}
    for r in _rows(sf001, "matrix_rows"):
        key = (r["matrix_id"], r["i"])
        if key not in current or r["loaded_ts"] > current[key]["loaded_ts"]:
            current[key] = r
    by_matrix = {}
    for (mid, i), r in current.items():
        by_matrix.setdefault(mid, {})[i] = r["values"]
    want = {}
    for mid, rows in by_matrix.items():
        sizes = {len(v) for v in rows.values()}
        ok = (min(rows) == 0 and len(rows) == max(rows) + 1 and len(sizes) == 1
              and min(sizes) >= 1 and not any(x is None for v in rows.values() for x in v))
        if ok:
            for i, v in rows.items():
                want[(mid, i)] = f"{i}," + " ".join(format_double(x) for x in v)
    got = {(r.matrix_id, r.i): r.line for r in matrix_jobs.matrix_rows_export(spark, sf001).collect()}
    assert got == want
