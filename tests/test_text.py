"""Line reading, literal matching, line choice and the line-count jobs."""

import os
from datetime import datetime, timedelta

import pytest

from statframe.operators.text import count_containing, filter_contains
from statframe.sources.tables import SCHEMAS
from statframe.sources.text import read_lines, write_lines
from tests.conftest import write_table

# Mixed line endings, an empty line, '%' and '_', a composed umlaut, no final newline.
SAMPLE = "alpha\nbeta\r\nABBA\n\nbob\ra%b_\nä\nlast a"


def test_read_lines_and_needles(spark, scratch):
    path = os.path.join(scratch, "sample.txt")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(SAMPLE)
    lines = read_lines(spark, path)
    assert lines.count() == 8
    needles = {"a": "a", "b": "b", "cap_a": "A", "pct": "%", "empty": "", "zz": "zz"}
    row = count_containing(lines, needles).first()
    got = {k: row[f"lines_with_{k}"] for k in needles}
    assert got == {"a": 4, "b": 3, "cap_a": 1, "pct": 1, "empty": 8, "zz": 0}
    report = count_containing(lines, {"a": "a", "b": "b"}).first().report
    assert report == "Lines with a: 4, Lines with b: 3"


def test_percent_needle_stays_literal(spark):
    lines = spark.createDataFrame([("50%",), ("5_0",), (None,)], "value string")
    row = count_containing(lines, {"p": "%", "u": "_"}).first()
    assert (row.lines_with_p, row.lines_with_u) == (1, 1)
    assert row.report == "Lines with %: 1, Lines with _: 1"


def test_filter_contains_keeps_duplicates_and_nulls_never_match(spark):
    df = spark.createDataFrame([("b",), ("b",), ("B",), (None,), ("abc",)], "value string")
    assert sorted(r.value for r in filter_contains(df, "b").collect()) == ["abc", "b", "b"]


def test_write_lines_refuses_existing_path(spark, scratch):
    df = spark.createDataFrame([("x",), ("",)], "value string")
    out = os.path.join(scratch, "out")
    write_lines(df, out)
    with pytest.raises(Exception):
        write_lines(df, out)
    assert sorted(r.value for r in read_lines(spark, out).collect()) == ["", "x"]


def _odd_lines_dir(spark, folder):
    t0 = datetime(2026, 1, 1)
    rows = [
        # A re-ingested line: the later ingest wins.
        ("f1", 1, "old a", t0, t0),
        ("f1", 1, "new b", t0, t0 + timedelta(hours=1)),
        # A tie on ingest_ts: the greater value in binary order wins, null lowest.
        ("f1", 2, None, t0, t0),
        ("f1", 2, "Zeta", t0, t0),
        ("f1", 2, "alpha", t0, t0),
        # An exact duplicate row and a CRLF line.
        ("f2", 1, "ab\r", t0, t0),
        ("f2", 1, "ab\r", t0, t0),
        # A lost payload that is the latest version of its line.
        ("f2", 2, "a", t0, t0),
        ("f2", 2, None, t0, t0 + timedelta(days=3)),
        ("f3", 1, "   \t", t0, t0 + timedelta(days=2)),
        ("f3", 2, "", t0, t0),
    ]
    write_table(spark, folder, "text_lines", rows, SCHEMAS["text_lines"])
    return folder
