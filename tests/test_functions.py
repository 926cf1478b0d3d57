"""Density, double printing and the counter-based generator."""

import hashlib
import math
import re
import struct

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statframe.functions.density import polynomial_density, polynomial_density_np
from statframe.functions.formatting import format_double
from statframe.functions.rng import stream_id, uniforms_at_counter

def _digits(text: str) -> str:
    """Significant digits of a decimal numeral, without sign, point or exponent."""
    mantissa = re.split("[eE]", text)[0].lstrip("-").replace(".", "")
    return mantissa.strip("0") or "0"


DENSITY_CASES = [(-0.1, 1e-8), (0.0, 4.0), (0.5, 3.20361328125), (1.0, 8.0),
                 (1.5, 20.93505859375), (2.0, 0.0), (2.1, 1e-8), (float("nan"), 1e-8),
                 (float("inf"), 1e-8), (float("-inf"), 1e-8), (-0.0, 4.0)]


def test_density_column(spark):
    df = spark.createDataFrame([(x,) for x, _ in DENSITY_CASES] + [(None,)], "x double")
    got = [r.d for r in df.select(polynomial_density(F.col("x")).alias("d")).collect()]
    assert got[:-1] == [d for _, d in DENSITY_CASES]
    assert got[-1] is None


def test_density_numpy_twin():
    xs = np.array([x for x, _ in DENSITY_CASES])
    assert polynomial_density_np(xs).tolist() == [d for _, d in DENSITY_CASES]


def test_format_double_jvm_layout():
    cases = [(2.0, "2.0"), (-0.5, "-0.5"), (0.001, "0.001"), (0.000999, "9.99E-4"),
             (1e-8, "1.0E-8"), (1e7, "1.0E7"), (9999999.0, "9999999.0"), (1e23, "1.0E23"),
             (123456789.0, "1.23456789E8"), (0.1 + 0.2, "0.30000000000000004"),
             (-0.0, "-0.0"), (0.0, "0.0"), (float("nan"), "NaN"), (float("inf"), "Infinity"),
             (float("-inf"), "-Infinity"), (100.0, "100.0")]
    for value, text in cases:
        assert format_double(value) == text


@settings(max_examples=2000, deadline=None)
@given(st.floats(allow_nan=False, allow_infinity=False))
def test_format_double_round_trips_with_shortest_digits(x):
    text = format_double(x)
    assert struct.pack(">d", float(text)) == struct.pack(">d", x)
    assert _digits(text) == _digits(repr(x))
    assert "." in text.split("E")[0]
    ax = abs(x)
    assert ("E" in text) == (ax != 0 and not (1e-3 <= ax < 1e7))


def test_generator_known_values(spark):
    sid = spark.range(1).select(stream_id(F.lit(42), F.lit(0)).alias("s")).first().s
    assert sid == 761537681252206945
    assert sid == int(hashlib.md5(b"42:0").hexdigest()[:15], 16)
    u = uniforms_at_counter(np.full(3, sid, dtype=np.uint64), np.array([1, 2, 3], dtype=np.uint64))
    assert u.tolist() == [0.07216741188084808, 0.5881722908000163, 0.3673481179656687]


def test_uniforms_strictly_inside_unit_interval():
    u = uniforms_at_counter(np.arange(100_000, dtype=np.uint64), np.arange(100_000, dtype=np.uint64))
    assert u.min() > 0.0 and u.max() < 1.0
    assert math.isclose(u.mean(), 0.5, abs_tol=0.01)
