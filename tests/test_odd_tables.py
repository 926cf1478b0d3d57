"""Every job with a SQL statement of its result, over tables full of odd rows.

The odd tables hold nulls, repeated rows, repeated keys, NaN and edge values
in every column the jobs read.
"""

import os

import pytest
from statframe.plans import vector_jobs
from statframe.streaming import jobs as stream_jobs
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_parsed_vectors_on_odd_rows(spark, odd):
    assert_same(vector_jobs.parse_vector_lines(spark, odd), odd, vector_jobs.VALID_VECTOR_ROWS_SQL,
                rel=0.0)


def test_hourly_stream_on_odd_rows(spark, odd):
    assert_same(stream_jobs.stream_hourly_matches(spark, odd), odd,
                stream_jobs.STREAM_HOURLY_MATCHES_SQL)
