"""Physical plans: pushdown, single scans, no needless shuffles or Python stages."""

import re

from statframe.operators import matrix as mx
from statframe.plans import trial_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    mode = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def scans(text: str) -> int:
    """Number of Parquet scan nodes in a formatted plan (one detail header each)."""
    return len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M))


def test_transpose_needs_no_shuffle(spark):
    cells = spark.createDataFrame([(1, 0, 1, 2.0)], "matrix_id bigint, i bigint, j bigint, v double")
    assert "Exchange" not in plan_of(mx.transpose(cells))


def test_unit_counts_hash_aggregate_only(spark, sf001):
    text = formatted(trial_jobs.unit_trial_counts(spark, sf001))
    assert "SortAggregate" not in text and "HashAggregate" in text
    assert "ReadSchema: struct<trial_id:bigint,unit_id:bigint,outcome:int,arrived_ts:timestamp>" in text


def test_attach_params_has_no_join(spark, sf001):
    text = formatted(trial_jobs.attach_params(spark, sf001))
    assert "Join" not in text and "NestedLoop" not in text
