"""Tables built from several loads equal those built from one."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from statframe.plans import draw_jobs, matrix_jobs, trial_jobs
from statframe.sources.loads import current_table


@pytest.mark.parametrize("job, table, key", [
    (trial_jobs.trials_upsert, "trials", "trial_id"),
    (draw_jobs.chain_draws_merge, "chain_draws", "iter"),
    (matrix_jobs.matrix_rows_upsert, "matrix_rows", "i")])
def test_halves_in_any_order_and_repeated_give_one_table(spark, sf0001, scratch, job, table, key):
    rows = spark.read.parquet(os.path.join(sf0001, f"{table}.parquet"))
    # Halves that each hold a part of a key's versions.
    second = F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == 1
    for name, half in (("x", rows.filter(~second)), ("y", rows.filter(second))):
        half.write.parquet(f"{scratch}/{name}/{table}.parquet")
    whole = sorted(map(str, job(spark, sf0001).collect()))
    for order in ("xy", "yxyy"):
        for name in order:
            merged = job(spark, f"{scratch}/{name}", out_dir=f"{scratch}/{order}")
        assert sorted(map(str, merged.collect())) == whole
        assert current_table(spark, f"{scratch}/{order}").count() == len(whole)
