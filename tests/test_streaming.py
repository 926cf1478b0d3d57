"""Streaming jobs: any batching, restarts, and equality with the batch results."""

import os

from pyspark.sql import functions as F

from statframe.plans import draw_jobs, trial_jobs
from statframe.streaming import jobs as stream_jobs
from tests.oracle import assert_same


def _deliver(spark, data_dir, name, folder, part):
    """Append one half of a table to a delivery folder, as several files."""
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    half = df.filter((F.abs(F.hash(*df.columns)) % 2) == part)
    half.repartition(3).write.mode("append").parquet(folder)


def _two_deliveries(spark, data_dir, name, scratch, job, **kwargs):
    src = os.path.join(scratch, f"{name}-deliveries")
    out = os.path.join(scratch, f"{name}-stream")
    _deliver(spark, data_dir, name, src, 0)
    job(spark, data_dir, out_dir=out, source=src, max_files_per_trigger=1, **kwargs).collect()
    _deliver(spark, data_dir, name, src, 1)
    return job(spark, data_dir, out_dir=out, source=src, max_files_per_trigger=1, **kwargs)


def test_hourly_matches_stream(spark, sf0001, scratch):
    result = _two_deliveries(spark, sf0001, "text_lines", scratch, stream_jobs.stream_hourly_matches)
    assert_same(result, sf0001, stream_jobs.STREAM_HOURLY_MATCHES_SQL)


def test_trial_streams_survive_restart(spark, sf0001, scratch):
    upsert = _two_deliveries(spark, sf0001, "trials", scratch, stream_jobs.stream_trials_upsert)
    assert_same(upsert, sf0001, trial_jobs.TRIALS_UPSERT_SQL)
    counts = _two_deliveries(spark, sf0001, "trials", os.path.join(scratch, "c"),
                             stream_jobs.stream_unit_trial_counts)
    assert_same(counts, sf0001, trial_jobs.UNIT_TRIAL_COUNTS_SQL)


def test_draws_stream_survives_restart(spark, sf0001, scratch):
    result = _two_deliveries(spark, sf0001, "chain_draws", scratch, stream_jobs.stream_draws_merge)
    assert_same(result, sf0001, draw_jobs.CHAIN_DRAWS_MERGE_SQL)


def test_rerun_without_new_rows_changes_nothing(spark, sf0001, scratch):
    out = os.path.join(scratch, "again")
    first = sorted(stream_jobs.stream_draws_merge(spark, sf0001, out_dir=out).collect())
    assert sorted(stream_jobs.stream_draws_merge(spark, sf0001, out_dir=out).collect()) == first


def test_snapshots_keep_the_current_table(spark, sf0001, scratch):
    from statframe.streaming.changelog import current_table

    src = os.path.join(scratch, "draw-deliveries")
    out = os.path.join(scratch, "draw-stream")
    _deliver(spark, sf0001, "chain_draws", src, 0)
    stream_jobs.stream_draws_merge(spark, sf0001, out_dir=out, source=src, max_files_per_trigger=1)
    schema = ("chain_id bigint, iter bigint, x double, run_id bigint, emitted_ts timestamp, "
              "copies bigint")
    keys = ["chain_id", "iter"]
    before = sorted(current_table(spark, out, keys, schema).collect())
    assert sorted(current_table(spark, out, keys, schema, snapshot_every=2).collect()) == before
    assert os.path.isdir(os.path.join(out, "snapshots"))
    _deliver(spark, sf0001, "chain_draws", src, 1)
    stream_jobs.stream_draws_merge(spark, sf0001, out_dir=out, source=src, max_files_per_trigger=1)
    assert_same(current_table(spark, out, keys, schema, snapshot_every=2), sf0001,
                draw_jobs.CHAIN_DRAWS_MERGE_SQL)
    assert_same(current_table(spark, out, keys, schema, snapshot_every=100), sf0001,
                draw_jobs.CHAIN_DRAWS_MERGE_SQL)


def test_matrix_rows_stream_survives_restart(spark, sf0001, scratch):
    from statframe.plans import matrix_jobs

    result = _two_deliveries(spark, sf0001, "matrix_rows", scratch,
                             stream_jobs.stream_matrix_rows_upsert)
    assert_same(result, sf0001, matrix_jobs.MATRIX_ROWS_UPSERT_SQL)
