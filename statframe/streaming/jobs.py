"""Streaming versions of the line, trial and draw jobs.

Each job reads its table as a stream, keeps per-key state in the state
store, and writes a changelog (see :mod:`statframe.streaming.changelog`).
Calling a job again with the same ``out_dir`` resumes from its checkpoint and
processes only rows that arrived since.  Each job returns its current result.
For large state, run the session with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.operators.text import count_columns, matches, report_column, strip_one_cr
from statframe.session import scratch_path
from statframe.streaming.changelog import current_table, run_to_changelog, stream_table

NEEDLES = {"a": "a", "b": "b"}

LINE_STATE = ("file_path string, line_no bigint, ingest_ts timestamp, value string, "
              "file_mtime timestamp, first_ingest_ts timestamp, copies bigint")


def _line_updates(spark, data_dir, source, max_files):
    lines = stream_table(spark, data_dir, "text_lines", source, max_files)
    return lines.groupBy("file_path", "line_no").agg(
        F.max(F.struct("ingest_ts", "value", "file_mtime")).alias("c"),
        F.min("ingest_ts").alias("first_ingest_ts"), F.count(F.lit(1)).alias("copies"))


def _flatten_line(batch: DataFrame) -> DataFrame:
    return batch.select("file_path", "line_no", "c.ingest_ts", "c.value", "c.file_mtime",
                        "first_ingest_ts", "copies")


def stream_clean_text_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            source: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the clean line table current as delivered line rows stream in.

    Returns the clean lines (chosen text not null, one trailing CR removed);
    lines whose chosen text is null form the quarantine, see
    :func:`clean_lines_quarantine`.
    """
    out = out_dir or scratch_path(spark, "stream_clean_text_lines")
    run_to_changelog(_line_updates(spark, data_dir, source, max_files_per_trigger), out,
                     _flatten_line)
    cur = current_table(spark, out, ["file_path", "line_no"], LINE_STATE)
    return cur.filter(F.col("value").isNotNull()).select(
        "file_path", "line_no", strip_one_cr(F.col("value")).alias("value"), "file_mtime",
        "first_ingest_ts", "copies")


def clean_lines_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines of a clean-line stream whose chosen text is null."""
    cur = current_table(spark, out_dir, ["file_path", "line_no"], LINE_STATE)
    return cur.filter(F.col("value").isNull())


def stream_line_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       source: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines containing "a" and "b", kept current as line rows stream in.

    The state holds each line's chosen row; the changelog keeps only each
    line's two match flags, so the counts are a small aggregate over them.
    A later row of a line replaces its flags, never adds to them.
    """
    out = out_dir or scratch_path(spark, "stream_line_counts")
    updates = stream_table(spark, data_dir, "text_lines", source, max_files_per_trigger) \
        .groupBy("file_path", "line_no").agg(F.max(F.struct("ingest_ts", "value")).alias("c"))

    def flags(batch: DataFrame) -> DataFrame:
        return batch.select("file_path", "line_no",
                            matches(F.col("c.value"), "a").alias("has_a"),
                            matches(F.col("c.value"), "b").alias("has_b"))

    run_to_changelog(updates, out, flags)
    cur = current_table(spark, out, ["file_path", "line_no"],
                        "file_path string, line_no bigint, has_a boolean, has_b boolean")
    counts = cur.agg(F.count_if("has_a").alias("lines_with_a"),
                     F.count_if("has_b").alias("lines_with_b"))
    return counts.withColumn("report", report_column(NEEDLES))


def stream_hourly_matches(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          source: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered rows per UTC ingest hour, and how many contain "a" and "b".

    The state holds one row per hour, so it stays small without a
    watermark, and late rows still update their hour.
    """
    out = out_dir or scratch_path(spark, "stream_hourly_matches")
    rows = stream_table(spark, data_dir, "text_lines", source, max_files_per_trigger)
    updates = rows.groupBy(F.window("ingest_ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"), *count_columns(F.col("value"), NEEDLES, "rows_with_"))

    def flat(batch: DataFrame) -> DataFrame:
        return batch.select(F.col("w.start").alias("window_start"), "rows", "rows_with_a",
                            "rows_with_b")

    run_to_changelog(updates, out, flat)
    return current_table(spark, out, ["window_start"],
                         "window_start timestamp, rows bigint, rows_with_a bigint, "
                         "rows_with_b bigint")


STREAM_HOURLY_MATCHES_SQL = """
SELECT date_trunc('hour', ingest_ts) AS window_start, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE contains(value, 'a')) AS BIGINT) AS rows_with_a,
       CAST(count(*) FILTER (WHERE contains(value, 'b')) AS BIGINT) AS rows_with_b
FROM text_lines GROUP BY 1
"""


TRIAL_STATE = ("trial_id bigint, unit_id bigint, trial_ts timestamp, outcome int, amount double, "
               "channel string, arrived_ts timestamp, versions bigint, first_arrived_ts timestamp")


def stream_trials_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         source: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge streaming trial deliveries into the current trials table.

    Copies are dropped by a streaming deduplication on (trial_id,
    arrived_ts); the aggregate then keeps the latest version, the number of
    versions and the first arrival of every trial.
    """
    out = out_dir or scratch_path(spark, "stream_trials_upsert")
    trials = stream_table(spark, data_dir, "trials", source, max_files_per_trigger)
    updates = trials.dropDuplicates(["trial_id", "arrived_ts"]).groupBy("trial_id").agg(
        F.max(F.struct("arrived_ts", "unit_id", "trial_ts", "outcome", "amount", "channel"))
        .alias("c"),
        F.count(F.lit(1)).alias("versions"), F.min("arrived_ts").alias("first_arrived_ts"))

    def flat(batch: DataFrame) -> DataFrame:
        return batch.select("trial_id", "c.unit_id", "c.trial_ts", "c.outcome", "c.amount",
                            "c.channel", "c.arrived_ts", "versions", "first_arrived_ts")

    run_to_changelog(updates, out, flat)
    return current_table(spark, out, ["trial_id"], TRIAL_STATE)


def stream_unit_trial_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             source: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-unit trial and success counts, kept current as trials stream in.

    The state holds each trial's latest (unit_id, outcome); a correction
    replaces it, which withdraws the old contribution when the per-unit
    counts are aggregated over current trials.
    """
    out = out_dir or scratch_path(spark, "stream_unit_trial_counts")
    trials = stream_table(spark, data_dir, "trials", source, max_files_per_trigger)
    updates = trials.groupBy("trial_id").agg(
        F.max(F.struct("arrived_ts", "unit_id", "outcome")).alias("c"))

    def flat(batch: DataFrame) -> DataFrame:
        return batch.select("trial_id", "c.unit_id", "c.outcome")

    run_to_changelog(updates, out, flat)
    cur = current_table(spark, out, ["trial_id"], "trial_id bigint, unit_id bigint, outcome int")
    binary = F.col("outcome").isin(0, 1)
    return cur.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("trials"), F.count_if(binary).alias("n"),
        F.count_if(F.col("outcome") == 1).alias("k"),
        F.count_if(~F.coalesce(binary, F.lit(False))).alias("other"))


def stream_draws_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       source: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the stored draws table as draw rows stream in from running chains."""
    out = out_dir or scratch_path(spark, "stream_draws_merge")
    draws = stream_table(spark, data_dir, "chain_draws", source, max_files_per_trigger)
    updates = draws.groupBy("chain_id", "iter").agg(
        F.max(F.struct("emitted_ts", "run_id", "x")).alias("c"),
        F.count(F.lit(1)).alias("copies"))

    def flat(batch: DataFrame) -> DataFrame:
        return batch.select("chain_id", "iter", "c.x", "c.run_id", "c.emitted_ts", "copies")

    run_to_changelog(updates, out, flat)
    return current_table(spark, out, ["chain_id", "iter"],
                         "chain_id bigint, iter bigint, x double, run_id bigint, "
                         "emitted_ts timestamp, copies bigint")


def stream_matrix_rows_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              source: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the current row-matrix table up to date as row loads stream in.

    Identical reloads are dropped by a streaming deduplication on
    (matrix_id, i, loaded_ts); the aggregate keeps each row's latest array,
    its number of distinct loads and its first load time.  The final table
    equals the batch upsert of the same deliveries.
    """
    out = out_dir or scratch_path(spark, "stream_matrix_rows_upsert")
    rows = stream_table(spark, data_dir, "matrix_rows", source, max_files_per_trigger)
    updates = rows.dropDuplicates(["matrix_id", "i", "loaded_ts"]).groupBy("matrix_id", "i").agg(
        F.max(F.struct("loaded_ts", "values")).alias("c"),
        F.count(F.lit(1)).alias("versions"), F.min("loaded_ts").alias("first_loaded_ts"))

    def flat(batch: DataFrame) -> DataFrame:
        return batch.select("matrix_id", "i", "c.values", "c.loaded_ts", "versions",
                            "first_loaded_ts")

    run_to_changelog(updates, out, flat)
    return current_table(spark, out, ["matrix_id", "i"],
                         "matrix_id bigint, i bigint, values array<double>, loaded_ts timestamp, "
                         "versions bigint, first_loaded_ts timestamp")
