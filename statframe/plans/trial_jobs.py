"""Jobs over trial deliveries: current versions, per-unit counts, scoring.

A trial is delivered one or more times; its current version is the row with
the greatest arrived_ts (rows tying on it are identical copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.functions.density import polynomial_density
from statframe.operators.export import attach_params as attach_shared
from statframe.operators.latest import latest_per_key
from statframe.session import scratch_path
from statframe.sources.loads import merge_load
from statframe.sources.tables import read_table

TRIAL_PAYLOAD = ["unit_id", "trial_ts", "outcome", "amount", "channel"]
TRIAL_COLUMNS = ["trial_id", "unit_id", "trial_ts", "outcome", "amount", "channel", "arrived_ts"]


def current_trials_frame(trials: DataFrame) -> DataFrame:
    """Current trials with ``versions`` and ``first_arrived_ts``.

    Rows are hash-partitioned by trial_id once; collapsing copies and picking
    the latest version then both run on that partitioning without another
    shuffle.  A trial id is never hot, so this partitioning is skew-free.
    """
    distinct_versions = trials.repartition("trial_id").dropDuplicates(["trial_id", "arrived_ts"])
    cur = latest_per_key(
        distinct_versions, ["trial_id"], ["arrived_ts"], TRIAL_PAYLOAD,
        extra=[F.count(F.lit(1)).alias("versions"),
               F.min("arrived_ts").alias("first_arrived_ts")])
    return cur.select(*TRIAL_COLUMNS, "versions", "first_arrived_ts")


def trials_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge deliveries into the current trials table keyed by trial_id.

    Earlier loads into ``out_dir`` are kept.  Loading the same rows again, in
    any order or batching, gives the same table.
    """
    out = out_dir or scratch_path(spark, "trials_current")
    return merge_load(read_table(spark, data_dir, "trials"), out, current_trials_frame)


TRIALS_UPSERT_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trial_id ORDER BY arrived_ts DESC) AS rn,
         count(DISTINCT arrived_ts) OVER (PARTITION BY trial_id) AS versions,
         min(arrived_ts) OVER (PARTITION BY trial_id) AS first_arrived_ts
  FROM trials)
SELECT trial_id, unit_id, trial_ts, outcome, amount, channel, arrived_ts,
       CAST(versions AS BIGINT) AS versions, first_arrived_ts
FROM ranked WHERE rn = 1
"""


def latest_outcomes(trials: DataFrame) -> DataFrame:
    """Current (trial_id, unit_id, outcome).

    Rows tying on arrived_ts are identical copies, so ``max_by`` on the one
    timestamp picks the current version; its buffers are fixed-width, which
    lets Spark use a hash aggregate with map-side combining.
    """
    return trials.groupBy("trial_id").agg(
        F.max_by("unit_id", "arrived_ts").alias("unit_id"),
        F.max_by("outcome", "arrived_ts").alias("outcome"))


def latest_amounts(trials: DataFrame) -> DataFrame:
    """Current (trial_id, unit_id, amount)."""
    return trials.groupBy("trial_id").agg(
        F.max_by("unit_id", "arrived_ts").alias("unit_id"),
        F.max_by("amount", "arrived_ts").alias("amount"))


def unit_counts_frame(trials: DataFrame) -> DataFrame:
    """Per unit: trials, n (outcome 0 or 1), k (outcome 1) and other.

    The per-unit aggregate combines partially before its shuffle, so the
    house units that hold a large share of trials never gather in one task.
    """
    cur = latest_outcomes(trials)
    binary = F.col("outcome").isin(0, 1)
    return cur.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("trials"),
        F.count_if(binary).alias("n"),
        F.count_if(F.col("outcome") == 1).alias("k"),
        F.count_if(~F.coalesce(binary, F.lit(False))).alias("other"))


def unit_trial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial and success counts per unit over current trials."""
    return unit_counts_frame(read_table(spark, data_dir, "trials"))


UNIT_TRIAL_COUNTS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trial_id ORDER BY arrived_ts DESC) AS rn FROM trials)
SELECT unit_id, CAST(count(*) AS BIGINT) AS trials,
       CAST(count(*) FILTER (WHERE outcome IN (0, 1)) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE outcome = 1) AS BIGINT) AS k,
       CAST(count(*) FILTER (WHERE outcome IS NULL OR outcome NOT IN (0, 1)) AS BIGINT) AS other
FROM ranked WHERE rn = 1 GROUP BY unit_id
"""


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample point scored with the floored polynomial target."""
    pts = read_table(spark, data_dir, "sample_points")
    return pts.select("point_id", "x", polynomial_density(F.col("x")).alias("density"))


DENSITY_SQL_EXPR = """CASE WHEN x IS NULL THEN NULL
            WHEN x >= 0 AND x <= 2 AND NOT isnan(x)
              THEN ((2.0 - x) * (2.0 - x)) * ((x * x * x + 1.0) * (x * x * x + 1.0) * (x * x * x + 1.0))
            ELSE 1e-8 END"""

SCORE_DENSITY_SQL = f"""
SELECT point_id, x, {DENSITY_SQL_EXPR} AS density FROM sample_points
"""


def score_trial_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trial row's amount / 100 scored with the polynomial target."""
    trials = read_table(spark, data_dir, "trials")
    x = F.col("amount") / F.lit(100.0)
    return trials.select("trial_id", "arrived_ts", x.alias("x"),
                         polynomial_density(x).alias("density"))


SCORE_TRIAL_AMOUNTS_SQL = f"""
SELECT trial_id, arrived_ts, x, {DENSITY_SQL_EXPR} AS density
FROM (SELECT trial_id, arrived_ts, amount / 100.0 AS x FROM trials)
"""


def attach_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trial row with the table-wide amount bounds attached.

    The bounds are one global aggregate, evaluated once as a scalar subquery
    and inlined into the projection: no join, and the trials keep their
    partitioning.
    """
    trials = read_table(spark, data_dir, "trials")
    clean = F.when(~F.isnan("amount"), F.col("amount"))
    bounds = trials.select(F.min(clean).alias("min_amount"), F.max(clean).alias("max_amount"))
    return attach_shared(trials.select(*TRIAL_COLUMNS), bounds)


ATTACH_PARAMS_SQL = """
SELECT trial_id, unit_id, trial_ts, outcome, amount, channel, arrived_ts,
       (SELECT min(amount) FROM trials WHERE NOT isnan(amount)) AS min_amount,
       (SELECT max(amount) FROM trials WHERE NOT isnan(amount)) AS max_amount
FROM trials
"""
