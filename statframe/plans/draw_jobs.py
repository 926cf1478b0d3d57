"""Jobs over logged chain draws: merging runs, selecting, summarising.

Chains are stopped, resumed and redelivered, so the draw log repeats steps.
The stored draw of a (chain_id, iter) is the row with the greatest
emitted_ts, ties going to the greatest run_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.operators import diagnostics
from statframe.operators.latest import latest_per_key
from statframe.session import scratch_path
from statframe.sources.loads import merge_load
from statframe.sources.tables import read_table

BURN_IN = 50
THIN = 5
FIRST_N = 11
QUANTILES = {"q05": 0.05, "q50": 0.5, "q95": 0.95}
# Moments of the normalised target (2 - x)^2 (x^3 + 1)^3 on [0, 2].
TARGET_MEAN = 1.269905
TARGET_VARIANCE = 0.206690
TARGET_P_LE_1 = 0.225708


def stored_draws_frame(chain_draws: DataFrame) -> DataFrame:
    """One row per (chain_id, iter): x, run_id, emitted_ts of the stored row, copies.

    All fields are fixed-width, so this is a hash aggregate that merges
    copies before the shuffle.
    """
    return latest_per_key(chain_draws, ["chain_id", "iter"], ["emitted_ts", "run_id"], ["x"],
                          extra=[F.count(F.lit(1)).alias("copies")]).select(
        "chain_id", "iter", "x", "run_id", "emitted_ts", "copies")


def stored_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_draws_frame(read_table(spark, data_dir, "chain_draws"))


STORED_DRAWS_CTE = """
stored AS (
  SELECT chain_id, iter, x, run_id, emitted_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY chain_id, iter
                                 ORDER BY emitted_ts DESC, run_id DESC) AS rn
    FROM chain_draws) WHERE rn = 1)"""


def chain_draws_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the draw log into the stored draws table keyed by (chain_id, iter).

    Earlier loads into ``out_dir`` are kept, and a load given again adds nothing.
    A row that two different loads hold counts as two copies.
    """
    out = out_dir or scratch_path(spark, "stored_draws")
    return merge_load(read_table(spark, data_dir, "chain_draws"), out, stored_draws_frame)


CHAIN_DRAWS_MERGE_SQL = """
SELECT chain_id, iter, x, run_id, emitted_ts, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY chain_id, iter
                               ORDER BY emitted_ts DESC, run_id DESC) AS rn,
         CAST(count(*) OVER (PARTITION BY chain_id, iter) AS BIGINT) AS copies
  FROM chain_draws) WHERE rn = 1
"""


def first_draws(spark: SparkSession, data_dir: str, n: int = FIRST_N) -> DataFrame:
    """The first ``n`` stored draws of every chain (iter < n).

    The iter filter is pushed into the Parquet scan, before the merge.
    """
    log = read_table(spark, data_dir, "chain_draws").filter(F.col("iter") < n)
    return stored_draws_frame(log).select("chain_id", "iter", "x")


FIRST_DRAWS_SQL = f"""
WITH {STORED_DRAWS_CTE}
SELECT chain_id, iter, x FROM stored WHERE iter < 11
"""


def thin_draws(spark: SparkSession, data_dir: str, burn: int = BURN_IN, thin: int = THIN) -> DataFrame:
    """Stored draws after the burn-in, keeping every ``thin``-th iter."""
    log = read_table(spark, data_dir, "chain_draws")
    log = log.filter((F.col("iter") >= burn) & (((F.col("iter") - burn) % thin) == 0))
    return stored_draws_frame(log).select("chain_id", "iter", "x")


THIN_DRAWS_SQL = f"""
WITH {STORED_DRAWS_CTE}
SELECT chain_id, iter, x FROM stored WHERE iter >= 50 AND (iter - 50) % 5 = 0
"""


def chain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chain: progress, contiguity, moments, range and acceptance rate."""
    return diagnostics.chain_summary(stored_draws(spark, data_dir))


CHAIN_SUMMARY_SQL = f"""
WITH {STORED_DRAWS_CTE},
paired AS (
  SELECT s.chain_id, s.iter, s.x, p.x AS prev_x
  FROM stored s LEFT JOIN stored p ON p.chain_id = s.chain_id AND p.iter = s.iter - 1)
SELECT chain_id, CAST(count(*) AS BIGINT) AS draws, max(iter) AS last_iter,
       (min(iter) = 0 AND count(*) = max(iter) + 1) AS contiguous,
       avg(x) AS mean, var_samp(x) AS variance, min(x) AS min_x, max(x) AS max_x,
       CASE WHEN count(prev_x) > 0 THEN
         (count(*) FILTER (WHERE prev_x IS NOT NULL AND x IS DISTINCT FROM prev_x))::DOUBLE
         / count(prev_x) END AS acceptance_rate
FROM paired GROUP BY chain_id
"""


def _after_burn_in(spark: SparkSession, data_dir: str, burn: int = BURN_IN) -> DataFrame:
    log = read_table(spark, data_dir, "chain_draws").filter(F.col("iter") >= burn)
    return stored_draws_frame(log).select("chain_id", "iter", "x")


def posterior_interval_per_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 5%, 50% and 95% quantiles of each chain's draws after burn-in."""
    return diagnostics.exact_quantiles(_after_burn_in(spark, data_dir), QUANTILES)


POSTERIOR_INTERVAL_PER_CHAIN_SQL = f"""
WITH {STORED_DRAWS_CTE},
ranked AS (
  SELECT chain_id, x, row_number() OVER (PARTITION BY chain_id ORDER BY x) AS rk,
         count(*) OVER (PARTITION BY chain_id) AS n
  FROM stored WHERE iter >= 50)
SELECT chain_id, CAST(max(n) AS BIGINT) AS n,
       max(x) FILTER (WHERE rk = greatest(1, ceil(0.05 * n))) AS q05,
       max(x) FILTER (WHERE rk = greatest(1, ceil(0.5 * n))) AS q50,
       max(x) FILTER (WHERE rk = greatest(1, ceil(0.95 * n))) AS q95
FROM ranked GROUP BY chain_id
"""


def approx_draw_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based 5%, 50% and 95% quantiles of each chain after burn-in."""
    return diagnostics.approx_quantiles(_after_burn_in(spark, data_dir), QUANTILES)


def pooled_draw_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments of all draws after burn-in, beside the target's exact values."""
    pooled = _after_burn_in(spark, data_dir)
    return pooled.agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"),
        F.var_samp("x").alias("variance"),
        F.avg((F.col("x") <= 1).cast("double")).alias("p_le_1"),
        F.lit(TARGET_MEAN).alias("target_mean"),
        F.lit(TARGET_VARIANCE).alias("target_variance"),
        F.lit(TARGET_P_LE_1).alias("target_p_le_1"))


POOLED_DRAW_MOMENTS_SQL = f"""
WITH {STORED_DRAWS_CTE}
SELECT CAST(count(*) AS BIGINT) AS n, avg(x) AS mean, var_samp(x) AS variance,
       avg(CASE WHEN x <= 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS p_le_1,
       1.269905::DOUBLE AS target_mean, 0.206690::DOUBLE AS target_variance,
       0.225708::DOUBLE AS target_p_le_1
FROM stored WHERE iter >= 50
"""


def split_rhat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split-chain R-hat per contiguous chain of at least 8 stored draws."""
    return diagnostics.split_rhat(stored_draws(spark, data_dir).select("chain_id", "iter", "x"))


SPLIT_RHAT_SQL = f"""
WITH {STORED_DRAWS_CTE},
shape AS (
  SELECT chain_id, count(*) AS cnt FROM stored GROUP BY chain_id
  HAVING min(iter) = 0 AND count(*) = max(iter) + 1 AND count(*) >= 8),
dims AS (SELECT chain_id, cnt // 2 AS start, (cnt - cnt // 2) // 2 AS h FROM shape),
tagged AS (
  SELECT s.chain_id, d.h, CASE WHEN s.iter < d.start + d.h THEN 1 ELSE 2 END AS half, s.x
  FROM stored s JOIN dims d USING (chain_id)
  WHERE s.iter >= d.start AND s.iter < d.start + 2 * d.h),
halves AS (
  SELECT chain_id, max(h) AS h,
         avg(x) FILTER (WHERE half = 1) AS m1, avg(x) FILTER (WHERE half = 2) AS m2,
         var_samp(x) FILTER (WHERE half = 1) AS s1, var_samp(x) FILTER (WHERE half = 2) AS s2
  FROM tagged GROUP BY chain_id)
SELECT chain_id, CAST(h AS BIGINT) AS h,
       CASE WHEN (s1 + s2) / 2 <> 0 THEN
         sqrt(((h - 1) * ((s1 + s2) / 2) / h + (h * (m1 - m2) * (m1 - m2) / 2) / h)
              / ((s1 + s2) / 2)) END AS rhat
FROM halves
"""


def effective_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-means effective sample size of each chain's draws after burn-in."""
    return diagnostics.effective_sample_size(_after_burn_in(spark, data_dir))
