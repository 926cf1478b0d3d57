"""Chain jobs: validate the registry, run every chain, resume stopped chains.

A chain spec names a sampler, a start, a number of iterations, a scale and a
seed.  Chains with a unit_id draw that unit's success rate from the binomial
likelihood of its current trials; the others draw from the floored
polynomial target.  Every draw is a pure function of (seed, key, iter), so a
job can be stopped and rerun, in whole or in part, without changing a row.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.functions.density import mean_amount_log_density_np
from statframe.functions.rng import stream_id
from statframe.operators.sampling import drop_failed, metropolis_draws, slice_draws
from statframe.plans.draw_jobs import STORED_DRAWS_CTE, stored_draws_frame
from statframe.plans.trial_jobs import latest_amounts, unit_counts_frame
from statframe.session import scratch_path
from statframe.sources.files import committed_folders, exists
from statframe.sources.staging import staged
from statframe.sources.tables import read_table

SAMPLERS = ("metropolis", "slice")
# Defaults of the per-unit posterior jobs.
UNIT_STEPS = 200
AMOUNT_STEPS = 400
UNIT_SCALE = 0.1
UNIT_SEED = 42
# Draws per sampler partition; more chains get more partitions.  So many come from
# thousands of chains, which advance together for little more than the cost of one.
DRAWS_PER_PARTITION = 8_000_000
# Groups of chains that a run commits on their own, all at work at the same time.
GROUPS = 8

_WHITE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def _norm(col):
    return F.lower(F.regexp_replace(col, _WHITE, ""))


def validated_specs(specs: DataFrame, counts: DataFrame) -> DataFrame:
    """All spec columns plus sampler (normalised), valid, reason, start, bracket, n, k."""
    name = _norm(F.col("sampler"))
    sampler = F.when(name.isin(*SAMPLERS), name)
    s = specs.withColumn("sampler_raw", F.col("sampler")).withColumn("sampler", sampler)
    s = s.join(counts.select("unit_id", F.col("n").alias("_n"), F.col("k").alias("_k")),
               "unit_id", "left")
    is_m = F.col("sampler") == "metropolis"
    is_s = F.col("sampler") == "slice"
    bad_scale = ((is_m & (F.col("proposal_std").isNull() | (F.col("proposal_std") <= 0)))
                 | (is_s & (F.col("width").isNull() | (F.col("width") <= 0))))
    reason = (F.when(F.col("sampler").isNull(), "unknown_sampler")
              .when(F.col("iterations") < 1, "bad_iterations")
              .when(bad_scale, "bad_scale"))
    n = F.when(F.col("unit_id").isNotNull(), F.coalesce(F.col("_n"), F.lit(0)))
    k = F.when(F.col("unit_id").isNotNull(), F.coalesce(F.col("_k"), F.lit(0)))
    default_start = (F.when(F.col("unit_id").isNotNull(), (k + 1) / (n + 2))
                     .when(is_m, F.lit(0.0)).otherwise(F.lit(1.0)))
    start = F.when(F.col("sampler").isNotNull(), F.coalesce(F.col("initial"), default_start))
    bracket = F.when(is_s, F.coalesce(_norm(F.col("bracket")), F.lit("independent")))
    return s.select(
        "chain_id", "unit_id", "sampler", reason.isNull().alias("valid"), reason.alias("reason"),
        start.cast("double").alias("start"), bracket.alias("bracket"), "iterations",
        "proposal_std", "width", "seed", n.cast("bigint").alias("n"), k.cast("bigint").alias("k"))


def _specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return validated_specs(read_table(spark, data_dir, "chain_specs"),
                           unit_counts_frame(read_table(spark, data_dir, "trials")))


def chain_specs_validate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The registry with normalised sampler, validity, reason, start and bracket.

    Invalid specs are also written to ``out_dir``/quarantine with their reason.
    """
    specs = _stage_specs(spark, data_dir, out_dir or scratch_path(spark, "chain_specs"))
    return specs.select("chain_id", "sampler", "valid", "reason", "start", "bracket")


CHAIN_SPECS_VALIDATE_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trial_id ORDER BY arrived_ts DESC) rn
                 FROM trials) WHERE rn = 1),
counts AS (
  SELECT unit_id, count(*) FILTER (WHERE outcome IN (0, 1)) AS n,
         count(*) FILTER (WHERE outcome = 1) AS k FROM cur GROUP BY unit_id),
s AS (
  SELECT c.*, CASE WHEN lower(trim(c.sampler)) IN ('metropolis', 'slice')
                   THEN lower(trim(c.sampler)) END AS smp,
         coalesce(u.n, 0) AS n0, coalesce(u.k, 0) AS k0
  FROM chain_specs c LEFT JOIN counts u ON c.unit_id = u.unit_id)
SELECT chain_id, smp AS sampler,
       (CASE WHEN smp IS NULL THEN 'unknown_sampler'
             WHEN iterations < 1 THEN 'bad_iterations'
             WHEN smp = 'metropolis' AND (proposal_std IS NULL OR proposal_std <= 0) THEN 'bad_scale'
             WHEN smp = 'slice' AND (width IS NULL OR width <= 0) THEN 'bad_scale' END) IS NULL
         AS valid,
       CASE WHEN smp IS NULL THEN 'unknown_sampler'
            WHEN iterations < 1 THEN 'bad_iterations'
            WHEN smp = 'metropolis' AND (proposal_std IS NULL OR proposal_std <= 0) THEN 'bad_scale'
            WHEN smp = 'slice' AND (width IS NULL OR width <= 0) THEN 'bad_scale' END AS reason,
       CASE WHEN smp IS NULL THEN NULL
            WHEN initial IS NOT NULL THEN initial
            WHEN unit_id IS NOT NULL THEN (k0 + 1)::DOUBLE / (n0 + 2)
            WHEN smp = 'metropolis' THEN 0.0 ELSE 1.0 END::DOUBLE AS start,
       CASE WHEN smp = 'slice' THEN coalesce(lower(trim(bracket)), 'independent') END AS bracket
FROM s
"""


def _runnable(specs: DataFrame, sampler: str | None = None) -> DataFrame:
    valid = specs.filter(F.col("valid"))
    if sampler:
        valid = valid.filter(F.col("sampler") == sampler)
    scale = F.when(F.col("sampler") == "metropolis", F.col("proposal_std")).otherwise(F.col("width"))
    return valid.select("chain_id", "sampler", "start", "iterations", scale.alias("scale"),
                        stream_id(F.col("seed"), F.col("chain_id")).alias("stream"),
                        "n", "k", "bracket")


def _partitions(spark: SparkSession, chains: DataFrame) -> int:
    """Sampler partitions from the total number of draws (one small aggregate)."""
    total = chains.agg(F.sum("iterations")).first()[0] or 0
    return max(spark.sparkContext.defaultParallelism, -(-int(total) // DRAWS_PER_PARTITION))


def _stage_specs(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Validate the registry once, write it with the run, and read it back.

    Later steps (quarantine, chain selection, partition sizing, sampling)
    then read the small staged table instead of recomputing the validation.
    """
    staged = f"{out}/specs"
    if not exists(spark, f"{staged}/_SUCCESS"):
        _specs(spark, data_dir).write.mode("overwrite").parquet(staged)
    specs = spark.read.parquet(staged)
    quarantine = f"{out}/quarantine"
    if not exists(spark, f"{quarantine}/_SUCCESS"):
        specs.filter(~F.col("valid")).select("chain_id", "sampler", "reason").write.mode(
            "overwrite").parquet(quarantine)
    return specs


def _write_draws(chains: DataFrame, parts: int, draws_path: str, failed_path: str) -> None:
    """Run all chains and write their draws, and apart from them the slice chains that failed.

    Draws that a slice chain gave before it failed are not among those written.
    """
    drawn = metropolis_draws(chains.filter(F.col("sampler") == "metropolis"), "chain_id", parts)
    slices = chains.filter(F.col("sampler") == "slice")
    kept, failed = drop_failed(staged(slice_draws(slices, "chain_id", parts), "slice-draws"))
    failed.write.mode("overwrite").parquet(failed_path)
    drawn.unionByName(kept).write.mode("errorifexists").parquet(draws_path)


def _write_run(spark: SparkSession, data_dir: str, sampler: str, out: str) -> DataFrame:
    """Write draws, failures and quarantine of one run; return the draws."""
    chains = _runnable(_stage_specs(spark, data_dir, out), sampler)
    _write_draws(chains, _partitions(spark, chains), f"{out}/draws", f"{out}/failed")
    return spark.read.parquet(f"{out}/draws")


def metropolis_chain_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every valid Metropolis chain of the registry; write its draws table.

    Invalid specs are written to the run's quarantine with their reason.
    """
    out = out_dir or scratch_path(spark, "metropolis_chains")
    return _write_run(spark, data_dir, "metropolis", out)


def slice_chain_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every valid slice chain of the registry; write its draws table.

    Chains that exceed the try limit in some step give no draws; they are
    listed in the run's ``failed`` table.
    """
    out = out_dir or scratch_path(spark, "slice_chains")
    return _write_run(spark, data_dir, "slice", out)


def run_chains(spark: SparkSession, data_dir: str, out_dir: str | None = None,
               groups: int | None = None) -> DataFrame:
    """Validate the registry, run every valid chain and write one draws table.

    The validated chains are staged once with their commit group, so a
    restart runs exactly the chain set and grouping of the first attempt.
    Groups are chains hashed by key, ``GROUPS`` of them unless ``groups`` is given.  Each group is written by its
    own job into a fresh attempt folder, which counts only once its write
    has committed; the group jobs run concurrently and share the partitions.
    Rerunning with the same ``out_dir`` skips committed groups and computes
    the others, whose draws are identical because random numbers depend only
    on (seed, chain_id, iter): a stopped run resumes with no chain missing,
    repeated or changed.
    """
    out = out_dir or scratch_path(spark, "chain_run")
    staged = f"{out}/chains"
    if not exists(spark, f"{staged}/_SUCCESS"):
        chains = _runnable(_stage_specs(spark, data_dir, out))
        count = groups or GROUPS
        chains.withColumn("group", F.pmod(F.xxhash64("chain_id"), F.lit(count))) \
            .withColumn("groups", F.lit(count)).write.mode("overwrite").parquet(staged)
    chains = spark.read.parquet(staged)
    count = chains.agg(F.max("groups")).first()[0] or 1
    pending = [g for g in range(count)
               if not committed_folders(spark, f"{out}/draws/group={g}/attempt=*")]
    per_group = max(-(-spark.sparkContext.defaultParallelism // max(1, len(pending))),
                    _partitions(spark, chains) // count)

    def run_group(g: int) -> None:
        attempt = f"group={g}/attempt={uuid.uuid4().hex[:12]}"
        _write_draws(chains.filter(F.col("group") == g), per_group, f"{out}/draws/{attempt}",
                     f"{out}/failed/{attempt}")

    with ThreadPoolExecutor(max_workers=max(1, len(pending))) as pool:
        for _ in pool.map(run_group, pending):
            pass
    done = [committed_folders(spark, f"{out}/draws/group={g}/attempt=*")[0] for g in range(count)]
    return spark.read.parquet(*done)


def _unit_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """One chain per unit, written once: sizing the partitions reads them too."""
    counts = unit_counts_frame(read_table(spark, data_dir, "trials"))
    return staged(counts.select(
        "unit_id", ((F.col("k") + 1) / (F.col("n") + 2)).alias("start"),
        F.lit(UNIT_STEPS).cast("bigint").alias("iterations"),
        F.lit(UNIT_SCALE).alias("scale"),
        stream_id(F.lit(UNIT_SEED), F.col("unit_id")).alias("stream"),
        F.col("n").cast("double").alias("n"), F.col("k").cast("double").alias("k"),
        F.lit("independent").alias("bracket")), "unit-chains")


def unit_posterior_metropolis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's success rate drawn by Metropolis-Hastings, one chain per unit."""
    chains = _unit_chains(spark, data_dir)
    return metropolis_draws(chains, "unit_id", _partitions(spark, chains))


def unit_posterior_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's success rate drawn by slice sampling, one chain per unit.

    A unit whose chain exceeds the try limit gives no rows.
    """
    chains = _unit_chains(spark, data_dir)
    draws = staged(slice_draws(chains, "unit_id", _partitions(spark, chains)), "unit-draws")
    return drop_failed(draws, "unit_id")[0]


def amount_mean_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws of each unit's mean trial amount, on a log scale, one Metropolis chain per unit.

    Amounts count if finite and above 0, and are taken as exponentially distributed,
    so a unit's target depends on their number and total: columns of its chain
    that the density reads.  Units without such an amount have no chain.
    """
    amounts = latest_amounts(read_table(spark, data_dir, "trials")).filter(
        (F.col("amount") > 0) & (F.col("amount") < float("inf")))
    totals = amounts.groupBy("unit_id").agg(
        F.count(F.lit(1)).cast("double").alias("count"), F.sum("amount").alias("total"))
    chains = staged(totals.select(
        "unit_id", F.log(F.col("total") / F.col("count")).alias("start"),
        F.lit(AMOUNT_STEPS).alias("iterations"), (2 / F.sqrt("count")).alias("scale"),
        stream_id(F.lit(UNIT_SEED), F.col("unit_id")).alias("stream"), "count", "total"),
        "amount-chains")
    return metropolis_draws(
        chains, "unit_id", _partitions(spark, chains),
        log_density=lambda x, chain: mean_amount_log_density_np(x, chain["count"], chain["total"]))


def chain_resume(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Continue stopped Metropolis chains from their last stored draw.

    A chain resumes when its spec is a valid Metropolis spec and its stored
    iters are exactly 0..L with L < iterations - 1; it continues from the
    stored x at L with the random numbers of (seed, chain_id, iter), so the
    new rows equal those of an uninterrupted run.  Chains with gaps or
    without a valid spec go to the quarantine.  New rows are appended to
    ``out_dir``/draws; a rerun counts them as stored and adds nothing.
    """
    out = out_dir or scratch_path(spark, "chain_resume")
    log = read_table(spark, data_dir, "chain_draws")
    appended = committed_folders(spark, f"{out}/draws/attempt=*")
    if appended:
        extra = spark.read.parquet(*appended)
        log = log.unionByName(extra.select(
            "chain_id", F.lit(-1).cast("bigint").alias("run_id"), "iter", "x",
            F.lit("9999-12-31 00:00:00").cast("timestamp").alias("emitted_ts")))
    stored = stored_draws_frame(log)
    shape = stored.groupBy("chain_id").agg(
        F.count(F.lit(1)).alias("cnt"), F.min("iter").alias("lo"),
        F.max(F.struct("iter", "x")).alias("last"))
    specs = _specs(spark, data_dir).filter(F.col("valid") & (F.col("sampler") == "metropolis"))
    joined = shape.join(specs, "chain_id", "left")
    contiguous = (F.col("lo") == 0) & (F.col("cnt") == F.col("last.iter") + 1)
    status = (F.when(F.col("valid").isNull(), "no_valid_spec")
              .when(~contiguous, "gaps")
              .when(F.col("last.iter") >= F.col("iterations") - 1, "complete")
              .otherwise("resume"))
    tagged = staged(joined.withColumn("status", status), "stored-chains")
    quarantine_path = f"{out}/quarantine-{uuid.uuid4().hex[:12]}"
    tagged.filter(F.col("status").isin("no_valid_spec", "gaps")).select(
        "chain_id", "status").write.parquet(quarantine_path)
    chains = tagged.filter(F.col("status") == "resume").select(
        "chain_id", F.col("last.x").alias("start"), "iterations",
        F.col("proposal_std").alias("scale"),
        stream_id(F.col("seed"), F.col("chain_id")).alias("stream"),
        F.col("n").cast("double").alias("n"), F.col("k").cast("double").alias("k"),
        (F.col("last.iter") + 1).alias("first_iter"))
    attempt = f"{out}/draws/attempt={uuid.uuid4().hex[:12]}"
    metropolis_draws(chains, "chain_id", spark.sparkContext.defaultParallelism).write.parquet(attempt)
    return spark.read.parquet(attempt)


def slice_chain_failures(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid slice chains of the registry that exceeded the try limit in some step.

    Runs the slice job and returns its failure report: chain_id and the
    chain's settings.  Such chains have no rows in the draws table.
    """
    out = out_dir or scratch_path(spark, "slice_chains")
    slice_chain_job(spark, data_dir, out)
    failed = spark.read.parquet(f"{out}/failed")
    specs = spark.read.parquet(f"{out}/specs")
    return failed.join(specs, "chain_id").select("chain_id", "unit_id", "start", "iterations",
                                                 "width", "bracket", "seed")


def chain_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Progress of every registered chain against its stored draws.

    One row per chain_specs row: sampler, valid, reason, iterations, stored
    (stored iters), last_iter, and status: ``invalid`` for quarantined
    specs; ``not_started`` without stored draws; ``gaps`` when the stored
    iters are not 0..last_iter; ``complete`` when they are 0..iterations-1;
    ``resumable`` when they stop short of that; ``overrun`` when they go past.
    """
    specs = _specs(spark, data_dir).select("chain_id", "sampler", "valid", "reason", "iterations")
    shape = stored_draws_frame(read_table(spark, data_dir, "chain_draws")).groupBy("chain_id").agg(
        F.count(F.lit(1)).alias("stored"), F.min("iter").alias("lo"), F.max("iter").alias("last_iter"))
    joined = specs.join(shape, "chain_id", "left")
    contiguous = (F.col("lo") == 0) & (F.col("stored") == F.col("last_iter") + 1)
    status = (F.when(~F.col("valid"), "invalid")
              .when(F.col("stored").isNull(), "not_started")
              .when(~contiguous, "gaps")
              .when(F.col("last_iter") == F.col("iterations") - 1, "complete")
              .when(F.col("last_iter") < F.col("iterations") - 1, "resumable")
              .otherwise("overrun"))
    return joined.select("chain_id", "sampler", "valid", "reason", "iterations",
                         F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored"),
                         "last_iter", status.alias("status"))


CHAIN_PROGRESS_SQL = f"""
WITH v AS ({CHAIN_SPECS_VALIDATE_SQL}),
{STORED_DRAWS_CTE},
shape AS (SELECT chain_id, count(*) AS stored, min(iter) AS lo, max(iter) AS last_iter
          FROM stored GROUP BY chain_id)
SELECT v.chain_id, v.sampler, v.valid, v.reason, c.iterations,
       CAST(coalesce(s.stored, 0) AS BIGINT) AS stored, s.last_iter,
       CASE WHEN NOT v.valid THEN 'invalid'
            WHEN s.stored IS NULL THEN 'not_started'
            WHEN NOT (s.lo = 0 AND s.stored = s.last_iter + 1) THEN 'gaps'
            WHEN s.last_iter = c.iterations - 1 THEN 'complete'
            WHEN s.last_iter < c.iterations - 1 THEN 'resumable'
            ELSE 'overrun' END AS status
FROM v JOIN chain_specs c USING (chain_id) LEFT JOIN shape s USING (chain_id)
"""
