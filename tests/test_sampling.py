"""Samplers: brute-force replays, determinism, laws and target moments."""

import os
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from statframe.functions.rng import stream_id, uniforms
from statframe.operators import sampling
from statframe.operators.sampling import metropolis_draws, slice_draws
from statframe.plans import chain_jobs, draw_jobs, trial_jobs
from statframe.sources.tables import SCHEMAS
from tests.conftest import write_table
from tests.oracle import assert_same

TARGET_MEAN = 1.269905
TARGET_P_LE_1 = 0.225708


def chains_df(spark, rows):
    df = spark.createDataFrame(
        rows, "chain_id bigint, start double, iterations bigint, scale double, seed bigint, "
              "n double, k double, bracket string")
    return df.withColumn("stream", stream_id(F.col("seed"), F.col("chain_id")))


def density(x, n, k):
    if n is None:
        return (2 - x) ** 2 * (x ** 3 + 1) ** 3 if 0 <= x <= 2 else 1e-8
    return x ** k * (1 - x) ** (n - k) if 0 < x < 1 else 0.0


def replay_metropolis(stream, start, steps, s, n=None, k=None):
    """A plain one-chain loop with direct density ratios, for comparison."""
    x, out = start, []
    for t in range(steps):
        u0, u1, u2 = (uniforms(np.array([stream], dtype=np.uint64), t, slot)[0] for slot in range(3))
        y = x + s * np.sqrt(-2.0 * np.log(u0)) * np.cos(2.0 * np.pi * u1)
        with np.errstate(all="ignore"):
            ratio = np.float64(density(y, n, k)) / np.float64(density(x, n, k))
        if ratio >= 1 or u2 < ratio:
            x = y
        out.append(x)
    return out


def replay_slice(stream, start, steps, w, fixed=False, n=None, k=None):
    x, out = start, []
    for t in range(steps):
        u = lambda slot: uniforms(np.array([stream], dtype=np.uint64), t, slot)[0]
        h = u(0) * density(x, n, k)
        lo = x - w * u(1)
        hi = x + w * ((1 - u(1)) if fixed else u(2))
        slot = 3
        while True:
            y = lo + (hi - lo) * u(slot)
            if density(y, n, k) >= h:
                break
            if y > x:
                hi = y
            else:
                lo = y
            slot += 1
        x = y
        out.append(x)
    return out


def _sid(spark, seed, key):
    return spark.range(1).select(stream_id(F.lit(seed), F.lit(key))).first()[0]


def test_metropolis_matches_replay(spark):
    rows = [(1, 0.0, 150, 0.5, 7, None, None, None), (2, 2.0, 150, 0.9, 8, None, None, None),
            (3, 0.4, 150, 0.1, 9, 20.0, 6.0, None)]
    draws = metropolis_draws(chains_df(spark, rows)).collect()
    for cid, start, steps, s, seed, n, k, _ in rows:
        got = [r.x for r in sorted((r for r in draws if r.chain_id == cid), key=lambda r: r.iter)]
        want = replay_metropolis(_sid(spark, seed, cid), start, steps, s, n, k)
        assert np.allclose(got, want, rtol=1e-12, atol=0)


def test_slice_matches_replay(spark):
    rows = [(1, 1.0, 120, 0.1, 7, None, None, "independent"),
            (2, 1.0, 120, 0.3, 8, None, None, "fixed"),
            (3, 0.3, 120, 0.1, 9, 30.0, 10.0, "independent")]
    draws = slice_draws(chains_df(spark, rows)).collect()
    for cid, start, steps, w, seed, n, k, bracket in rows:
        got = [r.x for r in sorted((r for r in draws if r.chain_id == cid), key=lambda r: r.iter)]
        want = replay_slice(_sid(spark, seed, cid), start, steps, w, bracket == "fixed", n, k)
        assert np.allclose(got, want, rtol=1e-12, atol=0)
        moves = np.abs(np.diff([start] + got))
        assert moves.max() < w


def test_draws_do_not_depend_on_partitioning(spark):
    rows = [(c, 0.5, 40 + c, 0.5, 42, None if c % 2 else 10.0, None if c % 2 else 4.0,
             "fixed" if c % 3 else None) for c in range(30)]
    chains = chains_df(spark, rows)
    base = sorted(metropolis_draws(chains, partitions=1).collect())
    assert sorted(metropolis_draws(chains, partitions=7).collect()) == base
    sl = sorted(slice_draws(chains, partitions=1).collect())
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        assert sorted(slice_draws(chains, partitions=5, max_cells=100).collect()) == sl
        assert sorted(metropolis_draws(chains, partitions=3, max_cells=100).collect()) == base
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    counts = {r.chain_id: r.c for r in spark.createDataFrame(base).groupBy("chain_id")
              .agg(F.count("*").alias("c")).collect()}
    assert counts == {c: 40 + c for c in range(30)}


def test_continuing_a_chain_equals_an_uninterrupted_run(spark):
    rows = [(c, 0.0, 300, 0.5, 3, None, None, None) for c in range(5)]
    full = {(r.chain_id, r.iter): r.x for r in metropolis_draws(chains_df(spark, rows)).collect()}
    resumed = chains_df(spark, [(c, full[(c, 99)], 300, 0.5, 3, None, None, None) for c in range(5)])
    resumed = resumed.withColumn("first_iter", F.lit(100).cast("bigint"))
    tail = {(r.chain_id, r.iter): r.x for r in metropolis_draws(resumed).collect()}
    assert tail == {k: v for k, v in full.items() if k[1] >= 100}


@pytest.mark.parametrize("sampler,bracket", [("metropolis", None), ("slice", "fixed")])
def test_pooled_draws_match_target_moments(spark, sampler, bracket):
    rows = [(c, 1.0, 4000, 0.5 if sampler == "metropolis" else 0.3, 11, None, None, bracket)
            for c in range(48)]
    chains = chains_df(spark, rows)
    draws = metropolis_draws(chains) if sampler == "metropolis" else slice_draws(chains)
    after = draws.filter(F.col("iter") >= 2000)
    per_chain = after.groupBy("chain_id").agg(F.avg("x").alias("m")).toPandas()["m"]
    pooled = after.agg(F.avg("x"), F.avg((F.col("x") <= 1).cast("double"))).first()
    tol = max(4 * per_chain.std() / np.sqrt(len(per_chain)), 0.01)
    assert abs(pooled[0] - TARGET_MEAN) < tol
    assert abs(pooled[1] - TARGET_P_LE_1) < 0.05


def test_unit_posteriors(spark, sf001):
    counts = trial_jobs.unit_trial_counts(spark, sf001)
    for job in (chain_jobs.unit_posterior_metropolis, chain_jobs.unit_posterior_slice):
        stats = job(spark, sf001).groupBy("unit_id").agg(
            F.count("*").alias("c"), F.min("x").alias("lo"), F.max("x").alias("hi"),
            F.avg("x").alias("m")).join(counts, "unit_id")
        rows = stats.collect()
        assert len(rows) == counts.count()
        assert all(r.c == 200 and 0 < r.lo and r.hi < 1 for r in rows)
        small = [r.m - (r.k + 1) / (r.n + 2) for r in rows if r.n <= 50]
        assert abs(np.mean(small)) < 0.05


def test_chain_jobs_follow_the_registry(spark, sf001):
    specs = chain_jobs.chain_specs_validate(spark, sf001)
    valid = {r.chain_id: r for r in specs.join(
        spark.read.parquet(os.path.join(sf001, "chain_specs.parquet")).select("chain_id", "iterations"),
        "chain_id").filter("valid").collect()}
    draws = chain_jobs.run_chains(spark, sf001)
    counts = {r.chain_id: r.c for r in draws.groupBy("chain_id").agg(F.count("*").alias("c")).collect()}
    assert counts == {cid: r.iterations for cid, r in valid.items()}
    assert_same(specs, sf001, chain_jobs.CHAIN_SPECS_VALIDATE_SQL)


def test_run_chains_resumes_after_a_failed_group(spark, sf001, scratch, monkeypatch):
    clean = chain_jobs.run_chains(spark, sf001, os.path.join(scratch, "clean"), groups=1)
    real = chain_jobs._write_draws
    calls = {"n": 0}

    def flaky(*args):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("executor lost")
        return real(*args)

    out = os.path.join(scratch, "interrupted")
    monkeypatch.setattr(chain_jobs, "_write_draws", flaky)
    monkeypatch.setattr(chain_jobs, "ThreadPoolExecutor", _SerialPool)
    with pytest.raises(RuntimeError):
        chain_jobs.run_chains(spark, sf001, out, groups=4)
    monkeypatch.setattr(chain_jobs, "_write_draws", real)
    resumed = chain_jobs.run_chains(spark, sf001, out)
    assert calls["n"] == 2
    assert resumed.exceptAll(clean).count() == 0 and clean.exceptAll(resumed).count() == 0


class _SerialPool:
    """Runs group jobs one after another so the failing call is predictable."""

    def __init__(self, max_workers=None):
        pass

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False

    def map(self, fn, items):
        return [fn(i) for i in items]


def test_chain_resume_completes_stopped_chains(spark, sf001, scratch):
    out = os.path.join(scratch, "resume")
    new = chain_jobs.chain_resume(spark, sf001, out)
    stored = draw_jobs.stored_draws(spark, sf001).select("chain_id", "iter")
    assert new.join(stored, ["chain_id", "iter"]).count() == 0
    spec = spark.read.parquet(os.path.join(sf001, "chain_specs.parquet")).select("chain_id", "iterations")
    total = stored.join(new.select("chain_id").distinct(), "chain_id").unionByName(
        new.select("chain_id", "iter")).groupBy("chain_id").agg(F.count("*").alias("c"))
    bad = total.join(spec, "chain_id").filter(F.col("c") != F.col("iterations"))
    assert bad.count() == 0
    assert new.count() > 0
    assert chain_jobs.chain_resume(spark, sf001, out).count() == 0


def test_custom_log_density(spark):
    """A standard normal target supplied by the caller."""
    rows = [(c, 0.0, 3000, 1.0, 5, None, None, "fixed") for c in range(24)]
    chains = chains_df(spark, rows)
    normal = lambda x, chain: -0.5 * x * x
    for draws in (metropolis_draws(chains, log_density=normal),
                  slice_draws(chains, log_density=normal)):
        m = draws.filter("iter >= 500").agg(F.avg("x"), F.var_samp("x")).first()
        assert abs(m[0]) < 0.15 and abs(m[1] - 1.0) < 0.15


def test_density_sees_every_column_of_its_chain(spark):
    """Targets with a centre and a kind of their own, numbers and text alike."""
    rows = [(c, float(10 * c), 1500, 1.0, 5, None, None, "fixed") for c in range(24)]
    chains = chains_df(spark, rows).drop("n", "k").withColumns({
        "centre": 10.0 * F.col("chain_id"), "kind": F.when(F.col("chain_id") % 2 == 0, "narrow")})

    def log_density(x, chain):
        width = np.where(chain["kind"] == "narrow", 0.5, 1.0)
        return -0.5 * ((x - chain["centre"]) / width) ** 2

    for draws in (metropolis_draws(chains, log_density=log_density),
                  slice_draws(chains, log_density=log_density)):
        moments = draws.join(chains, "chain_id").filter("iter >= 100").groupBy(
            F.col("kind").isNotNull().alias("narrow")).agg(
            F.avg(F.col("x") - F.col("centre")).alias("mean"),
            F.avg((F.col("x") - F.col("centre")) ** 2).alias("variance")).collect()
        for r in moments:
            assert abs(r["mean"]) < 0.1
            assert abs(r["variance"] / (0.25 if r["narrow"] else 1.0) - 1) < 0.15


def test_mean_amounts_follow_their_laws(spark, scratch):
    """1,000 made-up units with 1 to 40 amounts, missing, negative and infinite ones among them."""
    ts = datetime(2026, 1, 1)
    rng, rows = np.random.default_rng(3), []
    for unit in range(1000):
        for amount in rng.exponential(unit + 1.0, 1 + unit % 40):
            rows.append((len(rows), unit, ts, 1, float(amount), "web", ts))
    rows += [(10 ** 6 + k, 5000 + k, ts, 1, amount, "web", ts)
             for k, amount in enumerate([None, -3.0, 0.0, float("inf"), float("nan")])]
    # A later arrival replaces an amount.
    rows.append((0, 0, ts, 1, 7.0, "web", datetime(2026, 1, 2)))
    write_table(spark, scratch, "trials", rows, SCHEMAS["trials"])
    draws = chain_jobs.amount_mean_draws(spark, scratch).toPandas()
    assert draws.groupby("unit_id").size().eq(400).all() and draws["unit_id"].nunique() == 1000
    current = {row[0]: row for row in rows}.values()
    amounts = pd.DataFrame([(r[1], r[4]) for r in current], columns=["unit_id", "amount"])
    per_unit = amounts.groupby("unit_id")["amount"].agg(["size", "sum"])
    late = draws[draws["iter"] >= 50].join(per_unit, on="unit_id")
    ratio = late["sum"] * np.exp(-late["x"]) / late["size"]
    assert abs(ratio.mean() - 1) < 0.02
    assert abs((late["size"] * (ratio - 1) ** 2).mean() - 1) < 0.1
    assert draws[draws["unit_id"] == 0]["x"].between(np.log(0.01), np.log(7e4)).all()


def test_failed_chains_are_not_in_written_tables(spark, scratch, monkeypatch):
    """A made-up registry with one chain whose bracket is far too wide."""
    ts = datetime(2026, 1, 1)
    specs = [(1, None, "slice", 1.0, 50, None, 0.5, None, 7, ts),
             (2, None, "slice", 1.0, 50, None, 1e300, None, 7, ts),
             (3, None, "metropolis", 1.0, 50, 0.5, None, None, 7, ts),
             (4, None, "gibbs", 1.0, 50, 0.5, None, None, 7, ts)]
    write_table(spark, scratch, "chain_specs", specs, SCHEMAS["chain_specs"])
    write_table(spark, scratch, "trials", [], SCHEMAS["trials"])
    monkeypatch.setattr(sampling, "MAX_SLICE_TRIES", 20)

    def written(path):
        return sorted({r[0] for r in spark.read.parquet(path).select("chain_id").collect()})

    chain_jobs.slice_chain_job(spark, scratch, f"{scratch}/slice")
    assert (written(f"{scratch}/slice/draws"), written(f"{scratch}/slice/failed")) == ([1], [2])
    chain_jobs.metropolis_chain_job(spark, scratch, f"{scratch}/metropolis")
    assert written(f"{scratch}/metropolis/draws") == [3]
    assert chain_jobs.run_chains(spark, scratch, f"{scratch}/all", groups=2).count() == 100
    assert written(f"{scratch}/all/draws") == [1, 3]
    assert [r.chain_id for r in chain_jobs.slice_chain_failures(spark, scratch).collect()] == [2]
    chain_jobs.chain_specs_validate(spark, scratch, f"{scratch}/checked")
    quarantine = spark.read.parquet(f"{scratch}/checked/quarantine").collect()
    assert [(r.chain_id, r.reason) for r in quarantine] == [(4, "unknown_sampler")]


def test_step_windows_do_not_change_draws(spark):
    rows = [(c, 0.5, 97 + c, 0.4, 1, None if c % 2 else 12.0, None if c % 2 else 5.0,
             "fixed" if c % 3 else None) for c in range(6)]
    chains = chains_df(spark, rows)
    for sampler in (metropolis_draws, slice_draws):
        whole = sorted(sampler(chains, partitions=2).collect())
        windowed = sorted(sampler(chains, partitions=2, max_cells=10).collect())
        assert windowed == whole


def test_drop_failed_removes_every_row_of_a_failed_chain(spark):
    from statframe.operators.sampling import drop_failed

    rows = [(1, 0, 0.1), (1, 1, 0.2), (2, 0, 0.3), (2, 1, 0.4), (2, -1, float("nan")), (3, 0, 0.5)]
    draws = spark.createDataFrame(rows, "chain_id bigint, iter bigint, x double")
    kept, failed = drop_failed(draws)
    assert sorted((r.chain_id, r.iter) for r in kept.collect()) == [(1, 0), (1, 1), (3, 0)]
    assert [r.chain_id for r in failed.collect()] == [2]


def test_long_chains_advance_together():
    """Thousands of long chains share each step; only much shorter ones get their own group."""
    from statframe.operators.sampling import _groups

    lengths = np.array([10_000] * 3000 + [6_000] * 5 + [400] * 700 + [1])
    groups = list(_groups(np.arange(len(lengths)), lengths))
    assert [len(g) for g in groups] == [3005, 700, 1]
    assert np.concatenate(groups).tolist() == list(range(len(lengths)))
