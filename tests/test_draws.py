"""Stored-draw jobs and trial jobs against SQL and brute-force checks."""

import math

import pytest
from pyspark.sql import functions as F

from statframe.plans import draw_jobs, trial_jobs
from tests.oracle import assert_same


@pytest.mark.parametrize("job", ["chain_draws_merge", "first_draws", "thin_draws", "chain_summary",
                                 "posterior_interval_per_chain", "pooled_draw_moments",
                                 "split_rhat"])
def test_draw_jobs_match_sql(spark, sf001, job):
    assert_same(getattr(draw_jobs, job)(spark, sf001), sf001, getattr(draw_jobs, job.upper() + "_SQL"))


@pytest.mark.parametrize("job", ["trials_upsert", "unit_trial_counts", "score_density",
                                 "score_trial_amounts", "attach_params"])
def test_trial_jobs_match_sql(spark, sf001, job):
    assert_same(getattr(trial_jobs, job)(spark, sf001), sf001, getattr(trial_jobs, job.upper() + "_SQL"))


def test_approx_quantiles_within_rank_bounds(spark, sf001):
    approx = {r.chain_id: r for r in draw_jobs.approx_draw_quantiles(spark, sf001).collect()}
    draws = draw_jobs.stored_draws(spark, sf001).filter("iter >= 50").groupBy("chain_id").agg(
        F.sort_array(F.collect_list("x")).alias("xs")).collect()
    for row in draws:
        xs, n = row.xs, len(row.xs)
        est = approx[row.chain_id]
        assert est.n == n
        for q, got in ((0.05, est.q05), (0.5, est.q50), (0.95, est.q95)):
            r = math.ceil(q * n)
            lo = xs[max(1, r - math.ceil(0.01 * n)) - 1]
            hi = xs[min(n, r + math.ceil(0.01 * n)) - 1]
            assert lo <= got <= hi


def test_effective_sample_size_is_bounded(spark, sf001):
    rows = draw_jobs.effective_sample_size(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.ess is None or 0 < r.ess <= r.n


def test_exact_quantiles_with_a_hot_chain(spark):
    """One chain holds most draws (with ties); others hold one to three."""
    import random

    from statframe.operators.diagnostics import exact_quantiles

    rnd = random.Random(7)
    rows = [(1, i, float(rnd.randint(0, 50))) for i in range(3000)]
    rows += [(2, 0, 0.5), (3, 0, 2.0), (3, 1, 1.0), (4, 0, -1.0), (4, 1, -1.0), (4, 2, 3.0)]
    draws = spark.createDataFrame(rows, "chain_id bigint, iter bigint, x double")
    probs = {"q05": 0.05, "q50": 0.5, "q95": 0.95}
    got = {r.chain_id: r for r in exact_quantiles(draws, probs, partitions=7).collect()}
    for cid in {r[0] for r in rows}:
        xs = sorted(r[2] for r in rows if r[0] == cid)
        n = len(xs)
        want = [xs[max(1, math.ceil(q * n)) - 1] for q in probs.values()]
        assert got[cid].n == n
        assert [got[cid].q05, got[cid].q50, got[cid].q95] == want


def test_effective_sample_size_matches_batch_means_by_hand(spark, sf001):
    import numpy as np

    stored = draw_jobs.stored_draws(spark, sf001).filter("iter >= 50").select(
        "chain_id", "iter", "x").toPandas()
    want = {}
    for cid, grp in stored.groupby("chain_id"):
        x = grp.sort_values("iter")
        n = len(x)
        a = max(1, int(math.floor(math.sqrt(n))))
        batch = ((x["iter"] - x["iter"].min()) // a).to_numpy()
        means = [x["x"].to_numpy()[batch == b].mean() for b in np.unique(batch)
                 if (batch == b).sum() == a]
        var_x = x["x"].var(ddof=1) if n > 1 else float("nan")
        var_bm = np.var(means, ddof=1) if len(means) >= 2 else float("nan")
        ok = n > 1 and var_x > 0 and len(means) >= 2 and var_bm > 0
        want[cid] = min(n, n / (a * var_bm / var_x)) if ok else None
    got = {r.chain_id: r.ess for r in draw_jobs.effective_sample_size(spark, sf001).collect()}
    assert set(got) == set(want)
    for cid, ess in want.items():
        if ess is None:
            assert got[cid] is None
        else:
            assert math.isclose(got[cid], ess, rel_tol=1e-9)


def test_effective_sample_size_of_a_chain_that_never_moved(spark):
    """Such a chain has no variance, so its autocorrelation is not defined; others keep theirs."""
    from statframe.operators.diagnostics import effective_sample_size

    rows = [(1, i, 0.5) for i in range(20)] + [(2, i, float(i * 7 % 5)) for i in range(20)] + [(3, 0, 1.0)]
    draws = spark.createDataFrame(rows, "chain_id bigint, iter bigint, x double")
    got = {r.chain_id: r for r in effective_sample_size(draws).collect()}
    assert (got[1].n, got[1].tau, got[1].ess) == (20, None, None)
    assert (got[3].n, got[3].tau, got[3].ess) == (1, None, None)
    assert math.isclose(got[2].ess * got[2].tau, 20)
