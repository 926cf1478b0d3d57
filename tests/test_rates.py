"""Pooled rates against a grid search, comparisons against exact sums, words against plain Python."""

import math
import re
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from statframe.functions.gamma import digamma, log_gamma, trigamma
from statframe.operators.rates import chance_higher, fit_shared_rates
from statframe.plans import rate_jobs
from statframe.sources.tables import SCHEMAS
from tests.conftest import write_table
from tests.oracle import assert_same

TS = datetime(2026, 1, 1)


def test_gamma_functions():
    x = np.array([0.01, 0.3, 1.0, 2.5, 9.0, 40.0, 1e4, 1e9])
    assert np.allclose(log_gamma(x), [math.lgamma(v) for v in x], rtol=1e-12, atol=1e-12)
    h = 1e-4 * x
    slopes = (log_gamma(x + h) - log_gamma(x - h)) / (2 * h)
    assert np.allclose(digamma(x), slopes, rtol=1e-5)
    assert np.allclose(trigamma(x), (digamma(x + h) - digamma(x - h)) / (2 * h), rtol=1e-5)


def log_beta(a, b):
    return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)


def likelihood(counts, a, b):
    return sum(c * (log_beta(k + a, n - k + b) - log_beta(a, b)) for (n, k), c in counts.items())


@pytest.mark.parametrize("a,b,units", [(2.0, 5.0, 400), (0.3, 0.2, 300), (3000.0, 9000.0, 200),
                                       (1.0, 400.0, 500), (5.0, 5.0, 1)])
def test_shared_rates_are_as_likely_as_any_on_a_grid(spark, a, b, units):
    rng = np.random.default_rng(4)
    n = rng.integers(0, 60, units)
    k = rng.binomial(n, rng.beta(a, b, units))
    frame = spark.createDataFrame([(int(x), int(y)) for x, y in zip(n, k)], "n long, k long")
    counts = Counter(zip(n.tolist(), k.tolist()))
    found = fit_shared_rates(frame)
    assert all(0.01 <= x <= 10_000 for x in found)
    axis = np.geomspace(0.01, 10_000, 60)
    near = [tuple(x * f for x, f in zip(found, fs)) for fs in np.exp(rng.normal(0, 0.05, (200, 2)))]
    best = max(likelihood(counts, *p) for p in [(x, y) for x in axis for y in axis] + [
        p for p in near if all(0.01 <= x <= 10_000 for x in p)])
    assert likelihood(counts, *found) > best - 0.01


def test_pooled_rates_lie_between_own_and_shared(spark, scratch):
    rng = np.random.default_rng(9)
    rows = [(len_, unit, TS, int(rng.random() < unit / 40) if unit else None, 1.0, None, TS)
            for len_, unit in enumerate(rng.integers(0, 40, 2000).tolist())]
    write_table(spark, scratch, "trials", rows + rows[:100], SCHEMAS["trials"])
    found = rate_jobs.unit_rates_pooled(spark, scratch).collect()
    assert len(found) == 40
    for r in found:
        shared = r.a / (r.a + r.b)
        own = r.k / r.n if r.n else shared
        assert min(own, shared) - 1e-12 <= r.rate <= max(own, shared) + 1e-12


def exact_chance(n_a, k_a, n_b, k_b):
    """The same probability as a finite sum over beta functions."""
    a, b, c, d = k_a + 1, n_a - k_a + 1, k_b + 1, n_b - k_b + 1
    return sum(math.exp(log_beta(c + i, b + d) - math.log(b + i) - log_beta(1 + i, b)
                        - log_beta(c, d)) for i in range(a))


@pytest.mark.parametrize("counts", [(1, 1, 1, 0), (0, 0, 0, 0), (0, 0, 50, 3), (10, 0, 12, 0),
                                    (500, 480, 400, 390), (10 ** 6, 250_300, 10 ** 6, 250_000),
                                    (10 ** 6, 0, 10 ** 6, 1), (3, 1, 10 ** 6, 333_333)])
def test_chance_equals_an_exact_sum(counts):
    assert chance_higher(*counts) == pytest.approx(exact_chance(*counts), abs=1e-3)


def test_channels_are_compared_once_per_pair(spark, scratch):
    names = ["web", " Web", "WEB ", "app", None, "  ", "store"]
    rows = [(k, 1, TS, k % 3 % 2, 1.0, names[k % 7], TS) for k in range(700)]
    rows.append((0, 1, TS, None, 1.0, "web", TS + timedelta(days=1)))
    write_table(spark, scratch, "trials", rows, SCHEMAS["trials"])
    found = {(r.channel_a, r.channel_b): r for r in
             rate_jobs.channel_rate_comparison(spark, scratch).collect()}
    assert set(found) == {("app", "store"), ("app", "web"), ("store", "web")}
    r = found["app", "web"]
    current = [(names[k % 7], k % 3 % 2) for k in range(1, 700)]
    web = [o for name, o in current if name and name.strip().lower() == "web"]
    assert (r.n_b, r.k_b, r.n_a) == (len(web), sum(web), 100)
    assert r.p_a_higher == pytest.approx(exact_chance(r.n_a, r.k_a, r.n_b, r.k_b), abs=1e-3)


WHITE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


def write_trials(spark, folder, trials):
    """Trials given as (unit, seconds after the start, outcome, channel)."""
    write_table(spark, folder, "trials", [
        (i, unit, TS + timedelta(seconds=at), outcome, 1.0, channel, TS)
        for i, (unit, at, outcome, channel) in enumerate(trials)], SCHEMAS["trials"])


def test_rate_changes_equal_sql(spark, sf001):
    assert_same(rate_jobs.unit_rate_changes(spark, sf001), sf001, rate_jobs.UNIT_RATE_CHANGES_SQL, 1e-7)


def test_rate_changes_of_known_units(spark, scratch):
    trials = [(1, 0, 0, None), (1, 9, 1, None), (2, 5, 1, None), (2, 5, 0, None), (3, 1, None, None)]
    # A long run of failures, then of successes, hours apart and within one hour.
    trials += [(4, 1000 * k, int(k >= 2000), None) for k in range(4000)]
    trials += [(5, k, int(k >= 700), None) for k in range(1000)]
    write_trials(spark, scratch, trials)
    found = {r.unit_id: r for r in rate_jobs.unit_rate_changes(spark, scratch).collect()}
    assert sorted(found) == [1, 2, 4, 5]
    assert found[1].p_changed == pytest.approx(0.6) and found[1].change_ts == TS + timedelta(seconds=9)
    assert tuple(found[2])[1:] == (2, 1, 0.0, None, None, None)
    assert found[4].p_changed == 1 and found[4].change_ts == TS + timedelta(seconds=2_000_000)
    assert found[4].rate_before == pytest.approx(1 / 2002)
    assert found[5].change_ts == TS + timedelta(seconds=700)
    assert found[5].rate_after == pytest.approx(301 / 302)


def test_effects_equal_a_plain_fit(spark, scratch):
    rng = np.random.default_rng(6)
    names = ["web", " Web ", "app", "store", None, "  "]
    trials = [(int(u), 0, int(rng.random() < (0.9 if c in (0, 1) else 0.2 + u / 40)), names[c])
              for u, c in zip(rng.zipf(1.5, 3000) % 25, rng.integers(0, 6, 3000))]
    trials += [(99, 0, 1, "app")] * 400 + [(98, 0, 0, "rare")]
    write_trials(spark, scratch, trials + [(97, 0, None, "web")])
    found = {(r.factor, r.level): r for r in rate_jobs.trial_outcome_effects(spark, scratch).collect()}

    keys = sorted(found)
    x, y = np.zeros((len(trials), len(keys))), np.array([t[2] for t in trials], float)
    for row, (unit, _, _, channel) in zip(x, trials):
        row[keys.index(("base", ""))] = row[keys.index(("unit", str(unit)))] = 1
        if (name := (channel or "").strip().lower()):
            row[keys.index(("channel", name))] = 1
    assert x.any(axis=0).all()
    effects = np.zeros(len(keys))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ effects))
        bend = (x.T * (p * (1 - p))) @ x + np.eye(len(keys))
        effects += np.linalg.solve(bend, x.T @ (y - p) - effects)
    sd = np.sqrt(np.diag(np.linalg.inv(bend)))
    for at, key in enumerate(keys):
        row = found[key]
        assert (row.n, row.k) == (x[:, at].sum(), x[:, at] @ y)
        assert row.effect == pytest.approx(effects[at], rel=1e-6, abs=1e-8)
        assert row.sd == pytest.approx(sd[at], rel=1e-6)


def test_effects_without_trials(spark, scratch):
    write_table(spark, scratch, "trials", [], SCHEMAS["trials"])
    assert [tuple(r) for r in rate_jobs.trial_outcome_effects(spark, scratch).collect()] == [
        ("base", "", 0, 0, 0.0, 1.0)]
    assert rate_jobs.unit_rate_changes(spark, scratch).count() == 0
