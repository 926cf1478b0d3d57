"""Success rates of many units: a shared prior fitted to all of them, and comparisons.

A unit's rate comes from a beta distribution that all units share, and its k
successes in n trials from that rate.  The log likelihood of the shared a and b
is a sum over three histograms, those of k, n - k and n, so its size does not
depend on how many units there are.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.functions.gamma import digamma, log_gamma, trigamma
from statframe.sources.staging import staged

# Bounds of a and b, and points per axis of the first, coarse search.
LOWEST, HIGHEST = 0.01, 10_000.0
GRID = 12
# A step that gains less than this in log likelihood ends the search.
LEAST_GAIN = 1e-5
MAX_STEPS = 60
# Points at which a rate's density is known when two rates are compared.
DENSITY_POINTS = 4001


def _histograms(counts: DataFrame) -> DataFrame:
    """How often each value occurs as k, as n - k and as n: which, value, units."""
    values = F.array(F.col("k"), F.col("n") - F.col("k"), F.col("n"))
    return counts.select(F.posexplode(values).alias("which", "value")).filter(
        "value > 0").groupBy("which", "value").agg(F.count(F.lit(1)).alias("units"))


def _likelihoods(histograms: DataFrame, points: np.ndarray) -> np.ndarray:
    """For each (a, b): log likelihood, its gradient (2) and second derivatives (aa, ab, bb)."""
    def partial(batches):
        total = np.zeros((len(points), 6))
        for batch in batches:
            for which, rows in batch.groupby("which"):
                # k belongs to a, n - k to b and n to their sum, which counts against them.
                x = (points[:, 0], points[:, 1], points.sum(axis=1))[which][:, None]
                value, units = rows["value"].to_numpy(np.float64), rows["units"].to_numpy()
                level, slope, bend = ((f(x + value) - f(x)) @ units
                                      for f in (log_gamma, digamma, trigamma))
                if which == 2:
                    total -= np.column_stack([level, slope, slope, bend, bend, bend])
                else:
                    total[:, [0, 1 + which, 3 + 2 * which]] += np.column_stack([level, slope, bend])
        yield pd.DataFrame({"point": np.arange(len(points)), "terms": list(total)})

    terms = [F.sum(F.col("terms")[k]).alias(f"t{k}") for k in range(6)]
    sums = histograms.mapInPandas(partial, "point int, terms array<double>").groupBy("point").agg(
        *terms).toPandas().sort_values("point")
    return sums[[f"t{k}" for k in range(6)]].to_numpy()


def _next_points(point: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Newton steps from a point, on a log scale, damped to different degrees and within bounds."""
    _, da, db, daa, dab, dbb = terms
    slope = np.array([da, db]) * point
    bend = np.array([[daa, dab], [dab, dbb]]) * np.outer(point, point) + np.diag(slope)
    steps = []
    # Where one of the two sits on its bound, the other one moves alone.
    for free in ([0, 1], [0], [1]):
        inner = bend[np.ix_(free, free)]
        scale = np.abs(np.linalg.eigvalsh(inner)).max() + 1e-12
        for damping in (0, 1e-4, 1e-2, 0.1, 1, 10, 100):
            matrix = inner - damping * scale * np.eye(len(free))
            if np.linalg.eigvalsh(matrix).max() < -1e-14 * scale:
                step = np.zeros(2)
                step[free] = np.clip(-np.linalg.solve(matrix, slope[free]), -3, 3)
                steps.append(step)
    return np.clip(point * np.exp(steps), LOWEST, HIGHEST) if steps else point[None]


def fit_shared_rates(counts: DataFrame) -> tuple[float, float]:
    """The a and b of greatest likelihood for units with ``n`` trials and ``k`` successes."""
    histograms = staged(_histograms(counts), "rate-histograms")
    axis = np.geomspace(LOWEST, HIGHEST, GRID)
    points = np.array(list(product(axis, axis)))
    best, best_terms = None, None
    for _ in range(MAX_STEPS):
        terms = _likelihoods(histograms, points)
        if not len(terms):
            # Without a single trial every a and b is as likely.
            return 1.0, 1.0
        at = int(terms[:, 0].argmax())
        gain = np.inf if best is None else terms[at, 0] - best_terms[0]
        if gain > 0:
            best, best_terms = points[at], terms[at]
        if gain < LEAST_GAIN:
            break
        points = _next_points(best, best_terms)
    return float(best[0]), float(best[1])


def _rate_density(n: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places on the log-odds scale, density and distribution of a rate after k of n successes."""
    a, b = k + 1.0, n - k + 1.0
    centre, reach = np.log(a / b), 10 * np.sqrt(1 / a + 1 / b)
    t = np.linspace(centre - reach - 40 / a, centre + reach + 40 / b, DENSITY_POINTS)
    # In log space, as the density itself is far too small after many trials.
    log_density = -a * np.logaddexp(0, -t) - b * np.logaddexp(0, t)
    density = np.exp(log_density - log_density.max())
    below = np.concatenate([[0.0], np.cumsum((density[1:] + density[:-1]) / 2)])
    return t, density / below[-1], below / below[-1]


def chance_higher(n_a: int, k_a: int, n_b: int, k_b: int) -> float:
    """The probability that the rate behind k_a of n_a successes is above that behind k_b of n_b."""
    t, density, _ = _rate_density(n_a, k_a)
    places, _, below = _rate_density(n_b, k_b)
    return float(density @ np.interp(t, places, below, left=0.0, right=1.0))
