"""Per-key Markov chain Monte Carlo: Metropolis-Hastings and slice sampling.

Each row of a chains table is one independent chain.  The chains are hash
partitioned by key over an explicit number of partitions and run with
``mapInPandas``; inside a task the chains of an Arrow batch advance together,
one vectorised NumPy step at a time, grouped by similar length so that
finished chains waste no work.  Output is emitted one window of steps at a time,
so a task holds at most ``max_cells`` draws in memory.

Random numbers are counter-based (see :mod:`statframe.functions.rng`), so the
draws of a chain depend only on (seed, key, iter): reruns, resumed runs and
any partitioning give identical rows.

Targets are log densities, which keeps acceptance ratios exact where the density
itself underflows.  A caller's own density gets the whole row of each chain, so
it can have any parameters that the chains table holds.  Without one, a chain row
with null ``n`` uses the floored polynomial target and any other the binomial
likelihood x^k (1 - x)^(n - k).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.functions.density import binomial_log_density_np, polynomial_log_density_np
from statframe.functions.rng import SLOTS_PER_STEP, uniforms, uniforms_at_counter

# Tries of the slice shrink loop before a chain is declared failed.
MAX_SLICE_TRIES = 1000
# Upper bound on the draws a task holds in memory before emitting them.
MAX_CELLS = 1_000_000
# Marker iter of the single row that reports a failed chain.
FAILED_ITER = -1

DRAWS_SCHEMA = "{key} bigint, iter bigint, x double"


class ChainRows(Mapping):
    """The columns of some rows of a chains table as NumPy arrays, one entry per chain.

    Rows are picked when a column is asked for, so unused columns cost nothing.
    """

    def __init__(self, columns: dict[str, np.ndarray], picked: np.ndarray | slice = slice(None)):
        self._columns, self._picked = columns, picked

    def __getitem__(self, name: str) -> np.ndarray:
        return self._columns[name][self._picked]

    def __iter__(self) -> Iterator[str]:
        return iter(self._columns)

    def __len__(self) -> int:
        return len(self._columns)


# The log density of one state per chain, given the chains' rows.
LogDensity = Callable[[np.ndarray, Mapping[str, np.ndarray]], np.ndarray]


def success_rate_log_density(x: np.ndarray, chain: Mapping[str, np.ndarray]) -> np.ndarray:
    """The built-in targets: polynomial where the chain's ``n`` is missing, else binomial."""
    n = chain["n"]
    poly = np.isnan(n)
    if poly.all():
        return polynomial_log_density_np(x)
    binomial = binomial_log_density_np(x, n, chain["k"])
    return np.where(poly, polynomial_log_density_np(x), binomial) if poly.any() else binomial


def _target_for(rows: dict[str, np.ndarray], log_density: LogDensity):
    """``log_density`` as a function of the states and places of the live chains.

    Callers run it under ``np.errstate(all="ignore")``; IEEE results (inf,
    NaN) are exactly what the acceptance rules expect.
    """
    return lambda x, idx: np.asarray(log_density(x, ChainRows(rows, idx)), dtype=np.float64)


def _groups(order: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Consecutive index groups (by descending length) of chains at least half as long as the first.

    A step costs much the same for one chain as for hundreds, so a group takes all it can.
    """
    start = 0
    while start < len(order):
        size = int(np.count_nonzero(2 * lengths[order[start:]] >= lengths[order[start]]))
        yield order[start:start + size]
        start += size


def _grid(stream: np.ndarray, t0: int, t1: int, slot: int) -> np.ndarray:
    """Uniforms of every (chain, step) in [t0, t1) for one slot, in one call."""
    steps = np.arange(t0, t1, dtype=np.uint64)[None, :]
    return uniforms(stream[:, None], steps, slot)


def _live(first: np.ndarray, last: np.ndarray, t: int) -> np.ndarray | slice:
    live = (first <= t) & (t < last)
    return slice(None) if live.all() else np.nonzero(live)[0]


def _windows(t0: int, t1: int, m: int, max_cells: int):
    """Step windows [w0, w1) holding at most ``max_cells`` draws of ``m`` chains."""
    width = max(1, max_cells // max(m, 1))
    for w0 in range(t0, t1, width):
        yield w0, min(t1, w0 + width)


def _metropolis_group(keys, x, first, last, scale, stream, rows, key_name, log_density,
                      max_cells):
    """Advance chains from iter ``first`` to ``last`` (exclusive), all at once.

    Steps run in windows of at most ``max_cells`` draws, each emitted when
    done, so memory stays bounded however long the chains are.  Random
    numbers do not depend on the chain state, so a window's normals and
    acceptance uniforms are drawn before its step loop.
    """
    t0, t1 = int(first.min()), int(last.max())
    target = _target_for(rows, log_density)
    with np.errstate(all="ignore"):
        lx = target(x, slice(None))
        for w0, w1 in _windows(t0, t1, len(keys), max_cells):
            out = np.full((len(keys), w1 - w0), np.nan)
            u0, u1 = _grid(stream, w0, w1, 0), _grid(stream, w0, w1, 1)
            step = scale[:, None] * (np.sqrt(-2.0 * np.log(u0)) * np.cos(2.0 * np.pi * u1))
            log_u = np.log(_grid(stream, w0, w1, 2))
            del u0, u1
            for t in range(w0, w1):
                col = t - w0
                idx = _live(first, last, t)
                xs = x[idx]
                y = xs + step[idx, col]
                ly = target(y, idx)
                lr = ly - lx[idx]
                accept = (lr >= 0) | (log_u[idx, col] < lr)
                xi = np.where(accept, y, xs)
                lx[idx] = np.where(accept, ly, lx[idx])
                x[idx] = xi
                out[idx, col] = xi
            yield _emit(keys, out, first, last, w0, key_name)


def _slice_group(keys, x, first, last, width, fixed, stream, rows, key_name, log_density,
                 max_cells):
    """Advance slice chains step by step; the shrink loop runs only where needed.

    Steps run in bounded windows like the Metropolis sampler.  A chain that
    fails stops, emits no more rows and one marker row with iter = -1.
    """
    m = len(keys)
    t0, t1 = int(first.min()), int(last.max())
    failed = np.zeros(m, dtype=bool)
    target = _target_for(rows, log_density)
    with np.errstate(all="ignore"):
        lx = target(x, slice(None))
        for w0, w1 in _windows(t0, t1, m, max_cells):
            out = np.full((m, w1 - w0), np.nan)
            log_h = np.log(_grid(stream, w0, w1, 0))
            g1 = _grid(stream, w0, w1, 1)
            g2 = np.where(fixed[:, None], 1.0 - g1, _grid(stream, w0, w1, 2))
            g3 = _grid(stream, w0, w1, 3)
            failed_before = failed.copy()
            for t in range(w0, w1):
                col = t - w0
                live = (first <= t) & (t < last) & ~failed
                if not live.any():
                    continue
                idx = slice(None) if live.all() else np.nonzero(live)[0]
                cur = x[idx]
                height = log_h[idx, col] + lx[idx]
                w = width[idx]
                lo = cur - w * g1[idx, col]
                hi = cur + w * g2[idx, col]
                cand = lo + (hi - lo) * g3[idx, col]
                lc = target(cand, idx)
                ok = lc >= height
                if ok.all():
                    x[idx] = cand
                    lx[idx] = lc
                    out[idx, col] = cand
                    continue
                pos = np.arange(m)[idx]
                new_x = np.where(ok, cand, cur)
                new_l = np.where(ok, lc, lx[idx])
                pending = np.nonzero(~ok)[0]
                base = np.uint64(t) * np.uint64(SLOTS_PER_STEP)
                c = cand[pending]
                right = c > cur[pending]
                hi[pending[right]] = c[right]
                lo[pending[~right]] = c[~right]
                for attempt in range(1, MAX_SLICE_TRIES):
                    counter = np.full(len(pending), base + np.uint64(3 + attempt + 1),
                                      dtype=np.uint64)
                    u = uniforms_at_counter(stream[pos[pending]], counter)
                    cand_p = lo[pending] + (hi[pending] - lo[pending]) * u
                    lc_p = target(cand_p, pos[pending])
                    good = lc_p >= height[pending]
                    done = pending[good]
                    new_x[done] = cand_p[good]
                    new_l[done] = lc_p[good]
                    bad = ~good
                    shrink = pending[bad]
                    c = cand_p[bad]
                    right = c > cur[shrink]
                    hi[shrink[right]] = c[right]
                    lo[shrink[~right]] = c[~right]
                    pending = shrink
                    if len(pending) == 0:
                        break
                if len(pending):
                    failed[pos[pending]] = True
                x[idx] = new_x
                lx[idx] = new_l
                out[idx, col] = new_x
            keep = ~failed
            frame = _emit(keys[keep], out[keep], first[keep], last[keep], w0, key_name)
            newly = failed & ~failed_before
            if newly.any():
                marker = pd.DataFrame({key_name: keys[newly],
                                       "iter": np.full(int(newly.sum()), FAILED_ITER, dtype=np.int64),
                                       "x": np.full(int(newly.sum()), np.nan)})
                frame = pd.concat([frame, marker], ignore_index=True)
            yield frame


def drop_failed(draws: DataFrame, key: str = "chain_id") -> tuple[DataFrame, DataFrame]:
    """Split sampler output into (draws of chains that finished, failed keys).

    Rows a failed chain emitted before failing are removed with an anti-join
    against the failed keys, a small table that adaptive execution
    broadcasts, so the draws are not shuffled.
    """
    failed = draws.filter(F.col("iter") == FAILED_ITER).select(key)
    kept = draws.filter(F.col("iter") != FAILED_ITER).join(failed, key, "left_anti")
    return kept, failed


def _emit(keys, out, first, last, t0, key_name) -> pd.DataFrame:
    if len(keys) == 0:
        return pd.DataFrame({key_name: np.array([], dtype=np.int64),
                             "iter": np.array([], dtype=np.int64), "x": np.array([])})
    iters = np.arange(out.shape[1], dtype=np.int64) + t0
    mask = (iters[None, :] >= first[:, None]) & (iters[None, :] < last[:, None])
    rows, cols = np.nonzero(mask)
    return pd.DataFrame({key_name: keys[rows].astype(np.int64), "iter": iters[cols],
                         "x": out[rows, cols]})


def _run_chains(chains: DataFrame, key: str, partitions: int | None, advance) -> DataFrame:
    """Draws of ``advance(keys, start, first, last, scale, stream, rows)`` for groups of chains."""
    parts = partitions or max(chains.sparkSession.sparkContext.defaultParallelism, 1)
    types = {key: "bigint", "start": "double", "iterations": "bigint", "scale": "double",
             "stream": "bigint", "first_iter": "bigint", "n": "double", "k": "double"}
    if "first_iter" not in chains.columns:
        chains = chains.withColumn("first_iter", F.lit(0))
    chains = chains.withColumns({c: F.col(c).cast(types[c]) for c in chains.columns if c in types})

    def run(batches):
        for pdf in batches:
            rows = {name: pdf[name].to_numpy() for name in pdf.columns}
            first, last = rows["first_iter"], rows["iterations"]
            order = np.argsort(first - last, kind="stable")
            order = order[last[order] > first[order]]
            for g in _groups(order, last - first):
                own = {name: column[g] for name, column in rows.items()}
                yield from advance(own[key], own["start"].copy(), own["first_iter"],
                                   own["iterations"], own["scale"],
                                   own["stream"].astype(np.uint64), own)

    return chains.repartition(parts, key).mapInPandas(run, DRAWS_SCHEMA.format(key=key))


def metropolis_draws(chains: DataFrame, key: str = "chain_id", partitions: int | None = None,
                     max_cells: int = MAX_CELLS,
                     log_density: LogDensity = success_rate_log_density) -> DataFrame:
    """Gaussian random-walk Metropolis-Hastings draws for every chain row.

    ``chains`` columns: ``key``, ``start`` (the state before the first step),
    ``iterations``, ``scale`` (proposal standard deviation), ``stream`` (from
    :func:`statframe.functions.rng.stream_id`), optionally ``first_iter``
    (default 0) to continue a chain, and whatever the density needs.  Step t
    proposes y = x + scale * Z and moves when g(y)/g(x) >= 1 or a uniform falls
    below it; row ``iter`` t holds the state after step t.

    ``log_density(x, chain)`` gives log g for an array of states; ``chain`` maps
    every column name of ``chains`` to the values of the same chains.  The
    default needs ``n`` and ``k``.  Output: ``key``, ``iter``, ``x``.
    """
    def advance(keys, x, first, last, scale, stream, rows):
        return _metropolis_group(keys, x, first, last, scale, stream, rows, key, log_density,
                                 max_cells)

    return _run_chains(chains, key, partitions, advance)


def slice_draws(chains: DataFrame, key: str = "chain_id", partitions: int | None = None,
                max_cells: int = MAX_CELLS,
                log_density: LogDensity = success_rate_log_density) -> DataFrame:
    """Shrinkage slice-sampling draws for every chain row.

    ``chains`` columns and ``log_density`` as for :func:`metropolis_draws`, with
    ``scale`` the bracket width w and ``bracket`` either ``independent`` (ends
    x - w U1 and x + w U2 with independent uniforms; also where null) or ``fixed``
    (U2 = 1 - U1).  A step draws a height h = U0 g(x), then points in the bracket,
    shrinking the end on the point's side until g(y) >= h.  A chain that fails
    ``MAX_SLICE_TRIES`` draws in one step stops and yields one row with
    ``iter = -1``; :func:`drop_failed` removes its earlier rows and returns
    the failure report.
    """
    def advance(keys, x, first, last, scale, stream, rows):
        return _slice_group(keys, x, first, last, scale, rows["bracket"] == "fixed", stream, rows,
                            key, log_density, max_cells)

    return _run_chains(chains, key, partitions, advance)


def first_draws(draws: DataFrame, n: int) -> DataFrame:
    """The first ``n`` draws of every key: a filter, no sort or window."""
    return draws.filter(F.col("iter") < n)
