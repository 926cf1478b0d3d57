"""What units and channels add to the chance of success, in a logistic model of both.

There may be any number of units but only few channels.  Given the base and channel
effects, a unit's own effect follows from its trials alone.  So each Newton step on
the shared effects is one pass over the units, in which every task solves for its
units and sums up what they leave of the likelihood's slope and curvature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 100
# Steps of the shared effects below this end the search.
LEAST_STEP = 1e-9

_EFFECTS = "factor string, level string, n long, k long, effect double, sd double"


class _Units:
    """Units of one batch with the effects that fit the shared ones best."""

    def __init__(self, batch: pd.DataFrame, place: dict[str, int], shared: np.ndarray):
        self.at = np.repeat(np.arange(len(batch)), batch["n"].str.len())
        self.column = np.array([place.get(c, 0) for row in batch["channels"] for c in row], np.int64)
        self.n, self.k = (np.concatenate(batch[c].to_list()).astype(float) for c in "nk")
        offset = shared[0] + np.where(self.column > 0, shared[self.column], 0.0)
        self.effect = np.zeros(len(batch))
        high = self.sum(self.n) + 1
        low = -high
        for _ in range(MAX_STEPS):
            self._predict(offset)
            slope = self.sum(self.k - self.n * self.p) - self.effect
            low = np.where(slope > 0, self.effect, low)
            high = np.where(slope > 0, high, self.effect)
            new = self.effect + slope / self.bend
            new = np.where((new < low) | (new > high), (low + high) / 2, new)
            done = np.abs(new - self.effect).max() < 1e-12 * (1 + np.abs(new).max())
            self.effect = new
            if done:
                break
        self._predict(offset)
        # How each unit's effect hangs together with the base and the channels.
        self.ties = np.zeros((len(batch), len(shared)))
        np.add.at(self.ties, (self.at, self.column), self.weight)
        self.ties[:, 0] = self.sum(self.weight)

    def sum(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.at, values, len(self.effect))

    def _predict(self, offset: np.ndarray) -> None:
        self.odds = offset + self.effect[self.at]
        self.p = (1 + np.tanh(self.odds / 2)) / 2
        self.weight = self.n * self.p * (1 - self.p)
        self.bend = 1 + self.sum(self.weight)

    def terms(self) -> np.ndarray:
        """Log likelihood, its slope and its negated curvature in the shared effects."""
        size = self.ties.shape[1]
        level = self.k @ self.odds - self.n @ np.logaddexp(0, self.odds) - self.effect @ self.effect / 2
        left = self.k - self.n * self.p
        slope = np.bincount(self.column, left, size)
        slope[0] = left.sum()
        curvature = np.diag(np.bincount(self.column, self.weight, size))
        curvature[0] = curvature[:, 0] = self.ties.sum(axis=0)
        curvature -= self.ties.T @ (self.ties / self.bend[:, None])
        return np.concatenate([[level], slope, curvature.ravel()])


def _shared_terms(units: DataFrame, place: dict[str, int],
                  shared: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    size = len(shared)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 + size + size * size)
        for batch in batches:
            if len(batch):
                total += _Units(batch, place, shared).terms()
        yield pd.DataFrame({"at": np.arange(len(total)), "term": total})

    sums = units.mapInPandas(partial, "at long, term double").groupBy("at").agg(
        F.sum("term").alias("term")).toPandas()
    total = np.zeros(1 + size + size * size)
    total[sums["at"]] = sums["term"]
    # Effects count against the likelihood by half their squares.
    return (total[0] - shared @ shared / 2, total[1:size + 1] - shared,
            total[size + 1:].reshape(size, size) + np.eye(size))


def outcome_effects(cells: DataFrame) -> DataFrame:
    """Effects of base, units and channels on the log odds of success, with deviations.

    ``cells`` has one row per unit_id and channel (null: none) with n trials and k
    successes, and is read several times.  The effects maximise the log likelihood less
    half the sum of their squares.  The channels' effects are held by the driver and
    every task, with a square matrix over them, so there should be at most thousands.
    Without trials only the base is returned, with effect 0.
    """
    spark = cells.sparkSession
    channels = cells.filter("channel IS NOT NULL").groupBy("channel").agg(
        F.sum("n").alias("n"), F.sum("k").alias("k")).orderBy("channel").collect()
    place = {row.channel: at for at, row in enumerate(channels, 1)}
    units = cells.groupBy("unit_id").agg(
        F.collect_list(F.struct(F.coalesce("channel", F.lit("")).alias("channel"), "n", "k")).alias(
            "cells")).select("unit_id", F.col("cells.channel").alias("channels"), "cells.n", "cells.k")

    shared = np.zeros(len(channels) + 1)
    level, slope, curvature = _shared_terms(units, place, shared)
    for _ in range(MAX_STEPS):
        step = np.linalg.solve(curvature, slope)
        if np.abs(step).max() < LEAST_STEP:
            break
        found = _shared_terms(units, place, shared + step)
        while found[0] < level - 1e-12 * abs(level) and np.abs(step).max() >= LEAST_STEP:
            step = step / 2
            found = _shared_terms(units, place, shared + step)
        shared = shared + step
        level, slope, curvature = found
    inverse = np.linalg.inv(curvature)

    def of_units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                u = _Units(batch, place, shared)
                spread = 1 / u.bend + ((u.ties @ inverse) * u.ties).sum(axis=1) / u.bend ** 2
                yield pd.DataFrame({
                    "factor": "unit", "level": batch["unit_id"].astype(str),
                    "n": u.sum(u.n).astype(np.int64), "k": u.sum(u.k).astype(np.int64),
                    "effect": u.effect, "sd": np.sqrt(spread)})

    total = cells.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("k"), F.lit(0))).first()
    named = [("base", "", *total)] + [("channel", *row) for row in channels]
    rows = [(*row, float(effect), float(sd))
            for row, effect, sd in zip(named, shared, np.sqrt(np.diag(inverse)))]
    return spark.createDataFrame(rows, _EFFECTS).union(units.mapInPandas(of_units, _EFFECTS))
