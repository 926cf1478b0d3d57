"""Counter-based random numbers: reproducible under any partitioning.

Every number is a pure function of (seed, key, step, slot), so a chain gives
the same draws whatever partition, batch or executor runs it, and a resumed
chain continues exactly where an uninterrupted one would.

* The stream id of a key is the first 15 hex digits of md5("<seed>:<key>"),
  computed by Spark once per key.
* The counter of (step, slot) is step * 1024 + slot + 1.
* The output is SplitMix64 (Steele, Lea and Flood, OOPSLA 2014) applied to
  stream + counter * golden-gamma, modulo 2^64.
* A uniform is ((z >> 12) + 0.5) / 2^52, never exactly 0 or 1.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# SplitMix64 constants: the golden-ratio increment and the two mix multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)
SLOTS_PER_STEP = 1024


def stream_id(seed: Column, key: Column) -> Column:
    """Per-key stream id as a non-negative bigint (60 bits of md5)."""
    text = F.concat(seed.cast("string"), F.lit(":"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def _mix(z: np.ndarray) -> np.ndarray:
    z = (z ^ (z >> np.uint64(30))) * MIX_1
    z = (z ^ (z >> np.uint64(27))) * MIX_2
    return z ^ (z >> np.uint64(31))


def uniforms(stream: np.ndarray, step: np.ndarray | int, slot: int) -> np.ndarray:
    """Uniforms in (0, 1) for each stream at ``step`` and ``slot``."""
    stream = np.asarray(stream, dtype=np.uint64)
    counter = np.asarray(step, dtype=np.uint64) * np.uint64(SLOTS_PER_STEP) + np.uint64(slot + 1)
    with np.errstate(over="ignore"):
        z = _mix(stream + counter * GOLDEN_GAMMA)
    return ((z >> np.uint64(12)).astype(np.float64) + 0.5) / 4503599627370496.0


def uniforms_at_counter(stream: np.ndarray, counter: np.ndarray) -> np.ndarray:
    stream = np.asarray(stream, dtype=np.uint64)
    counter = np.asarray(counter, dtype=np.uint64)
    with np.errstate(over="ignore"):
        z = _mix(stream + counter * GOLDEN_GAMMA)
    return ((z >> np.uint64(12)).astype(np.float64) + 0.5) / 4503599627370496.0


def normals(stream: np.ndarray, step: np.ndarray | int) -> np.ndarray:
    """Standard normals by Box-Muller from slots 0 and 1 of ``step``."""
    u0 = uniforms(stream, step, 0)
    u1 = uniforms(stream, step, 1)
    return np.sqrt(-2.0 * np.log(u0)) * np.cos(2.0 * np.pi * u1)
