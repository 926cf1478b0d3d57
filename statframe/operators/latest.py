"""Latest-version selection for tables delivered more than once.

Deliveries repeat rows, re-send them later and correct them.  The current
version of a key is the row with the greatest ordering tuple, taken with a
single ``max`` over a struct: Spark orders structs field by field with null
lowest, so ties on a timestamp fall to the next field.  The aggregation runs
partially before the shuffle, so repeated copies of a key are merged where
they are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHOSEN = "__chosen"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   payload: Sequence[str] = (), extra: Sequence[Column] = ()) -> DataFrame:
    """One row per ``keys``: the ``order`` + ``payload`` fields of the greatest row.

    ``extra`` aggregates (already aliased) are computed in the same pass.
    """
    fields = list(order) + [c for c in payload if c not in order]
    grouped = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias(CHOSEN), *extra)
    extra_names = [c for c in grouped.columns if c not in set(keys) | {CHOSEN}]
    return grouped.select(*keys, *[F.col(f"{CHOSEN}.{c}").alias(c) for c in fields],
                          *extra_names)
