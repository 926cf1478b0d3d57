"""Intermediate tables that a job writes once and reads more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from statframe.session import scratch_path


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared scratch folder and return the written table.

    Later uses see the same rows, and a lost executor costs a re-read only.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
