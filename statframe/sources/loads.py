"""Tables that are built up from repeated loads of deliveries.

A table's folder holds every load that it was given (``loads``) and the table
after each of them (``current``).  A load is known by its content, so loading
the same rows again adds nothing, and a load that broke off is not read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.sources.files import committed_folders


def merge_load(rows: DataFrame, out_dir: str,
               merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``rows`` to the table in ``out_dir`` and return the table as written.

    ``merge`` makes the table from the rows of all loads.  The new table is written
    beside the old one, which readers keep until the new one is complete.
    """
    spark = rows.sparkSession
    digest = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(
        F.xxhash64(*rows.columns).cast("decimal(20,0)")).alias("hashes")).first()
    name = f"{out_dir}/loads/rows-{digest.n}-{digest.hashes or 0}"
    if not committed_folders(spark, f"{name}-*"):
        rows.write.parquet(f"{name}-{uuid.uuid4().hex[:12]}")
    # A load that two runs wrote at the same time counts once.
    loads = {path.rpartition("-")[0]: path
             for path in committed_folders(spark, f"{out_dir}/loads/rows-*")}
    step = len(committed_folders(spark, f"{out_dir}/current/step-*"))
    path = f"{out_dir}/current/step-{step:06d}-{uuid.uuid4().hex[:12]}"
    merge(spark.read.schema(rows.schema).parquet(*loads.values())).write.parquet(path)
    return spark.read.parquet(path)


def current_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete table in ``out_dir``."""
    return spark.read.parquet(committed_folders(spark, f"{out_dir}/current/step-*")[-1])
