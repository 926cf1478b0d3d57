"""Upserting stream sinks built from a stateful aggregate and ``foreachBatch``.

A streaming aggregate in ``update`` mode emits, per micro-batch, the new
value of every key that changed.  The sink writes those rows to a changelog
folder named after the batch id, overwriting it if the batch is replayed
after a failure, so each batch lands exactly once.  The current table is the
latest changelog row of every key.  Offsets and aggregation state live in the
query's checkpoint, so a stopped query restarts where it left off without
double counting; late rows are never dropped because no watermark is set.

Every ``snapshot_every`` batches the current table is written as a snapshot
``snapshots/through=<batch>``; reads then take the latest snapshot and only
the changelog partitions after it, which Spark prunes by batch id.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.operators.latest import latest_per_key
from statframe.sources.files import committed_folders, is_folder
from statframe.sources.tables import SCHEMAS, table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, source: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream with its declared schema.

    ``source`` may be a folder of Parquet deliveries; by default the table's
    own folder is streamed or, where it is a single file, the file alone.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source is not None:
        return reader.parquet(source)
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, base = os.path.split(path)
    return reader.option("pathGlobFilter", base).parquet(folder)


# Micro-batches between two snapshots of the current table.
SNAPSHOT_EVERY = 50


def _batch_ids(spark: SparkSession, folder: str, name: str) -> list[int]:
    found = committed_folders(spark, f"{folder}/{name}=*")
    return sorted(int(re.search(rf"{name}=(\d+)", f).group(1)) for f in found)


def run_to_changelog(updates: DataFrame, out_dir: str,
                     project: Callable[[DataFrame], DataFrame] | None = None,
                     query_name: str | None = None) -> None:
    """Run ``updates`` until the available input is consumed, writing its changelog."""
    changes = f"{out_dir}/changes"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = project(batch) if project else batch
        rows.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    writer = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", f"{out_dir}/_checkpoint")
              .trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    writer.start().awaitTermination()


def current_table(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: str,
                  snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """The latest row of every key: the newest snapshot plus the changes after it.

    When ``snapshot_every`` or more batches have arrived since the newest
    snapshot, a new one is written first, so reads stay proportional to the
    table rather than to the stream's history.
    """
    changes = f"{out_dir}/changes"
    batches = _batch_ids(spark, changes, "batch_id")
    if not batches:
        return spark.createDataFrame([], schema)
    snaps = _batch_ids(spark, f"{out_dir}/snapshots", "through")
    through = snaps[-1] if snaps else -1
    if sum(1 for b in batches if b > through) >= snapshot_every:
        newest = batches[-1]
        _merged(spark, out_dir, keys, schema, through, newest).write.mode("overwrite").parquet(
            f"{out_dir}/snapshots/through={newest}")
        through = newest
    return _merged(spark, out_dir, keys, schema, through, batches[-1])


def _merged(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: str,
            through: int, upto: int) -> DataFrame:
    log = (spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{out_dir}/changes")
           .filter((F.col("batch_id") > through) & (F.col("batch_id") <= upto)))
    if through >= 0:
        base = spark.read.schema(schema).parquet(f"{out_dir}/snapshots/through={through}")
        log = base.withColumn("batch_id", F.lit(through).cast("bigint")).unionByName(log)
    payload = [c for c in log.columns if c not in set(keys) | {"batch_id"}]
    return latest_per_key(log, list(keys), ["batch_id"], payload).drop("batch_id")
