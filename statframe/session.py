"""Session helpers: a tuned builder and the shared scratch folder for jobs.

Jobs that persist tables (draws, clean lines, exported text) write under the
folder named by ``spark.checkpoint.dir``, which on a cluster must be a shared
file system every executor can reach.  The session setting is read, never
overridden; only a ``local`` master without the setting gets a private
temporary folder, so single-machine runs and tests work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "statframe", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  rocksdb_state: bool = True) -> SparkSession:
    """Return a session with adaptive execution and UTC timestamps.

    Streaming state (one entry per line, trial or draw key) lives in RocksDB
    by default, which keeps it on local disk rather than in executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder jobs write under, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that persist tables need a "
            "shared folder that every executor can reach")
    local_root = tempfile.mkdtemp(prefix="statframe-")
    sc.setCheckpointDir(local_root)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
