"""Small file-system helpers on the cluster's Hadoop file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write job committed (holds ``_SUCCESS``)."""
    fs, hpath = _fs_and_path(spark, pattern.rstrip("/") + "/_SUCCESS")
    statuses = fs.globStatus(hpath) or []
    return sorted(str(s.getPath().getParent().toString()) for s in statuses)


def folder_names(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Names of the folders right under ``root`` that match ``pattern``."""
    fs, hpath = _fs_and_path(spark, f"{root}/{pattern}")
    return sorted(str(s.getPath().getName()) for s in fs.globStatus(hpath) or [] if s.isDirectory())
