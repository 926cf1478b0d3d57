"""Text sources and sinks: one row per line, one file per partition.

These mirror the classic ``textFile`` / ``saveAsTextFile`` pair on
DataFrames.  Reading always uses a declared one-string-column schema;
writing refuses an existing path unless the caller asks otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "value string"


def read_lines(spark: SparkSession, path: str | list[str],
               num_partitions: int | None = None) -> DataFrame:
    """Read text at ``path`` (file, folder or glob) as one ``value`` row per line.

    Lines end at ``\\n``, ``\\r\\n`` or ``\\r``.  ``num_partitions`` repartitions
    the lines only when given: the reader already splits large files by size.
    """
    df = spark.read.schema(LINE_SCHEMA).text(path)
    if num_partitions:
        df = df.repartition(num_partitions)
    return df


def read_text_folder(spark: SparkSession, path: str | list[str],
                     with_source: bool = False) -> DataFrame:
    """Read a text folder with a declared schema, optionally with each row's file."""
    df = spark.read.schema(LINE_SCHEMA).text(path)
    if with_source:
        df = df.withColumn("source_file", F.col("_metadata.file_path"))
    return df


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists",
                column: str = "value", partition_by: list[str] | None = None) -> None:
    """Write one text line per row; each partition becomes one file.

    The default mode refuses a path that already exists, as text exports
    should never silently replace earlier output.
    """
    cols = [column] + list(partition_by or [])
    writer = lines.select(*cols).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.option("lineSep", "\n").text(path)
