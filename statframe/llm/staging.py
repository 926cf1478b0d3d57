"""Tables that an operator writes once and reads more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from statframe.session import scratch_path


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared scratch folder and return the written table.

    A lost executor then costs a re-read, not a recomputation, and every later
    use sees the same rows.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def as_document(frame: DataFrame, columns: list[str] | None = None) -> Column:
    """The named columns (default all) of ``frame`` packed in one struct ``document``."""
    return F.struct(*[F.col(f"`{c}`") for c in (columns or frame.columns)]).alias("document")
