"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids, kept from every fit and used to measure it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_rows(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """At most ``limit`` documents (doc_id, text, label) that are not held out.

    The sample is the ids of least hash, so it does not depend on the order or
    partitioning of the tables.  An id that is labelled more than once counts
    with its greatest label, one that names several documents with any of them.
    """
    known = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull()
                           & ~is_held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max(label).alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    # The sample is bounded by its limit, so it may be sent to every task.
    return documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").dropDuplicates(
        ["doc_id"])
