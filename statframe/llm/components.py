"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.llm.staging import staged


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Map every linked node to the smallest node of its component: node, root.

    Each pass hangs the neighbours of a node under the smallest one, first
    those above the node, then those below it, until only stars are left.  The
    number of passes grows with the logarithm of the longest chain of links.
    Each pass is staged, so lost executors do not undo earlier ones, and no
    node's neighbours ever meet in one row.
    """
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = staged(edges.filter("high > low").distinct(), "components")
    state = None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("least"))
        edges = (both.join(lowest, "node").filter("other > node")
                 .select(F.col("other").alias("high"), F.col("least").alias("low")))
        lowest = edges.groupBy("high").agg(F.min("low").alias("least"))
        hung = edges.join(lowest, "high").filter("low > least").select(
            F.col("low").alias("high"), F.col("least").alias("low"))
        edges = staged(hung.union(lowest).distinct(), "components")
        before, state = state, edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                edges.select("low", "low").distinct())
