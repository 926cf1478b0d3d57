"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Each group's rows, in order of id, are the leaves of a tree whose nodes are the
digests of up to ``WIDTH`` nodes below; the groups' top nodes form one more such
tree.  A row's proof holds the siblings on its way to the common root, so that
anyone who has the root can check the row without the others.

Proofs are made for whole partitions of neighbouring leaves at once.  The nodes
that a partition lacks are the same for all its leaves.  Their coordinates are
worked out first and the nodes fetched by one join; the nodes between are
then derived once in the partition and shared by its proofs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.column import Column
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from statframe.llm.staging import as_document, staged
from statframe.sources.tables import read_table

# Nodes below one node.
WIDTH = 3
# A partition of leaves spans a whole subtree of so many levels: 3^7 leaves.
PARTITION_LEVELS = 7
# Trees are named by their group, with an equals sign ahead; that of no group is empty.
TOP = "*"


def row_digest(columns: list[str]) -> Column:
    """The digest of a row: each column's length and text, or a dash for null."""
    def part(name: str) -> Column:
        text = F.col(f"`{name}`").cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text),
                          F.lit("-"))

    return F.sha2(F.concat(*[part(name) for name in columns]), 256)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's ``place`` in its tree by ``order`` and the tree's ``size``, with no hot task.

    The nodes are written in ranges that may split a tree.  A node's place is its
    place in its range and the number of the tree's nodes in earlier ones.
    """
    ranges = staged(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .select("*", F.spark_partition_id().alias("range"),
                            F.monotonically_increasing_id().alias("at")), "manifest-order")
    parts = ranges.groupBy("tree", "range").agg(
        F.count(F.lit(1)).alias("length"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    parts = parts.select(
        "tree", "range", F.sum("length").over(tree).alias("size"),
        (F.sum("length").over(tree.orderBy("range")) - F.col("length") - F.col("first"))
        .alias("shift"))
    return ranges.join(parts, ["tree", "range"]).withColumn("place", F.col("at") + F.col("shift")) \
        .drop("range", "at", "shift")


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level of every tree that has more than one node on this one."""
    runs = nodes.filter("size > 1").groupBy(
        "tree", "size", F.floor(F.col("place") / WIDTH).alias("place")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias("below"))
    return runs.select("tree", "place", F.ceil(F.col("size") / WIDTH).alias("size"),
                       F.sha2(F.array_join("below", ""), 256).alias("digest"))


def _upper_nodes(tops: DataFrame) -> DataFrame:
    """All nodes (tree, level, place, size, digest) from the given ones, level 0, to each tree's top."""
    levels = [staged(tops.select("tree", "place", "size", "digest"), "manifest-nodes")]
    while not (above := staged(_parents(levels[-1]), "manifest-nodes")).isEmpty():
        levels.append(above)
    found = [nodes.withColumn("level", F.lit(k)) for k, nodes in enumerate(levels)]
    return reduce(DataFrame.union, found)


def height(size: int) -> int:
    """Levels above the leaves of a tree of so many leaves."""
    levels = 0
    while size > 1:
        size, levels = -(-size // WIDTH), levels + 1
    return levels


def missing_nodes(place: int, size: int) -> list[tuple[int, int, bool]]:
    """What it takes, besides one node, to derive the top of a tree of so many nodes.

    Level and place of each sibling on the way, and whether it stands before.
    """
    found = []
    for level in range(height(size)):
        start = place - place % WIDTH
        found += [(level, at, at < place) for at in range(start, min(start + WIDTH, size))
                  if at != place]
        place, size = place // WIDTH, -(-size // WIDTH)
    return found


def _wanted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The coordinates that each partition of leaves lacks, up to the common root."""
    for batch in batches:
        rows = []
        for name, part, size, group, groups in zip(batch["tree"], batch["place"], batch["size"],
                                                   batch["group"], batch["groups"]):
            own = height(size)
            rows += [(name, part, level, name, level, at, before)
                     for level, at, before in missing_nodes(part, size)]
            rows += [(name, part, own + level, TOP, level, at, before)
                     for level, at, before in missing_nodes(group, groups)]
        yield pd.DataFrame(rows, columns=["of_tree", "part", "step", "tree", "level", "place",
                                          "before"])


def interior(digests: list[str], levels: int) -> list[list[str]]:
    """The leaves of a partition and the nodes of so many levels above them."""
    found = [digests]
    for _ in range(levels):
        below = found[-1]
        found.append([_digest(*below[k:k + WIDTH]) for k in range(0, len(below), WIDTH)])
    return found


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _prove(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """The proofs of a partition's leaves, from its own nodes and the fetched ones."""
    leaves = leaves.sort_by("place")
    size = leaves["size"][0].as_py()
    own = min(height(size), PARTITION_LEVELS)
    nodes = interior(leaves["digest"].to_pylist(), own)
    sides = []
    for level in nodes[:-1]:
        runs = [level[k - k % WIDTH:k - k % WIDTH + WIDTH] for k in range(len(level))]
        sides.append((["".join(run[:k % WIDTH]) for k, run in enumerate(runs)],
                      ["".join(run[k % WIDTH + 1:]) for k, run in enumerate(runs)]))
    # The nodes above are common to all leaves of the partition.
    above: list[list[str]] = []
    columns = (fetched[name].to_pylist() for name in ("step", "place", "before", "digest"))
    for step, _, before, digest in sorted(zip(*columns)):
        above += [["", ""] for _ in range(len(above), step + 1)]
        above[step][0 if before else 1] += digest
    tops = [nodes[-1][0]]
    for left, right in above:
        tops.append(_digest(left, tops[-1], right))

    def side(number: int) -> pa.Array:
        shared = [pair[number] for pair in above]
        return pa.array([[level[number][k // WIDTH ** n] for n, level in enumerate(sides)] + shared
                         for k in range(len(leaves))], pa.list_(pa.string()))

    return pa.table({
        "document": leaves["document"], "leaf": leaves["digest"],
        "subroot": pa.array([tops[height(size) - own]] * len(leaves), pa.string()),
        "root": pa.array([tops[-1]] * len(leaves), pa.string()),
        "left": side(0), "right": side(1)})


def prove_rows(rows: DataFrame, columns: list[str], id_col: str = "doc_id",
               group_col: str = "source", carry: list[str] | None = None) -> DataFrame:
    """Every row with its digest, the roots above it and the proof that it belongs to them.

    A row's digest covers ``columns``.  Rows of one group are ordered by id,
    groups by name in binary order, that of rows without a group first.

    One row per input row.  Columns: ``document`` (the carried columns, default
    all), leaf, subroot, root, left and right: the digests before and after the
    row's own node on each level, as :func:`folded` takes them.  Rows that share
    an id are ordered by digest, and a missing id is below all others.  An empty
    table gives an empty result.
    """
    group = F.col(f"`{group_col}`").cast("string")
    leaves = _numbered(rows.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"),
        F.col(f"`{id_col}`").alias("id"), row_digest(columns).alias("digest"),
        as_document(rows, carry)), ["id", "digest"])
    leaves = leaves.withColumn("part", F.floor(F.col("place") / WIDTH ** PARTITION_LEVELS))
    leaves = staged(leaves.select("tree", "part", "place", "size", "digest", "document"),
                    "manifest-leaves")

    def top(part: pd.DataFrame) -> pd.DataFrame:
        size = int(part["size"].iloc[0])
        nodes = interior(part.sort_values("place")["digest"].tolist(),
                         min(height(size), PARTITION_LEVELS))
        return pd.DataFrame({
            "tree": part["tree"].iloc[:1], "place": part["part"].iloc[:1],
            "size": -(-size // WIDTH ** PARTITION_LEVELS), "digest": nodes[-1]})

    tops = leaves.drop("document").groupBy("tree", "part").applyInPandas(
        top, "tree string, place long, size long, digest string")
    nodes = _upper_nodes(tops)
    groups = staged(_numbered(nodes.filter("size = 1").select(
        F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "digest"), ["name"]),
        "manifest-groups")
    wanted = nodes.filter("level = 0").join(groups.select(
        F.col("name").alias("tree"), F.col("place").alias("group"), F.col("size").alias("groups")),
        "tree").select("tree", "place", "size", "group", "groups").mapInPandas(
        _wanted, "of_tree string, part long, step int, tree string, level int, place long, "
                 "before boolean")
    fetched = wanted.join(nodes.union(_upper_nodes(groups)), ["tree", "level", "place"]).select(
        F.col("of_tree").alias("tree"), "part", "step", "place", "before", "digest")
    proved = StructType([
        leaves.schema["document"], *[StructField(name, StringType()) for name in (
            "leaf", "subroot", "root")],
        *[StructField(name, ArrayType(StringType())) for name in ("left", "right")]])
    return leaves.groupBy("tree", "part").cogroup(fetched.groupBy("tree", "part")).applyInArrow(
        _prove, proved)


def folded(digest: Column, left: Column, right: Column) -> Column:
    """The root that a row's digest leads to with the siblings of its proof."""
    steps = F.zip_with(left, right, lambda a, b: F.struct(a.alias("left"), b.alias("right")))
    return F.aggregate(steps, digest, lambda node, step: F.sha2(
        F.concat(step["left"], node, step["right"]), 256))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of the documents, checked against a copy in which some lost their line ends.

    Every other document, by a checksum of its id, is checked without its line
    feeds, so that exactly those that had any fail.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    documents = read_table(spark, data_dir, "documents")
    is_altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    altered = F.when(is_altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    documents = documents.select("*", altered.alias("altered_text"))
    documents = documents.withColumn("found", row_digest([*columns[:-1], "altered_text"]))
    proofs = prove_rows(documents, columns, carry=["doc_id", "found"])
    proofs = proofs.withColumn("folded_root", folded(F.col("document.found"), F.col("left"),
                                                     F.col("right")))
    siblings = F.array_join(F.zip_with("left", "right", lambda a, b: F.concat(a, b)), "")
    return proofs.select("document.doc_id", "leaf", "subroot", "root",
                         F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
