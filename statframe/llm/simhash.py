"""Near-duplicate documents by SimHash fingerprints and sharded BK-trees.

Fingerprints within a few bits of each other are linked.  Two fingerprints
that differ in at most ``r`` bits agree on at least ``8 - r`` of their eight
bytes, so every choice of that many bytes is a set of shards: one per value of
those bytes.  A shard holds a BK-tree, whose children are keyed by their
distance to the parent, so that a search follows only edges within the radius.
With r = 2 a shard has at most 65,536 different fingerprints whatever the
data, because only two bytes are free.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.llm.components import connected_components
from statframe.llm.staging import as_document, staged
from statframe.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number.

    Words are separated by ASCII white space and compared without the case of
    A-Z.  A shorter text is one shingle; a text without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterable[bytes] = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
    # Counted in slices, so that a very long text needs no more memory for its bits.
    ones = sum(np.unpackbits(hashes[k:k + 65_536].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little").sum(axis=0, dtype=np.int64)
               for k in range(0, len(hashes), 65_536))
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def with_fingerprints(documents: DataFrame, text_col: str = "text",
                      carry: list[str] | None = None,
                      shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``document`` (the carried columns) and the fingerprint of every whole text."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return documents.select(as_document(documents, carry), fingerprints(
        F.col(f"`{text_col}`").cast("binary")).alias("fingerprint"))


class BKTree:
    """A BK-tree of 64-bit numbers under the Hamming distance."""

    def __init__(self) -> None:
        self._root: tuple[int, dict] | None = None

    def near(self, value: int, radius: int) -> list[int]:
        """All stored values within ``radius`` bits."""
        found, open_nodes = [], [self._root] if self._root else []
        while open_nodes:
            own, children = open_nodes.pop()
            distance = (own ^ value).bit_count()
            if distance <= radius:
                found.append(own)
            if len(children) <= 2 * radius + 1:
                open_nodes += [c for d, c in children.items() if abs(d - distance) <= radius]
            else:
                open_nodes += [children[d] for d in range(distance - radius, distance + radius + 1)
                               if d in children]
        return found

    def add(self, value: int) -> None:
        if self._root is None:
            self._root = (value, {})
            return
        own, children = self._root
        while (distance := (own ^ value).bit_count()) in children:
            own, children = children[distance]
        if distance:
            children[distance] = (value, {})


def shard_links(values: Iterable[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect all values of a shard that lie within ``radius`` of each other.

    A link between two values that earlier ones already connect is left out, so
    a shard of m values gives fewer than m links.
    """
    tree, parent = BKTree(), {}

    def root(value: int) -> int:
        while parent[value] != value:
            parent[value] = value = parent[parent[value]]
        return value

    for value in values:
        value &= 0xFFFFFFFFFFFFFFFF
        parent[value] = value
        for other in tree.near(value, radius):
            a, b = root(value), root(other)
            if a != b:
                parent[a] = b
                yield value, other
        tree.add(value)


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Connect distinct fingerprints (one column ``fingerprint``) within ``max_bits``.

    Returns node and root for every fingerprint that has a neighbour.
    """
    masks = [sum(0xFF << 8 * byte for byte in kept)
             for kept in combinations(range(8), 8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = fingerprints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes"))
        for k, m in enumerate(signed)])).alias("shard"))
    full = (shards.groupBy("shard").agg(F.collect_list("fingerprint").alias("members"))
            .filter(F.size("members") > 1).select("members"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [p for members in batch["members"]
                     for p in shard_links(members.tolist(), max_bits)]
            yield pd.DataFrame(np.array(pairs, dtype=np.uint64).reshape(-1, 2).view(np.int64),
                               columns=["a", "b"])

    return connected_components(full.mapInPandas(link, "a long, b long"))


def near_duplicates(fingerprinted: DataFrame, order: str, max_bits: int = MAX_BITS) -> DataFrame:
    """Add ``first`` to a staged table with fingerprints: the least ``order`` of its component.

    Copies are reduced to their fingerprint before anything is compared, so a
    group of any number of copies costs as much as one document.
    """
    least = fingerprinted.groupBy("fingerprint").agg(F.min(order).alias("first"))
    linked = link_fingerprints(least.select("fingerprint"), max_bits)
    rooted = least.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    return fingerprinted.join(rooted.drop("first").join(firsts, "root").drop("root"), "fingerprint")


def document_components(spark, data_dir: str) -> DataFrame:
    """Fingerprint and component of every document; a component is named by its least doc_id.

    Null and empty texts have fingerprint 0 and are linked like any other.  A
    document without an id gets its component like any other; where no member
    has an id, the component has no name.
    """
    documents = read_table(spark, data_dir, "documents")
    prints = staged(with_fingerprints(documents, carry=["doc_id"])
                    .select("document.doc_id", "fingerprint"), "fingerprints")
    return near_duplicates(prints, "doc_id").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("first").alias("component_id"))


def drop_near_duplicates(documents: DataFrame, id_col: str = "doc_id",
                         max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each component, the one of least id, with exactly its own columns.

    Among rows with the same id one is chosen by its place in the table; rows
    without an id come last.
    """
    # The row number is written with the row, so it stays the same on every read.
    rows = staged(with_fingerprints(documents).withColumn(
        "place", F.struct(F.col(f"document.`{id_col}`").isNull().alias("unnamed"),
                          F.col(f"document.`{id_col}`").alias("id"),
                          F.monotonically_increasing_id().alias("row"))), "near-duplicates")
    repeats = near_duplicates(rows.select("fingerprint", "place"), "place", max_bits).filter(
        "first.row != place.row").select("place.row")
    return rows.withColumn("row", F.col("place.row")).join(repeats, "row", "left_anti").select(
        "document.*")
