"""The manifest's roots and proofs against a tree built in one go."""

import zlib
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from statframe.llm import manifest
from tests.conftest import write_table

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def grow(nodes):
    """A tree's top and, for each leaf, the siblings before and after it on every level."""
    places, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for k, at in enumerate(places):
            start = at - at % 3
            proofs[k].append((nodes[start:at], nodes[at + 1:start + 3]))
            places[k] = at // 3
        nodes = [digest(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], proofs


def plain(rows):
    """doc_id, leaf, subroot, root, digest of the siblings and the root found, for each row."""
    groups = defaultdict(list)
    for doc_id, text, lang, source, n_chars in rows:
        groups[source].append((doc_id, source, lang, n_chars, text))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [grow([leaf_of(row) for row in sorted(groups[name], key=lambda r: r[0])])
             for name in names]
    root, above = grow([top for top, _ in trees])
    out = []
    for name, (top, proofs), up in zip(names, trees, above):
        for row, proof in zip(sorted(groups[name], key=lambda r: r[0]), proofs):
            text = row[4]
            if text is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            node = leaf_of((*row[:4], text))
            for before, after in proof + up:
                node = digest(*before, node, *after)
            siblings = digest(*[x for before, after in proof + up for x in before + after])
            out.append((row[0], leaf_of(row), top, root, siblings, node, node == root))
    return sorted(out)


def documents(sizes):
    """Made-up documents, so many for each source."""
    rows, doc_id = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            doc_id += 7
            rows.append((doc_id % 1009, None if doc_id % 5 == 0 else f"é {doc_id}\n", None, source,
                         doc_id))
    return rows


@pytest.mark.parametrize("levels", [1, 7])
@pytest.mark.parametrize("sizes", [
    {"b": 1}, {"a": 3, "b": 4}, {None: 2, "": 1, "ä": 9, "z": 10, "Z": 28, "large": 100}])
def test_equals_a_tree_built_in_one_go(spark, scratch, monkeypatch, levels, sizes):
    monkeypatch.setattr(manifest, "PARTITION_LEVELS", levels)
    rows = documents(sizes)
    write_table(spark, scratch, "documents", rows, SCHEMA)
    found = sorted(tuple(r) for r in manifest.document_proofs(spark, scratch).collect())
    assert found == plain(rows)


def test_proof_fails_for_another_row(spark):
    rows = spark.createDataFrame(documents({"a": 12}), SCHEMA)
    proofs = manifest.prove_rows(rows, COLUMNS).select("*", manifest.folded(
        F.sha2(F.lit("other"), 256), F.col("left"), F.col("right")).alias("found")).collect()
    assert len(proofs) == 12 and all(r.found != r.root for r in proofs)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    frame = spark.createDataFrame([(1, "a", "en", "s", 1)] * 4 + [(None, None, None, None, None)],
                                  SCHEMA).withColumn("root", F.lit("kept"))
    found = manifest.prove_rows(frame, COLUMNS).select("*", manifest.folded(
        F.col("leaf"), F.col("left"), F.col("right")).alias("found")).collect()
    assert len(found) == 5 and len({r.root for r in found}) == 1
    assert all(r.found == r.root and r.document.root == "kept" for r in found)
    assert manifest.prove_rows(frame.limit(0), COLUMNS).count() == 0
