import random
from statframe.llm.components import connected_components
from statframe.llm.simhash import (BKTree, drop_near_duplicates, fingerprint, link_fingerprints,
                                   near_duplicates)
from tests.llm.corpus import prose, table


def roots_by_brute_force(values, radius):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for k, a in enumerate(values):
        for b in values[k + 1:]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= radius:
                root[find(a)] = find(b)
    groups = {}
    for v in values:
        groups.setdefault(find(v), set()).add(v)
    return {frozenset(g) for g in groups.values() if len(g) > 1}


def test_fingerprint_links_equal_brute_force(spark):
    rng = random.Random(2)
    values = set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            values.add(value - 2**64 if value >> 63 else value)
            for _ in range(rng.randint(1, 3)):
                value ^= 1 << rng.randrange(64)
    values = sorted(values)
    links = link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    groups = {}
    for row in links.collect():
        groups.setdefault(row.root, set()).add(row.node)
    assert {frozenset(g) for g in groups.values()} == roots_by_brute_force(values, 2)


def test_tree_finds_all_within_the_radius():
    rng = random.Random(4)
    values = [rng.getrandbits(10) for _ in range(300)]
    tree = BKTree()
    for value in values:
        tree.add(value)
    for asked in range(0, 1024, 37):
        assert sorted(tree.near(asked, 2)) == sorted(
            {v for v in values if (v ^ asked).bit_count() <= 2})


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(100)] + [(200, 201), (5, 5)],
                                  "a long, b long")
    roots = {row.node: row.root for row in connected_components(links).collect()}
    assert roots == {**dict.fromkeys(range(101), 0), 200: 200, 201: 200}


def test_one_row_of_each_group_stays(spark):
    text = prose(1, 400)
    rows = [(5, text), (3, text.upper()), (3, text), (None, text), (9, None), (8, ""), (7, prose(2, 90))]
    documents = table(spark, rows)
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(row.doc_id for row in kept.collect()) == [3, 7, 8]
    assert drop_near_duplicates(documents.limit(0)).count() == 0


def test_component_takes_the_least_id(spark):
    frame = spark.createDataFrame([(4, 0), (2, 3), (9, 15), (1, -1), (None, 0)],
                                  "doc_id long, fingerprint long")
    firsts = {(r.doc_id, r["first"]) for r in near_duplicates(frame, "doc_id").collect()}
    assert firsts == {(4, 2), (2, 2), (9, 2), (None, 2), (1, 1)}
    assert fingerprint(None) == fingerprint(b" \n") == 0
