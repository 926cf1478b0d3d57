"""Lines kept in one document only, against a plain count over made-up texts."""

import hashlib
import string
from collections import defaultdict

from statframe.llm.repeated_lines import LineRuns, document_lines, drop_repeated_lines
from tests.conftest import write_table

SPACES = " \t\n\x0b\f\r"
SCHEMA = "doc_id bigint, text string, n_lines string"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Made up for the test: repeated lines in other case and spacing, and letters outside ASCII.
NOTICE = "All rights reserved by Example Press"
ACCENTED = "Écrit par l'équipe de rédaction"


def plain(rows):
    """Number of lines, of dropped lines and the kept text, by comparing all lines."""
    holders = defaultdict(list)
    for doc_id, text, *_ in rows:
        for key in {line.strip(SPACES).translate(LOWER) for line in (text or "").split("\n")}:
            holders[key].append(doc_id)
    out = []
    for doc_id, text, *_ in rows:
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            found = holders[key := line.strip(SPACES).translate(LOWER)]
            if len(key) < 20 or len(found) < 3 or max(found) == doc_id:
                kept.append(line)
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def odd_rows():
    rows = [(k, f"{NOTICE}\nline of document number {k}\n  {NOTICE.upper()}\t\n", "x")
            for k in range(1, 8)]
    rows += [(20 + k, f"{ACCENTED}\r\n{ACCENTED}", "x") for k in range(4)]
    rows += [(30, ACCENTED.upper(), "x"), (31, None, "x"), (32, "", None), (33, "\n\n", "x"),
             (34, "x" * 19, "x"), (35, "x" * 19, "x"), (36, "x" * 19, "x"),
             (40, "\n".join([f"number {k} of a very long text" for k in range(5000)] * 2), "x"),
             (41, "\n".join(f"number {k} of a very long text" for k in range(0, 5000, 2)), "x"),
             (42, "\n".join(f"number {k} of a very long text" for k in range(0, 5000, 5)), "x")]
    return rows


def result(found):
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in found.select(
        "document.doc_id", "n_lines", "n_dropped", "kept_text").collect()), key=repr)


def test_only_the_last_document_keeps_a_repeated_line(spark):
    rows = odd_rows()
    documents = spark.createDataFrame(rows, SCHEMA)
    for batches in (1, 3, 7):
        assert result(drop_repeated_lines(documents, batches=batches)) == plain(rows)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(5, NOTICE, "x"), (5, NOTICE, "x"), (4, NOTICE, "x"), (None, NOTICE, "x")]
    found = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert result(found) == [(4, 1, 1, ""), (5, 1, 0, NOTICE), (5, 1, 0, NOTICE), (None, 1, 1, "")]


def test_no_documents_and_clashing_names(spark):
    documents = spark.createDataFrame([], SCHEMA)
    found = drop_repeated_lines(documents)
    assert found.count() == 0
    assert found.schema["document"].dataType.names == documents.columns


def test_settled_lines_are_not_added_again(spark):
    runs = LineRuns(spark)
    batch = spark.createDataFrame([(1, 2, k) for k in range(7, 10)] + [(3, 4, 7)],
                                  "hash long, second_hash long, id long")
    runs.add(batch)
    runs.add(batch.selectExpr("hash", "second_hash", "id - 4 AS id"))
    assert [(r.hash, r.documents, r.last_id) for r in runs.repeated().collect()] == [(1, 3, 9)]
    runs.close()


def test_job_gives_digests(spark, scratch):
    rows = [(k, f"{NOTICE}\n{k}", "en", "host", 5) for k in range(3)]
    write_table(spark, scratch, "documents", rows,
                "doc_id bigint, text string, lang string, source string, n_chars bigint")
    found = {tuple(r) for r in document_lines(spark, scratch).collect()}
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in ("0", "1", f"{NOTICE}\n2")]
    assert found == {(0, 2, 1, digests[0]), (1, 2, 1, digests[1]), (2, 2, 0, digests[2])}
