import random
import re
from collections import Counter

import numpy as np

from statframe.llm.quality_rules import host_verdicts, judge_documents, keep_good_documents
from statframe.llm.quality_trees import STATISTICS, fit_trees, score_quality, text_statistics
from tests.llm.corpus import prose, table


def counted(text):
    """The statistics of a text by plain counting."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {k + j for k in range(len(words) - 2) for j in range(3)
               if windows[tuple(words[k:k + 3])] > 1}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_plain_counts(spark):
    rng = random.Random(3)
    parts = ["a", "b", "the", " ", " ", "\n", "\t", " ", "é", "$$", "|", "\x0b", "中文", "a b a"]
    texts = [None, "", " \n ", "a a a a", "x y z x y z", "x\nx\n\n\nx "]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(80)]
    rows = judge_documents(table(spark, list(enumerate(texts)))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == counted(texts[row.document.doc_id]), texts[row.document.doc_id]


def test_bad_hosts_lose_only_poor_documents(spark):
    noisy = prose(1, 80).replace(" ", "*** ")
    rows = [(k, f"{noisy} {prose(k, 5)}", "en", "bad") for k in range(30)]
    rows += [(100 + k, prose(k, 90), "en", "bad") for k in range(3)]
    rows += [(200 + k, prose(k, 90), "en", "good") for k in range(40)]
    rows += [(300, noisy, "en", "good"), (301, prose(9, 60), None, None), (302, "short", "en", None)]
    documents = table(spark, rows)
    kept = keep_good_documents(documents)
    assert kept.columns == documents.columns
    ids = {row.doc_id for row in kept.collect()}
    assert ids == {100, 101, 102, *range(200, 240), 300, 301}


def test_small_hosts_are_shrunk_towards_all(spark):
    judged = spark.createDataFrame(
        [("one", True)] + [(f"h{k % 20}", k % 10 == 0) for k in range(400)],
        "host string, soft_failed boolean")
    rates = {row.host: row.failure_rate for row in host_verdicts(judged).collect()}
    assert 0.05 < rates["one"] < 1.0


def test_empty_table_gives_empty_results(spark):
    assert keep_good_documents(table(spark, [(1, "x")]).limit(0)).count() == 0


def test_trees_separate_held_out_rows():
    rng = np.random.default_rng(5)
    rows = rng.random((3000, len(STATISTICS)))
    labels = ((rows[:, 2] > 0.6) ^ (rows[:, 5] > 0.5)).astype(float)
    trees = fit_trees(rows[:2000], labels[:2000])
    assert ((trees.predict(rows[2000:]) >= 0.5) == labels[2000:]).mean() > 0.97


def test_quality_scores_cover_all_rows(spark):
    texts = [prose(k, 60) for k in range(60)] + [prose(k, 30).upper() + "!!" for k in range(60)]
    trees = fit_trees(np.array([text_statistics(t) for t in texts]), np.repeat([1.0, 0.0], 60))
    rows = score_quality(table(spark, [(1, prose(99, 70)), (1, prose(99, 70)), (2, None), (3, ""),
                                       (None, prose(98, 30).upper() + "!!")]), trees).collect()
    assert len(rows) == 5 and all(0 <= row.score <= 1 for row in rows)
    by_id = {row.doc_id: row.score for row in rows}
    assert by_id[1] > 0.8 and by_id[None] < 0.2


def test_labels_of_one_kind_give_one_score():
    trees = fit_trees(np.zeros((5, len(STATISTICS))), np.ones(5))
    assert np.allclose(trees.predict(np.ones((3, len(STATISTICS)))), 6 / 7)
