"""Document quality from histogram gradient-boosted trees over text statistics.

Each text becomes a short row of statistics.  Trees are grown on binned
values: a level of a tree needs one histogram of gradients per node and
statistic.  The fitted trees are flattened into arrays, which numpy walks for
all rows and trees of a batch at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.llm.labelling import is_held_out, labelled_rows
from statframe.sources.tables import read_table

# Labelled documents that the trees are fitted on at most.
MAX_LABELLED = 20_000
N_TREES = 80
DEPTH = 4
N_BINS = 64
LEARNING_RATE = 0.15
L2 = 1.0
MIN_CHILD_WEIGHT = 1.0

STATISTICS = ("log_words", "word_chars", "upper_words", "exclamations", "bars", "symbols",
              "digits", "sentence_marks", "distinct_words", "echoed_words", "non_ascii",
              "repeated_lines")


def text_statistics(text: str | None) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for one whole text; all 0 without a word."""
    words = (text or "").split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n, n_chars = len(words), len(text)
    lines = text.split("\n")
    return (
        math.log(n),
        sum(map(len, words)) / n,
        sum(map(str.isupper, words)) / n,
        text.count("!") / n,
        text.count("|") / n,
        sum(map(text.count, "#*$%&<>")) / n,
        sum(map(text.count, "0123456789")) / n_chars,
        (text.count(".") + text.count(",")) / n,
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        1 - len(text.encode("ascii", "ignore")) / n_chars,
        1 - len(set(lines)) / len(lines),
    )


@dataclass
class BoostedTrees:
    """All trees as complete binary trees in level order, one row of arrays per tree."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes); a value above it goes right
    leaf: np.ndarray  # (trees, leaves)
    start: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(rows), self.start)
        if len(self.feature) and len(rows):
            trees = np.arange(len(self.feature))
            node = np.zeros((len(rows), len(trees)), dtype=np.int64)
            inner = self.feature.shape[1]
            for _ in range(int(math.log2(inner + 1))):
                value = np.take_along_axis(rows, self.feature[trees, node], axis=1)
                node = 2 * node + 1 + (value > self.threshold[trees, node])
            total += self.leaf[trees, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Boost trees on the logistic loss.

    With labels of one kind only, or none, there are no trees and every row
    gets the same score: the smoothed share of label 1.
    """
    n_positive = float(labels.sum())
    start = math.log((n_positive + 1) / (len(labels) - n_positive + 1))
    inner, leaves = 2 ** DEPTH - 1, 2 ** DEPTH
    if not 0 < n_positive < len(labels):
        return BoostedTrees(np.empty((0, inner), int), np.empty((0, inner)),
                            np.empty((0, leaves)), start)
    cuts = np.quantile(rows, np.linspace(0, 1, N_BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)], axis=1)
    n_features = rows.shape[1]
    cell = binned + N_BINS * np.arange(n_features)
    margin = np.full(len(rows), start)
    features, thresholds, values = [], [], []
    for _ in range(N_TREES):
        p = 1 / (1 + np.exp(-margin))
        gradient, hessian = labels - p, p * (1 - p)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(rows), int)
        for level in range(DEPTH):
            first, width = 2 ** level - 1, 2 ** level
            key = ((node - first)[:, None] * (n_features * N_BINS) + cell).ravel()
            size = width * n_features * N_BINS

            def histogram(weights: np.ndarray) -> np.ndarray:
                sums = np.bincount(key, np.repeat(weights, n_features), size)
                return sums.reshape(width, n_features, N_BINS).cumsum(axis=2)

            g, h = histogram(gradient), histogram(hessian)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = (g ** 2 / (h + L2) + (g_all - g) ** 2 / (h_all - h + L2)
                    - g_all ** 2 / (h_all + L2))
            gain[(h < MIN_CHILD_WEIGHT) | (h_all - h < MIN_CHILD_WEIGHT)] = 0
            best = gain[:, :, :-1].reshape(width, -1).argmax(axis=1)
            split_feature, split_bin = np.divmod(best, N_BINS - 1)
            useful = gain[np.arange(width), split_feature, split_bin] > 1e-9
            here = slice(first, first + width)
            feature[here] = split_feature
            threshold[here] = np.where(useful, cuts[split_feature, split_bin], np.inf)
            own = rows[np.arange(len(rows)), feature[node]]
            node = 2 * node + 1 + (own > threshold[node])
        leaf = node - inner
        value = LEARNING_RATE * np.bincount(leaf, gradient, leaves) / (
            np.bincount(leaf, hessian, leaves) + L2)
        margin += value[leaf]
        features.append(feature)
        thresholds.append(threshold)
        values.append(value)
    return BoostedTrees(np.array(features), np.array(thresholds), np.array(values), start)


def with_statistics(documents: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The id and the statistics (one array column) of every whole text."""
    id_type = documents.schema[id_col].dataType.simpleString()

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"],
                                "statistics": [text_statistics(t) for t in batch["text"]]})

    rows = documents.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInPandas(measure, f"id {id_type}, statistics array<double>")


def learn_quality(documents: DataFrame, labels: DataFrame, label: str = "quality",
                  limit: int = MAX_LABELLED) -> BoostedTrees:
    """Fit trees to a bounded sample of labelled documents, held-out ones excluded."""
    sample = labelled_rows(documents, labels, label, limit)
    measured = with_statistics(sample.withColumn("key", F.struct("doc_id", "label")), "key")
    fetched = measured.select("id.label", "statistics").toPandas()
    rows = np.array(fetched["statistics"].tolist(), dtype=float).reshape(-1, len(STATISTICS))
    return fit_trees(rows, (fetched["label"].to_numpy() == 1).astype(float))


def score_quality(documents: DataFrame, trees: BoostedTrees, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Score every whole text: id and score.

    One row per input row, repeated rows included.  Null and empty texts are
    scored too, from statistics that are all 0.
    """
    id_type = documents.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.array([text_statistics(t) for t in batch["text"]], dtype=float)
            yield pd.DataFrame({"id": batch["id"],
                                "score": trees.predict(rows.reshape(-1, len(STATISTICS)))})

    rows = documents.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInPandas(score, f"id {id_type}, score double").withColumnRenamed("id", id_col)


def document_quality_scores(spark, data_dir: str) -> DataFrame:
    """Quality score of every document, by trees fitted to the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    trees = learn_quality(documents, read_table(spark, data_dir, "labels"))
    return score_quality(documents, trees).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
