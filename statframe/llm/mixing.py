"""Mixing a corpus to target weights when documents belong to several domains.

A classifier learned from labelled documents gives each text its shares of the
domains, line by line, so a text in two languages counts for both.  Rates, how
often each document is used, are then fitted so that the expected words of
every domain meet their targets: least squares by projected gradient steps,
each of which is one distributed sum of a few numbers.  A document's rate
follows from its shares and the past steps, so no state is kept per document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statframe.llm.labelling import labelled_rows
from statframe.llm.staging import as_document, staged
from statframe.sources.tables import read_table

# Share of all words that each language should have.
LANGUAGE_TARGETS = {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}

# Labelled documents and different words that the classifier is learned from at most.
MAX_LABELLED = 4_000
MAX_VOCABULARY = 20_000
# Part of a line's words that must be known for the line to belong to any domain.
MIN_KNOWN = 0.3
MAX_STEPS = 40
TOLERANCE = 1e-4
# Copies of a document that one row stands for while they are dealt to the tasks.
DEALT_COPIES = 16


@dataclass
class DomainClassifier:
    """Naive Bayes over words: a row of log-likelihoods per known word, the last for others."""

    domains: list[str]
    places: dict[str, int]
    table: np.ndarray

    def shares(self, text: str | None) -> tuple[int, list[float]]:
        """Number of words of a text and the part of them that each domain has.

        A line counts by its probability of each domain.  One with fewer known
        words than ``MIN_KNOWN`` belongs to none, nor does a text without words,
        so their shares add up to less than 1.
        """
        lines = [words for line in (text or "").lower().split("\n") if (words := line.split())]
        if not lines:
            return 0, [0.0] * len(self.domains)
        sizes = np.fromiter(map(len, lines), np.int64, len(lines))
        other = len(self.places)
        known = np.fromiter((self.places.get(w, other) for words in lines for w in words),
                            np.int64, int(sizes.sum()))
        starts = np.cumsum(sizes) - sizes
        score = np.add.reduceat(self.table[known], starts)
        likely = np.exp(score - score.max(axis=1, keepdims=True))
        likely /= likely.sum(axis=1, keepdims=True)
        counted = np.where(np.add.reduceat(known != other, starts, dtype=np.int64)
                           >= np.maximum(MIN_KNOWN * sizes, 1), sizes, 0)
        return int(sizes.sum()), (counted @ likely / sizes.sum()).tolist()


def learn_domains(labelled: Iterable[tuple[str | None, str]],
                  domains: list[str]) -> DomainClassifier:
    """Learn word likelihoods from (text, domain) pairs; other domains are left out.

    A domain without labelled texts gets no evidence for or against it.
    """
    counts = {domain: Counter() for domain in domains}
    for text, domain in labelled:
        if domain in counts:
            counts[domain].update((text or "").lower().split())
    total = sum(counts.values(), Counter())
    words = [w for w, n in sorted(total.items(), key=lambda x: (-x[1], x[0])) if n > 1]
    words = words[:MAX_VOCABULARY]
    table = np.zeros((len(words) + 1, len(domains)))
    for k, domain in enumerate(domains):
        size = sum(counts[domain].values())
        if size:
            table[:-1, k] = [math.log((counts[domain][w] + 0.1) / (size + 0.1 * len(words)))
                             for w in words]
        else:
            table[:-1, k] = [math.log((total[w] + 0.1) / (total.total() + 0.1 * len(words)))
                             for w in words]
    return DomainClassifier(domains, {w: k for k, w in enumerate(words)}, table)


def with_shares(documents: DataFrame, classifier: DomainClassifier, text_col: str = "text",
                carry: list[str] | None = None) -> DataFrame:
    """``document`` (the carried columns), n_words and shares of every whole text."""

    @F.pandas_udf("n_words long, shares array<double>")
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([classifier.shares(t) for t in texts], columns=["n_words", "shares"])

    rows = documents.select(as_document(documents, carry),
                            measure(F.col(f"`{text_col}`")).alias("measured"))
    return rows.select("document", "measured.*")


def fit_rates(measured: DataFrame, targets: list[float], total: float | None = None,
              min_rate: float = 0.0) -> Column:
    """An expression for each document's rate, over a staged table with shares.

    ``total`` is the number of words wanted; by default that of the table.  With
    ``math.inf`` it is the least at which no domain has to shrink.  Rates start at
    1 and stay at or above ``min_rate``.  A domain without words cannot grow.
    """
    n = len(targets)
    weights = np.array(targets, dtype=float) / sum(targets)

    def sums(rate: Column) -> np.ndarray:
        row = measured.agg(*[F.sum(rate * F.col("n_words") * F.col("shares")[k])
                             for k in range(n)]).first()
        return np.array([value or 0.0 for value in row])

    have = sums(F.lit(1.0))
    if total is None:
        total = have.sum()
    elif math.isinf(total):
        total = max(have[k] / weights[k] for k in range(n) if weights[k] > 0)
    wanted, steps, now = total * weights, [], have
    rate = F.lit(1.0)
    # Scaled by each domain's own size, a full step cannot overshoot.
    scale = np.maximum(have, 1.0)
    gap = math.inf
    for _ in range(MAX_STEPS):
        missing = np.where(have > 0, wanted - now, 0.0)
        before, gap = gap, float(np.abs(missing).max())
        if gap <= TOLERANCE * max(total, 1.0) or gap > 0.99 * before:
            break  # met, or held back by the least rate
        steps.append([float(x) for x in missing / scale])
        past = F.array(*[F.array(*map(F.lit, step)) for step in steps])
        rate = F.aggregate(past, F.lit(1.0), lambda x, step: F.greatest(
            F.lit(float(min_rate)), x + sum(F.col("shares")[k] * step[k] for k in range(n))))
        now = sums(rate)
    return rate


def language_classifier(documents: DataFrame, domains: list[str]) -> DomainClassifier:
    """Learn the languages from a bounded sample of documents that name theirs."""
    labels = documents.filter(F.col("lang").isin(domains)).select("doc_id", "lang")
    sample = labelled_rows(documents, labels, "lang", MAX_LABELLED).select("text", "label")
    return learn_domains((tuple(row) for row in sample.toLocalIterator()), domains)


def document_rates(spark, data_dir: str) -> DataFrame:
    """How often to use each document so that the languages meet their target shares."""
    documents = read_table(spark, data_dir, "documents")
    domains = list(LANGUAGE_TARGETS)
    measured = staged(with_shares(documents, language_classifier(documents, domains),
                                  carry=["doc_id"]), "domain-shares")
    rate = fit_rates(measured, list(LANGUAGE_TARGETS.values()))
    return measured.select("document.doc_id", "n_words", *[
        F.col("shares")[k].alias(f"share_{domain}") for k, domain in enumerate(domains)],
        rate.alias("rate"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """Repeat documents until the languages meet their target shares; none is dropped.

    The fraction of a rate is settled by the hash of the row.  Texts without
    words or in another language stay as they are.  Returns exactly the
    documents' columns; an empty table gives an empty result.
    """
    domains = list(LANGUAGE_TARGETS)
    measured = staged(with_shares(documents, language_classifier(documents, domains)), "mixing")
    rate = fit_rates(measured, list(LANGUAGE_TARGETS.values()), math.inf, min_rate=1.0)
    chance = F.pmod(F.xxhash64("document"), F.lit(1_000_000)) / 1_000_000
    rated = measured.select("document", F.floor(rate + chance).cast("int").alias("copies"))

    def copied(rows: DataFrame) -> DataFrame:
        return rows.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")

    # Documents of many copies are dealt out in parts, so that no task makes them all.
    starts = F.sequence(F.lit(0), F.col("copies") - 1, F.lit(DEALT_COPIES))
    parts = rated.filter(F.col("copies") > DEALT_COPIES).select(
        "document", "copies", F.explode(starts).alias("start")).select(
        "document", F.least(F.lit(DEALT_COPIES), F.col("copies") - F.col("start")).alias("copies"))
    return copied(rated.filter(F.col("copies") <= DEALT_COPIES)).union(
        copied(parts.hint("rebalance")))
