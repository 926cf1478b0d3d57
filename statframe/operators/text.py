"""Operators on line tables: literal substring filters and match counts.

Matching is a literal, case-sensitive test on the stored code points with no
trimming, case folding or Unicode normalisation; ``%`` and ``_`` are plain
characters and null text never matches.  ``Column.contains`` gives exactly
that: a byte-wise search on UTF-8, which agrees with a code-point search.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_contains(df: DataFrame, needle: str, col: str = "value") -> DataFrame:
    """Keep the rows whose ``col`` contains ``needle``; duplicates stay."""
    return df.filter(F.col(col).contains(F.lit(needle)))


def matches(col: Column, needle: str) -> Column:
    return F.coalesce(col.contains(F.lit(needle)), F.lit(False))


def count_columns(col: Column, needles: Mapping[str, str], prefix: str = "lines_with_") -> list[Column]:
    """One ``count_if`` per needle, all evaluated in the same scan."""
    return [F.count_if(matches(col, needle)).alias(f"{prefix}{name}")
            for name, needle in needles.items()]


def report_column(needles: Mapping[str, str], prefix: str = "lines_with_") -> Column:
    """``Lines with a: N, Lines with b: M``; needles are arguments, so ``%`` stays literal."""
    fmt = ", ".join("Lines with %s: %d" for _ in needles)
    args: list[Column] = []
    for name, needle in needles.items():
        args += [F.lit(needle), F.col(f"{prefix}{name}")]
    return F.format_string(fmt, *args)


def count_containing(df: DataFrame, needles: Mapping[str, str], col: str = "value") -> DataFrame:
    """One row: the number of rows containing each needle, plus the report line."""
    counts = df.agg(*count_columns(F.col(col), needles))
    return counts.withColumn("report", report_column(needles))


def count_terms(lines: DataFrame, terms: list[str], col: str = "value") -> DataFrame:
    """How many rows contain each of the given terms at all: term, lines.

    Longer terms are found by one automaton in one pass over each text.  Terms of
    one or two characters occur too often for that and are looked for one by one.
    Terms that no row contains are left out.
    """
    short = [term for term in terms if len(term) <= 2]
    longer = [term for term in terms if len(term) > 2]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Needed in Python workers only.
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for term in longer:
            automaton.add_word(term, term)
        automaton.make_automaton()
        found: Counter[str] = Counter()
        for batch in batches:
            texts = batch[col].tolist()
            for term in short:
                found[term] += sum(term in text for text in texts)
            if longer:
                for text in texts:
                    found.update({term for _, term in automaton.iter(text)})
        yield pd.DataFrame({"term": list(found), "lines": list(found.values())})

    counts = lines.select(col).mapInPandas(count, "term string, lines long")
    return counts.groupBy("term").agg(F.sum("lines").alias("lines")).filter("lines > 0")


def strip_one_cr(col: Column) -> Column:
    """Drop one trailing carriage return, if present."""
    return F.when(col.endswith("\r"), col.substr(F.lit(1), F.length(col) - 1)).otherwise(col)


def split_lines(text: Column) -> Column:
    """Split text on line feeds; empty pieces are kept, null gives no lines."""
    return F.explode(F.split(text, "\n", -1))
