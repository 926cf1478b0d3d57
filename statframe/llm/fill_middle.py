"""Texts rearranged for training on filling in the middle.

A text is cut into prefix, middle and suffix between words.  Its place in the
output is found in bytes, while lengths are told in characters: both are the same
number except behind characters of several bytes.  A sparse index records only
those characters' positions and how many bytes they have in excess, so a cut is
converted by one binary search, and in a plain ASCII text by nothing at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from statframe.llm.staging import as_document
from statframe.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Percent of the texts that are rearranged, and of those that put the suffix first.
REARRANGED_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80
SEED = 42

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True


class ExceptionIndex:
    """The characters of several bytes in a UTF-8 text, by position, with their excess bytes."""

    def __init__(self, data: np.ndarray):
        self.starts = np.flatnonzero(data >= 0xC0)
        lead = data[self.starts]
        # A first byte from 0xC0, 0xE0 and 0xF0 up begins a character of 2, 3 and 4 bytes.
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(excess)])

    def characters(self, cut: np.ndarray) -> np.ndarray:
        """The number of characters before each cut, given in bytes."""
        return cut - self.excess[np.searchsorted(self.starts, cut)]


def unit_ends(data: np.ndarray) -> np.ndarray:
    """Where each unit of a UTF-8 text ends, in bytes.

    A unit is a word with the white space before it; white space at the end of
    the text is one too.
    """
    white = _WHITE[data]
    ends = np.flatnonzero(~white[:-1] & white[1:]) + 1
    return np.append(ends, len(data)) if len(data) else ends


def rearranged(text: str, first: int, second: int, form: str) -> tuple[int, int, int, str]:
    """Units of the text, characters of its prefix and middle, and the text in its new form.

    The cuts come after ``first`` and ``second`` units, both taken modulo the
    number of units and one.
    """
    raw = text.encode()
    data = np.frombuffer(raw, np.uint8)
    ends = np.concatenate([[0], unit_ends(data)])
    cuts = ends[sorted((first % len(ends), second % len(ends)))]
    before = ExceptionIndex(data).characters(cuts)
    prefix, middle, suffix = (part.decode() for part in (
        raw[:cuts[0]], raw[cuts[0]:cuts[1]], raw[cuts[1]:]))
    output = {"plain": text,
              "psm": f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}",
              "spm": f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"}[form]
    return len(ends) - 1, int(before[0]), int(before[1] - before[0]), output


def fill_in_middle(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   carry: list[str] | None = None, seed: int = SEED) -> DataFrame:
    """Every document's text, about half of them rearranged to end with their middle.

    The form and the cuts depend only on ``seed`` and the id.  A text that is
    empty or holds one of the marks stays plain.

    One row per input row, repeated rows included.  Columns: ``document`` (the
    carried columns, default all), n (units of the text), form (plain, psm or
    spm), prefix_chars and middle_chars (null if plain) and output.  A null text
    counts as empty and a missing id as an empty one; an empty table gives an
    empty result.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_col}`").cast("string"),
                                                           F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(
        text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (draws[2] % 100 >= REARRANGED_PERCENT), "plain")
            .when(draws[3] % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm"))

    @F.pandas_udf("n long, prefix_chars long, middle_chars long, output string")
    def rearrange(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in parts:
            yield pd.DataFrame([rearranged(*row) for row in zip(*columns)],
                               columns=["n", "prefix_chars", "middle_chars", "output"])

    rows = documents.select(as_document(documents, carry), form.alias("form"),
                            rearrange(text, draws[0], draws[1], form).alias("made"))
    is_cut = F.col("form") != "plain"
    return rows.select("document", "made.n", "form",
                       F.when(is_cut, F.col("made.prefix_chars")).alias("prefix_chars"),
                       F.when(is_cut, F.col("made.middle_chars")).alias("middle_chars"),
                       "made.output")


def restored(output: Column, form: Column) -> Column:
    """The original text of an output of ``fill_in_middle``.

    The text holds no marks of its own, so the marks split it where it was cut.
    """
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    ahead, behind, middle = (F.get(parts, F.lit(k)) for k in (1, 2, 3))
    return (F.when(form == "plain", output).when(form == "psm", F.concat(ahead, middle, behind))
            .otherwise(F.concat(behind, middle, ahead)))


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document, of its output and of the text restored from it."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    return made.select("document.doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256)
                       .alias("restored_sha256"))
