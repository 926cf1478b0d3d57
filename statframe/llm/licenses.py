"""License notices found by named phrases and by a set-similarity join with templates.

A block of consecutive words matches a template if it holds at least
``MIN_CONTAINMENT`` of the template's different words.  Template words are
ordered by how many documents hold them.  A block that holds enough of them
must hold one of the rarest few (the prefix), so only blocks around a prefix
word are compared; blocks longer than the template allows are never formed, and
a block is given up when too few template words lie ahead.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.llm.wording import plain_words
from statframe.sources.tables import read_table

# Phrases that name a license, and the label of each.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Standard notices by label.
TEMPLATES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
           "software and associated documentation files",
    "apache": "Licensed under the Apache License, Version 2.0; you may not use this file except in "
              "compliance with the License",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the "
           "terms of the GNU General Public License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are "
           "permitted provided that the following conditions are met",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "all-rights-reserved": "All rights reserved",
}
MIN_CONTAINMENT = 0.8
# A block has at most this many times the words of its template.
MAX_STRETCH = 1.25


@dataclass(frozen=True)
class Template:
    """A template's different words, its prefix and the sizes that a match needs."""

    label: str
    words: frozenset[bytes]
    prefix: frozenset[bytes]
    least_shared: int
    max_words: int


def prepare_templates(templates: dict[str, str], frequency: dict[bytes, int],
                      containment: float = MIN_CONTAINMENT) -> list[Template]:
    """Order each template's words by document frequency and cut off its prefix."""
    prepared = []
    for label, text in templates.items():
        words = plain_words(text)
        ordered = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
        least = math.ceil(containment * len(ordered) - 1e-9)
        prepared.append(Template(label, frozenset(ordered),
                                 frozenset(ordered[:len(ordered) - least + 1]), least,
                                 math.ceil(MAX_STRETCH * len(words))))
    return prepared


def matching_blocks(words: list[bytes], template: Template) -> Iterator[tuple[int, int, float]]:
    """The first best block around each group of template words: start, end, containment."""
    if template.prefix.isdisjoint(words):
        return
    places = [k for k, word in enumerate(words) if word in template.words]
    done = 0
    for at, start in enumerate(places):
        ahead = places[at:at + template.max_words]
        # Position filter: the block must still be able to gather enough words.
        if start < done or len(ahead) < template.least_shared:
            continue
        block = [k for k in ahead if k < start + template.max_words]
        shared = {words[k] for k in block}
        if len(shared) >= template.least_shared:
            done = block[-1] + 1
            yield start, done, len(shared) / len(template.words)


def named_places(words: list[bytes]) -> list[tuple[int, str]]:
    """Every place (word number) where a license phrase stands, with its label."""
    if b"license" not in words:
        return []
    line, found = b" " + b" ".join(words) + b" ", []
    for phrase, label in PHRASES.items():
        sought = b" %b " % phrase.encode()
        place, counted_to, at = 0, 0, line.find(sought)
        while at >= 0:
            # Words are counted on from the last find.
            place, counted_to = place + line.count(b" ", counted_to, at), at
            found.append((place, label))
            at = line.find(sought, at + 1)
    return sorted(found)


def word_frequency(documents: DataFrame, vocabulary: set[bytes],
                   text_col: str = "text") -> dict[bytes, int]:
    """How many documents hold each word of a small vocabulary, over the whole table."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(vocabulary.intersection(plain_words(text)))
        yield pd.DataFrame({"word": list(held), "n": list(held.values())}).astype({"n": "int64"})

    counts = (documents.select(F.col(f"`{text_col}`").alias("text"))
              .mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    return {bytes(row["word"]): row["n"] for row in counts.collect()}


def scan_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: dict[str, str] = TEMPLATES,
                  containment: float = MIN_CONTAINMENT) -> DataFrame:
    """License phrases and template blocks of every whole text.

    Columns: id, n_words, phrases (place and label of each) and blocks (label,
    start, end and containment of each), both in order.  One row per input row;
    null and empty texts have no words and no finds.
    """
    vocabulary = {word for text in templates.values() for word in plain_words(text)}
    prepared = prepare_templates(templates, word_frequency(documents, vocabulary, text_col),
                                 containment)
    id_type = documents.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = plain_words(text)
                blocks = [{"label": t.label, "start": start, "end": end, "containment": share}
                          for t in prepared for start, end, share in matching_blocks(words, t)]
                phrases = [{"place": at, "label": label} for at, label in named_places(words)]
                rows.append((len(words), phrases, blocks))
            out = pd.DataFrame(rows, columns=["n_words", "phrases", "blocks"])
            out.insert(0, "id", batch["id"])
            yield out

    rows = documents.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInPandas(scan, (
        f"id {id_type}, n_words long, phrases array<struct<place:long,label:string>>, "
        "blocks array<struct<label:string,start:long,end:long,containment:double>>")
    ).withColumnRenamed("id", id_col)


def document_licenses(spark, data_dir: str) -> DataFrame:
    """Per document: its license phrases, the labels they and the templates give, and a score.

    The score is 1 for a named license, else the best containment of a matching
    template, else 0.
    """
    found = scan_licenses(read_table(spark, data_dir, "documents"))

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.place").alias("first_word"),
        F.array_max("phrases.place").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "blocks.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(
            F.coalesce(F.array_max("blocks.containment"), F.lit(0.0))).alias("score"))
