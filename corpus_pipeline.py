"""From raw documents to training tokens, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the input tables.  ``run`` writes each stage's result to the
shared scratch folder and reads it back, so that a lost executor never costs
more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from statframe.llm.byte_bpe import RANKS_FILE, encode_documents
from statframe.llm.mixing import mix_documents
from statframe.llm.quality_rules import keep_good_documents
from statframe.llm.secret_scan import mask_secrets
from statframe.llm.simhash import drop_near_duplicates
from statframe.llm.staging import staged
from statframe.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good_documents(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask leaked credentials inside the texts."""
    return mask_secrets(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of languages that fall short of their share."""
    return mix_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document into token ids."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", remove_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix_languages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
