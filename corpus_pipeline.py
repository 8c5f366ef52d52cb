"""From raw documents to packed training sequences, stage by stage.

    from corpus_pipeline import run
    run(spark, "/data/corpus")   # holds documents.parquet and labels.parquet

Each stage takes what the one before kept, and its result is written before the next starts. The
environment variable TOKENIZER_DIR names the folder of the tokenizer file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paddock.llm import packing, perplexity, rules, secrets, simhash
from paddock.llm.tables import documents, stored


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a language model of trusted text finds unlikely."""
    return perplexity.keep_likely(docs, documents(spark, sf_dir, "labels"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail rules on length, repetition, symbols and capitals."""
    return rules.keep_good(docs, documents(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_each(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and random keys in the texts."""
    return secrets.redact(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's token ids in sequences of 2048; `packing.sequences` joins them."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table; return the packed pieces."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
