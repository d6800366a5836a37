"""From raw documents to training sequences, stage by stage.

Each stage reads what the stage before it kept, as Parquet, and passes on whole
documents with their own columns; the last one returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeworks.llm import host_rules, packing, phrase_index, shingle_join, surrogates
from lakeworks.llm.tables import read_table, stored

NEAR_COPY_WORDS = 5  # of a shingle
NEAR_COPY_SIMILARITY = 80  # per cent


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return host_rules.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return shingle_join.keep_first(docs, NEAR_COPY_SIMILARITY, NEAR_COPY_WORDS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with passages of the benchmark."""
    return phrase_index.keep_clean(docs, read_table(spark, sf_dir, "benchmark"))


def replace_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data and secrets."""
    return surrogates.replace_private(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences."""
    return packing.pack(docs, deduplicated=True)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("private data", replace_private),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
