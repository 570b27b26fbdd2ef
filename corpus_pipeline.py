"""Corpus preparation: from raw documents to packed training sequences.

Stages run in order, each on everything its predecessor kept.  A stage takes
``(spark, docs, data_dir)`` and returns a DataFrame; all but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketry.llm import language_id, minhash_dedup, packing, toxicity
from basketry.session import fresh_dir
from basketry.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the classifier, fitted on the labelled ones, does not call toxic."""
    model = toxicity.learned_from_tables(spark, data_dir)
    judged = toxicity.scored(docs.select("doc_id", "text", "lang", "source", "n_chars"), model)
    return judged.where("predicted = 0").select("doc_id", "text", "lang", "source", "n_chars")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose text is clearly in one of the languages learned from the labelled ones."""
    labelled = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.learned(labelled.where(~language_id.held_out()))
    judged = language_id.identified(docs.select("doc_id", "text", "lang", "source", "n_chars"), model)
    return judged.where("accepted").select("doc_id", "text", "lang", "source", "n_chars")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    kept = minhash_dedup.near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select("doc_id", "text", "lang", "source", "n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokenised documents in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing each stage's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        location = fresh_dir(spark, "corpus", name)
        stage(spark, docs, data_dir).write.parquet(location)
        docs = spark.read.parquet(location)
    return docs
