"""From raw documents to packed training sequences, one operator after the other.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. Its result is
stored before the next stage reads it; all but the last keep the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm import line_dedup, ngram_join, packing, private_terms, quality
from tablelab.llm.tables import keep
from tablelab.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(docs: DataFrame) -> DataFrame:
    """The columns of ``documents``, with the length of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the rules and the isolation forest."""
    return quality.drop_low_quality(docs, read_table(spark, data_dir, "labels")).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier one; those left without a word go."""
    return _documents(line_dedup.dedup_lines(docs)).filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return ngram_join.drop_near_duplicates(docs).select(*COLUMNS)


def remove_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Personal data and the terms that disclose it replaced by their kind."""
    return _documents(private_terms.sanitise(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's place in token sequences of at most 2048 tokens."""
    return packing.pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("private data", remove_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
