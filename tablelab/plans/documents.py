"""Jobs over the document collection (``documents``, ``labels``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.operators import text
from tablelab.sources.tables import read_table


def text_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalised TF-IDF weight of every term of every whole document."""
    return text.tfidf(read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id", "text")


def text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of held-out labelled documents (doc_id mod 5 = 0) from a linear
    model on TF-IDF terms, language, source and length."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(F.col("toxic").isNotNull()).select("doc_id", "toxic")
    d = docs.join(labels, "doc_id")
    is_test = F.pmod(F.col("doc_id"), F.lit(5)) == 0
    hidden = d.withColumn("known", F.when(~is_test, F.col("toxic")))
    scored = text.classify_texts(hidden, "doc_id", "text", "known", ["lang", "source"], ["n_chars"])
    return scored.join(labels, "doc_id").select("doc_id", F.col("toxic").cast("int").alias("label"), "score")
