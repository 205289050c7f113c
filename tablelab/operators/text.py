"""Text features over whole documents: terms, TF-IDF and a linear text classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.operators.features import scalar_row
from tablelab.operators.models import fit
from tablelab.session import new_folder, shared_dir

# A term is a maximal run of Unicode letters and decimal digits.
TERM_PATTERN = r"[\p{L}\p{Nd}]+"
TEXT_BYTES_PER_TASK = 16_000_000


def terms(text) -> Column:
    """Terms of the Unicode-lower-cased text, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def tfidf(docs: DataFrame, key: str, text: str) -> DataFrame:
    """L2-normalised tf * (ln((1 + N) / (1 + df)) + 1) per (document, term).

    N counts every document; documents without terms have no rows. Texts are
    dealt by document and tokenised once, so that counting their terms moves
    no single terms. The (document, term, count) table is written to the shared
    folder as Parquet, and both document frequencies and weights read it.
    Document frequencies are a hash aggregate with map-side combining, so
    frequent terms do not concentrate work; the norm is a window over one
    document's own terms, which are bounded by that document's length.

    Counting terms and taking norms hold every term of a task's documents, far
    more than the shuffled texts, so the number of tasks follows the amount of
    text. Counting takes four times the memory of the sort for the norms, hence
    four times as many tasks: an exact multiple, so that the documents of one
    counting task stay together later. The counts are stored in order of their
    terms, which packs them and both later shuffles more tightly. The join by term
    holds one row per term and does not sort the much longer table of counts.
    """
    size = scalar_row(docs.agg(F.count("*").alias("n"), F.sum(F.octet_length(text)).alias("text_bytes")))
    n_docs = size["n"]
    tasks = 1 + (size["text_bytes"] or 0) // TEXT_BYTES_PER_TASK
    counts = (docs.select(key, text).repartition(4 * tasks, key).select(key, F.explode(terms(F.col(text))).alias("term"))
              .groupBy(key, "term").agg(F.count("*").alias("tf")).sortWithinPartitions("term"))
    folder = new_folder(docs.sparkSession, "term_counts")
    counts.write.parquet(folder)
    tf = docs.sparkSession.read.schema(counts.schema).parquet(folder)
    df = tf.groupBy("term").agg(F.count("*").alias("df"))
    w = tf.join(df.hint("shuffle_hash"), "term").repartition(tasks, key).withColumn(
        "__w", F.col("tf") * (F.log(F.lit(1.0 + n_docs) / (F.col("df") + 1)) + 1))
    norm = F.sqrt(F.sum(F.col("__w") * F.col("__w")).over(Window.partitionBy(key)))
    return w.select(key, "term", (F.col("__w") / norm).alias("weight"))


def term_evidence(docs: DataFrame, key: str, text: str, label: str, categories: list[str], smoothing: float = 0.01) -> DataFrame:
    """How strongly the terms and the categories of each document speak for label 1: (``key``, ``from_terms``, ``from_categories``).

    Rows with a null ``label`` are scored only. Every term of the labelled
    documents gets a weight: the logarithm of how much larger a share it has of
    all TF-IDF weights under label 1 than under label 0. The weights are a table
    joined by term, so neither their number nor rare terms are limited. A
    labelled document is left out of the weights that it is scored with itself;
    otherwise its own rare terms would give its label away.
    """
    shared_dir(docs.sparkSession)
    named = [F.array(F.struct(F.lit(c).alias("kind"), F.coalesce(F.col(c).cast("string"), F.lit("")).alias("term"))) for c in categories]
    words = F.transform(terms(F.coalesce(F.col(text), F.lit(""))), lambda t: F.struct(F.lit("").alias("kind"), t.alias("term")))
    tf = docs.select(key, F.col(label).alias("y"), F.explode(F.concat(words, *named)).alias("t")).groupBy(key, "y", "t.kind", "t.term") \
        .agg(F.count("*").alias("tf")).checkpoint()
    n = scalar_row(docs.agg(F.count(label).alias("n")))["n"]
    df = tf.filter("y is not null").groupBy("kind", "term").agg(F.count("*").alias("df"))
    idf = F.when(F.col("kind") == "", F.log((1.0 + n) / (F.col("df") + 1)) + 1).otherwise(1.0)
    own = Window.partitionBy(key, F.col("kind") == "")
    weighted = tf.join(df, ["kind", "term"]).withColumn("w", F.col("tf") * idf).withColumn("w", F.col("w") / F.sqrt(F.sum(F.col("w") * F.col("w")).over(own))) \
        .withColumn("doc", F.sum("w").over(own)).select(key, "y", "kind", "term", "w", "doc").checkpoint()

    side = lambda y: F.sum(F.when(F.col("y") == y, F.col("w")).otherwise(0.0))
    sums = weighted.filter("y is not null").groupBy("kind", "term").agg(side(1).alias("s1"), side(0).alias("s0"))
    totals = {r.words: r for r in sums.groupBy((F.col("kind") == "").alias("words")).agg(
        F.sum("s1").alias("t1"), F.sum("s0").alias("t0"), F.count("*").alias("v")).collect()}

    def share(y: int) -> Column:
        mine = F.when(F.col("y") == y, 1.0).otherwise(0.0)
        of = lambda name: F.when(F.col("kind") == "", float(totals[True][name]) if True in totals else 0.0).otherwise(float(totals[False][name]) if False in totals else 0.0)
        left = F.greatest(F.col(f"s{y}") - mine * F.col("w"), F.lit(0.0))
        return F.log((left + smoothing) / (F.greatest(of(f"t{y}") - mine * F.col("doc"), F.lit(0.0)) + smoothing * of("v")))

    told = F.col("w") * (share(1) - share(0))
    found = weighted.join(sums, ["kind", "term"]).groupBy(key).agg(
        F.sum(F.when(F.col("kind") == "", told).otherwise(0.0)).alias("from_terms"), F.sum(F.when(F.col("kind") != "", told).otherwise(0.0)).alias("from_categories"))
    return docs.select(key).join(found, key, "left").fillna(0.0, ["from_terms", "from_categories"])


def classify_texts(docs: DataFrame, key: str, text: str, label: str, categories: list[str], numeric: list[str]) -> DataFrame:
    """``key`` and ``score`` in [0, 1] of every row with a null ``label``, learned from the others.

    A logistic model weighs what terms and categories tell (see ``term_evidence``)
    and the logarithm of ``numeric`` columns. ``key`` must be unique.
    """
    logs = {f"log_{c}": F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in numeric}
    rows = docs.select(key, label, *(x.alias(c) for c, x in logs.items())).join(term_evidence(docs, key, text, label, categories), key).checkpoint()
    model = fit(rows.filter(F.col(label).isNotNull()), label, ["from_terms", "from_categories", *logs], [], "logistic", task="classification")
    return model.score(rows.filter(F.col(label).isNull())).select(key, "score")
