"""Near-duplicate documents: an exact Jaccard join on word n-grams under several token orders.

Every document is the set of its distinct n-grams. Two similar sets share a
token among their first ones under any order that all sets follow, so a pair
must do so under each of several orders before its texts are compared: once
from rare to frequent tokens, which finds the candidates, and by two hashes,
which thin them out.

Only the classes of linked documents are wanted, so a group of copies is never
expanded into pairs. First every set is compared with one set per token, the
one in which the token comes earliest. Then only sets that are not yet in one
class are compared, if their places allow a match at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.rarity import bucket, token_counts
from tablelab.llm.set_join import can_match, prefix_length, shared_postings, similar
from tablelab.llm.tables import Steps, batch_of, keep, utf8
from tablelab.llm.words import blocks, distinct, mix, ngrams, words_of
from tablelab.operators.families import connected_components
from tablelab.sources.tables import read_table

BITS = 20
HASH_ORDERS = [0x5851F42D4C957F2D, 0x14057B7EF767814F]
SIGNATURE = "row long, item long, doc_id long, size long, prefix array<long>, " \
    + ", ".join(f"order{i} array<long>" for i in range(len(HASH_ORDERS)))


def text_ngrams(texts: list[bytes], k: int) -> tuple[np.ndarray, np.ndarray]:
    """(n-gram, number of its text), distinct within each text."""
    w = words_of(texts)
    gram, at = ngrams(w.hash, w.text, k)
    return distinct(gram, w.text[at])


def _heads(tokens: np.ndarray, sizes: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The first ``lengths`` tokens of each group as lists."""
    start = np.repeat(np.cumsum(sizes) - sizes, sizes)
    first = np.arange(len(tokens)) - start < np.repeat(lengths, sizes)
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32()),
                                    pa.array(tokens[first].view(np.int64)))


def signatures(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """Size and first tokens of every document's set under each order.

    ``item`` stands for the text and ``row`` for the text with its id.
    """
    sc = docs.sparkSession.sparkContext
    counts = sc.broadcast(token_counts(docs, "text", lambda texts: text_ngrams(texts, k)[0], BITS))
    schema = pa.schema([("row", pa.int64()), ("item", pa.int64()), ("doc_id", pa.int64()), ("size", pa.int64()),
                        ("prefix", pa.list_(pa.int64())), *((f"order{i}", pa.list_(pa.int64())) for i in range(len(HASH_ORDERS)))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(utf8(batch.column("text"))):
                token, text = text_ngrams(texts, k)
                sizes = np.bincount(text, minlength=len(texts))
                lengths = np.where(sizes > 0, prefix_length(sizes, percent), 0)
                ranks = [np.minimum(counts.value[bucket(token, BITS)], 65535),
                         *(mix(token ^ np.uint64(o)) >> np.uint64(48) for o in HASH_ORDERS)]
                heads = [_heads(distinct(token, text, rank)[0], sizes, lengths) for rank in ranks]
                keys = [batch.column(c).slice(first, len(texts)) for c in ("row", "item", "doc_id")]
                yield batch_of(schema, *keys, sizes, *heads)

    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.xxhash64("text").alias("item"), "doc_id", "text")
    return keyed.mapInArrow(sign, SIGNATURE)


def matching(pairs: DataFrame, sets: DataFrame, docs: DataFrame, k: int, percent: int, steps: Steps) -> DataFrame:
    """The pairs (``a``, ``b``) of items whose sets share tokens under every order and are similar."""
    orders = [f"order{i}" for i in range(len(HASH_ORDERS))]
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("item").alias(side), F.col("row").alias(f"row_{side}"),
                                       *(F.col(o).alias(f"{o}_{side}") for o in orders)), side)
    for o in orders:
        pairs = pairs.filter(F.arrays_overlap(f"{o}_a", f"{o}_b"))
    pairs = steps.keep(pairs.select("a", "b", "row_a", "row_b"), "pairs")
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), "text")
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("row").alias(f"row_{side}"), F.col("text").alias(f"text_{side}")), f"row_{side}")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [x for ab in zip(utf8(batch.column("text_a")), utf8(batch.column("text_b"))) for x in ab]
            good = np.zeros(batch.num_rows, bool)
            for i in range(0, len(both), 256):
                token, text = text_ngrams(both[i:i + 256], k)
                sizes = np.bincount(text, minlength=len(both[i:i + 256]))
                token, pair = token[order := np.lexsort((token, text // 2))], text[order] // 2
                shared = np.bincount(pair[1:][(token[1:] == token[:-1]) & (pair[1:] == pair[:-1])], minlength=len(sizes) // 2)
                good[i // 2:i // 2 + len(shared)] = similar(shared, sizes[::2], sizes[1::2], percent)
            yield batch.select(["a", "b"]).filter(pa.array(good))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def linked_documents(docs: DataFrame, k: int, percent: int, steps: Steps) -> DataFrame:
    """``row`` (hash of id and text), ``doc_id``, ``size`` and ``component`` of every document; null without words."""
    with Steps(docs.sparkSession) as first:  # of texts that occur often, one signature is enough from here on
        signed = first.keep(signatures(docs, k, percent), "signatures")
        one = signed.filter("size > 0").groupBy("item").agg(F.min("row").alias("row"))
        sets = steps.keep(signed.join(one.select("row"), "row").dropDuplicates(["row"]), "sets")
        rows = steps.keep(signed.select("row", "doc_id", "item", "size"), "rows")
    postings = steps.keep(shared_postings(sets.select("item", "size", F.posexplode("prefix").alias("place", "token"))
                                    .withColumn("place", F.col("place") + 1)), "postings")

    hubs = postings.groupBy("token").agg(F.min(F.struct("place", "size", "item")).alias("hub")).select("token", "hub.*")
    pairs = postings.alias("x").join(hubs.alias("h"), "token") \
        .filter(can_match("x", "h", percent) & (F.col("x.item") != F.col("h.item")))
    near = F.least("x.item", "h.item").alias("a"), F.greatest("x.item", "h.item").alias("b")
    tried = steps.keep(pairs.select(*near).distinct(), "tried")
    links = steps.keep(matching(tried, sets, docs, k, percent, steps), "links")

    # what is left to compare: sets of different classes that share a token and could match
    classes = connected_components(links, "a", "b")
    placed = postings.join(classes.withColumnsRenamed({"node": "item", "component": "class"}), "item", "left") \
        .withColumn("class", F.coalesce("class", "item"))
    profile = placed.groupBy("token", "place", "size").agg(F.min("class").alias("low"), F.max("class").alias("high"))
    several = profile.groupBy("token").agg(F.min("low").alias("low"), F.max("high").alias("high")).filter("low < high")
    placed = steps.keep(placed.join(several.select("token"), "token"), "placed")
    open_ = placed.alias("x").join(profile.alias("p"), (F.col("x.token") == F.col("p.token")) & can_match("x", "p", percent)
                                   & ((F.col("p.low") != F.col("x.class")) | (F.col("p.high") != F.col("x.class"))), "left_semi")
    open_ = steps.keep(open_, "open")
    rest = open_.alias("x").join(open_.alias("h"), (F.col("x.token") == F.col("h.token")) & can_match("x", "h", percent)
                                 & (F.col("x.class") < F.col("h.class"))).select(*near).distinct()
    more = matching(rest.join(tried, ["a", "b"], "left_anti"), sets, docs, k, percent, steps)
    classes = connected_components(steps.keep(links.unionByName(more), "links"), "a", "b")

    # texts with equal sets are one item only if they are equal; empty ones stay alone
    return rows.join(classes.withColumnRenamed("node", "item"), "item", "left") \
        .select("row", "doc_id", "size", F.when(F.col("size") > 0, F.coalesce("component", "item")).alias("component"))


def near_duplicate_classes(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id of the class) of every document.

    Documents link when the Jaccard similarity of their distinct k-word
    n-grams is at least ``percent`` %; classes are what links connect. Fewer
    than k words count as one n-gram; null or empty texts have none and stay
    alone. Repeated rows link like any other copies, and a class without any id
    has a null ``component_id``. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    with Steps(docs.sparkSession) as steps:
        found = keep(linked_documents(docs, k, percent, steps), "linked")
    smallest = found.filter("size > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(smallest, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share at least 90 % of their three-word n-grams, chains included."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"), 3, 90)


def drop_near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with one row left of each class of near duplicates; rows without words stay.

    The row with the smallest id stays (null ids last, then by a hash of id and
    text), whatever other rows share that id. Of rows repeated with equal id and text, any one stays.
    """
    with Steps(docs.sparkSession) as steps:
        found = keep(linked_documents(docs.select("doc_id", "text"), k, percent, steps).filter("size > 0"), "linked")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    kept = found.groupBy("component").agg(first.alias("first")).select(F.col("first.row").alias("__row"))
    times = found.groupBy(F.col("row").alias("__row")).agg(F.count("*").alias("__times"))
    changed = times.join(kept.withColumn("__kept", F.lit(True)), "__row", "left").filter("__kept is null or __times > 1")
    # most documents are in no class with others and pass; only rows that stay but are repeated are grouped
    marked = docs.withColumn("__row", F.xxhash64("doc_id", "text")).join(changed, "__row", "left")
    once = marked.filter("__kept").dropDuplicates(["__row"])
    return marked.filter("__times is null").unionByName(once).select(*docs.columns)
