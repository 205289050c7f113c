"""Exact top-k inner products by a three-phase uniform threshold.

A score is the sum of partial scores, one per block of vector components.
First every slice of the vectors reports its best known scores for each query;
the k-th best of all slices is a safe cutoff. Then the cutoffs go to all
slices: an entry can only reach the cutoff if one of its m partial scores
reaches an m-th of it, so only such entries are collected. Last, their
remaining partial scores are added up exactly and the best k are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.llm.tables import batch_of, keep
from tablelab.sources.tables import read_table

BLOCKS = 4


def _partials(queries: np.ndarray, vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Exact partial scores (queries x vectors) of each block of components."""
    size = max(float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1], 1)
    kind = np.float64 if size < 2 ** 53 else np.int64  # floating point is exact below 2**53
    step = -(-queries.shape[1] // BLOCKS)
    for at in range(0, queries.shape[1], step):
        yield queries[:, at:at + step].astype(kind) @ vectors[:, at:at + step].astype(kind).T


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 20, rows: int = 2048) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k best vectors, itself left out.

    Both tables have ``vec_id`` and ``v``, an array of whole numbers; all arrays
    have one length, and scores must fit 64 bits. Ties go to the smaller id.
    Vectors are worked on in slices of about ``rows`` rows and queries in blocks
    of as many; every block meets every slice once.
    """
    def packed(df: DataFrame, name: str) -> DataFrame:
        n = 1 + df.count() // rows
        part = F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
        return keep(df.groupBy(part.alias(name)).agg(F.collect_list("vec_id").alias(f"{name}_ids"),
                                                     F.flatten(F.collect_list("v")).alias(f"{name}_values")), name)

    slices, blocks = packed(vectors, "slice"), packed(queries, "block")
    numbers = F.sequence(F.lit(0), F.lit(queries.count() // rows))
    pairs = slices.withColumn("block", F.explode(numbers)).join(blocks, "block")

    def arrays(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]]:
        for i in range(batch.num_rows):
            q, v, qv, vv = (np.asarray(batch.column(c)[i].values) for c in ("block_ids", "slice_ids", "block_values", "slice_values"))
            yield q, v, qv.reshape(len(q), -1), vv.reshape(len(v), -1), i

    lists = pa.schema([("block", pa.int32()), ("query_id", pa.int64()), ("best", pa.list_(pa.int64()))])

    def local_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q, v, qv, vv, i in arrays(batch):
                total = sum(_partials(qv, vv))
                total[q[:, None] == v[None, :]] = -2.0 ** 62
                top = -np.partition(-total, min(k, len(v)) - 1, axis=1)[:, :k]
                yield batch_of(lists, [batch.column("block")[i].as_py()] * len(q), q, list(top.astype(np.int64)))

    seen = pairs.mapInArrow(local_lists, "block int, query_id long, best array<long>")
    ranked = seen.select("block", "query_id", F.explode("best").alias("score")) \
        .withColumn("n", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score")))).filter(F.col("n") <= k)
    cutoffs = keep(ranked.groupBy("block", "query_id").agg(F.min("score").alias("cutoff"))
                   .groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("query_id", "cutoff"))).alias("cutoffs")), "cutoffs")

    found = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def sufficient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q, v, qv, vv, i in arrays(batch):
                known = dict(batch.column("cutoffs")[i].as_py())
                cutoff = np.array([known[x] for x in q])[:, None]
                partials = list(_partials(qv, vv))
                row, column = np.nonzero(np.maximum.reduce(partials) * len(partials) >= cutoff)
                score = sum(p[row, column] for p in partials)
                good = (score >= cutoff[row, 0]) & (q[row] != v[column])
                yield batch_of(found, q[row[good]], v[column[good]], score[good].astype(np.int64))

    entries = pairs.join(cutoffs, "block").mapInArrow(sufficient, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return entries.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def embedding_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every 20th embedding with all others, on components floor(64 x)."""
    e = read_table(spark, data_dir, "embeddings")
    x = F.col("embedding")
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    v = e.filter(usable & F.col("vec_id").isNotNull()) \
        .select("vec_id", F.transform(x, lambda c: F.floor(c.cast("double") * 64).cast("long")).alias("v"))
    return top_scores(v, v.filter("vec_id % 20 = 0"))
