"""Removing passages that repeat across documents, by hashing normalised units.

Texts are cut into units in two ways, and hashed by their words in lower case.
Lines cut at sentence ends give whole sentences; later occurrences of these go
where they follow each other for enough words, so that short phrases which
come up by chance stay. The second way cuts only at places set by the words
around them, so that a passage has the same cuts inside wherever it was
inserted. There, runs of units with enough words are hashed as one, and each
later occurrence of a run goes. A passage that begins and ends inside a
sentence is thus found too; up to ``REACH - 1`` words at either end may stay.

The earliest occurrence of each digest (smallest document id, then position)
is kept. Removed passages are returned with their offsets in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.llm.rarity import bit_table, in_table
from tablelab.llm.tables import batch_of, utf8
from tablelab.llm.words import Words, blocks, sequence_hashes, words_of
from tablelab.sources.tables import read_table

UNIT = "row long, doc_id long, unit int, digest long, words int, at long"
SPANS = "array<struct<start: bigint, stop: bigint>>"
REACH = 15
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?")] = True


def inner_cuts(w: Words) -> np.ndarray:
    """True for words with the smallest hash of any ``REACH`` successive words of a text.

    Any ``REACH`` words in a row hold such a place, and equal words have equal places.
    """
    cut = np.zeros(len(w.hash), bool)
    if len(cut) >= REACH:
        lowest = np.lib.stride_tricks.sliding_window_view(w.hash, REACH).argmin(axis=1) + np.arange(len(cut) - REACH + 1)
        cut[lowest[w.text[REACH - 1:] == w.text[:len(lowest)]]] = True
    return cut


def unit_runs(w: Words, new: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the shortest runs of whole units with ``least_words`` words, from each unit on and back from each."""
    edge = np.append(np.flatnonzero(new), len(new))
    ahead = np.searchsorted(edge, edge[:-1] + least_words)
    back = np.searchsorted(edge, edge[1:] - least_words, side="right") - 1
    first = np.concatenate((np.arange(len(ahead))[ahead < len(edge)], back[back >= 0]))
    stop = np.concatenate((ahead[ahead < len(edge)], np.arange(1, len(edge))[back >= 0]))
    first, stop = np.divmod(np.unique(first * len(edge) + stop), len(edge))
    first, stop = edge[first], edge[stop]
    whole = w.text[first] == w.text[stop - 1]
    return first[whole], stop[whole]


def text_units(texts: list[bytes], least_words: int) -> tuple[np.ndarray, ...]:
    """Of every unit: its text, number in the text, digest and words, and where it stands: start * 2**32 + end in code points.

    Sentences count from 0. Runs of units have even numbers below 0, so that none follows another.
    """
    w = words_of(texts)
    if not len(w.hash):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    line = np.cumsum(w.data == 10)[w.start]
    new, inner = np.ones(len(w.hash), bool), np.ones(len(w.hash), bool)
    new[1:] = (line[1:] != line[:-1]) | _ENDS[w.data[w.end[:-1] - 1]]
    inner[1:] = (w.text[1:] != w.text[:-1]) | inner_cuts(w)[1:]
    first = np.flatnonzero(new)
    number = np.arange(len(first)) - np.searchsorted(w.text[first], w.text[first])
    run, run_stop = unit_runs(w, inner, least_words)
    run_number = -2 * (1 + np.arange(len(run)) - np.searchsorted(w.text[run], w.text[run]))
    first, stop = np.concatenate((first, run)), np.concatenate((np.append(first[1:], len(new)), run_stop))
    text = w.text[first]
    points = np.concatenate(([0], np.cumsum((w.data & 0xC0) != 0x80)))
    begin = points[w.offset][text]
    return (text, np.concatenate((number, run_number)), sequence_hashes(w.hash, first, stop), stop - first,
            (points[w.start[first]] - begin << 32) + points[w.end[stop - 1]] - begin)


def repeated_units_of(docs: DataFrame, least_words: int) -> DataFrame:
    """The units of all texts, without most of those that occur only once.

    The texts are read twice: to find the digests that repeat, and to collect their units.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in blocks(utf8(batch.column(0))):
                yield batch_of(pa.schema([("token", pa.int64())]), text_units(texts, least_words)[2].view(np.int64))

    several = docs.select("text").mapInArrow(digests, "token long").groupBy("token").count().filter("count > 1")
    table = docs.sparkSession.sparkContext.broadcast(bit_table(several))
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("unit", pa.int32()), ("digest", pa.int64()),
                        ("words", pa.int32()), ("at", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(utf8(batch.column("text"))):
                units = text_units(texts, least_words)
                use = in_table(table.value, units[2].view(np.uint64))
                text, number, digest, *rest = (x[use] for x in units)
                where = pa.array(text + first)
                yield batch_of(schema, batch.column("row").take(where), batch.column("doc_id").take(where), number, digest.view(np.int64), *rest)

    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row")).mapInArrow(cut, UNIT)


def repeated_passages(docs: DataFrame, least_words: int = 20) -> DataFrame:
    """(``row``, ``spans``): later occurrences of at least ``least_words`` words in a row; see ``dedup_passages``."""
    units = repeated_units_of(docs, least_words)  # cutting the texts again takes less than storing the units
    place = F.struct("doc_id", "row", "at")
    firsts = units.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    # where a run overlaps its own first occurrence, that one stays whole
    begin, end = F.shiftright("at", 32), lambda at: F.col(at).bitwiseAND(0xFFFFFFFF)
    start = F.when(F.col("row") == F.col("first.row"), F.greatest(begin, end("first.at"))).otherwise(begin)
    later = units.join(firsts, "digest").filter(place != F.col("first"))         .select("row", "unit", "words", start.alias("start"), end("at").alias("stop")).filter("start < stop").distinct()
    # later units in a row have one difference between unit number and rank
    rank = F.row_number().over(Window.partitionBy("row").orderBy("unit"))
    runs = later.withColumn("run", F.col("unit") - rank).groupBy("row", "run")         .agg(F.sum("words").alias("words"), F.min("start").alias("start"), F.max("stop").alias("stop"))
    return runs.filter(F.col("words") >= least_words).groupBy("row")         .agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans"))         .withColumn("spans", F.arrow_udf(_joined, SPANS)("spans"))


def _joined(rows: pa.Array) -> pa.Array:
    """Ordered spans with those that overlap or touch made one."""
    out = []
    for spans in rows.to_pylist():
        joined = spans[:1]
        for s in spans[1:]:
            if s["start"] <= joined[-1]["stop"]:
                joined[-1]["stop"] = max(joined[-1]["stop"], s["stop"])
            else:
                joined.append(s)
        out.append(joined)
    return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))


def dedup_passages(docs: DataFrame, least_words: int = 20) -> DataFrame:
    """``docs`` without repeated passages in ``text``, and ``removed``: their (start, stop) in code points of the original.

    Null texts stay null. Null ids come first. Repeated rows with equal id and
    text are one row here and keep the same units. Other columns are untouched.
    """
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(texts.to_pylist(), spans.to_pylist()):
            if text and gone:
                ends = [0, *(s["stop"] for s in gone)]
                text = "".join(text[a:b] for a, b in zip(ends, [*(s["start"] for s in gone), len(text)]))
            out.append(text)
        return pa.array(out, pa.string())

    gone = repeated_passages(docs, least_words).toDF("__row", "__spans")
    found = docs.withColumn("__row", F.xxhash64("doc_id", "text")).join(gone, "__row", "left")
    return found.withColumn("text", F.arrow_udf(cut, "string")("text", "__spans")) \
        .withColumn("removed", F.coalesce("__spans", F.array().cast(SPANS))) \
        .drop("__row", "__spans")


def repeated_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with passages that occurred earlier in the corpus removed, and where they stood."""
    return dedup_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
