"""Removing lines that nearly repeat an earlier line of the corpus.

An exact set-similarity join on the distinct word n-grams of each line: tokens
are ordered from rare to frequent, prefix, length and position filters leave
few candidates, and their Jaccard similarity is verified. A line goes when an
earlier one matches it; earlier means a smaller document id, then a smaller
place in the document. Equal lines are one item, and each item is first
compared with the earliest one that shares a token, so that groups of copies
are settled without comparing all their members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.rarity import bit_table, bucket, in_table, table_bits, token_counts
from tablelab.llm.set_join import can_match, prefix_length
from tablelab.llm.tables import Steps, batch_of, keep, utf8
from tablelab.llm.words import Words, blocks, distinct, mix, ngrams, passed, words_of
from tablelab.sources.tables import read_table

BITS = 20
ITEM_BITS = np.uint64(36)


def line_numbers(w: Words) -> np.ndarray:
    """For each word, the number of its line, counted over all texts; texts begin new lines."""
    return passed(np.flatnonzero(w.data == 10), w.start)


def line_tokens(texts: list[bytes], k: int) -> np.ndarray:
    """The n-grams of all lines, as in ``line_ngrams``, without what belongs to the lines."""
    w = words_of(texts)
    return ngrams(w.hash, line_numbers(w), k)[0]


def line_ngrams(texts: list[bytes], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of the lines with words; a line of fewer than k words has its whole sequence as one.

    Returns token and line of each n-gram, then of each line its text, its number in the text and a hash of its words.
    """
    w = words_of(texts)
    number = line_numbers(w)
    if not len(number):
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3, np.zeros(0, np.uint64))
    first = np.flatnonzero(np.concatenate(([True], number[1:] != number[:-1])))
    sizes = np.diff(np.append(first, len(number)))
    line = np.repeat(np.arange(len(first)), sizes)
    within = np.arange(len(number)) - first[line]
    item = mix(np.add.reduceat(mix(w.hash + mix(within.astype(np.uint64))), first))
    token, at = ngrams(w.hash, line, k)
    text = w.text[first]
    in_text = number[first] - np.searchsorted(np.flatnonzero(w.data == 10), w.offset)[text]
    return token, line[at], text, in_text, item


def _ends(pairs: np.ndarray) -> np.ndarray:
    """Of sorted (token, item) pairs, the first and last of each token: they differ when two items have the token."""
    if not len(pairs):
        return pairs
    new = pairs[1:] >> ITEM_BITS != pairs[:-1] >> ITEM_BITS
    ends = pairs[np.concatenate(([True], new)) | np.concatenate((new, [True]))]
    return ends[np.concatenate(([True], ends[1:] != ends[:-1]))]


def shared_tokens(docs: DataFrame, prefixes: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], ngrams_in_all: int) -> np.ndarray:
    """A bit table with the leading bits of each token that ``prefixes`` finds in at least two items.

    Tokens are split by their leading bits into parts of at most about four
    million n-grams. Within its part, a pair is one number: 28 more bits of
    the token, which few other tokens of the part share, and 36 of the item.
    Blocks and tasks send at most two pairs for each token, however many items have it.
    """
    part_bits = max(6, (ngrams_in_all >> 22).bit_length())
    packed = pa.schema([("part", pa.int64()), ("pairs", pa.binary())])
    shared = pa.schema([("token", pa.int64())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in blocks(utf8(batch.column(0))):
                token, item = prefixes(texts)
                part = (token >> np.uint64(64 - part_bits)).astype(np.min_scalar_type((1 << part_bits) - 1))  # few bytes sort faster
                pairs = (token << np.uint64(part_bits)) >> ITEM_BITS << ITEM_BITS | item >> np.uint64(64 - int(ITEM_BITS))
                order = np.argsort(part, kind="stable")
                present, first = np.unique(part[order], return_index=True)
                yield batch_of(packed, present, [_ends(np.sort(p)).tobytes() for p in np.split(pairs[order], first[1:])][:len(present)])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def of_part(part: int, held: np.ndarray) -> pa.RecordBatch:
            token = held >> ITEM_BITS
            twice = token[1:][token[1:] == token[:-1]]
            token = np.uint64(part) << np.uint64(64 - part_bits) | twice << ITEM_BITS >> np.uint64(part_bits)
            return batch_of(shared, token.view(np.int64))

        current, held = None, np.zeros(0, np.uint64)
        for batch in batches:
            parts = batch.column(0).to_numpy()
            for part in np.unique(parts):
                if part != current and current is not None:
                    yield of_part(current, held)
                    held = held[:0]
                rows = batch.column(1).filter(pa.array(parts == part)).to_pylist()
                current, held = part, _ends(np.sort(np.concatenate((held, np.frombuffer(b"".join(rows), np.uint64)))))
        if current is not None:
            yield of_part(current, held)

    parts = docs.select("text").mapInArrow(pack, "part long, pairs binary").repartition("part").sortWithinPartitions("part")
    return bit_table(parts.mapInArrow(merge, "token long"), table_bits(ngrams_in_all))


def _offsets(sizes: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())


def _packed(tokens: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The tokens of each line as one binary value, which Spark copies whole, not number by number."""
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, _offsets(8 * sizes).buffers()[1], pa.py_buffer(tokens.tobytes())])


def comparable_lines(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """Every line with words: where it stands (``at``), its ``item`` (equal lines have one) and ``size``.

    Lines whose first tokens occur in other lines also carry all their
    ``tokens`` (8 bytes each), and in ``first`` those first tokens with their
    places, rare ones first, from 1. The texts are read three times: to count tokens, to find the shared ones among
    the first, and to collect the lines.
    """
    sc = docs.sparkSession.sparkContext
    total = token_counts(docs, "text", lambda t: line_tokens(t, k), BITS)
    counts = sc.broadcast(np.minimum(total, 65535).astype(np.uint16))

    def ordered(texts: list[bytes]) -> tuple[np.ndarray, ...]:
        token, line, text, number, item = line_ngrams(texts, k)
        token, line = distinct(token, line, counts.value[bucket(token, BITS)])
        sizes = np.bincount(line, minlength=len(item))
        place = np.arange(1, len(token) + 1) - (np.cumsum(sizes) - sizes)[line]
        return token, line, place, place <= prefix_length(sizes, percent)[line], sizes, text, number, item

    def prefixes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        token, line, _, first, *_, item = ordered(texts)
        return token[first], item[line[first]]

    table = sc.broadcast(shared_tokens(docs, prefixes, int(total.sum())))
    posting = pa.struct([("place", pa.int32()), ("token", pa.int64())])
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("line", pa.int32()), ("item", pa.int64()),
                        ("size", pa.int32()), ("first", pa.list_(posting)), ("tokens", pa.binary())])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in blocks(utf8(batch.column("text"))):
                token, line, place, first, sizes, text, number, item = ordered(texts)
                shared = first & in_table(table.value, token)
                found = np.bincount(line[shared], minlength=len(item))
                where = pa.array(text + start)
                postings = pa.StructArray.from_arrays([pa.array(place[shared], pa.int32()), pa.array(token[shared].view(np.int64))],
                                                      fields=list(posting))
                yield batch_of(schema, batch.column("row").take(where), batch.column("doc_id").take(where), number,
                               item.view(np.int64), sizes, pa.ListArray.from_arrays(_offsets(found), postings),
                               _packed(token[found[line] > 0], np.where(found > 0, sizes, 0)))

    lines = docs.mapInArrow(collect, "row long, doc_id long, line int, item long, size int, "
                                     "first array<struct<place: int, token: long>>, tokens binary")
    return lines.select(F.struct("doc_id", "row", "line").alias("at"), "item", "size", "first", "tokens")


def matched_lines(docs: DataFrame, k: int, percent: int, steps: Steps) -> DataFrame:
    """(``row``, ``lines``): the numbers of the lines to remove from each text; see ``dedup_lines``."""
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    lines = steps.keep(comparable_lines(docs, k, percent), "lines")
    first = lines.select("at", "item", "size", F.inline("first"))
    postings = steps.keep(first.groupBy("token", "item", "size", "place").agg(F.min("at").alias("at")), "postings")

    # every item against the earliest with the same token, then those still unmatched against all earlier ones
    hubs = postings.groupBy("token").agg(F.min(F.struct("at", "item", "size", "place")).alias("hub")).select("token", "hub.*")
    pair = F.struct("x.item", "x.at").alias("later"), F.struct("h.item", "h.at").alias("earlier")
    earlier = can_match("x", "h", percent) & (F.col("h.at") < F.col("x.at"))
    tried = steps.keep(postings.alias("x").join(hubs.alias("h"), "token").filter(earlier).select(*pair).distinct(), "tried")
    gone = steps.keep(matching_items(tried, lines, percent, steps), "matched")
    waiting = postings.join(gone, "item", "left_anti")
    rest = waiting.alias("x").join(postings.alias("h"), (F.col("x.token") == F.col("h.token")) & earlier).select(*pair).distinct()
    rest = steps.keep(rest.join(tried, ["later", "earlier"], "left_anti"), "tried")
    near = gone.unionByName(matching_items(rest, lines, percent, steps)).select("at.row", "at.line")

    repeated = lines.groupBy("item").agg(F.min("at").alias("first"), F.count("*").alias("n")).filter("n > 1")
    copies = lines.select("item", "at").join(steps.keep(repeated.select("item", "first"), "repeated"), "item") \
        .filter("at != first").select("at.row", "at.line")
    return copies.unionByName(near).groupBy("row").agg(F.collect_set("line").alias("lines"))


def matching_items(pairs: DataFrame, lines: DataFrame, percent: int, steps: Steps) -> DataFrame:
    """(``item``, ``at``) of the distinct ``later`` items that are similar to their ``earlier`` partner in at least one pair.

    Tokens are taken from ``lines``, at the places that the pairs name, and only for these: a bit table of the
    compared items drops most other lines before the join, so that their tokens are not shuffled.
    """
    wanted = steps.keep(pairs.select(F.explode(F.array("later", "earlier")).alias("w")).select("w.*").distinct(), "compared")
    table = lines.sparkSession.sparkContext.broadcast(bit_table(wanted.select(F.col("item").alias("token"))))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_table(table.value, batch.column("item").to_numpy().view(np.uint64))))

    found = lines.select("item", "at", "tokens")
    sets = found.mapInArrow(compared, found.schema).join(wanted, ["item", "at"]).dropDuplicates(["item"])
    sets = steps.keep(sets.select("item", "tokens"), "line_sets")
    both = pairs.join(sets.select(F.col("item").alias("later_item"), F.col("tokens").alias("x")), F.col("later.item") == F.col("later_item")) \
        .join(sets.select(F.col("item").alias("earlier_item"), F.col("tokens").alias("h")), F.col("earlier.item") == F.col("earlier_item"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1024):
                part = batch.slice(i, 1024)
                sets = [s for side in "xh" for s in part.column(side).to_pylist()]
                sizes = np.fromiter(map(len, sets), np.int64, len(sets)) // 8
                pair = np.repeat(np.tile(np.arange(part.num_rows), 2), sizes)
                union = np.bincount(distinct(np.frombuffer(b"".join(sets), np.uint64), pair)[1], minlength=part.num_rows)
                shared = sizes[:part.num_rows] + sizes[part.num_rows:] - union
                yield part.select(["item", "at"]).filter(pa.array(100 * shared >= percent * union))

    return both.select("later.*", "x", "h").mapInArrow(verify, lines.select("item", "at").schema).distinct()


def dedup_lines(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with later matches of earlier lines taken out of ``text``, and ``removed_lines`` (their numbers from 0).

    Two lines match when the Jaccard similarity of their distinct k-word
    n-grams is at least ``percent`` %. Lines of fewer than k words match only
    lines of the same words, and lines without words stay. Null texts stay null, and a text that loses all its lines
    becomes empty. Null ids come first. Repeated rows with equal id and text
    are one row here: all keep the same lines. Other columns are untouched.
    """
    with Steps(docs.sparkSession) as steps:
        gone = keep(matched_lines(docs, k, percent, steps), "removed_lines").toDF("__row", "__lines")
    lines = F.split("text", "\n")
    left = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("__lines", i)), "\n")
    found = docs.withColumn("__row", F.xxhash64("doc_id", "text")).join(gone, "__row", "left")
    return found.withColumn("text", F.when(F.col("__lines").isNull(), F.col("text")).otherwise(left)) \
        .withColumn("removed_lines", F.coalesce(F.array_sort("__lines"), F.array().cast("array<int>"))).drop("__row", "__lines")


def near_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines that nearly repeat an earlier line removed."""
    return dedup_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
