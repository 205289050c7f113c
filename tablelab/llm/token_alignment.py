"""Aligning the tokens of two tokenizers over a corpus, and counting which ids go together.

Both tokenizers encode every whole text. Where both have a token that starts
with a space at the same byte, all earlier tokens of both end there: such places
cut a text into short windows, about one per word. A window's alignment depends
on its ids alone, so it is worked out once per task and remembered under the two
id tuples. Inside a window, tokens that end at the same byte close a group, and
the tokens of a group are linked with each other.

An id pair's count is the number of texts that hold it linked. The most frequent
pairs, at most a given number, are sent to every task; texts look up the others
in a join, in which no pair has many rows as all of them are rare.
"""

from __future__ import annotations

import functools
import json
import os
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.tables import keep, utf8
from tablelab.llm.words import blocks, mix, sequence_hashes
from tablelab.sources.tables import read_table

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"
# How byte-level vocabularies split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RARE = "array<struct<pair: bigint, times: bigint>>"


def byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: visible Latin-1 as itself, the rest from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Encodes texts and knows the bytes of every id."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        self.length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.spaced = np.fromiter((p[:1] == b" " for p in pieces), bool, len(pieces))


class ByteVocabulary(Vocabulary):
    """A byte-level vocabulary file of the tokenizers library, in which ids follow the order of merges.

    Texts are encoded with a space before them. The tiktoken library gives the same ids in a fifth of the time.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters, special = byte_letters(), {t["content"] for t in content["added_tokens"]}
        ids = {bytes(letters[c] for c in name): i for name, i in content["model"]["vocab"].items()}
        super().__init__(sorted(ids, key=ids.get))
        ranks = {piece: i for piece, i in ids.items() if piece.decode("utf-8", "replace") not in special}
        self.coder = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.coder.encode_ordinary(" " + t) for t in texts]


class PieceVocabulary(Vocabulary):
    """A vocabulary for the sentencepiece library, which puts a space before the text itself."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        super().__init__([bytes([int(name[3:-1], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                          for i, name in enumerate(names)])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@functools.cache
def byte_vocabulary(path: str) -> ByteVocabulary:
    return ByteVocabulary(path)


@functools.cache
def piece_vocabulary(path: str) -> PieceVocabulary:
    return PieceVocabulary(path)


class Alignments:
    """Alignments of windows by the ids of both sides; ``pairs`` and ``times`` hold their links one after the other."""

    def __init__(self, a: Vocabulary, b: Vocabulary, limit: int = 400_000):
        self.a, self.b, self.limit = a, b, limit
        # every id as it is written inside a group's side, and at the end of it
        self.name_a, self.name_b = (np.array([f"{i}{mark}" for i in range(len(v.pieces)) for mark in marks], object)
                                    for v, marks in ((a, ",|"), (b, ",;")))
        self.forget()

    def forget(self) -> None:
        self.known: dict[tuple[bytes, bytes], int] = {}
        self.groups: list[str] = []
        self.pairs, self.times, self.first = array("q"), array("q"), array("q", [0])
        self.n_groups, self.n_links = array("q"), array("q")

    def numbers(self, a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
        """The numbers of windows with these ids; those not seen before are aligned together."""
        found, new = [], []
        for i, (x, y) in enumerate(zip(a, b)):
            key = x.tobytes(), y.tobytes()
            if (number := self.known.get(key)) is None:
                number = self.known[key] = len(self.known)
                new.append(i)
            found.append(number)
        if new:
            self._align([a[i] for i in new], [b[i] for i in new])
        return np.array(found, np.int64)

    def _align(self, a: list[np.ndarray], b: list[np.ndarray]) -> None:
        size_a, size_b = (np.fromiter(map(len, side), np.int64, len(side)) for side in (a, b))
        a, b = np.concatenate(a), np.concatenate(b)
        end_a, end_b = np.cumsum(self.a.length[a]), np.cumsum(self.b.length[b])
        last_a, last_b = _among(end_b, end_a), _among(end_a, end_b)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        upto_a, upto_b = (np.concatenate(([0], np.flatnonzero(last) + 1)) for last in (last_a, last_b))
        window = np.repeat(np.arange(len(size_a)), size_a)[last_a]

        # both sides of a group follow each other in the written form
        written = np.empty(len(a) + len(b), object)
        written[np.arange(len(a)) + upto_b[group_a]] = self.name_a[2 * a + last_a]
        written[np.arange(len(b)) + upto_a[group_b + 1]] = self.name_b[2 * b + last_b]
        written, stops = written.tolist(), np.cumsum(size_a + size_b).tolist()
        self.groups += ["".join(written[i:j]) for i, j in zip([0, *stops], stops)]

        # distinct ids of each side of a group, so that a long group of few ids stays small
        (left, times_a), (right, times_b) = (np.unique(group * len(v.pieces) + ids, return_counts=True)
                                             for group, v, ids in ((group_a, self.a, a), (group_b, self.b, b)))
        (group, left), (group_b, right) = np.divmod(left, len(self.a.pieces)), np.divmod(right, len(self.b.pieces))
        partners = np.bincount(group_b, minlength=len(window))
        at = _spread((np.cumsum(partners) - partners)[group], partners[group])
        times = np.repeat(times_a, partners[group]) * times_b[at]
        self.pairs.frombytes((np.repeat(left, partners[group]) * len(self.b.pieces) + right[at]).tobytes())
        self.times.frombytes(times.tobytes())
        n = np.bincount(window[group], partners[group], len(size_a)).astype(np.int64)
        self.first.frombytes((self.first[-1] + np.cumsum(n)).tobytes())
        self.n_groups.frombytes(np.bincount(window, minlength=len(size_a)).astype(np.int64).tobytes())
        self.n_links.frombytes(_totals(times, n).tobytes())


def _among(some: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether each of the ascending ``places`` is one of ``some``, which end at the same number."""
    marked = np.zeros(int(places[-1]) + 1, bool)
    marked[some] = True
    return marked[places]


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, and how many each text has."""
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.int64, int(sizes.sum())), sizes


def _spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers first[i], first[i] + 1, ... of every i, ``size[i]`` of them."""
    return np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(values))


def _totals(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``."""
    upto = np.concatenate((np.zeros(1, np.int64), np.cumsum(values)))
    stop = np.cumsum(sizes)
    return upto[stop] - upto[stop - sizes]


def align_block(texts: list[bytes], known: Alignments) -> list:
    """For each text: tokens of both sides, groups, links, the groups as text, distinct id pairs and how often each is linked."""
    a, b = known.a, known.b
    readable = [t.decode("utf-8", "replace") for t in texts]
    ids_a, ids_b = a.encode(readable), b.encode(readable)
    for i, text in enumerate(texts):
        whole = b" " + text
        if not text or b"".join(map(a.pieces.__getitem__, ids_a[i])) != whole or b"".join(map(b.pieces.__getitem__, ids_b[i])) != whole:
            ids_a[i], ids_b[i] = [], []
    (ids_a, n_a), (ids_b, n_b) = _flat(ids_a), _flat(ids_b)
    start_a, start_b = (np.cumsum(v.length[ids]) - v.length[ids] for v, ids in ((a, ids_a), (b, ids_b)))
    # windows begin where tokens of both sides start with a space; the first of every text do
    marked = np.zeros(int(a.length[ids_a].sum()) + 1, bool)
    marked[start_b[b.spaced[ids_b]]] = True
    from_a = np.flatnonzero(a.spaced[ids_a] & marked[start_a])
    from_b = np.searchsorted(start_b, start_a[from_a])
    to_a, to_b = np.append(from_a[1:], len(ids_a))[:len(from_a)], np.append(from_b[1:], len(ids_b))[:len(from_b)]
    text_of = np.repeat(np.arange(len(texts)), n_a)[from_a]

    if len(known.known) > known.limit:
        known.forget()
    digest = [sequence_hashes(mix(ids.astype(np.uint64) + np.uint64(1)), first, stop) for ids, first, stop in ((ids_a, from_a, to_a), (ids_b, from_b, to_b))]
    _, sample, which = np.unique(digest[0] * np.uint64(3) + digest[1], return_index=True, return_inverse=True)
    number = known.numbers(*([ids[i:j] for i, j in zip(first[sample].tolist(), stop[sample].tolist())]
                             for ids, first, stop in ((ids_a, from_a, to_a), (ids_b, from_b, to_b))))

    windows = np.bincount(text_of, minlength=len(texts))
    written = np.array([known.groups[i] for i in number.tolist()], object)[which].tolist() if len(number) else []
    stops = np.cumsum(windows).tolist()
    groups = ["".join(written[i:j])[:-1] for i, j in zip([0, *stops], stops)]
    n_groups, n_links = (_totals(np.array(x, np.int64)[number][which] if len(number) else np.zeros(0, np.int64), windows)
                         for x in (known.n_groups, known.n_links))

    # links of each text: those of its distinct windows, times how often it has them
    seen, often = np.unique(text_of * max(len(number), 1) + which, return_counts=True)
    text, which = np.divmod(seen, max(len(number), 1))
    first = np.array(known.first, np.int64)
    window = number[which] if len(number) else which
    size = first[window + 1] - first[window] if len(window) else window
    at = _spread(first[window], size) if len(window) else window
    scale = len(a.pieces) * len(b.pieces)
    pair, place = np.unique(np.repeat(text, size) * scale + np.array(known.pairs, np.int64)[at], return_inverse=True)
    times = np.zeros(len(pair), np.int64)
    np.add.at(times, place, np.array(known.times, np.int64)[at] * np.repeat(often, size))
    text, pair = np.divmod(pair, scale)
    sizes = np.bincount(text, minlength=len(texts))
    return [n_a, n_b, n_groups, n_links, groups, _lists(pair, sizes), _lists(times, sizes)]


def align_texts(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """``doc_id``, tokens of both sides, groups and links of every row, with ``groups`` written as ``a1,a2|b1;a3|b2``.

    ``pairs`` are the distinct linked id pairs (the byte side's id times the size of the piece vocabulary plus the
    other id), ``times`` how often each is linked. Texts that are null or empty, or that a tokenizer does not give
    back unchanged, have no tokens. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Alignments(byte_vocabulary(byte_path), piece_vocabulary(piece_path))
        for batch in batches:
            for first, texts in blocks(utf8(batch.column(1))):
                columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in align_block(texts, known)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), *columns], names)

    return docs.select("doc_id", "text").mapInArrow(align, ALIGNED)


def rate_links(aligned: DataFrame, byte_path: str, piece_path: str, most: int = 4_000_000) -> DataFrame:
    """Rate every text's links by how many texts of the corpus hold the same id pair linked.

    ``aligned`` comes from ``align_texts``, columns may be added or left out. ``pairs`` and ``times`` give way to
    ``count_sum``, the sum of the counts of a text's links, and ``n_best``, how many of its links have the highest
    count that their first id has with any other. Every row counts as a text. At most ``most`` pairs go to every task.
    """
    aligned = keep(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    width = len(piece_vocabulary(piece_path).pieces)
    first_id = F.floor(F.col("pair") / width).cast("long").alias("id")
    counts = keep(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pair_counts")
    tops = counts.groupBy(first_id).agg(F.max("n").alias("top"))  # no more rows than the vocabulary has
    best = np.zeros(len(byte_vocabulary(byte_path).pieces), np.int64)
    for row in tops.collect():
        best[row.id] = row.top
    steps = counts.agg(*(F.count(F.when(F.col("n") >= 1 << i, 1)) for i in range(48))).first()
    least = 1 << next(i for i in range(48) if steps[i] <= most)
    frequent = counts.filter(F.col("n") >= least).toArrow().sort_by("pair")
    table = aligned.sparkSession.sparkContext.broadcast((*(frequent[c].to_numpy() for c in ("pair", "n")), best))
    names = [c for c in aligned.columns if c not in ("pairs", "times")]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counted, best = table.value
        for batch in batches:
            sizes = batch.column("pairs").value_lengths().to_numpy().astype(np.int64)
            pair, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            known, count = np.zeros(len(pair), bool), np.zeros(len(pair), np.int64)
            if len(pairs):
                slot = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
                known = pairs[slot] == pair
                count = np.where(known, counted[slot], 0)
            rare = pa.StructArray.from_arrays([pa.array(pair[~known]), pa.array(times[~known])], ["pair", "times"])
            ends = np.concatenate(([0], np.cumsum(_totals((~known).astype(np.int64), sizes))))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(_totals(times * (known & (count == best[pair // width])), sizes)),
                 pa.array(_totals(times * count, sizes)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare)],
                [*names, "n_best", "count_sum", "rare"])

    schema = aligned.select(*names, *(F.lit(0).cast("long").alias(c) for c in ("n_best", "count_sum")), F.array().cast(RARE).alias("rare")).schema
    rated = aligned.mapInArrow(rate, schema)
    if least == 1:  # every pair went to the tasks
        return rated.drop("row", "rare")
    rated = keep(rated, "rated")
    rare = counts.filter(F.col("n") < least).withColumn("id", F.floor(F.col("pair") / width).cast("long")).join(tops, "id") \
        .select("pair", "n", (F.col("n") == F.col("top")).cast("long").alias("is_top"))
    more = rated.select("row", F.inline("rare")).join(rare, "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("is_top")).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum"))
    return rated.join(more, "row", "left").withColumns({
        "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more_sum", F.lit(0))}) \
        .drop("row", "rare", "more_best", "more_sum")


def align_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in every whole document."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = align_texts(read_table(spark, data_dir, "documents"), *paths)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"), *paths) \
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
