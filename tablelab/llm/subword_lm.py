"""Scoring texts by a unigram model over subwords that sums over all segmentations.

The pieces of an existing vocabulary get log-probabilities from the training
texts: every word is a lattice of pieces, and forward and backward sums give
the expected use of each piece. A text's probability is the product of its
words' and of one end sign, each word's being the sum over all ways to cut it
into pieces, worked out by a forward recursion in log space.

Word counts are gathered from the whole corpus. The most frequent words go to
every task in a table of fixed size; all others are looked up by a join.
"""

from __future__ import annotations

import functools
import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.tables import batch_of, keep, utf8
from tablelab.llm.words import blocks, words_of
from tablelab.sources.tables import read_table

START = "▁"
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


@functools.cache
def piece_numbers(model: str) -> tuple[dict[str, int], list[int], int]:
    """The pieces and their numbers, the numbers of the 256 byte pieces, and how many there are (one more is the end)."""
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model)
    numbers = range(library.get_piece_size())
    special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in numbers]
    return ({library.id_to_piece(i): i for i in numbers if not special[i]},
            [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], len(numbers))


class Lattice:
    """All segmentations of a word under log-probabilities by piece number."""

    def __init__(self, model: str, scores: np.ndarray):
        self.pieces, self.bytes, _ = piece_numbers(model)
        self.scores = scores.tolist()
        self.longest = max(map(len, self.pieces))

    def arcs(self, word: str) -> Iterator[tuple[int, int, tuple[int, ...], float]]:
        """(from, to, piece numbers, log-probability); characters without a piece go by their bytes."""
        for i in range(len(word)):
            for j in range(i + 1, min(i + self.longest, len(word)) + 1):
                piece = self.pieces.get(word[i:j])
                if piece is not None:
                    yield i, j, (piece,), self.scores[piece]
                elif j == i + 1:
                    spelt = tuple(self.bytes[b] for b in word[i].encode())
                    yield i, j, spelt, sum(self.scores[b] for b in spelt)

    def log_probability(self, word: str) -> float:
        return self._forward(word, list(self.arcs(word)))[-1]

    @staticmethod
    def _forward(word: str, arcs: list) -> list[float]:
        total = [0.0] + [-math.inf] * len(word)
        for i, j, _, score in arcs:  # ordered by start, so total[i] is complete
            x, y = total[j], total[i] + score
            total[j] = y if x == -math.inf else max(x, y) + math.log1p(math.exp(-abs(x - y)))
        return total

    def expected(self, word: str, times: int, use: np.ndarray) -> None:
        """Add the expected number of uses of each piece in ``times`` such words."""
        arcs = list(self.arcs(word))
        before = self._forward(word, arcs)
        after = [-math.inf] * len(word) + [0.0]
        for i, j, numbers, score in reversed(arcs):
            x, y = after[i], after[j] + score
            after[i] = y if x == -math.inf else max(x, y) + math.log1p(math.exp(-abs(x - y)))
            share = times * math.exp(before[i] + y - before[-1])
            for n in numbers:
                use[n] += share


def count_words(docs: DataFrame, held_out: Column) -> DataFrame:
    """(``word``, ``c``): every distinct word of all texts and how often it occurs in those not held out."""
    schema = pa.schema([("word", pa.string()), ("c", pa.int64())])

    def rows(counts: Counter) -> pa.RecordBatch:
        return batch_of(schema, pa.array(list(counts), pa.binary()), list(counts.values()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text, out in zip(utf8(batch.column(0)), batch.column(1).to_pylist()):
                words = text.translate(_LOWER).split()
                counts.update(dict.fromkeys(words, 0) if out else words)
                if len(counts) > 200_000:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return docs.select("text", held_out).mapInArrow(count, "word string, c long").groupBy("word").agg(F.sum("c").alias("c"))


def fit_pieces(words: DataFrame, ends: int, model: str, rounds: int = 1) -> np.ndarray:
    """Log-probabilities of the pieces and, last, of the end sign, by expectation maximisation over all counted words.

    The first round weighs pieces by their place in the vocabulary, which is ordered by frequency.
    """
    size = piece_numbers(model)[2]
    weight = 1 / (np.arange(size + 1) + 10.0)
    scores = np.log(weight / weight.sum())
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], scores: np.ndarray = scores) -> Iterator[pa.RecordBatch]:
            lattice, use = Lattice(model, scores), np.zeros(size)
            for batch in batches:
                for word, times in zip(*(c.to_pylist() for c in batch.columns)):
                    lattice.expected(START + word, times, use)
            used = np.flatnonzero(use)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(use[used])], ["piece", "n"])

        found = words.filter("c > 0").select("word", "c").mapInArrow(expect, "piece long, n double") \
            .groupBy("piece").agg(F.sum("n").alias("n")).collect()
        use = np.full(size + 1, 0.1)
        use[size] += ends
        for row in found:
            use[row.piece] += row.n
        scores = np.log(use / use.sum())
    return scores


def score_texts(docs: DataFrame, model: str, held_out: Column, head: int = 100_000) -> DataFrame:
    """Word-count and subword scores of every text (``doc_id``, ``text``), learned from those not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (seen in training), ``train_tokens``, ``base_score`` (smoothed
    word frequencies) and ``score``, both as log10 probabilities. Null text
    counts as empty: the end alone. Each input row gives one row.
    """
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    counts = keep(count_words(docs, F.col("held_out")), "word_counts")
    ends = docs.filter("not held_out").count()
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    total, distinct = total + ends, distinct + (ends > 0)
    scores = fit_pieces(counts, ends, model)

    def base(c: np.ndarray) -> np.ndarray:
        return np.log10((c + 0.5) / (total + 0.5 * (distinct + 1)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(model, scores)
        schema = pa.schema([("word", pa.int64()), ("c", pa.int64()), ("base", pa.float64()), ("score", pa.float64())])
        for batch in batches:
            words, c = batch.column(0), batch.column(1).to_numpy()
            found = [lattice.log_probability(START + w) / math.log(10) for w in words.to_pylist()]
            yield batch_of(schema, words_of(utf8(words)).hash.view(np.int64), c, base(c), found)

    known = keep(counts.mapInArrow(judge, "word long, c long, base double, score double"), "word_scores")
    top = known.orderBy(F.desc("c"), "word").limit(head).toArrow()
    order = np.argsort(top["word"].to_numpy().view(np.uint64))
    table = docs.sparkSession.sparkContext.broadcast(
        (top["word"].to_numpy().view(np.uint64)[order],
         np.column_stack([top["c"].to_numpy() > 0, top["base"].to_numpy(), top["score"].to_numpy()])[order]))
    end = np.array([float(ends > 0), base(np.array([ends]))[0], scores[-1] / math.log(10)])

    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
                        ("known", pa.float64()), ("base", pa.float64()), ("score", pa.float64()), ("rare", pa.list_(pa.int64()))])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, values = table.value
        for batch in batches:
            for first, texts in blocks(utf8(batch.column("text"))):
                w = words_of(texts)
                at = np.minimum(np.searchsorted(frequent, w.hash), max(len(frequent) - 1, 0))
                common = frequent[at] == w.hash if len(frequent) else np.zeros(len(w.hash), bool)
                sums = [np.bincount(w.text[common], values[at[common], i], len(texts)) + end[i] for i in range(3)]
                ends_ = np.concatenate(([0], np.cumsum(np.bincount(w.text[~common], minlength=len(texts)))))
                rare = pa.ListArray.from_arrays(pa.array(ends_, pa.int32()), pa.array(w.hash[~common].view(np.int64)))
                own = [batch.column(c).slice(first, len(texts)) for c in ("row", "doc_id", "held_out")]
                yield batch_of(schema, *own, np.bincount(w.text, minlength=len(texts)) + 1, *sums, rare)

    sums = keep(docs.withColumn("row", F.xxhash64("doc_id", "text")).mapInArrow(
        add_up, "row long, doc_id long, held_out boolean, n_tokens long, known double, base double, score double, rare array<long>"), "sums")
    rare = sums.dropDuplicates(["row"]).select("row", F.explode("rare").alias("word")).join(known, "word").groupBy("row") \
        .agg(F.count_if(F.col("c") > 0).alias("more_known"), F.sum("base").alias("more_base"), F.sum("score").alias("more_score"))
    plus = {n: F.col(n) + F.coalesce(f"more_{n}", F.lit(0)) for n in ("known", "base", "score")}
    return sums.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", plus["known"].cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        plus["base"].alias("base_score"), plus["score"].alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document; a fifth of them, chosen by a checksum of the id, is held out."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    return score_texts(read_table(spark, data_dir, "documents"), model, held_out)
