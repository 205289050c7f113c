"""Encoding and decoding with merge-type SentencePiece vocabularies.

A text is taken as single characters; of all adjacent symbols whose joint form
is in the vocabulary, the pair with the best score is merged first, the
leftmost on ties, until none is left. The open pairs wait in an agenda ordered
by score. Pieces hardly ever join punctuation with other characters, so every run of
either is worked out once per task and remembered, and so is every word made of
such runs. New runs of equal length are merged side by side, as rows of an array.
The sentencepiece library encodes the same batch, and each row tells whether both
agree.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import os
import re
import sys
import unicodedata
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.sources.tables import read_table

SPACE = "▁"
RESULT = "n_tokens long, ids_sha256 string, decoded_sha256 string, agrees boolean"


class PairTable:
    """All pairs of symbols that can be merged, for merging many strings at once.

    A symbol is the id of its piece or, for a character that is no piece, its code point plus ``size``.
    """

    def __init__(self, ids: dict[str, int], cost: dict[str, float], size: int):
        self.end = size + sys.maxunicode + 1  # stands after the last symbol of a string and is in no pair
        self.of_character = np.arange(size, self.end)
        for character in filter(lambda piece: len(piece) == 1, ids):
            self.of_character[ord(character)] = ids[character]
        symbols = {c: int(self.of_character[ord(c)]) for piece in ids for c in piece} | ids
        found = sorted((self.key(symbols[a], symbols[b]), ids[piece], cost[piece]) for piece in ids
                       for a, b in ((piece[:k], piece[k:]) for k in range(1, len(piece))) if a in symbols and b in symbols)
        # the last row stands for all pairs that stay apart
        self.keys, self.joined, self.costs = map(np.array, zip(*found, (self.key(self.end, self.end), -1, np.inf)))

    def key(self, left, right):
        return left * (self.end + 1) + right

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rows of these pairs in the table."""
        keys = self.key(left, right)
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, at, len(self.keys) - 1)

    def merge(self, strings: list[str]) -> list[list[int]]:
        """The symbols of strings of one length when the best pair, the leftmost on ties, is merged until none is left."""
        characters = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32).reshape(len(strings), -1)
        symbols = np.pad(self.of_character[characters], ((0, 0), (0, 1)), constant_values=self.end)
        pairs = self.find(symbols, np.roll(symbols, -1, 1))  # each symbol with the next one
        rows, merged = np.arange(len(strings)), [[]] * len(strings)
        while len(rows):
            at = self.costs[pairs].argmin(1)
            best = pairs[np.arange(len(rows)), at]
            more = best < len(self.keys) - 1
            for row, left in zip(rows[~more].tolist(), symbols[~more, :-1].tolist()):
                merged[row] = left
            symbols, pairs, rows, at, best = (x[more] for x in (symbols, pairs, rows, at, best))
            each, stay = np.arange(len(rows)), np.ones(symbols.shape, bool)
            symbols[each, at], stay[each, at + 1] = self.joined[best], False
            symbols, pairs = (x[stay].reshape(len(rows), x.shape[1] - 1) for x in (symbols, pairs))
            for first in (at - 1, at):  # before the first symbol comes the end, which is in no pair
                pairs[each, first] = self.find(symbols[each, first], symbols[each, first + 1])
        return merged


class MergeVocabulary:
    """Encodes texts by merging, as comma-joined ids."""

    def __init__(self, path: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        numbers = range(self.library.get_piece_size())
        self.decimal = [str(i) for i in numbers]
        self.ids = {self.library.id_to_piece(i): i for i in numbers
                    if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))}
        self.cost = {piece: -self.library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        marks = {c for piece in self.ids for c in piece if unicodedata.category(c)[0] not in "LMN"} - {SPACE, "\n"}
        # one range is matched faster than single characters beyond U+FFFF
        marks = re.escape("".join(sorted(c for c in marks if c <= "\uFFFF"))) + "\U00010000-\U0010FFFF"
        # a line break, or a run of marks or of other characters with the space marks before it
        self.parts = re.compile(rf"{SPACE}*[{marks}]+|{SPACE}*[^{SPACE}\n{marks}]+|{SPACE}+|\n").findall
        self.crossing = [piece for piece in self.ids if len(self.parts(piece)) > 1]
        self.of_part: dict[str, str] = {}
        self.of_word: dict[str, str] = {}
        self.pairs = PairTable(self.ids, self.cost, len(numbers))

    def join(self, ids: list[int]) -> str:
        return ",".join(map(self.decimal.__getitem__, ids))

    def of_parts(self, parts: list[str]) -> str:
        for part in parts:
            if part not in self.of_part:
                self.of_part[part] = self.join(self.merge(part))
        return ",".join([self.of_part[p] for p in parts])

    def merge(self, part: str) -> list[int]:
        symbols: list[str | None] = list(part)
        end, cost = len(part), self.cost.get
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        # open pairs as (cost, left, right, joined), best first
        agenda = [(c, i, i + 1, pair) for i, pair in enumerate(map(str.__add__, part, part[1:]))
                  if (c := cost(pair)) is not None]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, joined = heapq.heappop(agenda)
            if symbols[left] is None or symbols[right] is None or symbols[left] + symbols[right] != joined:
                continue  # one side has since been merged
            symbols[left], symbols[right] = joined, None
            following = after[left] = after[right]
            if following < end:
                before[following] = left
                if (c := cost(pair := joined + symbols[following])) is not None:
                    heapq.heappush(agenda, (c, left, following, pair))
            if (previous := before[left]) >= 0 and (c := cost(pair := symbols[previous] + joined)) is not None:
                heapq.heappush(agenda, (c, previous, left, pair))
        return [i for s in symbols if s is not None
                for i in ([self.ids[s]] if s in self.ids else [self.bytes[b] for b in s.encode()])]

    def named(self, symbols: list[int]) -> str:
        """The ids of symbols as the pair table numbers them; a character that is no piece becomes its bytes."""
        if max(symbols) < (size := len(self.decimal)):
            return ",".join([self.decimal[s] for s in symbols])
        return self.join([i for s in symbols for i in ([s] if s < size else [self.bytes[b] for b in chr(s - size).encode()])])

    def learn(self, words: set[str], limit: int = 1_000_000) -> None:
        """Remember the ids of these words. What was known before is forgotten when it is more than ``limit``."""
        for known in (self.of_part, self.of_word):
            if len(known) > limit:
                known.clear()
        new = [w for w in words if w not in self.of_word]
        plain, mixed = [w for w in new if w.isalnum()], {w: self.parts(SPACE + w) for w in new if not w.isalnum()}
        parts = {SPACE + w for w in plain}.union(*mixed.values())
        for size, same in groupby(sorted((p for p in parts if p not in self.of_part), key=len), len):
            same = list(same)
            if size <= 32 <= len(same):  # arrays gain nothing for rare lengths, which are left to the agenda
                self.of_part.update(zip(same, map(self.named, self.pairs.merge(same))))
        self.of_word.update((w, self.of_parts([SPACE + w])) for w in plain)
        self.of_word.update((w, self.of_parts(some)) for w, some in mixed.items())

    def encode(self, texts: list[str]) -> list[str]:
        """The ids of whole texts, comma-joined."""
        words = [t.split(" ") for t in texts]
        self.learn(set().union(*words))
        return list(map(self.of_text, texts, words))

    def of_text(self, text: str, words: list[str]) -> str:
        if not text:
            return ""
        marked = SPACE + text.replace(" ", SPACE)
        if any(piece in marked for piece in self.crossing):  # merges could then cross the parts
            return self.join(self.merge(marked))
        if SPACE * 2 in marked or SPACE in text or text[-1] == " ":  # a part can then begin with several spaces
            return self.of_parts(self.parts(marked))
        return ",".join([self.of_word[w] for w in words])


@functools.cache
def vocabulary(path: str) -> MergeVocabulary:
    return MergeVocabulary(path)


def encode_texts(docs: DataFrame, text: str, model: str) -> DataFrame:
    """Add the number of ids, digests of the ids and of the decoded text, and ``agrees`` with the library.

    Null text counts as empty and has no ids. Existing columns of these names are replaced.
    """

    @F.arrow_udf(RESULT)
    def encode(texts: pa.Array) -> pa.Array:
        known, out = vocabulary(model), []
        texts = [t or "" for t in texts.to_pylist()]
        for _, some in groupby(zip(texts, accumulate(map(len, texts))), lambda x: x[1] // 2_000_000):  # bounds the words in memory
            some = [t for t, _ in some]
            for t, ours in zip(some, known.encode(some)):
                theirs = known.library.encode(t)
                agrees = ours == known.join(theirs)
                ids = theirs if agrees else [int(i) for i in ours.split(",") if i]
                out.append({"n_tokens": len(ids), "ids_sha256": hashlib.sha256(ours.encode()).hexdigest(), "agrees": agrees,
                            "decoded_sha256": hashlib.sha256(known.library.decode(ids).encode()).hexdigest()})
        return pa.array(out, pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                                        ("decoded_sha256", pa.string()), ("agrees", pa.bool_())]))

    found = docs.withColumn("__coded", encode(F.col(text)))
    names = ["n_tokens", "ids_sha256", "decoded_sha256", "agrees"]
    return found.withColumns({n: F.col("__coded")[n] for n in names}).drop("__coded")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and decoded text of every whole document under the 32k piece vocabulary, as digests."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(docs, "text", model).drop("text")
