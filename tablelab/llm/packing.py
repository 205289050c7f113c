"""Packing documents into token sequences of a fixed length by bounded-space best fit.

Documents are tokenised once and cut into pieces no longer than a sequence.
Each task then places its pieces one after the other: a piece goes to the open
sequence with the least free space that still holds it, or to a new one. A
task keeps a fixed number of sequences open and closes the fullest first, so
its memory doesn't depend on the number of pieces. Pieces are dealt to tasks
and ordered by a hash, which mixes long and short ones and makes a repeated
task place them the same way again.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.tables import batch_of, keep, utf8
from tablelab.llm.token_alignment import byte_letters
from tablelab.llm.words import blocks
from tablelab.sources.tables import read_table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
END_ID = 0


class WordCoder:
    """Encodes many words at once by a merge vocabulary with word ends, for the tokenizers library.

    The tiktoken library does the merging, about eight times as fast: a control character stands for the word end,
    and joins the last letter before any other merge, as its pairs have the lowest ids. Words for which this or
    Python's lower case could differ go to the tokenizers library.
    """

    END, MARK = "\x01", "\x02"

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.tokenizer, letters, suffix = Tokenizer.from_file(path), byte_letters(), content["model"]["end_of_word_suffix"]
        special = {t["content"] for t in content["added_tokens"]}
        ranks = {}
        for name, i in content["model"]["vocab"].items():
            if name not in special:
                stem = name.removesuffix(suffix)
                piece = bytes(letters[c] for c in stem) + self.END.encode() * (stem != name)
                ranks[piece] = min(i, ranks.get(piece, i))
        self.pieces = regex.compile(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.coder = tiktoken.Encoding(path, pat_str=f"[^{self.END}]+{self.END}", mergeable_ranks=ranks, special_tokens={})
        self.mark, = self.tokenizer.encode(self.MARK, add_special_tokens=False).ids
        self.rare = regex.compile(f"[{self.END}{self.MARK}<Σİ]").search

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit numbers; words hold no space."""
        joined = " ".join(words)
        odd = {i for i, w in enumerate(words) if self.rare(w)} if self.rare(joined) else set()
        if odd:
            joined = " ".join("" if i in odd else w for i, w in enumerate(words))
        lower = unicodedata.normalize("NFC", joined).lower().split(" ")
        split = [w if w.isalpha() else self.END.join(self.pieces(w)) for w in lower]  # letters alone are one piece
        ids = np.array(self.coder.encode_ordinary(f"{self.END}{self.MARK}{self.END}".join([*split, ""])), "<u4")
        data, ends = ids.tobytes(), (4 * np.flatnonzero(ids == self.mark)).tolist()
        found = [data[a + 4:b] for a, b in zip([-4, *ends], ends)]
        for i in odd:
            found[i] = np.array(self.tokenizer.encode(words[i], add_special_tokens=False).ids, "<u4").tobytes()
        return found


@functools.cache
def word_coder(path: str) -> WordCoder:
    return WordCoder(path)


class WordIds(dict):
    """Token ids of each white-space word.

    The tokenizer never joins characters across white space, so a text's ids
    are those of its words in order. At most ``limit`` words are remembered.
    """

    def __init__(self, coder: WordCoder, limit: int = 400_000):
        self.coder, self.limit = coder, limit

    def learn(self, words: set[bytes]) -> None:
        if len(self) > self.limit:
            self.clear()
        new = [w for w in words if w not in self]
        self.update(zip(new, self.coder.encode([w.decode("utf-8", "replace") for w in new])))


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """The pieces of every document (``doc_id``, ``text``): where each starts, its length and the CRC-32 of its ids.

    A document's ids are followed by the end id 0; null text counts as empty.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64())])
    end, size = np.array([END_ID], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds(word_coder(tokenizer))  # forgotten when the task ends
        for batch in batches:
            keys, out = batch.column(0).to_pylist(), []
            for first, texts in blocks(utf8(batch.column(1))):
                split = [t.split() for t in texts]
                ids.learn(set().union(*split))
                for key, words in zip(keys[first:], split):
                    data = b"".join(map(ids.__getitem__, words)) + end
                    for i, at in enumerate(range(0, len(data), size)):
                        part = data[at:at + size]
                        out.append((key, i, at // 4, len(part) // 4, zlib.crc32(part)))
            if out:
                yield batch_of(schema, *zip(*out))

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


class OpenSequences:
    """Open sequences by free space; ``bits`` has bit f set when one has room for exactly f more tokens."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.bits, self.count, self.made = 0, 0, 0
        self.free: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) of a piece of this length."""
        fitting = self.bits >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.capacity, self.made
            self.made += 1
        left = room - length
        if left:
            self.free[left].append(sequence)
            self.bits |= 1 << left
            self.count += 1
            if self.count > self.most_open:
                self._take((self.bits & -self.bits).bit_length() - 1)
        return sequence, self.capacity - room

    def _take(self, room: int) -> int:
        sequence = self.free[room].pop()
        self.count -= 1
        if not self.free[room]:
            self.bits ^= 1 << room
        return sequence


def pack(pieces: DataFrame, capacity: int = 2048, most_open: int = 1024, rows_per_task: int = 250_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece. ``pieces`` is read twice, so it should be stored."""
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, bins = TaskContext.get().partitionId() << 40, OpenSequences(capacity, most_open)
        for batch in batches:
            if batch.num_rows:
                sequence, offset = zip(*map(bins.place, batch.column("length").to_pylist()))
                yield batch_of(schema, *batch.columns, np.array(sequence) + task, offset)

    tasks = 1 + pieces.count() // rows_per_task
    deal = F.xxhash64("doc_id", "piece", "ids_crc32")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return pieces.select(*columns).repartition(tasks, deal).sortWithinPartitions(deal, *columns) \
        .mapInArrow(place, f"{PIECES}, sequence_id long, offset long")


def pack_texts(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Tokenise, cut and pack whole documents; one row per piece.

    Every document gives at least one piece, the end id alone when its text is
    null or empty. Repeated rows are packed once each. An empty table gives an
    empty result; other columns of ``docs`` are ignored.
    """
    return pack(keep(cut_pieces(docs, tokenizer, capacity), "pieces"), capacity)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in as few sequences of at most 2048 tokens as best fit finds."""
    return pack_texts(read_table(spark, data_dir, "documents"),
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
