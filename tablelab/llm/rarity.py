"""How often tokens occur in a corpus, estimated in a table of fixed size.

Set-similarity joins order the tokens of each set from rare to frequent. Any
order that all sets share gives exact results; a better estimate only gives
fewer candidates. Tokens are therefore counted by the leading bits of their
hash: the table has ``2**bits`` counters whatever the corpus holds, so it can
be sent to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.llm.tables import utf8
from tablelab.llm.words import blocks

PARTS = 64
TABLE_BITS = 26


def bucket(tokens: np.ndarray, bits: int) -> np.ndarray:
    return (tokens >> np.uint64(64 - bits)).astype(np.int64)


def token_counts(docs: DataFrame, text: str, tokens: Callable[[list[bytes]], np.ndarray], bits: int = 20) -> np.ndarray:
    """Counters of the tokens that ``tokens`` finds in blocks of texts, over all rows.

    Each task sends its counters in 64 parts, which are added up part by part.
    """
    out = pa.schema([("part", pa.int32()), ("counts", pa.binary())])

    def rows(total: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for part, counts in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([counts.tobytes()])], schema=out)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for _, texts in blocks(utf8(batch.column(0))):
                total += np.bincount(bucket(tokens(texts), bits), minlength=1 << bits)
        if total.any():
            yield from rows(dict(enumerate(total.reshape(PARTS, -1))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(c.to_pylist() for c in batch.columns)):
                total[part] = total.get(part, 0) + np.frombuffer(counts, np.int64)
        yield from rows(total)

    ddl = "part int, counts binary"
    found = docs.select(text).mapInArrow(count, ddl).repartition(PARTS, "part").mapInArrow(add, ddl).collect()
    total = np.zeros((PARTS, (1 << bits) // PARTS), np.int64)
    for row in found:
        total[row.part] = np.frombuffer(row.counts, np.int64)
    return total.reshape(-1)


def table_bits(tokens: int) -> int:
    """Size of a bit table in which few other tokens look present, when up to a few percent of ``tokens`` are entered: 8 to 128 MB."""
    return min(max(TABLE_BITS, int(tokens).bit_length() - 1), 30)


def bit_table(tokens: DataFrame, bits: int = TABLE_BITS) -> np.ndarray:
    """A table of ``2**bits`` bits with the leading bits of each ``token``; see ``in_table``."""
    slot = F.shiftrightunsigned("token", 64 - bits)
    entered = tokens.groupBy(F.shiftright(slot, 3).cast("int").alias("byte")) \
        .agg((F.bit_or(F.expr(f"shiftleft(1, cast(shiftrightunsigned(token, {64 - bits}) % 8 as int))")) - 128).cast("tinyint").alias("bits"))
    table = np.zeros(1 << (bits - 3), np.uint8)
    for part in entered.toArrow().to_batches():
        table[part.column(0).to_numpy()] = part.column(1).to_numpy().astype(np.int16) + 128
    return table


def in_table(table: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """True for every token of the table, and for the few others with the same leading bits."""
    slot = bucket(tokens, len(table).bit_length() + 2)
    return (table[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0
