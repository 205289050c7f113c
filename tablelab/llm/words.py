"""Words of many texts as 64-bit hashes, computed for a whole block of texts at once.

A word is a run of characters other than space and tab to carriage return;
A-Z count as lower case unless asked otherwise. Equal words have equal hashes; different words collide
with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 1 << 20
SEGMENT_BYTES = 1 << 16  # hashing takes 8 bytes for each of the text; these fit into a processor's cache
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ODD = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_LOWERED = np.concatenate((_LETTER[:65], _LETTER[97:123], _LETTER[91:]))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_ODD, BLOCK_BYTES + 4096), _powers(pow(_ODD, -1, 1 << 64), BLOCK_BYTES + 4096)


def _scales(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least n powers of the hash base, and of its inverse."""
    return (_UP, _DOWN) if n <= len(_UP) else (_powers(_ODD, n), _powers(pow(_ODD, -1, 1 << 64), n))


def sequence_hashes(hashes: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """One hash for each run of words from ``first`` up to ``stop``, the same wherever the run stands."""
    up, down = _scales(len(hashes))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * up[:len(hashes)], dtype=np.uint64)))
    return mix((sums[stop] - sums[first]) * down[first])


@dataclass
class Words:
    """The words of some texts in order: hash, number of the text, byte offsets in ``data``."""

    hash: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    offset: np.ndarray  # where each text starts in data


def _segment(a: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the words in bytes that start and end with white space."""
    space = _SPACE.take(a, mode="clip")
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    up, down = _scales(len(a))
    sums = np.cumsum(letter.take(a, mode="clip") * up[:len(a)], dtype=np.uint64)
    return mix((sums[end - 1] - sums[start - 1]) * down[start]), start, end


def passed(marks: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each of the ascending ``start``, how many of the ascending ``marks`` are not after it."""
    return np.repeat(np.arange(len(marks) + 1), np.diff(np.concatenate(([0], np.searchsorted(start, marks), [len(start)]))))


def words_of(texts: list[bytes], lower: bool = True) -> Words:
    """Hash the words of the texts; long input is worked through in segments cut at white space."""
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    offset = 1 + np.concatenate(([0], np.cumsum(sizes + 1)[:-1])) if len(texts) else np.zeros(0, np.int64)
    parts, low = [], 0
    while low < len(data) - 1:
        high = min(low + SEGMENT_BYTES, len(data) - 1)
        while not _SPACE[data[high]]:
            high += 1
        h, s, e = _segment(data[low:high + 1], _LOWERED if lower else _LETTER)
        parts.append((h, s + low, e + low))
        low = high
    h, s, e = (np.concatenate(x) for x in zip(*parts))
    return Words(h, passed(offset, s) - 1, s, e, data, offset)


def blocks(texts: Iterable[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts in blocks of about ``BLOCK_BYTES``, each with the number of its first text."""
    first, held, size = 0, [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield first, held
            first, held, size = first + len(held), [], 0
    if held:
        yield first, held


def ngrams(hashes: np.ndarray, group: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, index of the first word) of every k successive words that share a group.

    A group with fewer than k words gives its whole sequence as one item.
    """
    n = len(hashes)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sizes = np.diff(np.append(np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))), n))
    firsts = np.cumsum(sizes) - sizes
    gram = np.zeros(max(n - k + 1, 0), np.uint64)
    for i in range(k if len(gram) else 0):
        gram = mix(gram * np.uint64(_ODD) + hashes[i:n - k + 1 + i])
    at = np.flatnonzero(group[:len(gram)] == group[k - 1:]) if len(gram) else np.zeros(0, np.int64)
    gram = gram[at]
    short = np.flatnonzero(sizes < k)
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for i in range(k - 1):
            more = sizes[short] > i
            whole[more] = mix(whole[more] * np.uint64(_ODD) + hashes[firsts[short[more]] + i])
        at = np.concatenate((at, firsts[short]))
        gram = np.concatenate((gram, mix(whole + sizes[short].astype(np.uint64))))
    return gram, at


def distinct(token: np.ndarray, group: np.ndarray, rank: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (group, token) pairs, ordered by group, then rank of the token (below 2**16) if given, then token.

    One number holds the group, the rank and the leading bits of the token, so
    a single sort does, unless different tokens then look the same.
    """
    rank = np.zeros(1, np.uint64) if rank is None else rank.astype(np.uint64)
    order = np.argsort((group.astype(np.uint64) << np.uint64(44)) | (rank << np.uint64(28)) | (token >> np.uint64(36)))
    sorted_token, sorted_group = token[order], group[order]
    same_group = sorted_group[1:] == sorted_group[:-1]
    close = same_group & (sorted_token[1:] >> np.uint64(36) == sorted_token[:-1] >> np.uint64(36))
    if (close & (sorted_token[1:] != sorted_token[:-1])).any() or (len(group) and group.max() >= 1 << 20):
        order = np.lexsort((token, np.broadcast_to(rank, token.shape), group))
        sorted_token, sorted_group = token[order], group[order]
        same_group = sorted_group[1:] == sorted_group[:-1]
    first = np.ones(len(token), bool)
    first[1:] = ~same_group | (sorted_token[1:] != sorted_token[:-1])
    return sorted_token[first], sorted_group[first]
