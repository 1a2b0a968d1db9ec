"""Hashed words and word shingles of whole texts, computed over Arrow columns with numpy.

A word is a run of bytes other than space and the control characters tab to carriage
return. Its 64-bit hash is a polynomial in its UTF-8 bytes, read off one running sum over a
block of texts, so no Python loop touches words or characters. Hashes depend on the word
alone: they are equal on every executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
"""Texts are worked through in blocks of about this many bytes; a longer text is its own block."""

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LOWER_CODES = _CODES[_LOWER]
_IN_WORD = np.ones(256, dtype=np.int8)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = 0
_ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)], dtype=np.int8)


class _Powers:
    """Powers of the odd base modulo 2**64, and of its inverse, as far as asked for so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            n = max(n, BLOCK_BYTES + BLOCK_BYTES // 4)
            inverse = np.uint64(pow(_BASE, -1, 1 << 64))
            for name, base in (("up", np.uint64(_BASE)), ("down", inverse)):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))


_POWERS = _Powers()


@dataclass
class WordBlock:
    """The hashed words of consecutive texts.

    ``first`` is the row of the first text in its batch; the words of text ``i`` of the block
    are ``hashes[bounds[i]:bounds[i + 1]]``. ``starts`` and ``ends`` are byte positions in
    ``data``, the block's texts in UTF-8; ``offsets`` are the texts' own bounds in it.
    """

    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        """For each word, the text of the block that it stands in."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks: (first row, bytes, byte offset of each text); null is empty."""
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return
    column = column.cast(pa.large_string())
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, whole[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_blocks(column: pa.Array, lower: bool = False, bare: bool = False) -> Iterator[WordBlock]:
    """Hash the words of every text of a string column.

    ``lower`` takes A-Z as a-z; with ``bare``, all ASCII punctuation parts words too.
    """
    codes, in_word = _LOWER_CODES if lower else _CODES, _ALPHANUMERIC if bare else _IN_WORD
    for row, data, offsets in text_blocks(column):
        n = len(data)
        _POWERS.reach(n + 1)
        inside = np.zeros(n + 2, dtype=np.int8)
        np.take(in_word, data, out=inside[1:-1])
        change = np.diff(inside)
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < n)]
        # A text that starts with a word right after one that ends with a word needs its own bound.
        glued = np.unique(cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)])
        starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        if len(glued):
            starts, ends = np.sort(np.concatenate([starts, glued])), np.sort(np.concatenate([ends, glued]))
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(codes[data] * _POWERS.up[:n], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * _POWERS.down[starts])
        yield WordBlock(row, hashes, np.searchsorted(starts, offsets), starts, ends, data, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words (order counts); empty if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + n]
    return mix(total)


def shingle_sets(block: WordBlock, size: int) -> Iterator[np.ndarray]:
    """For each text, its distinct shingle hashes in rising order.

    A text with fewer words than ``size`` has its whole sequence as one shingle; one without
    words has none.
    """
    runs = shingle_hashes(block.hashes, size)
    for a, b in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist(), strict=True):
        if b - a >= size:
            found = np.sort(runs[a : b - size + 1])
            fresh = np.empty(len(found), dtype=bool)
            fresh[0] = True
            np.not_equal(found[1:], found[:-1], out=fresh[1:])
            yield found[fresh]
        else:
            yield shingle_hashes(block.hashes[a:b], b - a) if b > a else runs[:0]
