"""Pack tokenized documents into training sequences with little padding.

Sum-of-squares packing: documents come one by one, and each goes to the fill level that makes
the sum of squared counts of partly filled windows smallest. That keeps all levels in stock,
so that most documents find a window they complete. The counts are one array with an entry
for each level. Every task packs the documents it reads: nothing is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

PIECES = [
    "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How a byte-level BPE tokenizer splits a text before it merges."""


class TextTokenizer:
    """Token ids of texts by the byte-level BPE vocabulary of a ``tokenizers`` file.

    ``tiktoken`` merges the same vocabulary several times faster than ``tokenizers``, which
    still encodes the texts that hold a special token.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        letters = {c: b for b, c in byte_letters().items()}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        ranks = {bytes(letters[c] for c in word): i for word, i in vocabulary.items() if word not in self.special}
        self.merges = Encoding("texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        if any(token in text for token in self.special):
            return self._encode_slowly(text)
        try:
            ids = self.merges.encode_to_numpy(text)
        except ValueError:  # hundreds of thousands of blanks in a row are too much for its pattern
            return self._encode_slowly(text)
        return ids.astype("<u4").tobytes()

    def _encode_slowly(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


@dataclass
class Piece:
    doc_id: int | None
    start: int
    ids: memoryview
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, n: int) -> tuple[Piece, Piece]:
        """The first ``n`` ids and the rest."""
        return Piece(self.doc_id, self.start, self.ids[: 4 * n], self.doc_tokens), Piece(self.doc_id, self.start + n, self.ids[4 * n :], self.doc_tokens)


@dataclass
class Packer:
    """Places pieces of fewer than ``size`` ids; ``full`` are the sequences done so far."""

    size: int
    full: list[list[Piece]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.counts = np.zeros(self.size + 1, dtype=np.int64)
        self.windows: list[list[list[Piece]]] = [[] for _ in range(self.size + 1)]

    def add(self, piece: Piece) -> None:
        n = len(piece)
        # Moving a window from level h to h + n changes the sum of squares by 1 - 2 counts[h]
        # and 2 counts[h + n] + 1; a full window leaves the sum, a new one comes from level 0.
        change = 2 * self.counts[n:] + 1
        change[-1] = 0
        change[1:] += 1 - 2 * self.counts[1 : self.size - n + 1]
        usable = self.counts[: self.size - n + 1] > 0
        usable[0] = True
        change[~usable] = np.iinfo(np.int64).max
        level = len(change) - 1 - int(np.argmin(change[::-1]))
        window = self.windows[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append(piece)
        self._put(window, level + n)

    def _put(self, window: list[Piece], level: int) -> None:
        if level == self.size:
            self.full.append(window)
        else:
            self.windows[level].append(window)
            self.counts[level] += 1

    def finish(self) -> None:
        """Fill up the fullest windows with pieces cut off the emptiest; cut what is left at powers of two."""
        rest = [w for at in self.windows for w in at]
        spare: list[Piece] = []
        low, high = 0, len(rest) - 1
        while low <= high:
            window, high = rest[high], high - 1
            room = self.size - sum(map(len, window))
            while room and (spare or low <= high):
                if not spare:
                    spare, low = rest[low], low + 1
                    continue
                piece = spare.pop()
                if len(piece) > room:
                    piece, left = piece.cut(room)
                    spare.append(left)
                window.append(piece)
                room -= len(piece)
            if not room:
                self.full.append(window)
            else:
                spare = window
        while spare:
            total = sum(map(len, spare))
            room = 1 << (total.bit_length() - 1)
            window = []
            while room:
                piece = spare.pop()
                if len(piece) > room:
                    piece, left = piece.cut(room)
                    spare.append(left)
                window.append(piece)
                room -= len(piece)
            self.full.append(window)
        self.__post_init__()


def pack_documents(
    docs: DataFrame, tokenizer_path: str, size: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """A row for each piece of a document in a sequence of at most ``size`` ids.

    A document is the ids of its text and ``end_id``. It is cut into whole sequences and one
    rest. Returns ``doc_id``, ``start`` and ``length`` (ids of the document), ``ids_crc32`` (of
    the piece, little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``
    (place in the sequence), and with ``with_ids`` the ids themselves. Sequences are full,
    except a few at the end of each task, whose lengths are powers of two. Null and empty texts
    have ``end_id`` alone; repeated rows are packed as often as they come.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer, end = TextTokenizer(tokenizer_path), Packer(size), np.array([end_id], dtype="<u4").tobytes()
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                tokens = tokenizer.encode(text.as_py())
                rest = Piece(doc, 0, memoryview(tokens + end), len(tokens) // 4 + 1)
                while len(rest) >= size:
                    piece, rest = rest.cut(size)
                    packer.full.append([piece])
                if len(rest):
                    packer.add(rest)
                if len(packer.full) > 1000:
                    yield _rows(packer.full, number, with_ids)
                    number, packer.full = number + len(packer.full), []
        packer.finish()
        yield _rows(packer.full, number, with_ids)

    named = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return named.mapInArrow(run, ", ".join(f"{c} bigint" for c in PIECES) + (", ids array<bigint>" if with_ids else ""))


def _rows(sequences: list[list[Piece]], number: int, with_ids: bool) -> pa.RecordBatch:
    rows = []
    for k, window in enumerate(sequences):
        offset = 0
        for p in window:
            rows.append((p.doc_id, p.start, len(p), zlib.crc32(p.ids), p.doc_tokens, number + k, offset))
            offset += len(p)
    columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * len(PIECES)
    if not with_ids:
        return pa.RecordBatch.from_arrays(columns, PIECES)
    ids = pa.array([np.frombuffer(p.ids, dtype="<u4").astype(np.int64) for w in sequences for p in w], pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([*columns, ids], [*PIECES, "ids"])
