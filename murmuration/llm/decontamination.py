"""Find passages of a benchmark in documents.

Benchmark items and documents are cut into windows of one size, and each window gets a 64-bit
SimHash of its words. Two fingerprints within ``RADIUS`` bits agree on at least
one of ``RADIUS + 1`` blocks of bits, so looking up each block of a document's fingerprint
finds every item window in that radius. A hit says where the item would lie in the document;
the passage there, as long as the item, is then compared with it by weighted shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.llm.words import mix, shingle_hashes, word_blocks

WINDOW, STEP = 8, 4
EVERY_WORD = 14
"""Items of up to so many words are looked up at every word of a document: with a changed word at
each end they may have too few unchanged ones in a row for the step."""
RADIUS = 3
MATCHES = "doc_id bigint, item_id bigint, similarity double, first_word int, n_words int"


def fingerprints(words: np.ndarray, size: int, step: int = 1) -> np.ndarray:
    """SimHash of the ``size`` words from every ``step``-th word: for each bit, what most words have."""
    n = (len(words) - size) // step + 1
    bits = np.unpackbits(words.view(np.uint8)).reshape(-1, 64)
    count = np.zeros((n, 64), dtype=np.uint8)
    for k in range(size):
        count += bits[k : k + (n - 1) * step + 1 : step]
    return np.packbits(count > size // 2, axis=1).view(np.uint64).ravel()


@dataclass
class ItemIndex:
    """Windows of all items by the blocks of their fingerprints, and the items' shingles."""

    prints: np.ndarray
    item: np.ndarray
    place: np.ndarray
    ids: list[int]
    lengths: np.ndarray
    shingles: list[tuple[np.ndarray, np.ndarray]]
    size: int
    step: int

    def __post_init__(self) -> None:
        width = 64 // (RADIUS + 1)
        self.blocks = []
        for k in range(RADIUS + 1):
            keys = self._block(self.prints, k)
            order = np.argsort(keys, kind="stable")
            bounds = np.searchsorted(keys[order], np.arange((1 << width) + 1))
            self.blocks.append((order, bounds))

    @staticmethod
    def _block(prints: np.ndarray, k: int) -> np.ndarray:
        width = 64 // (RADIUS + 1)
        return ((prints >> np.uint64(k * width)) & np.uint64((1 << width) - 1)).astype(np.int64)

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (number of the fingerprint, item window) within ``RADIUS`` bits, repeats possible."""
        found = []
        for k, (order, bounds) in enumerate(self.blocks):
            keys = self._block(prints, k)
            first, n = bounds[keys], bounds[keys + 1] - bounds[keys]
            mine = np.repeat(np.arange(len(prints)), n)
            theirs = order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)]
            close = np.bitwise_count(prints[mine] ^ self.prints[theirs]) <= RADIUS
            found.append((mine[close], theirs[close]))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def weighted_shingles(words: np.ndarray, lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles in rising order and their weights: letters, times how often they occur."""
    size = min(size, len(words))
    hashes = shingle_hashes(words, size)
    weights = np.convolve(lengths, np.ones(size), "valid")
    distinct, where = np.unique(hashes, return_inverse=True)
    return distinct, np.bincount(where, weights=weights, minlength=len(distinct))


def shared_weight(item: tuple[np.ndarray, np.ndarray], passage: tuple[np.ndarray, np.ndarray]) -> float:
    """The part of the item's shingle weight that the passage has too."""
    _, a, b = np.intersect1d(item[0], passage[0], assume_unique=True, return_indices=True)
    return float(np.minimum(item[1][a], passage[1][b]).sum() / max(item[1].sum(), 1e-9))


def build_index(benchmark: DataFrame, id_col: str, text_col: str, max_items: int, size: int) -> list[ItemIndex]:
    """Item windows at every offset, by window size and step: items shorter than a window have their own sizes."""
    rows = (
        benchmark.where(F.length(text_col) > 0).select(F.col(id_col).cast("bigint").alias("item_id"), F.col(text_col).alias("text"))
        .distinct().limit(max_items + 1).toArrow()
    )
    if len(rows) > max_items:
        raise ValueError(f"the benchmark has over {max_items} items: raise max_items or check it in parts")
    by_size: dict[tuple[int, int], list] = {}
    if len(rows):
        ids = rows["item_id"].to_pylist()
        for block in word_blocks(rows["text"].combine_chunks(), lower=True):
            for i in range(len(block)):
                at = slice(block.bounds[i], block.bounds[i + 1])
                if n := at.stop - at.start:
                    words, letters = block.hashes[at], (block.ends - block.starts)[at]
                    window = WINDOW if n >= WINDOW + STEP - 1 else max(1, n - STEP + 1) if n > STEP else 1
                    by_size.setdefault((window, STEP if n > EVERY_WORD else 1), []).append((ids[block.first + i], words, weighted_shingles(words, letters, size)))
    found = []
    for (window, step), items in by_size.items():
        starts = [np.arange(len(w) - window + 1) for _, w, _ in items]
        found.append(ItemIndex(
            np.concatenate([fingerprints(w, window) for _, w, _ in items]),
            np.repeat(np.arange(len(items)), [len(s) for s in starts]),
            np.concatenate(starts),
            [i for i, _, _ in items],
            np.array([len(w) for _, w, _ in items]),
            [s for _, _, s in items],
            window,
            step,
        ))
    return found


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", size: int = 5, similarity: float = 0.75, max_items: int = 200_000,
) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, n_words) for each item that a document contains.

    Words are taken in lower case (A-Z). ``similarity`` is the part of the item's weighted
    shingles of ``size`` words that the document has in a passage of the item's length; the
    best passage is reported, the first of equals. An item that is changed so little has a run of
    unchanged words that holds a whole window. Null and empty texts match nothing; repeated rows
    are reported as often as they come. The benchmark goes to every executor; one with over
    ``max_items`` items is refused.
    """
    index = build_index(benchmark, item_id_col, item_text_col, max_items, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(_matches(batch.column(1), batch.column(0), index, size, similarity))
            columns = [list(c) for c in zip(*rows, strict=True)] if rows else [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "item_id", "similarity", "first_word", "n_words"])

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(run, MATCHES)


def _matches(texts: pa.Array, ids: pa.Array, index: list[ItemIndex], size: int, similarity: float) -> Iterator[tuple]:
    for block in word_blocks(texts, lower=True):
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for items in index:
            window, step = items.size, items.step
            if len(block.hashes) < window:
                continue
            mine, theirs = items.near(fingerprints(block.hashes, window, step))
            starts = np.arange(0, len(block.hashes) - window + 1, step)
            begin = starts[mine] - items.place[theirs]
            owner = np.searchsorted(block.bounds, starts[mine], side="right") - 1
            for doc, item, at in np.unique(np.stack([owner, items.item[theirs], begin], axis=1), axis=0).tolist():
                first, last = max(at, int(block.bounds[doc])), min(at + int(items.lengths[item]), int(block.bounds[doc + 1]))
                letters = (block.ends - block.starts)[first:last]
                share = shared_weight(items.shingles[item], weighted_shingles(block.hashes[first:last], letters, size))
                key = (doc, items.ids[item])
                if share >= similarity and share > best.get(key, (0.0,))[0]:
                    best[key] = (share, first - int(block.bounds[doc]), last - first)
        for (doc, item), (share, first, n) in sorted(best.items()):
            yield ids[block.first + doc].as_py(), item, share, first, n


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, ...) that contain no item of the benchmark.

    Takes the options of ``benchmark_passages``. Rows with a null id stay.
    """
    return docs.join(benchmark_passages(docs, benchmark, **options).select("doc_id").distinct(), "doc_id", "left_anti")
