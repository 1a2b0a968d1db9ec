"""Sums over the pairs of items that the same users rated, one square of the item-by-item table at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ROWS = 256
"""Rows of a square whose best columns are looked for at a time."""
CLOSE = 2e-9
"""Similarities this close may be equal once they are rounded to nine decimals."""


class Square:
    """Products and numbers of common users for each item of one part with each of another."""

    def __init__(self, items: list[np.ndarray], lengths: list[np.ndarray], same: bool) -> None:
        self.items, self.lengths, self.same = items, lengths, same
        self.products = np.zeros([len(i) for i in items])
        self.users = np.zeros(self.products.shape, dtype=np.int32)

    def add(self, places: list[np.ndarray], ratings: list[np.ndarray]) -> None:
        """One user's ratings of the items of both parts."""
        cells = np.ix_(*places)
        self.products[cells] += np.multiply.outer(*ratings)
        self.users[cells] += 1

    def best(self, k: int) -> Iterator[pa.RecordBatch]:
        """For every item its ``k`` most similar ones in the other part, and all that may equal the last of them."""
        if self.same:
            np.fill_diagonal(self.users, 0)
        yield from self._best_columns(k, self.products, self.users, *self.items, *self.lengths)
        if not self.same:
            yield from self._best_columns(k, self.products.T, self.users.T, *self.items[::-1], *self.lengths[::-1])

    def _best_columns(self, k, products, users, items, others, lengths, other_lengths) -> Iterator[pa.RecordBatch]:
        last = max(len(others) - k, 0)
        for start in range(0, len(items), ROWS):
            some = slice(start, start + ROWS)
            both = np.multiply.outer(lengths[some], other_lengths)
            similar = np.where(users[some] > 0, products[some] / both, -1.0)
            least = np.partition(similar, last, axis=1)[:, last, None]
            row, column = np.nonzero((similar >= least - CLOSE) & (users[some] > 0))
            found = [items[some][row], others[column], products[some][row, column], both[row, column], users[some][row, column].astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["item_id", "similar_id", "product", "lengths", "users"])


def best_pairs(k: int):
    """Works through squares that come one after another, each with its items and their lengths in the first row.

    Rows have ``first``, and for both parts places (or item ids) and values: ``places_a``,
    ``values_a``, ``places_b``, ``values_b``. Only one square is in memory, however many users it has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        square = None
        for batch in batches:
            columns = {c: batch.column(c) for c in ("places_a", "places_b", "values_a", "values_b")}
            flat = {c: (v.offsets.to_numpy(), v.values.to_numpy()) for c, v in columns.items()}
            for i, (first, a, b) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("first", "part_a", "part_b")), strict=True)):
                places_a, places_b, values_a, values_b = (v[o[i] : o[i + 1]] for o, v in flat.values())
                if not first:
                    square.add([places_a, places_b], [values_a, values_b])
                    continue
                if square:
                    yield from square.best(k)
                square = Square([places_a.copy(), places_b.copy()], [values_a.copy(), values_b.copy()], a == b)
        if square:
            yield from square.best(k)

    return run
