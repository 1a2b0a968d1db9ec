"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by k-means on integers, so every run gives the same codes. Distances are
taken between Walsh-Hadamard transforms, which keep them up to a constant factor. The transform
puts most of a smooth part's weight into its first coefficients, ordered by sign changes, so
most entries are ruled out before their distance is complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmuration.llm.tables import stored

SCALE = 4096
"""A component x becomes the integer floor(SCALE * x)."""
LARGEST = 1 << 29
"""Integers below this number over twice the length of a part have exact distances in 64 bits."""


def walsh_hadamard(x: np.ndarray) -> np.ndarray:
    """The transform of the last axis, filled up with zeros to a power of two; coefficients by sign changes.

    Squared distances between transforms are those between the originals times the new length.
    """
    size = 1 << max(x.shape[-1] - 1, 0).bit_length()
    x = np.concatenate([x, np.zeros((*x.shape[:-1], size - x.shape[-1]), dtype=np.int64)], axis=-1)
    step = 1
    while step < size:
        pairs = x.reshape(*x.shape[:-1], -1, 2, step)
        a, b = pairs[..., 0, :], pairs[..., 1, :]
        x = np.stack([a + b, a - b], axis=-2).reshape(x.shape)
        step *= 2
    return x[..., _by_sign_changes(size)]


def _by_sign_changes(size: int) -> np.ndarray:
    """Natural places of the coefficients, from no sign change to the most."""
    i = np.arange(size)
    signs = np.array([[(a & b).bit_count() & 1 for b in range(size)] for a in range(size)])
    return i[np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1), kind="stable")]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the place of its nearest entry, the first of equally near ones, and the squared distance.

    Both arrays hold transforms. The entry that looks nearest by the first half of the
    coefficients sets the bound that all others must stay within.
    """
    size = parts.shape[1]
    half = (size + 1) // 2
    so_far = np.zeros((len(parts), len(entries)), dtype=np.int64)
    for k in range(half):
        so_far += (parts[:, k, None] - entries[:, k]) ** 2
    guess = so_far.argmin(axis=1)
    every = np.arange(len(parts))
    bound = so_far[every, guess] + ((parts[:, half:] - entries[guess, half:]) ** 2).sum(axis=1)
    part, entry = np.nonzero(so_far <= bound[:, None])
    distance = so_far[part, entry]
    for k in range(half, size):
        distance += (parts[part, k] - entries[entry, k]) ** 2
        left = distance <= bound[part]
        part, entry, distance = part[left], entry[left], distance[left]
    least = np.minimum.reduceat(distance, np.searchsorted(part, every)) if len(parts) else distance
    best = np.flatnonzero(distance == least[part])[::-1]
    nearest = np.zeros(len(parts), dtype=np.int64)
    nearest[part[best]] = entry[best]
    return nearest, least // size


def code_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    parts: int = 8, size: int = 16, rounds: int = 6,
) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (an entry for each part), ``error`` and ``codebooks`` for each usable vector.

    Each part's codebook starts with that part of the first ``size`` vectors by id. Each round
    assigns all parts to their nearest entries and moves every entry to the mean of its parts,
    rounded down. ``error`` is the squared distance between a vector and its entries.
    ``codebooks`` are the final entries, one after another by part.

    Vectors that are null, or hold a null or a component that isn't finite, are left out, and so
    are those of another length than the first vector's and those with components too large
    for exact sums in 64 bits (8,192 with 64 dimensions). If the length is no multiple of
    ``parts``, zeros fill it up. With fewer than ``size`` vectors the codebooks are smaller.
    Repeated rows count as often as they come; null ids come last; no vectors give no rows.
    """
    named = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = stored(_integers(named, parts), "vector-parts")
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(size).collect()
    if not first:
        return usable.select("vec_id", "label", *_nothing())
    length = len(first[0].vector)
    usable = usable.where(F.length("vector") == length)
    start = [np.frombuffer(r.vector, dtype="<i4").astype(np.int64).reshape(parts, -1) for r in first if len(r.vector) == length]
    codebooks = np.stack(start, axis=1)
    for _ in range(rounds):
        codebooks = _moved(usable, codebooks)
    types = {f.name: f.dataType.simpleString() for f in usable.schema}
    coded = usable.mapInArrow(_codes(codebooks), f"vec_id {types['vec_id']}, label {types['label']}, code array<int>, error bigint")
    return coded.withColumn("codebooks", F.lit(codebooks.ravel().tolist()).cast("array<bigint>"))


def _nothing() -> list[Column]:
    return [F.lit(None).cast(t).alias(c) for c, t in (("code", "array<int>"), ("error", "bigint"), ("codebooks", "array<bigint>"))]


def _integers(named: DataFrame, parts: int) -> DataFrame:
    """The usable vectors with ``vector`` as little-endian signed 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, found = [], []
            for i, row in enumerate(batch.column(2)):
                if not row.is_valid:
                    continue
                x = np.floor(SCALE * row.values.to_numpy(zero_copy_only=False).astype(np.float64))
                width = -(-len(x) // parts)
                if np.isfinite(x).all() and np.abs(x).max(initial=0) < LARGEST >> width.bit_length():
                    keep.append(i)
                    found.append(np.pad(x, (0, width * parts - len(x))).astype("<i4").tobytes())
            kept = batch.take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays([kept.column(0), kept.column(1), pa.array(found, pa.binary())], ["vec_id", "label", "vector"])

    types = {f.name: f.dataType.simpleString() for f in named.schema}
    return named.mapInArrow(run, f"vec_id {types['vec_id']}, label {types['label']}, vector binary")


def _assigned(batch: pa.RecordBatch, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(vectors x parts x components, nearest entries, squared distances) of a batch."""
    data = b"".join(batch.column("vector").to_pylist())
    parts = np.frombuffer(data, dtype="<i4").astype(np.int64).reshape(len(batch), len(codebooks), codebooks.shape[2])
    found = [nearest_entries(walsh_hadamard(parts[:, p]), walsh_hadamard(codebooks[p])) for p in range(len(codebooks))]
    return parts, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _moved(usable: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry at the mean of the parts nearest to it, rounded down; the driver gets one sum for each component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(codebooks), np.zeros_like(codebooks)
        for batch in batches:
            parts, nearest, _ = _assigned(batch, codebooks)
            for p in range(len(codebooks)):
                for entry in range(codebooks.shape[1]):
                    mine = nearest[:, p] == entry
                    totals[p, entry] += parts[mine, p].sum(axis=0)
                    counts[p, entry] += mine.sum()
        columns = [pa.array(np.arange(totals.size)), pa.array(totals.ravel()), pa.array(counts.ravel())]
        yield pa.RecordBatch.from_arrays(columns, ["at", "total", "n"])

    sums = usable.select("vector").mapInArrow(run, "at bigint, total bigint, n bigint").groupBy("at").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    moved = codebooks.ravel().copy()
    for row in sums.where("n > 0").collect():
        moved[row["at"]] = row["total"] // row["n"]
    return moved.reshape(codebooks.shape)


def _codes(codebooks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, nearest, distances = _assigned(batch, codebooks)
            codes = pa.array(nearest.astype(np.int32).tolist(), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), codes, pa.array(distances.sum(axis=1))], ["vec_id", "label", "code", "error"]
            )

    return run


def code_summary(coded: DataFrame) -> DataFrame:
    """Codes as text (two hex digits an entry), errors also summed by label, and one digest of the codebooks.

    Null labels are one label.
    """
    coded = stored(
        coded.select(
            "vec_id", "label", F.concat_ws("", F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))).alias("code"), "error",
            F.sha2(F.concat_ws(",", F.col("codebooks").cast("array<string>")), 256).alias("codebooks_sha256"),
        ),
        "vector-codes",
    )
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", "codebooks_sha256")
