"""Vector codes against k-means in plain Python integers."""

import math
import random

import numpy as np
import pytest

from murmuration.llm.vector_codes import code_summary, code_vectors, nearest_entries, walsh_hadamard

SCHEMA = "vec_id bigint, label int, embedding array<float>"


def plain_codes(rows, parts=8, size=16, rounds=6):
    """{vec_id: (code, error)} and the codebooks, each part against each entry."""
    kept = [(i, [math.floor(4096 * x) for x in v]) for i, _, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort()
    width = len(kept[0][1]) // parts
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:size]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = [[] for _ in books[p]]
            for v in cut.values():
                members[nearest(v[p], books[p])[1]].append(v[p])
            books[p] = [tuple(sum(c) // len(m) for c in zip(*m, strict=True)) if m else e for m, e in zip(members, books[p], strict=True)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ([k for _, k in n], sum(d for d, _ in n)) for i, n in found.items()}, [x for b in books for e in b for x in e]


@pytest.mark.parametrize("width", [1, 3, 8])
def test_distances_of_transforms_are_exact_and_ties_go_to_the_first_entry(width):
    rng = np.random.default_rng(2)
    parts, entries = rng.integers(-4, 5, (400, width)), rng.integers(-4, 5, (16, width))
    plain = ((parts[:, None] - entries) ** 2).sum(axis=2)
    nearest, distance = nearest_entries(walsh_hadamard(parts), walsh_hadamard(entries))
    assert (nearest == plain.argmin(axis=1)).all() and (distance == plain.min(axis=1)).all()


def test_codes_equal_plain_k_means(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([None, 0, 1]), [rng.gauss(i % 5, 0.3) for _ in range(24)]) for i in range(300)]
    rows = [(i, label, np.array(v, dtype=np.float32).tolist()) for i, label, v in rows]
    rows += [(-3, 1, None), (-2, 1, [None] + [0.5] * 23), (-1, 1, [math.inf] + [0.5] * 23), (301, 0, [math.nan] * 24), (302, 0, [0.25] * 24), (303, None, [0.25] * 24)]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as vector", "1 as code", "2 as error").repartition(5)
    expected, books = plain_codes(rows)
    found = code_vectors(vectors).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == expected
    assert all(r.codebooks == books for r in found)
    errors = {}
    for i, label, _ in rows:
        errors[label] = errors.get(label, 0) + expected.get(i, (0, 0))[1]
    summary = {r.vec_id: r for r in code_summary(code_vectors(vectors)).collect()}
    assert {i: r.label_error for i, r in summary.items()} == {i: errors[label] for i, label, _ in rows if i in expected}
    assert summary[302].code == "".join(f"{k:02x}" for k in expected[302][0])


def test_odd_vectors(spark):
    assert code_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(2, 0, [1.0] * 10), (2, 0, [1.0] * 10), (None, 0, [2.0] * 10), (5, 0, [1.0]), (6, 0, [1e30] * 10), (7, 0, [])]
    found = sorted((r.vec_id or 0, r.error, len(r.codebooks)) for r in code_vectors(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == [(0, 0, 48), (2, 0, 48), (2, 0, 48)]
    assert [r.error for r in code_vectors(spark.createDataFrame(rows[-1:], SCHEMA)).collect()] == [0]
