"""Connected components of a graph of any size, by large-star and small-star rounds."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.llm.tables import stored


LINKS = 1 << 17
"""Links that a task puts together at a time."""


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (two bigint columns ``a`` and ``b``).

    ``component`` is the smallest node that links reach, the node itself included. Nodes
    without an edge to another node don't appear. Every step is an aggregation with partial
    sums or an equi-join, so a node with very many links is shared out between tasks. Before
    each round, tasks of up to ``LINKS`` links shorten the paths among these; the number of
    tasks follows the number of links, and few links need no round.
    """
    spokes = stored(_shortened(edges.where("a != b").select("a", "b")), "components")
    while True:
        tasks = spokes.count() // LINKS + 1
        spokes = stored(_shortened(spokes.coalesce(tasks)).distinct(), "components")
        if tasks == 1 or _are_stars(spokes):
            return spokes.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(spokes.select("lo", "lo").distinct())
        both = spokes.select(F.col("hi").alias("a"), F.col("lo").alias("b")).union(spokes.select("lo", "hi"))
        least = both.groupBy(F.col("a").alias("at")).agg(F.least(F.min("a"), F.min("b")).alias("root"))
        larger = both.join(least, F.col("a") == F.col("at")).where("b > a").select(F.col("b").alias("hi"), F.col("root").alias("lo"))
        root = larger.groupBy(F.col("hi").alias("at")).agg(F.min("lo").alias("root"))
        linked = larger.join(root, F.col("hi") == F.col("at"))
        smaller = linked.select("hi", F.col("root").alias("lo")).union(linked.select("lo", "root")).where("hi != lo")
        spokes = stored(_shortened(smaller).distinct(), "components")


def _shortened(links: DataFrame) -> DataFrame:
    return links.mapInArrow(_local_stars(LINKS), "hi bigint, lo bigint")


def _are_stars(spokes: DataFrame) -> bool:
    """Whether each node has one parent that has no parent itself."""
    children = spokes.select(F.col("hi").alias("node"), F.lit(1).alias("parents"), F.lit(0).alias("has_children"))
    parents = spokes.select("lo", F.lit(0), F.lit(1))
    ends = children.union(parents).groupBy("node").agg(F.sum("parents").alias("parents"), F.max("has_children").alias("has_children"))
    return ends.where("parents > 1 or (parents = 1 and has_children = 1)").limit(1).count() == 0


def _local_stars(most: int):
    """The links of a task with the paths among up to ``most`` of them shortened: every node points to its smallest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}
        seen = 0

        def find(x: int) -> int:
            root = x
            while (up := parent.setdefault(root, root)) != root:
                root = up
            while parent[x] != root:
                parent[x], x = root, parent[x]
            return root

        def stars() -> pa.RecordBatch:
            pairs = [(x, find(x)) for x in parent]
            pairs = [(x, root) for x, root in pairs if x != root]
            return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["hi", "lo"])

        for batch in batches:
            if seen and seen + len(batch) > most:
                yield stars()
                parent.clear()
                seen = 0
            seen += len(batch)
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                a, b = find(a), find(b)
                if a != b:
                    parent[max(a, b)] = min(a, b)
        yield stars()

    return run
