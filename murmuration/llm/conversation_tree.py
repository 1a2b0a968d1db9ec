"""A prefix tree of conversations that are put together from the turns of others.

Rebuilt conversations are never written out. Every turn has a fingerprint of all turns up to it,
a sum modulo three primes. The fingerprint of a rebuilt prefix comes from those of the two
conversations it is made of: the head's, and the own one with the replaced turns taken out and
moved to the new depth. Each row of a rebuilt conversation is such a fingerprint and a
reference to a stored turn. Rows with equal fingerprints form a node; equal turns and equal
parents at the references confirm it, and if a node fails, all are made again with other factors.

Sums over subtrees need no walk: the members of a node are the conversations below it, and every
node below it has exactly one of them as its smallest member.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.llm.tables import stored

PRIMES = (2147483647, 2147483629, 2147483587)
"""The largest primes below 2**31: products of two remainders fit in 64 bits."""
MOST_REPLACED = 8
"""Turns at the start of a conversation that another one may replace."""
CHUNK = 4096
"""Conversation ids are joined to texts in ranges of this size."""

SUMS, TERMS, UP = ([f"{name}{k}" for k in range(len(PRIMES))] for name in ("sum", "term", "up"))
"""A fingerprint, what its last turn adds to it, and the fingerprint one turn earlier."""
NODE = ["depth", *SUMS]
Prefix = tuple[int, ...]
"""Turns, bytes and fingerprint of some turns in a row."""


def factors(attempt: int) -> list[int]:
    """For each prime, the factor that moves a turn one place down."""
    digest = hashlib.sha256(f"factors {attempt}".encode()).digest()
    return [2 + int.from_bytes(digest[8 * k : 8 * k + 8]) % (p - 3) for k, p in enumerate(PRIMES)]


def chained(a: Prefix, b: Prefix, steps: list[int]) -> Prefix:
    """The turns of ``a`` and then those of ``b``."""
    sums = [(x + y * pow(f, a[0], p)) % p for x, y, f, p in zip(a[2:], b[2:], steps, PRIMES, strict=True)]
    return a[0] + b[0], a[1] + b[1], *sums


def prefix_tree(turns: DataFrame) -> DataFrame:
    """One row for each distinct start of the rebuilt conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Conversation c is rebuilt from
    the first h turns of conversation c - c % 5, where h = crc32(c as text) % 9, and its own
    turns after the first h. Turns count in the order of ``turn``, nulls first and equal ones in
    a fixed order; a null role or text is an empty one. Rows without ``conv_id`` are left out,
    repeated rows are turns of their own, and no rows have no tree.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` (bytes of text from here on that members
    after the first repeat) and ``ends_sha256`` (of the ids that end here).
    """
    digest = F.sha2(F.concat_ws("", F.octet_length("role").cast("string"), F.lit(" "), "role", "text"), 256)
    named = (
        turns.where("conv_id is not null")
        .select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
        .select("conv_id", "turn", F.octet_length("text").cast("bigint").alias("bytes"), digest.alias("digest"))
    )
    order = ["conv_id", F.col("turn").asc_nulls_first(), "digest"]
    halves = [F.conv(F.substring("digest", 1 + 15 * k, 15), 16, 10).cast("bigint").alias(f"turn{k}") for k in range(2)]
    ordered = named.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "bytes", *halves)
    for attempt in itertools.count():
        rows = stored(_rebuilt(_prefixes(ordered, attempt), attempt), "conversation-prefixes")
        nodes = stored(_nodes(rows), "conversation-nodes")
        if nodes.where("not alike").limit(1).count() == 0:
            return _described(nodes, rows)


def _prefixes(ordered: DataFrame, attempt: int) -> DataFrame:
    """Each turn with its place in its conversation, the bytes so far, and its fingerprint.

    Tasks add up the turns that they hold. A long conversation may lie in several tasks, so what
    it has in earlier ones is added in a second step.
    """
    steps = factors(attempt)
    names = ["task", "conv_id", "place", "total", *SUMS, *TERMS, "bytes", "turn0", "turn1"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, conv, place, total, sums, powers = TaskContext.get().partitionId(), None, 0, 0, [], []
        for batch in batches:
            rows = []
            for c, size, a, b in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                if c != conv:
                    conv, place, total, sums, powers = c, 0, 0, [0] * len(PRIMES), [1] * len(PRIMES)
                terms = [((a << 60) + b) % p * x % p for x, p in zip(powers, PRIMES, strict=True)]
                sums = [(s + t) % p for s, t, p in zip(sums, terms, PRIMES, strict=True)]
                powers = [x * f % p for x, f, p in zip(powers, steps, PRIMES, strict=True)]
                place, total = place + 1, total + size
                rows.append((task, c, place, total, *sums, *terms, size, a, b))
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names)

    local = stored(ordered.mapInArrow(run, ", ".join(f"{c} bigint" for c in names)), "conversation-turns")
    last = F.max(F.struct("conv_id", "place", "total", *SUMS))
    earlier, before = [], None
    for task, first, (conv, *prefix) in local.groupBy("task").agg(F.min("conv_id"), last).orderBy("task").collect():
        if before and before[0] == first:
            powers = [pow(f, before[1], p) for f, p in zip(steps, PRIMES, strict=True)]
            earlier.append((task, *before, *powers))
            if conv == first:
                prefix = chained(before[1:], tuple(prefix), steps)
        before = (conv, *prefix)
    powers = [f"power{k}" for k in range(len(PRIMES))]
    columns = ["task", "conv_id", "place_before", "total_before", *[f"{s}_before" for s in SUMS], *powers]
    found = local.sparkSession.createDataFrame(earlier, ", ".join(f"{c} bigint" for c in columns))
    both = local.join(F.broadcast(found), ["task", "conv_id"], "left").na.fill(1, powers).na.fill(0, columns)
    return both.select(
        "conv_id", "bytes", "turn0", "turn1",
        *[(F.col(c) + F.col(f"{c}_before")).alias(c) for c in ("place", "total")],
        *[((F.col(f"{s}_before") + F.col(s) * F.col(x)) % p).alias(s) for s, x, p in zip(SUMS, powers, PRIMES, strict=True)],
        *[(F.col(t) * F.col(x) % p).alias(t) for t, x, p in zip(TERMS, powers, PRIMES, strict=True)],
    )


def _rebuilt(turns: DataFrame, attempt: int) -> DataFrame:
    """A row for each conversation (``member``) and depth, the start without turns included."""
    columns = ["place", "total", *SUMS, *TERMS, "bytes", "turn0", "turn1"]
    starts = turns.where(F.col("place") <= MOST_REPLACED).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("own"))
    replaced = F.crc32(F.col("conv_id").cast("string")) % (MOST_REPLACED + 1)
    base = F.col("conv_id") - F.pmod("conv_id", F.lit(5))
    heads = starts.select(F.col("conv_id").alias("base"), F.col("own").alias("head"))
    parts = starts.select("conv_id", "own", replaced.cast("int").alias("n"), base.alias("base")).join(heads, "base", "left")
    parts = parts.select(F.col("conv_id").alias("member"), "n", "own", F.slice(F.coalesce("head", F.array()), F.lit(1), F.col("n")).alias("head"))

    up = [((F.col(s) - F.col(t) + p) % p).alias(u) for s, t, u, p in zip(SUMS, TERMS, UP, PRIMES, strict=True)]
    row = ["member", F.col("place").alias("depth"), "total", "bytes", "turn0", "turn1", *SUMS, *up]
    from_head = parts.select("member", F.inline("head")).select(*row)
    root = parts.select("member", *[F.lit(0).cast("bigint").alias(c) for c in columns]).select(*row)

    # The own turns move up by as many places as the head is too short.
    cut = parts.select("member", "n", F.size("head").alias("kept"), F.try_element_at("head", F.greatest(F.size("head"), F.lit(1))).alias("h"),
                       F.try_element_at("own", F.greatest("n", F.lit(1))).alias("o"))
    tail = turns.join(cut, F.col("conv_id") == F.col("member")).where("place > n")
    moved = {"place": F.col("place") - F.col("n") + F.col("kept")}
    head_of = lambda c: F.when(F.col("kept") > 0, F.col(f"h.{c}")).otherwise(0)
    own_of = lambda c: F.when(F.col("n") > 0, F.col(f"o.{c}")).otherwise(0)
    moved["total"] = head_of("total") + F.col("total") - own_of("total")
    for s, t, f, p in zip(SUMS, TERMS, factors(attempt), PRIMES, strict=True):
        back = F.element_at(F.array(*[F.lit(pow(f, -k, p)).cast("bigint") for k in range(MOST_REPLACED + 1)]), F.col("n") - F.col("kept") + 1)
        moved[s] = (head_of(s) + (F.col(s) - own_of(s) + p) % p * back) % p
        moved[t] = F.col(t) * back % p
    from_own = tail.select("member", "bytes", "turn0", "turn1", *[c.alias(name) for name, c in moved.items()]).select(*row)
    return root.union(from_head).union(from_own)


def _nodes(rows: DataFrame) -> DataFrame:
    """Rows of one depth and fingerprint; ``alike`` if they also refer to equal turns after equal starts."""
    same = ["total", "bytes", "turn0", "turn1", *UP]
    alike = [F.min(c) == F.max(c) for c in same]
    return rows.groupBy(*NODE).agg(
        F.min("member").alias("conv_id"), F.count("*").alias("n_convs"), *[F.min(c).alias(c) for c in ("total", "bytes", *UP)],
        reduce(and_, alike).alias("alike"),
    )


def _described(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """Parents, children and sums over subtrees.

    The nodes with one smallest member are a path down from ``top`` bytes, and at most its last
    one has no children. So each member of a node adds the leaf and the bytes of its own path.
    """
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), *[F.col(u).alias(s) for u, s in zip(UP, SUMS, strict=True)])
    nodes = stored(nodes.join(children.agg(F.count("*").alias("n_children")), NODE, "left").na.fill(0, ["n_children"]), "conversation-nodes")
    before = F.col("total") - F.col("bytes")
    paths = nodes.groupBy(F.col("conv_id").alias("member")).agg(
        F.min(before).alias("top"), (F.max("total") - F.min(before)).alias("new"), F.max((F.col("n_children") == 0).cast("bigint")).alias("leaf")
    )
    whole = rows.groupBy("member").agg(F.max("total").alias("all"), F.max("depth").alias("length"))
    members = stored(whole.join(paths, "member", "left").na.fill(0, ["new", "leaf"]), "conversation-members")
    placed = rows.select("member", *NODE).join(members, "member")
    below = placed.groupBy(*NODE).agg(F.sum("leaf").alias("n_leaves"), F.sum(F.col("all") - F.col("new")).alias("repeated"), F.min("top").alias("top"))

    ids = F.array_join(F.array_sort(F.collect_list("member")).cast("array<string>"), ",")
    ends = placed.where("depth = length").groupBy(*NODE, F.floor(F.col("member") / CHUNK).alias("chunk")).agg(ids.alias("ids"))
    ends = ends.repartition(*NODE).sortWithinPartitions(*NODE, "chunk").select(*NODE, "ids")
    ends = ends.mapInArrow(_digests, ", ".join(f"{c} bigint" for c in NODE) + ", ends string")

    parents = nodes.select((F.col("depth") + 1).alias("depth"), *[F.col(s).alias(u) for u, s in zip(UP, SUMS, strict=True)], F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(parents, ["depth", *UP], "left").join(below, NODE).join(ends, NODE, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
            (F.col("repeated") - (F.col("n_convs") - 1) * before - F.col("top")).alias("saved_tokens"),
            F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, whose texts come one after another."""
    names, node, digest = [*NODE, "ends"], None, None

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        types = [*[pa.int64()] * len(NODE), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names)

    for batch in batches:
        done = []
        for *key, ids in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            if key != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        yield batch_of(done)
    if node:
        yield batch_of([(*node, digest.hexdigest())])
