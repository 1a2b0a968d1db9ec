"""Link documents whose sets of word n-grams have a high Jaccard similarity.

Prefix filtering: with every set ordered by one rule, rare n-grams first, two similar sets
share one of their first n-grams. A first pass sends packed hashes of those prefixes alone and
marks what was met twice, so only n-grams that several texts hold are shuffled as rows. (The
marks are a fixed number of bits: unlike n-grams may share one, which costs a row and changes
no result.) What meets there is
thinned out by the sizes of the sets, by the places of the shared n-gram and by how the rest
of both sets is spread over 128 parts of the hash range; each pair left is compared once, on
the texts themselves.

The result is the connected groups, so groups of copies aren't paired all with all. Equal
sets count as one node. Each shared n-gram first links the nodes that hold it to one of them,
its hub; where that leaves several groups, other hubs are tried. Only n-grams whose nodes are
then still in several groups are paired in full, between groups, and the known similarities to
the hub rule out many of those pairs: the Jaccard distance obeys the triangle inequality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmuration.llm.components import connected_components
from murmuration.llm.tables import stored
from murmuration.llm.words import mix, shingle_sets, word_blocks

SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS
"""Counters for n-gram frequencies; an n-gram's counter is the low bits of its hash."""
PARTS, PER_PART = 128, 4
"""Parts of the hash range that a set is counted in; larger sets also have a finer count, with so many hashes a part."""
COUNTER_SUMS = 16
"""Tasks that add up the counters of all others."""
MARK_BITS, KEY_BITS = 27, 40
"""The marks for n-grams that several texts hold (16 MB), and the bits of an n-gram's hash that are compared for them."""
FLUSH, RANGE = 1 << 20, 1 << 21
"""Hashes that a task gathers before it sends them off, and that one range of hashes should hold in all."""
TEXT_SLOTS = 1 << 22
"""Classes of ids that are broadcast at most, to leave out texts before a shuffle."""
LOOK_BACK = 8
"""Earlier n-grams of a node that tell whether two nodes have met before."""
TURNS, HUBS = 1, 8
"""How often, and with how many nodes each time, the nodes of large groups are tried before all others."""


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 75
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Words are taken in lower case (A-Z). A document's set is its distinct runs of ``size``
    words; a shorter document has its whole sequence as one. Documents link if the
    intersection of their sets is at least ``percent`` percent of the union. ``component_id``
    is the smallest id that links reach, the document's own included. Documents without words
    have an empty set and no links. Rows that repeat an id are one node: what either is linked
    to belongs together. A null id has no group (null ``component_id``) but still links others.
    """
    named = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    counted = stored(named.mapInArrow(_sets_and_counts(size), "doc_id bigint, n bigint, node bigint, parts binary, fine binary, counters binary"), "ngram-sets")
    sets = counted.where("counters is null").select("doc_id", "n", "node", "parts", "fine")
    nodes = stored(
        sets.where("n > 0").groupBy("node").agg(
            F.first("n").alias("n"), F.first("parts").alias("parts"), F.first("fine").alias("fine"), F.min("doc_id").alias("doc_id")
        ),
        "ngram-nodes",
    )
    ranks = _slot_ranks(counted)

    marks = _met_twice(named, sets, size, percent, ranks)
    grams = stored(named.select("text").mapInArrow(_prefixes(size, percent, ranks, marks), "gram bigint, node bigint, n int, place int"), "ngram-marked")
    shared = grams.groupBy(F.col("gram").alias("of")).agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last")
    held = stored(
        grams.join(shared, F.col("gram") == F.col("of")).select("gram", "node", "n", "place", "hub").distinct(), "ngram-prefixes"
    )
    spokes = held.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    known = stored(_compare(spokes, nodes, named, size, percent), "ngram-links")
    groups = connected_components(known.where("linked").select("a", "b"))

    left = _open_entries(_measured(held, known), groups)
    for turn in range(TURNS):
        tried = stored(_compare(_other_hubs(left, known, turn, percent), nodes, named, size, percent), "ngram-links")
        known = known.union(tried)
        groups = connected_components(groups.union(tried.where("linked").select("a", "b")).toDF("a", "b"))
        left = _open_entries(left, groups)
    last = _compare(_between_groups(left, known, nodes, percent), nodes, named, size, percent)

    # From nodes to documents: texts under one id belong together, and a group has its smallest id.
    texts = sets.where("n > 0 and doc_id is not null").select("doc_id", "node")
    repeated = texts.groupBy("doc_id").agg(F.min("node").alias("one"), F.max("node").alias("other")).where("one != other")
    together = texts.join(repeated, "doc_id").where("node != one").select("node", "one")
    groups = connected_components(groups.union(last.where("linked").select("a", "b")).union(together).toDF("a", "b"))
    placed = nodes.where("doc_id is not null").select("node", "doc_id").join(groups, "node", "left")
    placed = placed.select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    member = texts.join(placed.join(smallest, "component").select("node", "component_id"), "node")
    member = member.groupBy(F.col("doc_id").alias("of")).agg(F.min("component_id").alias("component_id"))
    return sets.join(member, F.col("doc_id") == F.col("of"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """One hash for each set of hashes: equal sets, and only they, have equal ones."""
    return np.array([int(np.bitwise_xor.reduce(mix(s))) ^ int(mix(s * np.uint64(3)).sum(dtype=np.uint64)) if len(s) else 0 for s in sets], np.uint64)


def _sets_and_counts(size: int):
    """For each document its set's size, hash and spread; at the end, one row with the task's counters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, dtype=np.int64)
        names = ["doc_id", "n", "node", "parts", "fine", "counters"]
        for batch in batches:
            n, nodes, parts, fine = [], [], [], []
            for block in word_blocks(batch.column(1), lower=True):
                sets = list(shingle_sets(block, size))
                lengths = np.array([len(s) for s in sets])
                every = np.concatenate(sets)
                total += np.bincount((every & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
                at = np.repeat(np.arange(len(sets)), lengths) * PARTS + (every >> np.uint64(57)).astype(np.int64)
                spread = np.minimum(np.bincount(at, minlength=len(sets) * PARTS), 255).astype(np.uint8).tobytes()
                n.append(lengths)
                nodes.append(_set_ids(sets))
                parts += [spread[i : i + PARTS] for i in range(0, len(spread), PARTS)]
                fine += [_fine_spread(s) if len(s) > PARTS * PER_PART else None for s in sets]
            if n:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.concatenate(n), pa.int64()), pa.array(np.concatenate(nodes).view(np.int64)), pa.array(parts, pa.binary()), pa.array(fine, pa.binary()), pa.nulls(len(batch), pa.binary())],
                    names,
                )
        none = [pa.nulls(1, t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())]
        yield pa.RecordBatch.from_arrays([*none, pa.array([total.tobytes()], pa.binary())], names)

    return run


def _fine_spread(hashes: np.ndarray) -> bytes:
    """How many hashes lie in each part of the hash range, with at most ``PER_PART`` a part on average."""
    bits = (len(hashes) // PER_PART).bit_length()
    return np.minimum(np.bincount((hashes >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8).tobytes()


def _slot_ranks(counted: DataFrame) -> np.ndarray:
    """Rank of each counter from rare to frequent; one task adds up ``COUNTER_SUMS`` sums at most, and the driver gets the total."""
    sums = counted.where("counters is not null").select("counters").coalesce(COUNTER_SUMS).mapInArrow(_sum_counters, "counters binary")
    total = np.frombuffer(sums.repartition(1).mapInArrow(_sum_counters, "counters binary").collect()[0].counters, dtype=np.int64)
    ranks = np.empty(SLOTS, dtype=np.uint32)
    ranks[np.argsort(total, kind="stable")] = np.arange(SLOTS, dtype=np.uint32)
    return ranks


def _sum_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SLOTS, dtype=np.int64)
    for batch in batches:
        for row in batch.column(0):
            total += np.frombuffer(row.as_buffer(), dtype=np.int64)
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counters"])


def _prefix_blocks(column: pa.Array, size: int, percent: int, ranks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The rare-first n-grams of each text that a similar text must share one of.

    For each block of texts: all their n-grams, and for each text its node, the size of its
    set and how many of the n-grams are its own. An n-gram's number has its counter's rank on
    top, so that the order of the numbers is the order of the sets. The top bit is free, which
    keeps that order in signed columns.
    """
    for block in word_blocks(column, lower=True):
        sets = [s for s in shingle_sets(block, size) if len(s)]
        if not sets:
            continue
        lengths = np.array([len(s) for s in sets])
        take = lengths - (percent * lengths + 99) // 100 + 1
        every = np.concatenate(sets)
        ranked = ranks[(every & np.uint64(SLOTS - 1)).astype(np.int64)].astype(np.uint64)
        numbers = (ranked << np.uint64(63 - SLOT_BITS)) | (every >> np.uint64(SLOT_BITS + 1))
        ends = np.cumsum(lengths)
        found = [np.sort(numbers[b - n : b])[:k] for b, n, k in zip(ends.tolist(), lengths.tolist(), take.tolist(), strict=True)]
        yield np.concatenate(found), _set_ids(sets), lengths, take


def _keys(grams: np.ndarray) -> np.ndarray:
    return mix(grams) >> np.uint64(64 - KEY_BITS)


def _met_twice(docs: DataFrame, sets: DataFrame, size: int, percent: int, ranks: np.ndarray) -> list[bytes]:
    """A bit for each value of the top ``MARK_BITS`` of a key: whether a key there was met twice.

    The bits stay compressed, one piece for each range of keys, until a task reads them with
    ``_all_marks``: few are set, so the driver holds a fraction of their full size.

    Keys travel as packed bytes, one row for each task and range of keys. The number of ranges
    follows the input, so a range fits in memory; a task sends no key more than twice, however
    many of its texts hold it.
    """
    total = sets.agg(F.sum("n")).first()[0] or 0
    bits = min(max(5, (total * (100 - percent) // 100 // RANGE).bit_length()), MARK_BITS - 3)

    def packed(found: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(found)
        keys.sort()
        kept = np.ones(len(keys), dtype=bool)
        kept[2:] = keys[2:] != keys[:-2]
        keys = keys[kept]
        cuts = np.searchsorted(keys, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(KEY_BITS - bits))
        filled = np.flatnonzero(np.diff(cuts))
        data = keys.view(np.uint8).reshape(-1, 8)[:, : KEY_BITS // 8]
        return pa.RecordBatch.from_arrays(
            [pa.array(filled, pa.int64()), pa.array([data[cuts[i] : cuts[i + 1]].tobytes() for i in filled], pa.binary())], ["range", "keys"]
        )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, waiting = [], 0
        for batch in batches:
            for grams, *_ in _prefix_blocks(batch.column(0), size, percent, ranks):
                found.append(_keys(grams))
                waiting += len(grams)
                if waiting >= FLUSH:
                    yield packed(found)
                    found, waiting = [], 0
        if found:
            yield packed(found)

    def mark(group: pa.Table) -> pa.Table:
        data = np.frombuffer(b"".join(group.column("keys").to_pylist()), dtype=np.uint8).reshape(-1, KEY_BITS // 8)
        wide = np.zeros((len(data), 8), dtype=np.uint8)
        wide[:, : KEY_BITS // 8] = data
        keys = wide.view(np.uint64).ravel()
        keys.sort()
        twice = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(KEY_BITS - MARK_BITS)
        flags = np.zeros(1 << (MARK_BITS - bits), dtype=bool)
        flags[(twice & np.uint64(len(flags) - 1)).astype(np.int64)] = True
        return pa.table({"range": group.column("range")[:1], "marks": pa.array([pa.compress(np.packbits(flags, bitorder="little"), codec="zstd", asbytes=True)], pa.binary())})

    ranges = docs.select("text").mapInArrow(send, "range bigint, keys binary").groupBy("range").applyInArrow(mark, "range bigint, marks binary")
    found = {row.range: bytes(row.marks) for row in ranges.collect()}
    return [found.get(i, b"") for i in range(1 << bits)]


def _all_marks(pieces: list[bytes]) -> np.ndarray:
    """The marks of all ranges, eight to a byte; an empty piece has none set."""
    size = (1 << (MARK_BITS - 3)) // len(pieces)
    return np.frombuffer(b"".join(pa.decompress(p, size, codec="zstd", asbytes=True) if p else bytes(size) for p in pieces), dtype=np.uint8)


def _prefixes(size: int, percent: int, ranks: np.ndarray, pieces: list[bytes]):
    """The marked n-grams of each prefix with their places in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = _all_marks(pieces)
        for batch in batches:
            for grams, nodes, lengths, take in _prefix_blocks(batch.column(0), size, percent, ranks):
                at = (_keys(grams) >> np.uint64(KEY_BITS - MARK_BITS)).astype(np.int64)
                kept = (marks[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
                places = np.arange(take.sum()) - np.repeat(np.cumsum(take) - take, take)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(grams[kept].view(np.int64)),
                        pa.array(np.repeat(nodes, take)[kept].view(np.int64)),
                        pa.array(np.repeat(lengths, take)[kept].astype(np.int32)),
                        pa.array(places[kept].astype(np.int32)),
                    ],
                    ["gram", "node", "n", "place"],
                )

    return run


def _compare(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b, least, most, linked) for each pair of nodes: bounds of their similarity.

    Both bounds are the similarity itself where the texts had to be compared.
    """
    a, b = (nodes.select(*[F.col(c).alias(f"{c}_{x}") for c in nodes.columns]) for x in "ab")
    bounded = stored(
        pairs.join(a, F.col("a") == F.col("node_a")).join(b, F.col("b") == F.col("node_b"))
        .select("a", "b", "n_a", "n_b", "parts_a", "parts_b", "fine_a", "fine_b", "doc_id_a", "doc_id_b")
        .mapInArrow(_upper_bounds(percent), "a bigint, b bigint, doc_id_a bigint, doc_id_b bigint, most double"),
        "ngram-bounds",
    )
    close = bounded.where(F.col("most") >= percent / 100 - 1e-9)
    ends = [F.struct(F.col(x).alias("node"), F.col(f"doc_id_{x}").alias("doc_id")) for x in "ab"]
    wanted = close.select(F.explode(F.array(*ends)).alias("end")).select("end.*").distinct()
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(TEXT_SLOTS))
    some = docs.withColumn("slot", slot).join(F.broadcast(wanted.select(slot.alias("slot")).distinct()), "slot", "left_semi")
    named = some.select("text").mapInArrow(_with_nodes(size), "node bigint, text string")
    texts = stored(named.join(wanted.select("node"), "node", "left_semi").dropDuplicates(["node"]), "ngram-texts")
    exact = (
        close.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_similarities(size, percent), "a bigint, b bigint, least double, most double, linked boolean")
    )
    far = bounded.where(F.col("most") < percent / 100 - 1e-9)
    return exact.union(far.select("a", "b", F.lit(0.0), "most", F.lit(False)))


def _most_similar(batch: pa.RecordBatch) -> np.ndarray:
    """The most similar that two sets can be, from their sizes and their spread over the hash range."""
    n_a, n_b = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
    a, b = (_bytes_of(batch.column(c)) for c in ("parts_a", "parts_b"))
    apart = (np.maximum(a, b) - np.minimum(a, b)).sum(axis=1, dtype=np.int64)
    both = (n_a + n_b - np.maximum(apart, np.abs(n_a - n_b))) / 2
    return both / (n_a + n_b - both)


def _bytes_of(column: pa.Array) -> np.ndarray:
    """A column of ``PARTS`` bytes a row as a matrix, without copying it."""
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8) if len(column) else np.zeros(0, dtype=np.uint8)
    return data[column.offset * PARTS : (column.offset + len(column)) * PARTS].reshape(-1, PARTS)


def _fine_bound(n_a: int, n_b: int, a: bytes, b: bytes) -> float:
    """As ``_most_similar``, from the finer counts of two large sets; the finer one is added up to the other's parts."""
    x, y = (np.frombuffer(v, dtype=np.uint8).astype(np.int64) for v in (a, b))
    parts = min(len(x), len(y))
    apart = np.abs(x.reshape(parts, -1).sum(axis=1) - y.reshape(parts, -1).sum(axis=1)).sum()
    both = (n_a + n_b - max(int(apart), abs(n_a - n_b))) / 2
    return both / (n_a + n_b - both)


def _upper_bounds(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            most = _most_similar(batch)
            n_a, n_b, fine_a, fine_b = (batch.column(c) for c in ("n_a", "n_b", "fine_a", "fine_b"))
            large = fine_a.is_valid().to_numpy(zero_copy_only=False) & fine_b.is_valid().to_numpy(zero_copy_only=False)
            for i in np.flatnonzero(large & (most >= percent / 100 - 1e-9)).tolist():
                most[i] = min(most[i], _fine_bound(n_a[i].as_py(), n_b[i].as_py(), fine_a[i].as_py(), fine_b[i].as_py()))
            names = ["a", "b", "doc_id_a", "doc_id_b"]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], pa.array(most)], [*names, "most"])

    return run


def _only_close(percent: int):
    """The pairs that may link; each once a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = _most_similar(batch) >= percent / 100 - 1e-9
            pairs = np.stack([batch.column(c).to_numpy()[close] for c in ("node_a", "node_b")])
            pairs = np.unique(np.sort(pairs, axis=0), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[1]), pa.array(pairs[0])], ["a", "b"])

    return run


def _with_nodes(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = [_set_ids(list(shingle_sets(block, size))) for block in word_blocks(batch.column(0), lower=True)]
            if nodes:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(nodes).view(np.int64)), batch.column(0)], ["node", "text"])

    return run


def _similarities(size: int, percent: int):
    def sets_of(column: pa.Array) -> Iterator[np.ndarray]:
        for block in word_blocks(column, lower=True):
            yield from shingle_sets(block, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar, linked = [], []
            for x, y in zip(sets_of(batch.column(2)), sets_of(batch.column(3)), strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                union = len(x) + len(y) - both
                similar.append(both / max(union, 1))
                linked.append(both > 0 and 100 * both >= percent * union)
            value = pa.array(similar, pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), value, value, pa.array(linked, pa.bool_())], ["a", "b", "least", "most", "linked"])

    return run


def _measured(held: DataFrame, known: DataFrame) -> DataFrame:
    """The prefix n-grams that more than two nodes hold, with each node's similarity to the n-gram's hub.

    Two nodes of one n-gram have been compared already, as one of them is its hub. Of n-grams
    that the same nodes hold, as those of a common passage are, the first stands for all.
    """
    measured = known.select(F.col("a").alias("node"), F.col("b").alias("hub"), "least", "most")
    at_hub = F.col("node") == F.col("hub")
    many = (
        held.groupBy("gram").agg(F.count("*").alias("k"), F.bit_xor(F.xxhash64("node")).alias("nodes")).where("k > 2")
        .groupBy("k", "nodes").agg(F.min("gram").alias("gram")).select("gram")
    )
    return held.join(many, "gram").join(measured, ["node", "hub"], "left").select(
        "gram", "node", "n", "place",
        F.when(at_hub, 1.0).otherwise(F.coalesce("least", F.lit(0.0))).alias("least"),
        F.when(at_hub, 1.0).otherwise(F.coalesce("most", F.lit(1.0))).alias("most"),
    )


def _open_entries(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """The entries of n-grams whose nodes are still in several groups; ``part`` is a node's group."""
    placed = entries.drop("part").join(groups.select("node", "component"), "node", "left")
    placed = placed.withColumn("part", F.coalesce("component", "node")).drop("component")
    several = placed.groupBy("gram").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p != q").select("gram")
    return stored(placed.join(several, "gram"), "ngram-open")


def _other_hubs(left: DataFrame, known: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs (a, b) of each node with a node of another group, picked anew for every n-gram.

    A node that is too far from one member of a large group is mostly close to another.
    """
    order = F.xxhash64("node", F.pmod("gram", F.lit(HUBS)), F.lit(turn))
    hubs = left.groupBy("gram").agg(F.max_by("node", order).alias("hub"), F.max_by("part", order).alias("hub_part"), F.max_by("n", order).alias("hub_n"))
    return (
        left.join(hubs, "gram")
        .where((F.col("part") != F.col("hub_part")) & (100 * F.least("n", "hub_n") >= percent * F.greatest("n", "hub_n")))
        .select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b"))
        .distinct()
        .join(known.select("a", "b"), ["a", "b"], "left_anti")
    )


def _between_groups(left: DataFrame, known: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of nodes in different groups that share a prefix n-gram and could still link.

    The filters work where the two nodes meet, so only pairs that pass them are shuffled. Two
    nodes that have both held one of their last few n-grams met there; only the first meeting
    in such a run counts, as its filters are the weakest.
    """
    spread = nodes.select("node", "parts")
    earlier = Window.partitionBy("node").orderBy("place").rowsBetween(-LOOK_BACK, -1)
    left = stored(left.join(spread, "node").withColumn("before", F.collect_list("gram").over(earlier)), "ngram-open")
    a, b = (left.select("gram", *[F.col(c).alias(f"{c}_{x}") for c in left.columns if c != "gram"]) for x in "ab")
    return (
        a.join(b, "gram")
        .where((F.col("part_a") < F.col("part_b")) & _may_link(percent) & ~F.arrays_overlap("before_a", "before_b"))
        .select("node_a", "node_b", "n_a", "n_b", "parts_a", "parts_b")
        .mapInArrow(_only_close(percent), "a bigint, b bigint")
        .distinct()
        .join(known.select("a", "b"), ["a", "b"], "left_anti")
    )


def _may_link(percent: int) -> Column:
    """Length filter, positional filter, and the triangle inequality through the n-gram's hub."""
    n_a, n_b = F.col("n_a"), F.col("n_b")
    sizes = 100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)
    most_common = F.least(n_a - F.col("place_a"), n_b - F.col("place_b"))
    places = (100 + percent) * most_common >= percent * (n_a + n_b)
    gap = 1 - percent / 100 + 1e-9
    near = (F.col("least_a") - F.col("most_b") <= gap) & (F.col("least_b") - F.col("most_a") <= gap)
    return sizes & places & near
