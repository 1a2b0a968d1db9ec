"""Delete from each document the blocks of lines that an earlier document has.

Documents that overlap are found through hashes of shared rare lines: each line of a later
document, and each two lines in a row, meet the first document that holds them, so a line in very
many documents makes one pair for each of them. Two lines in a row lead to the document that a
passage comes from where still earlier ones have single lines of it. Every pair is aligned as a patience diff does, by the longest run of
shared lines in the same order on both sides, and the blocks it aligns are deleted.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINES = "doc_id bigint, version bigint, place int, at int, words int, next_at int, next_words int, line binary"
CUTS = "doc_id bigint, version bigint, places array<int>, earlier array<bigint>"
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
"""Letters of scripts that put no space between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese."""


def repeated_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 5) -> DataFrame:
    """(doc_id, version, places, earlier): the lines to delete from each later document.

    ``places`` counts lines from 0; ``earlier`` lists the documents that have the lines. A
    block is a run of lines that follow each other on both sides, blank lines aside; those between
    its lines go with it. It counts if it has at least ``min_words`` words in all; shorter ones
    are shared by chance. Two letters of a script without spaces count as a word. The
    smaller id is the earlier document. Rows that repeat an id are ordered by ``version``, the
    hash of their text; equal rows are one document, and null ids come first. Empty texts have
    no lines.
    """
    named = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).select("doc_id", F.xxhash64("text").alias("version"), "text")
    lines = named.mapInArrow(_hashed_lines, LINES)
    owner = F.struct("doc_id", "version", "place")
    first = lines.groupBy(F.col("line").alias("of")).agg(F.min(owner).alias("first"), F.count("*").alias("n")).where("n > 1")
    shared = (
        lines.join(first, F.col("line") == F.col("of"))
        .where(~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("version") == F.col("first.version"))))
        .groupBy("doc_id", "version")
        .agg(
            F.collect_set(
                F.struct(
                    "place", "at", "words", "next_at", "next_words", F.col("first.place").alias("first_place"),
                    F.col("first.doc_id").alias("first_id"), F.col("first.version").alias("first_version"),
                )
            ).alias("shared")
        )
    )
    return shared.mapInArrow(_aligned(min_words), CUTS).where(F.size("places") > 0)


def delete_repeated_blocks(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """``docs`` (doc_id, text, ...) with the blocks of ``repeated_blocks`` deleted.

    Adds ``deleted_lines`` and ``repeats_of``, the earlier documents, both empty where nothing
    was deleted. ``n_chars``, if there, follows the text. A null text stays null.
    """
    cuts = repeated_blocks(docs, min_words=min_words).select(F.struct("doc_id", "version").alias("_key"), "places", "earlier")
    key = F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("version"))
    stays = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains(F.col("_places"), i))
    joined = docs.join(cuts.withColumnRenamed("places", "_places").withColumnRenamed("earlier", "_earlier"), key.eqNullSafe(F.col("_key")), "left")
    changed = {"text": F.when(F.col("_places").isNotNull(), F.array_join(stays, "\n")).otherwise(F.col("text"))}
    result = joined.withColumns(changed).select(
        *docs.columns,
        F.coalesce("_places", F.array().cast("array<int>")).alias("deleted_lines"),
        F.coalesce("_earlier", F.array().cast("array<bigint>")).alias("repeats_of"),
    )
    return result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else result


def count_words(line: str) -> int:
    """Words of a line; two letters of a script without spaces are one."""
    words = len(line.split())
    return words if line.isascii() else max(words, (len(_UNSPACED.findall(line)) + 1) // 2)


def _hashed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line with a word and every two in a row, hashed with how often they stood in the text before.

    ``place`` counts these lines, ``at`` all lines. ``next_at`` is null for a single line.
    So a line that a text repeats is as many different lines, each unique in its document.
    """
    for batch in batches:
        rows: list[tuple] = []
        for doc, version, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            seen: Counter[str] = Counter()

            def digest(plain: str, seen: Counter[str] = seen) -> bytes:
                seen[plain] += 1
                return hashlib.blake2b(f"{seen[plain]}\n{plain}".encode(errors="surrogatepass"), digest_size=16).digest()

            lines = [(at, words, line.strip()) for at, line in enumerate(text.split("\n")) if (words := count_words(line))]
            rows += [(doc, version, place, at, words, None, None, digest(line)) for place, (at, words, line) in enumerate(lines)]
            rows += [
                (doc, version, place, at, words, next_at, next_words, digest(f"{line}\n{after}"))
                for place, ((at, words, line), (next_at, next_words, after)) in enumerate(pairwise(lines))
            ]
            if len(rows) > 50_000:
                yield _batch(rows, LINES)
                rows = []
        if rows:
            yield _batch(rows, LINES)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<bigint>": pa.list_(pa.int64())}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)], [n for n, _ in fields])


def _aligned(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, version, shared in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                by_document = defaultdict(set)
                at = {}
                for x in shared:
                    place, first = x["place"], x["first_place"]
                    lines = by_document[x["first_id"], x["first_version"]]
                    lines.add((place, first, x["words"]))
                    at[place] = x["at"]
                    if x["next_at"] is not None:
                        lines.add((place + 1, first + 1, x["next_words"]))
                        at[place + 1] = x["next_at"]
                cut: set[int] = set()
                earlier = set()
                short = []
                for (other, _), lines in by_document.items():
                    for block in aligned(lines):
                        if sum(x[2] for x in block) >= min_words:
                            cut.update(x[0] for x in block)
                            earlier.add(other)
                        elif len(block) > 2:
                            short.append((other, [x[0] for x in block]))
                # A short block whose ends go with longer ones is the middle of a longer passage.
                for other, block in short:
                    if block[0] in cut and block[-1] in cut and not cut.issuperset(block):
                        cut.update(block)
                        earlier.add(other)
                places = {at[p] for p in cut}
                places.update(i for p in cut if p + 1 in cut for i in range(at[p], at[p + 1]))
                rows.append((doc, version, sorted(places), sorted(earlier, key=lambda x: (x is not None, x))))
            yield _batch(rows, CUTS)

    return run


def aligned_blocks(lines: list[tuple[int, int, int]], min_words: int) -> list[int]:
    """The places, in the later text, of the aligned blocks with at least ``min_words`` words."""
    return [x[0] for block in aligned(lines) if sum(x[2] for x in block) >= min_words for x in block]


def aligned(lines: Iterable[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """The blocks that a patience diff aligns.

    ``lines`` has (place, place in the earlier text, words) of each shared line. Where a line
    has several places on a side, the alignment uses one.
    """
    # From the last earlier place to the first, a line can't follow itself.
    lines = sorted(lines, key=lambda x: (x[0], -x[1]))
    # Longest rising sequence of earlier places: piles[k] ends the best sequence of length k + 1.
    piles: list[int] = []
    tops: list[int] = []
    before: list[int] = []
    for i, (_, place, _) in enumerate(lines):
        k = bisect_left(piles, place)
        before.append(tops[k - 1] if k else -1)
        piles[k : k + 1], tops[k : k + 1] = [place], [i]
    chain = []
    i = tops[-1] if tops else -1
    while i >= 0:
        chain.append(lines[i])
        i = before[i]
    block: list[tuple[int, int, int]] = []
    for line in reversed(chain):
        if block and (line[0] != block[-1][0] + 1 or line[1] != block[-1][1] + 1):
            yield block
            block = []
        block.append(line)
    if block:
        yield block
