"""Near-duplicate groups and repeated lines, against brute force and on odd rows."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from murmuration.llm import components, ngram_join
from murmuration.llm.components import connected_components
from murmuration.llm.line_dedup import aligned_blocks, delete_repeated_blocks
from murmuration.llm.ngram_join import duplicate_groups

DOCS = "doc_id bigint, text string"


def brute_groups(rows):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def edited_copies(rng):
    """Texts made up for the test: groups whose members differ in some words, some of them at the limit."""
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for _ in range(6):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(30, 90))]
        for _ in range(12):
            words = list(base)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(words)))
    return rows


def test_groups_equal_brute_force(spark):
    odd = [None, "", " \n ", "One two", "one TWO", "one two three", "É a b c d", "é a b c d"]
    rows = edited_copies(random.Random(3))
    rows += [(len(rows) + i, t) for i, t in enumerate(odd)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == brute_groups(rows)


def test_groups_of_repeated_rows_null_ids_and_clashing_columns(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (3, None)]
    docs = spark.createDataFrame(rows, DOCS).withColumns({"n": F.lit(1), "node": F.lit("x"), "component": F.lit(0)})
    found = sorted(tuple(r) for r in duplicate_groups(docs).na.fill(-1).collect())
    assert found == [(-1, 2, -1), (1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3)]
    assert duplicate_groups(docs.limit(0)).count() == 0


def test_groups_of_long_texts_equal_brute_force(spark):
    """Texts made up for the test: long ones, whose copies differ in up to one word of 25 or lack their end."""
    rng = random.Random(5)
    rows = []
    for length in (500, 900, 2100):
        base = [f"w{rng.randrange(5000)}" for _ in range(length)]
        for k in range(8):
            words = [f"w{rng.randrange(5000)}" if rng.random() < k / 200 else w for w in base]
            rows.append((len(rows), " ".join(words[: length - rng.randrange(length // 4)])))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == brute_groups(rows)


def test_different_texts_under_one_id_join_their_groups(spark):
    rows = [(5, "a b c d e f"), (5, "k l m n o p"), (5, "u v w x y z"), (6, "a b c d e f"), (7, "k l m n o p"), (8, "u v w x y z"), (9, "q")]
    found = {r.doc_id: r.component_id for r in duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {5: 5, 6: 5, 7: 5, 8: 5, 9: 9}


def test_no_documents_have_no_groups(spark):
    assert duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (205, 201), (201, 203)]
    found = dict(tuple(r) for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint").repartition(7)).collect())
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), **dict.fromkeys((201, 203, 205), 201)}


def test_components_of_more_links_than_a_task_takes(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS", 10)
    monkeypatch.setattr(components, "_shortened", lambda links: links.repartition(7).mapInArrow(components._local_stars(10), "hi bigint, lo bigint"))
    edges = [(i + 1, i) for i in range(60)] + [(100, 100 + i) for i in range(50)] + [(300 + i, 399) for i in range(30)]
    found = dict(tuple(r) for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert found == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 150), 100), **dict.fromkeys([*range(300, 330), 399], 300)}


def test_few_links_need_few_jobs(spark):
    edges = spark.range(400).selectExpr("id AS a", "id + 1 AS b").repartition(50)
    spark.sparkContext.setJobGroup("few links", "few links")
    try:
        assert {r.component for r in connected_components(edges).collect()} == {0}
    finally:
        spark.sparkContext._jsc.clearJobGroup()
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("few links")) <= 8


def test_alignment_keeps_order_and_needs_a_long_line():
    assert aligned_blocks([(0, 5, 9), (1, 6, 2), (2, 1, 9), (4, 8, 3)], 5) == [0, 1]
    assert aligned_blocks([], 5) == []


def test_repeated_blocks_go_from_the_later_document(spark):
    block = "a line that two documents have in common\nOh.\nand another of these lines"
    rows = [(1, f"first text here\n{block}"), (2, f"{block}\nsecond text stays here"), (3, "Oh.\nnothing else is shared by this"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("places", F.lit("clash"))
    found = {r.doc_id: r for r in delete_repeated_blocks(docs).collect()}
    assert found[2].text == "second text stays here" and found[2].repeats_of == [1] and found[2].deleted_lines == [0, 1, 2]
    assert all(found[i].text == t and not found[i].repeats_of for i, t in rows if i != 2)
    assert found[2].places == "clash"
    assert delete_repeated_blocks(docs.limit(0)).count() == 0


def test_passages_of_short_lines_blank_lines_and_unspaced_scripts_go(spark):
    passages = ["\n".join(f"verse {i}" for i in range(20)), "one two\n\nthree four\n \nfive six", "春眠不覚暁処処聞啼鳥"]
    rows = [(10 * k + i, f"text {k} {i}\n{p}\nend {k} {i}") for k, p in enumerate(passages) for i in range(2)]
    found = {r.doc_id: r.text for r in delete_repeated_blocks(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {i: f"text {i // 10} 1\nend {i // 10} 1" if i % 10 else t for i, t in rows}


def test_a_passage_goes_whole_if_older_documents_have_lines_of_it(spark):
    passage = ["the first line of a passage", "Oh.", "its third line has words too", "Yes.", "No.", "Well.", "and this is how it ends"]
    older = ["Well.\nsome other text\nOh.\nNo.", "more of other text\nYes.\nNo.\nWell."]
    rows = [*enumerate(older), (2, "\n".join(["before", *passage])), (3, "\n".join([*passage, "after"]))]
    found = {r.doc_id: r.text for r in delete_repeated_blocks(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == dict(rows) | {3: "after"}


def test_a_repeated_row_loses_nothing_to_itself(spark):
    docs = spark.createDataFrame([(1, "the same line of words twice\nthe same line of words twice")] * 2 + [(None, "another text with enough words")], DOCS)
    assert not [r for r in delete_repeated_blocks(docs).collect() if r.repeats_of]


def test_marks_of_shared_ngrams_stay_small_in_the_driver(spark):
    rows = [(i, " ".join(f"w{i % 5}x{k}" for k in range(100))) for i in range(10)]
    sets = spark.createDataFrame([(96,)] * 10, "n bigint")
    ranks = np.arange(ngram_join.SLOTS, dtype=np.uint32)
    pieces = ngram_join._met_twice(spark.createDataFrame(rows, DOCS), sets, 5, 75, ranks)
    assert sum(len(p) for p in pieces) < 100_000
    marks = ngram_join._all_marks(pieces)
    assert 8 * len(marks) == 1 << ngram_join.MARK_BITS
    assert np.unpackbits(marks).sum() == 5 * 25
