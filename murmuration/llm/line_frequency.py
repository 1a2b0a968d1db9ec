"""Quality rules for documents, with lines that many documents of one host repeat taken out.

Everything is a DataFrame expression: counts over a text are array expressions, so a text
never leaves its row, and only hashed lines are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmuration.llm.tables import stored

SPACES = " \t\n\x0b\f\r"


def let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def one_space(text: Column) -> Column:
    """``text`` with every control from tab to carriage return as a space."""
    for c in SPACES[1:]:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return text


def text_words(text: Column) -> Column:
    """The words of a text: runs of anything but space and the controls tab to carriage return."""
    return F.array_remove(F.split(one_space(text), " "), "")


def repeated_words(words: Column, size: int = 3) -> Column:
    """Number of words that stand in a run of ``size`` words found at least twice in the text."""
    none = F.lit(0).cast("long")

    def total(at: Column) -> Column:
        """Words covered by the runs that start at these rising positions."""
        lengths = F.transform(at, lambda p, k: F.least(F.lit(size), F.coalesce(F.get(at, k + 1) - p, F.lit(size))))
        return F.aggregate(lengths, none, lambda a, x: a + x)

    def by_lookup(runs: Column, twice: Column) -> Column:
        return let(F.array_compact(F.transform(runs, lambda h, i: F.when(F.array_contains(twice, h), i))), lambda at: total(at))

    def by_order(runs: Column) -> Column:
        def positions(ranked: Column) -> Column:
            def same(r: Column, k: Column) -> Column:
                return F.coalesce(r["h"] == F.get(ranked, k)["h"], F.lit(False))

            twice = F.transform(ranked, lambda r, k: F.when(same(r, k - 1) | same(r, k + 1), r["i"]))
            return F.array_sort(F.array_compact(twice))

        ranked = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(let(ranked, lambda r: positions(r)), lambda at: total(at))

    def covered(runs: Column) -> Column:
        repeats = let(
            F.sort_array(runs),
            lambda s: F.array_distinct(F.array_compact(F.transform(s, lambda h, k: F.when(h == F.get(s, k + 1), h)))),
        )
        # Looking up a few repeated runs is quicker than ranking all; many would make it quadratic.
        return let(repeats, lambda twice: F.when(F.size(twice) <= 50, by_lookup(runs, twice)).otherwise(by_order(runs)))

    runs = F.when(
        F.size(words) > size,
        F.transform(F.sequence(F.lit(0), F.size(words) - size), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)])),
    ).otherwise(F.array().cast("array<bigint>"))
    return let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), none).otherwise(covered(r)))


def text_measures(text: Column) -> Column:
    """Struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    In this order: words, code points in words, characters of ``#*$%&|<>``, lines with a word
    that equal an earlier line, and words in three-word runs found at least twice.
    """
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0)
    of_words = let(
        text_words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )
    return let(
        of_words,
        lambda m: F.struct(
            m["n_words"].alias("n_words"),
            m["word_chars"].alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
            m["n_repeat_words"].alias("n_repeat_words"),
        ),
    )


def _line_hash(line: Column) -> Column:
    """Hash of a line in lower case without outer white space; null for a line without words."""
    plain = F.btrim(line, F.lit(SPACES))
    return F.when(F.length(plain) > 0, F.xxhash64(F.lower(plain)))


def frequent_lines(docs: DataFrame, max_documents: int) -> DataFrame:
    """(doc_id, version, lines, chars): for each document, its lines that are above the limit.

    A line is above the limit if more than ``max_documents`` different texts of one host hold
    it. Copies of a text count once; they are left to near-duplicate removal, which keeps one.
    A document can be a copy if two thirds of its lines and of their characters are held by
    more than ``max_documents`` documents: two such documents can have half of all their lines
    in common. Copies are known by the smallest hash of those lines, which few edits change.

    Most lines are rare. A first count takes one hash for each line and host and no document, so
    only the lines that can be above the limit are shuffled together with their documents.
    """
    key = ["doc_id", "version", "host"]
    hashed = F.transform(F.split("text", "\n"), lambda x: F.struct(_line_hash(x).alias("line"), F.length(x).cast("long").alias("chars")))
    at_host = F.xxhash64("host", "line")
    distinct = F.array_distinct(F.transform(F.split("text", "\n"), _line_hash))
    often = docs.select("host", F.explode(distinct).alias("line")).where("line is not null").groupBy(at_host.alias("often")).count()
    often = stored(often.where(F.col("count") > max_documents).select("often"), "frequent-lines")
    lines = stored(
        docs.select(*key, F.filter(hashed, lambda x: x["line"].isNotNull()).alias("all"))
        .select(
            *key,
            F.size("all").alias("all_lines"),
            F.aggregate("all", F.lit(0).cast("long"), lambda n, x: n + x["chars"]).alias("all_chars"),
            F.explode("all").alias("x"),
        )
        .withColumn("line", F.col("x.line"))
        .join(often, at_host == F.col("often"), "left_semi")
        .groupBy(*key, "all_lines", "all_chars", "line")
        .agg(F.sum("x.chars").alias("chars"), F.count("*").alias("n")),
        "frequent-lines",
    )

    def above(held: DataFrame, count: Column) -> DataFrame:
        """The rows of ``held`` whose line has a count above the limit on their host."""
        many = held.groupBy(F.col("host").alias("at"), F.col("line").alias("above")).agg(count.alias("count")).where(F.col("count") > max_documents)
        return held.join(many, F.col("host").eqNullSafe(F.col("at")) & (F.col("line") == F.col("above"))).drop("at", "above", "count")

    copied = (3 * F.sum("n") >= 2 * F.col("all_lines")) & (3 * F.sum("chars") >= 2 * F.col("all_chars"))
    common = (
        above(lines, F.count("*"))
        .groupBy(*key, "all_lines", "all_chars")
        .agg(F.collect_list(F.struct("line", "chars")).alias("x"), F.when(copied, F.min("line")).otherwise(F.col("version")).alias("same"))
        .select(*key, "same", F.inline("x"))
    )
    return (
        above(common, F.count_distinct("same"))
        .groupBy("doc_id", "version")
        .agg(F.collect_list("line").alias("lines"), F.sum("chars").alias("chars"))
    )


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_documents: int = 10,
    min_left_percent: int = 25,
) -> DataFrame:
    """Measures and verdict for every row of ``docs``.

    Returns ``doc_id``, the measures of ``text_measures``, ``base_failed`` (fewer than
    ``min_words`` words, or more than ``max_repeat_percent`` percent of them in repeated
    three-word runs), ``kept``, ``version`` (a hash of the text) and ``removed_lines``, the
    hashes of the lines above the limit. A document is kept if it passes the base rules and at
    least ``min_left_percent`` percent of its characters are left without those lines. A null
    text has no words; null hosts count as one host; rows that repeat an id are told apart by
    their text, and equal rows count once towards a line's frequency.
    """
    named = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(host_col).alias("host")
    ).withColumn("version", F.xxhash64("text"))
    measured = named.select("doc_id", "version", F.length("text").alias("length"), text_measures(F.col("text")).alias("m"))
    above = frequent_lines(named, max_documents).select(
        F.col("doc_id").alias("id"), F.col("version").alias("of"), "lines", F.col("chars").alias("removed")
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    left = 100 * (F.col("length") - F.coalesce("removed", F.lit(0))) >= min_left_percent * F.col("length")
    return (
        measured.join(above, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of")), "left")
        .select("doc_id", "version", "length", "removed", "m.*", "lines")
        .withColumn("base_failed", failed)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & left).alias("kept"),
            "version",
            F.coalesce("lines", F.array().cast("array<bigint>")).alias("removed_lines"),
        )
    )


def without_lines(text: Column, hashes: Column) -> Column:
    """``text`` without the lines whose hash is listed."""
    stays = F.filter(F.split(text, "\n"), lambda x: ~F.coalesce(F.array_contains(hashes, _line_hash(x)), F.lit(False)))
    return F.when(F.size(hashes) > 0, F.array_join(stays, "\n")).otherwise(text)


def keep_good_documents(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) without rejected documents and lines above the limit.

    All columns stay; ``n_chars``, if there, follows the text. Takes the limits of
    ``judge_documents``.
    """
    judged = (
        judge_documents(docs, **limits)
        .where("kept")
        .select(F.struct("doc_id", "version").alias("_judged"), F.col("removed_lines").alias("_lines"))
        .dropDuplicates(["_judged"])
    )
    key = F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("version"))
    joined = docs.join(judged, key.eqNullSafe(F.col("_judged")))
    changed = {"text": without_lines(F.col("text"), F.col("_lines"))}
    result = joined.withColumns(changed).select(*docs.columns)
    return result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else result
