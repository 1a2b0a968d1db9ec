"""Word, hashtag and character-pair expressions over text columns.

Word rule used across the feed and log jobs: trailing spaces are removed, then the text is
split at every single space (U+0020). Doubled or leading spaces give empty words, an empty
text gives one empty word and an all-space text gives none; tabs and newlines do not split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of hash buckets of the character-pair features.
FEATURE_BUCKETS = 1000


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str) -> Column:
    """Array of the space-separated words of ``text`` (null for null text)."""
    t = _as_col(text)
    trimmed = F.rtrim(t)
    return (
        F.when((t != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def positioned_words(text: Column | str) -> Column:
    """Array of ``struct(pos, word)``, ``pos`` being the 1-based position of the word."""
    return F.transform(words(text), lambda w, i: F.struct((i + 1).alias("pos"), w.alias("word")))


def hashtag_occurrences(text: Column | str, prefix: str = "#") -> Column:
    """Array of ``struct(pos, tag)`` for every word that starts with ``prefix``, kept exactly."""
    tagged = F.filter(positioned_words(text), lambda x: x["word"].startswith(prefix))
    return F.transform(tagged, lambda x: F.struct(x["pos"].alias("pos"), x["word"].alias("tag")))


def code_points(text: Column | str) -> Column:
    """The characters of ``text`` as Unicode code points (a surrogate pair stays one character)."""
    return F.regexp_extract_all(_as_col(text), F.lit("(?s)(.)"), 1)


def char_bigrams(text: Column | str) -> Column:
    """Overlapping two-character pieces in order, repeats kept.

    A one-character text gives itself and an empty text gives an empty array.
    """
    chars = code_points(text)
    n = F.size(chars)
    pairs = F.zip_with(F.slice(chars, 1, n - 1), F.slice(chars, 2, n - 1), lambda a, b: F.concat(a, b))
    return (
        F.when(n >= 2, pairs)
        .when(n == 1, chars)
        .otherwise(F.array().cast("array<string>"))
    )


def char_ngrams(text: Column | str, n: int = 2) -> Column:
    """Overlapping n-character pieces in order, repeats kept; a text shorter than n gives
    itself, an empty text nothing."""
    if n == 2:
        return char_bigrams(text)
    chars = code_points(text)
    size = F.size(chars)
    grams = F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice(chars, i, n), "")
    )
    return (
        F.when(size >= n, grams)
        .when(size >= 1, F.array(F.array_join(chars, "")))
        .otherwise(F.array().cast("array<string>"))
    )


def utf16_units(text: Column | str) -> Column:
    """The UTF-16 code units of ``text`` as integers 0..65535."""
    hex_units = F.regexp_extract_all(F.hex(F.encode(_as_col(text), "UTF-16BE")), F.lit("(....)"), 1)
    return F.transform(hex_units, lambda h: F.conv(h, 16, 10).cast("int"))


def bigram_buckets(text: Column | str, buckets: int = FEATURE_BUCKETS) -> Column:
    """Hash bucket of every adjacent pair of UTF-16 units, repeats kept.

    A pair (u1, u2) goes to ``(31 * u1 + u2) mod buckets``, the string hash of the pair;
    a one-unit text gives ``u1 mod buckets`` and an empty text nothing.
    """
    units = utf16_units(text)
    n = F.size(units)
    pairs = F.zip_with(
        F.slice(units, 1, n - 1), F.slice(units, 2, n - 1), lambda a, b: (a * 31 + b) % buckets
    )
    return (
        F.when(n >= 2, pairs)
        .when(n == 1, F.transform(units, lambda u: u % buckets))
        .otherwise(F.array().cast("array<int>"))
    )
