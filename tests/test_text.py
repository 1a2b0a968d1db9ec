"""Word, hashtag, bigram and bucket rules on literal rows."""

from murmuration.functions.text import bigram_buckets, char_bigrams, hashtag_occurrences, words


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr("t").alias("v")).collect()[0]["v"]


def test_words_split_on_single_spaces(spark):
    assert _one(spark, words, "a  b  ") == ["a", "", "b"]
    assert _one(spark, words, "") == [""]
    assert _one(spark, words, "  ") == []
    assert _one(spark, words, " a") == ["", "a"]
    assert _one(spark, words, "a\tb\nc d") == ["a\tb\nc", "d"]
    assert _one(spark, words, None) is None


def test_hashtags_kept_exactly(spark):
    got = _one(spark, hashtag_occurrences, "#A #a #a, # x#y #a")
    assert [(r["pos"], r["tag"]) for r in got] == [(1, "#A"), (2, "#a"), (3, "#a,"), (4, "#"), (6, "#a")]


def test_char_bigrams_code_points(spark):
    assert _one(spark, char_bigrams, "abab") == ["ab", "ba", "ab"]
    assert _one(spark, char_bigrams, "a") == ["a"]
    assert _one(spark, char_bigrams, "") == []
    assert _one(spark, char_bigrams, "a\U0001F600b") == ["a\U0001F600", "\U0001F600b"]
    assert _one(spark, char_bigrams, "a b\n") == ["a ", " b", "b\n"]


def _buckets(spark, text):
    got = _one(spark, bigram_buckets, text)
    out = {}
    for b in got:
        out[b] = out.get(b, 0) + 1
    return out


def _brute_buckets(text):
    units = list(text.encode("utf-16-be"))
    units = [units[i] * 256 + units[i + 1] for i in range(0, len(units), 2)]
    if len(units) == 1:
        return {units[0] % 1000: 1}
    out = {}
    for a, b in zip(units, units[1:]):
        k = (31 * a + b) % 1000
        out[k] = out.get(k, 0) + 1
    return out


def test_bigram_buckets_examples(spark):
    assert _buckets(spark, "abab") == {105: 2, 135: 1}
    assert _buckets(spark, "a") == {97: 1}
    assert _buckets(spark, "") == {}
    assert _buckets(spark, "a\U0001F600") == {364: 1, 899: 1}


def test_bigram_buckets_match_utf16_rule(spark):
    # Made-up texts covering accents, combining marks, emoji and control characters.
    texts = ["Ça va? 👍🏽", "été", "tab\there", "日本語のテキスト", "x" * 50, "🙂"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", bigram_buckets("t").alias("b"))
    for row in df.collect():
        got = {}
        for b in row["b"]:
            got[b] = got.get(b, 0) + 1
        assert got == _brute_buckets(row["t"]), row["t"]


def test_hashtags_need_prefix_at_word_start(spark):
    got = _one(spark, hashtag_occurrences, "x#y #ok")
    assert [r["tag"] for r in got] == ["#ok"]
