"""Token ids and decoded texts, against the tokenizer itself."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from murmuration.llm.bpe_encoding import WordSplitter, decode_documents, encode_documents
from murmuration.llm.words import text_blocks

PIECES = ["a", "s", "t", "re", "ve", "ll", "d", "'", " ", "  ", "\n", "\t", "1", "!", "é", "日", "½", "　", "\xa0", "😀", "\x1c", "\x85", "́", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts(n):
    """Texts made up for the test: every order of letters, marks, blanks and special tokens."""
    rng = random.Random(1)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randrange(14))) for _ in range(n)]


def test_words_are_those_of_the_tokenizer(path):
    tokenizer, splitter, texts = Tokenizer.from_file(path), WordSplitter(path), made_up_texts(5000)

    def expected(text):
        for k, part in enumerate(text.split("<|endoftext|>")):
            yield from ["<|endoftext|>"] * (k > 0)
            yield from (part[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(part))

    for row, data, offsets in text_blocks(pa.array(texts)):
        words, bounds = splitter.words(data, offsets)
        found = words.to_pylist()
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            assert found[a:b] == list(expected(texts[row + i]))


def test_ids_and_texts_are_those_of_the_tokenizer(spark, path):
    long = [" " * 1_000_000, "ab" * 50_000, "word " * 100_000, "x" + " \n" * 3000]
    rows = [*enumerate([*made_up_texts(500), *long, None, ""]), (None, "no id"), (3, "again"), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as ids", "'x' as block", "0 as place", "'y' as word")
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((doc, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    for done in (decode_documents(encode_documents(docs, path), path), encode_documents(docs, path, decoded=True)):
        found = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in done.collect()]
        assert sorted(found, key=order) == sorted(expected, key=order)


def test_no_documents_and_unknown_ids(spark, path):
    none = encode_documents(spark.createDataFrame([], "doc_id bigint, text string"), path)
    assert decode_documents(none, path).count() == 0
    assert encode_documents(spark.createDataFrame([], "doc_id bigint, text string"), path, decoded=True).count() == 0
    ids = [np.array([60_000, 64, 2**32 - 1], "<u4").tobytes(), None, b"", np.array([139], "<u4").tobytes()]
    tokens = spark.createDataFrame([(i, bytearray(b) if b is not None else None) for i, b in enumerate(ids)], "doc_id int, tokens binary")
    texts = {r.doc_id: r.text for r in decode_documents(tokens, path, "tokens").collect()}
    assert texts == {0: "a", 1: "", 2: "", 3: "�"}
