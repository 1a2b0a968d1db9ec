"""Packed pieces give every document back."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from murmuration.llm.packing import TextTokenizer, pack_documents


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_are_those_of_the_tokenizer(tokenizer_path):
    reference, tokenizer = Tokenizer.from_file(tokenizer_path), TextTokenizer(tokenizer_path)
    for text in ["", " ", "a  b\n\n c", "x<|endoftext|> y", "don't 12,5 é 日本 😀", "\x00\x1c b"]:
        assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids


def test_pieces_cover_documents_and_fill_sequences(spark, sf_dir, tokenizer_path):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1, None), (-2, "")], "doc_id bigint, text string"))
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, tokenizer_path, with_ids=True).collect():
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    reference = Tokenizer.from_file(tokenizer_path)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert documents.keys() == texts.keys()
    for doc, pieces in documents.items():
        pieces.sort(key=lambda r: r.start)
        ids = [i for r in pieces for i in r.ids]
        assert ids == [*reference.encode(texts[doc], add_special_tokens=False).ids, 0]
        assert [r.start for r in pieces] == [sum(r.length for r in pieces[:k]) for k in range(len(pieces))]
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.doc_tokens == len(ids) for r in pieces)
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        total = sum(r.length for r in pieces)
        assert [r.offset for r in pieces] == [sum(r.length for r in pieces[:k]) for k in range(len(pieces))]
        assert total <= 1024 and total & (total - 1) == 0


def test_long_blanks_and_very_long_texts(spark, tokenizer_path):
    texts = {1: "a" + " " * 1_000_000 + "b", 2: "word " * 2_000_000, 3: "x"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    lengths, expected = defaultdict(int), {}
    for r in pack_documents(docs, tokenizer_path).collect():
        lengths[r.doc_id] += r.length
        expected[r.doc_id] = r.doc_tokens
    assert dict(lengths) == expected and expected[2] > 2_000_000 and expected[3] == 2
