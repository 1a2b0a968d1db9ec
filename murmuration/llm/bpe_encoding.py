"""Byte-level BPE over a corpus: every distinct word is encoded once.

Texts are split into words as the tokenizer splits them. A block of documents keeps each of its
words as a place in the block's own list of distinct words. Those lists, a few percent of the
text, meet in one table in which every word is encoded once; the ids come back to the block by
place. Decoding looks up the piece of every id in the vocabulary, whose size is fixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from murmuration.llm.packing import TextTokenizer, byte_letters
from murmuration.llm.tables import stored_by
from murmuration.llm.words import text_blocks

SPACE, LETTER, NUMBER, OTHER = range(1, 5)
APOSTROPHE = ord("'")
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")
"""What makes a word of its own with the apostrophe before it, as in ``it's`` and ``we'll``."""

LONG_WORD = 1000
"""Characters from which a word goes to the tokenizer that takes any length."""
BLOCK = 5000
"""Documents in a block at most; larger ones share more words and need more memory."""
TOGETHER = 500
"""Documents that are put together and handed on at a time, which keeps little in memory."""
PARTS = 1024
"""A block's distinct words are dealt out by hash into so many lists; longer lists take less room."""
LISTS = 2000
"""Lists whose words are encoded at a time."""
PARTED = pa.list_(pa.struct([("part", pa.int32()), ("n", pa.int64()), *[(c, pa.binary()) for c in ("at", "lengths", "text")]]))


class WordSplitter:
    """Cuts texts into the words that the tokenizer of a ``tokenizers`` file merges one by one."""

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.special = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
        self.kinds = np.zeros(0x110000, dtype=np.uint8)

    def kinds_of(self, codes: np.ndarray) -> np.ndarray:
        """Whether each character is space, letter, number or other; the tokenizer itself is asked once for each."""
        found = self.kinds[codes]
        if not found.all():
            for code in np.unique(codes[found == 0]).tolist():
                joined = [len(self.split(before + chr(code))) == 1 for before in "a1!"]
                self.kinds[code] = LETTER + joined.index(True) if any(joined) else SPACE
            found = self.kinds[codes]
        return found

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The words of texts that lie one after another in ``data``, and where each text's words start and end."""
        if not len(data):
            return pa.array([], pa.large_string()), np.zeros(len(offsets), dtype=np.int64)
        raw = data.tobytes()
        codes = np.frombuffer(raw.decode().encode("utf-32-le"), dtype=np.uint32)
        places = np.flatnonzero((data & 0xC0) != 0x80)
        spans = list(self._special_spans(raw)) if any(s in raw for s in self.special) else []
        edges = np.unique(np.concatenate([offsets[offsets < len(data)], *[np.array(s) for s in spans]]).astype(np.int64))
        first = np.zeros(len(codes) + 1, dtype=bool)
        first[np.searchsorted(places, edges)] = True
        starts = self._starts(codes, first)
        for a, b in np.searchsorted(places, np.array(spans, dtype=np.int64).reshape(-1, 2)).tolist():
            starts[a + 1 : b] = False
        bounds = np.append(places[starts], len(data)).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(raw)])
        return words, np.searchsorted(bounds, offsets)

    def _special_spans(self, raw: bytes) -> Iterator[tuple[int, int]]:
        at = 0
        while found := [(raw.index(s, at), -len(s)) for s in self.special if raw.find(s, at) >= 0]:
            start, length = min(found)
            at = start - length
            yield start, at

    def _starts(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Which characters start a word; ``first`` marks those before which nothing is looked at.

        A word is a run of characters of one kind with the blank before it. White space before
        a word leaves its last character to it, or alone if that is no blank.
        """
        kinds = self.kinds_of(codes)
        run = first[:-1].copy()
        run[1:] |= kinds[1:] != kinds[:-1]
        after_space = run[1:] & ~first[1:-1] & (kinds[:-1] == SPACE)
        starts = run
        starts[1:] &= ~(after_space & (codes[:-1] == ord(" ")))
        starts[:-1] |= after_space
        marks = np.flatnonzero((codes == APOSTROPHE) & starts)
        marks = marks[~first[marks + 1]]
        following = codes[marks + 1]
        short = marks[np.isin(following, [ord(c) for c in SHORT_ENDINGS])]
        pairs = marks[(marks + 2 < len(codes)) & ~first[marks + 2]]
        long = pairs[np.logical_or.reduce([(codes[pairs + 1] == ord(a)) & (codes[pairs + 2] == ord(b)) for a, b in LONG_ENDINGS])]
        for at, length in ((short, 2), (long, 3)):
            starts[at + 1] = False
            ends = at + length
            starts[ends[ends < len(codes)]] = True
        return starts


def encode_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """``doc_id`` and ``ids`` for every row of ``docs``, special tokens in texts included.

    With ``decoded``, a column ``text`` has what the ids decode to, as ``decode_documents`` gives
    it; the same task then does both.

    The ids are those of the tokenizer for the whole text, as binary: little-endian unsigned
    32-bit numbers, which ``numpy.frombuffer(ids, "<u4")`` reads. Null and empty texts have none.
    Repeated rows and null ids stay as they are; other columns are left out.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, task = _splitter(tokenizer_path), TaskContext.get().partitionId()
        for number, batch in enumerate(b.slice(start, BLOCK) for b in batches for start in range(0, len(b), BLOCK)):
            found, counts = [], []
            for _, data, offsets in text_blocks(batch.column(1)):
                words, bounds = splitter.words(data, offsets)
                found.append(words)
                counts.append(np.diff(bounds))
            coded = pa.chunked_array(found, pa.large_string()).dictionary_encode().combine_chunks()
            del found
            block = np.full(len(batch), (task << 32) + number)
            lists = [_by_part(coded.dictionary), *[None] * (len(batch) - 1)]
            counts = np.concatenate(counts)
            columns = [pa.array(block), batch.column(0), pa.array(counts), pa.array(_packed(coded.indices.to_numpy(), counts), pa.binary()), pa.array(lists, PARTED)]
            yield pa.RecordBatch.from_arrays(columns, ["block", "doc_id", "n", "places", "words"])
            del coded, lists, columns
            pa.default_memory_pool().release_unused()

    named = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    blocks = stored_by(
        named.mapInArrow(split, "block bigint, doc_id bigint, n bigint, places binary, words array<struct<part:int,n:bigint,at:binary,lengths:binary,text:binary>>"),
        "bpe-blocks", "block",
    )
    words = blocks.select(F.col("block").alias("to"), F.inline("words"))
    # Equal words of all blocks stand together, so that each is encoded once.
    encoded = words.repartition("part").sortWithinPartitions("part").select("to", "n", "at", "lengths", "text")
    encoded = encoded.mapInArrow(_encode(tokenizer_path), "to bigint, n bigint, at binary, sizes binary, total bigint, ids binary")
    schema = "doc_id bigint, ids binary" + ", text string" * decoded
    together = _ids_by_place(vocabulary_pieces(tokenizer_path) if decoded else None)
    return blocks.select("block", "doc_id", "n", "places").groupBy("block").cogroup(encoded.groupBy("to")).applyInArrow(together, schema)


def _by_part(words: pa.Array) -> list[dict]:
    """Distinct words by hash, joined to one text for each part, with their lengths and their places in ``words``.

    Words of a part are in order, so that starts they share compress well.
    """
    parts = np.fromiter((crc32(w.encode()) % PARTS for w in words.to_pylist()), dtype=np.int64, count=len(words))
    order = pc.sort_indices(words).to_numpy().astype(np.int64)
    order = order[np.argsort(parts[order], kind="stable")]
    ends, data = _contents(words.take(pa.array(order)))
    found, counts = np.unique(parts, return_counts=True)
    bounds = ends[np.append(0, np.cumsum(counts))].tolist()
    rows = zip(found.tolist(), counts.tolist(), _packed(order, counts), _packed(np.diff(ends), counts), bounds[:-1], bounds[1:], strict=True)
    return [{"part": part, "n": n, "at": at, "lengths": lengths, "text": pa.compress(data[a:b], codec="zstd", asbytes=True)} for part, n, at, lengths, a, b in rows]


def _contents(values: pa.Array) -> tuple[np.ndarray, memoryview]:
    """Where the values of a large string or binary array start and end, and their bytes."""
    if not len(values):
        return np.zeros(1, dtype=np.int64), memoryview(b"")
    ends = np.frombuffer(values.buffers()[1], dtype=np.int64)[values.offset : values.offset + len(values) + 1]
    return ends, memoryview(values.buffers()[2] or b"")


def _of_lengths(kind: pa.DataType, lengths: np.ndarray, data: bytes) -> pa.Array:
    """An array of values that lie one after another in ``data``."""
    ends = np.append(0, np.cumsum(lengths, dtype=np.int64))
    return pa.Array.from_buffers(kind, len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _packed(places: np.ndarray, counts: np.ndarray) -> Iterator[bytes]:
    """``counts`` numbers at a time, compressed byte by byte; words met early in a block, mostly the frequent ones, have low places."""
    ends = np.cumsum(counts)
    for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True):
        planes = places[a:b].astype("<u4").view(np.uint8).reshape(-1, 4).T
        yield pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * count, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def _all(table: pa.Table | pa.RecordBatch, values: str, counts: str) -> np.ndarray:
    """The packed numbers of all rows, one after another."""
    rows = zip(table.column(values).to_pylist(), table.column(counts).to_pylist(), strict=True)
    return np.concatenate([np.zeros(0, dtype="<u4"), *[_unpacked(data, n) for data, n in rows]])


@lru_cache(1)
def _splitter(path: str) -> WordSplitter:
    return WordSplitter(path)


@lru_cache(1)
def _texts(path: str) -> TextTokenizer:
    return TextTokenizer(path)


def encode_words(words: pa.Array, path: str) -> pa.Array:
    """The ids of each word, as binary.

    Words that start with a blank are encoded as one text, which is split at just those blanks;
    the lengths of the pieces tell where each word's ids end.
    """
    tokenizer = _texts(path)
    joined = pc.and_(pc.starts_with(words, " "), pc.invert(pc.utf8_is_space(words)))
    together = words.filter(joined)
    raw = "".join(together.to_pylist())
    ids = tokenizer.merges.encode_to_numpy(raw).astype("<u4")
    ends = np.cumsum(pc.binary_length(vocabulary_pieces(path)).to_numpy()[ids])
    bounds = 4 * np.append(0, np.searchsorted(ends, np.cumsum(pc.binary_length(together).to_numpy())) + 1)
    found = pa.Array.from_buffers(pa.large_binary(), len(together), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(ids.tobytes())])
    others = [_encode_word(tokenizer, w) for w in words.filter(pc.invert(joined)).to_pylist()]
    order = np.argsort(~joined.to_numpy(zero_copy_only=False), kind="stable")
    place = np.empty(len(words), dtype=np.int64)
    place[order] = np.arange(len(words))
    return pa.concat_arrays([found, pa.array(others, pa.large_binary())]).take(pa.array(place))


def _encode_word(tokenizer: TextTokenizer, word: str) -> bytes:
    if len(word) > LONG_WORD:
        return np.array(tokenizer.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
    return tokenizer.encode(word)


def _encode(tokenizer_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(start, LISTS) for b in batches for start in range(0, len(b), LISTS)):
            counts = batch.column("n").to_numpy()
            lengths = _all(batch, "lengths", "n")
            sizes = np.diff(np.append(0, np.cumsum(lengths, dtype=np.int64))[np.append(0, np.cumsum(counts))]).tolist()
            texts = [pa.decompress(t, size, codec="zstd", asbytes=True) for t, size in zip(batch.column("text").to_pylist(), sizes, strict=True)]
            words = _of_lengths(pa.large_string(), lengths, b"".join(texts)).dictionary_encode()
            ends, data = _contents(encode_words(words.dictionary, tokenizer_path).take(words.indices))
            totals = np.diff(ends[np.append(0, np.cumsum(counts))]) // 4
            sizes, tokens = _packed(np.diff(ends) // 4, counts), _packed(np.frombuffer(data[: ends[-1]], dtype="<u4"), totals)
            columns = [*batch.columns[:3], pa.array(sizes, pa.binary()), pa.array(totals), pa.array(tokens, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["to", "n", "at", "sizes", "total", "ids"])
            del words, ends, data, columns
            pa.default_memory_pool().release_unused()

    return run


def _ids_by_place(pieces: pa.Array | None):
    """Puts the documents of one block together from the ids of its words; with ``pieces``, decodes them too."""

    def run(docs: pa.Table, words: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        at, sizes, tokens = (_all(words, values, n) for values, n in (("at", "n"), ("sizes", "n"), ("ids", "total")))
        ids = _of_lengths(pa.large_binary(), 4 * sizes.astype(np.int64), tokens.tobytes()).take(pa.array(np.argsort(at)))
        del at, sizes, tokens
        done = []
        for start in range(0, max(len(docs), 1), TOGETHER):
            some = docs.slice(start, TOGETHER)
            ends, data = _contents(ids.take(pa.array(_all(some, "places", "n"))))
            bounds = ends[np.append(0, np.cumsum(some.column("n").to_numpy()))].tolist()
            found = pa.array([data[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
            columns = {"doc_id": some.column("doc_id"), "ids": found}
            done.append(pa.table(columns if pieces is None else columns | {"text": _decoded(found, pieces)}))
        return pa.concat_tables(done)

    return run


def _decoded(ids: pa.Array, pieces: pa.Array) -> pa.Array:
    """The text of each row of ids."""
    texts = []
    for row in ids:
        known = np.minimum(np.frombuffer(row.as_buffer() or b"", dtype="<u4"), len(pieces) - 1)
        texts.append(str(pieces.take(pa.array(known)).buffers()[2] or b"", "utf-8", "replace"))
    return pa.array(texts, pa.string())


@lru_cache(1)
def vocabulary_pieces(tokenizer_path: str) -> pa.Array:
    """The bytes that each id stands for; the piece of id ``i`` is in row ``i``, and the last row is empty."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    letters = {c: b for b, c in byte_letters().items()}
    pieces = {i: bytes(letters[c] for c in word) for word, i in tokenizer.get_vocab(with_added_tokens=False).items()}
    pieces |= {i: token.content.encode() for i, token in tokenizer.get_added_tokens_decoder().items()}
    return pa.array([pieces.get(i, b"") for i in range(max(pieces) + 2)], pa.large_binary())


def decode_documents(encoded: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with a column ``text``: the text of each row's ids, special tokens included.

    ``ids_col`` is binary, as ``encode_documents`` makes it. Bytes that are no UTF-8 become
    U+FFFD. Ids that the vocabulary lacks give nothing; null or no ids give an empty text.
    """
    others = encoded.drop("text")
    names, at = others.columns, others.columns.index(ids_col)

    pieces = vocabulary_pieces(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = pa.RecordBatch.from_arrays([*batch.columns, _decoded(batch.column(at), pieces)], [*names, "text"])
            for start in range(0, len(decoded), TOGETHER):
                yield decoded.slice(start, TOGETHER)

    return others.mapInArrow(run, StructType([*others.schema, StructField("text", StringType())]))
