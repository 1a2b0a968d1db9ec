"""Identify the language of texts with averaged subword embeddings and a linear softmax.

A text's subwords are its runs of three and four bytes, in lower case and with a space for all
that isn't a letter, hashed into a fixed number of buckets. The mean of their embeddings goes
through a linear layer. The model is trained in numpy by stochastic gradient descent on a
bounded sample. As both steps are linear, a trained model is one table of scores by bucket.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmuration.llm.words import text_blocks

SIZES = (3, 4)
BUCKETS = 1 << 16
DIMENSIONS, EPOCHS, RATE = 16, 8, 4.0
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
"""Letters, and signs such as ½ that are none."""
_PLAIN = np.array([b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256)], dtype=np.uint32)


def _has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in _LETTER.finditer(text))


def text_fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.encode(doc_id.cast("string"), "utf-8")) % folds


def subword_buckets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of texts and subword size: buckets, first subword of each text, their number."""
    for _, data, offsets in text_blocks(column):
        plain = _PLAIN[data]
        parts, bounds = [], []
        for size in SIZES:
            n = max(len(data) - size + 1, 0)
            key = np.full(n, size, dtype=np.uint32)
            for k in range(size):
                key = key * np.uint32(0x01000193) + plain[k : k + n]
            parts.append(((key * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int32))
            bounds.append((np.minimum(offsets[:-1], n), np.maximum(np.diff(offsets) - size + 1, 0)))
        yield parts, bounds, offsets


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """A row for each text with the probability of each language."""
        found = []
        for parts, bounds, offsets in subword_buckets(column):
            total = np.zeros((len(offsets) - 1, len(self.languages)))
            count = np.zeros(len(offsets) - 1)
            for keys, (first, n) in zip(parts, bounds, strict=True):
                some = np.flatnonzero(n)
                count += n
                if len(some):
                    # Every second sum is of the subwords that reach into the next text.
                    cuts = np.stack([first[some], first[some] + n[some]], axis=1).ravel()
                    values = np.vstack([self.scores[keys], np.zeros((1, len(self.languages)), self.scores.dtype)])
                    total[some] += np.add.reduceat(values, cuts, axis=0)[::2]
            found.append(softmax((total / np.maximum(count, 1)[:, None] + self.bias) / self.temperature))
        return np.concatenate(found) if found else np.zeros((0, len(self.languages)))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_language_model(texts: pa.Array, languages: list[str], precision: float = 0.99, seed: int = 7) -> LanguageModel:
    """Train on four fifths of the texts and calibrate on the rest.

    The temperature makes the probabilities fit the rest best; the threshold is the lowest one
    that keeps the share of right answers above it at ``precision``.
    """
    names = sorted(set(languages))
    goal = np.array([names.index(x) for x in languages])
    bags = []
    for parts, bounds, offsets in subword_buckets(texts):
        for i in range(len(offsets) - 1):
            keys = np.concatenate([k[first[i] : first[i] + n[i]] for k, (first, n) in zip(parts, bounds, strict=True)])
            bucket, count = np.unique(keys, return_counts=True)
            bags.append((bucket, (count / max(len(keys), 1)).astype(np.float32)[:, None]))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(bags))
    held, train = order[: len(order) // 5], order[len(order) // 5 :]
    table = rng.normal(0, 1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, len(names)), np.float32), np.zeros(len(names), np.float32)
    steps = EPOCHS * len(train)
    for step, i in enumerate(np.concatenate([rng.permutation(train) for _ in range(EPOCHS)])):
        bucket, share = bags[i]
        mean = (table[bucket] * share).sum(axis=0)
        error = softmax(mean @ weights + bias)
        error[goal[i]] -= 1
        rate = np.float32(RATE * (1 - step / steps))
        table[bucket] -= rate * share * (weights @ error)
        weights -= rate * np.outer(mean, error)
        bias -= np.float32(0.1) * rate * error
    model = LanguageModel(names, (table @ weights).astype(np.float32), bias, 1.0, 0.0)
    if len(held):
        raw = np.stack([(model.scores[b] * s).sum(axis=0) + bias for b, s in (bags[i] for i in held)])
        right = lambda t: softmax(raw / t)[np.arange(len(held)), goal[held]]
        model.temperature = float(min((0.1, 0.2, 0.5, 1.0, 2.0, 5.0), key=lambda t: -np.log(right(t) + 1e-9).mean()))
        chances = softmax(raw / model.temperature)
        best = np.argsort(-chances.max(axis=1), kind="stable")
        hits = np.cumsum(chances.argmax(axis=1)[best] == goal[held][best]) / np.arange(1, len(best) + 1)
        enough = np.flatnonzero(hits >= precision)
        model.threshold = float(chances.max(axis=1)[best[enough[-1]]]) if len(enough) else 1.0
    return model


def train_language_model(docs: DataFrame, folds: int, held_out: int, max_rows: int) -> LanguageModel | None:
    """Fit on at most ``max_rows`` documents with a language outside the held-out fold; None without any.

    A hash of the id picks them. The sample meets in one task, and the driver gets the model.
    """
    usable = docs.where(F.col("lang").isNotNull() & (text_fold(F.col("doc_id"), folds) != held_out))
    share = min(1.0, max_rows / max(usable.select("doc_id", "lang").count(), 1))
    picked = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).where("text is not null")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches), pa.schema([("text", pa.string()), ("lang", pa.string())])).combine_chunks()
        if len(rows):
            m = fit_language_model(rows["text"].combine_chunks(), rows["lang"].to_pylist())
            values = [m.languages, m.scores.tobytes(), m.bias.tobytes(), m.temperature, m.threshold]
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in values], ["languages", "scores", "bias", "temperature", "threshold"])

    model = (
        picked.select("text", "lang").limit(max_rows).repartition(1)
        .mapInArrow(fit, "languages array<string>, scores binary, bias binary, temperature double, threshold double")
        .first()
    )
    if model is None:
        return None
    k = len(model.languages)
    return LanguageModel(list(model.languages), np.frombuffer(model.scores, np.float32).reshape(-1, k), np.frombuffer(model.bias, np.float32), model.temperature, model.threshold)


def identify_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    folds: int = 4, held_out: int = 2, max_rows: int = 4000,
) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``accepted`` for every row of ``docs``.

    Trained on a sample of at most ``max_rows`` rows with a language outside the fold
    ``held_out``. ``score`` is the calibrated probability of ``lang_pred``; ``accepted`` is false
    below the calibrated threshold. A text without a letter, and every text if nothing can be
    learned, is ``und`` with score 0. Repeated rows are answered alike.
    """
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    model = train_language_model(named, folds, held_out, max_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2)
            known = np.array([bool(model and t.is_valid and _has_letter(t.as_py())) for t in texts], dtype=bool)
            chances = model.probabilities(texts) if model else np.zeros((len(batch), 1))
            best = chances.argmax(axis=1) if len(batch) else np.zeros(0, int)
            score = np.where(known, chances.max(axis=1, initial=0), 0.0)
            names = [model.languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist(), strict=True)]
            accepted = known & (score >= (model.threshold if model else 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())],
                ["doc_id", "held_out", "lang_pred", "score", "accepted"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    fold = F.coalesce(text_fold(F.col("doc_id"), folds) == held_out, F.lit(False)).alias("held_out")
    return named.select("doc_id", fold, "text").mapInArrow(run, f"doc_id {kind}, held_out boolean, lang_pred string, score double, accepted boolean")
