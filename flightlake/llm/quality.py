"""Scores document quality with random-indexing word vectors and a small neural network.

A word stands for two terms: itself, and its shape (letters, capitals, digits and symbols, runs
shortened).  Every term has a fixed random sparse vector.  A term's learned vector adds up the
random vectors of the words beside it, over the training texts, so that words used alike get
like vectors, and unseen words are placed by their shape.  A document is the mean of its words'
vectors with a few plain measures; a two-layer network scores it, and a temperature fitted on
documents kept out of the training makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.llm.arrow_text import add_columns, sum_by_text, text_bytes, word_spans
from flightlake.session import shared_root

TERMS_LOG2, SIZE, HIDDEN = 15, 32, 32
#: Tasks that learn from the bounded sample; each sends one table of sums to the Spark driver.
TASKS = 8
#: Bytes looked at together.
PORTION = 1 << 18
PRIME = np.uint64(0x9E3779B97F4A7C15)
POWERS = PRIME ** np.arange(64, dtype=np.uint64)
#: 0 lower-case letters and all bytes beyond ASCII, 1 capitals, 2 digits, else the symbol itself.
SHAPES = np.array([0 if 97 <= b <= 122 or b > 127 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else b
                   for b in range(256)], np.uint64)


def index_vectors() -> np.ndarray:
    """A fixed sparse random vector for every term: four entries of 1 or -1."""
    rng = np.random.default_rng(11)
    vectors = np.zeros((1 << TERMS_LOG2, SIZE), np.float32)
    for _ in range(4):
        vectors[np.arange(len(vectors)), rng.integers(0, SIZE, len(vectors))] = rng.choice([-1, 1], len(vectors))
    return vectors


def terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For several texts at a time: each word's own term and shape term, where each text's
    words begin, and the texts' lengths in bytes."""
    body, offsets = text_bytes(texts)
    top = np.uint64(64 - TERMS_LOG2)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PORTION, "right")) - 1)
        part, marks = body[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        starts, ends, firsts = word_spans(part, marks)
        if len(starts):
            part, ends, starts = part[starts[0]:], ends - starts[0], starts - starts[0]
            word = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(part))))
            place = np.arange(len(part)) - starts[word]
            inside = place < (ends - starts)[word]
            own = np.where(inside, (part.astype(np.uint64) + np.uint64(1)) * POWERS[place & 63], 0)
            shape = SHAPES[part]
            change = inside & ((place == 0) | (shape != np.roll(shape, 1)))
            turn = np.cumsum(change)
            form = np.where(change, (shape + np.uint64(7)) * POWERS[(turn - turn[starts][word]) & 63], 0)
            own, form = (np.add.reduceat(x, starts) * PRIME >> top for x in (own, form))
        else:
            own = form = np.empty(0, np.uint64)
        yield own.astype(np.int64), form.astype(np.int64), firsts, np.diff(marks)
        at = to


def context_sums(texts: pa.Array, sums: np.ndarray, index: np.ndarray) -> None:
    """Adds to each term's row of ``sums`` the random vectors of the words beside it."""
    for own, form, firsts, _ in terms(texts):
        vectors = index[own] + index[form]
        beside = np.zeros_like(vectors)
        beside[1:] += vectors[:-1]
        beside[:-1] += vectors[1:]
        for at in (own, form):
            order = np.argsort(at, kind="stable")
            values, starts = np.unique(at[order], return_index=True)
            if len(values):
                sums[values] += np.add.reduceat(beside[order], starts, axis=0)


def pooled(texts: pa.Array, vectors: np.ndarray, index: np.ndarray) -> np.ndarray:
    """A row of features per text: the mean word vector, how much the words repeat, how many
    equal the word before, the number of words and their mean length."""
    out = []
    for own, form, firsts, size in terms(texts):
        n = np.diff(firsts)
        each = np.maximum(n, 1)[:, None].astype(np.float32)
        mean = sum_by_text(vectors[own] + vectors[form], firsts) / each
        spread = sum_by_text(index[own], firsts) / each
        same = np.append(False, own[1:] == own[:-1]).astype(np.float32)
        plain = [np.sqrt((spread ** 2).sum(axis=1)), sum_by_text(same, firsts) / each[:, 0],
                 np.log1p(n), np.log1p(size / each[:, 0])]
        out.append(np.column_stack([mean, *plain]))
    return np.concatenate(out).astype(np.float32)


@dataclass
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def margins(self, features: np.ndarray) -> np.ndarray:
        first, bias, second, last = self.layers
        return np.tanh((features - self.centre) / self.scale @ first + bias) @ second + last

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(features) / self.temperature, -30, 30)))


def train_network(features: np.ndarray, labels: np.ndarray, vectors: np.ndarray, steps: int = 3000) -> QualityModel:
    """Fits the network by Adam on four fifths of the rows and the temperature on the others."""
    rng = np.random.default_rng(5)
    order = rng.permutation(len(labels))
    train, kept = order[len(order) // 5:], order[:len(order) // 5]
    width = features.shape[1]
    model = QualityModel(vectors, features.mean(axis=0), features.std(axis=0) + 1e-3, [
        rng.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)])
    inputs = (features - model.centre) / model.scale
    moment, square = ([np.zeros_like(x) for x in model.layers] for _ in range(2))
    for step in range(1, steps + 1):
        rows = rng.choice(train, min(256, len(train)))
        hidden = np.tanh(inputs[rows] @ model.layers[0] + model.layers[1])
        margin = hidden @ model.layers[2] + model.layers[3]
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[rows]) / len(rows)
        back = np.outer(error, model.layers[2]) * (1 - hidden ** 2)
        slopes = [inputs[rows].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
        rate = 0.01 * (1 - step / (steps + 1))
        for x, g, m, s in zip(model.layers, slopes, moment, square):
            m += 0.1 * (g + 1e-4 * x - m)
            s += 0.001 * (g * g - s)
            x -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    if len(kept):
        signed = model.margins(features[kept]) * (2 * labels[kept] - 1)
        model.temperature = min(np.geomspace(0.5, 8, 40), key=lambda t: np.logaddexp(0, -signed / t).mean())
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", sample_docs: int = 20_000) -> QualityModel | None:
    """Learns word vectors and network from about ``sample_docs`` labelled documents.

    They are chosen by a hash of the id, and that bound also limits what is broadcast and what
    reaches the Spark driver.  Rows with a null id or label are left out.  Without any labelled
    document there is no model.
    """
    spark = docs.sparkSession
    shared_root(spark)
    known = labels.select(F.col(id_column).alias("label_id"), F.col(label_column).cast("double").alias("label")).dropna()
    part = min(1.0, sample_docs / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("label_id"), F.lit(1_000_000)) < part * 1_000_000)
    sample = (docs.select(F.col(id_column).alias("label_id"), F.col(text_column).alias("text"))
              .join(F.broadcast(chosen), "label_id").select("text", "label").repartition(TASKS).checkpoint())
    index = index_vectors()

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(index)
        for batch in batches:
            context_sums(batch.column(0), sums, index)
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()])], names=["sums"])

    sums = np.zeros_like(index)
    for row in sample.select("text").mapInArrow(contexts, "sums binary").toLocalIterator():
        sums += np.frombuffer(row.sums, np.float32).reshape(index.shape)
    vectors = index + sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-6)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = pooled(batch.column(0), vectors, index)
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows]), batch.column(1)],
                                                 names=["features", "label"])

    rows = sample.mapInArrow(features, "features binary, label double").collect()
    if not rows:
        return None
    return train_network(np.array([np.frombuffer(r.features, np.float32) for r in rows]),
                         np.array([r.label for r in rows]), vectors)


def score_quality(docs: DataFrame, model: QualityModel | None, text_column: str = "text",
                  score_column: str = "score") -> DataFrame:
    """``docs`` with ``score_column``, the probability that a document is of good quality.

    Null and empty texts are scored as texts without words.  Without a model every score is 0.5.
    An existing column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    index: list[np.ndarray] = []

    def compute(batch: pa.RecordBatch) -> list:
        if shared.value is None or not len(batch):
            return [pa.array(np.full(len(batch), 0.5))]
        if not index:
            index.append(index_vectors())
        return [pa.array(shared.value.scores(pooled(batch.column(text_column), shared.value.vectors, index[0])).astype(float))]

    return add_columns(docs, T.StructType([T.StructField(score_column, T.DoubleType())]), compute)
