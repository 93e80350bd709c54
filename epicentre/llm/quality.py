"""Score documents for quality with a small neural network on word vectors.

Word vectors come from random indexing over the whole corpus: every word has
a fixed random index vector, and its word vector is the sum of the index
vectors of the texts that it occurs in.  Besides the words themselves their
shapes count as words (capitals, digits, marks), so that rare words still
tell something.  A document is the mean and the spread of its words' vectors.
A two-layer network learns from labelled documents, and a temperature fitted
on documents that it has not seen makes its scores probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from epicentre.llm.samples import WordRows, in_use
from epicentre.session import ship_package

# Words and shapes are hashed to this many vectors of this many dimensions.
SLOTS = 1 << 14
DIMENSIONS = 48
# The vectors are summed in pieces of this many slots.
PIECE = 1 << 10
FEATURES = 4 * DIMENSIONS + 2
SHAPES = [(re.compile(rb"[a-z\x80-\xff]+"), b"a"), (re.compile(rb"[A-Z]+"), b"A"), (re.compile(rb"[0-9]+"), b"0"),
          (re.compile(rb"([^aA0])\1+"), rb"\1\1")]


def index_vectors() -> np.ndarray:
    """The random index vector of every slot: a few entries of +1 and -1."""
    return np.random.default_rng(7).choice([-1, 0, 1], (SLOTS, DIMENSIONS), p=[0.1, 0.8, 0.1]).astype(np.float32)


def slots(word: bytes) -> tuple[int, int]:
    """The slots of a word and of its shape."""
    shape = word
    for pattern, sign in SHAPES:
        shape = pattern.sub(sign, shape)
    return xxh3_64_intdigest(word) % SLOTS, xxh3_64_intdigest(b" " + shape) % SLOTS


# Slots of the words that a worker has met, kept between tasks.
WORD_SLOTS = WordRows(slots, 2)


def used_slots(words: list[bytes]) -> np.ndarray:
    """The slots of every word and of its shape, a row for each."""
    rows = WORD_SLOTS.rows(words)
    return WORD_SLOTS.matrix[rows].astype(np.int64)


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Random-indexing vectors of all slots, from every document's whole text."""
    ship_package(docs.sparkSession)

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        in_use(WORD_SLOTS)
        index, total = index_vectors(), np.zeros((SLOTS, DIMENSIONS), np.float32)
        for batch in batches:
            for text in batch.column(0):
                used = used_slots((text.as_py() or b"").split()).ravel()
                if len(used):
                    context = index[used].mean(axis=0)
                    total[np.unique(used)] += context / (np.linalg.norm(context) + 1e-9)
        for piece in range(SLOTS // PIECE):
            part = total[piece * PIECE:(piece + 1) * PIECE]
            if part.any():
                yield packed(piece, part)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[piece] = total.get(piece, 0) + np.frombuffer(part.as_py(), np.float32)
        for piece, part in total.items():
            yield packed(piece, part)

    def packed(piece: int, part: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([part.tobytes()])],
                                          ["piece", "part"])

    parts = (docs.select(F.col(text_col).cast("binary").alias("text"))
                 .mapInArrow(gathered, "piece int, part binary").repartition("piece")
                 .mapInArrow(summed, "piece int, part binary").collect())
    vectors = np.zeros((SLOTS, DIMENSIONS), np.float32)
    for row in parts:
        vectors[row["piece"] * PIECE:(row["piece"] + 1) * PIECE] = np.frombuffer(
            row["part"], np.float32).reshape(PIECE, DIMENSIONS)
    return vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9)


class Pooling:
    """Documents as the mean and spread of their words' and shapes' vectors."""

    def __init__(self, vectors: np.ndarray):
        in_use(WORD_SLOTS)
        self.vectors = vectors

    def features(self, text: bytes | None) -> np.ndarray:
        words = (text or b"").split()
        if not words:
            return np.zeros(FEATURES, np.float32)
        rows, counts = np.unique(WORD_SLOTS.rows(words), return_counts=True)
        found = self.vectors[WORD_SLOTS.matrix[rows].astype(np.int64)].reshape(len(rows), -1)
        share = (counts / len(words)).astype(np.float32)
        mean = share @ found
        spread = np.sqrt(np.maximum(share @ (found * found) - mean * mean, 0))
        return np.concatenate([mean, spread, [np.log1p(len(words)) / 10, len(rows) / len(words)]]).astype(np.float32)


@dataclass
class QualityModel:
    """Word vectors, the scaling of features, two layers and the temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((features - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -50, 50)))


def fitted(vectors: np.ndarray, x: np.ndarray, y: np.ndarray, hidden: int = 32, rounds: int = 40) -> QualityModel:
    """Train the network on four fifths of the rows and its temperature on the rest."""
    rng = np.random.default_rng(11)
    order = rng.permutation(len(x))
    held, own = order[::5], np.delete(order, slice(None, None, 5))
    model = QualityModel(vectors, x.mean(axis=0), x.std(axis=0) + 1e-3,
                         [rng.normal(0, FEATURES ** -0.5, (FEATURES, hidden)), np.zeros(hidden),
                          rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)])
    scaled = (x - model.centre) / model.scale
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in model.layers]
    step = 0
    for _ in range(rounds):
        rng.shuffle(own)
        for start in range(0, len(own), 128):
            rows = own[start:start + 128]
            w1, b1, w2, b2 = model.layers
            inner = np.maximum(scaled[rows] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2, -50, 50))) - y[rows]) / len(rows)
            back = np.outer(error, w2) * (inner > 0)
            slopes = [scaled[rows].T @ back + 1e-4 * w1, back.sum(axis=0), inner.T @ error, error.sum(keepdims=True)]
            step += 1
            for param, slope, (first, second) in zip(model.layers, slopes, moments):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope * slope - second)
                param -= 0.002 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    if len(held):
        logits, truth = model.logits(x[held]), y[held]
        loss = {t: np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean()
                for t in np.geomspace(0.25, 8, 41)}
        model.temperature = float(min(loss, key=loss.get))
    return model


def trained(docs: DataFrame, labelled: DataFrame, label: str, text_col: str = "text") -> QualityModel:
    """A model whose word vectors come from all of ``docs``.

    The network learns ``label`` (0 or 1) from all rows of ``labelled``, a
    bounded sample that has the texts too: their features, not their texts,
    are gathered in one place.  Rows without a label are left out; without any
    row the score is one half for every text.
    """
    vectors = word_vectors(docs, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pooling = Pooling(shared.value)
        for batch in batches:
            rows = [pooling.features(text.as_py()).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["label", "features"])

    rows = (labelled.where(F.col(label).isNotNull())
                    .select(F.col(label).cast("int").alias("label"), F.col(text_col).cast("binary").alias("text"))
                  .mapInArrow(pooled, "label int, features binary").orderBy("features").collect())
    if not rows:
        return QualityModel(vectors, np.zeros(FEATURES), np.ones(FEATURES),
                            [np.zeros((FEATURES, 1)), np.zeros(1), np.zeros(1), np.zeros(1)])
    return fitted(vectors, np.stack([np.frombuffer(r["features"], np.float32) for r in rows]).astype(float),
                  np.array([r["label"] for r in rows], float))


def scored(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id, ``text`` hash and ``score``: how likely label 1 is, 0 to 1.

    Null and empty texts, which have no words, get one and the same score.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pooling = Pooling(shared.value.vectors)
        for batch in batches:
            features = [pooling.features(text.as_py()) for text in batch.column(2)]
            scores = shared.value.scores(np.array(features)) if features else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores, pa.float64())],
                                             ["id", "hash", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"),
                        F.col(text_col).cast("binary").alias("text"))
                .mapInArrow(run, f"id {kind}, hash long, score double").withColumnRenamed("id", id_col))


def accepted(docs: DataFrame, model: QualityModel, least: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores ``least`` or more.

    Null and empty texts all get one score, so all of them stay or all go.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pooling = Pooling(shared.value.vectors)
        for batch in batches:
            features = [pooling.features((text.as_py() or "").encode()) for text in batch.column(place)]
            if features:
                yield batch.filter(pa.array(shared.value.scores(np.array(features)) >= least))

    return docs.mapInArrow(run, docs.schema)
