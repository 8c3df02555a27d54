"""A document quality classifier: a factorisation machine over words and structure.

The inputs of a score are hashed words, figures about a text's structure and its length.
The model weighs each input and, through eight-dimensional vectors, each pair of inputs.
All pairs are summed in time linear in the inputs, since the sum over pairs of products
equals half the square of the sum less the sum of the squares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcast.llm.tasks import map_batches
from funnelcast.llm.wordhash import word_hashes, word_table

WORD_BITS = 13
FACTORS = 8
# Labelled documents that the model learns from, at most; chosen by a hash of their id.
TRAINING_ROWS = 8_000
EPOCHS = 12

_WORDS = word_table(b" \t\n\x0b\x0c\r")
_CLASSES = {"upper": bytes(range(65, 91)), "lower": bytes(range(97, 123)), "digits": b"0123456789",
            "stops": b".,;:'\"()-?", "marks": b"!#$%&*+/<=>@[\\]^_`{|}~", "lines": b"\n"}
_OCTETS = np.zeros((256, len(_CLASSES)))
for _i, _octets in enumerate(_CLASSES.values()):
    _OCTETS[list(_octets), _i] = 1
STRUCTURE = len(_CLASSES) + 6
SIZE = (1 << WORD_BITS) + STRUCTURE


def _inputs(text: bytes, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and values of one text's inputs that aren't zero."""
    figures = np.zeros(STRUCTURE)
    if text:
        figures[:len(_CLASSES)] = np.sqrt(np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _OCTETS / len(text))
        figures[-2] = np.log1p(len(text)) / 12
    figures[-1] = 1
    slots = (words >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    index, counts = np.unique(slots, return_counts=True)
    if len(words):
        pairs = words[1:] * np.uint64(3) + words[:-1]
        figures[-6] = len(index) / min(len(words), 1 << WORD_BITS)
        figures[-5] = (len(np.unique(pairs)) + 1) / len(words)
        figures[-4] = counts.max() / len(words)
        figures[-3] = np.minimum(len(text) / len(words) / 20, 2)
    values = np.sqrt(counts)
    values = 0.5 * values / max(np.linalg.norm(values), 1)
    return (np.concatenate((index, np.arange(SIZE - STRUCTURE, SIZE))).astype(np.int32),
            np.concatenate((values, figures)).astype(np.float32))


def text_inputs(texts: list[str | None]):
    whole = [(text or "").encode() for text in texts]
    for text, words in zip(whole, word_hashes([text.translate(_WORDS) for text in whole]), strict=True):
        yield _inputs(text, words)


@dataclass
class FactorisationMachine:
    """``bias + w.x + sum over pairs <v_i, v_j> x_i x_j``, squeezed into 0 to 1."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, index: np.ndarray, values: np.ndarray) -> float:
        scaled = self.vectors[index] * values[:, None]
        pairs = 0.5 * (np.square(scaled.sum(axis=0)) - np.square(scaled).sum(axis=0)).sum()
        return float(_sigmoid(self.bias + self.weights[index] @ values + pairs))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = EPOCHS,
        rate: float = 0.05, decay: float = 1e-5) -> FactorisationMachine:
    """Learn by adaptive gradient steps on small batches; the same rows give the same model.

    Both labels weigh alike however rare one is. With one label only, or none, the model
    answers with that label's share, or 0.5.
    """
    share = float(labels.mean()) if len(labels) else 0.5
    weights, vectors = np.zeros(SIZE), np.random.default_rng(4).normal(0, 0.05, (SIZE, FACTORS))
    if share in (0, 1) or not len(labels):
        return FactorisationMachine(12 * (share - 0.5), weights, np.zeros_like(vectors))
    balance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    seen_w, seen_v = np.full(SIZE, 1e-6), np.full((SIZE, FACTORS), 1e-6)
    order = np.random.default_rng(5)
    for _ in range(epochs):
        for batch in np.array_split(order.permutation(len(rows)), max(1, len(rows) // 128)):
            sizes = np.array([len(rows[i][0]) for i in batch])
            starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            index = np.concatenate([rows[i][0] for i in batch])
            x = np.concatenate([rows[i][1] for i in batch]).astype(np.float64)
            scaled = vectors[index] * x[:, None]
            sums = np.add.reduceat(scaled, starts)
            raw = np.add.reduceat(weights[index] * x, starts) + 0.5 * (
                np.square(sums) - np.add.reduceat(np.square(scaled), starts)).sum(axis=1)
            error = (_sigmoid(raw) - labels[batch]) * balance[batch] / len(batch)
            pull = np.repeat(error, sizes) * x
            slope = np.bincount(index, pull, SIZE) + decay * weights
            seen_w += slope ** 2
            weights -= rate * slope / np.sqrt(seen_w)
            turn = pull[:, None] * (np.repeat(sums, sizes, axis=0) - scaled)
            slope = np.stack([np.bincount(index, turn[:, f], SIZE) for f in range(FACTORS)], axis=1) + decay * vectors
            seen_v += slope ** 2
            vectors -= rate * slope / np.sqrt(seen_v)
    return FactorisationMachine(0.0, weights, vectors)


def held_out() -> Column:
    """Rows that no model may learn from: a third of all ids."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def train(documents: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on up to ``most_rows`` labelled documents that aren't held out.

    ``labels`` gives ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a null in either are
    left out. Only the inputs of those documents reach the driver, one for each id.
    """
    known = (labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
             .where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
             .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most_rows))

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        inputs = list(text_inputs(batch.column("text").to_pylist()))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("quality"), pa.array([i.tobytes() for i, _ in inputs], pa.binary()),
             pa.array([x.tobytes() for _, x in inputs], pa.binary())], ["doc_id", "quality", "inputs", "x"])

    rows = (documents.select("doc_id", "text").join(known, "doc_id").groupBy("doc_id")
            .agg(F.min(F.struct("text", "quality")).alias("first")).select("doc_id", "first.quality", "first.text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = map_batches(rows, describe, f"doc_id {kind}, quality int, inputs binary, x binary").collect()
    found.sort(key=lambda r: (r.doc_id, r.quality, bytes(r.x)))
    return fit([(np.frombuffer(r.inputs, np.int32), np.frombuffer(r.x, np.float32)) for r in found],
               np.array([r.quality for r in found], dtype=float))


def quality_scores(documents: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher is better) from each whole text.

    A null text scores as an empty one. Further columns are kept, except an earlier ``score``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = [shared.value.score(*x) for x in text_inputs(batch.column("text").to_pylist())]
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())], batch.schema.names)

    rows = documents.drop("score").withColumn("score", F.lit(None).cast("double"))
    return map_batches(rows, score, rows.schema)
