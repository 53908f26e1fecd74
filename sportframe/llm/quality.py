"""Quality of documents: random-indexing word vectors under a small neural network.

Every word has a fixed sparse random vector. A word's meaning vector is the sum of the random
vectors of its neighbours over the whole corpus; a document is pooled from its words' vectors.
Words are hashed to a fixed number of rows, so the vectors have one size for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportframe.llm.textcodes import Words, char_words, letters_digits_signs, mix, runs

ROWS, SIZE = 1 << 13, 32
REACH = 2  # neighbours on either side
HIDDEN = 24


@dataclass
class QualityModel:
    """Word vectors, scaling of the pooled features, the two layers and their temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float


def _rows(words: Words) -> np.ndarray:
    return (words.hash & np.uint64(ROWS - 1)).astype(np.int64)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit context vectors of all word rows, from every text of ``docs``."""

    def contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ROWS * SIZE)
        for batch in batches:
            for _, texts in runs([t or "" for t in batch.column("text").to_pylist()]):
                words = char_words(texts, letters_digits_signs())
                own, code = _rows(words) * SIZE, mix(words.hash)
                spots = [(code >> np.uint64(8 * k)).astype(np.int64) % SIZE for k in (1, 2)]
                for gap in range(1, REACH + 1):
                    near = np.flatnonzero(words.row[gap:] == words.row[:-gap]) if len(own) > gap else np.zeros(0, np.int64)
                    for a, b in ((near, near + gap), (near + gap, near)):
                        for spot, sign in zip(spots, (1, -1), strict=True):
                            total += sign * np.bincount(own[a] + spot[b], minlength=ROWS * SIZE)
        yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["sums"])

    parts = docs.select("text").mapInArrow(contexts, "sums binary").rdd.map(lambda r: np.frombuffer(r[0], np.float32).astype(np.float64))
    if parts.getNumPartitions() == 0:
        return np.zeros((ROWS, SIZE), np.float32)
    sums = parts.treeReduce(np.add, depth=3).reshape(ROWS, SIZE)
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(texts: list[str], vectors: np.ndarray) -> np.ndarray:
    """Per text: mean, mean square and mean product with the next word, and its log length."""
    out = np.zeros((len(texts), 3 * SIZE + 1), np.float32)
    for first, part in runs(texts):
        words = char_words(part, letters_digits_signs())
        size = np.diff(words.first)
        held = np.flatnonzero(size)
        if not len(held):
            continue
        v = vectors[_rows(words)]
        following = np.zeros_like(v)
        following[:-1] = v[:-1] * v[1:]
        following[words.first[held + 1] - 1] = 0  # the next word is another text's
        for k, x in enumerate((v, v * v, following)):
            out[first + held, k * SIZE : (k + 1) * SIZE] = np.add.reduceat(x, words.first[held]) / size[held, None]
        out[first + held, -1] = np.log1p(size[held])
    return out


def _forward(x: np.ndarray, layers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ layers[0] + layers[1])
    return hidden, hidden @ layers[2] + layers[3][0]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, epochs: int = 60, decay: float = 1e-3) -> tuple[list[np.ndarray], float]:
    """Two layers by Adam on four fifths of the rows, then the temperature on the last fifth."""
    rng = np.random.default_rng(7)
    order = rng.permutation(len(x))
    held, used = order[: len(x) // 5], order[len(x) // 5 :]
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array([np.log((y.sum() + 1) / (len(y) - y.sum() + 1))])]
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(used), max(1, len(used) // 128)):
            hidden, out = _forward(x[part], layers)
            error = (_sigmoid(out) - y[part]) / max(1, len(part))
            back = error[:, None] * layers[2] * (1 - hidden**2)
            slopes = [x[part].T @ back + decay * layers[0], back.sum(0), hidden.T @ error + decay * layers[2], np.array([error.sum()])]
            step += 1
            for w, g, m, v in zip(layers, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    out = _forward(x[held], layers)[1]
    heat = np.geomspace(0.25, 8, 60)
    loss = [-np.mean(np.log(np.where(y[held] == 1, p := _sigmoid(out / t), 1 - p) + 1e-12)) if len(held) else t for t in heat]
    return layers, float(heat[int(np.argmin(loss))])


def train_quality(docs: DataFrame, examples: DataFrame) -> QualityModel:
    """Word vectors from every text of ``docs``, the network from ``examples`` (text, label)."""
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pool(batch.column("text").to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([pa.array(list(x)), batch.column("label")], ["x", "label"])

    rows = examples.select("text", "label").mapInArrow(features, "x array<float>, label int").toArrow()
    x = rows["x"].combine_chunks().values.to_numpy().astype(np.float64).reshape(-1, 3 * SIZE + 1) if len(rows) else np.zeros((0, 3 * SIZE + 1))
    y = rows["label"].to_numpy().astype(np.float64)
    order = np.lexsort((*x.T, y))  # whatever the order in which Spark returns the rows
    x, y = x[order], y[order]
    mean, spread = (x.mean(0), x.std(0) + 1e-3) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    layers, temperature = fit_network((x - mean) / spread, y)
    return QualityModel(vectors, mean, spread, layers, temperature)


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """``keep`` (default: all columns) of every row with ``score``, the chance of good quality.

    The whole ``text`` counts; null is scored as empty. A column named score is replaced; other
    columns, nulls and repeated rows stay.
    """
    keep = [c for c in keep or docs.columns if c != "score"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = shared.value
            x = (pool([t or "" for t in batch.column("text").to_pylist()], m.vectors) - m.mean) / m.spread
            score = _sigmoid(_forward(x, m.layers)[1] / m.temperature)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(score)], [*keep, "score"])

    return docs.select(*{*keep, "text"}).mapInArrow(predict, docs.select(*keep, F.lit(0.0).alias("score")).schema)
