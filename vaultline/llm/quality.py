"""Quality of documents: random-indexing word vectors, pooled, then a small neural network.

Random indexing gives each word a fixed sparse random vector and adds up, over a
sample of texts, the random vectors of the words around it; words used alike get
alike vectors without any matrix factorisation. Words share ``ROWS`` hashed rows,
so the table has a fixed size and unseen words have vectors too. A document is
the mean of its words' vectors with a few figures on how much it repeats itself.
A network of two layers scores it, and a temperature fitted on rows that the
network has not seen turns scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm import words as w
from vaultline.llm.labelled import held_out, labelled_sample

ROWS, SIZE, ONES, WINDOW, HIDDEN = 8192, 48, 6, 2, 24
#: Labelled rows that the classifier is fitted on, about.
SAMPLE_ROWS = 20_000
SUMS = 8
_DOCS = 256


class Model(NamedTuple):
    vectors: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float


def index_vectors() -> np.ndarray:
    """The fixed random vector of each row: ``ONES`` places of +1 or -1."""
    rng = np.random.default_rng(11)
    out = np.zeros((ROWS, SIZE), np.float32)
    places = rng.random((ROWS, SIZE)).argsort(axis=1)[:, :ONES]
    np.put_along_axis(out, places, rng.choice(np.float32([-1, 1]), (ROWS, ONES)), axis=1)
    return out


def _rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row of each token of all texts, and the texts' bounds."""
    found = w.hash_words(column, w.TOKEN_CLASSES)
    return (found.hashes % np.uint64(ROWS)).astype(np.int64), found.offsets


def context_sums(sample: DataFrame) -> np.ndarray:
    """For each row the sum of the index vectors around its words, over the sample.

    At most ``SUMS`` tasks send a table of sums each, whatever the number of partitions.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, total = index_vectors(), np.zeros((ROWS, SIZE), np.float64)
        for batch in batches:
            for block in w.blocks(batch, "text", 1 << 20):
                rows, bounds = _rows(block.column("text"))
                doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                for step in range(1, WINDOW + 1):
                    near = doc[step:] == doc[:-step]
                    a, b = rows[:-step][near], rows[step:][near]
                    for to, other in ((a, b), (b, a)):
                        for d in range(SIZE):
                            total[:, d] += np.bincount(to, index[other, d], ROWS)
        yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["sums"])
    parts = sample.select("text").coalesce(SUMS).mapInArrow(run, "sums binary").collect()
    return sum((np.frombuffer(p["sums"], np.float32).reshape(ROWS, SIZE) for p in parts), np.zeros((ROWS, SIZE), np.float32))


def word_vectors(sums: np.ndarray) -> np.ndarray:
    """Each row's own index vector plus the direction of its contexts."""
    sums = sums - sums.mean(axis=0)
    norm = np.linalg.norm(sums, axis=1, keepdims=True)
    return index_vectors() / np.sqrt(ONES) + np.divide(sums, norm, out=np.zeros_like(sums), where=norm > 0)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Features of each text: mean word vector, log length, and how much the text repeats itself. Blank texts are 0."""
    rows, bounds = _rows(column)
    n = np.diff(bounds)
    out = np.zeros((len(n), SIZE + 5), np.float32)
    doc = np.repeat(np.arange(len(n)), n)
    for at in range(0, len(n), _DOCS):
        to = min(at + _DOCS, len(n))
        part = slice(bounds[at], bounds[to])
        counts = np.bincount((doc[part] - at) * ROWS + rows[part], minlength=(to - at) * ROWS).reshape(-1, ROWS)
        share = counts.astype(np.float32) / np.maximum(n[at:to, None], 1)
        out[at:to, :SIZE] = share @ vectors
        # the squared length of the mean index vector, in expectation, and the share of different words
        out[at:to, SIZE] = np.log(np.maximum((share ** 2).sum(axis=1), 1e-6)) * (n[at:to] > 0)
        out[at:to, SIZE + 1] = (counts > 0).sum(axis=1) / np.maximum(n[at:to], 1)
    out[:, SIZE + 2] = np.log1p(n)
    for step in (1, 2):
        same = (rows[step:] == rows[:-step]) & (doc[step:] == doc[:-step])
        out[:, SIZE + 2 + step] = np.bincount(doc[step:][same], minlength=len(n)) / np.maximum(n, 1)
    return out


def _logits(layers: tuple[np.ndarray, ...], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    a, b, c, d = layers
    hidden = np.tanh(x @ a + b)
    return hidden, hidden @ c + d[0]


def probability(model: Model, features: np.ndarray) -> np.ndarray:
    x = (features - model.center) / model.scale
    return 1 / (1 + np.exp(-np.clip(_logits(model.layers, x)[1] / model.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, epochs: int = 60, decay: float = 1e-3) -> tuple[np.ndarray, ...]:
    """Two layers fitted by Adam on the logistic loss."""
    rng = np.random.default_rng(5)
    layers = [rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN), np.zeros(1)]
    first, second, t = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 256):
            rows, t = order[at:at + 256], t + 1
            hidden, logit = _logits(layers, x[rows])
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (1 - hidden ** 2)
            slopes = [x[rows].T @ back + decay * layers[0], back.sum(axis=0), hidden.T @ error + decay * layers[2],
                      np.array([error.sum()])]
            for p, g, m, v in zip(layers, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.003 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return tuple(layers)


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits under which unseen labels are likeliest."""
    def loss(t: float) -> float:
        return float(np.mean(np.logaddexp(0, logits / t) - y * logits / t))
    return float(min(np.geomspace(0.25, 8, 61), key=loss)) if len(y) else 1.0


def fit(sample: DataFrame) -> Model:
    """Fit word vectors, network and temperature on a bounded sample (text, label)."""
    vectors = word_vectors(context_sums(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in w.blocks(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f.tobytes() for f in pooled(block.column("text"), vectors)], pa.binary()),
                     block.column("label")], ["features", "label"])
    rows = sorted((bytes(r["features"]), r["label"]) for r in sample.mapInArrow(run, "features binary, label int").collect())
    x = np.array([np.frombuffer(f, np.float32) for f, _ in rows], np.float64).reshape(-1, SIZE + 5)
    y = np.array([label for _, label in rows], np.float64)
    center, scale = (x.mean(axis=0), x.std(axis=0) + 1e-6) if len(x) else (np.zeros(SIZE + 5), np.ones(SIZE + 5))
    x = (x - center) / scale
    unseen = np.random.default_rng(3).random(len(x)) < 0.2
    layers = fit_network(x[~unseen], y[~unseen])
    return Model(vectors, center, scale, layers, fit_temperature(_logits(layers, x[unseen])[1], y[unseen]))


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score): the probability that each whole text is good. Null texts score as empty ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in w.blocks(batch, "text"):
                score = probability(model, pooled(block.column("text"), model.vectors))
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(score, pa.float64())], ["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def quality_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Fit on labelled documents that are not held out, then score every document."""
    model = fit(labelled_sample(docs, labels, "quality", sample_rows))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                             (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns, scored inside the scan."""
    model = fit(labelled_sample(docs, labels, "quality", sample_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in w.blocks(batch, "text"):
                yield block.filter(pa.array(probability(model, pooled(block.column("text"), model.vectors)) >= threshold))
    return docs.mapInArrow(run, docs.schema)
