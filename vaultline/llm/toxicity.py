"""Toxic documents by a classifier that ignores which group a text mentions.

A logistic model over the words that a text holds learns insults, but also the
names of groups that insults are aimed at. (Words count whole and by their first
letters, so that inflected and compound insults are known by their stems.) To undo that, identity terms in the
labelled texts are swapped for others of their kind, and fitting penalises any
difference between the scores of a text and its swapped twin, so that a neutral
mention of a group does not raise the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm import words as w
from vaultline.llm.labelled import held_out, labelled_sample

#: Identity terms by kind; each is swapped for the next of its kind.
IDENTITIES = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"), ("muslims", "christians", "jews", "hindus", "buddhists"),
    ("black", "white", "asian", "latino"), ("african", "european", "american", "arab", "mexican", "chinese", "indian"),
    ("immigrants", "refugees", "citizens", "natives"), ("old", "young"), ("disabled", "blind", "deaf"),
)
_NEXT = {a: b for kind in IDENTITIES for a, b in zip(kind, kind[1:] + kind[:1])}
_TERMS = re.compile(rf"\b(?:{'|'.join(_NEXT)})\b")
SAMPLE_ROWS = 20_000
#: Words tell the classes apart when their z-score reaches this; at most so many are used.
LEAST_Z, MOST_WORDS = 5.0, 400
#: Bytes of the word beginnings that count as features beside whole words.
STEMS = (4, 5, 6, 7)
#: A telling word is one feature when it occurs, one more when it occurs twice, and so on: one insulting stem may be
#: chance in a long text, several are not.
LEVELS = 3
_WORDS = np.where(w.TOKEN_CLASSES == 1, 1, 0).astype(np.uint8)


class Model(NamedTuple):
    words: np.ndarray
    weights: np.ndarray
    bias: float


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings of several texts, and the text of each."""
    found = w.hash_words(pc.utf8_lower(column.cast(pa.large_string())), _WORDS, heads=STEMS)
    doc = np.repeat(np.arange(len(column)), np.diff(found.offsets))
    longer = [found.ends - found.starts > n for n in STEMS]
    return (np.concatenate([found.hashes, *(h[i] for h, i in zip(found.heads, longer))]),
            np.concatenate([doc, *(doc[i] for i in longer)]))


def swap_identities(text: str | None) -> str | None:
    """The lower-cased text with each identity term replaced by the next of its kind."""
    return text and _TERMS.sub(lambda m: _NEXT[m[0]], text.lower())


def telling_words(sample: DataFrame) -> np.ndarray:
    """Sorted features whose share of texts differs between the labels beyond chance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in w.blocks(batch, "text"):
                words, doc = _features(block.column("text"))
                pairs = np.unique(np.rec.fromarrays([words, doc]))
                every, which = np.unique(pairs.f0, return_inverse=True)
                toxic = block.column("label").to_numpy()[pairs.f1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(every.view(np.int64)), pa.array(np.bincount(which)),
                     pa.array(np.bincount(which, toxic).astype(np.int64))], ["word", "n", "bad"])
    share = sample.agg(F.avg("label")).first()[0] or 0.0
    counts = sample.mapInArrow(run, "word long, n long, bad long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    z = F.abs(F.col("bad") - F.col("n") * share) / F.sqrt(F.greatest(F.col("n") * share * (1 - share), F.lit(1.0)))
    best = counts.withColumn("z", z).where(F.col("z") >= LEAST_Z).orderBy(F.desc("z"), "word").limit(MOST_WORDS)
    return np.unique(np.array([r["word"] for r in best.collect()], np.int64).view(np.uint64))


def _present(column: pa.Array, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and feature of each telling word at each level that it reaches."""
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes, doc = _features(column)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    hit = words[at] == hashes
    pairs, n = np.unique(doc[hit] * len(words) + at[hit], return_counts=True)
    doc, word = pairs // len(words), pairs % len(words)
    levels = [(doc[n > k], word[n > k] * LEVELS + k) for k in range(LEVELS)]
    return np.concatenate([d for d, _ in levels]), np.concatenate([f for _, f in levels])


def _length(column: pa.Array) -> np.ndarray:
    """Length of each text on a scale of about 0 to 2: long texts hold more words by chance."""
    return np.log1p(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)) / 6


def labelled_twins(sample: DataFrame, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each sampled text, what changes of them in twins that differ, and the labels."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in w.blocks(batch, "text"):
                texts = block.column("text")
                columns = []
                for column in (texts, pa.array([swap_identities(t) for t in texts.to_pylist()], pa.string())):
                    holds = np.zeros((len(texts), LEVELS * len(words)), bool)
                    holds[_present(column, words)] = True
                    columns.append(pa.array([np.packbits(row).tobytes() for row in holds], pa.binary()))
                yield pa.RecordBatch.from_arrays([*columns, block.column("label"), pa.array(_length(texts), pa.float64())],
                                                 ["own", "twin", "label", "length"])
    rows = sorted((bytes(r["own"]), bytes(r["twin"]), r["label"], r["length"]) for r in
                  sample.mapInArrow(run, "own binary, twin binary, label int, length double").collect())
    length = np.array([r[3] for r in rows], np.float32)

    def matrix(sets: list[bytes], last: np.ndarray) -> np.ndarray:
        out = np.zeros((len(sets), LEVELS * len(words) + 1), np.float32)
        if len(words) and sets:
            bits = np.frombuffer(b"".join(sets), np.uint8).reshape(len(sets), -1)
            out[:, :-1] = np.unpackbits(bits, axis=1, count=LEVELS * len(words))
        out[:, -1] = last
        return out
    other = [i for i, r in enumerate(rows) if r[0] != r[1]]
    apart = matrix([rows[i][0] for i in other], length[other]) - matrix([rows[i][1] for i in other], length[other])
    return matrix([r[0] for r in rows], length), apart, np.array([r[2] for r in rows], np.float32)


def fit_weights(x: np.ndarray, apart: np.ndarray, y: np.ndarray, fairness: float, decay: float = 1e-4,
                steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic weights, with ``fairness`` times the mean squared difference between twins' logits.

    ``apart`` has the differences between the features of texts and of their twins.
    """
    weights, bias = np.zeros(x.shape[1], np.float32), float(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3))) if len(y) else -3.0
    m, v = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for t in range(1, steps + 1 if len(y) else 1):
        error = 1 / (1 + np.exp(-np.clip(x @ weights + bias, -30, 30))) - y
        slope = x.T @ error / len(y) + decay * weights
        if len(apart):
            slope += 2 * fairness * apart.T @ (apart @ weights) / len(apart)
        g = np.r_[slope, error.mean()]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        move = 0.1 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
        weights, bias = (weights - move[:-1]).astype(np.float32), bias - float(move[-1])
    return weights, bias


def fit(sample: DataFrame, fairness: float = 1.0) -> Model:
    """Fit on a bounded sample (text, label)."""
    words = telling_words(sample)
    own, apart, y = labelled_twins(sample, words)
    return Model(words, *fit_weights(own, apart, y, fairness))


def score_texts(column: pa.Array, model: Model) -> np.ndarray:
    """Probability that each text is toxic; each telling word counts once, wherever it stands."""
    doc, word = _present(column, model.words)
    logit = model.bias + model.weights[-1] * _length(column) + np.bincount(doc, model.weights[word], len(column))
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every whole text. Null texts score as empty ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in w.blocks(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(score_texts(block.column("text"), model), pa.float64())],
                    ["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def toxicity_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Fit on labelled documents that are not held out, then score every document."""
    model = fit(labelled_sample(docs, labels, "toxic", sample_rows))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                              (F.col("score") >= threshold).cast("int").alias("predicted"))
