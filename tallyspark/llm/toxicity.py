"""Toxicity by logistic regression over hashed word n-grams, learned with FTRL-proximal.

Features are words, word pairs and pairs with one word between them, hashed
into ``2 ** BITS`` places. Each place has its own learning rate, and an L1
penalty leaves most weights at exactly zero, so the model is a short list of
places and weights that every task can hold. Shards of the labelled sample
are learned side by side and their weights averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.samples import labelled_sample
from tallyspark.llm.words import plain_words, word_hashes

BITS = 20
_PAIR, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_DOWN = np.uint64(64 - BITS)
_BIAS = 0


def features(text: str) -> np.ndarray:
    """Hashed places of a text's words, pairs and skip pairs; a place may repeat. Place 0 is the constant."""
    h = word_hashes.of(plain_words(text.lower()))
    pairs = (h[:-1] * _PAIR) ^ h[1:]
    skips = (h[:-2] * _SKIP) ^ h[2:]
    return np.concatenate([np.array([_BIAS]), np.concatenate([h * _PAIR, pairs * _SKIP, skips * _PAIR]) >> _DOWN]).astype(np.int64)


def learn_ftrl(
    rows: list[tuple[np.ndarray, float]], epochs: int = 3, alpha: float = 3.0, beta: float = 1.0, l1: float = 6.0, l2: float = 0.0
) -> np.ndarray:
    """Weights after ``epochs`` passes over (distinct places, label), in the order given.

    The defaults gave the lowest log loss in four-fold cross-validation on training rows.
    """
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(i):
        free = np.where(np.abs(z[i]) > l1, z[i] - np.sign(z[i]) * l1, 0.0)
        return -free / ((beta + np.sqrt(n[i])) / alpha + l2)

    for _ in range(epochs):
        for places, label in rows:
            w = weights(places)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            before = n[places]
            n[places] = before + gradient**2
            z[places] += gradient - (np.sqrt(n[places]) - np.sqrt(before)) / alpha * w
    return weights(slice(None))


def _learn_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [
        (i, np.unique(features(text)), float(label > 0))
        for b in batches
        for i, text, label in zip(b.column("id").to_pylist(), b.column("text").to_pylist(), b.column("label").to_pylist())
    ]
    if rows:
        # A fixed order that is unrelated to the ids' own makes the result repeatable.
        rows.sort(key=lambda r: (r[0] * 2654435761 % 4294967296, r[2]))
        w = learn_ftrl([r[1:] for r in rows])
        places = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(w[places])], names=["place", "weight"])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: Column,
    sample_rows: int = 40_000,
    shard_rows: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> np.ndarray:
    """Weights by place, learned from at most about ``sample_rows`` labelled texts.

    ``label`` is 0 or 1, or null to leave a row out. Without labelled rows all weights are zero.
    """
    sample = labelled_sample(docs, labels, id_col, text_col, label, sample_rows)
    shards = max(1, min(-(-labels.where(label.isNotNull()).count() // shard_rows), -(-sample_rows // shard_rows)))
    learned = sample.repartition(shards, "id").mapInArrow(_learn_shard, "place int, weight double")
    found = learned.groupBy("place").agg(F.sum("weight").alias("weight")).collect()
    weights = np.zeros(1 << BITS, np.float32)
    for place, weight in found:
        weights[place] = weight / shards
    return weights


def score_toxicity(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every row, from its whole text.

    A null text scores as an empty one, by the constant alone. Repeated rows and null ids are scored like any other.
    """
    places = np.flatnonzero(weights)
    compact = docs.sparkSession.sparkContext.broadcast((places, weights[places]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = np.zeros(1 << BITS, np.float32)
        at, values = compact.value
        w[at] = values

        def score(text: str) -> float:
            found = features(text)
            return 1 / (1 + np.exp(-float(w[np.unique(found[w[found] != 0])].sum())))

        for batch in batches:
            scores = [score(text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, "doc_id long, score double")
