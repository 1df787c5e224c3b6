"""A quality classifier: a generalised additive model with pairwise interactions.

Documents are described by a few surface measures. Shallow trees are boosted
on one measure at a time, in turn, which leaves one lookup table per measure;
then the pairs that explain most of what remains get tables of their own. A
score is the sum of table entries, so the model can be read and scoring is a
few vectorised additions per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.samples import labelled_sample

MEASURES = [
    "words", "word_length", "symbols", "upper_case", "digits", "same_word_next",
    "distinct_words", "repeated_sentences", "exclamation", "bars", "words_per_sentence", "words_per_line",
]
_LETTERS = bytes([*range(65, 91), *range(97, 123), *range(128, 256), 32, 10])
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"


def measures(text: str) -> list[float]:
    """The measures of one whole text; all zero for an empty one."""
    raw, words = text.encode("utf-8", "replace"), text.split()
    if not words:
        return [0.0] * len(MEASURES)
    size, n = len(raw), len(words)
    sentences = text.replace("\n", " ").split(". ")
    return [
        float(np.log1p(n)),
        size / n,
        len(raw.translate(None, _LETTERS)) / size,
        (size - len(raw.translate(None, _UPPER))) / size,
        (size - len(raw.translate(None, _DIGITS))) / size,
        sum(map(eq, words, words[1:])) / n,
        len(set(words)) / n**0.8,
        1 - len(set(sentences)) / len(sentences),
        raw.count(b"!") / n,
        raw.count(b"|") / n,
        float(np.log1p(n / len(sentences))),
        float(np.log1p(n / (raw.count(b"\n") + 1))),
    ]


@dataclass
class AdditiveModel:
    """Lookup tables over binned measures; their sum is the log-odds of label 1."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], "right") for j, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        total = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            total += table[b[:, j]]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[b[:, i] // _COARSE, b[:, j] // _COARSE]
        return 1 / (1 + np.exp(-total))


_BINS = 32
_COARSE = 4  # a pair's table joins this many bins of a measure
_SHRINK = 5.0  # rows' worth of doubt about a leaf


def _step(bins: np.ndarray, size: int, gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Newton steps of the best tree of up to four leaves over one ordered measure, and its gain."""
    g, h = np.bincount(bins, gradient, size), np.bincount(bins, weight, size)
    out = np.zeros(size)
    gain = lambda a, b: a * a / (b + _SHRINK * 0.25)

    def split(lo: int, hi: int, depth: int) -> float:
        cg, ch = np.cumsum(g[lo:hi]), np.cumsum(h[lo:hi])
        if depth and hi - lo > 1:
            parts = gain(cg[:-1], ch[:-1]) + gain(cg[-1] - cg[:-1], ch[-1] - ch[:-1])
            k = int(np.argmax(parts))
            if parts[k] > gain(cg[-1], ch[-1]) + 1e-9:
                return split(lo, lo + k + 1, depth - 1) + split(lo + k + 1, hi, depth - 1)
        out[lo:hi] = cg[-1] / (ch[-1] + _SHRINK * 0.25)
        return gain(cg[-1], ch[-1])

    return out, split(0, size, 2)


def fit_additive(x: np.ndarray, y: np.ndarray, rounds: int = 150, pairs: int = 5, rate: float = 0.15) -> AdditiveModel:
    """Fit the tables; with one class or no rows, the model gives the smoothed share of label 1."""
    share = (y.sum() + 1) / (len(y) + 2)
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, _BINS + 1)[1:-1])) if len(x) else np.zeros(0) for j in range(x.shape[1])]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges])
    if len(set(y.tolist())) < 2:
        return model
    b, total = model.bins(x), np.full(len(x), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            step, _ = _step(b[:, j], len(table), *slopes())
            table += rate * step
            total += rate * step[b[:, j]]
    side = _BINS // _COARSE
    cell = lambda i, j: b[:, i] // _COARSE * side + b[:, j] // _COARSE
    g, h = slopes()
    worth = {
        (i, j): float((np.bincount(cell(i, j), g, side * side) ** 2 / (np.bincount(cell(i, j), h, side * side) + _SHRINK)).sum())
        for i in range(x.shape[1])
        for j in range(i)
    }
    model.pairs = sorted(worth, key=worth.get, reverse=True)[:pairs]
    model.pair_tables = [np.zeros((side, side)) for _ in model.pairs]
    for _ in range(rounds // 3):
        for (i, j), table in zip(model.pairs, model.pair_tables):
            (g, h), at = slopes(), cell(i, j)
            step = np.bincount(at, g, side * side) / (np.bincount(at, h, side * side) + _SHRINK)
            table += rate * step.reshape(side, side)
            total += rate * step[at]
    return model


def _measured(texts: list[str | None]) -> np.ndarray:
    return np.array([measures(t or "") for t in texts]).reshape(-1, len(MEASURES))


def _measure_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = _measured(batch.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(x.tolist(), pa.list_(pa.float64())), batch.column("label")], names=["x", "label"])


def fit_quality(
    docs: DataFrame, labels: DataFrame, label: Column, sample_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text"
) -> AdditiveModel:
    """Learn ``label`` (0 or 1, null to leave a row out) from at most about ``sample_rows`` labelled texts."""
    sample = labelled_sample(docs, labels, id_col, text_col, label, sample_rows)
    rows = sample.mapInArrow(_measure_rows, "x array<double>, label int").collect()
    # In a fixed order, sums and so the model come out the same on every run.
    rows.sort(key=lambda r: (r.x, r.label))
    x = np.array([r.x for r in rows]).reshape(-1, len(MEASURES))
    return fit_additive(x, np.array([float(r.label > 0) for r in rows]))


def score_quality(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row, from its whole text.

    A null text scores as an empty one. Repeated rows and null ids are scored like any other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(_measured(batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, "doc_id long, score double")


def without_low_quality(docs: DataFrame, model: AdditiveModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with their columns."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(_measured(batch.column(at).to_pylist()))
            yield batch.filter(pa.array(score >= threshold))

    return docs.mapInArrow(run, docs.schema)
