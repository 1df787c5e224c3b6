"""Finding benchmark items in training texts with a BM25 index of the items.

The benchmark is the index and every passage of every document is a query.
An item's term weights are scaled to sum to one, so a passage that repeats it
scores one and a single threshold suits all items. Upper bounds decide what is
scored at all, as in block-max WAND: items are kept in blocks with each term's
greatest weight in the block, and only items of blocks that can reach the
threshold for a passage are scored. Weights and maxima are kept only for terms
that occur, so an index grows with the words of its items and nothing else. What is retrieved counts as a leak when
the item's question and answer both occur in the passage.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.words import plain_words

_K1, _B = 1.2, 0.75
_BLOCK_ITEMS = 16  # items of a block at most
_FEW_BLOCKS = 256  # a benchmark of fewer items has a block for each
_UNIT = 1 / 60_000  # block maxima are whole numbers of this, rounded up
_SHINGLE = 5
# Characters of benchmark text in an index, some 50,000 items. Every further index reads all documents once more.
INDEX_CHARS = 16_000_000


def _words(text: str) -> list[bytes]:
    return plain_words(text.lower())


def _shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return {tuple(words[i : i + _SHINGLE]) for i in range(max(1, len(words) - _SHINGLE + 1))} if words else set()


def _parts(text: str) -> tuple[list[bytes], list[bytes]]:
    """Words of an item's question and of its answer, the last sentence; one sentence is all question."""
    sentences = [s for s in re.split(r"(?<=[.!?:])\s+|\n+", text) if _words(s)]
    return _words(" ".join(sentences[:-1] or sentences)), _words(sentences[-1]) if len(sentences) > 1 else []


class Lists:
    """A list of numbered values for every term, all in flat arrays."""

    def __init__(self, lists: list[dict[int, float]], dtype: type) -> None:
        self.ends = np.cumsum([0, *map(len, lists)])
        self.keys = np.fromiter((k for x in lists for k in x), np.int32, self.ends[-1])
        self.values = np.fromiter((v for x in lists for v in x.values()), dtype, self.ends[-1])

    def of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys and values of some terms' lists, one list after the other."""
        starts, sizes = self.ends[terms], self.ends[terms + 1] - self.ends[terms]
        before = np.cumsum(sizes) - sizes
        at = np.repeat(starts - before, sizes) + np.arange(sizes.sum())
        return self.keys[at], self.values[at]


class ItemIndex:
    """An inverted index of benchmark items with impacts, their block maxima and bounds for passages."""

    def __init__(self, items: list[tuple[int, str]], threshold: float) -> None:
        texts = sorted(((len(_words(t or "")), i, t) for i, t in items if t), key=lambda x: (x[0], x[2], x[1] or 0))
        texts = [t for t in texts if t[0]]
        self.threshold, self.ids, self.texts = threshold, [t[1] for t in texts], [t[2] for t in texts]
        self.longest = max((t[0] for t in texts), default=1)
        self.block = min(_BLOCK_ITEMS, max(1, -(-len(texts) // _FEW_BLOCKS)))
        self.blocks = -(-len(texts) // self.block)
        df = Counter(w for t in self.texts for w in set(_words(t)))
        mean = sum(t[0] for t in texts) / max(1, len(texts))
        # Term 0 stands for all words that no item has.
        self.terms = {w: k for k, w in enumerate(sorted(df), 1)}
        impacts: list[dict[int, float]] = [{} for _ in range(len(df) + 1)]
        maxima: list[dict[int, int]] = [{} for _ in range(len(df) + 1)]
        for k, (size, _, text) in enumerate(texts):
            norm = _K1 * (1 - _B + _B * size / mean)
            counts = Counter(_words(text))
            idf = {w: np.log(1 + (len(texts) - df[w] + 0.5) / (df[w] + 0.5)) for w in counts}
            impact = {w: float(idf[w]) * n * (_K1 + 1) / (n + norm) for w, n in counts.items()}
            total = sum(impact.values())
            for w, x in impact.items():
                term, block = self.terms[w], k // self.block
                impacts[term][k] = x / total
                maxima[term][block] = max(maxima[term].get(block, 0), int(np.ceil(x / total / _UNIT)))
        self.impacts, self.maxima = Lists(impacts, np.float64), Lists(maxima, np.uint16)

    def retrieve(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """Items that score the threshold or more against a passage's distinct terms."""
        blocks, most = self.maxima.of(terms)
        able = np.bincount(blocks, most, self.blocks) * _UNIT >= self.threshold
        if not able.any():
            return []
        items, impacts = self.impacts.of(terms)
        scored = able[items // self.block]
        found, at = np.unique(items[scored], return_inverse=True)
        scores = np.bincount(at, impacts[scored], len(found))
        return [(k, s) for k, s in zip(found.tolist(), scores.tolist()) if s >= self.threshold]

    def leaks(self, text: str, overlap: float) -> list[tuple[int, float, float, float, int]]:
        """Items whose question and answer a text repeats: id, best score, both overlaps, first word of the passage."""
        words = _words(text)
        terms = np.fromiter(map(self.terms.get, words, repeat(0)), np.int32, len(words))
        # Passages are twice a step long, so every stretch as long as the longest item lies within one.
        step = max(128, self.longest)
        found: dict[int, tuple[int, float, float, float, int]] = {}
        for start in range(0, max(1, len(words) - step), step):
            retrieved = self.retrieve(np.unique(terms[start : start + 2 * step]))
            if retrieved:
                passage = words[start : start + 2 * step]
                parts = {k: _parts(self.texts[k]) for k, _ in retrieved}
                sizes = {min(_SHINGLE, len(part)) for both in parts.values() for part in both if part}
                shingles = {n: {tuple(passage[i : i + n]) for i in range(len(passage) - n + 1)} for n in sizes}
                for k, score in retrieved:
                    shares = [self._share(part, shingles) for part in parts[k]]
                    if min(shares) >= overlap and (k not in found or score > found[k][1]):
                        found[k] = (self.ids[k], score, *shares, start)
        return list(found.values())

    @staticmethod
    def _share(part: list[bytes], shingles: dict[int, set]) -> float:
        own = _shingles(part)
        return len(own & shingles[min(_SHINGLE, len(part))]) / len(own) if own else 1.0


def _indexes(items: DataFrame, threshold: float, index_chars: int, id_col: str, text_col: str) -> Iterator:
    """The benchmark in indexes of about ``index_chars`` characters of text, each small enough to send to every task."""
    rows = items.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    blocks = max(1, -(-(rows.agg(F.sum(F.length("text"))).first()[0] or 0) // index_chars))
    for k in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("text", "id"), F.lit(blocks)) == k).collect()
        yield items.sparkSession.sparkContext.broadcast(ItemIndex([(r.id, r.text) for r in part], threshold))


_LEAKS = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, first_word long"


def benchmark_leaks(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.6,
    overlap: float = 0.8,
    index_chars: int = INDEX_CHARS,
    id_col: str = "doc_id",
    item_id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document and benchmark item that it repeats; clean documents have none.

    ``overlap`` is the least share of the question's and of the answer's five-word
    shingles within one passage (all words as one, where there are fewer). Null and
    empty texts match nothing; repeated rows and items each give rows of their own.
    """

    def search(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                rows = [(i, *leak) for i, text in zip(ids, texts) if text for leak in index.value.leaks(text, overlap)]
                columns = list(zip(*rows)) or [[]] * 6
                types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)],
                    names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "first_word"],
                )

        return run

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = [texts.mapInArrow(search(index), _LEAKS) for index in _indexes(items, threshold, index_chars, item_id_col, text_col)]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def without_benchmark_leaks(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.6,
    overlap: float = 0.8,
    index_chars: int = INDEX_CHARS,
    item_id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs`` that repeat no benchmark item, with their columns."""
    at = docs.columns.index(text_col)

    def keep(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = [not (text and index.value.leaks(text, overlap)) for text in batch.column(at).to_pylist()]
                yield batch.filter(pa.array(clean, pa.bool_()))

        return run

    for index in _indexes(items, threshold, index_chars, item_id_col, text_col):
        docs = docs.mapInArrow(keep(index), docs.schema)
    return docs
