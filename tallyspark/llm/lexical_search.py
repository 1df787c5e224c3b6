"""Ranked search for words, over an index in strata of documents of about equal length.

A word weighs more the fewer documents hold it, and counts for less in a long
document: what a document's length does to its score is one whole number, its
normaliser. Documents with the same normaliser form a stratum. Within one, a
word's postings are grouped by how often a document holds it, so that its impact
is worked out once for each such number, not for each document. The highest
impacts of a stratum bound the scores in it: strata are visited from the highest
bound down, and those that cannot reach a query's best results are passed over.

The index holds every word of every document and is stored, so that any number
of queries can follow. Large strata are split over rows of bounded size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.stored import stored
from tallyspark.llm.words import plain_words, word_hashes
from tallyspark.operators.joins import bounded
from tallyspark.operators.ordering import top_n_per_group

_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_POSTINGS = 1 << 20  # a row is also closed at this many, so that long documents don't fill it beyond bounds
_PAIRS = 1 << 21  # postings added to scores at once
_COUNTED = "id long, normaliser long, part long, terms binary, tf binary"
_STRATA = "normaliser long, docs binary, terms binary, runs binary, tf binary, starts binary, members binary"


@dataclass
class LexicalIndex:
    """The stored strata and the number of documents with at least one word."""

    strata: DataFrame
    documents: int


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every document's distinct words, as sorted 64-bit hashes, and how often it holds them."""
    for batch in batches:
        found = [np.unique(word_hashes.of(plain_words(t)), return_counts=True) for t in batch.column("text").to_pylist()]
        columns = [pa.array([terms.tobytes() for terms, _ in found], pa.binary()), pa.array([tf.astype(np.int32).tobytes() for _, tf in found], pa.binary())]
        kept = ["id", "normaliser", "part"]
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *columns], names=[*kept, "terms", "tf"])


def _stratum(normaliser: int, docs: list[int], terms: list[np.ndarray], tf: list[np.ndarray]) -> pa.RecordBatch:
    """One row of the index: postings in order of word and of how often a document holds it."""
    members = np.repeat(np.arange(len(docs), dtype=np.uint16), [len(t) for t in terms])
    term, often = np.concatenate(terms), np.concatenate(tf)
    order = np.lexsort((often, term))
    term, often, members = term[order], often[order], members[order]
    new_term = np.append(True, term[1:] != term[:-1])
    starts = np.flatnonzero(new_term | np.append(True, often[1:] != often[:-1]))
    values = {
        "docs": np.array(docs, np.int64),
        "terms": term[new_term],
        "runs": np.append(np.flatnonzero(new_term[starts]), len(starts)).astype(np.int32),
        "tf": often[starts],
        "starts": np.append(starts, len(term)).astype(np.int32),
        "members": members,
    }
    return pa.RecordBatch.from_arrays(
        [pa.array([normaliser], pa.int64()), *[pa.array([v.tobytes()], pa.binary()) for v in values.values()]], names=["normaliser", *values]
    )


def _in_strata(most: int):
    """Rows of the index, of at most ``most`` documents, from documents in order of their normaliser."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, docs, terms, tf, postings = None, [], [], [], 0
        for batch in batches:
            for i, normaliser, t, n in zip(*[batch.column(c).to_pylist() for c in ("id", "normaliser", "terms", "tf")]):
                if docs and (normaliser != now or len(docs) == most or postings > _POSTINGS):
                    yield _stratum(now, docs, terms, tf)
                    docs, terms, tf, postings = [], [], [], 0
                now = normaliser
                docs.append(i)
                terms.append(np.frombuffer(t, np.uint64))
                tf.append(np.frombuffer(n, np.int32))
                postings += len(terms[-1])
        if docs:
            yield _stratum(now, docs, terms, tf)

    return run


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", docs_in_row: int = 4096) -> LexicalIndex:
    """Index every word of every document: runs of ASCII letters, digits and other characters beyond ASCII, A-Z in lower case.

    Null and empty texts, and others without a word, match nothing and are not
    counted; nor are rows without an id. Rows that share an id count as documents
    of their own. A row of the index holds ``docs_in_row`` documents at most (65,536 is the limit).
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("words", F.regexp_count("text", F.lit(_WORD)).cast("long")).where("id is not null and words > 0")
    lengths = stored(rows.groupBy("words").agg(F.count(F.lit(1)).alias("docs")), "lexical_search")
    documents, words = lengths.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum(F.col("words") * F.col("docs")), F.lit(0))).first()
    normaliser = F.expr(f"75 + (25L * words * {documents}L) div {max(1, words)}L").alias("normaliser")
    large = lengths.select(normaliser, "docs").groupBy("normaliser").agg(F.ceil(F.sum("docs") / docs_in_row).alias("parts")).where("parts > 1")
    spread = rows.select("id", "text", normaliser).join(bounded(large), "normaliser", "left")
    spread = spread.select("id", "text", "normaliser", F.pmod(F.xxhash64("id", "text"), F.coalesce("parts", F.lit(1))).alias("part"))
    dealt = spread.mapInArrow(_counted, _COUNTED).repartition("normaliser", "part").sortWithinPartitions("normaliser", "part")
    return LexicalIndex(stored(dealt.mapInArrow(_in_strata(docs_in_row), _STRATA), "lexical_search"), documents)


class _Stratum:
    """A row of the index, opened for a set of words."""

    def __init__(self, row: dict, wanted: np.ndarray):
        read = lambda name, kind: np.frombuffer(row[name], kind)
        self.docs, self.members = read("docs", np.int64), read("members", np.uint16)
        terms, runs, tf, starts = read("terms", np.uint64), read("runs", np.int32), read("tf", np.int32), read("starts", np.int32)
        at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
        self.here = terms[at] == wanted
        first, last = runs[at], runs[at + 1]
        self.starts = np.where(self.here, starts[first], 0).astype(np.int64)
        self.sizes = np.where(self.here, starts[last] - starts[first], 0).astype(np.int64)
        # One impact for each number of times that a document of this stratum can hold a word.
        often = tf.astype(np.int64)
        self.impacts = 1_000_000_000 * often // (1000 * often + 12 * row["normaliser"])
        self.runs = starts
        self.highest = np.where(self.here, self.impacts[last - 1], 0)


def _document_counts(wanted: np.ndarray):
    """How many documents hold each of the wanted words, by the word's place among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                counts += _Stratum(row, wanted).sizes
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["term", "df"])

    return run


@dataclass
class _Queries:
    """Words of a set of queries: ``query`` holds the word ``wanted[term]`` ``weight`` heavy, repeats included."""

    ids: list[int | None]
    wanted: np.ndarray
    query: np.ndarray
    term: np.ndarray
    weight: np.ndarray


class _Best:
    """The ``k`` best documents of each query so far."""

    def __init__(self, queries: int, k: int):
        self.k, self.rows = k, np.zeros((0, 3), np.int64)  # query, score, document
        self.least = np.ones(queries, np.int64)  # what a score has to reach

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.stack([query, score, doc], axis=1)])
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        place = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self.rows, last = rows[place < self.k], rows[place == self.k - 1]
        self.least[last[:, 0]] = last[:, 1]


def _visit(stratum: _Stratum, queries: _Queries, chosen: np.ndarray, best: _Best) -> None:
    """Score a stratum's documents for the chosen queries, some queries at a time."""
    size, least = len(stratum.docs), best.least
    mine = np.flatnonzero(chosen[queries.query] & stratum.here[queries.term])
    query, sizes = queries.query[mine], stratum.sizes[queries.term[mine]]
    upto = np.cumsum(sizes)
    while len(mine):
        # Whole queries only: words are in order of their query.
        n = max(np.searchsorted(upto, upto[0] - sizes[0] + _PAIRS), 1)
        n = np.searchsorted(query, query[min(n, len(mine)) - 1], "right")
        terms, length = queries.term[mine[:n]], sizes[:n]
        place = np.arange(length.sum()) + np.repeat(stratum.starts[terms] - np.cumsum(length) + length, length)
        impact = stratum.impacts[np.searchsorted(stratum.runs, place, "right") - 1]
        known, row = np.unique(query[:n], return_inverse=True)
        cell = np.repeat(row * size, length) + stratum.members[place]
        scores = np.bincount(cell, np.repeat(queries.weight[mine[:n]], length) * impact, len(known) * size).astype(np.int64).reshape(-1, size)
        floor = least[known]
        if size > best.k:
            floor = np.maximum(floor, np.partition(scores, -best.k, axis=1)[:, -best.k])
        row, doc = np.nonzero(scores >= floor[:, None])
        if len(row):
            best.add(known[row], scores[row, doc], stratum.docs[doc])
        mine, query, sizes, upto = mine[n:], query[n:], sizes[n:], upto[n:]


def _search(queries: _Queries, k: int):
    ids = np.array([i if i is not None else 0 for i in queries.ids], np.int64)
    null = np.array([i is None for i in queries.ids], bool)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(ids), k)
        for batch in batches:
            strata = [_Stratum(row, queries.wanted) for row in batch.to_pylist()]
            bounds = [np.bincount(queries.query, queries.weight * s.highest[queries.term], len(ids)) for s in strata]
            for i in sorted(range(len(strata)), key=lambda i: -bounds[i].max(initial=0)):
                chosen = bounds[i] >= best.least
                if chosen.any():
                    _visit(strata[i], queries, chosen, best)
        query, score, doc = best.rows.T
        columns = [pa.array(query), pa.array(ids[query], mask=null[query]), pa.array(doc), pa.array(score)]
        yield pa.RecordBatch.from_arrays(columns, names=["query", "item_id", "doc_id", "score"])

    return run


def _weighted(index: LexicalIndex, rows: list) -> _Queries:
    words = [Counter(plain_words(row.text or "")) for row in rows]
    wanted = np.unique(word_hashes.of([w for query in words for w in query]))
    found = index.strata.mapInArrow(_document_counts(wanted), "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    df = np.zeros(len(wanted), np.int64)
    df[found.column("term").to_numpy()] = found.column("df").to_numpy()
    weight = np.floor(1000 * np.log((2 * index.documents + 2) / (2 * df + 1))).astype(np.int64)
    query = np.repeat(np.arange(len(rows)), [len(w) for w in words])
    term = np.searchsorted(wanted, word_hashes.of([w for query in words for w in query]))
    often = np.array([n for query in words for n in query.values()], np.int64)
    return _Queries([row.id for row in rows], wanted, query, term, often * weight[term])


def search(
    index: LexicalIndex, items: DataFrame, k: int = 20, item_id_col: str = "item_id", text_col: str = "text", queries_at_once: int = 5_000
) -> DataFrame:
    """The ``k`` best documents for every item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Only documents with a score above 0 count, so an item may have fewer, or none;
    equal scores rank by id. Items that are equal in id and text count once; others
    that share an id, or have none, are ranked each on its own. About
    ``queries_at_once`` items are searched for in one pass over the index.
    """
    asked = items.select(F.col(item_id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text is not null").distinct()
    passes = max(1, -(-asked.count() // queries_at_once))
    found = []
    for i in range(passes):
        queries = _weighted(index, asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == i).collect())
        hits = index.strata.mapInArrow(_search(queries, k), "query long, item_id long, doc_id long, score long")
        ranked = top_n_per_group(hits, ["query"], [F.col("score").desc(), F.col("doc_id")], k, "rank")
        found.append(ranked.select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, found)
