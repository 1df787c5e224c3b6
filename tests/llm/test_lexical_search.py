"""Ranked search against a plain loop over all documents. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tallyspark.llm.lexical_search import build_index, search

_RANDOM = random.Random(11)
_WORDS = [f"w{int(_RANDOM.paretovariate(0.7))}" for _ in range(5_000)]


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def _ranked(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    known = [(i, Counter(_words(text))) for i, text in docs if i is not None and _words(text)]
    number, total = len(known), sum(sum(c.values()) for _, c in known)
    df = Counter(w for _, c in known for w in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c in known:
            m = 75 + 25 * sum(c.values()) * number // total
            weight = lambda w: math.floor(1000 * math.log((2 * number + 2) / (2 * df[w] + 1)))
            scores.append((-sum(weight(w) * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in _words(text)), i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0}
    return out


@pytest.mark.parametrize("docs_in_row", [4096, 7])
def test_ranks_equal_a_full_scan(spark, docs_in_row):
    docs = [(i, " ".join(_RANDOM.choices(_WORDS, k=_RANDOM.choice([3, 30, 30, 30, 300])))) for i in range(400)]
    docs += [(1000 + i, "W1 w2, w2 É") for i in range(150)] + [(2000, None), (2001, ""), (2002, "?!"), (2003, "w3 " * 70_000), (None, "w1")]
    items = [(i, " ".join(_RANDOM.choices(_WORDS, k=12))) for i in range(30)] + [(50, None), (51, ""), (52, "unheard"), (53, "w2 w2 É"), (None, "w4")]
    index = build_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), docs_in_row=docs_in_row)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    for at_once in (5_000, 10):
        found = search(index, asked, k=5, queries_at_once=at_once).collect()
        assert len(found) == len(set(found)) and {tuple(r) for r in found} == _ranked(docs, items, 5)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(build_index(docs.limit(0)), items).count() == 0
    assert search(build_index(docs), items.limit(0)).count() == 0
    # In a corpus of one document, a word that it holds still weighs something.
    assert [tuple(r)[:3] for r in search(build_index(docs), items).collect()] == [(1, 1, 1)]
