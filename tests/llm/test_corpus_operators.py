"""The corpus operators against brute force, round trips and held-out labels.

All texts here, personal data included, are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import components
from tallyspark.llm.components import connected_components
from tallyspark.llm.decontamination import benchmark_leaks, without_benchmark_leaks
from tallyspark.llm.exact_duplicates import exact_duplicates, without_exact_duplicates
from tallyspark.llm.licenses import detect
from tallyspark.llm.near_duplicates import near_duplicates
from tallyspark.llm.packing import TokenIds, assemble_sequences, pack_documents
from tallyspark.llm.personal_data import fit_candidates, personal_data
from tallyspark.llm.quality import MEASURES, fit_additive
from tallyspark.llm.repeated_spans import _BETWEEN, spans, without_repeated_spans
from tallyspark.llm.stored import stored
from tallyspark.llm.toxicity import fit_toxicity, score_toxicity
from tallyspark.llm.url_filter import judge_urls

_RANDOM = random.Random(3)
_WORDS = ["".join(_RANDOM.choices("abcdefgh", k=6)) for _ in range(500)]


def _prose(n: int) -> list[str]:
    return _RANDOM.choices(_WORDS, k=n)


_BASE = _prose(120)
TEXTS = [
    "", None, " \n ", "one", "one", " ".join(_BASE), " ".join(_BASE), " ".join([*_BASE[:60], "other", *_BASE[61:]]),
    " ".join(_BASE[:60]), " ".join(_prose(30_000)), *[" ".join(_prose(50)) for _ in range(20)],
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, a null id, and other columns whose names the operators use themselves."""
    rows = [*enumerate(TEXTS), (5, TEXTS[5]), (None, "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit(1)).withColumn("bucket", F.lit("x"))


def test_exact_duplicates(docs):
    for row in exact_duplicates(docs, keep="largest", fan_in=2).collect():
        text = ("no id" if row.doc_id is None else TEXTS[row.doc_id]) or ""
        same = [i for i, t in enumerate(TEXTS) if (t or "") == text] or [None]
        assert row.keep_id == same[-1] and row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert row.group_size == len(same) + (text == TEXTS[5]) and row.kept == (row.doc_id == row.keep_id)
    assert without_exact_duplicates(docs).columns == docs.columns
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_equal_brute_force(docs):
    def shingles(text):
        words = (text or "").split()
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = [shingles(t) for t in TEXTS]
    component = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    for row in near_duplicates(docs, 3, 85).where("doc_id is not null").collect():
        assert (row.component_id, row.n_shingles) == (component[row.doc_id], len(sets[row.doc_id]))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_of_a_large_group_at_the_threshold(spark):
    # 87 of 100 words each: most documents are like a few others only, and seldom like their hub.
    pick = random.Random(7)
    kept = np.zeros((500, 100), int)
    for row in kept:
        row[pick.sample(range(100), 87)] = 1
    common = kept @ kept.T
    alike = 100 * common >= 85 * (2 * 87 - common)
    want, before = np.arange(500), None
    while not np.array_equal(want, before):
        want, before = np.where(alike, want, 500).min(axis=1), want
    rows = [(i, " ".join(f"w{k}" for k in np.flatnonzero(row))) for i, row in enumerate(kept)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(want.tolist()))


def test_components_of_a_long_path(spark):
    edges = spark.range(1, 60).selectExpr("id as a", "id - 1 as b").union(spark.createDataFrame([(90, 80), (7, 7)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    assert found == {i: 0 for i in range(1, 60)} | {90: 80}


@pytest.mark.parametrize("few", [0, 100])
def test_components_end_as_soon_as_all_are_stars(spark, monkeypatch, few):
    written = []
    monkeypatch.setattr(components, "_FEW", few)
    monkeypatch.setattr(components, "stored", lambda df, job: written.append(job) or stored(df, job))
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 2), (8, 9), (9, None)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges, "a", "b").collect()} == {(2, 1), (3, 1), (9, 8)}
    assert len(written) == 2  # the edges and one round


def test_plain_words_need_only_the_tokenizers_model():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = TokenIds(path)
    text = "Plain words qzxvkj twice twice"
    want = np.array(known._encoder.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    known.of([""])
    known._encoder = None
    assert known.of([text]) == [want]


def test_a_piece_not_met_before_is_encoded_when_looked_up():
    known = TokenIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for piece in ["plain", "word,", 'été."', "naïve", "don't", "a.b.", "...", "x1", "x1!", "ABC", "<|endoftext|>", "end<|endoftext|>.", ""]:
        assert np.frombuffer(known[piece], "<u4").tolist() == known._encoder.encode(piece, add_special_tokens=False).ids


def test_counting_tokens_reads_no_ids(docs):
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), length=256)
    plan = pieces._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ReadSchema") == 2 and "ReadSchema: struct<part:int,doc_tokens:bigint>" in plan


def test_packing_keeps_every_token(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = Tokenizer.from_file(path)
    sequences = assemble_sequences(pack_documents(docs, path, length=256)).orderBy("sequence_id").collect()
    assert all(s.n_tokens == 256 for s in sequences[:-1])
    ids = np.frombuffer(b"".join(s.ids for s in sequences), "<u4").tolist()
    texts = [r.text for r in docs.collect()]
    want = sorted(tuple(encoder.encode(t or "", add_special_tokens=False).ids) + (1,) for t in texts)
    cuts = [-1, *[i for i, x in enumerate(ids) if x == 1]]
    assert sorted(tuple(ids[a + 1 : b + 1]) for a, b in zip(cuts, cuts[1:])) == want


def test_leaks_and_clean_documents(spark, docs):
    item = "Which " + " ".join(_BASE[5:30]) + "? The " + " ".join(_BASE[30:36]) + "."
    items = spark.createDataFrame([(1, item.replace("Which ", "").replace("The ", "")), (2, None), (3, "")], "item_id long, text string")
    assert {r.doc_id for r in benchmark_leaks(docs, items).collect()} == {5, 6, 7, 8}
    assert {5, 6, 7, 8}.isdisjoint(r.doc_id for r in without_benchmark_leaks(docs, items).collect())


def test_repeated_passages_stay_once(spark):
    passage = ". ".join(" ".join(_prose(12)) for _ in range(5)) + "."
    texts = [f"First one here. {passage} Then more.", f"Another begins. {passage}", "Short. Short.", None, ""]
    rows = without_repeated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    out = {r.doc_id: r.text for r in rows}
    assert out[0] == texts[0] and out[1].strip() == "Another begins." and [out[i] for i in (2, 3, 4)] == texts[2:]


def test_repeated_passage_goes_up_to_a_short_last_sentence(spark):
    passage = " ".join(" ".join(_prose(n)) + "." for n in (25, 25, 8))
    texts = [f"{passage} One end.", f"{passage} Another end."]
    rows = without_repeated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.removed_sentences) for r in rows} == {0: (texts[0], 0), 1: ("Another end.", 3)}


def test_spans_begin_and_end_at_every_sentence():
    sizes = [_RANDOM.choice([0, 1, 3, 8, 12, 25]) for _ in range(300)]
    text = "\n".join(" ".join(_prose(n)) for n in sizes)
    sizes = [s.count(" ") + 1 if s else 0 for s in _BETWEEN.split(text)[::2]]
    enough = [(a, b) for a in range(len(sizes)) for b in range(a, len(sizes)) if sizes[a] and sizes[b] and sum(sizes[a : b + 1]) >= 20]
    ahead = {a: (a, b) for a, b in reversed(enough)}
    back = {b: (a, b) for a, b in enough}
    found = [(a, b) for _, a, b in spans(text, 20)]
    assert len(found) == len(set(found)) and set(found) == {*ahead.values(), *back.values()}


def test_personal_data_places(spark):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    texts = ["\U0001f600 a@b.c_d@e.fg 1.2.3.4.5", "é +1 (555) 010-0000 x@y", "1 " * 20_000 + "a@b.cd", "", None]
    for row in personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), None).collect():
        want = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, texts[row.doc_id] or "")]
        assert [(s.kind, s.start, s.stop) for s in row.base] == want


def test_personal_data_in_other_forms(spark):
    # All names and numbers are made up for the test.
    def text(i):
        a, b = _RANDOM.randrange(100, 1000), _RANDOM.randrange(1000, 10_000)
        card = f"4{a}{b}{b}{a}"
        last = next(d for d in "0123456789" if sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate((card + d)[::-1])) % 10 == 0)
        said = [f"{_WORDS[i]}.{a}@mail.example.org", f"+1 ({a}) 555-{b}", card + last][i % 3]
        return " ".join([*_prose(5), said, *_prose(5)])

    judge = fit_candidates(spark.createDataFrame([(i, text(i)) for i in range(450)], "doc_id long, text string"))
    wanted = [("email", "jane.doe (at) example (dot) org"), ("phone", "1 (212) 555-0187"), ("card", "4111111111111112")]
    neutral = ["on 2024-03-15 we", "from 1998-2004 on", "for beans @ 12.50 each", "key ab1234567890123456cd"]
    texts = [*[f"so write {said} for more. Then" for _, said in wanted], *neutral]
    rows = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), judge).collect()
    assert all(r.base == [] for r in rows)
    found = {r.doc_id: [(s.kind, s.said) for s in r.spans] for r in rows}
    assert found == {i: [x] for i, x in enumerate(wanted)} | {i: [] for i in range(3, len(texts))}


def test_licenses():
    words, starts, base, spans, score = detect("Released under CC BY-NC 4.0. All rights reserved")
    assert (words, starts, base) == (10, [2, 7], ["cc-by", "reserved"]) and score == 1.0
    assert [s[0] for s in spans] == ["cc-by-nc-4.0", "reserved"]
    assert [s[0] for s in detect("GPL version 2 or (at your option) any later version")[3]] == ["gpl-2-or-later"]
    assert detect("") == (0, [], [], [], 0.0)


def test_url_rules_and_aliases(spark):
    pages = spark.createDataFrame(
        [(1, "http://a.bad.org/x?q"), (2, "http://good.org/y"), (3, "HTTP://c.org"), (4, None)], "page_id long, url string"
    )
    rules = spark.createDataFrame([("block", "bad.org", "/"), ("allow", "bad.org", "/ok/")], "action string, host string, path string")
    links = spark.createDataFrame([("good.org/y", "m.org/z"), ("m.org/z", "a.bad.org/x")], "a string, b string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules, links).collect()}
    assert found == {1: ("bad.org/", "block"), 2: (None, "block"), 3: (None, "allow"), 4: (None, "allow")}


def test_classifiers_on_held_out_rows(spark):
    x = np.random.default_rng(1).random((2000, len(MEASURES)))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)  # only the pair tells
    model = fit_additive(x[:1500], y[:1500])
    assert ((model.score(x[1500:]) > 0.5) == y[1500:]).mean() > 0.9
    rows = [(i, " ".join([*_prose(40), "vile" if i % 3 == 0 else "kind"])) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 = 0) as toxic")
    weights = fit_toxicity(docs, labels, F.when(F.col("doc_id") < 450, F.col("toxic")))
    scores = score_toxicity(docs, weights).where("doc_id >= 450").collect()
    assert np.mean([(r.score > 0.5) == (r.doc_id % 3 == 0) for r in scores]) > 0.95
