"""Corpus operators on long runs in one text, on awkward column names and against plain Python. All texts are made up."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from tallyspark.llm.decontamination import ItemIndex, _words, benchmark_leaks, without_benchmark_leaks
from tallyspark.llm.licenses import detect
from tallyspark.llm.near_duplicates import without_near_duplicates
from tallyspark.llm.packing import TokenIds
from tallyspark.llm.personal_data import personal_data
from tallyspark.llm.quality import fit_quality, score_quality, without_low_quality
from tallyspark.llm.repeated_spans import _BETWEEN, _BETWEEN_LONG, spans, without_repeated_spans
from tallyspark.llm.url_filter import judge_urls, page_links

_RANDOM = random.Random(13)


def _text(alphabet: list[str], n: int) -> str:
    return "".join(_RANDOM.choices(alphabet, k=n))


def test_long_runs_take_seconds(spark):
    start = time.monotonic()
    runs = ["a1" * 500_000 + " x@y.zz", "1" * 1_000_000 + ".2.3.4"]
    rows = personal_data(spark.createDataFrame(list(enumerate(runs)), "doc_id long, text string"), None).collect()
    assert {r.doc_id: len(r.base) for r in rows}[0] == 1
    words, starts, *_ = detect("all rights reserved " * 50_000)
    assert words == 150_000 and starts == list(range(0, 150_000, 3))
    assert spans("a." + " " * 1_000_000 + "b", 1)
    assert time.monotonic() - start < 60


def test_both_ways_to_find_sentences_agree():
    for _ in range(5_000):
        text = _text(["a", "b.", "!", " ", "  ", "\n", "\t", " \n "], 12)
        assert _BETWEEN_LONG.split(text) == _BETWEEN.split(text)


def test_personal_data_checks(spark):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind: str, said: str) -> bool:
        digits = [int(c) for c in re.sub("[^0-9]", "", said)]
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {
            "email": True,
            "ip": kind == "ip" and all(int(p) <= 255 for p in said.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn,
            "phone": 8 <= len(digits) <= 15,
        }[kind]

    pieces = ["4111 1111 1111 1111", "4111-1111-1111-1112", "1.2.3.4", "300.1.2.3", "1.2.3.4.5.6.7.8", "+1 (23) 45-678", "+1 2", "a@b.c", "@", "x", ".", " ", " ", "9"]
    texts = [_text(pieces, 9) for _ in range(600)]
    for row in personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), None).collect():
        want = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, texts[row.doc_id]) if valid(k, m[0])]
        assert [(s.kind, s.start, s.stop) for s in row.base] == want


def test_special_tokens_keep_their_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["a <|endoftext|>", "<|endoftext|>", "word<|endoftext|>word", "<|endoftext|>.", "x<|endoftext|>, y", "a <| b |> C<|D", "<|ENDOFTEXT|> z"]
    encode = Tokenizer.from_file(path).encode
    assert [np.frombuffer(x, "<u4").tolist() for x in TokenIds(path).of(texts)] == [encode(t, add_special_tokens=False).ids for t in texts]


def test_any_column_names(spark):
    same = " ".join(f"word{i}" for i in range(60)) + "."
    docs = spark.createDataFrame([(1, same), (2, same), (3, "other")], "doc_id long, text string")
    for name in ("_id", "_marks", "_gone", "gone", "marks", "same_id", "removed_sentences"):
        docs = docs.withColumn(name, F.lit("mine"))
    near = without_near_duplicates(docs)
    assert near.columns == docs.columns and sorted(r.doc_id for r in near.collect()) == [1, 3]
    cut = without_repeated_spans(docs)
    assert cut.columns == docs.columns and {r.doc_id: (r.text, r.removed_sentences, r.marks) for r in cut.collect()}[2] == ("", 1, "mine")


def test_cut_sentences_equal_plain_python(spark):
    said = [" ".join(f"s{k}w{i}" for i in range(_RANDOM.choice([4, 9, 22]))) + "." for k in range(25)]
    texts = [" ".join(_RANDOM.choices(said, k=_RANDOM.choice([1, 3, 8]))) for _ in range(80)]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        gone = set()
        for h, first, last in sorted(spans(text, 20), key=lambda s: s[1]):
            if h in seen:
                gone |= set(range(first, last + 1))
            seen.add(h)
        want[i] = [s for k, s in enumerate(_BETWEEN.split(text)[::2]) if k not in gone]
    found = without_repeated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [s for s in _BETWEEN.split(r.text)[::2] if s] for r in found} == want


def test_links_count_from_the_page(spark):
    links = {
        "page2.html": "h.org/a/b/page2.html", "./x?q": "h.org/a/b/x", "../y": "h.org/a/y", "/z#f": "h.org/z", "//Other.org/P?q": "other.org/P",
        "HTTPS://Third.org/p": "third.org/p", "mailto:a@b.c": None, "?q=1": "h.org/a/b/page", "../../../up/": "h.org/up/",
    }
    pages = [(f"http://H.org/a/b/page?{i}", f'<link rel="canonical" href="{to}">') for i, to in enumerate(links)]
    rows = page_links(spark.createDataFrame(pages, "url string, html string")).collect()
    assert sorted(r.b for r in rows) == sorted(b for b in links.values() if b) and {r.a for r in rows} == {"h.org/a/b/page"}
    bare = spark.createDataFrame([("http://h.org", '<link rel="canonical" href="p">')], "url string, html string")
    assert [tuple(r) for r in page_links(bare).collect()] == [("h.org", "h.org/p")]


def test_url_verdicts_equal_plain_python(spark):
    host = lambda: ".".join(_RANDOM.choices("abc", k=_RANDOM.choice([1, 2, 3])))
    path = lambda: "".join("/" + x for x in _RANDOM.choices("xy", k=_RANDOM.choice([0, 1, 2])))
    rules = {(host(), path() + "/"): _RANDOM.choice(["allow", "block"]) for _ in range(8)}
    urls = [(host(), path()) for _ in range(200)]
    ends = ["".join(u) for u in urls]
    links = [(_RANDOM.choice(ends), _RANDOM.choice(ends)) for _ in range(60)]

    def ruled(h, p):
        fit = [(len(a + b), a + b, act) for (a, b), act in rules.items() if ("." + h).endswith("." + a) and p.startswith(b)]
        return max(fit)[1:] if fit else (None, None)

    group = {e: e for e in ends}
    for _ in ends:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    own = {"".join(u): ruled(*u)[1] for u in urls}
    shared = {g: min((own[e] for e in ends if group[e] == g and own[e]), default="allow") for g in group.values()}
    pages = spark.createDataFrame([(i, f"http://{h}{p}?q") for i, (h, p) in enumerate(urls)], "page_id long, url string")
    table = spark.createDataFrame([(act, a, b) for (a, b), act in rules.items()], "action string, host string, path string")
    found = judge_urls(pages, table, spark.createDataFrame(links, "a string, b string")).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in found} == {
        i: (ruled(*u)[0], own["".join(u)] or shared[group["".join(u)]]) for i, u in enumerate(urls)
    }


def test_retrieved_items_equal_full_scoring():
    words = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(_RANDOM.choices(words, k=15))) for i in range(300)]
    index = ItemIndex(items, 0.3)
    for _ in range(50):
        known = [index.terms[w] for w in _words(" ".join(_RANDOM.choices(words, k=12))) if w in index.terms]
        terms = np.unique(known)
        scores = {}
        for t in terms.tolist():
            for k, x in zip(*index.impacts.of(np.array([t]))):
                scores[k] = scores.get(k, 0.0) + x
        assert sorted(index.retrieve(terms)) == sorted((k, s) for k, s in scores.items() if s >= 0.3)


def test_leaks_equal_plain_search(spark):
    prose = lambda n: " ".join(_text(list("abcde"), 4) for _ in range(n))
    items = [(i, f"{prose(_RANDOM.choice([3, 12, 40]))}? {prose(_RANDOM.choice([1, 6]))}.") for i in range(60)] + [(60, None), (61, ""), (62, "?")]
    texts = [f"{prose(300)} {items[i % 60][1] if i % 3 else ''} {prose(_RANDOM.choice([0, 500]))}" for i in range(90)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("score", F.lit("mine"))
    table = spark.createDataFrame(items, "item_id long, text string")
    plain = lambda t: " " + " ".join(re.findall("[a-e]+", t)) + " "
    want = {(d, i) for d, t in enumerate(texts) for i, item in items if t and item and plain(item).strip() and plain(item) in plain(t)}
    for chars in (16_000_000, 2_000):  # one index, then several
        found = [(r.doc_id, r.item_id) for r in benchmark_leaks(docs, table, index_chars=chars).collect()]
        assert len(found) == len(set(found)) and set(found) == want
        kept = without_benchmark_leaks(docs, table, index_chars=chars)
        assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(92)) - {d for d, _ in want}
    assert benchmark_leaks(docs, table.limit(0)).count() == 0 and benchmark_leaks(docs.limit(0), table).count() == 0


def test_quality_on_held_out_rows(spark):
    good = lambda: " ".join(_text(list("abcdefgh"), _RANDOM.choice([3, 5, 7])) for _ in range(60)) + "."
    bad = lambda: " ".join(_text(list("#*ab|"), 9) for _ in range(40))
    rows = [(i, good() if i % 2 else bad()) for i in range(600)] + [(600, None), (601, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("mine"))
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) as quality")
    model = fit_quality(docs, labels, F.when(F.col("doc_id") < 450, F.col("quality")))
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert len(scores) == 602 and np.mean([(scores[i] > 0.5) == bool(i % 2) for i in range(450, 600)]) > 0.95
    kept = without_low_quality(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {i for i in range(600) if scores[i] > 0.5}
    assert score_quality(docs.limit(0), model).count() == 0
