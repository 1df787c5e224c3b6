"""Adaptive quality rules: counts against plain Python, limits that follow a source's own texts. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tallyspark.llm.quality_rules import limits, quality_rules, sketches, without_rule_failures

_RANDOM = random.Random(5)
_WORDS = ["".join(_RANDOM.choices("abcdefgh", k=_RANDOM.choice([3, 5, 6]))) for _ in range(400)]


def _prose(n: int) -> str:
    return " ".join(_RANDOM.choices(_WORDS, k=n))


def _counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_python(spark):
    ten = _prose(10)
    texts = [
        None, "", " \n\t ", "one", "a a a a a", "a a a a a a", f"{ten} x {ten}", "l\n l\nl\n\n \n", "é ü \U0001f600 #*<>|", "\r\x0b\x0c",
        f"{ten}\n{ten}\n{ten}", _prose(20_000), "b " * 50_000, f"a b {ten}",
    ]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)] + [(6, texts[6], "en", None)], "doc_id long, text string, lang string, source string")
    docs = docs.withColumns({"measures": F.lit(1), "kept": F.lit("x"), "bins": F.lit(2)})  # names that the operator uses itself
    rows = quality_rules(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        want = _counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_lines, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[5] > 20 * want[0]) and not (r.base_failed and r.kept)
    assert quality_rules(docs.limit(0)).count() == 0
    assert without_rule_failures(docs).columns == docs.columns


def test_limits_follow_the_source(spark):
    # Code holds many symbols and passes; the same text among prose doesn't.
    code = lambda: " ".join(w + _RANDOM.choice(["", " # x", " & y", " <z>"]) for w in _prose(60).split())
    rows = [(i, _prose(80), "en", "news") for i in range(300)] + [(i, code(), "en", "code") for i in range(300, 600)]
    rows += [(600, code(), "en", "news"), (601, code(), "en", "small"), (602, _prose(80), "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    dropped = {r.doc_id for r in quality_rules(docs).where("not kept").collect()}
    assert 600 in dropped and len(dropped) < 5
    assert {r.doc_id for r in without_rule_failures(docs).collect()} == {r[0] for r in rows} - dropped


def test_sketches_merge(spark):
    rows = spark.range(5000).selectExpr("id % 3 as k", "named_struct('n_words', 10L) as measures", "int(id % 97) as b")
    bins = rows.withColumn("bins", F.struct(*[F.col("b").alias(n) for n in ("word_length", "symbols", "dup_lines", "repeat_words")]))
    halves = [sketches(bins.where(f"b % 2 = {i}"), ["k"]) for i in (0, 1)]
    assert sorted(limits(halves[0].union(halves[1]), ["k"]).collect()) == sorted(limits(sketches(bins, ["k"]), ["k"]).collect())
