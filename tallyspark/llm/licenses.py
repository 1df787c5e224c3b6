"""Licence statements in texts, by ordered signature rules.

A rule is a phrase pattern over a text's words with the label it stands for.
Rules are tried only on texts that hold one of their keywords, in order of
priority, the most specific first; a detection that lies within an earlier
one says nothing new and is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.words import plain_words

# Licence families: label, keyword that every mention holds, pattern of its name, versions.
FAMILIES = [
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e", ["1", "3"]),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[cs]e", ["2", "2.1", "3"]),
    ("lgpl", "library", r"(?:gnu )?library general public licen[cs]e", ["2"]),
    ("gpl", "general", r"(?:gnu )?general public licen[cs]e", ["1", "2", "3"]),
    ("gpl", "gpl", r"(?:gnu )?gpl", ["1", "2", "3"]),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[cs]e", ["1.1", "1.2", "1.3"]),
    ("apache", "apache", r"apache(?: software)?(?: licen[cs]e)?", ["1.0", "1.1", "2.0"]),
    ("mpl", "mozilla", r"mozilla public licen[cs]e", ["1.0", "1.1", "2.0"]),
    ("epl", "eclipse", r"eclipse public licen[cs]e", ["1.0", "2.0"]),
    ("eupl", "union", r"european union public licen[cs]e", ["1.0", "1.1", "1.2"]),
    ("cddl", "distribution", r"common development and distribution licen[cs]e", ["1.0", "1.1"]),
    ("cpl", "common", r"common public licen[cs]e", ["1.0"]),
    ("afl", "academic", r"academic free licen[cs]e", ["2.1", "3.0"]),
    ("osl", "open", r"open software licen[cs]e", ["1.0", "2.1", "3.0"]),
    ("artistic", "artistic", r"artistic licen[cs]e", ["1.0", "2.0"]),
    ("bsl", "boost", r"boost software licen[cs]e", ["1.0"]),
    ("odbl", "database", r"open (?:data commons )?(?:open )?database licen[cs]e", ["1.0"]),
    ("ogl", "government", r"open government licen[cs]e", ["1.0", "2.0", "3.0"]),
    ("ofl", "font", r"(?:sil )?open font licen[cs]e", ["1.0", "1.1"]),
    ("php", "php", r"php licen[cs]e", ["3.0", "3.01"]),
    ("python", "python", r"python (?:software foundation )?licen[cs]e", ["2.0"]),
    ("zpl", "zope", r"zope public licen[cs]e", ["2.0", "2.1"]),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e", []),
    ("mit", "mit", r"mit licen[cs]e", []),
    ("isc", "isc", r"isc licen[cs]e", []),
    ("zlib", "zlib", r"zlib licen[cs]e", []),
    ("bsd-2-clause", "bsd", r"(?:2 clause|simplified|freebsd) bsd(?: licen[cs]e)?|bsd 2 clause", []),
    ("bsd-3-clause", "bsd", r"(?:3 clause|new|revised|modified) bsd(?: licen[cs]e)?|bsd 3 clause", []),
    ("bsd", "bsd", r"bsd licen[cs]e", []),
    ("unlicense", "unlicense", r"the unlicense", []),
    ("wtfpl", "want", r"do what the fuck you want to public licen[cs]e", []),
    ("cc0", "cc0", r"cc0(?: 1 0)?", []),
    ("public-domain", "domain", r"(?:dedicated to|released into|in) the public domain", []),
]
# Creative Commons terms, as their names and as their short forms say them.
CC_TERMS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nd": "attribution no ?deriv(?:ative)?s",
    "by-nc": "attribution non ?commercial",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s",
}
CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]
# Statements that stand by themselves: label, keyword, pattern.
STATEMENTS = [
    ("reserved", "reserved", r"(?:all|some|no) rights reserved"),
    ("copyright", "copyright", r"copyright(?: c)? (?:19|20)[0-9]{2}"),
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "hereby", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms"),
    ("no-redistribution", "redistributed", r"(?:may|must) not be (?:reproduced|copied|redistributed)"),
    ("proprietary", "proprietary", r"(?:confidential and proprietary|proprietary and confidential)"),
]
# Phrases whose places are counted one by one.
PHRASES = {b" cc by ": "cc-by", b" general public license ": "gpl", b" all rights reserved ": "reserved"}


@cache
def rules() -> list[tuple[str, bytes, re.Pattern, float]]:
    """Label, keyword, pattern over single-spaced words, and confidence, in order of priority."""
    out = []

    def add(label: str, keyword: str, pattern: str, sure: float) -> None:
        out.append((label, keyword.encode(), re.compile(f" (?:{pattern})(?= )".encode()), sure))

    for label, keyword, name, versions in FAMILIES:
        for version in sorted(versions, reverse=True):
            said = rf"(?:{name})(?: version| v)? v?{version.replace('.', ' ').removesuffix(' 0')}(?: 0)?"
            add(f"{label}-{version}-or-later", keyword, rf"{said} or (?:at your option )?(?:any )?(?:later|newer)", 1.0)
            add(f"{label}-{version}-only", keyword, rf"{said} only", 1.0)
            add(f"{label}-{version}", keyword, said, 0.95)
    for terms, name in sorted(CC_TERMS.items(), key=lambda t: -len(t[0])):
        for version in sorted(CC_VERSIONS, reverse=True):
            said = version.replace(".", " ")
            add(f"cc-{terms}-{version}", "cc", rf"cc {terms.replace('-', ' ')} {said}", 1.0)
            add(f"cc-{terms}-{version}", "commons", rf"creative commons {name}(?: international| unported)?(?: licen[cs]e)? {said}", 1.0)
        add(f"cc-{terms}", "cc", f"cc {terms.replace('-', ' ')}", 0.9)
        add(f"cc-{terms}", "commons", f"creative commons {name}", 0.9)
    for label, keyword, name, _ in FAMILIES:
        add(label, keyword, rf"(?:licen[cs]ed|released|distributed|published|available) under (?:the )?(?:terms of the )?(?:{name})", 0.9)
        if keyword not in ("apache", "gpl"):  # too short to mean a licence by themselves
            add(label, keyword, name, 0.7)
    for label, keyword, pattern in STATEMENTS:
        add(label, keyword, pattern, 0.6)
    return out


class _Covered:
    """Answers whether one of many spans contains another span."""

    def __init__(self, kept: list[tuple[str, int, int]]):
        ordered = sorted((a, b) for _, a, b in kept)
        self.starts = [a for a, _ in ordered]
        self.reach = list(accumulate((b for _, b in ordered), max))

    def holds(self, a: int, b: int) -> bool:
        i = bisect_right(self.starts, a)
        return i > 0 and self.reach[i - 1] >= b


def detect(text: str) -> tuple[int, list[int], list[str], list[tuple[str, int, int]], float]:
    """Of one text: its number of words, the phrases' first words and labels, detections (label, first
    and last word) and the confidence of the surest one."""
    words = plain_words(text)
    line = b" " + b" ".join(words) + b" "
    starts, base, kept, sure = [], set(), [], 0.0
    for phrase, label in PHRASES.items():
        at, seen, before = line.find(phrase), 0, 0
        while at >= 0:
            seen, before = seen + line.count(b" ", before, at), at
            starts.append(seen)
            base.add(label)
            at = line.find(phrase, at + 1)
    held, covered = {}, _Covered([])
    for label, keyword, pattern, confidence in rules():
        if keyword not in held:
            held[keyword] = keyword in line
        if held[keyword]:
            matches = [m.span() for m in pattern.finditer(line)]
            # Matches of one rule don't overlap, so it is enough to compare them with those of earlier rules.
            new = [(label, a, b) for a, b in matches if not covered.holds(a, b)]
            if new:
                kept += new
                covered = _Covered(kept)
                sure = max(sure, confidence)
    blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    spans = [(label, int(np.searchsorted(blanks, a)), int(np.searchsorted(blanks, b)) - 1) for label, a, b in kept]
    return len(words), starts, sorted(base), spans, max(sure, 0.5 if base else 0.0)


_SCHEMA = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, spans array<struct<label: string, first_word: long, last_word: long>>, score double"
_SPANS = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64())]))


def _detect_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [detect(text or "") for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([f[0] for f in found], pa.int64()),
                pa.array([len(f[1]) for f in found], pa.int64()),
                pa.array([min(f[1], default=None) for f in found], pa.int64()),
                pa.array([max(f[1], default=None) for f in found], pa.int64()),
                pa.array([f[2] for f in found], pa.list_(pa.string())),
                pa.array([[{"label": s[0], "first_word": s[1], "last_word": s[2]} for s in f[3]] for f in found], _SPANS),
                pa.array([f[4] for f in found], pa.float64()),
            ],
            names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "spans", "score"],
        )


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence statements of every row's whole text, as labelled ``spans`` of words.

    Beside them: ``n_words``, the places of the plain phrases (``n_base``, the first
    and last word one begins at, ``base_labels``) and ``score``, the confidence of
    the surest detection, 0 without any. A null text counts as empty; repeated rows
    and null ids are scanned like any other.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(_detect_rows, _SCHEMA)
