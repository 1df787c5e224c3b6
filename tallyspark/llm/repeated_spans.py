"""Removing passages that occur again, within a document or across the corpus.

From every sentence on, and back from every sentence, the fewest sentences that
hold ``min_words`` words form a span, so that spans cover a repeated passage up to
both its ends. Spans are compared by hash over the whole corpus; of equal ones
the first stays, by document id and place, and the sentences of all others
are removed.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.columns import free_name
from tallyspark.llm.stored import stored

# White space between sentences; kept, so that a text can be put together again.
_BETWEEN = re.compile(r"((?<=[.!?]) +|\s*\n\s*)")
# The same, but tried only where white space begins or the last match ended: else a long gap would
# be read again from each of its characters. For other texts the plain form is faster.
_LONG_GAP = re.compile(r"\s{100}")
_BETWEEN_LONG = regex.compile(r"((?<=[.!?]) +|(?:\G|(?<!\s))\s*\n\s*)")


def _split(text: str) -> list[str]:
    """Sentences in turn with what stands between them."""
    return (_BETWEEN_LONG if _LONG_GAP.search(text) else _BETWEEN).split(text)


def spans(text: str, min_words: int) -> list[tuple[int, int, int]]:
    """Hash, first and last sentence of each span of a text; none where the text has fewer words."""
    sentences = _split(text)[::2]
    sizes = [s.count(" ") + 1 if s else 0 for s in sentences]
    # ``begin`` starts the shortest span that ends at ``last``; from ``free`` on, no sentence has begun a span yet.
    out, free, begin, words = [], 0, 0, 0
    for last, size in enumerate(sizes):
        words += size
        while words - sizes[begin] >= min_words:
            words -= sizes[begin]
            begin += 1
        if not size or words < min_words:
            continue
        for first in range(min(free, begin), begin + 1):
            if sizes[first]:
                digest = xxhash.xxh3_64_intdigest(" ".join(sentences[first : last + 1]))
                out.append((digest - (1 << 63), first, last))
        free = begin + 1
    return out


def _mark(text: str) -> int:
    """Tells apart documents that share an id."""
    return zlib.crc32(text.encode("utf-8", "replace"))


def _span_rows(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for i in range(0, len(ids), 500):  # a few documents' spans at a time
                rows = [
                    (h, doc, (a << 32) + mark, b)
                    for doc, text in zip(ids[i : i + 500], texts[i : i + 500])
                    if text
                    for mark in [_mark(text)]
                    for h, a, b in spans(text, min_words)
                ]
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.int64(), pa.int32()])],
                    names=["hash", "id", "at", "last"],
                )

    return run


def _cut(text: str, removed: list[tuple[int, int]]) -> tuple[str, int]:
    """The text without the sentences of the given ranges, and how many went."""
    parts = _split(text)
    gone = {k for first, last in removed for k in range(first, last + 1)}
    kept = [s + between for k, (s, between) in enumerate(zip(parts[::2], [*parts[1::2], ""])) if k not in gone]
    return "".join(kept), len(gone)


def _cut_rows(at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, marks in zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                mark = _mark(text) if marks else 0
                ranges = [(m["at"] >> 32, m["last"]) for m in marks or [] if m["at"] & 0xFFFFFFFF == mark]
                text, n = _cut(text, ranges) if ranges else (text, 0)
                texts.append(text)
                counts.append(n)
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], names=[*batch.schema.names[:-1], "removed_sentences"])

    return run


def without_repeated_spans(docs: DataFrame, min_words: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from the text, and ``removed_sentences``.

    Every row stays, with an empty text where all of it stood elsewhere before. Null
    and short texts are left as they are, and so are rows repeated whole, id included,
    which count as one document. Rows without an id come first in the order. Other
    columns of ``docs`` stay, but for one already named ``removed_sentences``.
    """
    docs = docs.drop("removed_sentences")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(_span_rows(min_words), "hash long, id long, at long, last int")
    place = F.struct("id", "at")
    # Only hashes that occur again go on; counting them ships one row per hash and task.
    repeated = found.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("_end")).where("first != _end")
    # Stored, so that the join has a shuffle of its own, in which Spark can split the rows of a very common passage.
    repeated = stored(repeated.drop("_end"), "repeated_hashes")
    later = found.join(repeated, "hash").where(~place.eqNullSafe(F.col("first")))
    marks = stored(later.select("id", "at", "last"), "repeated_spans").groupBy("id").agg(F.collect_set(F.struct("at", "last")).alias("marks"))
    same = free_name(docs, "same_id")
    marks = marks.select(F.col("id").alias(same), F.col("marks").alias(free_name(docs, "marks")))
    schema = docs.withColumn("removed_sentences", F.lit(None).cast("long")).schema
    joined = docs.join(marks, F.col(id_col).cast("long").eqNullSafe(F.col(same)), "left").drop(same)
    return joined.mapInArrow(_cut_rows(docs.columns.index(text_col)), schema)
