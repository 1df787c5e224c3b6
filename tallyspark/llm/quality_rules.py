"""Quality rules whose limits come from the corpus itself.

Every document is measured: its length, its words, symbols, repeated lines and
repeated phrases. A measure that is far out for the document's own language and
source fails it. What is far out is read from quantile sketches, which replace
limits fixed by hand: code repositories may hold more symbols than newspapers.

A sketch counts the documents in each bin of a logarithmic scale. Counts add up
the same in any order, so sketches of parts of a corpus merge into that of the
whole, a source that holds most documents is counted in many tasks, and equal
input always gives equal limits. Groups too small to judge by use the merged
sketch of their language.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.stored import stored
from tallyspark.operators.joins import bounded

WHITE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5  # words of a phrase

_STEP = 0.02  # width of a bin on the logarithmic scale
_ZERO = 0.1  # added to every measure, so that 0 has a place there
_REACH = 3  # a measure fails this many times the width of its group's middle half beyond that half
MIN_GROUP = 200  # documents that a group needs to be judged by its own sketch


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once for a row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a phrase of ``WINDOW`` words that occurs twice or more.

    Phrases are compared by 64-bit hashes, sorted so that equal ones are neighbours.
    """

    def covered(phrases: Column) -> Column:
        at = F.transform(phrases, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        twin = lambda s, x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))
        starts = _let(F.sort_array(at), lambda s: F.transform(F.filter(s, lambda x, i: twin(s, x, i)), lambda x: x["i"]))
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.sequence(i, i + (WINDOW - 1))))))

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    phrases = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    repeats = _let(phrases, lambda p: F.when(F.size(F.array_distinct(p)) < F.size(p), covered(p)).otherwise(0))
    return F.when(F.size(words) > WINDOW, repeats).otherwise(0)


def text_measures(text: Column) -> Column:
    """A struct of counts over the whole text; null counts as empty.

    ``n_words`` (between white space), ``word_chars`` (code points in them),
    ``n_symbols``, ``n_lines`` (with a word), ``n_dup_lines`` (of those, equal to an
    earlier one) and ``n_repeat_words`` (in phrases of five words found twice or more).
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, WHITE + "+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    long = lambda c, name: c.cast("long").alias(name)
    counted = lambda w: F.struct(
        long(F.size(w), "n_words"), long(F.length(F.array_join(w, "")), "word_chars"), long(_repeated_words(w), "n_repeat_words")
    )
    of_words, of_lines = _let(words, counted), _let(lines, lambda x: F.struct(long(F.size(x), "n_lines"), long(F.size(x) - F.size(F.array_distinct(x)), "n_dup_lines")))
    return _let(
        F.struct(of_words.alias("w"), of_lines.alias("l"), long(F.regexp_count(text, F.lit(SYMBOLS)), "n_symbols")),
        lambda m: F.struct(m.w.n_words, m.w.word_chars, m.n_symbols, m.l.n_lines, m.l.n_dup_lines, m.w.n_repeat_words),
    )


# What is judged: name, value of a document with words, the least width that the middle half counts
# as (groups of very similar texts would else fail slight differences), and whether small values fail too.
_JUDGED: list[tuple[str, Callable[[Column], Column], float, bool]] = [
    ("word_length", lambda m: m.word_chars / m.n_words, 0.1, True),
    ("symbols", lambda m: m.n_symbols / m.n_words, 0.5, False),
    ("dup_lines", lambda m: m.n_dup_lines / m.n_lines, 0.5, False),
    ("repeat_words", lambda m: m.n_repeat_words / m.n_words, 0.5, False),
]


def _bins(measures: Column) -> Column:
    return F.struct(*[F.floor(F.log(value(measures) + _ZERO) / _STEP).cast("int").alias(name) for name, value, *_ in _JUDGED])


def sketches(measured: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys``, ``measure``, ``bin`` and its documents ``n``; sketches merge by adding up ``n``."""
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), F.col("bins")[name].alias("bin")) for name, *_ in _JUDGED]))
    counts = measured.where("measures.n_words > 0").select(*keys, each.alias("b")).select(*keys, "b.*")
    return counts.groupBy(*keys, "measure", "bin").agg(F.count(F.lit(1)).alias("n"))


def limits(sketched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row for each value of ``keys``: its number of documents and, per measure, the lowest and highest bin that pass.

    A group has at most some thousand bins, whatever the number of its documents.
    """
    merged = sketched.groupBy(*keys, "measure", "bin").agg(F.sum("n").alias("n"))
    every = Window.partitionBy(*keys, "measure")
    upto = F.sum("n").over(every.orderBy("bin")) / F.sum("n").over(every)
    quarter = lambda q: F.min(F.when(F.col("upto") >= q, F.col("bin")))
    spread = merged.withColumn("upto", upto).groupBy(*keys, "measure").agg(F.sum("n").alias("n"), quarter(0.25).alias("q1"), quarter(0.75).alias("q3"))

    def one(name: str, width: float) -> Column:
        reach = F.greatest(F.col("q3") - F.col("q1"), F.lit(round(width / _STEP))) * _REACH
        passing = F.struct((F.col("q1") - reach).alias("low"), (F.col("q3") + reach).alias("high"))
        return F.max(F.when(F.col("measure") == name, passing)).alias(name)

    return spread.groupBy(*keys).agg(F.max("n").alias("docs"), *[one(name, width) for name, _, width, _ in _JUDGED])


def _with_verdict(measured: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``; its counts must be stored, as they are read twice."""
    n = F.col("measures.n_words")
    base = (n < 10) | (100 * F.col("measures.n_repeat_words") > 20 * n)
    found = sketches(measured, keys)
    judged = [name for name, *_ in _JUDGED]
    wide = limits(found, keys[:1]).select(F.col(keys[0]).alias("wider"), *[F.col(name).alias(f"wider_{name}") for name in judged])
    chosen = limits(found, keys).join(wide, F.col(keys[0]).eqNullSafe(F.col("wider"))).select(
        *[F.col(k).alias(f"group_{k}") for k in keys],
        *[F.when(F.col("docs") >= MIN_GROUP, F.col(name)).otherwise(F.col(f"wider_{name}")).alias(name) for name in judged],
    )
    chosen = bounded(stored(chosen, "quality_rules"))
    out = measured.join(chosen, reduce(lambda a, b: a & b, [measured[k].eqNullSafe(chosen[f"group_{k}"]) for k in keys]), "left")
    beyond = [
        (F.col("bins")[name] > F.col(name)["high"]) | (F.lit(both) & (F.col("bins")[name] < F.col(name)["low"]))
        for name, _, _, both in _JUDGED
    ]
    far_out = F.coalesce(reduce(lambda a, b: a | b, beyond), F.lit(False))
    return out.select(*measured.columns, base.alias("base_failed"), (~base & ~far_out).alias("kept"))


def _measured(docs: DataFrame, text_col: str, keys: Sequence[str], *columns: Column) -> DataFrame:
    own = docs.select(*columns, *[F.col(k).alias(f"key{i}") for i, k in enumerate(keys)], text_measures(F.col(text_col)).alias("measures"))
    return own.withColumn("bins", F.when(F.col("measures.n_words") > 0, _bins(F.col("measures"))))


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keys: Sequence[str] = ("lang", "source")) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, its counts (see ``text_measures``), ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ten words, or more than a fifth of them in repeated
    phrases. ``kept``: not so, and no measure far out for the document's group. The
    first of ``keys`` names the wider group that small groups are judged by. A null
    key is a group of its own; a null or empty text fails; repeated rows are judged
    alike and each counts; other columns of ``docs`` play no part, whatever their names.
    """
    groups = [f"key{i}" for i in range(len(keys))]
    measured = stored(_measured(docs, text_col, keys, F.col(id_col).alias("doc_id")), "quality_rules")
    return _with_verdict(measured, groups).select("doc_id", "measures.*", "base_failed", "kept")


def without_rule_failures(docs: DataFrame, text_col: str = "text", keys: Sequence[str] = ("lang", "source")) -> DataFrame:
    """The rows of ``docs`` that ``quality_rules`` keeps, with their columns."""
    groups = [f"key{i}" for i in range(len(keys))]
    measured = stored(_measured(docs, text_col, keys, F.struct("*").alias("row")), "quality_rules")
    return _with_verdict(measured, groups).where("kept").select("row.*")
