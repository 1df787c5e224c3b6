"""Personal data in texts: exact formats first, then candidates judged by boosted trees.

E-mail and IP addresses, card and phone numbers in standard form are found by
pattern and check digits. Wider patterns then propose whatever looks similar,
such as a card number with a wrong digit or an address written with "(at)".
Gradient-boosted trees judge them by format and context. They learn from the
corpus itself: its standard finds, rewritten into the wider forms, are the
positive examples, and neutral numbers and words in the same places, such as
dates and prices, the negative ones. A threshold that keeps the wanted precision
on examples not trained on selects what to report. Everything runs as column
expressions; the trees are turned into one.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Possessive quantifiers match the same as greedy ones here, and keep long runs off the stack. A match can
# begin only where a run of its first characters does, or the last match ended; else a long run would be
# read again from each of its characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a pattern to be worth trying.
_NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_CANDIDATES = {
    "number": r"\+?[0-9](?:[\x20.()/-]{0,2}[0-9]){6,18}",
    "address": r"[A-Za-z0-9._%+-]{1,64}+\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]{1,64}(?:(?:\.|\x20\.\x20|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]{1,64}){1,8}",
}
_CONTEXT = 24  # characters before a candidate that count as its context
FEATURES = ["digits", "marks", "letters", "plus", "at_sign", "groups", "glued_left", "glued_right", "named", "quoted"]


def _found(text: str, pattern: str, name: str) -> str:
    """SQL for the leftmost matches that don't overlap, as an array of text, first character and end.

    Places add up from the lengths of the matches and of the pieces between them.
    """
    p = pattern.replace("\\", "\\\\").replace("'", "\\'")
    return f"""case when {text} rlike '{p}' then aggregate(
        zip_with(regexp_extract_all({text}, '{p}', 0), split({text}, '{p}', -1), (m, g) -> named_struct('m', m, 'gap', char_length(g))),
        named_struct('at', 0, 'out', cast(array() as array<struct<kind: string, start: int, stop: int, said: string>>)),
        (s, x) -> named_struct(
            'at', s.at + x.gap + coalesce(char_length(x.m), 0),
            'out', if(x.m is null, s.out, concat(s.out, array(named_struct(
                'kind', '{name}', 'start', s.at + x.gap, 'stop', s.at + x.gap + char_length(x.m), 'said', x.m))))),
        s -> s.out) end"""


_LUHN = """aggregate(sequence(1, length(d)), 0, (s, i) -> s + case when i % 2 = 1 then cast(substring(d, -i, 1) as int)
    else 2 * cast(substring(d, -i, 1) as int) - if(substring(d, -i, 1) > '4', 9, 0) end) % 10 = 0"""
_VALID = {
    "email": "true",
    "ip": "forall(split(x.said, '[.]'), p -> length(ltrim('0', p)) <= 3 and coalesce(cast(nullif(ltrim('0', p), '') as int), 0) <= 255)",
    "card": f"exists(array(regexp_replace(x.said, '[^0-9]', '')), d -> length(d) between 16 and 19 and {_LUHN})",
    "phone": "length(regexp_replace(x.said, '[^0-9]', '')) between 8 and 15",
}


def _with_spans(texts: DataFrame) -> DataFrame:
    """Add ``base``, the spans in standard form by kind and place, and ``_wide``, the candidates."""
    out = texts
    for kind, pattern in PATTERNS.items():
        found = F.expr(_found("_text", pattern, kind))
        out = out.withColumn(f"_{kind}", F.when(F.contains("_text", F.lit(_NEEDS[kind])), found))
    none = "cast(array() as array<struct<kind: string, start: int, stop: int, said: string>>)"
    valid = [f"coalesce(filter(_{kind}, x -> {_VALID[kind]}), {none})" for kind in PATTERNS]
    wide = {kind: _found("_text", pattern, kind) for kind, pattern in _CANDIDATES.items()}
    out = out.withColumn("base", F.expr(f"concat({', '.join(valid)})")).drop(*[f"_{k}" for k in PATTERNS])
    out = out.withColumn("_wide", F.expr(f"concat(coalesce({wide['number']}, {none}), coalesce({wide['address']}, {none}))"))
    return out


# Candidates that touch no find in standard form.
_FREE = "filter(_wide, x -> not exists(base, b -> b.start < x.stop and x.start < b.stop))"


def _features(spans: str) -> str:
    """SQL that adds the features of each span, from its format and its surroundings."""
    before = f"lower(substring(_text, greatest(x.start - {_CONTEXT} + 1, 1), least(x.start, {_CONTEXT})))"
    return f"""transform({spans}, x -> named_struct('span', x, 'f', array(
        length(regexp_replace(x.said, '[^0-9]', '')), length(regexp_replace(x.said, '[A-Za-z0-9]', '')),
        length(regexp_replace(x.said, '[^A-Za-z]', '')), int(x.said like '+%'), int(contains(x.said, '@')),
        size(split(x.said, '[^A-Za-z0-9]+')), int(x.start > 0 and substring(_text, x.start, 1) rlike '[A-Za-z0-9._]'),
        int(substring(_text, x.stop + 1, 1) rlike '[A-Za-z0-9_]'),
        int({before} rlike 'card|phone|call|tel|mail|contact|address|konto|carte|tarjeta'), int({before} rlike '["=]\\\\s*$'))))"""


# A number that depends on the span ``x`` alone, to vary examples by.
_VARIED = "pmod(xxhash64(x.said, x.start), 1000000007)"
_DIGITS = "lpad(string(pmod(xxhash64(x.start, x.said), 1000000000000000)), 15, '3')"
# A standard find in a form that the patterns for standard forms miss.
_REWRITTEN = f"""case x.kind
    when 'email' then concat(substring_index(x.said, '@', 1), element_at(array(' (at) ', '(at)', '[at]', ' @ '), int({_VARIED} % 4) + 1),
        replace(substring_index(x.said, '@', -1), '.', element_at(array(' (dot) ', '(dot)', '[dot]', '.'), int({_VARIED} % 4) + 1)))
    when 'phone' then if({_VARIED} % 2 = 0, substring(x.said, 2), replace(translate(substring(x.said, 2), '()', ''), ' ', '-'))
    else concat(left(x.said, length(x.said) - 1), (int(right(x.said, 1)) + 1 + {_VARIED} % 9) % 10) end"""
# Dates, spans of years, counts, times in milliseconds, book numbers, decimals, dotted numbers and prices.
_NEUTRAL = f"""element_at(transform(array({_DIGITS}), d -> element_at(array(
    concat('20', left(d, 2), '-0', substring(d, 3, 1), '-1', substring(d, 4, 1)),
    concat('20', left(d, 2), '-0', substring(d, 3, 1), '-1', substring(d, 4, 1), ' 1', substring(d, 5, 1)),
    concat('1', left(d, 1), '.0', substring(d, 2, 1), '.20', substring(d, 3, 2)),
    concat('19', left(d, 2), '-20', substring(d, 3, 2)),
    left(d, 7 + int({_VARIED} % 6)),
    concat('1', left(d, 12)),
    concat('978-', left(d, 1), '-', substring(d, 2, 2), '-', substring(d, 4, 6), '-', substring(d, 10, 1)),
    concat(left(d, 5), '.', substring(d, 6, 3)),
    concat('9', left(d, 2), '.', substring(d, 3, 3), '.', substring(d, 6, 2), '.', substring(d, 8, 3)),
    concat(translate(left(d, 3 + int({_VARIED} % 7)), '0123456789', 'aeinorstlu'), ' @ ', substring(d, 11, 2), '.', substring(d, 13, 2))
    ), int({_VARIED} % 10) + 1)), 1)"""


def _examples() -> str:
    """SQL for the examples of a text, with their features ``f``, text ``said`` and ``label``.

    Pieces of longer words, as in keys and checksums, are negative examples too, those of the
    text and the positive examples as if glued to a word. Other candidates are none: they may
    be just what is to be found.
    """
    changed = lambda said: f"x -> named_struct('kind', x.kind, 'start', x.start, 'stop', x.stop, 'said', {said})"
    labelled = lambda spans, label: f"transform({spans}, c -> named_struct('f', c.f, 'said', c.span.said, 'label', double({label})))"
    positive = _features(f"transform(filter(base, x -> x.kind != 'ip'), {changed(_REWRITTEN)})")
    neutral = _features(f"transform(base, {changed(_NEUTRAL)})")
    glued = f"transform({positive}, c -> named_struct('span', c.span, 'f', transform(c.f, (v, i) -> if(i = 6 + c.span.start % 2, 1, v))))"
    pieces = f"filter({_features(_FREE)}, c -> c.f[6] + c.f[7] > 0)"
    return f"concat({labelled(positive, 1)}, {labelled(neutral, 0)}, {labelled(glued, 0)}, {labelled(pieces, 0)})"


def _tree_sql(node) -> str:
    """One regression tree as nested CASE expressions over the feature array ``c.f``."""
    if node.subtreeDepth() == 0:
        return repr(float(node.prediction()))
    at, limit = node.split().featureIndex(), node.split().threshold()
    return f"case when c.f[{at}] <= {limit!r} then {_tree_sql(node.leftChild())} else {_tree_sql(node.rightChild())} end"


def fit_candidates(docs: DataFrame, sample_docs: int = 20_000, precision: float = 0.98, text_col: str = "text") -> str | None:
    """SQL that tells whether a candidate ``c`` is personal data, learned from at most about ``sample_docs`` texts.

    None without finds in standard form to learn from, or where no threshold reaches the
    wanted ``precision`` on the examples held out.
    """
    texts = docs.select(F.col(text_col).alias("_text")).where(F.col("_text").rlike("[0-9@]"))
    share = int(min(1.0, sample_docs / max(1, docs.count())) * 1_000_000)
    sample = texts.where(F.pmod(F.xxhash64("_text", F.lit(3)), F.lit(1_000_000)) < share)
    rows = (
        _with_spans(sample)
        .select(F.explode(F.expr(_examples())).alias("c"))
        .selectExpr("c.f as f", "c.label as label", "pmod(xxhash64(c.said), 4) = 0 as held_out")
        .select("label", "held_out", *[F.col("f")[i].cast("double").alias(name) for i, name in enumerate(FEATURES)])
    )
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows).select("label", "held_out", "features").cache()
    try:
        if rows.where("not held_out").select("label").distinct().count() < 2:
            return None
        model = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=5, cacheNodeIds=False).fit(rows.where("not held_out"))
        scored = model.transform(rows.where("held_out")).select(
            "label", F.round(vector_to_array("rawPrediction")[1] / 2, 3).alias("margin")
        )
        # A row per distinct score is enough to find the threshold.
        counts = scored.groupBy("margin").agg(F.sum("label").alias("good"), F.count(F.lit(1)).alias("n")).orderBy(F.desc("margin")).collect()
    finally:
        rows.unpersist()
    good = total = 0
    threshold = None
    for row in counts:
        good, total = good + row.good, total + row.n
        if good >= precision * total:
            threshold = row.margin
    if threshold is None:
        return None
    trees = [f"{weight!r} * ({_tree_sql(tree._java_obj.rootNode())})" for weight, tree in zip(model.treeWeights, model.trees)]
    return f"({' + '.join(trees)}) / 1.0 >= {threshold - 0.0005!r}"


def personal_data(docs: DataFrame, judge: str | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of every row: personal data in its whole text.

    ``base`` holds the finds in standard form, ``spans`` also the candidates that
    ``judge`` accepts, both by kind and then place. A span has its ``kind``, first
    character ``start``, end ``stop`` (exclusive) and text ``said``. A null text
    counts as empty; repeated rows and null ids are searched like any other.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    out = _with_spans(texts)
    if judge is None:
        return out.select("doc_id", "base", F.col("base").alias("spans"))
    kind = "case when c.f[4] = 1 or c.f[2] > 0 then 'email' when c.f[0] >= 13 then 'card' else 'phone' end"
    extra = f"""transform(filter({_features(_FREE)}, c -> {judge}),
        c -> named_struct('kind', {kind}, 'start', c.span.start, 'stop', c.span.stop, 'said', c.span.said))"""
    order = "array('email', 'ip', 'card', 'phone')"
    both = f"""array_sort(concat(base, {extra}), (a, b) -> case
        when a.kind = b.kind then int(signum(a.start - b.start)) else int(signum(array_position({order}, a.kind) - array_position({order}, b.kind))) end)"""
    return out.select("doc_id", "base", F.when(F.size("_wide") > 0, F.expr(both)).otherwise(F.col("base")).alias("spans"))


def redacted(docs: DataFrame, judge: str | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` with every span of personal data replaced by its kind in brackets."""
    found = personal_data(docs.withColumn("_both", F.struct(F.col(id_col).alias("id"), F.col(text_col).alias("text"))), judge, "_both", text_col)
    # From the last span to the first, so that earlier places stay right; of overlapping spans the later one goes first.
    cut = """aggregate(array_sort(spans, (a, b) -> int(signum(b.start - a.start))), named_struct('text', doc_id.text, 'from', 2147483647),
        (s, x) -> if(x.stop > s.from, s, named_struct(
            'text', concat(substring(s.text, 1, x.start), '[', x.kind, ']', substring(s.text, x.stop + 1)), 'from', x.start)), s -> s.text)"""
    return found.select(F.col("doc_id.id").alias("doc_id"), F.expr(cut).alias("text"))
