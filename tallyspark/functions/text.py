"""Text expressions: slices, searches, quoting, name keys and NULL rules.

Positions are 1-based and count Unicode code points, as Spark's string
functions do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from typed values: ASCII white space plus the no-break spaces.
_WS = r"[\s\u00A0\u2007\u202F]"


# Lower-case characters that case folding still changes, to one character or to several.
_FOLDED = {c: c.casefold() for c in map(chr, range(0xFFFF)) if c.lower() == c != c.casefold()}
_ONE = {c: f for c, f in _FOLDED.items() if len(f) == 1}
_MORE = {c: f for c, f in _FOLDED.items() if len(f) > 1}


def fold_case(c: Column) -> Column:
    """Text as Unicode case folding writes it, so that texts that differ in case only become equal.

    For most texts that is their lower case. Only those with more bytes than characters are
    searched for characters that fold further, and only where some are found are they replaced.
    """
    low = F.lower(c)
    spelled = F.translate(low, "".join(_ONE), "".join(_ONE.values()))
    for char, text in _MORE.items():
        spelled = F.replace(spelled, F.lit(char), F.lit(text))
    folds_further = F.translate(low, "".join(_FOLDED), "") != low
    return F.when((F.octet_length(c) > F.char_length(c)) & folds_further, spelled).otherwise(low)


def name_key(c: Column) -> Column:
    """Match key for names compared without case and trailing blanks; accents still count."""
    return fold_case(F.rtrim(c))


def contains_ci(c: Column, text: str) -> Column:
    return fold_case(c).contains(text.casefold())


def starts_with_ci(c: Column, prefix: str) -> Column:
    return fold_case(c).startswith(prefix.casefold())


def trim_white(c: Column) -> Column:
    """Remove surrounding white space, no-break spaces included."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def length_no_trailing(c: Column) -> Column:
    """Characters not counting trailing blanks."""
    return F.length(F.rtrim(c))


def position_of(c: Column, needle: str) -> Column:
    """1-based position of the first ``needle``, 0 when absent."""
    return F.locate(needle, c)


def between_parens(c: Column) -> Column:
    """Text between the first '(' and the last ')'; the whole text when it has no such pair."""
    return F.when(c.rlike(r"(?s)\(.*\)"), F.regexp_extract(c, r"(?s)\((.*)\)", 1)).otherwise(c)


def quote_name(c: Column, max_len: int = 128) -> Column:
    """Bracket-quote an identifier, doubling ']'; NULL when longer than ``max_len``."""
    quoted = F.concat(F.lit("["), F.replace(c, F.lit("]"), F.lit("]]")), F.lit("]"))
    return F.when(F.length(c) <= max_len, quoted)


def concat_null_empty(*parts: Column) -> Column:
    """Concatenate treating NULL as empty text."""
    return F.concat_ws("", *parts)


def concat_null_spreads(*parts: Column) -> Column:
    """Concatenate with NULL in any part giving NULL."""
    return F.concat(*parts)
