"""Join helpers.

Spark already plans hash, sort-merge and broadcast joins, and with adaptive
execution it turns a sort-merge join into a broadcast join when a shuffled
side turns out small, and splits skewed partitions. The helpers here add
what the planner cannot know: a proven row bound before a side is
broadcast, and range conditions rewritten as equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (by rows) ever broadcast, and the byte budget a broadcast may take.
BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 256 * 1024 * 1024

# Estimated bytes per value, by type name, for sizing broadcasts (strings and nested values are guesses).
_VALUE_BYTES = {
    "boolean": 1,
    "byte": 1,
    "short": 2,
    "integer": 4,
    "date": 4,
    "float": 4,
    "long": 8,
    "double": 8,
    "timestamp": 8,
    "timestamp_ntz": 8,
    "decimal": 16,
    "string": 48,
}


def row_bytes(df: DataFrame) -> int:
    """An estimate of one row's size in memory, from its schema."""
    total = 16
    for field in df.schema.fields:
        name = field.dataType.typeName()
        total += _VALUE_BYTES.get(name, 128)
    return total


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` holds no more than ``rows`` rows. A plain count: every task sends one number."""
    return df.count() <= rows


def broadcast_rows(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> int:
    """How many rows of ``df`` fit the broadcast budget (never more than BROADCAST_ROWS)."""
    return max(1, min(BROADCAST_ROWS, max_bytes // row_bytes(df)))


def bounded(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when a count proves it fits the broadcast budget;
    otherwise leave it to the planner, which shuffles it (sort-merge join, skew split by
    adaptive execution). Select only the needed columns first: the budget is in bytes."""
    limit = rows if rows is not None else broadcast_rows(df)
    return F.broadcast(df) if has_at_most(df, limit) else df



def expand_upto(df: DataFrame, col: str, hi: int, name: str) -> DataFrame:
    """Fan each row out to every value from ``col`` to ``hi``, as column ``name``.

    Used to answer "sum over all earlier members of a small ordered domain"
    (months of a year, quarters) with an equi-join instead of a theta join:
    each row contributes to the later members it precedes, at most ``hi``
    copies per row.
    """
    return df.withColumn(name, F.explode(F.sequence(F.col(col), F.lit(hi))))
