"""Integrity checks that return their violations.

Parquet accepts duplicate keys, NULLs in NOT NULL columns and dangling
references, so declared constraints are checked by jobs instead. Each check
aggregates before it compares (map-side partial aggregation), so a hot key
costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or held by several rows: (key_value as text, occurrences)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    bad = counts.where((F.col("occurrences") > 1) | F.col(key).isNull())
    return bad.select(F.col(key).cast("string").alias("key_value"), "occurrences")


def column_violations(df: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Violation counts per (column, rule) in one pass; rules are 'not_null' or 'max_length_<n>'.

    Lengths count characters; NULL never breaks a length rule.
    """
    aggs = []
    for i, (col, rule) in enumerate(rules):
        if rule == "not_null":
            broken = F.col(col).isNull()
        elif rule.startswith("max_length_"):
            broken = F.length(F.col(col)) > int(rule.rsplit("_", 1)[1])
        else:
            raise ValueError(f"unknown rule {rule!r}")
        aggs.append(F.count_if(F.coalesce(broken, F.lit(False))).alias(f"v{i}"))
    counts = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"v{i}").alias("violations"))
                for i, (col, rule) in enumerate(rules)
            ]
        )
    ).alias("r")
    return counts.select(stacked).select("r.*")


def orphan_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Non-NULL child key values with no parent row: (missing_value, child_rows)."""
    counts = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("missing_value")).agg(
        F.count(F.lit(1)).alias("child_rows")
    )
    parents = parent.select(F.col(pk).alias("missing_value")).distinct()
    return counts.join(parents, "missing_value", "left_anti")
