"""Table changes as DataFrame functions that return the next state.

Parquet tables cannot be updated in place, and a table cannot be
overwritten from itself, so each change computes the next table, which the
caller writes to a new location.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.ordering import with_position

# Largest n removed by a broadcast anti-join of the first n keys.
DELETE_BROADCAST_ROWS = 1_000_000


def empty_copy(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """A table with the chosen columns and types of ``df`` and no rows (no keys carried over)."""
    return df.select(*cols).limit(0)


def insert_by_columns(target: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` aligned to the target's columns by name; unlisted target columns are NULL."""
    aligned = target.limit(0).unionByName(rows, allowMissingColumns=True)
    return aligned.select(*[F.col(c).cast(target.schema[c].dataType) for c in target.columns])


def insert_with_identity(target: DataFrame, rows: DataFrame, id_col: str, order) -> DataFrame:
    """``rows`` numbered with surrogate ids that continue after the target's largest id, in ``order``.

    The numbering is distributed at every size (see ``with_position``); only the
    current maximum id and the rows per partition travel to the driver.
    """
    top = target.agg(F.max(id_col)).first()[0] or 0
    numbered = with_position(rows, list(order), "_pos", single_task_rows=0)
    return numbered.withColumn(id_col, (F.lit(top) + F.col("_pos")).cast("long")).drop("_pos")


def delete_first_n(df: DataFrame, key: str, n: int) -> DataFrame:
    """``df`` without its first ``n`` rows in ``key`` order (``key`` unique)."""
    if n <= 0:
        return df
    if n <= DELETE_BROADCAST_ROWS:
        first = df.select(key).orderBy(F.col(key).asc_nulls_first()).limit(n)
        return df.join(F.broadcast(first), key, "left_anti")
    numbered = with_position(df, [F.col(key).asc_nulls_first()], "_pos")
    return numbered.where(F.col("_pos") > n).drop("_pos")


def update_with_output(
    df: DataFrame, key: str, condition: Column, assignments: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Apply ``assignments`` where ``condition`` holds; return (next table, changes).

    Assignments read the old values. ``changes`` holds the key and, per
    assigned column, its old and new value for every changed row.
    """
    hit = F.coalesce(condition, F.lit(False))
    next_df = df.select(
        *[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c) for c in df.columns]
    )
    changes = df.where(hit).select(
        key,
        *[F.col(c).alias(f"old_{c}") for c in assignments],
        *[assignments[c].alias(f"new_{c}") for c in assignments],
    )
    return next_df, changes


def merge_with_output(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What a full synchronization does to every row of either table, from one outer join.

    Columns: the ``keys``, ``action`` ('update', 'insert' or 'delete'), and the target's other
    columns as the structs ``before`` (null for inserts) and ``after`` (null for deletes). A
    matched row takes the source's value in every column that both have. Both the next table
    and the report of changes can be read from the result, so store it before using it twice.

    Presence flags, not key tests, mark the sides, so NULL keys never match. A target row that
    several source rows match comes once for each of them; see ``ambiguous_keys``.
    """
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    joined = t.join(s, reduce(and_, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]), "full_outer")
    in_t, in_s = F.col("_in_t").isNotNull(), F.col("_in_s").isNotNull()
    values = [c for c in target.columns if c not in keys]
    taken = {c: F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")) if c in source.columns else F.col(f"t.{c}") for c in values}
    return joined.select(
        *[F.coalesce(f"t.{k}", f"s.{k}").alias(k) for k in keys],
        F.when(in_t & in_s, F.lit("update")).when(in_s, F.lit("insert")).otherwise(F.lit("delete")).alias("action"),
        F.when(in_t, F.struct(*[F.col(f"t.{c}") for c in values])).alias("before"),
        F.when(in_s, F.struct(*[taken[c].alias(c) for c in values])).alias("after"),
    )


def ambiguous_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that several source rows share: a merge could not tell which of them a target row should take."""
    rows = source.select(*keys).dropna()
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("source_rows")).where("source_rows > 1")


def merge_sync(target: DataFrame, source: DataFrame, keys: Sequence[str], delete_missing: bool = True) -> DataFrame:
    """The next target table: matched rows take the source's values, source-only rows are
    inserted, target-only rows are deleted (kept when ``delete_missing`` is false)."""
    merged = merge_with_output(target, source, keys)
    if delete_missing:
        merged = merged.where("action != 'delete'")
    last = F.coalesce("after", "before")
    return merged.select(*[F.col(c) if c in keys else last[c].alias(c) for c in target.columns])
