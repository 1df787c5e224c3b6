"""Global order, top-n per group and latest row per key.

A window with an ORDER BY but no PARTITION BY runs in a single task. For
small inputs (proven by a bounded count) that is the cheapest plan; beyond
the bound, ``with_position`` numbers rows in a distributed way: a range
partitioned sort, an id that encodes (partition, row within partition),
per-partition counts and their running offsets, which form a table with one
row per partition.

Top-n per group is written as ``row_number`` / ``rank`` <= n, which Spark
plans with a partial ``WindowGroupLimit`` before the shuffle: every map
task keeps at most n rows per key, so a key that holds a third of the data
still ships only n rows per task. The latest row per key is a ``max`` over
a struct whose leading fields are the ordering, which aggregates partially
on the map side for the same reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.joins import has_at_most
from tallyspark.sources.workspace import ensure_checkpoint_dir

# Inputs up to this many rows are numbered by a single-task window.
SINGLE_TASK_ROWS = 1_000_000
_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    single_task_rows: int = SINGLE_TASK_ROWS,
) -> DataFrame:
    """Add the 1-based place of every row in ``order`` (which must be a total order)."""
    if single_task_rows > 0 and has_at_most(df, single_task_rows):
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    # Materialize once so the counts and the rows come from the same sorted layout.
    tagged = tagged.checkpoint(eager=True).withColumn("_part", F.shiftright("_row_id", _ROW_BITS))
    sizes = sorted(tuple(r) for r in tagged.groupBy("_part").count().collect())  # one row per partition
    ends = accumulate(n for _, n in sizes)
    offsets = df.sparkSession.createDataFrame([(part, end - n) for (part, n), end in zip(sizes, ends)], "_part long, _offset long")
    local = F.col("_row_id") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
        .drop("_part", "_offset", "_row_id")
    )


def neighbours(
    numbered: DataFrame,
    position: str,
    value: str,
    offset: int,
    name: str,
    default,
    onto: DataFrame | None = None,
) -> DataFrame:
    """Value of the row ``offset`` places later (negative: earlier) in a numbered table.

    A self equi-join on position, so it scales like any join, unlike a global
    lead/lag window. The value is added to ``onto``, the numbered table itself
    unless given: a table that already got other neighbours.
    """
    other = numbered.select(
        (F.col(position) - F.lit(offset)).alias(position), F.col(value).alias(name)
    )
    joined = (onto or numbered).join(other, position, "left")
    return joined.withColumn(name, F.coalesce(F.col(name), F.lit(default)))


def ntile_from_position(position: Column, total: Column, groups: int) -> Column:
    """Group number of ``ntile(groups)`` from a 1-based position among ``total`` rows.

    The first ``total % groups`` groups hold one row more, as ntile does.
    """
    q = F.floor(total / groups)
    r = total - q * groups
    big = r * (q + 1)
    return (
        F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1)
        .otherwise(r + F.floor((position - 1 - big) / q) + 1)
        .cast("int")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    name: str = "position",
    ties: bool = False,
) -> DataFrame:
    """At most ``n`` rows per group (all tied rows when ``ties``), numbered in ``name``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn(name, fn.over(w)).where(F.col(name) <= n)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, with its ``payload`` columns."""
    fields = [F.col(c) for c in [*order, *payload]]
    best = F.max(F.struct(*fields)).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*order, *payload]])


def rank_desc(df: DataFrame, keys: Sequence[str], value: str, name: str = "rank") -> DataFrame:
    """``rank()`` by ``value`` descending within ``keys``: 1 + the rows of the group with a larger value.

    Rows are first counted per distinct value, so the window runs over one
    row per (group, value) rather than over every row of the group, and the
    ranks return by an equi-join that holds one row per key on the small
    side. NULL values rank after all others, as ``desc()`` orders them.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn(name, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int")).drop("_n")
    cond = [df[k].eqNullSafe(ranks[k]) for k in [*keys, value]]
    return df.join(ranks, cond).select(df["*"], ranks[name])
