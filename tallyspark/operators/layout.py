"""Date-range layout of tables: partition numbers, partitioned writes, pruned reads, clustering.

A range partition function with boundaries b1 < b2 < … puts a value v in
partition 1 + #{b : b <= v} ("range right": a boundary starts a new
partition) or 1 + #{b : b < v} ("range left"); NULL goes to partition 1.
Written with ``partitionBy``, each partition is a directory, and a read that
filters on ``partition_no`` as well as on the date lists only the needed
directories.
"""

from __future__ import annotations

import bisect
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def partition_number(c: Column, boundaries: Sequence[dt.date], right: bool = True) -> Column:
    bounds = F.array(*[F.lit(b) for b in sorted(boundaries)])
    if right:
        below = F.filter(bounds, lambda b: b <= c)
    else:
        below = F.filter(bounds, lambda b: b < c)
    return (F.size(below) + 1).cast("int")


def partition_of(value: dt.date, boundaries: Sequence[dt.date], right: bool = True) -> int:
    """The partition number of one value, computed on the driver (for pruning filters)."""
    b = sorted(boundaries)
    return 1 + (bisect.bisect_right(b, value) if right else bisect.bisect_left(b, value))


def write_range_partitioned(df: DataFrame, col: str, boundaries: Sequence[dt.date], path: str) -> None:
    """Write ``df`` with its partition_no, one directory per non-empty partition.

    Rows are range partitioned on the date itself, not hashed on the
    partition number: tasks stay balanced however large one range is, and
    each task covers a contiguous span of dates, so it writes to one or two
    directories rather than to all of them.
    """
    laid = df.withColumn("partition_no", partition_number(F.col(col), boundaries))
    # A deterministic row hash breaks ties, so one very common date (or NULL)
    # is still spread over several tasks, and a retried task sees the same rows.
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    laid = laid.repartitionByRange(F.col(col).asc_nulls_first(), spread)
    laid.write.partitionBy("partition_no").parquet(path)


def read_range(
    spark: SparkSession,
    path: str,
    schema: str,
    col: str,
    lo: dt.date,
    hi: dt.date,
    boundaries: Sequence[dt.date],
) -> DataFrame:
    """Rows with lo <= col <= hi, reading only the partitions that can hold such dates."""
    df = spark.read.schema(f"{schema}, partition_no int").parquet(path)
    p_lo, p_hi = partition_of(lo, boundaries), partition_of(hi, boundaries)
    return df.where(F.col("partition_no").between(p_lo, p_hi) & F.col(col).between(F.lit(lo), F.lit(hi)))


def range_stats(df: DataFrame, col: str) -> DataFrame:
    """Rows, earliest and latest value per non-empty partition_no."""
    return df.groupBy("partition_no").agg(
        F.count(F.lit(1)).alias("row_count"), F.min(col).alias("min_date"), F.max(col).alias("max_date")
    )


_SAMPLE = 10_000  # rows that the shares of a column are estimated from
_SHARES = 64


def _share_numbers(df: DataFrame, cols: Sequence[str]) -> list[tuple[Column, int]]:
    """For each column, the number of the share that a value lies in, and the number of bits of such numbers.

    Shares hold about equally many rows. Their limits come from a sample chosen by
    a hash of the row, so a rerun lays rows out the same way.
    """
    sample = df.orderBy(F.xxhash64(*df.columns)).limit(_SAMPLE).select(*cols).collect()
    out = []
    for i, c in enumerate(cols):
        values = sorted(r[i] for r in sample if r[i] is not None)
        limits = sorted({values[k * len(values) // _SHARES] for k in range(1, _SHARES)} - set(values[:1])) if values else []
        number = F.size(F.filter(F.array(*map(F.lit, limits)), lambda x: x <= F.col(c))) if limits else F.lit(0)
        out.append((F.when(F.col(c).isNull(), 0).otherwise(number), len(limits).bit_length()))
    return out


def _interleaved(numbers: Sequence[tuple[Column, int]]) -> Column:
    """One number from the bits of several, the highest bits of each first."""
    z = F.lit(0).cast("long")
    for level in range(max((bits for _, bits in numbers), default=0)):
        for number, bits in numbers:
            if level < bits:
                z = F.shiftleft(z, 1).bitwiseOR(F.shiftright(number, bits - 1 - level).bitwiseAND(F.lit(1)).cast("long"))
    return z


def write_interleaved(df: DataFrame, cols: Sequence[str], path: str, spread: str, files: int | None = None) -> None:
    """Write ``df`` so that a lookup on any of ``cols``, alone or together, can skip most files and row groups.

    A plain sort serves its first column only. Here rows are ordered by the interleaved
    bits of all columns' places, so every file covers a narrow range of each. Very many
    rows that agree in all ``cols`` are split over files by the column ``spread``.
    """
    laid = df.withColumn("_z", _interleaved(_share_numbers(df, cols)))
    order = ["_z", *cols, spread]
    laid = laid.repartitionByRange(files, *order) if files else laid.repartitionByRange(*order)
    laid.sortWithinPartitions(*order).drop("_z").write.parquet(path)
