"""Sales orders laid out in yearly date ranges: write, pruned read, statistics, merge and split."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.layout import partition_number, range_stats, read_range, write_range_partitioned
from tallyspark.sources.tables import SCHEMAS, conform, read_table
from tallyspark.sources.workspace import job_folder

YEARLY = (dt.date(2021, 1, 1), dt.date(2022, 1, 1), dt.date(2023, 1, 1), dt.date(2024, 1, 1))
STATS_COLUMNS = "partition_no int, row_count bigint, min_date date, max_date date"


def orders_range_partition(
    spark: SparkSession,
    data_dir: str,
    lo: dt.date = dt.date(2022, 3, 1),
    hi: dt.date = dt.date(2022, 8, 31),
    boundaries: Sequence[dt.date] = YEARLY,
    out_dir: str | None = None,
) -> DataFrame:
    """Write all orders by yearly range, then read back the orders dated lo..hi from the needed ranges only."""
    path = out_dir or job_folder(spark, "orders_range_partition")
    write_range_partitioned(read_table(spark, data_dir, "sales_orders"), "order_date", boundaries, path)
    out = read_range(spark, path, SCHEMAS["sales_orders"], "order_date", lo, hi, boundaries)
    return conform(out, "order_id bigint, customer_id bigint, order_date date, partition_no int")


ORDERS_RANGE_PARTITION_SQL = """
SELECT order_id, customer_id, order_date,
       1 + (order_date >= DATE '2021-01-01')::INT + (order_date >= DATE '2022-01-01')::INT
         + (order_date >= DATE '2023-01-01')::INT + (order_date >= DATE '2024-01-01')::INT AS partition_no
FROM sales_orders WHERE order_date BETWEEN DATE '2022-03-01' AND DATE '2022-08-31'
"""


def partition_stats(spark: SparkSession, data_dir: str, boundaries: Sequence[dt.date] = YEARLY) -> DataFrame:
    """Row count, earliest and latest order date per non-empty yearly range."""
    so = read_table(spark, data_dir, "sales_orders").select("order_date")
    laid = so.withColumn("partition_no", partition_number(F.col("order_date"), boundaries))
    return conform(range_stats(laid, "order_date"), STATS_COLUMNS)


def _stats_sql(boundaries: Sequence[dt.date]) -> str:
    terms = " + ".join(f"coalesce((order_date >= DATE '{b.isoformat()}')::INT, 0)" for b in sorted(boundaries))
    return (
        f"SELECT 1 + {terms} AS partition_no, count(*) AS row_count, min(order_date) AS min_date, "
        f"max(order_date) AS max_date FROM sales_orders GROUP BY 1"
    )


PARTITION_STATS_SQL = _stats_sql(YEARLY)


def _relayout(spark: SparkSession, data_dir: str, boundaries: Sequence[dt.date], job: str, out_dir: str | None) -> DataFrame:
    path = out_dir or job_folder(spark, job)
    write_range_partitioned(read_table(spark, data_dir, "sales_orders"), "order_date", boundaries, path)
    laid = spark.read.schema(f"{SCHEMAS['sales_orders']}, partition_no int").parquet(path)
    return conform(range_stats(laid, "order_date"), STATS_COLUMNS)


def partition_merge_range(
    spark: SparkSession,
    data_dir: str,
    remove: dt.date = dt.date(2022, 1, 1),
    boundaries: Sequence[dt.date] = YEARLY,
    out_dir: str | None = None,
) -> DataFrame:
    """Remove one boundary (joining two ranges), rewrite the orders and report the new ranges."""
    kept = [b for b in boundaries if b != remove]
    return _relayout(spark, data_dir, kept, "partition_merge_range", out_dir)


PARTITION_MERGE_RANGE_SQL = _stats_sql([b for b in YEARLY if b != dt.date(2022, 1, 1)])

SPLITS = (dt.date(2022, 7, 1), dt.date(2023, 7, 1), dt.date(2024, 4, 1))


def partition_split_range(
    spark: SparkSession,
    data_dir: str,
    add: Sequence[dt.date] = SPLITS,
    boundaries: Sequence[dt.date] = YEARLY,
    out_dir: str | None = None,
) -> DataFrame:
    """Add boundaries to even out range sizes, rewrite the orders and report the renumbered ranges."""
    merged = sorted(set(boundaries) | set(add))
    return _relayout(spark, data_dir, merged, "partition_split_range", out_dir)


PARTITION_SPLIT_RANGE_SQL = _stats_sql(sorted(set(YEARLY) | set(SPLITS)))
