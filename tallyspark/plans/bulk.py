"""Sales orders in bulk: through delimited UTF-16 text, and as a new stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.sources.catalog import create_table_as
from tallyspark.sources.delimited import export_delimited, import_delimited
from tallyspark.sources.tables import SCHEMAS, conform, read_table, table_path
from tallyspark.sources.workspace import job_folder


class RowCountMismatch(RuntimeError):
    """The loaded table does not hold as many rows as were exported."""


def order_bulk_load(
    spark: SparkSession, data_dir: str, sep: str = ",", out_dir: str | None = None
) -> DataFrame:
    """Export all sales orders as headerless UTF-16 text, load them back typed, reconcile, write.

    The load fails when the loaded and exported row counts differ.
    """
    path = out_dir or job_folder(spark, "order_bulk_load")
    schema = SCHEMAS["sales_orders"]
    orders = read_table(spark, data_dir, "sales_orders")
    export_delimited(orders, f"{path}/export", sep=sep)
    exported = orders.count()
    loaded = import_delimited(spark, f"{path}/export", schema, sep=sep)
    loaded.write.parquet(f"{path}/orders")
    table = spark.read.schema(schema).parquet(f"{path}/orders")
    n = table.count()
    if n != exported:
        raise RowCountMismatch(f"exported {exported} rows, loaded {n}")
    return conform(table, schema)


# The loaded table is the exported table, row for row.
ORDER_BULK_LOAD_SQL = "SELECT * FROM sales_orders"



def orders_as_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All sales orders as a new stored table, its columns and types taken from the query, read back."""
    path = out_dir or job_folder(spark, "orders_as_table")
    orders = spark.read.parquet(table_path(data_dir, "sales_orders"))
    return create_table_as(orders, "sales_orders_copy", path, database="trade_copies")


ORDERS_AS_TABLE_SQL = "SELECT * FROM sales_orders"
