"""Derived inputs shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.tables import once, read_table


def order_lines_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with redelivered copies removed (one row per order_line_id)."""
    return once(read_table(spark, data_dir, "order_lines"), "order_line_id")


def invoice_line_totals(lines: DataFrame) -> DataFrame:
    """Per invoice: line count, Σ price × quantity, Σ price, priced lines and Σ extended price.

    Aggregating lines before joining them to their invoices shrinks the
    join input several-fold; the result is already hash partitioned on
    invoice_id, so the join shuffles only the invoices.
    """
    return lines.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("unit_price") * F.col("quantity")).alias("sales"),
        F.sum("unit_price").alias("price_sum"),
        F.count("unit_price").alias("price_count"),
        F.sum("extended_price").alias("extended"),
    )


def invoice_month_totals(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Per calendar year and month of invoice_date: the line aggregates of invoice_line_totals."""
    invoices = read_table(spark, data_dir, "invoices").select("invoice_id", "invoice_date")
    if since is not None:
        invoices = invoices.where(F.col("invoice_date") >= F.lit(since))
    per_invoice = invoice_line_totals(read_table(spark, data_dir, "invoice_lines"))
    return (
        per_invoice.join(invoices, "invoice_id")
        .groupBy(F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("invoice_count"),
            F.sum("line_count").alias("line_count"),
            F.sum("sales").alias("total_sales"),
            F.sum("price_sum").alias("price_sum"),
            F.sum("price_count").alias("price_count"),
            F.sum("extended").alias("month_extended"),
        )
    )
