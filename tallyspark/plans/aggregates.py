"""Grouped sales reports: monthly sales, slow movers, counts, summaries and the monthly mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import avg_as_double
from tallyspark.functions.text import quote_name
from tallyspark.operators.joins import bounded
from tallyspark.plans.common import invoice_month_totals
from tallyspark.sources.tables import conform, read_table
from tallyspark.sources.workspace import job_folder

MONTHLY_SALES_COLUMNS = "year int, month int, avg_unit_price double, total_sales decimal(38,2)"


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average unit price and Σ price × quantity of invoice lines per year and month."""
    m = invoice_month_totals(spark, data_dir)
    m = m.withColumn("avg_unit_price", avg_as_double(F.col("price_sum"), F.col("price_count")))
    return conform(m, MONTHLY_SALES_COLUMNS)


MONTHLY_SALES_SQL = """
SELECT year(i.invoice_date) AS year, month(i.invoice_date) AS month,
       avg(l.unit_price)::DOUBLE AS avg_unit_price, sum(l.unit_price * l.quantity) AS total_sales
FROM invoices i JOIN invoice_lines l USING (invoice_id)
GROUP BY 1, 2
"""


def monthly_sales_having(spark: SparkSession, data_dir: str, limit: float = 4_600_000) -> DataFrame:
    """Months whose total invoice sales exceed ``limit``."""
    m = invoice_month_totals(spark, data_dir)
    return conform(m.where(F.col("total_sales") > F.lit(limit)), "year int, month int, total_sales decimal(38,2)")


MONTHLY_SALES_HAVING_SQL = """
SELECT year(i.invoice_date) AS year, month(i.invoice_date) AS month, sum(l.unit_price * l.quantity) AS total_sales
FROM invoices i JOIN invoice_lines l USING (invoice_id)
GROUP BY 1, 2 HAVING sum(l.unit_price * l.quantity) > 4600000
"""


def _item_month_sales(lines: DataFrame, dated: DataFrame, date_col: str) -> DataFrame:
    return lines.join(dated, "invoice_id").withColumns(
        {"year": F.year(date_col), "month": F.month(date_col)}
    )


def slow_moving_items(spark: SparkSession, data_dir: str, max_qty: int = 50) -> DataFrame:
    """Stock item months with fewer than ``max_qty`` units invoiced."""
    invoices = read_table(spark, data_dir, "invoices").select("invoice_id", "invoice_date")
    lines = read_table(spark, data_dir, "invoice_lines").select("invoice_id", "stock_item_id", "quantity", "unit_price")
    items = read_table(spark, data_dir, "stock_items").select("stock_item_id", "stock_item_name")
    g = (
        _item_month_sales(lines, invoices, "invoice_date")
        .groupBy("stock_item_id", "year", "month")
        .agg(
            F.sum("quantity").alias("total_quantity"),
            F.sum(F.col("unit_price") * F.col("quantity")).alias("total_sales"),
            F.min("invoice_date").alias("first_sale_date"),
        )
        .where(F.col("total_quantity") < max_qty)
    )
    out = g.join(bounded(items), "stock_item_id")
    return conform(
        out,
        "stock_item_id bigint, stock_item_name string, year int, month int, total_quantity bigint, "
        "total_sales decimal(38,2), first_sale_date date",
    )


SLOW_MOVING_ITEMS_SQL = """
SELECT l.stock_item_id, s.stock_item_name, year(i.invoice_date) AS year, month(i.invoice_date) AS month,
       sum(l.quantity) AS total_quantity, sum(l.unit_price * l.quantity) AS total_sales,
       min(i.invoice_date) AS first_sale_date
FROM invoices i JOIN invoice_lines l USING (invoice_id) JOIN stock_items s USING (stock_item_id)
GROUP BY 1, 2, 3, 4 HAVING sum(l.quantity) < 50
"""


def slow_moving_items_by_txn(spark: SparkSession, data_dir: str, max_qty: int = 50) -> DataFrame:
    """Slow movers dated by customer transaction; the whole transaction amount counts once per line.

    Lines pair with every transaction of their invoice. Rather than join
    line × transaction rows, each side is first reduced per (invoice, item,
    month) and per (invoice, month): the pair sums are then products of
    per-side sums and counts, so a large invoice never multiplies out.
    """
    lines = read_table(spark, data_dir, "invoice_lines").select("invoice_id", "stock_item_id", "quantity", "unit_price")
    items = read_table(spark, data_dir, "stock_items").select("stock_item_id", "stock_item_name")
    txns = read_table(spark, data_dir, "customer_transactions").where(F.col("invoice_id").isNotNull())
    per_line = lines.join(bounded(items.select("stock_item_id")), "stock_item_id", "left_semi").groupBy(
        "invoice_id", "stock_item_id"
    ).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("qty"),
        F.sum(F.col("unit_price") * F.col("quantity")).alias("value"),
    )
    per_txn = txns.groupBy(
        "invoice_id",
        F.year("transaction_date").alias("year"),
        F.month("transaction_date").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("n_txn"),
        F.sum("transaction_amount").alias("amount"),
        F.min("transaction_date").alias("first_date"),
    )
    pairs = per_line.join(per_txn, "invoice_id")
    g = (
        pairs.groupBy("stock_item_id", "year", "month")
        .agg(
            F.sum(F.col("qty") * F.col("n_txn")).alias("total_quantity"),
            F.sum(F.col("value") * F.col("n_txn")).alias("line_sales"),
            F.sum(F.col("amount") * F.col("n_lines")).alias("transaction_sales"),
            F.min("first_date").alias("first_sale_date"),
        )
        .where(F.col("total_quantity") < max_qty)
    )
    out = g.join(bounded(items), "stock_item_id")
    return conform(
        out,
        "stock_item_id bigint, stock_item_name string, year int, month int, total_quantity bigint, "
        "line_sales decimal(38,2), transaction_sales decimal(28,2), first_sale_date date",
    )


SLOW_MOVING_ITEMS_BY_TXN_SQL = """
SELECT l.stock_item_id, s.stock_item_name, year(t.transaction_date) AS year, month(t.transaction_date) AS month,
       sum(l.quantity) AS total_quantity, sum(l.unit_price * l.quantity) AS line_sales,
       sum(t.transaction_amount) AS transaction_sales, min(t.transaction_date) AS first_sale_date
FROM invoice_lines l JOIN stock_items s USING (stock_item_id)
JOIN customer_transactions t ON t.invoice_id = l.invoice_id
GROUP BY 1, 2, 3, 4 HAVING sum(l.quantity) < 50
"""


def agg_count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices per day and salesperson; NULL keys form their own group."""
    inv = read_table(spark, data_dir, "invoices")
    out = inv.groupBy("invoice_date", "salesperson_person_id").agg(F.count(F.lit(1)).alias("invoice_count"))
    return conform(out, "invoice_date date, salesperson_person_id bigint, invoice_count bigint")


AGG_COUNT_BY_KEY_SQL = """
SELECT invoice_date, salesperson_person_id, count(*) AS invoice_count FROM invoices GROUP BY 1, 2
"""


def agg_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: line count, lowest unit price and total extended price of all invoice lines."""
    lines = read_table(spark, data_dir, "invoice_lines")
    out = lines.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.min("unit_price").alias("min_unit_price"),
        F.sum("extended_price").alias("total_extended_price"),
    )
    return conform(out, "line_count bigint, min_unit_price decimal(18,2), total_extended_price decimal(28,2)")


AGG_GLOBAL_SQL = """
SELECT count(*) AS line_count, min(unit_price) AS min_unit_price, sum(extended_price) AS total_extended_price
FROM invoice_lines
"""


def agg_string_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery state, its distinct customer names bracket-quoted, sorted and comma-joined.

    Names are made distinct per state first (a partially aggregated
    shuffle), so the final per-state fold sees each name once.
    """
    tc = read_table(spark, data_dir, "trade_customers").select("delivery_state", "customer_name")
    names = tc.where(F.col("customer_name").isNotNull()).distinct()
    out = names.groupBy("delivery_state").agg(F.sort_array(F.collect_list("customer_name")).alias("names"))
    out = out.select(
        "delivery_state",
        F.array_join(F.transform("names", lambda n: quote_name(n, max_len=1 << 30)), ",").alias("name_list"),
        F.size("names").cast("long").alias("name_count"),
    )
    return conform(out, "delivery_state string, name_list string, name_count bigint")


AGG_STRING_CONCAT_SQL = """
SELECT delivery_state,
       string_agg('[' || replace(customer_name, ']', ']]') || ']', ',' ORDER BY customer_name) AS name_list,
       count(*) AS name_count
FROM (SELECT DISTINCT delivery_state, customer_name FROM trade_customers WHERE customer_name IS NOT NULL)
GROUP BY delivery_state
"""


def monthly_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and sales per stock item and month over the whole invoicing period, zeros for gaps.

    Each catalog row is expanded to the months of the period with a
    generator (no join), then sales aggregated per item and month are
    attached by an equi-join.
    """
    invoices = read_table(spark, data_dir, "invoices").select("invoice_id", "invoice_date")
    lines = read_table(spark, data_dir, "invoice_lines").select("invoice_id", "stock_item_id", "quantity", "unit_price")
    items = read_table(spark, data_dir, "stock_items").select("stock_item_id")
    lo, hi = invoices.agg(F.min("invoice_date"), F.max("invoice_date")).first()
    sales = (
        lines.join(invoices, "invoice_id")
        .groupBy("stock_item_id", F.trunc("invoice_date", "month").alias("month_start"))
        .agg(
            F.sum("quantity").alias("total_quantity"),
            F.sum(F.col("unit_price") * F.col("quantity")).alias("total_sales"),
        )
    )
    if lo is None:
        grid = items.select("stock_item_id", F.lit(None).cast("date").alias("month_start")).where(F.lit(False))
    else:
        months = F.sequence(F.trunc(F.lit(lo), "month"), F.trunc(F.lit(hi), "month"), F.expr("interval 1 month"))
        grid = items.select("stock_item_id", F.explode(months).alias("month_start"))
    out = grid.join(sales, ["stock_item_id", "month_start"], "left").select(
        "stock_item_id",
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        F.coalesce("total_quantity", F.lit(0)).alias("total_quantity"),
        F.coalesce("total_sales", F.lit(0)).alias("total_sales"),
    )
    return conform(out, "stock_item_id bigint, year int, month int, total_quantity bigint, total_sales decimal(38,2)")


MONTHLY_ZERO_FILL_SQL = """
WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(invoice_date))::DATE,
                                date_trunc('month', max(invoice_date))::DATE, INTERVAL 1 MONTH))::DATE AS m
  FROM invoices),
sales AS (
  SELECT l.stock_item_id, date_trunc('month', i.invoice_date)::DATE AS m,
         sum(l.quantity) AS q, sum(l.unit_price * l.quantity) AS v
  FROM invoice_lines l JOIN invoices i USING (invoice_id) GROUP BY 1, 2)
SELECT s.stock_item_id, year(months.m) AS year, month(months.m) AS month,
       coalesce(sales.q, 0) AS total_quantity, coalesce(sales.v, 0) AS total_sales
FROM stock_items s CROSS JOIN months
LEFT JOIN sales ON sales.stock_item_id = s.stock_item_id AND sales.m = months.m
"""

MONTHLY_SALES_MART_COLUMNS = (
    "year int, month int, invoice_count bigint, line_count bigint, total_sales decimal(38,2), "
    "avg_unit_price double, month_extended decimal(28,2), ytd_extended decimal(38,2), "
    "running_extended decimal(38,2), same_month_cumulative decimal(38,2)"
)


def monthly_sales_mart_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly mart before it is written: one row per month with running totals.

    Lines are reduced per invoice, then per month; the three running
    totals are windows over the month table, which has at most twelve
    rows per year, so the windows never touch line-level data.
    """
    m = invoice_month_totals(spark, data_dir)
    order = ["year", "month"]
    m = m.withColumns(
        {
            "avg_unit_price": avg_as_double(F.col("price_sum"), F.col("price_count")),
            "ytd_extended": F.sum("month_extended").over(Window.partitionBy("year").orderBy("month")),
            "running_extended": F.sum("month_extended").over(Window.orderBy(*order)),
            "same_month_cumulative": F.sum("month_extended").over(Window.partitionBy("month").orderBy("year")),
        }
    )
    return conform(m, MONTHLY_SALES_MART_COLUMNS)


def monthly_sales_mart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the monthly sales mart, returning the written table."""
    path = out_dir or job_folder(spark, "monthly_sales_mart")
    monthly_sales_mart_frame(spark, data_dir).write.parquet(path)
    return spark.read.schema(MONTHLY_SALES_MART_COLUMNS).parquet(path)


MONTHLY_SALES_MART_SQL = """
WITH m AS (
  SELECT year(i.invoice_date) AS year, month(i.invoice_date) AS month,
         count(DISTINCT i.invoice_id) AS invoice_count, count(*) AS line_count,
         sum(l.unit_price * l.quantity) AS total_sales, avg(l.unit_price)::DOUBLE AS avg_unit_price,
         sum(l.extended_price) AS month_extended
  FROM invoices i JOIN invoice_lines l USING (invoice_id) GROUP BY 1, 2)
SELECT *, sum(month_extended) OVER (PARTITION BY year ORDER BY month) AS ytd_extended,
       sum(month_extended) OVER (ORDER BY year, month) AS running_extended,
       sum(month_extended) OVER (PARTITION BY month ORDER BY year) AS same_month_cumulative
FROM m
"""
