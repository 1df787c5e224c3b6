"""What became of orders: backorders delivered later, goods picked, billed and taken from stock, prices charged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import name_key
from tallyspark.operators.chains import follow_links
from tallyspark.operators.joins import bounded
from tallyspark.plans.catalog import feed_quarantine, feeds_once, shred_feed_items
from tallyspark.plans.common import order_lines_once
from tallyspark.sources.tables import conform, read_table
from tallyspark.sources.workspace import job_folder


def backorder_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every backordered order, the last of the orders that followed it and how long the customer waited.

    Orders whose backorders lead into a circle stay, without an end.
    """
    orders = read_table(spark, data_dir, "sales_orders")
    behind = orders.where("backorder_order_id is not null").select("order_id", "order_date", "backorder_order_id")
    ends = follow_links(behind.select(F.col("order_id").alias("id"), F.col("backorder_order_id").alias("next")))
    final = orders.select(F.col("order_id").alias("final_order_id"), F.col("picking_completed_when").alias("completed_when"))
    out = (
        behind.join(ends.select(F.col("id").alias("order_id"), F.col("last").alias("final_order_id"), "steps"), "order_id")
        .join(final, "final_order_id", "left")
        .withColumn("wait_days", F.date_diff(F.col("completed_when").cast("date"), "order_date"))
    )
    return conform(out, "order_id bigint, final_order_id bigint, steps int, completed_when timestamp_ntz, wait_days int")


BACKORDER_COMPLETION_SQL = """
WITH RECURSIVE walk AS (
  SELECT order_id, backorder_order_id AS at, 1 AS steps, [order_id] AS seen FROM sales_orders WHERE backorder_order_id IS NOT NULL
  UNION ALL
  SELECT w.order_id, o.backorder_order_id, w.steps + 1, list_append(w.seen, w.at)
  FROM walk w JOIN sales_orders o ON o.order_id = w.at
  WHERE o.backorder_order_id IS NOT NULL AND NOT list_contains(w.seen, w.at)),
ended AS (
  SELECT w.order_id, w.at, w.steps FROM walk w LEFT JOIN sales_orders o ON o.order_id = w.at WHERE o.backorder_order_id IS NULL)
SELECT s.order_id, e.at AS final_order_id, e.steps, f.picking_completed_when AS completed_when,
       date_diff('day', s.order_date, CAST(f.picking_completed_when AS DATE)) AS wait_days
FROM sales_orders s LEFT JOIN ended e ON e.order_id = s.order_id LEFT JOIN sales_orders f ON f.order_id = e.at
WHERE s.backorder_order_id IS NOT NULL
"""


_LINES_IN_TASK = 500_000
_LINE_COLUMNS = {"order_id": "order_id", "stock_item_id": "stock_item_id", "quantity": "ordered", "picked_quantity": "picked"}


def order_billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order and item, the picked, billed and issued quantities wherever they are not all equal.

    Billed lines and stock movements are summed per invoice and item first, so
    they meet the invoices in one join. Those without an order don't count.
    Only stock movements have fractions: the other quantities are whole numbers,
    and each side carries its own, so that a task holds few bytes per item.
    """

    def summed(df: DataFrame, key: str, *columns: str) -> DataFrame:
        return df.groupBy(key, "stock_item_id").agg(*[F.sum(c).alias(c) for c in columns])

    billed = read_table(spark, data_dir, "invoice_lines").select("invoice_id", "stock_item_id", F.col("quantity").alias("invoiced"))
    moves = read_table(spark, data_dir, "stock_item_transactions").where("invoice_id is not null")
    moves = moves.select("invoice_id", "stock_item_id", (-F.col("quantity")).alias("issued"))
    by_invoice = summed(billed.unionByName(moves, allowMissingColumns=True), "invoice_id", "invoiced", "issued")
    invoices = read_table(spark, data_dir, "invoices").where("order_id is not null").select("invoice_id", "order_id")
    # Copies of a line are equal, so the largest value of each column is the line's.
    delivered = read_table(spark, data_dir, "order_lines")
    lines = (
        delivered.groupBy("order_line_id")
        .agg(*[F.max(c).alias(name) for c, name in _LINE_COLUMNS.items()])
        .drop("order_line_id")
    )
    sides = lines.unionByName(by_invoice.join(invoices, "invoice_id").drop("invoice_id"), allowMissingColumns=True)
    # More lines make more tasks, not larger ones.
    dealt = sides.repartition(1 + delivered.count() // _LINES_IN_TASK, "order_id", "stock_item_id")
    amounts = ["ordered", "picked", "invoiced", "issued"]
    every = summed(dealt, "order_id", *amounts).na.fill(0, amounts)
    out = every.where("picked <> invoiced or picked <> issued").withColumnsRenamed(
        {c: f"{c}_quantity" for c in amounts}
    )
    return conform(
        out,
        "order_id bigint, stock_item_id bigint, ordered_quantity bigint, picked_quantity bigint, invoiced_quantity bigint, "
        "issued_quantity decimal(28,3)",
    )


ORDER_BILLING_RECONCILIATION_SQL = """
WITH sides AS (
  SELECT order_id, stock_item_id, quantity AS ordered, picked_quantity AS picked, 0 AS invoiced, 0 AS issued
  FROM (SELECT DISTINCT ON (order_line_id) * FROM order_lines)
  UNION ALL
  SELECT i.order_id, l.stock_item_id, 0, 0, l.quantity, 0 FROM invoice_lines l JOIN invoices i ON i.invoice_id = l.invoice_id
  UNION ALL
  SELECT i.order_id, t.stock_item_id, 0, 0, 0, -t.quantity
  FROM stock_item_transactions t JOIN invoices i ON i.invoice_id = t.invoice_id)
SELECT order_id, stock_item_id, sum(ordered) AS ordered_quantity, sum(picked) AS picked_quantity,
       sum(invoiced) AS invoiced_quantity, sum(issued) AS issued_quantity
FROM sides WHERE order_id IS NOT NULL GROUP BY order_id, stock_item_id
HAVING sum(picked) <> sum(invoiced) OR sum(picked) <> sum(issued)
"""


def order_price_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every order line's price beside the supplier price in force when the day of its order began.

    The price in force is looked up once per item and day that orders ask for,
    not per line, so an item in very many lines costs no more than its days.
    """
    path = out_dir or job_folder(spark, "order_price_audit")
    feeds_once(spark, data_dir).write.parquet(f"{path}/feeds")
    feeds = spark.read.parquet(f"{path}/feeds")
    shred_feed_items(feeds).write.parquet(f"{path}/feed_items")
    items = spark.read.parquet(f"{path}/feed_items")

    catalog = read_table(spark, data_dir, "stock_items").select("stock_item_id", name_key(F.col("stock_item_name")).alias("k"))
    # A file received during a day sets the prices from the next day on; of one day's files the latest counts.
    prices = (
        items.where("unit_price is not null")
        .join(feed_quarantine(feeds, items), "feed_id", "left_anti")
        .withColumn("k", name_key(F.col("item_name")))
        .join(bounded(catalog), "k")
        .groupBy("stock_item_id", F.date_add(F.col("received_at").cast("date"), 1).alias("order_date"))
        .agg(F.max(F.struct("received_at", "feed_id", "unit_price")).alias("price"))
    )

    orders = read_table(spark, data_dir, "sales_orders").select("order_id", "order_date")
    lines = order_lines_once(spark, data_dir).select("order_line_id", "order_id", "stock_item_id", "unit_price")
    # Read twice below: once for the items and days asked for, once for the lines themselves.
    lines.join(orders, "order_id", "left").drop("order_id").write.parquet(f"{path}/dated_lines")
    dated = spark.read.parquet(f"{path}/dated_lines")
    asked = dated.select("stock_item_id", "order_date").distinct().withColumn("asked", F.lit(True))
    so_far = Window.partitionBy("stock_item_id").orderBy("order_date")
    in_force = (
        asked.unionByName(prices, allowMissingColumns=True)
        .withColumn("price", F.last("price", ignorenulls=True).over(so_far))
        .where("asked")
        .select(
            "stock_item_id", "order_date", F.col("price.unit_price").alias("price_in_force"), F.col("price.feed_id").alias("price_feed_id")
        )
    )
    out = dated.join(in_force, ["stock_item_id", "order_date"], "left").withColumn(
        "price_difference", F.col("unit_price") - F.col("price_in_force")
    )
    return conform(
        out,
        "order_line_id bigint, unit_price decimal(18,2), price_in_force decimal(18,2), price_feed_id bigint, "
        "price_difference decimal(19,2)",
    )
