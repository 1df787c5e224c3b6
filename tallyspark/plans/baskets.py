"""Which stock items are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.tables import conform, read_table


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of items that an order holds together, how often, and how much more often than chance.

    Orders for the same set of items are counted first, and a set's pairs are
    listed once with that count. A set is never longer than the catalog.
    """
    lines = read_table(spark, data_dir, "order_lines")
    orders = lines.groupBy("order_id").agg(F.sort_array(F.collect_set("stock_item_id")).alias("items"))
    baskets = orders.groupBy("items").agg(F.count(F.lit(1)).alias("orders"))
    per_item = baskets.select(F.explode("items").alias("item"), "orders").groupBy("item").agg(F.sum("orders").alias("n"))
    pairs = (
        baskets.select("orders", "items", F.posexplode("items").alias("place", "first_item_id"))
        .select("orders", "first_item_id", F.explode(F.expr("slice(items, place + 2, size(items))")).alias("second_item_id"))
        .groupBy("first_item_id", "second_item_id")
        .agg(F.sum("orders").alias("orders_together"))
    )
    for side in ("first", "second"):
        counts = per_item.select(F.col("item").alias(f"{side}_item_id"), F.col("n").alias(f"{side}_item_orders"))
        pairs = pairs.join(counts, f"{side}_item_id")
    all_orders = baskets.agg(F.sum("orders")).scalar()
    by_chance = F.col("first_item_orders").cast("double") * F.col("second_item_orders")
    return conform(
        pairs.withColumn("lift", F.col("orders_together").cast("double") * all_orders / by_chance),
        "first_item_id bigint, second_item_id bigint, orders_together bigint, first_item_orders bigint, "
        "second_item_orders bigint, lift double",
    )


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, stock_item_id AS item FROM order_lines),
n AS (SELECT item, count(*) AS orders FROM held GROUP BY item),
pairs AS (
  SELECT a.item AS x, b.item AS y, count(*) AS together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.item < b.item GROUP BY a.item, b.item)
SELECT x AS first_item_id, y AS second_item_id, together AS orders_together, nx.orders AS first_item_orders,
       ny.orders AS second_item_orders,
       CAST(together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM order_lines) / (CAST(nx.orders AS DOUBLE) * ny.orders) AS lift
FROM pairs JOIN n nx ON nx.item = x JOIN n ny ON ny.item = y
"""
