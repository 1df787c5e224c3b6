"""Filters, projections, joins and subqueries over the trade tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.dates import year_third
from tallyspark.functions.text import contains_ci, name_key, starts_with_ci
from tallyspark.operators.joins import bounded, broadcast_rows, has_at_most
from tallyspark.operators.ordering import latest_per_key
from tallyspark.plans.common import order_lines_once
from tallyspark.sources.tables import conform, read_table

# ------------------------------------------------------------------ filters


def filter_like(spark: SparkSession, data_dir: str, contains: str = "mug", prefix: str = "retro") -> DataFrame:
    """Order lines whose description contains ``contains`` or starts with ``prefix``, ignoring case."""
    lines = read_table(spark, data_dir, "order_lines").select("order_line_id", "order_id", "description")
    d = F.col("description")
    hit = contains_ci(d, contains) | starts_with_ci(d, prefix)
    out = lines.where(hit).dropDuplicates(["order_line_id"])
    return conform(out, "order_line_id bigint, order_id bigint, description string")


FILTER_LIKE_SQL = """
SELECT DISTINCT order_line_id, order_id, description FROM order_lines
WHERE lower(description) LIKE '%mug%' OR lower(description) LIKE 'retro%'
"""


def filter_compound(spark: SparkSession, data_dir: str, price_limit: float = 100, qty_limit: int = 20) -> DataFrame:
    """Picked order lines that are dear (price above a limit) or large (quantity above a limit)."""
    lines = read_table(spark, data_dir, "order_lines")
    cond = ((F.col("unit_price") > F.lit(price_limit)) | (F.col("quantity") > qty_limit)) & F.col(
        "picking_completed_when"
    ).isNotNull()
    out = lines.where(cond).dropDuplicates(["order_line_id"])
    return conform(
        out,
        "order_line_id bigint, order_id bigint, unit_price decimal(18,2), quantity int, picking_completed_when timestamp_ntz",
    )


FILTER_COMPOUND_SQL = """
SELECT DISTINCT order_line_id, order_id, unit_price, quantity, picking_completed_when FROM order_lines
WHERE (unit_price > 100 OR quantity > 20) AND picking_completed_when IS NOT NULL
"""

AIR_METHODS = ("Air Freight", "Refrigerated Air Freight")


def filter_in_flag(spark: SparkSession, data_dir: str, methods=AIR_METHODS, month: int = 1) -> DataFrame:
    """Non-credit-note invoices of one calendar month shipped by one of ``methods``."""
    inv = read_table(spark, data_dir, "invoices")
    out = inv.where(
        F.col("delivery_method").isin(list(methods))
        & (F.month("invoice_date") == month)
        & ~F.col("is_credit_note")
    )
    return conform(out, "invoice_id bigint, invoice_date date, delivery_method string, customer_id bigint")


FILTER_IN_FLAG_SQL = """
SELECT invoice_id, invoice_date, delivery_method, customer_id FROM invoices
WHERE delivery_method IN ('Air Freight', 'Refrigerated Air Freight') AND month(invoice_date) = 1
  AND NOT is_credit_note
"""


def filter_date_range(
    spark: SparkSession, data_dir: str, lo: dt.date = dt.date(2024, 1, 1), hi: dt.date = dt.date(2024, 3, 31)
) -> DataFrame:
    """Sales orders dated from ``lo`` to ``hi``, both included (pushed into the scan)."""
    so = read_table(spark, data_dir, "sales_orders")
    out = so.where(F.col("order_date").between(F.lit(lo), F.lit(hi)))
    return conform(out, "order_id bigint, customer_id bigint, order_date date")


FILTER_DATE_RANGE_SQL = """
SELECT order_id, customer_id, order_date FROM sales_orders
WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
"""


def _item_name(spark: SparkSession, data_dir: str, stock_item_id: int) -> str | None:
    rows = read_table(spark, data_dir, "stock_items").where(F.col("stock_item_id") == stock_item_id).limit(1).collect()
    return rows[0]["stock_item_name"] if rows else None


def filter_by_variable(spark: SparkSession, data_dir: str, item_name: str | None = None) -> DataFrame:
    """Customers who ordered the item named ``item_name`` (default: the name of item 148).

    The name resolves to one id, compared without case and trailing blanks;
    several matching items is an error, none gives an empty result.
    """
    if item_name is None:
        item_name = _item_name(spark, data_dir, 148)
    items = read_table(spark, data_dir, "stock_items")
    key = name_key(F.lit(item_name)) if item_name is not None else F.lit(None).cast("string")
    ids = items.where(name_key(F.col("stock_item_name")) == key).select("stock_item_id").limit(2).collect()
    if len(ids) > 1:
        raise ValueError(f"item name {item_name!r} matches several stock items")
    so = read_table(spark, data_dir, "sales_orders").select("order_id", "customer_id")
    tc = read_table(spark, data_dir, "trade_customers").select("customer_id", "customer_name", "phone_number")
    if not ids:
        return conform(tc.where(F.lit(False)), "customer_id bigint, customer_name string, phone_number string")
    lines = read_table(spark, data_dir, "order_lines").where(F.col("stock_item_id") == ids[0][0]).select("order_id")
    buyers = so.join(lines, "order_id", "left_semi").select("customer_id").distinct()
    out = tc.join(buyers, "customer_id", "left_semi")
    return conform(out, "customer_id bigint, customer_name string, phone_number string")


FILTER_BY_VARIABLE_SQL = """
SELECT DISTINCT c.customer_id, c.customer_name, c.phone_number
FROM trade_customers c JOIN sales_orders o ON o.customer_id = c.customer_id
JOIN order_lines l ON l.order_id = o.order_id
WHERE l.stock_item_id = (SELECT s2.stock_item_id FROM stock_items s2
                         WHERE lower(rtrim(s2.stock_item_name)) =
                               (SELECT lower(rtrim(stock_item_name)) FROM stock_items WHERE stock_item_id = 148))
"""


def project_case_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sales order with the third of the year (1-3) its order date falls in."""
    so = read_table(spark, data_dir, "sales_orders")
    out = so.withColumn("year_third", year_third(F.col("order_date")))
    return conform(out, "order_id bigint, order_date date, year_third int")


PROJECT_CASE_BUCKET_SQL = """
SELECT order_id, order_date,
       CASE WHEN month(order_date) BETWEEN 1 AND 4 THEN 1 WHEN month(order_date) BETWEEN 5 AND 8 THEN 2
            WHEN month(order_date) BETWEEN 9 AND 12 THEN 3 END AS year_third
FROM sales_orders
"""


def select_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (customer, stock item) pairs found in orders."""
    so = read_table(spark, data_dir, "sales_orders").select("order_id", "customer_id")
    lines = read_table(spark, data_dir, "order_lines").select("order_id", "stock_item_id")
    out = lines.join(so, "order_id").select("customer_id", "stock_item_id").distinct()
    return conform(out, "customer_id bigint, stock_item_id bigint")


SELECT_DISTINCT_SQL = """
SELECT DISTINCT o.customer_id, l.stock_item_id FROM sales_orders o JOIN order_lines l USING (order_id)
"""

# ------------------------------------------------------------------ joins


def join_inner_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order line with its order header and customer."""
    lines = order_lines_once(spark, data_dir).select(
        "order_id", "order_line_id", "stock_item_id", "quantity", "unit_price"
    )
    so = read_table(spark, data_dir, "sales_orders").select("order_id", "order_date", "customer_id")
    tc = read_table(spark, data_dir, "trade_customers").select("customer_id", "customer_name")
    out = lines.join(so, "order_id").join(bounded(tc), "customer_id")
    return conform(
        out,
        "order_id bigint, order_date date, customer_id bigint, customer_name string, order_line_id bigint, "
        "stock_item_id bigint, quantity int, unit_price decimal(18,2)",
    )


JOIN_INNER_CHAIN_SQL = """
SELECT o.order_id, o.order_date, c.customer_id, c.customer_name, l.order_line_id, l.stock_item_id,
       l.quantity, l.unit_price
FROM (SELECT DISTINCT * FROM order_lines) l JOIN sales_orders o USING (order_id)
JOIN trade_customers c ON c.customer_id = o.customer_id
"""


def join_left_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices with delivery method, customer name and contact, kept when either lookup misses."""
    inv = read_table(spark, data_dir, "invoices").select(
        "invoice_id", "invoice_date", "delivery_method", "customer_id", "contact_person_id"
    )
    tc = read_table(spark, data_dir, "trade_customers").select("customer_id", "customer_name")
    ppl = read_table(spark, data_dir, "people").select(
        F.col("person_id").alias("contact_person_id"), F.col("preferred_name").alias("contact_preferred_name")
    )
    out = inv.join(bounded(tc), "customer_id", "left").join(bounded(ppl), "contact_person_id", "left")
    return conform(
        out,
        "invoice_id bigint, invoice_date date, delivery_method string, customer_name string, contact_preferred_name string",
    )


JOIN_LEFT_LOOKUP_SQL = """
SELECT i.invoice_id, i.invoice_date, i.delivery_method, c.customer_name, p.preferred_name AS contact_preferred_name
FROM invoices i LEFT JOIN trade_customers c ON c.customer_id = i.customer_id
LEFT JOIN people p ON p.person_id = i.contact_person_id
"""


def join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock items never ordered. Ordered item ids are reduced to distinct values before the anti-join."""
    items = read_table(spark, data_dir, "stock_items").select("stock_item_id", "stock_item_name")
    ordered = read_table(spark, data_dir, "order_lines").select("stock_item_id").distinct()
    out = items.join(ordered, "stock_item_id", "left_anti")
    return conform(out, "stock_item_id bigint, stock_item_name string")


JOIN_ANTI_SQL = """
SELECT s.stock_item_id, s.stock_item_name FROM stock_items s
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.stock_item_id = s.stock_item_id)
"""


def join_anti_aggregate(spark: SparkSession, data_dir: str, lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
    """For each day of a range (default: first to last invoice date), salespeople with no invoice that day.

    Each salesperson row is expanded to the days of the range by a
    generator, and the (day, salesperson) pairs that did invoice, reduced
    to distinct pairs, are removed by an anti-join.
    """
    inv = read_table(spark, data_dir, "invoices").select("invoice_date", "salesperson_person_id")
    if lo is None or hi is None:
        first, last = inv.agg(F.min("invoice_date"), F.max("invoice_date")).first()
        lo = lo or first
        hi = hi or last
    people = read_table(spark, data_dir, "people").where(F.col("is_salesperson")).select("person_id", "full_name")
    if lo is None or hi is None:
        days = people.select(F.lit(None).cast("date").alias("day"), "person_id", "full_name").where(F.lit(False))
    else:
        days = people.select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day"), "person_id", "full_name")
    worked = inv.select(F.col("invoice_date").alias("day"), F.col("salesperson_person_id").alias("person_id")).distinct()
    out = days.join(worked, ["day", "person_id"], "left_anti")
    return conform(out, "day date, person_id bigint, full_name string")


JOIN_ANTI_AGGREGATE_SQL = """
WITH days AS (SELECT unnest(generate_series(min(invoice_date), max(invoice_date), INTERVAL 1 DAY))::DATE AS day
              FROM invoices)
SELECT d.day, p.person_id, p.full_name FROM days d CROSS JOIN people p
WHERE p.is_salesperson AND NOT EXISTS (
  SELECT 1 FROM invoices i WHERE i.invoice_date = d.day AND i.salesperson_person_id = p.person_id)
"""


def join_topk_star(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Distinct delivery cities and pickers of orders holding one of the ``k`` dearest items."""
    items = read_table(spark, data_dir, "stock_items")
    dearest = items.orderBy(F.col("unit_price").desc_nulls_last(), "stock_item_id").limit(k).select("stock_item_id")
    lines = read_table(spark, data_dir, "order_lines").select("order_id", "stock_item_id")
    orders = lines.join(F.broadcast(dearest), "stock_item_id", "left_semi").select("order_id").distinct()
    so = read_table(spark, data_dir, "sales_orders").select("order_id", "customer_id", "picked_by_person_id")
    tc = read_table(spark, data_dir, "trade_customers").select("customer_id", "delivery_city_id", "delivery_city")
    ppl = read_table(spark, data_dir, "people").select(
        F.col("person_id").alias("picked_by_person_id"), F.col("full_name").alias("picker_name")
    )
    out = (
        so.join(orders, "order_id", "left_semi")
        .join(bounded(tc), "customer_id")
        .join(bounded(ppl), "picked_by_person_id")
        .select("delivery_city_id", "delivery_city", "picker_name")
        .distinct()
    )
    return conform(out, "delivery_city_id int, delivery_city string, picker_name string")


JOIN_TOPK_STAR_SQL = """
WITH top3 AS (SELECT stock_item_id FROM stock_items ORDER BY unit_price DESC NULLS LAST, stock_item_id LIMIT 3)
SELECT DISTINCT c.delivery_city_id, c.delivery_city, p.full_name AS picker_name
FROM sales_orders o JOIN trade_customers c ON c.customer_id = o.customer_id
JOIN people p ON p.person_id = o.picked_by_person_id
WHERE o.order_id IN (SELECT l.order_id FROM order_lines l JOIN top3 USING (stock_item_id))
"""


def join_residual_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders paired with their invoices billed to a customer other than the one who ordered."""
    so = read_table(spark, data_dir, "sales_orders").select("order_id", "customer_id")
    inv = read_table(spark, data_dir, "invoices").select("invoice_id", "order_id", "bill_to_customer_id")
    out = so.join(inv, (so.order_id == inv.order_id) & (inv.bill_to_customer_id != so.customer_id)).select(
        so.order_id, inv.invoice_id, so.customer_id, inv.bill_to_customer_id
    )
    return conform(out, "order_id bigint, invoice_id bigint, customer_id bigint, bill_to_customer_id bigint")


JOIN_RESIDUAL_PREDICATE_SQL = """
SELECT o.order_id, i.invoice_id, o.customer_id, i.bill_to_customer_id
FROM sales_orders o JOIN invoices i ON i.order_id = o.order_id AND i.bill_to_customer_id <> o.customer_id
"""


def join_lateral_topn(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """For each employee, the ``n`` lowest-numbered invoices they packed, as a lateral join.

    Spark decorrelates the lateral subquery into a per-packer row_number
    limited before the shuffle, so a busy packer does not concentrate the
    invoices in one task.
    """
    emp = read_table(spark, data_dir, "people").where(F.col("is_employee")).select("person_id", "full_name")
    inv = read_table(spark, data_dir, "invoices").select("invoice_id", "packed_by_person_id")
    firsts = (
        inv.alias("i")
        .where(F.col("i.packed_by_person_id") == F.col("e.person_id").outer())
        .orderBy(F.col("i.invoice_id"))
        .limit(n)
        .select(F.col("i.invoice_id").alias("invoice_id"))
    )
    out = emp.alias("e").lateralJoin(firsts)
    return conform(out, "person_id bigint, full_name string, invoice_id bigint")


JOIN_LATERAL_TOPN_SQL = """
SELECT person_id, full_name, invoice_id FROM (
  SELECT p.person_id, p.full_name, i.invoice_id,
         row_number() OVER (PARTITION BY p.person_id ORDER BY i.invoice_id) AS rn
  FROM people p JOIN invoices i ON i.packed_by_person_id = p.person_id WHERE p.is_employee)
WHERE rn <= 3
"""

# ------------------------------------------------------------------ subqueries


def subquery_scalar_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines priced at the catalog's minimum unit price (a scalar subquery)."""
    lines = read_table(spark, data_dir, "invoice_lines")
    lowest = read_table(spark, data_dir, "stock_items").agg(F.min("unit_price")).scalar()
    out = lines.where(F.col("unit_price") == lowest)
    return conform(out, "invoice_line_id bigint, invoice_id bigint, stock_item_id bigint, unit_price decimal(18,2)")


SUBQUERY_SCALAR_MIN_SQL = """
SELECT invoice_line_id, invoice_id, stock_item_id, unit_price FROM invoice_lines
WHERE unit_price = (SELECT min(unit_price) FROM stock_items)
"""


def cte_top1_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock items priced at the lowest price any invoice line was sold at (a one-row CTE joined in)."""
    lines = read_table(spark, data_dir, "invoice_lines")
    lowest = lines.where(F.col("unit_price").isNotNull()).select("unit_price").orderBy("unit_price").limit(1)
    items = read_table(spark, data_dir, "stock_items").select("stock_item_id", "stock_item_name", "unit_price")
    out = items.join(F.broadcast(lowest), "unit_price")
    return conform(out, "stock_item_id bigint, stock_item_name string, unit_price decimal(18,2)")


CTE_TOP1_JOIN_SQL = """
WITH p AS (SELECT unit_price FROM invoice_lines WHERE unit_price IS NOT NULL ORDER BY unit_price LIMIT 1)
SELECT s.stock_item_id, s.stock_item_name, s.unit_price FROM stock_items s JOIN p USING (unit_price)
"""


def subquery_in_topk(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Customers behind the ``k`` largest customer transactions (a semi-join on a top-k)."""
    txns = read_table(spark, data_dir, "customer_transactions")
    top = (
        txns.orderBy(F.col("transaction_amount").desc_nulls_last(), "customer_transaction_id")
        .limit(k)
        .select("customer_id")
    )
    tc = read_table(spark, data_dir, "trade_customers").select("customer_id", "customer_name")
    out = tc.join(F.broadcast(top), "customer_id", "left_semi")
    return conform(out, "customer_id bigint, customer_name string")


SUBQUERY_IN_TOPK_SQL = """
SELECT customer_id, customer_name FROM trade_customers WHERE customer_id IN (
  SELECT customer_id FROM customer_transactions
  ORDER BY transaction_amount DESC NULLS LAST, customer_transaction_id LIMIT 5)
"""


def subquery_correlated_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice with its salesperson's full name, NULL where no person has the id."""
    inv = read_table(spark, data_dir, "invoices").select("invoice_id", "salesperson_person_id")
    ppl = read_table(spark, data_dir, "people").select("person_id", F.col("full_name").alias("salesperson_name"))
    out = inv.join(ppl, F.col("salesperson_person_id") == F.col("person_id"), "left")
    return conform(out, "invoice_id bigint, salesperson_person_id bigint, salesperson_name string")


SUBQUERY_CORRELATED_LOOKUP_SQL = """
SELECT i.invoice_id, i.salesperson_person_id,
       (SELECT p.full_name FROM people p WHERE p.person_id = i.salesperson_person_id) AS salesperson_name
FROM invoices i
"""


def order_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order and stock item, one struct ``t`` of its lines' value (priced lines), price,
    quantity and line count.

    The totals are a single struct column on purpose: every consumer reads
    the same aggregate, so when one job needs several of them Spark plans one
    scan and one shuffle of the order lines and reuses it.
    """
    lines = order_lines_once(spark, data_dir)
    totals = F.struct(
        F.sum(F.col("unit_price") * F.col("quantity")).alias("value"),
        F.sum("unit_price").alias("price"),
        F.sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
    )
    return lines.groupBy("order_id", "stock_item_id").agg(totals.alias("t"))


def customer_lifetime_spend(spark: SparkSession, data_dir: str, totals: DataFrame | None = None) -> DataFrame:
    """Σ unit_price × quantity of each customer's order lines (NULL prices skipped)."""
    totals = totals if totals is not None else order_item_totals(spark, data_dir)
    per_order = totals.groupBy("order_id").agg(F.sum("t.value").alias("value"))
    so = read_table(spark, data_dir, "sales_orders").select("order_id", "customer_id")
    return per_order.join(so, "order_id").groupBy("customer_id").agg(F.sum("value").alias("lifetime_spend"))


def subquery_correlated_threshold(spark: SparkSession, data_dir: str, limit: float = 250_000) -> DataFrame:
    """Invoices of customers whose lifetime ordered value exceeds ``limit``."""
    spend = customer_lifetime_spend(spark, data_dir).where(F.col("lifetime_spend") > F.lit(limit))
    inv = read_table(spark, data_dir, "invoices").select("invoice_id", "customer_id")
    out = inv.join(spend, "customer_id")
    return conform(out, "invoice_id bigint, customer_id bigint, lifetime_spend decimal(38,2)")


SUBQUERY_CORRELATED_THRESHOLD_SQL = """
WITH spend AS (
  SELECT o.customer_id, sum(l.unit_price * l.quantity) AS lifetime_spend
  FROM (SELECT DISTINCT * FROM order_lines) l JOIN sales_orders o USING (order_id)
  WHERE l.unit_price IS NOT NULL GROUP BY 1)
SELECT i.invoice_id, i.customer_id, s.lifetime_spend FROM invoices i JOIN spend s USING (customer_id)
WHERE s.lifetime_spend > 250000
"""


def large_invoice_report(spark: SparkSession, data_dir: str, limit: float = 27_000) -> DataFrame:
    """Invoices above ``limit`` with salesperson, invoice total and the picked value of their order.

    Both correlated totals are pre-aggregated; the order lines are reduced
    to the orders of the qualifying invoices before they are summed.
    """
    inv = read_table(spark, data_dir, "invoices").select("invoice_id", "invoice_date", "salesperson_person_id", "order_id")
    lines = read_table(spark, data_dir, "invoice_lines")
    totals = lines.groupBy("invoice_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("invoice_total"))
    big = inv.join(totals.where(F.col("invoice_total") > F.lit(limit)), "invoice_id")
    so = read_table(spark, data_dir, "sales_orders").where(F.col("picking_completed_when").isNotNull()).select("order_id")
    picked_orders = so.join(big.select("order_id"), "order_id", "left_semi")
    ol = order_lines_once(spark, data_dir).where(F.col("unit_price").isNotNull())
    picked = (
        ol.join(picked_orders, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.sum(F.col("picked_quantity") * F.col("unit_price")).alias("picked_total"))
    )
    picked = picked_orders.join(picked, "order_id", "left")
    ppl = read_table(spark, data_dir, "people").select(
        F.col("person_id").alias("salesperson_person_id"), F.col("full_name").alias("salesperson_name")
    )
    out = big.join(bounded(ppl), "salesperson_person_id", "left").join(picked, "order_id", "left")
    return conform(
        out,
        "invoice_id bigint, invoice_date date, salesperson_name string, invoice_total decimal(38,2), "
        "picked_total decimal(38,2)",
    )


LARGE_INVOICE_REPORT_SQL = """
WITH totals AS (SELECT invoice_id, sum(quantity * unit_price) AS invoice_total FROM invoice_lines GROUP BY 1),
picked AS (
  SELECT o.order_id, sum(l.picked_quantity * l.unit_price) AS picked_total
  FROM sales_orders o JOIN (SELECT DISTINCT * FROM order_lines) l USING (order_id)
  WHERE o.picking_completed_when IS NOT NULL AND l.unit_price IS NOT NULL GROUP BY 1)
SELECT i.invoice_id, i.invoice_date, p.full_name AS salesperson_name, t.invoice_total, k.picked_total
FROM invoices i JOIN totals t USING (invoice_id)
LEFT JOIN people p ON p.person_id = i.salesperson_person_id
LEFT JOIN picked k ON k.order_id = i.order_id
WHERE t.invoice_total > 27000
"""


def customer_item_report(
    spark: SparkSession, data_dir: str, supplier_id: int = 12, limit: float = 250_000
) -> DataFrame:
    """Per customer and item: Σ price, Σ quantity and line count of one supplier's qualifying lines.

    A line counts once per customer transaction of its order's qualifying
    invoice. Instead of joining lines to transactions (a fan-out), each
    order gets a weight, the number of such transactions, and the sums are
    weighted.
    """
    items = read_table(spark, data_dir, "stock_items").where(F.col("supplier_id") == supplier_id).select("stock_item_id")
    so = read_table(spark, data_dir, "sales_orders").select("order_id", "customer_id", "order_date")
    totals = order_item_totals(spark, data_dir)
    spenders = (
        customer_lifetime_spend(spark, data_dir, totals).where(F.col("lifetime_spend") > F.lit(limit)).select("customer_id")
    )
    inv = read_table(spark, data_dir, "invoices").select("invoice_id", "order_id", "bill_to_customer_id", "invoice_date")
    txn_counts = (
        read_table(spark, data_dir, "customer_transactions")
        .where(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(F.count(F.lit(1)).alias("n_txn"))
    )
    orders = so.join(spenders, "customer_id", "left_semi")
    qualifying = orders.join(
        inv,
        (orders.order_id == inv.order_id)
        & (inv.bill_to_customer_id != orders.customer_id)
        & (inv.invoice_date == orders.order_date),
    ).select(orders.order_id, orders.customer_id, inv.invoice_id)
    weights = (
        qualifying.join(txn_counts, "invoice_id")
        .groupBy("order_id", "customer_id")
        .agg(F.sum("n_txn").alias("weight"))
    )
    lines = totals.join(bounded(items), "stock_item_id", "left_semi")
    out = (
        lines.join(weights, "order_id")
        .groupBy("customer_id", "stock_item_id")
        .agg(
            F.sum(F.col("t.price") * F.col("weight")).alias("sum_unit_price"),
            F.sum(F.col("t.quantity") * F.col("weight")).alias("sum_quantity"),
            F.sum(F.col("t.lines") * F.col("weight")).alias("line_count"),
        )
    )
    return conform(
        out,
        "customer_id bigint, stock_item_id bigint, sum_unit_price decimal(28,2), sum_quantity bigint, line_count bigint",
    )


CUSTOMER_ITEM_REPORT_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
spend AS (
  SELECT o.customer_id FROM lines l JOIN sales_orders o USING (order_id)
  WHERE l.unit_price IS NOT NULL GROUP BY 1 HAVING sum(l.unit_price * l.quantity) > 250000)
SELECT o.customer_id, l.stock_item_id, sum(l.unit_price) AS sum_unit_price, sum(l.quantity) AS sum_quantity,
       count(*) AS line_count
FROM lines l JOIN sales_orders o USING (order_id)
JOIN stock_items s ON s.stock_item_id = l.stock_item_id
JOIN invoices i ON i.order_id = o.order_id
JOIN customer_transactions t ON t.invoice_id = i.invoice_id
WHERE s.supplier_id = 12 AND o.customer_id IN (SELECT customer_id FROM spend)
  AND i.bill_to_customer_id <> o.customer_id AND i.invoice_date = o.order_date
GROUP BY 1, 2
"""

# ------------------------------------------------------------------ latest rows


def win_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each salesperson's latest customer transaction with salesperson and customer names.

    The latest row per salesperson is a max over (date, invoice, transaction)
    aggregated partially on the map side, so a salesperson with a large
    share of the transactions still sends one row per task.
    """
    txns = read_table(spark, data_dir, "customer_transactions").select(
        "customer_transaction_id", "invoice_id", "transaction_date", "transaction_amount"
    )
    inv = read_table(spark, data_dir, "invoices").select("invoice_id", "salesperson_person_id", "customer_id")
    joined = txns.join(inv, "invoice_id")
    latest = latest_per_key(
        joined,
        ["salesperson_person_id"],
        ["transaction_date", "invoice_id", "customer_transaction_id"],
        ["customer_id", "transaction_amount"],
    )
    ppl = read_table(spark, data_dir, "people").select(F.col("person_id").alias("salesperson_person_id"), "full_name")
    tc = read_table(spark, data_dir, "trade_customers").select("customer_id", "customer_name")
    out = latest.join(bounded(ppl), "salesperson_person_id").join(bounded(tc), "customer_id")
    return conform(
        out,
        "salesperson_person_id bigint, full_name string, customer_id bigint, customer_name string, "
        "transaction_date date, transaction_amount decimal(18,2)",
    )


WIN_LATEST_PER_KEY_SQL = """
WITH j AS (
  SELECT i.salesperson_person_id, i.customer_id, t.transaction_date, t.transaction_amount,
         row_number() OVER (PARTITION BY i.salesperson_person_id
                            ORDER BY t.transaction_date DESC, t.invoice_id DESC, t.customer_transaction_id DESC) AS rn
  FROM customer_transactions t JOIN invoices i ON i.invoice_id = t.invoice_id)
SELECT j.salesperson_person_id, p.full_name, j.customer_id, c.customer_name, j.transaction_date, j.transaction_amount
FROM j JOIN people p ON p.person_id = j.salesperson_person_id JOIN trade_customers c ON c.customer_id = j.customer_id
WHERE rn = 1
"""


def win_latest_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each salesperson's latest invoice with its customer and total line value."""
    inv = read_table(spark, data_dir, "invoices").select("invoice_id", "invoice_date", "salesperson_person_id", "customer_id")
    ppl = read_table(spark, data_dir, "people").select(
        F.col("person_id").alias("salesperson_person_id"), F.col("full_name").alias("salesperson_name")
    )
    tc = read_table(spark, data_dir, "trade_customers").select("customer_id", "customer_name")
    small_people = has_at_most(ppl, broadcast_rows(ppl))
    ppl_b = F.broadcast(ppl) if small_people else ppl
    tc_b = bounded(tc)
    counted = inv.join(ppl_b, "salesperson_person_id", "left_semi").join(tc_b, "customer_id", "left_semi")
    latest = latest_per_key(counted, ["salesperson_person_id"], ["invoice_date", "invoice_id"], ["customer_id"])
    chosen = latest.select("invoice_id")
    lines = read_table(spark, data_dir, "invoice_lines").select("invoice_id", "extended_price")
    amounts = (
        # One chosen invoice per salesperson, and salespeople are people: bounded when people is.
        lines.join(F.broadcast(chosen) if small_people else chosen, "invoice_id", "left_semi")
        .groupBy("invoice_id")
        .agg(F.sum("extended_price").alias("invoice_amount"))
    )
    out = latest.join(ppl_b, "salesperson_person_id").join(tc_b, "customer_id").join(amounts, "invoice_id", "left")
    return conform(
        out,
        "salesperson_person_id bigint, salesperson_name string, customer_id bigint, customer_name string, "
        "invoice_date date, invoice_id bigint, invoice_amount decimal(28,2)",
    )


WIN_LATEST_WITH_TOTAL_SQL = """
WITH c AS (
  SELECT i.*, row_number() OVER (PARTITION BY i.salesperson_person_id ORDER BY i.invoice_date DESC, i.invoice_id DESC) AS rn
  FROM invoices i
  WHERE i.salesperson_person_id IN (SELECT person_id FROM people)
    AND i.customer_id IN (SELECT customer_id FROM trade_customers))
SELECT c.salesperson_person_id, p.full_name AS salesperson_name, c.customer_id, t.customer_name, c.invoice_date,
       c.invoice_id, (SELECT sum(extended_price) FROM invoice_lines l WHERE l.invoice_id = c.invoice_id) AS invoice_amount
FROM c JOIN people p ON p.person_id = c.salesperson_person_id JOIN trade_customers t ON t.customer_id = c.customer_id
WHERE rn = 1
"""
