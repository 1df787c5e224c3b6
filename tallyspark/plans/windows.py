"""Running totals, rankings, top-n, global order and paging.

Running totals over invoice lines are computed on the month table (at most
twelve rows per year) and attached back to the lines by an equi-join on the
month, broadcast because its size is bounded by the calendar. No window ever
partitions line-level data by year or month, which would put a year of
sales into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import dotted, month_start, year_third
from tallyspark.functions.text import fold_case
from tallyspark.operators.joins import bounded, expand_upto
from tallyspark.operators.ordering import (
    neighbours,
    rank_desc,
    ntile_from_position,
    top_n_per_group,
    with_position,
)
from tallyspark.plans.common import invoice_month_totals, order_lines_once
from tallyspark.sources.tables import conform, read_table

RUNNING_COLUMNS = "year int, month int, month_total decimal(28,2), ytd_total decimal(28,2)"


def _dated_lines(spark: SparkSession, data_dir: str, since: dt.date | None) -> DataFrame:
    inv = read_table(spark, data_dir, "invoices").select("invoice_id", "invoice_date")
    if since is not None:
        inv = inv.where(F.col("invoice_date") >= F.lit(since))
    lines = read_table(spark, data_dir, "invoice_lines").select("invoice_line_id", "invoice_id", "extended_price")
    return lines.join(inv, "invoice_id").withColumns(
        {"year": F.year("invoice_date"), "month": F.month("invoice_date")}
    )


def _month_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("year", "month").agg(F.sum("extended_price").alias("month_total"))


def join_theta_running_total(spark: SparkSession, data_dir: str, from_year: int = 2023) -> DataFrame:
    """Monthly sales from ``from_year`` with a year-to-date total, by joining months to earlier months.

    The theta condition (same year, month <=) becomes an equi-join: every
    month is fanned out to the months up to December it counts towards
    (at most twelve copies), summed per target month, and joined to the
    months that have sales.
    """
    monthly = _month_totals(_dated_lines(spark, data_dir, dt.date(from_year, 1, 1)))
    spread = (
        expand_upto(monthly, "month", 12, "upto")
        .groupBy("year", F.col("upto").alias("month"))
        .agg(F.sum("month_total").alias("ytd_total"))
    )
    out = monthly.join(spread, ["year", "month"])
    return conform(out, RUNNING_COLUMNS)


RUNNING_TOTAL_SQL = """
WITH m AS (
  SELECT year(i.invoice_date) AS year, month(i.invoice_date) AS month, sum(l.extended_price) AS month_total
  FROM invoices i JOIN invoice_lines l USING (invoice_id) WHERE i.invoice_date >= DATE '2023-01-01' GROUP BY 1, 2)
SELECT a.year, a.month, a.month_total, sum(b.month_total) AS ytd_total
FROM m a JOIN m b ON b.year = a.year AND b.month <= a.month
GROUP BY 1, 2, 3
"""


def subquery_running_total(spark: SparkSession, data_dir: str, from_year: int = 2023) -> DataFrame:
    """The same year-to-date totals by a scalar subquery correlated on year and month.

    Correlating on ``month <=`` would make Spark join every distinct month
    to the month table (a cartesian product). The inner table is instead
    each month fanned out to the months it counts towards, so the subquery
    is correlated on equalities and decorrelates into an aggregate and an
    equi-join.
    """
    monthly = _month_totals(_dated_lines(spark, data_dir, dt.date(from_year, 1, 1)))
    spread = expand_upto(monthly, "month", 12, "upto")
    out = spark.sql(
        "SELECT a.year, a.month, a.month_total, "
        "(SELECT sum(b.month_total) FROM {s} b WHERE b.year = a.year AND b.upto = a.month) AS ytd_total "
        "FROM {m} a",
        m=monthly,
        s=spread,
    )
    return conform(out, RUNNING_COLUMNS)


def _attach_month_values(lines: DataFrame, monthly: DataFrame, value: str) -> DataFrame:
    # The month table has at most twelve rows per calendar year.
    return lines.join(F.broadcast(monthly.select("year", "month", value)), ["year", "month"])


def win_running_total_ytd(spark: SparkSession, data_dir: str, from_year: int = 2023) -> DataFrame:
    """On each invoice line, the year-to-date sales through the end of its month."""
    since = dt.date(from_year, 1, 1)
    lines = _dated_lines(spark, data_dir, since)
    monthly = invoice_month_totals(spark, data_dir, since).withColumn(
        "ytd_total", F.sum("month_extended").over(Window.partitionBy("year").orderBy("month"))
    )
    out = _attach_month_values(lines, monthly, "ytd_total").withColumn("month_start", month_start(F.col("invoice_date")))
    return conform(out, "invoice_line_id bigint, month_start date, extended_price decimal(18,2), ytd_total decimal(28,2)")


WIN_RUNNING_TOTAL_YTD_SQL = """
SELECT l.invoice_line_id, date_trunc('month', i.invoice_date)::DATE AS month_start, l.extended_price,
       sum(l.extended_price) OVER (PARTITION BY year(i.invoice_date) ORDER BY month(i.invoice_date)) AS ytd_total
FROM invoices i JOIN invoice_lines l USING (invoice_id) WHERE i.invoice_date >= DATE '2023-01-01'
"""


def win_partition_total(spark: SparkSession, data_dir: str, from_year: int = 2023) -> DataFrame:
    """On each invoice line, the total sales of its calendar month."""
    since = dt.date(from_year, 1, 1)
    lines = _dated_lines(spark, data_dir, since)
    monthly = invoice_month_totals(spark, data_dir, since).withColumnRenamed("month_extended", "month_total")
    out = _attach_month_values(lines, monthly, "month_total").withColumn(
        "month_start", month_start(F.col("invoice_date"))
    )
    return conform(out, "invoice_line_id bigint, month_start date, extended_price decimal(18,2), month_total decimal(28,2)")


WIN_PARTITION_TOTAL_SQL = """
SELECT l.invoice_line_id, date_trunc('month', i.invoice_date)::DATE AS month_start, l.extended_price,
       sum(l.extended_price) OVER (PARTITION BY year(i.invoice_date), month(i.invoice_date)) AS month_total
FROM invoices i JOIN invoice_lines l USING (invoice_id) WHERE i.invoice_date >= DATE '2023-01-01'
"""


def win_same_month_cumulative(spark: SparkSession, data_dir: str, from_year: int = 2023) -> DataFrame:
    """On each order line, its calendar month's value accumulated across years up to its own year."""
    so = read_table(spark, data_dir, "sales_orders").where(F.col("order_date") >= F.lit(dt.date(from_year, 1, 1)))
    lines = order_lines_once(spark, data_dir).select("order_line_id", "order_id", "unit_price", "quantity")
    lines = lines.join(so.select("order_id", "order_date"), "order_id").select(
        "order_line_id",
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        (F.col("unit_price") * F.col("quantity")).alias("line_value"),
    )
    monthly = (
        lines.groupBy("year", "month")
        .agg(F.sum("line_value").alias("v"))
        .withColumn("same_month_cumulative", F.sum("v").over(Window.partitionBy("month").orderBy("year")))
    )
    out = _attach_month_values(lines, monthly, "same_month_cumulative")
    return conform(
        out,
        "order_line_id bigint, year int, month int, line_value decimal(29,2), same_month_cumulative decimal(38,2)",
    )


WIN_SAME_MONTH_CUMULATIVE_SQL = """
SELECT l.order_line_id, year(o.order_date) AS year, month(o.order_date) AS month, l.unit_price * l.quantity AS line_value,
       sum(l.unit_price * l.quantity) OVER (PARTITION BY month(o.order_date) ORDER BY year(o.order_date)) AS same_month_cumulative
FROM (SELECT DISTINCT * FROM order_lines) l JOIN sales_orders o USING (order_id) WHERE o.order_date >= DATE '2023-01-01'
"""


def win_running_total_all(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Monthly sales with a running total over the whole period from ``start``, without a yearly reset."""
    monthly = _month_totals(_dated_lines(spark, data_dir, dt.date(start.year, start.month, 1)))
    out = monthly.withColumn("running_total", F.sum("month_total").over(Window.orderBy("year", "month")))
    return conform(out, "year int, month int, month_total decimal(28,2), running_total decimal(38,2)")


WIN_RUNNING_TOTAL_ALL_SQL = """
WITH m AS (
  SELECT year(i.invoice_date) AS year, month(i.invoice_date) AS month, sum(l.extended_price) AS month_total
  FROM invoices i JOIN invoice_lines l USING (invoice_id) WHERE i.invoice_date >= DATE '2020-01-01' GROUP BY 1, 2)
SELECT year, month, month_total, sum(month_total) OVER (ORDER BY year, month) AS running_total FROM m
"""


def _item_month_quantities(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    inv = read_table(spark, data_dir, "invoices").where(
        F.col("invoice_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))
    )
    lines = read_table(spark, data_dir, "invoice_lines").select("invoice_id", "stock_item_id", "quantity")
    items = read_table(spark, data_dir, "stock_items").select("stock_item_id", "stock_item_name")
    q = (
        lines.join(inv.select("invoice_id", "invoice_date"), "invoice_id")
        .groupBy(F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"), "stock_item_id")
        .agg(F.sum("quantity").alias("total_quantity"))
    )
    return q.join(bounded(items), "stock_item_id")


def win_rank_over_aggregate(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Stock items ranked by quantity invoiced within each month of ``year``; ties share a rank.

    The rank is computed from counts per distinct quantity (``rank_desc``),
    so no window sorts all items of a month in one task.
    """
    q = _item_month_quantities(spark, data_dir, year)
    out = rank_desc(q, ["year", "month"], "total_quantity", "sales_rank")
    return conform(
        out,
        "year int, month int, stock_item_id bigint, stock_item_name string, total_quantity bigint, sales_rank int",
    )


WIN_RANK_OVER_AGGREGATE_SQL = """
WITH q AS (
  SELECT year(i.invoice_date) AS year, month(i.invoice_date) AS month, l.stock_item_id, sum(l.quantity) AS total_quantity
  FROM invoices i JOIN invoice_lines l USING (invoice_id) WHERE year(i.invoice_date) = 2023 GROUP BY 1, 2, 3)
SELECT q.year, q.month, q.stock_item_id, s.stock_item_name, q.total_quantity,
       rank() OVER (PARTITION BY q.year, q.month ORDER BY q.total_quantity DESC) AS sales_rank
FROM q JOIN stock_items s USING (stock_item_id)
"""


def win_topn_per_group(spark: SparkSession, data_dir: str, year: int = 2023, n: int = 2) -> DataFrame:
    """The ``n`` best-selling stock items by quantity in each month of ``year``."""
    q = _item_month_quantities(spark, data_dir, year)
    out = top_n_per_group(q, ["year", "month"], [F.col("total_quantity").desc(), F.col("stock_item_id")], n)
    return conform(
        out,
        "year int, month int, position int, stock_item_id bigint, stock_item_name string, total_quantity bigint",
    )


WIN_TOPN_PER_GROUP_SQL = """
WITH q AS (
  SELECT year(i.invoice_date) AS year, month(i.invoice_date) AS month, l.stock_item_id, sum(l.quantity) AS total_quantity
  FROM invoices i JOIN invoice_lines l USING (invoice_id) WHERE year(i.invoice_date) = 2023 GROUP BY 1, 2, 3),
r AS (SELECT q.*, s.stock_item_name,
             row_number() OVER (PARTITION BY q.year, q.month ORDER BY q.total_quantity DESC, q.stock_item_id) AS position
      FROM q JOIN stock_items s USING (stock_item_id))
SELECT year, month, position, stock_item_id, stock_item_name, total_quantity FROM r WHERE position <= 2
"""


def customer_top_lines(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Each customer's invoice lines of rank <= n by extended price, ties kept."""
    inv = read_table(spark, data_dir, "invoices").select("invoice_id", "customer_id", "invoice_date")
    lines = read_table(spark, data_dir, "invoice_lines").select(
        "invoice_line_id", "invoice_id", "stock_item_id", "extended_price"
    )
    ranked = top_n_per_group(
        lines.join(inv, "invoice_id"), ["customer_id"], [F.col("extended_price").desc()], n, "line_rank", ties=True
    )
    tc = read_table(spark, data_dir, "trade_customers").select("customer_id", "customer_name")
    return ranked.join(bounded(tc), "customer_id", "left")


def win_topn_with_ties(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Each customer's invoice lines of rank one or two by line value, keeping ties."""
    return conform(
        customer_top_lines(spark, data_dir, n),
        "invoice_line_id bigint, customer_id bigint, customer_name string, stock_item_id bigint, "
        "invoice_date date, extended_price decimal(18,2), line_rank int",
    )


WIN_TOPN_WITH_TIES_SQL = """
WITH r AS (
  SELECT l.invoice_line_id, i.customer_id, l.stock_item_id, i.invoice_date, l.extended_price,
         rank() OVER (PARTITION BY i.customer_id ORDER BY l.extended_price DESC) AS line_rank
  FROM invoices i JOIN invoice_lines l USING (invoice_id))
SELECT r.invoice_line_id, r.customer_id, c.customer_name, r.stock_item_id, r.invoice_date, r.extended_price, r.line_rank
FROM r LEFT JOIN trade_customers c USING (customer_id) WHERE line_rank <= 2
"""


def customer_top_payments(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` largest payments (most negative amounts) received from each customer."""
    txns = read_table(spark, data_dir, "customer_transactions").where(F.col("transaction_type") == "Payment Received")
    out = top_n_per_group(
        txns, ["customer_id"], [F.col("transaction_amount").asc_nulls_last(), F.col("customer_transaction_id")], n
    )
    return conform(
        out,
        "customer_id bigint, position int, customer_transaction_id bigint, transaction_date date, "
        "transaction_amount decimal(18,2)",
    )


CUSTOMER_TOP_PAYMENTS_SQL = """
SELECT customer_id, position, customer_transaction_id, transaction_date, transaction_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY transaction_amount ASC NULLS LAST,
                               customer_transaction_id) AS position
  FROM customer_transactions WHERE transaction_type = 'Payment Received')
WHERE position <= 5
"""

# ------------------------------------------------------------ catalog in name order


def _initial(name) -> F.Column:
    return F.upper(F.substring(name, 1, 1))


def _name_order():
    return [fold_case(F.col("stock_item_name")), F.col("stock_item_name"), F.col("stock_item_id")]


def win_row_number_by_initial(spark: SparkSession, data_dir: str, single_task_rows: int | None = None) -> DataFrame:
    """Stock items numbered in name order, restarting at each first letter (case ignored).

    Rows are numbered once in the global order (initial, name); the number
    within an initial is that position minus the initial's first position,
    taken from a table with one row per initial.
    """
    items = read_table(spark, data_dir, "stock_items").withColumn("initial", _initial(F.col("stock_item_name")))
    kw = {} if single_task_rows is None else {"single_task_rows": single_task_rows}
    numbered = with_position(items, [F.col("initial").asc_nulls_first(), *_name_order()], "_pos", **kw)
    firsts = numbered.groupBy("initial").agg(F.min("_pos").alias("_first"))
    out = numbered.join(firsts, numbered.initial.eqNullSafe(firsts.initial)).select(
        numbered["*"], (F.col("_pos") - F.col("_first") + 1).alias("row_no")
    )
    return conform(
        out,
        "stock_item_id bigint, stock_item_name string, brand string, unit_price decimal(18,2), initial string, row_no int",
    )


WIN_ROW_NUMBER_BY_INITIAL_SQL = """
SELECT stock_item_id, stock_item_name, brand, unit_price, upper(left(stock_item_name, 1)) AS initial,
       row_number() OVER (PARTITION BY upper(left(stock_item_name, 1))
                          ORDER BY lower(stock_item_name), stock_item_name, stock_item_id) AS row_no
FROM stock_items
"""


def win_count_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock item with the catalog's item count and the count sharing its initial.

    Counts per initial form a small table; the total is a window over that
    table, and both reach the items by one equi-join on the initial.
    """
    items = read_table(spark, data_dir, "stock_items").withColumn("initial", _initial(F.col("stock_item_name")))
    per_initial = (
        items.groupBy("initial")
        .agg(F.count(F.lit(1)).alias("initial_count"))
        .withColumn("total_count", F.sum("initial_count").over(Window.partitionBy()))
    )
    out = items.join(bounded(per_initial), items.initial.eqNullSafe(per_initial.initial))
    return conform(out, "stock_item_id bigint, stock_item_name string, total_count bigint, initial_count bigint")


WIN_COUNT_OVER_SQL = """
SELECT stock_item_id, stock_item_name, count(*) OVER () AS total_count,
       count(*) OVER (PARTITION BY upper(left(stock_item_name, 1))) AS initial_count
FROM stock_items
"""


def win_lead_lag(spark: SparkSession, data_dir: str, single_task_rows: int | None = None) -> DataFrame:
    """Each stock item in name order with the next and previous ids and the name two rows back."""
    items = read_table(spark, data_dir, "stock_items").select("stock_item_id", "stock_item_name")
    kw = {} if single_task_rows is None else {"single_task_rows": single_task_rows}
    numbered = with_position(items, _name_order(), "_pos", **kw)
    out = neighbours(numbered, "_pos", "stock_item_id", 1, "next_id", 0)
    out = neighbours(numbered, "_pos", "stock_item_id", -1, "previous_id", 0, onto=out)
    out = neighbours(numbered, "_pos", "stock_item_name", -2, "name_two_back", "No items", onto=out)
    return conform(
        out, "stock_item_id bigint, stock_item_name string, next_id bigint, previous_id bigint, name_two_back string"
    )


WIN_LEAD_LAG_SQL = """
SELECT stock_item_id, stock_item_name,
       lead(stock_item_id, 1, 0) OVER w AS next_id, lag(stock_item_id, 1, 0) OVER w AS previous_id,
       lag(stock_item_name, 2, 'No items') OVER w AS name_two_back
FROM stock_items WINDOW w AS (ORDER BY lower(stock_item_name), stock_item_name, stock_item_id)
"""


def win_ntile(spark: SparkSession, data_dir: str, n: int = 30, single_task_rows: int | None = None) -> DataFrame:
    """Stock items split into ``n`` near-equal groups by typical weight, larger groups first."""
    items = read_table(spark, data_dir, "stock_items").select("stock_item_id", "typical_weight_per_unit")
    kw = {} if single_task_rows is None else {"single_task_rows": single_task_rows}
    order = [F.col("typical_weight_per_unit").asc_nulls_first(), F.col("stock_item_id")]
    numbered = with_position(items, order, "_pos", **kw)
    total = items.agg(F.count(F.lit(1))).scalar()
    out = numbered.withColumn("group_no", ntile_from_position(F.col("_pos"), total, n))
    return conform(out, "stock_item_id bigint, typical_weight_per_unit decimal(18,3), group_no int")


WIN_NTILE_SQL = """
SELECT stock_item_id, typical_weight_per_unit,
       ntile(30) OVER (ORDER BY typical_weight_per_unit ASC NULLS FIRST, stock_item_id) AS group_no
FROM stock_items
"""


def sort_multi_key(spark: SparkSession, data_dir: str, single_task_rows: int | None = None) -> DataFrame:
    """All sales orders sorted by picker (NULLs first), date descending, id; with their positions."""
    so = read_table(spark, data_dir, "sales_orders").select("order_id", "picked_by_person_id", "order_date")
    order = [
        F.col("picked_by_person_id").asc_nulls_first(),
        F.col("order_date").desc_nulls_last(),
        F.col("order_id").asc(),
    ]
    kw = {} if single_task_rows is None else {"single_task_rows": single_task_rows}
    out = with_position(so, order, "position", **kw).orderBy("position")
    return conform(out, "order_id bigint, picked_by_person_id bigint, order_date date, position bigint")


SORT_MULTI_KEY_SQL = """
SELECT order_id, picked_by_person_id, order_date,
       row_number() OVER (ORDER BY picked_by_person_id ASC NULLS FIRST, order_date DESC NULLS LAST, order_id) AS position
FROM sales_orders
"""


def top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` latest sales orders with customer and salesperson names."""
    so = read_table(spark, data_dir, "sales_orders").select("order_id", "order_date", "customer_id", "salesperson_person_id")
    order = [F.col("order_date").desc_nulls_last(), F.col("order_id")]
    # The report is the k kept orders: they come to the driver once (k rows) so
    # the two lookups below do not re-run the top-k selection.
    kept = spark.createDataFrame(so.orderBy(*order).limit(k).collect(), so.schema)
    kept = kept.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    tc = read_table(spark, data_dir, "trade_customers").select("customer_id", "customer_name")
    ppl = read_table(spark, data_dir, "people").select(
        F.col("person_id").alias("salesperson_person_id"), F.col("full_name").alias("salesperson_name")
    )
    # Each dimension is cut down to the kept orders' keys (at most k rows) before the lookups.
    tc_k = tc.join(F.broadcast(kept.select("customer_id")), "customer_id", "left_semi")
    ppl_k = ppl.join(F.broadcast(kept.select("salesperson_person_id")), "salesperson_person_id", "left_semi")
    out = kept.join(F.broadcast(tc_k), "customer_id", "left").join(F.broadcast(ppl_k), "salesperson_person_id", "left")
    return conform(out, "position int, order_id bigint, order_date date, customer_name string, salesperson_name string")


TOP_K_SQL = """
SELECT row_number() OVER (ORDER BY o.order_date DESC NULLS LAST, o.order_id) AS position, o.order_id, o.order_date,
       c.customer_name, p.full_name AS salesperson_name
FROM (SELECT * FROM sales_orders ORDER BY order_date DESC NULLS LAST, order_id LIMIT 10) o
LEFT JOIN trade_customers c ON c.customer_id = o.customer_id LEFT JOIN people p ON p.person_id = o.salesperson_person_id
"""


def paginate(spark: SparkSession, data_dir: str, offset: int = 1000, size: int = 100) -> DataFrame:
    """One page of the formatted report of picked, dear or large order lines.

    ``orderBy().offset().limit()`` is planned as a top-(offset + size) sort:
    each task keeps only offset + size rows, so a page costs one scan and
    no full sort.
    """
    lines = read_table(spark, data_dir, "order_lines")
    cond = ((F.col("unit_price") > 100) | (F.col("quantity") > 20)) & F.col("picking_completed_when").isNotNull()
    lines = lines.where(cond).select("order_line_id", "order_id").dropDuplicates(["order_line_id"])
    so = read_table(spark, data_dir, "sales_orders").select("order_id", "order_date", "customer_id")
    tc = read_table(spark, data_dir, "trade_customers").select("customer_id", "customer_name")
    rows = lines.join(so, "order_id").join(bounded(tc), "customer_id").select(
        "order_id",
        "order_line_id",
        dotted(F.col("order_date")).alias("order_date_text"),
        F.month("order_date").alias("month"),
        F.quarter("order_date").alias("quarter"),
        year_third(F.col("order_date")).alias("year_third"),
        "customer_name",
        "order_date",
    )
    order = ["quarter", "year_third", "order_date", "order_id", "order_line_id"]
    page = rows.orderBy(*order).offset(offset).limit(size)
    page = page.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return conform(
        page,
        "position int, order_id bigint, order_line_id bigint, order_date_text string, month int, quarter int, "
        "year_third int, customer_name string",
    )


PAGINATE_SQL = """
WITH r AS (
  SELECT l.order_id, l.order_line_id, strftime(o.order_date, '%d.%m.%Y') AS order_date_text,
         month(o.order_date) AS month, quarter(o.order_date) AS quarter,
         CASE WHEN month(o.order_date) <= 4 THEN 1 WHEN month(o.order_date) <= 8 THEN 2 ELSE 3 END AS year_third,
         c.customer_name, o.order_date
  FROM (SELECT DISTINCT * FROM order_lines) l JOIN sales_orders o USING (order_id)
  JOIN trade_customers c ON c.customer_id = o.customer_id
  WHERE (l.unit_price > 100 OR l.quantity > 20) AND l.picking_completed_when IS NOT NULL)
SELECT position - 1000 AS position, order_id, order_line_id, order_date_text, month, quarter, year_third,
       customer_name FROM (
  SELECT *, row_number() OVER (ORDER BY quarter, year_third, order_date, order_id, order_line_id) AS position FROM r)
WHERE position > 1000 AND position <= 1100
"""
