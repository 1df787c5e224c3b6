"""Functions, procedures and table functions, restated as Spark jobs.

A per-customer total "function" is a grouped aggregate joined back to
customers; a "table function" applied to every employee is a top-n per
packer; the string splitter exists both as built-in array expressions (the
fast path) and as a Python table function applied laterally.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.money import as_money, price_or_catalog
from tallyspark.operators.joins import bounded
from tallyspark.operators.ordering import top_n_per_group
from tallyspark.sources.tables import conform, read_table

# Python workers receive this module's functions by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def customer_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Σ quantity × unit_price of every customer's invoice lines, per customer."""
    inv = read_table(spark, data_dir, "invoices").select("invoice_id", "customer_id")
    lines = read_table(spark, data_dir, "invoice_lines")
    per_invoice = lines.groupBy("invoice_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("amount"))
    return per_invoice.join(inv, "invoice_id").groupBy("customer_id").agg(F.sum("amount").alias("total_amount"))


def fn_top_purchase_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer with the largest single invoice (not the largest lifetime spend)."""
    inv = read_table(spark, data_dir, "invoices").select("invoice_id", "customer_id")
    lines = read_table(spark, data_dir, "invoice_lines").select("invoice_id", "stock_item_id", "quantity", "unit_price")
    items = read_table(spark, data_dir, "stock_items").select("stock_item_id", F.col("unit_price").alias("catalog_price"))
    priced = lines.join(bounded(items), "stock_item_id")
    amounts = priced.groupBy("invoice_id").agg(
        F.sum(F.col("quantity") * price_or_catalog(F.col("unit_price"), F.col("catalog_price"))).alias("invoice_amount")
    )
    tc = read_table(spark, data_dir, "trade_customers").select("customer_id")
    known = inv.join(bounded(tc), "customer_id", "left_semi")
    out = (
        amounts.join(known, "invoice_id")
        .orderBy(F.col("invoice_amount").desc_nulls_last(), "invoice_id")
        .limit(1)
    )
    return conform(out, "customer_id bigint, invoice_id bigint, invoice_amount decimal(38,2)")


FN_TOP_PURCHASE_CUSTOMER_SQL = """
SELECT i.customer_id, i.invoice_id, sum(l.quantity * coalesce(l.unit_price, s.unit_price)) AS invoice_amount
FROM invoices i JOIN invoice_lines l USING (invoice_id) JOIN stock_items s ON s.stock_item_id = l.stock_item_id
WHERE i.customer_id IN (SELECT customer_id FROM trade_customers)
GROUP BY 1, 2 ORDER BY invoice_amount DESC NULLS LAST, invoice_id LIMIT 1
"""


def proc_customer_total(spark: SparkSession, data_dir: str, customer_id: int = 1) -> DataFrame:
    """One row: the customer's total invoiced purchases, NULL when it has none (unknown ids included)."""
    inv = read_table(spark, data_dir, "invoices").where(F.col("customer_id") == customer_id).select("invoice_id")
    lines = read_table(spark, data_dir, "invoice_lines")
    out = lines.join(inv, "invoice_id", "left_semi").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("total_amount")
    )
    out = out.select(F.lit(customer_id).cast("long").alias("customer_id"), "total_amount")
    return conform(out, "customer_id bigint, total_amount decimal(38,2)")


PROC_CUSTOMER_TOTAL_SQL = """
SELECT 1::BIGINT AS customer_id, (SELECT sum(l.quantity * l.unit_price) FROM invoice_lines l JOIN invoices i USING (invoice_id)
                                  WHERE i.customer_id = 1) AS total_amount
"""


def fn_customer_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's total purchases as a money value, NULL without invoices."""
    tc = read_table(spark, data_dir, "trade_customers").select("customer_id")
    out = tc.join(customer_invoice_totals(spark, data_dir), "customer_id", "left").select(
        "customer_id", as_money(F.col("total_amount")).alias("total_amount")
    )
    return conform(out, "customer_id bigint, total_amount decimal(19,4)")


FN_CUSTOMER_TOTAL_SQL = """
SELECT c.customer_id, CAST(t.total AS DECIMAL(19,4)) AS total_amount FROM trade_customers c
LEFT JOIN (SELECT i.customer_id, sum(l.quantity * l.unit_price) AS total
           FROM invoices i JOIN invoice_lines l USING (invoice_id) GROUP BY 1) t USING (customer_id)
"""


def tvf_packed_invoices(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` lowest-numbered invoices each employee packed; employees with none drop out."""
    emp = read_table(spark, data_dir, "people").where(F.col("is_employee")).select(
        F.col("person_id").alias("packed_by_person_id"), "full_name"
    )
    emp = bounded(emp)
    inv = read_table(spark, data_dir, "invoices").select("invoice_id", "packed_by_person_id")
    firsts = top_n_per_group(inv.join(emp, "packed_by_person_id", "left_semi"), ["packed_by_person_id"], [F.col("invoice_id")], n)
    out = firsts.join(emp, "packed_by_person_id").withColumnRenamed("packed_by_person_id", "person_id")
    return conform(out, "person_id bigint, full_name string, invoice_id bigint")


# ------------------------------------------------------------------ splitting


def _java_literal_pattern(delimiter: str) -> str:
    return r"\Q" + delimiter + r"\E"


def split_tokens(c, delimiter: str):
    """Tokens of ``c`` split at every ``delimiter``; a final delimiter adds no token.

    NULL, empty or all-blank text gives NULL (no tokens).
    """
    parts = F.split(c, _java_literal_pattern(delimiter), -1)
    parts = F.when(c.endswith(delimiter), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return F.when(c.isNotNull() & (F.trim(c) != ""), parts)


def split_string_rows(spark: SparkSession, data_dir: str, delimiter: str = ".") -> DataFrame:
    """Each order's comments split at ``delimiter`` into numbered tokens, one row per token."""
    so = read_table(spark, data_dir, "sales_orders").select("order_id", "comments")
    out = so.select("order_id", F.posexplode(split_tokens(F.col("comments"), delimiter)).alias("pos", "part")).select(
        "order_id", (F.col("pos") + 1).alias("ordinal"), "part"
    )
    return conform(out, "order_id bigint, ordinal int, part string")


SPLIT_STRING_ROWS_SQL = """
WITH t AS (SELECT order_id, comments, string_split(comments, '.') AS parts FROM sales_orders
           WHERE comments IS NOT NULL AND trim(comments) <> ''),
u AS (SELECT order_id, CASE WHEN suffix(comments, '.') THEN parts[1:len(parts) - 1] ELSE parts END AS parts FROM t)
SELECT order_id, k + 1 AS ordinal, parts[k + 1] AS part FROM u, unnest(range(len(parts))) AS r(k)
"""


class SplitText:
    """Python table function: (text, delimiter) -> rows of (part, ordinal)."""

    def eval(self, text: str | None, delimiter: str):
        if text is None or text.strip(" ") == "":
            return
        parts = text.split(delimiter)
        if text.endswith(delimiter):
            parts = parts[:-1]
        for ordinal, part in enumerate(parts, 1):
            yield part, ordinal


def register_split_text(spark: SparkSession, name: str = "split_text") -> str:
    """Register the splitter as a SQL table function (Arrow-batched) and return its name."""
    spark.udtf.register(name, F.udtf(SplitText, returnType="part: string, ordinal: int", useArrow=True))
    return name


def udtf_split_string(spark: SparkSession, data_dir: str, delimiter: str = ".") -> DataFrame:
    """The same split as ``split_string_rows`` through the Python table function, applied laterally."""
    fn = register_split_text(spark)
    so = read_table(spark, data_dir, "sales_orders").select("order_id", "comments")
    out = spark.sql(
        f"SELECT o.order_id, s.ordinal, s.part FROM {{orders}} o, LATERAL {fn}(o.comments, :delim) s",
        args={"delim": delimiter},
        orders=so,
    )
    return conform(out, "order_id bigint, ordinal int, part string")
