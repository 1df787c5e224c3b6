"""Settling customers' invoices with their payments and credit notes.

A customer's charges, laid end to end in the order they fall due, cover a
line from 0 to their sum; so do the credits. A charge is paid by the credits
that lie over the same stretch. An open rest, without an id, fills the shorter
line up to the longer, so that both cover every place.

A head office may hold a third of all rows, so no step sorts a whole customer:
places come from sums per day and a running sum within each day, and the line
is cut into parts that are matched side by side.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.sources.tables import conform, read_table

# Transactions per part of a customer's line, on average.
PART_ROWS = 100_000


def _placed(transactions: DataFrame, part_rows: int) -> DataFrame:
    """Every charge and credit with its stretch (``start`` to ``end``, in cents), the open rests, and the width of parts."""
    day = ["customer_id", "is_charge", "transaction_date"]
    rows = transactions.where("transaction_amount <> 0").select(
        "customer_id",
        (F.col("transaction_amount") > 0).alias("is_charge"),
        "transaction_date",
        F.col("customer_transaction_id").alias("id"),
        F.abs(F.col("transaction_amount") * 100).cast("long").alias("cents"),
    )
    customer = Window.partitionBy("customer_id")
    earlier = Window.partitionBy(*day[:2]).orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        rows.groupBy(*day)
        .agg(F.sum("cents").alias("day_cents"), F.count(F.lit(1)).alias("n"))
        .withColumns(
            {
                "before": F.coalesce(F.sum("day_cents").over(earlier), F.lit(0)),
                "charges": F.coalesce(F.sum(F.when(F.col("is_charge"), F.col("day_cents"))).over(customer), F.lit(0)),
                "credits": F.coalesce(F.sum(F.when(~F.col("is_charge"), F.col("day_cents"))).over(customer), F.lit(0)),
                "parts": F.ceil(F.sum("n").over(customer) / part_rows),
            }
        )
        .withColumn("length", F.greatest("charges", "credits"))
        .withColumn("width", F.expr("(length + parts - 1) div parts"))
    )
    in_day = Window.partitionBy(*day).orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        rows.withColumn("reached", F.sum("cents").over(in_day))
        .join(days, day)
        .withColumn("end", F.col("before") + F.col("reached"))
        .withColumn("start", F.col("end") - F.col("cents"))
    )
    rests = (
        days.where("charges <> credits")
        .select("customer_id", "charges", "credits", "length", "width")
        .distinct()
        .withColumns(
            {
                "is_charge": F.col("charges") < F.col("credits"),
                "id": F.lit(None).cast("long"),
                "start": F.least("charges", "credits"),
                "end": F.col("length"),
            }
        )
    )
    columns = ["customer_id", "is_charge", "id", "start", "end", "length", "width"]
    return placed.select(*columns).unionByName(rests.select(*columns))


def payment_allocation(spark: SparkSession, data_dir: str, part_rows: int = PART_ROWS) -> DataFrame:
    """Which credit paid how much of which charge, oldest first, and what is left open of either.

    ``part_rows`` bounds a task's share of a large customer on average; the result doesn't depend on it.
    """
    placed = _placed(read_table(spark, data_dir, "customer_transactions"), part_rows)
    cut = placed.withColumn("part", F.explode(F.expr("sequence(start div width, (end - 1) div width)"))).withColumn(
        "start", F.greatest("start", F.col("part") * F.col("width"))
    )
    # In each part both lines start at its first place, so the last charge and credit begun are those that meet.
    along = Window.partitionBy("customer_id", "part").orderBy("start")
    begun = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    part_end = F.least("length", (F.col("part") + 1) * F.col("width"))
    met = cut.select(
        "customer_id",
        F.last(F.when(F.col("is_charge"), F.struct("id")), ignorenulls=True).over(begun).alias("charge"),
        F.last(F.when(~F.col("is_charge"), F.struct("id")), ignorenulls=True).over(begun).alias("credit"),
        (F.coalesce(F.lead("start").over(along), part_end) - F.col("start")).alias("cents"),
    ).where("cents > 0")
    out = met.groupBy(
        "customer_id", F.col("charge.id").alias("charge_transaction_id"), F.col("credit.id").alias("credit_transaction_id")
    ).agg((F.sum("cents").cast("decimal(20,0)") * F.lit(Decimal("0.01"))).alias("amount"))
    return conform(out, "customer_id bigint, charge_transaction_id bigint, credit_transaction_id bigint, amount decimal(18,2)")


PAYMENT_ALLOCATION_SQL = """
WITH placed AS (
  SELECT customer_id, customer_transaction_id AS id, transaction_amount > 0 AS is_charge, abs(transaction_amount) AS amount,
         sum(abs(transaction_amount)) OVER (PARTITION BY customer_id, transaction_amount > 0
           ORDER BY transaction_date, customer_transaction_id ROWS UNBOUNDED PRECEDING) AS till
  FROM customer_transactions WHERE transaction_amount <> 0),
totals AS (
  SELECT customer_id, coalesce(sum(amount) FILTER (is_charge), 0) AS charges, coalesce(sum(amount) FILTER (NOT is_charge), 0) AS credits
  FROM placed GROUP BY customer_id)
SELECT c.customer_id, c.id AS charge_transaction_id, p.id AS credit_transaction_id,
       least(c.till, p.till) - greatest(c.till - c.amount, p.till - p.amount) AS amount
FROM placed c JOIN placed p
  ON c.customer_id = p.customer_id AND c.is_charge AND NOT p.is_charge AND c.till - c.amount < p.till AND p.till - p.amount < c.till
UNION ALL
SELECT customer_id, CASE WHEN is_charge THEN id END, CASE WHEN NOT is_charge THEN id END,
       till - greatest(till - amount, CASE WHEN is_charge THEN credits ELSE charges END)
FROM placed JOIN totals USING (customer_id) WHERE till > CASE WHEN is_charge THEN credits ELSE charges END
"""
