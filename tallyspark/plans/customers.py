"""Customer table changes: insert by column list, delete the first rows, update with output, synchronize a copy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.changes import (
    ambiguous_keys,
    delete_first_n,
    empty_copy,
    insert_by_columns,
    merge_with_output,
    update_with_output as update,
)
from tallyspark.sources.tables import SCHEMAS, conform, read_table
from tallyspark.sources.workspace import job_folder

COPY_COLUMNS = ["customer_id", "customer_name", "phone_number", "website_url", "delivery_city"]
COPY_SCHEMA = "customer_id bigint, customer_name string, phone_number string, website_url string, delivery_city string"


def insert_select(spark: SparkSession, data_dir: str, year: int = 2024, out_dir: str | None = None) -> DataFrame:
    """Create an empty copy of chosen customer columns, then append the customers opened in ``year``
    by column list; columns not listed stay NULL."""
    path = out_dir or job_folder(spark, "insert_select")
    tc = read_table(spark, data_dir, "trade_customers")
    empty_copy(tc, COPY_COLUMNS).write.parquet(path)
    target = spark.read.schema(COPY_SCHEMA).parquet(path)
    opened = tc.where(F.col("account_opened_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))))
    rows = opened.select("customer_id", "customer_name", "phone_number")
    insert_by_columns(target, rows).write.mode("append").parquet(path)
    return conform(spark.read.schema(COPY_SCHEMA).parquet(path), COPY_SCHEMA)


INSERT_SELECT_SQL = """
SELECT customer_id, customer_name, phone_number, NULL::VARCHAR AS website_url, NULL::VARCHAR AS delivery_city
FROM trade_customers WHERE year(account_opened_date) = 2024
"""


def delete_top_n(spark: SparkSession, data_dir: str, n: int = 1, out_dir: str | None = None) -> DataFrame:
    """Delete the ``n`` customers with the lowest ids, write the next table and return what remains."""
    path = out_dir or job_folder(spark, "delete_top_n")
    tc = read_table(spark, data_dir, "trade_customers")
    delete_first_n(tc, "customer_id", n).write.parquet(path)
    remaining = spark.read.schema(SCHEMAS["trade_customers"]).parquet(path)
    return conform(remaining, "customer_id bigint, customer_name string")


DELETE_TOP_N_SQL = """
SELECT customer_id, customer_name FROM trade_customers
WHERE customer_id NOT IN (SELECT customer_id FROM trade_customers ORDER BY customer_id LIMIT 1)
"""


def update_with_output(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trim leading and trailing blanks from customer names; write the next table, return the changes."""
    path = out_dir or job_folder(spark, "update_with_output")
    tc = read_table(spark, data_dir, "trade_customers")
    name = F.col("customer_name")
    stray = name.startswith(" ") | name.endswith(" ")
    next_tc, changes = update(tc, "customer_id", stray, {"customer_name": F.trim(name)})
    next_tc.write.parquet(f"{path}/trade_customers")
    changes.write.parquet(f"{path}/changes")
    out = spark.read.parquet(f"{path}/changes").select(
        "customer_id", F.col("old_customer_name").alias("old_name"), F.col("new_customer_name").alias("new_name")
    )
    return conform(out, "customer_id bigint, old_name string, new_name string")


UPDATE_WITH_OUTPUT_SQL = """
SELECT customer_id, customer_name AS old_name, trim(customer_name) AS new_name FROM trade_customers
WHERE customer_name LIKE ' %' OR customer_name LIKE '% '
"""


SYNC_COLUMNS = (
    "customer_id bigint, action string, old_customer_name string, new_customer_name string, "
    "old_contact_name string, new_contact_name string"
)


def synchronize_customers(target: DataFrame, source: DataFrame, path: str) -> DataFrame:
    """Make ``target`` equal ``source`` by customer id; return what happened to every customer of either.

    The merge is worked out once and stored under ``path/merged``; the next table
    (``path/customers``) and the report are both read from there. Customers that the
    source lists twice are an error, as either row could be the one to take.
    """
    if not (doubled := ambiguous_keys(source, ["customer_id"])).isEmpty():
        raise ValueError(f"customer {doubled.first().customer_id} comes more than once in the source")
    merge_with_output(target, source, ["customer_id"]).write.parquet(f"{path}/merged")
    merged = target.sparkSession.read.parquet(f"{path}/merged")
    merged.where(F.col("after").isNotNull()).select("customer_id", "after.*").write.parquet(f"{path}/customers")
    out = merged.select(
        "customer_id",
        "action",
        F.col("before.customer_name").alias("old_customer_name"),
        F.col("after.customer_name").alias("new_customer_name"),
        F.col("before.primary_contact_name").alias("old_contact_name"),
        F.col("after.primary_contact_name").alias("new_contact_name"),
    )
    return conform(out, SYNC_COLUMNS)


def merge_full_sync(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring another system's copy of the customers up to date and report every update, insert and delete."""
    target = read_table(spark, data_dir, "trade_customers_copy")
    source = read_table(spark, data_dir, "trade_customers").select(target.columns)
    return synchronize_customers(target, source, out_dir or job_folder(spark, "merge_full_sync"))


MERGE_FULL_SYNC_SQL = """
SELECT coalesce(t.customer_id, s.customer_id) AS customer_id,
       CASE WHEN t.customer_id IS NULL THEN 'insert' WHEN s.customer_id IS NULL THEN 'delete' ELSE 'update' END AS action,
       t.customer_name AS old_customer_name, s.customer_name AS new_customer_name,
       t.primary_contact_name AS old_contact_name, s.primary_contact_name AS new_contact_name
FROM trade_customers_copy t FULL JOIN trade_customers s ON s.customer_id = t.customer_id
"""
