"""Integrity checks over the trade and indicator tables: keys, columns and references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.quality import column_violations, duplicate_keys
from tallyspark.sources.tables import SCHEMAS, conform, ddl_fields, read_table

KEYED_TABLES = [
    "stock_items",
    "people",
    "trade_customers",
    "sales_orders",
    "order_lines",
    "invoices",
    "invoice_lines",
    "customer_transactions",
    "item_feeds",
    "report_requests",
    "organizations",
    "indicator_submissions",
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, key values (its first column) that are NULL or occur more than once."""
    frames = []
    for table in KEYED_TABLES:
        key = ddl_fields(SCHEMAS[table])[0][0]
        df = read_table(spark, data_dir, table).select(key)
        frames.append(duplicate_keys(df, key).select(F.lit(table).alias("table_name"), "*"))
    return conform(_union(frames), "table_name string, key_value string, occurrences bigint")


CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS occurrences FROM {t} "
    f"GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL"
    for t, k in [(t, ddl_fields(SCHEMAS[t])[0][0]) for t in KEYED_TABLES]
)

COLUMN_RULES = {
    "sales_orders": [
        *[
            (c, "not_null")
            for c in (
                "order_id",
                "customer_id",
                "salesperson_person_id",
                "contact_person_id",
                "order_date",
                "expected_delivery_date",
                "is_undersupply_backordered",
                "last_edited_by",
                "last_edited_when",
            )
        ],
        ("customer_purchase_order_number", "max_length_20"),
    ],
    "stock_items": [("stock_item_name", "max_length_100")],
    "organizations": [
        *[(c, "not_null") for c, _ in ddl_fields(SCHEMAS["organizations"])],
        ("full_name", "max_length_255"),
        ("short_name", "max_length_255"),
    ],
}


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOT NULL and length violations per column of orders, stock items and organizations."""
    frames = []
    for table, rules in COLUMN_RULES.items():
        counts = column_violations(read_table(spark, data_dir, table), rules)
        frames.append(counts.select(F.lit(table).alias("table_name"), "*"))
    return conform(_union(frames), "table_name string, column_name string, rule string, violations bigint")


def _rule_sql(table: str, col: str, rule: str) -> str:
    if rule == "not_null":
        broken = f"{col} IS NULL"
    else:
        broken = f"length({col}) > {rule.rsplit('_', 1)[1]}"
    return f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{rule}' AS rule, count(*) FILTER (WHERE {broken}) AS violations FROM {table}"


CHECK_COLUMNS_SQL = "\nUNION ALL\n".join(_rule_sql(t, c, r) for t, rules in COLUMN_RULES.items() for c, r in rules)

PERSON = ("people", "person_id")
CUSTOMER = ("trade_customers", "customer_id")
ORDER = ("sales_orders", "order_id")
ITEM = ("stock_items", "stock_item_id")
INVOICE = ("invoices", "invoice_id")

# Declared references among the trade tables: (child table, child column) -> (parent table, key).
REFERENCES = [
    ("sales_orders", "customer_id", CUSTOMER),
    ("sales_orders", "salesperson_person_id", PERSON),
    ("sales_orders", "picked_by_person_id", PERSON),
    ("sales_orders", "contact_person_id", PERSON),
    ("invoices", "salesperson_person_id", PERSON),
    ("invoices", "packed_by_person_id", PERSON),
    ("invoices", "contact_person_id", PERSON),
    ("sales_orders", "backorder_order_id", ORDER),
    ("order_lines", "order_id", ORDER),
    ("invoices", "order_id", ORDER),
    ("order_lines", "stock_item_id", ITEM),
    ("invoice_lines", "stock_item_id", ITEM),
    ("invoices", "customer_id", CUSTOMER),
    ("invoices", "bill_to_customer_id", CUSTOMER),
    ("customer_transactions", "customer_id", CUSTOMER),
    ("invoice_lines", "invoice_id", INVOICE),
    ("customer_transactions", "invoice_id", INVOICE),
]


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per declared reference, non-NULL child values with no parent row and how many child rows hold them.

    Each child table is read once: its reference columns are unpivoted into
    (reference, parent, value) rows and counted per value (partially
    aggregated, so a hot value costs one row per task). Each parent's keys
    are read once, tagged with the parent's name, and one anti-join on
    (parent, value) finds the missing ones.
    """
    by_child: dict[str, list[tuple[str, str]]] = {}
    for child, fk, (parent, _) in REFERENCES:
        by_child.setdefault(child, []).append((fk, parent))
    counts = []
    for child, refs in by_child.items():
        df = read_table(spark, data_dir, child).select(*{fk for fk, _ in refs})
        pairs = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f"{child}.{fk}").alias("reference"),
                        F.lit(parent).alias("parent"),
                        F.col(fk).cast("bigint").alias("missing_value"),
                    )
                    for fk, parent in refs
                ]
            )
        ).alias("r")
        refs_df = df.select(pairs).select("r.*").where(F.col("missing_value").isNotNull())
        counts.append(refs_df.groupBy("reference", "parent", "missing_value").agg(F.count(F.lit(1)).alias("child_rows")))
    parents = {parent: pk for _, _, (parent, pk) in REFERENCES}
    keys = _union(
        [
            read_table(spark, data_dir, parent).select(
                F.lit(parent).alias("parent"), F.col(pk).cast("bigint").alias("missing_value")
            )
            for parent, pk in parents.items()
        ]
    ).distinct()
    out = _union(counts).join(keys, ["parent", "missing_value"], "left_anti")
    return conform(out, "reference string, missing_value bigint, child_rows bigint")


CHECK_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{fk}' AS reference, {fk} AS missing_value, count(*) AS child_rows FROM {c} "
    f"WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL) GROUP BY {fk}"
    for c, fk, (p, pk) in REFERENCES
)
