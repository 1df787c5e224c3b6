"""Reports on orders placed with suppliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.joins import bounded
from tallyspark.sources.tables import conform, read_table

AIR_METHODS = ("Air Freight", "Refrigerated Air Freight")


def purchase_air_deliveries(spark: SparkSession, data_dir: str, methods: Sequence[str] = AIR_METHODS, month: int = 1) -> DataFrame:
    """Finalized purchase orders that ``methods`` should bring in a month of any year, with supplier and contact person.

    Orders whose supplier or contact is unknown stay, without the name.
    """
    orders = read_table(spark, data_dir, "purchase_orders").where(
        F.col("delivery_method").isin(*methods) & (F.month("expected_delivery_date") == month) & F.col("is_order_finalized")
    )
    suppliers = read_table(spark, data_dir, "suppliers").select("supplier_id", "supplier_name")
    people = read_table(spark, data_dir, "people").select(
        F.col("person_id").alias("contact_person_id"), F.col("preferred_name").alias("contact_preferred_name")
    )
    out = orders.join(bounded(suppliers), "supplier_id", "left").join(bounded(people), "contact_person_id", "left")
    return conform(
        out,
        "purchase_order_id bigint, delivery_method string, expected_delivery_date date, supplier_name string, "
        "contact_preferred_name string",
    )


PURCHASE_AIR_DELIVERIES_SQL = """
SELECT o.purchase_order_id, o.delivery_method, o.expected_delivery_date, s.supplier_name, p.preferred_name AS contact_preferred_name
FROM purchase_orders o LEFT JOIN suppliers s ON s.supplier_id = o.supplier_id LEFT JOIN people p ON p.person_id = o.contact_person_id
WHERE o.delivery_method IN ('Air Freight', 'Refrigerated Air Freight') AND month(o.expected_delivery_date) = 1 AND o.is_order_finalized
"""


def suppliers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers with whom no purchase order was ever placed."""
    ordered = read_table(spark, data_dir, "purchase_orders").select("supplier_id").distinct()
    out = read_table(spark, data_dir, "suppliers").join(ordered, "supplier_id", "left_anti")
    return conform(out, "supplier_id bigint, supplier_name string")


SUPPLIERS_WITHOUT_ORDERS_SQL = """
SELECT supplier_id, supplier_name FROM suppliers s
WHERE NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.supplier_id = s.supplier_id)
"""
