"""Exact money arithmetic on decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(19,4)"


def line_value(price: Column, quantity: Column) -> Column:
    """price × quantity, exact: decimal(18,2) × int is decimal(29,2) in Spark."""
    return price * quantity


def as_money(c: Column) -> Column:
    return c.cast(MONEY)


def avg_as_double(total: Column, count: Column) -> Column:
    """A plain average computed from an exact sum and a count, returned as double."""
    return (total.cast("double") / count).cast("double")


def price_or_catalog(line_price: Column, catalog_price: Column) -> Column:
    """The line's own price, else the catalog price, in the line price's type."""
    return F.coalesce(line_price, catalog_price.cast("decimal(18,2)"))
