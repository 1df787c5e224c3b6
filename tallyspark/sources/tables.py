"""Typed access to the trade and indicator tables.

Every table is read with its declared schema (no inference), so a job sees
the same types whatever wrote the files, and Catalyst can prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS: dict[str, str] = {
    "stock_items": (
        "stock_item_id bigint, stock_item_name string, supplier_id int, color string, "
        "unit_package_id int, outer_package_id int, brand string, quantity_per_outer int, "
        "lead_time_days int, is_chiller_stock boolean, barcode string, tax_rate decimal(18,3), "
        "unit_price decimal(18,2), recommended_retail_price decimal(18,2), "
        "typical_weight_per_unit decimal(18,3), marketing_comments string, custom_fields string, "
        "last_edited_by bigint, valid_from timestamp_ntz"
    ),
    "people": (
        "person_id bigint, full_name string, preferred_name string, is_permitted_to_logon boolean, "
        "logon_name string, is_employee boolean, is_salesperson boolean, phone_number string, "
        "email_address string, valid_from timestamp_ntz"
    ),
    "trade_customers": (
        "customer_id bigint, customer_name string, bill_to_customer_id bigint, "
        "customer_category string, buying_group string, primary_contact_name string, "
        "delivery_method string, delivery_city_id int, delivery_city string, delivery_state string, "
        "delivery_postal_code string, phone_number string, website_url string, "
        "delivery_address_line1 string, delivery_address_line2 string, postal_address_line1 string, "
        "postal_address_line2 string, credit_limit decimal(18,2), account_opened_date date, "
        "is_on_credit_hold boolean, payment_days int, last_edited_when timestamp_ntz"
    ),
    "sales_orders": (
        "order_id bigint, customer_id bigint, salesperson_person_id bigint, picked_by_person_id bigint, "
        "contact_person_id bigint, backorder_order_id bigint, order_date date, "
        "expected_delivery_date date, customer_purchase_order_number string, "
        "is_undersupply_backordered boolean, comments string, delivery_instructions string, "
        "internal_comments string, picking_completed_when timestamp_ntz, last_edited_by bigint, "
        "last_edited_when timestamp_ntz"
    ),
    "order_lines": (
        "order_line_id bigint, order_id bigint, stock_item_id bigint, description string, "
        "package_type string, quantity int, unit_price decimal(18,2), tax_rate decimal(18,3), "
        "picked_quantity int, picking_completed_when timestamp_ntz, last_edited_by bigint, "
        "last_edited_when timestamp_ntz"
    ),
    "invoices": (
        "invoice_id bigint, customer_id bigint, bill_to_customer_id bigint, order_id bigint, "
        "delivery_method string, contact_person_id bigint, salesperson_person_id bigint, "
        "packed_by_person_id bigint, invoice_date date, customer_purchase_order_number string, "
        "is_credit_note boolean, credit_note_reason string, comments string, "
        "delivery_instructions string, returned_delivery_data string, "
        "confirmed_delivery_time timestamp_ntz, confirmed_received_by string, "
        "last_edited_when timestamp_ntz"
    ),
    "invoice_lines": (
        "invoice_line_id bigint, invoice_id bigint, stock_item_id bigint, description string, "
        "package_type string, quantity int, unit_price decimal(18,2), tax_rate decimal(18,3), "
        "tax_amount decimal(18,2), line_profit decimal(18,2), extended_price decimal(18,2), "
        "last_edited_when timestamp_ntz"
    ),
    "customer_transactions": (
        "customer_transaction_id bigint, customer_id bigint, transaction_type string, "
        "invoice_id bigint, payment_method string, transaction_date date, "
        "amount_excluding_tax decimal(18,2), tax_amount decimal(18,2), "
        "transaction_amount decimal(18,2), outstanding_balance decimal(18,2), "
        "finalization_date date, is_finalized boolean, last_edited_when timestamp_ntz"
    ),
    "stock_item_transactions": (
        "stock_item_transaction_id bigint, stock_item_id bigint, transaction_type string, customer_id bigint, "
        "invoice_id bigint, supplier_id bigint, purchase_order_id bigint, transaction_occurred_when timestamp_ntz, "
        "quantity decimal(18,3)"
    ),
    "item_feeds": (
        "feed_id bigint, supplier_id int, feed_kind string, received_at timestamp_ntz, "
        "file_name string, xml_text string"
    ),
    "report_requests": (
        "message_id string, message_type string, requested_at timestamp_ntz, "
        "enqueued_at timestamp_ntz, requested_by bigint, body string"
    ),
    "organizations": (
        "organization_id bigint, taxpayer_number string, full_name string, short_name string, "
        "legal_form string, government_body string, industry string, region string, "
        "is_active boolean"
    ),
    "indicator_submissions": (
        "submission_line_id bigint, taxpayer_number string, organization_name string, "
        "sheet_code string, line_code string, period_end date, value_text string, "
        "submitted_at timestamp_ntz, submitted_by bigint, file_name string"
    ),
    "suppliers": (
        "supplier_id bigint, supplier_name string, supplier_category string, "
        "primary_contact_person_id bigint, delivery_method string, payment_days int"
    ),
    "purchase_orders": (
        "purchase_order_id bigint, supplier_id bigint, order_date date, delivery_method string, "
        "contact_person_id bigint, expected_delivery_date date, supplier_reference string, "
        "is_order_finalized boolean, last_edited_when timestamp_ntz"
    ),
    "trade_customers_copy": "customer_id bigint, customer_name string, primary_contact_name string",
}

# Tables whose key may repeat: a repeated key marks an identical redelivered copy.
COPY_KEYS: dict[str, str] = {
    "order_lines": "order_line_id",
    "item_feeds": "feed_id",
    "report_requests": "message_id",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def once(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` of a table whose repeated keys are identical copies.

    A de-duplicating aggregate on the key: each map task first drops its
    own copies (partial aggregation), so even a row copied a great many
    times costs one row per task in the shuffle, and the shuffle is hashed
    on the near-unique key rather than on a coarser column a few values of
    which could hold most rows.
    """
    return df.dropDuplicates([key])


def conform(df: DataFrame, spec: str) -> DataFrame:
    """Select the columns of a DDL spec, in order, cast to their declared types."""
    cols = []
    for part in _split_ddl(spec):
        name, dtype = part.strip().split(" ", 1)
        cols.append(F.col(name).cast(dtype.strip()).alias(name))
    return df.select(*cols)


def ddl_fields(spec: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a DDL column list."""
    return [tuple(p.strip().split(" ", 1)) for p in _split_ddl(spec)]


def _split_ddl(spec: str) -> list[str]:
    parts, depth, cur = [], 0, []
    for ch in spec:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if cur:
        parts.append("".join(cur))
    return [p for p in parts if p.strip()]
