"""Row-wise reports built from scalar expressions: dates, text, money and JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import dates, money, semistructured as ss, text
from tallyspark.operators.joins import bounded
from tallyspark.plans.common import order_lines_once
from tallyspark.sources.tables import conform, read_table

# ------------------------------------------------------------------ dates


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month and quarter of every order date."""
    so = read_table(spark, data_dir, "sales_orders")
    d = F.col("order_date")
    out = so.select("order_id", "order_date", F.year(d).alias("year"), F.month(d).alias("month"), F.quarter(d).alias("quarter"))
    return conform(out, "order_id bigint, order_date date, year int, month int, quarter int")


DATE_PARTS_SQL = """
SELECT order_id, order_date, year(order_date) AS year, month(order_date) AS month, quarter(order_date) AS quarter
FROM sales_orders
"""


def date_format_dotted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order date as dd.MM.yyyy text with its English month name."""
    so = read_table(spark, data_dir, "sales_orders")
    d = F.col("order_date")
    out = so.select("order_id", dates.dotted(d).alias("order_date_text"), dates.month_name(d).alias("month_name"))
    return conform(out, "order_id bigint, order_date_text string, month_name string")


DATE_FORMAT_DOTTED_SQL = """
SELECT order_id, strftime(order_date, '%d.%m.%Y') AS order_date_text, strftime(order_date, '%B') AS month_name
FROM sales_orders
"""


def date_month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice date with the first day of its month, as a date."""
    inv = read_table(spark, data_dir, "invoices")
    out = inv.select("invoice_id", "invoice_date", dates.month_start(F.col("invoice_date")).alias("month_start"))
    return conform(out, "invoice_id bigint, invoice_date date, month_start date")


DATE_MONTH_START_SQL = """
SELECT invoice_id, invoice_date, date_trunc('month', invoice_date)::DATE AS month_start FROM invoices
"""


def date_diff_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each order's date to its invoice's date."""
    inv = read_table(spark, data_dir, "invoices").select("invoice_id", "order_id", "invoice_date")
    so = read_table(spark, data_dir, "sales_orders").select("order_id", "order_date")
    out = inv.join(so, "order_id").withColumn(
        "day_diff", dates.days_between(F.col("order_date"), F.col("invoice_date"))
    )
    return conform(out, "invoice_id bigint, order_date date, invoice_date date, day_diff int")


DATE_DIFF_DAYS_SQL = """
SELECT i.invoice_id, o.order_date, i.invoice_date, datediff('day', o.order_date, i.invoice_date) AS day_diff
FROM invoices i JOIN sales_orders o USING (order_id)
"""

# ------------------------------------------------------------------ text


def string_slice_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slices, trimmed length, position of '(' and the reversed text of every customer name."""
    tc = read_table(spark, data_dir, "trade_customers")
    n = F.col("customer_name")
    out = tc.select(
        "customer_id",
        "customer_name",
        F.substring(n, 1, 5).alias("left5"),
        F.right(n, F.lit(5)).alias("right5"),
        F.substring(n, 3, 4).alias("mid3_4"),
        text.length_no_trailing(n).alias("name_length"),
        text.position_of(n, "(").alias("paren_pos"),
        F.reverse(n).alias("reversed_name"),
    )
    return conform(
        out,
        "customer_id bigint, customer_name string, left5 string, right5 string, mid3_4 string, name_length int, "
        "paren_pos int, reversed_name string",
    )


STRING_SLICE_SEARCH_SQL = """
SELECT customer_id, customer_name, left(customer_name, 5) AS left5, right(customer_name, 5) AS right5,
       substring(customer_name, 3, 4) AS mid3_4, length(rtrim(customer_name, ' ')) AS name_length,
       instr(customer_name, '(') AS paren_pos, reverse(customer_name) AS reversed_name
FROM trade_customers
"""


def string_between_parens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch label between the first '(' and the last ')' of each customer name, else the name."""
    tc = read_table(spark, data_dir, "trade_customers")
    out = tc.select("customer_id", "customer_name", text.between_parens(F.col("customer_name")).alias("short_name"))
    return conform(out, "customer_id bigint, customer_name string, short_name string")


STRING_BETWEEN_PARENS_SQL = """
SELECT customer_id, customer_name,
       CASE WHEN regexp_matches(customer_name, '(?s)\\(.*\\)') THEN regexp_extract(customer_name, '(?s)\\((.*)\\)', 1)
            ELSE customer_name END AS short_name
FROM trade_customers
"""


def string_concat_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-padded month label and purchase order text under both NULL rules."""
    inv = read_table(spark, data_dir, "invoices")
    d = F.col("invoice_date")
    po = F.col("customer_purchase_order_number")
    label = F.concat(F.lit("01."), F.lpad(F.month(d).cast("string"), 2, "0"), F.lit("."), F.year(d).cast("string"))
    out = inv.select(
        "invoice_id",
        label.alias("month_label"),
        text.concat_null_empty(F.lit("PO "), po).alias("po_concat"),
        text.concat_null_spreads(F.lit("PO "), po).alias("po_plus"),
    )
    return conform(out, "invoice_id bigint, month_label string, po_concat string, po_plus string")


STRING_CONCAT_PAD_SQL = """
SELECT invoice_id, strftime(invoice_date, '01.%m.%Y') AS month_label,
       concat('PO ', customer_purchase_order_number) AS po_concat, 'PO ' || customer_purchase_order_number AS po_plus
FROM invoices
"""


def string_quote_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer name bracket-quoted as an identifier; NULL beyond 128 characters."""
    tc = read_table(spark, data_dir, "trade_customers")
    out = tc.select("customer_id", text.quote_name(F.col("customer_name")).alias("quoted_name"))
    return conform(out, "customer_id bigint, quoted_name string")


STRING_QUOTE_NAME_SQL = """
SELECT customer_id, CASE WHEN length(customer_name) <= 128 THEN '[' || replace(customer_name, ']', ']]') || ']' END
       AS quoted_name
FROM trade_customers
"""

# ------------------------------------------------------------------ money


def null_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order line's own unit price, else its item's catalog price."""
    lines = order_lines_once(spark, data_dir).select("order_line_id", "stock_item_id", "unit_price")
    items = read_table(spark, data_dir, "stock_items").select(
        "stock_item_id", F.col("unit_price").alias("catalog_price")
    )
    out = lines.join(bounded(items), "stock_item_id", "left").withColumn(
        "effective_unit_price", money.price_or_catalog(F.col("unit_price"), F.col("catalog_price"))
    )
    return conform(out, "order_line_id bigint, unit_price decimal(18,2), effective_unit_price decimal(18,2)")


NULL_FALLBACK_SQL = """
SELECT l.order_line_id, l.unit_price, coalesce(l.unit_price, s.unit_price) AS effective_unit_price
FROM (SELECT DISTINCT * FROM order_lines) l LEFT JOIN stock_items s USING (stock_item_id)
"""


def cast_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, ISO date, price and tax rate of every invoice line as text; decimals keep their scale."""
    inv = read_table(spark, data_dir, "invoices").select("invoice_id", "invoice_date")
    lines = read_table(spark, data_dir, "invoice_lines").select("invoice_line_id", "invoice_id", "unit_price", "tax_rate")
    out = lines.join(inv, "invoice_id").select(
        "invoice_line_id",
        F.col("invoice_id").cast("string").alias("invoice_id_text"),
        F.col("invoice_date").cast("string").alias("invoice_date_text"),
        F.col("unit_price").cast("string").alias("unit_price_text"),
        F.col("tax_rate").cast("string").alias("tax_rate_text"),
    )
    return conform(
        out,
        "invoice_line_id bigint, invoice_id_text string, invoice_date_text string, unit_price_text string, "
        "tax_rate_text string",
    )


CAST_TO_TEXT_SQL = """
SELECT l.invoice_line_id, CAST(l.invoice_id AS VARCHAR) AS invoice_id_text,
       strftime(i.invoice_date, '%Y-%m-%d') AS invoice_date_text, CAST(l.unit_price AS VARCHAR) AS unit_price_text,
       CAST(l.tax_rate AS VARCHAR) AS tax_rate_text
FROM invoice_lines l JOIN invoices i USING (invoice_id)
"""


def money_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact price × quantity of every order line as money, and the quantity still to pick."""
    lines = order_lines_once(spark, data_dir)
    out = lines.select(
        "order_line_id",
        money.as_money(money.line_value(F.col("unit_price"), F.col("quantity"))).alias("line_value"),
        (F.col("quantity") - F.col("picked_quantity")).alias("unpicked_quantity"),
    )
    return conform(out, "order_line_id bigint, line_value decimal(19,4), unpicked_quantity int")


MONEY_ARITHMETIC_SQL = """
SELECT DISTINCT order_line_id, CAST(unit_price * quantity AS DECIMAL(19,4)) AS line_value,
       quantity - picked_quantity AS unpicked_quantity
FROM order_lines
"""

# ------------------------------------------------------------------ JSON


def json_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country of manufacture and first two tags from each item's JSON custom fields."""
    items = read_table(spark, data_dir, "stock_items")
    doc = ss.json_doc(F.col("custom_fields"))
    out = items.select(
        "stock_item_id",
        "stock_item_name",
        ss.json_scalar(doc, "$.CountryOfManufacture").alias("country_of_manufacture"),
        ss.json_scalar(doc, "$.Tags[0]").alias("first_tag"),
        ss.json_scalar(doc, "$.Tags[1]").alias("second_tag"),
    )
    return conform(
        out,
        "stock_item_id bigint, stock_item_name string, country_of_manufacture string, first_tag string, second_tag string",
    )


JSON_VALUE_SQL = """
WITH j AS (SELECT stock_item_id, stock_item_name, CASE WHEN json_valid(custom_fields) THEN custom_fields::JSON END AS d
           FROM stock_items)
SELECT stock_item_id, stock_item_name,
       CASE WHEN json_type(d, '$.CountryOfManufacture') NOT IN ('OBJECT', 'ARRAY')
            THEN json_extract_string(d, '$.CountryOfManufacture') END AS country_of_manufacture,
       CASE WHEN json_type(d, '$.Tags[0]') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(d, '$.Tags[0]') END AS first_tag,
       CASE WHEN json_type(d, '$.Tags[1]') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(d, '$.Tags[1]') END AS second_tag
FROM j
"""


def _item_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    items = read_table(spark, data_dir, "stock_items")
    return items.select("stock_item_id", "stock_item_name", ss.json_text_array(F.col("custom_fields"), "Tags").alias("tags"))


def json_array_explode(spark: SparkSession, data_dir: str, tag: str = "Vintage") -> DataFrame:
    """One row per element of each item's Tags array equal to ``tag``, with its 0-based index."""
    tags = _item_tags(spark, data_dir).select(
        "stock_item_id", "stock_item_name", F.posexplode("tags").alias("tag_index", "tag")
    )
    out = tags.where(F.col("tag") == tag)
    return conform(out, "stock_item_id bigint, stock_item_name string, tag_index int, tag string")


JSON_ARRAY_EXPLODE_SQL = """
WITH t AS (SELECT stock_item_id, stock_item_name,
                  CASE WHEN json_valid(custom_fields) AND json_type(custom_fields, '$.Tags') = 'ARRAY'
                       THEN json_extract_string(custom_fields, '$.Tags[*]') END AS tags
           FROM stock_items),
e AS (SELECT stock_item_id, stock_item_name, k AS tag_index, tags[k + 1] AS tag
      FROM t, unnest(range(len(tags))) AS r(k))
SELECT * FROM e WHERE tag = 'Vintage'
"""


def json_tags_joined(spark: SparkSession, data_dir: str, tag: str = "Vintage") -> DataFrame:
    """Items whose Tags contain ``tag``, with all their tags comma-joined in array order."""
    tags = _item_tags(spark, data_dir)
    out = tags.where(F.array_contains("tags", tag)).select(
        "stock_item_id", "stock_item_name", F.array_join("tags", ",").alias("all_tags")
    )
    return conform(out, "stock_item_id bigint, stock_item_name string, all_tags string")


JSON_TAGS_JOINED_SQL = """
WITH t AS (SELECT stock_item_id, stock_item_name,
                  CASE WHEN json_valid(custom_fields) AND json_type(custom_fields, '$.Tags') = 'ARRAY'
                       THEN json_extract_string(custom_fields, '$.Tags[*]') END AS tags
           FROM stock_items)
SELECT stock_item_id, stock_item_name, array_to_string(tags, ',') AS all_tags FROM t WHERE list_contains(tags, 'Vintage')
"""

DELIVERY_EVENT = (
    "Events: array<struct<Event: string, EventTime: string, ConNote: string, DriverID: bigint, "
    "Status: string, Comment: string, Latitude: double, Longitude: double>>"
)


def delivery_events_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivery event in each invoice's tracking JSON."""
    inv = read_table(spark, data_dir, "invoices").select("invoice_id", "returned_delivery_data")
    events = inv.select(
        "invoice_id",
        F.posexplode(ss.json_members(F.col("returned_delivery_data"), DELIVERY_EVENT).Events).alias("event_index", "e"),
    )
    t = F.col("e.EventTime")
    out = events.select(
        "invoice_id",
        "event_index",
        F.col("e.Event").alias("event"),
        F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"), t.try_cast("timestamp_ntz")).alias("event_time"),
        F.col("e.ConNote").alias("con_note"),
        F.col("e.DriverID").alias("driver_id"),
        F.col("e.Status").alias("status"),
        F.col("e.Comment").alias("comment"),
        F.col("e.Latitude").alias("latitude"),
        F.col("e.Longitude").alias("longitude"),
    )
    return conform(
        out,
        "invoice_id bigint, event_index int, event string, event_time timestamp_ntz, con_note string, "
        "driver_id bigint, status string, comment string, latitude double, longitude double",
    )


DELIVERY_EVENTS_EXPLODE_SQL = """
WITH t AS (SELECT invoice_id, json_extract(returned_delivery_data, '$.Events[*]') AS evs
           FROM invoices WHERE json_valid(returned_delivery_data)
             AND json_type(returned_delivery_data, '$.Events') = 'ARRAY'),
e AS (SELECT invoice_id, k AS event_index, evs[k + 1] AS ev FROM t, unnest(range(len(evs))) AS r(k))
SELECT invoice_id, event_index, json_extract_string(ev, '$.Event') AS event,
       strptime(json_extract_string(ev, '$.EventTime'), '%Y-%m-%dT%H:%M:%S') AS event_time,
       json_extract_string(ev, '$.ConNote') AS con_note, CAST(json_extract(ev, '$.DriverID') AS BIGINT) AS driver_id,
       json_extract_string(ev, '$.Status') AS status, json_extract_string(ev, '$.Comment') AS comment,
       CAST(json_extract(ev, '$.Latitude') AS DOUBLE) AS latitude, CAST(json_extract(ev, '$.Longitude') AS DOUBLE) AS longitude
FROM e
"""
