"""Supplier item files and the stock item catalog.

Feeds are XML documents held in a table. Well-formed feeds (single root
``StockItems``) are shredded with ``from_xml`` and an explicit schema into
one typed row per ``Item``; malformed ones are quarantined with a reason.
Catalog changes (upsert, full synchronization) are computed as the next
state of the catalog and written as a new table; names match without case
and trailing blanks (accents count).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.semistructured import blank_to_null, xml_bit, xml_is_document
from tallyspark.functions.text import name_key
from tallyspark.operators.joins import bounded
from tallyspark.operators.ordering import latest_per_key, with_position
from tallyspark.sources.catalog import staged
from tallyspark.sources.tables import SCHEMAS, conform, ddl_fields, once, read_table
from tallyspark.sources.workspace import job_folder
from tallyspark.sources.xml_files import read_xml_rows, write_xml_documents

FEED_ITEMS = (
    "Item array<struct<_Name: string, SupplierID: string, "
    "Package: struct<UnitPackageID: string, OuterPackageID: string, QuantityPerOuter: string, "
    "TypicalWeightPerUnit: string>, LeadTimeDays: string, IsChillerStock: string, TaxRate: string, "
    "UnitPrice: string>>"
)

# The nine item values a feed sets on the catalog, with their catalog types.
ITEM_VALUES = {
    "supplier_id": "int",
    "unit_package_id": "int",
    "outer_package_id": "int",
    "quantity_per_outer": "int",
    "typical_weight_per_unit": "decimal(18,3)",
    "lead_time_days": "int",
    "is_chiller_stock": "boolean",
    "tax_rate": "decimal(18,3)",
    "unit_price": "decimal(18,2)",
}

CATALOG_COLUMNS = SCHEMAS["stock_items"]


def _typed(c: Column, dtype: str) -> Column:
    return F.trim(blank_to_null(c)).try_cast(dtype)


def feeds_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier feeds with redelivered copies removed, flagged well-formed or not."""
    feeds = once(read_table(spark, data_dir, "item_feeds"), "feed_id")
    return feeds.withColumn("well_formed", xml_is_document(F.col("xml_text"), "StockItems"))


def shred_feed_items(feeds: DataFrame) -> DataFrame:
    """One typed row per Item element of well-formed feeds, numbered from 1 in document order."""
    parsed = feeds.where(F.col("well_formed")).select(
        "feed_id",
        F.col("supplier_id").alias("feed_supplier_id"),
        "feed_kind",
        "received_at",
        F.posexplode(
            F.from_xml("xml_text", FEED_ITEMS, {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}).Item
        ).alias("pos", "it"),
    )
    return parsed.select(
        "feed_id",
        "feed_supplier_id",
        "feed_kind",
        "received_at",
        (F.col("pos") + 1).alias("position"),
        F.col("it._Name").alias("item_name"),
        _typed(F.col("it.SupplierID"), "int").alias("supplier_id"),
        _typed(F.col("it.Package.UnitPackageID"), "int").alias("unit_package_id"),
        _typed(F.col("it.Package.OuterPackageID"), "int").alias("outer_package_id"),
        _typed(F.col("it.Package.QuantityPerOuter"), "int").alias("quantity_per_outer"),
        _typed(F.col("it.Package.TypicalWeightPerUnit"), "decimal(18,3)").alias("typical_weight_per_unit"),
        _typed(F.col("it.LeadTimeDays"), "int").alias("lead_time_days"),
        xml_bit(F.col("it.IsChillerStock")).alias("is_chiller_stock"),
        _typed(F.col("it.TaxRate"), "decimal(18,3)").alias("tax_rate"),
        _typed(F.col("it.UnitPrice"), "decimal(18,2)").alias("unit_price"),
    )


XML_NODES_COLUMNS = (
    "feed_id bigint, position int, item_name string, supplier_id int, unit_package_id int, outer_package_id int, "
    "quantity_per_outer int, typical_weight_per_unit decimal(18,3), lead_time_days int, is_chiller_stock boolean, "
    "tax_rate decimal(18,3), unit_price decimal(18,2), received_at timestamp_ntz"
)


def xml_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every supplier feed shredded into one typed row per item element."""
    return conform(shred_feed_items(feeds_once(spark, data_dir)), XML_NODES_COLUMNS)


# Every value element of every Item, kept as lists so document order and empty elements survive.
FEED_VALUE_LISTS = (
    "Item array<struct<SupplierID: array<string>, "
    "Package: array<struct<UnitPackageID: array<string>, OuterPackageID: array<string>, "
    "QuantityPerOuter: array<string>, TypicalWeightPerUnit: array<string>>>, "
    "LeadTimeDays: array<string>, IsChillerStock: array<string>, TaxRate: array<string>, UnitPrice: array<string>>>"
)


def xml_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well-formed feed, the first value at each item path in document order; NULL when absent or empty.

    One ``from_xml`` parse reads every occurrence of each path as a list in
    document order; the first occurrence wins even when it is empty.
    """
    feeds = feeds_once(spark, data_dir).where(F.col("well_formed"))
    items = F.coalesce(
        F.from_xml("xml_text", FEED_VALUE_LISTS, {"ignoreSurroundingSpaces": "false"}).Item, F.array()
    )

    def first(path: list[str]) -> Column:
        if len(path) == 1:
            texts = F.flatten(F.transform(items, lambda i: F.coalesce(i[path[0]], F.array())))
        else:
            texts = F.flatten(
                F.transform(
                    items,
                    lambda i: F.flatten(
                        F.transform(F.coalesce(i[path[0]], F.array()), lambda p: F.coalesce(p[path[1]], F.array()))
                    ),
                )
            )
        return blank_to_null(F.try_element_at(texts, F.lit(1)))

    def at(path: list[str], dtype: str) -> Column:
        return F.trim(first(path)).try_cast(dtype)

    out = feeds.select(
        "feed_id",
        at(["SupplierID"], "int").alias("supplier_id"),
        at(["Package", "UnitPackageID"], "int").alias("unit_package_id"),
        at(["Package", "OuterPackageID"], "int").alias("outer_package_id"),
        at(["Package", "QuantityPerOuter"], "decimal(18,2)").alias("quantity_per_outer"),
        at(["Package", "TypicalWeightPerUnit"], "decimal(18,2)").alias("typical_weight_per_unit"),
        at(["LeadTimeDays"], "int").alias("lead_time_days"),
        xml_bit(first(["IsChillerStock"])).alias("is_chiller_stock"),
        at(["TaxRate"], "decimal(18,2)").alias("tax_rate"),
        at(["UnitPrice"], "decimal(18,2)").alias("unit_price"),
    )
    return conform(
        out,
        "feed_id bigint, supplier_id int, unit_package_id int, outer_package_id int, quantity_per_outer decimal(18,2), "
        "typical_weight_per_unit decimal(18,2), lead_time_days int, is_chiller_stock boolean, tax_rate decimal(18,2), "
        "unit_price decimal(18,2)",
    )


# Every SupplierID of every Item, in document order.
FEED_SUPPLIER_IDS = "Item array<struct<SupplierID: array<string>>>"


def _escape_text(c: Column) -> Column:
    """XML text escaping of &, < and >."""
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def xml_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well-formed feed, all SupplierID elements as one fragment, and whether any item is chiller stock.

    ``from_xml`` reads every SupplierID text in document order (an empty
    element as ''), and the fragment is rebuilt from them with escaping.
    """
    feeds = feeds_once(spark, data_dir).where(F.col("well_formed"))
    items = F.from_xml("xml_text", FEED_SUPPLIER_IDS, {"ignoreSurroundingSpaces": "false"}).Item
    texts = F.flatten(F.transform(F.coalesce(items, F.array()), lambda i: F.coalesce(i.SupplierID, F.array())))
    elements = F.transform(texts, lambda t: F.concat(F.lit("<SupplierID>"), _escape_text(F.coalesce(t, F.lit(""))), F.lit("</SupplierID>")))
    out = feeds.select(
        "feed_id",
        F.array_join(elements, "").alias("supplier_ids_xml"),
        F.xpath_boolean("xml_text", F.lit("/StockItems/Item/IsChillerStock[. = '1']")).alias("has_chiller"),
    )
    return conform(out, "feed_id bigint, supplier_ids_xml string, has_chiller boolean")


def join_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed items matched to catalog names ignoring case and trailing blanks (accents count)."""
    items = shred_feed_items(feeds_once(spark, data_dir)).select(
        "feed_id", "position", "item_name", name_key(F.col("item_name")).alias("k")
    )
    catalog = read_table(spark, data_dir, "stock_items").select(
        "stock_item_id", "stock_item_name", name_key(F.col("stock_item_name")).alias("k")
    )
    out = items.join(bounded(catalog), "k")
    return conform(out, "feed_id bigint, position int, item_name string, stock_item_id bigint, stock_item_name string")


def feed_preview(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every well-formed feed, how many of its items the catalog knows by name and how many are new.

    The shredded items are staged for the session, so that the XML is read once; the
    preview and the list of new names (``new_names``) are written from them, and they
    are dropped at the end. The catalog stays as it is.
    """
    path = out_dir or job_folder(spark, "feed_preview")
    feeds = feeds_once(spark, data_dir).where(F.col("well_formed"))
    names = read_table(spark, data_dir, "stock_items").select(name_key(F.col("stock_item_name")).alias("k")).distinct()
    items = shred_feed_items(feeds).select("feed_id", "item_name", name_key(F.col("item_name")).alias("k"))
    marked = items.join(bounded(names.withColumn("known", F.lit(1))), "k", "left")
    with staged(marked, f"feed_items_{uuid.uuid4().hex}") as rows:
        rows.where("known is null and k is not null").groupBy("k").agg(
            F.min("item_name").alias("item_name"), F.count_distinct("feed_id").alias("feeds")
        ).write.parquet(f"{path}/new_names")
        counts = rows.groupBy("feed_id").agg(F.count(F.lit(1)).alias("item_count"), F.count("known").alias("known_items"))
        counts = feeds.select("feed_id").join(counts, "feed_id", "left").na.fill(0)
        counts.withColumn("new_items", F.col("item_count") - F.col("known_items")).write.parquet(f"{path}/preview")
    return conform(spark.read.parquet(f"{path}/preview"), "feed_id bigint, item_count bigint, known_items bigint, new_items bigint")


def xml_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct supplier feed as accepted or rejected, with the reason: a malformed
    document, or an item named twice (names compared without case and trailing blanks)."""
    feeds = feeds_once(spark, data_dir)
    reasons = feed_quarantine(feeds, shred_feed_items(feeds))
    out = feeds.join(reasons, "feed_id", "left").withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    )
    return conform(out, "feed_id bigint, supplier_id int, file_name string, status string, reason string")


# ------------------------------------------------------------------ catalog changes


def _apply_values(target: DataFrame, source: DataFrame, matched: Column) -> list[Column]:
    """Catalog columns where a matched row takes the source's nine values and editor 1."""
    cols = []
    for name, _ in ddl_fields(CATALOG_COLUMNS):
        if name in ITEM_VALUES:
            cols.append(F.when(matched, source[name]).otherwise(target[name]).alias(name))
        elif name == "last_edited_by":
            cols.append(F.when(matched, F.lit(1).cast("long")).otherwise(target[name]).alias(name))
        else:
            cols.append(target[name].alias(name))
    return cols


def _new_rows(spark: SparkSession, inserts: DataFrame, catalog: DataFrame, order: list[Column]) -> DataFrame:
    """Catalog rows for inserted names: ids above every existing id, in ``order``; NULL elsewhere."""
    top = catalog.agg(F.max("stock_item_id")).first()[0] or 0
    numbered = with_position(inserts, order, "_pos")
    row = {"stock_item_id": (F.lit(top) + F.col("_pos")).cast("long"), "stock_item_name": F.col("new_name")}
    row.update({c: F.col(c) for c in ITEM_VALUES})
    row["last_edited_by"] = F.lit(1).cast("long")
    cols = []
    for name, dtype in ddl_fields(CATALOG_COLUMNS):
        cols.append((row.get(name, F.lit(None))).cast(dtype).alias(name))
    return numbered.select(*cols)


def _materialized(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table once and read it back: later branches reuse it, and a
    lost executor recomputes from the written files rather than from the XML."""
    df.write.parquet(path)
    return spark.read.parquet(path)


def _write_catalog(spark: SparkSession, catalog: DataFrame, job: str, out_dir: str | None) -> DataFrame:
    path = out_dir or job_folder(spark, job)
    conform(catalog, CATALOG_COLUMNS).write.parquet(f"{path}/stock_items")
    return spark.read.schema(CATALOG_COLUMNS).parquet(f"{path}/stock_items")


def feed_quarantine(feeds: DataFrame, items: DataFrame) -> DataFrame:
    """Feeds held back, with a reason: malformed XML, or one item named twice."""
    malformed = feeds.where(~F.col("well_formed")).select("feed_id", F.lit("malformed").alias("reason"))
    doubled = (
        items.groupBy("feed_id", name_key(F.col("item_name")).alias("k"))
        .count()
        .where(F.col("count") > 1)
        .select("feed_id")
        .distinct()
        .select("feed_id", F.lit("duplicate_item").alias("reason"))
    )
    return malformed.unionByName(doubled)


def item_feed_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the items of well-formed feeds into the catalog; quarantine malformed or doubled feeds.

    Items apply in (received_at, feed_id, position) order, so per name the
    last applied item's values win: a struct max per name, aggregated
    partially. A new name is spelled as its first applied item (a struct
    min) and gets an id above every existing one.
    """
    path = out_dir or job_folder(spark, "item_feed_upsert")
    # Feeds are checked once (the well-formedness test runs in Python) and shredded from the written copy.
    feeds = _materialized(spark, feeds_once(spark, data_dir), f"{path}/feeds")
    items = _materialized(spark, shred_feed_items(feeds), f"{path}/feed_items")
    quarantine = feed_quarantine(feeds, items)
    quarantine.write.parquet(f"{path}/quarantine")
    held = spark.read.parquet(f"{path}/quarantine").select("feed_id")
    applied = items.join(held, "feed_id", "left_anti").withColumn("k", name_key(F.col("item_name")))
    order = ["received_at", "feed_id", "position"]
    last = latest_per_key(applied, ["k"], order, list(ITEM_VALUES))
    first = (
        applied.groupBy("k")
        .agg(F.min(F.struct(*[F.col(c) for c in order], F.col("item_name"))).alias("f"))
        .select("k", F.col("f.item_name").alias("new_name"), *[F.col(f"f.{c}").alias(f"first_{c}") for c in order])
    )
    per_name = last.drop(*order).join(first, "k")
    catalog = read_table(spark, data_dir, "stock_items").withColumn("k", name_key(F.col("stock_item_name")))
    src = per_name.alias("s")
    tgt = catalog.alias("t")
    updated = tgt.join(src, F.col("t.k") == F.col("s.k"), "left")
    matched = F.col("s.k").isNotNull()
    next_rows = updated.select(*_apply_values(tgt, src, matched))
    inserts = per_name.join(catalog.select("k"), "k", "left_anti")
    new_rows = _new_rows(spark, inserts, catalog, [F.col(f"first_{c}") for c in order])
    return _write_catalog(spark, next_rows.unionByName(new_rows), "item_feed_upsert", path)


def supplier_catalog_full_sync(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Synchronize the catalog with each supplier's latest full feed, suppliers in id order.

    A name's fate depends only on the full feeds that list it and on which
    suppliers have a full feed. Until the first listing, each catalog row of
    the name stands alone: it is deleted if its supplier's feed came before.
    From then on all rows of the name have the same values, so they are updated
    or deleted together, and the name is inserted only when none is left. Per
    name the listings (at most one per supplier) are folded in supplier order.
    """
    path = out_dir or job_folder(spark, "supplier_catalog_full_sync")
    feeds = feeds_once(spark, data_dir).where(F.col("feed_kind") == "full")
    # The latest well-formed full feed per supplier, even one listing no item (it empties the range).
    latest = _materialized(
        spark,
        latest_per_key(
            feeds.where(F.col("well_formed")).select("supplier_id", "received_at", "feed_id"),
            ["supplier_id"],
            ["received_at", "feed_id"],
            [],
        ),
        f"{path}/latest_full_feeds",
    )
    items = _materialized(
        spark, shred_feed_items(feeds.join(latest.select("feed_id"), "feed_id", "left_semi")), f"{path}/feed_items"
    )
    chosen = items.withColumn("k", name_key(F.col("item_name")))
    chosen = latest_per_key(chosen, ["feed_supplier_id", "k"], ["position"], ["item_name", *ITEM_VALUES])
    has_feed = latest.select(F.col("supplier_id"), F.lit(True).alias("covered"))

    def with_covered(df: DataFrame) -> DataFrame:
        """Whether the row's supplier has a full feed, and so deletes what it doesn't list."""
        return df.join(has_feed, "supplier_id", "left").withColumn("covered", F.coalesce("covered", F.lit(False)))

    events = (
        with_covered(chosen)
        .groupBy("k")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(F.col("feed_supplier_id").alias("s"), "position", "item_name", "covered", *ITEM_VALUES)
                )
            ).alias("events")
        )
    )
    catalog = read_table(spark, data_dir, "stock_items").withColumn("k", name_key(F.col("stock_item_name")))
    first = events.select("k", F.lit(True).alias("listed"), F.col("events")[0]["s"].alias("first_s"))
    deleted = F.col("covered") & (F.col("listed").isNull() | F.coalesce(F.col("supplier_id") < F.col("first_s"), F.lit(False)))
    left = with_covered(catalog).join(first, "k", "left").where(~deleted)
    alive = left.where("listed").select("k", F.lit(True).alias("alive")).distinct()

    init = F.struct(
        F.coalesce("alive", F.lit(False)).alias("exists"),
        F.lit(False).alias("inserted"),
        F.lit(False).alias("covered"),
        F.lit(None).cast("int").alias("prev"),
        F.lit(None).cast("int").alias("ins_s"),
        F.lit(None).cast("int").alias("ins_pos"),
        F.lit(None).cast("string").alias("name"),
        *[F.lit(None).cast(t).alias(c) for c, t in ITEM_VALUES.items()],
    )

    def gone(state: Column, upto: Column | None) -> Column:
        sid = state["supplier_id"]
        after_prev = state["prev"].isNull() | (sid > state["prev"])
        before = F.lit(True) if upto is None else sid < upto
        return state["exists"] & state["covered"] & after_prev & before

    def step(state: Column, e: Column) -> Column:
        alive = state["exists"] & ~gone(state, e["s"])
        return F.struct(
            F.lit(True).alias("exists"),
            (state["inserted"] | ~alive).alias("inserted"),
            e["covered"].alias("covered"),
            e["s"].alias("prev"),
            F.when(alive, state["ins_s"]).otherwise(e["s"]).alias("ins_s"),
            F.when(alive, state["ins_pos"]).otherwise(e["position"]).alias("ins_pos"),
            F.when(alive, state["name"]).otherwise(e["item_name"]).alias("name"),
            *[e[c].cast(t).alias(c) for c, t in ITEM_VALUES.items()],
        )

    def finish(state: Column) -> Column:
        return state.withField("exists", state["exists"] & ~gone(state, None))

    # Kept rows and inserted rows both come from the fold: compute it once.
    folded = _materialized(
        spark,
        events.join(alive, "k", "left").select("k", F.aggregate("events", init, step, finish).alias("st")),
        f"{path}/folded",
    )
    listed = F.col("st").isNotNull()
    kept = left.join(folded, "k", "left").where(~listed | (F.col("st.exists") & ~F.col("st.inserted")))
    new_values = {c: F.col(f"st.{c}") for c in ITEM_VALUES} | {"last_edited_by": F.lit(1).cast("long")}
    kept = kept.select(
        *[
            F.when(listed, new_values[c]).otherwise(F.col(c)).alias(c) if c in new_values else F.col(c)
            for c, _ in ddl_fields(CATALOG_COLUMNS)
        ]
    )
    inserts = folded.where("st.exists and st.inserted").select(
        F.col("st.name").alias("new_name"), "st.ins_s", "st.ins_pos", *[F.col(f"st.{c}").alias(c) for c in ITEM_VALUES]
    )
    new_rows = _new_rows(spark, inserts, catalog, [F.col("ins_s"), F.col("ins_pos"), F.col("new_name")])
    return _write_catalog(spark, kept.unionByName(new_rows), "supplier_catalog_full_sync", path)


# ------------------------------------------------------------------ export

EXPORT_FIELDS = [
    ("StockItemName", "stock_item_name", "string"),
    ("SupplierID", "supplier_id", "int"),
    ("UnitPackageID", "unit_package_id", "int"),
    ("OuterPackageID", "outer_package_id", "int"),
    ("QuantityPerOuter", "quantity_per_outer", "int"),
    ("TypicalWeightPerUnit", "typical_weight_per_unit", "decimal(18,3)"),
    ("LeadTimeDays", "lead_time_days", "int"),
    ("IsChillerStock", "is_chiller_stock", "int"),
    ("TaxRate", "tax_rate", "decimal(18,3)"),
    ("UnitPrice", "unit_price", "decimal(18,2)"),
]

EXPORT_COLUMNS = (
    "stock_item_name string, supplier_id int, unit_package_id int, outer_package_id int, quantity_per_outer int, "
    "typical_weight_per_unit decimal(18,3), lead_time_days int, is_chiller_stock boolean, tax_rate decimal(18,3), "
    "unit_price decimal(18,2)"
)


def item_catalog_xml_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalog as XML documents under root StockItems, and read the files back typed."""
    path = out_dir or job_folder(spark, "item_catalog_xml_export")
    items = read_table(spark, data_dir, "stock_items")
    item = F.struct(*[F.col(col).cast(t).alias(tag) for tag, col, t in EXPORT_FIELDS]).alias("StockItem")
    write_xml_documents(items.select(item), path, "StockItems", "StockItemsXML")
    schema = "StockItem struct<" + ", ".join(f"{tag}: {t}" for tag, _, t in EXPORT_FIELDS) + ">"
    back = read_xml_rows(spark, path, "StockItemsXML", schema)
    out = back.select(*[F.col(f"StockItem.{tag}").alias(col) for tag, col, _ in EXPORT_FIELDS])
    return conform(out.withColumn("is_chiller_stock", F.col("is_chiller_stock") == 1), EXPORT_COLUMNS)
