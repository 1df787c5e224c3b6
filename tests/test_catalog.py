"""Supplier feeds and catalog changes against plain-Python recomputations.

The recomputations parse each feed with the standard library and apply catalog
changes one item at a time, in the documented order, on the driver: slow but
obviously right, on the small tables only.
"""

from __future__ import annotations

import os
import re
import xml.etree.ElementTree as ET
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from tallyspark.plans import catalog

FOLDERS = ["sf0.001", "odd"]
VALUE_PATHS = {
    "supplier_id": ("SupplierID", "int"),
    "unit_package_id": ("Package/UnitPackageID", "int"),
    "outer_package_id": ("Package/OuterPackageID", "int"),
    "quantity_per_outer": ("Package/QuantityPerOuter", "int"),
    "typical_weight_per_unit": ("Package/TypicalWeightPerUnit", "0.001"),
    "lead_time_days": ("LeadTimeDays", "int"),
    "is_chiller_stock": ("IsChillerStock", "bit"),
    "tax_rate": ("TaxRate", "0.001"),
    "unit_price": ("UnitPrice", "0.01"),
}


def _typed(text, kind):
    if text is None or text.strip() == "":
        return None
    t = text.strip()
    if kind == "bit":
        return {"1": True, "0": False}.get(t)
    if kind == "int":
        return int(t) if re.fullmatch(r"[+-]?\d+", t) and abs(int(t)) < 2**31 else None
    try:
        return Decimal(t).quantize(Decimal(kind), rounding=ROUND_HALF_UP)
    except ArithmeticError:
        return None


def _feeds(data_dir):
    df = pd.read_parquet(os.path.join(data_dir, "item_feeds.parquet")).drop_duplicates("feed_id")
    out = []
    for row in df.itertuples():
        try:
            root = ET.fromstring(row.xml_text)
            ok = root.tag == "StockItems"
        except ET.ParseError:
            root, ok = None, False
        out.append((row, root if ok else None))
    return out


def _items(root):
    items = []
    for pos, item in enumerate(root.findall("Item"), 1):
        vals = {}
        for col, (path, kind) in VALUE_PATHS.items():
            node = item.find(path)
            vals[col] = _typed(node.text if node is not None else None, kind)
        items.append((pos, item.get("Name"), vals))
    return items


def _key(name):
    return name.rstrip(" ").lower() if name is not None else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_xml_nodes_matches_python_parse(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = set()
    for row, root in _feeds(data_dir):
        if root is None:
            continue
        for pos, name, vals in _items(root):
            want.add((row.feed_id, pos, name, *vals.values()))
    got = {
        (r.feed_id, r.position, r.item_name, *[r[c] for c in VALUE_PATHS])
        for r in catalog.xml_nodes(spark, data_dir).collect()
    }
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_xml_value_and_query_match_python_parse(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want_value, want_query = {}, {}
    for row, root in _feeds(data_dir):
        if root is None:
            continue
        firsts = {}
        for col, (path, kind) in VALUE_PATHS.items():
            node = root.find(f"Item/{path}")
            kind = "0.01" if col in ("quantity_per_outer", "typical_weight_per_unit", "tax_rate") else kind
            firsts[col] = _typed(node.text if node is not None else None, kind)
        want_value[row.feed_id] = firsts
        ids = "".join(f"<SupplierID>{(n.text or '')}</SupplierID>" for n in root.findall("Item/SupplierID"))
        chill = any((n.text or "") == "1" for n in root.findall("Item/IsChillerStock"))
        want_query[row.feed_id] = (ids, chill)
    got_value = {r.feed_id: {c: r[c] for c in VALUE_PATHS} for r in catalog.xml_value(spark, data_dir).collect()}
    assert got_value == want_value
    got_query = {r.feed_id: (r.supplier_ids_xml, r.has_chiller) for r in catalog.xml_query(spark, data_dir).collect()}
    assert got_query == want_query


def _catalog(data_dir):
    return pd.read_parquet(os.path.join(data_dir, "stock_items.parquet")).to_dict("records")


def _normalise(rows, original_max):
    """Rows keyed by name; ids of rows inserted by the job are checked, then dropped."""
    out = {}
    for r in rows:
        r = dict(r)
        if r["stock_item_id"] > original_max:
            r["stock_item_id"] = "new"
        out[r["stock_item_name"]] = tuple(
            None if (v is None or (isinstance(v, float) and pd.isna(v))) else v
            for k, v in sorted(r.items())
            if k in (*VALUE_PATHS, "stock_item_id", "last_edited_by", "brand")
        )
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_item_feed_upsert_matches_sequential_apply(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = _catalog(data_dir)
    original_max = max(r["stock_item_id"] for r in rows)
    applied = []
    for row, root in _feeds(data_dir):
        if root is None:
            continue
        items = _items(root)
        keys = [_key(n) for _, n, _ in items]
        if len(keys) != len(set(keys)):
            continue
        applied += [(row.received_at, row.feed_id, pos, name, vals) for pos, name, vals in items]
    next_id = original_max
    for _, _, _, name, vals in sorted(applied, key=lambda a: a[:3]):
        hits = [r for r in rows if _key(r["stock_item_name"]) == _key(name)]
        for r in hits:
            r.update(vals, last_edited_by=1)
        if not hits:
            next_id += 1
            new = {c: None for c in rows[0]}
            new.update(vals, stock_item_id=next_id, stock_item_name=name, last_edited_by=1)
            rows.append(new)
    got = [r.asDict() for r in catalog.item_feed_upsert(spark, data_dir).collect()]
    assert len(got) == len(rows)
    assert _normalise(got, original_max) == _normalise(rows, original_max)


@pytest.mark.parametrize("folder", FOLDERS)
def test_full_sync_matches_sequential_apply(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = _catalog(data_dir)
    original_max = max(r["stock_item_id"] for r in rows)
    latest = {}
    for row, root in _feeds(data_dir):
        if root is None or row.feed_kind != "full":
            continue
        best = latest.get(row.supplier_id)
        if best is None or (row.received_at, row.feed_id) > (best[0].received_at, best[0].feed_id):
            latest[row.supplier_id] = (row, root)
    next_id = original_max
    for supplier in sorted(latest):
        _, root = latest[supplier]
        by_key = {}
        for pos, name, vals in _items(root):
            by_key[_key(name)] = (pos, name, vals)
        matched = set()
        for r in rows:
            k = _key(r["stock_item_name"])
            if k in by_key:
                r.update(by_key[k][2], last_edited_by=1)
                matched.add(k)
        for k, (pos, name, vals) in sorted(by_key.items(), key=lambda kv: kv[1][0]):
            if k not in matched:
                next_id += 1
                new = {c: None for c in rows[0]}
                new.update(vals, stock_item_id=next_id, stock_item_name=name, last_edited_by=1)
                rows.append(new)
        rows = [r for r in rows if not (r["supplier_id"] == supplier and _key(r["stock_item_name"]) not in by_key)]
    got = [r.asDict() for r in catalog.supplier_catalog_full_sync(spark, data_dir).collect()]
    assert len(got) == len(rows)
    assert _normalise(got, original_max) == _normalise(rows, original_max)


@pytest.mark.parametrize("folder", FOLDERS)
def test_xml_export_round_trip(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    back = catalog.item_catalog_xml_export(spark, data_dir)
    cols = back.columns
    want = spark.read.parquet(os.path.join(data_dir, "stock_items.parquet")).select(*cols)
    assert sorted(back.collect()) == sorted(want.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_xml_validate_matches_python_parse(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = {}
    for row, root in _feeds(data_dir):
        if root is None:
            want[row.feed_id] = ("rejected", "malformed")
            continue
        keys = [_key(n) for _, n, _ in _items(root)]
        want[row.feed_id] = ("rejected", "duplicate_item") if len(keys) != len(set(keys)) else ("accepted", None)
    got = {r.feed_id: (r.status, r.reason) for r in catalog.xml_validate(spark, data_dir).collect()}
    assert got == want


def test_empty_full_feed_empties_the_supplier(spark, data_root, tmp_path):
    import datetime as dt
    import shutil

    source = os.path.join(data_root, "sf0.001")
    folder = tmp_path / "tables"
    folder.mkdir()
    shutil.copy(os.path.join(source, "stock_items.parquet"), folder / "stock_items.parquet")
    catalog_rows = pd.read_parquet(folder / "stock_items.parquet")
    supplier = int(catalog_rows.supplier_id.mode()[0])
    # A made-up full feed listing no item for one supplier.
    feeds = spark.createDataFrame(
        [(1, supplier, "full", dt.datetime(2024, 1, 1), "empty.xml", "<StockItems></StockItems>")],
        "feed_id bigint, supplier_id int, feed_kind string, received_at timestamp_ntz, file_name string, xml_text string",
    )
    feeds.coalesce(1).write.parquet(str(tmp_path / "feeds"))
    part = next(p for p in os.listdir(tmp_path / "feeds") if p.endswith(".parquet"))
    shutil.copy(tmp_path / "feeds" / part, folder / "item_feeds.parquet")
    got = catalog.supplier_catalog_full_sync(spark, str(folder)).collect()
    assert len(got) == int((catalog_rows.supplier_id != supplier).sum())
    assert all(r.supplier_id != supplier for r in got)


def test_full_sync_inserts_no_name_that_another_row_still_holds(spark, tmp_path):
    import datetime as dt

    values = "".join(f"<{tag}>1</{tag}>" for tag in ("LeadTimeDays", "IsChillerStock", "TaxRate", "UnitPrice"))
    listing = f'<StockItems><Item Name="mug"><SupplierID>2</SupplierID>{values}</Item></StockItems>'
    # Made-up feeds: supplier 1 lists nothing, so that its Mug goes; supplier 2 lists a mug, which is then MUG.
    feeds = [
        (1, 1, "full", dt.datetime(2024, 1, 1), "one.xml", "<StockItems></StockItems>"),
        (2, 2, "full", dt.datetime(2024, 1, 1), "two.xml", listing),
    ]
    columns = "feed_id bigint, supplier_id int, feed_kind string, received_at timestamp_ntz, file_name string, xml_text string"
    spark.createDataFrame(feeds, columns).write.parquet(str(tmp_path / "item_feeds.parquet"))
    items = spark.createDataFrame([(1, "Mug", 1), (2, "MUG", 3)], "stock_item_id bigint, stock_item_name string, supplier_id int")
    items.write.parquet(str(tmp_path / "stock_items.parquet"))
    got = catalog.supplier_catalog_full_sync(spark, str(tmp_path)).collect()
    assert [(r.stock_item_id, r.stock_item_name, r.supplier_id) for r in got] == [(2, "MUG", 2)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_join_collated_matches_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    by_key = {}
    for r in _catalog(data_dir):
        by_key.setdefault(_key(r["stock_item_name"]), []).append((r["stock_item_id"], r["stock_item_name"]))
    want = set()
    for row, root in _feeds(data_dir):
        if root is None:
            continue
        for pos, name, _ in _items(root):
            for sid, sname in by_key.get(_key(name), []):
                want.add((row.feed_id, pos, name, sid, sname))
    got = {tuple(r) for r in catalog.join_collated(spark, data_dir).collect()}
    assert got == want


def test_feed_preview_matches_python(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    items = pd.read_parquet(os.path.join(data_dir, "stock_items.parquet"))
    known = {n.rstrip(" ").casefold() for n in items.stock_item_name}
    want = {}
    for feed in pd.read_parquet(os.path.join(data_dir, "item_feeds.parquet")).drop_duplicates("feed_id").itertuples():
        try:
            root = ET.fromstring(feed.xml_text)
        except ET.ParseError:
            continue
        names = [item.get("Name") for item in root.findall("Item")]
        hits = sum(n is not None and n.rstrip(" ").casefold() in known for n in names)
        want[feed.feed_id] = (len(names), hits, len(names) - hits)
    got = {r.feed_id: (r.item_count, r.known_items, r.new_items) for r in catalog.feed_preview(spark, data_dir).collect()}
    assert got == want
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("feed_items")]
