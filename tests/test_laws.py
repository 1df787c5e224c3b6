"""Laws that tie jobs to each other: equal results by different routes, conservation, idempotence."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyspark.operators.layout import write_interleaved
from tallyspark.plans import catalog, customers, indicators, layout, routines, windows


def test_running_totals_agree_at_month_grain(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    theta = {(r.year, r.month): r.ytd_total for r in windows.join_theta_running_total(spark, d).collect()}
    sub = {(r.year, r.month): r.ytd_total for r in windows.subquery_running_total(spark, d).collect()}
    lines = windows.win_running_total_ytd(spark, d)
    per_month = {
        (r.month_start.year, r.month_start.month): r.t
        for r in lines.groupBy("month_start").agg(F.max("ytd_total").alias("t"), F.min("ytd_total").alias("u")).collect()
    }
    distinct = lines.groupBy("month_start").agg(F.countDistinct("ytd_total").alias("n")).where("n > 1").count()
    assert theta == sub == per_month
    assert distinct == 0


def test_procedure_equals_function_per_customer(spark, data_root):
    d = os.path.join(data_root, "odd")
    totals = {r.customer_id: r.total_amount for r in routines.fn_customer_total(spark, d).collect()}
    for cid in list(totals)[:5] + [-1]:
        row = routines.proc_customer_total(spark, d, customer_id=cid).collect()
        assert len(row) == 1
        got = row[0].total_amount
        assert (got is None and totals.get(cid) is None) or got == totals[cid]


def test_range_layouts_conserve_rows(spark, data_root):
    d = os.path.join(data_root, "odd")
    n = spark.read.parquet(os.path.join(d, "sales_orders.parquet")).count()
    for job in (layout.partition_stats, layout.partition_merge_range, layout.partition_split_range):
        assert job(spark, d).agg(F.sum("row_count")).first()[0] == n


def test_full_sync_is_idempotent(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    first = catalog.supplier_catalog_full_sync(spark, d)
    again_dir = tmp_path / "tables"
    again_dir.mkdir()
    shutil.copy(os.path.join(d, "item_feeds.parquet"), again_dir / "item_feeds.parquet")
    first.coalesce(1).write.parquet(str(tmp_path / "catalog"))
    part = next(p for p in os.listdir(tmp_path / "catalog") if p.endswith(".parquet"))
    shutil.copy(tmp_path / "catalog" / part, again_dir / "stock_items.parquet")
    second = catalog.supplier_catalog_full_sync(spark, str(again_dir))
    assert sorted(second.collect()) == sorted(first.collect())


def test_item_name_matching_several_items_fails(spark, data_root, tmp_path):
    import duckdb
    import pytest

    src = os.path.join(data_root, "sf0.001")
    for name in ("sales_orders", "order_lines", "trade_customers"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    # A made-up catalog row repeating item 148's name in upper case under a new id.
    duckdb.connect().execute(
        f"COPY (SELECT * FROM read_parquet('{src}/stock_items.parquet') UNION ALL "
        f"SELECT * REPLACE (stock_item_id + 100000 AS stock_item_id, upper(stock_item_name) AS stock_item_name) "
        f"FROM read_parquet('{src}/stock_items.parquet') WHERE stock_item_id = 148) "
        f"TO '{tmp_path / 'stock_items.parquet'}' (FORMAT PARQUET)"
    )
    from tallyspark.plans import relational

    with pytest.raises(ValueError):
        relational.filter_by_variable(spark, str(tmp_path))
    assert relational.filter_by_variable(spark, str(tmp_path), item_name="no such item").count() == 0


def test_synchronized_copy_equals_its_source(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    source = spark.read.parquet(f"{d}/trade_customers.parquet").select("customer_id", "customer_name", "primary_contact_name")
    customers.merge_full_sync(spark, d, out_dir=str(tmp_path / "first")).collect()
    copied = spark.read.parquet(str(tmp_path / "first" / "customers"))
    assert sorted(copied.collect()) == sorted(source.collect())
    again = customers.synchronize_customers(copied, source, str(tmp_path / "second")).collect()
    assert {r.action for r in again} == {"update"}
    assert all((r.old_customer_name, r.old_contact_name) == (r.new_customer_name, r.new_contact_name) for r in again)
    with pytest.raises(ValueError, match="more than once"):
        customers.synchronize_customers(copied, source.union(source.limit(1)), str(tmp_path / "third"))


def test_owed_and_reported_lines_are_all_expected_ones(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    facts = indicators.indicator_facts(spark, d).where("indicator_value is not null").collect()
    owed = indicators.indicator_missing_lines(spark, d).collect()
    key = lambda r: (r.organization_id, r.sheet_code, r.line_code, r.period_end)
    assert len({*map(key, owed)}) == len(owed) and not {*map(key, owed)} & {*map(key, facts)}
    every = indicators.indicator_facts(spark, d).collect()
    lines, periods, reported = {}, {}, {}
    for r in every:
        lines.setdefault(r.sheet_code, set()).add(r.line_code)
        periods.setdefault(r.sheet_code, set()).add(r.period_end)
        reported.setdefault((r.organization_id, r.sheet_code), {}).setdefault(r.period_end, set()).add(r.line_code)
    expected = set()
    for (org, sheet), found in reported.items():
        start = min((p for p, some in found.items() if some == lines[sheet]), default=min(found))
        expected |= {(org, sheet, line, p) for p in periods[sheet] if p >= start for line in lines[sheet]}
    assert expected == {*map(key, owed)} | ({*map(key, facts)} & expected)


def test_industry_totals_add_up(spark, data_root):
    d = os.path.join(data_root, "odd")
    group = ["sheet_code", "line_code", "year", "month"]
    total = indicators.indicator_industry_summary(spark, d).groupBy(*group).agg(F.sum("total_value").cast("decimal(28,2)").alias("v"))
    facts = indicators.indicator_facts(spark, d).where("indicator_value is not null")
    facts = facts.withColumns({"year": F.year("period_end"), "month": F.month("period_end")})
    assert sorted(total.collect()) == sorted(facts.groupBy(*group).agg(F.sum("indicator_value").cast("decimal(28,2)").alias("v")).collect())


def test_directory_is_created_anew(spark, data_root):
    d = os.path.join(data_root, "odd")
    sizes = []
    for _ in range(2):
        rows = indicators.create_directory(spark, d, database="mart_test").collect()
        sizes.append([len(rows), *[spark.table(f"mart_test.{name}").count() for name in (*indicators.LOOKUPS, "organization")]])
    assert sizes[0] == sizes[1]
    organizations = {r.organization_id: r for r in spark.read.parquet(f"{d}/organizations.parquet").collect()}
    for name in indicators.LOOKUPS:
        assert all(r[name] == organizations[r.organization_id][name] for r in rows)
        assert len({r[name] for r in rows}) == len({r[f"{name}_id"] for r in rows}) == len({(r[name], r[f"{name}_id"]) for r in rows})


def test_a_lookup_by_any_column_skips_files(spark, data_root, tmp_path):
    facts = indicators.indicator_facts(spark, os.path.join(data_root, "sf0.01"))
    columns = ["sheet_code", "line_code", "period_end"]
    write_interleaved(facts, columns, str(tmp_path / "facts"), "organization_id", files=64)
    assert spark.read.parquet(str(tmp_path / "facts")).count() == facts.count()
    groups = [pq.ParquetFile(p).metadata.row_group(0) for p in (tmp_path / "facts").glob("*.parquet")]
    at = {groups[0].column(i).path_in_schema: i for i in range(groups[0].num_columns)}
    for name, value in [("sheet_code", "F-M02"), ("line_code", "020"), ("period_end", dt.date(2023, 5, 31))]:
        stats = [g.column(at[name]).statistics for g in groups]
        assert 0 < sum(s.min <= value <= s.max for s in stats) < len(groups) / 2
    # A made-up table in which every row agrees in all three columns still fills many files.
    same = spark.range(10_000).selectExpr("id as organization_id", "'a' as sheet_code", "'b' as line_code", "date'2024-01-31' as period_end")
    write_interleaved(same, columns, str(tmp_path / "same"), "organization_id", files=8)
    sizes = [pq.ParquetFile(p).metadata.num_rows for p in (tmp_path / "same").glob("*.parquet")]
    assert sum(sizes) == 10_000 and max(sizes) < 3_000
