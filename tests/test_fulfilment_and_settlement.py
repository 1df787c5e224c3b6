"""Backorders, reconciliation, price audit, baskets and payment allocation: against SQL, plain Python and their laws."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tallyspark.operators.chains import follow_links
from tallyspark.plans import baskets, catalog, fulfilment, settlement
from tallyspark.sources.tables import SCHEMAS, read_table
from tests.oracle import assert_same_rows, duck

CASES = [
    (fulfilment.backorder_completion, fulfilment.BACKORDER_COMPLETION_SQL),
    (fulfilment.order_billing_reconciliation, fulfilment.ORDER_BILLING_RECONCILIATION_SQL),
    (baskets.items_bought_together, baskets.ITEMS_BOUGHT_TOGETHER_SQL),
    (settlement.payment_allocation, settlement.PAYMENT_ALLOCATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert assert_same_rows(job(spark, data_dir), duck(data_dir), sql) > 0


def test_more_order_lines_make_more_tasks_not_larger_ones(spark, tmp_path):
    n = 1_100_000
    spark.range(n).selectExpr(
        "id as order_line_id", "id as order_id", "7L as stock_item_id", "2 as quantity", "if(id < 2, 1, 0) as picked_quantity"
    ).write.parquet(f"{tmp_path}/order_lines.parquet")
    rows = {"invoices": [(1, 0), (2, 5)], "invoice_lines": [(1, 7, 1)], "stock_item_transactions": [(1, 7, Decimal("-1.000")), (2, 7, Decimal("-0.500"))]}
    columns = {
        "invoices": "invoice_id long, order_id long",
        "invoice_lines": "invoice_id long, stock_item_id long, quantity int",
        "stock_item_transactions": "invoice_id long, stock_item_id long, quantity decimal(18,3)",
    }
    for name, made in rows.items():
        spark.createDataFrame(made, columns[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    got = fulfilment.order_billing_reconciliation(spark, str(tmp_path))
    assert {tuple(r) for r in got.collect()} == {(1, 7, 2, 1, 0, Decimal("0.000")), (5, 7, 2, 0, 0, Decimal("0.500"))}
    assert got.rdd.getNumPartitions() == 3


def test_links_of_every_length_and_circles(spark):
    chain = [(i, i + 1) for i in range(1, 38)]  # ends at 38, which has no link
    fan = [(100 + i, 30) for i in range(20)]
    circle = [(200, 201), (201, 202), (202, 200), (203, 200), (204, 204)]
    ends = {r.id: (r.last, r.steps) for r in follow_links(spark.createDataFrame(chain + fan + circle, "id long, next long")).collect()}
    assert ends == (
        {i: (38, 38 - i) for i in range(1, 38)}
        | {100 + i: (38, 9) for i in range(20)}
        | {i: (None, None) for i in (200, 201, 202, 203, 204)}
    )


def test_no_links(spark):
    assert follow_links(spark.createDataFrame([], "id long, next long")).collect() == []


def _transactions(spark, folder, rows):
    """Made-up transactions (id, customer, day, amount) as a table in ``folder``."""
    columns = "customer_transaction_id long, customer_id long, transaction_date date, transaction_amount decimal(18,2)"
    made = [(i, c, dt.date(2024, 1, d), Decimal(a)) for i, c, d, a in rows]
    spark.createDataFrame(made, columns).write.parquet(f"{folder}/customer_transactions.parquet")
    return str(folder)


def test_payments_settle_the_oldest_charges_first(spark, tmp_path):
    rows = [
        (1, 7, 2, "100.00"), (2, 7, 1, "50.00"), (3, 7, 3, "-120.00"), (4, 7, 9, "-0.01"),
        (5, 8, 1, "-5.00"), (6, 8, 2, "3.00"), (7, 8, 3, "0.00"), (8, 9, 1, "4.00"),
    ]
    d = _transactions(spark, tmp_path, rows)
    want = {
        (7, 2, 3, Decimal("50.00")), (7, 1, 3, Decimal("70.00")), (7, 1, 4, Decimal("0.01")), (7, 1, None, Decimal("29.99")),
        (8, 6, 5, Decimal("3.00")), (8, None, 5, Decimal("2.00")), (9, 8, None, Decimal("4.00")),
    }
    for part_rows in (1, 2, 100_000):
        got = [tuple(r) for r in settlement.payment_allocation(spark, d, part_rows).collect()]
        assert len(got) == len(want) and set(got) == want


def test_allocation_conserves_amounts_however_it_is_cut(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    rows = settlement.payment_allocation(spark, d, part_rows=3).collect()
    assert Counter(rows) == Counter(settlement.payment_allocation(spark, d).collect())
    settled = defaultdict(Decimal)
    for r in rows:
        for i in {r.charge_transaction_id, r.credit_transaction_id} - {None}:
            settled[i] += r.amount
    amounts = read_table(spark, d, "customer_transactions").where("transaction_amount <> 0").collect()
    assert settled == {r.customer_transaction_id: abs(r.transaction_amount) for r in amounts}
    unpaid = {r.customer_id for r in rows if r.credit_transaction_id is None}
    assert not unpaid & {r.customer_id for r in rows if r.charge_transaction_id is None}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_price_in_force_matches_a_search_line_by_line(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    accepted = {r.feed_id for r in catalog.xml_validate(spark, d).collect() if r.status == "accepted"}
    items = {(r.feed_id, r.position): r for r in catalog.xml_nodes(spark, d).collect() if r.feed_id in accepted}
    history = defaultdict(list)
    for r in catalog.join_collated(spark, d).collect():
        item = items.get((r.feed_id, r.position))
        if item and item.unit_price is not None:
            history[r.stock_item_id].append((item.received_at, item.feed_id, item.unit_price))
    day = {r.order_id: r.order_date for r in read_table(spark, d, "sales_orders").collect()}
    want = {}
    for line in read_table(spark, d, "order_lines").collect():
        start = day.get(line.order_id) and dt.datetime.combine(day[line.order_id], dt.time())
        _, feed, price = max((p for p in history[line.stock_item_id] if start and p[0] < start), default=(None, None, None))
        gap = None if price is None or line.unit_price is None else line.unit_price - price
        want[line.order_line_id] = (line.unit_price, price, feed, gap)
    rows = fulfilment.order_price_audit(spark, d).collect()
    assert len(rows) == len(want) and {r[0]: tuple(r[1:]) for r in rows} == want
    assert any(r.price_in_force is not None for r in rows)


def test_price_audit_sorts_out_copies_and_order_days_once(spark, data_root):
    df = fulfilment.order_price_audit(spark, os.path.join(data_root, "sf0.001"))
    assert not [f for f in df.inputFiles() if "/order_lines.parquet" in f or "/sales_orders.parquet" in f]


def test_price_audit_keeps_lines_without_order_item_or_price(spark, data_root, tmp_path):
    for name in ("item_feeds", "stock_items", "sales_orders"):
        read_table(spark, os.path.join(data_root, "sf0.001"), name).write.parquet(f"{tmp_path}/{name}.parquet")
    known = read_table(spark, str(tmp_path), "sales_orders").first().order_id
    made = [(1, None, 1, 5), (2, -1, 1, 5), (3, known, None, 5), (4, known, -1, None), (4, known, -1, None), (None, None, None, None)]
    lines = spark.createDataFrame(made, "order_line_id long, order_id long, stock_item_id long, unit_price int")
    lines.withColumn("unit_price", lines.unit_price.cast("decimal(18,2)")).write.parquet(f"{tmp_path}/order_lines.parquet")
    rows = fulfilment.order_price_audit(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in rows} == {(i, p, None, None, None) for i, p in [(1, 5), (2, 5), (3, 5), (4, None), (None, None)]}
    assert len(rows) == 5


def test_empty_tables_give_no_rows(spark, tmp_path):
    for name in ("sales_orders", "order_lines", "invoices", "invoice_lines", "stock_item_transactions", "customer_transactions"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    for job, _ in CASES:
        assert job(spark, str(tmp_path)).collect() == []
