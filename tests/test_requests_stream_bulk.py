"""Report requests, the report stream and the bulk load against plain-Python recomputations."""

from __future__ import annotations

import datetime as dt
import os
import re
import shutil
import xml.etree.ElementTree as ET

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyspark.plans import bulk, requests
from tallyspark.sources.delimited import export_delimited, import_delimited
from tallyspark.streaming.report_service import run_report_service

FOLDERS = ["sf0.001", "odd"]
FORMATS = [(r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{8}", "%Y%m%d"), (r"\d{4}\.\d{2}\.\d{2}", "%Y.%m.%d")]


def _date(text):
    if text is None:
        return None
    for pattern, fmt in FORMATS:
        if re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


def _expected(data_dir):
    msgs = pd.read_parquet(os.path.join(data_dir, "report_requests.parquet")).drop_duplicates("message_id")
    known = set(pd.read_parquet(os.path.join(data_dir, "trade_customers.parquet")).customer_id)
    out = {}
    for m in msgs.itertuples():
        if m.message_type != requests.REQUEST_TYPE:
            out[m.message_id] = ("ignored", None, None)
            continue
        el = None
        try:
            root = ET.fromstring(m.body) if m.body is not None else None
            if root is not None and root.tag == "RequestMessage":
                el = root.find("Sales.Customers")
        except ET.ParseError:
            el = None
        cid = el.get("CustomerID") if el is not None else None
        if el is None or cid is None or not re.fullmatch(r"-?\d+", cid):
            out[m.message_id] = ("rejected", "malformed", None)
            continue
        b, e = _date(el.get("BeginDate")), _date(el.get("EndDate"))
        if b is None or e is None:
            out[m.message_id] = ("rejected", "bad_date", None)
        elif b > e:
            out[m.message_id] = ("rejected", "begin_after_end", None)
        elif int(cid) not in known:
            out[m.message_id] = ("rejected", "unknown_customer", None)
        else:
            out[m.message_id] = ("answered", None, (int(cid), b, e))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_status_matches_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = {k: v[:2] for k, v in _expected(data_dir).items()}
    got = {r.message_id: (r.status, r.reason) for r in requests.report_request_status(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_enqueue_publishes_parsed_known_requests(spark, data_root, folder, tmp_path):
    data_dir = os.path.join(data_root, folder)
    answered = {k: v[2] for k, v in _expected(data_dir).items() if v[0] == "answered"}
    got = requests.report_request_enqueue(spark, data_dir, out_dir=str(tmp_path / "inbox")).collect()
    by_id = {r.message_id: r for r in got}
    # Every answerable request is published; a request with begin after end is published too.
    assert set(answered) <= set(by_id)
    for mid, (cid, b, e) in answered.items():
        el = ET.fromstring(by_id[mid].body).find("Sales.Customers")
        assert (int(el.get("CustomerID")), el.get("BeginDate"), el.get("EndDate")) == (cid, b.isoformat(), e.isoformat())


def _order_counts(data_dir, answered):
    orders = pd.read_parquet(os.path.join(data_dir, "sales_orders.parquet"))
    out = {}
    for mid, (cid, b, e) in answered.items():
        sel = orders[(orders.customer_id == cid) & (orders.order_date >= b) & (orders.order_date <= e)]
        out[mid] = len(sel)
    return out


def test_stream_restart_neither_loses_nor_repeats(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    msgs = pq.read_table(os.path.join(data_dir, "report_requests.parquet"))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    half = msgs.num_rows // 2
    pq.write_table(msgs.slice(0, half), inbox / "part-1.parquet")
    customers = spark.read.parquet(os.path.join(data_dir, "trade_customers.parquet"))
    orders = spark.read.parquet(os.path.join(data_dir, "sales_orders.parquet"))
    out = str(tmp_path / "service")
    run_report_service(spark, str(inbox), customers, orders, out, files_per_batch=1)
    # The second file repeats some messages of the first, as a redelivery would.
    pq.write_table(pa.concat_tables([msgs.slice(half), msgs.slice(0, 20)]), inbox / "part-2.parquet")
    replies = run_report_service(spark, str(inbox), customers, orders, out, files_per_batch=1).collect()
    answered = {k: v[2] for k, v in _expected(data_dir).items() if v[0] == "answered"}
    ids = [r.message_id for r in replies]
    assert len(ids) == len(set(ids))
    assert set(ids) == set(answered)
    counts = _order_counts(data_dir, answered)
    assert {r.message_id: r.order_count for r in replies} == counts
    assert len({r.report_id for r in replies}) == len(replies)
    for r in replies:
        el = ET.fromstring(r.reply)
        assert el.tag == "Report" and int(el[0].get("Count")) == r.order_count


@pytest.mark.parametrize("sep", [",", "@@#@@"])
def test_bulk_load_round_trip(spark, data_root, sep):
    data_dir = os.path.join(data_root, "odd")
    got = bulk.order_bulk_load(spark, data_dir, sep=sep)
    want = spark.read.parquet(os.path.join(data_dir, "sales_orders.parquet"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_delimited_keeps_awkward_values(spark, tmp_path):
    # Made-up rows with separators, quotes, line breaks, blanks, NULL against empty text.
    rows = [
        (1, "a,b", "", None, dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
        (2, 'q"uo\nte', "Crème", None, None),
        (3, "x@@#@@y", "\\N", "z", dt.datetime(2020, 1, 1)),
        (4, " ", '""', "null", None),
    ]
    schema = "id bigint, s string, e string, n string, t timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    for sep in [",", "@@#@@"]:
        path = str(tmp_path / f"x{len(sep)}")
        export_delimited(df, path, sep=sep)
        assert sorted(import_delimited(spark, path, schema, sep=sep).collect()) == sorted(df.collect())


def test_replayed_batch_is_stored_once(spark, data_root, tmp_path):
    from tallyspark.streaming.report_service import answer_batch, daily_orders, monthly_orders, stored_rejects, stored_replies

    data_dir = os.path.join(data_root, "odd")
    batch = spark.read.parquet(os.path.join(data_dir, "report_requests.parquet")).dropDuplicates(["message_id"])
    customers = spark.read.parquet(os.path.join(data_dir, "trade_customers.parquet"))
    daily = daily_orders(spark.read.parquet(os.path.join(data_dir, "sales_orders.parquet")))
    monthly = monthly_orders(daily)
    out = str(tmp_path / "service")
    answer_batch(batch, 0, customers, daily, monthly, out)
    first = sorted(stored_replies(spark, out).collect())
    answer_batch(batch, 0, customers, daily, monthly, out)
    assert sorted(stored_replies(spark, out).collect()) == first
    # What an attempt wrote before it failed is never read, and a later batch goes on with the next id.
    rejected = sorted(stored_rejects(spark, out).collect())
    for table in ("checked", "replies"):
        shutil.copytree(tmp_path / "service" / table / "batch_id=0", tmp_path / "service" / table / "batch_id=1")
    assert len(rejected) > 0 and sorted(stored_rejects(spark, out).collect()) == rejected
    again = batch.withColumn("message_id", F.concat(F.lit("again-"), "message_id")).union(batch)
    answer_batch(again, 1, customers, daily, monthly, out)
    replies = stored_replies(spark, out).collect()
    assert sorted(r.report_id for r in replies) == list(range(1, 2 * len(first) + 1))
    assert {r.message_id for r in replies} == {m for r in first for m in (r.message_id, f"again-{r.message_id}")}
    assert len(stored_rejects(spark, out).collect()) == 2 * len(rejected)


def test_stream_keeps_no_state(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    customers = spark.read.parquet(os.path.join(data_dir, "trade_customers.parquet"))
    orders = spark.read.parquet(os.path.join(data_dir, "sales_orders.parquet"))
    run_report_service(spark, data_dir, customers, orders, str(tmp_path / "svc"), file_filter="report_requests.parquet")
    assert not (tmp_path / "svc" / "checkpoint" / "state").exists()


@pytest.mark.parametrize("folder", FOLDERS)
def test_date_parse_matches_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    msgs = pd.read_parquet(os.path.join(data_dir, "report_requests.parquet")).drop_duplicates("message_id")
    want = {}
    for m in msgs.itertuples():
        if m.message_type != requests.REQUEST_TYPE or m.body is None:
            continue
        try:
            root = ET.fromstring(m.body)
        except ET.ParseError:
            continue
        el = root.find("Sales.Customers") if root.tag == "RequestMessage" else None
        if el is None:
            continue
        b, e = el.get("BeginDate"), el.get("EndDate")
        want[m.message_id] = (b, _date(b), e, _date(e))
    got = {r.message_id: (r.begin_text, r.begin_date, r.end_text, r.end_date) for r in requests.date_parse(spark, data_dir).collect()}
    assert got == want


def test_stream_with_bounded_redelivery_state(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    customers = spark.read.parquet(os.path.join(data_dir, "trade_customers.parquet"))
    orders = spark.read.parquet(os.path.join(data_dir, "sales_orders.parquet"))
    replies = run_report_service(
        spark, data_dir, customers, orders, str(tmp_path / "svc"), file_filter="report_requests.parquet",
        redelivery_horizon="3650 days",
    ).collect()
    answered = {k for k, v in _expected(data_dir).items() if v[0] == "answered"}
    assert sorted(r.message_id for r in replies) == sorted(answered)


def test_enqueued_inbox_feeds_the_report_service(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    inbox = str(tmp_path / "inbox")
    published = requests.report_request_enqueue(spark, data_dir, out_dir=inbox).collect()
    customers = spark.read.parquet(os.path.join(data_dir, "trade_customers.parquet"))
    orders = spark.read.parquet(os.path.join(data_dir, "sales_orders.parquet"))
    replies = run_report_service(spark, inbox, customers, orders, str(tmp_path / "svc")).collect()
    # Every published request with begin <= end is answered; the others are rejected as begin_after_end.
    want = {r.message_id: (r.customer_id, r.begin_date, r.end_date) for r in published if r.begin_date <= r.end_date}
    assert {r.message_id for r in replies} == set(want)
    assert {r.message_id: r.order_count for r in replies} == _order_counts(data_dir, want)
