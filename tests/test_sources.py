"""Catalog tables, staging, whole-file reads and identity inserts.

The documents and rows written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.operators.changes import insert_with_identity
from tallyspark.plans.replies import store_replies
from tallyspark.sources.catalog import create_table, create_table_as, read_whole_files, staged


def test_create_table_then_append(spark, tmp_path):
    name = create_table(spark, "orders_copy", "order_id bigint, note string", str(tmp_path / "t"), database="trade_copy")
    assert spark.table(name).count() == 0
    spark.createDataFrame([(1, "a")], "order_id bigint, note string").write.insertInto(name)
    assert spark.table(name).collect()[0].order_id == 1
    again = create_table(spark, "orders_copy", "order_id bigint, note string", str(tmp_path / "t2"), database="trade_copy")
    assert spark.table(again).count() == 0


def test_create_table_as(spark, tmp_path):
    df = spark.range(5).withColumn("twice", F.col("id") * 2)
    for run in ("first", "second"):
        table = create_table_as(df, "twice_table", str(tmp_path / run), database="trade_copy")
        assert table.dtypes == df.dtypes and table.count() == 5


def test_staged_view_is_dropped(spark):
    df = spark.range(3)
    with staged(df, "staged_rows") as t:
        assert t.count() == 3 and spark.catalog.tableExists("staged_rows")
    assert not spark.catalog.tableExists("staged_rows")
    with pytest.raises(ZeroDivisionError), staged(df, "staged_rows"):
        1 / 0
    assert not spark.catalog.tableExists("staged_rows") and not df.is_cached


def test_whole_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("first line\nsecond line\n", encoding="utf-8")
    (tmp_path / "b.txt").write_text("Crème brûlée", encoding="utf-8")
    (tmp_path / "c d.txt").write_bytes(b" \r\nold\rmac\n\n")
    (tmp_path / "empty.txt").write_text("")
    rows = {r.path.rsplit("/", 1)[1]: r.text for r in read_whole_files(spark, str(tmp_path)).collect()}
    rows["c d.txt"] = rows.pop("c%20d.txt", None) or rows.get("c d.txt")
    assert rows == {"a.txt": "first line\nsecond line\n", "b.txt": "Crème brûlée", "c d.txt": " \r\nold\rmac\n\n", "empty.txt": ""}


def test_insert_with_identity_continues_ids(spark):
    target = spark.createDataFrame([(7, "x"), (3, "y")], "id bigint, v string")
    rows = spark.createDataFrame([("c",), ("a",), ("b",)], "v string")
    got = insert_with_identity(target, rows, "id", [F.col("v")])
    assert sorted((r.v, r.id) for r in got.collect()) == [("a", 8), ("b", 9), ("c", 10)]
    empty = spark.createDataFrame([], "id bigint, v string")
    assert sorted(r.id for r in insert_with_identity(empty, rows, "id", [F.col("v")]).collect()) == [1, 2, 3]


def test_replies_are_appended_once_in_order(spark, tmp_path):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    queue = [("d", late, "4"), ("a", early, "1"), ("c", late, "3"), ("c", late, "3"), ("b", None, "0")]
    queue = spark.createDataFrame(queue, "reply_id string, received_at timestamp_ntz, xml_data string").repartition(3)
    stored = spark.createDataFrame([(6, "a", "kept")], "report_id bigint, reply_id string, xml_data string")
    first = store_replies(stored, queue, str(tmp_path / "first"))
    want = [(6, "a", "kept"), (7, "b", "0"), (8, "c", "3"), (9, "d", "4")]
    assert sorted(tuple(r) for r in first.collect()) == want
    assert sorted(tuple(r) for r in store_replies(first, queue, str(tmp_path / "second")).collect()) == want


def test_numbering_uses_no_single_task_window(spark):
    rows = spark.range(100).withColumnRenamed("id", "v")
    numbered = insert_with_identity(spark.createDataFrame([], "id bigint, v bigint"), rows, "id", [F.col("v")])
    assert "Window" not in numbered._jdf.queryExecution().executedPlan().toString()
