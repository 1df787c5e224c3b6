"""Small hand-built cases for the reusable operators and functions: NULLs, ties, case, empty input.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyspark.functions import text
from tallyspark.functions.semistructured import json_doc, json_scalar, xml_attr, xml_is_document, xml_text
from tallyspark.operators.changes import delete_first_n, empty_copy, insert_by_columns, merge_sync, update_with_output
from tallyspark.operators.layout import partition_number
from tallyspark.operators.ordering import latest_per_key, neighbours, ntile_from_position, top_n_per_group, with_position
from tallyspark.operators.quality import column_violations, duplicate_keys, orphan_keys
from tallyspark.plans.routines import SplitText, split_tokens


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


def test_between_parens(spark):
    assert _one(spark, text.between_parens, "Brightwell Toys (Lakeview, OR)") == "Lakeview, OR"
    assert _one(spark, text.between_parens, "No branch") == "No branch"
    assert _one(spark, text.between_parens, "a (x) b (y)") == "x) b (y"
    assert _one(spark, text.between_parens, ") backwards (") == ") backwards ("


def test_quote_name(spark):
    assert _one(spark, text.quote_name, "a]b") == "[a]]b]"
    assert _one(spark, text.quote_name, "x" * 129) is None
    assert _one(spark, text.quote_name, "x" * 128) == "[" + "x" * 128 + "]"


def test_name_key_ignores_case_and_trailing_blanks_not_accents(spark):
    assert _one(spark, text.name_key, "MUG  ") == "mug"
    assert _one(spark, text.name_key, " Mug") == " mug"
    assert _one(spark, text.name_key, "Crème") != "creme"


def test_json_scalar(spark):
    # Made-up custom fields documents.
    for raw, path, want in [
        ('{"C": "Japan", "Tags": ["Retro", "Vintage"]}', "$.C", "Japan"),
        ('{"C": "Japan", "Tags": ["Retro", "Vintage"]}', "$.Tags[1]", "Vintage"),
        ('{"C": "Japan", "Tags": ["Retro"]}', "$.Tags[1]", None),
        ('{"C": {"x": 1}}', "$.C", None),
        ('{"Tags": []}', "$.Tags", None),
        ('{"N": 5}', "$.N", "5"),
        ("not json", "$.C", None),
    ]:
        assert _one(spark, lambda c, p=path: json_scalar(json_doc(c), p), raw) == want


def test_xml_checks(spark):
    # Made-up request bodies, some deliberately broken.
    good = '<RequestMessage><Sales.Customers CustomerID="7" BeginDate=""/></RequestMessage>'
    assert _one(spark, lambda c: xml_is_document(c, "RequestMessage"), good)
    for bad in [good + "<x/>", "<RequestMessage><a></RequestMessage>", "<R & />", None, "<Other/>"]:
        assert not _one(spark, lambda c: xml_is_document(c, "RequestMessage"), bad)
    el = "/RequestMessage/Sales.Customers"
    assert _one(spark, lambda c: xml_attr(c, el, "CustomerID"), good) == "7"
    assert _one(spark, lambda c: xml_attr(c, el, "BeginDate"), good) == ""
    assert _one(spark, lambda c: xml_attr(c, el, "EndDate"), good) is None
    items = "<StockItems><Item><TaxRate></TaxRate></Item><Item><TaxRate>15.000</TaxRate></Item></StockItems>"
    assert _one(spark, lambda c: xml_text(c, "/StockItems/Item/TaxRate"), items) is None
    assert _one(spark, lambda c: xml_text(c, "/StockItems/Item[2]/TaxRate"), items) == "15.000"


def test_split_tokens_both_ways(spark):
    cases = [
        ("11,22,33,44", [("11", 1), ("22", 2), ("33", 3), ("44", 4)]),
        ("a,", [("a", 1)]),
        ("a,,b", [("a", 1), ("", 2), ("b", 3)]),
        (",", [("", 1)]),
        (" a , b ", [(" a ", 1), (" b ", 2)]),
        ("", []),
        ("   ", []),
        (None, []),
    ]
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(cases)], "i int, t string")
    got = df.select("i", F.posexplode(split_tokens(F.col("t"), ",")).alias("p", "part")).collect()
    by_case = {}
    for r in got:
        by_case.setdefault(r.i, []).append((r.part, r.p + 1))
    for i, (_, want) in enumerate(cases):
        assert sorted(by_case.get(i, []), key=lambda x: x[1]) == want
        assert list(SplitText().eval(cases[i][0], ",")) == want


def test_partition_number(spark):
    bounds = [dt.date(2016, 1, 1)]

    def f(c):
        return partition_number(c, bounds)

    assert _one(spark, f, dt.date(2015, 12, 31), "date") == 1
    assert _one(spark, f, dt.date(2016, 1, 1), "date") == 2
    assert _one(spark, f, None, "date") == 1


def test_running_total_includes_peers(spark):
    rows = [(dt.date(2015, 1, 10), 10), (dt.date(2015, 1, 20), 20), (dt.date(2015, 2, 5), 5), (dt.date(2016, 1, 7), 7)]
    df = spark.createDataFrame(rows, "d date, v int")
    w = Window.partitionBy(F.year("d")).orderBy(F.month("d"))
    got = [r.t for r in df.select(F.sum("v").over(w).alias("t"), "d").orderBy("d").collect()]
    assert got == [30, 30, 35, 7]


def test_top_n_with_ties(spark):
    df = spark.createDataFrame([(1, 9), (1, 9), (1, 8), (2, 9), (2, 8), (2, 8)], "k int, v int")
    got = top_n_per_group(df, ["k"], [F.col("v").desc()], 2, "r", ties=True)
    counts = {r.k: r.n for r in got.groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {1: 2, 2: 3}


def test_latest_per_key_skips_nothing_and_breaks_ties(spark):
    rows = [("a", 1, 10, "x"), ("a", 1, 11, "y"), ("a", 0, 99, "z"), ("b", None, 1, "w")]
    df = spark.createDataFrame(rows, "k string, d int, id int, p string")
    got = {r.k: r.p for r in latest_per_key(df, ["k"], ["d", "id"], ["p"]).collect()}
    assert got == {"a": "y", "b": "w"}


def test_global_positions_and_neighbours(spark):
    df = spark.createDataFrame([(i, f"n{i:02d}") for i in range(23)], "id int, name string").repartition(5)
    for bound in (0, 1000):
        numbered = with_position(df, [F.col("name")], "pos", single_task_rows=bound)
        assert sorted((r.pos, r.id) for r in numbered.collect()) == [(i + 1, i) for i in range(23)]
        nb = neighbours(numbered, "pos", "id", 1, "next_id", 0)
        got = {r.id: r.next_id for r in nb.collect()}
        assert got[0] == 1 and got[22] == 0
        tiles = numbered.withColumn("g", ntile_from_position(F.col("pos"), F.lit(23), 5))
        sizes = sorted(r.n for r in tiles.groupBy("g").agg(F.count(F.lit(1)).alias("n")).collect())
        assert sizes == [4, 4, 5, 5, 5]


def test_table_changes(spark):
    customers = spark.createDataFrame([(i, f"c{i}", None) for i in range(1, 8)], "id bigint, name string, phone string")
    target = empty_copy(customers, ["id", "name", "phone"])
    five = customers.where(F.col("id") <= 5).select("id", "name")
    inserted = insert_by_columns(target, five)
    assert inserted.count() == 5 and inserted.where(F.col("phone").isNotNull()).count() == 0
    remaining = delete_first_n(inserted, "id", 1)
    assert sorted(r.id for r in remaining.collect()) == [2, 3, 4, 5]
    nxt, changes = update_with_output(remaining, "id", F.col("id") == 5, {"name": F.lit("renamed")})
    assert [(r.id, r.old_name, r.new_name) for r in changes.collect()] == [(5, "c5", "renamed")]
    assert {r.id: r.name for r in nxt.collect()}[5] == "renamed"


def test_merge_sync_equals_source(spark):
    target = spark.createDataFrame([(5, "e"), (6, "f"), (7, "g"), (None, "n")], "id int, name string")
    source = spark.createDataFrame([(2, "b"), (3, "c"), (4, "d"), (5, "E")], "id int, name string")
    assert sorted(merge_sync(target, source, ["id"]).collect()) == sorted(source.collect())
    kept = sorted((r.id or -1, r.name) for r in merge_sync(target, source, ["id"], delete_missing=False).collect())
    assert kept == [(-1, "n"), (2, "b"), (3, "c"), (4, "d"), (5, "E"), (6, "f"), (7, "g")]


def test_quality_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "x" * 30), (2, None)], "k int, s string")
    assert sorted((r.key_value, r.occurrences) for r in duplicate_keys(df, "k").collect() if r.key_value) == [("1", 2)]
    assert any(r.key_value is None for r in duplicate_keys(df, "k").collect())
    v = {(r.column_name, r.rule): r.violations for r in column_violations(df, [("s", "not_null"), ("s", "max_length_20")]).collect()}
    assert v == {("s", "not_null"): 1, ("s", "max_length_20"): 1}
    parent = spark.createDataFrame([(1,)], "k int")
    assert [(r.missing_value, r.child_rows) for r in orphan_keys(df, "k", parent, "k").collect()] == [(2, 1)]


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "k int, v decimal(18,2)")
    assert latest_per_key(empty, ["k"], ["v"], []).count() == 0
    assert top_n_per_group(empty, ["k"], [F.col("v")], 3).count() == 0
    assert with_position(empty, [F.col("k")], "p", single_task_rows=0).count() == 0
    row = empty.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("m")).first()
    assert (row.n, row.m) == (0, None)
    assert Decimal("1.50") == Decimal("1.5")


def test_rank_desc_equals_rank_with_ties_and_nulls(spark):
    from tallyspark.operators.ordering import rank_desc

    rows = [(1, 5), (1, 5), (1, 3), (1, None), (2, 7), (2, 9), (2, 9), (2, 1)]
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id int, g int, v int")
    want = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())))
    got = rank_desc(df, ["g"], "v", "r")
    assert sorted((r.id, r.r) for r in got.collect()) == sorted((r.id, r.r) for r in want.collect())


def test_request_order_counts_by_month_buckets(spark):
    from tallyspark.streaming.report_service import count_orders, daily_orders, monthly_orders

    # Made-up orders of two customers around month and year boundaries.
    days = [dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 2, 29),
            dt.date(2024, 3, 15), dt.date(2024, 3, 15), dt.date(2024, 6, 30), dt.date(2025, 1, 1)]
    orders = spark.createDataFrame([(1, d) for d in days] + [(2, dt.date(2024, 1, 10))], "customer_id bigint, order_date date")
    ranges = {
        "same_day": (1, dt.date(2024, 3, 15), dt.date(2024, 3, 15)),
        "same_month": (1, dt.date(2024, 1, 1), dt.date(2024, 1, 30)),
        "month_edges": (1, dt.date(2024, 1, 31), dt.date(2024, 2, 1)),
        "year_boundary": (1, dt.date(2023, 12, 31), dt.date(2024, 1, 1)),
        "long_span": (1, dt.date(2023, 1, 1), dt.date(2025, 12, 31)),
        "middle_only": (1, dt.date(2024, 1, 2), dt.date(2024, 6, 29)),
        "empty": (1, dt.date(2024, 4, 1), dt.date(2024, 5, 31)),
        "other_customer": (2, dt.date(2024, 1, 1), dt.date(2024, 12, 31)),
    }
    reqs = spark.createDataFrame(
        [(k, c, b, e) for k, (c, b, e) in ranges.items()], "message_id string, customer_id bigint, begin_date date, end_date date"
    )
    daily = daily_orders(orders)
    got = {r.message_id: r.order_count for r in count_orders(reqs, daily, monthly_orders(daily)).collect()}
    rows = [(1, d) for d in days] + [(2, dt.date(2024, 1, 10))]
    for key, (c, b, e) in ranges.items():
        want = sum(1 for cid, d in rows if cid == c and b <= d <= e)
        assert got.get(key, 0) == want, key
