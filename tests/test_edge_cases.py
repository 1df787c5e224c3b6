"""Awkward input that ordinary tables seldom hold; all values are made up for these tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.semistructured import json_doc, json_text_array
from tallyspark.functions.text import contains_ci, fold_case, name_key, starts_with_ci
from tallyspark.plans import scalars
from tallyspark.sources.delimited import export_delimited, import_delimited
from tallyspark.streaming.report_service import report_request_service


INVALID_JSON = ['{"Tags":["a"]} more', "{'Tags':['a']}", '{"Tags":["a"', '{"Tags":["a"]}{}', '{"Tags":["a"]},"x":2', '{"Tags":["a"]},{}', ""]


@pytest.mark.parametrize("text", INVALID_JSON)
def test_invalid_json_is_null(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(
        json_doc(F.col("t")).isNull().alias("doc"), json_text_array(F.col("t"), "Tags").isNull().alias("tags")
    )
    assert tuple(row.first()) == (True, True)


def test_jobs_refuse_invalid_json(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    good = '{"CountryOfManufacture":"X","Tags":["Vintage"],"Events":[{"Event":"Ready"}]}'
    texts = F.array(*[F.lit(t.replace('["a"]', '["Vintage"]').replace("{", '{"Events":[{}],', 1)) for t in INVALID_JSON], F.lit(good))
    for name, key, column in [("stock_items", "stock_item_id", "custom_fields"), ("invoices", "invoice_id", "returned_delivery_data")]:
        rows = spark.read.parquet(f"{source}/{name}.parquet").where(F.col(key).between(1, len(INVALID_JSON) + 1))
        rows.withColumn(column, F.element_at(texts, F.col(key).cast("int"))).write.parquet(str(tmp_path / f"{name}.parquet"))
    last = {len(INVALID_JSON) + 1}
    assert {r.stock_item_id for r in scalars.json_value(spark, str(tmp_path)).where("first_tag is not null").collect()} == last
    for job in (scalars.json_array_explode, scalars.json_tags_joined):
        assert {r.stock_item_id for r in job(spark, str(tmp_path)).collect()} == last
    assert {r.invoice_id for r in scalars.delivery_events_explode(spark, str(tmp_path)).collect()} == last


def test_names_fold_case_as_unicode_does(spark):
    names = ["Straße ", "STRASSE", "ΟΔΟΣ", "οδοσ", "οδος", "Crème", "creme", None]
    rows = spark.createDataFrame([(n,) for n in names], "n string").select("n", name_key(F.col("n")).alias("k")).collect()
    assert [r.k for r in rows] == [None if n is None else n.rstrip().casefold() for n in names]


def test_every_character_that_folds_further_than_lower_case_is_folded(spark):
    further = [c for c in map(chr, range(0xFFFF)) if c.lower() == c != c.casefold()]
    texts = [*further, *[f"Aé{c}Z{c}" for c in further], "".join(further), "É", "plain TEXT", " ", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", fold_case(F.col("t")).alias("k")).collect()
    assert [r.k for r in rows] == [None if t is None else t.casefold() for t in texts]


def test_folding_case_needs_no_regular_expression(spark):
    df = spark.createDataFrame([("Mug",)], "t string").where(contains_ci(F.col("t"), "mug") | starts_with_ci(F.col("t"), "retro"))
    assert "rlike" not in df._jdf.queryExecution().optimizedPlan().toString().lower()


@pytest.mark.parametrize("sep", [",", "@@#@@"])
def test_delimited_values_come_back(spark, tmp_path, sep):
    values = ["a@", "a@@", "#@@b", "", None, ' "q", ', "two\nlines", sep]
    df = spark.createDataFrame(list(enumerate(values)), "id int, v string")
    export_delimited(df, str(tmp_path / "out"), sep)
    back = import_delimited(spark, str(tmp_path / "out"), "id int, v string", sep)
    assert {r.id: r.v for r in back.collect()} == dict(enumerate(values))


def test_report_service_reads_a_folder_of_parts(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    for name in ("trade_customers", "sales_orders", "report_requests"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    columns = ["message_id", "customer_id", "order_count"]
    from_file = report_request_service(spark, source).select(columns).collect()
    from_folder = report_request_service(spark, str(tmp_path)).select(columns).collect()
    assert len(from_file) > 0 and sorted(from_file) == sorted(from_folder)
