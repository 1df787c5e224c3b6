"""Physical plan properties that matter at scale, checked on the small tables."""

from __future__ import annotations

import inspect
import os

import pytest

from tallyspark.plans import (
    catalog,
    indicators,
    relational,
    routines,
    windows,
)

# Jobs that evaluate Python: the XML well-formedness check and the table function.
PYTHON_JOBS = {
    "feeds_once",
    "xml_nodes",
    "xml_value",
    "xml_query",
    "xml_validate",
    "join_collated",
    "item_feed_upsert",
    "supplier_catalog_full_sync",
    "date_parse",
    "report_request_status",
    "report_request_enqueue",
    "udtf_split_string",
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", [windows.win_topn_with_ties, windows.customer_top_payments, routines.tvf_packed_invoices, relational.join_lateral_topn]
)
def test_top_n_limits_rows_before_the_shuffle(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job", [relational.win_latest_per_key, relational.win_latest_with_total, indicators.indicator_load])
def test_latest_per_key_aggregates_partially(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    if job is indicators.indicator_load:
        plan = _plan(indicators.indicator_facts(spark, os.path.join(data_root, "sf0.001")))
    assert "partial_max" in plan


def test_date_filters_reach_the_scan(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in _plan(relational.filter_date_range(spark, d))
    assert "GreaterThanOrEqual(invoice_date,2023-01-01)" in _plan(windows.win_running_total_ytd(spark, d))


def test_projection_is_pruned(spark, data_root):
    plan = _plan(relational.filter_in_flag(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<invoice_id:bigint,customer_id:bigint,delivery_method:string,invoice_date:date" in plan
    assert "returned_delivery_data" not in plan


def test_distributed_numbering_has_no_single_partition_window(spark, data_root):
    df = windows.sort_multi_key(spark, os.path.join(data_root, "sf0.001"), single_task_rows=0)
    plan = _plan(df)
    # Numbered from the checkpointed sort, not by a global row_number window.
    assert "Scan ExistingRDD" in plan
    assert "row_number()" not in plan


def test_customer_item_report_reads_order_lines_once(spark, data_root):
    df = relational.customer_item_report(spark, os.path.join(data_root, "sf0.01"))
    df.collect()
    final = _plan(df).split("Initial Plan")[0]
    assert "ReusedExchange" in final
    assert final.count("FileScan parquet [order_line_id") == 1


def test_lead_lag_joins_each_neighbour_once(spark, data_root):
    plan = windows.win_lead_lag(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 3
