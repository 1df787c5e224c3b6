"""Customer changes, purchasing reports, stored copies, integrity checks and range layout against DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tallyspark.operators.layout import partition_of
from tallyspark.plans import bulk, customers, integrity, layout, purchasing
from tests.oracle import assert_same_rows, duck

CASES = [
    (customers.insert_select, customers.INSERT_SELECT_SQL),
    (customers.delete_top_n, customers.DELETE_TOP_N_SQL),
    (customers.update_with_output, customers.UPDATE_WITH_OUTPUT_SQL),
    (customers.merge_full_sync, customers.MERGE_FULL_SYNC_SQL),
    (purchasing.purchase_air_deliveries, purchasing.PURCHASE_AIR_DELIVERIES_SQL),
    (purchasing.suppliers_without_orders, purchasing.SUPPLIERS_WITHOUT_ORDERS_SQL),
    (bulk.orders_as_table, bulk.ORDERS_AS_TABLE_SQL),
    (integrity.check_primary_key, integrity.CHECK_PRIMARY_KEY_SQL),
    (integrity.check_columns, integrity.CHECK_COLUMNS_SQL),
    (integrity.check_foreign_key, integrity.CHECK_FOREIGN_KEY_SQL),
    (layout.orders_range_partition, layout.ORDERS_RANGE_PARTITION_SQL),
    (layout.partition_stats, layout.PARTITION_STATS_SQL),
    (layout.partition_merge_range, layout.PARTITION_MERGE_RANGE_SQL),
    (layout.partition_split_range, layout.PARTITION_SPLIT_RANGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_check_columns_reports_every_rule(spark, data_root):
    rows = integrity.check_columns(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len(rows) == 22


def test_partition_of_boundaries():
    bounds = [dt.date(2016, 1, 1)]
    assert partition_of(dt.date(2015, 12, 31), bounds) == 1
    assert partition_of(dt.date(2016, 1, 1), bounds) == 2


def test_range_read_prunes_partitions(spark, data_root, tmp_path):
    df = layout.orders_range_partition(spark, os.path.join(data_root, "sf0.001"), out_dir=str(tmp_path / "orders"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(partition_no" in plan
    assert "partition_no#" in plan and ">= 3" in plan and "<= 3" in plan


def test_delete_more_than_all_rows_leaves_none(spark, data_root):
    out = customers.delete_top_n(spark, os.path.join(data_root, "odd"), n=10**9)
    assert out.count() == 0
