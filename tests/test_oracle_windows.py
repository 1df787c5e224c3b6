"""Window, ranking and ordering jobs against DuckDB SQL, on both numbering paths."""

from __future__ import annotations

import functools
import os

import pytest

from tallyspark.plans import windows as win
from tests.oracle import assert_same_rows, duck

CASES = [
    (win.join_theta_running_total, win.RUNNING_TOTAL_SQL),
    (win.subquery_running_total, win.RUNNING_TOTAL_SQL),
    (win.win_running_total_ytd, win.WIN_RUNNING_TOTAL_YTD_SQL),
    (win.win_partition_total, win.WIN_PARTITION_TOTAL_SQL),
    (win.win_same_month_cumulative, win.WIN_SAME_MONTH_CUMULATIVE_SQL),
    (win.win_running_total_all, win.WIN_RUNNING_TOTAL_ALL_SQL),
    (win.win_rank_over_aggregate, win.WIN_RANK_OVER_AGGREGATE_SQL),
    (win.win_topn_per_group, win.WIN_TOPN_PER_GROUP_SQL),
    (win.win_topn_with_ties, win.WIN_TOPN_WITH_TIES_SQL),
    (win.customer_top_payments, win.CUSTOMER_TOP_PAYMENTS_SQL),
    (win.win_row_number_by_initial, win.WIN_ROW_NUMBER_BY_INITIAL_SQL),
    (win.win_count_over, win.WIN_COUNT_OVER_SQL),
    (win.win_lead_lag, win.WIN_LEAD_LAG_SQL),
    (win.win_ntile, win.WIN_NTILE_SQL),
    (win.sort_multi_key, win.SORT_MULTI_KEY_SQL),
    (win.top_k, win.TOP_K_SQL),
    (win.paginate, win.PAGINATE_SQL),
]

# The same jobs forced onto the distributed numbering path.
DISTRIBUTED = [
    (functools.partial(win.win_row_number_by_initial, single_task_rows=0), win.WIN_ROW_NUMBER_BY_INITIAL_SQL),
    (functools.partial(win.win_lead_lag, single_task_rows=0), win.WIN_LEAD_LAG_SQL),
    (functools.partial(win.win_ntile, single_task_rows=0), win.WIN_NTILE_SQL),
    (functools.partial(win.sort_multi_key, single_task_rows=0), win.SORT_MULTI_KEY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("job,sql", DISTRIBUTED, ids=[c[0].func.__name__ for c in DISTRIBUTED])
def test_distributed_numbering_matches_sql(spark, data_root, job, sql):
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        data_dir = os.path.join(data_root, "sf0.01")
        assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_sort_multi_key_returns_rows_in_order(spark, data_root):
    rows = win.sort_multi_key(spark, os.path.join(data_root, "odd"), single_task_rows=0).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
