"""Relational and aggregate jobs against DuckDB SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from tallyspark.plans import aggregates as agg
from tallyspark.plans import relational as rel
from tests.oracle import assert_same_rows, duck

CASES = [
    (agg.monthly_sales, agg.MONTHLY_SALES_SQL),
    (agg.monthly_sales_having, agg.MONTHLY_SALES_HAVING_SQL),
    (agg.slow_moving_items, agg.SLOW_MOVING_ITEMS_SQL),
    (agg.slow_moving_items_by_txn, agg.SLOW_MOVING_ITEMS_BY_TXN_SQL),
    (agg.agg_count_by_key, agg.AGG_COUNT_BY_KEY_SQL),
    (agg.agg_global, agg.AGG_GLOBAL_SQL),
    (agg.agg_string_concat, agg.AGG_STRING_CONCAT_SQL),
    (agg.monthly_zero_fill, agg.MONTHLY_ZERO_FILL_SQL),
    (agg.monthly_sales_mart, agg.MONTHLY_SALES_MART_SQL),
    (rel.filter_like, rel.FILTER_LIKE_SQL),
    (rel.filter_compound, rel.FILTER_COMPOUND_SQL),
    (rel.filter_in_flag, rel.FILTER_IN_FLAG_SQL),
    (rel.filter_date_range, rel.FILTER_DATE_RANGE_SQL),
    (rel.filter_by_variable, rel.FILTER_BY_VARIABLE_SQL),
    (rel.project_case_bucket, rel.PROJECT_CASE_BUCKET_SQL),
    (rel.select_distinct, rel.SELECT_DISTINCT_SQL),
    (rel.join_inner_chain, rel.JOIN_INNER_CHAIN_SQL),
    (rel.join_left_lookup, rel.JOIN_LEFT_LOOKUP_SQL),
    (rel.join_anti, rel.JOIN_ANTI_SQL),
    (rel.join_anti_aggregate, rel.JOIN_ANTI_AGGREGATE_SQL),
    (rel.join_topk_star, rel.JOIN_TOPK_STAR_SQL),
    (rel.join_residual_predicate, rel.JOIN_RESIDUAL_PREDICATE_SQL),
    (rel.join_lateral_topn, rel.JOIN_LATERAL_TOPN_SQL),
    (rel.subquery_scalar_min, rel.SUBQUERY_SCALAR_MIN_SQL),
    (rel.cte_top1_join, rel.CTE_TOP1_JOIN_SQL),
    (rel.subquery_in_topk, rel.SUBQUERY_IN_TOPK_SQL),
    (rel.subquery_correlated_lookup, rel.SUBQUERY_CORRELATED_LOOKUP_SQL),
    (rel.subquery_correlated_threshold, rel.SUBQUERY_CORRELATED_THRESHOLD_SQL),
    (rel.large_invoice_report, rel.LARGE_INVOICE_REPORT_SQL),
    (rel.customer_item_report, rel.CUSTOMER_ITEM_REPORT_SQL),
    (rel.win_latest_per_key, rel.WIN_LATEST_PER_KEY_SQL),
    (rel.win_latest_with_total, rel.WIN_LATEST_WITH_TOTAL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
