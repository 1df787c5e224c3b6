"""Indicator mart jobs against DuckDB SQL, plus value-parsing cases."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import indicators as ind
from tests.oracle import assert_same_rows, duck

CASES = [
    (ind.indicator_load, ind.INDICATOR_LOAD_SQL),
    (ind.indicator_change_history, ind.INDICATOR_CHANGE_HISTORY_SQL),
    (ind.indicator_cumulative_monthly, ind.INDICATOR_CUMULATIVE_MONTHLY_SQL),
    (ind.indicator_cumulative_quarterly, ind.INDICATOR_CUMULATIVE_QUARTERLY_SQL),
    (ind.indicator_notes_consolidate, ind.INDICATOR_NOTES_CONSOLIDATE_SQL),
    (ind.indicator_point_lookup, ind.INDICATOR_POINT_LOOKUP_SQL),
    (ind.indicator_missing_lines, ind.INDICATOR_MISSING_LINES_SQL),
    (ind.indicator_industry_summary, ind.INDICATOR_INDUSTRY_SUMMARY_SQL),
    (ind.indicator_decline_runs, ind.INDICATOR_DECLINE_RUNS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize(
    "text,value",
    [
        ("12345", Decimal("12345.00")),
        ("  -1 234 567,5 ", Decimal("-1234567.50")),
        ("1 234.25", Decimal("1234.25")),
        ("1234 567", None),
        ("12,345", Decimal("12.35") if False else None),
        ("1.234", None),
        ("abc", None),
        ("", None),
    ],
)
def test_indicator_value(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(ind.indicator_value(F.col("t")).alias("v")).first().v
    assert got == value
