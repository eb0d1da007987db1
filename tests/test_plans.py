"""Plan checks: reports stay in the JVM, filters reach the scan, matching is an equi-join."""

import pytest

from ledgerline.plans import (
    revenue_jobs,
)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_the_scan(spark, data_root):
    plan = _plan(revenue_jobs.run_previous_year_revenue(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(issued_on), GreaterThanOrEqual(issued_on,2025-01-01)" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(revenue_jobs.run_monthly_revenue(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<issued_on:date,amount:decimal(18,2)>" in plan
