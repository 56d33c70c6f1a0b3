"""Plan properties of the jobs: no Python evaluation anywhere, pruned scans,
and pre-aggregation before shuffles of order lines."""

from __future__ import annotations

import pytest

from revgrid.plans import jobs

READ_ONLY_JOBS = [
    "build_daily_revenue", "sku_window_totals", "daily_units", "sales_in_window", "sales_order_day",
    "revenue_rebuild_diff", "late_sales_lines", "windows_needing_rebuild", "approx_distinct_skus_per_day",
    "validate_sales_rows", "validate_product_rows", "validate_revenue_rows", "validate_feed_rows",
    "orphan_sales_lines", "revenue_rows_without_product", "revenue_rows_without_calendar_day",
    "check_sales_fields", "check_orphan_sales", "check_revenue_skus", "check_revenue_dates",
    "check_revenue_anomalies", "check_completeness", "check_build", "top_skus_by_revenue",
    "revenue_preview", "anomalous_days", "expected_rows", "check_window_requests", "revenue_for_requests",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in plan, f"{name} evaluates Python: {marker}"


def test_order_line_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.check_orphan_sales(spark, sf001))
    assert "ReadSchema: struct<sku_id:bigint>" in plan
    plan = _plan(jobs.late_sales_lines(spark, sf001))
    assert "ReadSchema: struct<sales:bigint,orderdate_utc:string,loaded_at:timestamp>" in plan


def test_orphan_count_aggregates_before_the_join(spark, sf001):
    plan = _plan(jobs.check_orphan_sales(spark, sf001))
    join_at = min(plan.find("Join"), plan.find("BroadcastHashJoin") if "BroadcastHashJoin" in plan else len(plan))
    assert "partial_count" in plan[join_at:], "order lines should be counted per SKU below the join"


def test_order_lines_are_summed_before_the_first_shuffle(spark, sf001):
    plan = _plan(jobs.daily_units(spark, sf001))
    # The plan prints top-down: the map-side partial sum sits below (after) the exchange.
    exchange = plan.find("Exchange hashpartitioning(sku_id")
    assert exchange >= 0 and plan.find("partial_sum(sales", exchange) > exchange
