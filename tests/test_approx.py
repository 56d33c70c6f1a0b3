"""Approximate distinct counts stay within 5% of the exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revgrid.operators import revenue as rev
from revgrid.plans import jobs
from revgrid.sources import tables as S


def _close(approx: int, exact: int) -> bool:
    return approx == exact if exact == 0 else abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_skus_per_day(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = {r["date_id"]: (r["lines"], r["distinct_skus"]) for r in jobs.approx_distinct_skus_per_day(spark, d).collect()}
    exact = (
        rev.with_order_day(S.read_sales_lines(spark, d)).where(F.col("date_id").isNotNull())
        .groupBy("date_id").agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("sku_id").alias("skus")).collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        lines, approx = got[r["date_id"]]
        assert lines == r["lines"] and _close(approx, r["skus"])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_revenue_profile(spark, request, folder):
    d = request.getfixturevalue(folder)
    approx = jobs.approx_revenue_profile(spark, d).first()
    exact = jobs.revenue_profile(spark, d).first()
    assert (approx["total_rows"], approx["first_date"], approx["last_date"]) == (exact["total_rows"], exact["first_date"], exact["last_date"])
    assert _close(approx["unique_skus"], exact["unique_skus"]) and _close(approx["unique_dates"], exact["unique_dates"])
