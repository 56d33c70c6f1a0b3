"""Writes: replace, constrained writes, versioned publishing, clustered layout
and the resumable backfill."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revgrid.functions.dates import DateWindow
from revgrid.operators import checks as C
from revgrid.operators import revenue as rev
from revgrid.plans import backfill, jobs
from revgrid.sources import tables as S

REV = "sku_id bigint, date_id date, price double, sales bigint, revenue double"
D = dt.date(2025, 1, 1)


def test_backfill_resumes(spark, sf001, scratch):
    product, sales, cal = S.read_table(spark, sf001, S.PRODUCT), S.read_sales(spark, sf001), S.read_table(spark, sf001, S.CALENDAR)
    span = DateWindow("2024-11-01", "2025-02-01")
    job = backfill.MonthlyBackfill(spark, f"{scratch}/bf")
    part = job.run(product, sales, cal, span, stop_after=1)
    assert part.select("month_start").distinct().count() == 1
    full = job.run(product, sales, cal, span)
    again = backfill.MonthlyBackfill(spark, f"{scratch}/bf").run(product, sales, cal, span)
    want = rev.build_daily_revenue(product, sales, cal, span).withColumn("month_start", F.trunc("date_id", "month"))
    assert sorted(map(repr, full.collect())) == sorted(map(repr, want.select(*full.columns).collect()))
    assert again.count() == full.count()


def test_check_build_on_a_build(spark, sf001):
    product, cal = S.read_table(spark, sf001, S.PRODUCT), S.read_table(spark, sf001, S.CALENDAR)
    w = DateWindow("2025-01-01", "2025-02-01")
    built = rev.build_daily_revenue(product, S.read_sales(spark, sf001), cal, w)
    assert C.check_build(built, product, cal, w).first()["status"] == "OK"


def test_rebuild_replaces_stale_months(spark, sf001, scratch):
    from revgrid.operators.lateness import windows_needing_rebuild

    lines = S.read_sales_lines(spark, sf001)
    product, cal = S.read_table(spark, sf001, S.PRODUCT), S.read_table(spark, sf001, S.CALENDAR)
    span = DateWindow("2024-12-01", "2025-02-01")
    # Build from lines loaded by each month's build time only, as a scheduled run would have.
    early = lines.where(F.col("loaded_at") < F.lit(dt.datetime(2025, 1, 2)))
    job = backfill.MonthlyBackfill(spark, f"{scratch}/bf")
    job.run(product, early, cal, span)
    stale = [r["month_start"] for r in windows_needing_rebuild(lines, span).collect()]
    assert stale
    out = job.rebuild(product, S.read_sales(spark, sf001), cal, stale)
    want = rev.build_daily_revenue(product, S.read_sales(spark, sf001), cal, span).withColumn("month_start", F.trunc("date_id", "month"))
    rebuilt = out.where(F.col("month_start").isin(stale))
    assert sorted(map(repr, rebuilt.collect())) == sorted(map(repr, want.where(F.col("month_start").isin(stale)).select(*out.columns).collect()))


def _write_inputs(spark, folder, product_rows, sales_rows, days):
    spark.createDataFrame(product_rows, "sku_id bigint, sku_description string, price double").write.mode("overwrite").parquet(S.table_path(folder, "product"))
    spark.createDataFrame(sales_rows, S.SALES_LINE_SCHEMA).write.mode("overwrite").parquet(S.table_path(folder, "sku_sales"))
    spark.createDataFrame([(d,) for d in days], "date_id date").write.mode("overwrite").parquet(S.table_path(folder, "calendar"))
    return {n: S.table_path(folder, n) for n in ("product", "sku_sales", "calendar")}


def test_prerequisite_verdicts(spark, scratch):
    sources = _write_inputs(spark, scratch, [], [], [D])
    build = C.check_prerequisites(spark, sources, "build").first()
    assert (build["missing_table"], build["empty_table"], build["status"]) == (None, "product", "ERROR")
    missing = dict(sources, published_revenue=f"{scratch}/nowhere.parquet")
    audit = C.check_prerequisites(spark, missing, "audit").first()
    assert (audit["missing_table"], audit["empty_table"], audit["status"]) == ("published_revenue", None, "CRITICAL")


def test_schema_check_reports_wrong_types(spark, scratch):
    rows = spark.createDataFrame([(7, "hook", "0.75")], "sku_id int, sku_description string, price string")
    rows.write.parquet(S.table_path(scratch, "product"))
    found = {(r["column"], r["rule"]): r["failure_count"] for r in jobs.validate_product_schema(spark, scratch).collect()}
    assert found["price", "type"] == 1
    assert found["sku_id", "type"] == 0
