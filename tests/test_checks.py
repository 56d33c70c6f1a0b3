"""Verdicts of the checks on edge cases, and reports agreeing with single checks."""

from __future__ import annotations

import datetime as dt

from revgrid.functions.dates import DateWindow
from revgrid.operators import checks as C
from revgrid.plans import jobs

REV = "sku_id bigint, date_id date, price double, sales bigint, revenue double"
PRODUCT = "sku_id bigint, sku_description string, price double"
SALES = "sku_id bigint, order_id string, sales bigint, orderdate_utc string"
D = dt.date(2025, 1, 1)


def test_empty_tables_are_errors_with_zero_counts(spark):
    assert tuple(C.check_product_skus(spark.createDataFrame([], PRODUCT)).first())[:2] == (0, "ERROR")
    assert C.check_product_prices(spark.createDataFrame([], PRODUCT)).first()["status"] == "ERROR"
    r = C.check_sales_fields(spark.createDataFrame([], SALES)).first()
    assert (r["missing_sku"], r["status"]) == (0, "ERROR")
    r = C.check_revenue_fields(spark.createDataFrame([], REV)).first()
    assert (r["neg_sales"], r["status"]) == (0, "ERROR")
    assert C.check_revenue_bounds(spark.createDataFrame([], REV), DateWindow("2025-01-01", "2025-02-01")).first()["status"] == "OK"


def test_price_rules(spark):
    df = spark.createDataFrame([(1, "a", 0.0), (2, "b", float("nan")), (3, "c", 5.0)], PRODUCT)
    r = C.check_product_prices(df).first()
    assert (r["invalid_price_count"], r["min_price"], r["max_price"], r["status"]) == (1, 0.0, 5.0, "ERROR")


def test_high_volume_boundary(spark):
    ok = C.check_high_volume(spark.createDataFrame([(1, D, 1.0, 10_000, 10_000.0)], REV)).first()
    assert (ok["high_volume_count"], ok["max_sales_volume"], ok["status"]) == (0, None, "OK")
    warn = C.check_high_volume(spark.createDataFrame([(1, D, 1.0, 10_001, 10_001.0)], REV)).first()
    assert (warn["high_volume_count"], warn["max_sales_volume"], warn["status"]) == (1, 10_001, "WARNING")


def test_freshness_fractional_age(spark):
    as_of = dt.datetime(2025, 4, 8, 12, 0)

    def verdict(day):
        rows = [(1, "O", 1, day)] if day else []
        r = C.check_freshness(spark.createDataFrame(rows, SALES), as_of).first()
        return r["days_old"], r["freshness"], r["status"]

    assert verdict("2025-04-01T12:00:00Z") == (7, "ageing", "WARNING")  # the day began 7.5 days before
    assert verdict("2025-04-02") == (6, "recent", "OK")
    assert verdict("2025-03-10") == (29, "ageing", "WARNING")
    assert verdict("2025-03-09") == (30, "stale", "WARNING")  # 30.5 days: shows 30, yet stale
    assert verdict("2025-04-20") == (-11, "recent", "OK")
    assert verdict(None) == (None, "stale", "WARNING")


def test_freshness_seven_and_a_half_days_is_ageing(spark):
    r = C.check_freshness(spark.createDataFrame([(1, "O", 1, "2025-04-01")], SALES), dt.datetime(2025, 4, 8, 12)).first()
    assert (r["days_old"], r["freshness"]) == (7, "ageing")


def test_zero_revenue_days_are_not_anomalies(spark):
    df = spark.createDataFrame([(1, D, 1.0, 0, 0.0), (1, dt.date(2025, 1, 2), 1.0, 0, 0.0)], REV)
    r = C.check_revenue_anomalies(df).first()
    assert (r["anomaly_count"], r["status"]) == (0, "OK")


def test_table_volumes_and_gaps(spark):
    feb = spark.createDataFrame([(dt.date(2025, 2, 1) + dt.timedelta(days=i),) for i in range(28)], "date_id date")
    r = C.check_table_volumes({"calendar": feb}).first()
    assert (r["row_count"], r["status"]) == (28, "WARNING")
    gaps = spark.createDataFrame([(dt.date(2025, 1, d),) for d in (1, 2, 5, 5, 6, 9)], "date_id date")
    assert C.check_calendar_gaps(gaps).first()["gap_count"] == 2
    assert C.check_duplicate_dates(gaps).first()["duplicate_date_count"] == 1


def test_window_requests(spark):
    cal = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2025, 1, 1),)], "date_id date")
    # Made-up requests covering each rejection reason.
    req = spark.createDataFrame(
        [(1, "2025-01-01", "2025-01-02"), (2, None, "2025-01-02"), (3, "2025/01/01", "2025-01-02"),
         (4, "2025-01-01", "2025-13-01"), (5, "2025-01-02", "2025-01-01"), (6, "2026-01-01", "2026-02-01"), (7, " 2025-01-01", "2025-01-02")],
        "request_id bigint, start_date string, end_date_excl string",
    )
    got = {r["request_id"]: (r["reason"], r["calendar_days"]) for r in C.check_windows(req, cal).collect()}
    assert got == {1: (None, 2), 2: ("unset", None), 3: ("bad_start", None), 4: ("bad_end", None),
                   5: ("empty_range", 0), 6: ("no_calendar_days", 0), 7: ("bad_start", None)}


def test_quality_report_repeats_single_checks(spark, sf001):
    report = jobs.quality_report(spark, sf001)
    rows = {(r["check_name"], r["table_name"], r["metric"]): r for r in report.collect()}
    assert len(rows) == report.count()
    single = jobs.check_sales_fields(spark, sf001).first()
    for m in ("missing_sku", "missing_date", "invalid_sales", "unparseable_date"):
        assert rows[("check_sales_fields", "sku_sales", m)]["value"] == single[m]
    vol = {r["table_name"]: r["row_count"] for r in jobs.check_table_volumes(spark, sf001).collect()}
    for t, n in vol.items():
        assert rows[("check_table_volumes", t, "row_count")]["value"] == n
    fresh = jobs.check_freshness(spark, sf001).first()
    assert rows[("check_freshness", "sku_sales", "latest_sales_date")]["value_date"] == fresh["latest_sales_date"]
    assert rows[("check_freshness", "sku_sales", "freshness")]["value_text"] == fresh["freshness"]
    assert {r["checked_at"] for r in rows.values()} == {dt.datetime(2025, 4, 8, 12, 0)}


def test_smoke_report(spark, sf001):
    report = jobs.smoke_report(spark, sf001)
    rows = {(r["check_name"], r["metric"]): r for r in report.collect()}
    comp = jobs.check_completeness(spark, sf001).first()
    assert rows[("check_completeness", "expected_rows")]["value"] == comp["expected_rows"]
    assert rows[("check_window_requests", "calendar_days")]["value"] == 31
    assert rows[("check_window_requests", "calendar_days")]["table_name"] == "calendar"
    assert {r["section"] for r in rows.values()} == {"smoke"}


def test_volume_minimums_and_null_key_groups(spark):
    one = spark.createDataFrame([(1, D, 1.0, 1, 1.0)], REV)
    r = C.check_table_volumes({"published_revenue": one, "product": spark.createDataFrame([(1, "a", 1.0)], PRODUCT)}).collect()
    assert [(x["table_name"], x["status"]) for x in r] == [("published_revenue", "OK"), ("product", "WARNING")]
    products = spark.createDataFrame([(None, "a", 1.0), (None, "b", 2.0), (3, "c", 1.0), (3, "c", 1.0), (4, "d", 1.0)], PRODUCT)
    assert C.check_duplicate_skus(products).first()["duplicate_sku_count"] == 2
    assert C.check_product_skus(products).first()["missing_sku_count"] == 2
