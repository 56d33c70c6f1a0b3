"""The dense revenue build and the order-line operators under it."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revgrid.functions.dates import DateWindow, order_day
from revgrid.operators import revenue as rev
from revgrid.plans import jobs
from tests.oracle import assert_same

JAN = DateWindow("2025-01-01", "2025-02-01")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.build_daily_revenue, rev.BUILD_DAILY_REVENUE_SQL),
        (jobs.daily_units, rev.DAILY_UNITS_SQL),
        (jobs.sales_in_window, rev.SALES_IN_WINDOW_SQL),
        (jobs.sales_order_day, rev.SALES_ORDER_DAY_SQL),
        (jobs.sku_window_totals, rev.SKU_WINDOW_TOTALS_SQL),
    ],
)
def test_matches_reference_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert assert_same(job(spark, d), d, sql) > 0


def test_order_day_rule(spark):
    cases = [
        ("2025-01-01T23:30:00-02:00", dt.date(2025, 1, 2)),
        ("2025-01-01T01:30:00+05:30", dt.date(2024, 12, 31)),
        ("2025-01-01", dt.date(2025, 1, 1)),
        ("2025-01-31 23:59:59.999", dt.date(2025, 1, 31)),
        ("2025-01-31 23:59:59.999999", dt.date(2025, 1, 31)),
        ("2025-01-05T10:00:00Z", dt.date(2025, 1, 5)),
        ("garbage", None),
        ("2025", None),
        ("10:00:00", None),
        ("2025-1-5", None),
        ("31/01/2025", None),
        ("2025-02-30 10:00:00", None),
        (" 2025-01-01", None),
        ("2025-01-01 ", None),
        ("2025-01-01 25:00:00", None),
        ("", None),
        ("NA", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r["d"] for r in df.select(order_day("t").alias("d")).collect()]
    assert got == [d for _, d in cases]


def test_order_day_wall_offsets(spark):
    df = spark.createDataFrame([("2025-01-01T23:30:00-02:00",)], "t string")
    assert df.select(order_day("t", offsets="wall")).first()[0] == dt.date(2025, 1, 1)


def test_order_day_ignores_session_zone(spark):
    df = spark.createDataFrame([("2025-01-01T23:30:00-02:00",), ("2025-01-01 00:10:00",)], "t string")
    before = df.select(order_day("t")).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = df.select(order_day("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def _small(spark):
    product = spark.createDataFrame(
        [(410, "lamp", 12.5), (733, "rug", 80.0), (905, "vase", 7.25)], "sku_id bigint, sku_description string, price double"
    )
    sales = spark.createDataFrame(
        [(733, "A-17", 1, "2025-01-09 08:15:00"), (733, "A-21", 6, "2025-01-09 19:40:00"), (905, "A-21", 4, "2025-01-10")],
        "sku_id bigint, order_id string, sales bigint, orderdate_utc string",
    )
    calendar = spark.createDataFrame([(dt.date(2025, 1, day),) for day in (8, 9, 10)], "date_id date")
    return product, sales, calendar


def test_same_day_sales_are_summed(spark):
    product, sales, calendar = _small(spark)
    out = rev.build_daily_revenue(product, sales, calendar, DateWindow("2025-01-09", "2025-01-11"))
    got = sorted(tuple(r) for r in out.collect())
    ninth, tenth = dt.date(2025, 1, 9), dt.date(2025, 1, 10)
    assert got == [
        (410, ninth, 12.5, 0, 0.0),
        (410, tenth, 12.5, 0, 0.0),
        (733, ninth, 80.0, 7, 560.0),
        (733, tenth, 80.0, 0, 0.0),
        (905, ninth, 7.25, 0, 0.0),
        (905, tenth, 7.25, 4, 29.0),
    ]


def test_no_sales_gives_zero_rows(spark):
    product, sales, calendar = _small(spark)
    out = rev.build_daily_revenue(product, sales.limit(0), calendar, DateWindow("2025-01-08", "2025-01-11"))
    assert [(r["sales"], r["revenue"]) for r in out.collect()] == [(0, 0.0)] * 9


def test_odd_rows(spark):
    product = spark.createDataFrame(
        [(1, "a", 2.0), (1, "a", 3.0), (None, "x", 1.0), (5, "n", None)], "sku_id bigint, sku_description string, price double"
    )
    sales = spark.createDataFrame(
        [
            (1, "O1", 5, "2025-01-01 10:00:00"),
            (1, "O2", -2, "2025-01-01 11:00:00"),
            (5, "O3", None, "2025-01-02"),
            (9, "O4", 7, "2025-01-01"),
            (1, "O5", 4, "2025-01-03"),
            (None, "O6", 1, "2025-01-01"),
        ],
        "sku_id bigint, order_id string, sales bigint, orderdate_utc string",
    )
    # 2025-01-03 is missing from the calendar; 2025-01-02 is stored twice.
    calendar = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2025, 1, 2),), (dt.date(2025, 1, 2),)], "date_id date")
    out = rev.build_daily_revenue(product, sales, calendar, DateWindow("2025-01-01", "2025-01-04"))
    got = sorted(out.collect(), key=lambda r: (r["sku_id"] is None, r["sku_id"] or 0, r["date_id"], r["price"] or 0))
    assert out.count() == 4 * 3
    sku1_jan1 = [r for r in got if r["sku_id"] == 1 and r["date_id"] == dt.date(2025, 1, 1)]
    assert sorted((r["price"], r["sales"], r["revenue"]) for r in sku1_jan1) == [(2.0, 3, 6.0), (3.0, 3, 9.0)]
    sku5 = [r for r in got if r["sku_id"] == 5]
    assert all(r["sales"] == 0 and r["revenue"] is None for r in sku5)
    assert all(r["sales"] == 0 for r in got if r["sku_id"] is None)
    assert sum(r["sales"] for r in got) == 2 * 3


def test_plan_prunes_and_prefilters(spark, sf001):
    df = jobs.build_daily_revenue(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Only the three needed order-line columns are read, and the text range reaches the scan.
    assert "ReadSchema: struct<sku_id:bigint,sales:bigint,orderdate_utc:string>" in plan
    assert "GreaterThanOrEqual(orderdate_utc,2024-12-31)" in plan
    assert "Broadcast" in plan


def test_partitioning_does_not_change_result(spark, sf001):
    a = jobs.build_daily_revenue(spark, sf001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.build_daily_revenue(spark, sf001)
        assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_window_text_prefilter_is_safe(spark):
    w = DateWindow("2025-01-01", "2025-02-01")
    df = spark.createDataFrame([("2024-12-31T23:00:00-02:00",), ("2025-02-01T01:00:00+05:00",)], "t string")
    kept = df.where(w.text_prefilter("t")).where(w.contains(order_day("t")))
    assert kept.count() == 2


def test_date_window():
    assert DateWindow.inclusive("2025-01-01", "2025-01-31") == JAN
    assert JAN.days == 31
    with pytest.raises(ValueError):
        DateWindow("2025-02-01", "2025-01-01")
    assert [m.start.month for m in DateWindow("2024-12-15", "2025-02-10").months()] == [12, 1, 2]


def test_grid_attach_and_fill_compose_to_the_build(spark, sf001):
    from revgrid.sources import tables as S

    product, cal, sales = S.read_table(spark, sf001, "product"), S.read_table(spark, sf001, "calendar"), S.read_sales(spark, sf001)
    grid = rev.product_date_grid(product, cal, JAN)
    stepwise = rev.with_revenue(rev.zero_fill(rev.attach_sales(grid, rev.daily_units(sales, JAN))))
    fused = rev.build_daily_revenue(product, sales, cal, JAN)
    assert sorted(map(repr, stepwise.collect())) == sorted(map(repr, fused.select(*stepwise.columns).collect()))


def test_every_row_gets_one_number(spark):
    from revgrid.operators import calendar as cal
    from revgrid.operators import checks as C

    rows = spark.range(0, 1000, 1, 7).where("id % 7 < 5 AND id > 200").selectExpr("id AS n_line", "cast(null as string) AS odd")
    numbered = cal.number_rows(rows)
    assert sorted(r["n"] for r in numbered.collect()) == list(range(rows.count()))
    assert {r["n_line"] for r in numbered.collect()} == {r["n_line"] for r in rows.collect()}
    due = rows.agg(F.count(F.lit(1))).scalar()
    assert C.check_series(numbered, due).first()[:4] == (rows.count(), 0, rows.count() - 1, "OK")
    assert C.check_series(numbered.where("n > 3"), due).first()["status"] == "ERROR"
    assert C.check_series(cal.number_rows(rows.limit(0)), F.lit(0)).first()[:4] == (0, None, None, "OK")


def test_generated_and_stored_calendar(spark):
    from revgrid.operators import calendar as cal

    leap = [r["date_id"] for r in cal.generate_calendar(spark, DateWindow("2024-02-28", "2024-03-01")).collect()]
    assert leap == [dt.date(2024, 2, 28), dt.date(2024, 2, 29)]
    stored = spark.createDataFrame([(dt.date(2026, 1, 7),)], "date_id date")
    assert cal.calendar_or_generate(spark, stored, DateWindow("2026-01-01", "2026-02-01")).count() == 1
    assert cal.calendar_or_generate(spark, stored, DateWindow("2026-02-01", "2026-03-01")).count() == 28


def test_typed_order_times(spark):
    from pyspark.sql import functions as F

    ntz = spark.createDataFrame([(dt.datetime(2025, 1, 1, 23, 30),)], "t timestamp_ntz")
    ltz = spark.createDataFrame([(dt.datetime(2025, 1, 1, 23, 30),)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert rev.with_order_day(ntz, "t").first()["date_id"] == dt.date(2025, 1, 1)
        instant = ltz.select(F.unix_micros("t")).first()[0]
        day = spark.createDataFrame([(instant,)], "m long").select(F.timestamp_micros("m").alias("t"))
        expected = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=instant)).date()
        assert rev.with_order_day(day, "t").first()["date_id"] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_typed_order_times_push_the_window_to_the_scan(spark, scratch):
    base = dt.datetime(2025, 1, 1)
    rows = [(1, "O", 1, base + dt.timedelta(hours=h)) for h in range(-30, 800, 7)]
    spark.createDataFrame(rows, "sku_id bigint, order_id string, sales bigint, orderdate_utc timestamp").write.parquet(f"{scratch}/ts")
    lines = spark.read.parquet(f"{scratch}/ts")
    daily = rev.daily_units(lines, JAN)
    plan = daily._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(orderdate_utc,2025-01-01" in plan
    want = sum(1 for r in rows if JAN.start <= r[3].date() < JAN.end_excl)
    assert daily.agg({"sales": "sum"}).first()[0] == want


def test_build_with_wall_clock_days(spark):
    product = spark.createDataFrame([(1, "a", 1.0)], "sku_id bigint, sku_description string, price double")
    sales = spark.createDataFrame([(1, "O", 4, "2025-01-01T23:30:00-02:00")], "sku_id bigint, order_id string, sales bigint, orderdate_utc string")
    calendar = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2025, 1, 2),)], "date_id date")
    w = DateWindow("2025-01-01", "2025-01-03")
    utc = {r["date_id"].day: r["sales"] for r in rev.build_daily_revenue(product, sales, calendar, w).collect()}
    wall = {r["date_id"].day: r["sales"] for r in rev.build_daily_revenue(product, sales, calendar, w, offsets="wall").collect()}
    assert utc == {1: 0, 2: 4} and wall == {1: 4, 2: 0}
