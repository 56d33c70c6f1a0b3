"""Curated revenue, its publishing by table name, and the jobs built on it, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from revgrid.functions.dates import DateWindow
from revgrid.operators import catalog, curation, demand, orders
from revgrid.plans import jobs

PRODUCT = "sku_id bigint, sku_description string, price double"
LINES = "sku_id bigint, order_id string, sales bigint, orderdate_utc string, loaded_at timestamp"
JAN = DateWindow("2025-01-01", "2025-02-01")
WEEK = DateWindow("2025-01-01", "2025-01-08")
LOADED = dt.datetime(2025, 1, 9)
AS_OF = dt.date(2025, 4, 8)


def day(n: int) -> dt.date:
    return dt.date(2025, 1, n)


def line(sku, units, when, order="SO-1"):
    return sku, order, units, when, LOADED


@pytest.fixture(scope="module")
def product(spark):
    rows = [(1, "lamp", 2.0), (1, "lamp", 2.0), (2, "mat", 3.0), (2, "mat", 4.0), (3, "jar", 5.0), (3, "jar", -1.0),
            (4, "pot", float("nan")), (None, "?", 1.0), (5, "cup", 1.5)]
    return spark.createDataFrame(rows, PRODUCT)


@pytest.fixture(scope="module")
def lines(spark):
    rows = [line(1, 2, "2025-01-02"), line(1, 2, "2025-01-02"), line(1, 1, "2025-01-04T23:30:00-02:00"), line(1, -1, "2025-01-02"),
            line(1, 9, "2025-01-02", order=" "), line(2, 7, "2025-01-01"), line(3, 4, "2025-01-01"), line(99, 1, "2025-01-01"),
            line(3, 4, "soon"), line(3, 1, "2025-01-07")]
    return spark.createDataFrame(rows, LINES)


def test_curated_rows_are_dense_and_leave_dirty_inputs_out(product, lines):
    got = {(r["sku_id"], r["date_id"]): r for r in curation.curated_revenue(product, lines, WEEK, AS_OF).collect()}
    assert sorted(got) == [(sku, day(n)) for sku in (1, 3, 5) for n in range(1, 8)]
    sold = {k: (r["sales"], r["revenue"]) for k, r in got.items() if r["sales"]}
    assert sold == {(1, day(2)): (4, 8.0), (1, day(5)): (1, 2.0), (3, day(1)): (4, 20.0), (3, day(7)): (1, 5.0)}
    reasons = {(r["sku_id"], r["price"]): r["reasons"] for r in curation.rejected_products(product).where("NOT isnan(price)").collect()}
    assert reasons == {(2, 3.0): ["price_conflict"], (2, 4.0): ["price_conflict"], (3, -1.0): ["price_invalid"], (None, 1.0): ["sku_invalid"]}


def test_features_look_only_at_earlier_days(spark):
    sales = [0, 3, 0, 0, 5, 0, 0, 0, 2]
    rows = [(1, day(i + 1), n) for i, n in enumerate(sales)]
    features = lambda r: [tuple(x) for x in demand.demand_features(
        spark.createDataFrame(r, "sku_id bigint, date_id date, sales bigint")).orderBy("date_id").collect()]
    got = features(rows)
    assert got[0][3:] == (None, None, None, None) and got[1][3:] == (None, 0.0, 0.0, None)
    assert got[4][3:] == (None, 0.75, 0.75, 3)
    assert got[8][3:] == (3, 8 / 7, 1.0, 4)
    later = features(rows[:4] + [(1, day(5), 1000)] + rows[5:])
    assert [r[3:] for r in later[:5]] == [r[3:] for r in got[:5]]


def test_idle_stretches(spark):
    products = spark.createDataFrame([(i, 1.0) for i in range(1, 6)], "sku_id bigint, price double")
    sold = {1: [3, 6], 2: [1, 2, 3, 4, 5, 6, 7], 3: [], 4: [7], 5: [1, 4]}
    daily = spark.createDataFrame([(s, day(n), 1) for s, days in sold.items() for n in days] + [(3, day(4), 0)], "sku_id bigint, date_id date, sales bigint")
    got = {r[0]: tuple(r)[1:] for r in demand.idle_products(products, daily, WEEK).collect()}
    assert got == {
        1: (day(6), 1, 2, day(1)),
        2: (day(7), 0, 0, None),
        3: (None, 7, 7, day(1)),
        4: (day(7), 0, 6, day(1)),
        5: (day(4), 3, 3, day(5)),
    }


def test_forecast_follows_the_week_and_only_the_past(spark):
    products = spark.createDataFrame([(1, 2.0), (2, 3.0), (3, 1.0)], "sku_id long, price double")
    window = DateWindow("2025-01-01", "2025-04-01")
    start = dt.date(2025, 3, 5)
    before = [window.start + dt.timedelta(n) for n in range(63)]
    history = [(sku, date, units * (4 if date.weekday() == 5 else 1)) for date in before for sku, units in ((1, 10), (2, 30))]
    later = [(1, start, 7), (3, start, 500)]
    sold = lambda rows: spark.createDataFrame(rows, "sku_id long, date_id date, sales long")
    rows = demand.demand_forecast(products, sold(history + later), window, start).collect()
    got = {(r.sku_id, r.date_id): r for r in rows}
    assert len(got) == len(rows) == 3 * 31
    for (sku, date), r in got.items():
        usual = {1: 10, 2: 30, 3: 0}[sku]
        assert r.forecast == pytest.approx(usual * (4 if date.weekday() == 5 else 1))
        assert r.sales == (None if date >= dt.date(2025, 4, 1) else {(1, start): 7, (3, start): 500}.get((sku, date), 0))
    nothing = demand.demand_forecast(products, sold([]), window, start).collect()
    assert len(nothing) == 93 and {r.forecast for r in nothing} == {0.0}
    first_day = demand.demand_forecast(products, sold(later), window, window.start).collect()
    assert {r.forecast for r in first_day} == {0.0}


def test_forecast_beats_the_mean_of_the_last_weeks(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = jobs.demand_forecast(spark, folder).toPandas()
    days = jobs.demand_features(spark, folder)
    plain = days.groupBy("sku_id").agg(
        F.max("sales").alias("most"), F.max(F.when(F.col("date_id") == "2025-03-01", F.col("mean_28"))).alias("plain"))
    rows = rows.merge(plain.where("most <= 10000").toPandas(), on="sku_id")
    assert rows.sku_id.nunique() > 1000
    for key in ("sku_id", "date_id"):
        total = rows.groupby(key)[["sales", "forecast", "plain"]].sum()
        assert (total.forecast - total.sales).abs().sum() <= 0.95 * (total.plain - total.sales).abs().sum()


def test_ranks_equal_a_plain_rank(spark):
    rows = spark.range(3000).select(
        F.expr("id % 3").alias("month"), F.expr("CASE WHEN id % 5 = 0 THEN 0D ELSE round(exp(pmod(xxhash64(id), 900) / 50D), 2) END").alias("v"))
    plain = rows.selectExpr("month", "v", "rank() OVER (PARTITION BY month ORDER BY v DESC) AS r")
    ranked = demand.rank_in_group(rows, "month", F.col("v"), "r")
    assert sorted(map(tuple, ranked.collect())) == sorted(map(tuple, plain.collect()))


def test_a_price_holds_from_the_day_after_it_arrived(spark):
    products = spark.createDataFrame([(1, 10.0), (2, 20.0)], "sku_id bigint, price double")
    daily = spark.createDataFrame([(1, day(n), 1) for n in range(1, 8)], "sku_id bigint, date_id date, sales bigint")
    at = lambda d, h: dt.datetime(2025, 1, d, h)
    offers = [(1, 11.0, at(3, 0)), (1, 12.0, at(3, 9)), (1, 13.0, at(3, 9)), (1, 14.0, at(7, 1)), (9, 1.0, at(1, 1)), (2, 21.0, dt.datetime(2024, 6, 1))]
    df = spark.createDataFrame(offers + offers, "sku_id bigint, price double, received_at timestamp")
    got = {(r["sku_id"], r["date_id"].day): (r["price"], r["revenue"], r["price_since"]) for r in demand.revenue_at_daily_prices(products, daily, df, WEEK).collect()}
    assert len(got) == 14
    assert got[1, 3] == (10.0, 10.0, None) and got[1, 4] == got[1, 7] == (13.0, 13.0, at(3, 9))
    assert got[2, 1] == (21.0, 0.0, dt.datetime(2024, 6, 1))


def test_catalog_refresh_picks_one_winner_and_repeats_without_change(spark, product):
    at = lambda d: dt.datetime(2025, 3, d)
    offers = spark.createDataFrame(
        [(1, "old", 9.0, at(1)), (1, None, 8.0, at(2)), (1, "a", 8.0, at(2)), (1, "é", 8.0, at(2)), (7, "new", 1.0, at(1)), (7, None, 1.0, at(1))],
        PRODUCT + ", received_at timestamp")
    once = catalog.refresh_catalog(product, offers)
    changed = {r["sku_id"]: tuple(r) for r in once.where("change <> 'kept'").collect()}
    assert changed == {1: (1, "é", 8.0, "updated"), 7: (7, "new", 1.0, "added")}
    assert once.where("change = 'kept'").count() == 7
    twice = catalog.refresh_catalog(once.drop("change"), offers)
    assert sorted(map(repr, twice.drop("change").collect())) == sorted(map(repr, once.drop("change").collect()))


def test_double_loads_and_baskets(spark):
    rows = [line(1, 2, "2025-01-02"), line(1, 2, "2025-01-02"), line(1, 2, "2025-01-02 "), line(None, None, "2025-01-02"), line(None, None, "2025-01-02"),
            line(1, -3, "2025-01-02"), line(2, 5, "2025-01-02"), line(3, 5, "never"), line(3, 5, "never"), line(2, 5, "2025-01-02", order=" SO-1\t"),
            line(3, 1, "x", order="SO-2"), line(2, 1, "x", order="NA"), line(3, 1, "x", order="NA")]
    df = spark.createDataFrame(rows, LINES)
    assert {tuple(r) for r in orders.double_loaded_units(df).collect()} == {(1, day(2), 1, 1, 2), (None, day(2), None, 1, 0)}
    pairs = {tuple(r) for r in orders.bought_together(df).collect()}
    assert pairs == {(1, 2, 1, 1, 1, 2.0), (1, 3, 1, 1, 2, 1.0), (2, 3, 1, 1, 2, 1.0)}


def test_baskets_shuffle_the_lines_once(spark):
    """Made-up orders: one lists the same two products many times, and some lines lack an order, a product or units."""
    rows = [line(i % 2 + 1, 1, "x", order="SO-9") for i in range(600)]
    rows += [line(1, 1, "x", order=None), line(2, 1, "x", order=" "), line(None, 1, "x", order="SO-8"), line(0, 1, "x", order="SO-8"),
             line(2, None, "x", order="SO-8"), line(3, 1, "x", order="SO-8"), line(3, 1, "x", order="so-8"), line(1, 1, "x", order="so-8")]
    pairs = orders.bought_together(spark.createDataFrame(rows, LINES).repartition(3))
    assert {tuple(r) for r in pairs.collect()} == {(1, 2, 1, 2, 1, 1.5), (1, 3, 1, 2, 2, 0.75)}
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    ran = re.findall(r"ShuffleQueryStage \d+\n[ :+-]*Exchange hashpartitioning\((order_id.*)", plan)
    assert len(set(ran)) == 1, "the lines' orders are dealt to tasks once, and each count reads that"


def test_reports_name_a_missing_table(spark, scratch):
    for report, status in ((jobs.smoke_report, "ERROR"), (jobs.quality_report, "CRITICAL")):
        rows = report(spark, scratch).collect()
        assert {r["check_name"] for r in rows} == {"check_prerequisites"} and {r["status"] for r in rows} == {status}
        assert "product" in {r["value_text"] for r in rows}


def test_skipped_requests_are_listed(spark, odd):
    built = {r["request_id"] for r in jobs.revenue_for_requests(spark, odd).select("request_id").distinct().collect()}
    skipped = {r["request_id"]: r["reason"] for r in spark.table("skipped_build_requests").collect()}
    assert skipped and all(skipped.values()) and not built & set(skipped)
    asked = spark.read.parquet(f"{odd}/build_requests.parquet").select("request_id").distinct().count()
    assert len(built) + len(skipped) == asked
