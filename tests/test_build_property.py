"""The dense build against a brute-force Python build on generated small
tables with odd rows: null and repeated SKUs, NaN, zero and negative prices,
null and negative units, unparseable and offset order times, repeated and
missing calendar days."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from revgrid.functions.dates import DateWindow
from revgrid.operators.revenue import build_daily_revenue
from tests.test_order_day_property import python_order_day

WINDOW = DateWindow("2025-01-02", "2025-01-06")
DAYS = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(7)]

skus = st.one_of(st.none(), st.integers(1, 6))
prices = st.one_of(st.none(), st.just(float("nan")), st.just(0.0), st.floats(-5, 50, allow_nan=False).map(lambda x: round(x, 2)))
times = st.one_of(
    st.none(),
    st.sampled_from(["garbage", "2025-02-30", "", "2025-01-03 ", "2025-1-3"]),
    st.tuples(st.sampled_from(DAYS), st.integers(0, 23), st.sampled_from(["", "Z", "+05:30", "-08:00", "+14:00"])).map(
        lambda t: f"{t[0].isoformat()}T{t[1]:02d}:15:00{t[2]}"
    ),
    st.sampled_from(DAYS).map(lambda d: d.isoformat()),
)
units = st.one_of(st.none(), st.integers(-3, 20))


def brute_force(product, sales, calendar):
    stored = [d for d in calendar if WINDOW.start <= d < WINDOW.end_excl]
    out = []
    for sku, _, price in product:
        for day in stored:
            total = sum(u for s, _, u, t in sales if s is not None and s == sku and u is not None and python_order_day(t) == day)
            rev = None if price is None else price * total
            out.append((sku, day, price, total, rev))
    return out


def _key(row):
    return repr(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row))


@settings(max_examples=6, deadline=None)
@given(
    st.lists(st.tuples(skus, st.just("d"), prices), min_size=0, max_size=6),
    st.lists(st.tuples(skus, st.just("O"), units, times), min_size=0, max_size=30),
    st.lists(st.sampled_from(DAYS), min_size=0, max_size=9),
)
def test_build_matches_brute_force(spark, product, sales, calendar):
    p = spark.createDataFrame(product, "sku_id bigint, sku_description string, price double")
    s = spark.createDataFrame(sales, "sku_id bigint, order_id string, sales bigint, orderdate_utc string")
    c = spark.createDataFrame([(d,) for d in calendar], "date_id date")
    got = sorted(_key(tuple(r)) for r in build_daily_revenue(p, s, c, WINDOW).collect())
    assert got == sorted(_key(r) for r in brute_force(product, sales, calendar))
