"""The order-day rule against a plain-Python statement of it, on generated
order-time texts (valid layouts, impossible dates and times, stray padding)."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from revgrid.functions.dates import order_day, strict_date

LAYOUT = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.\d+)?(Z|[+-]\d{2}:\d{2})?)?")


def python_order_day(text: str | None) -> dt.date | None:
    if text is None:
        return None
    m = LAYOUT.fullmatch(text)
    if not m:
        return None
    y, mo, d, hh, mi, ss, zone = m.groups()
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0))
    except ValueError:
        return None
    if zone and zone != "Z":
        zh, zm = int(zone[1:3]), int(zone[4:6])
        if zh > 18 or zm > 59:
            return None
        sign = -1 if zone[0] == "-" else 1
        local -= sign * dt.timedelta(hours=zh, minutes=zm)
    return local.date()


two = st.integers(0, 99).map(lambda n: f"{n:02d}")
date_part = st.tuples(st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32)).map(lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}")
time_part = st.tuples(st.sampled_from(["T", " "]), st.integers(0, 25), st.integers(0, 61), st.integers(0, 61)).map(
    lambda t: f"{t[0]}{t[1]:02d}:{t[2]:02d}:{t[3]:02d}"
)
fraction = st.one_of(st.just(""), st.integers(0, 999999).map(lambda n: f".{n}"))
zone = st.one_of(st.just(""), st.just("Z"), st.tuples(st.sampled_from("+-"), st.integers(0, 20), two).map(lambda t: f"{t[0]}{t[1]:02d}:{t[2]}"))
texts = st.one_of(
    date_part,
    st.tuples(date_part, time_part, fraction, zone).map("".join),
    st.tuples(st.sampled_from([" ", "", "x"]), date_part, st.sampled_from([" ", "", "Z"])).map("".join),
    st.none(),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=50, max_size=200))
def test_order_day_matches_plain_python(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r["d"] for r in df.select(order_day("t").alias("d")).collect()]
    assert got == [python_order_day(t) for t in batch]


def test_trailing_line_ends_are_not_dates(spark):
    ends = ["\n", "\r\n", "\r"]
    texts = [t + e for t in ("2025-01-01", "2025-01-01 23:30:00-02:00") for e in ends]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert rows.where(order_day("t").isNotNull() | strict_date("t").isNotNull()).count() == 0
