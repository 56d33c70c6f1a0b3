"""The request-window check against a plain-Python statement of its rules,
on generated bound texts and calendars."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from revgrid.operators.checks import check_windows

BASE = dt.date(2025, 1, 1)
bounds = st.one_of(
    st.none(),
    st.sampled_from(["", " 2025-01-02", "2025/01/02", "2025-13-01", "2025-02-30", "2025-1-2", "2025-01-03 "]),
    st.integers(-3, 12).map(lambda n: (BASE + dt.timedelta(days=n)).isoformat()),
)


def python_check(start, end, calendar):
    def parse(t):
        if t is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
            return None
        try:
            return dt.date.fromisoformat(t)
        except ValueError:
            return None

    s, e = parse(start), parse(end)
    days = sum(1 for d in calendar if s <= d < e) if s and e else None
    if start in (None, "") or end in (None, ""):
        reason = "unset"
    elif s is None:
        reason = "bad_start"
    elif e is None:
        reason = "bad_end"
    elif s >= e:
        reason = "empty_range"
    elif days == 0:
        reason = "no_calendar_days"
    else:
        reason = None
    return s, e, days, reason


@settings(max_examples=5, deadline=None)
@given(
    st.lists(st.tuples(bounds, bounds), min_size=1, max_size=25),
    st.lists(st.integers(0, 10).map(lambda n: BASE + dt.timedelta(days=n)), max_size=12),
)
def test_window_check_matches_plain_python(spark, requests, calendar):
    req = spark.createDataFrame([(i, s, e) for i, (s, e) in enumerate(requests)], "request_id bigint, start_date string, end_date_excl string")
    cal = spark.createDataFrame([(d,) for d in calendar], "date_id date")
    got = {r["request_id"]: (r["start_day"], r["end_day"], r["calendar_days"], r["reason"]) for r in check_windows(req, cal).collect()}
    assert got == {i: python_check(s, e, calendar) for i, (s, e) in enumerate(requests)}
