"""Dates: the order-day rule, strict ISO dates and half-open date windows.

An order line carries its order time as text. Its *order day* is the UTC
calendar day of that time when the text reads ``yyyy-MM-dd``, optionally
followed by ``T`` or a space and ``HH:mm:ss``, an optional fraction and an
optional zone (``Z`` or ``+HH:mm`` / ``-HH:mm``), and names a real date and
time. Any other text (padded, partial, another layout, an impossible date)
has no order day.

The expression below is built from integer arithmetic on the parsed fields,
so it never depends on the session time zone and stays inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted order-time layout: date, then optionally a valid time of day, a
# fraction and a zone of at most 18 hours. The calendar validity of the date
# itself (no 30 February) is checked by the date cast.
ORDER_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(?:[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?(?:Z|[+-](?:0\d|1[0-8]):[0-5]\d)?)?\z"
)
# A bound of a date window: exactly yyyy-MM-dd.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


# The order-day rule in DuckDB SQL, for oracle queries; ``{c}`` is the text column.
ORDER_DAY_SQL = r"""(CASE
  WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}([T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})?)?')
   AND (length({c}) = 10 OR (TRY_CAST(substr({c}, 12, 2) AS INTEGER) < 24
        AND TRY_CAST(substr({c}, 15, 2) AS INTEGER) < 60 AND TRY_CAST(substr({c}, 18, 2) AS INTEGER) < 60))
   AND (length({c}) = 10 OR right({c}, 6)[1] NOT IN ('+', '-')
        OR (TRY_CAST(right({c}, 5)[1:2] AS INTEGER) <= 18 AND TRY_CAST(right({c}, 2) AS INTEGER) < 60))
  THEN TRY_CAST(substr({c}, 1, 10) AS DATE) + CAST(floor((
      (CASE WHEN length({c}) > 10 THEN TRY_CAST(substr({c}, 12, 2) AS INTEGER) * 3600
            + TRY_CAST(substr({c}, 15, 2) AS INTEGER) * 60 + TRY_CAST(substr({c}, 18, 2) AS INTEGER) ELSE 0 END)
    - (CASE WHEN length({c}) > 10 AND right({c}, 6)[1] IN ('+', '-')
            THEN (CASE WHEN right({c}, 6)[1] = '-' THEN -1 ELSE 1 END)
                 * (TRY_CAST(right({c}, 5)[1:2] AS INTEGER) * 3600 + TRY_CAST(right({c}, 2) AS INTEGER) * 60)
            ELSE 0 END)) / 86400.0) AS INTEGER)
END)"""


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: str | Column) -> Column:
    """Parse text that is exactly ``yyyy-MM-dd`` and names a real date; else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def order_day(c: str | Column, offsets: str = "utc") -> Column:
    """The order day of order-time text, as a DATE (null when there is none).

    ``offsets="utc"`` applies a written zone offset before taking the day;
    ``offsets="wall"`` keeps the written (local) day. Columns that are
    already DATE or TIMESTAMP should be cast with :func:`day_of` instead.
    """
    if offsets not in ("utc", "wall"):
        raise ValueError(f"offsets must be 'utc' or 'wall', not {offsets!r}")
    c = _col(c)
    # One regular expression checks the layout and the time and zone ranges;
    # the fields then sit at fixed places (a zone offset is the last six
    # characters). Only lines with an offset need any arithmetic: without
    # one the time is UTC already and the written day is the order day.
    shaped = c.rlike(ORDER_TIME_PATTERN)
    local_day = F.substring(c, 1, 10).try_cast("date")
    sign_char = F.substring(c, -6, 1)
    has_offset = (F.length(c) > 19) & sign_char.isin("+", "-")
    if offsets == "wall":
        return F.when(shaped, local_day)
    hh, mi, ss = (F.substring(c, pos, 2).try_cast("int") for pos in (12, 15, 18))
    zone_h = F.substring(c, -5, 2).try_cast("int")
    zone_m = F.substring(c, -2, 2).try_cast("int")
    sign = F.when(sign_char == "-", F.lit(-1)).otherwise(F.lit(1))
    local_s = hh * 3600 + mi * 60 + ss
    offset_s = sign * (zone_h * 3600 + zone_m * 60)
    shift = F.floor((local_s - offset_s) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.when(shaped, F.when(has_offset, F.date_add(local_day, shift)).otherwise(local_day))


def day_of(c: str | Column, data_type: str = "string", offsets: str = "utc") -> Column:
    """Order day of a column of any accepted type: text, DATE or TIMESTAMP."""
    if data_type in ("string", "varchar"):
        return order_day(c, offsets)
    if data_type == "date":
        return _col(c)
    if data_type == "timestamp_ntz":
        # A wall-clock timestamp already in UTC: its date part is the day.
        return _col(c).cast("date")
    return utc_day(c)


def utc_day(c: str | Column) -> Column:
    """The UTC day of a TIMESTAMP, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_start_micros(day: str | Column) -> Column:
    """Microseconds since the epoch of 00:00 UTC on ``day``."""
    return F.unix_date(_col(day)).cast("long") * F.lit(MICROS_PER_DAY)


def utc_timestamp(value: dt.datetime) -> Column:
    """A TIMESTAMP literal for a UTC wall time, independent of the session zone."""
    epoch = dt.datetime(1970, 1, 1)
    micros = (value.replace(tzinfo=None) - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def _to_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value)
    if not _is_iso(text):
        raise ValueError(f"not a yyyy-MM-dd date: {value!r}")
    return dt.date.fromisoformat(text)


def _is_iso(text: str) -> bool:
    import re

    return re.fullmatch(r"\d{4}-\d{2}-\d{2}", text) is not None


@dataclass(frozen=True)
class DateWindow:
    """A half-open window of days, ``start <= day < end_excl``."""

    start: dt.date
    end_excl: dt.date

    def __init__(self, start: str | dt.date, end_excl: str | dt.date):
        s, e = _to_date(start), _to_date(end_excl)
        if s >= e:
            raise ValueError(f"empty window: start {s} is not before end {e}")
        object.__setattr__(self, "start", s)
        object.__setattr__(self, "end_excl", e)

    @classmethod
    def inclusive(cls, start: str | dt.date, end: str | dt.date) -> "DateWindow":
        """Window from ``start`` to ``end``, both days included."""
        return cls(_to_date(start), _to_date(end) + dt.timedelta(days=1))

    @classmethod
    def month(cls, year: int, month: int) -> "DateWindow":
        first = dt.date(year, month, 1)
        nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
        return cls(first, nxt)

    @property
    def days(self) -> int:
        return (self.end_excl - self.start).days

    @property
    def last(self) -> dt.date:
        return self.end_excl - dt.timedelta(days=1)

    def months(self) -> list["DateWindow"]:
        """Calendar months overlapping the window, each clipped to it."""
        out, cur = [], dt.date(self.start.year, self.start.month, 1)
        while cur < self.end_excl:
            m = DateWindow.month(cur.year, cur.month)
            out.append(DateWindow(max(m.start, self.start), min(m.end_excl, self.end_excl)))
            cur = m.end_excl
        return out

    def contains(self, day: str | Column) -> Column:
        """Predicate ``start <= day < end_excl``; null days are outside."""
        d = _col(day)
        return (d >= F.lit(self.start)) & (d < F.lit(self.end_excl))

    def text_prefilter(self, text: str | Column) -> Column:
        """A predicate on raw order-time text that keeps every line whose order day
        can fall in the window.

        Zone offsets move a written day by at most one day, and ISO text sorts
        like the day it names, so comparing the text with the window widened by
        one day on each side is safe. It is a plain string range, so Parquet
        row-group statistics can skip data before any parsing.
        """
        lo = (self.start - dt.timedelta(days=1)).isoformat()
        hi = (self.end_excl + dt.timedelta(days=1)).isoformat()
        t = _col(text)
        return (t >= F.lit(lo)) & (t < F.lit(hi))

    def __str__(self) -> str:
        return f"[{self.start}, {self.end_excl})"
