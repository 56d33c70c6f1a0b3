"""Calendars: generated day ranges, stored-calendar reads and gap analysis."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revgrid.functions.dates import DateWindow

# Windows up to this many days have a day table small enough to broadcast.
MAX_BROADCAST_DAYS = 1_000_000


def number_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """``df`` with a whole number for each row: from 0 up, none used twice or left out.

    Rows are numbered inside their partitions, and each partition is then
    moved up by the rows of those before it, so no task sees more than its
    own rows. The rows are checkpointed in between: both steps must see the
    same ones, which reading the source again would not guarantee.
    """
    placed = df.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    # monotonically_increasing_id holds the partition above bit 33 and the row's place below it.
    part, place = F.shiftright("_place", 33), F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("rows")).select(
        "_part", F.coalesce(F.sum("rows").over(before), F.lit(0).cast("long")).alias("_offset"))
    # One offset per partition.
    numbered = placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.select(*df.columns, (F.col("_offset") + place).alias(name))


def generate_calendar(spark: SparkSession, window: DateWindow) -> DataFrame:
    """One row per day of the window, ascending; no length cap."""
    return (
        spark.range(window.days)
        .select(F.date_add(F.lit(window.start), F.col("id").cast("int")).alias("date_id"))
    )


def calendar_in_range(calendar: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Stored calendar rows with ``start <= date_id <= end`` (both included), ascending.
    Repeated days appear as often as stored; missing days are not filled."""
    w = DateWindow.inclusive(start, end)
    return calendar.select("date_id").where(w.contains("date_id")).orderBy("date_id")


def calendar_in_window(calendar: DataFrame, window: DateWindow) -> DataFrame:
    """Stored calendar rows inside a half-open window, repeats kept."""
    return calendar.select("date_id").where(window.contains("date_id"))


def calendar_or_generate(spark: SparkSession, calendar: DataFrame, window: DateWindow) -> DataFrame:
    """Stored days of the window, or every day of the window generated when
    the stored calendar has none there. A partial calendar is not filled in."""
    stored = calendar_in_window(calendar, window)
    if stored.isEmpty():
        return generate_calendar(spark, window)
    return stored


def calendar_gaps(calendar: DataFrame) -> DataFrame:
    """Each stored day with the stored day before it and the gap in days.

    A calendar is small (one row per day), so one ordered window over the
    whole table is cheap; this must not be used on a fact table.
    """
    w = Window.orderBy("date_id")
    prev = F.lag("date_id").over(w)
    return calendar.select(
        "date_id",
        prev.alias("prev_date"),
        F.datediff("date_id", prev).cast("long").alias("gap_days"),
    )


def day_copies(calendar: DataFrame, window: DateWindow) -> DataFrame:
    """Days of the window present in the calendar, with how many rows hold each.

    The result has at most ``window.days`` rows whatever the calendar holds,
    so it is safe to broadcast for any window up to ``MAX_BROADCAST_DAYS``.
    """
    counts = calendar_in_window(calendar, window).groupBy("date_id").agg(F.count(F.lit(1)).alias("copies"))
    return F.broadcast(counts) if window.days <= MAX_BROADCAST_DAYS else counts


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the default ranges of the operators above.

CALENDAR_IN_RANGE_SQL = """
SELECT date_id FROM calendar
WHERE date_id BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' ORDER BY date_id
"""

CALENDAR_OR_GENERATE_SQL = """
WITH stored AS (SELECT date_id FROM calendar WHERE date_id >= DATE '2025-01-01' AND date_id < DATE '2025-02-01')
SELECT date_id FROM stored
UNION ALL
SELECT CAST(d AS DATE) FROM range(DATE '2025-01-01', DATE '2025-02-01', INTERVAL 1 DAY) t(d)
WHERE NOT EXISTS (SELECT 1 FROM stored)
"""

CALENDAR_GAPS_SQL = """
SELECT date_id, lag(date_id) OVER (ORDER BY date_id) AS prev_date,
       CAST(date_id - lag(date_id) OVER (ORDER BY date_id) AS BIGINT) AS gap_days
FROM calendar
"""
