"""Late arrivals: lines that land long after their order day.

Order lines carry ``loaded_at``, the instant they reached the source. These
operators measure lateness against the order day and find which built
months were made stale by lines that arrived after their build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revgrid.functions.dates import DateWindow, day_start_micros
from revgrid.operators.revenue import ORDER_LINES_WITH_DAY_SQL, with_order_day


def late_sales_lines(lines: DataFrame, late_after_hours: int = 48) -> DataFrame:
    """Per order day: all lines, lines loaded at or after the day's 00:00 UTC
    plus ``late_after_hours``, and the units of those late lines (0 if none)."""
    cutoff = day_start_micros("date_id") + F.lit(late_after_hours * 3_600_000_000)
    late = F.unix_micros("loaded_at") >= cutoff
    return (
        with_order_day(lines.select("sales", "loaded_at", "orderdate_utc"))
        .where(F.col("date_id").isNotNull())
        .groupBy("date_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(late).alias("late_lines"),
            F.coalesce(F.sum(F.when(late, F.col("sales"))), F.lit(0).cast("long")).alias("late_units"),
        )
    )


def approx_distinct_skus_per_day(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per order day: exact line count and a HyperLogLog++ estimate of distinct
    SKUs. Sketches merge map-side, so a crowded day costs no more shuffle
    than a quiet one."""
    return (
        with_order_day(lines.select("sku_id", "orderdate_utc"))
        .where(F.col("date_id").isNotNull())
        .groupBy("date_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("sku_id", rsd).alias("distinct_skus"))
    )


def windows_needing_rebuild(lines: DataFrame, span: DateWindow, build_delay_days: int = 2) -> DataFrame:
    """Months of ``span`` with lines that landed after the month's last build.

    Month ``M`` is taken as built at 00:00 UTC ``build_delay_days`` after it
    ends. Each month with such lines reports their count, units (0 if none)
    and the latest load time among them.
    """
    month = F.trunc("date_id", "month")
    build_at = day_start_micros(F.date_add(F.add_months("month_start", 1), build_delay_days))
    return (
        with_order_day(lines.select("sales", "loaded_at", "orderdate_utc"))
        .where(span.contains("date_id"))
        .withColumn("month_start", month)
        .where(F.unix_micros("loaded_at") > build_at)
        .groupBy("month_start")
        .agg(
            F.count(F.lit(1)).alias("late_lines"),
            F.coalesce(F.sum("sales"), F.lit(0).cast("long")).alias("late_units"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the operators above return.

LATE_SALES_LINES_SQL = f"""
SELECT date_id, count(*) AS lines,
       count(*) FILTER (WHERE loaded_at >= CAST(date_id AS TIMESTAMPTZ) + INTERVAL 48 HOUR) AS late_lines,
       CAST(coalesce(sum(sales) FILTER (WHERE loaded_at >= CAST(date_id AS TIMESTAMPTZ) + INTERVAL 48 HOUR), 0) AS BIGINT) AS late_units
FROM ({ORDER_LINES_WITH_DAY_SQL}) WHERE date_id IS NOT NULL GROUP BY date_id
"""

WINDOWS_NEEDING_REBUILD_SQL = f"""
SELECT month_start, count(*) AS late_lines, CAST(coalesce(sum(sales), 0) AS BIGINT) AS late_units,
       max(loaded_at) AS last_loaded_at
FROM (SELECT *, CAST(date_trunc('month', date_id) AS DATE) AS month_start FROM ({ORDER_LINES_WITH_DAY_SQL}))
WHERE date_id >= DATE '2024-01-01' AND date_id < DATE '2025-04-01'
  AND loaded_at > CAST(month_start + INTERVAL 1 MONTH + INTERVAL 2 DAY AS TIMESTAMPTZ)
GROUP BY month_start
"""
