"""Multi-window builds: request-driven builds and a resumable monthly backfill."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from revgrid.functions.dates import DateWindow
from revgrid.operators.calendar import MAX_BROADCAST_DAYS
from revgrid.operators.checks import CHECK_WINDOW_REQUESTS_SQL, OK, check_windows
from revgrid.operators.revenue import ORDER_LINES_WITH_DAY_SQL, build_daily_revenue, build_daily_revenue_sql, daily_units, dense_revenue

REQUEST_REVENUE_SCHEMA = "request_id bigint, sku_id bigint, date_id date, price double, sales bigint, revenue double"
MONTH_LOG_SCHEMA = "month_start date, row_count bigint, committed_at timestamp, path string"


def request_slots(requests: DataFrame, calendar: DataFrame) -> DataFrame:
    """``(request_id, date_id, copies)`` for every stored day of every valid request."""
    valid = check_windows(requests, calendar).where(F.col("status") == OK)
    days = valid.select("request_id", F.explode(F.sequence("start_day", F.date_sub("end_day", 1))).alias("date_id"))
    per_day = calendar.groupBy("date_id").agg(F.count(F.lit(1)).alias("copies"))
    return days.join(per_day, "date_id").select("request_id", "date_id", "copies")


def skipped_requests(requests: DataFrame, calendar: DataFrame) -> DataFrame:
    """Requests that no build can serve, with the reason and a message for whoever asked."""
    verdicts = check_windows(requests, calendar).where(F.col("status") != OK)
    return requests.join(verdicts.select("request_id", "reason", "message"), "request_id")


def revenue_for_requests(requests: DataFrame, product: DataFrame, sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """The dense revenue rows of every valid requested window, tagged with
    ``request_id``; requests for the same window each get their own copy.

    One scan of the order lines covers the span of all valid requests; the
    per-request day slots are small (requested days) and broadcast when
    their count allows it.
    """
    # The slots (one row per valid request and stored day) are small; they are
    # materialised once so the sizing query below and the build share them.
    slots = request_slots(requests, calendar).checkpoint(eager=True)
    per_day = slots.groupBy("date_id").agg(F.count(F.lit(1)).alias("n")).collect()
    if not per_day:
        return requests.sparkSession.createDataFrame([], REQUEST_REVENUE_SCHEMA)
    days = sorted(r["date_id"] for r in per_day)
    span = DateWindow(days[0], days[-1] + dt.timedelta(days=1))
    if sum(r["n"] for r in per_day) <= MAX_BROADCAST_DAYS:
        slots = F.broadcast(slots)
    out = dense_revenue(product, daily_units(sales, span), slots, span, days)
    return out.select("request_id", "sku_id", "date_id", "price", "sales", "revenue")


class MonthlyBackfill:
    """Builds the dense revenue table month by month into ``path``.

    Each month is one Spark job writing a fresh folder
    ``path/data/month_start=<day>/attempt=<id>``; after the write commits, the
    month is recorded in the log ``path/months`` with that folder. Readers
    take each month's newest logged folder, so a month is visible whole or
    not at all: a restarted backfill skips logged months, a month cut short
    is simply built again, and rebuilding a month leaves its previous folder
    readable until the new one is logged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def finished_months(self) -> set[dt.date]:
        log = self._log()
        if log is None:
            return set()
        return {r["month_start"] for r in log.select("month_start").distinct().collect()}

    def _write_month(self, rows: DataFrame, month: DateWindow) -> None:
        """Write one month whole into a new folder, then log it with the row
        count observed during the write (no second read)."""
        folder = f"{self.path}/data/month_start={month.start.isoformat()}/attempt={uuid.uuid4().hex[:12]}"
        seen = Observation(f"month-{month.start.isoformat()}")
        rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(folder)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        record = self.spark.createDataFrame([(month.start, int(seen.get["rows"]), now, folder)], MONTH_LOG_SCHEMA)
        record.write.mode("append").parquet(f"{self.path}/months")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MONTH_LOG_SCHEMA).parquet(f"{self.path}/months")
        except AnalysisException:
            return None

    def run(self, product: DataFrame, sales: DataFrame, calendar: DataFrame, span: DateWindow, stop_after: int | None = None) -> DataFrame:
        """Build every month of ``span`` not yet finished; ``stop_after`` ends
        the run after that many new months (to resume later)."""
        done = self.finished_months()
        built = 0
        for month in span.months():
            if month.start in done:
                continue
            if stop_after is not None and built >= stop_after:
                break
            self._write_month(build_daily_revenue(product, sales, calendar, month), month)
            built += 1
        return self.read()

    def rebuild(self, product: DataFrame, sales: DataFrame, calendar: DataFrame, months: list[dt.date]) -> DataFrame:
        """Rebuild the given months (for instance those
        ``windows_needing_rebuild`` reports) in place; each month is replaced
        whole by one job and logged again."""
        for first in sorted(set(months)):
            month = DateWindow.month(first.year, first.month)
            self._write_month(build_daily_revenue(product, sales, calendar, month), month)
        return self.read()

    def read(self) -> DataFrame:
        """Rows of the finished months (each month's newest logged folder), with ``month_start``."""
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], "month_start date, sku_id bigint, date_id date, price double, sales bigint, revenue double")
        latest = log.groupBy("month_start").agg(F.max_by("path", "committed_at").alias("path")).collect()
        data = self.spark.read.option("basePath", f"{self.path}/data").parquet(*[r["path"] for r in latest])
        return data.select("month_start", "sku_id", "date_id", "price", "sales", "revenue")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the builds above return.

MONTHLY_REVENUE_BACKFILL_SQL = f"""
SELECT CAST(date_trunc('month', date_id) AS DATE) AS month_start, *
FROM ({build_daily_revenue_sql("2024-01-01", "2025-04-01")})
"""

REVENUE_FOR_REQUESTS_SQL = f"""
WITH valid AS (SELECT request_id, start_day, end_day FROM ({CHECK_WINDOW_REQUESTS_SQL}) WHERE status = 'OK'),
lines AS ({ORDER_LINES_WITH_DAY_SQL}),
daily AS (SELECT sku_id, date_id, CAST(sum(sales) AS BIGINT) AS sales FROM lines GROUP BY sku_id, date_id),
slots AS (SELECT v.request_id, c.date_id FROM valid v JOIN calendar c ON c.date_id >= v.start_day AND c.date_id < v.end_day)
SELECT s.request_id, p.sku_id, s.date_id, p.price, coalesce(d.sales, 0) AS sales, p.price * coalesce(d.sales, 0) AS revenue
FROM product p CROSS JOIN slots s
LEFT JOIN daily d ON d.sku_id = p.sku_id AND d.date_id = s.date_id
"""
