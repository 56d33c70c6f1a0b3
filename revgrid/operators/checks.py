"""Data-quality checks with verdicts.

Each check returns one row (``check_table_volumes`` and
``check_window_requests`` one per table or request): its metrics, a
``status`` of ``OK``, ``WARNING``, ``ERROR`` or ``CRITICAL`` and a
``message``. The first matching condition decides the status.

Checks over the same table take their counts from one shared aggregate
(``sales_facts``, ``revenue_facts``), so when a report combines them Spark
reuses that aggregate's exchange and scans the table once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revgrid.functions.dates import MICROS_PER_DAY, ORDER_DAY_SQL, DateWindow, day_start_micros, strict_date, utc_timestamp
from revgrid.functions.text import is_nan_or_null
from revgrid.operators.calendar import calendar_gaps, calendar_in_window
from revgrid.operators.profiling import (
    anomalous_days,
    daily_total_revenue,
    duplicate_keys,
    orphan_count,
    revenue_profile,
    revenue_thresholds,
)
from revgrid.operators.revenue import with_order_day
from revgrid.sources.tables import scan_table

OK, WARNING, ERROR, CRITICAL = "OK", "WARNING", "ERROR", "CRITICAL"


def _count() -> Column:
    return F.count(F.lit(1))


def _status(*conditions: tuple[Column, str], default: str = OK) -> Column:
    expr = None
    for cond, status in conditions:
        expr = F.when(cond, F.lit(status)) if expr is None else expr.when(cond, F.lit(status))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def _message(status: Column, ok_text: str, bad_template: str, *args: Column) -> Column:
    """``ok_text`` when OK, else ``'<STATUS>: '`` plus the formatted template."""
    return F.when(status == OK, F.lit(ok_text)).otherwise(
        F.concat(status, F.lit(": "), F.format_string(bad_template, *args) if args else F.lit(bad_template))
    )


def _verdict(df: DataFrame, metrics: list[str], status: Column, ok_text: str, bad_template: str, *args: Column) -> DataFrame:
    tmp = df.withColumn("status", status)
    return tmp.select(*metrics, "status", _message(F.col("status"), ok_text, bad_template, *args).alias("message"))


def _key_missing(df: DataFrame, key: str) -> Column:
    c = F.col(key)
    if isinstance(df.schema[key].dataType, T.StringType):
        return c.isNull() | (c == "")
    return c.isNull()


# ---------------------------------------------------------------------------
# Prerequisites and windows


def table_exists(spark: SparkSession, source: str) -> bool:
    """Whether a catalog table or Parquet dataset exists (reads metadata only)."""
    if "/" not in source and ":" not in source:
        return spark.catalog.tableExists(source)
    try:
        spark.read.parquet(source).schema
        return True
    except AnalysisException:
        return False


PREREQUISITE_TABLES = {"build": ("product", "sku_sales", "calendar"), "smoke": ("product", "sku_sales", "calendar", "published_revenue"), "audit": ("product", "sku_sales", "calendar", "published_revenue")}


def check_prerequisites(spark: SparkSession, sources: dict[str, str], mode: str = "build") -> DataFrame:
    """Names the first missing input table, then the first empty one.

    ``sources`` maps table names to locations. ``mode`` is ``'build'``,
    ``'smoke'`` (both also need rows in product and calendar) or ``'audit'``
    (existence only; a failure is ``CRITICAL``). Empty order lines are allowed.
    """
    if mode not in PREREQUISITE_TABLES:
        raise ValueError(f"mode must be one of {sorted(PREREQUISITE_TABLES)}")
    names = PREREQUISITE_TABLES[mode]
    exists = {n: table_exists(spark, sources[n]) for n in names}
    missing = next((n for n in names if not exists[n]), None)
    empty = None
    if mode != "audit":
        empty = next((n for n in ("product", "calendar") if exists[n] and scan_table(spark, sources[n]).isEmpty()), None)
    bad = CRITICAL if mode == "audit" else ERROR
    status = OK if missing is None and empty is None else bad
    if status == OK:
        message = f"all inputs present ({mode})"
    elif missing:
        message = f"{status}: table {missing} does not exist"
    else:
        message = f"{status}: table {empty} has no rows"
    schema = "missing_table string, empty_table string, status string, message string"
    return spark.createDataFrame([(missing, empty, status, message)], schema)


def check_windows(requests: DataFrame, calendar: DataFrame) -> DataFrame:
    """Checks each requested window ``[start_date, end_date_excl)`` given as text.

    A bound is valid only when it is exactly ``yyyy-MM-dd`` naming a real
    date. ``reason`` is the first of ``unset``, ``bad_start``, ``bad_end``,
    ``empty_range`` and ``no_calendar_days`` that applies. ``calendar_days``
    counts calendar rows in the window, repeats included.

    Each valid window is expanded to its days and equi-joined with the
    calendar's per-day row counts, so the work grows with the requested
    days, never with requests times calendar.
    """
    parsed = requests.select(
        "request_id",
        "start_date",
        "end_date_excl",
        strict_date("start_date").alias("start_day"),
        strict_date("end_date_excl").alias("end_day"),
    )
    both = F.col("start_day").isNotNull() & F.col("end_day").isNotNull()
    spans = parsed.where(both & (F.col("start_day") < F.col("end_day"))).select(
        "request_id", F.explode(F.sequence("start_day", F.date_sub("end_day", 1))).alias("date_id")
    )
    per_day = calendar.groupBy("date_id").agg(_count().alias("copies"))
    days = spans.join(per_day, "date_id").groupBy("request_id").agg(F.sum("copies").alias("_days"))

    def unset(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    out = parsed.join(days, "request_id", "left").withColumn(
        "calendar_days", F.when(both, F.coalesce(F.col("_days"), F.lit(0)).cast("long"))
    )
    reason = (
        F.when(unset("start_date") | unset("end_date_excl"), F.lit("unset"))
        .when(F.col("start_day").isNull(), F.lit("bad_start"))
        .when(F.col("end_day").isNull(), F.lit("bad_end"))
        .when(F.col("start_day") >= F.col("end_day"), F.lit("empty_range"))
        .when(F.col("calendar_days") == 0, F.lit("no_calendar_days"))
    )
    out = out.withColumn("reason", reason).withColumn("status", F.when(F.col("reason").isNotNull(), F.lit(ERROR)).otherwise(F.lit(OK)))
    message = F.when(F.col("status") == OK, F.format_string("window has %d calendar day(s)", F.col("calendar_days"))).otherwise(
        F.concat(F.lit("ERROR: window rejected ("), F.col("reason"), F.lit(")"))
    )
    return out.select("request_id", "start_day", "end_day", "calendar_days", "reason", "status", message.alias("message"))


def check_series(numbers: DataFrame, rows: Column) -> DataFrame:
    """Size and bounds of a number series ``n``; ERROR when it does not hold ``rows`` numbers."""
    facts = numbers.agg(_count().alias("row_count"), F.min("n").alias("min_number"), F.max("n").alias("max_number"))
    facts = facts.withColumn("_due", rows)
    status = _status((F.col("row_count") != F.col("_due"), ERROR))
    return _verdict(
        facts, ["row_count", "min_number", "max_number"], status, "every row has its number", "numbers are missing for rows: %d due", F.col("_due"))


def check_window(spark: SparkSession, calendar: DataFrame, start: str | None, end_excl: str | None) -> DataFrame:
    """:func:`check_windows` for one window given by its two bound texts."""
    req = spark.createDataFrame([(0, start, end_excl)], "request_id bigint, start_date string, end_date_excl string")
    return check_windows(req, calendar).drop("request_id")


# ---------------------------------------------------------------------------
# Calendar


def check_calendar_span(calendar: DataFrame, window: DateWindow) -> DataFrame:
    """Row count, first and last day of the whole calendar; ERROR when the
    row count differs from the window's length."""
    facts = calendar.agg(_count().alias("calendar_rows"), F.min("date_id").alias("first_date"), F.max("date_id").alias("last_date"))
    status = _status((F.col("calendar_rows") != window.days, ERROR))
    return _verdict(facts, ["calendar_rows", "first_date", "last_date"], status, f"calendar holds the {window.days} days of {window}", f"calendar has %d rows for a window of {window.days} days", F.col("calendar_rows"))


def check_calendar_gaps(calendar: DataFrame) -> DataFrame:
    """Number of gaps (runs of missing days) between stored days; WARNING if any."""
    facts = calendar_gaps(calendar).agg(F.count_if(F.col("gap_days") > 1).alias("gap_count"))
    return _verdict(facts, ["gap_count"], _status((F.col("gap_count") > 0, WARNING)), "no gaps between calendar days", "%d gap(s) between calendar days", F.col("gap_count"))


def check_duplicate_dates(calendar: DataFrame) -> DataFrame:
    """Number of days stored more than once; ERROR if any."""
    facts = duplicate_keys(calendar, "date_id").agg(_count().alias("duplicate_date_count"))
    return _verdict(facts, ["duplicate_date_count"], _status((F.col("duplicate_date_count") > 0, ERROR)), "no repeated calendar days", "%d calendar day(s) stored more than once", F.col("duplicate_date_count"))


# ---------------------------------------------------------------------------
# Product


def product_facts(product: DataFrame) -> DataFrame:
    """One fused aggregate over the products behind the SKU and price checks."""
    price = F.col("price")
    usable = F.when(~is_nan_or_null(price), price)
    return product.agg(
        _count().alias("_rows"),
        F.count_if(_key_missing(product, "sku_id")).alias("missing_sku_count"),
        F.count_if(is_nan_or_null(price) | (price < 0)).alias("invalid_price_count"),
        F.min(usable).alias("min_price"),
        F.max(usable).alias("max_price"),
    )


def check_product_skus(product: DataFrame) -> DataFrame:
    """Rows with a missing SKU; ERROR if any or if the table is empty."""
    facts = product_facts(product)
    status = _status((F.col("_rows") == 0, ERROR), (F.col("missing_sku_count") > 0, ERROR))
    return _verdict(facts, ["missing_sku_count"], status, "every product has a SKU", "%d product row(s) without a SKU (of %d)", F.col("missing_sku_count"), F.col("_rows"))


def check_product_prices(product: DataFrame) -> DataFrame:
    """Rows with a null, NaN or negative price (zero is valid), with the price range."""
    facts = product_facts(product)
    status = _status((F.col("_rows") == 0, ERROR), (F.col("invalid_price_count") > 0, ERROR))
    return _verdict(facts, ["invalid_price_count", "min_price", "max_price"], status, "every price is set and not negative", "%d product row(s) with a missing or negative price", F.col("invalid_price_count"))


def check_duplicate_skus(product: DataFrame) -> DataFrame:
    """Number of SKU values (null counted as one) on two or more rows; ERROR if any."""
    facts = duplicate_keys(product, "sku_id").agg(_count().alias("duplicate_sku_count"))
    return _verdict(facts, ["duplicate_sku_count"], _status((F.col("duplicate_sku_count") > 0, ERROR)), "every SKU is on one row", "%d SKU(s) on more than one product row", F.col("duplicate_sku_count"))


# ---------------------------------------------------------------------------
# Order lines


def sales_facts(sales: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One fused aggregate over the order lines behind the field, future,
    freshness and volume checks."""
    as_of_day = as_of.date()
    units = F.col("sales")
    day = F.col("_day")
    return with_order_day(sales, "orderdate_utc").withColumnRenamed("date_id", "_day").agg(
        _count().alias("row_count"),
        F.count_if(F.col("sku_id").isNull()).alias("missing_sku"),
        F.count_if(F.col("orderdate_utc").isNull()).alias("missing_date"),
        F.count_if(units.isNull() | (units < 0)).alias("invalid_sales"),
        F.count_if(F.col("orderdate_utc").isNotNull() & day.isNull()).alias("unparseable_date"),
        F.count_if(day > F.lit(as_of_day)).alias("future_date_count"),
        F.max(day).alias("latest_sales_date"),
    )


def check_sales_fields(sales: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Missing SKUs, missing order times and invalid units (ERROR if any, or no
    lines), plus unparseable order times as a metric only.

    ``as_of`` does not change the result; passing the audit's check time lets
    a report share one aggregate with the future and freshness checks."""
    facts = sales_facts(sales, as_of or dt.datetime(1970, 1, 1))
    bad = (F.col("missing_sku") > 0) | (F.col("missing_date") > 0) | (F.col("invalid_sales") > 0)
    status = _status((F.col("row_count") == 0, ERROR), (bad, ERROR))
    return _verdict(
        facts,
        ["missing_sku", "missing_date", "invalid_sales", "unparseable_date"],
        status,
        "order-line fields are complete",
        "%d missing SKU(s), %d missing order time(s), %d invalid unit count(s)",
        F.col("missing_sku"), F.col("missing_date"), F.col("invalid_sales"),
    )


def check_future_sales(sales: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Lines whose order day is after the check's day; WARNING if any."""
    facts = sales_facts(sales, as_of)
    return _verdict(facts, ["future_date_count"], _status((F.col("future_date_count") > 0, WARNING)), "no order lines dated in the future", "%d order line(s) dated after " + as_of.date().isoformat(), F.col("future_date_count"))


def check_orphan_sales(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Lines (not SKUs) over all history whose SKU matches no product; ERROR if any."""
    facts = orphan_count(sales.select("sku_id"), product, "sku_id").select(F.col("orphans").alias("orphaned_sku_count"))
    return _verdict(facts, ["orphaned_sku_count"], _status((F.col("orphaned_sku_count") > 0, ERROR)), "every order line names a known product", "%d order line(s) with an unknown or missing SKU", F.col("orphaned_sku_count"))


def check_freshness(sales: DataFrame, as_of: dt.datetime, recent: float = 7, stale: float = 30) -> DataFrame:
    """Age of the newest order day at ``as_of``: ``recent`` (<= 7 days, OK),
    ``ageing`` (<= 30) or ``stale`` (WARNING). The verdict uses the fractional
    age since that day's midnight UTC; ``days_old`` truncates it."""
    facts = sales_facts(sales, as_of)
    age = (F.unix_micros(utc_timestamp(as_of)) - day_start_micros("latest_sales_date")) / F.lit(float(MICROS_PER_DAY))
    facts = facts.select(
        "latest_sales_date",
        F.lit(as_of.date()).alias("as_of_date"),
        age.cast("long").alias("days_old"),
        F.when(age.isNull(), F.lit("stale")).when(age <= recent, F.lit("recent")).when(age <= stale, F.lit("ageing")).otherwise(F.lit("stale")).alias("freshness"),
    )
    status = _status((F.col("freshness") != "recent", WARNING))
    return _verdict(facts, ["latest_sales_date", "as_of_date", "days_old", "freshness"], status, "order lines are recent", "newest order day is %s (%s)", F.coalesce(F.col("latest_sales_date").cast("string"), F.lit("none")), F.col("freshness"))


# ---------------------------------------------------------------------------
# Published revenue


def revenue_facts(revenue: DataFrame, high_volume_limit: int = 10_000, tolerance: float = 0.01) -> DataFrame:
    """One fused aggregate over the revenue table behind the formula, volume,
    field, completeness and bounds checks."""
    price, units, rev = F.col("price"), F.col("sales"), F.col("revenue")
    complete = ~is_nan_or_null(price) & units.isNotNull() & ~is_nan_or_null(rev)
    high = units > high_volume_limit
    return revenue.agg(
        _count().alias("row_count"),
        F.count_if(complete & (F.abs(rev - price * units) > tolerance)).alias("calculation_error_count"),
        F.count_if(high).alias("high_volume_count"),
        F.max(F.when(high, units)).alias("max_sales_volume"),
        F.count_if(units < 0).alias("neg_sales"),
        F.count_if(rev < 0).alias("neg_revenue"),
        F.count_if(units.isNull()).alias("null_sales"),
        F.count_if(is_nan_or_null(rev)).alias("null_revenue"),
        F.count_if(_key_missing(revenue, "sku_id")).alias("null_empty_sku"),
        F.count_if(F.col("date_id").isNull()).alias("null_dates"),
        F.min("date_id").alias("first_date"),
        F.max("date_id").alias("last_date"),
    )


def check_revenue_formula(revenue: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Rows whose revenue is off from price times units by more than ``tolerance``."""
    facts = revenue_facts(revenue, tolerance=tolerance)
    return _verdict(facts, ["calculation_error_count"], _status((F.col("calculation_error_count") > 0, ERROR)), "revenue equals price times units", "%d row(s) where revenue is not price times units", F.col("calculation_error_count"))


def check_high_volume(revenue: DataFrame, limit: int = 10_000) -> DataFrame:
    """SKU-days above ``limit`` units and the largest such volume; WARNING if any."""
    facts = revenue_facts(revenue, high_volume_limit=limit)
    return _verdict(facts, ["high_volume_count", "max_sales_volume"], _status((F.col("high_volume_count") > 0, WARNING)), f"no SKU-day above {limit} units", f"%d SKU-day(s) above {limit} units", F.col("high_volume_count"))


def check_revenue_fields(revenue: DataFrame) -> DataFrame:
    """Negative and missing values; ERROR if any, or if the table is empty."""
    facts = revenue_facts(revenue)
    cols = ["neg_sales", "neg_revenue", "null_sales", "null_revenue", "null_empty_sku", "null_dates"]
    any_bad = F.greatest(*[F.col(c) for c in cols]) > 0
    status = _status((F.col("row_count") == 0, ERROR), (any_bad, ERROR))
    return _verdict(facts, cols, status, "no negative or missing revenue fields", "%d negative unit, %d negative revenue, %d null unit, %d null revenue, %d missing SKU, %d missing day value(s)", *[F.col(c) for c in cols])


def check_revenue_bounds(revenue: DataFrame, window: DateWindow) -> DataFrame:
    """Profile of the table; ERROR when its days leave the window. Empty is OK."""
    facts = revenue_profile(revenue)
    outside = (F.col("first_date") < F.lit(window.start)) | (F.col("last_date") >= F.lit(window.end_excl))
    status = _status((F.coalesce(outside, F.lit(False)), ERROR))
    return _verdict(facts, ["total_rows", "unique_skus", "unique_dates", "first_date", "last_date"], status, f"all days inside {window}", f"days from %s to %s leave {window}", F.col("first_date").cast("string"), F.col("last_date").cast("string"))


def _expected(product: DataFrame, calendar: DataFrame, window: DateWindow) -> Column:
    cal_rows = calendar_in_window(calendar, window).agg(_count()).scalar()
    return (product.agg(_count()).scalar() * cal_rows).cast("long")


def check_completeness(revenue: DataFrame, product: DataFrame, calendar: DataFrame, window: DateWindow) -> DataFrame:
    """Product rows times calendar rows in the window against all revenue rows."""
    facts = revenue_facts(revenue).select(_expected(product, calendar, window).alias("expected_rows"), F.col("row_count").alias("actual_rows"))
    return _verdict(facts, ["expected_rows", "actual_rows"], _status((F.col("expected_rows") != F.col("actual_rows"), ERROR)), "row count matches products times days", "%d rows where %d are expected", F.col("actual_rows"), F.col("expected_rows"))


def check_build(revenue: DataFrame, product: DataFrame, calendar: DataFrame, window: DateWindow) -> DataFrame:
    """Profile and negative counts of a built table; ERROR only when the row
    count differs from product rows times calendar rows in the window."""
    prof = revenue_profile(revenue)
    negs = revenue.agg(F.count_if(F.col("sales") < 0).alias("negative_sales"), F.count_if(F.col("revenue") < 0).alias("negative_revenue"))
    facts = prof.select(
        "*",
        negs.select("negative_sales").scalar().alias("negative_sales"),
        negs.select("negative_revenue").scalar().alias("negative_revenue"),
        _expected(product, calendar, window).alias("expected_rows"),
    )
    metrics = ["total_rows", "unique_skus", "unique_dates", "first_date", "last_date", "negative_sales", "negative_revenue", "expected_rows"]
    return _verdict(facts, metrics, _status((F.col("total_rows") != F.col("expected_rows"), ERROR)), "build holds products times days rows", "build has %d rows where %d are expected", F.col("total_rows"), F.col("expected_rows"))


def check_revenue_skus(revenue: DataFrame, product: DataFrame) -> DataFrame:
    """Revenue rows whose SKU matches no product; ERROR if any."""
    facts = orphan_count(revenue.select("sku_id"), product, "sku_id").select(F.col("orphans").alias("invalid_revenue_sku_count"))
    return _verdict(facts, ["invalid_revenue_sku_count"], _status((F.col("invalid_revenue_sku_count") > 0, ERROR)), "every revenue row names a known product", "%d revenue row(s) with an unknown or missing SKU", F.col("invalid_revenue_sku_count"))


def check_revenue_dates(revenue: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue rows whose day is not in the calendar; ERROR if any."""
    facts = orphan_count(revenue.select("date_id"), calendar, "date_id").select(F.col("orphans").alias("invalid_revenue_date_count"))
    return _verdict(facts, ["invalid_revenue_date_count"], _status((F.col("invalid_revenue_date_count") > 0, ERROR)), "every revenue day is in the calendar", "%d revenue row(s) on a day missing from the calendar", F.col("invalid_revenue_date_count"))


def check_revenue_anomalies(revenue: DataFrame, high: float = 3.0, low: float = 0.1) -> DataFrame:
    """Days whose total revenue is above ``high`` or below ``low`` times the mean day."""
    daily = daily_total_revenue(revenue)
    thresholds = revenue_thresholds(daily, high, low)
    count = anomalous_days(daily, thresholds).agg(_count()).scalar()
    facts = thresholds.select(count.alias("anomaly_count"), "avg_revenue", "high_threshold", "low_threshold")
    return _verdict(facts, ["anomaly_count", "avg_revenue", "high_threshold", "low_threshold"], _status((F.col("anomaly_count") > 0, WARNING)), "no anomalous revenue days", "%d day(s) with anomalous total revenue", F.col("anomaly_count"))


# ---------------------------------------------------------------------------
# Volumes

DEFAULT_MINIMUMS = {"product": 10, "sku_sales": 100, "calendar": 30}


def check_table_volumes(tables: dict[str, DataFrame], minimums: dict[str, int] | None = None) -> DataFrame:
    """Row count per table; ERROR when empty, WARNING below its minimum."""
    minimums = DEFAULT_MINIMUMS if minimums is None else minimums
    parts = []
    for name, df in tables.items():
        minimum = minimums.get(name)
        facts = df.agg(_count().alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        rows = F.col("row_count")
        conds = [(rows == 0, ERROR)] + ([(rows < minimum, WARNING)] if minimum is not None else [])
        text = f"below the minimum of {minimum} rows" if minimum is not None else "empty"
        parts.append(_verdict(facts, ["table_name", "row_count"], _status(*conds), f"{name} volume is fine", f"{name} has %d rows, {text}", rows))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the checks above return for the
# standard run: builds for January 2025, the published table's month
# (December 2024) and a check time of 2025-04-08 12:00 UTC.


def _verdict_sql(inner: str, metrics: str, status: str, ok_text: str, template: str, args: str = "") -> str:
    bad = f"printf('{template}', {args})" if args else f"'{template}'"
    return f"""
SELECT {metrics}, status,
       CASE WHEN status = 'OK' THEN '{ok_text}' ELSE status || ': ' || {bad} END AS message
FROM (SELECT *, {status} AS status FROM ({inner}))
"""


_DEC = "date_id >= DATE '2024-12-01' AND date_id < DATE '2025-01-01'"
_DEC_TEXT = "[2024-12-01, 2025-01-01)"
_AS_OF_SQL = "TIMESTAMP '2025-04-08 12:00:00'"
_LINE_DAYS_SQL = f"SELECT *, {ORDER_DAY_SQL.format(c='orderdate_utc')} AS day FROM sku_sales"

CHECK_SERIES_SQL = """
SELECT count(*) AS row_count, CASE WHEN count(*) > 0 THEN 0 END AS min_number, CASE WHEN count(*) > 0 THEN count(*) - 1 END AS max_number,
       'OK' AS status, 'every row has its number' AS message
FROM sku_sales
"""

CHECK_CALENDAR_SPAN_SQL = _verdict_sql(
    "SELECT count(*) AS calendar_rows, min(date_id) AS first_date, max(date_id) AS last_date FROM calendar",
    "calendar_rows, first_date, last_date",
    "CASE WHEN calendar_rows <> 31 THEN 'ERROR' ELSE 'OK' END",
    "calendar holds the 31 days of [2025-01-01, 2025-02-01)",
    "calendar has %d rows for a window of 31 days",
    "calendar_rows",
)

CHECK_CALENDAR_GAPS_SQL = _verdict_sql(
    "SELECT count(*) FILTER (WHERE date_id - prev > 1) AS gap_count FROM (SELECT date_id, lag(date_id) OVER (ORDER BY date_id) AS prev FROM calendar)",
    "gap_count",
    "CASE WHEN gap_count > 0 THEN 'WARNING' ELSE 'OK' END",
    "no gaps between calendar days",
    "%d gap(s) between calendar days",
    "gap_count",
)

CHECK_DUPLICATE_DATES_SQL = _verdict_sql(
    "SELECT count(*) AS duplicate_date_count FROM (SELECT date_id FROM calendar GROUP BY date_id HAVING count(*) > 1)",
    "duplicate_date_count",
    "CASE WHEN duplicate_date_count > 0 THEN 'ERROR' ELSE 'OK' END",
    "no repeated calendar days",
    "%d calendar day(s) stored more than once",
    "duplicate_date_count",
)

CHECK_PRODUCT_SKUS_SQL = _verdict_sql(
    "SELECT count(*) AS n, count(*) FILTER (WHERE sku_id IS NULL) AS missing_sku_count FROM product",
    "missing_sku_count",
    "CASE WHEN n = 0 OR missing_sku_count > 0 THEN 'ERROR' ELSE 'OK' END",
    "every product has a SKU",
    "%d product row(s) without a SKU (of %d)",
    "missing_sku_count, n",
)

CHECK_PRODUCT_PRICES_SQL = _verdict_sql(
    """SELECT count(*) AS n, count(*) FILTER (WHERE price IS NULL OR isnan(price) OR price < 0) AS invalid_price_count,
              min(price) FILTER (WHERE NOT isnan(price)) AS min_price, max(price) FILTER (WHERE NOT isnan(price)) AS max_price
       FROM product""",
    "invalid_price_count, min_price, max_price",
    "CASE WHEN n = 0 OR invalid_price_count > 0 THEN 'ERROR' ELSE 'OK' END",
    "every price is set and not negative",
    "%d product row(s) with a missing or negative price",
    "invalid_price_count",
)

CHECK_DUPLICATE_SKUS_SQL = _verdict_sql(
    "SELECT count(*) AS duplicate_sku_count FROM (SELECT sku_id FROM product GROUP BY sku_id HAVING count(*) > 1)",
    "duplicate_sku_count",
    "CASE WHEN duplicate_sku_count > 0 THEN 'ERROR' ELSE 'OK' END",
    "every SKU is on one row",
    "%d SKU(s) on more than one product row",
    "duplicate_sku_count",
)

CHECK_SALES_FIELDS_SQL = _verdict_sql(
    f"""SELECT count(*) AS n, count(*) FILTER (WHERE sku_id IS NULL) AS missing_sku,
              count(*) FILTER (WHERE orderdate_utc IS NULL) AS missing_date,
              count(*) FILTER (WHERE sales IS NULL OR sales < 0) AS invalid_sales,
              count(*) FILTER (WHERE orderdate_utc IS NOT NULL AND day IS NULL) AS unparseable_date
       FROM ({_LINE_DAYS_SQL})""",
    "missing_sku, missing_date, invalid_sales, unparseable_date",
    "CASE WHEN n = 0 OR missing_sku > 0 OR missing_date > 0 OR invalid_sales > 0 THEN 'ERROR' ELSE 'OK' END",
    "order-line fields are complete",
    "%d missing SKU(s), %d missing order time(s), %d invalid unit count(s)",
    "missing_sku, missing_date, invalid_sales",
)

CHECK_FUTURE_SALES_SQL = _verdict_sql(
    f"SELECT count(*) FILTER (WHERE day > DATE '2025-04-08') AS future_date_count FROM ({_LINE_DAYS_SQL})",
    "future_date_count",
    "CASE WHEN future_date_count > 0 THEN 'WARNING' ELSE 'OK' END",
    "no order lines dated in the future",
    "%d order line(s) dated after 2025-04-08",
    "future_date_count",
)

CHECK_ORPHAN_SALES_SQL = _verdict_sql(
    """SELECT count(*) AS orphaned_sku_count FROM sku_sales s
       WHERE s.sku_id IS NULL OR NOT EXISTS (SELECT 1 FROM product p WHERE p.sku_id = s.sku_id)""",
    "orphaned_sku_count",
    "CASE WHEN orphaned_sku_count > 0 THEN 'ERROR' ELSE 'OK' END",
    "every order line names a known product",
    "%d order line(s) with an unknown or missing SKU",
    "orphaned_sku_count",
)

CHECK_FRESHNESS_SQL = _verdict_sql(
    f"""SELECT latest_sales_date, DATE '2025-04-08' AS as_of_date, CAST(trunc(age) AS BIGINT) AS days_old,
              CASE WHEN age IS NULL THEN 'stale' WHEN age <= 7 THEN 'recent' WHEN age <= 30 THEN 'ageing' ELSE 'stale' END AS freshness
       FROM (SELECT latest_sales_date,
                    (epoch({_AS_OF_SQL}) - epoch(CAST(latest_sales_date AS TIMESTAMP))) / 86400.0 AS age
             FROM (SELECT max(day) AS latest_sales_date FROM ({_LINE_DAYS_SQL})))""",
    "latest_sales_date, as_of_date, days_old, freshness",
    "CASE WHEN freshness <> 'recent' THEN 'WARNING' ELSE 'OK' END",
    "order lines are recent",
    "newest order day is %s (%s)",
    "coalesce(CAST(latest_sales_date AS VARCHAR), 'none'), freshness",
)

_REVENUE_FACTS_SQL = """
SELECT count(*) AS row_count,
  count(*) FILTER (WHERE price IS NOT NULL AND NOT isnan(price) AND sales IS NOT NULL AND revenue IS NOT NULL
                   AND NOT isnan(revenue) AND abs(revenue - price * sales) > 0.01) AS calculation_error_count,
  count(*) FILTER (WHERE sales > 10000) AS high_volume_count,
  max(sales) FILTER (WHERE sales > 10000) AS max_sales_volume,
  count(*) FILTER (WHERE sales < 0) AS neg_sales, count(*) FILTER (WHERE revenue < 0) AS neg_revenue,
  count(*) FILTER (WHERE sales IS NULL) AS null_sales, count(*) FILTER (WHERE revenue IS NULL OR isnan(revenue)) AS null_revenue,
  count(*) FILTER (WHERE sku_id IS NULL) AS null_empty_sku, count(*) FILTER (WHERE date_id IS NULL) AS null_dates
FROM published_revenue
"""

CHECK_REVENUE_FORMULA_SQL = _verdict_sql(
    _REVENUE_FACTS_SQL,
    "calculation_error_count",
    "CASE WHEN calculation_error_count > 0 THEN 'ERROR' ELSE 'OK' END",
    "revenue equals price times units",
    "%d row(s) where revenue is not price times units",
    "calculation_error_count",
)

CHECK_HIGH_VOLUME_SQL = _verdict_sql(
    _REVENUE_FACTS_SQL,
    "high_volume_count, max_sales_volume",
    "CASE WHEN high_volume_count > 0 THEN 'WARNING' ELSE 'OK' END",
    "no SKU-day above 10000 units",
    "%d SKU-day(s) above 10000 units",
    "high_volume_count",
)

CHECK_REVENUE_FIELDS_SQL = _verdict_sql(
    _REVENUE_FACTS_SQL,
    "neg_sales, neg_revenue, null_sales, null_revenue, null_empty_sku, null_dates",
    "CASE WHEN row_count = 0 OR greatest(neg_sales, neg_revenue, null_sales, null_revenue, null_empty_sku, null_dates) > 0 THEN 'ERROR' ELSE 'OK' END",
    "no negative or missing revenue fields",
    "%d negative unit, %d negative revenue, %d null unit, %d null revenue, %d missing SKU, %d missing day value(s)",
    "neg_sales, neg_revenue, null_sales, null_revenue, null_empty_sku, null_dates",
)

_PROFILE_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT sku_id) AS unique_skus, count(DISTINCT date_id) AS unique_dates,
       min(date_id) AS first_date, max(date_id) AS last_date FROM published_revenue
"""

CHECK_REVENUE_BOUNDS_SQL = _verdict_sql(
    _PROFILE_SQL,
    "total_rows, unique_skus, unique_dates, first_date, last_date",
    "CASE WHEN coalesce(first_date < DATE '2024-12-01' OR last_date >= DATE '2025-01-01', false) THEN 'ERROR' ELSE 'OK' END",
    f"all days inside {_DEC_TEXT}",
    f"days from %s to %s leave {_DEC_TEXT}",
    "CAST(first_date AS VARCHAR), CAST(last_date AS VARCHAR)",
)

_EXPECTED_DEC_SQL = f"(SELECT count(*) FROM product) * (SELECT count(*) FROM calendar WHERE {_DEC})"

CHECK_COMPLETENESS_SQL = _verdict_sql(
    f"SELECT {_EXPECTED_DEC_SQL} AS expected_rows, (SELECT count(*) FROM published_revenue) AS actual_rows",
    "expected_rows, actual_rows",
    "CASE WHEN expected_rows <> actual_rows THEN 'ERROR' ELSE 'OK' END",
    "row count matches products times days",
    "%d rows where %d are expected",
    "actual_rows, expected_rows",
)

CHECK_BUILD_SQL = _verdict_sql(
    f"""SELECT *, (SELECT count(*) FROM published_revenue WHERE sales < 0) AS negative_sales,
              (SELECT count(*) FROM published_revenue WHERE revenue < 0) AS negative_revenue,
              {_EXPECTED_DEC_SQL} AS expected_rows
       FROM ({_PROFILE_SQL})""",
    "total_rows, unique_skus, unique_dates, first_date, last_date, negative_sales, negative_revenue, expected_rows",
    "CASE WHEN total_rows <> expected_rows THEN 'ERROR' ELSE 'OK' END",
    "build holds products times days rows",
    "build has %d rows where %d are expected",
    "total_rows, expected_rows",
)

CHECK_REVENUE_SKUS_SQL = _verdict_sql(
    """SELECT count(*) AS invalid_revenue_sku_count FROM published_revenue r
       WHERE r.sku_id IS NULL OR NOT EXISTS (SELECT 1 FROM product p WHERE p.sku_id = r.sku_id)""",
    "invalid_revenue_sku_count",
    "CASE WHEN invalid_revenue_sku_count > 0 THEN 'ERROR' ELSE 'OK' END",
    "every revenue row names a known product",
    "%d revenue row(s) with an unknown or missing SKU",
    "invalid_revenue_sku_count",
)

CHECK_REVENUE_DATES_SQL = _verdict_sql(
    """SELECT count(*) AS invalid_revenue_date_count FROM published_revenue r
       WHERE r.date_id IS NULL OR NOT EXISTS (SELECT 1 FROM calendar c WHERE c.date_id = r.date_id)""",
    "invalid_revenue_date_count",
    "CASE WHEN invalid_revenue_date_count > 0 THEN 'ERROR' ELSE 'OK' END",
    "every revenue day is in the calendar",
    "%d revenue row(s) on a day missing from the calendar",
    "invalid_revenue_date_count",
)

CHECK_REVENUE_ANOMALIES_SQL = _verdict_sql(
    """WITH d AS (SELECT date_id, sum(revenue) AS t FROM published_revenue GROUP BY date_id),
            th AS (SELECT avg(t) AS avg_revenue, 3 * avg(t) AS high_threshold, 0.1 * avg(t) AS low_threshold FROM d)
       SELECT (SELECT count(*) FROM d, th WHERE d.t > th.high_threshold OR d.t < th.low_threshold) AS anomaly_count, th.* FROM th""",
    "anomaly_count, avg_revenue, high_threshold, low_threshold",
    "CASE WHEN anomaly_count > 0 THEN 'WARNING' ELSE 'OK' END",
    "no anomalous revenue days",
    "%d day(s) with anomalous total revenue",
    "anomaly_count",
)


def _volume_sql(name: str, minimum: int | None) -> str:
    low = f"WHEN row_count < {minimum} THEN 'WARNING' " if minimum is not None else ""
    text = f"below the minimum of {minimum} rows" if minimum is not None else "empty"
    return _verdict_sql(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}",
        "table_name, row_count",
        f"CASE WHEN row_count = 0 THEN 'ERROR' {low}ELSE 'OK' END",
        f"{name} volume is fine",
        f"{name} has %d rows, {text}",
        "row_count",
    )


CHECK_TABLE_VOLUMES_SQL = "\nUNION ALL\n".join(
    _volume_sql(n, m) for n, m in (("product", 10), ("sku_sales", 100), ("calendar", 30), ("published_revenue", None))
)

CHECK_PREREQUISITES_SQL = """
SELECT CAST(NULL AS VARCHAR) AS missing_table, empty_table,
       CASE WHEN empty_table IS NULL THEN 'OK' ELSE 'ERROR' END AS status,
       CASE WHEN empty_table IS NULL THEN 'all inputs present (build)' ELSE 'ERROR: table ' || empty_table || ' has no rows' END AS message
FROM (SELECT CASE WHEN (SELECT count(*) FROM product) = 0 THEN 'product'
                  WHEN (SELECT count(*) FROM calendar) = 0 THEN 'calendar' END AS empty_table)
"""

CHECK_WINDOW_REQUESTS_SQL = """
WITH r AS (
  SELECT request_id, start_date, end_date_excl,
         CASE WHEN regexp_full_match(start_date, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(start_date AS DATE) END AS start_day,
         CASE WHEN regexp_full_match(end_date_excl, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(end_date_excl AS DATE) END AS end_day
  FROM build_requests),
c AS (
  SELECT *, CASE WHEN start_day IS NOT NULL AND end_day IS NOT NULL THEN
              (SELECT count(*) FROM calendar k WHERE k.date_id >= r.start_day AND k.date_id < r.end_day) END AS calendar_days
  FROM r),
v AS (
  SELECT *, CASE WHEN start_date IS NULL OR start_date = '' OR end_date_excl IS NULL OR end_date_excl = '' THEN 'unset'
                 WHEN start_day IS NULL THEN 'bad_start' WHEN end_day IS NULL THEN 'bad_end'
                 WHEN start_day >= end_day THEN 'empty_range' WHEN calendar_days = 0 THEN 'no_calendar_days' END AS reason
  FROM c)
SELECT request_id, start_day, end_day, calendar_days, reason,
       CASE WHEN reason IS NULL THEN 'OK' ELSE 'ERROR' END AS status,
       CASE WHEN reason IS NULL THEN printf('window has %d calendar day(s)', calendar_days)
            ELSE 'ERROR: window rejected (' || reason || ')' END AS message
FROM v
"""
