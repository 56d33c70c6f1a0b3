"""Reports: many checks in one long table, one row per metric.

Report shape: ``section, check_name, table_name, status, message, metric,
value, value_date, value_text, checked_at``. Numbers go in ``value``, dates
in ``value_date`` and texts in ``value_text``. When an input table is
missing, a report consists of the prerequisite check that names it, since the
other checks could not be made.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revgrid.functions.dates import DateWindow, utc_timestamp
from revgrid.operators import checks as C
from revgrid.sources.tables import CALENDAR, PRODUCT, REVENUE, SALES, SCHEMAS, read_declared

REPORT_COLUMNS = ["section", "check_name", "table_name", "status", "message", "metric", "value", "value_date", "value_text", "checked_at"]


def metric_rows(check: DataFrame, section: str, check_name: str, table_name: str | None, checked_at: dt.datetime) -> DataFrame:
    """Unpivot a check's verdict rows into report rows, one per metric column.

    When ``table_name`` is None the check's own ``table_name`` column is used
    (and is not itself a metric).
    """
    fields = [f for f in check.schema.fields if f.name not in ("status", "message", "table_name")]
    entries = []
    for f in fields:
        c = F.col(f.name)
        numeric = isinstance(f.dataType, T.NumericType)
        is_date = isinstance(f.dataType, T.DateType)
        entries.append(
            F.struct(
                F.lit(f.name).alias("metric"),
                (c.cast("double") if numeric else F.lit(None).cast("double")).alias("value"),
                (c if is_date else F.lit(None).cast("date")).alias("value_date"),
                (c.cast("string") if not numeric and not is_date else F.lit(None).cast("string")).alias("value_text"),
            )
        )
    table = F.lit(table_name) if table_name is not None else F.col("table_name")
    return check.select(
        F.lit(section).alias("section"),
        F.lit(check_name).alias("check_name"),
        table.alias("table_name"),
        "status",
        "message",
        F.explode(F.array(*entries)).alias("m"),
    ).select(
        "section", "check_name", "table_name", "status", "message", "m.metric", "m.value", "m.value_date", "m.value_text",
        utc_timestamp(checked_at).alias("checked_at"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _open(spark: SparkSession, sources: dict[str, str]) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Product, order lines, calendar and revenue table."""
    return tuple(read_declared(spark, sources[name], SCHEMAS[name]) for name in (PRODUCT, SALES, CALENDAR, REVENUE))


def smoke_report(spark: SparkSession, sources: dict[str, str], window: DateWindow, checked_at: dt.datetime) -> DataFrame:
    """Post-build smoke checks of the revenue table: inputs present and
    non-empty, the window, completeness, field checks and date bounds."""
    inputs = C.check_prerequisites(spark, sources, "smoke")
    found = metric_rows(inputs, "smoke", "check_prerequisites", PRODUCT, checked_at)
    if inputs.first()["missing_table"]:
        return found
    product, _, calendar, revenue = _open(spark, sources)
    parts = [
        found,
        metric_rows(C.check_window(spark, calendar, window.start.isoformat(), window.end_excl.isoformat()), "smoke", "check_window_requests", CALENDAR, checked_at),
        metric_rows(C.check_completeness(revenue, product, calendar, window), "smoke", "check_completeness", REVENUE, checked_at),
        metric_rows(C.check_revenue_fields(revenue), "smoke", "check_revenue_fields", REVENUE, checked_at),
        metric_rows(C.check_revenue_bounds(revenue, window), "smoke", "check_revenue_bounds", REVENUE, checked_at),
    ]
    return _union(parts)


def quality_report(spark: SparkSession, sources: dict[str, str], window: DateWindow, as_of: dt.datetime) -> DataFrame:
    """The full audit of product, order lines, calendar and revenue table,
    stamped with ``as_of`` (the time of the check)."""
    inputs = C.check_prerequisites(spark, sources, "audit")
    found = metric_rows(inputs, "prerequisites", "check_prerequisites", PRODUCT, as_of)
    if inputs.first()["missing_table"]:
        return found
    product, sales, calendar, revenue = _open(spark, sources)
    specs = [
        ("product", "check_product_skus", PRODUCT, C.check_product_skus(product)),
        ("product", "check_product_prices", PRODUCT, C.check_product_prices(product)),
        ("product", "check_duplicate_skus", PRODUCT, C.check_duplicate_skus(product)),
        ("sales", "check_sales_fields", SALES, C.check_sales_fields(sales, as_of)),
        ("sales", "check_future_sales", SALES, C.check_future_sales(sales, as_of)),
        ("sales", "check_orphan_sales", SALES, C.check_orphan_sales(sales, product)),
        ("calendar", "check_calendar_gaps", CALENDAR, C.check_calendar_gaps(calendar)),
        ("calendar", "check_duplicate_dates", CALENDAR, C.check_duplicate_dates(calendar)),
        ("revenue", "check_revenue_formula", REVENUE, C.check_revenue_formula(revenue)),
        ("revenue", "check_high_volume", REVENUE, C.check_high_volume(revenue)),
        ("revenue", "check_completeness", REVENUE, C.check_completeness(revenue, product, calendar, window)),
        ("revenue", "check_revenue_skus", REVENUE, C.check_revenue_skus(revenue, product)),
        ("revenue", "check_revenue_dates", REVENUE, C.check_revenue_dates(revenue, calendar)),
        ("freshness", "check_freshness", SALES, C.check_freshness(sales, as_of)),
        ("volume", "check_table_volumes", None, C.check_table_volumes({PRODUCT: product, SALES: sales, CALENDAR: calendar, REVENUE: revenue})),
        ("revenue", "check_revenue_anomalies", REVENUE, C.check_revenue_anomalies(revenue)),
    ]
    return _union([found, *(metric_rows(df, section, name, table, as_of) for section, name, table, df in specs)])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the reports as the union of the single checks'
# reference SQL, one row per metric.

_CHECKED_AT_SQL = "TIMESTAMP '2025-04-08 12:00:00'"


def _metric_rows_sql(section: str, check_name: str, table: str | None, check_sql: str, metrics: list[tuple[str, str]]) -> str:
    parts = []
    for metric, kind in metrics:
        value = f"CAST({metric} AS DOUBLE)" if kind == "value" else "CAST(NULL AS DOUBLE)"
        value_date = metric if kind == "date" else "CAST(NULL AS DATE)"
        value_text = f"CAST({metric} AS VARCHAR)" if kind == "text" else "CAST(NULL AS VARCHAR)"
        table_sql = f"'{table}'" if table is not None else "table_name"
        parts.append(
            f"SELECT '{section}' AS section, '{check_name}' AS check_name, {table_sql} AS table_name, status, message, "
            f"'{metric}' AS metric, {value} AS value, {value_date} AS value_date, {value_text} AS value_text, "
            f"{_CHECKED_AT_SQL} AS checked_at FROM ({check_sql})"
        )
    return "\nUNION ALL\n".join(parts)


_SMOKE_PREREQUISITES_SQL = C.CHECK_PREREQUISITES_SQL.replace("(build)", "(smoke)")
_SMOKE_WINDOW_SQL = f"""
SELECT start_day, end_day, calendar_days, reason, status, message FROM ({C.CHECK_WINDOW_REQUESTS_SQL.replace(
    "FROM build_requests", "FROM (SELECT 0 AS request_id, '2024-12-01' AS start_date, '2025-01-01' AS end_date_excl)")})
"""

SMOKE_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _metric_rows_sql("smoke", "check_prerequisites", PRODUCT, _SMOKE_PREREQUISITES_SQL, [("missing_table", "text"), ("empty_table", "text")]),
        _metric_rows_sql("smoke", "check_window_requests", CALENDAR, _SMOKE_WINDOW_SQL, [("start_day", "date"), ("end_day", "date"), ("calendar_days", "value"), ("reason", "text")]),
        _metric_rows_sql("smoke", "check_completeness", REVENUE, C.CHECK_COMPLETENESS_SQL, [("expected_rows", "value"), ("actual_rows", "value")]),
        _metric_rows_sql("smoke", "check_revenue_fields", REVENUE, C.CHECK_REVENUE_FIELDS_SQL, [(m, "value") for m in ("neg_sales", "neg_revenue", "null_sales", "null_revenue", "null_empty_sku", "null_dates")]),
        _metric_rows_sql("smoke", "check_revenue_bounds", REVENUE, C.CHECK_REVENUE_BOUNDS_SQL, [("total_rows", "value"), ("unique_skus", "value"), ("unique_dates", "value"), ("first_date", "date"), ("last_date", "date")]),
    ]
)

_AUDIT_PREREQUISITES_SQL = """
SELECT CAST(NULL AS VARCHAR) AS missing_table, CAST(NULL AS VARCHAR) AS empty_table, 'OK' AS status,
       'all inputs present (audit)' AS message
"""

QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _metric_rows_sql("prerequisites", "check_prerequisites", PRODUCT, _AUDIT_PREREQUISITES_SQL, [("missing_table", "text"), ("empty_table", "text")]),
        _metric_rows_sql("product", "check_product_skus", PRODUCT, C.CHECK_PRODUCT_SKUS_SQL, [("missing_sku_count", "value")]),
        _metric_rows_sql("product", "check_product_prices", PRODUCT, C.CHECK_PRODUCT_PRICES_SQL, [("invalid_price_count", "value"), ("min_price", "value"), ("max_price", "value")]),
        _metric_rows_sql("product", "check_duplicate_skus", PRODUCT, C.CHECK_DUPLICATE_SKUS_SQL, [("duplicate_sku_count", "value")]),
        _metric_rows_sql("sales", "check_sales_fields", SALES, C.CHECK_SALES_FIELDS_SQL, [(m, "value") for m in ("missing_sku", "missing_date", "invalid_sales", "unparseable_date")]),
        _metric_rows_sql("sales", "check_future_sales", SALES, C.CHECK_FUTURE_SALES_SQL, [("future_date_count", "value")]),
        _metric_rows_sql("sales", "check_orphan_sales", SALES, C.CHECK_ORPHAN_SALES_SQL, [("orphaned_sku_count", "value")]),
        _metric_rows_sql("calendar", "check_calendar_gaps", CALENDAR, C.CHECK_CALENDAR_GAPS_SQL, [("gap_count", "value")]),
        _metric_rows_sql("calendar", "check_duplicate_dates", CALENDAR, C.CHECK_DUPLICATE_DATES_SQL, [("duplicate_date_count", "value")]),
        _metric_rows_sql("revenue", "check_revenue_formula", REVENUE, C.CHECK_REVENUE_FORMULA_SQL, [("calculation_error_count", "value")]),
        _metric_rows_sql("revenue", "check_high_volume", REVENUE, C.CHECK_HIGH_VOLUME_SQL, [("high_volume_count", "value"), ("max_sales_volume", "value")]),
        _metric_rows_sql("revenue", "check_completeness", REVENUE, C.CHECK_COMPLETENESS_SQL, [("expected_rows", "value"), ("actual_rows", "value")]),
        _metric_rows_sql("revenue", "check_revenue_skus", REVENUE, C.CHECK_REVENUE_SKUS_SQL, [("invalid_revenue_sku_count", "value")]),
        _metric_rows_sql("revenue", "check_revenue_dates", REVENUE, C.CHECK_REVENUE_DATES_SQL, [("invalid_revenue_date_count", "value")]),
        _metric_rows_sql("freshness", "check_freshness", SALES, C.CHECK_FRESHNESS_SQL, [("latest_sales_date", "date"), ("as_of_date", "date"), ("days_old", "value"), ("freshness", "text")]),
        _metric_rows_sql("volume", "check_table_volumes", None, C.CHECK_TABLE_VOLUMES_SQL, [("row_count", "value")]),
        _metric_rows_sql("revenue", "check_revenue_anomalies", REVENUE, C.CHECK_REVENUE_ANOMALIES_SQL, [("anomaly_count", "value"), ("avg_revenue", "value"), ("high_threshold", "value"), ("low_threshold", "value")]),
    ]
)
