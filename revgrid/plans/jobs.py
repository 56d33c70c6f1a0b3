"""Runnable jobs: each takes a Spark session and a directory of the engine's
tables (``<name>.parquet`` datasets) and returns a DataFrame.

These are the packaged entry points a scheduler calls. Their defaults are
the standard run configuration: builds cover January 2025, checks of the
published table cover its month (December 2024), backfills span January
2024 to March 2025, and time-dependent checks run as of
2025-04-08 12:00 UTC. Jobs that write put their output under the session's
shared checkpoint directory (see :mod:`revgrid.sources.storage`).
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgrid.functions.dates import DateWindow
from revgrid.operators import calendar as cal
from revgrid.operators import checks as C
from revgrid.operators import contracts as K
from revgrid.operators import catalog, curation, demand, intake, lateness, orders, profiling
from revgrid.operators import revenue as rev
from revgrid.operators.cleaning import clean_strings, null_tokens
from revgrid.operators.diff import revenue_diff
from revgrid.plans import backfill, reports, runs, sinks
from revgrid.plans.named import NamedTable
from revgrid.sources import tables as S
from revgrid.sources.storage import output_path
from revgrid.streaming import queries as streams

BUILD_WINDOW = DateWindow("2025-01-01", "2025-02-01")
PUBLISHED_WINDOW = DateWindow("2024-12-01", "2025-01-01")
BACKFILL_SPAN = DateWindow("2024-01-01", "2025-04-01")
FORECAST_START = dt.date(2025, 3, 1)
AS_OF = dt.datetime(2025, 4, 8, 12, 0, 0)


def _t(spark: SparkSession, d: str, name: str, columns: list[str] | None = None) -> DataFrame:
    return S.read_table(spark, d, name, columns)


def _product(spark, d):
    return _t(spark, d, S.PRODUCT)


def _lines(spark, d):
    return S.read_sales_lines(spark, d)


def _sales(spark, d):
    return S.read_sales(spark, d)


def _calendar(spark, d):
    return _t(spark, d, S.CALENDAR)


def _revenue(spark, d):
    return _t(spark, d, S.REVENUE)


def _feed(spark, d):
    return _t(spark, d, S.PRODUCT_FEED)


def _out(spark: SparkSession, d: str, name: str) -> str:
    """Output location of job ``name`` for the tables in ``d`` (one per input directory)."""
    tag = hashlib.sha1(d.rstrip("/").encode()).hexdigest()[:12]
    return output_path(spark, tag, name)


def _sources(d: str) -> dict[str, str]:
    return {name: S.table_path(d, name) for name in S.SCHEMAS}


# --- scans, calendars, cleaning ------------------------------------------------

def scan_sales_columns(spark, d):
    """The four order-line columns the build uses, read with their declared types."""
    return _sales(spark, d)


def calendar_in_range(spark, d, start="2025-01-01", end="2025-01-31"):
    """Stored calendar days from 2025-01-01 to 2025-01-31 (both included), ascending, repeats kept."""
    return cal.calendar_in_range(_calendar(spark, d), start, end)


def calendar_or_generate(spark, d, window=BUILD_WINDOW):
    """Stored days of the window, or every day of it generated when none is stored."""
    return cal.calendar_or_generate(spark, _calendar(spark, d), window)


def calendar_gaps(spark, d):
    """Each stored day with the stored day before it and the gap in days."""
    return cal.calendar_gaps(_calendar(spark, d))


def null_tokens_feed(spark, d):
    """The product feed with whole-cell 'NA', 'N/A' and '' turned into null in every text column."""
    return null_tokens(_feed(spark, d))


def clean_strings_feed(spark, d):
    """The product feed with missing tokens nulled, then white space stripped from both ends."""
    return clean_strings(_feed(spark, d))


# --- order lines and the build ---------------------------------------------------

def sales_order_day(spark, d):
    """Every order line with its UTC order day (null when the order time does not parse)."""
    return rev.with_order_day(_lines(spark, d))


def sales_in_window(spark, d, window=BUILD_WINDOW):
    """Order lines whose order day lies in the window, with that day."""
    return rev.sales_in_window(_lines(spark, d), window)


def daily_units(spark, d, window=BUILD_WINDOW):
    """Units per SKU and order day within the window, from raw order lines."""
    return rev.daily_units(_sales(spark, d), window)


def build_daily_revenue(spark, d, window=BUILD_WINDOW):
    """The dense daily revenue table: one row per product row and stored day of the window."""
    return rev.build_daily_revenue(_product(spark, d), _sales(spark, d), _calendar(spark, d), window)


def sku_window_totals(spark, d, window=BUILD_WINDOW):
    """Per SKU of the dense table: units, revenue and selling days in the window."""
    return rev.sku_window_totals(build_daily_revenue(spark, d, window))


def revenue_for_requests(spark, d, skipped="skipped_build_requests"):
    """The dense table for every valid window in the build request log, tagged by request.

    Requests that are skipped are listed with their reasons in the table named ``skipped``.
    """
    requests, calendar = _t(spark, d, S.BUILD_REQUESTS), _calendar(spark, d)
    report = NamedTable(spark, skipped, _out(spark, d, skipped))
    report.publish(report.stage(backfill.skipped_requests(requests, calendar)))
    return backfill.revenue_for_requests(requests, _product(spark, d), _sales(spark, d), calendar)


def revenue_rebuild_diff(spark, d, window=PUBLISHED_WINDOW):
    """SKU-days where a fresh build of the published month differs from the published table."""
    return revenue_diff(build_daily_revenue(spark, d, window), _revenue(spark, d))


# --- profiles and audits of keys ---------------------------------------------------

def expected_rows(spark, d, window=BUILD_WINDOW):
    """Expected size of the dense table: product rows times stored calendar rows in the window."""
    return profiling.expected_rows(_product(spark, d), _calendar(spark, d), window)


def revenue_profile(spark, d):
    """Row count, exact distinct SKUs and days, and first and last day of the published table."""
    return profiling.revenue_profile(_revenue(spark, d))


def approx_revenue_profile(spark, d):
    """The published table's profile with HyperLogLog distinct counts."""
    return profiling.approx_revenue_profile(_revenue(spark, d))


def revenue_preview(spark, d):
    """The first ten published rows by day then SKU, without the price."""
    return profiling.revenue_preview(_revenue(spark, d))


def daily_total_revenue(spark, d):
    """Total published revenue per day."""
    return profiling.daily_total_revenue(_revenue(spark, d))


def revenue_thresholds(spark, d):
    """Mean daily published revenue with the high (3x) and low (0.1x) anomaly thresholds."""
    return profiling.revenue_thresholds(profiling.daily_total_revenue(_revenue(spark, d)))


def anomalous_days(spark, d):
    """Days whose total revenue is strictly above the high or below the low threshold."""
    daily = profiling.daily_total_revenue(_revenue(spark, d))
    return profiling.anomalous_days(daily, profiling.revenue_thresholds(daily))


def duplicate_skus(spark, d):
    """Product SKUs held by more than one row, with their row counts."""
    return profiling.duplicate_keys(_product(spark, d), "sku_id")


def duplicate_dates(spark, d):
    """Calendar days stored more than once, with their row counts."""
    return profiling.duplicate_keys(_calendar(spark, d), "date_id")


def orphan_sales_lines(spark, d):
    """Order lines whose SKU is null or matches no product."""
    return profiling.orphan_rows(_lines(spark, d), _product(spark, d), "sku_id")


def revenue_rows_without_product(spark, d):
    """Published rows whose SKU is null or matches no product."""
    return profiling.orphan_rows(_revenue(spark, d), _product(spark, d), "sku_id")


def revenue_rows_without_calendar_day(spark, d):
    """Published rows whose day is null or not in the stored calendar."""
    return profiling.orphan_rows(_revenue(spark, d), _calendar(spark, d), "date_id")


def table_row_counts(spark, d):
    """One labelled row count per input table."""
    names = [S.PRODUCT, S.SALES, S.CALENDAR, S.REVENUE, S.PRODUCT_FEED, S.BUILD_REQUESTS]
    return profiling.table_row_counts({n: _t(spark, d, n) for n in names})


def top_skus_by_revenue(spark, d):
    """The ten SKUs with the highest published revenue, ranked."""
    return profiling.top_skus_by_revenue(_revenue(spark, d))


def late_sales_lines(spark, d):
    """Per order day: lines, lines landed 48 hours or more after the day began, and their units."""
    return lateness.late_sales_lines(_lines(spark, d))


def approx_distinct_skus_per_day(spark, d):
    """Per order day: exact line count and an approximate count of distinct SKUs."""
    return lateness.approx_distinct_skus_per_day(_lines(spark, d))


def windows_needing_rebuild(spark, d, span=BACKFILL_SPAN):
    """Months whose build is stale because lines for them landed after it."""
    return lateness.windows_needing_rebuild(_lines(spark, d), span)


def double_loaded_units(spark, d):
    """SKU-days with order lines that were loaded more than once, and the units these overstate."""
    return orders.double_loaded_units(_lines(spark, d))


def bought_together(spark, d):
    """Pairs of products that share an order, with their lift over chance."""
    return orders.bought_together(_sales(spark, d))


# --- demand history of curated products and lines ---------------------------------------

def _history(spark, d, span):
    """Curated products and their units per day."""
    return curation.curated_products(_product(spark, d)), curation.curated_units(_lines(spark, d), span, AS_OF.date())


def demand_features(spark, d, span=BACKFILL_SPAN):
    """Recent demand, demand a week ago and days since the last sale of every product and day."""
    return demand.demand_features(curation.every_day(*_history(spark, d, span), span))


def idle_products(spark, d, span=BACKFILL_SPAN):
    """The longest stretch of days without a sale of every product, and its current one."""
    return demand.idle_products(*_history(spark, d, span), span)


def demand_forecast(spark, d, span=BACKFILL_SPAN, start=FORECAST_START):
    """Units expected of every product on each of 31 days, next to the real ones of that held-back month."""
    return demand.demand_forecast(*_history(spark, d, span), span, start)


def monthly_revenue_report(spark, d, span=BACKFILL_SPAN):
    """Units, revenue, growth, share and rank of every product in every month."""
    return demand.monthly_revenue_report(*_history(spark, d, span), span)


def revenue_at_daily_prices(spark, d, span=BACKFILL_SPAN):
    """Every product and day valued at the price in force that day, feed prices included."""
    offers = catalog.accepted_feed(_feed(spark, d))
    return demand.revenue_at_daily_prices(*_history(spark, d, span), offers, span)


# --- contracts -----------------------------------------------------------------------

def _as_stored(spark, d, name):
    """A table with whatever columns and types it has, for checks that report wrong ones."""
    return S.scan_table(spark, S.table_path(d, name))


def validate_product_schema(spark, d):
    """Column contract of the product table as failure counts per rule."""
    return K.validate_product_schema(_as_stored(spark, d, "product"))


def validate_sales_schema(spark, d):
    """Column contract of the order lines as failure counts per rule."""
    return K.validate_sales_schema(_as_stored(spark, d, "sku_sales"))


def validate_revenue_schema(spark, d):
    """Column contract of the published table as failure counts per rule."""
    return K.validate_revenue_schema(_as_stored(spark, d, "published_revenue"))


def validate_product_rows(spark, d):
    """Each product row with each row rule it breaks."""
    return K.validate_product_rows(_product(spark, d))


def validate_sales_rows(spark, d):
    """Each order line with each row rule it breaks."""
    lines = _lines(spark, d)
    return K.validate_rows(lines, K.SALES_CONTRACT)


def validate_revenue_rows(spark, d):
    """Each published row with each row rule it breaks."""
    return K.validate_revenue_rows(_revenue(spark, d))


def validate_feed_rows(spark, d):
    """Each cleaned product-feed row with each rule (SKU, price) it breaks."""
    return intake.validate_feed_rows(_feed(spark, d))


def _enforced(df, contract, columns, rows, stop_at_first):
    """The contract's columns of ``df``, or an error naming broken rules, wrong types among them."""
    names = [c.name for c in contract.columns if c.name in df.columns]
    return K.enforce_contract(df.select(*names), contract, columns, rows, stop_at_first)


def enforce_product_contract(spark, d, columns=True, rows=True, stop_at_first=False):
    """The product table if it meets its contract; otherwise raises naming every broken rule (or the first)."""
    return _enforced(_as_stored(spark, d, S.PRODUCT), K.PRODUCT_CONTRACT, columns, rows, stop_at_first)


def enforce_sales_contract(spark, d, columns=True, rows=True, stop_at_first=False):
    """The order lines if they meet their contract and every order time parses; otherwise raises."""
    return _enforced(_as_stored(spark, d, S.SALES), K.SALES_BUILD_CONTRACT, columns, rows, stop_at_first)


def enforce_revenue_contract(spark, d, columns=True, rows=True, stop_at_first=False):
    """The published table if it meets the revenue contract; otherwise raises."""
    return _enforced(_as_stored(spark, d, S.REVENUE), K.REVENUE_CONTRACT, columns, rows, stop_at_first)


# --- intake ----------------------------------------------------------------------------

def _write_split(df: DataFrame, path: str) -> DataFrame:
    """Write accepted rows and the quarantine in one pass, as two partitions
    of ``path`` (``outcome=accepted`` and ``outcome=quarantine``)."""
    outcome = F.when(F.size("reasons") == 0, F.lit("accepted")).otherwise(F.lit("quarantine"))
    split = df.withColumn("outcome", outcome)
    split.write.mode("overwrite").partitionBy("outcome").parquet(path)
    return sinks.read_partitioned(split, path, "outcome")


def sales_intake_quarantine(spark, d, as_of=AS_OF):
    """Order lines with their order day and rejection reasons, written as accepted lines and a quarantine."""
    split = intake.sales_intake(_lines(spark, d), _product(spark, d), as_of.date())
    written = _write_split(split, _out(spark, d, "sales_intake"))
    return written.select(*split.columns)


def product_feed_intake(spark, d):
    """The cleaned feed typed as product rows with reasons, written as accepted rows and a quarantine."""
    rows = intake.product_feed_intake(_feed(spark, d))
    written = _write_split(rows, _out(spark, d, "product_feed_intake"))
    return written.select(*rows.columns)


def catalog_refresh(spark, d, table="refreshed_product"):
    """The catalog with the newest accepted feed row of each SKU merged in, published under a table name."""
    merged = catalog.refresh_catalog(_product(spark, d), catalog.accepted_feed(_feed(spark, d)))
    target = NamedTable(spark, table, _out(spark, d, table))
    return target.publish(target.stage(merged))


# --- checks ------------------------------------------------------------------------------

def check_prerequisites(spark, d, mode="build"):
    """Whether the input tables exist and hold rows, as a verdict."""
    return C.check_prerequisites(spark, _sources(d), mode)


def check_series(spark, d):
    """Whether a number series over the order lines gives each line one number."""
    lines = _lines(spark, d)
    return C.check_series(cal.number_rows(lines.select()), lines.agg(F.count(F.lit(1))).scalar())


def check_window_requests(spark, d):
    """A verdict for every requested build window."""
    return C.check_windows(_t(spark, d, S.BUILD_REQUESTS), _calendar(spark, d))


def check_calendar_span(spark, d, window=BUILD_WINDOW):
    """Whether the stored calendar holds as many rows as the window has days."""
    return C.check_calendar_span(_calendar(spark, d), window)


def check_calendar_gaps(spark, d):
    """Number of gaps between stored calendar days."""
    return C.check_calendar_gaps(_calendar(spark, d))


def check_duplicate_dates(spark, d):
    """Number of calendar days stored more than once."""
    return C.check_duplicate_dates(_calendar(spark, d))


def check_product_skus(spark, d):
    """Number of product rows without a SKU."""
    return C.check_product_skus(_product(spark, d))


def check_product_prices(spark, d):
    """Number of product rows with a missing or negative price, with the price range."""
    return C.check_product_prices(_product(spark, d))


def check_duplicate_skus(spark, d):
    """Number of SKUs held by more than one product row."""
    return C.check_duplicate_skus(_product(spark, d))


def check_sales_fields(spark, d):
    """Missing SKUs, missing order times and invalid units among the order lines."""
    return C.check_sales_fields(_sales(spark, d))


def check_future_sales(spark, d, as_of=AS_OF):
    """Number of order lines dated after the check's day."""
    return C.check_future_sales(_sales(spark, d), as_of)


def check_orphan_sales(spark, d):
    """Number of order lines whose SKU matches no product."""
    return C.check_orphan_sales(_sales(spark, d), _product(spark, d))


def check_freshness(spark, d, as_of=AS_OF):
    """Age of the newest order day at check time, with a recent, ageing or stale verdict."""
    return C.check_freshness(_sales(spark, d), as_of)


def check_revenue_formula(spark, d):
    """Number of published rows whose revenue is off from price times units by more than a cent."""
    return C.check_revenue_formula(_revenue(spark, d))


def check_high_volume(spark, d):
    """Published SKU-days above 10,000 units, with the largest such volume."""
    return C.check_high_volume(_revenue(spark, d))


def check_revenue_fields(spark, d):
    """Negative and missing values in the published table."""
    return C.check_revenue_fields(_revenue(spark, d))


def check_revenue_bounds(spark, d, window=PUBLISHED_WINDOW):
    """Whether the published table's days lie inside its month."""
    return C.check_revenue_bounds(_revenue(spark, d), window)


def check_completeness(spark, d, window=PUBLISHED_WINDOW):
    """Published row count against product rows times calendar days of its month."""
    return C.check_completeness(_revenue(spark, d), _product(spark, d), _calendar(spark, d), window)


def check_build(spark, d, window=PUBLISHED_WINDOW):
    """Post-build verdict on the published table: profile, negatives and expected row count."""
    return C.check_build(_revenue(spark, d), _product(spark, d), _calendar(spark, d), window)


def check_revenue_skus(spark, d):
    """Number of published rows whose SKU matches no product."""
    return C.check_revenue_skus(_revenue(spark, d), _product(spark, d))


def check_revenue_dates(spark, d):
    """Number of published rows whose day is not in the stored calendar."""
    return C.check_revenue_dates(_revenue(spark, d), _calendar(spark, d))


def check_revenue_anomalies(spark, d):
    """Number of days with anomalous total revenue, with the thresholds."""
    return C.check_revenue_anomalies(_revenue(spark, d))


def check_table_volumes(spark, d):
    """Row counts of the four core tables against minimum volumes."""
    return C.check_table_volumes({n: _t(spark, d, n) for n in (S.PRODUCT, S.SALES, S.CALENDAR, S.REVENUE)})


# --- reports -----------------------------------------------------------------------------

def smoke_report(spark, d, window=PUBLISHED_WINDOW, checked_at=AS_OF):
    """Post-build smoke checks of the published table, one row per metric."""
    return reports.smoke_report(spark, _sources(d), window, checked_at)


def quality_report(spark, d, window=PUBLISHED_WINDOW, as_of=AS_OF):
    """The full data-quality audit, one row per metric, stamped with the check time."""
    return reports.quality_report(spark, _sources(d), window, as_of)


# --- writes and runs -------------------------------------------------------------------------

def write_replace_revenue(spark, d, window=BUILD_WINDOW):
    """Build January and replace the revenue target wholly; returns the read-back."""
    return sinks.write_replace(build_daily_revenue(spark, d, window), _out(spark, d, "revenue_replaced"))


def write_constrained_revenue(spark, d, window=BUILD_WINDOW):
    """Build January and write it only if no column is null and (sku_id, date_id) is unique."""
    table = sinks.VersionedTable(spark, _out(spark, d, "revenue_constrained"))
    return sinks.write_constrained(build_daily_revenue(spark, d, window), table)


def publish_revenue_swap(spark, d, window=BUILD_WINDOW):
    """Build January, stage it as a new version, check it, and publish it atomically."""
    product, calendar = _product(spark, d), _calendar(spark, d)
    table = sinks.VersionedTable(spark, _out(spark, d, "revenue_published"))
    rows = rev.build_daily_revenue(product, _sales(spark, d), calendar, window)
    return sinks.publish_swap(rows, table, lambda staged: C.check_build(staged, product, calendar, window))


def write_clustered_sales(spark, d):
    """Write the order lines partitioned by order day and sorted by SKU; returns the read-back."""
    return sinks.write_clustered(rev.with_order_day(_lines(spark, d)), _out(spark, d, "sales_clustered"), spread=("order_id",))


def layout_report(spark, d):
    """Count and list the day partitions of the clustered order-line table."""
    return sinks.layout_report(write_clustered_sales(spark, d))


def validated_revenue_run(spark, d, window=BUILD_WINDOW, columns=True, rows=True, stop_at_first=False):
    """Read, clean and validate the inputs, build January, validate and replace the target."""
    return runs.validated_revenue_run(spark, _sources(d), _out(spark, d, "revenue_validated"), window, columns, rows, stop_at_first)


def curated_revenue_run(spark, d, window=BUILD_WINDOW, table="curated_revenue", columns=True, rows=True, stop_at_first=False):
    """Set bad rows aside, build January from the rest and publish it under a table name."""
    target = NamedTable(spark, table, _out(spark, d, table))
    return runs.curated_revenue_run(spark, _sources(d), target, window, AS_OF.date(), columns, rows, stop_at_first)


def published_revenue_run(spark, d, window=BUILD_WINDOW):
    """Generate January's calendar, pre-check, build under constraints, verify and publish."""
    table = sinks.VersionedTable(spark, _out(spark, d, "revenue_run"))
    return runs.published_revenue_run(spark, _sources(d), table, window)


def monthly_revenue_backfill(spark, d, span=BACKFILL_SPAN):
    """Build every month from 2024-01 to 2025-03, one resumable job per month."""
    job = backfill.MonthlyBackfill(spark, _out(spark, d, "revenue_backfill"))
    return job.run(_product(spark, d), _sales(spark, d), _calendar(spark, d), span)


# --- streams ---------------------------------------------------------------------------------
# Each stream job reads the order lines' own files with a checkpoint, so a
# second call takes only files that were added since.

def stream_daily_units(spark, d):
    """Units per SKU and order day kept current from the order-line stream."""
    base = _out(spark, d, "stream_daily_units")
    table = streams.daily_units_table(spark, base + "/table")
    streams.stream_daily_units(S.stream_sales_lines(spark, d), table, base + "/checkpoint")
    return table.read()


def stream_revenue_upsert(spark, d, window=BUILD_WINDOW):
    """January's dense revenue table kept current by merging stream updates."""
    base = _out(spark, d, "stream_revenue_upsert")
    table = streams.revenue_table(spark, base + "/table")
    streams.stream_revenue_upsert(S.stream_sales_lines(spark, d), _product(spark, d), _calendar(spark, d), window, table, base + "/checkpoint")
    return table.read()


def stream_sales_field_counts(spark, d):
    """Running counts of invalid order-line fields over the stream."""
    base = _out(spark, d, "stream_sales_field_counts")
    streams.stream_sales_field_counts(S.stream_sales_lines(spark, d), base + "/table", base + "/checkpoint")
    return spark.read.parquet(base + "/table")


def stream_orphan_sales(spark, d):
    """Order lines with an unknown or null SKU, emitted once each from the stream."""
    base = _out(spark, d, "stream_orphan_sales")
    streams.stream_orphan_sales(S.stream_sales_lines(spark, d), _product(spark, d), base + "/table", base + "/checkpoint")
    return spark.read.schema(S.SALES_LINE_SCHEMA).parquet(base + "/table")


def stream_sales_quarantine(spark, d, as_of=AS_OF):
    """Streamed order lines split into accepted lines and a quarantine with reasons."""
    base = _out(spark, d, "stream_sales_quarantine")
    streams.stream_sales_quarantine(S.stream_sales_lines(spark, d), _product(spark, d), as_of.date(), base + "/table", base + "/checkpoint")
    out = spark.read.parquet(base + "/table")
    return out.select("sku_id", "order_id", "sales", "orderdate_utc", "loaded_at", "date_id", "reasons")


def stream_units_with_watermark(spark, d, lateness="3 days"):
    """Daily units per SKU from the stream, each day closed after a 3-day lateness bound."""
    base = _out(spark, d, "stream_units_with_watermark")
    streams.stream_units_with_watermark(S.stream_sales_lines(spark, d), base + "/table", base + "/checkpoint", lateness)
    return spark.read.parquet(base + "/table")
