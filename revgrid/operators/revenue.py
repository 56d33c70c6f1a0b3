"""The dense daily revenue build and the order-line operators under it.

``build_daily_revenue`` gives one row per product row and stored calendar
row in a window: the units sold that day (0 when none) and
``revenue = price * units``. Unknown or null SKUs and days missing from the
calendar drop out, as in any left join from the product-by-day grid.

Plan shape, chosen for scale:

* Order lines are pre-filtered on the raw order-time text (a string range
  Parquet can use to skip row groups), parsed to an order day, filtered to
  the window and summed per (SKU, day) with a map-side partial aggregate, so
  a best-selling SKU collapses to at most one row per day before any shuffle.
* Those daily units are folded into one ``day -> units`` map per SKU (at most
  one entry per window day) and joined to the product rows on ``sku_id``.
  Only products and per-SKU maps cross the network; the products-by-days
  grid itself is generated after the join, inside each task, and never
  shuffled.
* The window's stored days come from a table with at most one row per
  window day (day and number of copies), which is broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revgrid.functions.dates import ORDER_DAY_SQL, DateWindow, day_of, utc_timestamp
from revgrid.operators.calendar import day_copies

REVENUE_COLUMNS = ["sku_id", "date_id", "price", "sales", "revenue"]


def _order_time_type(df: DataFrame, col: str) -> str:
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.StringType):
        return "string"
    if isinstance(dtype, T.DateType):
        return "date"
    if isinstance(dtype, T.TimestampNTZType):
        return "timestamp_ntz"
    if isinstance(dtype, T.TimestampType):
        return "timestamp"
    raise TypeError(f"{col} must be text, DATE or TIMESTAMP, not {dtype.simpleString()}")


def order_day_of(df: DataFrame, col: str = "orderdate_utc", offsets: str = "utc"):
    """Column expression for the order day of ``col`` in ``df``, whatever its type."""
    return day_of(col, _order_time_type(df, col), offsets)


def _has_day(sales: DataFrame) -> bool:
    return "date_id" in sales.columns and isinstance(sales.schema["date_id"].dataType, T.DateType)


def with_order_day(sales: DataFrame, col: str = "orderdate_utc", offsets: str = "utc") -> DataFrame:
    """All columns of the order lines plus ``date_id``, the order day (or null).

    The day is produced by a one-element generator. Filters and groupings on
    ``date_id`` then read the parsed value instead of having the optimizer
    inline the parse into each of them, so every line is parsed once.
    Lines that already carry a DATE ``date_id`` (such as the clustered
    order-line table, partitioned by it) keep it, so window filters prune
    partitions instead of parsing text.
    """
    if _has_day(sales) and offsets == "utc":
        return sales
    base = sales.drop("date_id") if "date_id" in sales.columns else sales
    return base.select("*", F.explode(F.array(order_day_of(base, col, offsets))).alias("date_id"))


def _window_prefilter(sales: DataFrame, window: DateWindow, col: str) -> DataFrame:
    """A predicate the Parquet scan can use to skip data outside the window."""
    if _has_day(sales):
        return sales.where(window.contains("date_id"))
    kind = _order_time_type(sales, col)
    c = F.col(col)
    if kind == "string":
        return sales.where(window.text_prefilter(col))
    if kind == "date":
        return sales.where(window.contains(col))
    if kind == "timestamp":
        lo, hi = (utc_timestamp(dt.datetime.combine(d, dt.time())) for d in (window.start, window.end_excl))
    else:
        lo, hi = (F.make_timestamp_ntz(F.lit(d.year), F.lit(d.month), F.lit(d.day), F.lit(0), F.lit(0), F.lit(0)) for d in (window.start, window.end_excl))
    return sales.where((c >= lo) & (c < hi))


def sales_in_window(
    sales: DataFrame, window: DateWindow, col: str = "orderdate_utc", offsets: str = "utc"
) -> DataFrame:
    """Order lines whose order day lies in the window, with that day as ``date_id``."""
    lines = _window_prefilter(sales, window, col)
    return with_order_day(lines, col, offsets).where(window.contains("date_id"))


def daily_units(
    sales: DataFrame, window: DateWindow, col: str = "orderdate_utc", offsets: str = "utc"
) -> DataFrame:
    """Units per (sku_id, date_id) among lines whose order day is in the window.

    Null units are skipped, negative units net off, repeated lines all count;
    a group whose units are all null sums to null. A null SKU is its own group.
    """
    keep = ["sku_id", "sales", col] + (["date_id"] if _has_day(sales) else [])
    lines = _window_prefilter(sales.select(*keep), window, col)
    return (
        with_order_day(lines, col, offsets)
        .where(window.contains("date_id"))
        .groupBy("sku_id", "date_id")
        .agg(F.sum("sales").alias("sales"))
        .select("sku_id", "date_id", "sales")
    )


def zero_fill(df: DataFrame, cols: list[str] | tuple[str, ...] = ("sales",)) -> DataFrame:
    """Missing units become integer 0."""
    return df.select(*[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) if c in cols else F.col(c) for c in df.columns])


def with_revenue(df: DataFrame) -> DataFrame:
    """The five revenue columns, with unrounded ``revenue = price * sales``."""
    return df.select("sku_id", "date_id", "price", "sales", (F.col("price") * F.col("sales")).alias("revenue"))


def product_date_grid(product: DataFrame, calendar: DataFrame, window: DateWindow) -> DataFrame:
    """Every product row with every stored calendar row of the window.

    The window's days are generated inside each task and matched to the
    broadcast per-day copy counts, so the grid is built without a cross
    join and without shuffling it.
    """
    days = F.sequence(F.lit(window.start), F.lit(window.last))
    return (
        product.select("sku_id", "price", F.explode(days).alias("date_id"))
        .join(day_copies(calendar, window), "date_id")
        .select("sku_id", "date_id", "price", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy"))
        .drop("_copy")
    )


def attach_sales(grid: DataFrame, daily: DataFrame) -> DataFrame:
    """Left equi-join of the grid with daily units on (sku_id, date_id)."""
    return grid.join(daily.select("sku_id", "date_id", "sales"), ["sku_id", "date_id"], "left")


def units_by_sku(daily: DataFrame) -> DataFrame:
    """One row per known SKU with a ``day -> units`` map of its selling days."""
    return (
        daily.where(F.col("sku_id").isNotNull())
        .groupBy("sku_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("date_id", "sales"))).alias("units_by_day"))
    )


def dense_revenue(
    product: DataFrame, daily: DataFrame, slots: DataFrame, window: DateWindow, days: list | None = None
) -> DataFrame:
    """The dense table for the stored days ``slots`` (``date_id``, ``copies`` and
    any tag columns) inside ``window``, from per-(SKU, day) units ``daily``.

    Each product row meets each slot of the window; a day held by ``copies``
    calendar rows yields that many rows. ``days`` (a list of dates) narrows
    the days generated per product when the slots cover only part of the
    window.
    """
    tags = [c for c in slots.columns if c not in ("date_id", "copies")]
    per_product = product.select("sku_id", "price").join(units_by_sku(daily), "sku_id", "left")
    if days is None:
        days = F.sequence(F.lit(window.start), F.lit(window.last))
    else:
        days = F.array(*[F.lit(d) for d in sorted(set(days))]).cast("array<date>")
    grid = per_product.select("sku_id", "price", "units_by_day", F.explode(days).alias("date_id")).join(
        slots, "date_id"
    )
    units = F.try_element_at("units_by_day", F.col("date_id"))
    rows = grid.select(
        *tags,
        "sku_id",
        "date_id",
        "price",
        units.alias("sales"),
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy"),
    )
    filled = zero_fill(rows.drop("_copy"))
    return filled.select(*tags, "sku_id", "date_id", "price", "sales", (F.col("price") * F.col("sales")).alias("revenue"))


def build_daily_revenue(
    product: DataFrame,
    sales: DataFrame,
    calendar: DataFrame,
    window: DateWindow,
    col: str = "orderdate_utc",
    offsets: str = "utc",
) -> DataFrame:
    """Dense daily revenue: one row per product row and stored calendar row in
    the window, with that day's units (0 if none) and unrounded ``price * units``.

    Repeats on either side are kept (a repeated SKU or day gives repeated
    rows); SKU, price and their oddities come from the product row unchanged.
    """
    daily = daily_units(sales, window, col, offsets)
    return dense_revenue(product, daily, day_copies(calendar, window), window)


def sku_window_totals(revenue: DataFrame) -> DataFrame:
    """Per SKU of a dense revenue table: units, revenue and selling days.

    A null SKU forms one group; every row counts, so repeated product rows
    or calendar days contribute each copy. Revenue skips nulls.
    """
    return revenue.groupBy("sku_id").agg(
        F.sum("sales").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.count_if(F.col("sales") != 0).alias("selling_days"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over tables registered as views under their names)
# stating what the operators above return for the January 2025 window.

ORDER_LINES_WITH_DAY_SQL = f"SELECT *, {ORDER_DAY_SQL.format(c='orderdate_utc')} AS date_id FROM sku_sales"

SALES_ORDER_DAY_SQL = ORDER_LINES_WITH_DAY_SQL

SALES_IN_WINDOW_SQL = f"""
SELECT * FROM ({ORDER_LINES_WITH_DAY_SQL})
WHERE date_id >= DATE '2025-01-01' AND date_id < DATE '2025-02-01'
"""



def daily_units_sql(start: str, end_excl: str) -> str:
    """Reference SQL of :func:`daily_units` for ``[start, end_excl)``."""
    return f"""
SELECT sku_id, date_id, CAST(sum(sales) AS BIGINT) AS sales
FROM ({ORDER_LINES_WITH_DAY_SQL})
WHERE date_id >= DATE '{start}' AND date_id < DATE '{end_excl}'
GROUP BY sku_id, date_id
"""


def build_daily_revenue_sql(start: str, end_excl: str) -> str:
    """Reference SQL of :func:`build_daily_revenue` for ``[start, end_excl)``."""
    return f"""
WITH daily AS ({daily_units_sql(start, end_excl)}),
cal AS (SELECT date_id FROM calendar WHERE date_id >= DATE '{start}' AND date_id < DATE '{end_excl}')
SELECT p.sku_id, c.date_id, p.price, coalesce(d.sales, 0) AS sales, p.price * coalesce(d.sales, 0) AS revenue
FROM product p CROSS JOIN cal c
LEFT JOIN daily d ON d.sku_id = p.sku_id AND d.date_id = c.date_id
"""


DAILY_UNITS_SQL = daily_units_sql("2025-01-01", "2025-02-01")
BUILD_DAILY_REVENUE_SQL = build_daily_revenue_sql("2025-01-01", "2025-02-01")
SCAN_SALES_COLUMNS_SQL = "SELECT sku_id, order_id, sales, orderdate_utc FROM sku_sales"

SKU_WINDOW_TOTALS_SQL = f"""
SELECT sku_id, CAST(sum(sales) AS BIGINT) AS units, sum(revenue) AS revenue,
       CAST(count(*) FILTER (WHERE sales <> 0) AS BIGINT) AS selling_days
FROM ({BUILD_DAILY_REVENUE_SQL}) GROUP BY sku_id
"""
