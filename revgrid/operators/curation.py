"""Curated inputs: good products and order lines, and the dense revenue they give.

Dirty rows never stop this build. A product row is good when its SKU and
price are above zero; a SKU whose good rows disagree on the price is set
aside whole, since no rule says which price is right. An order line is good
when intake has no reason to reject it. Every good SKU then gets one row for
every day of the window, whatever the stored calendar holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revgrid.functions.dates import DateWindow
from revgrid.functions.text import is_blank
from revgrid.operators import revenue as rev
from revgrid.operators.intake import SALES_INTAKE_QUARANTINE_SQL

PRODUCT_REASONS = ("sku_invalid", "price_invalid", "price_conflict")


def _sku_ok() -> Column:
    return F.col("sku_id") > 0


def _price_ok() -> Column:
    return (F.col("price") > 0) & ~F.isnan("price")


def _prices(product: DataFrame) -> DataFrame:
    """Lowest and highest good price of each SKU."""
    good = product.where(_sku_ok() & _price_ok())
    return good.groupBy("sku_id").agg(F.min("price").alias("price"), F.max("price").alias("highest"))


def curated_products(product: DataFrame) -> DataFrame:
    """One row (sku_id, price) per SKU whose good rows agree on one price."""
    return _prices(product).where(F.col("price") == F.col("highest")).select("sku_id", "price")


def rejected_products(product: DataFrame) -> DataFrame:
    """Product rows that curation leaves out, with the ordered ``reasons``:
    ``sku_invalid``, ``price_invalid``, ``price_conflict`` (on the SKU's good rows)."""
    conflicts = _prices(product).where(F.col("price") < F.col("highest")).select("sku_id", F.lit(True).alias("_conflict"))
    sku_ok, price_ok = (F.coalesce(ok, F.lit(False)) for ok in (_sku_ok(), _price_ok()))
    reasons = F.array_compact(F.array(
        F.when(~sku_ok, F.lit("sku_invalid")),
        F.when(~price_ok, F.lit("price_invalid")),
        F.when(sku_ok & price_ok & F.col("_conflict"), F.lit("price_conflict")),
    ))
    marked = product.join(conflicts, "sku_id", "left").select(*product.columns, reasons.alias("reasons"))
    return marked.where(F.size("reasons") > 0)


def curated_lines(lines: DataFrame, window: DateWindow, as_of_day: dt.date) -> DataFrame:
    """Order lines of the window that intake accepts, with their order day as ``date_id``.

    Whether a SKU is known is left to the join with the products, which
    drops unknown ones anyway.
    """
    fields_ok = _sku_ok() & (F.col("sales") >= 0) & ~is_blank("order_id")
    return rev.sales_in_window(lines.where(fields_ok), window).where(F.col("date_id") <= F.lit(as_of_day))


def selling_days(products: DataFrame, daily: DataFrame) -> DataFrame:
    """Each product with ``sold``, an array of its (date_id, sales), empty if there are none.

    The array holds at most one entry per day of the window. Both sides are
    dealt by SKU once, and all that follows per SKU stays in place.
    """
    sold = daily.groupBy("sku_id").agg(F.collect_list(F.struct("date_id", "sales")).alias("sold"))
    none = F.array().cast("array<struct<date_id:date,sales:bigint>>")
    return products.join(sold, "sku_id", "left").withColumn("sold", F.coalesce("sold", none))


def every_day(products: DataFrame, daily: DataFrame, window: DateWindow) -> DataFrame:
    """sku_id, date_id, price, sales for each product and day of the window, 0 where nothing was sold.

    Each selling day is stretched up to the next one, so a product's days are
    written out in one walk over its sorted selling days.
    """
    start = F.array(F.struct(F.lit(window.start).alias("date_id"), F.lit(0).cast("long").alias("sales")))
    marks = selling_days(products, daily).select("sku_id", "price", F.sort_array(F.concat(start, "sold")).alias("mark"))
    following = F.slice("mark", F.lit(2), F.size("mark")).alias("following")
    stretches = marks.select("sku_id", "price", "mark", following).select(
        "sku_id", "price", F.explode(F.arrays_zip("mark", "following")).alias("s"))
    until = F.coalesce(F.col("s.following.date_id"), F.lit(window.end_excl))
    day = F.col("s.mark.date_id")
    days = stretches.where(until > day).select(
        "sku_id", "price", day.alias("sold_on"), F.col("s.mark.sales").alias("units"),
        F.explode(F.sequence(day, F.date_sub(until, 1))).alias("date_id"))
    sales = F.when(F.col("date_id") == F.col("sold_on"), F.col("units")).otherwise(F.lit(0).cast("long"))
    return days.select("sku_id", "date_id", "price", sales.alias("sales"))


def curated_revenue(product: DataFrame, lines: DataFrame, window: DateWindow, as_of_day: dt.date) -> DataFrame:
    """Dense daily revenue from good products and lines: one row per remaining
    SKU and day of the window, without nulls or repeated keys."""
    return rev.with_revenue(every_day(curated_products(product), curated_units(lines, window, as_of_day), window))


def curated_units(lines: DataFrame, window: DateWindow, as_of_day: dt.date) -> DataFrame:
    """Units per (sku_id, date_id) of the window's good lines."""
    return rev.daily_units(curated_lines(lines, window, as_of_day), window)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the curated revenue of a window, as of 2025-04-08.

_GOOD_PRODUCT_SQL = """
SELECT sku_id, min(price) AS price FROM product
WHERE sku_id > 0 AND price > 0 AND NOT isnan(price) GROUP BY sku_id HAVING min(price) = max(price)
"""


def curated_revenue_sql(start: str, end_excl: str) -> str:
    """The curated revenue of [start, end_excl)."""
    return f"""
WITH good AS ({_GOOD_PRODUCT_SQL}),
accepted AS (SELECT * FROM ({SALES_INTAKE_QUARANTINE_SQL}) WHERE len(reasons) = 0),
daily AS (SELECT sku_id, date_id, sum(sales) AS sales FROM accepted GROUP BY ALL),
days AS (SELECT CAST(d AS DATE) AS date_id FROM range(DATE '{start}', DATE '{end_excl}', INTERVAL 1 DAY) t(d))
SELECT g.sku_id, d.date_id, g.price, CAST(coalesce(s.sales, 0) AS BIGINT) AS sales, g.price * coalesce(s.sales, 0) AS revenue
FROM good g CROSS JOIN days d LEFT JOIN daily s ON s.sku_id = g.sku_id AND s.date_id = d.date_id
"""


CURATED_REVENUE_SQL = curated_revenue_sql("2025-01-01", "2025-02-01")
CURATED_HISTORY_SQL = curated_revenue_sql("2024-01-01", "2025-04-01")
