"""Order lines as loaded: surplus copies of whole lines, and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revgrid.functions.text import WHITESPACE
from revgrid.operators.cleaning import clean_strings
from revgrid.operators.revenue import ORDER_LINES_WITH_DAY_SQL, with_order_day


def double_loaded_units(lines: DataFrame) -> DataFrame:
    """SKU-days with lines that were loaded more than once, and the units these overstate.

    Lines equal in every column, nulls included, are one line; all copies but
    one are surplus. Copies are counted over whole lines first, which spreads
    a best-selling SKU over all tasks; its days are summed afterwards.
    """
    copies = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies"))
    surplus, units = F.col("copies") - 1, F.col("sales")
    return (
        with_order_day(copies)
        .where(F.col("date_id").isNotNull())
        .groupBy("sku_id", "date_id")
        .agg(
            F.sum(units * F.col("copies")).alias("sales"),
            F.sum(surplus).alias("surplus_lines"),
            F.coalesce(F.sum(units * surplus), F.lit(0).cast("long")).alias("surplus_units"),
        )
        .where(F.col("surplus_lines") > 0)
    )


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with their lift over chance.

    An order holds each product once, however often it is listed, so repeated
    lines change nothing. Single-product orders count among all orders but
    are left out before products of the same order are paired.

    Lines are shuffled once, into the set of products of each order. Products,
    pairs and orders are all counted from these sets; a set is small beside
    the pairs it makes.
    """
    counted = clean_strings(lines.select("order_id", "sku_id", "sales")).where(
        (F.col("order_id") != "") & (F.col("sku_id") > 0) & (F.col("sales") > 0))
    held = counted.groupBy("order_id").agg(F.collect_set("sku_id").alias("skus"))
    orders = held.select(F.explode("skus").alias("sku_id")).groupBy("sku_id").agg(F.count(F.lit(1)).alias("orders"))
    # No set is empty. A plain count would not read the sets, and so shuffle the lines again.
    everything = held.agg(F.count_if(F.size("skus") > 0).alias("all_orders"))
    several = held.where(F.size("skus") > 1).select("skus", F.explode("skus").alias("sku_a"))
    pairs = several.select("sku_a", F.explode("skus").alias("sku_b")).where(F.col("sku_a") < F.col("sku_b"))
    together = pairs.groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders_together"))
    count_of = lambda n: orders.select(F.col("sku_id").alias("sku_" + n), F.col("orders").alias("orders_" + n))
    lift = F.col("orders_together") * everything.scalar() / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        together.join(count_of("a"), "sku_a").join(count_of("b"), "sku_b")
        .select("sku_a", "sku_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

DOUBLE_LOADED_UNITS_SQL = f"""
WITH copies AS (
  SELECT sku_id, date_id, sales, count(*) AS n FROM ({ORDER_LINES_WITH_DAY_SQL}) WHERE date_id IS NOT NULL
  GROUP BY sku_id, order_id, sales, orderdate_utc, loaded_at, date_id)
SELECT sku_id, date_id, CAST(sum(sales * n) AS BIGINT) AS sales, CAST(sum(n - 1) AS BIGINT) AS surplus_lines,
       CAST(coalesce(sum(sales * (n - 1)), 0) AS BIGINT) AS surplus_units
FROM copies GROUP BY sku_id, date_id HAVING sum(n - 1) > 0
"""

_WS_SQL = "||".join(f"chr({ord(ch)})" for ch in WHITESPACE)

BOUGHT_TOGETHER_SQL = f"""
WITH cleaned AS (
  SELECT trim(CASE WHEN order_id IN ('NA', 'N/A', '') THEN NULL ELSE order_id END, {_WS_SQL}) AS order_id, sku_id, sales FROM sku_sales),
held AS MATERIALIZED (SELECT DISTINCT order_id, sku_id FROM cleaned WHERE order_id <> '' AND sku_id > 0 AND sales > 0),
orders AS (SELECT sku_id, count(*) AS n FROM held GROUP BY sku_id),
together AS (SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS n FROM held a JOIN held b USING (order_id) WHERE a.sku_id < b.sku_id GROUP BY ALL)
SELECT sku_a, sku_b, t.n AS orders_together, a.n AS orders_a, b.n AS orders_b,
       t.n * CAST((SELECT count(DISTINCT order_id) FROM held) AS DOUBLE) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM together t JOIN orders a ON a.sku_id = sku_a JOIN orders b ON b.sku_id = sku_b
"""
