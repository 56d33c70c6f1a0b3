"""Demand history per product: features, idle stretches, monthly reports and daily prices.

All of these work on curated revenue rows (see :mod:`revgrid.operators.curation`).
Each product has one row per day there, so a window over one product's days
is never larger than the history, whatever the product sells.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revgrid.functions.dates import DateWindow, utc_day
from revgrid.operators.curation import CURATED_HISTORY_SQL, every_day, selling_days
from revgrid.operators.intake import PRODUCT_FEED_INTAKE_SQL

# Steps into which each doubling of revenue is cut when products are ranked.
STEPS_PER_DOUBLING = 64

# Forecasts: days after which a sale counts half towards a product's share, days that set the overall
# level, whole weeks that set the shape of a week, and units from which a day is a bulk order to ignore.
SHARE_HALF_LIFE = 240
LEVEL_DAYS = 28
SHAPE_WEEKS = 12
BULK_UNITS = 10_000


def demand_features(days: DataFrame) -> DataFrame:
    """Features of each product and day (sku_id, date_id, sales) that look only at the product's earlier days.

    Means count days without sales as 0 and run over the days there are when
    the history is shorter. ``days`` must hold every day of each product.
    """
    history = Window.partitionBy("sku_id").orderBy("date_id")
    mean = lambda n: F.avg("sales").over(history.rowsBetween(-n, -1))
    last_sale = F.last(F.when(F.col("sales") > 0, F.col("date_id")), ignorenulls=True).over(
        history.rowsBetween(Window.unboundedPreceding, -1))
    return days.select(
        "sku_id",
        "date_id",
        "sales",
        F.lag("sales", 7).over(history).alias("sales_7_days_ago"),
        mean(7).alias("mean_7"),
        mean(28).alias("mean_28"),
        F.datediff("date_id", last_sale).cast("long").alias("days_since_sale"),
    )


def idle_products(products: DataFrame, daily: DataFrame, window: DateWindow) -> DataFrame:
    """Longest stretch of days without a sale of each product, and the current one.

    The stretches are the gaps between neighbouring selling days, with the
    day before the window and the day after it as outer marks, so days
    without sales are never written out.
    """
    sold = selling_days(products, daily.where(F.col("sales") > 0)).select("sku_id", F.sort_array("sold.date_id").alias("sold"))
    edges = F.array(F.date_sub(F.lit(window.start), 1)), F.array(F.lit(window.end_excl))
    marks = sold.select("sku_id", "sold", F.concat(edges[0], "sold").alias("after"), F.concat("sold", edges[1]).alias("until"))
    idle = lambda after, until: F.datediff(until, after).cast("long") - 1
    # Of equally long gaps the earliest start wins, so starts are compared by their distance to the window's end.
    gap = lambda after, until: F.struct(
        idle(after, until).alias("days"), F.datediff(F.lit(window.end_excl), after).alias("to_end"), F.date_add(after, 1).alias("start"))
    longest = F.array_max(F.zip_with("after", "until", gap))
    return marks.select(
        "sku_id",
        F.try_element_at("sold", F.lit(-1)).alias("last_sale_day"),
        idle(F.element_at("after", -1), F.lit(window.end_excl)).alias("idle_days_now"),
        longest.alias("longest"),
    ).select(
        "sku_id",
        "last_sale_day",
        "idle_days_now",
        F.col("longest.days").alias("longest_idle_days"),
        F.when(F.col("longest.days") > 0, F.col("longest.start")).alias("longest_idle_start"),
    )


def rank_in_group(df: DataFrame, group: str, value: Column, name: str) -> DataFrame:
    """``df`` with ``name``, 1 plus the number of rows of the same group with a higher value (at least 0).

    Rows are counted per value, and values per narrow range. A rank is then
    the count in all higher ranges plus that of higher values in its own
    range, so no task has to order a whole group. How many ranges there are
    depends on the span of the values, not on the number of rows.
    """
    valued = df.withColumn("_value", value)
    span = F.floor(F.log2(F.col("_value") + 1) * STEPS_PER_DOUBLING)
    values = valued.groupBy(group, "_value").agg(F.count(F.lit(1)).alias("rows")).withColumn("_range", span)
    higher = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(F.col(keys[-1]).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranges = values.groupBy(group, "_range").agg(F.sum("rows").alias("rows"))
    above = ranges.select(group, "_range", F.coalesce(F.sum("rows").over(higher(group, "_range")), F.lit(0)).alias("above"))
    within = F.coalesce(F.sum("rows").over(higher(group, "_range", "_value")), F.lit(0))
    ranks = (
        values.withColumn("within", within)
        .join(above, [group, "_range"])
        .select(group, "_value", (F.col("above") + F.col("within") + 1).alias(name))
    )
    return valued.join(ranks, [group, "_value"]).drop("_value")


def monthly_revenue_report(products: DataFrame, daily: DataFrame, window: DateWindow) -> DataFrame:
    """Units, revenue, growth, share and rank of every product in every month of the window."""
    first_of = lambda day: F.trunc(day, "month")
    sold = daily.groupBy("sku_id", first_of("date_id").alias("month_start")).agg(
        F.sum("sales").alias("sales"), F.count_if(F.col("sales") > 0).alias("selling_days"))
    months = F.array(*[F.lit(m.start.replace(day=1)) for m in window.months()])
    grid = products.select("sku_id", "price", F.explode(months).alias("month_start"))
    units = F.coalesce("sales", F.lit(0).cast("long"))
    rows = grid.join(sold, ["sku_id", "month_start"], "left").select(
        "sku_id", "month_start", units.alias("units"), (F.col("price") * units).alias("revenue"),
        F.coalesce("selling_days", F.lit(0).cast("long")).alias("selling_days"))
    before = F.lag("revenue").over(Window.partitionBy("sku_id").orderBy("month_start"))
    rows = rows.withColumn("previous_revenue", before)
    totals = rows.groupBy("month_start").agg(F.sum("revenue").alias("total"))
    # One total per month of the window.
    ranked = rank_in_group(rows, "month_start", F.round("revenue", 2), "revenue_rank").join(F.broadcast(totals), "month_start")
    ratio = lambda a, b: F.when(F.col(b) != 0, F.col(a) / F.col(b))
    return ranked.select(
        "sku_id",
        "month_start",
        "units",
        "revenue",
        "selling_days",
        "previous_revenue",
        ratio("revenue", "previous_revenue").alias("growth"),
        ratio("revenue", "total").alias("share"),
        "revenue_rank",
    )


def revenue_at_daily_prices(products: DataFrame, daily: DataFrame, offers: DataFrame, window: DateWindow) -> DataFrame:
    """Each product and day of the window valued at the price in force when the day began.

    ``offers`` (sku_id, price, received_at) are accepted prices with their
    arrival time. One holds from the day after it arrived until a newer one
    does; among offers that arrived together the highest counts. Before the
    first offer the product's own price holds and ``price_since`` is null.
    """
    from_day = F.greatest(F.date_add(utc_day("received_at"), 1), F.lit(window.start))
    newest = F.max(F.struct("received_at", F.col("price").alias("offered"))).alias("offer")
    changes = offers.groupBy("sku_id", from_day.alias("date_id")).agg(newest).where(window.contains("date_id"))
    days = every_day(products, daily, window).join(changes, ["sku_id", "date_id"], "left")
    so_far = Window.partitionBy("sku_id").orderBy("date_id").rowsBetween(Window.unboundedPreceding, 0)
    priced = days.withColumn("offer", F.last("offer", ignorenulls=True).over(so_far))
    price = F.coalesce("offer.offered", "price")
    return priced.select(
        "sku_id", "date_id", price.alias("price"), "sales", (price * F.col("sales")).alias("revenue"),
        F.col("offer.received_at").alias("price_since"))


def demand_forecast(products: DataFrame, daily: DataFrame, window: DateWindow, start: dt.date, days: int = 31) -> DataFrame:
    """Predicted units of each product for each of ``days`` days from ``start`` on, next to the real ones.

    Single products sell too little for a model of their own. The forecast is
    therefore the recent level of all sales, times the usual shape of a week,
    times the product's share of sales, in which older days count less. It is
    learnt from the window's days before ``start`` alone. ``sales`` is null for
    days that the window does not reach; products never sold get 0.
    """
    known = (start - window.start).days
    weeks = min(SHAPE_WEEKS, known // 7)
    ago = lambda day: F.datediff(F.lit(start), day)
    sold = selling_days(products, daily)
    past = F.filter("sold", lambda s: (s.date_id >= F.lit(window.start)) & (s.date_id < F.lit(start)) & (s.sales <= BULK_UNITS))
    weigh = lambda day, units: units * F.pow(F.lit(0.5), ago(day) / SHARE_HALF_LIFE)

    by_day = sold.select(F.explode(past).alias("s")).groupBy("s.date_id").agg(F.sum("s.sales").alias("units"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("units"))), F.lit(0))
    shaping = ago("date_id") <= 7 * weeks
    market = by_day.agg(
        F.sum(weigh("date_id", F.col("units"))).alias("weighed"),
        (total(ago("date_id") <= LEVEL_DAYS) / max(1, min(LEVEL_DAYS, known))).alias("level"),
        total(shaping).alias("all_week"),
        F.array(*[total(shaping & (F.weekday("date_id") == k)) for k in range(7)]).alias("weekdays"),
    )
    coming = F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(days - 1)))).alias("date_id")
    shape = F.coalesce(F.try_divide(7 * F.get("weekdays", F.weekday("date_id")), "all_week"), F.lit(1.0))
    # One row per day of the forecast.
    rates = market.select("*", coming).select("date_id", F.try_divide(F.col("level") * shape, "weighed").alias("rate"))

    own = F.aggregate(past, F.lit(0.0), lambda sum_, s: sum_ + weigh(s.date_id, s.sales))
    real = F.map_from_entries(F.filter("sold", lambda s: s.date_id >= F.lit(start)))
    rows = sold.select("sku_id", own.alias("own"), real.alias("real"), coming).join(F.broadcast(rates), "date_id")
    units = F.coalesce(F.try_element_at("real", "date_id"), F.lit(0).cast("long"))
    return rows.select(
        "sku_id", "date_id", F.when(window.contains("date_id"), units).alias("sales"),
        F.coalesce(F.col("own") * F.col("rate"), F.lit(0.0)).alias("forecast"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the curated revenue of 2024-01-01 to 2025-03-31.

DEMAND_FEATURES_SQL = f"""
SELECT sku_id, date_id, sales, lag(sales, 7) OVER w AS sales_7_days_ago,
  avg(sales) OVER (PARTITION BY sku_id ORDER BY date_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mean_7,
  avg(sales) OVER (PARTITION BY sku_id ORDER BY date_id ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mean_28,
  date_id - max(CASE WHEN sales > 0 THEN date_id END)
    OVER (PARTITION BY sku_id ORDER BY date_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS days_since_sale
FROM ({CURATED_HISTORY_SQL}) WINDOW w AS (PARTITION BY sku_id ORDER BY date_id)
"""

IDLE_PRODUCTS_SQL = f"""
WITH days AS MATERIALIZED ({CURATED_HISTORY_SQL}),
numbered AS (SELECT *, date_id - CAST(row_number() OVER (PARTITION BY sku_id ORDER BY date_id) AS INTEGER) AS run FROM days WHERE sales = 0),
runs AS (SELECT sku_id, run, count(*) AS n, min(date_id) AS start FROM numbered GROUP BY ALL),
longest AS (SELECT DISTINCT ON (sku_id) sku_id, n, start FROM runs ORDER BY sku_id, n DESC, start),
last_sale AS (SELECT sku_id, max(CASE WHEN sales > 0 THEN date_id END) AS day FROM days GROUP BY sku_id)
SELECT s.sku_id, s.day AS last_sale_day, DATE '2025-03-31' - coalesce(s.day, DATE '2023-12-31') AS idle_days_now,
  coalesce(n, 0) AS longest_idle_days, start AS longest_idle_start
FROM last_sale s LEFT JOIN longest USING (sku_id)
"""

MONTHLY_REVENUE_REPORT_SQL = f"""
WITH months AS (
  SELECT sku_id, CAST(date_trunc('month', date_id) AS DATE) AS month_start, CAST(sum(sales) AS BIGINT) AS units, min(price) * sum(sales) AS revenue,
         count(*) FILTER (sales > 0) AS selling_days
  FROM ({CURATED_HISTORY_SQL}) GROUP BY ALL),
chained AS (SELECT *, lag(revenue) OVER (PARTITION BY sku_id ORDER BY month_start) AS previous_revenue FROM months)
SELECT *, revenue / nullif(previous_revenue, 0) AS growth, revenue / nullif(sum(revenue) OVER (PARTITION BY month_start), 0) AS share,
  rank() OVER (PARTITION BY month_start ORDER BY round(revenue, 2) DESC) AS revenue_rank
FROM chained
"""

REVENUE_AT_DAILY_PRICES_SQL = f"""
WITH offers AS (
  SELECT sku_id, received_at, max(price) AS price FROM ({PRODUCT_FEED_INTAKE_SQL}) WHERE len(reasons) = 0 GROUP BY ALL),
valued AS (
  SELECT d.sku_id, d.date_id, coalesce(o.price, d.price) AS price, d.sales, o.received_at AS price_since
  FROM ({CURATED_HISTORY_SQL}) d ASOF LEFT JOIN offers o
    ON o.sku_id = d.sku_id AND CAST(d.date_id AS TIMESTAMP) > CAST(o.received_at AS TIMESTAMP))
SELECT sku_id, date_id, price, sales, price * sales AS revenue, price_since FROM valued
"""
