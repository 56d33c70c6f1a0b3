"""Profiles, key audits and revenue statistics over whole tables.

Every operator here is a grouped or global aggregate; global ones return
one row and ship only their partial aggregates to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revgrid.functions.dates import DateWindow
from revgrid.operators.calendar import calendar_in_window
from revgrid.sources.storage import stored


def duplicate_keys(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Key values held by two or more rows, with the row count ``cnt``.
    Nulls form one group."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1)


def unknown_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Distinct non-null ``key`` values of ``child`` that no parent row holds.

    The child's keys are de-duplicated first (map-side, so a key holding a
    third of all rows costs one row per task), then met with the distinct
    parent keys by a left join; the optimizer cannot push that join below the
    de-duplication, so raw child rows never meet the parent.

    The result is stored at once. Spark then knows its size before it plans a
    join with the child, and broadcasts it unless it is large; otherwise it
    would first shuffle and sort the child, with all rows of a hot key in one task.
    """
    keys = child.select(key).where(F.col(key).isNotNull()).distinct()
    known = parent.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_known", F.lit(True))
    return stored(keys.join(known, key, "left").where(F.col("_known").isNull()).select(key))


def orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Rows of ``child`` whose ``key`` is null or matches no non-null parent key.
    Repeats are kept.

    Rows are matched against the (usually small) set of unknown keys rather
    than against every parent key, so Spark broadcasts that set
    and the child is never shuffled; a large set falls back to a shuffle join
    with adaptive skew splitting.
    """
    unknown = unknown_keys(child, parent, key).withColumn("_unknown", F.lit(True))
    flagged = child.join(unknown, key, "left")
    return flagged.where(F.col(key).isNull() | F.col("_unknown").isNotNull()).select(*child.columns)


def orphan_count(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Number of ``child`` rows (repeats included) whose ``key`` is null or
    matches no non-null parent key, as one row with column ``orphans``.

    Rows are first counted per key (a map-side partial aggregate, so a key
    holding a third of all rows becomes one row per task), and only the
    per-key counts meet the parent keys.
    """
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    # A left join against distinct flagged keys (rather than an anti join,
    # which the optimizer would push below the aggregate) keeps the
    # per-key counting ahead of the join.
    known = parent.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_known", F.lit(True))
    orphans = per_key.join(known, key, "left").where(F.col("_known").isNull())
    return orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0).cast("long")).alias("orphans"))


def violation_counts(df: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """Many conditional counts in one pass: one column per named predicate."""
    return df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(name) for name, p in predicates.items()])


def daily_total_revenue(revenue: DataFrame) -> DataFrame:
    """Total revenue per day (a null day is its own row); null when every value is null."""
    return revenue.groupBy("date_id").agg(F.sum("revenue").alias("total_revenue"))


def revenue_thresholds(daily: DataFrame, high: float = 3.0, low: float = 0.1) -> DataFrame:
    """Mean of the non-null daily totals and the high and low anomaly thresholds."""
    avg = F.avg("total_revenue")
    return daily.agg(
        avg.alias("avg_revenue"),
        (avg * F.lit(high)).alias("high_threshold"),
        (avg * F.lit(low)).alias("low_threshold"),
    )


def anomalous_days(daily: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Days strictly above the high or strictly below the low threshold.

    ``thresholds`` is a one-row table; its values enter as scalar subqueries,
    computed once, so the daily totals are never joined or shuffled.
    """
    avg = thresholds.select("avg_revenue").scalar()
    high = thresholds.select("high_threshold").scalar()
    low = thresholds.select("low_threshold").scalar()
    total = F.col("total_revenue")
    return daily.where((total > high) | (total < low)).select(
        "date_id",
        "total_revenue",
        avg.alias("avg_revenue"),
        high.alias("high_threshold"),
        low.alias("low_threshold"),
    )


def revenue_profile(revenue: DataFrame) -> DataFrame:
    """Row count, exact distinct SKUs and days, first and last day."""
    return revenue.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct("sku_id").alias("unique_skus"),
        F.countDistinct("date_id").alias("unique_dates"),
        F.min("date_id").alias("first_date"),
        F.max("date_id").alias("last_date"),
    )


def approx_revenue_profile(revenue: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As :func:`revenue_profile`, with HyperLogLog++ distinct counts (one pass, no shuffle of keys)."""
    return revenue.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.approx_count_distinct("sku_id", rsd).alias("unique_skus"),
        F.approx_count_distinct("date_id", rsd).alias("unique_dates"),
        F.min("date_id").alias("first_date"),
        F.max("date_id").alias("last_date"),
    )


def expected_rows(product: DataFrame, calendar: DataFrame, window: DateWindow) -> DataFrame:
    """Product rows times stored calendar rows in the window (repeats counted on both sides)."""
    cal_rows = calendar_in_window(calendar, window).agg(F.count(F.lit(1))).scalar()
    return (
        product.agg(F.count(F.lit(1)).alias("product_rows"))
        .select("product_rows", cal_rows.alias("calendar_rows"))
        .select("product_rows", "calendar_rows", (F.col("product_rows") * F.col("calendar_rows")).alias("expected_rows"))
    )


def revenue_preview(revenue: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows by day then SKU (nulls first), without the price.
    Planned as a top-k per task, not a full sort."""
    return (
        revenue.orderBy(F.col("date_id").asc_nulls_first(), F.col("sku_id").asc_nulls_first())
        .limit(n)
        .select("sku_id", "date_id", "sales", "revenue")
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled row count per table, in the order given."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_skus_by_revenue(revenue: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` SKUs with the highest total revenue, ranked 1..n.

    The grouping is one row per SKU; only the global top ``n`` is then
    ranked, so the final single-partition window sees ``n`` rows per task.
    """
    per_sku = (
        revenue.where(F.col("sku_id").isNotNull())
        .groupBy("sku_id")
        .agg(F.sum("sales").alias("units"), F.sum("revenue").alias("revenue"))
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("sku_id").asc()]
    top = per_sku.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), "sku_id", "units", "revenue"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the operators above return.

DUPLICATE_SKUS_SQL = "SELECT sku_id, count(*) AS cnt FROM product GROUP BY sku_id HAVING count(*) > 1"

DUPLICATE_DATES_SQL = "SELECT date_id, count(*) AS cnt FROM calendar GROUP BY date_id HAVING count(*) > 1"

ORPHAN_SALES_LINES_SQL = """
SELECT s.* FROM sku_sales s
WHERE s.sku_id IS NULL OR NOT EXISTS (SELECT 1 FROM product p WHERE p.sku_id = s.sku_id)
"""

REVENUE_ROWS_WITHOUT_PRODUCT_SQL = """
SELECT r.* FROM published_revenue r
WHERE r.sku_id IS NULL OR NOT EXISTS (SELECT 1 FROM product p WHERE p.sku_id = r.sku_id)
"""

REVENUE_ROWS_WITHOUT_CALENDAR_DAY_SQL = """
SELECT r.* FROM published_revenue r
WHERE r.date_id IS NULL OR NOT EXISTS (SELECT 1 FROM calendar c WHERE c.date_id = r.date_id)
"""

DAILY_TOTAL_REVENUE_SQL = "SELECT date_id, sum(revenue) AS total_revenue FROM published_revenue GROUP BY date_id"

REVENUE_THRESHOLDS_SQL = f"""
SELECT avg(total_revenue) AS avg_revenue, 3 * avg(total_revenue) AS high_threshold,
       0.1 * avg(total_revenue) AS low_threshold
FROM ({DAILY_TOTAL_REVENUE_SQL})
"""

ANOMALOUS_DAYS_SQL = f"""
SELECT d.date_id, d.total_revenue, t.avg_revenue, t.high_threshold, t.low_threshold
FROM ({DAILY_TOTAL_REVENUE_SQL}) d, ({REVENUE_THRESHOLDS_SQL}) t
WHERE d.total_revenue > t.high_threshold OR d.total_revenue < t.low_threshold
"""

REVENUE_PROFILE_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT sku_id) AS unique_skus, count(DISTINCT date_id) AS unique_dates,
       min(date_id) AS first_date, max(date_id) AS last_date
FROM published_revenue
"""

EXPECTED_ROWS_SQL = """
SELECT p.n AS product_rows, c.n AS calendar_rows, p.n * c.n AS expected_rows
FROM (SELECT count(*) AS n FROM product) p,
     (SELECT count(*) AS n FROM calendar WHERE date_id >= DATE '2025-01-01' AND date_id < DATE '2025-02-01') c
"""

REVENUE_PREVIEW_SQL = """
SELECT sku_id, date_id, sales, revenue FROM published_revenue
ORDER BY date_id ASC NULLS FIRST, sku_id ASC NULLS FIRST LIMIT 10
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'product' AS table_name, count(*) AS row_count FROM product
UNION ALL SELECT 'sku_sales', count(*) FROM sku_sales
UNION ALL SELECT 'calendar', count(*) FROM calendar
UNION ALL SELECT 'published_revenue', count(*) FROM published_revenue
UNION ALL SELECT 'product_feed', count(*) FROM product_feed
UNION ALL SELECT 'build_requests', count(*) FROM build_requests
"""

TOP_SKUS_BY_REVENUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, sku_id) AS BIGINT) AS rank, sku_id, units, revenue
FROM (SELECT sku_id, CAST(sum(sales) AS BIGINT) AS units, sum(revenue) AS revenue
      FROM published_revenue WHERE sku_id IS NOT NULL GROUP BY sku_id)
ORDER BY rank LIMIT 10
"""
