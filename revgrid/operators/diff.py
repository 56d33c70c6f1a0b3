"""Compare two revenue tables key by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revgrid.operators.revenue import build_daily_revenue_sql


def _side(df: DataFrame, tag: str) -> DataFrame:
    return df.groupBy("sku_id", "date_id").agg(
        F.count(F.lit(1)).alias(f"{tag}_rows"),
        F.sum("sales").alias(f"{tag}_sales"),
        F.sum("revenue").alias(f"{tag}_revenue"),
    )


def revenue_diff(fresh: DataFrame, published: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """SKU-days whose rows differ between a fresh build and a published table.

    Each side is first reduced to one row per (sku_id, date_id) with its row
    count and sums, then the two are full-outer joined on the key (a null
    SKU matches a null SKU). ``change`` is ``added`` (fresh only),
    ``removed`` (published only) or ``changed`` (counts or unit sums differ,
    or revenue sums differ by more than ``tolerance`` or only one is null).
    """
    f = _side(fresh, "fresh").withColumnRenamed("sku_id", "f_sku").withColumnRenamed("date_id", "f_day")
    p = _side(published, "published").withColumnRenamed("sku_id", "p_sku").withColumnRenamed("date_id", "p_day")
    joined = f.join(p, F.col("f_sku").eqNullSafe(F.col("p_sku")) & F.col("f_day").eqNullSafe(F.col("p_day")), "full_outer")
    in_f, in_p = F.col("fresh_rows").isNotNull(), F.col("published_rows").isNotNull()
    fr, pr = F.col("fresh_revenue"), F.col("published_revenue")
    revenue_differs = (fr.isNull() != pr.isNull()) | F.coalesce(F.abs(fr - pr) > tolerance, F.lit(False))
    changed = (
        (F.col("fresh_rows") != F.col("published_rows"))
        | ~F.col("fresh_sales").eqNullSafe(F.col("published_sales"))
        | revenue_differs
    )
    change = F.when(in_f & ~in_p, F.lit("added")).when(in_p & ~in_f, F.lit("removed")).when(changed, F.lit("changed"))
    return joined.select(
        F.when(in_f, F.col("f_sku")).otherwise(F.col("p_sku")).alias("sku_id"),
        F.when(in_f, F.col("f_day")).otherwise(F.col("p_day")).alias("date_id"),
        change.alias("change"),
        F.coalesce(F.col("fresh_rows"), F.lit(0).cast("long")).alias("fresh_rows"),
        F.coalesce(F.col("published_rows"), F.lit(0).cast("long")).alias("published_rows"),
        "fresh_sales",
        "published_sales",
        "fresh_revenue",
        "published_revenue",
    ).where(F.col("change").isNotNull())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): a fresh December 2024 build against the published table.

REVENUE_REBUILD_DIFF_SQL = f"""
WITH f AS (SELECT sku_id, date_id, count(*) AS n, CAST(sum(sales) AS BIGINT) AS s, sum(revenue) AS r
           FROM ({build_daily_revenue_sql("2024-12-01", "2025-01-01")}) GROUP BY sku_id, date_id),
p AS (SELECT sku_id, date_id, count(*) AS n, CAST(sum(sales) AS BIGINT) AS s, sum(revenue) AS r
      FROM published_revenue GROUP BY sku_id, date_id),
j AS (SELECT coalesce(f.sku_id, p.sku_id) AS sku_id, coalesce(f.date_id, p.date_id) AS date_id,
             f.n IS NOT NULL AS in_f, p.n IS NOT NULL AS in_p,
             coalesce(f.n, 0) AS fresh_rows, coalesce(p.n, 0) AS published_rows,
             f.s AS fresh_sales, p.s AS published_sales, f.r AS fresh_revenue, p.r AS published_revenue
      FROM f FULL OUTER JOIN p ON f.sku_id IS NOT DISTINCT FROM p.sku_id AND f.date_id IS NOT DISTINCT FROM p.date_id)
SELECT sku_id, date_id,
       CASE WHEN in_f AND NOT in_p THEN 'added' WHEN in_p AND NOT in_f THEN 'removed' ELSE 'changed' END AS change,
       fresh_rows, published_rows, fresh_sales, published_sales, fresh_revenue, published_revenue
FROM j
WHERE NOT (in_f AND in_p)
   OR fresh_rows <> published_rows
   OR fresh_sales IS DISTINCT FROM published_sales
   OR (fresh_revenue IS NULL) <> (published_revenue IS NULL)
   OR coalesce(abs(fresh_revenue - published_revenue) > 0.01, false)
"""
