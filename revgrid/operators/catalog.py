"""Catalog refresh: merge the accepted rows of a product feed into the product table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revgrid.operators.intake import PRODUCT_FEED_INTAKE_SQL, product_feed_intake

CATALOG_COLUMNS = ("sku_id", "sku_description", "price")


def accepted_feed(feed: DataFrame) -> DataFrame:
    """Feed rows that intake accepts, typed as product rows with their arrival time."""
    return product_feed_intake(feed).where(F.size("reasons") == 0).select(*CATALOG_COLUMNS, "received_at")


def newest_per_sku(offers: DataFrame) -> DataFrame:
    """One row per SKU: the latest; among equals the higher price, then the greater description (null lowest)."""
    newest = F.max(F.struct("received_at", "price", "sku_description")).alias("row")
    return offers.groupBy("sku_id").agg(newest).select("sku_id", "row.sku_description", "row.price")


def refresh_catalog(product: DataFrame, offers: DataFrame) -> DataFrame:
    """The whole new catalog with what happened to each row as ``change``.

    The newest offer of a SKU replaces all its product rows (``updated``) or
    adds the product (``added``). Rows of other SKUs stay as they are
    (``kept``), repeats and null SKUs included. Merging the same offers again
    changes nothing but ``change``.
    """
    winners = newest_per_sku(offers)
    held = product.select("sku_id").where(F.col("sku_id").isNotNull()).distinct().withColumn("_held", F.lit(True))
    change = F.when(F.col("_held"), F.lit("updated")).otherwise(F.lit("added"))
    changed = winners.join(held, "sku_id", "left").select(*CATALOG_COLUMNS, change.alias("change"))
    kept = product.join(winners.select("sku_id"), "sku_id", "left_anti").select(*CATALOG_COLUMNS, F.lit("kept").alias("change"))
    return kept.unionByName(changed)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

CATALOG_REFRESH_SQL = f"""
WITH winners AS (
  SELECT DISTINCT ON (sku_id) sku_id, sku_description, price FROM ({PRODUCT_FEED_INTAKE_SQL}) WHERE len(reasons) = 0
  ORDER BY sku_id, received_at DESC, price DESC, sku_description DESC NULLS LAST)
SELECT sku_id, sku_description, price, CASE WHEN sku_id IN (SELECT sku_id FROM product) THEN 'updated' ELSE 'added' END AS change FROM winners
UNION ALL
SELECT sku_id, sku_description, price, 'kept' FROM product p WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.sku_id = p.sku_id)
"""
