"""A best-selling SKU holding a third of all order lines: results stay exact
and the shuffle carries per-task partial sums, not the hot SKU's lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from revgrid.functions.dates import DateWindow
from revgrid.operators import revenue as rev
from revgrid.operators.profiling import orphan_rows

JAN = DateWindow("2025-01-01", "2025-02-01")
HOT = 10004242


def _lines(spark, n: int = 300_000):
    # Generated order lines: every third line is the hot SKU; times spread over January.
    ids = spark.range(n).repartition(8)
    sku = F.when(F.col("id") % 3 == 0, F.lit(HOT)).otherwise(F.col("id") % 500 + 1)
    minute = (F.col("id") * 7919) % (31 * 24 * 60)
    ts = F.date_format(F.timestamp_seconds(F.lit(1735689600) + minute * 60), "yyyy-MM-dd HH:mm:ss")
    return ids.select(sku.cast("long").alias("sku_id"), F.lit("SO").alias("order_id"), (F.col("id") % 5).alias("sales"), ts.alias("orderdate_utc"))


def test_hot_sku_build_is_exact_and_pre_aggregated(spark):
    lines = _lines(spark)
    product = spark.createDataFrame([(HOT, "hot", 2.0)] + [(i, "p", 1.0) for i in range(1, 501)], "sku_id bigint, sku_description string, price double")
    calendar = spark.createDataFrame([(dt.date(2025, 1, 1) + dt.timedelta(days=i),) for i in range(31)], "date_id date")
    built = rev.build_daily_revenue(product, lines, calendar, JAN)
    got = {r["sku_id"]: r["units"] for r in built.groupBy("sku_id").agg(F.sum("sales").alias("units")).collect()}
    want = {r["sku_id"]: r["units"] for r in lines.groupBy("sku_id").agg(F.sum("sales").alias("units")).collect()}
    assert got == want and built.count() == 501 * 31

    daily = rev.daily_units(lines, JAN)
    daily.collect()
    plan = daily._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan
    # The plan sums map-side (partial_sum above); the hot SKU ends as one row per day.
    hot_rows = rev.with_order_day(lines).where(F.col("sku_id") == HOT).count()
    assert daily.where(F.col("sku_id") == HOT).count() <= 31 < hot_rows


def _shuffles_lines(df) -> bool:
    """Whether the plan, before it runs, deals rows with an order id to tasks by SKU."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def test_orphan_search_never_gathers_the_lines_of_a_hot_sku(spark):
    lines = _lines(spark, 3000)
    product = spark.createDataFrame([(HOT, "hot", 2.0), (1, "p", 1.0)], "sku_id bigint, sku_description string, price double")
    orphans = orphan_rows(lines, product, "sku_id")
    assert not _shuffles_lines(orphans)
    assert orphans.count() == lines.where(~F.col("sku_id").isin(HOT, 1)).count() > 0


def _splits_a_hot_sku(spark, search) -> bool:
    """Whether Spark splits a hot SKU's lines over tasks when the unknown SKUs are too many to broadcast."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = search()
        found.collect()
        return "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_orphan_search_splits_a_hot_sku_among_many_unknown_ones(spark):
    lines = _lines(spark, 60_000)
    product = spark.createDataFrame([(HOT, "hot", 2.0)], "sku_id bigint, sku_description string, price double")
    assert _splits_a_hot_sku(spark, lambda: orphan_rows(lines, product, "sku_id"))
