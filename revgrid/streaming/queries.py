"""Streaming jobs over order lines.

Every job runs a Structured Streaming query with a checkpoint, so a stop at
any point followed by a restart resumes from the last committed micro-batch:
file sinks and idempotent keyed upserts make each line count exactly once.
``trigger_once=True`` (the default) processes what has arrived and stops, as
a scheduled incremental job would; pass ``False`` to keep the query running.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revgrid.functions.dates import DateWindow
from revgrid.operators import checks as C
from revgrid.operators.calendar import day_copies
from revgrid.operators.revenue import ORDER_LINES_WITH_DAY_SQL, dense_revenue, order_day_of, with_order_day
from revgrid.sources.tables import REVENUE_SCHEMA
from revgrid.streaming.merge import UpsertTable

DAILY_UNITS_SCHEMA = T.StructType([REVENUE_SCHEMA[c] for c in ("sku_id", "date_id", "sales")])


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_ROW_COUNT_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def use_rocksdb_state(spark) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed to the
    shared folder) rather than in executor memory, unless a provider was
    chosen explicitly. It only applies to queries starting a new checkpoint.

    Unless asked for, RocksDB keeps no count of its rows, as that costs a
    lookup for every row written; a query's progress then reports none."""
    if spark.conf.get(STATE_STORE_KEY, DEFAULT_STATE_STORE) == DEFAULT_STATE_STORE:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)
    if spark.conf.get(STATE_ROW_COUNT_KEY, None) is None:
        spark.conf.set(STATE_ROW_COUNT_KEY, "false")


def _run(writer, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _with_day(lines: DataFrame) -> DataFrame:
    """The lines with the day of their order time, parsed once for filters and grouping alike."""
    return with_order_day(lines.drop("date_id"))


def daily_units_table(spark: SparkSession, path: str) -> UpsertTable:
    """Units per SKU and order day, partitioned by month."""
    return UpsertTable(spark, path, DAILY_UNITS_SCHEMA, ("sku_id", "date_id"), F.trunc("date_id", "month"))


def stream_daily_units(lines: DataFrame, table: UpsertTable, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Units per (sku_id, order day) over all days, kept in ``table`` by
    upserting the keys each micro-batch changes. Late lines update their day;
    nothing is dropped for lateness. A batch rewrites only the partitions it
    touches (mostly the newest ones)."""
    use_rocksdb_state(lines.sparkSession)
    totals = (
        _with_day(lines)
        .where(F.col("date_id").isNotNull())
        .groupBy("sku_id", "date_id")
        .agg(F.sum("sales").alias("sales"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        table.upsert(batch)
        batch.unpersist()

    return _run(totals.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, trigger_once)


def revenue_table(spark: SparkSession, path: str) -> UpsertTable:
    """Daily revenue, partitioned by day."""
    return UpsertTable(spark, path, REVENUE_SCHEMA, ("sku_id", "date_id"), F.col("date_id"))


def stream_revenue_upsert(
    lines: DataFrame,
    product: DataFrame,
    calendar: DataFrame,
    window: DateWindow,
    table: UpsertTable,
    checkpoint: str,
    trigger_once: bool = True,
) -> StreamingQuery:
    """The dense daily revenue of ``window`` in ``table``, seeded with
    zero-unit rows and updated by merge: each micro-batch recomputes the
    rows of the (SKU, day) keys whose units changed and replaces them."""
    use_rocksdb_state(lines.sparkSession)
    slots = day_copies(calendar, window)
    if not table.version():
        table.replace(dense_revenue(product, lines.sparkSession.createDataFrame([], DAILY_UNITS_SCHEMA), slots, window))
    units = (
        _with_day(lines)
        .where(window.contains("date_id") & F.col("sku_id").isNotNull())
        .groupBy("sku_id", "date_id")
        .agg(F.sum("sales").alias("sales"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()
        rows = dense_revenue(product.join(changed.select("sku_id").distinct(), "sku_id"), changed, slots, window)
        table.upsert(rows.join(changed.select(*table.key), list(table.key)), changed.select(*table.key))
        changed.unpersist()

    return _run(units.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, trigger_once)


def stream_sales_field_counts(lines: DataFrame, target: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Running counts of invalid order-line fields; ``target`` always holds
    the one current row (replaced each micro-batch)."""
    use_rocksdb_state(lines.sparkSession)
    day = order_day_of(lines)
    units = F.col("sales")
    counts = lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("sku_id").isNull()).alias("missing_sku"),
        F.count_if(F.col("orderdate_utc").isNull()).alias("missing_date"),
        F.count_if(units.isNull() | (units < 0)).alias("invalid_sales"),
        F.count_if(F.col("orderdate_utc").isNotNull() & day.isNull()).alias("unparseable_date"),
    )
    bad = (F.col("missing_sku") > 0) | (F.col("missing_date") > 0) | (F.col("invalid_sales") > 0)
    status = F.when((F.col("lines") == 0) | bad, F.lit(C.ERROR)).otherwise(F.lit(C.OK))

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.select("*", status.alias("status")).write.mode("overwrite").parquet(target)

    return _run(counts.writeStream.outputMode("complete").foreachBatch(replace), checkpoint, trigger_once)


def stream_orphan_sales(lines: DataFrame, product: DataFrame, target: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Append each line whose SKU is null or unknown to ``target`` (a file
    sink: each line lands once, even across restarts)."""
    known = product.select("sku_id").where(F.col("sku_id").isNotNull()).distinct()
    orphans = lines.join(known, "sku_id", "left_anti").select(*lines.columns)
    return _run(orphans.writeStream.outputMode("append").format("parquet").option("path", target), checkpoint, trigger_once)


def stream_units_with_watermark(
    lines: DataFrame, target: str, checkpoint: str, lateness: str = "3 days", trigger_once: bool = True
) -> StreamingQuery:
    """Daily units per SKU with a lateness bound: each UTC day is emitted
    once, when the watermark (latest order time seen minus ``lateness``)
    passes its end; lines later than that are not counted. State for closed
    days is dropped, so the state size follows the lateness bound.

    Lines dated after they were loaded count for their day but do not move
    the watermark, so a wrong date closes no earlier day."""
    spark = lines.sparkSession
    use_rocksdb_state(spark)
    # The slower of the two watermarks below holds for both.
    spark.conf.set("spark.sql.streaming.multipleWatermarkPolicy", "min")
    day = order_day_of(lines)
    event = F.timestamp_seconds(F.unix_date(day).cast("long") * 86400)
    dated = lines.select("sku_id", "sales", "loaded_at", event.alias("order_day_start")).where(F.col("order_day_start").isNotNull())
    plausible = F.coalesce(F.col("order_day_start") <= F.col("loaded_at"), F.lit(False))
    # The second watermark sees all lines, as one that sees none would stay at zero.
    ahead = dated.withWatermark("order_day_start", lateness).where(~plausible)
    daily = (
        dated.where(plausible)
        .withWatermark("order_day_start", lateness)
        .unionByName(ahead)
        .groupBy("sku_id", F.window("order_day_start", "1 day"))
        .agg(F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("lines"))
        .select("sku_id", F.to_date(F.col("window.start")).alias("date_id"), "sales", "lines")
    )
    return _run(daily.writeStream.outputMode("append").format("parquet").option("path", target), checkpoint, trigger_once)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the final tables the streams converge to once
# every line has arrived.

STREAM_DAILY_UNITS_SQL = f"""
SELECT sku_id, date_id, CAST(sum(sales) AS BIGINT) AS sales
FROM ({ORDER_LINES_WITH_DAY_SQL}) WHERE date_id IS NOT NULL GROUP BY sku_id, date_id
"""

STREAM_SALES_FIELD_COUNTS_SQL = f"""
SELECT lines, missing_sku, missing_date, invalid_sales, unparseable_date,
       CASE WHEN lines = 0 OR missing_sku > 0 OR missing_date > 0 OR invalid_sales > 0 THEN 'ERROR' ELSE 'OK' END AS status
FROM (SELECT count(*) AS lines, count(*) FILTER (WHERE sku_id IS NULL) AS missing_sku,
             count(*) FILTER (WHERE orderdate_utc IS NULL) AS missing_date,
             count(*) FILTER (WHERE sales IS NULL OR sales < 0) AS invalid_sales,
             count(*) FILTER (WHERE orderdate_utc IS NOT NULL AND date_id IS NULL) AS unparseable_date
      FROM ({ORDER_LINES_WITH_DAY_SQL}))
"""
