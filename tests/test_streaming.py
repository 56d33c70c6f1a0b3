"""Streaming jobs end in the same tables as their batch counterparts, and a
stop followed by a restart neither loses nor double-counts lines."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from revgrid.functions.dates import DateWindow
from revgrid.operators import revenue as rev
from revgrid.sources import tables as S
from revgrid.streaming import queries as streams
from revgrid.streaming.merge import UpsertTable

JAN = DateWindow("2025-01-01", "2025-02-01")


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def _same(a, b):
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def _all_day_units(lines):
    return (
        rev.with_order_day(lines).where(F.col("date_id").isNotNull())
        .groupBy("sku_id", "date_id").agg(F.sum("sales").alias("sales"))
    )


def _load(lines, scratch: str, months: str) -> None:
    """Add the order lines loaded in some months to the table in ``scratch``."""
    lines.where(f"date_format(loaded_at, 'yyyy-MM') {months}").repartition(3).write.mode("append").parquet(f"{scratch}/sku_sales.parquet")


def test_daily_units_survive_a_restart(spark, small, scratch):
    lines = S.read_sales_lines(spark, small)
    table, cp = streams.daily_units_table(spark, f"{scratch}/units"), f"{scratch}/cp"
    _load(lines, scratch, "< '2024-08'")
    run = lambda: streams.stream_daily_units(S.stream_sales_lines(spark, scratch, 2), table, cp)
    run()
    before = table.read()
    partial = before.count()
    _load(lines, scratch, ">= '2024-08'")
    run()
    run()
    assert 0 < partial < table.read().count() and before.count() == partial
    _same(table.read(), _all_day_units(lines))


@pytest.mark.parametrize("stop_after_write", [False, True])
def test_a_write_cut_short_is_applied_again(spark, small, scratch, monkeypatch, stop_after_write):
    lines = S.read_sales_lines(spark, small)
    product, calendar = S.read_table(spark, small, S.PRODUCT), S.read_table(spark, small, S.CALENDAR)
    table, cp = streams.revenue_table(spark, f"{scratch}/rev"), f"{scratch}/cp"
    run = lambda: streams.stream_revenue_upsert(S.stream_sales_lines(spark, scratch, 2), product, calendar, JAN, table, cp)
    _load(lines, scratch, "< '2025-01'")
    run()
    seeded = sorted(map(repr, table.read().collect()))
    _load(lines, scratch, ">= '2025-01'")
    commit = UpsertTable._commit

    def stopped(self, entries):
        if stop_after_write:
            commit(self, entries)
        raise RuntimeError("the machine went away")

    with monkeypatch.context() as m:
        m.setattr(UpsertTable, "_commit", stopped)
        with pytest.raises(Exception, match="went away"):
            run()
    assert (sorted(map(repr, table.read().collect())) == seeded) != stop_after_write
    run()
    _same(table.read(), rev.build_daily_revenue(product, S.read_sales(spark, small), calendar, JAN))


def test_a_read_error_never_resets_the_table(spark, small, scratch, monkeypatch):
    product, calendar = S.read_table(spark, small, S.PRODUCT), S.read_table(spark, small, S.CALENDAR)
    table = streams.revenue_table(spark, f"{scratch}/rev")
    run = lambda: streams.stream_revenue_upsert(S.stream_sales_lines(spark, small), product, calendar, JAN, table, f"{scratch}/cp")
    run()
    full = sorted(map(repr, table.read().collect()))

    def unreadable(self, *paths, **options):
        raise AnalysisException("no access", errorClass=None)

    with monkeypatch.context() as m:
        m.setattr(type(spark.read), "parquet", unreadable)
        with pytest.raises(AnalysisException, match="no access"):
            table.version()
    run()
    assert sorted(map(repr, table.read().collect())) == full


def test_watermarked_units_never_exceed_the_full_count(spark, small, scratch):
    lines = S.read_sales_lines(spark, small)
    streams.stream_units_with_watermark(S.stream_sales_lines(spark, small), f"{scratch}/w", f"{scratch}/cp")
    out = spark.read.parquet(f"{scratch}/w")
    assert out.count() > 0
    assert out.groupBy("sku_id", "date_id").count().where("count > 1").count() == 0
    full = (
        rev.with_order_day(lines).where(F.col("date_id").isNotNull())
        .groupBy("sku_id", "date_id").agg(F.count(F.lit(1)).alias("all_lines"))
        .select(F.col("sku_id").alias("k_sku"), F.col("date_id").alias("k_day"), "all_lines")
    )
    joined = out.join(full, F.col("date_id").eqNullSafe(F.col("k_day")) & F.col("sku_id").eqNullSafe(F.col("k_sku")), "left")
    assert joined.where(F.col("all_lines").isNull() | (F.col("lines") > F.col("all_lines"))).count() == 0


def test_a_future_date_closes_no_earlier_day(spark, scratch):
    """Made-up orders, one for each of ten days; the first file also holds one dated years ahead."""
    days = [dt.datetime(2025, 1, d, 12) for d in range(1, 11)]
    for i, day in enumerate(days):
        rows = [(1, i, 1, day.date().isoformat(), day)] + [(1, 99, 1, "2031-01-01", day)] * (i == 0)
        named = spark.createDataFrame(rows, "sku_id long, order_id long, sales long, orderdate_utc string, loaded_at timestamp")
        typed = named.select(*[F.col(f.name).cast(f.dataType) for f in S.SALES_LINE_SCHEMA.fields])
        typed.coalesce(1).write.mode("append").parquet(f"{scratch}/sku_sales.parquet")
    lines = S.stream_sales_lines(spark, scratch, files_per_batch=1)
    streams.stream_units_with_watermark(lines, f"{scratch}/w", f"{scratch}/cp")
    got = {r.date_id.day: r.lines for r in spark.read.parquet(f"{scratch}/w").collect()}
    assert got == {d: 1 for d in range(1, 7)}


def test_upserts_replace_add_and_empty(spark, scratch):
    schema = S.REVENUE_SCHEMA
    table = streams.revenue_table(spark, scratch)
    day = lambda n: dt.date(2025, 1, n)
    rows = lambda *r: spark.createDataFrame(list(r), schema)
    keys = lambda *k: spark.createDataFrame(list(k), "sku_id bigint, date_id date")
    table.replace(rows((1, day(1), 1.0, 1, 1.0), (None, day(1), 1.0, 2, 2.0), (1, day(2), 1.0, 3, 3.0)))
    table.upsert(rows((None, day(1), 1.0, 9, 9.0), (None, day(1), 1.0, 9, 9.0)), keys((None, day(1))))
    table.upsert(rows(), keys((1, day(2))))
    table.upsert(rows(), keys())
    assert sorted((r.date_id.day, r.sales) for r in table.read().collect()) == [(1, 1), (1, 9), (1, 9)]


def test_upserts_without_keys_replace_the_keys_of_their_rows(spark, scratch):
    table = streams.daily_units_table(spark, scratch)
    day = lambda n: dt.date(2025, 1, n)
    rows = lambda *r: spark.createDataFrame(list(r), streams.DAILY_UNITS_SCHEMA)
    table.upsert(rows((None, day(1), 1), (1, day(1), 2), (1, day(1), 2), (2, day(1), 3), (2, dt.date(2025, 2, 1), 4)))
    table.upsert(rows((None, day(1), 5), (1, day(1), None), (3, day(2), 6), (3, day(2), 6)))
    table.upsert(rows())
    got = sorted(((r.sku_id, r.date_id.month, r.date_id.day, r.sales) for r in table.read().collect()), key=repr)
    assert got == [(1, 1, 1, None), (2, 1, 1, 3), (2, 2, 1, 4), (3, 1, 2, 6), (3, 1, 2, 6), (None, 1, 1, 5)]


def test_daily_units_compute_each_batch_once(spark, small, scratch, monkeypatch):
    """What is written comes from the cached batch and from stored files, never from the stream's state again."""
    lines, plans, write = S.read_sales_lines(spark, small), [], UpsertTable._write

    def noted(self, laid, parts):
        plans.append(laid._jdf.queryExecution().optimizedPlan().toString())
        write(self, laid, parts)

    monkeypatch.setattr(UpsertTable, "_write", noted)
    table = streams.daily_units_table(spark, f"{scratch}/units")
    for months in ("< '2024-08'", ">= '2024-08'"):
        _load(lines, scratch, months)
        streams.stream_daily_units(S.stream_sales_lines(spark, scratch), table, f"{scratch}/cp")
    assert len(plans) == 2 and all("InMemoryRelation" in p and "LogicalRDD" not in p for p in plans)


def test_the_stream_parses_each_order_time_once(spark, small):
    dated = streams._with_day(S.read_sales_lines(spark, small)).where("date_id is not null").groupBy("sku_id", "date_id").count()
    assert dated._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1


def test_state_keeps_no_row_count_unless_asked(spark):
    key = streams.STATE_ROW_COUNT_KEY
    before = spark.conf.get(key, None)
    try:
        for chosen, kept in ((None, "false"), ("true", "true")):
            spark.conf.unset(key) if chosen is None else spark.conf.set(key, chosen)
            streams.use_rocksdb_state(spark)
            assert spark.conf.get(key) == kept
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)
