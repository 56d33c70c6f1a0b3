"""Column and row contracts, cleaning, and the feed rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

PRODUCT = "sku_id bigint, sku_description string, price double"


def _rules(df):
    return {(r["column"], r["rule"]): r["failure_count"] for r in df.collect()}


def test_declared_read_fails_on_a_type_mismatch(spark, scratch):
    from revgrid.sources import tables as S

    path = f"{scratch}/sku_sales.parquet"
    spark.createDataFrame([(1, "O1", "2", "2025-01-01")], "sku_id bigint, order_id string, sales string, orderdate_utc string").write.parquet(path)
    with pytest.raises(S.SchemaMismatch):
        S.read_sales(spark, scratch)


def test_command_line_lists_every_job(capsys):
    from revgrid.__main__ import available_jobs, main

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(available_jobs()) >= 80
