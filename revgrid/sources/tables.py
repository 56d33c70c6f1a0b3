"""Declared schemas of the engine's tables and the scans that read them.

Tables are Parquet datasets addressed either by a path or by a directory
holding ``<name>.parquet`` datasets. Scans select only the columns a job
needs, so Spark reads no other column chunk (see ``ReadSchema`` in plans).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("sku_id", T.LongType()),
        T.StructField("sku_description", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

# The four columns the revenue build reads from the order lines.
SALES_SCHEMA = T.StructType(
    [
        T.StructField("sku_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("sales", T.LongType()),
        T.StructField("orderdate_utc", T.StringType()),
    ]
)

# Order lines as they land, with their load time.
SALES_LINE_SCHEMA = T.StructType(SALES_SCHEMA.fields + [T.StructField("loaded_at", T.TimestampType())])

CALENDAR_SCHEMA = T.StructType([T.StructField("date_id", T.DateType())])

REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("sku_id", T.LongType()),
        T.StructField("date_id", T.DateType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("sales", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)

PRODUCT_FEED_SCHEMA = T.StructType(
    [
        T.StructField("sku_id", T.StringType()),
        T.StructField("sku_description", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

BUILD_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date_excl", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

# The inputs of the revenue build and the audit, under their table names.
PRODUCT, SALES, CALENDAR, REVENUE = "product", "sku_sales", "calendar", "published_revenue"
PRODUCT_FEED, BUILD_REQUESTS = "product_feed", "build_requests"

SCHEMAS = {
    PRODUCT: PRODUCT_SCHEMA,
    SALES: SALES_LINE_SCHEMA,
    CALENDAR: CALENDAR_SCHEMA,
    REVENUE: REVENUE_SCHEMA,
    PRODUCT_FEED: PRODUCT_FEED_SCHEMA,
    BUILD_REQUESTS: BUILD_REQUEST_SCHEMA,
}


class SchemaMismatch(TypeError):
    """A stored column has another type than the declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a directory of Parquet datasets."""
    return os.path.join(tables_dir, f"{name}.parquet")


def scan_table(spark: SparkSession, source: str, columns: list[str] | None = None) -> DataFrame:
    """Read a Parquet dataset (or a catalog table when ``source`` has no path
    separator), whole or only the named columns."""
    df = spark.read.parquet(source) if ("/" in source or ":" in source) else spark.table(source)
    return df.select(*columns) if columns else df


def read_declared(
    spark: SparkSession, source: str, schema: T.StructType, columns: list[str] | None = None
) -> DataFrame:
    """Read a table with a declared schema, failing on a type mismatch.

    The stored schema (file footers only, no data) is compared with the
    declared one before any scan, so a wrong type fails instead of being
    coerced. Extra stored columns are allowed and ignored.
    """
    stored = scan_table(spark, source)
    wanted = [f for f in schema.fields if columns is None or f.name in columns]
    have = {f.name: f.dataType for f in stored.schema.fields}
    bad = []
    for f in wanted:
        if f.name not in have:
            bad.append(f"{f.name}: missing")
        elif have[f.name] != f.dataType:
            bad.append(f"{f.name}: {have[f.name].simpleString()} is not {f.dataType.simpleString()}")
    if bad:
        raise SchemaMismatch(f"{source}: " + "; ".join(bad))
    return stored.select(*[f.name for f in wanted])


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one of the engine's tables from a tables directory with its declared schema."""
    return read_declared(spark, table_path(tables_dir, name), SCHEMAS[name], columns)


def read_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with their load time."""
    return read_table(spark, tables_dir, SALES)


def read_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four order-line columns the revenue build uses."""
    return read_table(spark, tables_dir, SALES, [f.name for f in SALES_SCHEMA.fields])


def stream_sales_lines(spark: SparkSession, tables_dir: str, files_per_batch: int = 100) -> DataFrame:
    """The order lines as a stream over the table's own files, oldest first; files added later follow."""
    reader = spark.readStream.schema(SALES_LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    # The braces make a pattern of the name, which a stream accepts for a single file as well as for a folder.
    return reader.parquet(os.path.join(tables_dir, "{" + SALES + ".parquet}"))
