"""revgrid: a daily revenue and data-quality engine on Spark.

The library turns a product catalog and raw order lines into a dense
SKU-by-day revenue table (one row per product and calendar day, zero-filled),
and around that offers calendar generation, string cleaning, column and row
contracts, checked publishing of tables, a data-quality audit and streaming
variants of the build. Every operator is a function from DataFrames to
DataFrames, so Catalyst plans each job as a whole.
"""

from revgrid.functions.dates import DateWindow

__all__ = ["DateWindow"]
