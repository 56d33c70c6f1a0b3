"""Keyed upserts into a partitioned table that is never half-written.

A micro-batch brings new rows for some keys. The partitions that hold those
keys are merged with them and written to a new folder; one log entry for all
of them then makes the new folder current. Readers take each partition from
its newest logged folder, so they see a batch whole or not at all, and a
batch cut short at any point is simply applied again. Older folders stay
readable for whoever still reads them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = "version bigint, part string, folder string"


class UpsertTable:
    """Rows of ``schema`` under ``path``, partitioned by ``part`` (an expression over them)."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: tuple[str, ...], part: Column):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.part = part.cast("string")

    def _log(self) -> DataFrame | None:
        """The log, or None if nothing was ever written. Any other trouble with it is an error."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def version(self) -> int:
        """The number of the newest batch, 0 for a table without any."""
        log = self._log()
        return 0 if log is None else log.agg(F.max("version")).first()[0] or 0

    def _folders(self) -> dict[str, str | None]:
        """The current folder of each partition, None for one that lost all its rows."""
        log = self._log()
        newest = [] if log is None else log.groupBy("part").agg(F.max_by("folder", "version").alias("folder")).collect()
        return {r["part"]: r["folder"] for r in newest}

    def read(self, parts: set[str] | None = None) -> DataFrame:
        """The current rows, of all partitions or the named ones."""
        current = {p: folder for p, folder in self._folders().items() if folder and (parts is None or p in parts)}
        paths = [f"{folder}/part={p}" for p, folder in current.items()]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, parts: set[str] = frozenset()) -> None:
        """Make ``rows`` the current content of the partitions they fall into, and of ``parts``."""
        self._write(self._laid(rows), parts)

    def _laid(self, rows: DataFrame) -> DataFrame:
        """The rows by partition and key, so that a large partition is spread over tasks."""
        return rows.select("*", self.part.alias("part")).repartitionByRange("part", *self.key)

    def _write(self, laid: DataFrame, parts: set[str]) -> None:
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        laid.select(*self.schema.names, "part").write.partitionBy("part").parquet(folder)
        written = {r[0] for r in self.spark.read.schema("part string").parquet(folder).distinct().collect()}
        version = self.version() + 1
        entries = [(version, p, folder if p in written else None) for p in sorted(written | parts)]
        # A single file, so the whole batch appears at once.
        self._commit(self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1))

    def _commit(self, entries: DataFrame) -> None:
        entries.write.mode("append").parquet(f"{self.path}/log")

    def upsert(self, rows: DataFrame, keys: DataFrame | None = None) -> None:
        """Replace all rows whose key is in ``keys`` by ``rows``, which may hold several per key, or none.

        Without ``keys``, they are those of ``rows``. The plan then names
        ``rows`` once: Spark takes a cached micro-batch from its cache only
        where a plan first names it, and computes it anew anywhere else.
        """
        touched = {r[0] for r in (rows if keys is None else keys).select(self.part).distinct().collect()}
        if not touched:
            return
        existing = self.read(touched)
        if keys is None:
            self._write(self._newest(existing, rows) if existing.inputFiles() else self._laid(rows), touched)
            return
        match = reduce(lambda a, b: a & b, [existing[k].eqNullSafe(keys[k]) for k in self.key])
        kept = existing.join(keys, match, "left_anti")
        self.replace(kept.unionByName(rows.select(*existing.columns)), touched)

    def _newest(self, existing: DataFrame, rows: DataFrame) -> DataFrame:
        """The new rows, and the existing ones whose key has none. One shuffle finds them and lays them out."""
        both = existing.withColumn("_new", F.lit(False)).unionByName(rows.withColumn("_new", F.lit(True)))
        has_new = F.max("_new").over(Window.partitionBy("part", *self.key))
        return self._laid(both).withColumn("_has_new", has_new).where(F.col("_new") == F.col("_has_new"))
