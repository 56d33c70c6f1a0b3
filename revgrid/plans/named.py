"""Tables published under a catalog name.

Each version is written to a folder of its own and never changed. The name
is a catalog view of one version, and publishing points it at another in a
single catalog update: whoever queries the name gets the old rows or the new
ones, never a missing or partial table. A version that fails its checks is
simply never named. With a persistent catalog the name outlives the session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class NamedTable:
    """The table ``name`` (optionally ``database.name``), with its versions under ``path``."""

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark = spark
        self.name = name
        self.path = path.rstrip("/")

    def beside(self, suffix: str) -> "NamedTable":
        """A further table of the same job, such as its quarantine."""
        return NamedTable(self.spark, f"{self.name}_{suffix}", f"{self.path}_{suffix}")

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` as a version that nobody sees yet, and return its folder."""
        folder = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(folder)
        return folder

    def staged(self, folder: str) -> DataFrame:
        return self.spark.read.parquet(folder)

    def publish(self, folder: str) -> DataFrame:
        """Point the name at a staged version and read it by that name."""
        name = ".".join(_quoted(part) for part in self.name.split("."))
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.{_quoted(folder)}")
        return self.read()

    def read(self) -> DataFrame:
        return self.spark.table(self.name)
