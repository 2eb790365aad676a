"""Destinations that a caller can name for the results of a stream.

A destination takes rows batch by batch.  ``create`` makes it ready for rows of
given columns, and ``write`` adds one batch.  A batch that is written again
after a restart (same ``batch_key``) replaces its first attempt or is left out.
Any object with these two methods will do.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.session import path_exists, write_small_text


class Destination(Protocol):
    def create(self, spark: SparkSession, columns_ddl: str) -> None:
        """Create the destination if it is missing."""

    def write(self, rows: DataFrame, batch_key: str) -> None:
        """Add one batch of rows, once for each ``batch_key``."""


@dataclass
class FolderTable:
    """Parquet files in a folder, one sub-folder for each batch (and each value of ``partition_by``)."""

    path: str
    partition_by: list[str] = field(default_factory=list)

    def _save(self, rows: DataFrame) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.partition_by, "batch_key").parquet(self.path))

    def create(self, spark: SparkSession, columns_ddl: str) -> None:
        self.columns_ddl = columns_ddl
        if not path_exists(spark, self.path):
            self._save(spark.createDataFrame([], f"{columns_ddl}, batch_key STRING"))

    def write(self, rows: DataFrame, batch_key: str) -> None:
        self._save(rows.withColumn("batch_key", F.lit(batch_key)))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(f"{self.columns_ddl}, batch_key STRING").parquet(self.path).drop("batch_key")


@dataclass
class WarehouseTable:
    """A table of the session's catalog, by name; ``path`` places a new one outside the warehouse folder."""

    name: str
    path: str | None = None

    def create(self, spark: SparkSession, columns_ddl: str) -> None:
        if spark.catalog.tableExists(self.name):
            return
        writer = spark.createDataFrame([], f"{columns_ddl}, batch_key STRING").write.format("parquet").partitionBy("batch_key")
        (writer.option("path", self.path) if self.path else writer).saveAsTable(self.name)

    def write(self, rows: DataFrame, batch_key: str) -> None:
        columns = ", ".join(f"`{c}`" for c in rows.sparkSession.table(self.name).columns if c != "batch_key")
        rows.sparkSession.sql(f"INSERT OVERWRITE {self.name} PARTITION (batch_key = '{batch_key}') SELECT {columns} FROM {{rows}}", rows=rows)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name).drop("batch_key")


@dataclass
class ConnectorSink:
    """Any data source that Spark can append to, such as ``kafka`` or ``jdbc``.

    Finished batches are noted in the folder ``ledger`` and not sent again.  A
    batch that fails half-way is sent as a whole again, so no record is lost,
    but some may arrive twice.
    """

    format: str
    options: dict[str, str]
    ledger: str

    def create(self, spark: SparkSession, columns_ddl: str) -> None:
        """The data source itself makes what is missing, when it is first written to."""

    def write(self, rows: DataFrame, batch_key: str) -> None:
        done = f"{self.ledger.rstrip('/')}/{batch_key}"
        if path_exists(rows.sparkSession, done):
            return
        rows.write.format(self.format).options(**self.options).mode("append").save()
        write_small_text(rows.sparkSession, done, "sent")
