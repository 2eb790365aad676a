"""File exports: JSON-lines snapshots partitioned for downstream readers.

Times are written with all six fraction digits (Spark's default JSON format
keeps milliseconds only).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def export_json_lines(rows: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite ``path`` with JSON lines, partitioned by ``partition_by``.

    Dynamic partition overwrite replaces only the partitions present in
    ``rows``, so re-exporting one day leaves the other days in place.  Nulls
    are written explicitly.
    """
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("ignoreNullFields", "false").option("timestampNTZFormat", TIME_FORMAT)
     .option("timestampFormat", TIME_FORMAT + "XXX").partitionBy(*partition_by).json(path))


def read_json_lines(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read an export written by :func:`export_json_lines` with a declared schema."""
    return (spark.read.schema(schema_ddl).option("timestampNTZFormat", TIME_FORMAT)
            .option("timestampFormat", TIME_FORMAT + "XXX").json(path))


def export_schedules(schedules: DataFrame, path: str) -> None:
    """Timed route schedules as JSON lines, one folder per trip start date."""
    out = schedules.withColumn("trip_date", F.to_date("trip_start")).drop("trip_start")
    export_json_lines(out, path, ["trip_date"])
