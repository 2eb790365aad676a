"""The input topic: stored broker messages, read in batch or as a stream.

A topic at rest is a folder (or file) of Parquet rows ``message_id,
publish_time, payload``.  On a cluster the same readers accept another
format, e.g. ``kafka``, given ``column_map`` naming its id, time and value
columns.  The schema is always declared, never inferred, so a stream can start
on an empty folder and a schema drift fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.session import is_file, materialize, spread, sized_broadcast

MESSAGE_SCHEMA = "message_id BIGINT, publish_time TIMESTAMP, payload BINARY"
ENVELOPE_SCHEMA = "message_id BIGINT, publish_time TIMESTAMP, data STRING"
MAX_BROADCAST_IDS = 4_000_000  # rows of two numbers


def _as_messages(df: DataFrame, value_name: str) -> DataFrame:
    return df.select("message_id", "publish_time", F.col("payload").alias(value_name))


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet",
                  value_name: str = "value") -> DataFrame:
    """Every stored message as ``message_id, publish_time, <value_name>``.

    Nothing is parsed or dropped: redeliveries and unusable payloads are kept
    and an empty payload stays an empty byte string.
    """
    return _as_messages(spark.read.schema(MESSAGE_SCHEMA).format(fmt).load(path), value_name)


def read_distinct_messages(spark: SparkSession, path: str) -> DataFrame:
    """One row per ``message_id`` of a topic stored as Parquet, as :func:`read_messages` gives them.

    Only the ids are grouped, with the places of their rows.  The few that were
    delivered again then tell which rows to leave out, so that payloads are
    neither sorted nor sent to other tasks.
    """
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_place")
    stored = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    places = stored.select("message_id", place).groupBy("message_id").agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    repeated = materialize(places.where("_n > 1").select(F.col("message_id").alias("_id"), "_first"), "redelivered")
    rows = spread(stored.select("message_id", "publish_time", F.col("payload").alias("value"), place), "message_id")
    return (
        rows.join(sized_broadcast(repeated, MAX_BROADCAST_IDS), F.col("message_id").eqNullSafe(F.col("_id")), "left")
        .where("_first IS NULL OR _first = _place").select("message_id", "publish_time", "value")
    )


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the streaming file source accepts.

    The file source watches a folder or a glob; a single stored file is turned
    into a one-file glob (its last character as a character class).
    """
    if is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_messages(spark: SparkSession, path: str, fmt: str = "parquet",
                    value_name: str = "value", max_files_per_trigger: int | None = None) -> DataFrame:
    """The same topic as an unbounded stream (file source with a declared schema)."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _as_messages(reader.load(stream_path(spark, path)), value_name)


def read_envelopes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored push envelopes of the admin topic: ``message_id, publish_time, data``."""
    return spread(spark.read.schema(ENVELOPE_SCHEMA).format(fmt).load(path), "message_id")


def stream_envelopes(spark: SparkSession, path: str, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_path(spark, path))


def read_topic_folder(spark: SparkSession, path: str) -> DataFrame:
    """Messages published by :mod:`frostline.sinks.topic`: one ``value`` per message."""
    return spark.read.schema("value BINARY").option("recursiveFileLookup", "true").parquet(path)
