"""A keyed table that takes upserts as appended segments behind one version pointer.

Layout: ``<path>/segments/<id>`` holds rows that never change, and
``<path>/versions/<number>.json`` says which segments make up a version and
which batches are in it.  A version appears in one step, by renaming its
finished file into place, so that readers and restarted writers always see a
complete table.  Segments of a write that failed are in no version.

A batch costs a segment of its own rows only.  Eight segments of a level are
merged into one of the next level, so that a row is rewritten a few times at
most and old rows stay where they are.  One writer at a time is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from frostline.session import path_exists, read_small_text, write_small_text

MERGE_AT = 8


@dataclass
class Version:
    """The segments of one version as (folder name, level), and the last batch of each run in it."""

    number: int = 0
    segments: list[tuple[str, int]] = field(default_factory=list)
    applied: dict[str, str] = field(default_factory=dict)

    def holds(self, batch_key: str) -> bool:
        """Whether a batch, keyed ``<run>-<number>``, is in this version; numbers of a run only grow."""
        run, _, number = batch_key.rpartition("-")
        return run in self.applied and int(number) <= int(self.applied[run])


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def _fs(self):
        return self._hadoop(self.path).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def current(self) -> Version:
        """The newest version; an empty one if the table is new."""
        folder = f"{self.path}/versions"
        if not path_exists(self.spark, folder):
            return Version()
        numbers = [int(s.getPath().getName()[:-5]) for s in self._fs().listStatus(self._hadoop(folder)) if s.getPath().getName().endswith(".json")]
        if not numbers:
            return Version()
        stored = json.loads(read_small_text(self.spark, f"{folder}/{max(numbers):012d}.json"))
        return Version(max(numbers), [tuple(s) for s in stored["segments"]], stored["applied"])

    def read(self, segments: list[tuple[str, int]]) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.path}/segments/{name}" for name, _ in segments))

    def add_segment(self, rows: DataFrame, level: int = 0) -> tuple[str, int]:
        """Write rows that no version holds yet."""
        name = uuid.uuid4().hex
        rows.write.parquet(f"{self.path}/segments/{name}")
        return name, level

    def publish(self, before: Version, segments: list[tuple[str, int]], batch_key: str | None = None) -> Version:
        """Make ``segments`` the version after ``before``, with ``batch_key`` applied."""
        run, _, number = (batch_key or "").rpartition("-")
        version = Version(before.number + 1, segments, {**before.applied, run: number} if batch_key else before.applied)
        target = f"{self.path}/versions/{version.number:012d}.json"
        written = f"{self.path}/versions/_{uuid.uuid4().hex}"
        write_small_text(self.spark, written, json.dumps({"segments": segments, "applied": version.applied}))
        if path_exists(self.spark, target) or not self._fs().rename(self._hadoop(written), self._hadoop(target)):
            raise RuntimeError(f"another writer made version {version.number} of {self.path}")
        return version

    def upsert(self, rows: DataFrame, batch_key: str, newest: Callable[[DataFrame], DataFrame]) -> bool:
        """Add one batch; False if it is in the table already.  ``newest`` keeps one row of each key."""
        version = self.current()
        if version.holds(batch_key):
            return False
        version = self.publish(version, [*version.segments, self.add_segment(newest(rows))], batch_key)
        level = 0
        while len(full := [s for s in version.segments if s[1] == level]) >= MERGE_AT:
            merged = self.add_segment(newest(self.read(full)), level + 1)
            version = self.publish(version, [merged, *(s for s in version.segments if s not in full)])
            level += 1
        return True
