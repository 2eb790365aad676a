"""Session helpers: table loading, the shared work folder and sized broadcasts."""

from __future__ import annotations

import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default row bound for broadcasting a dimension (catalog, limits, routes,
# trips, snapshot intervals); their rows are under a few hundred bytes, so a
# broadcast stays within tens of megabytes.  Sides above it are joined with a
# shuffle instead.
BROADCAST_MAX_ROWS = 1_000_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "frostline", driver_memory: str = "8g") -> SparkSession:
    """A session configured the way the jobs expect (UTC, ANSI, AQE on)."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .getOrCreate()
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one stored table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, streaming state and job outputs.

    It is the folder named by ``spark.checkpoint.dir``.  On a local master
    with no setting, a fresh temporary folder is created and registered; on a
    cluster the setting is required, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="frostline-")
    sc.setCheckpointDir(folder)
    # setCheckpointDir creates a uuid sub-folder; use it as the work folder.
    return (sc.getCheckpointDir() or folder).rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the work folder (not yet created)."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Spread a coarse input over all cores of the cluster.

    A stored topic kept as a few large files (or one row group) reads as fewer
    partitions than the cluster has cores, which would leave parsing to a
    handful of tasks.  Such an input is hash-partitioned on ``key`` (e.g. the
    message id, so a later dedup on it needs no second shuffle).  An input
    that already has enough partitions, the normal case for a large table,
    is returned unchanged.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:  # a session without RDD access (Spark Connect): leave the input as is
        return df
    if partitions >= target:
        return df
    return df.repartition(target, key) if key else df.repartition(target)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared work folder and
    read it back, cutting its lineage.

    For an intermediate that two branches of a plan read: without it each
    branch would recompute the whole upstream (Spark shares identical
    exchanges only, and the branches prune columns differently).  The table
    lives in the shared folder, so it survives the loss of an executor.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered_rows(stored: DataFrame, name: str) -> DataFrame:
    """``stored`` with a column ``name``: a number of its own for each row, the same in every read.

    The number is the row's place in the table's files, so ``stored`` must be
    read from Parquet, with no join or explode since.  Unlike
    ``monotonically_increasing_id`` it does not depend on how a read is split.
    """
    place = stored.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    files = sorted(r[0] for r in place.select("_file").distinct().collect())
    numbers = stored.sparkSession.createDataFrame([(f, i << 40) for i, f in enumerate(files)], "_file string, _first long")
    return place.join(F.broadcast(numbers), "_file").withColumn(name, F.col("_first") + F.col("_index")).drop("_file", "_index", "_first")


_ROW_BOUNDS: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def with_row_bound(df: DataFrame, bound: int) -> DataFrame:
    """Record a proven upper bound on the rows of ``df`` (see :func:`sized_broadcast`)."""
    _ROW_BOUNDS[df] = bound
    return df


def row_bound_of(df: DataFrame) -> int | None:
    """The bound recorded for ``df``, if any; a projection or filter of it keeps it."""
    return _ROW_BOUNDS.get(df)


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, row_bound: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably holds at most ``max_rows``.

    The proof is ``row_bound`` when the caller has one (e.g. from the source
    documents), else a count of at most ``max_rows + 1`` rows, which stops
    early on a big input.  Above the bound the frame is returned unmarked and
    the join falls back to a shuffle (sort-merge or shuffled hash, chosen by
    AQE).
    """
    if row_bound is None:
        row_bound = row_bound_of(df)
    if row_bound is not None and row_bound <= max_rows:
        return F.broadcast(df)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (a marker or a stamp) on any Hadoop file system."""
    fs, hpath = _hadoop_fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, or None when it does not exist."""
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())
