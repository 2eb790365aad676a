"""Remove runs of lines that an earlier document, or the same one, already holds.

Winnowing: of each stretch of lines that reaches ``min_words`` words, the line
with the smallest hash is a fingerprint.  Two texts that share a stretch share
its fingerprint, so only stretches whose fingerprint occurs at two places can
repeat.  From there a match grows to both sides: the stretches that begin and
that end at each line are compared whole, and every line inside one that
occurred before is removed.  What goes is thus the full repeated run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.common import word_count
from frostline.session import materialize

POSITION = "struct(doc_id, text_hash, line)"


def _stretches(docs: DataFrame, min_words: int) -> DataFrame:
    """Shortest stretches of at least ``min_words`` words that begin or end at each line."""
    key = ["doc_id", "text_hash"]
    lines = (
        docs.select(*key, F.posexplode(F.split("text", "\n")).alias("line", "content"))
        .select(*key, "line", word_count(F.col("content")).alias("words"), F.xxhash64(F.trim("content")).alias("hash"))
        .where("words > 0").distinct()  # repeated rows are one document here
    )
    order = Window.partitionBy(*key).orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("after", F.sum("words").over(order)).withColumn("before", F.col("after") - F.col("words"))
    ahead = Window.partitionBy(*key).orderBy("before").rangeBetween(0, min_words - 1)
    behind = Window.partitionBy(*key).orderBy("after").rangeBetween(1 - min_words, 0)
    found = [
        F.struct(F.min("hash").over(w).alias("fingerprint"), F.sum("words").over(w).alias("words"),
                 F.xxhash64(F.collect_list("hash").over(w)).alias("content"),
                 F.min("line").over(w).alias("line"), F.max("line").over(w).alias("last"))
        for w in (ahead, behind)
    ]
    return (
        lines.select(*key, F.array(*found).alias("found")).select(*key, F.inline("found"))
        .where(F.col("words") >= min_words).drop("words").distinct()
    )


def repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Runs of lines to remove: doc_id, text_hash, and ``runs`` (first and last line number, from 0)."""
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).where("text IS NOT NULL")
    stretches = materialize(_stretches(keyed, min_words), "stretches")
    shared = (
        stretches.groupBy("fingerprint").agg(F.min(F.expr(POSITION)).alias("first"), F.max(F.expr(POSITION)).alias("final"))
        .where("first < final").select("fingerprint")
    )
    again = stretches.join(shared, "fingerprint", "left_semi")
    first = again.groupBy("content").agg(F.min(F.expr(POSITION)).alias("first"), F.max(F.expr(POSITION)).alias("final")).where("first < final")
    found = again.join(first.drop("final"), "content").where(F.col("first") < F.expr(POSITION)).select("doc_id", "text_hash", "line", "last").distinct()
    by_line = Window.partitionBy("doc_id", "text_hash").orderBy("line", "last")
    reached = F.max("last").over(by_line.rowsBetween(Window.unboundedPreceding, -1))
    return (
        found.withColumn("opens", F.when(F.col("line") <= reached + 1, 0).otherwise(1))
        .withColumn("run", F.sum("opens").over(by_line.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "text_hash", "run").agg(F.min("line").alias("line"), F.max("last").alias("last"))
        .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("line", "last"))).alias("runs"))
    )


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without the repeated lines, with ``n_lines_removed`` added.

    The first occurrence in order of doc_id (null first), then line, stays.
    Runs of under ``min_words`` words stay.  Lines are compared without outer
    blanks.  Null and empty texts pass unchanged; repeated rows (same id and
    text) are one document and keep the same lines; other columns pass through.
    """
    runs = repeated_lines(docs, min_words).select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), F.col("runs").alias("_runs"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.exists("_runs", lambda r: i.between(r["line"], r["last"])))
    removed = F.coalesce(F.aggregate("_runs", F.lit(0), lambda n, r: n + r["last"] - r["line"] + 1), F.lit(0))
    return (
        docs.join(runs, docs["doc_id"].eqNullSafe(F.col("_doc")) & (F.xxhash64(docs["text"]) == F.col("_hash")), "left")
        .withColumn("text", F.when(F.col("_runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .withColumn("n_lines_removed", removed)
        .drop("_doc", "_hash", "_runs")
    )
