"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are whole numbers.  Rows that point the same way are put side by side
and cut into blocks; a block keeps the largest and smallest value of each
component.  Their products with a query, summed, bound every score in the
block.  A query visits its blocks from the highest bound down, scores all
rows of a block at once, and stops when the next bound is below its k-th
best score.  Nothing is approximate.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.session import materialize

BLOCK_ROWS = 128
GROUP_ROWS = 1 << 14  # rows searched by one task
QUERIES_PER_TASK = 2048
FOUND_SCHEMA = "query_row long, query_id long, vec_id long, score long"


def whole_numbers(vector: str, scale: int) -> Column:
    """floor(scale * x) of each component; null for a vector that is null or holds a null or non-finite one."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(F.col(vector).isNotNull() & ~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows padded with zeros to a common width."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def search_blocks(rows: np.ndarray, ids: np.ndarray, row_nos: np.ndarray, queries: np.ndarray, query_rows: np.ndarray, k: int):
    """For each query the positions and scores of its ``k`` best rows, ties to the smaller id."""
    # Products are exact as floats below 2**53, which is the fast path.
    largest = float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(rows.shape[1], 1)
    if largest < 2**53:
        rows, queries = rows.astype(np.float64), queries.astype(np.float64)
    starts = np.arange(0, len(rows), BLOCK_ROWS)
    high, low = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
    active = np.arange(len(queries))
    for turn in range(len(starts)):
        blocks = order[active, turn]
        kth = np.array([best[q][1][-1] if len(best[q][1]) == k else -np.inf for q in active])
        open_ = bounds[active, blocks] >= kth  # an equal score can still win by its id
        active, blocks = active[open_], blocks[open_]
        if not len(active):
            break
        for block in np.unique(blocks):
            asked = active[blocks == block]
            span = slice(starts[block], starts[block] + BLOCK_ROWS)
            scores = (queries[asked] @ rows[span].T).astype(np.int64)
            for q, mine in zip(asked, scores):
                at, had = best[q]
                fresh = np.flatnonzero((mine >= (had[-1] if len(had) == k else np.iinfo(np.int64).min)) & (row_nos[span] != query_rows[q]))
                if len(fresh):
                    at, had = np.append(at, fresh + starts[block]), np.append(had, mine[fresh])
                    top = np.lexsort((row_nos[at], ids[at], -had))[:k]
                    best[q] = at[top], had[top]
    return best


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows of ``vectors`` (vec_id, embedding).

    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller
    vec_id.  Rows whose vector is null or holds a null or non-finite component
    take no part, nor do rows without vec_id; shorter vectors count as padded
    with zeros.  Rows that repeat a vec_id are rows of their own.
    """
    width = F.size("numbers")
    rows = (
        vectors.select(F.col("vec_id").cast("long"), is_query.alias("is_query"), whole_numbers("embedding", scale).alias("numbers"))
        .where("numbers IS NOT NULL AND vec_id IS NOT NULL")
        .withColumn("row_no", F.monotonically_increasing_id())
        .withColumn("size", width)
    )
    rows = materialize(rows, "vectors")
    n_rows, n_queries, dims = rows.agg(F.count("*"), F.count_if("is_query"), F.coalesce(F.max("size"), F.lit(0))).first()
    groups, parts = max(1, -(-n_rows // GROUP_ROWS)), max(1, -(-n_queries // QUERIES_PER_TASK))
    # Each pair of a query part and a row group is one task; together they are all rows against the stated queries.
    table = (
        rows.withColumn("group", F.pmod(F.xxhash64("row_no"), F.lit(groups)))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    )
    asked = (
        rows.where("is_query").withColumn("part", F.pmod(F.xxhash64("row_no"), F.lit(parts)).cast("int"))
        .withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    )

    def search(data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if data.empty or queries.empty:
            return pd.DataFrame({c.split()[0]: [] for c in FOUND_SCHEMA.split(", ")})
        matrix = _matrix(data["numbers"], dims)
        # Neighbours share their two strongest components, which keeps the blocks' bounds tight.
        strong = np.argsort(-np.abs(matrix), axis=1, kind="stable")[:, :2] if dims > 1 else np.zeros((len(matrix), 2), np.int64)
        signs = np.take_along_axis(matrix, strong, 1) > 0 if dims else strong
        order = np.lexsort((signs[:, 1], strong[:, 1], signs[:, 0], strong[:, 0]))
        ids, row_nos = data["vec_id"].to_numpy()[order], data["row_no"].to_numpy()[order]
        best = search_blocks(matrix[order], ids, row_nos, _matrix(queries["numbers"], dims), queries["row_no"].to_numpy(), k)
        found = [(row, query, ids[a], s) for row, query, (at, scores) in zip(queries["row_no"], queries["vec_id"], best) for a, s in zip(at, scores)]
        return pd.DataFrame(found, columns=[c.split()[0] for c in FOUND_SCHEMA.split(", ")])

    found = table.groupBy("group", "part").cogroup(asked.groupBy("group", "part")).applyInPandas(search, FOUND_SCHEMA)
    by_score = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
