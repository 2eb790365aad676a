"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every tree of the forest is a sorted order of signatures, each tree starting
at other hashes.  In a sorted order the neighbours of a document are those
with the longest common prefix, so a dense region is compared at a greater
depth than a sparse one.  Neighbours that agree in the first hashes are
candidates.  A candidate counts as a link only if the full shingle sets are
similar enough.

Texts with equal sets are one node from the start, so exact copies, however
many, cost one row.  Candidates are confirmed in two steps: first the closest
few of each node, then every other candidate whose ends are still in
different groups.  A candidate inside a group can't change the result.  Nor
can one whose signatures differ far more than those of similar sets do, so its
sets are never fetched.  Where
a region holds more documents than the forest compares, a last step looks
for the links that it can have missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from frostline.llm.common import few_rows
from frostline.llm.shingles import shingle_sets
from frostline.session import materialize, sized_broadcast

TREES = 16
DEPTH = 8
LEAST_DEPTH = 3
NEIGHBOURS = 12
CLOSEST = 4
MAX_BROADCAST_NODES = 200_000  # rows of about 40 bytes

_RANDOM = np.random.default_rng(8)
_FACTORS = _RANDOM.integers(1, 2**63, TREES * DEPTH, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**63, TREES * DEPTH, dtype=np.uint64)


def signature(shingles: np.ndarray) -> bytes:
    """The smallest value of each hash function over a set, as big-endian 32-bit numbers: bytes sort as numbers do.

    Two bits of each follow once more, packed: the sketch that compares whole signatures.
    """
    least = np.full(TREES * DEPTH, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[at:at + 1024, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    values = (least >> np.uint64(32)).astype(">u4")
    return values.tobytes() + np.packbits(np.stack([values & 1, values >> 1 & 1], axis=1).astype(np.uint8)).tobytes()


def least_agreement(percent: int) -> int:
    """Hash functions whose two sketch bits agree, at the least, for sets of ``percent`` % similarity.

    Six standard deviations below the mean: a link has less than this about once in 10 million times.
    """
    share = (1 + 3 * percent / 100) / 4
    count = TREES * DEPTH
    return math.floor(count * share - 6 * math.sqrt(count * share * (1 - share)))


def node_of(shingles: np.ndarray) -> bytes:
    """The identity of a set of shingles."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _signed(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, n_shingles, and for texts with words their node and signature."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            rows = [(len(s), node_of(s), signature(s)) if len(s) else (0, None, None)
                    for s in shingle_sets(batch["text"].to_pylist(), shingle_words)]
            sizes, nodes, signatures = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "node", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, n_shingles long, node binary, signature binary")


def _neighbours(rows: list[tuple], fresh: int) -> tuple[list, list, list, list, list]:
    """Pairs of nodes up to ``NEIGHBOURS`` apart in sorted ``rows`` (tree, key, node, sketch), the later one at ``fresh`` or after.

    Each with the depth of their common prefix, their distance and how many hash functions agree.
    """
    if not rows:
        return [], [], [], [], []
    trees = np.array([r[0] for r in rows])
    keys = np.frombuffer(b"".join(r[1] for r in rows), ">u4").reshape(-1, DEPTH)
    sketches = np.frombuffer(b"".join(r[3] for r in rows), np.uint8).reshape(len(rows), -1)
    a, b, depth, apart, agree = [], [], [], [], []
    for step in range(1, min(NEIGHBOURS, len(rows) - 1) + 1):
        common = np.cumprod(keys[step:] == keys[:-step], axis=1).sum(axis=1) * (trees[step:] == trees[:-step])
        common[:max(0, fresh - step)] = 0
        near = np.flatnonzero(common >= LEAST_DEPTH)
        unlike = sketches[near] ^ sketches[near + step]
        agree += (TREES * DEPTH - np.bitwise_count((unlike | unlike >> 1) & 0x55).sum(axis=1, dtype=int)).tolist()
        for i in near:
            pair = sorted((rows[i][2], rows[i + step][2]))
            a.append(pair[0])
            b.append(pair[1])
            depth.append(int(common[i]))
            apart.append(step)
    return a, b, depth, apart, agree


def candidate_pairs(nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) of neighbours in any tree, from rows of ``node`` and ``signature``; ``depth`` sums their common prefixes.

    ``adjacent`` tells whether nothing lies between them in some tree,
    ``agree`` how many hash functions give both the same value, as far as sketches show.
    Each tree is sorted over many tasks.  The first and last rows of a task go
    through a second, small pass that compares them across the boundaries.
    """
    trees = F.array(*[F.substring("signature", 1 + 4 * DEPTH * t, 4 * DEPTH) for t in range(TREES)])
    schema = "a binary, b binary, depth int, apart int, agree int, tree int, key binary, node binary, sketch binary"
    place = ["tree", "key", "node", "sketch"]
    names = [c.split()[0] for c in schema.split(", ")]
    types = [{"int": pa.int32(), "binary": pa.binary()}[c.split()[1]] for c in schema.split(", ")]

    def output(pairs: tuple[list, ...], edge: list[tuple]) -> pa.RecordBatch:
        found = [None] * len(pairs[0])
        columns = [*(c + [None] * len(edge) for c in pairs), *(found + [r[k] for r in edge] for k in range(len(place)))]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail: list[tuple] = []
        head: list[tuple] = []
        for batch in batches:
            rows = list(zip(*(batch[c].to_pylist() for c in place)))
            head += rows[:NEIGHBOURS - len(head)]
            yield output(_neighbours(tail + rows, len(tail)), [])
            tail = (tail + rows)[-NEIGHBOURS:]
        yield output(_neighbours([], 0), list(dict.fromkeys(head + tail)))

    rows = nodes.select(F.posexplode(trees).alias("tree", "key"), "node", F.expr(f"substring(signature, {1 + 4 * DEPTH * TREES})").alias("sketch"))
    found = materialize(rows.repartitionByRange("tree", "key", "node").sortWithinPartitions("tree", "key", "node").mapInArrow(compare, schema), "forest")
    edges = found.where("node IS NOT NULL").select(*place)
    across = edges.repartition("tree").sortWithinPartitions("tree", "key", "node").mapInArrow(compare, schema)
    pairs = found.unionByName(across).where("a IS NOT NULL")
    return pairs.groupBy("a", "b").agg(F.sum("depth").alias("depth"), (F.min("apart") == 1).alias("adjacent"), F.first("agree").alias("agree"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets have ``100 * intersection >= percent * union``."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["set_a"], batch["set_b"]):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_sets = (
        pairs.select("a", "b").join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
    )
    return with_sets.mapInArrow(compare, "a binary, b binary")


def _per_node(rows: DataFrame, n_nodes: int) -> DataFrame:
    """``rows``, at most one for each of ``n_nodes``, sent to every task if they are few enough."""
    return F.broadcast(rows) if n_nodes <= MAX_BROADCAST_NODES else rows


def connected_groups(links: DataFrame, n_nodes: int) -> DataFrame:
    """The smallest node that each linked node reaches: node, ``root``.

    ``n_nodes`` is a bound on the number of linked nodes.  Alternates two steps
    until nothing changes: each node's larger neighbours, then its smaller
    ones, are linked to its smallest neighbour.  The number of rounds grows
    with the logarithm of the longest path.
    """

    def stored(links: DataFrame) -> tuple[DataFrame, dict]:
        seen = Observation()
        rows = links.distinct().observe(seen, F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")).alias("hash"))
        return materialize(rows, "links"), seen.get

    links, before = stored(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        down = both.where("b > a").join(_per_node(least, n_nodes), "a").select(F.col("least").alias("a"), "b")
        joined = down.join(_per_node(down.groupBy("b").agg(F.min("a").alias("least")), n_nodes), "b")
        links, state = stored(
            joined.select(F.col("least").alias("a"), "b").unionByName(joined.select(F.col("least").alias("a"), F.col("a").alias("b"))).where("a < b"))
        if state == before:
            return links.groupBy("b").agg(F.min("a").alias("root")).withColumnRenamed("b", "node")
        before = state


def _left_over_pairs(pairs: DataFrame, groups: DataFrame, sets: DataFrame, percent: int, n_nodes: int) -> DataFrame:
    """Every further pair that can be a link between nodes with more neighbours than the forest compares.

    Only there can the forest have missed one.  In an order that holds both
    ends of a missed link close, all nodes between them are neighbours in
    turn, and each end's group has a node next to one of another group.  All crowded nodes
    of such groups are compared with those of other groups that share one of
    the rarest shingles: of two sets as similar as asked for, the
    ``(100 - percent)`` % rarest plus one have a shingle in common.
    """
    partners = pairs.select(F.col("a").alias("node"), F.col("b").alias("partner")).union(pairs.select("b", "a"))
    crowded = partners.groupBy("node").agg(F.count("*").alias("n")).where(F.col("n") >= NEIGHBOURS).select("node")
    rooted = materialize(crowded.join(_per_node(groups, n_nodes), "node", "left").withColumn("root", F.coalesce("root", "node")), "crowded")
    sides = [rooted.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}")) for side in ("a", "b")]
    borders = pairs.where("adjacent").join(_per_node(sides[0], n_nodes), "a").join(_per_node(sides[1], n_nodes), "b").where("root_a <> root_b")
    touching = materialize(borders.select(F.explode(F.array("root_a", "root_b")).alias("root")).distinct(), "touching")
    if touching.isEmpty():
        return pairs.select("a", "b").limit(0)
    searched = rooted.join(_per_node(touching, n_nodes), "root")
    searched = materialize(searched.join(_per_node(searched.groupBy("root").agg(F.count("*").alias("members")), n_nodes), "root"), "searched")

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, shingles in zip(*(batch[c].to_pylist() for c in ("node", "shingles"))):
                values = np.frombuffer(shingles, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([node] * len(values), pa.binary()), pa.array([len(values)] * len(values), pa.int64()), pa.array(values)],
                    ["node", "size", "shingle"])

    held = sets.join(_per_node(searched.select("node"), n_nodes), "node").select("node", "shingles").mapInArrow(each, "node binary, size long, shingle long")
    held = materialize(held, "held")
    rarest = Window.partitionBy("node").orderBy("holders", "shingle")
    rare = materialize(
        held.join(held.groupBy("shingle").agg(F.count("*").alias("holders")), "shingle").withColumn("place", F.row_number().over(rarest))
        .where((F.col("place") <= F.col("size") - F.ceil(F.col("size") * percent / 100) + 1) & (F.col("holders") > 1)).withColumn("rest", F.col("size") - F.col("place")).drop("holders", "place"), "rare")
    rare = rare.join(_per_node(searched, n_nodes), "node").withColumn("group", F.struct("members", "root")).drop("members", "root")
    # A shingle of one group only links nothing new; of several groups, the largest is not asked for.
    shared = rare.groupBy("shingle").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most").select("shingle", "most")
    shared = materialize(shared, "shared")
    asked = rare.join(shared, "shingle").where("group < most").select("shingle", F.col("node").alias("x"), *(F.col(c).alias(f"{c}_x") for c in ("group", "size", "rest")))
    # What follows the first shared shingle in both orders must be enough for the similarity.
    enough = (100 + percent) * (1 + F.least("rest", "rest_x")) >= percent * (F.col("size") + F.col("size_x"))
    return rare.join(asked, "shingle").where((F.col("group") > F.col("group_x")) & enough).select(F.least("node", "x").alias("a"), F.greatest("node", "x").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose shingle sets are similar, directly or over others.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group)
    and kept (whether that is the row's own).  Null, empty and blank texts have
    no shingles and are kept.  Rows that repeat an id count as one document in
    the choice of the smallest id; rows without id are grouped but never kept
    when a row with an id is in their group.
    """
    signed = materialize(_signed(docs, shingle_words), "signed")
    nodes = signed.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("signature").alias("signature"))
    nodes = materialize(nodes, "nodes")
    ends = candidate_pairs(nodes.select("node", "signature")).withColumn("likely", F.col("agree") >= least_agreement(percent)).withColumn("end", F.explode(F.array("a", "b")))
    by_depth = Window.partitionBy("end").orderBy(F.desc("likely"), F.desc("depth"), "a", "b")
    ranked = ends.withColumn("rank", F.row_number().over(by_depth))
    pairs = materialize(ranked.groupBy("a", "b").agg((F.min("rank") <= CLOSEST).alias("closest"), F.first("adjacent").alias("adjacent"), F.first("likely").alias("likely")), "pairs")

    involved = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "doc_id"), "node")
    involved = materialize(involved.select(F.col("doc_id").alias("_doc"), "node"), "involved")
    n_nodes = involved.count()

    def as_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            rows = [(n, s.tobytes()) for n, s in zip(batch["node"].to_pylist(), shingle_sets(batch["text"].to_pylist(), shingle_words)) if node_of(s) == n]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.binary()) for k in (0, 1)], ["node", "shingles"])

    texts = docs.select("doc_id", "text").join(_per_node(involved, n_nodes), F.col("doc_id").eqNullSafe(F.col("_doc")))
    sets = materialize(texts.select("node", "text").mapInArrow(as_sets, "node binary, shingles binary").dropDuplicates(["node"]), "sets")

    groups = materialize(connected_groups(_confirmed(pairs.where("closest AND likely"), sets, percent), n_nodes), "groups")

    def joined(groups: DataFrame, candidates: DataFrame) -> DataFrame:
        """``groups`` with the links among further candidates; links of each node to its root leave few steps to go."""
        more = materialize(_confirmed(candidates, sets, percent), "confirmed")
        if more.isEmpty():
            return groups
        return materialize(connected_groups(groups.select(F.col("root").alias("a"), F.col("node").alias("b")).unionByName(more), n_nodes), "groups")

    def root(side: str) -> DataFrame:
        return _per_node(groups.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}")), n_nodes)

    between = pairs.where("likely AND NOT closest").join(root("a"), "a", "left").join(root("b"), "b", "left").where("coalesce(root_a, a) <> coalesce(root_b, b)")
    groups = joined(groups, between)
    groups = joined(groups, _left_over_pairs(pairs, groups, sets, percent, n_nodes))

    members = nodes.select("node", "doc_id", "copies").join(_per_node(groups, n_nodes), "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = members.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.sum("copies").alias("size")).where("size > 1")
    found = members.join(smallest, "root").select("node", "component_id")
    return (
        signed.select("doc_id", "n_shingles", "node").join(sized_broadcast(materialize(found, "members"), MAX_BROADCAST_NODES), "node", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.col("component_id").eqNullSafe(F.col("doc_id")).alias("kept"))
    )
