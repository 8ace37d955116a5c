"""Approximate nearest neighbours by inner product, with a neighbour graph.

NN-descent starts from rough neighbour lists and improves them by joining
neighbours of neighbours: whoever is near the same node is probably near each
other. Queries then search the graph greedily: the best nodes found so far are
expanded to their neighbours until nothing better turns up. The longest vectors
are far from all others in space but score high, so every query meets them.

Pairs that have met before are not compared again: each round only looks at
list entries that are new. Equal vectors are one node. Nodes and queries are
handled in bounded groups; vectors travel to a group once, however many of its
lists name them. A node is near few others, so it travels to few groups.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.workspace import ship_package, written

NEIGHBOURS = 40
ROUNDS = 6
TREES = 3
LEAF_SIZE = 400
GROUP_SIZE = 8_000
GROUPS = 6  # at least, so that small tables keep several machines busy
POOL = 200
EXPANDED = 150
SEARCH_ROUNDS = 8
LONGEST = 200
SEED = 11

_LISTS = "node long, near array<long>, scores array<float>"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1).astype(np.float32)


def _best(owner: np.ndarray, other: np.ndarray, score: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ``keep`` best different others of each owner (ties: the smaller
    other): owners, where each one's list ends, others and scores."""
    order = np.lexsort((-score, other, owner))
    owner, other, score = owner[order], other[order], score[order]
    new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (other[1:] != other[:-1])])[: len(owner)]
    owner, other, score = owner[new], other[new], score[new]
    order = np.lexsort((other, -score, owner))
    owner, other, score = owner[order], other[order], score[order]
    owners, starts = np.unique(owner, return_index=True)
    kept = np.arange(len(owner)) - np.repeat(starts, np.diff([*starts, len(owner)])) < keep
    return owners, np.cumsum(np.add.reduceat(kept, starts)) if len(owners) else np.zeros(0, int), other[kept], score[kept]


def _lists(owner: np.ndarray, other: np.ndarray, score: np.ndarray, keep: int) -> pa.Table:
    owners, ends, other, score = _best(owner, other, score, keep)
    ends = pa.array(np.concatenate([[0], ends]), pa.int32())
    return pa.table({
        "node": pa.array(owners, pa.int64()),
        "near": pa.ListArray.from_arrays(ends, pa.array(other, pa.int64())),
        "scores": pa.ListArray.from_arrays(ends, pa.array(score.astype(np.float32))),
    })


def _merged(lists: DataFrame, parts: int, keep: int) -> DataFrame:
    """One list per node, of the ``keep`` best of all its lists."""

    def merge(table: pa.Table) -> pa.Table:
        near = table.column("near").combine_chunks()
        owner = np.repeat(table.column("node").to_numpy(), near.value_lengths().to_numpy())
        return _lists(owner, near.flatten().to_numpy(), table.column("scores").combine_chunks().flatten().to_numpy(), keep)

    return lists.groupBy(F.pmod(F.xxhash64("node"), F.lit(parts)).alias("part")).applyInArrow(merge, _LISTS)


def _rough_lists(points: DataFrame, count: int, width: int, keep: int) -> DataFrame:
    """Exact neighbours within small cells, cut by random planes: a few cuttings.
    One more deals the points at random, so that those alone in their cells get
    neighbours too."""
    bits = max(0, int(np.ceil(np.log2(max(1, count / LEAF_SIZE)))))
    deals = max(1, count // LEAF_SIZE)
    planes = np.random.default_rng(SEED).normal(size=(TREES * bits, width)).astype(np.float32)

    def cut(batches):
        for batch in batches:
            sides = _matrix(pa.chunked_array([batch.column(1)])) @ planes.T > 0
            mixed = batch.column(0).to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            dealt = (mixed >> np.uint64(32)) % np.uint64(deals)
            for tree in range(TREES + 1 if bits else 1):
                cell = sides[:, tree * bits : (tree + 1) * bits] @ (1 << np.arange(bits)) if tree < TREES and bits else dealt
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(np.full(batch.num_rows, tree, np.int32)), pa.array(cell.astype(np.int64))],
                    names=["node", "vector", "tree", "cell"])

    def compare(table: pa.Table) -> pa.Table:
        nodes, vectors = table.column("node").to_numpy(), _matrix(table.column("vector"))
        scores = vectors @ vectors.T
        np.fill_diagonal(scores, -np.inf)
        width = min(keep, len(nodes) - 1)
        best = np.argpartition(-scores, width - 1, axis=1)[:, :width] if width > 0 else np.zeros((len(nodes), 0), int)
        return _lists(np.repeat(nodes, width), nodes[best].ravel(), np.take_along_axis(scores, best, axis=1).ravel(), keep)

    cells = points.select("node", "vector").mapInArrow(cut, "node long, vector array<float>, tree int, cell long")
    sizes = cells.groupBy("tree", "cell").count()
    share = F.pmod(F.xxhash64("node", "tree"), F.ceil(F.col("count") / (2 * LEAF_SIZE)))
    return cells.join(sizes, ["tree", "cell"]).withColumn("share", share).groupBy("tree", "cell", "share").applyInArrow(compare, _LISTS)


def _with_vectors(lists: DataFrame, points: DataFrame, wanted: str, run: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
    """Run on each group of ``lists`` (a column group) with the vectors of all
    nodes named in its array column ``wanted``."""
    named = lists.select(F.col("group").alias("to_group"), F.explode(wanted).alias("node")).distinct().join(points, "node")
    return lists.groupBy("group").cogroup(named.groupBy("to_group")).applyInArrow(run, _LISTS)


def _groups(count: int) -> int:
    return max(GROUPS, -(-count // GROUP_SIZE))


def build_graph(points: DataFrame, count: int, width: int, keep: int = NEIGHBOURS, rounds: int = ROUNDS) -> DataFrame:
    """Neighbour lists (node, near, scores) of all ``points`` (node, vector)."""
    parts = _groups(count)
    graph = written(_merged(_rough_lists(points, count, width, keep), parts, keep).withColumn("before", F.array().cast("array<long>")), "graph")

    def introduce(lists: pa.Table, vectors: pa.Table) -> pa.Table:
        """Compare all that are near one node with those that are newly so."""
        nodes = vectors.column("node").to_numpy()
        order = np.argsort(nodes)
        nodes, matrix, worst = nodes[order], _matrix(vectors.column("vector"))[order], vectors.column("worst").to_numpy()[order]
        near = lists.column("circle").combine_chunks()
        places, ends = np.searchsorted(nodes, near.flatten().to_numpy()), np.cumsum(near.value_lengths().to_numpy())
        found, held = [], 0
        best = (np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32))

        def shrink():
            owners, stops, other, score = _best(*(np.concatenate(c) for c in zip(best, *found)), keep)
            return np.repeat(owners, np.diff([0, *stops])), other, score

        for low, high, new in zip(np.concatenate([[0], ends[:-1]]), ends, lists.column("new").to_numpy()):
            circle = places[low:high]
            scores = matrix[circle[:new]] @ matrix[circle].T
            for better, owner_first in ((scores > worst[circle[:new]][:, None], True), (scores > worst[circle], False)):
                one, two = np.nonzero(better)
                apart = one != two
                one, two = one[apart], two[apart]
                pair = (circle[one], circle[two]) if owner_first else (circle[two], circle[one])
                found.append((*(p.astype(np.int32) for p in pair), scores[one, two]))
                held += len(one)
            if held > 3_000_000:
                best, found, held = shrink(), [], 0
        if found:
            best = shrink()
        return _lists(nodes[best[0]], nodes[best[1]], best[2], keep)

    for _ in range(rounds):
        edges = graph.select("node", "before", F.explode("near").alias("other")).select("node", "other", (~F.array_contains("before", F.col("other"))).alias("new"))
        back = Window.partitionBy("other").orderBy(F.xxhash64("node", "other"))
        known_by = edges.withColumn("n", F.row_number().over(back)).where(F.col("n") <= keep).select(F.col("other").alias("node"), F.col("node").alias("other"), "new")
        itself = graph.select("node", F.col("node").alias("other"), F.lit(False))
        new, all_near = F.collect_set(F.when(F.col("new"), F.col("other"))), F.collect_set("other")
        circles = edges.union(known_by).union(itself).groupBy("node").agg(new.alias("fresh"), all_near.alias("all")).where(F.size("fresh") > 0).select(
            "node", F.concat("fresh", F.array_except("all", "fresh")).alias("circle"), F.size("fresh").alias("new"), F.pmod(F.xxhash64("node"), F.lit(parts)).alias("group"))
        worst = graph.select("node", F.when(F.size("near") < keep, F.lit(float("-inf"))).otherwise(F.element_at("scores", -1)).cast("float").alias("worst"))
        better = _with_vectors(circles, points.join(worst, "node"), "circle", introduce)
        merged = _merged(graph.select("node", "near", "scores").union(better), parts, keep)
        graph = written(merged.join(graph.select("node", F.col("near").alias("before")), "node"), "graph")
    return graph


def search(
    queries: DataFrame, graph: DataFrame, points: DataFrame, count: int, longest: list[int], pool: int = POOL, rounds: int = SEARCH_ROUNDS,
) -> DataFrame:
    """The best nodes found for each query, as lists of up to ``pool``.

    ``queries`` has query, vector and start (a node to begin at); all are also
    compared with the nodes in ``longest``. Each round
    expands those of a query's ``EXPANDED`` best nodes that were not expanded
    before, until there are none or ``rounds`` have passed.
    """
    parts = _groups(count)
    asked = queries.withColumn("group", F.pmod(F.xxhash64("query"), F.lit(parts)))
    found = asked.select(F.col("query").alias("node"), F.array("start").alias("near"), F.array(F.lit(0.0).cast("float")).alias("scores"))
    done = None
    for _ in range(rounds):
        frontier = found.select(F.col("node").alias("query"), F.explode(F.slice("near", 1, EXPANDED)).alias("node"))
        if done is not None:
            frontier = frontier.join(done, ["query", "node"], "left_anti")
        frontier = written(frontier, "frontier")
        if frontier.isEmpty():
            break
        first = done is None
        done = frontier if first else frontier.union(done)
        near = F.coalesce("near", F.array().cast("array<long>"))
        reached = frontier.join(graph.select("node", "near"), "node", "left").select("query", F.explode(F.concat(near, F.array("node"))).alias("node")) \
            .groupBy("query").agg(F.collect_set("node").alias("reached")).join(asked, "query")
        if first:
            reached = reached.withColumn("reached", F.array_union("reached", F.array(*map(F.lit, longest)).cast("array<long>")))

        def compare(lists: pa.Table, vectors: pa.Table) -> pa.Table:
            nodes = vectors.column("node").to_numpy()
            order = np.argsort(nodes)
            nodes, matrix = nodes[order], _matrix(vectors.column("vector"))[order]
            reached = lists.column("reached").combine_chunks()
            sizes = reached.value_lengths().to_numpy()
            places = np.searchsorted(nodes, reached.flatten().to_numpy())
            asked, scores = _matrix(lists.column("vector")), np.empty(len(places), np.float32)
            for row, end in enumerate(np.cumsum(sizes)):
                part = slice(end - sizes[row], end)
                scores[part] = matrix[places[part]] @ asked[row]
            return _lists(np.repeat(lists.column("query").to_numpy(), sizes), nodes[places], scores, pool)

        more = _with_vectors(reached.select("group", "query", "vector", "reached"), points, "reached", compare)
        found = written(_merged(more if first else found.union(more), parts, pool), "found")
    return found


def nearest(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The ``k`` nearest rows found for each query row, by inner product.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on
    vec_id. Vectors that are null, empty, zero, of another length than most, or
    hold null or non-finite components take no part. Returns query_id, rank
    (from 1), vec_id and score, the inner product of the original vectors in
    double precision; ties go to the smaller vec_id, and a query's own row is
    left out. Where fewer than ``k`` other rows exist, all are returned.
    """
    ship_package(vectors.sparkSession)
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = vectors.select("vec_id", "embedding").where("embedding is not null and vec_id is not null").where(sound)
    common = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("embedding") == common.width).withColumn("hash", F.xxhash64(F.transform("embedding", lambda x: x + 0.0)))

    # The first k + 1 ids of equal vectors are all that can rank.
    same = Window.partitionBy("hash", "embedding").orderBy("vec_id")
    members = usable.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
    members = written(members.withColumn("node", F.min("vec_id").over(Window.partitionBy("hash", "embedding"))), "members")
    first = members.where("place = 1").select("node", "hash", "embedding")
    norm = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, longest = first.agg(F.count("*"), F.max(norm)).first()
    # One more component gives all nodes the same length, so that near by inner
    # product means near in space; it is 0 in queries and changes no score.
    rest = F.sqrt(F.greatest(F.lit(longest) - norm, F.lit(0.0))).cast("float")
    points = written(first.select("node", F.concat("embedding", F.array(rest)).alias("vector")), "points")
    graph = build_graph(points, count, common.width + 1)

    asked = usable.where(is_query(F.col("vec_id"))).withColumnRenamed("vec_id", "query").join(first, ["hash", "embedding"])
    queries = written(asked.select("query", F.concat("embedding", F.array(F.lit(0.0).cast("float"))).alias("vector"), F.col("node").alias("start")), "queries")
    longest_nodes = [row.node for row in points.orderBy(F.element_at("vector", -1), "node").select("node").limit(LONGEST).collect()]
    found = search(queries, graph, points, count, longest_nodes).select(F.col("node").alias("query"), F.explode(F.slice("near", 1, 2 * k + 1)).alias("node"))

    exact = F.aggregate(F.zip_with(F.col("vector"), F.col("embedding"), lambda a, b: a.cast("double") * b), F.lit(0.0), lambda total, x: total + F.coalesce(x, F.lit(0.0)))
    scored = found.join(first.select("node", "embedding"), "node").join(queries.select("query", "vector"), "query").select("query", "node", exact.alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return scored.join(members.select("node", "vec_id"), "node").where("vec_id != query").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select(F.col("query").alias("query_id"), "rank", "vec_id", "score")
