"""Exact top-k by inner product, skipping blocks that cannot reach the list.

Rows are put into an order in which similar ones are close, and cut into blocks
of consecutive rows. Each block stores its rows and, for every component, the
largest and the smallest value in it. For a query these give a bound: no row of
the block can score higher. A query visits blocks from the highest bound down
and stops at the first one below its k-th best score. Results are exact.

Blocks lie in shards of bounded size. Every query first searches the shard it
lies in itself, where its nearest rows probably are; with the k-th score found
there it then visits the other shards, in groups of queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.vectors import as_lists, as_rows
from shelfwise.workspace import ship_package, written

BLOCK_ROWS = 128
SHARD_ROWS = 16_384
QUERY_ROWS = 4_096
PLANES = 16
SEED = 5

_NONE = -(1 << 62)
_FOUND = "query long, vec_id long, score long"
_FOUND_ARROW = pa.schema([("query", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def build_blocks(rows: DataFrame, width: int, count: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Blocks of ``rows`` (vec_id, values): shard, ids, values (one row after the
    other), high and low (the extremes of each component)."""
    planes = np.random.default_rng(SEED).normal(size=(width, PLANES))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = as_rows(batch.column(1), width) @ planes > 0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sides @ (1 << np.arange(PLANES)[::-1]))], names=["vec_id", "values", "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = TaskContext.get().partitionId(), []

        def block(rows: pa.Table) -> pa.RecordBatch:
            values = as_rows(rows.column("values"), width)
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int64()), *(as_lists(x.reshape(1, -1)) for x in (rows.column("vec_id").to_numpy(), values, values.max(axis=0), values.min(axis=0)))],
                names=["shard", "ids", "values", "high", "low"])

        for batch in batches:
            held = [*held, batch]
            if sum(b.num_rows for b in held) >= BLOCK_ROWS:
                table = pa.Table.from_batches(held)
                full = table.num_rows // BLOCK_ROWS * BLOCK_ROWS
                for start in range(0, full, BLOCK_ROWS):
                    yield block(table.slice(start, BLOCK_ROWS))
                held = table.slice(full).to_batches()
        if sum(b.num_rows for b in held):
            yield block(pa.Table.from_batches(held))

    placed = rows.mapInArrow(place, "vec_id long, values array<long>, place long")
    ordered = placed.repartitionByRange(max(1, -(-count // shard_rows)), "place", "vec_id").sortWithinPartitions("place", "vec_id")
    return ordered.select("vec_id", "values").mapInArrow(pack, "shard long, ids array<long>, values array<long>, high array<long>, low array<long>")


def _best(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best entries of each query, ties to the smaller id."""
    order = np.lexsort((vec_id, -score, query))
    query, vec_id, score = query[order], vec_id[order], score[order]
    starts = np.flatnonzero(np.concatenate([[True], query[1:] != query[:-1]]))[: len(query)]
    kept = np.arange(len(query)) - np.repeat(starts, np.diff([*starts, len(query)])) < k
    return query[kept], vec_id[kept], score[kept]


def search_blocks(asked: np.ndarray, queries: np.ndarray, least: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], high: np.ndarray, low: np.ndarray, k: int):
    """The k best rows of all blocks for each query, as (query's place, id, score).

    ``asked`` are the queries' own ids, which are left out; rows that score
    below ``least`` may be missing. A block is an array of ids and a matrix.
    """
    largest = max([1, *(int(np.abs(x).max()) for x in (high, low))]) * max(1, int(np.abs(queries).max())) * queries.shape[1]
    exact = np.float64 if largest < 1 << 53 else np.int64
    queries = queries.astype(exact)
    bounds = np.maximum(queries, 0) @ high.T.astype(exact) + np.minimum(queries, 0) @ low.T.astype(exact)
    order = np.argsort(-bounds, axis=1, kind="stable")
    least = least.astype(np.int64).copy()
    best = tuple(np.zeros(0, np.int64) for _ in range(3))
    for turn in range(len(blocks)):
        # A block whose bound equals the k-th score may hold a smaller id.
        live = np.flatnonzero(bounds[np.arange(len(queries)), order[:, turn]] >= least)
        if not len(live):
            break
        found = [best]
        chosen = order[live, turn]
        for block in np.unique(chosen):
            ids, values = blocks[block]
            now = live[chosen == block]
            scores = queries[now] @ values.T.astype(exact)
            one, two = np.nonzero((scores >= least[now][:, None]) & (ids != asked[now][:, None]))
            found.append((now[one], ids[two], scores[one, two].astype(np.int64)))
        best = _best(*map(np.concatenate, zip(*found)), k)
        owner, first, size = np.unique(best[0], return_index=True, return_counts=True)
        full = size == k
        least[owner[full]] = np.maximum(least[owner[full]], best[2][first[full] + k - 1])
    return best


def top_k(rows: DataFrame, width: int, is_query: Callable[[Column], Column], k: int, shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The k rows with the highest inner product for each query row.

    ``rows`` has vec_id and values, ``width`` integers each (0: there are no rows); ``is_query`` is a
    condition on vec_id. Returns query_id, rank (from 1), vec_id and score, ties
    to the smaller vec_id; where fewer than k other rows exist, all of them.
    Rows with the query's own vec_id are left out. Of several rows with one
    vec_id, only the one with the smallest vector is asked, but all can be found.
    """
    ship_package(rows.sparkSession)
    if not width:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    blocks = written(build_blocks(rows, width, rows.count(), shard_rows), "blocks")
    inside = blocks.select("shard", F.posexplode("ids").alias("n", "query"), "values").where(is_query(F.col("query")))
    vector = F.slice("values", F.col("n") * width + 1, width)
    queries = written(inside.select("query", F.struct(vector.alias("vector"), "shard").alias("q")).groupBy("query").agg(F.min("q").alias("q")).select("query", "q.*"), "queries")
    parts = max(1, -(-queries.count() // query_rows))
    queries = queries.withColumn("part", F.pmod(F.xxhash64("query"), F.lit(parts)))
    shared = blocks.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        if not asked.num_rows or not stored.num_rows:
            return _FOUND_ARROW.empty_table()
        values = stored.column("values").combine_chunks()
        matrices = [(np.asarray(i.values), np.asarray(v.values).reshape(-1, width)) for i, v in zip(stored.column("ids").combine_chunks(), values)]
        ids = asked.column("query").to_numpy()
        place, vec_id, score = search_blocks(
            ids, as_rows(asked.column("vector"), width), asked.column("least").to_numpy(), matrices, as_rows(stored.column("high"), width), as_rows(stored.column("low"), width), k)
        return pa.table([ids[place], vec_id, score], schema=_FOUND_ARROW)

    def visit(asked: DataFrame) -> DataFrame:
        asked = asked.select(F.col("shard").alias("to_shard"), F.col("part").alias("to_part"), "query", "vector", "least")
        return asked.groupBy("to_shard", "to_part").cogroup(shared.groupBy("shard", "part")).applyInArrow(search, _FOUND)

    at_home = written(visit(queries.withColumn("least", F.lit(_NONE))), "found")
    reached = at_home.groupBy("query").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    last = blocks.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0]
    others = F.explode(F.filter(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long")), lambda s: s != F.col("shard")))
    away = queries.join(reached, "query", "left").select("query", "vector", "part", F.coalesce("least", F.lit(_NONE)).alias("least"), others.alias("shard"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return at_home.union(visit(away)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(F.col("query").alias("query_id"), "rank", "vec_id", "score")
