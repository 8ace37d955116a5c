"""Product similarity by vector cosine: exact and approximate nearest neighbours.

Zero vectors have no direction, so they are neither queries nor candidates.

* ``similar_products`` is exact: every query is scored against every
  candidate by the blocked top-k engine (NumPy blocks inside tasks, k best
  kept per block, never all pairs as rows).
* ``approx_similar_products`` uses random-hyperplane hashing: each of
  ``tables`` hash tables puts a vector into the bucket named by the signs of
  its projections on ``bits`` random directions. Near vectors share a bucket
  in at least one table with high probability; each bucket is scored exactly
  (split into bounded blocks when it is large), and the per-table lists are
  merged. Work falls from n^2 to about the sum of squared bucket sizes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import non_zero
from shelfwise.operators.topk import RESULT_SCHEMA, _as_matrix, _Candidates, _result_batch, _score_block, top_k
from shelfwise.workspace import ship_package


def usable_vectors(vectors: DataFrame, vec: str = "vector") -> DataFrame:
    """Vectors with at least one non-zero value."""
    return vectors.where(F.col(vec).isNotNull() & non_zero(vec))


def similar_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    *,
    id_col: str = "product_id",
    vec: str = "vector",
    digits: int | None = 6,
    **engine,
) -> DataFrame:
    """``(query_id, rank, product_id, similarity)``: the k most similar other
    products of every query id, by cosine rounded to ``digits``, ties by
    smaller id. ``queries`` holds ids only; ids without a usable vector give
    no rows."""
    ship_package(vectors.sparkSession)
    cands = usable_vectors(vectors, vec).select(F.col(id_col).alias("id"), F.col(vec).alias("v"))
    q = cands.join(queries.select(F.col(id_col).alias("id")).distinct(), "id", "left_semi")
    ranked = top_k(
        q, cands, k, query_id="id", query_vec="v", cand_id="id", cand_vec="v",
        exclude_self=True, normalize=True, digits=digits, **engine,
    )
    return ranked.select(
        F.col("query_id").cast("int").alias("query_id"),
        "rank",
        F.col("cand_id").cast("int").alias("product_id"),
        F.col("score").alias("similarity"),
    )


def all_similar_products(vectors: DataFrame, k: int = 5, **kw) -> DataFrame:
    """Exact k nearest products of every usable vector."""
    ids = usable_vectors(vectors, kw.get("vec", "vector")).select(kw.get("id_col", "product_id"))
    return similar_products(ids, vectors, k, **kw)


# With this many bits and 28 tables, about 95% of neighbours at a cosine of 0.8
# share a bucket.
MAX_BITS = 10

_HASH_SCHEMA = T.StructType(
    [
        T.StructField("grp", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("v", T.ArrayType(T.DoubleType())),
    ]
)


def _hash_buckets(vectors: DataFrame, dim: int, tables: int, bits: int, seed: int) -> DataFrame:
    """(grp, id, v): one row per vector and hash table; grp = table * 2^bits + bucket."""

    def assign(batches):
        rng = np.random.default_rng(seed)
        planes = rng.standard_normal((tables, bits, dim))
        weights = (1 << np.arange(bits)).astype(np.int64)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            ids = batch.column("id").to_numpy(zero_copy_only=False).astype(np.int64)
            mat = _as_matrix(batch.column("v"), dim)
            vec_col = batch.column("v")
            for t in range(tables):
                signs = (mat @ planes[t].T) >= 0
                grp = t * (1 << bits) + signs.astype(np.int64) @ weights
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grp, pa.int64()), pa.array(ids, pa.int64()), vec_col],
                    names=["grp", "id", "v"],
                )

    return vectors.mapInArrow(assign, _HASH_SCHEMA)


def approx_similar_products(
    vectors: DataFrame,
    k: int = 5,
    *,
    id_col: str = "product_id",
    vec: str = "vector",
    tables: int = 28,
    bits: int | None = None,
    bucket_target: int = 32,
    block_rows: int = 4096,
    seed: int = 17,
) -> DataFrame:
    """Approximate k nearest products of every usable vector by cosine.

    ``similarity`` is the true cosine of each returned pair (not rounded);
    only the candidate set is approximate. ``bits`` defaults to
    log2(n / bucket_target), so that small tables have buckets of about
    ``bucket_target`` vectors, but to ``MAX_BITS`` at most: from there on the
    buckets grow with the table and recall stays as it is.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    base = usable_vectors(vectors, vec).select(
        F.col(id_col).cast("long").alias("id"), F.col(vec).cast("array<double>").alias("v")
    )
    stats = base.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("d")).first()
    n, dim = int(stats["n"]), int(stats["d"] or 0)
    if bits is None:
        bits = int(min(MAX_BITS, max(1, round(math.log2(max(n, 2) / bucket_target)))))
    hashed = _hash_buckets(base, dim, tables, bits, seed)
    sizes = hashed.groupBy("grp").agg(F.count("*").alias("size"))
    # Large buckets are split into sub-blocks so that no task holds more than
    # about block_rows queries and block_rows candidates.
    sized = hashed.join(sizes, "grp").withColumn(
        "nb", F.greatest(F.lit(1), F.ceil(F.col("size") / F.lit(block_rows))).cast("long")
    )
    sub = F.pmod(F.xxhash64("id"), F.col("nb"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("nb") - 1))
    left = sized.withColumn("qs", sub).withColumn("cs", every).select("grp", "qs", "cs", "id", "v")
    right = sized.withColumn("cs", sub).withColumn("qs", every).select(
        *[F.col(c).alias(c) for c in ("grp", "qs", "cs", "id", "v")]
    )

    def score(lt: pa.Table, rt: pa.Table) -> pa.Table:
        if lt.num_rows == 0 or rt.num_rows == 0:
            return pa.Table.from_batches([], schema=_result_batch([], [], [], []).schema)
        cands = _Candidates(rt.column("id").to_numpy().astype(np.int64), _as_matrix(rt.column("v"), dim), True)
        res = _score_block(
            lt.column("id").to_numpy().astype(np.int64), _as_matrix(lt.column("v"), dim),
            None, None, cands, k, None, True, True,
        )
        return pa.Table.from_batches([_result_batch(*res)])

    partial = left.groupBy("grp", "qs", "cs").cogroup(right.groupBy("grp", "qs", "cs")).applyInArrow(
        score, RESULT_SCHEMA
    )
    # The same pair found in several tables has the same score: keep one copy.
    pairs = partial.groupBy("query_id", "cand_id").agg(F.max("score").alias("score"))
    w = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("cand_id"))
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            F.col("query_id").cast("int").alias("query_id"),
            F.col("rank").cast("int").alias("rank"),
            F.col("cand_id").cast("int").alias("product_id"),
            F.col("score").alias("similarity"),
        )
    )
