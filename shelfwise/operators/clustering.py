"""Product clusters: K-means fits, nearest-centre assignment and silhouette.

A single K-means is MLlib's; many numbers of clusters are fitted together
(``joint_kmeans``). Assignment and silhouette work from a centre table
of k rows, which is the only thing shipped to executors (k is a model
parameter, so its size is bounded by the model, not by the data):

* assignment computes each point's distance to the k centres in NumPy inside
  the task, ties going to the smaller cluster id;
* silhouette under squared Euclidean distance is exact in O(n k d): the mean
  squared distance from x to a cluster C is
  (|C| |x|^2 - 2 x . sum(C) + sum over C of |y|^2) / |C|, so only per-cluster
  counts, vector sums and squared-norm sums are aggregated (partially, before
  the shuffle) and no pair of points is ever formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.joint_kmeans import Models, Reach, arrange, cluster_sums, fit_all, groups, landmarks
from shelfwise.operators.topk import _as_matrix
from shelfwise.workspace import ship_package

K = 21
MAX_ITER = 20
SEED = 3
SUB_K = 8
# Upper bound on centres shipped to executors (rows x dimensions).
MAX_CENTRE_CELLS = 50_000_000


def _centres(centers: DataFrame, id_col: str = "cluster_id", vec: str = "center") -> tuple[np.ndarray, np.ndarray]:
    """Centre ids (ascending) and matrix, after checking their size."""
    sizes = centers.agg(F.count("*").alias("n"), F.max(F.size(vec)).alias("dim")).first()
    if not sizes.n:
        raise ValueError("no cluster centres")
    if sizes.n * (sizes.dim or 0) > MAX_CENTRE_CELLS:
        raise ValueError(f"{sizes.n} centres of {sizes.dim} values exceed the shipping bound")
    table = centers.select(F.col(id_col).cast("long").alias("cid"), F.col(vec).cast("array<double>").alias("c")).toArrow()
    dim = len(table.column("c")[0])
    ids = table.column("cid").to_numpy()
    mat = _as_matrix(table.column("c"), dim)
    order = np.argsort(ids, kind="stable")
    return ids[order], mat[order]


_ASSIGN_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.IntegerType()),
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("distance", T.DoubleType()),
    ]
)


def assign_nearest(points: DataFrame, centers: DataFrame, *, vec: str = "vector") -> DataFrame:
    """``(product_id, cluster_id, distance)``: the nearest centre by Euclidean
    distance (double), ties to the smaller cluster id."""
    spark = points.sparkSession
    ship_package(spark)
    ids, mat = _centres(centers)
    shared = spark.sparkContext.broadcast((ids, mat))
    dim = mat.shape[1]

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cids, cmat = shared.value
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = _as_matrix(batch.column("v"), dim)
            sq = np.empty((x.shape[0], cids.size))
            for j in range(cids.size):
                diff = x - cmat[j]
                sq[:, j] = np.einsum("ij,ij->i", diff, diff)
            best = np.argmin(sq, axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("product_id"),
                    pa.array(cids[best].astype(np.int32)),
                    pa.array(np.sqrt(sq[np.arange(x.shape[0]), best])),
                ],
                names=["product_id", "cluster_id", "distance"],
            )

    pts = points.select(F.col("product_id").cast("int").alias("product_id"), F.col(vec).cast("array<double>").alias("v"))
    return pts.mapInArrow(nearest, _ASSIGN_SCHEMA)


_SIL_SCHEMA = T.StructType([T.StructField("cluster", T.LongType()), T.StructField("s", T.DoubleType())])


def silhouette(assigned: DataFrame, *, vec: str = "vector", cluster: str = "cluster_id") -> DataFrame:
    """One row: points, non-empty clusters and mean silhouette (squared
    Euclidean; a point alone in its cluster scores 0). Fewer than two
    non-empty clusters is an error."""
    spark = assigned.sparkSession
    ship_package(spark)
    pts = assigned.select(F.col(cluster).cast("long").alias("cluster"), F.col(vec).cast("array<double>").alias("v"))
    stats = (
        pts.select("cluster", array_to_vector("v").alias("vv"), F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x).alias("sq"))
        .groupBy("cluster")
        .agg(F.count("*").alias("n"), F.sum("sq").alias("q"), _vector_sum("vv").alias("s"))
        .select("cluster", "n", "q", vector_to_array("s").alias("s"))
        .toArrow()
    )
    k = stats.num_rows
    if k < 2:
        raise ValueError("silhouette needs at least two non-empty clusters")
    dim = len(stats.column("s")[0])
    order = np.argsort(stats.column("cluster").to_numpy(), kind="stable")
    cl = stats.column("cluster").to_numpy()[order]
    n = stats.column("n").to_numpy()[order].astype(np.float64)
    q = stats.column("q").to_numpy()[order].astype(np.float64)
    s = _as_matrix(stats.column("s"), dim)[order]
    shared = spark.sparkContext.broadcast((cl, n, q, s))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cl, n, q, s = shared.value
        for batch in batches:
            if batch.num_rows == 0:
                continue
            own = np.searchsorted(cl, batch.column("cluster").to_numpy(zero_copy_only=False))
            x = _as_matrix(batch.column("v"), dim)
            xx = np.einsum("ij,ij->i", x, x)
            total = n[None, :] * xx[:, None] - 2.0 * (x @ s.T) + q[None, :]
            rows = np.arange(x.shape[0])
            n_own = n[own]
            a = np.where(n_own > 1, total[rows, own] / np.maximum(n_own - 1, 1), 0.0)
            others = total / n[None, :]
            others[rows, own] = np.inf
            b = others.min(axis=1)
            a = np.maximum(a, 0.0)
            b = np.maximum(b, 0.0)
            denom = np.maximum(a, b)
            sil = np.where((n_own > 1) & (denom > 0), (b - a) / np.where(denom > 0, denom, 1.0), 0.0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cl[own].astype(np.int64)), pa.array(sil)], names=["cluster", "s"]
            )

    per_point = pts.mapInArrow(score, _SIL_SCHEMA)
    return per_point.agg(
        F.count("*").alias("points"),
        F.lit(k).cast("bigint").alias("clusters"),
        F.avg("s").alias("silhouette"),
    )


def _vector_sum(c: str):
    from pyspark.ml.stat import Summarizer

    return Summarizer.sum(F.col(c))


def fit_kmeans(points: DataFrame, k: int = K, *, vec: str = "vector", max_iter: int = MAX_ITER, seed: int = SEED) -> KMeansModel:
    """Euclidean K-means (MLlib) on unnormalised vectors."""
    data = points.select(array_to_vector(F.col(vec).cast("array<double>")).alias("features"))
    est = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features")
    return est.fit(data)


def model_centres(model: KMeansModel, spark) -> DataFrame:
    """The fitted centres as a ``(cluster_id, center)`` table."""
    rows = [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "cluster_id INT, center ARRAY<DOUBLE>")


_SUM_SCHEMA = T.StructType(
    [
        T.StructField("model", T.IntegerType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("points", T.LongType()),
    ]
)


def silhouettes_of_models(points: DataFrame, centre_sets: list[np.ndarray], *, vec: str = "vector", marks: np.ndarray | None = None) -> list[float]:
    """Mean silhouette (squared Euclidean) of the nearest-centre assignment of
    every model in ``centre_sets``, in two passes over the points whatever
    the number of models: one for per-cluster sums, one for the scores. The
    centre sets are bounded by the models' k, not by the data. ``marks`` are the
    landmarks by which the points were arranged, if they were."""
    spark = points.sparkSession
    ship_package(spark)
    total_cells = sum(c.size for c in centre_sets)
    if total_cells > MAX_CENTRE_CELLS:
        raise ValueError("centre sets exceed the shipping bound")
    marks = np.zeros((1, centre_sets[0].shape[1])) if marks is None else marks
    shared = spark.sparkContext.broadcast(centre_sets)
    pts = points.select(F.col(vec).cast("array<double>").alias("v"))
    per_model = cluster_sums(pts, centre_sets, marks)
    shared_stats = spark.sparkContext.broadcast(per_model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = Models(shared.value)
        nearest = Reach(marks, shared.value)
        # The mean squared distance from a cluster is that from its mean plus its variance.
        means = [s / np.maximum(n, 1)[:, None] for n, _, s in shared_stats.value]
        spreads = [
            np.where(n > 0, q / np.maximum(n, 1) - np.einsum("ij,ij->i", mean, mean), np.inf)
            for (n, q, _), mean in zip(shared_stats.value, means)
        ]
        second = Reach(marks, means, 2, spreads)
        for x, short, lengths, away in groups(batches, marks):
            xx = lengths**2
            rows = np.arange(x.shape[0])
            totals, counts = [], []
            near = nearest.within(away) | second.within(away)
            for stats, (among, own) in zip(shared_stats.value, models.nearest(x, short, lengths, near)):
                n, q, s = (v[among] for v in stats)
                total = n[None, :] * xx[:, None] - 2.0 * (x @ s.T) + q[None, :]
                n_own = n[own]
                a = np.maximum(np.where(n_own > 1, total[rows, own] / np.maximum(n_own - 1, 1), 0.0), 0.0)
                with np.errstate(divide="ignore", invalid="ignore"):
                    others = np.where(n[None, :] > 0, total / np.where(n > 0, n, 1.0)[None, :], np.inf)
                others[rows, own] = np.inf
                b = np.maximum(others.min(axis=1), 0.0)
                denom = np.maximum(a, b)
                sil = np.where((n_own > 1) & (denom > 0) & np.isfinite(b), (b - a) / np.where(denom > 0, denom, 1.0), 0.0)
                totals.append(float(sil.sum()))
                counts.append(x.shape[0])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(len(shared.value), dtype=np.int32)),
                    pa.array(totals),
                    pa.array(np.array(counts, dtype=np.int64)),
                ],
                names=["model", "total", "points"],
            )

    summed = (
        pts.mapInArrow(scores, _SUM_SCHEMA)
        .groupBy("model")
        .agg((F.sum("total") / F.sum("points")).alias("silhouette"))
        .collect()
    )
    by_model = {r["model"]: float(r["silhouette"]) for r in summed}
    return [by_model[m] for m in range(len(centre_sets))]


def sweep(
    points: DataFrame,
    ks: list[int],
    *,
    vec: str = "vector",
    max_iter: int = MAX_ITER,
    seed: int = SEED,
) -> list[tuple[int, float]]:
    """(k, silhouette of the fitted model's nearest-centre assignment) for every k.

    The vectors are dealt evenly, those that lie together side by side, and
    persisted; every pass over them serves all models, both while they are fitted
    and when they are scored.
    """
    if not ks:
        return []
    spark = points.sparkSession
    ship_package(spark)
    dealt = points.select(F.col(vec).cast("array<double>").alias("v")).repartition(spark.sparkContext.defaultParallelism)
    cached = dealt.sortWithinPartitions(F.xxhash64("v")).persist()
    try:
        marks = landmarks(cached, seed)
        arranged = arrange(cached, marks).persist()
        try:
            fitted = fit_all(arranged, ks, max_iter, seed, marks)
            return list(zip(ks, silhouettes_of_models(arranged, fitted, vec="v", marks=marks)))
        finally:
            arranged.unpersist()
    finally:
        cached.unpersist()


def best_cluster_counts(scores: DataFrame, n: int = 5) -> DataFrame:
    """The n values of k with the highest silhouette, best first, smaller k on
    ties; the first row is the chosen number of clusters."""
    return scores.orderBy(F.desc("score"), F.asc("n_clusters")).limit(n)


def largest_cluster(assigned: DataFrame, cluster: str = "cluster") -> DataFrame:
    """One-row DataFrame holding the cluster with most members, smaller id on ties."""
    return assigned.groupBy(cluster).count().orderBy(F.desc("count"), F.asc(cluster)).limit(1).select(cluster)


def named_samples(assigned: DataFrame, names: DataFrame, n: int = 15) -> DataFrame:
    """Up to n named products per cluster, ordered by name then id, with position."""
    named = assigned.join(names.where(F.col("name").isNotNull()), "product_id")
    w = Window.partitionBy("cluster_id").orderBy("name", "product_id")
    return (
        named.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= n)
        .select("cluster_id", "position", "product_id", "name")
    )
