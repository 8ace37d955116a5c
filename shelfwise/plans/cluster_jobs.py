"""Jobs that group products by their vectors."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators import catalog as C
from shelfwise.operators import clustering as K
from shelfwise.operators import models as ML
from shelfwise.sources import keyed_store, tables
from shelfwise.workspace import checksum, job_dir

_POINTS_SQL = (
    "SELECT TRY_CAST(word AS INTEGER) AS product_id, CAST(vector AS DOUBLE[]) AS v FROM word_vectors "
    "WHERE regexp_full_match(word, '-?[0-9]+') AND TRY_CAST(word AS INTEGER) IS NOT NULL"
)
_ASSIGN_SQL = f"""
SELECT product_id, cluster_id, distance FROM (
  SELECT p.product_id, c.cluster_id, list_distance(p.v, c.center) AS distance,
         row_number() OVER (PARTITION BY p.product_id ORDER BY list_distance(p.v, c.center), c.cluster_id) AS r
  FROM ({_POINTS_SQL}) p, kmeans_centers c)
WHERE r = 1
"""
_NAMES_SQL = (
    "SELECT CAST(__index_level_0__ AS INTEGER) AS product_id, "
    "regexp_replace(name, '\\([0-9]+\\) ', '', 'g') AS name FROM product_dictionary"
)


def _assigned(spark: SparkSession, sf_dir: str) -> DataFrame:
    return K.assign_nearest(tables.product_vectors(spark, sf_dir), tables.kmeans_centers(spark, sf_dir))


def _names(spark: SparkSession, sf_dir: str) -> DataFrame:
    return C.display_names(C.dictionary_as_catalog(tables.product_dictionary(spark, sf_dir)))


def assign_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nearest stored cluster centre of every product vector."""
    return _assigned(spark, sf_dir)


ASSIGN_CLUSTERS_SQL = _ASSIGN_SQL


def silhouette_of_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean silhouette of the nearest-centre clusters."""
    vectors = tables.product_vectors(spark, sf_dir)
    assigned = _assigned(spark, sf_dir).join(vectors, "product_id")
    return K.silhouette(assigned)


SILHOUETTE_OF_ASSIGNMENTS_SQL = f"""
WITH a AS (SELECT x.product_id, x.cluster_id, p.v FROM ({_ASSIGN_SQL}) x JOIN ({_POINTS_SQL}) p USING (product_id)),
m AS (SELECT x.product_id, x.cluster_id AS cx, y.cluster_id AS cy, avg(list_distance(x.v, y.v) ^ 2) AS md
      FROM a x, a y WHERE x.product_id <> y.product_id GROUP BY ALL),
s AS (SELECT a.product_id, max(CASE WHEN cx = cy THEN md END) AS a_, min(CASE WHEN cx <> cy THEN md END) AS b_
      FROM a LEFT JOIN m ON m.product_id = a.product_id GROUP BY a.product_id)
SELECT count(*)::BIGINT AS points, (SELECT count(DISTINCT cluster_id) FROM a)::BIGINT AS clusters,
       avg(CASE WHEN a_ IS NULL OR greatest(a_, b_) = 0 THEN 0 ELSE (b_ - a_) / greatest(a_, b_) END) AS silhouette
FROM s
"""


def cluster_members(spark: SparkSession, sf_dir: str, cluster: int = 0) -> DataFrame:
    """Products of one cluster with their display names (NULL when unnamed)."""
    members = _assigned(spark, sf_dir).where(F.col("cluster_id") == cluster).select("product_id")
    return C.lookup_names(members, C.dictionary_as_catalog(tables.product_dictionary(spark, sf_dir)))


CLUSTER_MEMBERS_SQL = f"""
SELECT a.product_id, n.name FROM ({_ASSIGN_SQL}) a LEFT JOIN ({_NAMES_SQL}) n USING (product_id)
WHERE a.cluster_id = 0
"""


def cluster_vectors(spark: SparkSession, sf_dir: str, cluster: int = 0) -> DataFrame:
    """Vectors of one cluster's products, unchanged, as input to a finer clustering."""
    members = _assigned(spark, sf_dir).where(F.col("cluster_id") == cluster).select("product_id")
    raw = tables.word_vectors(spark, sf_dir)
    keyed = tables.product_vectors(spark, sf_dir).select("product_id").join(members, "product_id", "left_semi")
    pid = F.when(F.col("word").rlike(r"^-?[0-9]+$"), F.col("word").try_cast("int"))
    return raw.select(pid.alias("product_id"), "vector").join(keyed, "product_id", "left_semi")


CLUSTER_VECTORS_SQL = f"""
SELECT TRY_CAST(w.word AS INTEGER) AS product_id, w.vector FROM word_vectors w
JOIN ({_ASSIGN_SQL}) a ON a.product_id = TRY_CAST(w.word AS INTEGER)
WHERE a.cluster_id = 0 AND regexp_full_match(w.word, '-?[0-9]+')
"""


def cluster_samples(spark: SparkSession, sf_dir: str, n: int = 15) -> DataFrame:
    """Up to n named products of every cluster, alphabetically."""
    return K.named_samples(_assigned(spark, sf_dir), _names(spark, sf_dir), n)


CLUSTER_SAMPLES_SQL = f"""
SELECT cluster_id, position, product_id, name FROM (
  SELECT a.cluster_id, a.product_id, n.name,
         CAST(row_number() OVER (PARTITION BY a.cluster_id ORDER BY n.name, a.product_id) AS INTEGER) AS position
  FROM ({_ASSIGN_SQL}) a JOIN ({_NAMES_SQL}) n USING (product_id) WHERE n.name IS NOT NULL)
WHERE position <= 15
"""


# --- fitted models ------------------------------------------------------------


def train_clusters(vectors: DataFrame, out_dir: str, k: int = K.K) -> DataFrame:
    """Fit K-means, store the model, its estimator settings and the
    assignments under ``out_dir``; return the assignments as read back."""
    spark = vectors.sparkSession
    model = K.fit_kmeans(vectors, k)
    model.write().overwrite().save(f"{out_dir}/model")
    KMeans(k=k, maxIter=K.MAX_ITER, seed=K.SEED).write().overwrite().save(f"{out_dir}/estimator")
    assigned = K.assign_nearest(vectors, K.model_centres(model, spark))
    assigned.select("product_id", F.col("cluster_id").alias("cluster")).write.mode("overwrite").parquet(
        f"{out_dir}/assignments"
    )
    return spark.read.parquet(f"{out_dir}/assignments")


def train_product_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Products grouped into 21 clusters by their vectors."""
    return train_clusters(tables.product_vectors(spark, sf_dir), job_dir(spark, sf_dir, "product_clusters"))


def two_level_clusters(
    vectors: DataFrame, out_dir: str, k: int = K.K, sub_k: int = K.SUB_K, assign_all: bool = False
) -> DataFrame:
    """Level-1 clusters for all products, and level-2 clusters fitted on the
    members of the largest level-1 cluster. The level-2 model is applied to
    those members only, or to every product with ``assign_all``."""
    spark = vectors.sparkSession
    pts = vectors.select("product_id", F.col("vector").cast("array<double>").alias("vector")).persist()
    try:
        top = K.fit_kmeans(pts, k)
        top.write().overwrite().save(f"{out_dir}/level1")
        level1 = K.assign_nearest(pts, K.model_centres(top, spark)).select(
            "product_id", F.col("cluster_id").alias("cluster")
        )
        level1.write.mode("overwrite").parquet(f"{out_dir}/level1_assignments")
        level1 = spark.read.parquet(f"{out_dir}/level1_assignments")
        parent = K.largest_cluster(level1).scalar()
        members = pts.join(level1.where(F.col("cluster") == parent), "product_id", "left_semi")
        distinct_points = members.select("vector").distinct().count()
        k2 = min(sub_k, distinct_points)
        if k2 >= 2:
            sub = K.fit_kmeans(members, k2)
            sub.write().overwrite().save(f"{out_dir}/level2")
            level2 = K.assign_nearest(pts if assign_all else members, K.model_centres(sub, spark)).select(
                "product_id", F.col("cluster_id").alias("sub_cluster")
            )
        else:
            level2 = members.select("product_id", F.lit(0).alias("sub_cluster"))
        out = level1.join(level2, "product_id", "left").select("product_id", "cluster", "sub_cluster")
        out.write.mode("overwrite").parquet(f"{out_dir}/assignments")
    finally:
        pts.unpersist()
    return spark.read.parquet(f"{out_dir}/assignments")


def train_sub_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two-level grouping: 21 clusters, then 8 sub-clusters of the largest one."""
    return two_level_clusters(tables.product_vectors(spark, sf_dir), job_dir(spark, sf_dir, "sub_clusters"))


def cluster_trained_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Named products grouped by how customers buy them: vectors are learned from
    baskets and stored, then the stored vectors are clustered."""
    out = job_dir(spark, sf_dir, "trained_product_clusters")
    sentences = ML.training_sentences(tables.receipt_facts(spark, sf_dir))
    ML.embedding_table(ML.fit_embeddings(sentences)).write.mode("overwrite").parquet(f"{out}/vectors")
    vectors = spark.read.parquet(f"{out}/vectors")
    k = min(K.K, vectors.select("vector").distinct().count())
    clusters = train_clusters(vectors, out, k) if k > 1 else vectors.select("product_id", F.lit(0).alias("cluster"))
    catalog = C.dictionary_as_catalog(tables.product_dictionary(spark, sf_dir))
    return C.lookup_names(clusters, catalog).select("product_id", "name", "cluster")


def score_cluster_counts(vectors: DataFrame, counts: Iterable[int], out: str) -> DataFrame:
    """Silhouette of K-means for every number of clusters in ``counts`` (2 or
    more each) that is below the number of distinct vectors, stored at ``out``;
    ``chosen`` marks the best, the smallest on ties. Each count is fitted by
    itself, so its score does not depend on the others."""
    spark = vectors.sparkSession
    distinct = vectors.select("vector").distinct().count()
    ks = [k for k in sorted(set(counts)) if k < distinct]
    scores = K.sweep(vectors, ks) if ks else []
    best = max(scores, key=lambda ks_: (ks_[1], -ks_[0]))[0] if scores else None
    rows = [(int(k), float(s), k == best) for k, s in scores]
    spark.createDataFrame(rows, "n_clusters BIGINT, score DOUBLE, chosen BOOLEAN").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _sweep_folder(spark: SparkSession, sf_dir: str, vectors: DataFrame) -> str:
    """Where the scores for just these vectors are stored."""
    return f"{job_dir(spark, sf_dir, 'cluster_count_sweep')}/{checksum(vectors)}"


def sweep_cluster_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silhouette of K-means for every number of product clusters from 5 to 199."""
    vectors = tables.word_vectors(spark, sf_dir)
    return score_cluster_counts(vectors, range(5, 200), _sweep_folder(spark, sf_dir, vectors))


def sweep_cluster_counts_subset(spark: SparkSession, sf_dir: str, counts: Iterable[int] = range(5, 200)) -> DataFrame:
    """Silhouette of K-means for the numbers of product clusters that the caller gives."""
    return score_cluster_counts(tables.word_vectors(spark, sf_dir), counts, job_dir(spark, sf_dir, "chosen_cluster_counts"))


def save_load_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster centres stored with their estimator settings and read back."""
    out = job_dir(spark, sf_dir, "stored_clusters")
    centres = tables.kmeans_centers(spark, sf_dir).select("cluster_id", "center")
    centres.write.mode("overwrite").parquet(f"{out}/centers")
    KMeans(k=K.K, maxIter=K.MAX_ITER, seed=K.SEED).write().overwrite().save(f"{out}/estimator")
    est = KMeans.load(f"{out}/estimator")
    return spark.read.parquet(f"{out}/centers").select(
        "cluster_id",
        "center",
        F.lit(est.getK()).cast("int").alias("k"),
        F.lit(est.getMaxIter()).cast("int").alias("max_iter"),
        F.lit(est.getSeed()).cast("bigint").alias("seed"),
    )


SAVE_LOAD_CLUSTERS_SQL = "SELECT cluster_id, center, 21 AS k, 20 AS max_iter, 3::BIGINT AS seed FROM kmeans_centers"


def best_cluster_counts(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    """The n numbers of clusters with the highest silhouette in the sweep,
    best first (smaller k on ties); position 1 is the chosen count. Uses the
    scores that ``sweep_cluster_counts`` stored for these vectors, and runs the
    sweep where there are none."""
    stored = _sweep_folder(spark, sf_dir, tables.word_vectors(spark, sf_dir))
    finished = keyed_store.exists(spark, f"{stored}/_SUCCESS")
    scores = spark.read.parquet(stored) if finished else sweep_cluster_counts(spark, sf_dir)
    top = K.best_cluster_counts(scores, n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("score"), F.asc("n_clusters"))).cast("int").alias("position"),
        "n_clusters",
        "score",
    )
