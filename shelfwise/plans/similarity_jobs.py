"""Jobs around product vectors: neighbours, named neighbours, their hit rate
on held-out baskets, and the checkout answer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators import catalog as C
from shelfwise.operators import copurchase as CP
from shelfwise.operators import recommend as R
from shelfwise.operators import similarity as SIM
from shelfwise.operators import splits as S
from shelfwise.operators.baskets import BASKET_KEY, basket_members
from shelfwise.plans.basket_jobs import COPURCHASE_PAIR_COUNTS_SQL
from shelfwise.sources import tables
from shelfwise.workspace import job_dir

_CUSTOMER_H = "('0x' || substr(md5('5|' || contact_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0"
_VECTORS_SQL = (
    "SELECT TRY_CAST(word AS INTEGER) AS product_id, CAST(vector AS DOUBLE[]) AS v FROM word_vectors "
    "WHERE len(list_filter(vector, lambda x: x <> 0)) > 0 AND regexp_full_match(word, '-?[0-9]+') "
    "AND TRY_CAST(word AS INTEGER) IS NOT NULL"
)


def _neighbours_sql(queries: str, k: int) -> str:
    """SQL of the k nearest other usable vectors of each query id."""
    return f"""
SELECT query_id, rank, product_id, similarity FROM (
  SELECT q.product_id AS query_id, c.product_id, round(list_cosine_similarity(q.v, c.v), 6) AS similarity,
         CAST(row_number() OVER (PARTITION BY q.product_id
              ORDER BY round(list_cosine_similarity(q.v, c.v), 6) DESC, c.product_id) AS INTEGER) AS rank
  FROM (SELECT * FROM ({_VECTORS_SQL}) WHERE product_id IN ({queries})) q, ({_VECTORS_SQL}) c
  WHERE q.product_id <> c.product_id)
WHERE rank <= {k}
"""


def _scanned(spark: SparkSession, sf_dir: str) -> DataFrame:
    return (
        tables.checkout_events(spark, sf_dir)
        .select("product_id")
        .where(F.col("product_id").isNotNull())
        .distinct()
    )


def similar_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five most similar products of every product scanned at the tills."""
    return SIM.similar_products(_scanned(spark, sf_dir), tables.product_vectors(spark, sf_dir), 5)


SIMILAR_PRODUCTS_SQL = _neighbours_sql("SELECT product_id FROM checkout_events", 5)


def similar_products_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five most similar products of every product with a vector."""
    return SIM.all_similar_products(tables.product_vectors(spark, sf_dir), 5)


SIMILAR_PRODUCTS_ALL_SQL = _neighbours_sql(f"SELECT product_id FROM ({_VECTORS_SQL})", 5)


def similar_products_named(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Neighbours of scanned products with catalog names, most similar first;
    neighbours missing from the catalog are dropped without renumbering."""
    nbrs = SIM.similar_products(_scanned(spark, sf_dir), tables.product_vectors(spark, sf_dir), 5)
    catalog = C.dictionary_as_catalog(tables.product_dictionary(spark, sf_dir))
    named = C.lookup_names(nbrs, catalog, how="inner")
    return named.select("query_id", "rank", "product_id", "name", "similarity")


SIMILAR_PRODUCTS_NAMED_SQL = f"""
SELECT n.query_id, n.rank, n.product_id, regexp_replace(d.name, '\\([0-9]+\\) ', '', 'g') AS name, n.similarity
FROM ({_neighbours_sql("SELECT product_id FROM checkout_events", 5)}) n
JOIN product_dictionary d ON d.__index_level_0__ = n.product_id
"""


def similar_products_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate five nearest products of every product, by hashing vectors
    into buckets of similar direction and scoring within buckets."""
    return SIM.approx_similar_products(tables.product_vectors(spark, sf_dir), 5)


def holdout_hit_rate(sales: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """Trials, hits and hit rate of k-nearest-neighbour suggestions on baskets.

    Each product of a basket (products with a usable vector, baskets of two or
    more) is a trial; it hits when one of its k neighbours is also in the
    basket.
    """
    usable = SIM.usable_vectors(vectors).select("product_id")
    members = basket_members(sales).join(usable, "product_id", "left_semi")
    sizes = members.groupBy(*BASKET_KEY).agg(F.count("*").alias("size"))
    kept = members.join(sizes.where(F.col("size") >= 2), BASKET_KEY).select(*BASKET_KEY, "product_id")
    nbrs = SIM.similar_products(kept.select("product_id").distinct(), vectors, k)
    offered = kept.join(nbrs.select(F.col("query_id").alias("product_id"), F.col("product_id").alias("nb")), "product_id")
    others = kept.select(*BASKET_KEY, F.col("product_id").alias("nb"))
    hit_pairs = offered.join(others, [*BASKET_KEY, "nb"], "left_semi").select(*BASKET_KEY, "product_id").distinct()
    hits = hit_pairs.agg(F.count("*")).scalar()
    trials = kept.agg(F.count("*").alias("trials")).withColumn("hits", hits)
    return trials.select(
        "trials", "hits", F.try_divide(F.col("hits").cast("double"), F.col("trials").cast("double")).alias("hit_rate")
    )


def basket_holdout_hit_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often a product's five nearest vectors include something else from
    the same held-out basket."""
    held_out = S.customers_on_side(tables.receipt_facts(spark, sf_dir), "test")
    return holdout_hit_rate(held_out, tables.product_vectors(spark, sf_dir), 5)


BASKET_HOLDOUT_HIT_RATE_SQL = f"""
WITH v AS ({_VECTORS_SQL}),
m AS (SELECT DISTINCT strftime(timezone('UTC', sale_date_date)::DATE, '%Y-%m-%d') || '_' || shop_id || '_' || contact_id AS order_id,
             product_id
      FROM receipt_facts WHERE {_CUSTOMER_H} >= 0.9 AND product_id IN (SELECT product_id FROM v)),
kept AS (SELECT * FROM m WHERE order_id IN (SELECT order_id FROM m GROUP BY order_id HAVING count(*) >= 2)),
nb AS ({_neighbours_sql("SELECT product_id FROM kept", 5)}),
trial AS (
  SELECT k.order_id, k.product_id,
         EXISTS (SELECT 1 FROM nb JOIN kept k2 ON k2.product_id = nb.product_id
                 WHERE nb.query_id = k.product_id AND k2.order_id = k.order_id) AS hit
  FROM kept k)
SELECT count(*)::BIGINT AS trials, count_if(hit)::BIGINT AS hits, count_if(hit) / count(*)::DOUBLE AS hit_rate FROM trial
"""


def lift_recommendations(scanned: DataFrame, sales: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The k products most bought together with each scanned one, by lift.

    ``vector_neighbour`` tells whether the partner is also among the scanned
    product's k nearest vectors; it is NULL where that product has none.
    """
    pairs = CP.pair_lift(sales).select("product_a", "product_b", "together", F.round("lift", 6).alias("lift"))
    both = pairs.union(pairs.select("product_b", "product_a", "together", "lift")).toDF("product_id", "partner_id", "together", "lift")
    order = Window.partitionBy("product_id").orderBy(F.desc("lift"), F.desc("together"), "partner_id")
    best = both.join(scanned, "product_id", "left_semi").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    near = SIM.similar_products(scanned, vectors, k).select(
        F.col("query_id").alias("product_id"), F.col("product_id").alias("partner_id"), F.lit(True).alias("near"))
    known = SIM.usable_vectors(vectors).select("product_id", F.lit(True).alias("known"))
    return best.join(near, ["product_id", "partner_id"], "left").join(known, "product_id", "left").select(
        "product_id", "rank", "partner_id", "together", "lift",
        F.when(F.col("known"), F.coalesce("near", F.lit(False))).alias("vector_neighbour"))


def copurchase_lift_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Products bought together with each product scanned at the tills."""
    return lift_recommendations(
        _scanned(spark, sf_dir), tables.receipt_facts(spark, sf_dir), tables.product_vectors(spark, sf_dir))


COPURCHASE_LIFT_RECOMMENDATIONS_SQL = f"""
WITH pairs AS ({COPURCHASE_PAIR_COUNTS_SQL}),
both_ AS (SELECT product_a AS product_id, product_b AS partner_id, together, round(lift, 6) AS lift FROM pairs
          UNION ALL SELECT product_b, product_a, together, round(lift, 6) FROM pairs),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY lift DESC, together DESC, partner_id) AS INTEGER) AS rank
           FROM both_ WHERE product_id IN (SELECT product_id FROM checkout_events)),
near AS ({_neighbours_sql("SELECT product_id FROM checkout_events", 5)})
SELECT r.product_id, r.rank, r.partner_id, r.together, r.lift,
       CASE WHEN r.product_id IN (SELECT product_id FROM ({_VECTORS_SQL}))
            THEN EXISTS (SELECT 1 FROM near n WHERE n.query_id = r.product_id AND n.product_id = r.partner_id) END AS vector_neighbour
FROM ranked r WHERE r.rank <= 5
"""


def checkout_answers(
    events: DataFrame,
    users: DataFrame,
    items: DataFrame,
    vectors: DataFrame,
    catalog: DataFrame,
    k: int = 3,
    neighbours: DataFrame | None = None,
    digits: int | None = 6,
) -> DataFrame:
    """Answers for till scans: ``(event_id, source, rank, product_id, name, score)``.

    'customer' rows are the k best products for the scan's customer by factor
    score; 'product' rows the k most similar products to the scanned one.
    Recommendations are computed once per distinct customer and product, then
    attached to the events. ``neighbours`` may hold the k nearest products of
    every product computed beforehand ``(query_id, rank, product_id,
    similarity)``, as a stream does once for all its micro-batches. Scores are
    rounded to ``digits``; None keeps them as they are.
    """
    first = events.groupBy("event_id").agg(
        F.min_by(F.struct("contact_id", "product_id"), "arrival_time").alias("e")
    )
    requests = first.select("event_id", "e.contact_id", "e.product_id")
    customers = requests.select(F.col("contact_id").cast("bigint").alias("id")).where(F.col("id").isNotNull()).distinct()
    for_customer = R.recommend(users.join(customers, "id", "left_semi"), items, k, digits=digits)
    if neighbours is None:
        for_product = SIM.similar_products(requests.select("product_id").distinct(), vectors, k, digits=digits)
    else:
        for_product = neighbours.join(
            requests.select(F.col("product_id").alias("query_id")).distinct(), "query_id", "left_semi"
        )
    by_customer = requests.withColumn("user_key", F.col("contact_id").cast("bigint")).join(
        for_customer.select(F.col("user_id").alias("user_key"), "rank", F.col("item_id").alias("rec"), "score"),
        "user_key",
    )
    by_product = requests.join(
        for_product.select(F.col("query_id").alias("product_id"), "rank", F.col("product_id").alias("rec"), F.col("similarity").alias("score")),
        "product_id",
    )
    answers = by_customer.select("event_id", F.lit("customer").alias("source"), "rank", "rec", "score").unionByName(
        by_product.select("event_id", F.lit("product").alias("source"), "rank", "rec", "score")
    )
    named = answers.join(
        C.display_names(catalog).select(F.col("product_id").alias("rec"), "name"), "rec", "left"
    )
    return named.select("event_id", "source", "rank", F.col("rec").alias("product_id"), "name", "score")


def serve_checkout_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer and similar-product suggestions for every till scan, written
    as a table of answers per request."""
    answers = checkout_answers(
        tables.checkout_events(spark, sf_dir),
        tables.user_factors(spark, sf_dir),
        tables.item_factors(spark, sf_dir),
        tables.product_vectors(spark, sf_dir),
        C.dictionary_as_catalog(tables.product_dictionary(spark, sf_dir)),
    )
    out = job_dir(spark, sf_dir, "checkout_answers")
    answers.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


_DOT = (
    "list_dot_product(list_transform(u.features, lambda x: x::DOUBLE), "
    "list_transform(i.features, lambda x: x::DOUBLE))"
)

# The best products per customer and per scanned product, for requests ``req``.
CHECKOUT_LISTS_SQL = f"""
cust AS (
  SELECT * FROM (
    SELECT u.id AS user_id, i.id AS item_id, round({_DOT}, 6) AS score,
           CAST(row_number() OVER (PARTITION BY u.id ORDER BY round({_DOT}, 6) DESC, i.id) AS INTEGER) AS rank
    FROM (SELECT * FROM user_factors WHERE id IN (SELECT contact_id FROM req)) u, item_factors i)
  WHERE rank <= 3),
prod AS ({_neighbours_sql("SELECT product_id FROM req", 3)})"""

SERVE_CHECKOUT_BATCH_SQL = f"""
WITH req AS (SELECT event_id, contact_id, product_id FROM (
               SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_time) AS copy FROM checkout_events)
             WHERE copy = 1),
{CHECKOUT_LISTS_SQL},
ans AS (
  SELECT req.event_id, 'customer' AS source, cust.rank, cust.item_id AS product_id, cust.score
  FROM req JOIN cust ON cust.user_id = req.contact_id
  UNION ALL
  SELECT req.event_id, 'product', prod.rank, prod.product_id, prod.similarity
  FROM req JOIN prod ON prod.query_id = req.product_id)
SELECT ans.event_id, ans.source, ans.rank, ans.product_id,
       regexp_replace(d.name, '\\([0-9]+\\) ', '', 'g') AS name, ans.score
FROM ans LEFT JOIN product_dictionary d ON d.__index_level_0__ = ans.product_id
"""
