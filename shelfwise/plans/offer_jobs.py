"""Jobs that find what to offer: to an open basket, by rules from past baskets,
and to groups of customers with similar tastes."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import utc_date
from shelfwise.operators import catalog as C
from shelfwise.operators import clustering as K
from shelfwise.operators import models as ML
from shelfwise.operators import similarity as SIM
from shelfwise.operators.baskets import BASKET_KEY, basket_members, order_id
from shelfwise.operators.interactions import ratings
from shelfwise.operators.topk import top_k
from shelfwise.plans.similarity_jobs import _VECTORS_SQL
from shelfwise.sources import tables
from shelfwise.workspace import job_dir, ship_package, written

# --- open baskets -------------------------------------------------------------


def _unit(vec: str) -> Column:
    """A vector scaled to length 1; zero vectors stay as they are."""
    length = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda total, x: total + x * x))
    return F.transform(vec, lambda x: F.when(length > 0, x / length).otherwise(x))


def basket_offers(members: DataFrame, vectors: DataFrame, k: int = 3) -> DataFrame:
    """The k products that go best with a whole basket: (basket key, rank, product_id, score).

    ``members`` are the distinct products of baskets. The score is the mean
    cosine between a product and those of the basket, which is the product of
    its unit vector with the mean of theirs; so a basket is one query, however
    much is in it. What is already in the basket is left out.
    """
    ship_package(members.sparkSession)
    units = written(SIM.usable_vectors(vectors).withColumn("vector", F.col("vector").cast("array<double>")).select("product_id", _unit("vector").alias("unit")), "units")
    means = members.join(units, "product_id").groupBy(*BASKET_KEY).agg(vector_to_array(Summarizer.mean(array_to_vector("unit"))).alias("mean"))
    inside = members.groupBy(*BASKET_KEY).agg(F.collect_list("product_id").alias("inside"))
    baskets = written(means.join(inside, BASKET_KEY).withColumn("basket", F.monotonically_increasing_id()), "open-baskets")
    best = top_k(baskets, units, k, query_id="basket", query_vec="mean", cand_id="product_id", cand_vec="unit", exclude="inside")
    return best.join(baskets.select(F.col("basket").alias("query_id"), *BASKET_KEY), "query_id").select(
        *BASKET_KEY, "rank", F.col("cand_id").cast("int").alias("product_id"), "score")


def complete_open_baskets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Three named products that go with everything in each scanned basket."""
    scans = tables.checkout_events(spark, sf_dir).groupBy("event_id").agg(F.min_by(F.struct("event_time", "shop_id", "contact_id", "product_id"), "arrival_time").alias("e"))
    members = scans.select(utc_date("e.event_time").alias("day"), "e.shop_id", "e.contact_id", "e.product_id").where("contact_id is not null").distinct()
    offers = basket_offers(members, tables.product_vectors(spark, sf_dir))
    named = C.lookup_names(offers, C.dictionary_as_catalog(tables.product_dictionary(spark, sf_dir)))
    out = job_dir(spark, sf_dir, "open_basket_offers")
    named.select(order_id().alias("order_id"), "rank", "product_id", "name", "score").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


COMPLETE_OPEN_BASKETS_SQL = f"""
WITH scans AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_time) AS copy FROM checkout_events) WHERE copy = 1),
members AS (SELECT DISTINCT strftime(timezone('UTC', event_time)::DATE, '%Y-%m-%d') || '_' || shop_id || '_' || contact_id AS order_id, product_id
            FROM scans WHERE contact_id IS NOT NULL),
v AS ({_VECTORS_SQL}),
scored AS (
  SELECT m.order_id, c.product_id, round(avg(list_cosine_similarity(c.v, b.v)), 6) AS score
  FROM members m JOIN v b ON b.product_id = m.product_id, v c
  WHERE (m.order_id, c.product_id) NOT IN (SELECT (order_id, product_id) FROM members) GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY order_id ORDER BY score DESC, product_id) AS INTEGER) AS rank FROM scored)
SELECT order_id, rank, product_id, regexp_replace(d.name, '\\([0-9]+\\) ', '', 'g') AS name, score
FROM ranked LEFT JOIN product_dictionary d ON d.__index_level_0__ = product_id WHERE rank <= 3
"""


# --- rules from frequent groups -------------------------------------------------

MIN_TOGETHER = 2
MIN_SHARE = 1_000  # one basket in so many


def basket_rules(sales: DataFrame) -> DataFrame:
    """Groups of two or more products that are often bought together, as rules.

    A group counts from ``MIN_TOGETHER`` baskets and one in ``MIN_SHARE`` of all.
    Each of its products is suggested once all others are in the basket. Returns
    if_bought (their ids, ascending), suggested_id, together, confidence and lift.
    """
    baskets = written(basket_members(sales).groupBy(*BASKET_KEY).agg(F.collect_list("product_id").alias("items")).select("items"), "baskets")
    total = baskets.count()
    least = max(MIN_TOGETHER, -(-total // MIN_SHARE))
    # Half a basket less, so that rounding cannot move the limit.
    groups = FPGrowth(minSupport=min(1.0, (least - 0.5) / max(total, 1))).fit(baskets).freqItemsets
    groups = written(groups.select(F.array_sort("items").alias("items"), "freq"), "groups")
    rules = groups.where(F.size("items") > 1).select("items", F.col("freq").alias("together"), F.explode("items").alias("suggested_id")) \
        .withColumn("others", F.array_remove("items", F.col("suggested_id")))
    bought = groups.select(F.col("items").alias("others"), F.col("freq").alias("with_others"))
    single = groups.where(F.size("items") == 1).select(F.col("items")[0].alias("suggested_id"), F.col("freq").alias("alone"))
    confidence = F.col("together") / F.col("with_others")
    return rules.join(bought, "others").join(single, "suggested_id").select(
        F.array_join(F.col("others").cast("array<string>"), ",").alias("if_bought"), "suggested_id", "together",
        confidence.alias("confidence"), (confidence * total / F.col("alone")).alias("lift"))


def frequent_basket_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What to suggest once all but one of a frequently bought group are in the basket."""
    return basket_rules(tables.receipt_facts(spark, sf_dir))


# --- customer segments ------------------------------------------------------------


def segment_tastes(sales: DataFrame, segments: DataFrame) -> DataFrame:
    """Products that a larger share of a segment's customers buy than of all others:
    segment, product_id, share and share_elsewhere."""
    buyers = sales.select("contact_id", "product_id").distinct().join(segments, "contact_id").groupBy("segment", "product_id").agg(F.count("*").alias("buyers"))
    sizes = segments.groupBy("segment").agg(F.count("*").alias("size"))
    everyone = segments.count()
    overall = buyers.groupBy("product_id").agg(F.sum("buyers").alias("all_buyers"))
    share = F.col("buyers") / F.col("size")
    elsewhere = F.coalesce(F.try_divide(F.col("all_buyers") - F.col("buyers"), F.lit(everyone) - F.col("size")), F.lit(0.0))
    return buyers.join(sizes, "segment").join(overall, "product_id").select(
        "segment", "product_id", share.alias("share"), elsewhere.alias("share_elsewhere")).where("share > share_elsewhere")


def segment_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers grouped by taste, whatever amount they buy.

    Customers are placed by the direction of their factors. The centres and the
    product factors are stored, so that new customers can be placed, and so is a
    table of named products that tell each segment from the others.
    """
    out = job_dir(spark, sf_dir, "customer_segments")
    sales = tables.receipt_facts(spark, sf_dir).where(F.col("quantity").isNotNull())
    users, items = ML.factor_tables(ML.fit_als(ratings(sales)))
    ML.save_factor_model(users, items, f"{out}/factors", ML.ALS_RANK)
    users = spark.read.parquet(f"{out}/factors/user_factors").withColumn("features", F.col("features").cast("array<double>"))
    tastes = written(users.select(F.col("id").alias("product_id"), _unit("features").alias("vector")), "tastes")
    k = min(K.K, tastes.select("vector").distinct().count())
    if k > 1:
        centres = K.model_centres(K.fit_kmeans(tastes, k), spark)
    else:
        centres = tastes.limit(1).select(F.lit(0).alias("cluster_id"), F.col("vector").alias("center"))
    centres.write.mode("overwrite").parquet(f"{out}/centres")
    placed = K.assign_nearest(tastes, spark.read.parquet(f"{out}/centres"))
    placed.select(F.col("product_id").alias("contact_id"), F.col("cluster_id").alias("segment")).write.mode("overwrite").parquet(f"{out}/segments")
    segments = spark.read.parquet(f"{out}/segments")
    catalog = C.dictionary_as_catalog(tables.product_dictionary(spark, sf_dir))
    C.lookup_names(segment_tastes(sales, segments), catalog).write.mode("overwrite").parquet(f"{out}/tastes")
    return segments
