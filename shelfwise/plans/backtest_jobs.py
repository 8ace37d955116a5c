"""Jobs that judge the recommenders on customers or days they have not seen."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import utc_date
from shelfwise.operators import copurchase as CP
from shelfwise.operators import metrics as M
from shelfwise.operators import models as ML
from shelfwise.operators import recommend as R
from shelfwise.operators import similarity as SIM
from shelfwise.operators import splits as S
from shelfwise.operators.baskets import BASKET_KEY, basket_members
from shelfwise.operators.fold_in import fold_in
from shelfwise.operators.interactions import ratings
from shelfwise.sources import tables
from shelfwise.workspace import job_dir, written

TEST_DAYS = 28


def als_holdout_by_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ranking quality of the factor model for customers it was not trained on.

    The model is fitted on 90% of the customers. Each other customer's factors
    come from their visible lines; the five best products are compared with
    their hidden lines.
    """
    out = job_dir(spark, sf_dir, "als_unseen_customers")
    sales = tables.receipt_facts(spark, sf_dir).where(F.col("quantity").isNotNull())
    users, items = ML.factor_tables(ML.fit_als(ratings(S.customers_on_side(sales, "train"))))
    ML.save_factor_model(users, items, f"{out}/factors", ML.ALS_RANK)
    items = ML.load_factor_model(spark, f"{out}/factors")[1]

    unseen = S.with_row_side(S.customers_on_side(sales, "test"))
    truth = unseen.where("side = 'test'").groupBy(F.col("contact_id").alias("user_id")).agg(F.collect_set("product_id").alias("truth"))
    asked = fold_in(ratings(unseen.where("side = 'train'")), items).join(truth.select(F.col("user_id").alias("id")), "id", "left_semi")
    R.recommend(asked, items, 5, digits=None).write.mode("overwrite").parquet(f"{out}/top5")
    lists = R.ranked_lists(spark.read.parquet(f"{out}/top5")).join(truth, "user_id")
    return M.ranking_metrics(lists).selectExpr(
        "stack(3, 'precision_at_5', precision_at_5, 'ndcg_at_5', ndcg_at_5, 'map', map) as (metric, value)", "users")


def compare_suggestions(members: DataFrame, suggestions: dict[str, DataFrame], k: int = 3) -> DataFrame:
    """How often each source's suggestions hold something else of the basket.

    ``members`` are the distinct products of baskets. Each product of a basket
    with two or more is a trial. A source gives (rank, suggested) for each
    scanned product_id or each contact_id. The scanned product is never
    suggested, so a source needs k + 1 ranks where it may come up.
    """
    sizes = members.groupBy(*BASKET_KEY).agg(F.count("*").alias("size")).where("size > 1")
    trials = written(members.join(sizes, BASKET_KEY).select(*BASKET_KEY, "product_id"), "trials")
    bought = trials.select(*BASKET_KEY, F.col("product_id").alias("suggested"), F.lit(1).alias("hit"))
    rows = None
    for source, ranked in suggestions.items():
        key = "product_id" if "product_id" in ranked.columns else "contact_id"
        lists = ranked.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("rank", "suggested"))).alias("list"))
        others = F.slice(F.filter(F.transform("list", lambda x: x.suggested), lambda p: p != F.col("product_id")), 1, k)
        judged = trials.join(lists, key).select(*BASKET_KEY, "product_id", F.explode(others).alias("suggested")).join(bought, [*BASKET_KEY, "suggested"], "left") \
            .groupBy(*BASKET_KEY, "product_id").agg(F.max("hit").alias("hit"))
        row = judged.agg(F.count("*").alias("answered"), F.count("hit").alias("hits")).withColumn("source", F.lit(source))
        rows = row if rows is None else rows.unionByName(row)
    total = trials.agg(F.count("*")).scalar()
    return rows.select("source", total.alias("trials"), "answered", "hits").withColumn(
        "hit_rate", F.try_divide(F.col("hits").cast("double"), F.col("trials").cast("double")))


def backtest_till_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hit rates of four recommenders at the till, learned from all but the last
    four weeks and replayed on the baskets of those weeks."""
    sales = tables.receipt_facts(spark, sf_dir)
    recent = utc_date("sale_date_date") > F.date_sub(sales.select(F.max(utc_date("sale_date_date"))).scalar(), TEST_DAYS)
    past = written(sales.where(~recent), "past-sales")
    members = basket_members(sales.where(recent))

    scanned = members.select("product_id").distinct()
    best = basket_members(past).groupBy("product_id").count().orderBy(F.desc("count"), "product_id").limit(4).collect()
    popular = F.array(*[F.lit(r.product_id) for r in best]).cast("array<int>")
    rated = ratings(past.withColumn("quantity", F.lit(1.0)))
    # Neither fit has tasks for a whole cluster, so they share it.
    with ThreadPoolExecutor(2) as pool:
        embedded = pool.submit(lambda: written(ML.embedding_table(ML.fit_embeddings(ML.training_sentences(past))), "past-vectors"))
        users, items = ML.factor_tables(ML.fit_als(rated))
        vectors = embedded.result()
    asked = users.join(members.select(F.col("contact_id").alias("id")).distinct(), "id", "left_semi")
    return compare_suggestions(members, {
        "popular": scanned.select("product_id", F.posexplode(popular).alias("rank", "suggested")),
        "copurchase": CP.top_partners(past, 3).select("product_id", "rank", F.col("partner_id").alias("suggested")),
        "customer": R.recommend(asked, items, 4, digits=None).select(F.col("user_id").cast("int").alias("contact_id"), "rank", F.col("item_id").alias("suggested")),
        "product": SIM.similar_products(scanned, vectors, 3, digits=None)
            .select(F.col("query_id").alias("product_id"), "rank", F.col("product_id").alias("suggested")),
    })
