"""Jobs that fit, store and reload the learned models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import catalog as C
from shelfwise.operators import metrics as M
from shelfwise.operators import models as ML
from shelfwise.operators import recommend as R
from shelfwise.operators import splits as S
from shelfwise.operators.interactions import ratings
from shelfwise.sources import tables
from shelfwise.workspace import job_dir


def _side_rows(users: DataFrame, items: DataFrame, id_type: str) -> DataFrame:
    return users.select(F.lit("user").alias("side"), F.col("id").cast(id_type).alias("id"), "features").unionByName(
        items.select(F.lit("item").alias("side"), F.col("id").cast(id_type).alias("id"), "features")
    )


def fit_als(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer and product factors fitted on every purchase line; the model
    and its factor tables are stored."""
    out = job_dir(spark, sf_dir, "als_all_lines")
    model = ML.fit_als(ratings(tables.receipt_facts(spark, sf_dir)))
    model.write().overwrite().save(f"{out}/model")
    users, items = ML.factor_tables(model)
    ML.save_factor_model(users, items, f"{out}/factors", ML.ALS_RANK)
    users, items, _ = ML.load_factor_model(spark, f"{out}/factors")
    return _side_rows(users, items, "int")


def _recent_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of the recent 16 week numbers with a quantity, with their row index."""
    recent = S.recent_weeks(tables.receipt_facts(spark, sf_dir))
    return recent.where(F.col("quantity").isNotNull())


def train_evaluate_als(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit ALS on the training rows of the recent weeks, store factors and
    top-5 lists, and report RMSE and ranking quality on the held-out rows."""
    out = job_dir(spark, sf_dir, "als_recent_weeks")
    lines = S.with_row_side(_recent_ratings(spark, sf_dir))
    train = lines.where(F.col("side") == "train")
    test = lines.where(F.col("side") == "test")
    model = ML.fit_als(ratings(train))
    users, items = ML.factor_tables(model)
    ML.save_factor_model(users, items, f"{out}/factors", ML.ALS_RANK)
    users, items, _ = ML.load_factor_model(spark, f"{out}/factors")

    top5 = R.recommend(users, items, 5, digits=None)
    top5.write.mode("overwrite").parquet(f"{out}/top5")
    top5 = spark.read.parquet(f"{out}/top5")

    scored = R.score_pairs(test, users, items).withColumn("label", F.lit(1.0))
    rmse_value = M.rmse(scored).select("rmse").scalar()
    truth = (
        test.select(F.col("contact_id").alias("user_id"), "product_id")
        .distinct()
        .groupBy("user_id")
        .agg(F.collect_list("product_id").alias("truth"))
    )
    lists = R.ranked_lists(top5).join(truth, "user_id")
    report = M.ranking_metrics(lists).withColumn("rmse", rmse_value).selectExpr(
        "stack(4, 'rmse', rmse, 'precision_at_5', precision_at_5, 'ndcg_at_5', ndcg_at_5, 'map', map)"
        " as (metric, value)"
    )
    report = report.select(
        "metric",
        F.round("value", 5).alias("value"),
        F.lit(ML.ALS_RANK).cast("int").alias("rank"),
        F.lit(ML.ALS_MAX_ITER).cast("int").alias("max_iter"),
        F.lit(ML.ALS_REG).cast("double").alias("reg_param"),
    )
    report.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def recommend_top3_named(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Three named products for each recent customer, from ALS fitted on the
    recent weeks; bought products are not excluded."""
    out = job_dir(spark, sf_dir, "als_top3_named")
    model = ML.fit_als(ratings(_recent_ratings(spark, sf_dir)))
    users, items = ML.factor_tables(model)
    ML.save_factor_model(users, items, f"{out}/factors", ML.ALS_RANK)
    users, items, _ = ML.load_factor_model(spark, f"{out}/factors")
    top3 = R.recommend(users, items, 3, digits=None)
    catalog = C.dictionary_as_catalog(tables.product_dictionary(spark, sf_dir))
    named = C.lookup_names(top3.withColumnRenamed("item_id", "product_id"), catalog)
    return named.select(
        F.col("user_id").cast("int").alias("user_id"),
        "rank",
        F.col("product_id").alias("item_id"),
        "name",
        "score",
    )


def save_load_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The exported factor tables stored as a factor model and read back."""
    out = job_dir(spark, sf_dir, "stored_factors")
    users = tables.user_factors(spark, sf_dir)
    items = tables.item_factors(spark, sf_dir)
    rank = users.select(F.max(F.size("features"))).first()[0]
    ML.save_factor_model(users, items, out, rank)
    users, items, _ = ML.load_factor_model(spark, out)
    return _side_rows(users, items, "bigint")


SAVE_LOAD_FACTORS_SQL = """
SELECT 'user' AS side, id::BIGINT AS id, features FROM user_factors
UNION ALL SELECT 'item', id::BIGINT, features FROM item_factors
"""


def train_basket_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """100-dimensional product vectors learned from training customers' baskets."""
    out = job_dir(spark, sf_dir, "basket_embeddings")
    train = S.customers_on_side(tables.receipt_facts(spark, sf_dir), "train")
    model = ML.fit_embeddings(ML.training_sentences(train))
    model.write().overwrite().save(f"{out}/model")
    ML.embedding_table(model).write.mode("overwrite").parquet(f"{out}/vectors")
    return spark.read.parquet(f"{out}/vectors")


def export_item_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The exported vocabulary vectors as a product-keyed table of doubles."""
    return tables.product_vectors(spark, sf_dir)


EXPORT_ITEM_VECTORS_SQL = """
SELECT CAST(word AS INTEGER) AS product_id, CAST(vector AS DOUBLE[]) AS vector FROM word_vectors
WHERE regexp_full_match(word, '-?[0-9]+') AND TRY_CAST(word AS INTEGER) IS NOT NULL
"""


def store_and_verify(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it), read it back and fail unless
    the copy and the source hold the same rows, repeats counted."""
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(path)
    copy = spark.read.parquet(path)
    missing = df.exceptAll(copy).limit(1).count()
    extra = copy.exceptAll(df).limit(1).count()
    if missing or extra:
        raise ValueError(f"stored copy at {path} differs from its source")
    return copy


def save_load_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Product vectors stored, read back and checked against the source both ways."""
    return store_and_verify(tables.word_vectors(spark, sf_dir), job_dir(spark, sf_dir, "stored_vectors"))


SAVE_LOAD_VECTORS_SQL = "SELECT word, vector FROM word_vectors"
