"""Jobs that train the recommenders and answer the tills from the stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import catalog as C
from shelfwise.operators import models as ML
from shelfwise.operators.interactions import ratings
from shelfwise.plans.similarity_jobs import checkout_answers
from shelfwise.sources import tables
from shelfwise.workspace import job_dir


def train_and_serve_checkout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggestions for every till scan from factors and product vectors that are
    trained on the whole sales history, stored, and read back for serving."""
    out = job_dir(spark, sf_dir, "trained_checkout")
    sales = tables.receipt_facts(spark, sf_dir)
    users, items = ML.factor_tables(ML.fit_als(ratings(sales)))
    ML.save_factor_model(users, items, f"{out}/factors", ML.ALS_RANK)
    vectors = ML.embedding_table(ML.fit_embeddings(ML.training_sentences(sales)))
    vectors.write.mode("overwrite").parquet(f"{out}/vectors")

    users, items, _ = ML.load_factor_model(spark, f"{out}/factors")
    answers = checkout_answers(
        tables.checkout_events(spark, sf_dir),
        users,
        items,
        spark.read.parquet(f"{out}/vectors"),
        C.dictionary_as_catalog(tables.product_dictionary(spark, sf_dir)),
        digits=None,
    )
    answers.write.mode("overwrite").parquet(f"{out}/answers")
    return spark.read.parquet(f"{out}/answers")
