"""Two dataset folders of one name stay apart, and scores round as Spark rounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.functions.columns import parse_decimal_comma, strict_int
from shelfwise.operators.topk import round_half_up
from shelfwise.plans import catalog_jobs
from shelfwise.workspace import job_dir


def _dataset(spark, folder, products, updates):
    spark.createDataFrame(products, "__index_level_0__ long, name string").write.parquet(f"{folder}/product_dictionary.parquet")
    rows = spark.createDataFrame(updates, "product_id int, name string").withColumn("loaded_at", F.lit("2019-01-02").cast("timestamp"))
    rows.write.mode("overwrite").parquet(f"{folder}/catalog_updates.parquet")


def test_folders_of_one_name_do_not_mix(spark, tmp_path):
    one, two = str(tmp_path / "a" / "chain"), str(tmp_path / "b" / "chain")
    _dataset(spark, one, [(1, "x")], [(7, "new"), (8, "newer")])
    _dataset(spark, two, [(2, "y")], [(9, "other")])
    assert job_dir(spark, one, "j") != job_dir(spark, two, "j")
    ids = lambda folder: sorted(r.product_id for r in catalog_jobs.upsert_catalog_batch(spark, folder).collect())
    assert ids(one) == [1, 7, 8]
    assert ids(two) == [2, 9]
    rows = spark.createDataFrame([(7, "new")], "product_id int, name string").withColumn("loaded_at", F.lit("2019-01-03").cast("timestamp"))
    rows.write.mode("overwrite").parquet(f"{one}/catalog_updates.parquet")
    assert ids(one) == [1, 7]


def test_halves_round_up_as_in_spark(spark):
    values = np.array([0.0078125, -0.0078125, 0.0000005, 1.0000005, 0.1234564999, 2.5, 0.0])
    table = spark.createDataFrame([(float(v),) for v in values], "v double")
    assert round_half_up(values, 6).tolist() == [r[0] for r in table.select(F.round("v", 6)).collect()]


@pytest.mark.parametrize("text, whole, amount", [("1\n", None, None), ("12", 12, 12.0), (" 1,5 ", None, 1.5), ("1e3", None, None)])
def test_numbers_with_line_breaks_are_rejected(spark, text, whole, amount):
    row = spark.createDataFrame([(text,)], "t string").select(strict_int("t"), parse_decimal_comma("t")).first()
    assert tuple(row) == (whole, amount)
