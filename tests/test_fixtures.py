"""Small hand-made inputs for the cases the shared tables do not pin down:
decimal commas, sentinels, missing values, year boundaries, name codes,
catalog gaps and the metric definitions. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.columns import clean_name, hash_fraction, iso_week
from shelfwise.operators import catalog as C
from shelfwise.operators import clustering as K
from shelfwise.operators import similarity as SIM
from shelfwise.operators.baskets import build_baskets
from shelfwise.operators.cleaning import clean_sales
from shelfwise.operators.profile import describe
from shelfwise.operators.splits import with_recent_weeks_side
from shelfwise.sources import keyed_store
from shelfwise.sources.tables import RAW_SALES_SCHEMA
from shelfwise.workspace import shared_root

RAW = [
    ("2018-12-07", "1", "10", "100", "A", "906", "205", "-1", "1,0"),
    ("2018-12-07", "1", "10", "101", "B", "404", "93", "7", "0,5"),
    ("2018-12-07", "1", "10", "100", "A", "906", "205", "-1", "2,0"),
    ("2018-12-07", "1", "11", "102", "C", "404", "93", "-1", "1,0"),
    ("2018-08-20", "2", "10", "101", "B", "404", "93", "7", "3,0"),
    ("2018-08-19", "2", "10", "102", "C", "404", "93", "-1", "1,0"),
    ("2018-12-31", "3", "10", "100", "A", "906", "205", "-1", "-2,0"),
    ("2018-12-07", "4", "10", "101", "B", "404", "93", "7", None),
    ("2018-12-07", "3", "10", "100", "A", "906", "205", "-1", "-1,0"),
    ("2018-12-07", "3", "10", "-1", "X", "906", "205", "-1", "1,0"),
    ("2018-12-07", "3", "10", "101", "B", "-1", "93", "7", "1,0"),
    ("2018-12-07", "3", "10", "101", "B", "404", "-1", "7", "1,0"),
]

# Made-up lines that must not parse: other date formats, NULL ids, ids like 123.0,
# ids beyond 32 bits and an impossible day.
UNPARSEABLE = [
    ("07.12.2018", "1", "10", "100", "A", "906", "205", "-1", "1"),
    (None, "1", "10", "100", "A", "906", "205", "-1", "1"),
    ("2018-12-07", None, "10", "100", "A", "906", "205", "-1", "1"),
    ("2018-12-07", "1.0", "10", "100", "A", "906", "205", "-1", "1"),
    ("2018-12-07", "1", "10", "3000000000", "A", "906", "205", "-1", "1"),
    ("2018-02-30", "1", "10", "100", "A", "906", "205", "-1", "1"),
    ("2018-12-07", "1", "10", "100", "A", "906", "205", "-1", "abc"),
]


@pytest.fixture(scope="module")
def clean(spark):
    raw = spark.createDataFrame(RAW + UNPARSEABLE, RAW_SALES_SCHEMA)
    good, bad = clean_sales(raw)
    return good.cache(), bad.cache()


def test_cleaning_keeps_first_eight_rows(clean):
    good, bad = clean
    rows = good.collect()
    assert len(rows) == 8
    assert sum(1 for r in rows if r.brand_id == -1) == 5
    assert sorted((r.quantity is None, r.quantity) for r in rows if r.contact_id == 3) == [(False, -2.0)]
    assert any(r.quantity is None for r in rows)
    reasons = {r.reason: r["count"] for r in bad.groupBy("reason").count().collect()}
    assert reasons == {"unparseable": len(UNPARSEABLE), "unknown_value": 4}
    assert good.count() + bad.count() == len(RAW) + len(UNPARSEABLE)


def test_spaces_around_ids_are_ignored(spark):
    raw = spark.createDataFrame([("2018-12-07", " 7 ", "10", "100", "A", "906", "205", "-1", " 0,25 ")], RAW_SALES_SCHEMA)
    good, bad = clean_sales(raw)
    row = good.first()
    assert (row.contact_id, row.quantity) == (7, 0.25)
    assert row.sale_date_date.replace(tzinfo=None) == dt.datetime(2018, 12, 7)
    assert bad.count() == 0


def test_quantity_summary(clean):
    row = describe(clean[0]).first()
    assert row["count"] == 7
    assert math.isclose(row["mean"], 0.928571, abs_tol=1e-6)
    assert math.isclose(row["stddev"], 1.539171, abs_tol=1e-6)
    assert (row["min"], row["max"]) == (-2.0, 3.0)


def test_week_numbers_and_recent_split(clean):
    sided = with_recent_weeks_side(clean[0]).orderBy("sale_date_date").collect()
    weeks = sorted(r.week_of_year for r in sided)
    assert weeks == [1, 33, 34, 49, 49, 49, 49, 49]
    recent = [r for r in sided if r.side == "recent"]
    assert len(recent) == 6
    # 2018-12-31 is ISO week 1 and so falls before the threshold of 34.
    latest = max(sided, key=lambda r: r.sale_date_date)
    assert latest.side == "before"


def test_iso_week_across_year_end(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2018, 12, 31),), (dt.datetime(2019, 1, 1),), (dt.datetime(2018, 12, 30),)], "ts TIMESTAMP"
    )
    assert [r[0] for r in df.select(iso_week("ts")).collect()] == [1, 1, 52]


def test_hash_fraction_matches_md5(spark):
    import hashlib

    df = spark.createDataFrame([(1,), (500000,), (-5,)], "c INT")
    got = [r[0] for r in df.select(hash_fraction("c", 5)).collect()]
    want = [int(hashlib.md5(f"5|{v}".encode()).hexdigest()[:8], 16) / 2**32 for v in (1, 500000, -5)]
    assert got == want


def test_hash_split_ignores_partitioning(spark, sf001):
    from shelfwise.operators.splits import with_customer_side
    from shelfwise.sources.tables import receipt_facts

    facts = receipt_facts(spark, sf001)
    a = with_customer_side(facts).groupBy("side").count().collect()
    b = with_customer_side(facts.repartition(7)).groupBy("side").count().collect()
    assert sorted(a) == sorted(b)


def test_name_cleaning(spark):
    df = spark.createDataFrame(
        [("(501) Чай травяной 50г",), ("(12) a (3) b (x) (4)",), (None,), ("(7) keep",), ("(1)(2) x",), ("((9) ) y",)],
        "name STRING",
    )
    got = [r[0] for r in df.select(clean_name("name")).collect()]
    assert got == ["Чай травяной 50г", "a b (x) (4)", None, "(7) keep", "(1)x", "() y"]


def test_catalog_upsert_replaces_and_adds(spark):
    path = f"{shared_root(spark)}/test-catalog-{id(spark)}"
    base = spark.createDataFrame([(100, "(501) Чай"), (101, "(12) a (3) b"), (103, None)], "product_id INT, name STRING")
    keyed_store.upsert(spark, path, base, "product_id")
    batch = spark.createDataFrame([(101, "new"), (104, "added")], "product_id INT, name STRING")
    first = sorted(tuple(r) for r in keyed_store.upsert(spark, path, batch, "product_id").collect())
    again = sorted(tuple(r) for r in keyed_store.upsert(spark, path, batch, "product_id").collect())
    assert first == again == [(100, "(501) Чай"), (101, "new"), (103, None), (104, "added")]
    named = C.lookup_names(spark.createDataFrame([(100,), (102,)], "product_id INT"), base)
    assert sorted(tuple(r) for r in named.collect()) == [(100, "Чай"), (102, None)]
    with pytest.raises(ValueError):
        keyed_store.upsert(spark, path, batch.unionByName(batch), "product_id")


def test_cosine_neighbours_and_silhouette(spark):
    vectors = spark.createDataFrame(
        [(1, [1.0, 0.0], 0), (2, [2.0, 1.0], 0), (3, [0.0, 4.0], 1), (4, [1.0, 5.0], 1), (5, [-6.0, -1.0], 2), (6, [0.0, 0.0], 2)],
        "product_id INT, vector ARRAY<DOUBLE>, cluster_id INT",
    )
    nbrs = SIM.similar_products(spark.createDataFrame([(1,), (6,)], "product_id INT"), vectors, 3).collect()
    assert [(r.product_id, r.similarity) for r in sorted(nbrs, key=lambda r: r.rank)] == [
        (2, 0.894427), (4, 0.196116), (3, 0.0)
    ]
    points = vectors.where(F.col("product_id") != 6)
    sil = K.silhouette(points).first()
    assert (sil.points, sil.clusters) == (5, 3)
    assert math.isclose(sil.silhouette, 0.708571, abs_tol=1e-6)
    with pytest.raises(ValueError):
        K.silhouette(points.where(F.col("cluster_id") == 0)).first()


def test_best_cluster_counts(spark):
    scores = spark.createDataFrame([(5, 0.2), (6, 0.3), (7, 0.3), (8, 0.1)], "n_clusters BIGINT, score DOUBLE")
    assert [r.n_clusters for r in K.best_cluster_counts(scores, 3).collect()] == [6, 7, 5]


def test_csv_export_round_trip(spark, odd):
    import tempfile

    from shelfwise.plans.catalog_jobs import ingest_sales, read_sales_csv
    from shelfwise.sources.tables import pos_lines

    folder = tempfile.mkdtemp(prefix="csv-")
    raw = pos_lines(spark, odd)
    raw.write.mode("overwrite").csv(f"{folder}/export", header=True, emptyValue="")
    from_csv = ingest_sales(read_sales_csv(spark, f"{folder}/export"), f"{folder}/from_csv")
    from_parquet = ingest_sales(raw, f"{folder}/from_parquet")
    assert from_csv.exceptAll(from_parquet).count() == 0
    assert from_parquet.exceptAll(from_csv).count() == 0


def test_keyed_store_reads_newest_snapshot(spark):
    path = f"{shared_root(spark)}/test-store-{id(spark)}-read"
    assert keyed_store.read(spark, path) is None
    first = spark.createDataFrame([(1, "a"), (2, "b")], "product_id INT, name STRING")
    keyed_store.upsert(spark, path, first, "product_id")
    keyed_store.upsert(spark, path, spark.createDataFrame([(2, None)], "product_id INT, name STRING"), "product_id")
    assert sorted(tuple(r) for r in keyed_store.read(spark, path).collect()) == [(1, "a"), (2, None)]
    assert keyed_store.versions(spark, path) == [0, 1]


def test_recent_split_pair_and_basket_lines(clean):
    from shelfwise.operators.baskets import to_basket_lines
    from shelfwise.operators.splits import split_recent_weeks

    before, recent = split_recent_weeks(clean[0])
    assert (before.count(), recent.count()) == (2, 6)
    lines = to_basket_lines(clean[0])
    assert lines.columns == ["day", "shop_id", "contact_id", "product_id", "token"]
    assert sorted({r.token for r in lines.collect()}) == ["100", "101", "102"]
