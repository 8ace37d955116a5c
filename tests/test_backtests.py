"""Jobs that judge recommenders, and the ones that train before they answer."""

from __future__ import annotations

import csv

import numpy as np

from oracle import duckdb_rows
from shelfwise.operators.fold_in import fold_in, solve_non_negative
from shelfwise.operators.recommend import recommend
from shelfwise.plans import backtest_jobs, catalog_jobs, cluster_jobs
from shelfwise.sources.tables import RAW_SALES_COLUMNS

_BASKETS = """
WITH m AS (SELECT DISTINCT timezone('UTC', sale_date_date)::DATE AS day, shop_id, contact_id, product_id FROM receipt_facts),
past AS (SELECT * FROM m WHERE day <= (SELECT max(day) FROM m) - 28),
t AS (SELECT * FROM m WHERE day > (SELECT max(day) FROM m) - 28
      QUALIFY count(*) OVER (PARTITION BY day, shop_id, contact_id) > 1)
"""


def test_solver_meets_the_optimality_conditions():
    rng = np.random.default_rng(1)
    half = rng.normal(size=(50, 6, 6))
    matrix, target = half @ half.transpose(0, 2, 1) + np.eye(6), rng.normal(size=(50, 6))
    x = solve_non_negative(matrix, target)
    slope = np.einsum("nij,nj->ni", matrix, x) - target
    assert (x >= 0).all() and (slope > -1e-6).all() and np.abs(slope * x).max() < 1e-6


def test_fold_in_counts_repeats(spark):
    items = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "id int, features array<float>")
    rows = spark.createDataFrame([(7, 1), (7, 1), (7, 9), (8, 9)], "user_id int, item_id int")
    found = {r.id: r.features for r in fold_in(rows, items, reg=0.5, alpha=1.0).collect()}
    # (1 + 2 * 1 + 2 * 0.5) x = 2 * 2 for the first factor, nothing for the second.
    assert list(found) == [7] and np.allclose(found[7], [1.0, 0.0])


def test_unseen_customers_report(spark, sf001):
    rows = {r.metric: r for r in backtest_jobs.als_holdout_by_customer(spark, sf001).collect()}
    assert set(rows) == {"precision_at_5", "ndcg_at_5", "map"}
    assert all(0 <= r.value <= 1 and r.users > 0 for r in rows.values())


def test_backtest_counts(spark, sf001):
    rows = {r.source: r for r in backtest_jobs.backtest_till_suggestions(spark, sf001).collect()}
    assert set(rows) == {"popular", "copurchase", "customer", "product"}
    popular = duckdb_rows(_BASKETS + """,
        best AS (SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) AS r FROM past GROUP BY product_id),
        s AS (SELECT t.*, b.product_id AS offer FROM t, best b WHERE b.r <= 4 AND b.product_id <> t.product_id
              QUALIFY row_number() OVER (PARTITION BY t.day, t.shop_id, t.contact_id, t.product_id ORDER BY b.r) <= 3)
        SELECT (SELECT count(*) FROM t), count(DISTINCT (s.day, s.shop_id, s.contact_id, s.product_id))
        FROM s JOIN t ON s.day = t.day AND s.shop_id = t.shop_id AND s.contact_id = t.contact_id AND s.offer = t.product_id""", sf001)[1][0]
    assert (rows["popular"].trials, rows["popular"].hits) == popular
    assert all(r.hits <= r.answered <= r.trials and r.hit_rate == r.hits / r.trials for r in rows.values())


def test_clusters_of_trained_products(spark, sf001):
    got = cluster_jobs.cluster_trained_products(spark, sf001).collect()
    often = duckdb_rows("SELECT product_id FROM receipt_facts GROUP BY 1 HAVING count(*) >= 5", sf001)[1]
    assert sorted(r.product_id for r in got) == sorted(p for p, in often)
    assert {r.cluster for r in got} <= set(range(21))


def test_score_of_a_count_does_not_depend_on_others(spark, sf0001):
    one = cluster_jobs.sweep_cluster_counts_subset(spark, sf0001, [7]).collect()
    some = cluster_jobs.sweep_cluster_counts_subset(spark, sf0001, [12, 7, 5, 7]).collect()
    assert [r.n_clusters for r in one] == [7] and one[0].chosen
    assert sorted(r.n_clusters for r in some) == [5, 7, 12] and sum(r.chosen for r in some) == 1
    assert abs(next(r.score for r in some if r.n_clusters == 7) - one[0].score) < 1e-9


def test_csv_columns_are_found_by_name(spark, tmp_path):
    # Made-up receipt lines: odd names must not move other columns.
    names = ['a, "b"', "back\\slash", "two\nlines", "", "\\"]
    for part, order in enumerate((RAW_SALES_COLUMNS[::-1], ["note", *RAW_SALES_COLUMNS[3:], *RAW_SALES_COLUMNS[:3]])):
        with open(tmp_path / f"part {part}.csv", "w", newline="") as out:
            rows = csv.DictWriter(out, order)
            rows.writeheader()
            for i, name in enumerate(names):
                rows.writerow(dict.fromkeys(RAW_SALES_COLUMNS, str(i + 1)) | {"sale_date_date": "2018-07-01", "name": name, "quantity": "0,5"})
    (tmp_path / "empty.csv").touch()
    got = catalog_jobs.read_sales_csv(spark, str(tmp_path)).collect()
    assert sorted((r.product_id, r.name or "") for r in got) == sorted((str(i + 1), n) for i, n in enumerate(names) for _ in range(2))
    assert {r.quantity for r in got} == {"0,5"}


def test_large_csv_files_are_split(spark, tmp_path):
    # Made-up receipt lines, with commas and quotes in names.
    line = ["2018-07-01", "1", "2", "3", 'a, ""b""', "4", "5", "6", "0,5"]
    text = ",".join(f'"{v}"' for v in line) + "\n"
    (tmp_path / "plain.csv").write_text(",".join(RAW_SALES_COLUMNS) + "\n" + text * 3000)
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = catalog_jobs.read_sales_csv(spark, str(tmp_path))
        assert found.rdd.getNumPartitions() > 5
        assert {tuple(r) for r in found.collect()} == {tuple(v.replace('""', '"') for v in line)} and found.count() == 3000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
