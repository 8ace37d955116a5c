"""The scale paths give the same answers as the simple ones, and the
approximate jobs stay within their stated error."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from shelfwise.operators import copurchase as CP
from shelfwise.operators import recommend as R
from shelfwise.operators import similarity as SIM
from shelfwise.plans import sales_reports, similarity_jobs
from shelfwise.sources import tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_topk_in_chunks_equals_broadcast(spark, sf001):
    users = tables.user_factors(spark, sf001)
    items = tables.item_factors(spark, sf001)
    bought = R.purchased_items(tables.receipt_facts(spark, sf001)).withColumn("id", F.col("id").cast("bigint"))
    simple = R.recommend(users, items, 5, exclude=bought)
    q = users.join(bought.select("id", F.col("items").alias("_excl")), "id", "left")
    from shelfwise.operators.topk import top_k

    blocked = top_k(q, items, 5, exclude="_excl", broadcast_limit_bytes=10_000)
    blocked = blocked.select(
        F.col("query_id").alias("user_id"), "rank", F.col("cand_id").cast("int").alias("item_id"), "score"
    )
    assert _rows(simple) == _rows(blocked)


def test_neighbours_in_chunks_equal_broadcast(spark, sf001):
    vectors = tables.product_vectors(spark, sf001)
    assert _rows(SIM.all_similar_products(vectors, 5)) == _rows(
        SIM.all_similar_products(vectors, 5, broadcast_limit_bytes=80_000)
    )


def test_topk_skips_chunks_of_short_candidates(spark, monkeypatch):
    from shelfwise.operators import topk

    candidates = spark.createDataFrame([(n, [float(1 + n // 10), 1.0]) for n in range(1000)], "id long, features array<double>")
    users = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [0.0, 0.0])], "id long, features array<double>")
    steps = []
    monkeypatch.setattr(topk, "written", lambda df, label, write=topk.written: steps.append(label) or write(df, label))
    asked = users.where("id < 3")
    found = topk.top_k(asked, candidates, 3, broadcast_limit_bytes=1600)
    assert _rows(found) == _rows(topk.top_k(asked, candidates, 3))
    assert steps.count("lists") <= 3  # of more than ten chunks
    assert _rows(topk.top_k(users, candidates, 3, broadcast_limit_bytes=1600)) == _rows(topk.top_k(users, candidates, 3))


def test_queries_leave_out_candidates_that_are_too_short():
    from shelfwise.operators import topk

    rng = np.random.default_rng(1)
    vectors = rng.random((5000, 4)) * np.where(np.arange(5000) < 100, 10.0, 0.1)[:, None]
    candidates = topk._Candidates(np.arange(5000), vectors, False)
    asked = rng.random((50, 4)) + 0.1
    candidates.mat[1000:] = np.nan  # no product of these may be needed
    row, rank, ids, scores = topk._score_rows(np.arange(50), asked, None, None, candidates, 5, None, False, False)
    want = np.argsort(-(asked @ vectors.T), axis=1)[:, :5]
    assert (ids.reshape(50, 5) == want).all()


def test_copurchase_chunks_match_brute_force(spark, sf001):
    facts = tables.receipt_facts(spark, sf001)
    members = CP.basket_sets(facts)
    baskets = defaultdict(set)
    for r in members.collect():
        baskets[(r.day, r.shop_id, r.contact_id)].add(r.product_id)
    want = Counter()
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            want[(a, b)] += 1
    # Small chunks cut many baskets.
    got = {(r.product_a, r.product_b): r.together for r in CP.pair_counts(members, chunk=3).collect()}
    assert got == dict(want)


def test_copurchase_hot_basket(spark):
    # Made-up lines: one huge basket of the shared card plus a small one.
    rows = [("2018-12-07 00:00:00", 1, 500000, p) for p in range(1, 301)]
    rows += [("2018-12-07 00:00:00", 1, 500000, p) for p in range(1, 50)]
    rows += [("2018-12-08 00:00:00", 2, 7, 1), ("2018-12-08 00:00:00", 2, 7, 2)]
    sales = spark.createDataFrame(rows, "sale_date_date STRING, shop_id INT, contact_id INT, product_id INT").withColumn(
        "sale_date_date", F.to_timestamp("sale_date_date")
    )
    got = {(r.product_a, r.product_b): r.together for r in CP.pair_counts(CP.basket_sets(sales), chunk=16).collect()}
    assert len(got) == 300 * 299 // 2
    assert got[(1, 2)] == 2 and got[(3, 4)] == 1


def test_copurchase_copies_only_large_baskets(spark, sf001):
    members = CP.basket_sets(tables.receipt_facts(spark, sf001))
    sizes = [r["count"] for r in members.groupBy("day", "shop_id", "contact_id").count().collect()]
    chunks = lambda n: -(-n // 8)
    want = sum(chunks(n) * (chunks(n) + 1) // 2 for n in sizes if n > 1)
    assert CP.basket_chunks(members, 8).count() == want
    assert CP.basket_chunks(members, max(sizes)).count() == sum(n > 1 for n in sizes)


def test_approx_neighbours_recall(spark, sf001):
    approx = similarity_jobs.similar_products_approx(spark, sf001).collect()
    exact = similarity_jobs.similar_products_all(spark, sf001).collect()
    want, got = defaultdict(set), defaultdict(set)
    for r in exact:
        want[r.query_id].add(r.product_id)
    for r in approx:
        got[r.query_id].add(r.product_id)
        assert r.rank <= 5
    recall = sum(len(want[q] & got[q]) / len(want[q]) for q in want) / len(want)
    full = sum(1 for q in want if len(got[q]) >= min(5, len(want[q]))) / len(want)
    assert recall >= 0.9 and full >= 0.95


def test_approx_distinct_within_bound(spark, sf001, odd):
    for folder in (sf001, odd):
        exact = {r.column_name: r.distinct for r in sales_reports.distinct_counts(spark, folder).collect()}
        approx = {r.column_name: r.estimate for r in sales_reports.approx_distinct_counts(spark, folder).collect()}
        assert exact.keys() == approx.keys()
        for c, n in exact.items():
            assert abs(approx[c] - n) <= 0.05 * n + 1, c


def test_no_candidates_give_no_rows(spark, sf001):
    users = tables.user_factors(spark, sf001)
    none = tables.item_factors(spark, sf001).where(F.lit(False))
    assert R.recommend(users, none, 3).count() == 0


def test_scores_closer_than_single_precision_are_told_apart():
    from shelfwise.operators import topk

    rng = np.random.default_rng(4)
    base = rng.standard_normal((6, 20))
    near = np.repeat(base, 100, axis=0) * (1 + rng.permutation(600)[:, None] * 1e-12)
    for size in (1.0, 1e-20, 1e30):  # the last two lie outside of single precision
        ids = rng.permutation(600)
        row, rank, _, score = topk._score_rows(np.arange(6), base * size, None, None, topk._Candidates(ids, near * size, False), 5, None, False, False)
        scores = np.einsum("qd,cd->qc", base * size, near * size)
        assert row.tolist() == np.repeat(np.arange(6), 5).tolist() and rank.tolist() == [1, 2, 3, 4, 5] * 6
        np.testing.assert_allclose(score.reshape(6, 5), -np.sort(-scores, axis=1)[:, :5], rtol=1e-13)
