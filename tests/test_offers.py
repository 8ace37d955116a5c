"""Basket rules, customer segments and model selection, against plain versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from shelfwise.operators.baskets import basket_members
from shelfwise.plans import offer_jobs
from shelfwise.sources import tables
from shelfwise.workspace import job_dir


def _rules(baskets: list[set[int]]) -> dict:
    """Every group by growing frequent ones, and its rules."""
    least = max(2, math.ceil(len(baskets) / 1000))
    frequent, size = {}, 1
    level = {k: n for k, n in Counter((i,) for b in baskets for i in b).items() if n >= least}
    while level:
        frequent |= level
        size += 1
        items = {i for group in level for i in group}
        counts = Counter(group for b in baskets for group in combinations(sorted(b & items), size) if all(sub in level for sub in combinations(group, size - 1)))
        level = {k: n for k, n in counts.items() if n >= least}
    rules = {}
    for group, together in frequent.items():
        for item in group if len(group) > 1 else ():
            others = tuple(i for i in group if i != item)
            confidence = together / frequent[others]
            rules[",".join(map(str, others)), item] = (together, confidence, confidence * len(baskets) / frequent[(item,)])
    return rules


def _close(got: dict, want: dict) -> bool:
    return got.keys() == want.keys() and all(got[k][0] == want[k][0] and got[k][1:] == pytest.approx(want[k][1:]) for k in want)


def test_rules_equal_counted_groups(spark, sf001):
    # Made-up lines: groups of up to four products, repeated lines, one shared basket.
    lists = [[1, 2, 3, 10], [1, 2, 3, 10], [10, 2, 3], [1, 2], [2], [2, 2, 2], [7, 8], [8, 9]]
    rows = [("2018-12-07", 1, n, p) for n, items in enumerate(lists) for p in items]
    sales = spark.createDataFrame(rows, "day string, shop_id int, contact_id int, product_id int").withColumn("sale_date_date", F.to_timestamp("day")).drop("day")
    for table in (sales, tables.receipt_facts(spark, sf001)):
        baskets = defaultdict(set)
        for r in basket_members(table).collect():
            baskets[r.day, r.shop_id, r.contact_id].add(r.product_id)
        got = {(r.if_bought, r.suggested_id): (r.together, r.confidence, r.lift) for r in offer_jobs.basket_rules(table).collect()}
        assert _close(got, _rules(list(baskets.values())))


def test_customers_with_equal_tastes_share_a_segment(spark, tmp_path):
    # Made-up customers: two kinds of shoppers, who buy little or much.
    rows = [(c, 10 * (c % 2) + p, 1.0) for c in range(40) for p in range(4) for _ in range(1 + c % 4 // 2)] + [(99, 1, None)]
    sales = spark.createDataFrame(rows, "contact_id int, product_id int, quantity double")
    full = sales.select(F.current_timestamp().alias("sale_date_date"), "*", *[F.lit(1).alias(c) for c in ("shop_id", "product_sub_category_id", "product_category_id", "brand_id")],
                        F.monotonically_increasing_id().alias("__index_level_0__"))
    full.write.parquet(str(tmp_path / "receipt_facts.parquet"))
    spark.createDataFrame([(p, f"product {p}") for p in range(20)], "`__index_level_0__` long, name string").write.parquet(str(tmp_path / "product_dictionary.parquet"))
    found = {r.contact_id: r.segment for r in offer_jobs.segment_customers(spark, str(tmp_path)).collect()}
    assert found.keys() == set(range(40))
    kinds = [{found[c] for c in range(40) if c % 4 == kind} for kind in range(4)]
    assert all(len(kind) == 1 for kind in kinds) and not (kinds[0] | kinds[2]) & (kinds[1] | kinds[3])
    tastes = spark.read.parquet(f"{job_dir(spark, str(tmp_path), 'customer_segments')}/tastes").collect()
    assert {(r.segment in kinds[1] | kinds[3], r.product_id >= 10) for r in tastes} == {(False, False), (True, True)}


def _plain_ndcg(users, items, truth: dict[int, set[int]]) -> tuple[int, float]:
    factors = {r.id: r.features for r in items.collect()}
    known = {r.id: r.features for r in users.collect() if r.id in truth}
    total = 0.0
    for user, u in known.items():
        scores = {i: round(sum(a * b for a, b in zip(u, v)), 6) for i, v in factors.items()}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:5]
        ideal = sum(1 / math.log2(n + 2) for n in range(min(5, len(truth[user]))))
        total += sum(1 / math.log2(n + 2) for n, i in enumerate(best) if i in truth[user]) / ideal
    return len(known), total / len(truth)
