"""Properties that hold for any input: splits are disjoint and exhaustive,
lists keep every line, and results do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfwise.operators.baskets import build_baskets, user_histories
from shelfwise.operators.splits import customer_sides, with_customer_side, with_row_side
from shelfwise.sources import tables


def test_row_split_is_exhaustive_and_disjoint(spark, odd):
    facts = tables.receipt_facts(spark, odd)
    sided = with_row_side(facts)
    counts = {r.side: r["count"] for r in sided.groupBy("side").count().collect()}
    assert set(counts) <= {"train", "test"}
    assert sum(counts.values()) == facts.count()
    assert sided.select("__index_level_0__", "side").distinct().groupBy("__index_level_0__").count().where(
        F.col("count") > 1
    ).count() == 0


def test_customer_split_keeps_customers_whole(spark, odd):
    facts = tables.receipt_facts(spark, odd)
    per_customer = with_customer_side(facts).groupBy("contact_id").agg(F.count_distinct("side").alias("sides"))
    assert per_customer.where(F.col("sides") != 1).count() == 0
    assert customer_sides(facts).count() == facts.select("contact_id").distinct().count()


def test_lists_keep_every_line(spark, odd):
    facts = tables.receipt_facts(spark, odd)
    n = facts.count()
    assert build_baskets(facts).agg(F.sum(F.size("actual_products"))).first()[0] == n
    assert user_histories(facts).agg(F.sum(F.size("actual"))).first()[0] == n


def test_lists_ignore_partitioning(spark, odd):
    facts = tables.receipt_facts(spark, odd)
    a = sorted(tuple(r) for r in build_baskets(facts).collect())
    b = sorted(tuple(r) for r in build_baskets(facts.repartition(13, "product_id")).collect())
    assert a == b


def test_command_line_lists_every_job():
    from shelfwise.__main__ import discover_jobs

    jobs = discover_jobs()
    for name in ("ingest_raw_sales", "recommend_top3_named", "serve_checkout_stream", "similar_products_approx"):
        assert name in jobs
    assert all(not n.startswith("_") for n in jobs)
