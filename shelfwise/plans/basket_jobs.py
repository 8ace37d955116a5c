"""Bought-together statistics over baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import copurchase as CP
from shelfwise.sources import tables

_MEMBERS_SQL = """
SELECT DISTINCT timezone('UTC', sale_date_date)::DATE AS day, shop_id, contact_id, product_id FROM receipt_facts
"""
_PAIRS_SQL = f"""
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::BIGINT AS together
FROM ({_MEMBERS_SQL}) a JOIN ({_MEMBERS_SQL}) b
  ON a.day = b.day AND a.shop_id = b.shop_id AND a.contact_id = b.contact_id AND a.product_id < b.product_id
GROUP BY ALL
"""


def copurchase_pair_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Product pairs sharing at least two baskets, with support and lift."""
    return CP.pair_lift(tables.receipt_facts(spark, sf_dir), min_together=2)


COPURCHASE_PAIR_COUNTS_SQL = f"""
WITH m AS ({_MEMBERS_SQL}), p AS ({_PAIRS_SQL}),
s AS (SELECT product_id, count(*)::BIGINT AS support FROM m GROUP BY product_id),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT day, shop_id, contact_id FROM m))
SELECT p.product_a, p.product_b, p.together, sa.support AS support_a, sb.support AS support_b,
       p.together * (SELECT n FROM n)::DOUBLE / (sa.support::DOUBLE * sb.support) AS lift
FROM p JOIN s sa ON sa.product_id = p.product_a JOIN s sb ON sb.product_id = p.product_b
WHERE p.together >= 2
"""


def copurchase_top_partners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each product's three most frequent basket partners."""
    return CP.top_partners(tables.receipt_facts(spark, sf_dir), 3)


COPURCHASE_TOP_PARTNERS_SQL = f"""
WITH p AS ({_PAIRS_SQL}),
both_ AS (SELECT product_a AS product_id, product_b AS partner_id, together FROM p
          UNION ALL SELECT product_b, product_a, together FROM p)
SELECT product_id, rank, partner_id, together FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY together DESC, partner_id) AS INTEGER) AS rank
  FROM both_)
WHERE rank <= 3
"""
