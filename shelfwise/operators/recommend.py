"""Recommendations from customer and product factor tables.

Factor tables are ``(id, features array<float>)``. Scores are dot products in
double; ranked lists come from the blocked top-k engine, so the cost grows
with the customers asked for, never with every customer-product pair as rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import dot
from shelfwise.operators.topk import top_k
from shelfwise.workspace import ship_package


def score_pairs(lines: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Lines (contact_id, product_id, ...) whose customer and product both have
    factors, with ``prediction``, the dot product of the two factor vectors.
    Lines with an unknown customer or product are dropped."""
    u = users.select(F.col("id").alias("contact_id"), F.col("features").alias("_uf"))
    i = items.select(F.col("id").alias("product_id"), F.col("features").alias("_if"))
    joined = lines.join(u, "contact_id").join(i, "product_id")
    return joined.withColumn("prediction", dot("_uf", "_if")).drop("_uf", "_if")


def recommend(
    users: DataFrame,
    items: DataFrame,
    k: int,
    *,
    exclude: DataFrame | None = None,
    digits: int | None = 6,
) -> DataFrame:
    """Top k items per user: ``(user_id, rank, item_id, score)``.

    ``exclude`` optionally gives ``(id, items array)``: items a user must not
    be offered (already bought). The exclusion happens inside the scoring, so
    ranks are renumbered and no candidate cap is needed.
    """
    ship_package(users.sparkSession)
    q = users.select("id", "features")
    excl_col = None
    if exclude is not None:
        q = q.join(exclude.select("id", F.col("items").alias("_excl")), "id", "left")
        excl_col = "_excl"
    ranked = top_k(q, items.select("id", "features"), k, exclude=excl_col, digits=digits)
    return ranked.select(
        F.col("query_id").alias("user_id"),
        "rank",
        F.col("cand_id").cast("int").alias("item_id"),
        "score",
    )


def purchased_items(sales: DataFrame, user: str = "contact_id", item: str = "product_id") -> DataFrame:
    """(id, items): the distinct products each customer ever bought. Pairs are
    made distinct before grouping, so the shared card's list is bounded by
    the catalog size, not by its number of lines."""
    pairs = sales.select(F.col(user).alias("id"), F.col(item).alias("item")).distinct()
    return pairs.groupBy("id").agg(F.collect_list("item").alias("items"))


def ranked_lists(recs: DataFrame, user: str = "user_id") -> DataFrame:
    """Long-form recommendations to one row per user with items best first."""
    nested = recs.groupBy(user).agg(F.array_sort(F.collect_list(F.struct("rank", "item_id"))).alias("_r"))
    return nested.select(user, F.transform("_r", lambda x: x["item_id"]).alias("recs"))
