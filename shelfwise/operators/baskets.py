"""Baskets and purchase histories.

A basket is one customer's purchases at one shop on one (UTC) day. The shared
loyalty card used when a customer shows none gives a few very large groups,
so lists are built from per-(group, item) counts: the shuffle carries at most
one row per distinct item of a group, and the long list is only expanded at
the very end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import receipt_id, utc_date


def sorted_multiset(df: DataFrame, group_cols: list[str | Column], item: str | Column, out: str) -> DataFrame:
    """One row per group with every item of the group, repeats kept, sorted
    ascending. Built from (group, item, count) so a hot group is never a
    long list in the shuffle."""
    item_col = F.col(item) if isinstance(item, str) else item
    groups = [F.col(g) if isinstance(g, str) else g for g in group_cols]
    names = [g if isinstance(g, str) else None for g in group_cols]
    counted = df.groupBy(*groups, item_col.alias("_item")).agg(F.count("*").alias("_n"))
    keys = [n if n else counted.columns[i] for i, n in enumerate(names)]
    nested = counted.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("_item", "_n"))).alias("_counts")
    )
    expanded = F.flatten(F.transform("_counts", lambda x: F.array_repeat(x["_item"], x["_n"].cast("int"))))
    return nested.select(*keys, expanded.alias(out))


BASKET_KEY = ["day", "shop_id", "contact_id"]


def with_basket_key(sales: DataFrame, ts: str = "sale_date_date") -> DataFrame:
    """Adds ``day`` (UTC date): with shop_id and contact_id it is the basket
    key. Grouping on these compact columns keeps shuffles small; the text id
    is only formatted after aggregation."""
    return sales.withColumn("day", utc_date(ts))


def order_id(day: str = "day") -> Column:
    """The basket id ``yyyy-MM-dd_<shop>_<contact>`` from the basket key."""
    return F.concat_ws(
        "_", F.date_format(day, "yyyy-MM-dd"), F.col("shop_id").cast("string"), F.col("contact_id").cast("string")
    )


def to_basket_lines(sales: DataFrame, ts: str = "sale_date_date") -> DataFrame:
    """Sales lines reduced to what baskets need: the UTC day as a date, shop,
    customer, and the product id as a text token (quantity is not used)."""
    return sales.select(
        utc_date(ts).alias("day"),
        "shop_id",
        "contact_id",
        F.col("product_id"),
        F.col("product_id").cast("string").alias("token"),
    )



def build_baskets(sales: DataFrame) -> DataFrame:
    """(order_id, actual_products): product ids as text, repeats kept, in
    ascending numeric order; quantity is ignored and one-item baskets kept."""
    keyed = with_basket_key(sales)
    baskets = sorted_multiset(keyed, BASKET_KEY, "product_id", "ids")
    return baskets.select(order_id().alias("order_id"), F.transform("ids", lambda x: x.cast("string")).alias("actual_products"))


def user_histories(sales: DataFrame, user: str = "contact_id", item: str = "product_id") -> DataFrame:
    """(user_id, actual): every purchased item of a customer, repeats kept, sorted."""
    hist = sorted_multiset(sales, [user], item, "actual")
    return hist.select(F.col(user).alias("user_id"), "actual")


def basket_members(sales: DataFrame) -> DataFrame:
    """Distinct (day, shop_id, contact_id, product_id): baskets as sets."""
    return with_basket_key(sales).select(*BASKET_KEY, "product_id").distinct()
