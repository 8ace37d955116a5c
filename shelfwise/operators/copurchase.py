"""Co-purchase counts: how many baskets hold both products of a pair.

Each basket is one sorted array of its products, and its pairs are counted with
NumPy where the array lies: only the distinct pairs of a task and their counts
reach the shuffle that sums them. A basket with one product has no pairs and is
left out. A basket of more than ``chunk`` products (the shared loyalty card on a
busy day) is cut into chunks, and every two chunks make a row of their own, so
that the work of one basket spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import utc_date
from shelfwise.workspace import ship_package

# Shift that maps 32-bit ids to non-negative values when packing a pair into 64 bits.
_OFFSET = 1 << 31

# Pairs generated at once inside a task.
_PAIR_CHUNK = 1 << 22


def basket_sets(sales: DataFrame) -> DataFrame:
    """Distinct (day, shop_id, contact_id, product_id): baskets as product sets."""
    return sales.select(
        F.unix_date(utc_date("sale_date_date")).alias("day"), "shop_id", "contact_id", "product_id"
    ).distinct()


def _pair_codes(left: pa.ListArray, right: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct pairs a < b of each row's left and right products, packed into 64
    bits, with their counts, for a bounded number of pairs at a time."""
    a, b = (x.flatten().to_numpy().astype(np.int64) for x in (left, right))
    rows, sizes = left.value_lengths().to_numpy(), right.value_lengths().to_numpy().astype(np.int64)
    partners, starts = np.repeat(sizes, rows), np.repeat(np.cumsum(sizes) - sizes, rows)
    ends = np.cumsum(partners)
    low = 0
    while low < len(a):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + _PAIR_CHUNK, side="right")))
        n = partners[low:high]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        one, two = np.repeat(a[low:high], n), b[np.repeat(starts[low:high], n) + within]
        kept = one < two
        yield np.unique((one[kept] + _OFFSET).astype(np.uint64) << np.uint64(32) | (two[kept] + _OFFSET).astype(np.uint64), return_counts=True)
        low = high


def basket_chunks(members: DataFrame, chunk: int) -> DataFrame:
    """(left, right): every two chunks of each basket's sorted products, a chunk
    with itself included. A basket of up to ``chunk`` products is one row."""
    baskets = members.groupBy("day", "shop_id", "contact_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    starts = F.sequence(F.lit(1), F.size("items"), F.lit(chunk))
    first = baskets.where(F.size("items") > 1).select("items", F.explode(starts).alias("i"))
    both = first.select("items", "i", F.explode(F.sequence(F.col("i"), F.size("items"), F.lit(chunk))).alias("j"))
    return both.select(F.slice("items", F.col("i"), F.lit(chunk)).alias("left"), F.slice("items", F.col("j"), F.lit(chunk)).alias("right"))


def pair_counts(members: DataFrame, *, chunk: int = 256) -> DataFrame:
    """``(product_a, product_b, together)`` for every pair a < b sharing at
    least one basket, from basket members ``(day, shop_id, contact_id,
    product_id)``; repeated members count once."""
    ship_package(members.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, counts in _pair_codes(*batch.columns):
                a = (codes >> np.uint64(32)).astype(np.int64) - _OFFSET
                b = (codes & np.uint64(0xFFFFFFFF)).astype(np.int64) - _OFFSET
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(counts.astype(np.int64))],
                    names=["product_a", "product_b", "together"],
                )

    partial = basket_chunks(members, chunk).mapInArrow(count, "product_a int, product_b int, together long")
    return partial.groupBy("product_a", "product_b").agg(F.sum("together").alias("together"))


def pair_lift(sales: DataFrame, min_together: int = 2) -> DataFrame:
    """Pairs bought together in at least ``min_together`` baskets, with each
    product's basket support and lift = together * N / (support_a * support_b)."""
    members = basket_sets(sales)
    pairs = pair_counts(members).where(F.col("together") >= min_together)
    support = members.groupBy("product_id").agg(F.count("*").alias("support"))
    n_baskets = members.select("day", "shop_id", "contact_id").distinct().agg(F.count("*")).scalar()
    sa = support.select(F.col("product_id").alias("product_a"), F.col("support").alias("support_a"))
    sb = support.select(F.col("product_id").alias("product_b"), F.col("support").alias("support_b"))
    out = pairs.join(sa, "product_a").join(sb, "product_b")
    lift = F.col("together").cast("double") * n_baskets.cast("double") / (
        F.col("support_a").cast("double") * F.col("support_b").cast("double")
    )
    return out.select("product_a", "product_b", "together", "support_a", "support_b", lift.alias("lift"))


def top_partners(sales: DataFrame, k: int = 3) -> DataFrame:
    """Each product's k most frequent basket partners, ties by smaller id."""
    pairs = pair_counts(basket_sets(sales))
    both = pairs.select(
        F.col("product_a").alias("product_id"), F.col("product_b").alias("partner_id"), "together"
    ).unionByName(
        pairs.select(F.col("product_b").alias("product_id"), F.col("product_a").alias("partner_id"), "together")
    )
    w = Window.partitionBy("product_id").orderBy(F.desc("together"), F.asc("partner_id"))
    return (
        both.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("product_id", "rank", "partner_id", "together")
    )
