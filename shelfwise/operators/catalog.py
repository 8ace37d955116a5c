"""Product catalog: ids, display names and coverage of sold products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import clean_name

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def dictionary_as_catalog(dictionary: DataFrame) -> DataFrame:
    """(product_id, name) from the dictionary's index column; names unchanged.
    Ids outside 32 bits are left out (see ``dictionary_rejects``)."""
    pid = F.col("__index_level_0__")
    return dictionary.where(pid.between(INT_MIN, INT_MAX)).select(
        pid.cast("int").alias("product_id"), F.col("name")
    )


def dictionary_rejects(dictionary: DataFrame) -> DataFrame:
    """Dictionary rows whose id does not fit a 32-bit product id."""
    pid = F.col("__index_level_0__")
    return dictionary.where(pid.isNull() | ~pid.between(INT_MIN, INT_MAX))


def display_names(catalog: DataFrame) -> DataFrame:
    """(product_id, name) with every '(digits) ' code removed from the name."""
    return catalog.select("product_id", clean_name("name").alias("name"))


def lookup_names(ids: DataFrame, catalog: DataFrame, how: str = "left") -> DataFrame:
    """Display name for each product id of ``ids`` (NULL when unknown).
    Spark broadcasts the catalog when its measured size is under the
    broadcast threshold and falls back to a sort-merge join otherwise."""
    return ids.join(display_names(catalog), "product_id", how)


def latest_updates(updates: DataFrame, key: str = "product_id", order: str = "loaded_at") -> DataFrame:
    """The current row of each key in a batch: the one with the latest ``order``."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc(), F.col("name").asc_nulls_last())
    return updates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", order)



def uncatalogued(sales: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """Sold products missing from the catalog, with lines and first/last sale.
    Lines are aggregated per product before the anti-join, so the join sees
    one row per product rather than every line."""
    per_product = sales.groupBy("product_id").agg(
        F.count("*").alias("lines"),
        F.min("sale_date_date").alias("first_sale"),
        F.max("sale_date_date").alias("last_sale"),
    )
    return per_product.join(catalog_ids.select("product_id"), "product_id", "left_anti")


def complete_names(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """(product_id, name, name_source) for every product of the catalog or of the
    receipt text ``lines`` (product_id, name).

    A missing catalog name is filled with the name printed most often, spaces
    around it removed (ties: the first by code points). ``name_source`` is
    'dictionary' or 'receipts', NULL for a product without any name. Lines whose
    product id is not made of digits, or does not fit 32 bits, are skipped.
    """
    pid = F.trim("product_id")
    printed = lines.select(
        F.when(pid.rlike(r"^[0-9]+\z"), pid.try_cast("int")).alias("product_id"), F.nullif(F.trim("name"), F.lit("")).alias("printed")
    ).where("product_id is not null")
    # Counts per name first, so that a best-seller's lines are not one group.
    counted = printed.groupBy("product_id", "printed").agg((-F.count("*")).alias("order"))
    usual = counted.groupBy("product_id").agg(F.min(F.when(F.col("printed").isNotNull(), F.struct("order", "printed"))).alias("usual"))
    source = F.when(F.col("name").isNotNull(), "dictionary").when(F.col("usual").isNotNull(), "receipts")
    return catalog.join(usual, "product_id", "full").select(
        "product_id", F.coalesce("name", "usual.printed").alias("name"), source.alias("name_source"))
