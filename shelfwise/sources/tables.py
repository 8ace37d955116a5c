"""Readers for the chain's tables, one Parquet dataset per table.

Each reader selects and types its columns explicitly, so Catalyst prunes the
scan to what a query uses and pushes filters down to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_SALES_COLUMNS = [
    "sale_date_date",
    "contact_id",
    "shop_id",
    "product_id",
    "name",
    "product_sub_category_id",
    "product_category_id",
    "brand_id",
    "quantity",
]

# Receipt lines as the till export gives them: every column is text.
RAW_SALES_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_SALES_COLUMNS])

SALES_COLUMNS = [
    "sale_date_date",
    "contact_id",
    "shop_id",
    "product_id",
    "product_sub_category_id",
    "product_category_id",
    "brand_id",
    "quantity",
]

SALES_SCHEMA = T.StructType(
    [
        T.StructField("sale_date_date", T.TimestampType()),
        T.StructField("contact_id", T.IntegerType()),
        T.StructField("shop_id", T.IntegerType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("product_sub_category_id", T.IntegerType()),
        T.StructField("product_category_id", T.IntegerType()),
        T.StructField("brand_id", T.IntegerType()),
        T.StructField("quantity", T.DoubleType()),
    ]
)

CHECKOUT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("shop_id", T.IntegerType()),
        T.StructField("contact_id", T.IntegerType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("quantity", T.DoubleType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Any table of the dataset folder, as stored."""
    return spark.read.parquet(table_path(folder, name))


def receipt_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed receipt lines, including the leftover row index ``__index_level_0__``."""
    return read_table(spark, folder, "receipt_facts")


def pos_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt lines as exported text, read with the declared all-text schema."""
    return spark.read.schema(RAW_SALES_SCHEMA).parquet(table_path(folder, "pos_lines"))


def product_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Raw product dictionary: ``__index_level_0__`` (the product id) and ``name``."""
    return read_table(spark, folder, "product_dictionary")


def catalog_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_updates")


def word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_vectors")


def kmeans_centers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "kmeans_centers")


def user_factors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_factors")


def item_factors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "item_factors")


def checkout_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "checkout_events")


def product_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """``word_vectors`` keyed by integer ``product_id``; words that are not
    32-bit decimal integers are left out. Vectors are widened to double."""
    from shelfwise.functions.columns import strict_int

    wv = word_vectors(spark, folder)
    pid = F.when(F.col("word").rlike(r"^-?[0-9]+$"), strict_int("word"))
    return wv.select(
        pid.alias("product_id"),
        F.col("vector").cast("array<double>").alias("vector"),
    ).where(F.col("product_id").isNotNull())
