"""Jobs over the typed sales table: profiling, splits, baskets and histories.

Each job takes the Spark session and the folder holding the chain's tables and
returns a DataFrame. The ``*_SQL`` constants state the same result in plain
SQL over tables registered under their own names; the test suite runs them in
DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import baskets as B
from shelfwise.operators import catalog as C
from shelfwise.operators import interactions as I
from shelfwise.operators import profile as P
from shelfwise.operators import splits as S
from shelfwise.sources import tables

# SQL fragments: hash fraction of the customer split and the UTC ISO week.
_CUSTOMER_H = "('0x' || substr(md5('5|' || contact_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0"
_ROW_H = "('0x' || substr(md5('3|' || __index_level_0__::VARCHAR), 1, 8))::BIGINT / 4294967296.0"
_UTC_DAY = "timezone('UTC', sale_date_date)::DATE"
_WEEK = f"CAST(weekofyear({_UTC_DAY}) AS INTEGER)"

SALES_COLUMN_ORDER = [
    "sale_date_date",
    "contact_id",
    "shop_id",
    "product_id",
    "product_sub_category_id",
    "product_category_id",
    "brand_id",
    "quantity",
    "__index_level_0__",
]


def _facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.receipt_facts(spark, sf_dir)


# --- splits -----------------------------------------------------------------


def split_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows and customers on each side of the 90/10 customer split."""
    sided = S.with_customer_side(_facts(spark, sf_dir))
    is_train = F.col("side") == "train"
    agg = sided.agg(
        F.count_if(is_train).alias("train_rows"),
        F.count_distinct(F.when(is_train, F.col("contact_id"))).alias("train_customers"),
        F.count_if(~is_train).alias("test_rows"),
        F.count_distinct(F.when(~is_train, F.col("contact_id"))).alias("test_customers"),
    )
    return agg.selectExpr(
        "stack(2, 'train', train_rows, train_customers, 'test', test_rows, test_customers)"
        " as (side, rows, customers)"
    )


SPLIT_SIZES_SQL = f"""
WITH s AS (SELECT contact_id, CASE WHEN {_CUSTOMER_H} < 0.9 THEN 'train' ELSE 'test' END AS side
           FROM receipt_facts),
     sides(side) AS (VALUES ('train'), ('test'))
SELECT sides.side, CAST(count(s.side) AS BIGINT) AS rows,
       CAST(count(DISTINCT s.contact_id) AS BIGINT) AS customers
FROM sides LEFT JOIN s ON s.side = sides.side GROUP BY sides.side
"""


def customer_holdout_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Side of every distinct customer in the customer split."""
    return S.customer_sides(_facts(spark, sf_dir))


CUSTOMER_HOLDOUT_SPLIT_SQL = f"""
SELECT contact_id, CASE WHEN {_CUSTOMER_H} < 0.9 THEN 'train' ELSE 'test' END AS side
FROM (SELECT DISTINCT contact_id FROM receipt_facts)
"""


def holdout_rows_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Side of every sales line in the row split."""
    return S.with_row_side(_facts(spark, sf_dir)).select("__index_level_0__", "side")


HOLDOUT_ROWS_SPLIT_SQL = f"""
SELECT __index_level_0__, CASE WHEN {_ROW_H} >= 0.9 THEN 'test' ELSE 'train' END AS side
FROM receipt_facts
"""


def recent_weeks_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recent/before side of every line by ISO week number (year ignored)."""
    return S.with_recent_weeks_side(_facts(spark, sf_dir)).select(
        "__index_level_0__", "week_of_year", "side"
    )


RECENT_WEEKS_SPLIT_SQL = f"""
WITH w AS (SELECT __index_level_0__, {_WEEK} AS week_of_year FROM receipt_facts)
SELECT __index_level_0__, week_of_year,
       CASE WHEN week_of_year >= (SELECT max(week_of_year) FROM w) - 15 THEN 'recent' ELSE 'before' END AS side
FROM w
"""


def calendar_recent_weeks_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recent/before side of every line by calendar date: the last 15 * 7 days."""
    return S.with_calendar_side(_facts(spark, sf_dir)).select("__index_level_0__", "side")


CALENDAR_RECENT_WEEKS_SPLIT_SQL = f"""
WITH d AS (SELECT __index_level_0__, {_UTC_DAY} AS day FROM receipt_facts)
SELECT __index_level_0__,
       CASE WHEN day > (SELECT max(day) FROM d) - INTERVAL 105 DAY THEN 'recent' ELSE 'before' END AS side
FROM d
"""


# --- interactions -----------------------------------------------------------


def build_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales lines as (user, item, binary rating, ISO week)."""
    return I.build_interactions(_facts(spark, sf_dir))


BUILD_INTERACTIONS_SQL = f"""
SELECT __index_level_0__, sale_date_date, contact_id AS user_id, product_id AS item_id,
       CASE WHEN quantity IS NOT NULL THEN 1.0 END::DOUBLE AS quantity, {_WEEK} AS week_of_year
FROM receipt_facts
"""


def interaction_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size and sparsity of the recent-weeks customer-product matrix."""
    return I.interaction_stats(S.recent_weeks(_facts(spark, sf_dir)))


INTERACTION_STATS_SQL = f"""
WITH w AS (SELECT contact_id, product_id, {_WEEK} AS wk FROM receipt_facts),
     r AS (SELECT * FROM w WHERE wk >= (SELECT max(wk) FROM w) - 15),
     a AS (SELECT count(*)::BIGINT AS rows, count(DISTINCT contact_id)::BIGINT AS users,
                  count(DISTINCT product_id)::BIGINT AS items,
                  count(DISTINCT (contact_id, product_id))::BIGINT AS pairs FROM r)
SELECT rows, users, items, pairs,
       CASE WHEN users * items > 0 THEN 100.0 * (1 - rows::DOUBLE / (users::DOUBLE * items)) END AS sparsity,
       CASE WHEN users * items > 0 THEN 100.0 * (1 - pairs::DOUBLE / (users::DOUBLE * items)) END AS pair_sparsity
FROM a
"""


def user_histories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every customer's purchased products, repeats kept, sorted."""
    return B.user_histories(_facts(spark, sf_dir))


USER_HISTORIES_SQL = """
SELECT contact_id AS user_id, list(product_id ORDER BY product_id) AS actual
FROM receipt_facts GROUP BY contact_id
"""


def build_baskets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Baskets of one customer at one shop on one day."""
    return B.build_baskets(_facts(spark, sf_dir))


BUILD_BASKETS_SQL = f"""
SELECT strftime({_UTC_DAY}, '%Y-%m-%d') || '_' || shop_id::VARCHAR || '_' || contact_id::VARCHAR AS order_id,
       list(product_id::VARCHAR ORDER BY product_id) AS actual_products
FROM receipt_facts GROUP BY 1
"""


def distinct_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every distinct customer of the sales table."""
    return _facts(spark, sf_dir).select("contact_id").distinct()


DISTINCT_CUSTOMERS_SQL = "SELECT DISTINCT contact_id FROM receipt_facts"


# --- profiling --------------------------------------------------------------


def _typed_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _facts(spark, sf_dir).select(*SALES_COLUMN_ORDER)


def null_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """NULLs per column of the sales table."""
    return P.null_counts(_typed_sales(spark, sf_dir))


def _per_column_sql(expr: str, alias: str, cols: list[str]) -> str:
    parts = [f"SELECT '{c}' AS column_name, {expr.format(c=c)} AS {alias} FROM receipt_facts" for c in cols]
    return "\nUNION ALL\n".join(parts)


NULL_COUNTS_SQL = _per_column_sql("count_if(\"{c}\" IS NULL)::BIGINT", "nulls", SALES_COLUMN_ORDER)

_NUMERIC = [c for c in SALES_COLUMN_ORDER if c != "sale_date_date"]


def sentinel_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """-1 markers per numeric column, only columns that have some."""
    return P.sentinel_counts(_typed_sales(spark, sf_dir))


SENTINEL_COUNTS_SQL = (
    "SELECT * FROM ("
    + _per_column_sql("count_if(\"{c}\" = -1)::BIGINT", "sentinels", _NUMERIC)
    + ") WHERE sentinels > 0"
)


def describe_quantity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """count, mean, sample standard deviation, min and max of quantity."""
    return P.describe(_facts(spark, sf_dir), "quantity")


DESCRIBE_QUANTITY_SQL = """
SELECT count(quantity)::BIGINT AS count, avg(quantity) AS mean, stddev_samp(quantity) AS stddev,
       min(quantity) AS min, max(quantity) AS max
FROM receipt_facts
"""


def distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact distinct values per column."""
    return P.distinct_counts(_typed_sales(spark, sf_dir))


DISTINCT_COUNTS_SQL = _per_column_sql("count(DISTINCT \"{c}\")::BIGINT", "\"distinct\"", SALES_COLUMN_ORDER)


def approx_distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct values per column from mergeable sketches, in one pass."""
    return P.approx_distinct_counts(_typed_sales(spark, sf_dir))


def profile_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row count, NULLs, sentinels, distinct values and a quantity summary."""
    return P.profile(_typed_sales(spark, sf_dir))


PROFILE_SALES_SQL = (
    "SELECT 'rows' AS statistic, '*' AS column_name, count(*)::DOUBLE AS value FROM receipt_facts\nUNION ALL\n"
    + "\nUNION ALL\n".join(
        f"SELECT 'nulls', '{c}', count_if(\"{c}\" IS NULL)::DOUBLE FROM receipt_facts" for c in SALES_COLUMN_ORDER
    )
    + "\nUNION ALL\n"
    + "\nUNION ALL\n".join(
        f"SELECT 'distinct', '{c}', count(DISTINCT \"{c}\")::DOUBLE FROM receipt_facts" for c in SALES_COLUMN_ORDER
    )
    + "\nUNION ALL\n"
    + "SELECT * FROM ("
    + "\nUNION ALL\n".join(
        f"SELECT 'sentinels', '{c}', count_if(\"{c}\" = -1)::DOUBLE AS v FROM receipt_facts" for c in _NUMERIC
    )
    + ") WHERE v > 0\nUNION ALL\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{s}', 'quantity', {f}(quantity)::DOUBLE FROM receipt_facts"
        for s, f in [("count", "count"), ("mean", "avg"), ("stddev", "stddev_samp"), ("min", "min"), ("max", "max")]
    )
)


def earliest_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 20 sales lines by date, then row index."""
    top = P.earliest(_facts(spark, sf_dir), 20)
    return top.select("position", *SALES_COLUMN_ORDER)


EARLIEST_SALES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sale_date_date, __index_level_0__) AS INTEGER) AS position,
       sale_date_date, contact_id, shop_id, product_id, product_sub_category_id, product_category_id,
       brand_id, quantity, __index_level_0__
FROM receipt_facts ORDER BY sale_date_date, __index_level_0__ LIMIT 20
"""


def uncatalogued_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sold products missing from the dictionary, with lines and first/last sale."""
    ids = tables.product_dictionary(spark, sf_dir).select(F.col("__index_level_0__").alias("product_id"))
    return C.uncatalogued(_facts(spark, sf_dir), ids)


UNCATALOGUED_PRODUCTS_SQL = """
SELECT product_id, count(*)::BIGINT AS lines, min(sale_date_date) AS first_sale, max(sale_date_date) AS last_sale
FROM receipt_facts
WHERE product_id NOT IN (SELECT __index_level_0__ FROM product_dictionary WHERE __index_level_0__ IS NOT NULL)
GROUP BY product_id
"""
