"""Jobs that score and evaluate recommendations from exported factor tables.

The factor tables are fixed inputs here, so every result is exact and is
stated in SQL as well (the ``*_SQL`` constants).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import metrics as M
from shelfwise.operators import recommend as R
from shelfwise.operators import splits as S
from shelfwise.sources import tables

_ROW_H = "('0x' || substr(md5('3|' || __index_level_0__::VARCHAR), 1, 8))::BIGINT / 4294967296.0"
_CUSTOMER_H = "('0x' || substr(md5('5|' || contact_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0"
_DOT = (
    "list_dot_product(list_transform(u.features, lambda x: x::DOUBLE), "
    "list_transform(i.features, lambda x: x::DOUBLE))"
)


def _topn_sql(n: int, users: str = "user_factors") -> str:
    """SQL of the top-n items per user by rounded dot product, ties by smaller id."""
    return f"""
SELECT user_id, rank, item_id, score FROM (
  SELECT u.id AS user_id, i.id AS item_id, round({_DOT}, 6) AS score,
         CAST(row_number() OVER (PARTITION BY u.id ORDER BY round({_DOT}, 6) DESC, i.id) AS INTEGER) AS rank
  FROM {users} u, item_factors i)
WHERE rank <= {n}
"""



def _ideal_dcg_sql(n: str, k: int = 5) -> str:
    """SQL CASE for sum(1 / log2(i + 1), i <= min(k, n))."""
    whens = " ".join(
        f"WHEN {j} THEN " + " + ".join(f"1 / log2({i} + 1)" for i in range(1, j + 1)) for j in range(1, k + 1)
    )
    return f"(CASE least({k}, {n}) {whens} END)"


_TEST_SQL = f"SELECT * FROM receipt_facts WHERE {_ROW_H} >= 0.9"


def _test_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return S.test_rows(tables.receipt_facts(spark, sf_dir))


# --- scoring ---------------------------------------------------------------


def score_customer_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Held-out purchase lines scored with the exported factors."""
    scored = R.score_pairs(
        _test_lines(spark, sf_dir), tables.user_factors(spark, sf_dir), tables.item_factors(spark, sf_dir)
    )
    return scored.select(
        "__index_level_0__",
        F.col("contact_id").cast("bigint").alias("user_id"),
        F.col("product_id").alias("item_id"),
        "prediction",
    )


SCORE_CUSTOMER_ITEMS_SQL = f"""
SELECT t.__index_level_0__, u.id AS user_id, i.id AS item_id, {_DOT} AS prediction
FROM ({_TEST_SQL}) t JOIN user_factors u ON u.id = t.contact_id JOIN item_factors i ON i.id = t.product_id
"""


def holdout_rmse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """RMSE of the factors on held-out lines with a quantity, every label 1."""
    lines = _test_lines(spark, sf_dir).where(F.col("quantity").isNotNull())
    scored = R.score_pairs(lines, tables.user_factors(spark, sf_dir), tables.item_factors(spark, sf_dir))
    return M.rmse(scored.withColumn("label", F.lit(1.0)))


HOLDOUT_RMSE_SQL = f"""
SELECT count(*)::BIGINT AS rows, sqrt(avg((1.0 - {_DOT}) * (1.0 - {_DOT}))) AS rmse
FROM ({_TEST_SQL}) t JOIN user_factors u ON u.id = t.contact_id JOIN item_factors i ON i.id = t.product_id
WHERE t.quantity IS NOT NULL
"""


# --- recommendation lists --------------------------------------------------


def top5_all_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best-scoring products for every customer with factors."""
    return R.recommend(tables.user_factors(spark, sf_dir), tables.item_factors(spark, sf_dir), 5)


TOP5_ALL_CUSTOMERS_SQL = _topn_sql(5)


def recommend_for_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Three products for each customer seen at the tills; only requested
    customers are scored."""
    requested = (
        tables.checkout_events(spark, sf_dir)
        .select(F.col("contact_id").cast("bigint").alias("id"))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    users = tables.user_factors(spark, sf_dir).join(requested, "id", "left_semi")
    return R.recommend(users, tables.item_factors(spark, sf_dir), 3)


RECOMMEND_FOR_CUSTOMERS_SQL = _topn_sql(
    3, "(SELECT * FROM user_factors WHERE id IN (SELECT contact_id FROM checkout_events))"
)


def exclude_purchased_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Three products per customer that the customer has never bought."""
    bought = R.purchased_items(tables.receipt_facts(spark, sf_dir)).withColumn("id", F.col("id").cast("bigint"))
    return R.recommend(
        tables.user_factors(spark, sf_dir), tables.item_factors(spark, sf_dir), 3, exclude=bought
    )


EXCLUDE_PURCHASED_RECOMMENDATIONS_SQL = f"""
SELECT user_id, rank, item_id, score FROM (
  SELECT u.id AS user_id, i.id AS item_id, round({_DOT}, 6) AS score,
         CAST(row_number() OVER (PARTITION BY u.id ORDER BY round({_DOT}, 6) DESC, i.id) AS INTEGER) AS rank
  FROM user_factors u, item_factors i
  WHERE NOT EXISTS (SELECT 1 FROM receipt_facts r WHERE r.contact_id = u.id AND r.product_id = i.id))
WHERE rank <= 3
"""


# --- evaluation against held-out lines ----------------------------------------


def _evaluation_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(user_id, recs, truth) for factor users with at least one held-out line."""
    test = _test_lines(spark, sf_dir)
    truth = (
        test.select(F.col("contact_id").cast("bigint").alias("user_id"), "product_id")
        .distinct()
        .groupBy("user_id")
        .agg(F.collect_list("product_id").alias("truth"))
    )
    users = tables.user_factors(spark, sf_dir).join(
        truth.select(F.col("user_id").alias("id")), "id", "left_semi"
    )
    recs = R.ranked_lists(R.recommend(users, tables.item_factors(spark, sf_dir), 5))
    return recs.join(truth, "user_id")


_EVAL_SQL = f"""
WITH t AS ({_TEST_SQL}),
truth AS (SELECT contact_id AS user_id, list(DISTINCT product_id) AS a FROM t GROUP BY contact_id),
top AS ({_topn_sql(5, "(SELECT * FROM user_factors WHERE id IN (SELECT contact_id FROM t))")}),
hits AS (SELECT top.user_id, top.rank, CASE WHEN list_contains(truth.a, top.item_id) THEN 1 ELSE 0 END AS hit,
                len(truth.a) AS na
         FROM top JOIN truth ON truth.user_id = top.user_id),
cum AS (SELECT *, sum(hit) OVER (PARTITION BY user_id ORDER BY rank) AS upto FROM hits),
per_user AS (
  SELECT user_id, sum(hit) / 5.0 AS precision,
         sum(hit / log2(rank + 1)) / {_ideal_dcg_sql("max(na)")} AS ndcg,
         sum(hit * upto / rank) / max(na) AS ap
  FROM cum GROUP BY user_id)
"""


def precision_at_5(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean precision at 5 of the factor recommendations on held-out lines."""
    m = M.ranking_metrics(_evaluation_lists(spark, sf_dir))
    return m.select("users", F.col("precision_at_5").alias("value"))


PRECISION_AT_5_SQL = _EVAL_SQL + "SELECT count(*)::BIGINT AS users, avg(precision) AS value FROM per_user"


def ndcg_at_5(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean NDCG at 5 of the factor recommendations on held-out lines."""
    m = M.ranking_metrics(_evaluation_lists(spark, sf_dir))
    return m.select("users", F.col("ndcg_at_5").alias("value"))


NDCG_AT_5_SQL = _EVAL_SQL + "SELECT count(*)::BIGINT AS users, avg(ndcg) AS value FROM per_user"


def mean_average_precision(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean average precision of the factor top-5 lists on held-out lines."""
    m = M.ranking_metrics(_evaluation_lists(spark, sf_dir))
    return m.select("users", F.col("map").alias("value"))


MEAN_AVERAGE_PRECISION_SQL = _EVAL_SQL + "SELECT count(*)::BIGINT AS users, avg(ap) AS value FROM per_user"


def evaluation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """RMSE and ranking quality of the exported factors in one report."""
    rmse_value = holdout_rmse(spark, sf_dir).select("rmse").scalar()
    rank = tables.user_factors(spark, sf_dir).select(F.max(F.size("features"))).scalar()
    per_metric = M.ranking_metrics(_evaluation_lists(spark, sf_dir)).withColumn("rmse", rmse_value)
    rows = per_metric.selectExpr(
        "stack(4, 'rmse', rmse, 'precision_at_5', precision_at_5, 'ndcg_at_5', ndcg_at_5, 'map', map)"
        " as (metric, value)"
    )
    return rows.select("metric", F.round("value", 5).alias("value"), rank.cast("int").alias("rank"))


EVALUATION_REPORT_SQL = (
    _EVAL_SQL
    + f""", err AS (
  SELECT sqrt(avg((1.0 - {_DOT}) * (1.0 - {_DOT}))) AS rmse
  FROM t JOIN user_factors u ON u.id = t.contact_id JOIN item_factors i ON i.id = t.product_id
  WHERE t.quantity IS NOT NULL),
agg AS (SELECT avg(precision) AS p, avg(ndcg) AS n, avg(ap) AS m FROM per_user),
rk AS (SELECT max(len(features))::INTEGER AS rank FROM user_factors)
SELECT metric, round(value, 5) AS value, (SELECT rank FROM rk) AS rank FROM (
  SELECT 'rmse' AS metric, (SELECT rmse FROM err) AS value
  UNION ALL SELECT 'precision_at_5', p FROM agg
  UNION ALL SELECT 'ndcg_at_5', n FROM agg
  UNION ALL SELECT 'map', m FROM agg)
"""
)


def actual_vs_recommended(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each customer's held-out purchases next to their top-5 list."""
    test = _test_lines(spark, sf_dir).select(F.col("contact_id").cast("bigint").alias("contact_id"), "product_id")
    from shelfwise.operators.baskets import sorted_multiset

    actual = sorted_multiset(test, ["contact_id"], "product_id", "actual").withColumnRenamed("contact_id", "user_id")
    users = tables.user_factors(spark, sf_dir).join(actual.select(F.col("user_id").alias("id")), "id", "left_semi")
    recs = R.ranked_lists(R.recommend(users, tables.item_factors(spark, sf_dir), 5))
    return actual.join(recs, "user_id").select("user_id", "actual", "recs")


ACTUAL_VS_RECOMMENDED_SQL = f"""
WITH t AS ({_TEST_SQL}),
a AS (SELECT contact_id AS user_id, list(product_id ORDER BY product_id) AS actual FROM t GROUP BY contact_id),
top AS ({_topn_sql(5, "(SELECT * FROM user_factors WHERE id IN (SELECT contact_id FROM t))")})
SELECT a.user_id, a.actual, list(top.item_id ORDER BY top.rank) AS recs
FROM a JOIN top ON top.user_id = a.user_id GROUP BY a.user_id, a.actual
"""


# --- popularity baseline -----------------------------------------------------


def popularity_baseline_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Precision, NDCG and MAP at 5 of "the five most bought products" for
    every held-out customer: the floor a learned model has to beat."""
    facts = tables.receipt_facts(spark, sf_dir)
    train = S.customers_on_side(facts, "train")
    test = S.customers_on_side(facts, "test")
    top5 = train.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").limit(5)
    ranked = top5.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(-F.col("count"), F.col("product_id")))), lambda x: x["product_id"]
        ).alias("recs")
    )
    popular = ranked.scalar()
    truth = (
        test.select("contact_id", "product_id")
        .distinct()
        .groupBy("contact_id")
        .agg(F.collect_list("product_id").alias("truth"))
        .withColumn("recs", popular)
    )
    m = M.ranking_metrics(truth)
    return m.selectExpr(
        "stack(3, 'precision_at_5', precision_at_5, 'ndcg_at_5', ndcg_at_5, 'map', map) as (metric, value)"
    )


POPULARITY_BASELINE_METRICS_SQL = f"""
WITH f AS (SELECT *, {_CUSTOMER_H} AS h FROM receipt_facts),
pop AS (SELECT product_id, CAST(row_number() OVER (ORDER BY count(*) DESC, product_id) AS INTEGER) AS rank
        FROM f WHERE h < 0.9 GROUP BY product_id),
top AS (SELECT * FROM pop WHERE rank <= 5),
truth AS (SELECT contact_id, list(DISTINCT product_id) AS a FROM f WHERE h >= 0.9 GROUP BY contact_id),
hits AS (SELECT truth.contact_id, top.rank, CASE WHEN list_contains(truth.a, top.product_id) THEN 1 ELSE 0 END AS hit,
                len(truth.a) AS na FROM truth, top),
cum AS (SELECT *, sum(hit) OVER (PARTITION BY contact_id ORDER BY rank) AS upto FROM hits),
per_user AS (
  SELECT contact_id, sum(hit) / 5.0 AS precision,
         sum(hit / log2(rank + 1)) / {_ideal_dcg_sql("max(na)")} AS ndcg,
         sum(hit * upto / rank) / max(na) AS ap
  FROM cum GROUP BY contact_id)
SELECT 'precision_at_5' AS metric, avg(precision) AS value FROM per_user
UNION ALL SELECT 'ndcg_at_5', avg(ndcg) FROM per_user
UNION ALL SELECT 'map', avg(ap) FROM per_user
"""
