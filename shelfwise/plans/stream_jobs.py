"""Streaming jobs, run over the dataset's feed tables.

Each job starts its stream with an available-now trigger, so it processes
every file present and stops; the returned DataFrame is the sink table as it
stands afterwards. Run again, a job resumes from its checkpoint and only
processes files it has not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import catalog as C
from shelfwise.operators import recommend as R
from shelfwise.operators import similarity as SIM
from shelfwise.operators.baskets import BASKET_KEY
from shelfwise.plans.catalog_jobs import INGEST_RAW_SALES_SQL
from shelfwise.plans.similarity_jobs import CHECKOUT_LISTS_SQL, SERVE_CHECKOUT_BATCH_SQL, checkout_answers
from shelfwise.sources import tables
from shelfwise.sources.tables import SALES_SCHEMA, table_path
from shelfwise.streaming import checkout as CK
from shelfwise.streaming.common import read_batches, run_batches
from shelfwise.streaming.ingest import ingest_stream, ingested_sales
from shelfwise.workspace import computed_once, job_dir, ship_package


def stream_ingest_raw_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Receipt text files ingested as a stream into the cleaned sales table."""
    out = job_dir(spark, sf_dir, "stream_ingest_raw_sales")
    ingest_stream(spark, table_path(sf_dir, "pos_lines"), out)
    sales = ingested_sales(spark, out)
    return sales if sales is not None else spark.createDataFrame([], SALES_SCHEMA)


STREAM_INGEST_RAW_SALES_SQL = INGEST_RAW_SALES_SQL


def _checkout_source(sf_dir: str) -> str:
    return table_path(sf_dir, "checkout_events")


def stream_dedupe_checkout_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The scan feed without resent copies, earliest copy of each event."""
    out = job_dir(spark, sf_dir, "stream_dedupe_checkout_events")
    CK.run_feed(spark, _checkout_source(sf_dir), out)
    return CK.feed_events(spark, out)


# The earliest copy of every event, all columns taken from that copy.
FIRST_COPIES_SQL = """
SELECT event_id, event_time, arrival_time, shop_id, contact_id, product_id, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_time) AS copy FROM checkout_events)
WHERE copy = 1
"""

STREAM_DEDUPE_CHECKOUT_EVENTS_SQL = FIRST_COPIES_SQL


def stream_basket_assembly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Baskets assembled from the scan feed, kept up to date as scans arrive."""
    out = job_dir(spark, sf_dir, "stream_basket_assembly")
    CK.run_feed(spark, _checkout_source(sf_dir), out)
    CK.run_purchases(spark, out, BASKET_KEY)
    baskets = CK.current_baskets(spark, out)
    if baskets is None:
        return spark.createDataFrame(
            [], "order_id STRING, products ARRAY<INT>, scans BIGINT, first_scan TIMESTAMP, last_scan TIMESTAMP"
        )
    return baskets


STREAM_BASKET_ASSEMBLY_SQL = f"""
SELECT strftime(timezone('UTC', event_time)::DATE, '%Y-%m-%d') || '_' || shop_id || '_' || contact_id AS order_id,
       list(product_id ORDER BY product_id) AS products, count(*)::BIGINT AS scans,
       min(event_time) AS first_scan, max(event_time) AS last_scan
FROM ({FIRST_COPIES_SQL}) WHERE contact_id IS NOT NULL GROUP BY 1
"""


def stream_customer_histories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each carded customer's purchase history, upserted from the scan feed."""
    out = job_dir(spark, sf_dir, "stream_customer_histories")
    CK.run_feed(spark, _checkout_source(sf_dir), out)
    CK.run_purchases(spark, out, CK.HISTORY_KEY)
    hist = CK.current_histories(spark, out)
    if hist is None:
        return spark.createDataFrame(
            [], "contact_id INT, products ARRAY<INT>, events BIGINT, last_event_time TIMESTAMP"
        )
    return hist


STREAM_CUSTOMER_HISTORIES_SQL = f"""
SELECT contact_id, list(product_id ORDER BY product_id) AS products, count(*)::BIGINT AS events,
       max(event_time) AS last_event_time
FROM ({FIRST_COPIES_SQL}) WHERE contact_id IS NOT NULL GROUP BY contact_id
"""


def serve_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    users: DataFrame,
    items: DataFrame,
    vectors: DataFrame,
    catalog: DataFrame,
    k: int = 3,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Answer the scans landing at ``source`` and append the answers, once
    each, to ``<out_dir>/answers``; returns all answers so far."""
    ship_package(spark)
    # The nearest products of every product are computed once for a vector
    # table; each micro-batch only looks up the products it scanned.
    neighbours = computed_once(f"{out_dir}/product_neighbours/k={k}", [vectors], lambda: SIM.all_similar_products(vectors, k))

    def answer(scans: DataFrame, batch_id: int) -> None:
        answers = checkout_answers(scans, users, items, vectors, catalog, k, neighbours=neighbours)
        answers.write.mode("overwrite").parquet(f"{out_dir}/answers/batch_id={batch_id}")

    CK.run_feed(spark, source, out_dir, max_files_per_trigger=max_files_per_trigger)
    run_batches(CK.feed_stream(spark, out_dir), answer, f"{out_dir}/_checkpoint_answers")
    result = read_batches(spark, f"{out_dir}/answers")
    if result is None:
        return spark.createDataFrame(
            [], "event_id BIGINT, source STRING, rank INT, product_id INT, name STRING, score DOUBLE"
        )
    return result.select("event_id", "source", "rank", "product_id", "name", "score")


def serve_checkout_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggestions for till scans answered as they arrive, each answer once."""
    return serve_stream(
        spark,
        _checkout_source(sf_dir),
        job_dir(spark, sf_dir, "serve_checkout_stream"),
        tables.user_factors(spark, sf_dir),
        tables.item_factors(spark, sf_dir),
        tables.product_vectors(spark, sf_dir),
        C.dictionary_as_catalog(tables.product_dictionary(spark, sf_dir)),
    )


SERVE_CHECKOUT_STREAM_SQL = SERVE_CHECKOUT_BATCH_SQL


def watch_suggestions(
    spark: SparkSession,
    source: str,
    out_dir: str,
    users: DataFrame,
    items: DataFrame,
    vectors: DataFrame,
    k: int = 3,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """How often customers go on to scan one of the ``k`` products that the till
    just suggested, per day and kind of suggestion.

    Follows the scans landing at ``source``; started again, it goes on where it
    stopped. The figures are also stored as a table, ``<out_dir>/figures``.
    """
    ship_package(spark)

    def lists(ranked: DataFrame, key: str, name: str, item: str) -> DataFrame:
        return ranked.groupBy(F.col(key).cast("int").alias(name)).agg(F.collect_list(item).alias("products"))

    for_customer = computed_once(
        f"{out_dir}/for_customer/k={k}", [users, items], lambda: lists(R.recommend(users, items, k), "user_id", "contact_id", "item_id"))
    for_product = computed_once(
        f"{out_dir}/for_product/k={k}", [vectors], lambda: lists(SIM.all_similar_products(vectors, k), "query_id", "product_id", "product_id"))
    CK.run_feed(spark, source, out_dir, max_files_per_trigger=max_files_per_trigger)
    CK.run_quality(spark, out_dir, for_customer, for_product)
    CK.current_quality(spark, out_dir).write.mode("overwrite").parquet(f"{out_dir}/figures")
    return spark.read.parquet(f"{out_dir}/figures")


def stream_suggestion_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether till suggestions are taken up in the same visit, from the scan feed."""
    return watch_suggestions(
        spark,
        _checkout_source(sf_dir),
        job_dir(spark, sf_dir, "stream_suggestion_quality"),
        tables.user_factors(spark, sf_dir),
        tables.item_factors(spark, sf_dir),
        tables.product_vectors(spark, sf_dir),
    )


STREAM_SUGGESTION_QUALITY_SQL = f"""
WITH req AS (SELECT *, timezone('UTC', event_time)::DATE AS scan_date FROM ({FIRST_COPIES_SQL}) WHERE contact_id IS NOT NULL),
{CHECKOUT_LISTS_SQL},
offered AS (
  SELECT req.event_id, 'customer' AS source, cust.item_id AS offered_id FROM req JOIN cust ON cust.user_id = req.contact_id
  UNION ALL SELECT req.event_id, 'product', prod.product_id FROM req JOIN prod ON prod.query_id = req.product_id),
judged AS (
  SELECT scan_date, source, event_id, bool_or(EXISTS (
           SELECT 1 FROM req later WHERE later.product_id = offered_id AND later.contact_id = req.contact_id
             AND later.shop_id = req.shop_id AND later.scan_date = req.scan_date AND later.event_time > req.event_time)) AS hit
  FROM offered JOIN req USING (event_id) GROUP BY ALL)
SELECT scan_date, source, count(*)::BIGINT AS lists, count_if(hit)::BIGINT AS hits, count_if(hit) / count(*)::DOUBLE AS hit_rate
FROM judged GROUP BY ALL
"""
