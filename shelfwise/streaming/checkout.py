"""Streaming jobs over the till-scan feed, on Spark's own streaming state.

Scans arrive as files, in arrival order; about one in a hundred is sent again
later with the same ``event_id``, and some arrive days late. A first stream,
the feed, keeps the earliest copy of every event and appends it to a table. The
other streams read that table: one counts purchases for baskets and customer
histories, one watches whether customers take up what the till suggests.

What a stream has to remember lies in Spark's state store, and its progress in
its checkpoint. Tables written by a file sink list their finished files, so the
next stream sees each row once, also after a restart. Each batch writes only
the rows that it changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfwise.functions.columns import utc_date
from shelfwise.operators.baskets import BASKET_KEY, order_id
from shelfwise.sources.tables import CHECKOUT_SCHEMA
from shelfwise.streaming.common import append_rows, newest_rows, read_stream, run_batches

EVENT_COLUMNS = CHECKOUT_SCHEMA.names

# The ids seen so far are remembered in ranges of this length.
_ID_RANGE = 1_000


def first_copies(events: DataFrame) -> DataFrame:
    """The earliest copy of every event of a stream, once.

    Copies with one ``event_id`` may differ; all columns come from the one with
    the earliest ``arrival_time`` of the first batch that holds any.
    """
    fields = ", ".join(f"{f.name} {'long' if f.name.endswith('_time') else f.dataType.simpleString()}" for f in CHECKOUT_SCHEMA)

    def unseen(_, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = list(state.get[0]) if state.exists else []
        rows = pd.concat(batches).sort_values("arrival_time", kind="stable").drop_duplicates("event_id")
        rows = rows[~rows["event_id"].isin(seen)]
        if len(rows):
            state.update((seen + rows["event_id"].tolist(),))
        yield rows[EVENT_COLUMNS]

    plain = events.withColumns({c: F.unix_micros(c) for c in ("event_time", "arrival_time")}).select(*EVENT_COLUMNS)
    kept = plain.withColumn("ids", F.floor(F.col("event_id") / _ID_RANGE)).groupBy("ids").applyInPandasWithState(
        unseen, fields, "seen array<long>", "append", GroupStateTimeout.NoTimeout)
    return kept.withColumns({c: F.timestamp_micros(c) for c in ("event_time", "arrival_time")})


def run_feed(spark: SparkSession, source: str, out_dir: str, *, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Append the first copy of every scan landing at ``source`` to ``<out_dir>/events``."""
    stream = read_stream(spark, source, CHECKOUT_SCHEMA, "parquet", max_files_per_trigger)
    return append_rows(first_copies(stream), f"{out_dir}/events", f"{out_dir}/_checkpoint_events", available_now=available_now)


def feed_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The deduplicated scans written so far."""
    return spark.read.schema(CHECKOUT_SCHEMA).parquet(f"{out_dir}/events")


def feed_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """The deduplicated scans as a stream, for the streams that build on them."""
    return read_stream(spark, f"{out_dir}/events", CHECKOUT_SCHEMA)


# --- purchases: baskets and histories ---------------------------------------------

HISTORY_KEY = ["contact_id"]


def run_purchases(spark: SparkSession, out_dir: str, keys: list[str], *, available_now: bool = True):
    """Count the scans of carded customers per key and product.

    Spark keeps the counts; each batch writes those it changed to
    ``<out_dir>/purchases``. The shared card's long list thus costs a batch no
    more than its new scans.
    """
    carded = feed_stream(spark, out_dir).where(F.col("contact_id").isNotNull()).withColumn("day", utc_date("event_time"))
    counts = carded.groupBy(*keys, "product_id").agg(
        F.count("*").alias("scans"), F.min("event_time").alias("first_scan"), F.max("event_time").alias("last_scan"))

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out_dir}/purchases/batch_id={batch_id}")

    return run_batches(counts, write, f"{out_dir}/_checkpoint_purchases", available_now=available_now, output_mode="update")


def _purchase_lists(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame | None:
    """One row per key: its products (repeats kept, sorted), scans, first and last scan."""
    counts = newest_rows(spark, f"{out_dir}/purchases", [*keys, "product_id"])
    if counts is None:
        return None
    lists = counts.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("product_id", "scans"))).alias("counts"),
        F.sum("scans").alias("scans"), F.min("first_scan").alias("first_scan"), F.max("last_scan").alias("last_scan"))
    products = F.flatten(F.transform("counts", lambda c: F.array_repeat(c.product_id, c.scans.cast("int"))))
    return lists.withColumn("products", products)


def current_baskets(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """All baskets as they stand, from counts kept by ``BASKET_KEY``."""
    lists = _purchase_lists(spark, out_dir, BASKET_KEY)
    return lists and lists.select(order_id().alias("order_id"), "products", "scans", "first_scan", "last_scan")


def current_histories(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """All customers' histories as they stand, from counts kept by ``HISTORY_KEY``."""
    lists = _purchase_lists(spark, out_dir, HISTORY_KEY)
    return lists and lists.select("contact_id", "products", F.col("scans").alias("events"), F.col("last_scan").alias("last_event_time"))


# --- quality of suggestions ---------------------------------------------------------

def run_quality(spark: SparkSession, out_dir: str, for_customer: DataFrame, for_product: DataFrame, *, available_now: bool = True):
    """Watch whether customers take up suggestions.

    ``for_customer`` (contact_id, products) and ``for_product`` (product_id,
    products) hold the suggested products, as fixed tables. Every scan of a
    carded customer that has a list is joined with the scans of a listed product
    by the same customer on the same day in the same shop that happened later,
    whichever arrives first. ``<out_dir>/quality`` gets one row per list, and
    another one when it is taken up for the first time.
    """

    def scans() -> DataFrame:
        return feed_stream(spark, out_dir).where(F.col("contact_id").isNotNull()).withColumn("day", utc_date("event_time"))

    def offers() -> DataFrame:
        listed = scans().join(for_customer.withColumnRenamed("products", "customer"), "contact_id", "left") \
            .join(for_product.withColumnRenamed("products", "product"), "product_id", "left")
        sources = F.explode(F.create_map(F.lit("customer"), "customer", F.lit("product"), "product")).alias("source", "products")
        return listed.select("event_id", "event_time", *BASKET_KEY, sources).where(F.size("products") > 0)

    later = scans().select(*[F.col(c).alias(f"later_{c}") for c in ("event_time", "product_id", *BASKET_KEY)])
    same_visit = reduce(Column.__and__, [F.col(c) == F.col(f"later_{c}") for c in BASKET_KEY])
    taken = offers().withColumn("offered", F.explode("products")).join(
        later, same_visit & (F.col("offered") == F.col("later_product_id")) & (F.col("later_event_time") > F.col("event_time")))
    changes = offers().select("day", "source", F.lit(False).alias("taken")).union(
        taken.dropDuplicates(["event_id", "source"]).select("day", "source", F.lit(True)))
    return append_rows(changes, f"{out_dir}/quality", f"{out_dir}/_checkpoint_quality", available_now=available_now)


def current_quality(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lists, hits and hit rate per day and source."""
    changes = spark.read.schema("day date, source string, taken boolean").parquet(f"{out_dir}/quality")
    totals = changes.groupBy(F.col("day").alias("scan_date"), "source").agg(F.count_if(~F.col("taken")).alias("lists"), F.count_if("taken").alias("hits"))
    return totals.withColumn("hit_rate", F.col("hits") / F.col("lists"))
