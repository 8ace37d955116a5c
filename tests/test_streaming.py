"""Streams give the batch result, and a stop and restart between files
neither loses nor repeats anything."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import assert_same
from shelfwise.operators.baskets import BASKET_KEY
from shelfwise.plans import catalog_jobs, stream_jobs
from shelfwise.sources import tables
from shelfwise.operators.cleaning import clean_sales
from shelfwise.sources.tables import RAW_SALES_SCHEMA
from shelfwise.streaming import checkout as CK
from shelfwise.streaming.ingest import ingest_stream, ingested_sales, quarantined_lines


def _land(df, folder: str, parts: int, order: str) -> list[str]:
    """Split a table into ``parts`` files in arrival order, under ``folder``/staged."""
    ordered = df.withColumn("_n", F.row_number().over(Window.orderBy(order)))
    total = ordered.count()
    paths = []
    for i in range(parts):
        lo, hi = i * total // parts, (i + 1) * total // parts
        path = f"{folder}/staged/part{i}"
        ordered.where((F.col("_n") > lo) & (F.col("_n") <= hi)).drop("_n").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(spark, src: str, landing: str, name: str) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs = jvm.org.apache.hadoop.fs.Path(src).getFileSystem(conf)
    for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(src)):
        if status.getPath().getName().endswith(".parquet"):
            fs.mkdirs(jvm.org.apache.hadoop.fs.Path(landing))
            fs.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(f"{landing}/{name}.parquet"))


def test_dedupe_survives_restart(spark, sf001):
    root = tempfile.mkdtemp(prefix="stream-")
    events = tables.checkout_events(spark, sf001)
    staged = _land(events, root, 3, "arrival_time")
    landing, out = f"{root}/landing", f"{root}/out"
    _move_in(spark, staged[0], landing, "a")
    CK.run_feed(spark, landing, out, max_files_per_trigger=1)
    _move_in(spark, staged[1], landing, "b")
    _move_in(spark, staged[2], landing, "c")
    # Restart: the checkpoint remembers file a.
    CK.run_feed(spark, landing, out, max_files_per_trigger=1)
    assert_same(CK.feed_events(spark, out), stream_jobs.STREAM_DEDUPE_CHECKOUT_EVENTS_SQL, sf001)


def test_histories_and_baskets_survive_restart(spark, sf001):
    root = tempfile.mkdtemp(prefix="stream-")
    events = tables.checkout_events(spark, sf001)
    staged = _land(events, root, 3, "arrival_time")
    landing = f"{root}/landing"
    hist_out, basket_out = f"{root}/hist", f"{root}/baskets"
    for i, path in enumerate(staged):
        _move_in(spark, path, landing, f"f{i}")
        for out, keys in ((hist_out, CK.HISTORY_KEY), (basket_out, BASKET_KEY)):
            CK.run_feed(spark, landing, out, max_files_per_trigger=1)
            CK.run_purchases(spark, out, keys)
    assert_same(CK.current_histories(spark, hist_out), stream_jobs.STREAM_CUSTOMER_HISTORIES_SQL, sf001)
    assert_same(CK.current_baskets(spark, basket_out), stream_jobs.STREAM_BASKET_ASSEMBLY_SQL, sf001)
    # A batch writes the counts it changed, not whole histories.
    written = spark.read.parquet(f"{hist_out}/purchases").groupBy("batch_id").count().collect()
    assert len(written) == 3 and all(r["count"] <= events.count() / 3 + 1 for r in written)


def test_replayed_batch_is_not_repeated(spark, sf001):
    """A batch whose commit was lost is run again and replaces its own output."""
    root = tempfile.mkdtemp(prefix="stream-")
    source = tables.table_path(sf001, "checkout_events")
    CK.run_feed(spark, source, root)
    CK.run_purchases(spark, root, CK.HISTORY_KEY)
    for stream in ("events", "purchases"):
        for name in ("0", ".0.crc"):
            os.remove(f"{root}/_checkpoint_{stream}/commits/{name}")
    CK.run_feed(spark, source, root)
    CK.run_purchases(spark, root, CK.HISTORY_KEY)
    assert_same(CK.feed_events(spark, root), stream_jobs.STREAM_DEDUPE_CHECKOUT_EVENTS_SQL, sf001)
    assert_same(CK.current_histories(spark, root), stream_jobs.STREAM_CUSTOMER_HISTORIES_SQL, sf001)


def test_suggestion_quality_with_late_scans_and_restart(spark, sf001):
    root = tempfile.mkdtemp(prefix="stream-")
    lookups = tables.user_factors(spark, sf001), tables.item_factors(spark, sf001), tables.product_vectors(spark, sf001)
    # Dealt by hash: later scans of a visit often arrive before earlier ones.
    staged = _land(tables.checkout_events(spark, sf001).withColumn("o", F.hash("event_id")), root, 3, "o")
    for i, path in enumerate(staged):
        _move_in(spark, path, f"{root}/landing", f"f{i}")
        figures = stream_jobs.watch_suggestions(spark, f"{root}/landing", f"{root}/out", *lookups)
    assert_same(figures, stream_jobs.STREAM_SUGGESTION_QUALITY_SQL, sf001)


def test_ingest_stream_survives_restart(spark, odd):
    root = tempfile.mkdtemp(prefix="stream-")
    raw = spark.read.schema(RAW_SALES_SCHEMA).parquet(tables.table_path(odd, "pos_lines"))
    staged = _land(raw.withColumn("_o", F.monotonically_increasing_id()), root, 2, "_o")
    landing, out = f"{root}/landing", f"{root}/out"
    _move_in(spark, staged[0], landing, "a")
    ingest_stream(spark, landing, out)
    _move_in(spark, staged[1], landing, "b")
    ingest_stream(spark, landing, out)
    assert_same(ingested_sales(spark, out), catalog_jobs.INGEST_RAW_SALES_SQL, odd)
    _, bad = clean_sales(raw)
    quarantined = quarantined_lines(spark, out)
    assert quarantined.count() == bad.count()
    # Every input line is either a clean row or a quarantined one, once.
    assert ingested_sales(spark, out).count() + quarantined.count() == raw.count()


def test_serving_stream_survives_restart(spark, sf001):
    from shelfwise.operators import catalog as C

    root = tempfile.mkdtemp(prefix="stream-")
    staged = _land(tables.checkout_events(spark, sf001), root, 2, "arrival_time")
    landing, out = f"{root}/landing", f"{root}/out"
    lookups = (
        tables.user_factors(spark, sf001),
        tables.item_factors(spark, sf001),
        tables.product_vectors(spark, sf001),
        C.dictionary_as_catalog(tables.product_dictionary(spark, sf001)),
    )
    _move_in(spark, staged[0], landing, "a")
    stream_jobs.serve_stream(spark, landing, out, *lookups)
    _move_in(spark, staged[1], landing, "b")
    answers = stream_jobs.serve_stream(spark, landing, out, *lookups)
    assert_same(answers, stream_jobs.SERVE_CHECKOUT_STREAM_SQL, sf001)
