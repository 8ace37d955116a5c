"""Streaming ingest of receipt text files into the sales table.

Files landing in a folder are read as a stream with the declared all-text
schema; every micro-batch is cleaned with the same rules as the batch job,
clean rows are appended to the sales table and unparseable lines to the
quarantine table, both under the batch's own ``batch_id`` folder so a
restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.cleaning import write_clean_and_quarantine
from shelfwise.sources.tables import RAW_SALES_SCHEMA
from shelfwise.streaming.common import read_batches, read_stream, run_batches


def ingest_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    *,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    options: dict[str, str] | None = None,
):
    """Run the ingest stream from ``source`` into ``<out_dir>/sales`` and
    ``<out_dir>/quarantine``; progress is kept in ``<out_dir>/_checkpoint``."""
    stream = read_stream(spark, source, RAW_SALES_SCHEMA, fmt, max_files_per_trigger, options)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_clean_and_quarantine(
            batch, f"{out_dir}/sales/batch_id={batch_id}", f"{out_dir}/quarantine/batch_id={batch_id}"
        )

    return run_batches(stream, handle, f"{out_dir}/_checkpoint", available_now=available_now)


def ingested_sales(spark: SparkSession, out_dir: str) -> DataFrame | None:
    return read_batches(spark, f"{out_dir}/sales")


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame | None:
    return read_batches(spark, f"{out_dir}/quarantine")
