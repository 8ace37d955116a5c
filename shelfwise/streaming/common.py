"""Shared pieces of the streaming jobs.

All streams use Spark's file source with a declared schema. Rows that are only
added go to Spark's file sink. Other writes use ``foreachBatch`` and are keyed by
the micro-batch id: output of batch N goes to its own ``batch_id=N`` folder and
is written in overwrite mode. Spark records the files of each batch in the
checkpoint before running it, so a batch replayed after a failure sees the same
input and replaces its own partial output: every row lands exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shelfwise.sources import keyed_store


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file source can watch. A folder is watched as it is; a
    single file is matched through a one-character glob, since the file
    source needs a folder or a pattern."""
    if keyed_store.exists(spark, path):
        fs, hpath, _ = keyed_store._fs(spark, path)
        if not fs.getFileStatus(hpath).isDirectory():
            return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(stream_source_path(spark, path))


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` stream. With ``available_now`` it processes
    everything that has landed and stops (the call waits for that);
    otherwise it keeps running on ``processing_time`` and is returned."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _started(writer, available_now, processing_time)


def append_rows(stream: DataFrame, path: str, checkpoint: str, *, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a stream that adds its rows to the Parquet table at ``path``, which
    other streams can read while it grows."""
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return _started(writer, available_now, processing_time)


def _started(writer: DataStreamWriter, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "10 seconds").start()


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows written by all batches so far, without the batch column."""
    if not keyed_store.exists(spark, path):
        return None
    return spark.read.parquet(path).drop("batch_id")


def newest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame | None:
    """The latest row of every key, from batches that each wrote what they changed."""
    if not keyed_store.exists(spark, path):
        return None
    changes = spark.read.parquet(path)
    values = [c for c in changes.columns if c not in (*keys, "batch_id")]
    return changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_row")).select(*keys, "_row.*")
