"""A table keyed on one column, kept as Parquet snapshots.

Writing to a keyed store replaces the rows of keys it carries and leaves all
other keys as they are, the way an append to a primary-keyed row store
behaves. On Parquet every write produces a complete new snapshot folder
``<path>/v=<n>``; readers take the newest finished snapshot (one with Spark's
``_SUCCESS`` marker). A failed write leaves the previous snapshot current,
and re-applying the same batch produces identical contents.

Other formats with native keyed writes (for example a wide-column store
with a Spark connector) are written with ``format`` and ``options`` as an
append, which such stores treat as an upsert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob, listed by the file system in one call
    (instead of one listing per folder level)."""
    fs, hpath, _ = _fs(spark, pattern)
    statuses = fs.globStatus(hpath)
    if statuses is None:
        return []
    return [str(st.getPath().toString()) for st in statuses]


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def versions(spark: SparkSession, path: str) -> list[int]:
    """Finished snapshot numbers under ``path``, ascending."""
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[2:]))
    return sorted(found)


def read_latest(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The newest finished snapshot, or an empty table of ``schema`` (None without one)."""
    vs = versions(spark, path)
    if vs:
        return spark.read.parquet(f"{path}/v={vs[-1]}")
    if schema is not None:
        return spark.createDataFrame([], schema)
    return None


def read(spark: SparkSession, path: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame | None:
    """The keyed table as it stands: the newest snapshot on Parquet, or a
    plain read of another keyed format through its Spark connector."""
    if fmt != "parquet":
        return spark.read.format(fmt).options(**(options or {})).load()
    return read_latest(spark, path)


def write_snapshot(df: DataFrame, path: str) -> int:
    """Write ``df`` as the next snapshot and return its number."""
    spark = df.sparkSession
    vs = versions(spark, path)
    n = (vs[-1] + 1) if vs else 0
    df.write.mode("overwrite").parquet(f"{path}/v={n}")
    return n


def check_unique(df: DataFrame, key: str) -> None:
    """Fail when a batch carries one key twice and no order decides between them."""
    dup = df.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"batch holds key {dup[0][key]!r} more than once")


def replace(spark: SparkSession, path: str, rows: DataFrame, key: str) -> DataFrame:
    """Make ``rows``, unique on ``key``, the whole content of a Parquet store and
    return it as read back."""
    check_unique(rows, key)
    return spark.read.parquet(f"{path}/v={write_snapshot(rows, path)}")


def upsert(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    key: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Apply a batch of rows, unique on ``key``, and return the store as read back."""
    check_unique(batch, key)
    if fmt != "parquet":
        batch.write.format(fmt).options(**(options or {})).mode("append").save()
        return spark.read.format(fmt).options(**(options or {})).load()
    current = read_latest(spark, path)
    if current is None:
        merged = batch
    else:
        cols = current.columns
        merged = current.join(batch.select(key), key, "left_anti").unionByName(batch.select(*cols))
    n = write_snapshot(merged, path)
    return spark.read.parquet(f"{path}/v={n}")
