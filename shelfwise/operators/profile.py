"""Profiling of the typed sales table.

Every report is a single aggregation over one scan (Spark computes partial
aggregates before the shuffle), reshaped into rows with ``stack``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)


def _stack(one_row: DataFrame, pairs: list[tuple[str, str]], name_col: str, value_col: str) -> DataFrame:
    """Turn named columns of a one-row aggregate into (name, value) rows."""
    args = ", ".join(f"'{label}', `{col}`" for label, col in pairs)
    return one_row.selectExpr(f"stack({len(pairs)}, {args}) as (`{name_col}`, `{value_col}`)")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, nulls) for every column, zeros included."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    return _stack(df.agg(*aggs), [(c, f"n{i}") for i, c in enumerate(df.columns)], "column_name", "nulls")


def sentinel_counts(df: DataFrame, sentinel: int = -1) -> DataFrame:
    """(column_name, sentinels): rows equal to -1 per numeric column, only where above 0.
    Timestamps and text are not compared with the sentinel."""
    cols = numeric_columns(df)
    aggs = [F.count_if(F.col(c) == F.lit(sentinel)).alias(f"s{i}") for i, c in enumerate(cols)]
    stacked = _stack(df.agg(*aggs), [(c, f"s{i}") for i, c in enumerate(cols)], "column_name", "sentinels")
    return stacked.where(F.col("sentinels") > 0)


def describe(df: DataFrame, col: str = "quantity") -> DataFrame:
    """count, mean, sample standard deviation, min and max of a column, NULLs ignored."""
    c = F.col(col).cast("double")
    return df.agg(
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """(column_name, distinct): exact distinct non-NULL values of every column."""
    aggs = [F.count_distinct(c).alias(f"d{i}") for i, c in enumerate(df.columns)]
    return _stack(df.agg(*aggs), [(c, f"d{i}") for i, c in enumerate(df.columns)], "column_name", "distinct")


def approx_distinct_counts(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """(column_name, estimate): one HyperLogLog sketch per column, built in a
    single pass and merged across partitions, so no value set is shuffled.

    Values are hashed to 64 bits first so every column type fits the sketch;
    NULL stays NULL and is not counted. ``lg_config_k = 14`` gives about
    0.8% relative standard error with a 16 KB sketch per column and task.
    """
    def sketch(c: str):
        hashed = F.when(F.col(c).isNotNull(), F.xxhash64(c))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_config_k))

    aggs = [sketch(c).alias(f"a{i}") for i, c in enumerate(df.columns)]
    return _stack(df.agg(*aggs), [(c, f"a{i}") for i, c in enumerate(df.columns)], "column_name", "estimate")


def profile(df: DataFrame, summary_col: str = "quantity", sentinel: int = -1) -> DataFrame:
    """(statistic, column_name, value) rows: row count, NULLs and distinct values
    per column, -1 sentinels per numeric column (only where present) and a
    summary of one column; all from a single aggregation."""
    cols = df.columns
    numeric = numeric_columns(df)
    q = F.col(summary_col).cast("double")
    aggs = [F.count("*").cast("double").alias("rows")]
    aggs += [F.count_if(F.col(c).isNull()).cast("double").alias(f"n{i}") for i, c in enumerate(cols)]
    aggs += [F.count_distinct(c).cast("double").alias(f"d{i}") for i, c in enumerate(cols)]
    aggs += [F.count_if(F.col(c) == F.lit(sentinel)).cast("double").alias(f"s{i}") for i, c in enumerate(numeric)]
    aggs += [
        F.count(q).cast("double").alias("q_count"),
        F.avg(q).alias("q_mean"),
        F.stddev_samp(q).alias("q_stddev"),
        F.min(q).alias("q_min"),
        F.max(q).alias("q_max"),
    ]
    entries = [("rows", "*", "rows")]
    entries += [("nulls", c, f"n{i}") for i, c in enumerate(cols)]
    entries += [("distinct", c, f"d{i}") for i, c in enumerate(cols)]
    entries += [("sentinels", c, f"s{i}") for i, c in enumerate(numeric)]
    entries += [(s, summary_col, f"q_{s}") for s in ("count", "mean", "stddev", "min", "max")]
    args = ", ".join(f"'{s}', '{c}', `{a}`" for s, c, a in entries)
    rows = df.agg(*aggs).selectExpr(f"stack({len(entries)}, {args}) as (statistic, column_name, value)")
    return rows.where((F.col("statistic") != "sentinels") | (F.col("value") > 0))


def earliest(df: DataFrame, n: int = 20, order: tuple[str, ...] = ("sale_date_date", "__index_level_0__")) -> DataFrame:
    """The first n rows in a total order, with their position. The sort with a
    limit runs as a per-partition top-n, so only n rows per task are shuffled."""
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn("position", F.row_number().over(w).cast("int"))
