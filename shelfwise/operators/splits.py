"""Train/test and recent/older splits of sales lines.

Hash splits depend only on a row's own value (its index or its customer), so
they need no shuffle, are identical on any cluster size, and keep identical
rows on one side. Week splits compare each row with one scalar that Spark
computes as a subquery, keeping the plan lazy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import hash_fraction, iso_week, utc_date

ROW_SEED = 3
CUSTOMER_SEED = 5
TRAIN_FRACTION = 0.9
RECENT_WEEKS = 15


def side_of(key: str | Column, seed: int, train_fraction: float = TRAIN_FRACTION) -> Column:
    """'train' when the key's hash fraction is below ``train_fraction``, else 'test'."""
    return F.when(hash_fraction(key, seed) < F.lit(train_fraction), F.lit("train")).otherwise(
        F.lit("test")
    )


def with_row_side(sales: DataFrame, seed: int = ROW_SEED, key: str = "__index_level_0__") -> DataFrame:
    """Row-level 90/10 split on the row index."""
    return sales.withColumn("side", side_of(key, seed))


def with_customer_side(
    sales: DataFrame, seed: int = CUSTOMER_SEED, key: str = "contact_id"
) -> DataFrame:
    """Customer-level 90/10 split: all of a customer's lines land on one side."""
    return sales.withColumn("side", side_of(key, seed))


def test_rows(sales: DataFrame, seed: int = ROW_SEED) -> DataFrame:
    """Held-out lines of the row split."""
    return sales.where(hash_fraction("__index_level_0__", seed) >= F.lit(TRAIN_FRACTION))


def customers_on_side(sales: DataFrame, side: str, seed: int = CUSTOMER_SEED) -> DataFrame:
    """Lines of the customers on one side of the customer split."""
    h = hash_fraction("contact_id", seed)
    cond = h < F.lit(TRAIN_FRACTION) if side == "train" else h >= F.lit(TRAIN_FRACTION)
    return sales.where(cond)


def customer_sides(sales: DataFrame, seed: int = CUSTOMER_SEED) -> DataFrame:
    """One row per distinct customer with its side."""
    return sales.select("contact_id").distinct().withColumn("side", side_of("contact_id", seed))


def with_week(sales: DataFrame, ts: str = "sale_date_date") -> DataFrame:
    return sales.withColumn("week_of_year", iso_week(ts))


def with_recent_weeks_side(
    sales: DataFrame, n: int = RECENT_WEEKS, ts: str = "sale_date_date"
) -> DataFrame:
    """'recent' when the ISO week number is at least (largest week number) - n.

    The year is ignored on purpose (week numbers only): n + 1 week numbers are
    recent, and late-December days numbered week 1 fall in 'before'.
    """
    weeks = with_week(sales, ts)
    threshold = weeks.select(F.max("week_of_year") - F.lit(n)).scalar()
    return weeks.withColumn(
        "side", F.when(F.col("week_of_year") >= threshold, "recent").otherwise("before")
    )


def split_recent_weeks(
    sales: DataFrame, n: int = RECENT_WEEKS, ts: str = "sale_date_date"
) -> tuple[DataFrame, DataFrame]:
    """(before, recent): the lines before the last n + 1 week numbers and the
    lines within them, by the week-number rule of ``with_recent_weeks_side``."""
    sided = with_recent_weeks_side(sales, n, ts)
    before = sided.where(F.col("side") == "before").drop("side")
    recent = sided.where(F.col("side") == "recent").drop("side")
    return before, recent


def recent_weeks(sales: DataFrame, n: int = RECENT_WEEKS, ts: str = "sale_date_date") -> DataFrame:
    """Only the lines of the recent weeks (week-number rule)."""
    return with_recent_weeks_side(sales, n, ts).where(F.col("side") == "recent").drop("side")


def with_calendar_side(
    sales: DataFrame, n: int = RECENT_WEEKS, ts: str = "sale_date_date"
) -> DataFrame:
    """'recent' when the UTC date is within the last 7n days up to the latest
    sale date, across year ends."""
    latest = sales.select(F.max(utc_date(ts))).scalar()
    recent = utc_date(ts) > F.date_sub(latest, 7 * n)
    return sales.withColumn("side", F.when(recent, "recent").otherwise("before"))
