"""Typing and cleaning of exported receipt lines.

Each text column is parsed with a strict rule. A line that does not parse is
not guessed at: it goes to a quarantine table with its raw text, so nothing
is lost silently. Parsed lines with a ``-1`` ("unknown") quantity, product
or category are left out of the clean table and quarantined with their
reason; an unknown brand, other negatives and a missing quantity stay. All of it is row-local, so it runs in a single pass without a
shuffle and gives the same result for any file split or row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import parse_decimal_comma, strict_int, utc_midnight
from shelfwise.sources.tables import RAW_SALES_COLUMNS, SALES_COLUMNS

ID_COLUMNS = [
    "contact_id",
    "shop_id",
    "product_id",
    "product_sub_category_id",
    "product_category_id",
    "brand_id",
]

# Columns whose -1 means the line is unusable; -1 in brand_id only means "no brand".
SENTINEL_DROP_COLUMNS = ["quantity", "product_id", "product_sub_category_id", "product_category_id"]


def parse_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text of a valid day as a DATE; NULL otherwise."""
    text = F.col(c) if isinstance(c, str) else c
    ok = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def parse_sales(raw: DataFrame) -> DataFrame:
    """Typed columns next to the raw ones, plus ``parsed``: whether every field parsed."""
    day = parse_date("sale_date_date")
    typed = [utc_midnight(day).alias("_sale_date_date")]
    typed += [strict_int(c).alias(f"_{c}") for c in ID_COLUMNS]
    typed += [parse_decimal_comma("quantity").alias("_quantity")]
    out = raw.select(*[F.col(c) for c in RAW_SALES_COLUMNS], *typed)
    ok = F.col("_sale_date_date").isNotNull()
    for c in ID_COLUMNS:
        ok = ok & F.col(f"_{c}").isNotNull()
    ok = ok & (F.col("quantity").isNull() | F.col("_quantity").isNotNull())
    return out.withColumn("parsed", ok)


def sentinel_free(c_prefix: str = "") -> Column:
    """True when none of quantity, product or category is -1 (NULL-safe: a
    missing quantity is not -1)."""
    cond = F.lit(True)
    for c in SENTINEL_DROP_COLUMNS:
        cond = cond & ~F.col(f"{c_prefix}{c}").eqNullSafe(F.lit(-1))
    return cond


def drop_sentinel_rows(sales: DataFrame) -> DataFrame:
    """Remove lines whose quantity, product or category is -1 (NULL-safe: a
    missing quantity stays)."""
    return sales.where(sentinel_free())


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean typed lines, quarantined raw lines) from the output of ``parse_sales``.

    Every input line lands in exactly one of the two: a line that does not
    parse is quarantined with reason 'unparseable', a parsed line with an
    unknown (-1) quantity, product or category with reason 'unknown_value'.
    """
    usable = F.col("parsed") & sentinel_free("_")
    good = parsed.where(usable).select(*[F.col(f"_{c}").alias(c) for c in SALES_COLUMNS])
    reason = F.when(~F.col("parsed"), F.lit("unparseable")).otherwise(F.lit("unknown_value"))
    bad = parsed.where(~usable).select(*RAW_SALES_COLUMNS, reason.alias("reason"))
    return good, bad


def clean_sales(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean typed lines, quarantined raw lines) from receipt text lines."""
    return split_parsed(parse_sales(raw))


def write_clean_and_quarantine(
    raw: DataFrame, sales_path: str, quarantine_path: str, partition_by_month: bool = False
) -> None:
    """Write clean lines to ``sales_path`` and all others, with a reason, to
    ``quarantine_path``, both replacing what was there.

    Each output reads and parses the input by itself, which costs less than
    keeping a second copy of it.
    """
    good, bad = clean_sales(raw)
    if partition_by_month:
        good = good.withColumn("sale_month", F.date_format("sale_date_date", "yyyy-MM"))
        good.write.mode("overwrite").partitionBy("sale_month").parquet(sales_path)
    else:
        good.write.mode("overwrite").parquet(sales_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
