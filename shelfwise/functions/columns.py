"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation and never calls
back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The receipt-name cleaning rule: an opening parenthesis, one or more ASCII
# digits, a closing parenthesis and exactly one ASCII space.
NAME_CODE_PATTERN = r"\([0-9]+\) "

_TWO_POW_32 = 4294967296.0
_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_fraction(c: str | Column, seed: int) -> Column:
    """Reproducible number in [0, 1) for a value: the first 8 hex digits of
    MD5('<seed>|<value as decimal text>') read as an unsigned 32-bit integer,
    divided by 2**32.

    It depends only on the value, so a split built on it does not change with
    partitioning, row order or cluster size, and it needs no shuffle.
    """
    text = F.concat(F.lit(f"{seed}|"), _col(c).cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(_TWO_POW_32)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_midnight(d: str | Column) -> Column:
    """Timestamp of midnight UTC on a date, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("bigint") * F.lit(86400))


def iso_week(ts: str | Column) -> Column:
    """ISO-8601 week number of the UTC date of a timestamp (2018-12-31 is week 1)."""
    return F.weekofyear(utc_date(ts)).cast("int")


def day_key(ts: str | Column) -> Column:
    """The UTC date of a timestamp as ``yyyy-MM-dd`` text."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")


def receipt_id(ts: str | Column, shop: str | Column, contact: str | Column) -> Column:
    """Basket key ``<yyyy-MM-dd>_<shop>_<contact>`` of one customer at one shop on one day."""
    return F.concat_ws(
        "_", day_key(ts), _col(shop).cast("string"), _col(contact).cast("string")
    )


def clean_name(c: str | Column) -> Column:
    """Display name: every ``(digits) `` group removed, left to right, in one pass."""
    return F.regexp_replace(_col(c), NAME_CODE_PATTERN, "")


def parse_decimal_comma(c: str | Column) -> Column:
    """Quantity text with a decimal comma (``"0,5"``) as a double; NULL for
    anything but an optional minus sign, ASCII digits and one comma or point
    (so not for ``+1,5``, ``1e3`` or text with a line break). Surrounding spaces
    are ignored."""
    text = F.trim(F.replace(_col(c), F.lit(","), F.lit(".")))
    ok = text.rlike(r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z")
    return F.when(ok, text.try_cast("double"))


def strict_int(c: str | Column) -> Column:
    """Integer text (optional minus sign and ASCII digits, surrounding spaces
    ignored) as INT; NULL for anything else, including ``123.0`` or a value
    outside 32 bits."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("int"))


def non_zero(vec: str | Column) -> Column:
    """True when an array of numbers has at least one non-zero value."""
    return F.exists(_col(vec), lambda x: x != 0)


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two equally long numeric arrays, in double."""
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )
