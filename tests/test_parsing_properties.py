"""The text parsers agree with a plain statement of their rules on
generated strings (all made up for the test)."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.functions.columns import parse_decimal_comma, strict_int
from shelfwise.operators.cleaning import parse_date

TEXT = st.text(alphabet="0123456789-+,. e x", max_size=12)
NUMBERISH = st.one_of(
    TEXT,
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.integers(min_value=-(2**31), max_value=2**31 - 1).map(lambda i: f" {i} "),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(lambda f: repr(f).replace(".", ",")),
)


def want_int(s: str | None) -> int | None:
    if s is None:
        return None
    t = s.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"-?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def want_quantity(s: str | None) -> float | None:
    if s is None:
        return None
    t = s.replace(",", ".").strip(" \t\n\r\f\v")
    if not re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    return float(t)


def want_date(s: str | None) -> dt.date | None:
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(st.none(), NUMBERISH), min_size=1, max_size=200))
def test_integer_and_quantity_parsing(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s STRING")
    rows = df.select("s", strict_int("s").alias("i"), parse_decimal_comma("s").alias("q")).collect()
    for r in rows:
        assert r.i == want_int(r.s), r.s
        assert r.q == want_quantity(r.s), r.s


DATES = st.one_of(
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)).map(lambda d: d.isoformat()),
    st.dates().map(lambda d: d.strftime("%d.%m.%Y")),
    st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\Z"),
    st.text(alphabet="0123456789-. ", max_size=11),
)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(st.none(), DATES), min_size=1, max_size=200))
def test_date_parsing(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s STRING")
    for r in df.select("s", parse_date("s").alias("d")).collect():
        assert r.d == want_date(r.s), r.s
