"""Find benchmark questions in a corpus, also with other numbers and names.

Texts are reduced to templates: numbers, capitalised words and units become
typed placeholders, all else is lower-cased. Since capitals mean nothing in a
text set in capitals or without any, a second form keeps names as lower-case
words. Windows of either form are hashed and joined with those of the benchmark.
Where enough of a question's
windows occur in a document, the values behind the placeholders are compared:
each value of the question must stand for one value of the document throughout,
and the other way round, as in a question that was given new parameters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.columns import unused

WINDOW = 5
MIN_COVERAGE = 0.8
MIN_LITERALS = 2

NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
UNITS = [
    "km", "cm", "mm", "miles", "mile", "feet", "foot", "inches", "inch", "yards", "yard", "meters", "metres",
    "kg", "mg", "grams", "pounds", "pound", "ounces", "ounce", "tons", "liters", "litres", "gallons", "gallon", "ml",
    "seconds", "second", "minutes", "minute", "hours", "hour", "days", "day", "weeks", "week", "months", "month",
    "years", "year", "dollars", "dollar", "cents", "cent", "euros", "euro", "percent", "degrees", "mph", "kmh",
]  # fmt: units of length, weight, volume, time, money, share, angle and speed

_TOKEN = r"\p{N}+(?:[.,:]\p{N}+)*|\p{L}[\p{L}\p{M}]*"


def tokens_of(text: Column) -> Column:
    """Numbers and words of a text, in order."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN), F.lit(0))


def template_of(token: Column) -> Column:
    """A token's placeholder, or the token in lower case."""
    lower = F.lower(token)
    number_or_word = F.when(token.between("0", "9~"), NUMBER).when(token.isin(UNITS), UNIT).otherwise(token)
    return F.when(token == lower, number_or_word).when(token.rlike(r"^\p{Lu}\p{Ll}*$"), NAME).otherwise(lower)


def plain_of(token: Column) -> Column:
    """The same placeholder or word for a token in any letter case."""
    lower = F.lower(token)
    return F.when(token.between("0", "9~"), NUMBER).when(lower.isin(UNITS), UNIT).otherwise(lower)


def _windows(texts: DataFrame, tokens: str, at: str, window: int) -> DataFrame:
    """For each window of words, the hash of either form in a row of its own, with
    ``at``, the place of its first word. A shorter text is one window, an empty
    one has none."""
    hashed = texts.withColumn("hashes", F.transform(tokens, lambda t: F.xxhash64(template_of(t)))).withColumn(
        "plain_hashes", F.zip_with(tokens, "hashes", lambda t, h: F.when(t == F.lower(t), h).otherwise(F.xxhash64(plain_of(t)))))
    places = F.when(F.size("hashes") > 0, F.sequence(F.lit(0), F.greatest(F.size("hashes") - window, F.lit(0))))
    hash_of = lambda hashes: F.xxhash64(*[F.get(hashes, F.col(at) + n) for n in range(window)])
    # One row per place first: hashes are then computed in compiled code, not in a lambda.
    return hashed.select("*", F.explode(places).alias(at)).select(*texts.columns, at, F.explode(F.array(hash_of("hashes"), hash_of("plain_hashes"))).alias("hash"))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_coverage: float = MIN_COVERAGE,
    min_literals: int = MIN_LITERALS,
) -> DataFrame:
    """Pairs of documents and the benchmark items they contain.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. Returns doc_id, text_hash (tells apart rows that share a
    doc_id), item_id and coverage, the share of the item's windows found, at
    least ``min_coverage``. Windows with fewer than ``min_literals`` words that
    are no placeholders do not count, and items without any other window cannot
    be found. A window is found in either form. Items with the same template and
    values are looked for once, under the smallest item_id. Null and empty texts
    contain nothing.
    """
    items = (
        benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
        .select("item_id", tokens_of(F.col("text")).alias("item_tokens"))
        .groupBy("item_tokens").agg(F.min("item_id").alias("item_id"))
        .withColumn("template", F.transform("item_tokens", template_of))
    )
    literals = F.size(F.filter(F.slice("template", F.col("item_at") + 1, window), lambda t: ~t.isin(NUMBER, NAME, UNIT)))
    item_windows = _windows(items, "item_tokens", "item_at", window).where(literals >= min_literals).select("item_id", "item_at", "hash").distinct()
    sizes = item_windows.groupBy("item_id").agg(F.countDistinct("item_at").alias("item_windows"))

    # Every window carries its words, so the texts are read once and never shuffled.
    doc_tokens = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), tokens_of(F.col("text")).alias("tokens"))
    doc_windows = _windows(doc_tokens, "tokens", "doc_at", window) \
        .select("doc_id", "text_hash", "doc_at", "hash", F.slice("tokens", F.col("doc_at") + 1, window).alias("values"))
    found = (
        doc_windows.join(item_windows, "hash")
        .groupBy("doc_id", "text_hash", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift"))
        .agg(F.collect_set(F.struct("item_at", "values")).alias("places"))
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(F.collect_list("places").alias("diagonals"))
        .join(sizes, "item_id")
        .withColumn("coverage", F.size(F.array_distinct(F.flatten(F.transform("diagonals", lambda d: d.item_at)))) / F.col("item_windows"))
        .where(F.col("coverage") >= min_coverage)
    )
    # One copy of the item lies on one diagonal. Where a copy is broken up, none
    # is full enough, and the fullest are compared.
    share = lambda places: F.size(places) / F.col("item_windows")
    enough = F.least(F.lit(min_coverage), F.array_max(F.transform("diagonals", share)))
    full = found.withColumn("diagonals", _bind(enough, lambda least: F.filter("diagonals", lambda d: share(d) >= least)))
    return full.join(items, "item_id").where(F.exists("diagonals", lambda d: _consistent(d, window))).select("doc_id", "text_hash", "item_id", "coverage")


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _consistent(places: Column, window: int) -> Column:
    """Whether item and document values match one to one behind the placeholders,
    in any letter case."""
    slots = F.array_distinct(F.flatten(F.transform(places, lambda p: F.filter(
        F.arrays_zip(
            F.slice("template", p.item_at + 1, window).alias("kind"),
            F.transform(F.slice("item_tokens", p.item_at + 1, window), F.lower).alias("item_value"),
            F.transform(p["values"], F.lower).alias("doc_value"),
        ),
        lambda s: s.kind.isin(NUMBER, NAME, UNIT) | s.item_value.isin(UNITS),
    ))))

    def one_to_one(slots: Column) -> Column:
        different = lambda value: F.size(F.array_distinct(F.transform(slots, lambda s: F.struct(s.kind, s[value]))))
        return (F.size(slots) == different("item_value")) & (F.size(slots) == different("doc_value"))

    return _bind(slots, one_to_one)


def without_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was found."""
    text_hash = unused("text_hash", docs)
    keyed = docs.withColumn(text_hash, F.xxhash64("text"))
    hit = leaks.select(F.col("doc_id").alias(unused("leak_id", keyed)), F.col("text_hash").alias(unused("leak_hash", keyed))).distinct()
    same_row = keyed["doc_id"].eqNullSafe(hit[hit.columns[0]]) & (keyed[text_hash] == hit[hit.columns[1]])
    return keyed.join(hit, same_row, "left_anti").select(docs.columns)
