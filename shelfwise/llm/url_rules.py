"""Allow and block rules for urls, matched by a sorted sweep.

A rule names a host and the start of a path; it fits the host and all its
subdomains. Written with the host's labels reversed (``org,example/es/``), a
rule is the start of every key it fits, so it covers an interval of the sorted
keys, and intervals are either nested or apart. A url has one key for each of
its host's suffixes.

The sweep walks over rule starts, rule ends and url keys in order. The number
of rules open at a point is the height of the stack there; the rule on top is
the last one that opened at that height. Both are window functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.columns import unused

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DEFAULT_VERDICT = "allow"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``,
    with A to Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), ASCII_UPPER, ASCII_UPPER.lower())


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _key(host: Column, path: Column) -> Column:
    labels = F.reverse(F.split(host, r"\.", -1))
    return F.concat(F.array_join(labels, ","), F.lit("/").cast("string"), path).cast("binary")


def judge(urls: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT, shares: int | None = None) -> DataFrame:
    """Add host, path, rule and verdict to every row of ``urls`` (column url).

    ``rules`` has host, path and verdict. The longest fitting rule decides
    (host and path counted together; at equal length the longer host); of equal
    rules with different verdicts the alphabetically last one, so block beats
    allow. Without one, rule is null and the verdict is ``default``. A null url
    has an empty host and path, which no rule with a host fits. Rules with a
    null in any column are ignored.

    Distinct (host, path) pairs are dealt at random over ``shares`` sweeps, each
    of which gets all rules: however many urls one host has, the sweeps stay
    even, and neither the urls nor the rules pass through one task.
    """
    spark = urls.sparkSession
    shares = shares or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    marked = urls.drop("host", "path", "rule", "verdict").withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    places = marked.select("host", "path").distinct()

    labels = F.split("host", r"\.", -1)
    suffix = F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), ".")))
    none = F.lit(None)
    keys = places.withColumn("share", F.pmod(F.xxhash64("host", "path"), F.lit(shares)).cast("int")) \
        .select("share", "host", "path", suffix.alias("part")) \
        .select("share", _key(F.col("part"), F.col("path")).alias("key"), F.lit(0).alias("opens"), "host", "path",
                none.cast("string").alias("rule"), none.cast("string").alias("rule_verdict"), none.cast("int").alias("host_length"))

    unique = rules.where("host is not null and path is not null and verdict is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    start = _key(F.col("host"), F.col("path"))
    opened = unique.select(start.alias("key"), F.lit(1).alias("opens"), F.concat("host", "path").alias("rule"), F.col("verdict").alias("rule_verdict"), F.length("host").alias("host_length"))
    # No UTF-8 text holds the byte 255, so it ends the interval of all longer keys.
    closed = unique.select(F.concat(start, F.lit(b"\xff")).alias("key"), F.lit(-1).alias("opens"), none.alias("rule"), none.alias("rule_verdict"), none.alias("host_length"))
    edges = opened.union(closed).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))) \
        .select("share", "key", "opens", none.cast("string").alias("host"), none.cast("string").alias("path"), "rule", "rule_verdict", "host_length")

    # At equal keys a rule opens before the url is looked at.
    sweep = Window.partitionBy("share").orderBy("key", F.desc("opens"), "rule")
    height = F.sum("opens").over(sweep.rowsBetween(Window.unboundedPreceding, 0))
    top = Window.partitionBy("share", "height").orderBy("key", F.desc("opens"), "rule").rowsBetween(Window.unboundedPreceding, 0)
    opening = F.when(F.col("opens") == 1, F.struct(F.length("rule").alias("length"), "host_length", "rule", "rule_verdict"))
    found = keys.union(edges).withColumn("height", height) \
        .withColumn("top", F.when(F.col("height") > 0, F.last(opening, ignorenulls=True).over(top))) \
        .where("host is not null and top is not null") \
        .groupBy("host", "path").agg(F.max("top").alias("top"))
    best = unused("top", marked)
    return marked.join(found.withColumnRenamed("top", best), ["host", "path"], "left") \
        .withColumn("rule", F.col(best).rule).withColumn("verdict", F.coalesce(F.col(best).rule_verdict, F.lit(default))).drop(best)
