"""Find credentials in texts and tell them from look-alikes.

Long runs of letters, digits and key characters with a digit among them are
candidates, and so is whatever is assigned to a name such as password or stands
before the @ of a url. A random forest, trained on labelled findings, then decides
which are secrets, from the length, the transitions between kinds of characters,
the share covered by words of the corpus, the path of the document and the words
around. Everything runs in Spark's own functions and MLlib.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shelfwise.llm.findings import made_findings
from shelfwise.workspace import written

MIN_LENGTH = 16
TRAINING_ROWS = 20_000
SHARE_ROWS = 500
TREES, DEPTH, SEED = 40, 10, 7
WORD_FEATURES = 64
REDACTED = "<secret>"

# Names that credentials are assigned to, in code and configuration files.
_NAME = r"(?:token|secret|password|passwd|pwd|api_?key|access_?key|private_?key|credentials?|auth)[\"']?"
_SIGN = r"(?::=|=>|=|:)"

# Assigned values may be short or without digits: in quotes, right after the
# sign (as in urls and .env files), or alone on the rest of the line.
_GAP = r"[ \t]{0,4}"
_VALUE = r"(?![=:>]|//)[^\s\"'`,;&<>(){}\[\]]++"
_VALUES = "|".join([
    rf"(?<=[\"'])(?<=(?i:{_NAME}){_GAP}{_SIGN}{_GAP}[\"'])[^\"'<>\r\n]++(?=[\"'])",
    rf"(?<=[=:>])(?<=(?i:{_NAME}){_SIGN}){_VALUE}",
    rf"(?<=[=:> \t])(?<=(?i:{_NAME}){_GAP}{_SIGN}{_GAP}){_VALUE}(?=[ \t]*+(?:[\r\n]|\z))",
    r"(?<=:)(?<=://[^\s/:@]{1,40}:)[^\s/@]++(?=@)",
])

# '=' only pads the end of a key; before a value it is an assignment.
_KEY = r"A-Za-z0-9_+/\-"
_LONG = rf"(?<![{_KEY}])(?=[A-Za-z_+/\-]*+[0-9])[{_KEY}]{{{MIN_LENGTH},}}+(?:={{1,2}}+(?![{_KEY}\"']))?+"
_CANDIDATE = f"{_VALUES}|{_LONG}"


def _candidates_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_CANDIDATE), F.lit(0))


def _pieces_between(text: Column) -> Column:
    return F.split(text, _CANDIDATE, -1)


def find_candidates(docs: DataFrame) -> DataFrame:
    """Every candidate of every text: doc_id, text_hash, n (its number in the
    text, from 0), start (its first character, from 1), candidate, path, and
    ``before`` and ``after``, up to 60 characters around it.

    ``docs`` has doc_id, text and source (the path); rows that repeat both
    doc_id and text count once. Null and empty texts have no candidates.
    """
    found = docs.where(F.col("text").rlike(_CANDIDATE)).select("doc_id", F.xxhash64("text").alias("text_hash"), "text", F.coalesce("source", F.lit("")).alias("path")) \
        .dropDuplicates(["doc_id", "text_hash"]) \
        .withColumn("pieces", _pieces_between(F.col("text"))).withColumn("candidates", _candidates_of(F.col("text"))) \
        .select("doc_id", "text_hash", "path", F.posexplode(F.arrays_zip(
            F.col("candidates").alias("candidate"), F.col("pieces").alias("left"), F.slice("pieces", 2, F.size("pieces")).alias("right"),
            F.concat(F.array(F.lit("")), "candidates").alias("previous"))).alias("n", "at")) \
        .where("at.candidate is not null")
    so_far = Window.partitionBy("doc_id", "text_hash").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    length = F.length("at.candidate")
    return found.select(
        "doc_id", "text_hash", "n", (F.sum(F.length("at.left") + length).over(so_far) - length + 1).cast("int").alias("start"),
        F.col("at.candidate").alias("candidate"), "path",
        F.right(F.concat("at.previous", "at.left"), F.lit(60)).alias("before"), F.left(F.coalesce("at.right", F.lit("")), F.lit(60)).alias("after"),
    )


def with_word_share(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``word_share``: the part of each candidate that is made of words (three
    letters or more) which also stand alone somewhere in the texts of ``docs``."""
    parts = candidates.select("candidate").distinct().select("candidate", F.explode(F.regexp_extract_all(F.lower("candidate"), F.lit("[a-z]{3,}"), F.lit(0))).alias("part"))
    wanted = written(parts.select("part").distinct(), "parts")
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}0-9]+")).alias("part"))
    known = words.join(wanted, "part").distinct()
    shares = parts.join(known, "part").groupBy("candidate").agg((F.sum(F.length("part")) / F.first(F.length("candidate"))).alias("word_share"))
    return candidates.join(shares, "candidate", "left").fillna(0.0, ["word_share"])


def _numbers() -> dict[str, Column]:
    """Length, and shares of the length."""
    share = lambda pattern: F.regexp_count("candidate", F.lit(pattern)) / F.length("candidate")
    return {
        "length": F.length("candidate"),
        "digits": share("[0-9]"),
        "hex": share("[0-9a-fA-F]"),
        "letter_digit_changes": share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "case_changes": share("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "vowel_changes": share("(?i)[aeiou](?=[b-df-hj-np-tv-z])|[b-df-hj-np-tv-z](?=[aeiou])"),
        "lower": share("[a-z]"),
        "marks": share("[^A-Za-z0-9._/ -]"),
        "dots": share("[.]"),
        "different": F.size(F.array_distinct(F.split("candidate", ""))) / F.length("candidate"),
        "words": F.col("word_share"),
    }


def _features(candidates: DataFrame) -> DataFrame:
    around = F.concat(
        F.slice(F.reverse(F.regexp_extract_all(F.lower("before"), F.lit(r"\p{L}+|[^\p{L}\s]"), F.lit(0))), 1, 4),
        F.transform(F.slice(F.regexp_extract_all(F.lower("after"), F.lit(r"\p{L}+|[^\p{L}\s]"), F.lit(0)), 1, 2), lambda w: F.concat(F.lit("after "), w)),
        F.transform(F.split("path", r"[/\\.]"), lambda w: F.concat(F.lit("path "), w)),
    )
    numbers = {f"f_{name}": value.cast("double") for name, value in _numbers().items()}
    numbered = candidates.withColumns(numbers).withColumn("around", around)
    hashed = HashingTF(numFeatures=WORD_FEATURES, inputCol="around", outputCol="f_around", binary=True).transform(numbered)
    return VectorAssembler(inputCols=[*numbers, "f_around"], outputCol="features").transform(hashed)


@dataclass
class SecretModel:
    """A fitted forest, or one constant where all labels were equal."""

    forest: RandomForestClassificationModel | None
    constant: float = 0.0

    def probability(self, candidates: DataFrame) -> DataFrame:
        """Add ``probability`` to candidates with their ``word_share``."""
        if self.forest is None:
            return candidates.withColumn("probability", F.lit(self.constant))
        scored = self.forest.transform(_features(candidates))
        return scored.withColumn("probability", vector_to_array("probability")[1]).select(*candidates.columns, "probability")


def fit(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> SecretModel:
    """Train on candidates with ``word_share`` and ``label`` (1 for a secret).

    The forest is fitted on a bounded sample: of each label, at most about half
    of ``training_rows`` different findings. They are dealt over shares by
    hash, and each share gives the ``SHARE_ROWS`` with the smallest hashes, so
    Spark cuts every share down before it shuffles the candidates.
    """
    different = labelled.where("label is not null").dropDuplicates(["candidate", "before", "after", "label"])
    shares = max(1, -(-training_rows // (2 * SHARE_ROWS)))
    dealt = different.withColumn("hash", F.xxhash64("candidate", "before", "after")).withColumn("share", F.pmod("hash", F.lit(shares)))
    order = Window.partitionBy("label", "share").orderBy("hash", "candidate", "before", "after")
    sample = written(dealt.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SHARE_ROWS).drop("place", "hash", "share"), "findings")
    labels = [row.label for row in sample.select("label").distinct().collect()]
    if len(labels) < 2:
        return SecretModel(None, labels[0] if labels else 0.0)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, featureSubsetStrategy="onethird", featuresCol="features", labelCol="label")
    return SecretModel(forest.fit(_features(sample)))


def scan(docs: DataFrame, model: SecretModel | None = None, threshold: float = 0.5) -> DataFrame:
    """All candidates of ``docs`` with their probability and ``is_secret``.

    Without a model, one is trained on ``made_findings``, with the words of
    ``docs`` as its dictionary. The candidates themselves are returned as SHA-256
    digests, so that a report of findings does not spread them.
    """
    candidates = find_candidates(docs)
    if model is None:
        known = made_findings(docs.sparkSession)
        labels = known.select("doc_id", F.col("value").alias("candidate"), "label")
        examples = find_candidates(known).join(labels, ["doc_id", "candidate"])
        both = candidates.withColumn("label", F.lit(None).cast("double")).unionByName(examples)
        candidates = written(with_word_share(written(both, "candidates"), docs), "candidates")
        model = fit(candidates.where("label is not null"))
        candidates = candidates.where("label is null").drop("label")
    else:
        candidates = written(with_word_share(written(candidates, "candidates"), docs), "candidates")
    return model.probability(candidates).select(
        "doc_id", "text_hash", "n", "start", F.length("candidate").alias("length"), F.sha2("candidate", 256).alias("candidate_sha256"),
        "probability", (F.col("probability") >= threshold).alias("is_secret"))


def redact(docs: DataFrame, findings: DataFrame, replacement: str = REDACTED) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; other texts and columns
    stay as they are."""
    secrets = findings.where("is_secret").groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.collect_set("n").alias("_secrets"))
    joined = docs.withColumn("_text_hash", F.xxhash64("text")).join(secrets, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left")
    kept = F.transform(_candidates_of(F.col("text")), lambda c, n: F.when(F.array_contains("_secrets", n), F.lit(replacement)).otherwise(c))
    clean = F.array_join(F.flatten(F.zip_with(_pieces_between(F.col("text")), kept, lambda piece, c: F.array(piece, F.coalesce(c, F.lit(""))))), "")
    return joined.withColumn("text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(clean)).select(docs.columns)
