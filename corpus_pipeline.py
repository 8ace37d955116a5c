"""From raw documents to token ids, in stages.

Each stage reads what its predecessor wrote and keeps the columns of the
documents table; the last one returns the encoded documents.

    spark-submit corpus_pipeline.py /data/corpus
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import bpe, decontaminate, language, secrets, simhash
from shelfwise.llm.columns import unused
from shelfwise.llm.jobs import ranks_path, read
from shelfwise.workspace import written


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that have no language (null, or without any letter), and fill in
    a missing lang. Learns from the texts that have one; where none has, texts
    with letters stay as they are."""
    found, score = unused("lang_pred", docs), unused("score", docs)
    judged = language.identify(docs, language.fit(docs), found, score).where(F.coalesce(F.col(found) != language.UNDETERMINED, F.lit(True)))
    return judged.withColumn("lang", F.coalesce("lang", found)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs, written(simhash.near_duplicates(docs), "groups"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    return decontaminate.without_leaks(docs, written(decontaminate.find_leaks(docs, read(spark, sf_dir, "benchmark")), "leaks"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    clean = secrets.redact(docs, written(secrets.scan(docs), "secrets"))
    return clean.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast("long"))).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document: doc_id, n_tokens, ids."""
    return bpe.encode(docs, ranks_path()).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a corpus folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), sys.argv[1]).show()
