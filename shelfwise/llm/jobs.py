"""Jobs over the tables of a corpus folder: each takes the Spark session and
the folder, and returns one row per record with what was decided about it."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import block_search, bpe, chat, decontaminate, language, lm_score, manifest, neighbours, secrets, simhash, url_rules, vectors, warc, whitening
from shelfwise.workspace import scratch_dir

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Which urls may be crawled: (host, start of the path, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{table}.parquet")


def ranks_path(folder: str | None = None) -> str:
    """The rank file in the tokenizer folder, by default TOKENIZER_DIR."""
    return f"file://{os.path.abspath(folder or os.environ['TOKENIZER_DIR'])}/{RANKS_FILE}"


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages in WARC bundles and list what the archive holds."""
    folder = scratch_dir(spark, "warc")
    warc.write_archive(read(spark, sf_dir, "pages"), folder)
    return warc.read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def judge_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The crawl verdict for every page's url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge(read(spark, sf_dir, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def scan_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every credential-like string of all documents, judged by a random forest."""
    return secrets.scan(read(spark, sf_dir, "documents"))


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def tokenize_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and report digests of both."""
    ranks = ranks_path()
    done = bpe.decode(bpe.encode(read(spark, sf_dir, "documents"), ranks), ranks)
    return done.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", language.held_out(F.col("doc_id")))
    model = language.fit(docs.where("not held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def search_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(read(spark, sf_dir, "embeddings"), lambda vec_id: vec_id % 20 == 0, k=20)


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from six sevenths of them."""
    rest = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    docs = read(spark, sf_dir, "documents").select("doc_id", "text", F.coalesce(rest != 2, F.lit(True)).alias("learn"))
    return lm_score.score(docs).select(
        "doc_id", F.coalesce(rest == 2, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def find_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    found = decontaminate.find_leaks(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "item_id", "coverage")


def search_exactly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth one, all
    components rounded down to 64ths."""
    rows, width = vectors.whole_numbers(read(spark, sf_dir, "embeddings"), scale=64)
    return block_search.top_k(rows, width, lambda vec_id: vec_id % 20 == 0, k=20)


def prove_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A manifest of all documents by language, and a check of each against it.

    A third of the documents is checked with its capitals lowered, to show that
    the manifest notices. The root is given as it follows from the checked text.
    """
    docs = read(spark, sf_dir, "documents")
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.translate("text", letters, letters.lower())).otherwise(F.col("text"))
    fields = ["doc_id", "source", "lang", "n_chars"]
    rows = docs.select("doc_id", "lang", manifest.digest_of_fields(*fields, "text").alias("leaf"), manifest.digest_of_fields(*fields, altered).alias("checked"))
    proved = manifest.prove(manifest.build(rows, group="lang", order="doc_id", leaf="leaf"))
    folded = proved.withColumn("folded_root", manifest.fold("checked", "manifest_proof"))
    return folded.select(
        "doc_id", "leaf", F.col("manifest_subroot").alias("subroot"), F.col("manifest_root").alias("root"),
        manifest.digest(manifest.proof_text("manifest_proof")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("manifest_root")).alias("verified"))


def whiten_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The eight strongest components of all vectors, scaled to variance 1. All
    components are rounded down to 1024ths, so that the centring is exact."""
    rows, width = vectors.whole_numbers(read(spark, sf_dir, "embeddings"), scale=1024, offset=100_000)
    return whitening.whiten(rows, width, components=8)


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and read turns and learned texts back from the result."""
    formatted = chat.format_conversations(turns).withColumn("formatted", chat.full_text("segments")) \
        .withColumn("turns", chat.read_turns("formatted")).withColumn("learned", chat.learned_text("segments"))
    joined: Column = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
