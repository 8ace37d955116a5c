"""Jobs that load raw inputs: receipt text lines and the product catalog."""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators import catalog as C
from shelfwise.operators.cleaning import write_clean_and_quarantine
from shelfwise.sources import keyed_store, tables
from shelfwise.workspace import job_dir

# --- receipt lines ----------------------------------------------------------


def ingest_sales(raw: DataFrame, out_dir: str, partition_by_month: bool = False) -> DataFrame:
    """Parse and clean receipt text lines; write the clean table to
    ``<out_dir>/sales`` and the unparseable lines to ``<out_dir>/quarantine``,
    both replacing earlier runs. Returns the clean table as read back."""
    spark = raw.sparkSession
    write_clean_and_quarantine(raw, f"{out_dir}/sales", f"{out_dir}/quarantine", partition_by_month)
    back = spark.read.parquet(f"{out_dir}/sales")
    return back.drop("sale_month") if partition_by_month else back


def _csv_header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """The column names in the first line of a CSV file; none if it is empty."""
    jvm, conf = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(file)
    opened = path.getFileSystem(conf).open(path)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        plain = codec.createInputStream(opened) if codec else opened
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(plain, "UTF-8")).readLine()
    finally:
        opened.close()
    return tuple(next(csv.reader([line.removeprefix("\ufeff")]))) if line else ()


# A line that is a whole record, once doubled quotes are taken out: fields without
# quotes or quoted from end to end.
_WHOLE_RECORD = r'^(?:"[^"\r]*+"|[^",\r]*+)(?:,(?:"[^"\r]*+"|[^",\r]*+))*+\r?$'
# Readers differ on lines of nothing but white space.
_ONLY_SPACES = r"^[\x00-\x20]*[\x00-\x0c\x0e-\x20][\x00-\x20]*$"


def _files_with_long_records(spark: SparkSession, files: list[str]) -> set[str]:
    """The files that hold anything but one record per line."""
    lines = spark.read.text(files, lineSep="\n")
    whole = F.replace("value", F.lit('""'), F.lit("")).rlike(_WHOLE_RECORD) & ~F.col("value").rlike(_ONLY_SPACES)
    return {unquote(r.file) for r in lines.where(~whole).select(F.input_file_name().alias("file")).distinct().collect()}


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Receipt lines from a CSV file or folder with header lines, all as text.

    Columns are found by their name in each file's header, in any order; others
    are ignored. Empty fields are NULL. Quoted fields may hold commas, quotes
    (doubled) and line breaks. A file with a line break inside a field is read by
    one task, so export such tables as many files; others are split by size.
    """
    files = [unquote(file) for file in spark.read.text(path).inputFiles()]
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda file: _csv_header(spark, file), files))
    alike: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    whole = _files_with_long_records(spark, files) if files else set()
    for file, header in zip(files, headers):
        if header:
            alike.setdefault((header, file in whole), []).append(file)
    parts = []
    for (header, multi_line), members in alike.items():
        if missing := set(tables.RAW_SALES_COLUMNS) - set(header):
            raise ValueError(f"{members[0]} has no column {', '.join(sorted(missing))}")
        schema = T.StructType([T.StructField(name, T.StringType()) for name in header])
        lines = spark.read.schema(schema).csv(members, header=True, multiLine=multi_line, quote='"', escape='"')
        parts.append(lines.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in tables.RAW_SALES_COLUMNS]))
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], tables.RAW_SALES_SCHEMA)


def ingest_sales_csv(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Typed, cleaned sales lines from a folder of exported CSV files, stored in
    ``<out_dir>/sales``; other lines go to ``<out_dir>/quarantine`` as text."""
    return ingest_sales(read_sales_csv(spark, path), out_dir)


def ingest_raw_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed, cleaned sales lines from the till export; bad lines quarantined."""
    return ingest_sales(tables.pos_lines(spark, sf_dir), job_dir(spark, sf_dir, "ingest_raw_sales"))


_DATE_OK = "regexp_full_match(sale_date_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(sale_date_date, '%Y-%m-%d') IS NOT NULL"


def _int_ok(c: str) -> str:
    return f"(regexp_full_match(trim({c}, ' '), '-?[0-9]+') AND TRY_CAST(trim({c}, ' ') AS INTEGER) IS NOT NULL)"


_QTY = "TRY_CAST(trim(replace(quantity, ',', '.'), ' ') AS DOUBLE)"
_QTY_OK = f"(quantity IS NULL OR (regexp_full_match(trim(replace(quantity, ',', '.'), ' '), '-?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND {_QTY} IS NOT NULL))"

INGEST_RAW_SALES_SQL = f"""
WITH p AS (
  SELECT * FROM pos_lines
  WHERE {_DATE_OK} AND {_int_ok('contact_id')} AND {_int_ok('shop_id')} AND {_int_ok('product_id')}
    AND {_int_ok('product_sub_category_id')} AND {_int_ok('product_category_id')} AND {_int_ok('brand_id')}
    AND {_QTY_OK}
), t AS (
  SELECT timezone('UTC', strptime(sale_date_date, '%Y-%m-%d')::TIMESTAMP) AS sale_date_date,
         CAST(trim(contact_id, ' ') AS INTEGER) AS contact_id, CAST(trim(shop_id, ' ') AS INTEGER) AS shop_id,
         CAST(trim(product_id, ' ') AS INTEGER) AS product_id,
         CAST(trim(product_sub_category_id, ' ') AS INTEGER) AS product_sub_category_id,
         CAST(trim(product_category_id, ' ') AS INTEGER) AS product_category_id,
         CAST(trim(brand_id, ' ') AS INTEGER) AS brand_id, {_QTY} AS quantity
  FROM p
)
SELECT * FROM t
WHERE quantity IS DISTINCT FROM -1 AND product_id <> -1 AND product_sub_category_id <> -1
  AND product_category_id <> -1
"""

# --- catalog ----------------------------------------------------------------


def clean_product_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every dictionary product with its display name."""
    cat = tables.product_dictionary(spark, sf_dir).select(
        F.col("__index_level_0__").cast("int").alias("product_id"), "name"
    )
    return C.display_names(cat)


CLEAN_PRODUCT_NAMES_SQL = r"""
SELECT CAST(__index_level_0__ AS INTEGER) AS product_id, regexp_replace(name, '\([0-9]+\) ', '', 'g') AS name
FROM product_dictionary
"""


def lookup_product_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Display name of every product scanned at the tills."""
    scanned = (
        tables.checkout_events(spark, sf_dir).select("product_id").where(F.col("product_id").isNotNull()).distinct()
    )
    catalog = C.dictionary_as_catalog(tables.product_dictionary(spark, sf_dir))
    return C.lookup_names(scanned, catalog)


LOOKUP_PRODUCT_NAMES_SQL = r"""
SELECT e.product_id, regexp_replace(d.name, '\([0-9]+\) ', '', 'g') AS name
FROM (SELECT DISTINCT product_id FROM checkout_events WHERE product_id IS NOT NULL) e
LEFT JOIN product_dictionary d ON d.__index_level_0__ = e.product_id
"""


def load_catalog(dictionary: DataFrame, store_path: str) -> DataFrame:
    """Make the dictionary the keyed catalog at ``store_path``; ids that
    do not fit 32 bits go to ``<store_path>_quarantine``. Returns the catalog
    as read back."""
    spark = dictionary.sparkSession
    C.dictionary_rejects(dictionary).write.mode("overwrite").parquet(f"{store_path}_quarantine")
    return keyed_store.replace(spark, store_path, C.dictionary_as_catalog(dictionary), "product_id")


def load_product_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The product dictionary as a catalog keyed on product id."""
    return load_catalog(tables.product_dictionary(spark, sf_dir), job_dir(spark, sf_dir, "product_catalog"))


LOAD_PRODUCT_CATALOG_SQL = """
SELECT CAST(__index_level_0__ AS INTEGER) AS product_id, name FROM product_dictionary
WHERE __index_level_0__ BETWEEN -2147483648 AND 2147483647
"""


def upsert_catalog_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The catalog after applying the batch of corrections and additions."""
    store = job_dir(spark, sf_dir, "catalog_with_updates")
    base = C.dictionary_as_catalog(tables.product_dictionary(spark, sf_dir))
    # Start from the dictionary each time, so that an addition which a later
    # batch no longer holds does not stay.
    keyed_store.replace(spark, store, base, "product_id")
    batch = C.latest_updates(tables.catalog_updates(spark, sf_dir))
    return keyed_store.upsert(spark, store, batch.select("product_id", "name"), "product_id")


UPSERT_CATALOG_BATCH_SQL = """
WITH u AS (
  SELECT product_id, name FROM (
    SELECT product_id, name,
           row_number() OVER (PARTITION BY product_id ORDER BY loaded_at DESC, name ASC NULLS LAST) AS r
    FROM catalog_updates) WHERE r = 1
)
SELECT CAST(__index_level_0__ AS INTEGER) AS product_id, name FROM product_dictionary
WHERE __index_level_0__ NOT IN (SELECT product_id FROM u)
UNION ALL
SELECT product_id, name FROM u
"""


def complete_product_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A name for every sold product: gaps in the dictionary are filled with the
    names printed on receipts. Stored as a catalog keyed on product id."""
    catalog = C.dictionary_as_catalog(tables.product_dictionary(spark, sf_dir))
    named = C.complete_names(catalog, tables.pos_lines(spark, sf_dir))
    return keyed_store.replace(spark, job_dir(spark, sf_dir, "completed_catalog"), named, "product_id")


COMPLETE_PRODUCT_CATALOG_SQL = """
WITH d AS (
  SELECT CAST(__index_level_0__ AS INTEGER) AS product_id, name FROM product_dictionary
  WHERE __index_level_0__ BETWEEN -2147483648 AND 2147483647
), p AS (
  SELECT TRY_CAST(trim(product_id, ' ') AS INTEGER) AS product_id, nullif(trim(name, ' '), '') AS name FROM pos_lines
  WHERE regexp_full_match(trim(product_id, ' '), '[0-9]+') AND TRY_CAST(trim(product_id, ' ') AS INTEGER) IS NOT NULL
), n AS (SELECT product_id, name, count(*) AS n FROM p WHERE name IS NOT NULL GROUP BY ALL),
u AS (SELECT product_id, name FROM n QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n DESC, name) = 1)
SELECT product_id, coalesce(d.name, u.name) AS name,
       CASE WHEN d.name IS NOT NULL THEN 'dictionary' WHEN u.name IS NOT NULL THEN 'receipts' END AS name_source
FROM (SELECT product_id FROM d UNION SELECT product_id FROM p) LEFT JOIN d USING (product_id) LEFT JOIN u USING (product_id)
"""
