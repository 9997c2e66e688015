"""Workbook jobs: fetch the manifest's files, decode them, land them as CSV, load the fact table.

The ``workbooks`` table stands for the remote file store: fetching a URL
means finding the stored file whose path equals the URL with every space
written as ``%20``.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.operators.columns import tag_source
from martloom.operators.joins import bounded_broadcast
from martloom.plans.sales import FACT, store_summaries
from martloom.plans.warehouse import Warehouse, source_partition
from martloom.schemas import FACT_COLUMNS, SALES_FACT, SALES_ROW, conform
from martloom.session import new_workspace
from martloom.sources.csv import read_csv, write_csv
from martloom.sources.tables import read_table
from martloom.sources.xlsx import decode_workbooks

MANIFEST = "workbook_manifest"
STORE = "workbooks"


def encode_url(url: F.Column) -> F.Column:
    return F.replace(url, F.lit(" "), F.lit("%20"))


def fetch(manifest: DataFrame, store: DataFrame, with_content: bool = False) -> DataFrame:
    """One row per manifest entry: the fetched URL, whether a file was found, its size and MD5.

    The manifest (bounded, checked before broadcasting) is shipped to the
    tasks that scan the store, so file contents never go through a shuffle;
    entries without a file come from an anti join on the small side. Of files
    stored under one path, the latest counts.
    """
    latest = store.groupBy("path").agg(F.max(F.struct("modified_at", "file_id")).alias("_latest"))
    store = store.join(bounded_broadcast(latest.select("_latest.file_id")), "file_id", "left_semi")
    wanted = manifest.select("file_id", "url", encode_url(F.col("url")).alias("fetched_url"))
    files = store.select(
        F.col("path").alias("fetched_url"),
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        F.md5("content").alias("md5"),
        *([F.col("content")] if with_content else []),
    )
    found = files.join(bounded_broadcast(wanted), "fetched_url").select(
        "file_id", "url", "fetched_url", F.lit(True).alias("found"), "n_bytes", "md5",
        *(["content"] if with_content else []),
    )
    hits = found.select("file_id", "url", "fetched_url")
    missing = wanted.join(hits, ["file_id", "url", "fetched_url"], "left_anti").select(
        "file_id", "url", "fetched_url", F.lit(False).alias("found"),
        F.lit(None).cast("bigint").alias("n_bytes"), F.lit(None).cast("string").alias("md5"),
        *([F.lit(None).cast("binary").alias("content")] if with_content else []),
    )
    return found.unionByName(missing)


def fetch_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every manifest entry and report its size and checksum; missing files are reported."""
    return fetch(read_table(spark, data_dir, MANIFEST), read_table(spark, data_dir, STORE))


FETCH_URLS_SQL = """
SELECT m.file_id, m.url, replace(m.url, ' ', '%20') AS fetched_url, w.path IS NOT NULL AS found,
       CAST(octet_length(w.content) AS BIGINT) AS n_bytes, md5(w.content) AS md5
FROM workbook_manifest m LEFT JOIN (
  SELECT * FROM workbooks QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) = 1) w ON w.path = replace(m.url, ' ', '%20')
"""


def read_xlsx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every delivered workbook into typed sale rows; rejected workbooks listed with a reason."""
    wh = Warehouse(spark, new_workspace(spark, "read_xlsx"))
    decoded = decode_workbooks(read_table(spark, data_dir, STORE))
    rejected = decoded.filter(F.col("reject_reason").isNotNull()).select("file_id", "reject_reason")
    wh.replace("rejected_workbooks", rejected)
    return decoded.filter(F.col("reject_reason").isNull()).select("file_id", *SALES_ROW.fieldNames())


def land_workbooks(wh: Warehouse, manifest: DataFrame, store: DataFrame, landing: str) -> tuple[str, DataFrame]:
    """Fetch, decode and tag the manifest's workbooks and land them as one CSV delivery.

    Rows are tagged ``csv_file = <file_id>.csv`` after the manifest entry.
    Each source is written under its own folder of a new delivery; missing or
    unreadable workbooks are recorded in ``workbook_problems``. Returns the
    delivery folder and the landed rows read back from CSV. If no workbook gives
    a row, nothing lands and the result is empty.
    """
    fetched = fetch(manifest, store, with_content=True)
    problems = fetched.filter(~F.col("found")).select("file_id", F.lit("not found").alias("reason"))
    decoded = decode_workbooks(fetched.filter("found").select("file_id", "content"))
    problems = problems.unionByName(
        decoded.filter(F.col("reject_reason").isNotNull()).select("file_id", F.col("reject_reason").alias("reason"))
    )
    wh.replace("workbook_problems", problems)
    rows = tag_source(decoded.filter(F.col("reject_reason").isNull()), "file_id")
    if rows.isEmpty():
        return landing, conform(rows.select(*FACT_COLUMNS), SALES_FACT)
    # Delivery folders are named by landing time in milliseconds: numeric and
    # sortable, as the landing loads expect.
    delivery = f"{landing.rstrip('/')}/delivery={time.time_ns() // 1_000_000:015d}"
    write_csv(
        rows.select(*FACT_COLUMNS, source_partition(F.col("csv_file")).alias("source")).repartition("source"),
        delivery,
        partition_by=["source"],
    )
    landed = read_csv(wh.spark, f"{delivery}/source=*/*.csv", SALES_FACT).select(*FACT_COLUMNS)
    return delivery, landed


def sales_workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest's workbooks as tagged sale rows, landed as CSV for the fact load."""
    root = new_workspace(spark, "sales_workbook_load")
    wh = Warehouse(spark, root)
    manifest, store = read_table(spark, data_dir, MANIFEST), read_table(spark, data_dir, STORE)
    _, landed = land_workbooks(wh, manifest, store, root + "/landing/input")
    return landed


def sales_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbooks to landed CSV to the fact table (replacing by source) to the four summaries."""
    root = new_workspace(spark, "sales_end_to_end")
    wh = Warehouse(spark, root)
    wh.create_fact(FACT, read_table(spark, data_dir, FACT))
    manifest, store = read_table(spark, data_dir, MANIFEST), read_table(spark, data_dir, STORE)
    _, landed = land_workbooks(wh, manifest, store, root + "/landing/input")
    wh.replace_sources(FACT, landed)
    return store_summaries(wh, wh.fact(FACT))
