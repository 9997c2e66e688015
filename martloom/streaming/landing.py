"""Continuous loads of landed sales deliveries.

Deliveries land as files under a landing folder, each delivery in its own new
folder (a re-delivered file never reuses a path, so the file source never
skips it). The streams below read that folder, keep their progress in a
checkpoint, and write through ``foreachBatch`` so that each micro-batch is
applied exactly once in effect: a replayed batch rewrites the same outputs.
No watermark is used: a correction of any age must still apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martloom.functions.dates import month_bucket
from martloom.operators.batches import latest_delivery_rows, validate
from martloom.operators.joins import bounded_broadcast, rows_with_keys
from martloom.plans import live_summaries
from martloom.plans.warehouse import Warehouse, source_partition
from martloom.schemas import FACT_COLUMNS
from martloom.sources.csv import with_dialect

LANDED_SCHEMA = (
    "delivery_id bigint, landed_at timestamp, file_path string, line_no bigint, id_marca string, "
    "marca string, id_linha string, linha string, data_venda string, qtd_venda string, csv_file string"
)


# Fields of a landed CSV file, all kept as text for strict parsing later.
LANDED_TEXT_SCHEMA = (
    "id_marca string, marca string, id_linha string, linha string, data_venda string, qtd_venda string, "
    "csv_file string"
)


def landed_stream(spark: SparkSession, landing: str, fmt: str = "csv") -> DataFrame:
    """Every landed file under ``landing``, as a stream of landed lines.

    ``csv``: header-first CSV files in ``delivery=<id>/`` folders; the delivery
    id comes from the folder name and the landing time from the file's
    modification time. ``parquet``: files that already carry the delivery
    columns. There is no cap on files per trigger, so a delivery is never
    split across micro-batches.
    """
    if fmt == "parquet":
        return spark.readStream.schema(LANDED_SCHEMA).option("recursiveFileLookup", True).parquet(landing)
    reader = spark.readStream.schema(LANDED_TEXT_SCHEMA).option("recursiveFileLookup", True)
    return _with_delivery(with_dialect(reader.option("pathGlobFilter", "*.csv")).csv(landing))


def landed_batches(spark: SparkSession, landing: str) -> DataFrame:
    """Every landed CSV file under ``landing`` read at once, with the columns a landing load takes."""
    reader = spark.read.schema(LANDED_TEXT_SCHEMA).option("recursiveFileLookup", True)
    files = with_dialect(reader.option("pathGlobFilter", "*.csv")).option("mode", "FAILFAST").csv(landing)
    return _with_delivery(files)


def _with_delivery(files: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")
    return files.select(
        F.regexp_extract(path, r"delivery=([0-9]+)", 1).try_cast("bigint").alias("delivery_id"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        path.alias("file_path"),
        F.lit(None).cast("bigint").alias("line_no"),
        *[F.col(c) for c in FACT_COLUMNS],
    )


# Sources of one micro-batch up to which their staged rows are found by folder.
MAX_PRUNED_SOURCES = 10_000


def staged_rows(spark: SparkSession, outputs: str, keys: DataFrame, batch_id: int) -> DataFrame:
    """Rows staged up to ``batch_id`` of the source files in ``keys``, a table of their partition keys.

    Staged rows lie in a folder for each source, so those of other sources aren't read.
    """
    staged = spark.read.parquet(f"{outputs}/staged").filter(F.col("batch") <= batch_id)
    some = [r[0] for r in keys.limit(MAX_PRUNED_SOURCES + 1).collect()]
    if len(some) > MAX_PRUNED_SOURCES:
        return rows_with_keys(staged, keys, "source_file").drop("source_file")
    return staged.filter(F.col("source_file").isin(some)).drop("source_file")


def not_withdrawn(wh: Warehouse, fact_table: str, staged: DataFrame) -> DataFrame:
    """``staged`` without the rows of withdrawn deliveries; rows that landed again after the withdrawal count."""
    if not wh.exists(withdrawn_table(fact_table)):
        return staged
    gone = wh.table(withdrawn_table(fact_table)).groupBy(F.col("delivery_id").alias("_gone")).agg(F.max("last_batch").alias("_last"))
    same = F.col("delivery_id").eqNullSafe(F.col("_gone")) & (F.col("batch") <= F.col("_last"))
    return staged.join(bounded_broadcast(gone), same, "left_anti")


def withdrawn_table(fact_table: str) -> str:
    """The table that lists the withdrawn deliveries of ``fact_table`` with the last batch they don't count in."""
    return f"{fact_table}_withdrawn"


def _batch_folder(root: str, name: str, batch_id: int) -> str:
    return f"{root}/{name}/batch={batch_id:012d}"


def apply_deliveries(wh: Warehouse, fact_table: str, outputs: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Apply one micro-batch of landed rows to the stored fact table; returns the rows that replaced others.

    Rows are parsed and checked; invalid rows and rows without a source file
    go to quarantine. The others are staged. For every source file in the batch
    the latest delivery staged so far counts, with the parts of it that earlier
    batches brought; its rows replace the stored rows of that source, dropping
    months it no longer covers. So a delivery may be split over batches, and an
    older one that arrives late changes nothing. Withdrawn deliveries don't count
    (see :func:`martloom.streaming.withdrawals.withdraw_delivery`). Everything is written per batch
    id, so replaying a batch leaves the same tables.
    """
    checked = validate(batch).persist()
    try:
        bad = checked.filter(~F.col("valid") | F.col("csv_file").isNull())
        bad.write.mode("overwrite").parquet(_batch_folder(outputs, "quarantine", batch_id))
        good = checked.filter(F.col("valid") & F.col("csv_file").isNotNull())
        good = good.withColumn("source_file", source_partition(F.col("csv_file")))
        if good.isEmpty():
            counted = good.select(*FACT_COLUMNS)
        else:
            good.hint("rebalance", "source_file").write.partitionBy("source_file").mode("overwrite").parquet(
                _batch_folder(outputs, "staged", batch_id)
            )
            keys = good.select("source_file").distinct()
            staged = not_withdrawn(wh, fact_table, staged_rows(batch.sparkSession, outputs, keys, batch_id))
            counted = latest_delivery_rows(staged).select(*FACT_COLUMNS)
            wh.replace_sources(fact_table, counted)
        archive = checked.groupBy("delivery_id", "landed_at", "file_path").agg(
            F.count(F.lit(1)).alias("n_lines"), F.sum(F.col("valid").cast("int")).alias("n_valid")
        )
        archive.write.mode("overwrite").parquet(_batch_folder(outputs, "archive", batch_id))
        return counted
    finally:
        checked.unpersist()


def start_fact_load(
    wh: Warehouse,
    fact_table: str,
    landing: str,
    checkpoint: str,
    outputs: str,
    available_now: bool = True,
    fmt: str = "csv",
    with_summaries: bool = False,
) -> StreamingQuery:
    """Stream landed deliveries into the stored fact table, replacing rows by source file.

    Each micro-batch goes through :func:`apply_deliveries`; the checkpoint
    records which landed files were loaded, so a restart resumes after them.
    ``with_summaries`` keeps the four summary tables current as well; they must
    have been set up by :func:`martloom.plans.live_summaries.store_totals`.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = apply_deliveries(wh, fact_table, outputs, batch, batch_id)
        if with_summaries:
            live_summaries.update_totals(wh, rows, _batch_folder(outputs, "touched_months", batch_id))

    stream = landed_stream(wh.spark, landing, fmt)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_monthly_totals(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    outputs: str,
    available_now: bool = True,
    fmt: str = "csv",
    state_partitions: int = 8,
) -> StreamingQuery:
    """Running monthly totals of every valid landed row (no replacement), kept as streaming state.

    The state holds one row per month, so it stays small; the checkpoint makes
    a restart neither lose nor double count a delivery. Each micro-batch
    writes the complete current totals to its own folder; the latest folder
    is the result.
    """
    # The state holds one row per month whatever the data size (rows are
    # pre-aggregated in each task before the shuffle), so it gets a small,
    # fixed number of partitions. The stream runs in its own session so the
    # caller's settings stay untouched; the checkpoint keeps the count.
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    valid = validate(landed_stream(session, landing, fmt)).filter("valid")
    totals = valid.groupBy(month_bucket("data_venda").alias("mes_vendas")).agg(
        F.sum("qtd_venda").alias("total_qtd_vendas"), F.count(F.lit(1)).alias("n_rows")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(outputs, "monthly_totals", batch_id))

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_published(spark: SparkSession, outputs: str, name: str) -> DataFrame:
    """The output of the last micro-batch that published ``name``."""
    listing = spark.read.parquet(f"{outputs}/{name}").select("batch").distinct()
    last = listing.agg(F.max("batch")).first()[0]
    return spark.read.parquet(f"{outputs}/{name}").filter(F.col("batch") == last).drop("batch")
