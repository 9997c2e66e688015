"""Episode pages exploded into item rows as they arrive, each page URL taken once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martloom.operators.pages import EPISODE_ITEM_FIELDS, explode_items

PAGE_SCHEMA = "show_id string, page_no int, page_url string, fetched_at timestamp, body string"
SEEN_SCHEMA = "page_url string, fetched_at timestamp"


def start_page_items(
    spark: SparkSession, landing: str, checkpoint: str, outputs: str, available_now: bool = True
) -> StreamingQuery:
    """Stream landed pages to item rows, ignoring any page URL seen in an earlier fetch.

    The set of seen URLs is a table of its own (one folder per micro-batch),
    so it survives restarts and grows with distinct URLs only. Within a
    micro-batch the earliest fetch of a URL wins; a URL already in the seen
    table from an earlier batch is skipped. Items and seen URLs are written
    per batch id, so a replayed batch rewrites the same folders.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("page_url").agg(
            F.min_by(F.struct("fetched_at", "body"), F.struct("fetched_at", F.sha2("body", 256))).alias("p")
        )
        first = first.select("page_url", F.col("p.fetched_at").alias("fetched_at"), F.col("p.body").alias("body"))
        earlier = spark.read.parquet(seen_root).filter(F.col("batch") < batch_id).select("page_url")
        first = first.join(earlier, "page_url", "left_anti").persist()
        try:
            items = explode_items(first, "body", ["page_url"], ("items",), EPISODE_ITEM_FIELDS)
            items.write.mode("overwrite").parquet(f"{outputs}/page_items/batch={batch_id:012d}")
            first.select("page_url", "fetched_at").write.mode("overwrite").parquet(
                f"{seen_root}/batch={batch_id:012d}"
            )
        finally:
            first.unpersist()

    seen_root = f"{outputs}/seen_pages"
    # An empty seed makes the seen table readable before the first batch; a
    # restart leaves it as it is.
    spark.createDataFrame([], SEEN_SCHEMA).write.mode("ignore").parquet(f"{seen_root}/batch=-1")
    stream = spark.readStream.schema(PAGE_SCHEMA).option("recursiveFileLookup", True).parquet(landing)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def page_items(spark: SparkSession, outputs: str) -> DataFrame:
    """All item rows written so far."""
    return spark.read.parquet(f"{outputs}/page_items").drop("batch")
