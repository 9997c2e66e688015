"""Alerts on episodes that mention a keyword, raised once as episode pages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martloom.operators.episodes import keyword_rows
from martloom.operators.pages import EPISODE_ITEM_FIELDS, explode_items
from martloom.streaming.pages import PAGE_SCHEMA

ALERT_SCHEMA = "id string, first_seen_on date, show_id string, name string"


def start_keyword_alerts(
    known: DataFrame, keyword: str, landing: str, checkpoint: str, outputs: str, available_now: bool = True
) -> StreamingQuery:
    """Stream landed pages to one alert per episode that mentions ``keyword``.

    Episodes whose stored row in ``known`` already mentions it give no alert.
    Every page counts, also a page fetched again, since it may list new episodes
    or new texts. Alerts are written per batch id and leave out those of earlier
    batches, so a replayed batch or a restart neither loses nor repeats one.
    """
    spark = known.sparkSession
    alerts = f"{outputs}/alerts"

    def apply(batch: DataFrame, batch_id: int) -> None:
        items = explode_items(batch, "body", ["show_id", "fetched_at"], ("items",), EPISODE_ITEM_FIELDS)
        first = (
            keyword_rows(items, keyword)
            .filter(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.min(F.struct(F.col("fetched_at").isNull(), "fetched_at", "show_id", "name")).alias("_first"))
            .select("id", F.to_date("_first.fetched_at").alias("first_seen_on"), "_first.show_id", "_first.name")
        )
        raised = spark.read.parquet(alerts).filter(F.col("batch") < batch_id).select("id")
        new = first.join(keyword_rows(known, keyword).select("id"), "id", "left_anti").join(raised, "id", "left_anti")
        new.write.mode("overwrite").parquet(f"{alerts}/batch={batch_id:012d}")

    # An empty seed makes the alerts readable before the first batch.
    spark.createDataFrame([], ALERT_SCHEMA).write.mode("ignore").parquet(f"{alerts}/batch=-1")
    stream = spark.readStream.schema(PAGE_SCHEMA).option("recursiveFileLookup", True).parquet(landing)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def keyword_alerts(spark: SparkSession, outputs: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.parquet(f"{outputs}/alerts").drop("batch")
