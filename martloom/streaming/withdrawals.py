"""Taking a faulty delivery back out of the fact table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.operators.batches import latest_delivery_rows, source_keys
from martloom.operators.joins import delete_by_keys, rows_with_keys
from martloom.plans import live_summaries
from martloom.plans.warehouse import Warehouse
from martloom.schemas import FACT_COLUMNS
from martloom.session import cut_lineage
from martloom.streaming.landing import not_withdrawn, withdrawn_table


def withdraw_delivery(
    wh: Warehouse, fact_table: str, outputs: str, delivery_id: int, originals: DataFrame, with_summaries: bool = False
) -> DataFrame:
    """Make the fact table what it would be had ``delivery_id`` never landed; returns the table.

    Where the delivery's rows of a source file are the ones in place, the rows of
    the latest other delivery of that file return, or else those of
    ``originals``, the fact rows from before the first delivery. A file that neither
    holds is gone. All other files keep their rows untouched.

    ``outputs`` is the folder of the continuous load. The load goes on after the
    withdrawal without the delivery, also when older deliveries of the same files
    arrive; it loads the delivery again only if it lands once more. Withdraw between two
    runs of the load. A withdrawal that was cut short can be run again.
    ``with_summaries`` updates the summary tables that follow the load.
    """
    try:
        staged = wh.spark.read.parquet(f"{outputs}/staged")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return wh.fact(fact_table)  # no valid row ever landed
    faulty = F.col("delivery_id") == delivery_id
    last_batch = staged.filter(faulty).agg(F.max("batch")).first()[0]
    if last_batch is None:
        return wh.fact(fact_table)

    touched = staged.filter(faulty).select("source_file").distinct()
    loaded = not_withdrawn(wh, fact_table, rows_with_keys(staged, touched, "source_file"))
    newest = loaded.groupBy("csv_file").agg(F.max(F.struct("landed_at", "delivery_id")).alias("newest"))
    held = cut_lineage(newest.filter(F.col("newest.delivery_id") == delivery_id).select("csv_file"))
    others = rows_with_keys(loaded.filter(~F.coalesce(faulty, F.lit(False))), held, "csv_file")
    earlier = cut_lineage(latest_delivery_rows(others).select(*FACT_COLUMNS))
    missing = cut_lineage(delete_by_keys(held, source_keys(earlier), "csv_file"))
    restored = cut_lineage(earlier.unionByName(rows_with_keys(originals, missing, "csv_file").select(*FACT_COLUMNS)))
    emptied = cut_lineage(delete_by_keys(missing, source_keys(restored), "csv_file"))

    wh.replace_sources(fact_table, restored, emptied)
    if with_summaries:
        live_summaries.update_totals(wh, restored, f"{outputs}/touched_months/withdrawal={delivery_id}-{last_batch}", emptied)
    wh.append(
        withdrawn_table(fact_table),
        wh.spark.range(1).select(F.lit(delivery_id).cast("bigint").alias("delivery_id"), F.lit(last_batch).cast("bigint").alias("last_batch")),
    )
    return wh.fact(fact_table)
