"""Replacing a source file's rows in the fact table, as DataFrame transforms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.functions.dates import month_bucket
from martloom.operators.batches import latest_delivery_rows, source_keys, validate
from martloom.operators.joins import bounded_broadcast, delete_by_keys
from martloom.schemas import FACT_COLUMNS
from martloom.session import cut_lineage


def counted_batch_rows(batches: DataFrame) -> DataFrame:
    """Typed, valid batch rows that a load applies (latest delivery per source, plus NULL-source rows).

    The typed rows are stored first: choosing the deliveries reads them several times.
    """
    return latest_delivery_rows(cut_lineage(validate(batches)))


def replace_by_source(fact: DataFrame, rows: DataFrame) -> DataFrame:
    """``fact`` without the rows of every source file present in ``rows``, plus ``rows``.

    Bag semantics on both sides; fact rows with a NULL source always stay.
    """
    keys = source_keys(rows)
    survivors = delete_by_keys(fact.select(*FACT_COLUMNS), keys, "csv_file")
    return survivors.unionByName(rows.select(*FACT_COLUMNS))


def stale_source_months(fact: DataFrame, rows: DataFrame) -> DataFrame:
    """(csv_file, month) pairs stored for a reloaded source that its new rows no longer cover."""
    covered = cut_lineage(
        rows.filter(F.col("csv_file").isNotNull())
        .select("csv_file", month_bucket("data_venda").alias("mes_vendas"))
        .distinct()
    )
    keys = bounded_broadcast(source_keys(covered))
    stored = (
        fact.join(keys, "csv_file", "left_semi")
        .withColumn("mes_vendas", month_bucket("data_venda"))
        .groupBy("csv_file", "mes_vendas")
        .agg(F.count(F.lit(1)).alias("n_stored_rows"))
    )
    # A NULL month is a month of its own, so the months compare NULL-safe.
    cond = (stored["csv_file"] == covered["csv_file"]) & stored["mes_vendas"].eqNullSafe(covered["mes_vendas"])
    return stored.join(covered, cond, "left_anti")
