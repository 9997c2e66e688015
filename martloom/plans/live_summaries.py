"""The four sales summaries kept current from load to load, without reading the fact table again.

Two tables of totals lie between the fact table and the summaries, both at the grain
of month, brand and line. One holds a total for each source file, the other their
sum. A load replaces the totals of the source files that it delivers, adds up the
months these files had or have, and builds the summaries from the small second table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.operators import summaries
from martloom.operators.joins import rows_with_keys
from martloom.plans.sales import store_labelled
from martloom.plans.warehouse import Warehouse
from martloom.session import cut_lineage

BY_SOURCE, BY_MONTH = "sales_source_totals", "sales_fine_totals"
MONTH = summaries.MONTH
FINE_KEYS = [*summaries.BRAND, *summaries.LINE]


def _source_totals(rows: DataFrame) -> DataFrame:
    return summaries.with_month(rows).groupBy(*FINE_KEYS, MONTH, "csv_file").agg(F.sum("qtd_venda").alias(summaries.TOTAL))


def _month_totals(by_source: DataFrame) -> DataFrame:
    totals = by_source.groupBy(*FINE_KEYS, MONTH).agg(F.sum(summaries.TOTAL).alias(summaries.TOTAL))
    return totals.select(*FINE_KEYS, summaries.TOTAL, MONTH)


def store_totals(wh: Warehouse, fact: DataFrame) -> DataFrame:
    """Set up the tables of totals and the four summaries from the whole fact table; returns the summaries labelled."""
    by_source = wh.create_by_source(BY_SOURCE, _source_totals(fact))
    wh.create_partitioned(BY_MONTH, _month_totals(by_source), [MONTH])
    return store_labelled(wh, summaries.labelled(wh.table(BY_MONTH)))


def update_totals(wh: Warehouse, rows: DataFrame, journal: str, emptied: DataFrame | None = None) -> DataFrame:
    """Bring the summaries up to date after ``rows`` replaced all rows of their source files; returns them labelled.

    ``emptied`` lists source files (``csv_file``) that have no rows any more.

    The months to add up again are noted in the folder ``journal`` before anything
    changes. If the update is cut short and runs again with the same journal, it
    also knows months that the first attempt had already emptied.
    """
    new = cut_lineage(_source_totals(rows))
    keys = new.select("csv_file").distinct()
    if emptied is not None:
        keys = keys.unionByName(emptied.select("csv_file"))
    old = rows_with_keys(wh.rows_in_place(BY_SOURCE), keys, "csv_file")
    old.select(MONTH).unionByName(new.select(MONTH)).distinct().write.mode("append").parquet(journal)
    touched = wh.spark.read.parquet(journal).distinct()
    wh.replace_by_source(BY_SOURCE, new, emptied)
    # Months are few, and named one by one they lead Spark straight to their folders.
    months = [r[0] for r in touched.collect()]
    named = F.col(MONTH).isin([m for m in months if m is not None])
    again = wh.rows_in_place(BY_SOURCE).filter(named | F.col(MONTH).isNull() if None in months else named)
    wh.refresh_partitions(BY_MONTH, _month_totals(again), MONTH, touched)
    return store_labelled(wh, summaries.labelled(wh.table(BY_MONTH)))

