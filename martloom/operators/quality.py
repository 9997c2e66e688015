"""Data-quality reports over the sales fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martloom.functions.dates import file_year
from martloom.schemas import FACT_COLUMNS


def duplicate_rows(fact: DataFrame) -> DataFrame:
    """Distinct rows occurring at least twice (NULL equal to NULL), with their multiplicity.

    Partial aggregation collapses copies map-side, so a row repeated a
    billion times costs one shuffled record per task.
    """
    return (
        fact.groupBy(*FACT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .filter(F.col("n_copies") >= 2)
    )


def spellings(fact: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Every name used for each non-NULL id, with usage and the id's number of spellings."""
    per_name = (
        fact.filter(F.col(id_col).isNotNull())
        .groupBy(id_col, name_col)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("data_venda").alias("first_sale"),
            F.max("data_venda").alias("last_sale"),
        )
    )
    # Each row is one distinct spelling (NULL included), so a count per id is exact.
    n_spellings = F.count(F.lit(1)).over(Window.partitionBy(id_col))
    return per_name.withColumn("n_spellings", n_spellings)


def late_rows(fact: DataFrame) -> DataFrame:
    """Rows dated in another year than the one their source file is named for."""
    fy = file_year("csv_file")
    out = fact.withColumn("file_year", fy)
    out = out.filter(
        F.col("data_venda").isNotNull()
        & F.col("file_year").isNotNull()
        & (F.year("data_venda") != F.col("file_year"))
    )
    return out.select(*FACT_COLUMNS, "file_year", (F.col("file_year") - F.year("data_venda")).alias("years_off"))


def source_audit(fact: DataFrame) -> DataFrame:
    """Per source file: counts of rows, gaps, negatives and late rows, and the sale-date range."""
    fy = file_year("csv_file")
    late = F.when(fy.isNotNull(), (F.year("data_venda") != fy).cast("int"))

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return fact.groupBy("csv_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_if(F.col("id_marca").isNull() | F.col("id_linha").isNull()).alias("n_null_keys"),
        count_if(F.col("qtd_venda").isNull()).alias("n_null_qty"),
        count_if(F.col("qtd_venda") < 0).alias("n_negative"),
        F.min("data_venda").alias("first_sale"),
        F.max("data_venda").alias("last_sale"),
        # NULL when the file name carries no year; rows without a date never count.
        F.when(F.max(fy.isNotNull().cast("int")) == 1, F.coalesce(F.sum(late), F.lit(0)))
        .cast("bigint")
        .alias("n_late"),
        F.sum("qtd_venda").alias("total_qtd_vendas"),
    )
