"""Month-by-month analytics over the sales fact table.

All of them start from monthly totals per group (rows with a NULL sale date
left out), which are bounded by groups x months. The windows that follow
partition by group or by month over that small aggregate, so no window ever
sees raw fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martloom.functions.dates import month_bucket, month_index
from martloom.operators.summaries import BRAND, LINE, MONTH

MONTH_TOTAL = "month_total"


def monthly_totals(fact: DataFrame, keys: list[str], alias: str = MONTH_TOTAL) -> DataFrame:
    """SUM(qtd_venda) per group and sale month; NULL when the month's quantities are all NULL."""
    return (
        fact.filter(F.col("data_venda").isNotNull())
        .withColumn(MONTH, month_bucket("data_venda"))
        .groupBy(*keys, MONTH)
        .agg(F.sum("qtd_venda").alias(alias))
    )


def brand_month_share(fact: DataFrame) -> DataFrame:
    bm = monthly_totals(fact, BRAND, "brand_total")
    month_total = F.sum("brand_total").over(Window.partitionBy(MONTH))
    out = bm.withColumn("month_total", month_total)
    share = F.when(F.col("month_total") != 0, F.col("brand_total") / F.col("month_total"))
    return out.select(MONTH, *BRAND, "brand_total", "month_total", share.alias("share"))


def brand_running_total(fact: DataFrame) -> DataFrame:
    w = Window.partitionBy(*BRAND).orderBy(MONTH).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bm = monthly_totals(fact, BRAND)
    # SUM skips NULL totals and stays NULL only while every total so far is NULL.
    return bm.select(*BRAND, MONTH, MONTH_TOTAL, F.sum(MONTH_TOTAL).over(w).alias("running_total"))


def line_month_over_month(fact: DataFrame) -> DataFrame:
    w = Window.partitionBy(*LINE).orderBy(MONTH)
    lm = monthly_totals(fact, LINE)
    out = lm.select(
        *LINE,
        MONTH,
        MONTH_TOTAL,
        F.lag(MONTH).over(w).alias("prev_mes"),
        F.lag(MONTH_TOTAL).over(w).alias("prev_total"),
    )
    return out.withColumn("change", F.col(MONTH_TOTAL) - F.col("prev_total"))


def line_year_over_year(fact: DataFrame) -> DataFrame:
    lm = monthly_totals(fact, LINE).withColumn("_t", month_index(MONTH))
    # A range frame of exactly twelve months back holds at most that one month.
    w = Window.partitionBy(*LINE).orderBy("_t").rangeBetween(-12, -12)
    out = lm.withColumn("last_year_total", F.max(MONTH_TOTAL).over(w))
    growth = F.when(F.col("last_year_total") != 0, F.col(MONTH_TOTAL) / F.col("last_year_total") - 1)
    return out.select(*LINE, MONTH, MONTH_TOTAL, "last_year_total", growth.alias("growth"))


def top_brands_by_month(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest brands of each month (a top-k report, so the limit is the feature)."""
    bm = monthly_totals(fact, BRAND, "total_qtd_vendas")
    w = Window.partitionBy(MONTH).orderBy(
        F.col("total_qtd_vendas").desc_nulls_last(),
        F.col("id_marca").asc_nulls_last(),
        F.col("marca").asc_nulls_last(),
    )
    ranked = bm.withColumn("rank_no", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank_no") <= k).select(MONTH, "rank_no", *BRAND, "total_qtd_vendas")


def line_forecast(fact: DataFrame, horizon: int = 3, base_year: int = 2017) -> DataFrame:
    """Least-squares straight line through each product line's monthly totals, projected ahead."""
    lm = monthly_totals(fact, LINE).filter(F.col(MONTH_TOTAL).isNotNull())
    lm = lm.withColumn("_t", month_index(MONTH, base_year).cast("double"))
    fits = (
        lm.groupBy(*LINE)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.regr_slope(MONTH_TOTAL, "_t").alias("slope"),
            F.regr_intercept(MONTH_TOTAL, "_t").alias("intercept"),
            F.max(MONTH).alias("_last"),
        )
        .filter(F.col("_n") >= 2)
    )
    ahead = fits.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    ahead = ahead.withColumn(MONTH, F.add_months("_last", F.col("_k")))
    t = month_index(MONTH, base_year).cast("double")
    return ahead.select(
        *LINE, MONTH, (F.col("intercept") + F.col("slope") * t).alias("forecast"), "slope", "intercept"
    )


def anomalous_months(fact: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Line-months whose total lies more than ``threshold`` population SDs from the line's mean month."""
    lm = monthly_totals(fact, LINE).filter(F.col(MONTH_TOTAL).isNotNull())
    w = Window.partitionBy(*LINE)
    stats = lm.withColumn("mean_total", F.avg(MONTH_TOTAL).over(w)).withColumn(
        "_sd", F.stddev_pop(MONTH_TOTAL).over(w)
    )
    z = (F.col(MONTH_TOTAL) - F.col("mean_total")) / F.col("_sd")
    flagged = stats.filter(
        (F.col("_sd") > 0) & (F.abs(F.col(MONTH_TOTAL) - F.col("mean_total")) > threshold * F.col("_sd"))
    )
    return flagged.select(*LINE, MONTH, F.col(MONTH_TOTAL).alias("month_total"), "mean_total", z.alias("z"))
