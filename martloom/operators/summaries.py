"""Quantity summaries of the sales fact table.

Groups always use the id together with its name, so one id spelled two ways
gives two groups; NULL keys form a group of their own; SUM skips NULL
quantities and is NULL for a group of NULL quantities only.

Every summary is a hash aggregate with a map-side partial step, so a hot
brand or month is collapsed before the shuffle and never lands in one task
as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martloom.functions.dates import month_bucket
from martloom.operators import exact_sums

MONTH = "mes_vendas"
BRAND = ["id_marca", "marca"]
LINE = ["id_linha", "linha"]
TOTAL = "total_qtd_vendas"

# Key columns of each stored summary, in column order.
SUMMARY_KEYS: dict[str, list[str]] = {
    "sales_by_month_year": [MONTH],
    "sales_by_brand_line": BRAND + LINE,
    "sales_by_brand_month": [MONTH] + BRAND,
    "sales_by_line_month": [MONTH] + LINE,
}
ALL_KEYS = [MONTH] + BRAND + LINE


def with_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn(MONTH, month_bucket("data_venda"))


def total_by(fact: DataFrame, keys: list[str]) -> DataFrame:
    """SUM(qtd_venda) per distinct ``keys``; ``mes_vendas`` is derived from ``data_venda``."""
    src = with_month(fact) if MONTH in keys else fact
    return src.groupBy(*keys).agg(F.sum("qtd_venda").alias(TOTAL))


def summary(fact: DataFrame, name: str) -> DataFrame:
    """One of the four stored summaries, by table name."""
    return total_by(fact, SUMMARY_KEYS[name])


def fine_totals(fact: DataFrame) -> DataFrame:
    """Totals at month x brand x line grain, from which every coarser summary re-aggregates.

    The result is bounded by the number of distinct key combinations, not by
    the number of fact rows.
    """
    return (
        with_month(fact)
        .groupBy(*ALL_KEYS)
        .agg(F.sum("qtd_venda").alias(TOTAL), F.count(F.lit(1)).alias("n_rows"))
    )


def _grouping_label(gid: F.Column) -> F.Column:
    # grouping_id() sets one bit per rolled-up column, the first key column
    # being the most significant: (mes_vendas, id_marca, marca, id_linha, linha).
    label = F.lit(None).cast("string")
    for name, keys in SUMMARY_KEYS.items():
        bits = sum(1 << (len(ALL_KEYS) - 1 - i) for i, k in enumerate(ALL_KEYS) if k not in keys)
        label = F.when(gid == bits, F.lit(name)).otherwise(label)
    return label


def consolidate(fact: DataFrame) -> DataFrame:
    """The four summaries as one labelled DataFrame from a single read of ``fact``.

    The fact table is aggregated once to the fine grain; the four grouping sets
    then re-aggregate that small result. Key columns a summary lacks are NULL,
    and the label comes from ``grouping_id()``, never from a NULL key.
    """
    return labelled(fine_totals(fact))


def consolidate_exactly(fact: DataFrame) -> DataFrame:
    """The four summaries with totals that are the same to the last bit however ``fact`` is stored.

    Parts of values are added as whole numbers at the fine grain and again in each
    grouping set; only the finished sums are rounded.
    """
    keys = [*ALL_KEYS, exact_sums.UNIT]
    fine = exact_sums.split(with_month(fact), "qtd_venda").groupBy(*keys).agg(*exact_sums.add_parts())
    sets = [[F.col(k) for k in (*own, exact_sums.UNIT)] for own in SUMMARY_KEYS.values()]
    parts = fine.groupingSets(sets, *keys).agg(*exact_sums.add_parts(), F.grouping_id().alias("_gid"))
    # The unit is in every set, so its bit is the last and never set.
    named = parts.withColumn("summary", _grouping_label(F.shiftright("_gid", 1)))
    return exact_sums.total(named, ["summary", *ALL_KEYS], TOTAL)


def labelled(fine: DataFrame) -> DataFrame:
    """The four summaries from totals at the fine grain."""
    sets = [[F.col(k) for k in keys] for keys in SUMMARY_KEYS.values()]
    grouped = fine.groupingSets(sets, *ALL_KEYS).agg(
        F.sum(TOTAL).alias(TOTAL), F.grouping_id().alias("_gid")
    )
    return grouped.select(_grouping_label(F.col("_gid")).alias("summary"), *ALL_KEYS, TOTAL)


def brand_line_cube(fact: DataFrame) -> DataFrame:
    """Totals and row counts for every subset of {brand, line, month}.

    ``level`` has bit 4 set when the brand is rolled up, 2 for the line and 1
    for the month.
    """
    fine = fine_totals(fact)
    parts = {"brand": BRAND, "line": LINE, "month": [MONTH]}
    sets = []
    for mask in range(8):
        keys = []
        if not mask & 4:
            keys += parts["brand"]
        if not mask & 2:
            keys += parts["line"]
        if not mask & 1:
            keys += parts["month"]
        sets.append([F.col(k) for k in keys])
    grouped = fine.groupingSets(sets, *BRAND, *LINE, MONTH).agg(
        F.sum(TOTAL).alias(TOTAL),
        F.sum("n_rows").alias("n_rows"),
        (F.grouping("id_marca") * 4 + F.grouping("id_linha") * 2 + F.grouping(MONTH)).cast("int").alias("level"),
    )
    return grouped.select("level", *BRAND, *LINE, MONTH, TOTAL, "n_rows")


def reconcile(fact: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Per summary: group count, its grand total and the fact table's grand total.

    The fact table's grand total is one more (empty) grouping set of the same
    aggregate, so the fact table is scanned once.
    """
    fine = fine_totals(fact)
    sets = [[F.col(k) for k in keys] for keys in SUMMARY_KEYS.values()] + [[]]
    grouped = fine.groupingSets(sets, *ALL_KEYS).agg(F.sum(TOTAL).alias(TOTAL), F.grouping_id().alias("_gid"))
    # The empty grouping set has no summary label: it is the fact table's total.
    labelled = grouped.select(_grouping_label(F.col("_gid")).alias("summary"), TOTAL)
    stats = labelled.groupBy("summary").agg(
        F.count(F.lit(1)).alias("n_groups"), F.sum(TOTAL).alias("summary_total")
    )
    # Every summary gets a row, with zero groups when the fact table is empty.
    names = fact.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(n) for n in SUMMARY_KEYS])).alias("summary"),
        F.lit(0).cast("bigint").alias("n_groups"),
        F.lit(None).cast("double").alias("summary_total"),
    )
    both = stats.unionByName(names).groupBy("summary").agg(
        F.sum("n_groups").alias("n_groups"), F.sum("summary_total").alias("summary_total")
    )
    # Five rows at most: a global window is cheaper than a join here.
    everything = F.max(F.when(F.col("summary").isNull(), F.col("summary_total"))).over(Window.partitionBy())
    out = both.withColumn("fact_total", everything).filter(F.col("summary").isNotNull())
    a, b = F.col("summary_total"), F.col("fact_total")
    close = F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
    matches = F.when(a.isNull() & b.isNull(), True).otherwise(F.coalesce(close, F.lit(False)))
    return out.select("summary", "n_groups", "summary_total", "fact_total", matches.alias("matches"))


def daily_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("data_venda").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("qtd_venda").alias(TOTAL)
    )
