"""Sums of doubles that don't depend on the order or the partitioning of the rows.

Floating-point addition rounds at every step, so a plain sum can change in its last
digits whenever rows are stored another way. Here each value is split into whole
numbers of 18 binary digits, which are added exactly, and the total is rounded once
at the end. A column pair is all that a group needs: values of like size share the
unit that their whole numbers count.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 18  # digits in a part: sums of 2**44 parts fit a bigint
PARTS = 4  # that hold the 53 digits of any double, wherever its first one is
LOWEST = 1134  # binary places behind the point of the smallest part of any double
UNIT, SPECIAL = "_unit", "_special"
SUMS = [f"_part{i}" for i in range(PARTS)]


def split(rows: DataFrame, value: str) -> DataFrame:
    """``rows`` with the exact parts of ``value`` and their unit, or a value that isn't finite as such."""
    x = F.col(value)
    finite = F.abs(x) < float("inf")
    unit = F.when(x == 0, 0).when(finite, F.floor(F.log2(F.abs(x)) / BITS)).cast("int")
    # By two steps, as the power itself can be out of range. Scaling by a power of two is exact.
    half = F.pow(F.lit(2.0), -F.col(UNIT) * (BITS // 2))
    rows = rows.withColumns({UNIT: unit, SPECIAL: F.when(~finite | F.isnan(x), x)}).withColumn("_rest", x * half * half)
    for name in SUMS:
        whole = F.when(F.col(UNIT).isNotNull(), F.col("_rest").cast("bigint"))
        rows = rows.withColumn(name, whole).withColumn("_rest", (F.col("_rest") - F.col(name)) * (1 << BITS))
    return rows.drop("_rest")


def add_parts() -> list[Column]:
    """Aggregates that add up parts, for rows grouped by ``UNIT`` and other keys; can be applied again to their own result."""
    return [F.sum(c).alias(c) for c in [*SUMS, SPECIAL]]


def round_once(units: list[int]) -> float:
    """The double nearest to a sum that is given as unit and parts, one after another."""
    total = 0
    for at in range(0, len(units), PARTS + 1):
        unit, *parts = (int(v) for v in units[at : at + PARTS + 1])
        total += sum(part << (BITS * (unit - i) + LOWEST) for i, part in enumerate(parts))
    try:
        return total / (1 << LOWEST)  # a quotient of whole numbers is rounded correctly
    except OverflowError:
        return float("inf") if total > 0 else float("-inf")


@functools.cache
def _round_udf():
    return F.pandas_udf(lambda totals: totals.map(round_once, na_action="ignore").astype(float), "double")


def total(parts: DataFrame, keys: list[str], name: str) -> DataFrame:
    """One row per ``keys`` with the rounded sum ``name`` of added-up ``parts``: NULL if the group has only NULLs.

    A group has a row for each unit, a hundred at most.
    """
    unit = F.when(F.col(UNIT).isNotNull(), F.array(F.col(UNIT).cast("bigint"), *SUMS))
    grouped = parts.groupBy(*keys).agg(F.flatten(F.collect_list(unit)).alias("_units"), F.sum(SPECIAL).alias(SPECIAL))
    rounded = F.when(F.size("_units") > 0, _round_udf()(F.col("_units")))
    return grouped.select(*keys, F.coalesce(SPECIAL, rounded).alias(name))
