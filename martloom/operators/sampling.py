"""A small weighted sample that stands for a large table in sums of one of its columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.session import cut_lineage


def priority_sample(rows: DataFrame, value: str, k: int, seed: int = 0) -> DataFrame:
    """``k`` rows of ``rows`` at most, each with the ``weight`` that its ``value`` gets in sums.

    Each row draws a random number and has the priority ``|value| / number``; the k
    highest stay. Large values are nearly sure to stay and keep weight 1, small ones
    stand for others like them. A sum of weight times value over any part of the sample
    is an unbiased estimate of that part's total, with a standard deviation of about
    ``sqrt(a * A / k)``, where ``a`` sums up the absolute values of the part and ``A``
    those of all rows. Rows without a finite value other than zero add nothing to
    sums and are left out. Tasks send on their own k highest rows only.
    """
    size = F.abs(F.col(value))
    drawn = rows.filter((size > 0) & (size < float("inf"))).withColumn("_priority", size / (1 - F.rand(seed)))
    best = cut_lineage(drawn.orderBy(F.desc("_priority")).limit(k + 1))
    if best.count() <= k:
        return best.withColumn("weight", F.lit(1.0)).drop("_priority")
    threshold = best.agg(F.min("_priority")).first()[0]
    kept = best.orderBy(F.desc("_priority")).limit(k)
    return kept.withColumn("weight", F.greatest(F.lit(1.0), F.lit(threshold) / size)).drop("_priority")
