"""Ids whose names differ in a letter or two, probably one thing entered twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REACH = 2


def _shortened(name: Column) -> Column:
    """``name`` without any one of its characters, each way once."""
    places = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))))


def near_names(named: DataFrame, key: str, name: str) -> DataFrame:
    """Pairs of different ``key`` values with the smallest ``distance`` of their names, if that is two edits or fewer.

    Two names that are at most two edits apart have a common form in which each lacks
    two characters at most. So names are joined by those forms, and only pairs that
    share one are compared; two names of at most two characters are always near.
    """
    names = named.select(key, name).distinct()
    once = F.array_union(F.array(F.col(name)), _shortened(F.col(name)))
    forms = names.select(key, name, F.explode(once).alias("_once"))
    forms = forms.select(key, name, F.explode(F.array_union(F.array("_once"), _shortened(F.col("_once")))).alias("_form"))
    forms = forms.select(key, name, F.xxhash64("_form").alias("_form")).distinct()
    left = forms.select(F.col(key).alias(f"{key}_a"), F.col(name).alias("_a"), "_form")
    right = forms.select(F.col(key).alias(f"{key}_b"), F.col(name).alias("_b"), "_form")
    pairs = left.join(right, "_form").filter(F.col(f"{key}_a") < F.col(f"{key}_b")).drop("_form").distinct()
    distance = pairs.withColumn("distance", F.levenshtein("_a", "_b", REACH)).filter("distance >= 0")
    return distance.groupBy(f"{key}_a", f"{key}_b").agg(F.min("distance").alias("distance"))
