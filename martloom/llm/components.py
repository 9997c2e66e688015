"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.session import cut_lineage


def connected_components(edges: DataFrame, low: str = "a", high: str = "b") -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node of ``edges``.

    Each step hangs a node's larger neighbours, then its smaller ones, under the
    smallest node it knows of, so a graph of n nodes settles in a logarithmic
    number of steps whatever its diameter. Minima are aggregated before the
    shuffle and joined back, so a node with very many neighbours is never
    gathered in one task. Steps are written to the shared folder.
    """
    pairs = cut_lineage(
        edges.select(F.greatest(low, high).alias("u"), F.least(low, high).alias("v")).where("u > v").distinct()
    )
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        far = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
        far = far.distinct()
        down = far.groupBy("u").agg(F.min("v").alias("m"))
        near = far.join(down, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = cut_lineage(near.unionByName(down.select("u", F.col("m").alias("v"))).distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        pairs.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )
