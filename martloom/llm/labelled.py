"""Labelled training samples for text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martloom.session import cut_lineage


def training_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, most: int, text: str = "text") -> DataFrame:
    """``text`` and ``label`` of up to ``most`` labelled documents, as many of each class as there are up to half.

    ``usable`` is a condition on ``doc_id``. The sample is chosen by a hash of the
    id, so it doesn't depend on the order of the rows. Rows without id, text or
    label aren't used, nor are labels other than 0 and 1.
    """
    wanted = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(usable & F.col("label").isin(0, 1))
    order = F.xxhash64("doc_id")
    halves = [wanted.where(F.col("label") == k).orderBy(order, "doc_id").limit(most // 2) for k in (0, 1)]
    chosen = F.broadcast(halves[0].unionByName(halves[1]).distinct())
    return docs.select("doc_id", F.col(text).alias("text")).where(F.col("text").isNotNull()).join(chosen, "doc_id").select(
        "doc_id", "text", "label"
    )


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the given fold, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def within_bytes(sample: DataFrame, most: int) -> DataFrame:
    """The whole documents of a ``training_sample``, in the order of a hash of their ids, whose texts fit into ``most`` bytes together.

    A document that alone takes over an eighth of that isn't used.
    """
    sample = cut_lineage(sample)
    order = Window.orderBy(F.xxhash64("doc_id"), "doc_id")  # over the sizes of a sample of bounded length
    sizes = sample.groupBy("doc_id").agg(F.sum(F.octet_length("text")).alias("size")).where(F.col("size") <= most // 8)
    chosen = sizes.withColumn("total", F.sum("size").over(order)).where(F.col("total") <= most).select("doc_id")
    return sample.join(F.broadcast(chosen), "doc_id")
