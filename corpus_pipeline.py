"""From raw documents to a clean, mixed and sharded training corpus.

Each stage takes the documents that the one before kept and returns what it
keeps of them. ``run`` writes the result of every stage to the shared folder
before the next one starts, so a failure never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.llm import decontamination, jobs, mixing, rules, sharding, simhash
from martloom.llm.frames import free_name
from martloom.session import cut_lineage
from martloom.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules together find good."""
    return rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in two bits or fewer."""
    return simhash.one_of_each(docs, shingle=3, reach=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return decontamination.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """As many tokens again, at target weights; a document of a scarce source can come up several times."""
    tokens = free_name(docs, "n_tokens")
    domain = free_name(docs, "domain")
    counted = docs.withColumn(tokens, mixing.count_tokens(F.col("text"))).withColumn(domain, mixing.last_digit_domain(F.col("source")))
    mixed = mixing.mix(counted, [domain, "lang", "source"], jobs.MIX_WEIGHTS, tokens)
    return mixed.select(*(f"`{c}`" for c in docs.columns))


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their ``shard`` and their ``slot`` in it, after a uniform shuffle."""
    place = free_name(docs, "place")
    placed = sharding.shuffle_into_shards(docs, jobs.SHARDS)
    return placed.select(
        *(f"`{c}`" for c in docs.columns), *(F.col(place)[c].alias(free_name(docs, c)) for c in ("shard", "slot"))
    )


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs
