"""Jobs over the corpus tables of a data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.llm import (
    byte_network, decontamination, manifest, mixing, ranking, repeats, rules, sharding, simhash, templates, token_store, toxicity, web_archive,
)
from martloom.llm.labelled import in_fold, training_sample, within_bytes
from martloom.session import cut_lineage, new_workspace
from martloom.sources.tables import read_table

SHARDS = 24
MIX_PATH = ["domain", "lang", "source"]
MIX_WEIGHTS = {"lang": {"en": 2.0, "de": 1.0, "fr": 1.0, "es": 1.0}}
END_OF_TEXT = 2
CRAWL_DATE = "2024-01-31T00:00:00Z"
UPPER, LOWER = string.ascii_uppercase, string.ascii_lowercase


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    usable = ~in_fold(F.col("doc_id"), 5, 0)
    sample = training_sample(docs, read_table(spark, data_dir, "labels"), "toxic", usable, toxicity.MAX_LABELLED)
    scored = toxicity.score(docs, toxicity.train(sample), keep=["doc_id"])
    return scored.select(
        "doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near-duplicates."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"), shingle=3, reach=2)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules measure of every document, and whether it is kept."""
    judged = rules.judge(read_table(spark, data_dir, "documents").select("doc_id", "text"), keep_text=False)
    facts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability")
    return judged.select("doc_id", *(F.col("quality")[c].alias(c) for c in facts))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place in one of 24 shards for every document, by a uniform shuffle with exact shard sizes."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shuffle_into_shards(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("place.shard").cast("int").alias("shard"),
        F.col("place.slot").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Store the token ids of every document and read them back: place, number and checksum of each document's ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_workspace(spark, "token_ids")
    token_store.write_store(read_table(spark, data_dir, "documents"), folder, tokenizer, END_OF_TEXT)
    return token_store.read_store(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a network fitted on the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    usable = ~in_fold(F.col("doc_id"), 4, 2)
    sample = training_sample(docs, read_table(spark, data_dir, "labels"), "quality", usable, byte_network.MAX_LABELLED)
    sample = within_bytes(sample, byte_network.MAX_LABELLED_BYTES)
    scored = byte_network.score(docs, byte_network.train(sample), keep=["doc_id"])
    return scored.select(
        "doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a corpus of the same size at target weights, with the pass that each copy belongs to."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", mixing.last_digit_domain(F.col("source")).alias("domain"), "lang", "source",
        mixing.count_tokens(F.col("text")).alias("n_tokens"),
    )
    return mixing.mix(cut_lineage(docs), MIX_PATH, MIX_WEIGHTS, "n_tokens")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere in strings of 200 bytes, and a digest of what remains."""
    cleaned = repeats.without_repeats(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, r: n + r["high"] - r["low"])
    return cleaned.select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def web_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives and read them back: each record's type, payload size and digest."""
    folder = new_workspace(spark, "web_records")
    web_archive.write_archives(read_table(spark, data_dir, "pages"), folder, CRAWL_DATE)
    return web_archive.page_records(web_archive.read_chunks(spark, folder))


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest of the documents, lower-case the texts of a third of them, and find which no longer lead to its root."""
    digest = lambda text: manifest.row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", digest(F.col("text")).alias("leaf"), F.when(changed, digest(F.translate("text", UPPER, LOWER))).alias("seen")
    )
    return manifest.check(manifest.build(rows, "lang", "doc_id")).select(
        "doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = templates.extract(read_table(spark, data_dir, "pages"), keep=["page_id", "url"])
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranking.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
