"""Episode analytics and snapshot comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martloom.functions.dates import month_bucket
from martloom.functions.text import any_contains_folded, contains_literal
from martloom.operators.ordered import previous_in_group
from martloom.schemas import EPISODE_FIELDS


def unique_show_episodes(chain_rows: DataFrame) -> DataFrame:
    """One row per (show_id, id), taken from its earliest page and item position; NULL ids left out."""
    first = chain_rows.filter(F.col("id").isNotNull()).groupBy("show_id", "id").agg(
        F.min_by(F.struct(*[c for c in EPISODE_FIELDS if c != "id"]), F.struct("page_no", "item_pos")).alias("e")
    )
    return first.select("show_id", "id", *[F.col(f"e.{c}").alias(c) for c in EPISODE_FIELDS if c != "id"])


def by_show_month(episodes: DataFrame) -> DataFrame:
    return episodes.groupBy("show_id", month_bucket("release_date").alias("release_month")).agg(
        F.count(F.lit(1)).alias("n_episodes"),
        F.sum("duration_ms").alias("total_duration_ms"),
        F.count(F.when(F.col("explicit"), 1)).alias("n_explicit"),
    )


def latest_per_show(episodes: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most recent episodes of each show (a top-k report).

    ``row_number() <= k`` lets Spark keep only k rows per show in each task
    before the shuffle, so a very large show costs k rows per task.
    """
    w = Window.partitionBy("show_id").orderBy(F.col("release_date").desc(), F.col("id").asc())
    ranked = episodes.filter(F.col("release_date").isNotNull()).withColumn("rank_no", F.row_number().over(w))
    return ranked.filter(F.col("rank_no") <= k).select(
        "show_id", F.col("rank_no").cast("int").alias("rank_no"), "id", "name", "release_date"
    )


def release_gaps(episodes: DataFrame) -> DataFrame:
    """Days between each dated episode and the show's previous release (ties ordered by id)."""
    dated = episodes.filter(F.col("release_date").isNotNull()).select("show_id", "id", "release_date")
    prev = previous_in_group(dated, "show_id", ["release_date", "id"], ["id", "release_date"])
    return prev.select(
        "show_id",
        "id",
        "release_date",
        "prev_id",
        "prev_release_date",
        F.datediff("release_date", "prev_release_date").cast("int").alias("gap_days"),
    )


def release_cadence(episodes: DataFrame) -> DataFrame:
    """Per show: dated episodes, approximate median and longest gap in days, latest release.

    Built on :func:`release_gaps`, so a very large show is still split across
    tasks; the median comes from a mergeable quantile sketch.
    """
    gaps = release_gaps(episodes)
    return gaps.groupBy("show_id").agg(
        F.count(F.lit(1)).alias("n_dated"),
        F.percentile_approx("gap_days", 0.5, 10_000).cast("int").alias("median_gap_days"),
        F.max("gap_days").alias("longest_gap_days"),
        F.max("release_date").alias("last_release"),
    )


def language_mix(episodes: DataFrame) -> DataFrame:
    """Per show and language: episode count and share of the show's episodes."""
    per_lang = episodes.groupBy("show_id", "language").agg(F.count(F.lit(1)).alias("n_episodes"))
    of_show = F.sum("n_episodes").over(Window.partitionBy("show_id"))
    return per_lang.select("show_id", "language", "n_episodes", (F.col("n_episodes") / of_show).alias("share"))


def snapshot_diff(old: DataFrame, new: DataFrame, fields: list[str] = EPISODE_FIELDS) -> DataFrame:
    """Per id: 'added', 'removed' or 'changed' when its sets of distinct rows differ.

    Both sides are tagged and grouped on all ``fields`` (NULL equal to NULL),
    so no wide join is needed and repeated rows collapse map-side.
    """
    tagged = old.select(*fields, F.lit(1).alias("_side")).unionByName(
        new.select(*fields, F.lit(2).alias("_side"))
    ).filter(F.col("id").isNotNull())
    per_row = tagged.groupBy(*fields).agg(
        F.bit_or("_side").alias("_sides"),
        F.count(F.when(F.col("_side") == 1, 1)).alias("_n_old"),
        F.count(F.when(F.col("_side") == 2, 1)).alias("_n_new"),
    )
    per_id = per_row.groupBy("id").agg(
        F.sum("_n_old").alias("n_old"),
        F.sum("_n_new").alias("n_new"),
        F.count(F.when(F.col("_sides") != 3, 1)).alias("_n_diff"),
    )
    status = (
        F.when(F.col("n_old") == 0, F.lit("added"))
        .when(F.col("n_new") == 0, F.lit("removed"))
        .when(F.col("_n_diff") > 0, F.lit("changed"))
    )
    return per_id.select("id", status.alias("status"), "n_old", "n_new").filter(F.col("status").isNotNull())


def duplicate_ids(episodes: DataFrame) -> DataFrame:
    """Non-NULL ids in two or more rows, and whether their copies disagree."""
    per_row = episodes.filter(F.col("id").isNotNull()).groupBy(*EPISODE_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_row.groupBy("id").agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return per_id.filter(F.col("n_rows") >= 2).select(
        "id", "n_rows", "n_distinct", (F.col("n_distinct") > 1).alias("conflicting")
    )


def keyword_rows(episodes: DataFrame, keyword: str) -> DataFrame:
    """Rows whose name or description contains ``keyword`` exactly (no wildcards, no folding)."""
    return episodes.filter(contains_literal("description", keyword) | contains_literal("name", keyword))


def keyword_rows_folded(episodes: DataFrame, keyword: str) -> DataFrame:
    """Rows whose folded name or folded description contains the folded ``keyword``."""
    return episodes.filter(any_contains_folded(["name", "description"], keyword))


def keyword_mentions_by_month(episodes: DataFrame, keyword: str) -> DataFrame:
    exact = F.coalesce(contains_literal("description", keyword) | contains_literal("name", keyword), F.lit(False))
    folded = any_contains_folded(["name", "description"], keyword)
    return episodes.groupBy(month_bucket("release_date").alias("release_month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(exact, 1)).alias("n_exact"),
        F.count(F.when(folded, 1)).alias("n_folded"),
    )
