"""Show-search responses: items kept up to each request's limit, listed fields picked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.functions import json_fields as J
from martloom.operators.pages import explode_items

SHOW_ITEM_FIELDS = {
    "id": J.text,
    "name": J.text,
    "description": J.text,
    "total_episodes": J.integer,
}


def rejected_requests(responses: DataFrame, items_path: tuple[str, ...] = ("shows", "items")) -> DataFrame:
    """Requests whose body is not valid JSON or has no items array, with the reason."""
    parsed = responses.select("request_id", "term", "market", "fetched_at", J.parse(F.col("body")).alias("_v"))
    v = F.col("_v")
    reason = F.when(v.isNull(), F.lit("bad_json")).when(J.array(v, *items_path).isNull(), F.lit("missing_items"))
    return parsed.select("request_id", "term", "market", "fetched_at", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def search_items(
    responses: DataFrame, items_path: tuple[str, ...] = ("shows", "items"), keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per kept item: request_id, pos, the request's columns in ``keep``, and the listed show fields.

    The request's ``max_items`` cap applies to positions before empty items
    are dropped, so fewer rows than the cap may come back.
    """
    capped = explode_items(
        responses, "body", ["request_id", "max_items", *keep], items_path, SHOW_ITEM_FIELDS
    ).filter(F.col("item_pos") < F.col("max_items"))
    return capped.select("request_id", F.col("item_pos").alias("pos"), *keep, *SHOW_ITEM_FIELDS)


def show_frequency(items: DataFrame, responses: DataFrame) -> DataFrame:
    """Per show id: requests returning it, appearances, best position, markets reached."""
    with_market = items.filter(F.col("id").isNotNull()).join(
        responses.select("request_id", "market"), "request_id"
    )
    return with_market.groupBy("id").agg(
        F.countDistinct("request_id").alias("n_requests"),
        F.count(F.lit(1)).alias("n_appearances"),
        F.min("pos").cast("int").alias("best_pos"),
        F.countDistinct("market").alias("n_markets"),
    )


def reported_totals(responses: DataFrame) -> DataFrame:
    """Every show found, with the newest episode total that a search reported for it (NULL if none did)."""
    items = search_items(responses, keep=("fetched_at",)).filter(F.col("id").isNotNull())
    newest = F.struct("fetched_at", "request_id", -F.col("pos"))
    total = F.max_by("total_episodes", F.when(F.col("total_episodes").isNotNull(), newest))
    return items.groupBy(F.col("id").alias("show_id")).agg(total.alias("reported_total"))
