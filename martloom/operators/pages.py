"""Paginated episode lists: page parsing and a distributed walk of each show's page chain.

A show's pages form a linked list through each body's ``next`` URL. Every
stored page first becomes a node with a numeric id, a status flag and its
next URL; bodies stay out of the walk. Then:

* a show with a bounded number of pages (``SMALL_SHOW_PAGES``) is walked in
  one task over its node metadata, like a broadcast behind a size check;
* a larger show is walked by pointer doubling: ``jump_k`` maps each node to
  the node ``2**k`` pages ahead (a self-join of ``jump_{k-1}``), and starting
  from page 0, round ``k`` adds the nodes ``2**k`` pages further along, so
  after ``K = ceil(log2(pages + 1))`` rounds the whole chain and its positions
  are known. Every join is on unique node ids, so even a show holding a
  third of all pages spreads over all tasks.
"""

from __future__ import annotations

import math

import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.functions import json_fields as J
from martloom.operators.joins import delete_by_keys, rows_with_keys
from martloom.session import cut_lineage

# Status of a walked chain, in the order the checks apply at each page.
OK = "ok"
NO_FIRST_PAGE = "no_first_page"
BAD_JSON = "bad_json"
MISSING_ITEMS = "missing_items"
MISSING_NEXT = "missing_next"
BROKEN_LINK = "broken_link"
CYCLE = "cycle"

END = "end"
LINK = "link"

# Shows with at most this many stored pages are walked in one task each.
SMALL_SHOW_PAGES = 10_000

# Doubling rounds between two lineage cuts.
CUT_EVERY = 2


def page_flags(v: Column) -> tuple[Column, Column]:
    """(flag, next_url) of a parsed page body ``v`` (NULL when the text was not JSON).

    The flag is the first problem of the page itself (``bad_json``,
    ``missing_items``, ``missing_next``), else ``end`` when ``next`` is JSON
    null, else ``link``.
    """
    nxt = J.path(v, "next")
    flag = (
        F.when(v.isNull(), F.lit(BAD_JSON))
        .when(~J.has_array(v, "items"), F.lit(MISSING_ITEMS))
        .when(nxt.isNull(), F.lit(MISSING_NEXT))
        .when(J.is_json_null(nxt), F.lit(END))
        .otherwise(F.lit(LINK))
    )
    next_url = F.when(flag == LINK, F.coalesce(J.text(v, "next"), F.to_json(nxt)))
    return flag, next_url


def page_nodes(pages: DataFrame) -> DataFrame:
    """One node per distinct (show_id, page_url), with a numeric id, its flag and next URL.

    A page stored twice counts once; its earliest fetch is kept.
    """
    # Parse each body once into its own column, then derive the flags from it.
    parsed = pages.select("show_id", "page_url", "page_no", "fetched_at", J.parse(F.col("body")).alias("_v"))
    flag, next_url = page_flags(F.col("_v"))
    flagged = parsed.select(
        "show_id", "page_url", "page_no", "fetched_at", flag.alias("flag"), next_url.alias("next_url")
    )
    first = flagged.groupBy("show_id", "page_url").agg(
        F.min_by(F.struct("page_no", "flag", "next_url"), F.struct("fetched_at", "page_no")).alias("p")
    )
    nodes = first.select(
        "show_id",
        "page_url",
        F.col("p.page_no").alias("page_no"),
        F.col("p.flag").alias("flag"),
        F.col("p.next_url").alias("next_url"),
    ).withColumn("nid", F.monotonically_increasing_id())
    # Fix the ids before they are joined on.
    return cut_lineage(nodes)


def _successors(nodes: DataFrame) -> DataFrame:
    """Node -> successor for linking pages whose ``next`` names a stored page of the same show."""
    linking = nodes.filter(F.col("flag") == LINK)
    src = linking.select("show_id", F.col("next_url").alias("page_url"), F.col("nid").alias("src"))
    dst = nodes.select("show_id", "page_url", F.col("nid").alias("dst"))
    return src.join(dst, ["show_id", "page_url"]).select("src", "dst")


def walk_chains(
    pages: DataFrame, small_show_pages: int = SMALL_SHOW_PAGES
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Walk every show's chain from page 0.

    Shows with at most ``small_show_pages`` stored pages are walked inside one
    task each, over page metadata only (ids, flags and next URLs, never
    bodies), so their size per task is bounded. Larger shows are walked by
    pointer doubling, which spreads a show over all tasks.

    Returns ``(report, path, nodes)``:

    * ``report``: show_id, status, pages_reached, pages_stored for every show;
    * ``path``: show_id, nid, chain_pos for each page reached by a good show;
    * ``nodes``: the node table (show_id, page_url, nid, ...).
    """
    nodes = page_nodes(pages)
    stored = nodes.groupBy("show_id").agg(F.count(F.lit(1)).alias("pages_stored"))
    big_stored = stored.filter(F.col("pages_stored") > small_show_pages)

    # The few large shows are told apart before any shuffle by show, so none of
    # them is ever gathered in one task.
    small = delete_by_keys(nodes, big_stored.select("show_id"), "show_id")
    walked = cut_lineage(
        small.select("show_id", "page_url", "page_no", "flag", "next_url", "nid")
        .groupBy("show_id")
        .applyInPandas(_walk_one_show, WALK_SCHEMA)
    )
    report = walked.filter(F.col("status").isNotNull()).select(*REPORT_COLUMNS)
    path = walked.filter(F.col("status").isNull()).select("show_id", "nid", "chain_pos")

    longest = big_stored.agg(F.max("pages_stored")).first()[0]
    if longest:
        big_nodes = rows_with_keys(nodes, big_stored.select("show_id"), "show_id")
        big_report, big_path = _walk_by_doubling(big_nodes, big_stored, longest)
        report = report.unionByName(big_report)
        path = path.unionByName(big_path)
    return report, path, nodes


WALK_SCHEMA = (
    "show_id string, nid bigint, chain_pos bigint, status string, pages_reached bigint, pages_stored bigint"
)
REPORT_COLUMNS = ["show_id", "status", "pages_reached", "pages_stored"]


def _walk_one_show(pdf: pd.DataFrame) -> pd.DataFrame:
    """Walk one show's chain over its page metadata; path rows have a NULL status."""
    show = pdf["show_id"].iloc[0]
    stored = len(pdf)
    by_url = {u: (n, f, x) for u, n, f, x in zip(pdf["page_url"], pdf["nid"], pdf["flag"], pdf["next_url"])}
    starts = pdf.loc[pdf["page_no"] == 0, ["nid", "page_url"]]
    out: list[tuple] = []
    if starts.empty:
        out.append((show, None, None, NO_FIRST_PAGE, 0, stored))
        return pd.DataFrame(out, columns=WALK_COLUMNS)
    url = starts.sort_values("nid")["page_url"].iloc[0]
    seen: set[int] = set()
    order: list[int] = []
    while True:
        nid, flag, nxt = by_url[url]
        if nid in seen:
            status = CYCLE
            break
        seen.add(nid)
        order.append(nid)
        if flag in (BAD_JSON, MISSING_ITEMS, MISSING_NEXT):
            status = flag
            break
        if flag == END:
            status = OK
            break
        if nxt not in by_url:
            status = BROKEN_LINK
            break
        url = nxt
    out.append((show, None, None, status, len(seen), stored))
    if status == OK:
        out.extend((show, int(nid), pos, None, None, None) for pos, nid in enumerate(order))
    return pd.DataFrame(out, columns=WALK_COLUMNS)


WALK_COLUMNS = ["show_id", "nid", "chain_pos", "status", "pages_reached", "pages_stored"]


def _walk_by_doubling(nodes: DataFrame, stored: DataFrame, longest: int) -> tuple[DataFrame, DataFrame]:
    """Pointer-doubling walk of the shows in ``nodes`` (see the module docstring)."""
    jump = _successors(nodes)
    rounds = max(1, math.ceil(math.log2(longest + 1)))
    starts = nodes.filter(F.col("page_no") == 0).groupBy("show_id").agg(F.min("nid").alias("nid"))
    reach = starts.select("show_id", "nid", F.lit(0).cast("bigint").alias("pos"))
    for k in range(rounds):
        step = 1 << k
        ahead = reach.join(jump.withColumnRenamed("src", "nid"), "nid").select(
            "show_id", F.col("dst").alias("nid"), (F.col("pos") + step).alias("pos")
        )
        reach = reach.unionByName(ahead)
        last = k + 1 == rounds
        if not last:
            a, b = jump.alias("a"), jump.alias("b")
            jump = a.join(b, F.col("a.dst") == F.col("b.src")).select(
                F.col("a.src").alias("src"), F.col("b.dst").alias("dst")
            )
        # Each round doubles the jump plan; cutting every few rounds keeps
        # plans small without paying a write per round.
        if last or (k + 1) % CUT_EVERY == 0:
            reach = cut_lineage(reach)
            if not last:
                jump = cut_lineage(jump)

    visits = reach.groupBy("show_id", "nid").agg(F.min("pos").alias("chain_pos"), F.count(F.lit(1)).alias("n_visits"))
    succ = _successors(nodes).withColumnRenamed("src", "nid").withColumn("has_succ", F.lit(True)).drop("dst")
    visited = visits.join(nodes.select("nid", "flag"), "nid").join(succ, "nid", "left")
    per_show = visited.groupBy("show_id").agg(
        F.count(F.lit(1)).alias("pages_reached"),
        F.max("n_visits").alias("max_visits"),
        F.max_by(F.struct("flag", "has_succ"), "chain_pos").alias("last"),
    )
    last_status = (
        F.when(F.col("last.flag") == END, F.lit(OK))
        .when(F.col("last.flag") == LINK, F.lit(BROKEN_LINK))
        .otherwise(F.col("last.flag"))
    )
    status = F.when(F.col("max_visits") > 1, F.lit(CYCLE)).otherwise(last_status)
    report = (
        stored.join(per_show, "show_id", "left")
        .select(
            "show_id",
            F.coalesce(status, F.lit(NO_FIRST_PAGE)).alias("status"),
            F.coalesce(F.col("pages_reached"), F.lit(0)).cast("bigint").alias("pages_reached"),
            F.col("pages_stored").cast("bigint").alias("pages_stored"),
        )
    )
    good = report.filter(F.col("status") == OK).select("show_id")
    path = visits.join(good, "show_id", "left_semi").select("show_id", "nid", "chain_pos")
    return report, path


EPISODE_ITEM_FIELDS = {
    "id": J.text,
    "name": J.text,
    "description": J.text,
    "release_date": J.iso_date,
    "duration_ms": J.integer,
    "language": J.text,
    "explicit": J.boolean,
    "type": J.text,
}


def explode_items(df: DataFrame, body: str, keep: list[str], items_path: tuple[str, ...], fields: dict) -> DataFrame:
    """One row per non-empty object in the array at ``items_path`` of each JSON ``body``.

    ``item_pos`` is the 0-based position in the array, counted before empty
    items are dropped. JSON null and ``{}`` items are dropped; an object with
    none of the listed fields gives an all-NULL row.
    """
    parsed = df.select(*keep, J.array(J.parse(F.col(body)), *items_path).alias("_items"))
    # Before an inner explode, Spark tests the array's size in a filter that parses each
    # body again. The outer one has no such filter, and its NULL items are dropped below.
    exploded = parsed.select(*keep, F.posexplode_outer("_items").alias("item_pos", "_item"))
    kept = exploded.filter(J.is_nonempty_object(F.col("_item")))
    return kept.select(
        *keep,
        F.col("item_pos").cast("int").alias("item_pos"),
        *[fn(F.col("_item"), name).alias(name) for name, fn in fields.items()],
    )


def chain_items(pages: DataFrame, path: DataFrame, nodes: DataFrame) -> DataFrame:
    """Episode rows of the pages on each good chain, in chain order."""
    # Resolve chain positions to page URLs first (no bodies involved), then
    # bring in the bodies with a single join; the de-duplication that follows
    # groups on just the join keys, so it needs no further shuffle or sort.
    on_chain = path.join(nodes.select("show_id", "nid", "page_url"), ["show_id", "nid"])
    located = pages.select("show_id", "page_url", "fetched_at", "page_no", "body").join(
        on_chain, ["show_id", "page_url"]
    )
    # A page stored twice counts once: keep the body of its earliest fetch.
    on_path = located.groupBy("show_id", "page_url").agg(
        F.min("chain_pos").alias("chain_pos"), F.min_by("body", F.struct("fetched_at", "page_no")).alias("body")
    )
    items = explode_items(
        on_path, "body", ["show_id", "chain_pos"], ("items",), EPISODE_ITEM_FIELDS
    )
    return items.select(
        "show_id", F.col("chain_pos").cast("int").alias("page_no"), "item_pos", *EPISODE_ITEM_FIELDS
    )
