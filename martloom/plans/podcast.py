"""Podcast jobs: show searches and episode page chains to snapshots and the keyword table.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that store
tables write them into a fresh workspace under the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martloom.functions import json_fields as J
from martloom.functions.dates import month_bucket
from martloom.functions.text import fold_text
from martloom.operators import episodes as ep
from martloom.operators import pages as pg
from martloom.operators import search as se
from martloom.operators import history, sketches
from martloom.operators.flatten import flatten_objects
from martloom.operators.joins import bounded_broadcast
from martloom.operators.keywords import find_keywords
from martloom.operators.mentions import mentions
from martloom.plans.warehouse import Warehouse
from martloom.schemas import EPISODE, EPISODE_FIELDS, SHOW, conform
from martloom.session import cut_lineage, new_workspace
from martloom.sources.csv import read_csv, write_csv
from martloom.sources.tables import read_table

# The company whose mentions the keyword table collects.
KEYWORD = "Grupo Boticário"

SEARCH = "search_responses"
PAGES = "episode_pages"
STORED_EPISODES = "podcast_episodes"
STORED_SHOWS = "podcast_shows"
FACT = "sales_raw_data"


def _warehouse(spark: SparkSession, job: str) -> Warehouse:
    return Warehouse(spark, new_workspace(spark, job))


def _episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORED_EPISODES)


# ---------------------------------------------------------------------------
# Searches
# ---------------------------------------------------------------------------

def show_search_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed show fields of every kept search item; rejected requests reported; show snapshot replaced."""
    wh = _warehouse(spark, "show_search_snapshot")
    responses = read_table(spark, data_dir, SEARCH)
    wh.replace("rejected_requests", se.rejected_requests(responses))
    items = cut_lineage(se.search_items(responses))
    wh.replace("show_search", items.select(*[F.col(c) for c in SHOW.fieldNames()]), SHOW)
    return items


SHOW_SEARCH_SNAPSHOT_SQL = """
WITH r AS (
  SELECT request_id, max_items, body::JSON AS j FROM search_responses
  WHERE json_valid(body) AND json_type(body::JSON, '$.shows.items') = 'ARRAY'),
e AS (SELECT request_id, max_items, unnest(range(CAST(json_array_length(j, '$.shows.items') AS BIGINT))) AS pos, j FROM r),
i AS (SELECT request_id, pos, json_extract(j, '$.shows.items[' || pos || ']') AS item FROM e WHERE pos < max_items)
SELECT request_id, CAST(pos AS INTEGER) AS pos,
  CASE WHEN json_type(item, '$.id') = 'VARCHAR' THEN item ->> '$.id' END AS id,
  CASE WHEN json_type(item, '$.name') = 'VARCHAR' THEN item ->> '$.name' END AS name,
  CASE WHEN json_type(item, '$.description') = 'VARCHAR' THEN item ->> '$.description' END AS description,
  CASE WHEN json_type(item, '$.total_episodes') IN ('BIGINT', 'UBIGINT') THEN CAST(item ->> '$.total_episodes' AS BIGINT) END AS total_episodes
FROM i WHERE json_type(item) = 'OBJECT' AND len(json_keys(item)) > 0
"""


def search_show_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how high each show appears across search requests."""
    responses = read_table(spark, data_dir, SEARCH)
    return se.show_frequency(se.search_items(responses), responses)


SEARCH_SHOW_FREQUENCY_SQL = "WITH s AS (" + SHOW_SEARCH_SNAPSHOT_SQL + """)
SELECT s.id, COUNT(DISTINCT s.request_id) AS n_requests, COUNT(*) AS n_appearances, CAST(MIN(s.pos) AS INTEGER) AS best_pos,
       COUNT(DISTINCT r.market) AS n_markets
FROM s JOIN search_responses r USING (request_id) WHERE s.id IS NOT NULL GROUP BY s.id
"""


def search_terms_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search term and market: requests, rejected requests, kept items and distinct shows."""
    responses = read_table(spark, data_dir, SEARCH)
    requests = responses.select("request_id", "term", "market")
    rejected = se.rejected_requests(responses).select("request_id", F.lit(1).alias("_rejected"))
    per_term = (
        requests.join(rejected, "request_id", "left")
        .groupBy("term", "market")
        .agg(F.count(F.lit(1)).alias("n_requests"), F.count("_rejected").alias("n_rejected"))
    )
    per_term_items = (
        se.search_items(responses)
        .join(requests, "request_id")
        .groupBy("term", "market")
        .agg(F.count(F.lit(1)).alias("n_items"), F.countDistinct("id").alias("n_shows"))
    )
    out = per_term.join(per_term_items, ["term", "market"], "left")
    return out.select(
        "term",
        "market",
        "n_requests",
        "n_rejected",
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce("n_shows", F.lit(0)).cast("bigint").alias("n_shows"),
    )


SEARCH_TERMS_REPORT_SQL = "WITH s AS (" + SHOW_SEARCH_SNAPSHOT_SQL + """),
ok AS (SELECT request_id FROM search_responses
       WHERE json_valid(body) AND json_type(body::JSON, '$.shows.items') = 'ARRAY')
SELECT r.term, r.market, COUNT(DISTINCT r.request_id) AS n_requests,
       COUNT(DISTINCT r.request_id) FILTER (WHERE r.request_id NOT IN (SELECT request_id FROM ok)) AS n_rejected,
       COUNT(s.request_id) AS n_items, COUNT(DISTINCT s.id) AS n_shows
FROM search_responses r LEFT JOIN s USING (request_id) GROUP BY r.term, r.market
"""


def show_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows added, removed or changed between the stored snapshot and what the searches give now."""
    new = se.search_items(read_table(spark, data_dir, SEARCH))
    return ep.snapshot_diff(read_table(spark, data_dir, STORED_SHOWS), new, SHOW.fieldNames())


SHOW_SNAPSHOT_DIFF_SQL = "WITH s AS (" + SHOW_SEARCH_SNAPSHOT_SQL + """),
o AS (SELECT id, COUNT(*) AS n, list_sort(list(DISTINCT {'n': name, 'd': description, 't': total_episodes})) AS rows
      FROM podcast_shows WHERE id IS NOT NULL GROUP BY id),
w AS (SELECT id, COUNT(*) AS n, list_sort(list(DISTINCT {'n': name, 'd': description, 't': total_episodes})) AS rows
      FROM s WHERE id IS NOT NULL GROUP BY id)
SELECT id, CASE WHEN o.n IS NULL THEN 'added' WHEN w.n IS NULL THEN 'removed' ELSE 'changed' END AS status,
       COALESCE(o.n, 0) AS n_old, COALESCE(w.n, 0) AS n_new
FROM o FULL JOIN w USING (id) WHERE o.rows IS DISTINCT FROM w.rows
"""


def flatten_show_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of every non-empty search item as a column, nested objects as dotted names."""
    responses = read_table(spark, data_dir, SEARCH)
    v = J.parse(F.col("body"))
    exploded = responses.select("request_id", F.posexplode(J.array(v, "shows", "items")).alias("pos", "_item"))
    kept = exploded.filter(J.is_nonempty_object(F.col("_item")))
    kept = cut_lineage(kept.select("request_id", F.col("pos").cast("int").alias("pos"), "_item"))
    return flatten_objects(kept, "_item", ["request_id", "pos"])


# ---------------------------------------------------------------------------
# Episode page chains
# ---------------------------------------------------------------------------

def _walk(spark: SparkSession, data_dir: str):
    pages = read_table(spark, data_dir, PAGES)
    report, path, nodes = pg.walk_chains(pages)
    return pages, report, path, nodes


def list_episodes(pages: DataFrame, path: DataFrame, nodes: DataFrame) -> DataFrame:
    return pg.chain_items(pages, path, nodes)


def episode_list_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes of every well-formed show chain, in chain order; failed shows reported with the reason."""
    wh = _warehouse(spark, "episode_list_snapshot")
    pages, report, path, nodes = _walk(spark, data_dir)
    wh.replace("failed_shows", report.filter(F.col("status") != pg.OK))
    return list_episodes(pages, path, nodes)


def episode_page_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of each show's chain; the pages of failed shows go to quarantine."""
    wh = _warehouse(spark, "episode_page_chain_check")
    pages, report, path, nodes = _walk(spark, data_dir)
    failed = report.filter(F.col("status") != pg.OK).select("show_id", "status")
    wh.replace("quarantined_pages", pages.join(bounded_broadcast(failed), "show_id"))
    return report


def _chain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    pages, report, path, nodes = _walk(spark, data_dir)
    return list_episodes(pages, path, nodes)


def show_episode_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported episode total of each good show against the episodes its chain delivered."""
    pages, report, path, nodes = _walk(spark, data_dir)
    rows = list_episodes(pages, path, nodes)
    first = path.filter(F.col("chain_pos") == 0).join(nodes.select("nid", "page_url"), "nid")
    first_body = (
        pages.join(bounded_broadcast(first.select("show_id", "page_url")), ["show_id", "page_url"])
        .groupBy("show_id")
        .agg(F.min_by("body", F.struct("fetched_at", "page_no")).alias("body"))
    )
    totals = first_body.select("show_id", J.integer(J.parse(F.col("body")), "total").alias("reported_total"))
    counts = rows.groupBy("show_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.countDistinct("id").alias("n_distinct_ids")
    )
    good = report.filter(F.col("status") == pg.OK).select("show_id")
    out = good.join(totals, "show_id", "left").join(counts, "show_id", "left")
    return out.select(
        "show_id",
        "reported_total",
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce("n_distinct_ids", F.lit(0)).cast("bigint").alias("n_distinct_ids"),
        (F.col("reported_total") - F.coalesce("n_distinct_ids", F.lit(0))).alias("missing"),
    )


def show_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each show found by the search must have its episode list fetched, and why.

    ``new``: no page is stored; ``failed``: its page chain is malformed;
    ``incomplete``: the search reports more episodes than are stored; else ``current``.
    """
    pages, report, path, nodes = _walk(spark, data_dir)
    episodes = list_episodes(pages, path, nodes).groupBy("show_id").agg(F.countDistinct("id").alias("_n"))
    good = F.col("chain") == pg.OK
    stored = report.select("show_id", F.col("status").alias("chain")).join(episodes, "show_id", "left")
    stored = stored.withColumn("stored_episodes", F.when(good, F.coalesce("_n", F.lit(0)).cast("bigint")))
    status = (
        F.when(F.col("chain").isNull(), "new")
        .when(~good, "failed")
        .when(F.col("reported_total") > F.col("stored_episodes"), "incomplete")
        .otherwise("current")
    )
    shows = se.reported_totals(read_table(spark, data_dir, SEARCH))
    return shows.join(stored, "show_id", "left").select(
        "show_id", status.alias("status"), "reported_total", "stored_episodes"
    )


def episodes_by_show_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episode count and listening time per show and release month."""
    return ep.by_show_month(ep.unique_show_episodes(_chain_episodes(spark, data_dir)))


def episode_release_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between each episode and its show's previous release."""
    return ep.release_gaps(ep.unique_show_episodes(_chain_episodes(spark, data_dir)))


def episode_release_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How regularly each show publishes: median and longest days between releases, latest release."""
    return ep.release_cadence(ep.unique_show_episodes(_chain_episodes(spark, data_dir)))


def show_latest_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most recent episodes of each show."""
    return ep.latest_per_show(ep.unique_show_episodes(_chain_episodes(spark, data_dir)), 3)


def episode_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each language among a show's episodes."""
    return ep.language_mix(ep.unique_show_episodes(_chain_episodes(spark, data_dir)))


def episode_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes added, removed or changed between the stored snapshot and the pages now."""
    new = _chain_episodes(spark, data_dir).select(*EPISODE_FIELDS)
    return ep.snapshot_diff(_episodes(spark, data_dir), new)


# ---------------------------------------------------------------------------
# Snapshot loads and the keyword table
# ---------------------------------------------------------------------------

def load_podcast_snapshots(wh: Warehouse, responses: DataFrame, pages: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """Replace the show and episode snapshots from raw responses and pages, then the keyword table.

    Order: show snapshot, episode snapshot (replaced whole), keyword table read
    from the stored episode snapshot, and only then the record of loaded
    inputs. Failed shows and rejected requests are reported.
    """
    wh.replace("rejected_requests", se.rejected_requests(responses))
    shows = se.search_items(responses).select(*SHOW.fieldNames())
    wh.replace("show_search", shows, SHOW)

    report, path, nodes = pg.walk_chains(pages)
    wh.replace("failed_shows", report.filter(F.col("status") != pg.OK))
    episodes = pg.chain_items(pages, path, nodes).select(*EPISODE_FIELDS)
    stored = wh.replace("podcast_episodes", episodes, EPISODE)

    wh.replace("keyword_episodes", ep.keyword_rows(stored, keyword), EPISODE)
    searched = responses.select(F.lit("search").alias("input"), F.col("request_id").cast("string").alias("ref"))
    fetched = pages.select(F.lit("page").alias("input"), F.col("page_url").alias("ref"))
    loaded = searched.unionByName(fetched).distinct()
    wh.append("loaded_inputs", loaded.withColumn("loaded_at", F.current_timestamp()))
    return wh.table("podcast_episodes")


def _podcast_load(spark: SparkSession, data_dir: str, job: str) -> Warehouse:
    wh = _warehouse(spark, job)
    wh.replace("podcast_episodes", _episodes(spark, data_dir), EPISODE)
    load_podcast_snapshots(wh, read_table(spark, data_dir, SEARCH), read_table(spark, data_dir, PAGES))
    return wh


def podcast_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new episode snapshot, which replaced the stored one whole."""
    return _podcast_load(spark, data_dir, "podcast_snapshot_load").table("podcast_episodes")


def podcast_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw pages through the episode snapshot to the table of episodes mentioning the company."""
    return _podcast_load(spark, data_dir, "podcast_end_to_end").table("keyword_episodes")


def keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored episodes whose name or description contains the keyword exactly; replaces the keyword table."""
    wh = _warehouse(spark, "keyword_filter")
    return wh.replace("keyword_episodes", ep.keyword_rows(_episodes(spark, data_dir), KEYWORD), EPISODE)


KEYWORD_FILTER_SQL = """
SELECT * FROM podcast_episodes
WHERE contains(description, 'Grupo Boticário') OR contains(name, 'Grupo Boticário')
"""


def keyword_filter_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored episodes mentioning the keyword in any case, accent or spacing."""
    return ep.keyword_rows_folded(_episodes(spark, data_dir), KEYWORD)


def keyword_mentions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly count of stored episodes mentioning the keyword, exactly and folded."""
    return ep.keyword_mentions_by_month(_episodes(spark, data_dir), KEYWORD)


def _folded_texts() -> Column:
    """An episode's folded name and description as one text; no folded name can reach over the line break between them."""
    return F.concat_ws("\n", fold_text("name"), fold_text("description"))


def _episodes_by_brand(sales: DataFrame, episodes: DataFrame, date: Column, name: str) -> DataFrame:
    """Episodes that mention each brand of ``sales`` under any of its names, counted by ``date``, a column called ``name``."""
    # Stored, or else Spark leaves out the first distinct() for the second and folds the name of every sale.
    spellings = cut_lineage(sales.select("id_marca", "marca").dropna().distinct())
    brands = spellings.select("id_marca", fold_text("marca").alias("brand")).distinct()
    texts = episodes.dropna(subset=["id", "release_date"]).select("id", date.alias(name), _folded_texts().alias("text"))
    return mentions(texts, "text", brands, "brand").groupBy("id_marca", name).agg(F.countDistinct("id").alias("n_episodes"))


def brand_mentions_and_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes that mention each brand under any of its names, beside the brand's sales, month by month."""
    sales = read_table(spark, data_dir, FACT).filter(F.col("id_marca").isNotNull())
    mentioned = _episodes_by_brand(sales, _episodes(spark, data_dir), month_bucket("release_date"), "mes")
    sold = sales.dropna(subset=["data_venda"]).groupBy("id_marca", month_bucket("data_venda").alias("mes")).agg(
        F.sum("qtd_venda").alias("total_qtd_vendas")
    )
    return sold.join(mentioned, ["id_marca", "mes"], "full").select(
        "id_marca", "mes", F.coalesce("n_episodes", F.lit(0)).cast("bigint").alias("n_episodes"), "total_qtd_vendas"
    )


def mention_effect(sales: DataFrame, episodes: DataFrame, days: int = 28) -> DataFrame:
    """What each brand sold in the ``days`` before each date on which episodes mention it, and from that date on.

    Sales are added up by brand and day first, so a brand's window runs over its
    days, never over its sales. Sales without a brand id or a date don't count.
    """
    sales = sales.filter("id_marca IS NOT NULL")
    sold = sales.dropna(subset=["data_venda"]).groupBy("id_marca", F.col("data_venda").alias("mention_on")).agg(
        F.sum("qtd_venda").alias("qty")
    )
    daily = sold.join(_episodes_by_brand(sales, episodes, F.col("release_date"), "mention_on"), ["id_marca", "mention_on"], "full")
    near = Window.partitionBy("id_marca").orderBy(F.unix_date("mention_on"))
    return daily.select(
        "id_marca",
        "mention_on",
        "n_episodes",
        F.sum("qty").over(near.rangeBetween(-days, -1)).alias("qty_before"),
        F.sum("qty").over(near.rangeBetween(0, days - 1)).alias("qty_after"),
    ).filter("n_episodes IS NOT NULL")


def brand_mention_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's sales in the four weeks before and after podcast episodes mentioned it."""
    return mention_effect(read_table(spark, data_dir, FACT), _episodes(spark, data_dir))


def show_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which shows talk about which other known shows, and in how many episodes."""
    names = read_table(spark, data_dir, STORED_SHOWS).filter("id IS NOT NULL AND name IS NOT NULL").select("id", "name").distinct()
    names = cut_lineage(names.select(F.col("id").alias("mentioned_id"), fold_text("name").alias("word")).distinct())
    episodes = _chain_episodes(spark, data_dir).filter("id IS NOT NULL")
    found = find_keywords(episodes.select("show_id", "id", _folded_texts().alias("text")), "text", names, "word")
    shows = found.join(bounded_broadcast(names), "word").filter("show_id != mentioned_id")
    return shows.groupBy("show_id", "mentioned_id").agg(F.countDistinct("id").alias("n_episodes"))


def daily_snapshots(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """What the searches and the episode pages listed on each day: the last state of every show and episode id."""
    shows = se.search_items(responses, keep=("fetched_at",)).withColumn("_order", F.struct("fetched_at", "request_id", "pos"))
    items = pg.explode_items(pages, "body", ["page_url", "fetched_at"], ("items",), pg.EPISODE_ITEM_FIELDS)
    items = items.withColumn("_order", F.struct("fetched_at", "page_url", "item_pos"))
    daily = []
    for kind, rows, fields in (("show", shows, se.SHOW_ITEM_FIELDS), ("episode", items, pg.EPISODE_ITEM_FIELDS)):
        last = rows.filter("id IS NOT NULL").groupBy("id", F.to_date("fetched_at").alias("day")).agg(
            F.max_by(F.struct(*[c for c in fields if c != "id"]), "_order").alias("_last")
        )
        daily.append(last.select(F.lit(kind).alias("kind"), "id", "day", "_last.*"))
    return daily[0].unionByName(daily[1], allowMissingColumns=True)


def podcast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history of the catalogue: every state of each show and episode with the days it was valid.

    ``history.as_of`` reads the catalogue of any past day back from it.
    """
    wh = _warehouse(spark, "podcast_history")
    daily = daily_snapshots(read_table(spark, data_dir, SEARCH), read_table(spark, data_dir, PAGES))
    return wh.replace("podcast_history", history.versions(cut_lineage(daily), "kind", "id", "day"))


def episode_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored episode ids occurring more than once, and whether their copies disagree."""
    return ep.duplicate_ids(_episodes(spark, data_dir))


EPISODE_DUPLICATE_IDS_SQL = """
SELECT id, SUM(n) AS n_rows, COUNT(*) AS n_distinct, COUNT(*) > 1 AS conflicting FROM (
  SELECT id, name, description, release_date, duration_ms, language, explicit, type, COUNT(*) AS n
  FROM podcast_episodes WHERE id IS NOT NULL GROUP BY ALL)
GROUP BY id HAVING SUM(n) >= 2
"""


def episode_duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of episode duration per language."""
    return sketches.approx_quantiles(
        _episodes(spark, data_dir), ["language"], "duration_ms", {"p50_ms": 0.5, "p95_ms": 0.95}, cast="bigint"
    )


def distinct_episodes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct episode ids per release year."""
    eps = _episodes(spark, data_dir)
    return sketches.approx_distinct(
        eps, [F.year("release_date").cast("int").alias("release_year")], "id", "approx_episodes"
    )


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the episode snapshot as header-first CSV files and read them back with declared types."""
    folder = new_workspace(spark, "csv_roundtrip") + "/episodes_csv"
    write_csv(conform(_episodes(spark, data_dir), EPISODE), folder)
    return read_csv(spark, f"{folder}/*.csv", EPISODE)


CSV_ROUNDTRIP_SQL = "SELECT * FROM podcast_episodes"
