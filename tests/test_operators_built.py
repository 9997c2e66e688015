"""Operators on small inputs built by the tests, including the awkward cases.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from martloom.functions import json_fields as J
from martloom.operators import pages as pg
from martloom.operators.ordered import previous_in_group
from martloom.operators.replace import replace_by_source
from martloom.operators.summaries import summary
from martloom.plans.warehouse import Warehouse
from martloom.schemas import SALES_FACT
from martloom.session import new_workspace
from tests.brute import walk
from tests.compare import same_bag

PAGE_SCHEMA = "show_id string, page_no int, page_url string, fetched_at timestamp, body string"


def _page(url, items, nxt, total=None, drop=()):
    body = {"href": url, "items": items, "next": nxt, "total": total}
    for k in drop:
        body.pop(k)
    return json.dumps(body)


def _chain(show, n, per_page=3, fetched=dt.datetime(2020, 1, 1), last_next=None):
    rows = []
    for i in range(n):
        url = f"u://{show}/{i}"
        nxt = f"u://{show}/{i + 1}" if i + 1 < n else last_next
        items = [{"id": f"{show}-{i}-{j}", "name": f"ep {i}.{j}", "duration_ms": i * 10 + j, "explicit": j % 2 == 0,
                  "release_date": f"2019-0{1 + j % 9}-1{j % 9}"} for j in range(per_page)]
        rows.append((show, i, url, fetched + dt.timedelta(minutes=i), _page(url, items, nxt, total=n * per_page)))
    return rows


def built_pages():
    rows = []
    rows += _chain("long", 300, per_page=2)                           # a show far larger than the others
    rows += _chain("cyc", 5, last_next="u://cyc/0")                   # last page links back to the first
    rows += _chain("broken", 4, last_next="u://broken/never")         # link to a page never fetched
    bad = _chain("badjson", 3)
    bad[1] = bad[1][:4] + (bad[1][4][:40],)                           # truncated body mid-chain
    rows += bad
    nonext = _chain("nonext", 3)
    nonext[2] = nonext[2][:4] + (_page("u://nonext/2", [], None, drop=("next",)),)
    rows += nonext
    noitems = _chain("noitems", 3)
    noitems[0] = noitems[0][:4] + (_page("u://noitems/0", [], "u://noitems/1", drop=("items",)),)
    rows += noitems
    rows += [r for r in _chain("nofirst", 3) if r[1] != 0]             # page 0 missing
    odd = _chain("odd", 4)
    odd[1] = odd[1][:4] + (_page("u://odd/1", [None, {}, {"other": 1}, {"id": 5, "name": " x "}], "u://odd/2"),)
    odd[2] = odd[2][:4] + (_page("u://odd/2", [], "u://odd/3"),)      # empty page mid-chain
    rows += odd
    rows.append(("odd", 3, "u://odd/3", dt.datetime(2020, 2, 1), odd[3][4]))  # same page stored twice
    rows.append(("odd", 9, "u://odd/stray", dt.datetime(2020, 1, 1), _page("u://odd/stray", [{"id": "s"}], "u://odd/3")))
    random.Random(7).shuffle(rows)
    return rows


@pytest.mark.parametrize("small_show_pages", [0, 10, 10_000])
def test_chain_walk_matches_brute_force(spark, small_show_pages):
    rows = built_pages()
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    report, path, nodes = pg.walk_chains(pages, small_show_pages=small_show_pages)
    items = pg.chain_items(pages, path, nodes)
    pdf = pd.DataFrame(rows, columns=["show_id", "page_no", "page_url", "fetched_at", "body"])
    want_report, want_items = walk(pdf)
    ok, why = same_bag([tuple(r) for r in report.collect()], want_report)
    assert ok, why
    ok, why = same_bag([tuple(r) for r in items.collect()], want_items)
    assert ok, why
    statuses = {r[0]: r[1] for r in want_report}
    assert statuses == {
        "long": "ok", "cyc": "cycle", "broken": "broken_link", "badjson": "bad_json", "nonext": "missing_next",
        "noitems": "missing_items", "nofirst": "no_first_page", "odd": "ok",
    }


def test_previous_in_group_splits_a_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot", dt.date(2019, 1, 1) + dt.timedelta(days=rng.randrange(400)), f"e{i:05d}") for i in range(3000)]
    rows += [(f"s{i % 7}", dt.date(2019, 1, 1) + dt.timedelta(days=rng.randrange(50)), f"c{i:04d}") for i in range(200)]
    df = spark.createDataFrame(rows, "show_id string, release_date date, id string")
    got = previous_in_group(df, "show_id", ["release_date", "id"], ["id", "release_date"], slices=6)
    want = []
    for show in sorted({r[0] for r in rows}):
        prev = (None, None)
        for r in sorted((r for r in rows if r[0] == show), key=lambda r: (r[1], r[2])):
            want.append((show, r[1], r[2], prev[0], prev[1]))
            prev = (r[2], r[1])
    ok, why = same_bag([tuple(r) for r in got.collect()], want)
    assert ok, why


# The sales rows of the documented re-delivery case (invented values).
STORED = [
    (1, "AURORA", 1, "PERFUME", dt.date(2017, 1, 1), 10.0, "sales_2017.csv"),
    (1, "AURORA", 1, "PERFUME", dt.date(2017, 1, 1), 10.0, "sales_2017.csv"),
    (1, "AURORA", 2, "LOÇÃO", dt.date(2017, 1, 31), 2.5, "sales_2017.csv"),
    (2, "BRISA", 2, "LOÇÃO", dt.date(2017, 2, 1), 4.0, "sales_2017.csv"),
    (2, "BRISA", 2, "LOÇÃO", dt.date(2017, 1, 15), -1.0, "sales_2018.csv"),
    (2, "Brisa", 2, "LOÇÃO", dt.date(2018, 1, 10), 7.0, "sales_2018.csv"),
    (1, "AURORA", 1, "PERFUME", dt.date(2018, 3, 5), None, "sales_2018.csv"),
    (None, None, 1, "PERFUME", None, 3.0, None),
]
BATCH = [
    (1, "AURORA", 1, "PERFUME", dt.date(2017, 1, 2), 6.0, "sales_2017.csv"),
    (2, "BRISA", 1, "PERFUME", dt.date(2019, 12, 31), 8.0, "sales_2019.csv"),
    (None, None, 1, "PERFUME", None, 1.0, None),
]
MONTHS_BEFORE = [
    (dt.date(2017, 1, 1), 21.5), (dt.date(2017, 2, 1), 4.0), (dt.date(2018, 1, 1), 7.0),
    (dt.date(2018, 3, 1), None), (None, 3.0),
]
MONTHS_AFTER = [
    (dt.date(2017, 1, 1), 5.0), (dt.date(2018, 1, 1), 7.0), (dt.date(2018, 3, 1), None),
    (dt.date(2019, 12, 1), 8.0), (None, 4.0),
]


def test_golden_summaries_and_redelivery(spark):
    stored = spark.createDataFrame(STORED, SALES_FACT)
    batch = spark.createDataFrame(BATCH, SALES_FACT)
    ok, why = same_bag([tuple(r) for r in summary(stored, "sales_by_month_year").collect()], MONTHS_BEFORE)
    assert ok, why
    after = replace_by_source(stored, batch)
    assert after.count() == 7
    ok, why = same_bag([tuple(r) for r in summary(after, "sales_by_month_year").collect()], MONTHS_AFTER)
    assert ok, why


def test_stored_replacement_converges_and_drops_stale_months(spark):
    wh = Warehouse(spark, new_workspace(spark, "test_replace"))
    wh.create_fact("fact", spark.createDataFrame(STORED, SALES_FACT))
    batch = spark.createDataFrame(BATCH, SALES_FACT)
    stale = wh.replace_sources("fact", batch)
    assert (dt.date(2017, 2, 1), "sales_2017.csv") in stale
    once = [tuple(r) for r in wh.fact("fact").collect()]
    ok, why = same_bag(once, [tuple(r) for r in replace_by_source(
        spark.createDataFrame(STORED, SALES_FACT), batch).collect()])
    assert ok, why
    wh.replace_sources("fact", batch.filter("csv_file IS NOT NULL"))
    ok, why = same_bag([tuple(r) for r in wh.fact("fact").collect()], once)
    assert ok, why
    months = [tuple(r) for r in summary(wh.fact("fact"), "sales_by_month_year").collect()]
    ok, why = same_bag(months, MONTHS_AFTER)
    assert ok, why


def test_reconcile_on_an_empty_fact_table(spark):
    from martloom.operators.summaries import reconcile

    rows = [tuple(r) for r in reconcile(spark.createDataFrame([], SALES_FACT)).collect()]
    assert sorted(rows) == sorted(
        (name, 0, None, None, True)
        for name in ["sales_by_month_year", "sales_by_brand_line", "sales_by_brand_month", "sales_by_line_month"]
    )


def test_replayed_delivery_batch_changes_nothing(spark):
    from martloom.streaming.landing import LANDED_SCHEMA, apply_deliveries

    # Made-up landed lines: one source re-delivered, one invalid line, one line without a source.
    landed = spark.createDataFrame(
        [
            (7, dt.datetime(2020, 3, 1), "landing/input/delivery=7/s.csv", 2, "1", "AURORA", "1", "PERFUME", "2017-01-02", "6", "sales_2017.csv"),
            (7, dt.datetime(2020, 3, 1), "landing/input/delivery=7/s.csv", 3, "x", "AURORA", "1", "PERFUME", "2017-01-03", "1", "sales_2017.csv"),
            (7, dt.datetime(2020, 3, 1), "landing/input/delivery=7/s.csv", 4, "2", "BRISA", "1", "PERFUME", "2017-01-04", "2", None),
        ],
        LANDED_SCHEMA,
    )
    root = new_workspace(spark, "test_replay")
    wh = Warehouse(spark, root)
    wh.create_fact("fact", spark.createDataFrame(STORED, SALES_FACT))
    apply_deliveries(wh, "fact", root + "/out", landed, 0)
    once = [tuple(r) for r in wh.fact("fact").collect()]
    apply_deliveries(wh, "fact", root + "/out", landed, 0)
    ok, why = same_bag([tuple(r) for r in wh.fact("fact").collect()], once)
    assert ok, why
    assert [r for r in once if r[6] == "sales_2017.csv"] == [(1, "AURORA", 1, "PERFUME", dt.date(2017, 1, 2), 6.0, "sales_2017.csv")]
    assert spark.read.parquet(root + "/out/quarantine").count() == 2


def test_replacement_with_undated_rows_of_a_named_source(spark):
    # Made-up rows: a re-delivered source whose new rows include one without a sale date.
    wh = Warehouse(spark, new_workspace(spark, "test_undated"))
    wh.create_fact("fact", spark.createDataFrame(STORED, SALES_FACT))
    batch = spark.createDataFrame(
        [
            (3, "CAMPO", 1, "PERFUME", None, 2.0, "sales_2018.csv"),
            (3, "CAMPO", 1, "PERFUME", dt.date(2018, 5, 1), 1.0, "sales_2018.csv"),
        ],
        SALES_FACT,
    )
    wh.replace_sources("fact", batch)
    want = [r for r in STORED if r[6] != "sales_2018.csv"] + [tuple(r) for r in batch.collect()]
    ok, why = same_bag([tuple(r) for r in wh.fact("fact").collect()], want)
    assert ok, why
    wh.replace_sources("fact", batch.filter("data_venda IS NOT NULL"))
    want = [r for r in STORED if r[6] != "sales_2018.csv"] + [(3, "CAMPO", 1, "PERFUME", dt.date(2018, 5, 1), 1.0, "sales_2018.csv")]
    ok, why = same_bag([tuple(r) for r in wh.fact("fact").collect()], want)
    assert ok, why


def test_empty_source_name_is_its_own_source(spark):
    # Made-up rows: a source named by the empty string beside rows without a source.
    stored = STORED + [(5, "E", 1, "PERFUME", dt.date(2017, 3, 1), 1.0, ""), (5, "E", 1, "PERFUME", None, 2.0, "")]
    wh = Warehouse(spark, new_workspace(spark, "test_empty_source"))
    wh.create_fact("fact", spark.createDataFrame(stored, SALES_FACT))
    ok, why = same_bag([tuple(r) for r in wh.fact("fact").collect()], stored)
    assert ok, why
    batch = spark.createDataFrame([(6, "F", 2, "LOÇÃO", dt.date(2017, 4, 1), 3.0, "")], SALES_FACT)
    wh.replace_sources("fact", batch)
    want = [r for r in stored if r[6] != ""] + [tuple(r) for r in batch.collect()]
    ok, why = same_bag([tuple(r) for r in wh.fact("fact").collect()], want)
    assert ok, why


def test_failed_writes_leave_stored_tables_unchanged(spark):
    from pyspark.sql import functions as F

    wh = Warehouse(spark, new_workspace(spark, "test_failures"))
    wh.replace("t", spark.createDataFrame([(1, "a")], "x int, y string"))
    broken = spark.createDataFrame([(2, "b")], "x int, y string").withColumn(
        "y", F.when(F.col("x") == 2, F.raise_error(F.lit("made-up failure for the test"))).otherwise(F.col("y"))
    )
    with pytest.raises(Exception):
        wh.replace("t", broken)
    assert [tuple(r) for r in wh.table("t").collect()] == [(1, "a")]

    wh.create_fact("fact", spark.createDataFrame(STORED, SALES_FACT))
    before = [tuple(r) for r in wh.fact("fact").collect()]
    bad_batch = spark.createDataFrame(BATCH, SALES_FACT).withColumn(
        "marca", F.when(F.col("qtd_venda") == 8.0, F.raise_error(F.lit("made-up failure for the test"))).otherwise(F.col("marca"))
    )
    with pytest.raises(Exception):
        wh.replace_sources("fact", bad_batch)
    ok, why = same_bag([tuple(r) for r in wh.fact("fact").collect()], before)
    assert ok, why


def test_month_range_boundaries(spark):
    from martloom.plans.sales import month_range

    # Made-up rows around the edges of the range.
    days = [dt.date(2017, 12, 31), dt.date(2018, 1, 1), dt.date(2018, 3, 31), dt.date(2018, 4, 1), None]
    rows = [(1, "A", 1, "L", d, 1.0, "s.csv") for d in days]
    wh = Warehouse(spark, new_workspace(spark, "test_range_edges"))
    wh.create_fact("fact", spark.createDataFrame(rows, SALES_FACT))
    got = sorted(r["data_venda"] for r in month_range(wh, "fact", "2018-01-01", "2018-03-31").collect())
    assert got == [dt.date(2018, 1, 1), dt.date(2018, 3, 31)]


def test_top_brands_tie_rules(spark):
    from martloom.operators.trends import top_brands_by_month

    # Made-up brands in one month: equal totals, a NULL id, a NULL total.
    d = dt.date(2019, 5, 3)
    rows = [
        (2, "B", 1, "L", d, 5.0, "s"), (1, "Z", 1, "L", d, 5.0, "s"), (1, "A", 1, "L", d, 5.0, "s"),
        (None, "N", 1, "L", d, 5.0, "s"), (3, "C", 1, "L", d, None, "s"), (4, "D", 1, "L", d, 9.0, "s"),
        (5, "E", 1, "L", d, 1.0, "s"),
    ]
    got = [(r["rank_no"], r["id_marca"], r["marca"]) for r in top_brands_by_month(spark.createDataFrame(rows, SALES_FACT)).orderBy("rank_no").collect()]
    assert got == [(1, 4, "D"), (2, 1, "A"), (3, 1, "Z"), (4, 2, "B"), (5, None, "N")]


def test_running_total_with_null_months(spark):
    from martloom.operators.trends import brand_running_total

    # Made-up months for one brand: NULL-only months before and between sales.
    rows = [
        (1, "A", 1, "L", dt.date(2019, 1, 5), None, "s"),
        (1, "A", 1, "L", dt.date(2019, 2, 5), 2.0, "s"),
        (1, "A", 1, "L", dt.date(2019, 3, 5), None, "s"),
        (1, "A", 1, "L", dt.date(2019, 4, 5), -0.5, "s"),
        (1, "A", 1, "L", None, 100.0, "s"),
    ]
    got = [(r["mes_vendas"], r["month_total"], r["running_total"])
           for r in brand_running_total(spark.createDataFrame(rows, SALES_FACT)).orderBy("mes_vendas").collect()]
    assert got == [
        (dt.date(2019, 1, 1), None, None),
        (dt.date(2019, 2, 1), 2.0, 2.0),
        (dt.date(2019, 3, 1), None, 2.0),
        (dt.date(2019, 4, 1), -0.5, 1.5),
    ]


def test_year_over_year_edges(spark):
    from martloom.operators.trends import line_year_over_year

    # Made-up line months: a zero total a year back, a month with no year-back, a gap in between.
    rows = [
        (1, "A", 7, "L", dt.date(2018, 1, 9), 0.0, "s"),
        (1, "A", 7, "L", dt.date(2018, 3, 9), 4.0, "s"),
        (1, "A", 7, "L", dt.date(2019, 1, 9), 5.0, "s"),
        (1, "A", 7, "L", dt.date(2019, 3, 9), 6.0, "s"),
        (1, "A", 7, "L", dt.date(2019, 4, 9), 1.0, "s"),
    ]
    got = {r["mes_vendas"]: (r["last_year_total"], r["growth"])
           for r in line_year_over_year(spark.createDataFrame(rows, SALES_FACT)).collect()}
    assert got[dt.date(2019, 1, 1)] == (0.0, None)
    assert got[dt.date(2019, 3, 1)] == (4.0, 0.5)
    assert got[dt.date(2019, 4, 1)] == (None, None)
    assert got[dt.date(2018, 3, 1)] == (None, None)


def test_search_limit_applies_before_empty_items_drop(spark):
    from martloom.operators.search import rejected_requests, search_items

    # A made-up search response: a full item, null, {}, a partial item, an item with only other fields.
    body = json.dumps({"shows": {"items": [
        {"id": "s1", "name": "Dados", "description": "Semanal", "total_episodes": 12, "extra": 1},
        None, {}, {"id": "s2", "name": "Tabelas"}, {"extra": 2},
    ]}})
    responses = spark.createDataFrame(
        [(1, "dados", "show", "BR", 50, dt.datetime(2020, 1, 1), body),
         (2, "dados", "show", "BR", 3, dt.datetime(2020, 1, 1), body),
         (3, "dados", "show", "BR", 50, dt.datetime(2020, 1, 1), body[:30])],
        "request_id bigint, term string, item_type string, market string, max_items int, fetched_at timestamp, body string",
    )
    got = sorted((tuple(r) for r in search_items(responses).collect()), key=lambda r: (r[0], r[1]))
    assert got == [
        (1, 0, "s1", "Dados", "Semanal", 12),
        (1, 3, "s2", "Tabelas", None, None),
        (1, 4, None, None, None, None),
        (2, 0, "s1", "Dados", "Semanal", 12),
    ]
    assert [tuple(r)[0::4] for r in rejected_requests(responses).collect()] == [(3, "bad_json")]


def test_exact_keyword_semantics(spark):
    from martloom.operators.episodes import keyword_rows, keyword_rows_folded
    from martloom.schemas import EPISODE

    # Made-up episodes probing wildcards, NULLs, case, accents and split matches.
    eps = [
        ("1", None, "parceria Grupo Boticário 2020", None, None, None, None, None),
        ("2", "Grupo Boticário", None, None, None, None, None, None),
        ("3", "Grupo", "Boticário", None, None, None, None, None),
        ("4", "grupo boticario", "GRUPO  BOTICÁRIO", None, None, None, None, None),
        ("5", "Grupo_Boticário", "Grupo%Boticário", None, None, None, None, None),
        ("6", "GrupoBoticário", None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(eps, EPISODE)
    assert sorted(r["id"] for r in keyword_rows(df, "Grupo Boticário").collect()) == ["1", "2"]
    assert sorted(r["id"] for r in keyword_rows(df, "Grupo_Boticário").collect()) == ["5"]
    assert sorted(r["id"] for r in keyword_rows_folded(df, "Grupo Boticário").collect()) == ["1", "2", "4"]


def test_items_of_odd_bodies(spark):
    bodies = [
        '{"items": [null, {}, {"id": "a"}, "b", 1, [], {"name": "n"}, {"id": "a"}]}', '{"items": [true, "true", {"": 1}]}', '{"items": []}',
        '{"items": null}', '{"items": "ARRAY<"}', '{"items": {"id": "a"}}', "{}", "[]", "", '{"items": [{"id": "a"}]} x', None,
    ]
    rows = spark.createDataFrame(list(enumerate(bodies)), "n int, body string")
    items = pg.explode_items(rows, "body", ["n"], ("items",), pg.EPISODE_ITEM_FIELDS)
    assert sorted((r.n, r.item_pos, r.id or "") for r in items.collect()) == [(0, 2, "a"), (0, 6, ""), (0, 7, "a"), (1, 2, "")]
    flags = rows.select("n", pg.page_flags(J.parse(F.col("body")))[0].alias("flag")).collect()
    assert [r.flag for r in flags] == [pg.MISSING_NEXT] * 3 + [pg.MISSING_ITEMS] * 5 + [pg.BAD_JSON] * 3
