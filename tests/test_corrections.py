"""Corrected workbooks, restated months, standard names, brand mentions and fetch plans against plain statements of their rules."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict

import pandas as pd
import pytest

from martloom.functions.text import fold
from martloom.operators.mentions import mentions
from martloom.plans import podcast
from martloom.sources.tables import read_table
from tests.brute import walk
from tests.compare import same_bag
from tests.conftest import data_root

FOLDERS = ["sf0.001", "odd"]
SALE = ["id_marca", "marca", "id_linha", "linha", "data_venda", "qtd_venda"]


def _table(folder, name):
    return pd.read_parquet(os.path.join(data_root(), folder, f"{name}.parquet"), dtype_backend="pyarrow")


def _plain(values):
    return tuple(None if pd.isna(v) else v for v in values)


@pytest.mark.parametrize("folder", FOLDERS)
def test_brand_mentions_match_plain_search(spark, folder):
    sales = _table(folder, "sales_raw_data").dropna(subset=["id_marca"])
    names = {(i, fold(m)) for i, m in sales[["id_marca", "marca"]].dropna().drop_duplicates().itertuples(index=False)}
    ids = defaultdict(set)
    for e in _table(folder, "podcast_episodes").dropna(subset=["id", "release_date"]).itertuples(index=False):
        for text in (fold(t) for t in (e.name, e.description) if not pd.isna(t)):
            for brand, name in names:
                for m in re.finditer(f"(?={re.escape(name)})", text) if name in text and name else ():
                    around = text[max(m.start() - 1, 0):m.start()] + text[m.start() + len(name):][:1]
                    if not any(c.isalnum() for c in around):
                        ids[brand, e.release_date.replace(day=1)].add(e.id)
    sold = defaultdict(list)
    for r in sales.dropna(subset=["data_venda"]).itertuples(index=False):
        sold[r.id_marca, r.data_venda.replace(day=1)] += [] if pd.isna(r.qtd_venda) else [r.qtd_venda]
    want = [(*k, len(ids[k]) if k in ids else 0, sum(sold[k]) if sold.get(k) else None) for k in sorted(set(ids) | set(sold))]
    got = podcast.brand_mentions_and_sales(spark, os.path.join(data_root(), folder)).collect()
    assert ids
    ok, why = same_bag(got, want)
    assert ok, why


@pytest.mark.parametrize("folder", FOLDERS)
def test_fetch_plan_matches_walk(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    report, items = walk(pd.read_parquet(os.path.join(data_dir, "episode_pages.parquet")))
    chain = {r[0]: r[1] for r in report}
    columns = podcast.episode_list_snapshot(spark, data_dir).columns
    show, episode = columns.index("show_id"), columns.index("id")
    stored = defaultdict(set)
    for r in items:
        stored[r[show]] |= {r[episode]} - {None}
    fetched = dict(_table(folder, "search_responses")[["request_id", "fetched_at"]].itertuples(index=False))
    totals = defaultdict(list)
    for r in podcast.show_search_snapshot(spark, data_dir).filter("id IS NOT NULL").collect():
        totals[r["id"]] += [] if r["total_episodes"] is None else [(fetched[r["request_id"]], r["request_id"], -r["pos"], r["total_episodes"])]
    want = []
    for s, seen in totals.items():
        total = max(seen)[3] if seen else None
        n = len(stored[s]) if chain.get(s) == "ok" else None
        status = "new" if s not in chain else "failed" if n is None else "incomplete" if total is not None and total > n else "current"
        want.append((s, status, total, n))
    ok, why = same_bag(podcast.show_fetch_plan(spark, data_dir).collect(), want)
    assert ok, why


def test_names_count_only_as_whole_words(spark):
    texts = spark.createDataFrame(
        [(1, "goma"), (2, "gomas"), (3, "a goma & co."), (4, "x& co"), (5, ""), (6, None), (7, "água-goma")], "doc int, text string"
    )
    names = spark.createDataFrame([("g", "goma"), ("c", "& co"), ("l", "a goma & co."), ("e", "")], "brand string, name string")
    got = {tuple(r) for r in mentions(texts, "text", names, "name").select("doc", "brand").collect()}
    assert got == {(1, "g"), (3, "g"), (3, "c"), (3, "l"), (7, "g")}


def test_mention_effect_folds_each_text_once_and_moves_none(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    plan = podcast.brand_mention_effect(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert not re.search(r"hashpartitioning\([^)]*text#", plan)


def test_mention_effect_of_odd_rows(spark):
    # Made-up brands, sales and episodes.
    day = dt.date(2020, 3, 1)
    sales = [(1, "Água", day, 2.0), (1, "AGUA", day, 3.0), (1, None, day - dt.timedelta(28), 5.0), (2, " ", day, 1.0), (None, "Sol", day, 1.0),
             (3, "sol", None, 1.0), (4, "agua sol", day, 1.0)]
    episodes = [("a", day, "agua", "Água"), ("a", day, "agua", "Água"), ("b", day, None, "a SOL."), ("c", day, "agua", "sol"), (None, day, "sol", None),
                ("d", None, "sol", None), ("e", day, None, None), ("f", day, "", "águas")]
    got = podcast.mention_effect(
        spark.createDataFrame(sales, "id_marca bigint, marca string, data_venda date, qtd_venda double"),
        spark.createDataFrame(episodes, "id string, release_date date, name string, description string"),
    )
    assert sorted(map(tuple, got.collect())) == [(1, day, 2, 5.0, 5.0), (3, day, 2, None, None)]
