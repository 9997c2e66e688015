"""Dated versions, names valid on a date, names in texts and misspelt names, against plain statements of their rules."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from martloom.functions.text import fold
from martloom.operators import history
from martloom.operators.keywords import find_keywords
from martloom.operators.misspellings import near_names
from martloom.operators.ordered import latest_before
from martloom.plans import podcast
from tests.brute import EPISODE_FIELDS, _load
from tests.compare import same_bag
from tests.conftest import data_root

DAYS = [dt.date(2020, 1, d) for d in (1, 2, 5, 6, 9)]


def _plain_versions(daily: dict[str, dict[dt.date, dict[str, tuple]]]) -> list[tuple]:
    """``daily``: for each kind and day the listed state of every id."""
    found = []
    for kind, snapshots in daily.items():
        days = sorted(snapshots)
        for key in {k for listed in snapshots.values() for k in listed}:
            start = None
            for i, day in enumerate(days):
                state = snapshots[day].get(key)
                if state is None:
                    continue
                if i == 0 or snapshots[days[i - 1]].get(key) != state:
                    start = day
                if i + 1 == len(days) or snapshots[days[i + 1]].get(key) != state:
                    found.append((kind, key, *state, start, days[i + 1] if i + 1 < len(days) else None))
    return found


def test_versions_give_back_every_snapshot(spark):
    rng = random.Random(5)
    daily = {"a": {d: {f"i{i}": (rng.choice(["x", None]), rng.randrange(2)) for i in range(6) if rng.random() < 0.7} for d in DAYS}}
    rows = [("a", key, day, *state) for day, listed in daily["a"].items() for key, state in listed.items()]
    found = history.versions(spark.createDataFrame(rows, "kind string, id string, day date, name string, n int"), "kind", "id", "day")
    found = found.cache()
    ok, why = same_bag([tuple(r) for r in found.collect()], _plain_versions(daily))
    assert ok, why
    for day in DAYS:
        assert {r.id: (r.name, r.n) for r in history.as_of(found, str(day)).collect()} == daily["a"][day]
    # The same history grows from one snapshot to the next.
    grown = spark.createDataFrame([], "id string, name string, n int, valid_from date, valid_to date")
    for day in DAYS[:3]:
        listed = spark.createDataFrame([(k, *state) for k, state in daily["a"][day].items()], "id string, name string, n int")
        grown = spark.createDataFrame(history.add_snapshot(grown, listed, "id", F.lit(day)).collect(), grown.schema)
    plain = _plain_versions({"a": {d: daily["a"][d] for d in DAYS[:3]}})
    ok, why = same_bag([tuple(r) for r in grown.collect()], [v[1:] for v in plain])
    assert ok, why


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_podcast_history_of_episodes_matches_python(spark, folder):
    pages = pd.read_parquet(os.path.join(data_root(), folder, "episode_pages.parquet"))
    daily: dict[dt.date, dict] = defaultdict(dict)
    for page in pages.sort_values(["fetched_at", "page_url"]).itertuples(index=False):
        body = _load(page.body)
        items = body.get("items") if isinstance(body, dict) else None
        for item in items if isinstance(items, list) else []:
            if isinstance(item, dict) and item:
                key, *state = (get(item, name) for name, get in EPISODE_FIELDS)
                if key is not None:
                    daily[page.fetched_at.date()][key] = tuple(state)
    found = podcast.podcast_history(spark, os.path.join(data_root(), folder)).filter("kind = 'episode'")
    found = found.select("kind", "id", *[name for name, _ in EPISODE_FIELDS[1:]], "valid_from", "valid_to")
    ok, why = same_bag([tuple(r) for r in found.collect()], _plain_versions({"episode": daily}))
    assert ok, why


def test_latest_event_matches_a_search_per_row(spark):
    rng = random.Random(6)
    day = lambda: dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(60))
    rows = [(rng.choice([1, 1, 1, 2, 3, None]), day() if rng.random() < 0.95 else None, i % 50) for i in range(900)]
    events = {(k, day()): f"e{i}" for i, k in enumerate([1] * 12 + [2] * 3)}
    last = lambda k, t: max(((d, v) for (j, d), v in events.items() if t and j == k and d <= t), default=(None, None))[1]
    left = spark.createDataFrame(rows, "k int, t date, n int").repartition(3)
    right = spark.createDataFrame([(k, d, v) for (k, d), v in events.items()] + [(None, DAYS[0], "x")], "k int, t date, name string")
    found = latest_before(left, right, "k", "t", "name", slices=7)
    assert Counter(map(tuple, found.collect())) == Counter((k, t, n, last(k, t)) for k, t, n in rows)
    assert latest_before(left, right.limit(0), "k", "t", "name").filter("name IS NOT NULL").count() == 0


def _stands_alone(text: str, word: str) -> bool:
    side = lambda c: c.isalpha() or c.isdecimal()
    starts = [i for i in range(len(text)) if text.startswith(word, i)]
    return any(not any(map(side, text[max(i - 1, 0) : i] + text[i + len(word) : i + len(word) + 1])) for i in starts)


@pytest.mark.parametrize("block", [4_000_000, 40])
def test_keywords_match_one_test_for_each(spark, monkeypatch, block):
    monkeypatch.setattr("martloom.operators.keywords.BLOCK_CHARS", block)
    rng = random.Random(7)
    text = lambda n: "".join(rng.choices(["a", "b", "é", " ", "-", "1"], k=n))
    texts = [(i, text(rng.randrange(60))) for i in range(200)] + [(900, None), (901, ""), (902, text(50_000))]
    words = [text(rng.randrange(1, 5)) for _ in range(60)] + ["", None]
    found = lambda whole: Counter(map(tuple, find_keywords(
        spark.createDataFrame(texts, "row int, body string"), "body", spark.createDataFrame([(w,) for w in words], "word string"), "word", whole
    ).collect()))
    known = {w for w in words if w}
    assert found(True) == Counter((i, w) for i, t in texts if t for w in known if _stands_alone(t, w))
    assert found(False) == Counter((i, w) for i, t in texts if t for w in known if w in t)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_show_mentions_match_python(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    shows = pd.read_parquet(os.path.join(data_dir, "podcast_shows.parquet"))[["id", "name"]].dropna().drop_duplicates()
    names = {(i, fold(n)) for i, n in shows.itertuples(index=False)}
    episodes = defaultdict(set)
    for r in podcast.episode_list_snapshot(spark, data_dir).filter("id IS NOT NULL").collect():
        for text in (r.name, r.description):
            episodes[r.show_id, fold(text)].add(r.id)
    want = defaultdict(set)
    for (show, text), ids in episodes.items():
        for other, name in names:
            if text and name and name in text and other != show and _stands_alone(text, name):
                want[show, other] |= ids
    got = {(r.show_id, r.mentioned_id): r.n_episodes for r in podcast.show_mentions(spark, data_dir).collect()}
    assert got == {pair: len(ids) for pair, ids in want.items()}


def test_found_show_names_move_once(spark):
    plan = podcast.show_mentions(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\([^)]*mentioned_id#", plan)
    assert not re.search(r"hashpartitioning\([^)]*word#", plan)


def test_folding_drops_marks_and_squeezes_space():
    texts = [None, "", " \u3000\n", "\u0301", " ÁgUa\t\u00a0e\x1c  CO\u0327\u0301  ", "İ ﬁ ①", "e\u0301\u0300\u0301 \u0301 x"]
    assert [fold(t) for t in texts] == [None, "", "", "", "agua e co", "i fi 1", "e x"]


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_near_names_match_all_pairs(spark):
    rng = random.Random(8)
    named = [(i, "".join(rng.choices("abé", k=rng.choice([1, 2, 3, 5, 8])))) for i in range(60) for _ in range(rng.choice([1, 2]))]
    found = near_names(spark.createDataFrame(named, "id bigint, name string"), "id", "name").collect()
    want = defaultdict(lambda: 3)
    for (i, a), (j, b) in itertools.product(named, named):
        if i < j and _edits(a, b) <= 2:
            want[i, j] = min(want[i, j], _edits(a, b))
    assert {(r.id_a, r.id_b): r.distance for r in found} == want
