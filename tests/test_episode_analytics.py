"""Episode analytics against pandas statements over the brute-force chain walk."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from martloom.functions.text import fold
from martloom.plans import podcast
from tests.brute import walk
from tests.compare import same_bag
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]
COLS = ["show_id", "page_no", "item_pos", "id", "name", "description", "release_date", "duration_ms",
        "language", "explicit", "type"]


def _unique_episodes(folder):
    pages = pd.read_parquet(os.path.join(data_root(), folder, "episode_pages.parquet"))
    report, items = walk(pages)
    df = pd.DataFrame(items, columns=COLS)
    df = df[df["id"].notna()].sort_values(["show_id", "id", "page_no", "item_pos"])
    return report, df.drop_duplicates(["show_id", "id"], keep="first")


def _rows(df):
    return [tuple(None if (not isinstance(v, str) and v is not None and pd.isna(v)) else v for v in r)
            for r in df.itertuples(index=False)]


def _got(job, folder, spark):
    return [tuple(r) for r in job(spark, os.path.join(data_root(), folder)).collect()]


def _check(got, want):
    ok, why = same_bag(got, want)
    assert ok, why


@pytest.mark.parametrize("folder", FOLDERS)
def test_by_show_month(spark, folder):
    _, e = _unique_episodes(folder)
    e = e.assign(m=e["release_date"].map(lambda d: d.replace(day=1) if d is not None else None))
    rows = []
    for (show, m), g in e.groupby(["show_id", "m"], dropna=False):
        m = None if m is None or (not hasattr(m, "year") and pd.isna(m)) else m
        dur = g["duration_ms"].dropna()
        rows.append((show, m, len(g), int(dur.sum()) if len(dur) else None, int(g["explicit"].map(lambda v: v is True).sum())))
    _check(_got(podcast.episodes_by_show_month, folder, spark), rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_release_gaps(spark, folder):
    _, e = _unique_episodes(folder)
    e = e[e["release_date"].notna()].sort_values(["show_id", "release_date", "id"])
    rows = []
    for show, g in e.groupby("show_id"):
        prev = (None, None)
        for r in g.itertuples(index=False):
            gap = (r.release_date - prev[1]).days if prev[1] is not None else None
            rows.append((show, r.id, r.release_date, prev[0], prev[1], gap))
            prev = (r.id, r.release_date)
    _check(_got(podcast.episode_release_gaps, folder, spark), rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_episodes(spark, folder):
    _, e = _unique_episodes(folder)
    e = e[e["release_date"].notna()]
    rows = []
    for show, g in e.groupby("show_id"):
        g = sorted(g.itertuples(index=False), key=lambda r: (-r.release_date.toordinal(), r.id))[:3]
        rows += [(show, i + 1, r.id, r.name, r.release_date) for i, r in enumerate(g)]
    _check(_got(podcast.show_latest_episodes, folder, spark), rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_language_mix(spark, folder):
    _, e = _unique_episodes(folder)
    rows = []
    for show, g in e.groupby("show_id"):
        for lang, n in g["language"].value_counts(dropna=False).items():
            rows.append((show, None if not isinstance(lang, str) else lang, int(n), n / len(g)))
    _check(_got(podcast.episode_language_mix, folder, spark), rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_completeness(spark, folder):
    import json

    pages = pd.read_parquet(os.path.join(data_root(), folder, "episode_pages.parquet"))
    report, items = walk(pages)
    df = pd.DataFrame(items, columns=COLS)
    rows = []
    for show, status, _, _ in report:
        if status != "ok":
            continue
        p0 = pages[(pages.show_id == show) & (pages.page_no == 0)].sort_values("fetched_at").iloc[0]
        total = json.loads(p0.body).get("total")
        total = total if isinstance(total, int) and not isinstance(total, bool) else None
        g = df[df.show_id == show]
        nd = g["id"].dropna().nunique()
        rows.append((show, total, len(g), nd, None if total is None else total - nd))
    _check(_got(podcast.show_episode_completeness, folder, spark), rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_snapshot_diff(spark, folder):
    pages = pd.read_parquet(os.path.join(data_root(), folder, "episode_pages.parquet"))
    _, items = walk(pages)
    new = [tuple(r[3:]) for r in items if r[3] is not None]
    import pyarrow.parquet as pq

    old_rows = pq.read_table(os.path.join(data_root(), folder, "podcast_episodes.parquet")).to_pylist()
    old = [tuple(r.values()) for r in old_rows if r["id"] is not None]
    ids = {r[0] for r in old} | {r[0] for r in new}
    rows = []
    for i in ids:
        o = [r for r in old if r[0] == i]
        n = [r for r in new if r[0] == i]
        so, sn = set(map(repr, o)), set(map(repr, n))
        status = "added" if not o else "removed" if not n else ("changed" if so != sn else None)
        if status:
            rows.append((i, status, len(o), len(n)))
    _check(_got(podcast.episode_snapshot_diff, folder, spark), rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_keyword_mentions_by_month(spark, folder):
    e = pd.read_parquet(os.path.join(data_root(), folder, "podcast_episodes.parquet"))
    k, fk = podcast.KEYWORD, fold(podcast.KEYWORD)

    def has(t, key, f=lambda x: x):
        return isinstance(t, str) and key in f(t)

    e["m"] = e["release_date"].map(lambda d: d.replace(day=1) if d is not None and not pd.isna(d) else None)
    e["x"] = e.apply(lambda r: has(r["name"], k) or has(r["description"], k), axis=1)
    e["f"] = e.apply(lambda r: has(r["name"], fk, fold) or has(r["description"], fk, fold), axis=1)
    rows = []
    for m, g in e.groupby("m", dropna=False):
        m = None if m is None or (not hasattr(m, "year") and pd.isna(m)) else m
        rows.append((m, len(g), int(g["x"].sum()), int(g["f"].sum())))
    _check(_got(podcast.keyword_mentions_by_month, folder, spark), rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_duration_quantiles_within_rank_tolerance(spark, folder):
    e = pd.read_parquet(os.path.join(data_root(), folder, "podcast_episodes.parquet"))
    got = {r[0]: r for r in podcast.episode_duration_quantiles_approx(spark, os.path.join(data_root(), folder)).collect()}
    for lang, g in e.groupby("language", dropna=False):
        lang = lang if isinstance(lang, str) else None
        vals = sorted(g["duration_ms"].dropna().astype("int64"))
        row = got[lang]
        assert row[1] == len(vals)
        for p, v in ((0.5, row[2]), (0.95, row[3])):
            if not vals:
                assert v is None
                continue
            target = math.ceil(p * len(vals))
            lo = vals.index(v) + 1
            hi = len(vals) - vals[::-1].index(v)
            assert lo - 0.01 * len(vals) <= target <= hi + 0.01 * len(vals)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_episodes_within_bound(spark, folder):
    e = pd.read_parquet(os.path.join(data_root(), folder, "podcast_episodes.parquet"))
    e["y"] = e["release_date"].map(lambda d: d.year if d is not None and not pd.isna(d) else None)
    got = {r[0]: r[1] for r in podcast.distinct_episodes_approx(spark, os.path.join(data_root(), folder)).collect()}
    for y, g in e.groupby("y", dropna=False):
        y = None if y is None or pd.isna(y) else int(y)
        exact = g["id"].dropna().nunique()
        assert abs(got[y] - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_release_cadence(spark, folder):
    _, e = _unique_episodes(folder)
    e = e[e["release_date"].notna()].sort_values(["show_id", "release_date", "id"])
    got = {r[0]: r for r in podcast.episode_release_cadence(spark, os.path.join(data_root(), folder)).collect()}
    assert set(got) == set(e["show_id"])
    for show, g in e.groupby("show_id"):
        dates = list(g["release_date"])
        gaps = sorted((b - a).days for a, b in zip(dates, dates[1:]))
        row = got[show]
        assert row[1] == len(dates) and row[4] == max(dates)
        assert row[3] == (max(gaps) if gaps else None)
        if gaps:
            rank = math.ceil(0.5 * len(gaps))
            lo, hi = gaps.index(row[2]) + 1, len(gaps) - gaps[::-1].index(row[2])
            assert lo - 0.01 * len(gaps) <= rank <= hi + 0.01 * len(gaps)
        else:
            assert row[2] is None
