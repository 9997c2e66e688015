"""Podcast jobs against SQL in DuckDB or against plain-Python statements of their rules."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from martloom.functions.text import fold
from martloom.plans import podcast
from tests.brute import walk
from tests.compare import assert_same_bag, same_bag
from tests.conftest import data_root, duckdb_for

FOLDERS = ["sf0.001", "sf0.01", "odd"]

SQL_CASES = [
    (podcast.show_search_snapshot, podcast.SHOW_SEARCH_SNAPSHOT_SQL),
    (podcast.search_show_frequency, podcast.SEARCH_SHOW_FREQUENCY_SQL),
    (podcast.search_terms_report, podcast.SEARCH_TERMS_REPORT_SQL),
    (podcast.show_snapshot_diff, podcast.SHOW_SNAPSHOT_DIFF_SQL),
    (podcast.keyword_filter, podcast.KEYWORD_FILTER_SQL),
    (podcast.episode_duplicate_ids, podcast.EPISODE_DUPLICATE_IDS_SQL),
    (podcast.csv_roundtrip, podcast.CSV_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", FOLDERS)
def test_job_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_bag(job(spark, data_dir), duckdb_for(data_dir), sql)


def _pages(folder):
    return pd.read_parquet(os.path.join(data_root(), folder, "episode_pages.parquet"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_chain_check_matches_walk(spark, folder):
    report, _ = walk(_pages(folder))
    got = [tuple(r) for r in podcast.episode_page_chain_check(spark, os.path.join(data_root(), folder)).collect()]
    ok, why = same_bag(got, report)
    assert ok, why


@pytest.mark.parametrize("folder", FOLDERS)
def test_episode_list_matches_walk(spark, folder):
    _, items = walk(_pages(folder))
    got = [tuple(r) for r in podcast.episode_list_snapshot(spark, os.path.join(data_root(), folder)).collect()]
    ok, why = same_bag(got, items)
    assert ok, why


@pytest.mark.parametrize("folder", FOLDERS)
def test_folded_keyword_matches_python(spark, folder):
    eps = pd.read_parquet(os.path.join(data_root(), folder, "podcast_episodes.parquet"))
    key = fold(podcast.KEYWORD)
    hit = eps.apply(lambda r: key in (fold(r["name"]) or "") or key in (fold(r["description"]) or ""), axis=1)
    want = [tuple(None if pd.isna(v) else v for v in r) for r in eps[hit].itertuples(index=False)]
    got = [tuple(r) for r in podcast.keyword_filter_folded(spark, os.path.join(data_root(), folder)).collect()]
    want = [tuple(v.date() if isinstance(v, pd.Timestamp) else v for v in r) for r in want]
    ok, why = same_bag(got, want)
    assert ok, why
