"""Properties of the core operators on generated inputs (all values made up by the generator)."""

from __future__ import annotations

import datetime as dt
import re
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martloom.operators import pages as pg
from martloom.operators.replace import replace_by_source
from martloom.operators.summaries import consolidate
from martloom.schemas import SALES_FACT
from tests.compare import same_bag

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

sources = st.sampled_from(["sales_2017.csv", "sales_2018.csv", "sales_2019.csv", None])
names = st.sampled_from(["AURORA", "Aurora", "AURORA ", "BRISA", None])
rows = st.lists(
    st.tuples(
        st.sampled_from([1, 2, None]),
        names,
        st.sampled_from([1, 2, None]),
        st.sampled_from(["PERFUME", "LOÇÃO", "LOCAO", None]),
        st.one_of(st.none(), st.dates(dt.date(2015, 1, 1), dt.date(2019, 12, 31))),
        st.one_of(st.none(), st.integers(-5, 50).map(float)),
        sources,
    ),
    max_size=25,
)


def _bag(df):
    return [tuple(r) for r in df.collect()]


@SETTINGS
@given(stored=rows, batch=rows)
def test_replacement_is_idempotent_and_leaves_other_sources(spark, stored, batch):
    batch = [r for r in batch if r[6] is not None]
    s = spark.createDataFrame(stored, SALES_FACT)
    b = spark.createDataFrame(batch, SALES_FACT)
    once = replace_by_source(s, b)
    twice = replace_by_source(once, b)
    ok, why = same_bag(_bag(twice), _bag(once))
    assert ok, why
    delivered = {r[6] for r in batch}
    untouched = [r for r in stored if r[6] not in delivered]
    kept = [r for r in _bag(once) if r[6] not in delivered]
    ok, why = same_bag(kept, untouched)
    assert ok, why


@SETTINGS
@given(stored=rows)
def test_four_summaries_share_the_grand_total(spark, stored):
    df = spark.createDataFrame(stored, SALES_FACT)
    totals = {r[0]: r[1] for r in consolidate(df).groupBy("summary").sum("total_qtd_vendas").collect()}
    expected = sum(r[5] for r in stored if r[5] is not None) if any(r[5] is not None for r in stored) else None
    for name, total in totals.items():
        assert (total is None and expected is None) or abs(total - expected) < 1e-9, name


@SETTINGS
@given(n_items=st.integers(0, 40), page_size=st.integers(1, 9))
def test_chain_items_do_not_depend_on_page_size(spark, n_items, page_size):
    items = [{"id": f"e{i}", "name": f"n{i}", "duration_ms": i} for i in range(n_items)]

    def pages_for(size):
        chunks = [items[i:i + size] for i in range(0, len(items), size)] or [[]]
        out = []
        for p, chunk in enumerate(chunks):
            url = f"u://s/{size}/{p}"
            nxt = f"u://s/{size}/{p + 1}" if p + 1 < len(chunks) else None
            out.append(("s", p, url, dt.datetime(2020, 1, 1), json.dumps({"items": chunk, "next": nxt})))
        return spark.createDataFrame(out, "show_id string, page_no int, page_url string, fetched_at timestamp, body string")

    def listed(size):
        pages = pages_for(size)
        report, path, nodes = pg.walk_chains(pages)
        got = pg.chain_items(pages, path, nodes).orderBy("page_no", "item_pos").select("id", "name", "duration_ms")
        return [tuple(r) for r in got.collect()]

    assert listed(page_size) == listed(50) == [(f"e{i}", f"n{i}", i) for i in range(n_items)]


def _py_trim(t):
    if t is None:
        return None
    t = re.sub(r"^\s+|\s+$", "", t)
    return t or None


def _py_whole(t):
    return int(re.match(r"[+-]?[0-9]+", t).group(0)) if re.fullmatch(r"[+-]?[0-9]+(\.0+)?", t) else None


def _py_date(t):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def _py_number(t):
    return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t) else None


ids_text = st.one_of(st.none(), st.sampled_from(["12", " 12 ", "12.0", "12.00", "12.5", "-3", "+4", "1e3", "", " ", "x", "007"]))
dates_text = st.one_of(st.none(), st.sampled_from(["2018-02-28", "2018-02-30", "2018-2-3", "2019", "2019-05", "05/03/2019", " 2017-01-01", "", "2020-02-29"]))
qty_text = st.one_of(st.none(), st.sampled_from(["3", "3.5", "-1", "1,5", "n/d", ".5", "5.", "1e2", "1E-2", "NaN", "Infinity", "", " 7 "]))
