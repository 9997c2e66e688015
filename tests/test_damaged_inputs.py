"""Awkward names, damaged files and split deliveries: loads lose no good row and take no half file."""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile

import pytest
from pyspark.sql import functions as F

from martloom.functions import json_fields
from martloom.operators.flatten import flatten_objects
from martloom.plans import podcast
from martloom.plans.sales import store_brand_months, update_brand_months
from martloom.plans.warehouse import Warehouse
from martloom.plans.workbooks import fetch, land_workbooks
from martloom.schemas import SALES_FACT
from martloom.session import new_workspace
from martloom.sources.xlsx import decode_workbooks
from martloom.streaming.landing import LANDED_SCHEMA, apply_deliveries
from tests.brute import walk
from tests.compare import same_bag
from tests.xlsx_maker import make_xlsx

HEADER = ["id_marca", "marca", "id_linha", "linha", "data_venda", "qtd_venda"]
NAMES = ["sales 2017.csv", "100%.csv", "a/b.csv", "it's.csv", "a=b.csv", "007", "é+.csv", "%" * 90, "long " * 60, ""]


def _sale(day: dt.date, quantity: float, source: str | None) -> tuple:
    return (1, "AURORA", 1, "PERFUME", day, quantity, source)


def test_sources_of_any_name_are_replaced(spark):
    wh = Warehouse(spark, new_workspace(spark, "test_names"))
    january, march = dt.date(2017, 1, 5), dt.date(2017, 3, 5)
    stored = [_sale(day, 1.0, name) for name in [*NAMES, "other.csv", None] for day in (january, march)]
    wh.create_fact("fact", spark.createDataFrame(stored, SALES_FACT))
    only_january = spark.createDataFrame([_sale(january, 2.0, name) for name in NAMES], SALES_FACT)
    stale = wh.replace_sources("fact", only_january)
    assert sorted(name for _, name in stale) == sorted(NAMES)
    kept = [_sale(day, 1.0, name) for name in ("other.csv", None) for day in (january, march)]
    rows = lambda: sorted((tuple(r) for r in wh.fact("fact").collect()), key=repr)
    assert rows() == sorted([_sale(january, 2.0, name) for name in NAMES] + kept, key=repr)
    # The month that was dropped can be delivered again.
    both = [_sale(day, 3.0, name) for name in NAMES for day in (january, march)]
    wh.replace_sources("fact", spark.createDataFrame(both, SALES_FACT))
    assert rows() == sorted(both + kept, key=repr)


def test_folders_do_not_grow_with_source_files(spark):
    wh = Warehouse(spark, new_workspace(spark, "test_folders"))
    days = [dt.date(2017, 1, 5), dt.date(2017, 3, 5)]
    wh.create_fact("fact", spark.createDataFrame([_sale(day, 1.0, f"{n}.csv") for n in range(20) for day in days], SALES_FACT))
    wh.replace_sources("fact", spark.createDataFrame([_sale(day, 2.0, f"{n}.csv") for n in range(10, 30) for day in days], SALES_FACT))
    assert len(spark.sql(f"SHOW PARTITIONS {wh.qualified('fact')}").collect()) == len(days)
    assert wh.fact("fact").groupBy("qtd_venda").count().orderBy("qtd_venda").collect() == [(1.0, 20), (2.0, 40)]


def test_load_cut_short_changes_nothing_and_can_run_again(spark, monkeypatch):
    wh = Warehouse(spark, new_workspace(spark, "test_cut_short"))
    day = dt.date(2017, 1, 5)
    wh.create_fact("fact", spark.createDataFrame([_sale(day, 1.0, "a.csv"), _sale(day, 1.0, "b.csv")], SALES_FACT))
    rows = spark.createDataFrame([_sale(day, 2.0, "a.csv"), _sale(day, 2.0, "c.csv"), _sale(day, 2.0, None)], SALES_FACT)
    found = lambda: sorted((r.csv_file or "", r.qtd_venda) for r in wh.fact("fact").collect())
    with monkeypatch.context() as broken, pytest.raises(ZeroDivisionError):
        broken.setattr(wh, "replace", lambda *a: 1 / 0)  # after the rows are written
        wh.replace_sources("fact", rows)
    assert found() == [("a.csv", 1.0), ("b.csv", 1.0)]
    wh.replace_sources("fact", rows)
    assert found() == [("", 2.0), ("a.csv", 2.0), ("b.csv", 1.0), ("c.csv", 2.0)]


def test_brand_months_follow_sources_of_any_name(spark):
    wh = Warehouse(spark, new_workspace(spark, "test_names"))
    january, march = dt.date(2017, 1, 5), dt.date(2017, 3, 5)
    names = [*NAMES, "other.csv", None]
    store_brand_months(wh, spark.createDataFrame([_sale(day, 1.0, n) for n in names for day in (january, march)], SALES_FACT))
    found = update_brand_months(wh, spark.createDataFrame([_sale(january, 3.0, n) for n in NAMES], SALES_FACT)).collect()
    assert {r.mes_vendas.month: r.total_qtd_vendas for r in found} == {1: 3.0 * len(NAMES) + 2, 3: 2.0}


def test_date_cells_of_every_type_are_read(spark):
    content = make_xlsx([[HEADER, [1, "A", 2, "L", 43466, 1], [1, "A", 2, "L", "31/12/2018", 1], [1, "A", 2, "L", 7, 1], [1, "A", 2, "L", 8, 1]]])

    def typed(sheet: bytes) -> bytes:
        for number, text in ((7, "2018-05-06"), (8, "2018-05-07T00:00:00")):
            sheet = re.sub(rb'<c r="(E\d)"><v>%d</v>' % number, rb'<c r="\1" t="d"><v>%s</v>' % text.encode(), sheet)
        return sheet

    files = spark.createDataFrame([("w", _damaged(content, "xl/worksheets/sheet1.xml", typed))], "file_id string, content binary")
    days = sorted(r.data_venda for r in decode_workbooks(files).collect())
    assert days == [dt.date(2018, 5, 6), dt.date(2018, 5, 7), dt.date(2018, 12, 31), dt.date(2019, 1, 1)]


def _damaged(content: bytes, part: str, change) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            new.writestr(name, change(old.read(name)) if name == part else old.read(name))
    return out.getvalue()


def test_a_damaged_workbook_is_rejected_whole(spark):
    sheet = "xl/worksheets/sheet1.xml"
    sale = [9007199254740993, "AURORA", None, "PERFUME", 43000, 1.5]
    good = make_xlsx([[HEADER, sale, [2, *sale[1:]]]])
    long = make_xlsx([[HEADER, *([sale] * 25_000)]])
    files = {
        "good": good,
        "header": _damaged(good, sheet, lambda x: x.replace(b"<row", b"<row <", 1)),
        "late": _damaged(long, sheet, lambda x: x[:-200]),
        "date": make_xlsx([[HEADER, sale, [*sale[:4], 10**12, 1]]]),
        "string": _damaged(good, sheet, lambda x: x.replace(b'<c r="B2" t="s"><v>', b'<c r="B2" t="s"><v>99')),
        "none": b"",
    }
    rows = decode_workbooks(spark.createDataFrame(list(files.items()), "file_id string, content binary")).collect()
    assert sorted(r.file_id for r in rows if r.reject_reason) == sorted(set(files) - {"good"})
    sales = [r for r in rows if not r.reject_reason]
    assert [r.file_id for r in sales] == ["good", "good"]
    assert sorted(r.id_marca for r in sales) == [2, 9007199254740993]


def test_nothing_to_land_gives_an_empty_load(spark):
    root = new_workspace(spark, "test_nothing")
    wh = Warehouse(spark, root)
    manifest = spark.createDataFrame([("f1", "http://files/a b.xlsx")], "file_id string, url string")
    store = spark.createDataFrame([], "file_id string, path string, content binary, modified_at timestamp")
    _, landed = land_workbooks(wh, manifest, store, root + "/landing")
    assert landed.count() == 0 and landed.columns == SALES_FACT.fieldNames()
    assert [tuple(r) for r in wh.table("workbook_problems").collect()] == [("f1", "not found")]


@pytest.mark.parametrize(
    ("text", "valid"),
    [('{"a":1}', True), (' [1, 2]\n', True), ("null", True), ('{"a":1} <html>', False), ('{"a":1}{"b":2}', False),
     ('1],[2', False), ('1,2', False), ('{"a":', False), ("", False), (None, False), ('1,"end of document"', False)],
)
def test_text_behind_a_document_makes_it_invalid(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(json_fields.parse(F.col("t")).isNotNull()).first()
    assert row[0] is valid


def _landed(delivery: int, day: int, part: int, quantity: str) -> tuple:
    # Made-up landed line of one source file.
    path = f"landing/input/delivery={delivery}/s/part-{part}.csv"
    return (delivery, dt.datetime(2020, 3, day), path, 2, "1", "AURORA", "1", "PERFUME", "2017-01-02", quantity, "s.csv")


def test_deliveries_count_as_a_whole_whenever_they_arrive(spark):
    root = new_workspace(spark, "test_split")
    wh = Warehouse(spark, root)
    wh.create_fact("fact", spark.createDataFrame([_sale(dt.date(2017, 1, 2), 9.0, "s.csv")], SALES_FACT))
    batches = [[_landed(8, 2, 0, "1")], [_landed(8, 2, 1, "2")], [_landed(7, 1, 0, "5")]]
    for number in (0, 1, 1, 2):
        apply_deliveries(wh, "fact", root + "/out", spark.createDataFrame(batches[number], LANDED_SCHEMA), number)
        stored = sorted(r.qtd_venda for r in wh.fact("fact").collect())
        assert stored == ([1.0] if number == 0 else [1.0, 2.0])


def test_podcast_load_matches_a_plain_walk(spark, mid_dir):
    _, items = walk(spark.read.parquet(f"{mid_dir}/episode_pages.parquet").toPandas())
    episodes = [item[3:] for item in items]
    ok, why = same_bag([tuple(r) for r in podcast.podcast_snapshot_load(spark, mid_dir).collect()], episodes)
    assert ok, why
    mentions = [e for e in episodes if podcast.KEYWORD in (e[1] or "") or podcast.KEYWORD in (e[2] or "")]
    ok, why = same_bag([tuple(r) for r in podcast.podcast_end_to_end(spark, mid_dir).collect()], mentions)
    assert ok and mentions, why


def test_a_load_rewrites_only_the_months_it_touches(spark):
    wh = Warehouse(spark, new_workspace(spark, "test_brand_months"))
    day = [dt.date(2017, m, 5) for m in (1, 2, 3, 4)]
    stored = [_sale(day[0], 1.0, "a.csv"), _sale(day[1], 2.0, "a.csv"), _sale(day[1], 3.0, "b.csv")]
    stored += [_sale(day[2], 4.0, "b.csv"), _sale(day[3], 5.0, "a.csv"), _sale(None, 6.0, None)]
    store_brand_months(wh, spark.createDataFrame(stored, SALES_FACT))

    def files():
        rows = wh.table("sales_by_brand_month").select("mes_vendas", "_metadata.file_path").collect()
        return {r["mes_vendas"]: r["file_path"] for r in rows}

    before = files()
    # The new delivery of a.csv no longer covers April.
    new = [_sale(day[0], 10.0, "a.csv"), _sale(day[1], 20.0, "a.csv"), _sale(None, 7.0, "a.csv")]
    got = update_brand_months(wh, spark.createDataFrame(new, SALES_FACT)).collect()
    totals = {r["mes_vendas"]: r["total_qtd_vendas"] for r in got}
    first = [d.replace(day=1) for d in day]
    assert totals == {first[0]: 10.0, first[1]: 23.0, first[2]: 4.0, None: 13.0}
    after = files()
    assert after[first[2]] == before[first[2]]
    assert after[first[0]] != before[first[0]]


def test_the_latest_file_of_a_path_is_fetched(spark):
    manifest = spark.createDataFrame([("f", "http://files/a b.xlsx"), ("g", "http://files/none.xlsx")], "file_id string, url string")
    stored = [(f"w{k}", "http://files/a%20b.xlsx", bytes(k), dt.datetime(2020, 1, k)) for k in (1, 3, 2)]
    store = spark.createDataFrame(stored, "file_id string, path string, content binary, modified_at timestamp")
    got = {(r["file_id"], r["found"], r["n_bytes"]) for r in fetch(manifest, store).collect()}
    assert got == {("f", True, 3), ("g", False, None)}


def test_keys_that_differ_by_case_stay_apart(spark):
    raw = spark.createDataFrame([(1, '{"id": "x", "Id": 7, "pos": 9}')], "pos int, raw string")
    out = flatten_objects(raw.select("pos", json_fields.parse(F.col("raw")).alias("item")), "item", ["pos"])
    assert out.first().asDict() == {"pos": 1, "id_2": "x", "Id": 7, "pos_2": 9}
