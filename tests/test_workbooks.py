"""Workbook decoding and fetching on small workbooks built by the test."""

from __future__ import annotations

import datetime as dt
import os

from martloom.plans import workbooks
from martloom.sources.xlsx import decode_workbooks
from tests.compare import assert_same_bag, same_bag
from tests.conftest import data_root, duckdb_for
from tests.xlsx_maker import make_xlsx

HEADER = ["id_marca", "marca", "id_linha", "linha", "data_venda", "qtd_venda"]


def _decode(spark, files):
    df = spark.createDataFrame(files, "file_id string, content binary")
    return [tuple(r) for r in decode_workbooks(df).collect()]


def test_decodes_dirty_workbooks(spark):
    # Made-up sales rows exercising headers, cell kinds and both date systems.
    reordered = make_xlsx(
        [
            [
                ["QTD_VENDA", "Marca", "ID_MARCA", "linha", "Data_Venda", "id_linha"],
                [3.5, "AURORA ", 12.0, "LOÇÃO", 43466, 2],
                [None, "BRISA", 7, None, ("date_text", "05/03/2019"), 1],
                [-1, "AURORA ", 12, "PERFUME", 43525.75, None],
                [2, "AURORA ", 12, "PERFUME", 43525, 1],
            ],
            [["ignored", "sheet"], [1, 2]],
        ]
    )
    system1904 = make_xlsx([[HEADER, [1, "X", 2, "Y", 0, 10], [1, "X", 2, "Y", 1, 10]]], date1904=True, inline=True)
    header_only = make_xlsx([[HEADER]])
    missing = make_xlsx([[HEADER[:-1], [1, "X", 2, "Y", 43466]]])
    truncated = reordered[: len(reordered) // 2]
    got = _decode(
        spark,
        [("a", reordered), ("b", system1904), ("c", header_only), ("d", missing), ("e", truncated)],
    )
    want = [
        ("a", 12, "AURORA ", 2, "LOÇÃO", dt.date(2019, 1, 1), 3.5, None),
        ("a", 7, "BRISA", 1, None, dt.date(2019, 3, 5), None, None),
        ("a", 12, "AURORA ", None, "PERFUME", dt.date(2019, 3, 1), -1.0, None),
        ("a", 12, "AURORA ", 1, "PERFUME", dt.date(2019, 3, 1), 2.0, None),
        ("b", 1, "X", 2, "Y", dt.date(1904, 1, 1), 10.0, None),
        ("b", 1, "X", 2, "Y", dt.date(1904, 1, 2), 10.0, None),
    ]
    rows = [r for r in got if r[-1] is None]
    ok, why = same_bag(rows, want)
    assert ok, why
    rejected = {r[0]: r[-1] for r in got if r[-1] is not None}
    assert set(rejected) == {"d", "e"}
    assert rejected["d"].startswith("missing columns: qtd_venda")
    assert rejected["e"].startswith("unreadable")


def test_header_names_are_not_trimmed(spark):
    # A header with a trailing space does not name the column.
    wb = make_xlsx([[["id_marca", "marca ", "id_linha", "linha", "data_venda", "qtd_venda"], [1, "X", 2, "Y", 43466, 1]]])
    got = _decode(spark, [("t", wb)])
    assert len(got) == 1 and got[0][-1] == "missing columns: marca"


def test_fetch_urls_matches_sql(spark):
    d = os.path.join(data_root(), "sf0.001")
    assert_same_bag(workbooks.fetch_urls(spark, d), duckdb_for(d), workbooks.FETCH_URLS_SQL)


def test_workbook_load_tags_by_manifest_entry(spark):
    d = os.path.join(data_root(), "sf0.01")
    direct = workbooks.read_xlsx(spark, d)
    landed = workbooks.sales_workbook_load(spark, d)
    want = [(*r[1:], r[0] + ".csv") for r in direct.collect()]
    ok, why = same_bag([tuple(r) for r in landed.collect()], want)
    assert ok, why


def test_long_sheet_decodes_in_batches(spark):
    # A made-up sheet long enough to span several output batches of the decoder.
    n = 25_000
    rows = [HEADER] + [[i % 50, f"M{i % 7}", i % 9, "L", 43466 + i % 365, float(i % 13)] for i in range(n)]
    got = _decode(spark, [("long", make_xlsx([rows]))])
    assert len(got) == n
    assert sum(r[6] for r in got) == sum(float(i % 13) for i in range(n))
    assert {r[5] for r in got} == {dt.date(2019, 1, 1) + dt.timedelta(days=d) for d in range(365)}
