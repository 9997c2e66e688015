"""Stored tables: read-back equality, column descriptions, and stored paths against pure transforms."""

from __future__ import annotations

import os

import pytest

from martloom.operators.replace import replace_by_source
from martloom.operators.summaries import consolidate
from martloom.plans import workbooks
from martloom.plans.warehouse import Warehouse
from martloom.session import new_workspace
from martloom.sources.tables import read_table
from tests.compare import same_bag
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fact_table_reads_back_as_stored(spark, folder):
    d = os.path.join(data_root(), folder)
    raw = read_table(spark, d, "sales_raw_data")
    wh = Warehouse(spark, new_workspace(spark, "test_store"))
    stored = wh.create_fact("fact", raw)
    assert stored.columns == raw.columns
    ok, why = same_bag([tuple(r) for r in stored.collect()], [tuple(r) for r in raw.collect()])
    assert ok, why
    comments = {r["col_name"]: r["comment"] for r in spark.sql(f"DESCRIBE TABLE {wh.qualified('fact')}").collect()}
    assert comments["qtd_venda"] == "Quantity sold"
    parts = spark.sql(f"SHOW PARTITIONS {wh.qualified('fact')}").collect()
    assert all(p[0].startswith("mes_vendas=") for p in parts)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_end_to_end_equals_transform_and_is_idempotent(spark, folder):
    d = os.path.join(data_root(), folder)
    got = [tuple(r) for r in workbooks.sales_end_to_end(spark, d).collect()]
    landed = workbooks.sales_workbook_load(spark, d)
    want = [tuple(r) for r in consolidate(replace_by_source(read_table(spark, d, "sales_raw_data"), landed)).collect()]
    ok, why = same_bag(got, want)
    assert ok, why
    again = [tuple(r) for r in workbooks.sales_end_to_end(spark, d).collect()]
    ok, why = same_bag(again, got)
    assert ok, why


def test_workbook_landing_loads_through_the_landing_reader(spark):
    from martloom.plans.sales import load_landed_batches
    from martloom.streaming.landing import landed_batches

    d = os.path.join(data_root(), "sf0.001")
    root = new_workspace(spark, "test_land_then_load")
    wh = Warehouse(spark, root)
    raw = read_table(spark, d, "sales_raw_data")
    wh.create_fact("fact", raw)
    _, landed = workbooks.land_workbooks(
        wh, read_table(spark, d, "workbook_manifest"), read_table(spark, d, "workbooks"), root + "/landing"
    )
    batches = landed_batches(spark, root + "/landing")
    assert batches.filter("delivery_id IS NULL").count() == 0
    loaded = [tuple(r) for r in load_landed_batches(wh, "fact", batches).collect()]
    ok, why = same_bag(loaded, [tuple(r) for r in replace_by_source(raw, landed).collect()])
    assert ok, why
