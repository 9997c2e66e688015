"""Physical plans: broadcasts, pruning, pushdown, single scans, and no Python where none is needed."""

from __future__ import annotations

import contextlib
import io
import os
import re

from martloom.operators import episodes, summaries
from martloom.operators.pages import EPISODE_ITEM_FIELDS, explode_items
from martloom.plans.sales import month_range
from martloom.plans.warehouse import Warehouse
from martloom.session import new_workspace
from martloom.sources.tables import read_table
from tests.conftest import data_root


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _scans(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M))


def _dir():
    return os.path.join(data_root(), "sf0.001")


def test_month_range_reads_only_its_months(spark):
    wh = Warehouse(spark, new_workspace(spark, "test_plan_range"))
    wh.create_fact("fact", read_table(spark, _dir(), "sales_raw_data"))
    plan = _plan(month_range(wh, "fact", "2018-01-01", "2018-03-31"))
    assert "PartitionFilters: [isnotnull(mes_vendas" in plan
    assert "mes_vendas#" in plan and "2018-01-01" in plan and "2018-03-01" in plan


def test_keyword_filter_is_pushed_into_the_scan(spark):
    plan = _plan(episodes.keyword_rows(read_table(spark, _dir(), "podcast_episodes"), "Grupo Boticário"))
    assert "PushedFilters: [Or(StringContains(description,Grupo Boticário),StringContains(name,Grupo Boticário))]" in plan


def test_no_filter_parses_page_bodies_again(spark):
    items = explode_items(read_table(spark, _dir(), "episode_pages"), "body", ["show_id"], ("items",), EPISODE_ITEM_FIELDS)
    conditions = re.findall(r"^Condition : .*", _plan(items), flags=re.M)
    assert conditions and not any("parseJson" in c for c in conditions)


def test_consolidate_scans_the_fact_table_once_without_python(spark):
    plan = _plan(summaries.consolidate(read_table(spark, _dir(), "sales_raw_data")))
    assert _scans(plan) == 1
    assert "ReadSchema: struct<id_marca:bigint,marca:string,id_linha:bigint,linha:string,data_venda:date,qtd_venda:double>" in plan
    assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_reconcile_scans_the_fact_table_once(spark):
    plan = _plan(summaries.reconcile(read_table(spark, _dir(), "sales_raw_data")))
    assert _scans(plan) == 1
