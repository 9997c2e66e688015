"""Exact totals, and summaries that follow each load, on sales rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
import struct
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from martloom.operators import exact_sums, summaries
from martloom.plans import live_summaries
from martloom.plans.sales import stored_summaries
from martloom.plans.warehouse import Warehouse, source_partition
from martloom.schemas import SALES_FACT
from martloom.session import new_workspace
from martloom.streaming.landing import LANDED_SCHEMA, apply_deliveries, staged_rows
from tests.compare import same_bag
from tests.test_plans import _plan


def _exact(values: list[float | None]) -> float | None:
    known = [v for v in values if v is not None]
    if not known or not all(map(math.isfinite, known)):
        return sum(known) if known else None
    total = sum(map(Fraction, known))
    try:
        return total.numerator / total.denominator
    except OverflowError:
        return math.inf if total > 0 else -math.inf


def test_exact_sums_match_fractions(spark):
    rng = random.Random(2)
    odd = [0.1, 1e300, -1e300, 1.0, 5e-324, -5e-324, 2.2250738585072014e-308, 1.7976931348623157e308, 0.0, -0.0, None]
    anything = lambda: struct.unpack("d", struct.pack("Q", rng.getrandbits(64) & ~(1 << 62)))[0]
    draw = lambda: rng.choice([lambda: rng.choice(odd), anything, lambda: round(rng.uniform(-99, 99), 2)])()
    groups = [[draw() for _ in range(rng.randrange(1, 9))] for _ in range(200)]
    groups += [[1e300, 1.0, -1e300], [0.1] * 10, [None], [-0.0], [1.7976931348623157e308] * 2 + [-1.7976931348623157e308]]
    groups += [[math.inf, 1.0], [math.inf, -math.inf], [math.nan, 1.0], [-1.7976931348623157e308] * 2]
    rows = spark.createDataFrame([(g, v) for g, values in enumerate(groups) for v in values], "g int, v double").repartition(5)
    parts = exact_sums.split(rows, "v").groupBy("g", exact_sums.UNIT).agg(*exact_sums.add_parts())
    found = dict(map(tuple, exact_sums.total(parts, ["g"], "total").collect()))
    assert {g: repr(v) for g, v in found.items()} == {g: repr(_exact(values)) for g, values in enumerate(groups)}


def _sale(brand: int, month: int, quantity: float | None, source: str | None) -> tuple:
    return (brand, f"B{brand}", 1, "L", dt.date(2018, month, 3), quantity, source)


def test_exact_summaries_ignore_how_rows_are_stored(spark):
    rng = random.Random(3)
    sales = [_sale(rng.randrange(3), rng.randrange(1, 4), rng.choice([0.1, 1e16, -1e16, 0.7, None]), "a") for _ in range(400)]
    sales += [(None, None, None, None, None, None, None)]
    bits = set()
    for parts in (1, 3, 7):
        rng.shuffle(sales)
        found = summaries.consolidate_exactly(spark.createDataFrame(sales, SALES_FACT).repartition(parts)).collect()
        bits.add(tuple(sorted(map(repr, found))))
    assert len(bits) == 1
    months = {r.mes_vendas: r[-1] for r in found if r.summary == "sales_by_month_year"}
    assert months == {m: _exact([s[5] for s in sales if (s[4] and s[4].replace(day=1)) == m]) for m in months}


def _landed(delivery: int, sales: list[tuple]) -> list[tuple]:
    at = dt.datetime(2020, 1, delivery)
    return [(delivery, at, f"f{delivery}", i, *(None if v is None else str(v) for v in sale)) for i, sale in enumerate(sales)]


def test_live_summaries_follow_every_delivery(spark):
    root = new_workspace(spark, "test_live")
    wh = Warehouse(spark, root)
    stored = [_sale(b, m, 1.5, s) for b in (1, 2) for m in (1, 2) for s in ("a%", "b", None)]
    live_summaries.store_totals(wh, wh.create_fact("fact", spark.createDataFrame(stored, SALES_FACT)))
    batches = [
        _landed(2, [_sale(1, 3, 4.0, "a%")]),  # leaves January and February
        _landed(1, [_sale(9, 1, 9.0, "a%"), _sale(2, 2, None, "c")]),  # older: only the new file counts
        _landed(3, [("x", "bad", 1, "L", "2018-01-01", "1", "b"), _sale(3, 1, 1.0, None)]),  # nothing to load
        _landed(2, [_sale(1, 4, 1.0, "a%")]),  # another part of the second delivery
    ]

    def follow(n: int, rows: list[tuple]) -> None:
        counted = apply_deliveries(wh, "fact", f"{root}/out", spark.createDataFrame(rows, LANDED_SCHEMA), n)
        live_summaries.update_totals(wh, counted, f"{root}/out/touched/{n}")
        found, want = ([tuple(r) for r in t.collect()] for t in (stored_summaries(wh), summaries.consolidate(wh.fact("fact"))))
        ok, why = same_bag(found, want)
        assert ok, why

    for n, rows in enumerate(batches):
        follow(n, rows)
        follow(n, rows)  # a batch that runs again after a stop
    assert {r.data_venda.month for r in wh.fact("fact").filter("csv_file = 'a%'").collect()} == {3, 4}


def test_live_summaries_recover_from_an_update_cut_short(spark, monkeypatch):
    root = new_workspace(spark, "test_live")
    wh = Warehouse(spark, root)
    live_summaries.store_totals(wh, wh.create_fact("fact", spark.createDataFrame([_sale(1, m, 1.0, "a") for m in (1, 2)], SALES_FACT)))
    rows = spark.createDataFrame([_sale(1, 2, 5.0, "a")], SALES_FACT)
    wh.replace_sources("fact", rows)
    with monkeypatch.context() as broken, pytest.raises(ZeroDivisionError):
        broken.setattr(wh, "refresh_partitions", lambda *a: 1 / 0)
        live_summaries.update_totals(wh, rows, f"{root}/touched")
    found = live_summaries.update_totals(wh, rows, f"{root}/touched").collect()
    assert {(r.mes_vendas, r.total_qtd_vendas) for r in found if r.summary == "sales_by_month_year"} == {(dt.date(2018, 2, 1), 5.0)}


def test_totals_of_many_sources_lie_in_a_folder_for_each_month(spark):
    wh = Warehouse(spark, new_workspace(spark, "test_live"))
    stored = spark.createDataFrame([_sale(1, m, 1.0, str(s)) for m in (1, 2) for s in range(20)], SALES_FACT)
    live_summaries.store_totals(wh, stored)
    live_summaries.update_totals(wh, stored.filter("csv_file < '2'"), f"{wh.root}/touched")
    assert len(spark.sql(f"SHOW PARTITIONS {wh.qualified(live_summaries.BY_SOURCE)}").collect()) == 2


def test_only_delivered_sources_staged_rows_are_read(spark):
    root = new_workspace(spark, "test_staged")
    wh = Warehouse(spark, root)
    wh.create_fact("fact", spark.createDataFrame([], SALES_FACT))
    apply_deliveries(wh, "fact", root, spark.createDataFrame(_landed(1, [_sale(1, 1, 1.0, s) for s in "abc"]), LANDED_SCHEMA), 0)
    keys = spark.createDataFrame([("b",)], "csv_file string").select(source_partition(F.col("csv_file")).alias("source_file"))
    rows = staged_rows(spark, root, keys, 0)
    assert [r.csv_file for r in rows.collect()] == ["b"]
    plan = _plan(rows)
    assert "source_file" in next(line for line in plan.splitlines() if line.startswith("PartitionFilters"))
