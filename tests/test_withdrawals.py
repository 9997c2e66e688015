"""Withdrawn deliveries and the effect of mentions, against plain statements of their rules."""

from __future__ import annotations

import datetime as dt

from martloom.operators import summaries
from martloom.plans import live_summaries
from martloom.plans.podcast import mention_effect
from martloom.plans.sales import stored_summaries
from martloom.plans.warehouse import Warehouse
from martloom.schemas import SALES_FACT
from martloom.session import new_workspace
from martloom.streaming.landing import LANDED_SCHEMA, apply_deliveries
from martloom.streaming.withdrawals import withdraw_delivery
from tests.compare import same_bag

OUT_OF_ORDER = {1: ["a", "b", None], 3: ["a", "c"], 2: ["a", "b"]}  # delivery: its source files


def _sale(brand: int, source: str | None) -> tuple:
    return brand, f"M{brand}", 1, "L", dt.date(2018, 1 + brand % 3, 1), float(brand), source


def _landed(delivery: int, sales: list[tuple]) -> list[tuple]:
    at = dt.datetime(2024, 1, delivery)
    return [(delivery, at, f"f{delivery}", i, *(None if v is None else str(v) for v in sale)) for i, sale in enumerate(sales)]


def _delivered(delivery: int) -> list[tuple]:
    return [_sale(10 * delivery + n, source) for source in OUT_OF_ORDER[delivery] for n in (0, 1, 1)]


def _expected(stored: list[tuple], deliveries: list[int]) -> list[tuple]:
    held = {}
    for row in stored:
        held.setdefault(row[-1], []).append(row)
    for delivery in sorted(deliveries):
        for source in filter(None, OUT_OF_ORDER[delivery]):
            held[source] = [r for r in _delivered(delivery) if r[-1] == source]
    return [r for rows in held.values() for r in rows]


def test_withdrawn_delivery_leaves_no_trace_until_it_lands_again(spark):
    """The summary tables that follow the load are checked at every step too."""
    root = new_workspace(spark, "test_withdrawals")
    wh, out = Warehouse(spark, root), f"{root}/out"
    stored = [_sale(1, "a"), _sale(1, "a"), _sale(2, "d"), _sale(3, None)]
    originals = spark.createDataFrame(stored, SALES_FACT)
    live_summaries.store_totals(wh, wh.create_fact("fact", originals))

    def load(batch: int, delivery: int) -> None:
        rows = apply_deliveries(wh, "fact", out, spark.createDataFrame(_landed(delivery, _delivered(delivery)), LANDED_SCHEMA), batch)
        live_summaries.update_totals(wh, rows, f"{out}/touched/{batch}")

    def holds(deliveries: list[int]) -> None:
        for found, want in (
            (wh.fact("fact").collect(), _expected(stored, deliveries)),
            (stored_summaries(wh).collect(), summaries.consolidate(wh.fact("fact")).collect()),
        ):
            ok, why = same_bag(found, want)
            assert ok, why

    def withdraw(delivery: int) -> None:
        withdraw_delivery(wh, "fact", out, delivery, originals, with_summaries=True)

    withdraw(1)  # nothing has landed yet
    load(0, 1)
    load(1, 3)
    holds([1, 3])
    withdraw(3)  # "a" goes back to the first delivery, "c" to nothing
    holds([1])
    load(2, 2)  # older than the withdrawn delivery, which must not come back with it
    holds([1, 2])
    withdraw(1)  # no longer in place anywhere
    holds([2])
    load(3, 3)
    holds([2, 3])


def test_mention_effect_counts_four_weeks_on_both_sides(spark):
    day = lambda n: dt.date(2020, 3, 1) + dt.timedelta(n)
    sales = [(1, "Lírio", 1, "L", day(n), q, "f") for n, q in ((-29, 1.0), (-28, 2.0), (-1, 4.0), (-1, 4.0), (0, 8.0), (27, 16.0), (28, 32.0))]
    sales += [(1, "LIRIO do Vale", 1, "L", None, 64.0, "f"), (2, "Rosa", 1, "L", day(3), None, "f"), (None, "Cravo", 1, "L", day(0), 1.0, "f")]
    # Episode texts made up for this test.
    episodes = [("e1", "lirio", "", day(0)), ("e1", "lirio", "", day(0)), ("e2", None, "um Lírio.", day(0)), ("e3", "lirios", "cravo", day(0)),
                ("e4", "ROSA", None, day(1)), (None, "rosa", "", day(5)), ("e5", "rosa", "", None), ("e6", "lírio", "", day(90))]
    found = mention_effect(
        spark.createDataFrame(sales, SALES_FACT), spark.createDataFrame(episodes, "id string, name string, description string, release_date date")
    )
    assert sorted(map(tuple, found.collect())) == [
        (1, day(0), 2, 10.0, 24.0), (1, day(90), 1, None, None), (2, day(1), 1, None, None)
    ]
