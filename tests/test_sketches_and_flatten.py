"""Approximate sales statistics within their stated bounds; flattened search items against Python."""

from __future__ import annotations

import json
import math
import os

import pandas as pd
import pytest

from pyspark.sql import functions as F

from martloom.plans import podcast, sales
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def _fact(folder):
    return pd.read_parquet(os.path.join(data_root(), folder, "sales_raw_data.parquet"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_brands_within_five_percent(spark, folder):
    f = _fact(folder)
    f = f[f["data_venda"].notna()]
    f["m"] = f["data_venda"].map(lambda d: d.replace(day=1))
    got = {r[0]: r[1] for r in sales.sales_distinct_brands_approx(spark, os.path.join(data_root(), folder)).collect()}
    assert set(got) == set(f["m"])
    for m, g in f.groupby("m"):
        exact = g["id_marca"].dropna().nunique()
        assert abs(got[m] - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantity_quantiles_within_rank_tolerance(spark, folder):
    f = _fact(folder)
    got = {(r[0], r[1]): r for r in sales.sales_quantity_quantiles_approx(spark, os.path.join(data_root(), folder)).collect()}
    for (i, l), g in f.groupby(["id_linha", "linha"], dropna=False):
        key = (None if pd.isna(i) else int(i), l if isinstance(l, str) else None)
        vals = sorted(g["qtd_venda"].dropna())
        row = got[key]
        assert row[2] == len(vals)
        for p, v in ((0.5, row[3]), (0.9, row[4])):
            if not vals:
                assert v is None
                continue
            target = math.ceil(p * len(vals))
            lo = vals.index(v) + 1
            hi = len(vals) - vals[::-1].index(v)
            assert lo - 0.01 * len(vals) <= target <= hi + 0.01 * len(vals)


def _flat(d, prefix=""):
    out = {}
    for k, v in d.items():
        name = f"{prefix}{k}"
        if isinstance(v, dict):
            out.update(_flat(v, name + "."))
        else:
            out[name] = v
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_flatten_show_items_matches_python(spark, folder):
    d = os.path.join(data_root(), folder)
    responses = pd.read_parquet(os.path.join(d, "search_responses.parquet"))
    want = {}
    for r in responses.itertuples(index=False):
        try:
            items = json.loads(r.body)["shows"]["items"]
        except (ValueError, KeyError, TypeError):
            continue
        if not isinstance(items, list):
            continue
        for pos, item in enumerate(items):
            if isinstance(item, dict) and item:
                want[(r.request_id, pos)] = _flat(item)
    df = podcast.flatten_show_items(spark, d)
    rows = {(r["request_id"], r["pos"]): r.asDict() for r in df.collect()}
    assert set(rows) == set(want)
    columns = set(df.columns) - {"request_id", "pos"}
    assert columns == set().union(*[set(v) for v in want.values()])
    for key, fields in want.items():
        for name, value in fields.items():
            got = rows[key][name]
            if isinstance(value, (list, dict)) or (value is not None and isinstance(got, str) and not isinstance(value, str)):
                assert json.loads(got) == value, (key, name)
            elif isinstance(value, float):
                assert math.isclose(float(got), value)
            else:
                assert got == value, (key, name, got, value)


def test_flatten_handles_awkward_keys_and_mixed_types(spark):
    from martloom.functions import json_fields as J
    from martloom.operators.flatten import flatten_objects

    # Made-up items: odd key names, a field whose type differs between items, nesting, arrays.
    items = [
        (1, '{"a b": 1, "x.y": "dot", "n": {"c": true, "d": {"e": 2}}, "arr": [1, 2], "m": 5, "z": {}}'),
        (2, '{"a b": 2, "n": {"c": false}, "m": {"k": 1}}'),
    ]
    df = spark.createDataFrame(items, "pos int, raw string").select("pos", J.parse(F.col("raw")).alias("item"))
    out = flatten_objects(df, "item", ["pos"])
    rows = {r["pos"]: r.asDict() for r in out.collect()}
    assert set(out.columns) == {"pos", "a b", "x.y", "n.c", "n.d.e", "arr", "m"}
    assert rows[1]["a b"] == 1 and rows[1]["x.y"] == "dot" and rows[1]["n.d.e"] == 2
    assert json.loads(rows[1]["arr"]) == [1, 2] and rows[2]["n.c"] is False
    assert json.loads(rows[1]["m"]) == 5 and json.loads(rows[2]["m"]) == {"k": 1}
    assert rows[2]["x.y"] is None and out.schema["pos"].dataType.simpleString() == "int"
