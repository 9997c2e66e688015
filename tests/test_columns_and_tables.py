"""Column helpers and table declarations (file ids, URLs and rows here are made up for the tests)."""

from __future__ import annotations

import pytest

from martloom.operators.columns import base_name, lowercase_columns, tag_source
from martloom.plans.warehouse import Warehouse
from martloom.schemas import SALES_FACT
from martloom.session import new_workspace


def test_lowercase_columns_keeps_spaces_and_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`ID_Marca ` int, Marca int")
    assert lowercase_columns(df).columns == ["id_marca ", "marca"]
    with pytest.raises(ValueError):
        lowercase_columns(spark.createDataFrame([(1, 2)], "A int, b int").toDF("A", "a"))


def test_tag_source_and_base_name(spark):
    df = spark.createDataFrame([("sales_2017_w00001", "https://h/p/Base%202017.xlsx")], "file_id string, url string")
    row = tag_source(df, "file_id").select("csv_file", base_name("url").alias("b")).first()
    assert row["csv_file"] == "sales_2017_w00001.csv" and row["b"] == "Base%202017.xlsx"


def test_declare_clone_and_append_by_name(spark):
    wh = Warehouse(spark, new_workspace(spark, "test_tables"))
    declared = wh.create_table("fact", SALES_FACT)
    assert declared.columns == SALES_FACT.fieldNames() and declared.count() == 0
    clone = wh.clone_schema("fact_stage", "fact")
    assert clone.schema.fieldNames() == SALES_FACT.fieldNames() and clone.count() == 0
    rows = spark.createDataFrame([(1, "A", 2, "L", None, 1.5, "s.csv")], SALES_FACT)
    wh.append("fact_stage", rows.select(*reversed(rows.columns)))
    assert [tuple(r) for r in wh.table("fact_stage").collect()] == [(1, "A", 2, "L", None, 1.5, "s.csv")]


def test_csv_glob_without_schema_infers_types(spark, tmp_path):
    from martloom.sources.csv import read_csv, write_csv

    folder = str(tmp_path / "landed")
    df = spark.createDataFrame([(1, 'a, "quoted"\nline', 2.5), (2, "", None)], "n int, t string, q double")
    write_csv(df, folder)
    back = read_csv(spark, f"{folder}/*.csv")
    assert back.schema["n"].dataType.typeName() == "integer"
    assert sorted(tuple(r) for r in back.collect()) == [(1, 'a, "quoted"\nline', 2.5), (2, "", None)]


def test_replace_takes_the_new_schema_when_it_changes(spark):
    wh = Warehouse(spark, new_workspace(spark, "test_replace_schema"))
    wh.replace("t", spark.createDataFrame([(1, "a")], "x int, y string"))
    wh.replace("t", spark.createDataFrame([(2, "b")], "x int, y string"))
    assert [tuple(r) for r in wh.table("t").collect()] == [(2, "b")]
    wh.replace("t", spark.createDataFrame([(3.5,)], "z double"))
    assert wh.table("t").columns == ["z"] and [tuple(r) for r in wh.table("t").collect()] == [(3.5,)]
