"""Declared schemas of the stored tables and of the landed inputs.

Every column is nullable: the stored tables carry no keys or NOT NULL
constraints, and duplicate rows are legal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column descriptions of the fact table, kept as table comments.
FACT_COMMENTS = {
    "id_marca": "Brand id",
    "marca": "Brand name",
    "id_linha": "Product line id",
    "linha": "Product line name",
    "data_venda": "Sale date",
    "qtd_venda": "Quantity sold",
    "csv_file": "Base name of the CSV file the row was loaded from",
}


def _struct(fields: list[tuple[str, T.DataType]], comments: dict[str, str] | None = None) -> T.StructType:
    comments = comments or {}
    out = []
    for name, dtype in fields:
        meta = {"comment": comments[name]} if name in comments else {}
        out.append(T.StructField(name, dtype, True, meta))
    return T.StructType(out)


SALES_FACT = _struct(
    [
        ("id_marca", T.LongType()),
        ("marca", T.StringType()),
        ("id_linha", T.LongType()),
        ("linha", T.StringType()),
        ("data_venda", T.DateType()),
        ("qtd_venda", T.DoubleType()),
        ("csv_file", T.StringType()),
    ],
    FACT_COMMENTS,
)

SALES_ROW = _struct([(f.name, f.dataType) for f in SALES_FACT.fields if f.name != "csv_file"])

SALES_BY_MONTH_YEAR = _struct([("mes_vendas", T.DateType()), ("total_qtd_vendas", T.DoubleType())])

SALES_BY_BRAND_LINE = _struct(
    [
        ("id_marca", T.LongType()),
        ("marca", T.StringType()),
        ("id_linha", T.LongType()),
        ("linha", T.StringType()),
        ("total_qtd_vendas", T.DoubleType()),
    ]
)

SALES_BY_BRAND_MONTH = _struct(
    [
        ("mes_vendas", T.DateType()),
        ("id_marca", T.LongType()),
        ("marca", T.StringType()),
        ("total_qtd_vendas", T.DoubleType()),
    ]
)

SALES_BY_LINE_MONTH = _struct(
    [
        ("mes_vendas", T.DateType()),
        ("id_linha", T.LongType()),
        ("linha", T.StringType()),
        ("total_qtd_vendas", T.DoubleType()),
    ]
)

SUMMARY_SCHEMAS = {
    "sales_by_month_year": SALES_BY_MONTH_YEAR,
    "sales_by_brand_line": SALES_BY_BRAND_LINE,
    "sales_by_brand_month": SALES_BY_BRAND_MONTH,
    "sales_by_line_month": SALES_BY_LINE_MONTH,
}

SHOW = _struct(
    [
        ("id", T.StringType()),
        ("name", T.StringType()),
        ("description", T.StringType()),
        ("total_episodes", T.LongType()),
    ]
)

EPISODE = _struct(
    [
        ("id", T.StringType()),
        ("name", T.StringType()),
        ("description", T.StringType()),
        ("release_date", T.DateType()),
        ("duration_ms", T.LongType()),
        ("language", T.StringType()),
        ("explicit", T.BooleanType()),
        ("type", T.StringType()),
    ]
)

EPISODE_FIELDS = [f.name for f in EPISODE.fields]
FACT_COLUMNS = [f.name for f in SALES_FACT.fields]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, in its order, cast to its types.

    Columns are matched by name, never by position, and a missing or extra
    column is an error: a batch must not load into the wrong columns.
    """
    have = set(df.columns)
    want = [f.name for f in schema.fields]
    missing = [c for c in want if c not in have]
    extra = [c for c in df.columns if c not in set(want)]
    if missing or extra:
        raise ValueError(f"columns do not match the declared schema: missing={missing} extra={extra}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema.fields])
