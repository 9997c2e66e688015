"""Decode delivered ``.xlsx`` workbooks into typed sale rows on the executors.

An ``.xlsx`` file is a zip of XML parts. Only the first sheet is read, as a
stream of rows, so memory per task stays bounded by the batch size rather
than the workbook size. The header row names the columns (lower-cased, not
trimmed) and columns are matched by name. Workbooks are independent, so the
decode runs in parallel across workbooks with ``mapInPandas``; one workbook is
not splittable and is decoded by one task.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame

from martloom.operators.joins import delete_by_keys
from martloom.session import cut_lineage

SALE_COLUMNS = ["id_marca", "marca", "id_linha", "linha", "data_venda", "qtd_venda"]

DECODED_SCHEMA = (
    "file_id string, id_marca bigint, marca string, id_linha bigint, linha string, "
    "data_venda date, qtd_venda double, reject_reason string"
)

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_M = "{%s}" % _NS["m"]
_CELL_REF = re.compile(r"^([A-Z]+)")
_DAY_FIRST = re.compile(r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})\s*$")
_WHOLE = re.compile(r"^\s*([+-]?[0-9]+)(\.0*)?\s*$")
_NUMBER = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")

# Day zero of the two spreadsheet date systems. The 1900 system counts a
# non-existent 1900-02-29, so its serials from 61 on are one day ahead.
_EPOCH_1900 = dt.date(1899, 12, 30)
_EPOCH_1900_EARLY = dt.date(1899, 12, 31)
_EPOCH_1904 = dt.date(1904, 1, 1)

BATCH_ROWS = 10_000


class UnreadableWorkbook(Exception):
    pass


class IsoDate(str):
    """The text of a cell that is typed as a date: ``2019-01-31``, with or without a time behind it."""


def _column_index(ref: str | None, fallback: int) -> int:
    if not ref:
        return fallback
    m = _CELL_REF.match(ref)
    if not m:
        return fallback
    n = 0
    for ch in m.group(1):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(el) -> str:
    """Concatenated text runs of a string item, skipping phonetic runs."""
    parts: list[str] = []

    def walk(node):
        for child in node:
            if child.tag == _M + "rPh":
                continue
            if child.tag == _M + "t":
                parts.append(child.text or "")
            else:
                walk(child)

    walk(el)
    return "".join(parts)


def _shared_strings(z: zipfile.ZipFile, names: set[str]) -> list[str]:
    if "xl/sharedStrings.xml" not in names:
        return []
    out = []
    with z.open("xl/sharedStrings.xml") as fh:
        table = None
        for event, el in ET.iterparse(fh, events=("start", "end")):
            if event == "start":
                if el.tag == _M + "sst":
                    table = el
            elif el.tag == _M + "si":
                out.append(_text_of(el))
                if table is not None:
                    table.clear()
    return out


def _first_sheet(z: zipfile.ZipFile, names: set[str]) -> tuple[str, bool]:
    """Path of the first sheet and whether the workbook uses the 1904 date system."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    pr = wb.find("m:workbookPr", _NS)
    date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
    sheet = wb.find("m:sheets/m:sheet", _NS)
    if sheet is None:
        raise UnreadableWorkbook("no sheet")
    rid = sheet.get("{%s}id" % _NS["r"])
    target = None
    if "xl/_rels/workbook.xml.rels" in names:
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.findall("rel:Relationship", _NS):
            if rel.get("Id") == rid:
                target = rel.get("Target")
    if target is None:
        target = "worksheets/sheet1.xml"
    target = target.lstrip("/")
    path = target if target.startswith("xl/") else f"xl/{target}"
    if path not in names:
        raise UnreadableWorkbook("first sheet missing")
    return path, date1904


def _cell_value(c, strings: list[str]):
    kind = c.get("t", "n")
    if kind == "inlineStr":
        is_ = c.find(_M + "is")
        return _text_of(is_) if is_ is not None else None
    v = c.find(_M + "v")
    if v is None or v.text is None:
        return None
    raw = v.text
    if kind == "s":
        return strings[int(raw)]
    if kind == "str":
        return raw
    if kind == "d":
        return IsoDate(raw)
    if kind == "b":
        return raw.strip() in ("1", "true")
    if kind == "e":
        return None
    return _plain_number(raw)


def _plain_number(raw: str) -> int | float | None:
    """The number that a text states: exact if whole, None if it is no finite number."""
    whole = _WHOLE.match(raw)
    if whole:
        return int(whole.group(1))
    value = float(raw) if _NUMBER.match(raw) else math.inf
    return value if math.isfinite(value) else None


def iter_sheet_rows(content: bytes) -> tuple[bool, Iterator[list]]:
    """(uses 1904 dates, iterator of cell-value lists of the first sheet)."""
    z = zipfile.ZipFile(io.BytesIO(content))
    names = set(z.namelist())
    strings = _shared_strings(z, names)
    path, date1904 = _first_sheet(z, names)

    def rows():
        with z.open(path) as fh:
            sheet_data = None
            for event, el in ET.iterparse(fh, events=("start", "end")):
                if event == "start":
                    if el.tag == _M + "sheetData":
                        sheet_data = el
                    continue
                if el.tag != _M + "row":
                    continue
                values: dict[int, object] = {}
                for i, c in enumerate(el.findall(_M + "c")):
                    values[_column_index(c.get("r"), i)] = _cell_value(c, strings)
                # Drop the rows read so far, so memory stays flat however long the sheet is.
                if sheet_data is not None:
                    sheet_data.clear()
                width = max(values) + 1 if values else 0
                yield [values.get(i) for i in range(width)]

    return date1904, rows()


def _whole(v):
    """A whole number that fits a bigint, else None."""
    if isinstance(v, str):
        v = _plain_number(v)
    if v is None or isinstance(v, bool) or v != int(v):
        return None
    return int(v) if -(1 << 63) <= v < 1 << 63 else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else repr(v)
    return str(v)


def _date(v, date1904: bool):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        days = int(v)
        if date1904:
            return _EPOCH_1904 + dt.timedelta(days=days)
        return (_EPOCH_1900 if days >= 61 else _EPOCH_1900_EARLY) + dt.timedelta(days=days)
    if isinstance(v, IsoDate):
        try:
            return dt.date.fromisoformat(v.strip()[:10])
        except ValueError:
            return None
    m = _DAY_FIRST.match(str(v))
    if m:
        try:
            return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
        except ValueError:
            return None
    return None


def _number(v):
    if isinstance(v, str):
        v = _plain_number(v)
    return None if v is None or isinstance(v, bool) else float(v)


def _empty(file_id: str | None = None, reason: str | None = None) -> pd.DataFrame:
    cols = ["file_id", *SALE_COLUMNS, "reject_reason"]
    if reason is None:
        return pd.DataFrame({c: pd.Series([], dtype=object) for c in cols})
    row = {c: [None] for c in cols}
    row["file_id"], row["reject_reason"] = [file_id], [reason]
    return pd.DataFrame(row)


def decode_workbook(file_id: str, content: bytes) -> Iterator[pd.DataFrame]:
    """Rows of one workbook in batches; whatever is wrong with it gives a last row that names the reason."""
    try:
        yield from _sale_rows(file_id, content)
    except Exception as e:  # any damage rejects this workbook and no other
        yield _empty(file_id, f"unreadable: {e or type(e).__name__}")


def _sale_rows(file_id: str, content: bytes) -> Iterator[pd.DataFrame]:
    date1904, rows = iter_sheet_rows(content)
    header = next(rows, None)
    if header is None:
        yield _empty(file_id, "empty sheet")
        return
    names = [(_text(h) or "").lower() for h in header]
    missing = [c for c in SALE_COLUMNS if c not in names]
    if missing:
        yield _empty(file_id, "missing columns: " + ", ".join(missing))
        return
    pos = {c: names.index(c) for c in SALE_COLUMNS}
    batch: list[tuple] = []

    def cell(r, c):
        i = pos[c]
        return r[i] if i < len(r) else None

    def frame() -> pd.DataFrame:
        # Objects, so that ids beside empty cells don't turn into rounded floats.
        return pd.DataFrame(batch, columns=["file_id", *SALE_COLUMNS, "reject_reason"], dtype=object)

    for r in rows:
        if not any(v is not None for v in r):
            continue
        batch.append(
            (
                file_id,
                _whole(cell(r, "id_marca")),
                _text(cell(r, "marca")),
                _whole(cell(r, "id_linha")),
                _text(cell(r, "linha")),
                _date(cell(r, "data_venda"), date1904),
                _number(cell(r, "qtd_venda")),
                None,
            )
        )
        if len(batch) >= BATCH_ROWS:
            yield frame()
            batch = []
    if batch:
        yield frame()


def _decode_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for file_id, content in zip(pdf["file_id"], pdf["content"]):
            yield from decode_workbook(file_id, bytes(content) if content is not None else b"")


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode ``files`` (file_id, content) into sale rows plus one row per rejected workbook.

    Each workbook becomes its own task input, so workbooks decode in parallel.
    Sale rows have a NULL ``reject_reason``. A workbook is taken whole or not at
    all: rows read before the damage in a rejected one are dropped.
    """
    spark = files.sparkSession
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spread = files.select("file_id", "content").repartition(n, "file_id")
    decoded = cut_lineage(spread.mapInPandas(_decode_partition, DECODED_SCHEMA))
    rejected = decoded.filter("reject_reason IS NOT NULL")
    return delete_by_keys(decoded.filter("reject_reason IS NULL"), rejected.select("file_id").distinct(), "file_id").unionByName(rejected)
