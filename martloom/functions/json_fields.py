"""Typed access to fields of JSON documents held as VARIANT values.

A field is returned only when its JSON type is the expected one: a number
where text is expected, or text where a number is expected, gives NULL, as
does a missing field. A document that is not valid JSON parses to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
_END = "end of document"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse(text: Column) -> Column:
    """VARIANT of a JSON text, NULL when the text is not valid JSON.

    Spark's parser stops after the first document and ignores what follows. So
    the text is parsed as the first of two array elements: if anything but the
    document is in it, the second one isn't found in its place.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    whole = (F.try_variant_get(pair, "$[1]", "string") == _END) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def _below(*keys: str) -> str:
    return "$" + "".join(f"['{k}']" for k in keys)


def path(v: Column, *keys: str) -> Column:
    """The VARIANT at ``keys`` below ``v``; SQL NULL when a key is missing."""
    return F.try_variant_get(v, _below(*keys), "variant")


def json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def text(v: Column, key: str) -> Column:
    f = path(v, key)
    return F.when(json_type(f) == "STRING", F.try_variant_get(f, "$", "string"))


def integer(v: Column, key: str) -> Column:
    f = path(v, key)
    return F.when(json_type(f).rlike(_INTEGER_TYPES), F.try_variant_get(f, "$", "bigint"))


def boolean(v: Column, key: str) -> Column:
    f = path(v, key)
    return F.when(json_type(f) == "BOOLEAN", F.try_variant_get(f, "$", "boolean"))


def iso_date(v: Column, key: str) -> Column:
    t = text(v, key)
    return F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def array(v: Column, *keys: str) -> Column:
    """The array at ``keys`` as ``array<variant>``; NULL if missing or not an array."""
    return F.try_variant_get(v, _below(*keys), "array<variant>")


def has_array(v: Column, *keys: str) -> Column:
    """Whether there is an array at ``keys``. Its items are read as booleans, so that none is copied."""
    return F.try_variant_get(v, _below(*keys), "array<boolean>").isNotNull()


def is_nonempty_object(item: Column) -> Column:
    """True for a JSON object with at least one key; false for null, ``{}`` and non-objects."""
    return F.coalesce(json_type(item).like("OBJECT<_%>"), F.lit(False))


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))
