"""Flatten JSON objects into one column per leaf field, nested objects as dotted names."""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martloom.session import shared_dir


def _leaves(schema: T.StructType, prefix: tuple[str, ...] = ()):
    for f in schema.fields:
        here = prefix + (f.name,)
        if isinstance(f.dataType, T.StructType) and f.dataType.fields:
            yield from _leaves(f.dataType, here)
        else:
            yield here, f.dataType


def _field(root: Column, keys: tuple[str, ...]) -> Column:
    c = root
    for k in keys:
        c = c.getField(k)
    return c


def flatten_objects(df: DataFrame, item: str, keep: list[str]) -> DataFrame:
    """One column per leaf path of the JSON objects in ``item``, named ``a.b.c``.

    The objects are written once as JSON lines and read back with Spark's
    JSON reader, which merges the shapes of all objects on the executors (a
    field with conflicting types becomes its JSON text). Scalars keep their
    inferred type; arrays are kept whole as JSON text (not exploded), and an
    empty object has no leaves, so it gives no column. Keys that differ only by
    case stay apart: they are read in a session that tells case apart, and a
    column whose name is taken gets a number behind it.
    """
    spark = df.sparkSession
    folder = f"{shared_dir(spark)}/martloom/stages/{uuid.uuid4().hex}"
    df.select(F.to_json(F.struct(*keep, F.col(item).alias("_item"))).alias("value")).write.text(folder)
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    parsed = exact.read.json(folder)
    originals = {name: df.schema[name].dataType for name in keep}
    kept = [F.col(name).cast(originals[name]).alias(name) for name in keep]
    shape = parsed.schema["_item"].dataType if "_item" in parsed.columns else None
    leaves = _leaves(shape) if isinstance(shape, T.StructType) else []
    cols, taken = [], {name.lower() for name in keep}
    for keys, dtype in sorted(leaves, key=lambda kv: kv[0]):
        value = _field(F.col("_item"), keys)
        if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
            value = F.to_json(value)
        plain = ".".join(keys)
        name = next(n for n in itertools.chain([plain], (f"{plain}_{k}" for k in itertools.count(2))) if n.lower() not in taken)
        taken.add(name.lower())
        cols.append(value.alias(name))
    flat = f"{folder}-flat"
    parsed.select(*kept, *cols).write.parquet(flat)
    return spark.read.parquet(flat)
