"""CSV files with a header, written and read so that any text survives the round trip.

Writing doubles quotes inside fields, keeps outer spaces, writes NULL as an
empty unquoted field and an empty string as ``""``. Reading takes a declared
schema, allows fields that span lines, and reads an unquoted empty field as
NULL and ``""`` as an empty string. Because a multi-line file cannot be
split, read parallelism comes from the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Marker for NULL on read: a character no landed text holds, so that only
# an unquoted empty field reads as NULL and a quoted empty one stays "".
_READ_NULL = "\u0000"


def write_csv(df: DataFrame, folder: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    (
        writer.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .option("encoding", "UTF-8")
        .csv(folder)
    )


def with_dialect(reader):
    """Apply the CSV dialect to a batch or streaming reader."""
    return (
        reader.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", _READ_NULL)
        .option("encoding", "UTF-8")
    )


def read_csv(
    spark: SparkSession, pattern: str, schema: T.StructType | None = None, mode: str = "FAILFAST"
) -> DataFrame:
    """Read every CSV file matching ``pattern`` (a folder or glob) with ``schema``.

    Without a schema the column types are inferred from the data, which
    costs an extra pass over the files; loads into declared tables pass the
    schema instead.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read.option("inferSchema", True)
    return with_dialect(reader).option("mode", mode).csv(pattern)
