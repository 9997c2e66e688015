"""Column naming and tagging applied when files become rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name (names are not trimmed); two names that collide are an error."""
    lowered = [c.lower() for c in df.columns]
    seen: dict[str, str] = {}
    for original, low in zip(df.columns, lowered):
        if low in seen:
            raise ValueError(f"columns {seen[low]!r} and {original!r} both lower-case to {low!r}")
        seen[low] = original
    return df.toDF(*lowered)


def source_name(file_id: str | Column) -> Column:
    """The ``csv_file`` tag of rows delivered under ``file_id``: ``<file_id>.csv``."""
    c = F.col(file_id) if isinstance(file_id, str) else file_id
    return F.concat(c, F.lit(".csv"))


def tag_source(df: DataFrame, file_id: str | Column, column: str = "csv_file") -> DataFrame:
    """Add the source tag column to every row."""
    return df.withColumn(column, source_name(file_id))


def base_name(path: str | Column) -> Column:
    """The last segment of a path or URL."""
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", -1)
