"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_bucket(date_col: str | Column) -> Column:
    """First day of the date's month, as a DATE (NULL stays NULL)."""
    return F.trunc(F.col(date_col) if isinstance(date_col, str) else date_col, "month")


def month_index(month_col: str | Column, base_year: int = 2017) -> Column:
    """Months elapsed since January of ``base_year``."""
    c = F.col(month_col) if isinstance(month_col, str) else month_col
    return ((F.year(c) - F.lit(base_year)) * 12 + F.month(c) - 1).cast("int")


def file_year(csv_file: str | Column) -> Column:
    """The four-digit year after ``sales_`` at the start of a source file name, else NULL."""
    c = F.col(csv_file) if isinstance(csv_file, str) else csv_file
    digits = F.regexp_extract(c, r"^sales_([0-9]{4})(?![0-9])", 1)
    return F.when(digits != "", digits.cast("int"))
