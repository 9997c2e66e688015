"""Key joins with a checked broadcast side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Key sets up to this many rows are shipped to every task instead of
# shuffling the large side; source-file keys are a few bytes each.
MAX_BROADCAST_KEYS = 2_000_000


def bounded_broadcast(keys: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """``keys`` marked for broadcast when its row count is within ``max_rows``.

    The count is an action on the (small) key side only; beyond the bound the
    join falls back to a shuffle join that adaptive execution can still
    re-plan at run time.
    """
    n = keys.count()
    return F.broadcast(keys) if n <= max_rows else keys


def delete_by_keys(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``table`` whose ``key`` is not among ``keys``; NULL keys always survive.

    An anti join, never ``NOT IN``: one NULL in the key set would make
    ``NOT IN`` return nothing.
    """
    kept = table.join(bounded_broadcast(keys.filter(F.col(key).isNotNull())), key, "left_anti")
    return kept.select(*table.columns)


def rows_with_keys(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``table`` whose ``key`` is among ``keys`` (the rows a delete would remove)."""
    hit = table.join(bounded_broadcast(keys.filter(F.col(key).isNotNull())), key, "left_semi")
    return hit.select(*table.columns)
