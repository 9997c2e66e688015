"""Dated versions of the rows of successive snapshots.

A snapshot lists everything there is on its day. A version holds one state of one id
over an unbroken run of snapshots: ``valid_from`` is the first of them and
``valid_to`` the first snapshot after them, NULL while the version is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SPAN = ["valid_from", "valid_to"]


def versions(daily: DataFrame, kind: str, key: str, day: str) -> DataFrame:
    """The versions of every ``key`` in past snapshots, of which each ``kind`` has its own days.

    ``daily`` has a row for each key and day that it was listed on. So the window over
    a key holds no more rows than there were snapshots.
    """
    days = daily.select(kind, day).distinct()
    following = days.withColumn("_next", F.lead(day).over(Window.partitionBy(kind).orderBy(day)))
    fields = [c for c in daily.columns if c not in (kind, key, day)]
    state, of_key = F.struct(*fields), Window.partitionBy(kind, key).orderBy(day)
    # As many rows as snapshots were taken, so the table is sent to every task.
    listed = daily.join(F.broadcast(following), [kind, day])
    goes_on = (F.lag("_next").over(of_key) == F.col(day)) & F.lag(state).over(of_key).eqNullSafe(state)
    runs = listed.withColumn("_starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    runs = runs.withColumn("_run", F.sum("_starts").over(of_key))
    spans = runs.groupBy(kind, key, "_run").agg(
        F.first(state).alias("_state"), F.min(day).alias(SPAN[0]), F.max_by("_next", day).alias(SPAN[1])
    )
    return spans.select(kind, key, "_state.*", *SPAN)


def add_snapshot(history: DataFrame, snapshot: DataFrame, key: str, day: F.Column) -> DataFrame:
    """``history`` of one kind after one more ``snapshot``, taken on a ``day`` later than all others.

    Current versions that the snapshot lists unchanged stay current; the others end on
    that day, and new or changed rows begin on it. Closed versions aren't compared.
    """
    fields = [c for c in history.columns if c not in (key, *SPAN)]
    state = F.struct(*fields)
    closed, current = history.filter("valid_to IS NOT NULL"), history.filter("valid_to IS NULL")
    old = current.select(key, state.alias("_old"), F.col("valid_from").alias("_since"))
    both = old.join(snapshot.select(key, state.alias("_new")), key, "full_outer")
    same = F.col("_old").isNotNull() & F.col("_old").eqNullSafe(F.col("_new"))
    none = F.lit(None).cast("date")
    version = lambda row, since, until: F.struct(row.alias("row"), since.alias("since"), until.alias("until"))
    ended = F.when(F.col("_old").isNotNull(), version(F.col("_old"), F.col("_since"), F.when(~same, day)))
    begun = F.when(F.col("_new").isNotNull() & ~same, version(F.col("_new"), day, none))
    now = both.select(key, F.explode(F.array_compact(F.array(ended, begun))).alias("v"))
    return closed.unionByName(now.select(key, "v.row.*", F.col("v.since").alias(SPAN[0]), F.col("v.until").alias(SPAN[1])))


def as_of(history: DataFrame, day: str | F.Column) -> DataFrame:
    """The snapshot that was current on ``day``: empty before the first one."""
    at = F.to_date(F.lit(day)) if isinstance(day, str) else day
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.filter(valid).drop(*SPAN)
