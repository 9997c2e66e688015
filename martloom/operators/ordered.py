"""Previous-row lookups within very large ordered groups.

``lag() OVER (PARTITION BY g ORDER BY k)`` sends each group to a single task,
so one group holding a third of the data becomes a straggler. Here the rows
are range-partitioned on (g, k) instead, which splits a large group into
consecutive slices across tasks; the lag is computed inside each slice, and
the first row of every slice takes the last row of the slice before it from
a small table of slice tails (one row per group and slice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martloom.session import cut_lineage


def previous_in_group(
    df: DataFrame, group: str, order: list[str], carry: list[str], slices: int | None = None
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: its value on the preceding row of the group.

    Rows are ordered by ``order`` (ascending, which must be unique within a
    group); the first row of a group gets NULLs.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = cut_lineage(df.repartitionByRange(n, group, *order).withColumn("_slice", F.spark_partition_id()))

    w = Window.partitionBy(group, "_slice").orderBy(*order)
    local = sliced.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry],
    )
    tails = sliced.groupBy(group, "_slice").agg(F.max_by(F.struct(*carry), F.struct(*order)).alias("_tail"))
    before = tails.select(
        group, "_slice", F.lag("_tail").over(Window.partitionBy(group).orderBy("_slice")).alias("_before")
    )
    joined = local.join(before, [group, "_slice"], "left")
    prev_cols = [
        F.when(F.col("_rn") == 1, F.col(f"_before.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
        for c in carry
    ]
    return joined.select(*df.columns, *prev_cols)


def latest_before(
    rows: DataFrame, events: DataFrame, key: str, time: str, value: str, slices: int | None = None
) -> DataFrame:
    """``rows`` with the ``value`` of the last event of their ``key`` at or before their ``time``; NULL if there is none.

    An as-of join by ordered merge: both sides are sorted together, so each row finds
    its event right before it. A key with very many rows is cut into slices of time;
    the first rows of a slice take the last event of the slices before it. Each key
    has one event at a time. Rows without key or time have no event.
    """
    n = slices or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = rows.withColumns({"_event": F.lit(None).cast(events.schema[value].dataType), "_is_row": F.lit(1)}).unionByName(
        events.select(key, time, F.col(value).alias("_event"), F.lit(0).alias("_is_row")).filter(f"`{key}` IS NOT NULL AND `{time}` IS NOT NULL"),
        allowMissingColumns=True,
    )
    # The hash spreads rows of one key and time, which may be many, over slices as well.
    order = [time, "_is_row"]
    spread = F.when(F.col("_is_row") == 1, F.xxhash64(*[c for c in rows.columns if c not in (key, time)]))
    sliced = cut_lineage(
        joined.withColumn("_spread", spread).repartitionByRange(n, key, *order, "_spread").withColumn("_slice", F.spark_partition_id())
    )
    event = F.when(F.col("_is_row") == 0, F.struct(F.col("_event").alias("value")))
    inside = Window.partitionBy(key, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    tails = sliced.filter("_is_row = 0").groupBy(key, "_slice").agg(F.max_by(F.struct(F.col("_event").alias("value")), time).alias("_tail"))
    heads = sliced.select(key, "_slice").distinct().join(tails, [key, "_slice"], "left")
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    heads = heads.select(key, "_slice", F.last("_tail", ignorenulls=True).over(earlier).alias("_before"))
    found = sliced.withColumn("_last", F.last(event, ignorenulls=True).over(inside)).filter("_is_row = 1")
    merged = found.join(heads, [key, "_slice"], "left")
    known = F.when(F.col(time).isNotNull(), F.coalesce("_last", "_before"))
    return merged.select(*rows.columns, known["value"].alias(value))
