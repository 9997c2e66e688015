"""A uniform shuffle into shards of exact sizes, through a communication matrix.

A plain random assignment gives shards of unequal sizes, and one global sort
moves every row through a total order. Here the numbers of rows that each block
of the input sends to each shard are drawn first, from the distribution that a
uniform shuffle would give them (multivariate hypergeometric). A block is what one
task holds of the input. Rows are permuted within their block, exchanged by
those counts and permuted again within their shard. A shard comes in parts of about
the size of a block, so no task sorts a whole shard, and a row moves once.
"""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.llm.frames import free_name
from martloom.session import cut_lineage

# The driver draws a row of the matrix for each block; a larger input has larger blocks.
MAX_BLOCKS = 32_768
# monotonically_increasing_id() holds the partition above these bits and the row's position in them.
POSITION_BITS = 33


def draw_hypergeometric(rng: random.Random, marked: int, other: int, drawn: int) -> int:
    """How many of ``drawn`` items taken from ``marked + other`` without replacement are marked.

    Inversion that starts at the mode and adds outcomes on both sides of it, so
    it takes steps in proportion to the standard deviation, not to the counts.
    """
    low, high = max(0, drawn - other), min(marked, drawn)
    if low == high:
        return low
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    mode = min(high, max(low, (drawn + 1) * (marked + 1) // (marked + other + 2)))
    p = math.exp(choose(marked, mode) + choose(other, drawn - mode) - choose(marked + other, drawn))
    left, right, p_left, p_right = mode, mode, p, p
    u = rng.random() - p
    while u > 0 and (left > low or right < high):
        if left > low:
            p_left *= left * (other - drawn + left) / ((marked - left + 1) * (drawn - left + 1))
            left -= 1
            u -= p_left
            if u <= 0:
                return left
        if right < high:
            p_right *= (marked - right) * (drawn - right) / ((right + 1) * (other - drawn + right + 1))
            right += 1
            u -= p_right
            if u <= 0:
                return right
    return mode


def communication_matrix(blocks: list[int], shards: int, seed: int = 0) -> list[list[int]]:
    """Rows that each block sends to each shard under a uniform shuffle; shard totals differ by one at most."""
    rng, total = random.Random(seed), sum(blocks)
    room = [total // shards + (j < total % shards) for j in range(shards)]
    matrix = []
    for size in blocks:
        sent, left, free = [], size, sum(room)
        for j in range(shards):
            free -= room[j]
            sent.append(draw_hypergeometric(rng, room[j], free, left))
            left -= sent[-1]
        room = [a - b for a, b in zip(room, sent)]
        matrix.append(sent)
    return matrix


def _position(number: Column) -> Column:
    return number.bitwiseAND(F.lit((1 << POSITION_BITS) - 1))


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, name: str = "place") -> DataFrame:
    """``rows`` with a struct ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Every placement of the rows is equally likely, whatever the columns hold:
    NULLs, repeated rows and equal texts are rows like any other. The struct is
    called ``name``, with underscores in front if ``rows`` has such a column.
    Rows are written to the shared folder once, permuted and numbered, so a task
    that runs again places them alike. Each partition of the result holds rows of
    one shard in the order of their slots, and so does each file written from it.
    An empty input gives an empty result.
    """
    name, number, block, ends, cell, offset = (
        free_name(rows, n) for n in (name, "number", "block", "ends", "cell", "offset")
    )
    order = lambda step: F.xxhash64(number, F.lit(seed), F.lit(step))
    numbered = rows.coalesce(MAX_BLOCKS).withColumn(number, F.monotonically_increasing_id())
    permuted = numbered.withColumn(number, order(1)).sortWithinPartitions(number)
    stored = cut_lineage(permuted.withColumn(number, F.monotonically_increasing_id()))

    stored = stored.withColumn(block, F.shiftright(number, POSITION_BITS).cast("int"))
    sizes = dict(stored.groupBy(block).count().collect())
    blocks = [sizes.get(b, 0) for b in range(max(sizes, default=-1) + 1)]
    matrix = communication_matrix(blocks, shards, seed)
    last = [[sum(sent[: j + 1]) for j in range(shards)] for sent in matrix]
    # At most MAX_BLOCKS rows of one number a shard.
    cuts = F.broadcast(
        rows.sparkSession.range(1)
        .select(F.posexplode(F.from_json(F.lit(json.dumps(last)), "array<array<bigint>>")).alias(block, ends))
    )
    parts = max(1, math.ceil(len(blocks) / shards))
    shard = F.size(F.filter(ends, lambda e: e <= _position(F.col(number))))
    part = F.pmod(order(2), F.lit(parts)).cast("int")
    sent = stored.join(cuts, block).withColumn(cell, shard * parts + part).drop(block, ends)

    counts = dict(sent.groupBy(cell).count().collect())
    offsets = []
    for c in range(shards * parts):
        offsets.append(offsets[-1] + counts.get(c - 1, 0) if c % parts else 0)
    starts = F.broadcast(
        rows.sparkSession.range(1).select(F.posexplode(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")).alias(cell, offset))
    )
    # The exchange: partition i receives the rows of cell i and no others.
    received = sent.repartitionById(shards * parts, cell).withColumn(number, order(3)).sortWithinPartitions(number)
    slotted = received.withColumn(number, _position(F.monotonically_increasing_id()))
    place = F.struct(F.floor(F.col(cell) / parts).cast("int").alias("shard"), (F.col(number) + F.col(offset)).alias("slot"))
    return slotted.join(starts, cell).withColumn(name, place).drop(number, cell, offset)
