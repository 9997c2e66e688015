"""Mixing sources to target weights down a tree such as domain, language, source.

A token budget is handed down the tree in proportion to the weights. A part
that can't use its share, because it lacks text even when repeated as often as
allowed, leaves the rest to its siblings; only what a whole branch can't use
goes to the branches beside it. Each leaf then fills its share with whole
passes over its documents and the beginning of one more pass, every pass in an
order of its own.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martloom.llm.frames import free_name
from martloom.operators.joins import MAX_BROADCAST_KEYS
from martloom.session import cut_lineage

TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"
Weights = Mapping[str, Mapping[str, float]]


def count_tokens(text: Column) -> Column:
    """Words and single marks in a text; a NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(TOKEN)), F.lit(0)).cast("long")


def _weight(level: str, weights: Weights) -> Column:
    """The weight of a node among its siblings: that given for its name, else 1."""
    given = F.lit(1.0)
    for name, weight in weights.get(level, {}).items():
        given = F.when(F.col(level) == name, float(weight)).otherwise(given)
    return given


def share_out(leaves: DataFrame, path: list[str], weights: Weights, budget: float) -> DataFrame:
    """``leaves`` (``path`` columns and ``room``) with the tokens ``share`` that each gets of ``budget``.

    Siblings are filled to a common level of tokens per weight; one with less
    room than that is full, which raises the level of the others. The room of a
    branch is that of all its leaves. A node of weight zero gets nothing, and
    its leaves are no room.
    """
    leaves = leaves.where("room > 0").withColumn("share", F.lit(float(budget)))
    for level in path:
        leaves = leaves.where(_weight(level, weights) > 0)
    for depth, level in enumerate(path):
        upto = path[: depth + 1]
        nodes = leaves.groupBy(*upto).agg(F.sum("room").alias("c"), F.first("share").alias("b"))
        nodes = nodes.withColumn("w", _weight(level, weights))
        siblings = Window.partitionBy(*(path[:depth] or [F.lit(0)]))
        fullest_first = siblings.orderBy(F.col("c") / F.col("w"), level)
        before = fullest_first.rowsBetween(Window.unboundedPreceding, -1)
        onwards = fullest_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        filled = (F.col("b") - F.coalesce(F.sum("c").over(before), F.lit(0))) / F.sum("w").over(onwards)
        got = nodes.withColumn("filled", filled).select(
            F.struct(*upto).alias("node"), F.least("c", F.col("w") * F.max("filled").over(siblings)).alias("got")
        )
        leaves = leaves.join(got, F.struct(*upto) == F.col("node")).withColumn("share", F.col("got")).drop("node", "got")
    return leaves


def _ends(keyed: DataFrame, need: DataFrame, small: bool) -> DataFrame:
    """Per ``leaf`` the order key ``last`` at which its documents reach the tokens ``need``.

    Tokens are summed by the leading eight bits of the keys, then by the next
    eight among the documents where the first sums pass the target. So a leaf
    of any size is read as a few hundred sums, and only the few documents that
    share sixteen bits with the last one are put in order.
    """
    hint = F.broadcast if small else (lambda df: df)
    for bits in (56, 48):
        digit = keyed.withColumn("digit", F.shiftrightunsigned("key", bits).bitwiseAND(255))
        sums = digit.groupBy("leaf", "digit").agg(F.sum("tokens").alias("s"))
        upto = F.sum("s").over(Window.partitionBy("leaf").orderBy("digit"))
        reached = sums.withColumn("upto", upto).join(hint(need), "leaf")
        need = cut_lineage(
            reached.where("upto >= need and upto - s < need").select("leaf", "digit", (F.col("need") - F.col("upto") + F.col("s")).alias("need"))
        )
        keyed = digit.join(hint(need.drop("need")), ["leaf", "digit"], "left_semi").drop("digit")
        need = need.drop("digit")
    # Equal keys are peers in a RANGE frame: equal documents are taken together.
    upto = F.sum("tokens").over(Window.partitionBy("leaf").orderBy(F.shiftrightunsigned("key", 1), "key"))
    return keyed.withColumn("upto", upto).join(hint(need), "leaf").where("upto >= need").groupBy("leaf").agg(
        F.min(F.struct(F.shiftrightunsigned("key", 1).alias("k"), F.col("key"))).alias("last")
    )


def mix(
    docs: DataFrame, path: list[str], weights: Weights, tokens: str, share: float = 1.0, passes: int = 4, seed: int = 0,
    identity: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """The documents of a mixture of ``share`` times the tokens of ``docs``, with the pass ``epoch`` of each copy.

    ``tokens`` names the column with each document's token count; ``identity``
    those that tell documents apart. A leaf gets documents until its share is
    reached, so it exceeds it by less than one document, and by none if it has
    too little text for ``passes`` passes. NULL domains, languages and sources
    are parts of their own. Documents without tokens are in no mixture. Rows
    equal in identity and place in the tree are taken together. An empty input
    gives an empty result. ``epoch`` gets underscores in front if the name is
    taken.
    """
    epoch = free_name(docs, "epoch")
    order = lambda number: F.xxhash64(*(f"d.{c}" for c in identity), number, F.lit(seed))
    leaf = F.struct(*(F.col(f"d.{c}") for c in path))
    docs = docs.where(F.col(tokens) > 0).alias("d")
    sizes = cut_lineage(docs.groupBy(*path).agg(F.sum(tokens).alias("size")))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    shares = share_out(sizes.withColumn("room", F.col("size") * passes), path, weights, total * share)
    plan = cut_lineage(
        shares.select(
            F.struct(*path).alias("leaf"),
            F.floor(F.col("share") / F.col("size")).alias("whole"),
            (F.col("share") - F.floor(F.col("share") / F.col("size")) * F.col("size")).alias("need"),
        )
    )
    small = plan.count() <= MAX_BROADCAST_KEYS
    hint = F.broadcast if small else (lambda df: df)
    partly = plan.where("need >= 1")
    keyed = docs.select(leaf.alias("leaf"), F.col(f"d.{tokens}").alias("tokens"), *(F.col(f"d.{c}") for c in identity)).alias("d")
    keyed = keyed.join(hint(partly.select("leaf", "whole")), "leaf").select("leaf", "tokens", order(F.col("whole")).alias("key"))
    keyed = cut_lineage(keyed)
    ends = _ends(keyed, partly.select("leaf", "need"), small)
    plan = cut_lineage(plan.join(ends, "leaf", "left")).alias("p")

    key = order(F.col("p.whole"))
    more = F.struct(F.shiftrightunsigned(key, 1).alias("k"), key.alias("key")) <= F.col("p.last")
    copies = (F.col("p.whole") + F.when(more, 1).otherwise(0)).cast("int")
    numbers = F.when(copies > 0, F.sequence(F.lit(1), copies))  # no row for NULL
    return docs.join(hint(plan), leaf == F.col("p.leaf")).select("d.*", F.explode(numbers).alias(epoch))


def last_digit_domain(source: Column) -> Column:
    """A domain for corpora whose sources carry only a number: sources with the same last digit belong together."""
    return F.concat(F.lit("domain "), F.right(source, F.lit(1)))
