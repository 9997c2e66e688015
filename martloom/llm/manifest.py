"""A Merkle manifest of a dataset: one root digest vouches for every row.

Rows are the leaves of one tree per group, and the groups' subroots are the leaves
of one more tree. Built levels are stored as node rows that are linked to their
parents and carry the digests of their siblings. To check rows, a recursive query
climbs these links from each leaf: it gathers the siblings met on the way and folds
the digest of the row as it is found now with them. It ends at the manifest's root
only if the row is unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martloom.operators.joins import bounded_broadcast
from martloom.session import cut_lineage

FAN = 8  # nodes under one parent
TOP = "/"  # the tree over all subroots; sorts apart from any group's name
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB_SQL = """
WITH RECURSIVE climb (run, folded, siblings, node) AS (
  SELECT run, folded, siblings, node FROM {runs}
  UNION ALL
  SELECT c.run, transform(c.folded, f -> unhex(sha2(lower(hex(concat(n.before, f, n.after))), 256))),
         concat(c.siblings, n.before, n.after), n.parent
  FROM climb c JOIN {nodes} n ON c.node = n.node
)
SELECT run, folded, siblings FROM climb WHERE node = :top
"""


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row in hex: each value with its length in bytes in front, so that no two rows read alike; NULL is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


@dataclass
class Manifest:
    """``root`` (None without rows), and tables: ``runs`` of up to eight leaves, ``nodes`` above them, ``subroots`` by ``tree``."""

    root: str | None
    top: str
    runs: DataFrame
    nodes: DataFrame
    subroots: DataFrame


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their position ``at`` in their ``tree`` and the tree's number of rows ``n``; a large tree spans many tasks."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = cut_lineage(rows.repartitionByRange(parts, "tree", *order).withColumn("slice", F.spark_partition_id()))
    tree = Window.partitionBy("tree")
    before = F.sum("count").over(tree.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    starts = sliced.groupBy("tree", "slice").count().select(
        "tree", "slice", F.coalesce(before, F.lit(0)).alias("start"), F.sum("count").over(tree).alias("n")
    )
    inside = F.row_number().over(Window.partitionBy("tree", "slice").orderBy(*order)) - 1
    numbered = sliced.withColumn("inside", inside).join(bounded_broadcast(starts), ["tree", "slice"])
    return numbered.withColumn("at", F.col("inside") + F.col("start")).drop("inside", "start", "slice")


def _parents(level: DataFrame, height: int) -> DataFrame:
    """The nodes above ``level``, each with the ``run`` of nodes under it in order."""
    run = F.array_sort(F.collect_list(F.struct((F.col("at") % FAN).alias("slot"), *(c for c in level.columns if c not in ("tree", "at", "n")))))
    above = level.where("n > 1").groupBy("tree", F.expr(f"at div {FAN}").alias("at"), F.expr(f"(n + {FAN - 1}) div {FAN}").alias("n"))
    return above.agg(run.alias("run")).select(
        "*", F.concat_ws(":", F.lit(height), "at", "tree").alias("node"), F.sha2(F.array_join("run.digest", ""), 256).alias("digest")
    )


def _links(parents: DataFrame) -> DataFrame:
    """Each node under ``parents`` with its siblings' digests and its parent."""
    side = lambda low, n: F.unhex(F.array_join(F.slice("run.digest", low, n), ""))
    slot = F.col("child.slot").cast("int")
    return parents.select("run", F.col("node").alias("parent"), F.explode("run").alias("child")).select(
        F.col("child.node").alias("node"), side(F.lit(1), slot).alias("before"), side(slot + 2, F.lit(FAN)).alias("after"), "parent"
    )


def _grow(level: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """The links of all nodes from ``level`` up to their trees' roots, and those roots."""
    links, roots = [], level.where("n = 1").select("tree", "node", "digest")
    most = level.agg(F.max("n")).first()[0] or 0
    while most > 1:
        height, most = height + 1, -(-most // FAN)
        parents = cut_lineage(_parents(level.select("tree", "at", "n", "node", "digest"), height))
        links.append(_links(parents))
        level = parents.select("tree", "at", "n", "node", "digest")
        roots = roots.unionByName(level.where("n = 1").select("tree", "node", "digest"))
    return links, roots


def build(rows: DataFrame, group: str, order: str) -> Manifest:
    """The manifest of ``rows``, which hold a ``leaf`` digest and in ``seen`` the digest found now, NULL if it is the same.

    Leaves stand in ascending ``order`` within each ``group``, groups in bytewise
    order of their names; NULL comes first in both. Rows of equal order stand in the
    order of their digests, so repeated rows give the same root in any order. All
    other columns are kept for the result. No group is held in one task.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    data = rows.select(tree.alias("tree"), F.col(f"`{order}`").alias("key"), F.col("leaf").alias("digest"), "seen", F.struct(
        *(f"`{c}`" for c in rows.columns if c not in ("leaf", "seen"))
    ).alias("row"))
    leaves = _numbered(data, ["key", "digest", "seen"])
    shown = F.coalesce("seen", "digest")
    alone = leaves.where("n = 1").select(
        "tree", F.array(F.struct(F.lit(0).cast("bigint").alias("slot"), "digest", "seen", "row")).alias("run"),
        F.concat_ws(":", F.lit(0), "at", "tree").alias("node"), "digest", "at", "n", F.array(F.unhex(shown)).alias("folded"),
    )
    swapped = lambda x: F.concat(
        F.array_join(F.slice("run.digest", F.lit(1), x["slot"].cast("int")), ""), F.coalesce(x["seen"], x["digest"]),
        F.array_join(F.slice("run.digest", x["slot"].cast("int") + 2, F.lit(FAN)), ""),
    )
    joined = _parents(leaves.select("tree", "at", "n", "digest", "seen", "row"), 1)
    joined = joined.withColumn("folded", F.transform("run", lambda x: F.unhex(F.sha2(swapped(x), 256))))
    runs = cut_lineage(joined.unionByName(alone))

    links, subroots = _grow(runs.select("tree", "at", "n", "node", "digest"), 1)
    subroots = cut_lineage(subroots)
    top = _numbered(subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "node", "digest"), ["name"]).drop("name")
    more, roots = _grow(cut_lineage(top), 0)
    root = roots.first()
    nodes = runs.sparkSession.createDataFrame([], "node string, before binary, after binary, parent string")
    for part in [*links, *more]:
        nodes = nodes.unionByName(part)
    return Manifest(root and root.digest, root.node if root else "", runs, cut_lineage(nodes), subroots)


def check(manifest: Manifest) -> DataFrame:
    """Every row's kept columns with ``leaf``, ``subroot``, ``root``, ``siblings`` (digests from leaf to root) and ``folded_root``.

    Leaves of a run share all siblings above it, so they climb in one row, each with
    a fold of its own. Spark limits the rows of a recursive query by a setting; it
    is lifted for this query, whose depth is that of the tree. Without rows the
    result is empty.
    """
    spark = manifest.runs.sparkSession
    runs = manifest.runs.select(F.col("node").alias("run"), "folded", F.unhex(F.lit("")).alias("siblings"), "node")
    before = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        climbed = cut_lineage(spark.sql(CLIMB_SQL, {"top": manifest.top}, runs=runs, nodes=manifest.nodes))
    finally:
        spark.conf.set(ROW_LIMIT, before)
    subroots = bounded_broadcast(manifest.subroots.select("tree", F.col("digest").alias("subroot")))
    whole = manifest.runs.select("tree", "run", "node").join(climbed.withColumnRenamed("run", "node"), "node").join(subroots, "tree")
    leaf = whole.select("subroot", "siblings", "folded", "run", F.posexplode("run").alias("i", "x"))
    others = F.array_join(F.filter("run", lambda y: y["slot"] != F.col("x.slot"))["digest"], "")
    return leaf.select(
        "x.row.*", F.col("x.digest").alias("leaf"), "subroot", F.lit(manifest.root).alias("root"),
        F.concat(others, F.lower(F.hex("siblings"))).alias("siblings"), F.lower(F.hex(F.get("folded", F.col("i")))).alias("folded_root"),
    )
