"""SimHash near-duplicates, found exactly with vantage-point trees.

A text's fingerprint has 64 bits, each the majority vote of its shingles'
hashes, so texts that share most shingles differ in few bits. Distinct
fingerprints are dealt out by a vantage-point tree fitted on a bounded sample:
a node sends those within its radius to one side and the rest to the other, and
by the triangle inequality only fingerprints within the link distance of the
boundary have to go to both. Each shard is searched by a finer tree of the same
kind. The sample only balances the shards; every link is found whatever it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.llm.components import connected_components
from martloom.llm.frames import free_name
from martloom.session import cut_lineage

SHARD_SIZE = 100_000  # distinct fingerprints aimed at per shard
LEAF_SIZE = 2_048  # fingerprints compared directly
MAX_SAMPLE = 500_000  # fingerprints that the shard tree is fitted on, 4 MB


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a UTF-8 text's word shingles; zero for a text without words.

    A-Z are lower-cased and words are separated by ASCII white space, which is
    how ``bytes.lower`` and ``bytes.split`` define both.
    """
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    join, digest = b" ".join, xxhash.xxh64_intdigest
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65536):
        hashes = np.array([digest(join(words[i : i + shingle]), 42) for i in range(at, min(n, at + 65536))], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str, name: str, shingle: int, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` and the fingerprint of ``text`` as a signed 64-bit number."""
    from pyspark.sql.types import LongType, StructType

    body = free_name(docs, "body")
    schema = StructType([docs.schema[c] for c in keep]).add(name, LongType())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x.as_py() or b"", shingle) for x in batch.column(0)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(prints.view(np.int64))], names=[*keep, name]
            )

    return docs.select(F.col(text).cast("binary").alias(body), *(F.col(f"`{c}`") for c in keep)).mapInArrow(add, schema)


def _split(points: np.ndarray, rng: np.random.Generator) -> tuple[np.uint64, int]:
    """A vantage point and radius that halve ``points`` with few of them near the boundary."""
    best = None
    for vantage in rng.choice(points, 4):
        counts = np.bincount(np.bitwise_count(points ^ vantage), minlength=65)
        inside = np.cumsum(counts)
        radius = int(np.searchsorted(inside, len(points) / 2))
        for r in {max(radius - 1, 0), radius}:
            larger = max(inside[r], len(points) - inside[r] + counts[max(0, r - 1) : r + 1].sum())
            if best is None or larger < best[0]:
                best = (larger, vantage, r)
    return best[1], best[2]


def _sides(points: np.ndarray, vantage: np.uint64, radius: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the points inside the radius, and of those outside it or within ``reach`` of being so.

    Two points at most ``reach`` apart differ by at most that in their distance
    to the vantage point, so they meet on at least one side.
    """
    away = np.bitwise_count(points ^ vantage)
    return away <= radius, away > radius - reach


def fit_tree(sample: np.ndarray, leaf: float, seed: int = 7) -> tuple | None:
    """Nested (vantage, radius, inside, outside), None for a leaf, until a leaf holds ``leaf`` sample points."""
    rng = np.random.default_rng(seed)

    def grow(points: np.ndarray, depth: int) -> tuple | None:
        if len(points) <= leaf or depth == 40:
            return None
        vantage, radius = _split(points, rng)
        inner = np.bitwise_count(points ^ vantage) <= radius
        if inner.all() or not inner.any():
            return None
        return vantage, radius, grow(points[inner], depth + 1), grow(points[~inner], depth + 1)

    return grow(sample, 0)


def shards_of(points: np.ndarray, tree: tuple | None, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf number, indices of the points that have to be there)."""

    def walk(node: tuple | None, which: np.ndarray, path: int) -> Iterator[tuple[int, np.ndarray]]:
        if node is None or not len(which):
            yield path, which
            return
        inner, outer = _sides(points[which], node[0], node[1], reach)
        yield from walk(node[2], which[inner], 2 * path)
        yield from walk(node[3], which[outer], 2 * path + 1)

    yield from walk(tree, np.arange(len(points)), 1)


def links_within(points: np.ndarray, reach: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Links (i, j) that connect all points at most ``reach`` bits apart, directly or through others.

    A group of n points that are all alike gives fewer links than pairs: within
    each directly compared block a point links to the first one near it.
    """
    rng, left, right = np.random.default_rng(seed), [], []

    def compare(which: np.ndarray) -> None:
        for at in range(0, len(which), 512):
            rows = which[at : at + 512]
            for to in range(at, len(which), LEAF_SIZE):
                others = which[to : to + LEAF_SIZE]
                i, j = np.nonzero(np.bitwise_count(points[rows][:, None] ^ points[others][None, :]) <= reach)
                keep = rows[i] < others[j]
                left.append(rows[i[keep]])
                right.append(others[j[keep]])
        if len(left) > 64:
            thin()

    def thin() -> None:
        i, j = _forest(np.concatenate(left), np.concatenate(right), len(points))
        left[:], right[:] = [i], [j]

    def search(which: np.ndarray) -> None:
        if len(which) > LEAF_SIZE:
            vantage, radius = _split(points[which], rng)
            inner, outer = _sides(points[which], vantage, radius, reach)
            if max(inner.sum(), outer.sum()) < 0.9 * len(which):
                search(which[inner])
                search(which[outer])
                return
        compare(which)

    search(np.arange(len(points)))
    thin()
    return left[0], right[0]


def _forest(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (point, smallest point of its component) for the components of the given links."""
    root = np.arange(n)
    while len(i):
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, root[i], low)
        np.minimum.at(root, root[j], low)
        while (root[root] != root).any():
            root = root[root]
        open_ = root[i] != root[j]
        i, j = i[open_], j[open_]
    joined = np.flatnonzero(root != np.arange(n))
    return root[joined], joined


def linked_fingerprints(prints: DataFrame, reach: int, column: str = "fingerprint") -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all those at most ``reach`` bits apart."""
    n = prints.count()
    tree = None
    if n > SHARD_SIZE // 8:
        share = min(1.0, MAX_SAMPLE / n)
        rows = prints.where(F.pmod(F.xxhash64(column), F.lit(1 << 20)) < int(share * (1 << 20))).toArrow()
        sample = rows.column(0).to_numpy().view(np.uint64)
        leaf = min(SHARD_SIZE, max(n / prints.sparkSession.sparkContext.defaultParallelism, 1))
        tree = fit_tree(np.sort(sample), leaf * len(sample) / n)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for shard, which in shards_of(values.view(np.uint64), tree, reach):
                if len(which):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(which), shard)), pa.array(values[which])], names=["shard", "p"]
                    )

    def search(shard: pa.Table) -> pa.Table:
        values = np.sort(shard.column("p").to_numpy())
        i, j = links_within(values.view(np.uint64), reach)
        return pa.table({"a": values[i], "b": values[j]})

    dealt = prints.select(column).mapInArrow(deal, "shard long, p long")
    return dealt.groupBy("shard").applyInArrow(search, "a long, b long")


def near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", keep: list[str] | None = None,
    shingle: int = 3, reach: int = 2, group: str | None = None,
) -> DataFrame:
    """``keep`` columns of every document with its ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``reach`` bits;
    ``component_id`` is the smallest id that links lead to, the own included.
    Texts without words (NULL, empty, white space) have fingerprint zero and
    link like any other. A row without an id still links others; a component
    without any id has a NULL ``component_id``. Repeated rows stay repeated.
    ``group`` names a further column that tells all components apart, also those
    without ids.
    """
    keep = keep or [doc_id]
    fp, cid = free_name(docs, "fingerprint"), free_name(docs, "component_id")
    marked = cut_lineage(with_fingerprints(docs, text, fp, shingle, keep))
    prints = cut_lineage(marked.groupBy(F.col(fp).alias("fingerprint")).agg(F.min(doc_id).alias("first_id")))
    links = linked_fingerprints(prints.select("fingerprint"), reach)
    roots = connected_components(links)
    placed = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    # Most components are one fingerprint, so their ids are known without gathering them.
    firsts = placed.groupBy("root").agg(F.min("first_id").alias("smallest"))
    extra = [F.col("root").alias(group)] if group else []
    own = free_name(marked, "print")
    classes = placed.join(firsts, "root").select(F.col("fingerprint").alias(own), F.col("smallest").alias(cid), *extra)
    return marked.join(classes, marked[fp] == F.col(own)).drop(own)


def one_of_each(docs: DataFrame, shingle: int = 3, reach: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that with the smallest id, ids before NULL.

    Among rows that share that id, the first as stored stays.
    """
    row = free_name(docs, "row")
    stored = cut_lineage(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = near_duplicates(stored, keep=["doc_id", row], shingle=shingle, reach=reach, group="group")
    first = groups.groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.col(row))).alias("first")
    )
    return stored.join(first.select(F.col("first")[row].alias(row)).hint("merge"), row, "left_semi").drop(row)
