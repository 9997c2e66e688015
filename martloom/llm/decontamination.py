"""Benchmark items inside documents: MinHash containment search by size partition.

An item counts as leaked when a document holds at least 80 % of its five-word
shingles. Items are partitioned by size. From each item the search keeps the
smallest of its shingle hashes, as many as the largest item of the partition
could miss in a leaking document, and one more. So at least one of them is in
every document that leaks the item, and looking up a document's shingles among
these few hashes misses nothing, however long the document. The shingles
themselves then confirm each candidate. Documents are read once for each block
of the benchmark and never shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from martloom.llm.frames import free_name

SHINGLE = 5
CONTAINMENT = 0.8
BLOCK_BYTES = 64 << 20  # of benchmark text that is sent to the executors at a time
WORD = re.compile(r"[^\W_]+")


def words_of(text: str | None) -> list[str]:
    """Lower-case words, without marks and spacing, which differ between copies of a benchmark."""
    return WORD.findall((text or "").lower())


def _hashes(ids: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of each run of ``n`` word numbers."""
    h = np.zeros(max(0, len(ids) - n + 1), np.uint64)
    for i in range(n):
        h = (h ^ ids[i : i + len(h)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h


@dataclass
class Part:
    """Items of a like size and shingle length: their smallest hashes, sorted, and the item of each."""

    n: int
    least: int  # shingles that a document needs at least to hold any of the items
    hashes: np.ndarray
    items: np.ndarray


@dataclass
class ContainmentIndex:
    """Benchmark items, searchable by what documents hold of them."""

    threshold: float = CONTAINMENT
    word_ids: dict[str, int] = field(default_factory=dict)
    shingles: list[frozenset] = field(default_factory=list)
    parts: list[Part] = field(default_factory=list)

    @classmethod
    def build(cls, texts: list[str | None], threshold: float = CONTAINMENT) -> ContainmentIndex:
        """An item of fewer than five words has one shingle, all of its words; one without words is never found."""
        index, groups = cls(threshold), {}
        for number, text in enumerate(texts):
            ids = [index.word_ids.setdefault(w, len(index.word_ids) + 1) for w in words_of(text)]
            n = min(SHINGLE, len(ids))
            index.shingles.append(frozenset(zip(*(ids[i:] for i in range(n)))))
            if n:
                hashes = np.unique(_hashes(np.array(ids), n))
                groups.setdefault((n, len(hashes).bit_length()), []).append((number, hashes))
        for (n, _), items in groups.items():
            sketch = math.floor((1 - threshold) * max(len(h) for _, h in items) + 1e-9) + 1
            pairs = np.array([(h, number) for number, hashes in items for h in hashes[:sketch]], np.uint64)
            pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
            least = min(math.ceil(threshold * len(h) - 1e-9) for _, h in items)
            index.parts.append(Part(n, least, pairs[:, 0].copy(), pairs[:, 1].astype(np.int64)))
        return index

    def search(self, text: str | None) -> list[tuple[int, float]]:
        """(item number, share of its shingles in ``text``) of every item that ``text`` leaks."""
        get, words = self.word_ids.get, words_of(text)
        ids = np.fromiter((get(w, 0) for w in words), np.int64, len(words))
        found, runs = [], {}
        for part in self.parts:
            if part.n not in runs:
                known = np.ones(max(0, len(ids) - part.n + 1), bool)
                for i in range(part.n):
                    known &= ids[i : i + len(known)] > 0
                starts = np.flatnonzero(known)
                runs[part.n] = starts, _hashes(ids, part.n)[starts]
            starts, hashes = runs[part.n]
            if len(starts) < part.least:
                continue
            hashes = np.unique(hashes)
            at = np.searchsorted(part.hashes, hashes)
            to = np.searchsorted(part.hashes, hashes, "right")
            candidates = {int(x) for a, b in zip(at[to > at], to[to > at]) for x in part.items[a:b]}
            if candidates:
                held = set(zip(*(ids[starts + i].tolist() for i in range(part.n))))
                for item in sorted(candidates):
                    share = len(self.shingles[item] & held) / len(self.shingles[item])
                    if share >= self.threshold - 1e-9:
                        found.append((item, share))
        return found


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, ContainmentIndex]]:
    """The benchmark in blocks of bounded size, as item ids and index."""
    size = benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = math.ceil((size + 1) / BLOCK_BYTES)
    for block in range(n):
        rows = benchmark.where(F.pmod(F.xxhash64(item_id, text), F.lit(n)) == block).select(item_id, text).collect()
        yield [r[0] for r in rows], ContainmentIndex.build([r[1] for r in rows])


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """One row for each document and benchmark item that it leaks: both ids and the ``containment``.

    NULL and empty texts leak nothing and are leaked by nothing. Repeated
    documents or items give a row for each repetition.
    """
    schema = (
        docs.select(F.col(doc_id).alias("doc_id")).schema.add("item_id", benchmark.schema[item_id].dataType).add("containment", "double")
    )
    id_type = to_arrow_type(benchmark.schema[item_id].dataType)

    def finder(ids: list, index: ContainmentIndex):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(row, *hit) for row, x in enumerate(batch.column(1)) for hit in index.search(x.as_py())]
                if hits:
                    rows, items, shares = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), pa.array([ids[i] for i in items], id_type), pa.array(shares)],
                        names=["doc_id", "item_id", "containment"],
                    )

        return find

    found = None
    for ids, index in _blocks(benchmark, item_id, text):
        part = docs.select(doc_id, text).mapInArrow(finder(ids, index), schema)
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that leak a benchmark item; other rows and all columns stay as they are."""
    columns, body = docs.columns, free_name(docs, "body")

    def cleaner(index: ContainmentIndex):
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(batch.num_columns - 1)
                kept = batch.filter(pa.array([not index.search(x.as_py()) for x in texts], pa.bool_()))
                yield pa.RecordBatch.from_arrays(kept.columns[:-1], names=columns)

        return clean

    schema = docs.schema
    for _, index in _blocks(benchmark, item_id, text):
        docs = docs.withColumn(body, F.col(text)).mapInArrow(cleaner(index), schema)
    return docs
