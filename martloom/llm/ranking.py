"""The documents that answer each of a set of queries best, by BM25 in whole numbers.

Every task holds the postings of some documents at a time and works through a
query's terms from the rarest on. Each term adds to the documents' accumulators.
Once the terms that are left can't lift a document without any of the terms before
up to the query's k-th best score so far, no new accumulators are made, and only
those there are carried on, so their scores are exact. A task keeps k documents a
query and starts the next documents with their k-th score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from martloom.session import cut_lineage

BLOCK_BYTES = 4 << 20  # of query texts that are sent to the executors at a time
HELD_POSTINGS = 4_000_000  # that a task works on at a time, unless one document has more
PIECE = 1 << 20  # bytes of a text that are split into terms at a time
UNIT = 1_000_000_000
SPLIT = bytes(
    ord(" ") if c < 0x80 and not chr(c).isalnum() else c + 32 if 0x41 <= c <= 0x5A else c for c in range(256)
)


def count_terms(text: bytes | None) -> Counter[bytes]:
    """Runs of letters, digits and characters beyond ASCII with their occurrences; only A-Z are lower-cased."""
    text, counts, at = (text or b"").translate(SPLIT), Counter(), 0
    while at < len(text):
        end = text.find(b" ", at + PIECE) if at + PIECE < len(text) else -1
        end = len(text) if end < 0 else end
        counts.update(text[at:end].split())
        at = end
    return counts


@dataclass
class Collection:
    """What a term's weight depends on: documents with terms, all their terms, and the documents that hold each query term."""

    n_docs: int
    n_terms: int
    holders: dict[int, int]

    def weight(self, term: int) -> int:
        return floor(1000 * log((2 * self.n_docs + 2) / (2 * self.holders.get(term, 0) + 1)))

    def shares(self, tf: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What one occurrence of a term in the query adds to the documents' scores, before the term's weight."""
        slope = np.array([25 + 75 * int(n) * self.n_docs // self.n_terms for n in np.unique(lengths)], np.int64)
        return UNIT * tf // (1000 * tf + 8 * slope[np.searchsorted(np.unique(lengths), lengths)])


class Best:
    """The k best documents of a query so far: highest score first, then smallest id, documents without id last."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids, self.missing = k, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    @property
    def least(self) -> int:
        """The score that a document needs at least to get in."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray, missing: np.ndarray) -> None:
        scores, ids, missing = (np.concatenate(p) for p in ((self.scores, scores), (self.ids, ids), (self.missing, missing)))
        order = np.lexsort((ids, missing, -scores))[: self.k]
        self.scores, self.ids, self.missing = scores[order], ids[order], missing[order]


@dataclass
class Postings:
    """Some documents by query term: those of term ``t`` are ``docs[starts[t]:starts[t + 1]]``, ascending."""

    ids: np.ndarray
    missing: np.ndarray
    starts: np.ndarray
    docs: np.ndarray
    shares: np.ndarray

    def search(self, terms: list[tuple[int, int]], best: Best) -> None:
        """Add to ``best`` the documents that belong there. ``terms``: number and factor of each term's shares, rarest first."""
        lists = [(factor, self.docs[self.starts[t] : self.starts[t + 1]], self.shares[self.starts[t] : self.starts[t + 1]]) for t, factor in terms]
        bounds = [factor * int(shares.max()) if len(shares) else 0 for factor, _, shares in lists]
        left, scores, alive = sum(bounds), np.zeros(len(self.ids), np.int64), None
        for (factor, docs, shares), bound in zip(lists, bounds):
            if alive is None:
                reached = best.least
                if np.count_nonzero(scores) >= best.k:
                    reached = max(reached, int(np.partition(scores, -best.k)[-best.k]))
                if left < reached:
                    alive = np.flatnonzero(scores)
            if alive is None:
                scores[docs] += factor * shares
            elif len(alive) and len(docs):
                at = np.minimum(np.searchsorted(docs, alive), len(docs) - 1)
                held = docs[at] == alive
                scores[alive[held]] += factor * shares[at[held]]
            left -= bound
        found = np.flatnonzero(scores >= best.least)
        if len(found) > best.k:  # of equal scores all, as ids decide among them
            found = found[scores[found] >= np.partition(scores[found], -best.k)[-best.k]]
        best.add(scores[found], self.ids[found], self.missing[found])


def _blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list]:
    """The queries in blocks of bounded size."""
    size = items.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = size // BLOCK_BYTES + 1
    for block in range(n):
        yield items.where(F.pmod(F.xxhash64(item_id, text), F.lit(n)) == block).select(item_id, F.encode(text, "UTF-8")).collect()


def _postings(docs: DataFrame, doc_id: str, text: str, numbers: dict[bytes, int]) -> DataFrame:
    """Each document's id, its number of terms, and the query terms in it with their occurrences."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, terms, times = [], [0], [], []
            for x in batch.column(1):
                counts = count_terms(x.as_py())
                known = counts.keys() & numbers.keys()
                lengths.append(counts.total())
                terms += [numbers[t] for t in known]
                times += [counts[t] for t in known]
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], names=["doc_id", "length", "terms", "times"])

    rows = docs.select(F.col(doc_id).cast("bigint"), F.encode(text, "UTF-8"))
    return rows.mapInArrow(find, "doc_id bigint, length bigint, terms array<int>, times array<int>")


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of at most ``HELD_POSTINGS`` postings, or one document."""
    ends = np.cumsum(batch.column(2).value_lengths().to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + HELD_POSTINGS, "right")))
        yield batch.slice(at, end - at)
        at = end


def search(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Equal scores are ranked by ascending id, a missing id last. Documents that score
    nothing aren't listed, so items and documents without text, and empty tables,
    give no rows. Repeated items count once; equal ids with different texts are
    items of their own. Repeated documents are ranked one by one.
    """
    id_type = items.schema[item_id].dataType
    found = docs.sparkSession.createDataFrame([], f"item_id {id_type.simpleString()}, number int, doc_id bigint, score bigint")
    for block in _blocks(items.select(item_id, text).distinct(), item_id, text):
        queries = [count_terms(r[1]) for r in block]
        numbers = {t: i for i, t in enumerate(sorted(set().union(*queries)))}
        if not numbers:
            continue
        postings = cut_lineage(_postings(docs, doc_id, text, numbers))
        n_docs, n_terms = postings.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
        holders = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        collection = Collection(n_docs, n_terms or 0, holders)
        rarest = lambda q: sorted((holders.get(numbers[t], 0), numbers[t], n * collection.weight(numbers[t])) for t, n in q.items())
        found = found.unionByName(_search_block(
            postings, collection, [[x[1:] for x in rarest(q) if x[0]] for q in queries], len(numbers), [r[0] for r in block], found.schema, k
        ))
    order = Window.partitionBy("item_id", "number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search_block(
    postings: DataFrame, collection: Collection, queries: list[list[tuple[int, int]]], n_terms: int, ids: list, schema, k: int
) -> DataFrame:
    """Each task's ``k`` best documents of each query."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        for batch in (piece for whole in batches for piece in _pieces(whole)):
            sizes = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
            terms, times = (batch.column(i).flatten().to_numpy() for i in (2, 3))
            docs = np.repeat(np.arange(batch.num_rows), sizes)
            order = np.argsort(terms, kind="stable")
            lengths = batch.column(1).to_numpy()
            part = Postings(
                batch.column(0).fill_null(0).to_numpy(), batch.column(0).is_null().to_numpy(zero_copy_only=False),
                np.searchsorted(terms[order], np.arange(n_terms + 1)), docs[order],
                collection.shares(times.astype(np.int64), lengths[docs])[order],
            )
            for query, top in zip(queries, best):
                part.search(query, top)
        numbers = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        if len(numbers):
            yield pa.RecordBatch.from_arrays([
                pa.array([ids[i] for i in numbers], item_type), pa.array(numbers, pa.int32()),
                pa.array(np.concatenate([b.ids for b in best]), mask=np.concatenate([b.missing for b in best])),
                pa.array(np.concatenate([b.scores for b in best])),
            ], names=schema.names)

    item_type = to_arrow_type(schema["item_id"].dataType)
    return postings.mapInArrow(find, schema)
