"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weight of each term. The factorization machine also
gives every term a short vector, and each pair of terms adds the product of
their vectors, so an insult can weigh more beside the mention of a group than
either does alone. Pairs are never listed: their sum follows from the sum and
the sum of squares of the vectors.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martloom.llm.frames import free_name

WORD = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 18
STEM = 5  # letters; inflected forms of a word share this term
MAX_LABELLED = 20_000  # documents that a model is fitted on


def terms(text: str | None) -> np.ndarray:
    """Hashed terms of a text, each once: its words in lower case and their first letters."""
    words = {w for w in WORD.findall((text or "").lower())}
    crc = zlib.crc32
    hashed = {crc(w.encode()) for w in words} | {crc(w.encode(), 1) for w in {w[:STEM] for w in words if len(w) > STEM}}
    return np.unique(np.fromiter(hashed, np.int64, len(hashed)) % BUCKETS)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of rows; a run may be empty."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.float64), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]


@dataclass
class FactorizationMachine:
    """``bias``, a weight and a vector per hashed term. Terms that tell nothing weigh nothing."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def logits(self, documents: list[np.ndarray]) -> np.ndarray:
        starts = np.cumsum([0, *map(len, documents)])
        ids = np.concatenate([np.zeros(0, np.int64), *documents])
        v = self.vectors[ids]
        pairs = (_sums(v, starts) ** 2 - _sums(v**2, starts)).sum(axis=1) / 2
        return self.bias + _sums(self.weights[ids], starts) + pairs

    def scores(self, documents: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(documents), -30, 30)))


def _telling(
    documents: list[np.ndarray], labels: np.ndarray, expected: np.ndarray, alone: float, paired: float
) -> np.ndarray:
    """Terms of which more or fewer documents are toxic than ``expected``, and both terms of pairs of which more are.

    ``expected`` is the probability of each document. ``alone`` and ``paired``
    are the standard deviations that count as evidence; there are far more pairs.
    """
    excess, spread = labels - expected, expected * (1 - expected)
    sizes = [len(d) for d in documents]
    flat, owner = np.concatenate(documents), np.repeat(np.arange(len(documents)), sizes)
    total = lambda of: np.bincount(flat, of[owner], BUCKETS)
    found = np.abs(total(excess)) > alone * np.sqrt(total(spread) + 1)
    # A pair's spread is at least one, so its unexplained toxic documents alone have to outweigh the evidence.
    open_ = np.where((labels == 1) & (excess > 0.05), excess, 0)
    able = np.flatnonzero(total(open_) > paired)
    place = np.full(BUCKETS, -1)
    place[able] = np.arange(len(able))
    docs = [p[p >= 0] for p in (place[d] for d in documents)]
    flat, owner = np.concatenate(docs), np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    order = np.argsort(flat, kind="stable")
    holders = np.split(owner[order], np.cumsum(np.bincount(flat, minlength=len(able)))[:-1]) if len(able) else []

    def together(rows: np.ndarray, of: np.ndarray) -> np.ndarray:
        """Sums of a number of each document over those of the given that hold a term, for all terms."""
        if not len(rows):
            return np.zeros(len(able))
        return np.bincount(np.concatenate([docs[r] for r in rows]), np.repeat(of[rows], [len(docs[r]) for r in rows]), len(able))

    for term, rows in enumerate(holders):
        hopeful = together(rows[open_[rows] > 0], open_) > paired
        hopeful[: term + 1] = False
        if hopeful.any():
            other = hopeful & (together(rows, excess) > paired * np.sqrt(np.maximum(together(rows, spread), 0) + 1))
            if other.any():
                found[able[term]] = True
                found[able[other]] = True
    return found


def fit(
    documents: list[np.ndarray], labels: np.ndarray, rank: int = 4, steps: int = 1500, batch: int = 256, rate: float = 0.02,
    decay: float = 2e-3, evidence: float = 4.0, pair_evidence: float = 7.0, rounds: int = 3, seed: int = 0,
) -> FactorizationMachine:
    """Mini-batch Adam on the logistic loss.

    The many terms of a long text would drown the few that matter, so a term
    needs evidence, by itself or beside another: toxic documents have to be more
    or fewer than chance explains, by ``evidence`` standard deviations for a term
    and ``pair_evidence`` for a pair. What the model then leaves unexplained is
    searched again, for up to ``rounds`` fits, as loud terms hide quiet ones.
    Equal documents count once. Both classes weigh the same in total. Without
    documents of both classes every score is one half.
    """
    once = list({(d.tobytes(), int(y)): i for i, (d, y) in enumerate(zip(documents, labels))}.values())
    documents, labels = [documents[i] for i in once], np.asarray(labels)[once]
    share = labels.mean() if len(labels) else 0.0
    model = FactorizationMachine(0.0, np.zeros(BUCKETS, np.float32), np.zeros((BUCKETS, rank), np.float32))
    if not 0 < share < 1:
        return model
    expected, used = np.full(len(labels), share), np.zeros(BUCKETS, bool)
    for k in range(rounds):
        # Beside a loud term every other looks telling, so pairs are for what single terms leave.
        more = used | _telling(documents, labels, expected, evidence, pair_evidence if k else np.inf)
        if k and (more == used).all():
            break
        used = more
        model = _fit_terms(documents, labels, np.flatnonzero(used), rank, steps, batch, rate, decay, seed)
        # The classes weighed the same; their true shares give the probabilities.
        logits = np.concatenate([model.logits(documents[i : i + 256]) for i in range(0, len(documents), 256)])
        expected = 1 / (1 + np.exp(-np.clip(logits + np.log(share / (1 - share)), -30, 30)))
    return model


def _fit_terms(
    documents: list[np.ndarray], labels: np.ndarray, used: np.ndarray, rank: int, steps: int, batch: int, rate: float, decay: float,
    seed: int,
) -> FactorizationMachine:
    """A model in which only the terms ``used`` have a weight and a vector."""
    rng, share = np.random.default_rng(seed), labels.mean()
    model = FactorizationMachine(0.0, np.zeros(BUCKETS, np.float32), np.zeros((BUCKETS, rank), np.float32))
    place = np.full(BUCKETS, -1)
    place[used] = np.arange(len(used))
    compact = [p[p >= 0] for p in (place[d] for d in documents)]
    table = np.concatenate([np.zeros((len(used), 1)), rng.normal(0, 0.01, (len(used), rank))], axis=1)
    bias, first, second, bias_steps = 0.0, np.zeros_like(table), np.zeros_like(table), 0.0
    balance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    step = 0
    batches = max(1, len(labels) // batch)
    for _ in range(max(1, steps // batches)):
        for rows in np.array_split(rng.permutation(len(labels)), batches):
            step += 1
            starts = np.cumsum([0, *(len(compact[r]) for r in rows)])
            ids = np.concatenate([compact[r] for r in rows])
            owner = np.repeat(np.arange(len(rows)), np.diff(starts))
            w, v = table[ids, 0], table[ids, 1:]
            total = _sums(v, starts)
            logit = bias + _sums(w, starts) + (total**2 - _sums(v**2, starts)).sum(axis=1) / 2
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[rows]) * balance[rows] / len(rows)
            slopes = np.concatenate([np.ones((len(ids), 1)), total[owner] - v], axis=1) * error[owner, None]
            touched, where = np.unique(ids, return_inverse=True)
            gradient = np.stack([np.bincount(where, s, len(touched)) for s in slopes.T], axis=1) + decay / len(rows) * table[touched]
            first[touched] = 0.9 * first[touched] + 0.1 * gradient
            second[touched] = 0.99 * second[touched] + 0.01 * gradient**2
            table[touched] -= rate * first[touched] / (np.sqrt(second[touched] / (1 - 0.99**step)) + 1e-6)
            bias_steps = 0.9 * bias_steps + 0.1 * error.sum()
            bias -= rate * bias_steps * 10
    model.bias = float(bias)
    model.weights[used] = table[:, 0]
    model.vectors[used] = table[:, 1:]
    return model


def train(sample: DataFrame, **settings) -> FactorizationMachine:
    """Fit on a bounded sample of ``text`` and ``label``; executors send the hashed terms, not the texts."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [terms(x.as_py()).astype("<i4").tobytes() for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], names=["terms", "label"])

    rows = sample.select("text", "label").mapInArrow(hashed, "terms binary, label int").toArrow()
    documents = [np.frombuffer(x.as_py(), "<i4").astype(np.int64) for x in rows.column("terms")]
    return fit(documents, rows.column("label").to_numpy(), **settings)


def score(docs: DataFrame, model: FactorizationMachine, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: all) of every document with its ``score`` from 0 to 1; 1 is toxic.

    NULL and empty texts get the score of a text without known terms. ``score``
    gets underscores in front if the name is taken.
    """
    keep = keep or docs.columns
    name = free_name(docs.select(*(f"`{c}`" for c in keep)), "score")
    schema = docs.select(*(f"`{c}`" for c in keep)).schema.add(name, "double")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [
                model.scores([terms(x.as_py()) for x in batch.column(0).slice(at, 256)]) for at in range(0, batch.num_rows, 256)
            ]
            scores = np.concatenate([np.zeros(0), *parts])
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(scores)], names=[*keep, name])

    body = free_name(docs, "body")
    return docs.selectExpr(f"`{text}` AS `{body}`", *(f"`{c}`" for c in keep)).mapInArrow(add, schema)
