"""Quality scores from a convolutional network over the bytes of a text.

The network reads whole documents as overlapping chunks of bytes, so it needs no
vocabulary or language. Filters over eight bytes slide through a chunk in steps
of four and each reports its strongest match in the chunk. The mean and the
maximum of those over all chunks are combined into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martloom.llm.frames import free_name

STEP = 4  # bytes between filter positions; a filter covers two steps
CHUNK = 1024
WIDTH = 8  # numbers that stand for a byte
FILTERS = 32
MAX_LABELLED = 8_000  # documents that a model is fitted on, each with its whole text
MAX_LABELLED_BYTES = 64 << 20  # of their texts together
BLOCK = 256  # chunks whose filter replies are held at a time


def chunks_of(text: bytes) -> np.ndarray:
    """All bytes of a text as rows of ``CHUNK``, each starting with the last step of the one before; zeros at the end."""
    n = max(1, -(-(len(text) - STEP) // (CHUNK - STEP)))
    padded = np.zeros(n * (CHUNK - STEP) + STEP, np.uint8)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[:: CHUNK - STEP]


@dataclass
class ByteNetwork:
    """``bytes``: a vector per byte value. ``filters``: two steps of bytes by filters. ``out``: mean and maximum to logit."""

    bytes: np.ndarray
    filters: np.ndarray
    shift: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, seed: int) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        table = rng.normal(0, 0.5, (256, WIDTH)).astype(np.float32)
        filters = rng.normal(0, (2 * STEP * WIDTH) ** -0.5, (2, STEP * WIDTH, FILTERS)).astype(np.float32)
        return cls(table, filters, np.zeros(FILTERS, np.float32), np.zeros(2 * FILTERS, np.float32), np.ones(1, np.float32))

    def matches(self, chunks: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's strongest match in each chunk, and if asked its position."""
        x = self.bytes[chunks].reshape(-1, STEP * WIDTH)
        first, second = ((x @ f).reshape(len(chunks), CHUNK // STEP, FILTERS) for f in self.filters)
        reply = first[:, :-1] + second[:, 1:]
        if not where:
            return reply.max(axis=1) + self.shift, None
        at = reply.argmax(axis=1)
        return np.take_along_axis(reply, at[:, None], axis=1)[:, 0] + self.shift, at

    def scores(self, texts: list[bytes], block: int = BLOCK) -> np.ndarray:
        """The probability of good quality of each text, in memory that doesn't depend on the texts' lengths."""
        total, most = np.zeros((len(texts), FILTERS), np.float32), np.zeros((len(texts), FILTERS), np.float32)
        parts = [chunks_of(x) for x in texts]
        sizes = np.array([len(p) for p in parts], np.int64)
        owner = np.repeat(np.arange(len(texts)), sizes)
        rows = (p[i : i + block] for p in parts for i in range(0, len(p), block))
        held, n, at = [], 0, 0

        def flush() -> None:
            nonlocal held, n, at
            for i in range(0, n, block):
                pooled = np.maximum(self.matches(np.concatenate(held)[i : i + block])[0], 0)
                of = owner[at : at + len(pooled)]
                np.add.at(total, of, pooled)
                np.maximum.at(most, of, pooled)
                at += len(pooled)
            held, n = [], 0

        for row in rows:
            held.append(row)
            n += len(row)
            if n >= block:
                flush()
        flush()
        logits = np.concatenate([total / np.maximum(sizes, 1)[:, None], most], axis=1) @ self.out + self.bias
        return 1 / (1 + np.exp(-np.clip(logits.astype(np.float64), -30, 30)))


def fit(texts: list[bytes], labels: np.ndarray, steps: int = 900, batch: int = 64, rate: float = 0.004, seed: int = 0) -> ByteNetwork:
    """Mini-batch Adam on the logistic loss; gradients flow through each filter's strongest match only."""
    net, rng = ByteNetwork.start(seed), np.random.default_rng(seed)
    if not len(labels):
        return net
    parts = [chunks_of(x) for x in texts]
    weights = [net.bytes, net.filters, net.shift, net.out, net.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(labels), min(batch, len(labels)))
        chunks = np.concatenate([parts[r] for r in rows])
        sizes = np.array([len(parts[r]) for r in rows])
        starts, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(rows)), sizes)
        found = [net.matches(chunks[i : i + BLOCK], where=True) for i in range(0, len(chunks), BLOCK)]
        raw, at = (np.concatenate(x) for x in zip(*found))
        pooled = np.maximum(raw, 0)
        most = np.maximum.reduceat(pooled, starts)
        seen = np.concatenate([np.add.reduceat(pooled, starts) / sizes[:, None], most], axis=1)
        error = (1 / (1 + np.exp(-np.clip(seen @ net.out + net.bias, -30, 30))) - labels[rows]) / len(rows)
        back = error[owner, None] * (net.out[:FILTERS] / sizes[owner, None] + net.out[FILTERS:] * (pooled == most[owner]))
        back = (back * (raw > 0)).astype(np.float32)
        span = chunks[np.arange(len(chunks))[:, None, None], at[:, :, None] * STEP + np.arange(2 * STEP)]
        kernel = net.filters.reshape(2 * STEP, WIDTH, FILTERS)
        to_bytes = back[:, :, None, None] * kernel.transpose(2, 0, 1)[None]
        by_byte = np.stack([np.bincount(span.ravel(), to_bytes[..., k].ravel(), 256) for k in range(WIDTH)], axis=1)
        by_filter = np.einsum("cf,cfsk->skf", back, net.bytes[span]).reshape(net.filters.shape)
        slopes = [by_byte, by_filter, back.sum(axis=0), error @ seen + 1e-4 * net.out, error.sum(keepdims=True)]
        for w, g, m, v in zip(weights, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g**2 - v)
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            w -= (pace * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return net


def train(sample: DataFrame, **settings) -> ByteNetwork:
    """Fit on the whole texts of a bounded sample of ``text`` and ``label``; without rows, scores tell nothing."""
    rows = sample.selectExpr("CAST(text AS BINARY) AS text", "label").toArrow()
    return fit([x.as_py() for x in rows.column("text")], rows.column("label").to_numpy(), **settings)


def score(docs: DataFrame, net: ByteNetwork, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: all) of every document with its ``score`` from 0 to 1; 1 is good quality.

    A NULL text is scored as an empty one, which is a chunk of padding. Repeated
    documents get equal scores, and an empty table gives an empty one.
    ``score`` gets underscores in front if the name is taken.
    """
    keep = keep or docs.columns
    name = free_name(docs.select(*(f"`{c}`" for c in keep)), "score")
    schema = docs.select(*(f"`{c}`" for c in keep)).schema.add(name, "double")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [
                net.scores([x.as_py() or b"" for x in batch.column(0).slice(at, 256)]) for at in range(0, batch.num_rows, 256)
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(np.concatenate([np.zeros(0), *parts]))], names=[*keep, name]
            )

    body = free_name(docs, "body")
    return docs.selectExpr(f"CAST(`{text}` AS BINARY) AS `{body}`", *(f"`{c}`" for c in keep)).mapInArrow(add, schema)
