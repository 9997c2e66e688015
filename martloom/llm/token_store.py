"""Token ids in shards of raw numbers, with constant-time access by document id.

A store is a folder of Parquet files whose rows are shards: the ids of
consecutive documents as one run of little-endian numbers, two bytes each where
the vocabulary allows, and an index into it. The index is a minimal perfect hash
function: n documents have n slots, each with the place of a document's ids in
the run and a fingerprint that tells a document of the shard from a stranger.
Spark writes the files, so a lost executor's part is written again and never
seen half done.
"""

from __future__ import annotations

import itertools
import os
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_IDS = 2_000_000  # ids in a shard, unless one document has more
ROW_GROUP_BYTES = 32 << 20
CACHED_WORDS = 1_330_000  # whose ids a worker process keeps; at 1.4 million the dict doubles its memory
CACHED_CHARS = 16_000_000  # of those words together, so that long ones don't pile up
ENDS_PLAIN = frozenset(string.ascii_letters)
SHARD = (
    "part int, number int, first bigint, n_ids bigint, width int, low bigint, high bigint, doc_ids array<bigint>, "
    "pilots binary, fingerprints binary, places binary, ids binary"
)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def keys_of(doc_ids: np.ndarray, missing: np.ndarray) -> np.ndarray:
    """A different key for each of a shard's documents; rows that repeat an id are told apart by their order."""
    keys = _mix(doc_ids.astype(np.int64).view(np.uint64) + missing.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019))
    order = np.argsort(keys, kind="stable")
    copy = np.arange(len(keys)) - np.searchsorted(keys[order], keys[order])
    keys[order] += copy.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return keys


def _slot(keys: np.ndarray, pilots: np.ndarray, n: int) -> np.ndarray:
    return (_mix(keys ^ (pilots.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))) % np.uint64(n)).astype(np.int64)


def build_hash(keys: np.ndarray) -> np.ndarray:
    """Pilots that give every key a slot of its own among as many slots as keys.

    Keys are spread over buckets of four. From the fullest bucket on, each gets
    the first pilot that sends its keys to slots that are still free.
    """
    n = len(keys)
    pilots = np.zeros(n // 4 + 1, np.uint32)
    bucket = ((keys >> np.uint64(32)) % np.uint64(len(pilots))).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    sizes = np.bincount(bucket, minlength=len(pilots))
    ends = np.cumsum(sizes)
    taken = np.zeros(n, bool)
    for b in np.argsort(-sizes, kind="stable"):
        if not sizes[b]:
            break
        own = keys[order[ends[b] - sizes[b] : ends[b]]]
        tries = 64 if len(own) > 1 else 1024
        for start in itertools.count(0):
            trial = np.arange(tries * start, tries * (start + 1))
            slots = _slot(own[None, :], trial[:, None], n)
            fits = ~taken[slots].any(axis=1)
            if len(own) > 1:
                fits &= (np.diff(np.sort(slots, axis=1), axis=1) > 0).all(axis=1)
            if fits.any():
                pilots[b] = trial[fits.argmax()]
                taken[slots[fits.argmax()]] = True
                break
    return pilots


def slots_of(keys: np.ndarray, pilots: np.ndarray, n: int) -> np.ndarray:
    return _slot(keys, pilots[((keys >> np.uint64(32)) % np.uint64(len(pilots))).astype(np.int64)], n)


def find_slots(keys: np.ndarray, pilots: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """The slot of each key, -1 for a key whose fingerprint isn't there."""
    if not len(fingerprints):
        return np.full(len(keys), -1)
    slots = slots_of(keys, pilots, len(fingerprints))
    return np.where(fingerprints[slots] == keys.astype(np.uint32), slots, -1)


def word_encoder(path: str) -> tuple[Callable[[list[str]], list[bytes]], str]:
    """A function from texts to their ids as bytes, and the ids' number type.

    For vocabularies that drop white space and case and split letters from
    marks. No token spans a space or line end there, so texts are cut at those
    and the ids of a piece are worked out once, new words many at a time. A word
    with a mark behind it is made of the word and the mark if it ends in a plain
    letter; after others the mark's ids can depend on the letter.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    kind = "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
    run = lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, kind)
    border = run("\0")
    known: dict[str, bytes] = {"": b""}
    n_chars = 0

    def learn(words: list[str]) -> None:
        groups = [words[at : at + 64] for at in range(0, len(words), 64)]
        for some, found in zip(groups, tokenizer.encode_batch_fast([" \0 ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(found.ids, kind)
            ends = np.flatnonzero(ids == border[0])
            if len(border) == 1 and len(ends) == len(some) - 1:
                runs, width = ids.tobytes(), ids.itemsize
                starts = [0, *((ends + 1) * width).tolist()]
                known.update((w, runs[i:j]) for w, i, j in zip(some, starts, [*(ends * width).tolist(), len(runs)]))
            else:  # a word holds the border itself
                known.update((w, run(w).tobytes()) for w in some)

    def plain(word: str) -> str:
        return word.lower() if word.isalpha() and "Σ" not in word else word

    def encode(texts: list[str]) -> list[bytes]:
        nonlocal n_chars
        pieces = [text.replace("\n", " ").split(" ") for text in texts]
        if len(known) > CACHED_WORDS or n_chars > CACHED_CHARS:
            known.clear()
            known[""], n_chars = b"", 0
        new = set().union(*pieces).difference(known)
        n_chars += sum(map(len, new))
        halves = [(p, plain(p[:-1]), p[-1]) if p[-1] in ".,;:!?" and p[-2:-1] in ENDS_PLAIN else (p, plain(p), "") for p in new]
        learn(list({half for _, *both in halves for half in both}.difference(known)))
        known.update((p, known[word] + known[mark]) for p, word, mark in halves)
        return [b"".join(map(known.__getitem__, p)) for p in pieces]

    return encode, kind


def lasting_encoder(path: str) -> tuple[Callable[[list[str]], list[bytes]], str]:
    """The process's encoder for ``path``: Spark reuses worker processes, so later tasks find the words of earlier ones."""
    import tokenizers

    encoders = vars(tokenizers).setdefault("word_encoders", {})
    if path not in encoders:
        encoders[path] = word_encoder(path)
    return encoders[path]


def write_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text and write a store in ascending order of the ids.

    Each document ends with ``end_id``, so a NULL or empty text has one id.
    Documents without an id come first. ``tokenizer`` is the path of a vocabulary
    file on the executors. Texts are encoded before the shuffle, which then moves
    half the bytes or less.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.array(docs.approxQuantile(doc_id, [i / (2 * n) for i in range(1, 2 * n)], 0.1 / n) or [0.0])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, kind = lasting_encoder(tokenizer)
        end = np.array([end_id], kind).tobytes()
        width = np.dtype(kind).itemsize
        for batch in batches:
            ids = batch.column(0).cast(pa.int64())
            part = np.searchsorted(cuts, ids.fill_null(-(1 << 63)).to_numpy(zero_copy_only=False), "right")
            for at in range(0, batch.num_rows, 200):
                runs = [run + end for run in encoder([x or "" for x in batch.column(1).slice(at, 200).to_pylist()])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[at : at + 200], pa.int32()), ids.slice(at, 200), pa.array([width] * len(runs), pa.int32()), pa.array(runs, pa.binary())],
                    names=["part", "doc_id", "width", "ids"],
                )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, first, held, size = None, 0, 0, [], 0
        for batch in batches:
            for p, key, width, run in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (p != part or size + len(run) > SHARD_IDS * width):
                    yield shard_row(part, number, first, held)
                    number, first, held, size = number + 1, first + size // width, [], 0
                if p != part:
                    part, number, first = p, 0, 0
                held.append((key, width, run))
                size += len(run)
        if held:
            yield shard_row(part, number, first, held)

    encoded = docs.select(doc_id, text).mapInArrow(encode, "part int, doc_id bigint, width int, ids binary")
    ordered = encoded.repartition(n, "part").sortWithinPartitions("part", "doc_id")
    ordered.mapInArrow(pack, SHARD).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)


def shard_row(part: int, number: int, first: int, held: list[tuple[int | None, int, bytes]]) -> pa.RecordBatch:
    """One shard of documents (id, bytes of a number, run of ids); ``first`` counts the ids of the part before it."""
    doc_ids, width = [h[0] for h in held], held[0][1]
    keys = keys_of(np.array([x or 0 for x in doc_ids], np.int64), np.array([x is None for x in doc_ids]))
    pilots = build_hash(keys)
    slots = slots_of(keys, pilots, len(keys))
    ends = np.cumsum([len(h[2]) // width for h in held])
    places = np.zeros((len(keys), 2), "<u8")
    places[slots, 1] = ends
    places[slots[1:], 0] = ends[:-1]
    fingerprints = np.zeros(len(keys), "<u4")
    fingerprints[slots] = keys.astype(np.uint32)
    present = [x for x in doc_ids if x is not None]
    row = {
        "part": part, "number": number, "first": first, "n_ids": int(ends[-1]), "width": width,
        "low": min(present, default=None), "high": max(present, default=None), "doc_ids": doc_ids,
        "pilots": pilots.astype("<u4").tobytes(), "fingerprints": fingerprints.tobytes(), "places": places.tobytes(),
        "ids": b"".join(h[2] for h in held),
    }
    kinds = {"part": pa.int32(), "number": pa.int32(), "width": pa.int32(), "doc_ids": pa.list_(pa.int64())}
    for name in ("first", "n_ids", "low", "high"):
        kinds[name] = pa.int64()
    return pa.RecordBatch.from_arrays([pa.array([v], kinds.get(k, pa.binary())) for k, v in row.items()], names=list(row))


def read_store(spark: SparkSession, folder: str, only: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (32-bit little-endian numbers).

    ``only`` fetches those documents by their ids: shards that can't hold them
    aren't read, and in the others the index leads straight to their place.
    Ids that aren't in the store give no row, repeated ones their first copy
    in each shard.
    """
    wanted = None if only is None else np.unique(np.array(only, np.int64))
    shards = spark.read.schema(SHARD).parquet(folder)
    sizes = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each part, and parts are as many as two for each shuffle partition.
    starts = F.broadcast(sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead")))
    if wanted is not None:
        shards = shards.where((F.col("low") <= int(max(only, default=0))) & (F.col("high") >= int(min(only, default=0))))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                if wanted is None:
                    ids = row["doc_ids"].values
                else:
                    ids = pa.array(wanted[(wanted >= row["low"].as_py()) & (wanted <= row["high"].as_py())])
                fingerprints, pilots, places = (
                    np.frombuffer(row[c].as_buffer(), "<u4" if c != "places" else "<u8") for c in ("fingerprints", "pilots", "places")
                )
                keys = keys_of(ids.fill_null(0).to_numpy(zero_copy_only=False), ids.is_null().to_numpy(zero_copy_only=False))
                slots = find_slots(keys, pilots, fingerprints)
                ids, slots = ids.filter(pa.array(slots >= 0)), slots[slots >= 0]
                run = np.frombuffer(row["ids"].as_buffer(), f"<u{row['width'].as_py()}")
                spans = places.reshape(-1, 2)[slots].astype(np.int64)
                for at in range(0, len(spans), 1000):
                    some = spans[at : at + 1000]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(some), row["part"].as_py(), np.int32)), ids.slice(at, 1000),
                            pa.array(some[:, 0] + row["first"].as_py()), pa.array(some[:, 1] - some[:, 0]),
                            pa.array([run[a:b].astype("<u4").tobytes() for a, b in some], pa.binary()),
                        ],
                        names=["part", "doc_id", "place", "n_tokens", "ids"],
                    )

    found = shards.mapInArrow(look_up, "part int, doc_id bigint, place bigint, n_tokens bigint, ids binary")
    return found.join(starts, "part").select("doc_id", (F.col("ahead") + F.col("place")).alias("start"), "n_tokens", "ids")
