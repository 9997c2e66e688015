"""Removal of long strings that repeat anywhere in a corpus, by suffix sorting.

A suffix array of a whole corpus fits no machine, but equal strings of 200 bytes
have equal marks (the smallest hash of the 32-byte strings in them), so stretches
of text are dealt out by mark and each share is sorted by itself. Stretches
whose mark is unique in the corpus can't repeat and are never sent.

A share is sorted in two stages: only suffixes smaller than their successors are
compared with each other; scanning the buckets of first bytes from the smallest
puts all others in place. Neighbours in the order that agree in 200 bytes are
repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from martloom.llm.frames import free_name
from martloom.session import cut_lineage

LENGTH = 200  # bytes of a string that counts as repeated
GRAM = 32  # bytes that a mark is the hash of
SLICE = 1 << 19  # string starts that are marked at a time
BLOCK = 4 << 20  # bytes that are sorted together, unless one mark has more
MAX_FILTER_BITS = 1 << 31  # of the broadcast filter of repeated marks: 256 MB


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of each 32-byte string in ``text``."""
    n = len(text) - 7
    words = np.ndarray(n, "<u8", np.ascontiguousarray(text), strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    words ^= words >> np.uint64(32)
    m = n - GRAM + 8
    h = words[:m].copy()
    for k in range(8, GRAM, 8):
        h *= np.uint64(0xD6E8FEB86659FD93)
        h += words[k : k + m]
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h


def _slide(values: np.ndarray, span: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``span`` consecutive values."""
    width = 1
    while 2 * width <= span:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = span - width
    return pick(values[: len(values) - rest], values[rest:])


def marks(hashes: np.ndarray) -> np.ndarray:
    """The mark of each 200-byte string, in order of their starts."""
    return _slide(hashes, LENGTH - GRAM + 1, np.minimum)


def mark_places(hashes: np.ndarray) -> np.ndarray:
    """The marks of a text, one for each place that is the mark of some string there.

    A hash is at least the mark of every string around it, so it is a mark where
    it equals the largest of those.
    """
    edge = np.zeros(LENGTH - GRAM, np.uint64)
    return hashes[_slide(np.concatenate([edge, marks(hashes), edge]), LENGTH - GRAM + 1, np.maximum) == hashes]


def _slices(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """A text in parts of bounded size that share no string and miss none."""
    whole = np.frombuffer(text, np.uint8)
    for at in range(0, len(whole) - LENGTH + 1, SLICE):
        yield at, whole[at : at + SLICE + LENGTH - 1]


def sort_suffixes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``starts`` in the order of the text that follows them, as far as its first 200 bytes tell."""
    end = len(text)
    text = np.concatenate([text, np.array([0, 255], np.uint8), np.zeros(LENGTH + 8, np.uint8)])
    differs = np.flatnonzero(text[: end + 1] != text[1 : end + 2])
    run_end = differs[np.searchsorted(differs, np.arange(end + 1))]
    rises = text[run_end] < text[run_end + 1]  # smaller than its successor
    wanted = np.zeros(end + 1, bool)
    wanted[starts] = True
    more = starts[~rises[starts]] + 1  # what is put in place after its successor needs that in the order too
    while len(more := more[~wanted[more]]):
        wanted[more] = True
        more = more[~rises[more]] + 1

    direct = _compare(text, np.flatnonzero(wanted & rises))
    falling = wanted & ~rises
    n_direct = np.bincount(text[direct], minlength=256)
    n_placed = np.bincount(text[: end + 1][falling], minlength=256)
    first = np.cumsum(n_direct + n_placed) - n_direct - n_placed
    order = np.empty(len(direct) + int(n_placed.sum()), np.int64)
    ends, taken = first.copy(), 0

    def place_before(scanned: np.ndarray) -> None:
        before = scanned - 1
        before = before[before >= 0]
        before = before[falling[before]]
        heads = text[before]
        before = before[np.argsort(heads, kind="stable")]
        at = 0
        for head, n in enumerate(np.bincount(heads, minlength=1)):
            if n:
                order[ends[head] : ends[head] + n] = before[at : at + n]
                ends[head] += n
                at += n

    for head in np.flatnonzero(n_direct + n_placed):
        at = first[head]
        while at < ends[head]:  # a run of one byte adds to the bucket that is being scanned
            upto = ends[head]
            place_before(order[at:upto])
            at = upto
        own = direct[taken : taken + n_direct[head]]
        taken += len(own)
        order[at : at + len(own)] = own
        place_before(own)
    real = np.zeros(end + 1, bool)
    real[starts] = True
    return order[real[order]]


def _compare(text: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``places`` sorted by the 200 bytes that follow, eight at a time and only where the bytes before are equal."""
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    places = places[np.argsort(words[places].byteswap(), kind="stable")]
    if len(places) < 2:
        return places
    now = words[places]
    same = np.concatenate([[False], now[1:] == now[:-1]])  # as the one before
    for depth in range(8, LENGTH, 8):
        tied = np.flatnonzero(same | np.append(same[1:], False))
        if not len(tied):
            break
        now = words[places[tied] + depth]
        joined = same[tied]
        equal = np.concatenate([[False], now[1:] == now[:-1]])
        if (equal | ~joined).all():
            continue
        group = np.cumsum(~joined)
        mixed = np.zeros(group[-1] + 1, bool)
        mixed[group[joined & ~equal]] = True
        which = np.flatnonzero(mixed[group])
        by = np.lexsort((now[which].byteswap(), group[which]))
        places[tied[which]] = places[tied[which]][by]
        now[which] = now[which][by]
        same[tied] = joined & np.concatenate([[False], now[1:] == now[:-1]])
    return places


def repeated_starts(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Those of ``starts`` whose 200 bytes also follow another of them, ascending."""
    order = sort_suffixes(text, starts)
    words = np.ndarray(len(text) - 7, "<u8", np.ascontiguousarray(text), strides=(1,))
    pairs = np.arange(1, len(order))
    for depth in range(0, LENGTH, 8):  # common prefixes of neighbours, as far as they matter
        pairs = pairs[words[order[pairs] + depth] == words[order[pairs - 1] + depth]]
    hit = np.zeros(len(order), bool)
    hit[pairs] = hit[pairs - 1] = True
    return np.sort(order[hit])


def _runs(values: np.ndarray) -> np.ndarray:
    """First and last (exclusive) of each run of consecutive numbers."""
    if not len(values):
        return np.zeros((0, 2), np.int64)
    breaks = np.flatnonzero(np.diff(values) > 1)
    return np.stack([values[np.append(0, breaks + 1)], values[np.append(breaks, len(values) - 1)] + 1], axis=1)


def _repeated_marks(docs: DataFrame, body: Column) -> np.ndarray:
    """A bit for each residue of the marks that occur at two places or more of the corpus.

    The filter has sixteen bits for each such mark up to a fixed size. It lets
    some unique marks pass, which costs time and changes no result.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.column(0):
                for _, part in _slices(x.as_buffer().to_pybytes()):
                    yield pa.RecordBatch.from_arrays([pa.array(mark_places(gram_hashes(part)).view(np.int64))], names=["mark"])

    long_enough = docs.select(body.alias("body")).where(F.octet_length("body") >= LENGTH)
    found = long_enough.mapInArrow(find, "mark long").groupBy("mark").agg(F.count("*").alias("n")).where("n > 1")
    found = cut_lineage(found.select("mark"))
    bits = 1 << 16
    while bits < min(16 * found.count(), MAX_FILTER_BITS):
        bits *= 2
    slot = F.col("mark").bitwiseAND(bits - 1) + 1
    blocks = found.groupBy(F.bitmap_bucket_number(slot).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    table = np.zeros((bits >> 15, 4096), np.uint8)
    for block, some in blocks.collect():
        table[block - 1] = np.frombuffer(some, np.uint8)
    return table.reshape(-1)


def _stretches(docs: DataFrame, body: Column, identity: list[Column], known: np.ndarray) -> DataFrame:
    """Stretches of text with a mark that may repeat, one row each.

    ``form`` is a hash of the stretch. Its bytes are in the first row that a task
    meets it in; ``again`` is true in the second.
    """
    import xxhash

    mask = np.uint64(len(known) * 8 - 1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: dict[tuple[int, int], int] = {}
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for t1, t2, x in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                text, rows = x.as_buffer().to_pybytes(), []
                for at, part in _slices(text):
                    m = marks(gram_hashes(part))
                    first = np.flatnonzero(np.append(True, m[1:] != m[:-1]))
                    size = np.diff(np.append(first, len(m)))
                    slot = m[first] & mask
                    maybe = (known[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0
                    for i, n, mark in zip((first[maybe] + at).tolist(), size[maybe].tolist(), m[first[maybe]].view(np.int64).tolist()):
                        stretch = text[i : i + n + LENGTH - 1]
                        form = digest(stretch) - (1 << 63)
                        times = met[mark, form] = met.get((mark, form), 0) + 1
                        rows.append((t1, t2, i, n, mark, form, stretch if times == 1 else None, times == 2))
                        if len(met) > 1_000_000:
                            met.clear()
                if rows:
                    kinds = [pa.int64()] * 6 + [pa.binary(), pa.bool_()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    names = ["t1", "t2", "start", "n", "mark", "form", "stretch", "again"]
    schema = "t1 long, t2 long, start long, n long, mark long, form long, stretch binary, again boolean"
    return docs.select(*identity, body.alias("body")).where(F.octet_length("body") >= LENGTH).mapInArrow(find, schema)


def repeats_in(forms: dict[int, tuple[bytes, int, int]]) -> Iterator[tuple[int, np.ndarray]]:
    """(form, runs of its string starts that repeat) for stretches given as form: (bytes, mark, times met)."""
    by_mark: dict[int, int] = {}
    for _, mark, _ in forms.values():
        by_mark[mark] = by_mark.get(mark, 0) + 1
    compared = []
    for form, (stretch, mark, times) in forms.items():
        if times > 1:
            yield form, np.array([[0, len(stretch) - LENGTH + 1]])
        if times == 1 or by_mark[mark] > 1:
            compared.append((form, stretch, times))
    if not compared:
        return
    text = np.frombuffer(b"".join(s for _, s, _ in compared), np.uint8)
    sizes = np.array([len(s) for _, s, _ in compared])
    ends = np.cumsum(sizes)
    inside = np.ones(len(text), bool)
    for k in range(1, LENGTH):
        inside[ends - k] = False
    hits = repeated_starts(text, np.flatnonzero(inside))
    at = np.searchsorted(hits, np.append(0, ends))
    for i, (form, _, times) in enumerate(compared):
        if times == 1 and at[i + 1] > at[i]:
            yield form, _runs(hits[at[i] : at[i + 1]] - (ends[i] - sizes[i]))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort a task's stretches in blocks of whole marks; rows come ordered by mark."""
    forms: dict[int, tuple[bytes, int, int]] = {}
    last, size = None, 0

    def results() -> pa.RecordBatch:
        rows = [(forms[f][1], f, int(a), int(b)) for f, runs in repeats_in({k: v for k, v in forms.items() if v[0]}) for a, b in runs]
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["mark", "form", "low", "high"])

    for batch in batches:
        for mark, form, stretch in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if mark != last and size > BLOCK:
                yield results()
                forms, size = {}, 0
            last = mark
            known, _, times = forms.get(form, (None, 0, 0))
            forms[form] = (known or stretch, mark, times + 1)
            size += 0 if known or not stretch else len(stretch)
    yield results()


def without_repeats(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: all) with ``repeats`` and ``kept`` for every document.

    ``repeats`` are the maximal runs of bytes (``low``, ``high`` exclusive) that
    are covered by 200-byte strings which also start anywhere else in the corpus,
    the same document included; ``kept`` are the other bytes of the UTF-8 text.
    NULL is an empty text. Equal texts of 200 bytes or more repeat each other
    whole. Results are kept by a 128-bit hash of the text, so rows need no id.
    Both columns get underscores in front if their names are taken.
    """
    keep = keep or docs.columns
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    identity = [F.xxhash64(body).alias("t1"), F.xxhash64(F.lit(1), body, F.lit(2)).alias("t2")]
    found = cut_lineage(_stretches(docs, body, identity, _repeated_marks(docs, body)))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    forms = found.where("stretch IS NOT NULL OR again").select("mark", "form", "stretch")
    runs = forms.repartition(n, "mark").sortWithinPartitions("mark").mapInArrow(_search, "mark long, form long, low long, high long")
    spans = (
        found.select("t1", "t2", "start", "mark", "form").distinct().join(runs, ["mark", "form"])
        .groupBy("t1", "t2").agg(F.collect_list(F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))).alias("starts"))
    )

    names = [free_name(docs, c) for c in ("repeats", "kept")]
    schema = docs.select(*(f"`{c}`" for c in keep)).schema
    schema = schema.add(names[0], ArrayType(StructType().add("low", LongType()).add("high", LongType()))).add(names[1], "binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("low", pa.int64()), ("high", pa.int64())])
        for batch in batches:
            spans, kept = [], []
            for x, starts in zip(batch.column(0), batch.column(1).to_pylist()):
                content, merged = x.as_buffer().to_pybytes(), []
                for low, high in sorted((s["low"], s["high"] + LENGTH - 1) for s in starts or ()):
                    if merged and low <= merged[-1]["high"]:
                        merged[-1]["high"] = max(high, merged[-1]["high"])
                    else:
                        merged.append({"low": low, "high": high})
                edges = [0, *(e for m in merged for e in (m["low"], m["high"])), len(content)]
                spans.append(merged)
                kept.append(b"".join(content[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[2:], pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())], names=[*keep, *names]
            )

    rows = docs.select(*identity, F.struct(*(f"`{c}`" for c in keep)).alias("row"), body.alias("body"))
    own = [F.col(c).alias(free_name(docs, c)) for c in ("body", "starts")]
    return rows.join(spans, ["t1", "t2"], "left").select(*own, "row.*").mapInArrow(cut, schema)
