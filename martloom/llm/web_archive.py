"""WARC archives written by Spark and read back as a table of payload chunks.

Every page becomes a WARC record. A payload that occurs again is written once, as
the response of the page with the largest id; the others are revisit records that
refer to it. Archives are read as streams of bytes: a payload of any size comes
out as rows of bounded size, numbered within their record, each with the digest
of the payload up to there, and no payload is ever held whole.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.session import cut_lineage

LEAST_REVISIT_BYTES = 1000
MAX_BROADCAST_DIGESTS = 250_000  # repeated payloads, about 100 bytes each, up to which every task gets the whole list
CHUNK_BYTES = 1 << 20
LINE_BYTES = 1 << 16  # read at once of a line that is skipped
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
CHUNK = (
    "record_id string, record_type string, target string, refers_to string, chunk_no int, chunk binary, "
    "payload_bytes bigint, sha1 string, last boolean"
)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def _one_line(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"\s", "%20")


def write_archives(pages: DataFrame, folder: str, date: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a record for each row of ``pages`` to gzip-compressed WARC files under ``folder``.

    Payloads are the UTF-8 bytes of ``html``, NULL as none. Among records with
    equal payloads of at least 1000 bytes, that with the largest id is the
    response; rows without an id or with that same id are responses of their
    own. ``date`` is the crawl time, as in 2024-01-31T00:00:00Z. A record of a
    text payload is itself text, so Spark's text writer makes the files.
    """
    p = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    p = p.withColumn("size", F.octet_length("html").cast("long")).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    # Only ids and digests meet to find the revisits, so a payload with very many copies moves none of them.
    ids = cut_lineage(p.where(F.col("size") >= LEAST_REVISIT_BYTES).select("page_id", "digest"))
    firsts = ids.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n")
    firsts = cut_lineage(firsts)
    if firsts.count() <= MAX_BROADCAST_DIGESTS:
        p = p.join(F.broadcast(firsts), "digest", "left")
    else:
        revisits = ids.join(firsts, "digest").where("page_id < response").distinct()
        p = p.join(revisits, ["page_id", "digest"], "left")
    revisit = F.coalesce((F.col("size") >= LEAST_REVISIT_BYTES) & (F.col("page_id") < F.col("response")), F.lit(False))
    line = "\r\n"
    length = F.when(revisit, len(HTTP_HEAD)).otherwise(len(HTTP_HEAD) + F.col("size"))
    head = F.concat(
        F.lit(f"WARC/1.1{line}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{line}WARC-Record-ID: "), _record_id(F.col("page_id")),
        F.lit(f"{line}WARC-Date: {date}{line}WARC-Target-URI: "), _one_line(F.col("url")),
        F.lit(f"{line}WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(
            revisit,
            F.concat(
                F.lit(f"{line}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{line}WARC-Refers-To: "),
                _record_id(F.col("response")), F.lit(f"{line}Payload-Length: "), F.col("size").cast("string"),
            ),
        ).otherwise(""),
        F.lit(f"{line}Content-Type: application/http; msgtype=response{line}Content-Length: "), length.cast("string"),
        F.lit(f"{line}{line}{HTTP_HEAD}"),
    )
    # The writer ends each value with a line feed, the last byte of a record.
    record = F.concat(head, F.when(revisit, "").otherwise(F.col("html")), F.lit(f"{line}\r"))
    p.select(record.alias("value")).write.option("lineSep", "\n").option("compression", "gzip").text(folder)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a full path as Spark writes it, and the path within."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))


class _Lines(io.RawIOBase):
    """The lines of a text column as one stream of bytes."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        self.lines = (part for b in batches for x in b.column(0) for part in (x.as_buffer(), b"\n"))
        self.rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, into: memoryview) -> int:
        while not len(self.rest):
            line = next(self.lines, None)
            if line is None:
                return 0
            self.rest = memoryview(line).cast("B")
        n = min(len(into), len(self.rest))
        into[:n], self.rest = self.rest[:n], self.rest[n:]
        return n


def _chunks(archive: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """Rows of ``CHUNK`` from an archive. A record that the archive breaks off has no last chunk."""
    fresh = True  # at the start of a line
    while line := archive.readline(LINE_BYTES):
        begins, fresh = fresh and line.startswith(b"WARC/"), line.endswith(b"\n")
        if not begins:
            continue
        head: dict[str, str] = {}
        while (line := archive.readline()).strip():
            name, _, rest = line.decode("utf-8", "replace").partition(":")
            head[name.strip().lower()] = rest.strip()
        left = int(head.get("content-length", 0))
        in_http, begins = "application/http" in head.get("content-type", ""), True
        while in_http and left and (line := archive.readline(min(left, LINE_BYTES))):
            left -= len(line)
            in_http, begins = not begins or line.strip() != b"", line.endswith(b"\n")
        revisit = head["warc-type"] == "revisit"
        number, total, digest, more = 0, 0, hashlib.sha1(), True
        while more:
            wanted = min(left, chunk_bytes)
            body = archive.read(wanted)
            left, total = left - len(body), total + len(body)
            digest.update(body)
            more = left > 0 and len(body) == wanted
            yield (
                head.get("warc-record-id"), head["warc-type"], head.get("warc-target-uri"), head.get("warc-refers-to"), number, body,
                int(head.get("payload-length", 0)) if revisit else total,
                head.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else digest.hexdigest(), left == 0,
            )
            number += 1


def read_chunks(spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The payloads of WARC files under ``folder`` as rows of ``record_id`` and ``chunk_no``.

    ``payload_bytes`` and ``sha1`` are those of the payload up to the end of the
    chunk, so the ``last`` chunk of a record has those of all of it. A record
    without payload has one empty chunk; a revisit record's has the length and
    digest that the record states. Each file is read by one task from its start
    to its end, decompressed as it goes. From a store that only Spark can open
    the files come line by line, and there a line has to fit in memory.
    """
    names = [c.split()[0] for c in CHUNK.split(", ")]
    kinds = [pa.string()] * 4 + [pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]

    def batched(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        table = lambda: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names=names)
        for row in rows:
            held.append(row)
            size += len(row[5]) + 200
            if size > 8 * chunk_bytes:
                yield table()
                held, size = [], 0
        if held:
            yield table()

    def from_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for path in batch.column(0).to_pylist():
                    store, name = _store(path)
                    with io.BufferedReader(store.open_input_stream(name), LINE_BYTES) as archive:
                        yield from _chunks(archive, chunk_bytes)

        return batched(rows())

    def from_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batched(_chunks(io.BufferedReader(_Lines(batches), LINE_BYTES), chunk_bytes))

    files = spark.read.format("binaryFile").load(folder).select("path")
    first = files.first()
    try:
        if first:
            _store(first.path)
    except (OSError, ValueError):
        lines = spark.read.option("lineSep", "\n").schema("value string").text(folder)
        return lines.select(F.col("value").cast("binary")).mapInArrow(from_lines, CHUNK)
    return files.mapInArrow(from_files, CHUNK)


def page_records(chunks: DataFrame) -> DataFrame:
    """One row for each record: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``."""
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1)
    number = lambda c: F.when(page(c) != "", page(c)).cast("long")
    return chunks.where("last").select(
        number("record_id").alias("page_id"), "payload_bytes", F.col("sha1").alias("payload_digest"), "record_type",
        number("refers_to").alias("refers_to"),
    )
