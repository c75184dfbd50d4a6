"""WARC archives of web pages, written and read by way of an index.

Writers append one gzip member per record and report its file, offset, length,
URL and payload digest. Readers select from that index, merge neighbouring
byte ranges of a file into few large reads, and parse the records in them.
Payloads that repeat are stored once; the others are revisit records.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.common import new_folder, saved
from churnlab.session import ship_package
from churnlab.sources.tables import read_table

# Payloads below this many bytes are always stored, as a reference would save nothing.
SMALLEST_SHARED = 100
# Archive bytes that one task reads, about.
TASK_BYTES = 64 * 1024 * 1024
# Ranges of one file that lie no further apart are read together, up to the second limit.
MERGE_GAP, LARGEST_READ = 64 * 1024, 8 * 1024 * 1024

INDEX_SCHEMA = "page_id long, url string, payload_digest string, file string, offset long, length long"
RECORD_SCHEMA = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                 "refers_to long, payload binary")

ARCHIVED_PAGES_SQL = """
WITH p AS (SELECT page_id, coalesce(html, '') AS body FROM pages),
     s AS (SELECT page_id, octet_length(encode(body)) AS payload_bytes, sha256(body) AS payload_digest FROM p),
     f AS (SELECT *, CASE WHEN payload_bytes >= 100 THEN min(page_id) OVER (PARTITION BY payload_digest) ELSE page_id END AS first_id FROM s)
SELECT page_id, payload_bytes, payload_digest, CASE WHEN page_id = first_id THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN page_id = first_id THEN NULL ELSE first_id END AS refers_to
FROM f
"""


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member. A revisit keeps the HTTP headers but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> dict:
    """Fields of one record; a stored payload that doesn't match its digest fails."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.decode().rpartition("Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload_bytes": size,
            "payload_digest": digest, "record_type": kind, "refers_to": page("WARC-Refers-To"),
            "payload": payload if kind == "response" else None}


def arrow_uri(folder: str) -> str:
    """``folder`` with the scheme that Arrow knows where Spark's name for the same storage differs."""
    scheme, mark, rest = folder.partition("://")
    return f"s3://{rest}" if mark and scheme in ("s3a", "s3n") else folder


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` below ``folder`` and return their index.

    Reads ``page_id``, ``url`` and ``html``; a null html is an empty payload, a null URL
    leaves its header out. Of equal payloads of at least ``SMALLEST_SHARED`` bytes the
    row with the smallest id holds the payload and the others refer to it. Each
    task writes a file of its own name, so a repeated task leaves at most a file
    that no index row names. An empty table gives an empty index.
    """
    ship_package(pages.sparkSession)
    bodies = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha2("html", 256))
    shared = saved(bodies.filter(F.octet_length("html") >= SMALLEST_SHARED).groupBy("digest")
                   .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1").drop("n"), "warc-shared")
    rows = bodies.join(shared, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("page_id") != F.col("first_id"), F.col("first_id")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(arrow_uri(folder))
        name = f"{uuid.uuid4().hex}.warc.gz"
        out, at = None, 0
        for batch in batches:
            if out is None:
                store.create_dir(root)
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            places = []
            for page_id, url, html, digest, refers_to in zip(*(c for c in batch.columns)):
                record = format_record(page_id.as_py(), url.as_py(), html.as_py().encode(), digest.as_py(), refers_to.as_py(), date)
                out.write(record)
                places.append((at, len(record)))
                at += len(record)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(3), pa.array([name] * len(places), pa.string()),
                 pa.array([p[0] for p in places], pa.int64()), pa.array([p[1] for p in places], pa.int64())],
                names=["page_id", "url", "payload_digest", "file", "offset", "length"])
        if out is not None:
            out.close()

    return saved(rows.mapInArrow(write, INDEX_SCHEMA), "warc-index")


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Join sorted (offset, length) ranges into reads: start, end and number of ranges."""
    reads: list[tuple[int, int, int]] = []
    for offset, length in ranges:
        end = offset + length
        if reads and offset - reads[-1][1] <= MERGE_GAP and end - reads[-1][0] <= LARGEST_READ:
            start, last, n = reads[-1]
            reads[-1] = (start, max(last, end), n + 1)
        else:
            reads.append((offset, end, 1))
    return reads


def read_archives(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Records that the rows of ``index`` name, parsed from the archives below ``folder``.

    Filter the index to read a selection. Returns ``RECORD_SCHEMA``; ``payload`` is
    null for revisits, and for all rows without ``payloads``.
    """
    ship_package(index.sparkSession)
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(arrow_uri(folder))
        for batch in batches:
            places: dict[str, list[tuple[int, int]]] = {}
            for file, offset, length in zip(*(batch.column(n).to_pylist() for n in ("file", "offset", "length"))):
                places.setdefault(file, []).append((offset, length))
            for file, ranges in places.items():
                ranges.sort()
                with store.open_input_file(f"{root}/{file}") as source:
                    done = 0
                    for start, end, n in merge_ranges(ranges):
                        data = source.read_at(end - start, start)
                        found = [parse_record(data[o - start: o - start + size]) for o, size in ranges[done: done + n]]
                        done += n
                        if not payloads:
                            found = [r | {"payload": None} for r in found]
                        yield pa.RecordBatch.from_pylist(found, schema=schema)

    # The index is small beside the archives, so the number of tasks follows the bytes it points to.
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1
    ordered = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read every record back and describe it."""
    folder = new_folder(spark, "warc")
    index = write_archives(read_table(spark, base_dir, "pages"), folder)
    return read_archives(index, folder, payloads=False).drop("payload", "url")
