"""Web archives (WARC) written and read in parallel.

Each task writes one archive of gzip members, one member per record, to the
shared checkpoint folder and reports its path; a repeated task writes a new file,
and only reported files count. A payload that occurs again is stored once: the
other records are revisits that refer to it.

An archive is read by any number of tasks. Each scans a byte range for the first
bytes of a gzip member, takes a candidate for a record only if it decodes to a
WARC header, and owns the records that start inside its range, even if they end
beyond it.

Defined results: a NULL payload counts as an empty one. Rows that repeat an id
and a payload are responses alike. A NULL id or address has no header.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import read_table
from starmart.session import checkpoint_dir, materialize

MAGIC = b"\x1f\x8b\x08"
BLOCK = 1 << 16  # bytes looked at together
READ = 1 << 22  # bytes asked of the file system together
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the largest page_id with the same payload, else NULL.

    Payloads under ``min_bytes`` bytes are never shared.
    """
    keyed = pages.withColumn("digest", F.sha1("payload"))
    shared = (keyed.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("digest", "keeper"))
    return keyed.join(shared, "digest", "left").select(
        *pages.columns, F.when(F.col("keeper") != F.col("page_id"), F.col("keeper")).alias("refers_to"))


def record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One WARC record as a gzip member."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Date: {date}",
             "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(block)}"]
    if page_id is not None:
        lines.append(f"WARC-Record-ID: <urn:page:{page_id}>")
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n") + packer.flush()


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write (page_id, url, payload, refers_to) rows; returns (path, bytes) of each archive."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, out, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                for row in batch.slice(start, 200).to_pylist():
                    if out is None:
                        store, path = _open(uri)
                        store.create_dir(path.rpartition("/")[0], recursive=True)
                        out = store.open_output_stream(path, compression=None)
                    member = record(**row, date=date)
                    out.write(member)
                    size += len(member)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [uri], "bytes": [size]})

    return materialize(pages.select("page_id", "url", "payload", "refers_to")
                       .mapInArrow(run, "path string, bytes bigint"))


class BlockReader:
    """Serves short reads of an open file from one large block."""

    def __init__(self, source):
        self.source, self.start, self.data = source, 0, b""

    def read_at(self, size: int, at: int) -> bytes:
        if not self.start <= at <= at + size <= self.start + len(self.data):
            self.start, self.data = at, self.source.read_at(max(size, READ), at)
        return self.data[at - self.start:at - self.start + size]


def scan_range(source, start: int, end: int) -> Iterator[bytes]:
    """Decoded records of an open archive that start in bytes [start, end)."""
    at, held = start, b""  # held: what was read from position ``at`` on
    while at < end:
        if len(held) < BLOCK:
            held += source.read_at(BLOCK, at + len(held))
        found = held.find(MAGIC)
        if found < 0:
            if len(held) < len(MAGIC):
                return
            at, held = at + len(held) - 2, held[-2:]  # the magic may lie across blocks
            if len(source.read_at(1, at + 2)) == 0:
                return
            continue
        at, held = at + found, held[found:]
        if at >= end:
            return
        member = _member(source, at, held)
        if member is None:
            at, held = at + 1, held[1:]
        else:
            content, length = member
            yield content
            at, held = at + length, held[length:]


def _member(source, at: int, held: bytes) -> tuple[bytes, int] | None:
    """Content and compressed length of the record at ``at``, None if there is none."""
    unpack, parts, seen, fed = zlib.decompressobj(31), [], b"", 0
    data = held
    while not unpack.eof:
        if not data:
            return None
        try:
            # The first few bytes tell a record from bytes that merely look like one.
            part = unpack.decompress(data, 0 if len(seen) >= 5 else 64)
        except zlib.error:
            return None
        rest = unpack.unused_data if unpack.eof else unpack.unconsumed_tail
        fed += len(data) - len(rest)
        parts.append(part)
        seen = seen if len(seen) >= 5 else seen + part
        if not b"WARC/".startswith(seen[:5]):
            return None
        if not unpack.eof:
            data = rest or source.read_at(BLOCK, at + fed)
    return b"".join(parts), fed


def parse(content: bytes) -> dict:
    """Fields of a decoded record."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    number = {k: fields[k][len("<urn:page:"):-1] if k in fields else None
              for k in ("WARC-Record-ID", "WARC-Refers-To")}
    kind = fields["WARC-Type"]
    return {"page_id": number["WARC-Record-ID"], "url": fields.get("WARC-Target-URI"),
            "record_type": kind, "refers_to": number["WARC-Refers-To"], "payload_bytes": size,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload": payload if kind == "response" else None}


def read_archives(archives: DataFrame, range_bytes: int = 4 << 20, max_tasks: int = 50_000
                  ) -> DataFrame:
    """Records of the (path, bytes) archives, scanned in ranges of ``range_bytes``.

    There are as many tasks as ranges, up to ``max_tasks``; beyond it, each reads several.

    A response whose payload does not have its recorded digest fails the read.
    """
    step = F.lit(range_bytes)
    ranges = archives.withColumn("start", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.greatest(F.col("bytes") - 1, F.lit(0)), step.cast("bigint"))))
    schema = ("page_id string, url string, record_type string, refers_to string, "
              "payload_bytes bigint, payload_digest string, payload binary")
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.schema([(n, pa.int64() if n == "payload_bytes" else
                            pa.binary() if n == "payload" else pa.string()) for n in names])
        for batch in batches:
            for row in batch.to_pylist():
                store, path = _open(row["path"])
                found, held = [], 0
                with store.open_input_file(path) as source:
                    for content in scan_range(BlockReader(source), row["start"],
                                              row["start"] + range_bytes):
                        item = parse(content)
                        payload = item["payload"]
                        if payload is not None and item["payload_digest"] != base64.b32encode(
                                hashlib.sha1(payload).digest()).decode():
                            raise ValueError(f"damaged record {item['page_id']} in {row['path']}")
                        found.append(item)
                        held += len(content)
                        if held > READ:
                            yield pa.RecordBatch.from_pylist(found, schema=types)
                            found, held = [], 0
                yield pa.RecordBatch.from_pylist(found, schema=types)

    # By range, not by file: a large archive is read by many tasks. Their number is
    # given, since ranges are tiny rows that adaptive execution would put in one task.
    total = archives.agg(F.sum(F.ceil(F.col("bytes") / step))).first()[0] or 1
    tasks = min(max(total, 1), max_tasks)
    return ranges.repartition(tasks, "path", "start").mapInArrow(run, schema)


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page to web archives and read the records back."""
    pages = read_table(spark, source_dir, "pages").select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    folder = f"{checkpoint_dir(spark).rstrip('/')}/archives/{uuid.uuid4().hex}"
    records = read_archives(write_archives(mark_revisits(pages), folder))
    return records.select(F.col("page_id").cast("bigint"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast("bigint"))
