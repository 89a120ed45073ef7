"""WARC archives: a writer that stores equal payloads once, and a reader that survives damage.

Archives hold one gzip member per record. The reader takes plain archives as well. Where a
record fails a check (its compression, its version line, its length or its payload digest),
the reader searches for the next member or version line that starts a valid record, goes on
from there, and reports the bytes between as a gap. Since it can start anywhere, large files
are read in ranges by many tasks.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm import words
from custlens.llm.exact_dedup import mark_copies
from custlens.session import work_path, write_and_read
from custlens.sources.tables import read_table

FILE_BYTES = 64 << 20
RANGE_BYTES = 16 << 20
_CHUNK = 1 << 20
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """A response record, or a revisit record without the payload, as one gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = lambda i: f"<{_ID}{'' if i is None else i}>"
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(page_id), "WARC-Date": date}
    if url is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if revisit:
        head |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": name(refers_to)}
    head |= {"WARC-Payload-Digest": "sha1:" + payload_digest(payload), "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


@dataclass(frozen=True)
class Record:
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def parse_record(data: bytes) -> tuple[Record, int] | None:
    """The record at the start of the data and its length, or None if it fails a check or isn't complete."""
    end = data.find(b"\r\n\r\n")
    if end < 0 or not data.startswith(b"WARC/1."):
        return None
    headers = _fields(data[:end])
    size = headers.get("content-length", "")
    stop = end + 4 + int(size) if size.isdigit() else -1
    if stop < 0 or data[stop : stop + 4] != b"\r\n\r\n":
        return None
    head, _, payload = data[end + 4 : stop].partition(b"\r\n\r\n")
    digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "response" and digest.startswith("sha1:") and digest[5:] != payload_digest(payload):
        return None
    return Record(headers, _fields(head), payload), stop + 4


def _record_at(read: Callable[[int, int], bytes], at: int) -> tuple[Record, int] | None:
    """The valid record that starts at this offset, and the offset after it."""
    chunk = read(at, _CHUNK)
    if chunk.startswith(b"WARC/1."):
        data = chunk
        while (found := parse_record(data)) is None and len(chunk) == _CHUNK and _may_grow(data):
            chunk = read(at + len(data), _CHUNK)
            data += chunk
        return found and (found[0], at + found[1])
    if not chunk.startswith(b"\x1f\x8b\x08"):
        return None
    unpacker, parts, after = zlib.decompressobj(31), [], at
    try:
        while chunk and not unpacker.eof:
            parts.append(unpacker.decompress(chunk))
            after += len(chunk)
            if not unpacker.eof:
                chunk = read(after, _CHUNK)
    except zlib.error:
        return None
    found = parse_record(b"".join(parts)) if unpacker.eof else None
    return found and (found[0], after - len(unpacker.unused_data))


def _may_grow(data: bytes) -> bool:
    """Whether a plain record is only incomplete as yet."""
    end = data.find(b"\r\n\r\n")
    size = _fields(data[:end]).get("content-length", "") if end >= 0 else ""
    return end < 0 and len(data) <= _CHUNK or size.isdigit() and len(data) < end + 8 + int(size)


def salvage(read: Callable[[int, int], bytes], size: int, start: int = 0, stop: int | None = None) -> Iterator[tuple[int, int, Record | None]]:
    """(offset, length, record) of each record that starts in the range; the record is None for a gap.

    read(offset, n) returns up to n bytes. A gap belongs to the range of the record before it, so
    a later range passes over the bytes before its first record.
    """
    stop = size if stop is None else stop
    at, gap = start, None
    silent = start > 0
    while at < size and (at < stop or not silent):
        found = _record_at(read, at)
        if found is None:
            gap = at if gap is None and not silent else gap
            at = _next_start(read, at + 1, size)
            continue
        if gap is not None:
            yield gap, at - gap, None
            gap = None
        if at >= stop:
            return
        yield at, found[1] - at, found[0]
        silent, at = False, found[1]
    if gap is not None:
        yield gap, size - gap, None


def _next_start(read: Callable[[int, int], bytes], at: int, size: int) -> int:
    """The next offset that looks like the start of a member or a version line."""
    while at < size:
        chunk = read(at, _CHUNK)
        if found := _START.search(chunk):
            return at + found.start()
        at += max(len(chunk) - 6, 1) if len(chunk) > 6 else size
    return size


def write_archives(df: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write pages (page_id, url, html) as archives in `folder`; returns (path, bytes) of the files to read.

    Of equal payloads of at least `least_bytes` bytes, that with the largest page_id is stored
    and the others refer to it. A null html is an empty payload. A task that runs again writes
    new files; only those of the run that counted are returned.
    """
    html = F.coalesce("html", F.lit(""))
    keys = F.when(F.octet_length(html) >= least_bytes, F.sha1(html)).otherwise(F.concat(F.lit("own "), F.monotonically_increasing_id()))
    marked = mark_copies(df.select("page_id", "url", html.alias("html"), keys.alias("__payload")), "__payload", "page_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, done = None, "", 0
        for batch in words.slices(batches, "html"):
            for row in batch.to_pylist():
                if out is None:
                    name, done = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                data = record_bytes(row["page_id"], row["url"], row["html"].encode(), row["keep_id"], not row["kept"], date)
                out.write(data)
                done += len(data)
                if done >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [done]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [done]})

    return write_and_read(marked.drop("__payload", "group_size").mapInArrow(write, "path string, bytes bigint"), "archives")


def read_archives(files: DataFrame) -> DataFrame:
    """Records and gaps of archives. files: (path, bytes).

    kind is response, revisit or another WARC type, or gap for bytes that hold no valid record
    (path, offset and length tell which). payload is null for gaps.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(RANGE_BYTES).cast("bigint")))
    ranges = files.select("path", "bytes", starts.alias("start")).repartition("path", "start")
    schema = "path string, offset bigint, length bigint, kind string, record_id string, url string, refers_to string, digest string, payload_bytes bigint, payload binary"
    names = [x.split()[0] for x in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            store, path = fs.FileSystem.from_uri(row["path"])
            with store.open_input_file(path) as file:
                rows, held = [], 0
                for at, length, record in salvage(lambda o, n: file.read_at(n, o), row["bytes"], row["start"], row["start"] + RANGE_BYTES):
                    rows.append((row["path"], at, length, *_columns(record)))
                    held += len(record.payload) if record else 0
                    if held > words.SLICE_BYTES or len(rows) >= words.SLICE_ROWS:
                        yield _batch(rows, names)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows, names)

    return ranges.mapInArrow(read, schema)


def _columns(record: Record | None) -> tuple:
    if record is None:
        return ("gap", *[None] * 6)
    h, size = record.headers, record.http.get("content-length", "")
    ident = lambda k: h[k].strip("<>") if k in h else None
    revisit = h.get("warc-type") == "revisit"
    return (
        h.get("warc-type"), ident("warc-record-id"), h.get("warc-target-uri"), ident("warc-refers-to"),
        h.get("warc-payload-digest", "").removeprefix("sha1:"), int(size) if revisit and size.isdigit() else len(record.payload), record.payload,
    )


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list what each record holds."""
    folder = work_path(spark, "warc", uuid.uuid4().hex)
    records = read_archives(write_archives(read_table(spark, data_dir, "pages"), folder))
    page = lambda c: F.expr(f"try_cast(substr({c}, {len(_ID) + 1}) AS bigint)")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("kind").alias("record_type"), page("refers_to").alias("refers_to"),
    )
