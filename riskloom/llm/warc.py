"""Write and read web archives (WARC 1.1, one gzip member per record).

Reading is split by byte range. A task looks for the first gzip member that begins in its range:
it searches for the magic bytes and takes a candidate only if it decodes to a WARC header.
From there it reads record by record, and the last record that begins in the range is its own to the end.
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
import pyarrow.fs as fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import stage

MAGIC = b"\x1f\x8b\x08"
#: Bytes of an archive that one task reads.
SPLIT_BYTES = 32 << 20
#: Bytes fetched at a time.
READ_BYTES = 1 << 20
#: Compressed bytes of an archive file after which a task begins another.
FILE_BYTES = 1 << 30

RECORDS = ("record_id string, record_type string, refers_to string, uri string, payload_digest string, "
           "payload_bytes bigint, payload binary")
_SCHEMA = pa.schema([(c.split()[0], {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[c.split()[1]])
                     for c in RECORDS.split(", ")])


def _record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record; a revisit has the headers of its payload but not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to else http + payload
    head = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<urn:record:{quote(record_id)}>", "WARC-Date": date,
            "WARC-Target-URI": quote(uri or "", safe="%/:=&?~#+!$,;'@()*[]"), "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    if refers_to:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 "WARC-Refers-To": f"<urn:record:{quote(refers_to)}>"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + body + b"\r\n\r\n"


def revisits(pages: DataFrame) -> DataFrame:
    """Pages (record_id, payload) whose payload equals that of a page with a smaller record_id, and the smallest such.

    Only digests are grouped, and copies of a payload are counted before they meet.
    """
    digests = stage(pages.select("record_id", F.sha1("payload").alias("digest")), "payload-digests")
    first = digests.groupBy("digest").agg(F.min("record_id").alias("refers_to"), F.max("record_id").alias("last")).where("refers_to < last")
    return stage(digests.join(first, "digest").where("record_id > refers_to").select("record_id", "refers_to").distinct(), "revisits")


def write_archives(pages: DataFrame, folder: str, date: str) -> None:
    """Write pages (record_id, uri, payload) as WARC files into a new folder under ``folder``'s name.

    Of equal payloads the page with the smallest record_id is the response, and the others revisit it. Null
    payloads count as empty, null uris are left empty; repeated rows make repeated records; an empty table
    makes no file. A task writes each file under a name of its own attempt and then moves it to its place, so a
    repeated task replaces its files. ``folder`` must be on storage that all executors share.
    """
    pages = pages.select("record_id", "uri", F.coalesce("payload", F.lit(b"")).alias("payload"))
    rows = pages.join(revisits(pages), "record_id", "left").select(
        F.col("record_id").cast("string").alias("record_id"), "uri", "payload", F.col("refers_to").cast("string").alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        task, attempt, number = TaskContext.get().partitionId(), uuid.uuid4().hex, 0
        out, written = None, 0

        def close() -> pa.RecordBatch:
            out.close()
            store.move(f"{root}/.{attempt}", f"{root}/{task:06d}-{number:04d}.warc.gz")
            return pa.RecordBatch.from_pydict({"bytes": [written]})

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("record_id", "uri", "payload", "refers_to"))):
                out = out or store.open_output_stream(f"{root}/.{attempt}", compression=None)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                written += out.write(packer.compress(_record(*row, date)) + packer.flush()) or 0
                if out.tell() >= FILE_BYTES:
                    yield close()
                    out, number = None, number + 1
        if out:
            yield close()

    rows.mapInArrow(run, "bytes bigint").count()


class _Window:
    """Bytes of a file from some place on, fetched as they are needed."""

    def __init__(self, file: pa.NativeFile, at: int):
        self.file, self.at, self.data = file, at, b""
        file.seek(at)

    def more(self) -> bool:
        data = self.file.read(READ_BYTES)
        self.data += data
        return bool(data)

    def skip(self, n: int) -> None:
        self.data, self.at = self.data[n:], self.at + n


def _starts_record(window: _Window, at: int) -> bool:
    """Whether a gzip member with a WARC header begins there."""
    while len(window.data) < at + 1024 and window.more():
        pass
    try:
        return zlib.decompressobj(31).decompress(window.data[at: at + 1024], 64).startswith(b"WARC/1.")
    except zlib.error:
        return False


def _members(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Contents of all records that begin in [start, end)."""
    window = _Window(file, start)
    while True:
        at = window.data.find(MAGIC)
        if at < 0:
            window.skip(max(0, len(window.data) - len(MAGIC) + 1))
            if window.at >= end or not window.more():
                return
        elif window.at + at >= end:
            return
        elif _starts_record(window, at):
            window.skip(at)
            break
        else:
            window.skip(at + 1)
    while window.at < end:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not window.data and not window.more():
                if parts:
                    raise ValueError(f"a record is cut off at byte {window.at}")
                return
            parts.append(member.decompress(window.data))
            window.skip(len(window.data) - len(member.unused_data))
        yield b"".join(parts)


def _fields(record: bytes) -> tuple:
    head, _, body = record.partition(b"\r\n\r\n")
    named = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[: int(named["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"(?im)^content-length: *(\d+)", http)[1])
    digest = named["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = named["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"the payload of {named['WARC-Record-ID']} differs from its digest")
    name = lambda key: re.sub("^<urn:record:|>$", "", named[key]) if key in named else None
    return (name("WARC-Record-ID"), named["WARC-Type"], name("WARC-Refers-To"), named["WARC-Target-URI"], digest, size,
            None if revisit else payload)


def read_archives(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the ``.warc.gz`` files in a folder; a damaged record or payload is an error.

    Files are read in ranges of ``split_bytes``. A folder without archives gives no rows.
    A payload that is itself an archive could be taken for a record if it lies uncompressed at the begin of a range.
    """
    store, root = fs.FileSystem.from_uri(folder)
    found = store.get_file_info(fs.FileSelector(root, allow_not_found=True))
    splits = [(f.path, a, min(a + split_bytes, f.size)) for f in found if f.path.endswith(".warc.gz") for a in range(0, f.size, split_bytes)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start, end in zip(*(batch.column(c).to_pylist() for c in ("path", "start", "end"))):
                rows, size = [], 0
                with own.open_input_file(path) as file:
                    for record in _members(file, start, end):
                        rows.append(_fields(record))
                        size += len(record)
                        if size > 4 * READ_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _SCHEMA.types)], schema=_SCHEMA)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _SCHEMA.types)], schema=_SCHEMA)

    listed = spark.createDataFrame(splits, "path string, start bigint, end bigint").repartition(max(1, len(splits)), "path", "start")
    return listed.mapInArrow(run, RECORDS)
