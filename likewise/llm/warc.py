"""WARC archives: write crawled pages, normalise whole-file gzip streams, read records by offset.

Some crawlers compress an archive as one gzip stream, which can only be read
from its start.  The normaliser inflates such a stream once, writes every
record as a gzip member of its own and lists the members' offsets in a sidecar
index, so that any record can be read alone.

Archives live in a folder that all executors share.  Tasks open them with
Arrow's file systems (local or mounted folders, S3, GCS, HDFS).  A task that is
run again writes files under new names, and only the names that a finished
task returned are read, so lost executors leave no half-written archive in use.
"""

from __future__ import annotations

import gzip
import json
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

ARCHIVE_BYTES = 1 << 30
CHUNK = 1 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FILES = "path string, records bigint"
_RECORDS_ARROW = pa.schema([
    ("record_id", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary()),
    ("archive", pa.string()), ("offset", pa.int64())])
RECORDS = ("record_id string, payload_bytes bigint, payload_digest string, record_type string, "
           "refers_to string, payload binary, archive string, offset bigint")


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri) if ":" in uri else f"file://{uri}")


def _header(fields: dict[str, str | None]) -> bytes:
    lines = [f"{k}: {re.sub(r'[\x00-\x1f\x7f]+', ' ', v)}\r\n" for k, v in fields.items() if v is not None]
    return "".join(lines).encode()


def record(record_id: str | None, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One response, or a revisit without payload when ``refers_to`` names the response it repeats."""
    http = b"HTTP/1.1 200 OK\r\n" + _header({
        "Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))}) + b"\r\n"
    body = http if refers_to is not None else http + payload
    return b"WARC/1.1\r\n" + _header({
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{record_id if record_id is not None else ''}>",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else _REVISIT_PROFILE,
        "WARC-Target-URI": uri, "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{b32encode(sha1(payload).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body))}) + b"\r\n" + body + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def inflated_records(stream) -> Iterator[bytes]:
    """The records of a gzip stream of any number of members, holding one record at a time."""
    inflate, held, need = zlib.decompressobj(31), bytearray(), 0
    while chunk := stream.read(CHUNK):
        while chunk:
            held += inflate.decompress(chunk)
            chunk = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(31)
        at = 0
        while True:
            if not need:
                end = held.find(b"\r\n\r\n", at)
                if end < 0:
                    break
                need = end - at + 4 + int(_fields(bytes(held[at:end]))["Content-Length"]) + 4
            if len(held) - at < need:
                break
            yield bytes(held[at:at + need])
            at, need = at + need, 0
        del held[:at]
    if held:
        raise ValueError("the archive ends within a record")


def mark_revisits(pages: DataFrame, id_column: str, payload: Column, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the largest id with the same payload, where that is another page."""
    keyed = pages.withColumn("_digest", F.sha1(payload.cast("binary"))).withColumn(
        "_size", F.octet_length(payload))
    repeated = cut_lineage(keyed.where(F.col("_size") >= least_bytes).groupBy("_digest").agg(
        F.max(id_column).alias("_holder"), F.count("*").alias("_n")).where("_n > 1").drop("_n"))
    refers = F.when((F.col("_size") >= least_bytes) & (F.col("_holder") != F.coalesce(F.col(id_column), F.lit(-1))),
                    F.col("_holder"))
    return keyed.join(repeated, "_digest", "left").withColumn("refers_to", refers).drop(
        "_digest", "_size", "_holder")


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", uri_column: str = "url",
                   payload_column: str = "html", least_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page as a record of archives compressed as one stream each; return their paths.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest id is a response and the others revisit it; repeats of
    that page's own row are responses too.  A null payload is empty; a null
    url or id leaves its header field out or empty.  An archive is closed once
    it holds about ``ARCHIVE_BYTES`` of records.
    """
    payload = F.coalesce(F.col(payload_column).cast("string"), F.lit(""))
    rows = mark_revisits(pages.select(F.col(id_column).alias("id"), F.col(uri_column).alias("uri"),
                                      payload.alias("payload")), "id", F.col("payload"), least_bytes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _located(folder)
        out, path, count, size = None, "", 0, 0
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("id", "uri", "payload", "refers_to")]
            for page_id, uri, text, refers in zip(*columns):
                if out is None:
                    path, count, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = gzip.GzipFile(fileobj=(raw := system.open_output_stream(f"{base}/{path}", compression=None)), mode="wb",
                                        compresslevel=3, mtime=0)
                data = record(None if page_id is None else str(page_id), uri, text.encode(),
                              None if refers is None else str(refers), date)
                out.write(data)
                count, size = count + 1, size + len(data)
                if size >= ARCHIVE_BYTES:
                    out.close(), raw.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"], "records": [count]})
        if out is not None:
            out.close(), raw.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"], "records": [count]})

    _make_folder(pages, folder)
    return _spread(cut_lineage(rows.mapInArrow(write, _FILES)))


def _make_folder(df: DataFrame, folder: str) -> None:
    path = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def _spread(files: DataFrame) -> DataFrame:
    """One task per archive."""
    return files.repartition(max(1, files.count()))


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive with one gzip member per record, and a sidecar ``.idx`` of their offsets.

    The index has one JSON object per line: record id, type, offset and
    length of the member.  Returns the new archives' paths.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _located(folder)
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            name, offset, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
            source, source_path = _located(path)
            with source.open_input_stream(source_path, compression=None) as stream, \
                    system.open_output_stream(f"{base}/{name}", compression=None) as out, \
                    system.open_output_stream(f"{base}/{name}.idx", compression=None) as index:
                for data in inflated_records(stream):
                    member = gzip.compress(data, 3, mtime=0)
                    fields = _fields(data[:data.find(b"\r\n\r\n")])
                    line = {"id": fields.get("WARC-Record-ID"), "type": fields.get("WARC-Type"),
                            "offset": offset, "length": len(member)}
                    out.write(member)
                    index.write(json.dumps(line).encode() + b"\n")
                    offset, count = offset + len(member), count + 1
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

    _make_folder(archives, folder)
    return _spread(cut_lineage(archives.mapInArrow(rewrite, _FILES)))


def _page(urn: str | None) -> str | None:
    return urn[len("<urn:page:"):-1] or None if urn else None


def read_records(archives: DataFrame) -> DataFrame:
    """All records of normalised archives, each read through its index entry and checked against its digest.

    A revisit has the size and digest of the payload it refers to, and no payload.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            system, place = _located(path)
            rows, size = [], 0
            with system.open_input_stream(place, compression=None, buffer_size=CHUNK) as stream, \
                    system.open_input_stream(f"{place}.idx", compression=None) as index:
                for line in _lines(index):
                    entry = json.loads(line)
                    data = gzip.decompress(stream.read(entry["length"]))
                    head, _, rest = data.partition(b"\r\n\r\n")
                    fields = _fields(head)
                    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    response = fields["WARC-Type"] == "response"
                    if response and b32encode(sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"payload of {entry['id']} in {path} does not match its digest")
                    rows.append((_page(entry["id"]), int(_fields(http)["Content-Length"]), digest,
                                 fields["WARC-Type"], _page(fields.get("WARC-Refers-To")),
                                 payload if response else None, path, entry["offset"]))
                    size += len(payload)
                    if size >= 16 * CHUNK:
                        yield _batch(rows)
                        rows, size = [], 0
            if rows:
                yield _batch(rows)

    return archives.mapInArrow(read, RECORDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), _RECORDS_ARROW)]
    return pa.RecordBatch.from_arrays(columns, schema=_RECORDS_ARROW)


def _lines(stream) -> Iterator[bytes]:
    held = b""
    while chunk := stream.read(CHUNK):
        *whole, held = (held + chunk).split(b"\n")
        yield from whole
    if held:
        yield held
