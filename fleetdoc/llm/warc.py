"""Web archives in seekable Zstandard bundles.

A bundle is a file of WARC records. Records are grouped into frames, each
compressed by itself, and a seek table at the end (the Zstandard seekable
format, in a frame that plain decoders skip) gives every frame's size. The
index returned by ``write_archives`` maps each page to its bundle, frame, and
offset and length inside the frame, so one record costs one frame to read.

Of pages with equal payloads one is stored as ``response``; the others are
``revisit`` records that refer to it and repeat only its headers.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import time
import uuid

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetdoc.llm.storage import stored
from fleetdoc.session import scratch_path

FRAME_BYTES = 1 << 20
# Payloads of at least this many bytes are stored once.
REVISIT_BYTES = 0

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Record ids are UUIDs whose lower half is the page's id.
_RECORD_SPACE = 0x7061676573008000 << 64


class BundleWriter:
    """Append records to one bundle and close it with its seek table."""

    def __init__(self, path: str, frame_bytes: int = FRAME_BYTES):
        system, name = fs.FileSystem.from_uri(path)
        system.create_dir(name.rsplit("/", 1)[0], recursive=True)
        self._file = system.open_output_stream(name, compression=None)
        self._limit, self._frames = frame_bytes, []
        self._open, self._size = [], 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Store a record; return its frame and its offset there."""
        if self._size >= self._limit:
            self._flush()
        at = len(self._frames), self._size
        self._open.append(record)
        self._size += len(record)
        return at

    def _flush(self) -> None:
        packed = zstandard.compress(b"".join(self._open))
        self._file.write(packed)
        self._frames.append((len(packed), self._size))
        self._open, self._size = [], 0

    def close(self) -> None:
        if self._open:
            self._flush()
        table = b"".join(struct.pack("<II", *x) for x in self._frames)
        footer = struct.pack("<IBI", len(self._frames), 0, _SEEKABLE)
        self._file.write(struct.pack("<II", _SKIPPABLE, len(table) + len(footer)) + table + footer)
        self._file.close()


class BundleReader:
    """Read single frames of a bundle by its seek table."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self._file = system.open_input_file(name)
        size = self._file.size()
        count, _, magic = struct.unpack("<IBI", self._file.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = self._file.read_at(8 * count, size - 9 - 8 * count)
        self._starts, self._sizes = [0], []
        for packed, plain in struct.iter_unpack("<II", table):
            self._starts.append(self._starts[-1] + packed)
            self._sizes.append(plain)

    def frame(self, number: int) -> bytes:
        start, end = self._starts[number:number + 2]
        return zstandard.decompress(self._file.read_at(end - start, start),
                                    max_output_size=self._sizes[number])


def _record_id(page: int | None) -> str:
    if page is None:
        return f"<urn:uuid:{uuid.uuid4()}>"
    return f"<urn:uuid:{uuid.UUID(int=_RECORD_SPACE | page & (1 << 64) - 1)}>"


def _page(record_id: str) -> int:
    low = uuid.UUID(record_id[len("<urn:uuid:"):-1]).int & (1 << 64) - 1
    return low - (1 << 64) if low >> 63 else low


def make_record(page: int | None, url: str | None, payload: bytes, digest: str, original: int | None,
                date: str) -> bytes:
    """One WARC record: a response, or a revisit of page ``original``'s."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    head = [("WARC-Type", "response" if original is None else "revisit"), ("WARC-Record-ID", _record_id(page)),
            ("WARC-Date", date), ("WARC-Target-URI", "".join((url or "about:blank").split())),
            ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http;msgtype=response")]
    if original is not None:
        head += [("WARC-Refers-To", _record_id(original)), ("WARC-Profile", _PROFILE)]
        payload = b""
    head.append(("Content-Length", str(len(http) + len(payload))))
    lines = "".join(f"{name}: {value}\r\n" for name, value in head)
    return b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", http, payload, b"\r\n\r\n"])


def _headers(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), rest


def parse_record(record: bytes) -> dict:
    """Type, full payload size, digest, payload and referred page of a record."""
    head, rest = _headers(record)
    http, payload = _headers(rest[:int(head["Content-Length"])])
    if head["WARC-Type"] == "revisit":
        digest, original = head["WARC-Payload-Digest"].removeprefix("sha1:"), _page(head["WARC-Refers-To"])
    else:
        digest, original = base64.b32encode(hashlib.sha1(payload).digest()).decode(), None
    return {"payload_bytes": int(http["Content-Length"]), "payload_digest": digest,
            "record_type": head["WARC-Type"], "refers_to": original, "payload": payload}


_INDEX = "page_id bigint, bundle string, frame int, offset bigint, length bigint"


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url",
                   html: str = "html", revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write one record per page into bundles under ``folder``; return their index.

    The payload is the html in UTF-8; a null is an empty one. Among equal
    payloads of at least ``revisit_bytes`` the largest page id is the response.
    Repeated rows of that page are responses too, as are pages without an id
    whose payload no other page has. A repeated task writes another bundle; the
    index names only those of tasks that succeeded.
    """
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(F.col(html), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("html")))
    originals = rows.where(F.octet_length("html") >= revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(originals, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("original")),
                                                   F.col("original")).alias("original"))

    def write(batches):
        writer, path = None, f"{folder}/{uuid.uuid4().hex}.warc.zst"
        date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
        for batch in batches:
            places = []
            for row in range(batch.num_rows):
                page, address, text, digest, original = (column[row].as_py() for column in batch.columns)
                writer = writer or BundleWriter(path)
                record = make_record(page, address, text.encode(), base64.b32encode(digest).decode(),
                                     original, date)
                places.append((*writer.add(record), len(record)))
            if places:
                frame, offset, length = zip(*places, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([path] * len(places)), pa.array(frame, pa.int32()),
                     pa.array(offset, pa.int64()), pa.array(length, pa.int64())],
                    ["page_id", "bundle", "frame", "offset", "length"])
        if writer:
            writer.close()

    return stored(rows.mapInArrow(write, _INDEX), "warc-index")


def read_archives(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, each frame read once."""

    def read(table: pa.Table) -> pa.Table:
        table = table.sort_by([("frame", "ascending"), ("offset", "ascending")])
        reader, number, frame, out = BundleReader(table["bundle"][0].as_py()), None, b"", []
        for row in table.select(["page_id", "frame", "offset", "length"]).to_pylist():
            if row["frame"] != number:
                number, frame = row["frame"], reader.frame(row["frame"])
            record = parse_record(frame[row["offset"]:row["offset"] + row["length"]])
            out.append({"page_id": row["page_id"], **record})
        return pa.Table.from_pylist(out, schema=pa.schema([
            ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
            ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]))

    # A task takes a run of frames of one bundle.
    return index.groupBy("bundle", F.expr("frame div 64")).applyInArrow(
        read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
              "refers_to bigint, payload binary")


def archive_folder(pages: DataFrame) -> str:
    """A new folder for bundles in the shared scratch space."""
    path = scratch_path(pages.sparkSession, "warc")
    return path if ":" in path else f"file://{path}"
