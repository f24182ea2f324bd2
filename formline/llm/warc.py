"""WARC archives in seekable Zstandard bundles.

A bundle is a series of independent Zstandard frames, each holding whole records, and
a seek table in a skippable frame at its end (the seekable format of the Zstandard
project).  An index maps every record to its bundle, frame and offset inside the
frame, so one record is read by decompressing one frame.

Tasks write bundles under fresh names and report them in the index; a bundle of a
lost or repeated task is in no index and so is never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.operators.ordering import materialize

FRAME_BYTES = 1 << 20
FRAMES_A_TASK = 16
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_INDEX = pa.schema([("bundle", pa.string()), ("frame", pa.int32()), ("offset", pa.int64()),
                    ("record_id", pa.string())])
_RECORD_ID = re.compile(r"<urn:page:(-?\d*):")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file that Spark names by URI."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    return fs.FileSystem.from_uri(path)


class BundleWriter:
    """Writes records into frames of about ``frame_bytes`` and closes with a seek table."""

    def __init__(self, stream, frame_bytes: int = FRAME_BYTES):
        self.stream, self.frame_bytes = stream, frame_bytes
        self.frames: list[tuple[int, int]] = []
        self.pending: list[bytes] = []
        self.size = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; returns its frame number and its offset in that frame."""
        if self.pending and self.size + len(record) > self.frame_bytes:
            self._flush()
        place = len(self.frames), self.size
        self.pending.append(record)
        self.size += len(record)
        return place

    def _flush(self) -> None:
        frame = zstandard.ZstdCompressor(level=3).compress(b"".join(self.pending))
        self.stream.write(frame)
        self.frames.append((len(frame), self.size))
        self.pending, self.size = [], 0

    def close(self) -> None:
        if self.pending:
            self._flush()
        entries = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.stream.write(struct.pack("<II", _SKIPPABLE, len(entries) + len(footer)) + entries + footer)


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, stream):
        self.stream = stream
        end = stream.size()
        stream.seek(end - 9)
        count, _, magic = struct.unpack("<IBI", stream.read(9))
        if magic != _SEEKABLE:
            raise ValueError("the bundle has no seek table")
        stream.seek(end - 9 - 8 * count)
        sizes = struct.iter_unpack("<II", stream.read(8 * count))
        self.places, at = [], 0
        for packed, full in sizes:
            self.places.append((at, packed, full))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, full = self.places[number]
        self.stream.seek(at)
        return zstandard.ZstdDecompressor().decompress(self.stream.read(packed), max_output_size=full)


def format_record(page_id, serial: int, url: str | None, payload: bytes, digest: str, size: int,
                  refers_to, date: str) -> tuple[str, bytes]:
    """The id and the bytes of a response record, or of a revisit if ``refers_to`` is given."""
    name = "" if page_id is None else page_id
    record_id = f"<urn:page:{name}:{digest}:{serial}>"
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", record_id),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url)))
    if revisit:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}:{digest}:0>"), (
            "WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return record_id, head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> dict:
    """The record that starts at ``at``; a response's payload is checked against its digest."""
    end = data.index(b"\r\n\r\n", at)
    fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
    block = data[end + 4:end + 4 + int(fields["Content-Length"])]
    http, payload = block.split(b"\r\n\r\n", 1)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and digest != payload_digest(payload):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    number = lambda name: int(m[1]) if (m := _RECORD_ID.match(fields.get(name, ""))) and m[1] else None
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
            "payload": None if revisit else payload,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To")}


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def choose_responses(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """Records to write: of equal payloads the row with the largest id keeps its payload.

    The others get ``refers_to`` and no payload.  Of repeated rows with that id one keeps
    it.  Rows without an id refer to the row that keeps the payload; where no row of a
    payload has an id, each keeps its own.
    """
    body = F.coalesce(F.col(f"`{html_col}`"), F.lit(""))
    rows = pages.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{url_col}`").alias("url"),
                        body.alias("html"), F.sha1(body.cast("binary")).alias("sha1"),
                        F.octet_length(body).cast("long").alias("size"))
    shared = materialize(rows.groupBy("sha1").agg(F.max("id").alias("keeper"), F.count("*").alias("n"))
                         .where("n > 1 and keeper is not null").select("sha1", "keeper"), "shared-payloads")
    alone = rows.join(shared, "sha1", "left_anti").select(
        "id", F.lit(0).cast("long").alias("serial"), "url", "html", "sha1", "size",
        F.lit(None).cast("long").alias("refers_to"))
    grouped = materialize(
        rows.join(shared, "sha1").withColumn("html", F.when(F.col("id") == F.col("keeper"), F.col("html")))
        .withColumn("serial", F.monotonically_increasing_id() + 1), "shared-rows")
    first = (grouped.where("id = keeper").groupBy(F.col("sha1").alias("of"))
             .agg(F.min("serial").alias("first")))
    keeps = F.col("serial") == F.col("first")
    return alone.unionByName(grouped.join(first, F.col("sha1") == F.col("of")).select(
        "id", F.when(keeps, 0).otherwise(F.col("serial")).alias("serial"), "url",
        F.when(keeps, F.col("html")).alias("html"), "sha1", "size",
        F.when(~keeps, F.col("keeper")).alias("refers_to")))


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a WARC record per row into bundles under ``folder``; returns the index.

    ``folder`` must be a URI or path that all executors share.  Null html is an empty
    payload, a null URL leaves its field out, an empty table writes nothing.  The index
    has ``bundle``, ``frame``, ``offset`` and ``record_id``, and is stored, so the archive
    is written once.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        with system.open_output_stream(f"{root}/{name}", compression=None) as stream:
            bundle = BundleWriter(stream)
            for batch in (part for source in ([first], batches) for part in source):
                rows = []
                for row in batch.to_pylist():
                    digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
                    record_id, record = format_record(
                        row["id"], row["serial"], row["url"], (row["html"] or "").encode(), digest,
                        row["size"], row["refers_to"], date)
                    rows.append((name, *bundle.add(record), record_id))
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _INDEX)]
                                      if rows else [pa.array([], f.type) for f in _INDEX], schema=_INDEX)
            bundle.close()

    records = choose_responses(pages, id_col, url_col, html_col)
    return materialize(records.mapInArrow(write, "bundle string, frame int, offset bigint, record_id string"),
                       "warc-index")


def read_archive(index: DataFrame, folder: str, payloads: bool = False) -> DataFrame:
    """The records that ``index`` names, frame by frame, with ``payload`` if asked for.

    A revisit has no payload of its own; its size and digest are those of the full one.
    """
    schema = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, "
              "record_type string, refers_to bigint" + ", payload binary" * payloads)
    types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                       ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                       *[("payload", pa.binary())] * payloads])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, root = _open(folder)
                with system.open_input_file(f"{root}/{row['bundle']}") as stream:
                    data = BundleReader(stream).frame(row["frame"])
                records = [parse_record(data, at) for at in row["offsets"]]
                yield pa.RecordBatch.from_pylist([{k: r[k] for k in types.names} for r in records], types)

    frames = index.groupBy("bundle", "frame").agg(F.collect_list("offset").alias("offsets"))
    # A row is tiny but stands for a whole frame, so tasks are counted by frames, not by bytes.
    tasks = 1 + index.select("bundle", "frame").distinct().count() // FRAMES_A_TASK
    return frames.repartition(tasks, "bundle", "frame").mapInArrow(read, schema)
