"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. Every archive
ends in a seek table (a skippable frame, so any Zstandard reader still reads the
whole file), and an index maps each record to its frame and to its place inside
the frame. One record is then read by fetching and decompressing one frame.

Pages with equal payloads are stored once: the one with the largest id as a
response, the others as revisit records that name it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaani.llm.workspace import stored
from vaani.session import scratch_path, ship_package

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seek table's frame and footer
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = ("page_id long, archive string, frame int, frame_start long, frame_bytes long, "
         "record_start long, record_bytes long")


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record; ``refers_to`` makes it a revisit, which keeps only the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = "".join((url or "").splitlines())
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Target-URI: {target}",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {record_id(refers_to)}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(record: bytes) -> dict:
    """What a record says of its page; a response's payload is measured anew."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    kind = fields["WARC-Type"]
    size = len(payload) if kind == "response" else int(http.rpartition(b"Content-Length: ")[2])
    digest = payload_digest(payload) if kind == "response" else fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return {"page_id": page("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest,
            "record_type": kind, "refers_to": page("WARC-Refers-To")}


class BundleWriter:
    """Writes one archive: full frames as they fill, the seek table on closing."""

    def __init__(self, store: fs.FileSystem, path: str, frame_bytes: int):
        self.out = store.open_output_stream(path, compression=None)
        self.frame_bytes = frame_bytes
        self.press = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.waiting: list[tuple[int | None, bytes]] = []
        self.held = self.at = 0

    def add(self, page_id: int | None, record: bytes) -> list[tuple]:
        """Index entries (without the archive's name) of the frame this record completes."""
        self.waiting.append((page_id, record))
        self.held += len(record)
        return self.flush() if self.held >= self.frame_bytes else []

    def flush(self) -> list[tuple]:
        if not self.waiting:
            return []
        packed = self.press.compress(b"".join(record for _, record in self.waiting))
        entries, start = [], 0
        for page_id, record in self.waiting:
            entries.append((page_id, len(self.frames), self.at, len(packed), start, len(record)))
            start += len(record)
        self.out.write(packed)
        self.frames.append((len(packed), start))
        self.at += len(packed)
        self.waiting, self.held = [], 0
        return entries

    def close(self) -> list[tuple]:
        entries = self.flush()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + len(footer)) + table + footer)
        self.out.close()
        return entries


def refer_to_copies(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, html) with ``refers_to``: the equal page to revisit, or null.

    Payloads under ``min_bytes`` are always stored. Only digests are grouped,
    and only those that occur more than once are joined back.
    """
    digest = F.sha1(F.encode(F.coalesce("html", F.lit("")), "utf-8"))
    pages = pages.select("page_id", "url", "html")
    copies = stored(pages.where(F.octet_length(F.coalesce("html", F.lit(""))) >= min_bytes).groupBy(
        digest.alias("digest")).agg(F.count("*").alias("n"), F.max("page_id").alias("chosen")).where("n > 1").drop("n"),
        "page-copies")
    return pages.join(copies, digest == copies["digest"], "left").select(
        "page_id", "url", "html", F.expr("case when page_id <> chosen then chosen end").alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, frame_bytes: int = 1 << 18, archive_bytes: int = 1 << 30) -> DataFrame:
    """Write ``pages`` (with ``refers_to``) as archives in ``folder``; return their index.

    ``folder`` is a URI that every executor can write to. File names differ
    between attempts of a task, and the index, itself stored once, names only
    files of attempts that succeeded. A null html is an empty payload.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        names = [part.split()[0] for part in INDEX.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
        writer, name = None, ""

        def batch_of(entries: list[tuple]) -> Iterator[pa.RecordBatch]:
            if entries:
                columns = list(zip(*((e[0], name, *e[1:]) for e in entries)))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if writer is None:
                    name = f"pages-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex[:12]}.warc.zst"
                    writer = BundleWriter(store, f"{base}/{name}", frame_bytes)
                yield from batch_of(writer.add(page_id, warc_record(page_id, url, (html or "").encode(), refers_to)))
                if writer.at >= archive_bytes:
                    yield from batch_of(writer.close())
                    writer = None
        if writer is not None:
            yield from batch_of(writer.close())

    return stored(pages.select("page_id", "url", "html", "refers_to").mapInArrow(run, INDEX), "warc-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, each read from its frame in ``folder``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        name, file, frame, content = None, None, None, b""
        for batch in batches:
            rows = []
            for entry in batch.to_pylist():
                if entry["archive"] != name:
                    if file is not None:
                        file.close()
                    name, frame = entry["archive"], None
                    file = store.open_input_file(f"{base}/{name}")
                if entry["frame"] != frame:
                    frame = entry["frame"]
                    file.seek(entry["frame_start"])
                    content = zstandard.ZstdDecompressor().decompress(file.read(entry["frame_bytes"]))
                start = entry["record_start"]
                rows.append(read_record(content[start:start + entry["record_bytes"]]))
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64())]))
        if file is not None:
            file.close()

    return index.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page under ``root`` in the shared folder and read it back."""
    ship_package(spark)
    folder = scratch_path(spark, "warc")
    pages = refer_to_copies(spark.read.parquet(f"{root.rstrip('/')}/pages.parquet"))
    return read_archives(write_archives(pages, folder), folder)
