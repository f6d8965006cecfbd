"""Web pages in WARC bundles of independent Zstandard frames with a seek table."""

from __future__ import annotations

import base64
import hashlib
import posixpath
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import read_table, stored
from paddock.session import work_path

#: Bytes of records after which a frame ends, and of a bundle after which a new one starts.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 256 << 20
#: Numbers that the seekable Zstandard format fixes: its table's frame, and the table's last four bytes.
TABLE_FRAME, TABLE_END = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, bundle string, frame_start long, frame_bytes long, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload string"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id, url, html, first_id, date: str) -> bytes:
    """One WARC record; a revisit of page ``first_id`` has the HTTP header but not the payload."""
    name = lambda x: f"<urn:page:{'' if x is None else x}>"
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first_id is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if first_id is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub("[\x00-\x20%]", lambda m: f"%{ord(m[0]):02X}", url))
    if first_id is not None:
        head += [f"WARC-Refers-To: {name(first_id)}", f"WARC-Profile: {PROFILE}"]
    head += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The record that starts at ``at``, and where the next one does."""
    split = data.index(b"\r\n\r\n", at)
    head = dict(line.split(": ", 1) for line in data[at:split].decode().split("\r\n")[1:])
    end = split + 4 + int(head["Content-Length"])
    http, payload = data[split + 4:end].split(b"\r\n\r\n", 1)
    page = lambda key: int(m[1]) if (m := re.search(r"page:(-?\d+)>", head.get(key, ""))) else None
    response = head["WARC-Type"] == "response"
    url = head.get("WARC-Target-URI")
    return {
        "page_id": page("WARC-Record-ID"), "record_type": head["WARC-Type"], "refers_to": page("WARC-Refers-To"),
        "url": url and re.sub("%([01][0-9A-F]|2[05])", lambda m: chr(int(m[1], 16)), url),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": payload_digest(payload) if response else head["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload.decode() if response else None,
    }, end + 4


class BundleWriter:
    """Writes records into frames that can be read alone, and the table of frames at the end."""

    def __init__(self, folder: str):
        self.bundle = posixpath.join(folder, f"{uuid.uuid4().hex}.warc.zst")
        system, path = fs.FileSystem.from_uri(self.bundle)
        system.create_dir(posixpath.dirname(path), recursive=True)
        self.out = system.open_output_stream(path, compression=None)
        self.packer = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.held, self.places, self.start = bytearray(), [], 0

    def add(self, page_id, data: bytes) -> list[tuple]:
        """Takes a record; returns the index rows of the frame that it completes, if it does."""
        self.places.append((page_id, len(self.held), len(data)))
        self.held += data
        return self.end_frame() if len(self.held) >= FRAME_BYTES else []

    def end_frame(self) -> list[tuple]:
        packed = self.packer.compress(bytes(self.held))
        self.out.write(packed)
        self.frames.append((len(packed), len(self.held)))
        rows = [(page_id, self.bundle, self.start, len(packed), at, length) for page_id, at, length in self.places]
        self.start += len(packed)
        self.held, self.places = bytearray(), []
        return rows

    def close(self) -> list[tuple]:
        rows = self.end_frame() if self.held else []
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, TABLE_END)
        self.out.write(struct.pack("<II", TABLE_FRAME, len(table)) + table)
        self.out.close()
        return rows


def seek_table(file, size: int) -> list[tuple[int, int]]:
    """(start, packed bytes) of each frame, from the end of an open bundle."""
    file.seek(size - 9)
    count, _, end = struct.unpack("<IBI", file.read(9))
    if end != TABLE_END:
        raise ValueError("the bundle has no seek table; it may be cut short")
    file.seek(size - 9 - 8 * count)
    frames, start = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read(8 * count)):
        frames.append((start, packed))
        start += packed
    return frames


def write_bundles(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) into bundles in ``folder``; returns the index.

    ``folder`` is a path or URI that all executors reach.  Of pages with equal
    payloads of ``min_revisit_bytes`` or more, those with the smallest page_id
    become responses and the others revisits of it; without any id all are
    responses.  NULL html is an empty payload; NULL ids and urls stay NULL.
    Repeated rows become records of their own.

    The index has a row per record: page_id, bundle, where its frame starts and
    how long that is, and the record's offset and length in the unpacked frame.
    A task that is run again writes new files, and only those of the run that
    ended are in the index.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, writer = [c.split()[0] for c in INDEX.split(", ")], None
        frame = lambda rows: pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64"})
        for batch in batches:
            rows = []
            for page_id, url, html, first_id in zip(*(batch[c].astype(object).where(batch[c].notna(), None) for c in ("page_id", "url", "html", "first_id"))):
                writer = writer or BundleWriter(folder)
                rows += writer.add(page_id, record(page_id, url, html, first_id, date))
                if writer.start >= BUNDLE_BYTES:
                    rows += writer.close()
                    writer = None
            yield frame(rows)
        if writer:
            yield frame(writer.close())

    html = F.coalesce("html", F.lit(""))
    named = pages.select("page_id", "url", "html", F.sha1(html).alias("digest"))
    first = named.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    revisits = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id")) & (F.octet_length(html) >= min_revisit_bytes)
    rows = named.join(first, "digest").select(
        *(F.col(c).cast(t) for c, t in (("page_id", "string"), ("url", "string"), ("html", "string"))),
        F.when(revisits, F.col("first_id")).cast("string").alias("first_id"))
    return stored(rows.mapInPandas(write, INDEX))


def read_bundles(index: DataFrame) -> DataFrame:
    """Every record of the bundles that ``index`` names, frame by frame.

    Gives page_id, url, record_type, refers_to, payload_bytes, payload_digest
    (SHA-1 in base32) and payload, which is NULL for revisits.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for bundle in (b for batch in batches for b in batch["bundle"]):
            system, path = fs.FileSystem.from_uri(bundle)
            with system.open_input_file(path) as file:
                for start, packed in seek_table(file, file.size()):
                    file.seek(start)
                    yield records(zstandard.ZstdDecompressor().decompress(file.read(packed)))

    bundles = index.select("bundle").distinct()
    # by range, since Spark merges the small partitions of a hash on the column it just grouped by into one task
    return bundles.repartitionByRange(max(1, bundles.count()), "bundle").mapInPandas(read, RECORD)


def read_records(wanted: DataFrame) -> DataFrame:
    """The records of single index rows; reads and unpacks nothing but their frames."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (bundle, start, packed), rows in batch.groupby(["bundle", "frame_start", "frame_bytes"]):
                system, path = fs.FileSystem.from_uri(bundle)
                with system.open_input_file(path) as file:
                    file.seek(int(start))
                    data = zstandard.ZstdDecompressor().decompress(file.read(int(packed)))
                yield records(b"".join(data[a:a + n] for a, n in zip(rows["offset"], rows["length"])))

    return wanted.mapInPandas(read, RECORD)


def records(data: bytes) -> pd.DataFrame:
    rows, at = [], 0
    while at < len(data):
        row, at = parse(data, at)
        rows.append(row)
    return pd.DataFrame(rows).astype({"page_id": "Int64", "refers_to": "Int64"})


def page_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages in the shared folder and reads the archives back."""
    index = write_bundles(read_table(spark, folder, "pages"), work_path(spark, "pages"))
    return read_bundles(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
