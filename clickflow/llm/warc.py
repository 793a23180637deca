"""Write web pages as WARC archives and read them back.

Records are sorted by page across the files, equal payloads are stored once and
revisited, and a file ends when its compressed size reaches a limit. Every
header and digest is made anew from the page, so the same pages give the same
archives. A file is written under a temporary name, renamed when complete, and
counts only if the manifest names it: an attempt that was lost leaves nothing
that a reader would see.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import text_bytes, written
from clickflow.session import run_folder

FILE_BYTES = 64 << 20
# Payload that a task sorts and writes.
TASK_BYTES = 32 << 20
# Shorter payloads are stored each time.
REVISIT_BYTES = 100
WARC_DATE = "1970-01-01T00:00:00Z"

MANIFEST = "path string, records long, bytes long, sha256 string"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def page_rows(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id, url, payload``: the payload is the html in UTF-8, empty for a null."""
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    return pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("payload"))


def revisits(rows: DataFrame) -> DataFrame:
    """``page_id, payload_digest, refers_to`` of the pages whose payload a page with a smaller id has too."""
    large = rows.where(F.octet_length("payload") >= REVISIT_BYTES)
    digests = large.select("page_id", F.sha2("payload", 256).alias("payload_digest"))
    first = digests.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages"))
    found = digests.join(first.where("pages > 1").drop("pages"), "payload_digest")
    return found.where("page_id <> refers_to").select("page_id", "payload_digest", "refers_to").distinct()


def _header(fields: list[tuple[str, object]]) -> bytes:
    # A line break inside a value would start a new header field.
    lines = [f"{name}: {' '.join(str(value).split())}" for name, value in fields if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member that holds the record of a page."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http + (payload if refers_to is None else b"")
    kind = "response" if refers_to is None else "revisit"
    revisit = [
        ("WARC-Refers-To", f"<urn:page:{refers_to}>"),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
    ]
    header = _header(
        [
            ("WARC-Type", kind),
            ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
            ("WARC-Date", WARC_DATE),
            ("WARC-Target-URI", url),
            ("WARC-Payload-Digest", f"sha256:{hashlib.sha256(payload).hexdigest()}"),
            ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
            *(revisit if kind == "revisit" else []),
            ("X-Payload-Length", len(payload)),
            ("Content-Type", "application/http; msgtype=response"),
            ("Content-Length", len(block)),
        ]
    )
    return gzip.compress(header + block + b"\r\n\r\n", 6, mtime=0)


class _RollingWriter:
    """Gzip members into files of a limited size; a finished file gets its final name."""

    def __init__(self, folder: str, name: str, file_bytes: int):
        self.system, self.folder = fs.FileSystem.from_uri(folder)
        self.scheme = folder[: len(folder) - len(self.folder)] if folder.endswith(self.folder) else ""
        self.name, self.file_bytes, self.number, self.out = name, file_bytes, 0, None

    def write(self, member: bytes) -> dict | None:
        """Append a member; returns the manifest row of the file that it did not fit into, if any."""
        done = self.close() if self.out and self.size + len(member) > self.file_bytes else None
        if not self.out:
            self.temporary = f"{self.folder}/.{self.name}-{self.number:05d}-{uuid.uuid4().hex}.tmp"
            self.out, self.size, self.records, self.digest = self.system.open_output_stream(self.temporary), 0, 0, hashlib.sha256()
        self.out.write(member)
        self.digest.update(member)
        self.size += len(member)
        self.records += 1
        return done

    def close(self) -> dict | None:
        if not self.out:
            return None
        self.out.close()
        self.out = None
        path = f"{self.folder}/{self.name}-{self.number:05d}.warc.gz"
        self.system.move(self.temporary, path)
        self.number += 1
        return {"path": self.scheme + path, "records": self.records, "bytes": self.size, "sha256": self.digest.hexdigest()}


def write_archives(
    pages: DataFrame, folder: str | None = None, file_bytes: int = FILE_BYTES, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Write ``page_rows`` as archives; returns the manifest ``path, records, bytes, sha256``.

    Pages are sorted by id, one range of ids to each task, so file names follow
    the ids. ``folder`` must be reachable from every executor; by default it is a
    new one under the shared checkpoint folder.
    """
    folder = folder or run_folder(pages.sparkSession, "warc")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    folder = folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and not folder.startswith("file://") else folder
    ranges = int(text_bytes(pages, "payload") // task_bytes) + 1

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, noted = None, {}
        for batch in batches:
            files = []
            for page_id, url, payload, digest, first in zip(*(column.to_pylist() for column in batch.columns)):
                if payload is None:  # a note on the page that follows
                    noted = {key: value for key, value in noted.items() if key[0] == page_id} | {(page_id, digest): first}
                    continue
                refers_to = noted.get((page_id, hashlib.sha256(payload).hexdigest()))
                if writer is None:
                    name = f"pages-{'none' if page_id is None else f'{page_id:020d}'}"
                    # Attempts of one task must not meet under one name.
                    writer = _RollingWriter(folder, f"{name}-{uuid.uuid4().hex[:12]}", file_bytes)
                files.append(writer.write(record_bytes(page_id, url, payload, refers_to)))
            yield from _manifest_rows(files)
        if writer:
            yield from _manifest_rows([writer.close()])

    # Notes on revisits travel with the pages, so that the payloads are shuffled once.
    rows = pages.select("page_id", "url", "payload").unionByName(revisits(pages), allowMissingColumns=True)
    ordered = rows.repartitionByRange(ranges, "page_id").sortWithinPartitions("page_id", F.col("payload").isNotNull(), "url")
    return written(ordered.mapInArrow(write, MANIFEST), "manifest")


def _manifest_rows(files: list[dict | None]) -> Iterator[pa.RecordBatch]:
    rows = [row for row in files if row]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if fields["warc-block-digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}":
            raise ValueError(f"damaged record {fields['warc-record-id']}")
        yield fields, block


def _page_number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def read_archives(manifest: DataFrame) -> DataFrame:
    """The records of all archives in a manifest; a revisit has a null payload."""
    names = [field.split()[0] for field in RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def rows_of(path: str) -> Iterator[tuple]:
        system, place = fs.FileSystem.from_uri(path)
        with system.open_input_stream(place, compression=None) as raw, gzip.open(raw) as stream:
            for fields, block in parse_records(stream):
                kind = fields["warc-type"]
                payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
                digest = fields["warc-payload-digest"].removeprefix("sha256:")
                refers_to = _page_number(fields.get("warc-refers-to"))
                page_id, length = _page_number(fields["warc-record-id"]), int(fields["x-payload-length"])
                yield page_id, fields.get("warc-target-uri"), length, digest, kind, refers_to, payload

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows: list[tuple] = []
                for row in rows_of(path):
                    rows.append(row)
                    if len(rows) == 500:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    files = manifest.select("path")
    return files.repartition(max(1, manifest.count()), "path").mapInArrow(read, RECORDS)
