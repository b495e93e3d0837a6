"""Web archives (WARC 1.1) of pages, compressed with Zstandard and a shared dictionary.

An archive file begins with a skippable frame that holds the dictionary,
and then has one Zstandard frame per record.  The reader loads the
dictionary, decodes frame by frame, and checks every record: its version
line, header lines, block length, closing blank lines and payload digest.
What fails a check comes back as a row with an ``error`` instead of ending
the job.

Pages with equal payloads are stored once: the one with the largest id is
the response, the others are revisit records that refer to it.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.common import read, sample_by_key
from hirelake.llm.files import create, discard, view
from hirelake.session import fresh_dir, ship_package
from hirelake.sources.tables import stored

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 32_768
DICTIONARY_PAGES = 200
READ_BYTES = 1 << 16
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
RECORDS = ("record_id string, record_type string, url string, payload binary, payload_bytes bigint, "
           "payload_digest string, refers_to string, error string")


# ------------------------------------------------------------------- records

@dataclass
class Record:
    """One archive record; a revisit has no payload, but the size and digest of the one it refers to."""

    record_id: str | None = None
    record_type: str | None = None
    url: str | None = None
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    refers_to: str | None = None
    error: str | None = None


def write_record(record: Record, date: str) -> bytes:
    """The bytes of a record.  White space and control characters in the address are percent-encoded."""
    revisit = record.record_type == "revisit"
    block = HTTP_HEAD.format(record.payload_bytes).encode() + (b"" if revisit else record.payload)
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", record.url or "")
    head = {
        "WARC-Type": record.record_type, "WARC-Record-ID": f"<{record.record_id}>", "WARC-Date": date,
        "WARC-Target-URI": url, "WARC-Refers-To": f"<{record.refers_to}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value not in (None, ""))
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_record(data: bytes) -> Record:
    """Parse and check one record; a broken one has its ``error`` set."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not re.fullmatch(r"WARC/1\.[01]", version) or not gap:
        return Record(error="no WARC header")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon or not re.fullmatch(r"[!#-'*+.0-9A-Z^-z|~-]+", name):
            return Record(error=f"bad header line: {line[:80]}")
        fields[name.lower()] = value.strip()
    record = Record(fields.get("warc-record-id", "").strip("<>") or None, fields.get("warc-type"),
                    fields.get("warc-target-uri"), refers_to=fields.get("warc-refers-to", "").strip("<>") or None,
                    payload_digest=fields.get("warc-payload-digest", "").removeprefix("sha1:") or None)
    length = fields.get("content-length", "")
    if not record.record_id or not record.record_type or not re.fullmatch("[0-9]+", length):
        record.error = "a required header is missing"
    elif len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        record.error = f"the block has {len(rest) - 4} bytes, not {length}"
    elif fields.get("content-type", "").startswith("application/http"):
        http, _, payload = rest[:-4].partition(b"\r\n\r\n")
        size = re.search(rb"(?im)^content-length:\s*([0-9]+)\s*$", http)
        record.payload_bytes = int(size[1]) if size else len(payload)
        if record.record_type != "revisit":
            record.payload = payload
            if len(payload) != record.payload_bytes:
                record.error = f"the payload has {len(payload)} bytes, not {record.payload_bytes}"
            elif record.payload_digest and hashlib.sha1(payload).hexdigest() != record.payload_digest:
                record.error = "the payload does not match its digest"
    return record


# ------------------------------------------------------------------- archive files

def train_dictionary(samples: list[bytes]) -> bytes:
    """A compression dictionary for records like ``samples``; their own bytes if there are few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def dictionary_frame(dictionary: bytes) -> bytes:
    """The skippable frame that opens an archive."""
    return struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary


def read_archive(path: str) -> Iterator[Record]:
    """All records of an archive file, decoded one frame at a time."""
    with view(path) as file:
        head = file.read(8)
        dictionary = None
        if len(head) == 8 and struct.unpack("<I", head[:4])[0] == DICTIONARY_MAGIC:
            data = file.read(struct.unpack("<I", head[4:])[0])
            if data[:4] == FRAME_MAGIC:
                data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
            dictionary = zstandard.ZstdCompressionDict(data) if data else None
            head = b""
        decoder = zstandard.ZstdDecompressor(dict_data=dictionary)
        waiting = head
        while waiting or (waiting := file.read(READ_BYTES)):
            frame, parts = decoder.decompressobj(), []
            try:
                while waiting:
                    parts.append(frame.decompress(waiting))
                    waiting = frame.unused_data if frame.eof else file.read(READ_BYTES)
                    if frame.eof:
                        break
            except zstandard.ZstdError as problem:
                yield Record(error=f"the archive cannot be read on: {problem}")
                return
            if not frame.eof:
                yield Record(error="the archive ends within a record")
                return
            yield read_record(b"".join(parts))


def write_archives(records: DataFrame, folder: str, dictionary: bytes, date: str) -> DataFrame:
    """Write one archive per partition of ``(record_id, record_type, url, payload, payload_bytes,
    payload_digest, refers_to)`` rows; returns the table of finished files, ``(file, records)``.

    A task writes under a name of its own, so a repeated task leaves the
    files of others alone, and unfinished files are in no table.
    """
    ship_package(records.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, out, count = os.path.join(folder, f"pages-{uuid.uuid4().hex}.warc.zst"), None, 0
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        encoder = zstandard.ZstdCompressor(level=3, dict_data=shared)
        try:
            for batch in batches:
                if out is None:
                    out = create(path)
                    out.write(dictionary_frame(dictionary))
                for row in batch.itertuples(index=False):
                    out.write(encoder.compress(write_record(Record(**row._asdict()), date)))
                    count += 1
        except BaseException:
            if out is not None:
                out.close()
                discard(path)
            raise
        if out is not None:
            out.close()
            yield pd.DataFrame({"file": [path], "records": [count]})

    return stored(records.mapInPandas(write, "file string, records bigint"), "archive-files")


def read_archives(files: DataFrame) -> DataFrame:
    """The records of all archives in a table with a ``file`` column, with ``error`` for broken ones."""
    ship_package(files.sparkSession)

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["file"]:
                rows, size = [], 0
                for record in read_archive(path):
                    rows.append(vars(record))
                    size += len(record.payload or b"")
                    if size > 1 << 24 or len(rows) == 4096:
                        yield _frame(rows)
                        rows, size = [], 0
                if rows:
                    yield _frame(rows)

    return files.select("file").repartition(max(files.count(), 1)).mapInPandas(records, RECORDS)


def _frame(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows).astype({"payload_bytes": "Int64"})


# ------------------------------------------------------------------- pages

def page_records(pages: DataFrame, smallest_shared: int = 1000) -> DataFrame:
    """One record for each page: a response, or a revisit of the page with the same payload and the largest id.

    Payloads below ``smallest_shared`` bytes are never shared.  Null html
    is an empty payload.  Pages that repeat the largest id stay responses.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("payload_digest"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"))
    shared = stored(rows.where(F.col("payload_bytes") >= smallest_shared)
                    .groupBy(F.col("payload_digest").alias("shared_digest"))
                    .agg(F.max("page_id").alias("largest"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").drop("n"), "shared-payloads")
    again = F.col("page_id") < F.col("largest")
    name = lambda column: F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")))
    return (rows.join(shared, rows.payload_digest == shared.shared_digest, "left")
            .select(name("page_id").alias("record_id"),
                    F.when(again, "revisit").otherwise("response").alias("record_type"), "url",
                    F.when(again, F.lit(b"")).otherwise(F.col("payload")).alias("payload"), "payload_bytes",
                    "payload_digest", F.when(again, name("largest")).alias("refers_to")))


def archive_pages(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write all pages into archives under ``folder``; returns the table of files.

    The dictionary is trained on at most ``DICTIONARY_PAGES`` pages, those
    whose ids have the smallest hashes.
    """
    sample = (sample_by_key(pages.where("html is not null"), "page_id", DICTIONARY_PAGES)
              .select("page_id", F.substring("html", 1, 20_000).alias("html")).collect())
    return write_archives(page_records(pages), folder, train_dictionary([r.html.encode() for r in sorted(sample)]), date)


def page_archives_job(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives and read back: size, digest and kind of every page's record."""
    page = lambda column: F.regexp_extract(column, r"^urn:page:(-?[0-9]+)$", 1).try_cast("bigint")
    files = archive_pages(read(spark, folder, "pages"), fresh_dir(spark, "archives"))
    return read_archives(files).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "error")
