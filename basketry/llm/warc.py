"""Write pages to WARC archives and read selected records back.

Every task writes archives of its own to the shared folder, one gzip member per
record, and returns an index row per record: archive, offset, length, URL and
payload digest.  The index is saved as a table before anything reads it, so
files of a repeated task are never referred to.  Reading starts from index rows:
sorted by place, neighbouring records are fetched with a single range read.

Pages with the same payload are stored once; the others become revisit records
that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.shared_files import open_to_read, open_to_write, storage_uri
from basketry.session import fresh_dir, saved_table

# Shorter payloads are always stored: a revisit record would not save space.
MIN_SHARED_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
# Range reads: records this close are read together, up to this much at once.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20

INDEX = "archive string, offset long, length long, url string, digest string, page_id long"
RECORDS = "page_id long, url string, record_type string, refers_to long, digest string, payload binary"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[bytes, str]:
    """One compressed WARC record and the payload's digest in WARC notation."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _urn(page_id),
        "WARC-Date": date,
        # Line breaks would end the header.
        "WARC-Target-URI": re.sub(r"[\r\n]", lambda c: f"%{ord(c[0]):02X}", url) if url is not None else None,
        "WARC-Payload-Digest": digest,
        "WARC-Refers-To": _urn(refers_to) if refers_to is not None else None,
        "WARC-Profile": REVISIT_PROFILE if refers_to is not None else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    raw = b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"
    return gzip.compress(raw, compresslevel=1, mtime=0), digest


def parse(raw: bytes) -> tuple[int | None, str | None, str, int | None, str, bytes]:
    """Page id, URL, type, referred page, payload digest (hex) and payload of one compressed record."""
    head, _, rest = gzip.decompress(raw).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    number = lambda urn: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")) else None
    return (
        number(fields["WARC-Record-ID"]),
        fields.get("WARC-Target-URI"),
        fields["WARC-Type"],
        number(fields.get("WARC-Refers-To")),
        base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        block.partition(b"\r\n\r\n")[2],
    )


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row of ``pages`` below ``folder`` and return the index.

    ``pages`` holds ``page_id``, ``url`` and ``html``.  Among pages with equal
    payloads of at least 1000 bytes the one with the largest id is stored and
    the others refer to it.  Pages without an id are always stored; a null
    ``html`` is an empty payload; rows that repeat the largest id are each
    stored.  An empty table gives an empty index.
    """
    storage_uri(folder)  # Fails here rather than in the tasks.
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), html.alias("html")).withColumn(
        "sha", F.when((F.octet_length("html") >= MIN_SHARED_BYTES) & F.col("page_id").isNotNull(), F.sha1(F.col("html").cast("binary")))
    )
    copies = (
        rows.where(F.col("sha").isNotNull())
        .groupBy("sha")
        .agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
        .where("n > 1")
        .select("sha", "stored")
    )
    refers_to = F.when(F.col("stored") != F.col("page_id"), F.col("stored"))
    ready = rows.join(copies, "sha", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, archive, offset = None, "", 0
        for batch in batches:
            index = []
            for page_id, url, text, stored in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or offset >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    # A new name each time: a repeated task never touches what another wrote.
                    archive, offset = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                    out = open_to_write(archive)
                data, digest = record(page_id, url, text.encode(), stored, date)
                out.write(data)
                index.append((archive, offset, len(data), url, digest, page_id))
                offset += len(data)
            if index:
                yield _batch(index, INDEX)
        if out is not None:
            out.close()

    return saved_table(ready.mapInArrow(write, INDEX), "archive-index")


TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, types = zip(*(field.split() for field in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, TYPES[t]) for c, t in zip(zip(*rows), types)], list(names))


def read_records(index: DataFrame) -> DataFrame:
    """Read the records of the given index rows.

    Returns ``page_id``, ``url``, ``record_type`` (response or revisit),
    ``refers_to``, ``digest`` (of the full payload, lower-case hex SHA-1) and
    ``payload`` (empty for revisits).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            places = list(zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))))
            for archive, start, stop, parts in _ranges(places):
                if archive != name:
                    name, source = archive, open_to_read(archive)
                data = source.read_at(stop - start, start)
                yield _batch([parse(data[o - start : o - start + n]) for o, n in parts], RECORDS)

    return index.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset").mapInArrow(read, RECORDS)


def _ranges(places: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join sorted places of records to ranges worth a single read."""
    archive, start, stop, parts = None, 0, 0, []
    for name, offset, length in places:
        if parts and (name != archive or offset - stop > GAP_BYTES or offset + length - start > READ_BYTES):
            yield archive, start, stop, parts
            parts = []
        if not parts:
            archive, start = name, offset
        stop = offset + length
        parts.append((offset, length))
    if parts:
        yield archive, start, stop, parts


def stored_payloads(records: DataFrame) -> DataFrame:
    """Size and digest of every record's full payload, that of revisits taken from the page they refer to.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (lower-case hex
    SHA-1), ``record_type`` and ``refers_to``.  Where pages share an id but not
    a payload, a revisit takes that with the digest it names.
    """
    stored = F.col("record_type") == "response"
    measured = saved_table(
        records.select(
            "page_id",
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            # That of a stored payload is taken anew; a revisit has only the one it names.
            F.when(stored, F.sha1("payload")).otherwise(F.col("digest")).alias("payload_digest"),
            "record_type",
            "refers_to",
        ),
        "payloads",
    )
    own = measured.where(stored)
    # Only pages that are referred to; they are shared payloads, so one row per id and digest is enough.
    shared = own.where(F.col("payload_bytes") >= MIN_SHARED_BYTES).groupBy(F.col("page_id").alias("refers_to"), "payload_digest").agg(
        F.max("payload_bytes").alias("payload_bytes")
    )
    again = measured.where(~stored).drop("payload_bytes").join(shared, ["refers_to", "payload_digest"])
    return own.unionByName(again)


def pages_through_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``pages`` table in ``folder`` to archives and read all records back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return stored_payloads(read_records(write_archives(pages, fresh_dir(spark, "archives"))))
