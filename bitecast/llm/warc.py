"""Web archives: write pages as WARC records with an index, read chosen records back.

Every write task fills one archive of gzip members, one per record, and returns an index
row for each: file, offset, length, URL and payload digest. Reading starts from index
rows. They are sorted by file and offset, and records that lie close together are fetched
by one byte-range read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bitecast.llm.tables import partitions, read, scratch_path, written

RANGE_BYTES = 8 << 20  # a read spans at most this much, or one longer record
GAP_BYTES = 64 << 10  # unwanted bytes that a read may skip over between two records
INDEX = "file string, offset long, length long, url string, digest string, page_id long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed WARC record; a revisit has the HTTP head of its page but no payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if refers_to is None:
        block += payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest(payload)}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def parsed(member: bytes) -> tuple:
    """The fields of a record, in the order of ``RECORD``."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    number = re.compile(r"<urn:page:(-?\d*)>")
    ids = [number.fullmatch(fields[k])[1] if k in fields else "" for k in ("WARC-Record-ID", "WARC-Refers-To")]
    whole = fields["WARC-Type"] == "response"
    return (int(ids[0]) if ids[0] else None, fields.get("WARC-Target-URI"), size,
            digest(payload) if whole else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            fields["WARC-Type"], int(ids[1]) if ids[1] else None, payload if whole else None)


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [[]] * len(fields)
    return pa.record_batch([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [n for n, _ in fields])


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives under ``folder``; returns the index.

    Of pages with equal payloads of at least ``min_bytes`` the one with the smallest id is
    written in full and the others refer to it; smaller payloads are always written. A null
    html is an empty payload, a null url is left out. Rows with a null id, and rows that
    repeat the smallest id, are written in full. Archives of tasks that were repeated stay
    in the folder but are not in the index.
    """
    own = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                       F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    own = own.withColumn("sha1", F.sha1("html"))
    first = (own.where(F.octet_length("html") >= min_bytes).groupBy("sha1")
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages")).where("pages > 1").drop("pages"))
    own = own.join(first, "sha1", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("refers_to"))

    def run(batches):
        store, top = fs.FileSystem.from_uri(folder)
        store.create_dir(top, recursive=True)
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{top}/{name}", compression=None) as out:
            for batch in batches:
                index = []
                for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    payload = html.encode()
                    member = record(page_id, url, payload, refers_to, date)
                    out.write(member)
                    index.append((f"{folder}/{name}", offset, len(member), url, digest(payload), page_id))
                    offset += len(member)
                yield _rows(index, INDEX)

    return written(own.mapInArrow(run, INDEX), "warc-index")


def _ranges(batches) -> Iterator[list[tuple[str, int, int]]]:
    """Neighbouring records that one read fetches."""
    part: list[tuple[str, int, int]] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if part and (row[0] != part[-1][0] or row[1] - part[-1][1] - part[-1][2] > GAP_BYTES
                         or row[1] + row[2] - part[0][1] > RANGE_BYTES):
                yield part
                part = []
            part.append(row)
    if part:
        yield part


def read_records(index: DataFrame) -> DataFrame:
    """The records of some index rows, with the payload of those written in full.

    ``payload_bytes`` and ``payload_digest`` describe the full payload for revisits too.
    """
    def run(batches):
        for part in _ranges(batches):
            store, path = fs.FileSystem.from_uri(part[0][0])
            begin = part[0][1]
            with store.open_input_file(path) as source:
                data = source.read_at(part[-1][1] + part[-1][2] - begin, begin)
            yield _rows([parsed(data[offset - begin:offset - begin + length]) for _, offset, length in part], RECORD)

    return (index.select("file", "offset", "length")
            .repartitionByRange(partitions(index.sparkSession), "file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(run, RECORD))


def archived_pages(spark, data_dir: str) -> DataFrame:
    """Archive all pages and report every record as read back from the archives."""
    index = write_archives(read(spark, data_dir, "pages"), scratch_path(spark, "warc"))
    return read_records(index).drop("url", "payload")
