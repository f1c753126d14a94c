"""Web archives (WARC 1.1, one gzip member for each record), written and read by parallel tasks.

The writer makes one file for each task. A payload that several pages share is
stored once; the other pages become revisit records that point to it. The
reader splits files into byte ranges: a task looks for gzip members that begin
in its range, checks each by decoding its header, and reads records that start
inside to their end, so every record has one owner.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm.store import written
from tenderlens.llm.words import as_bytes

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 8 << 20
_READ = 1 << 16
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, intact boolean, payload binary"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None,
           date: str) -> bytes:
    """One record as a gzip member; a revisit holds no payload."""
    name = uuid.uuid4().urn if page_id is None else f"urn:page:{page_id}"
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{name}>"),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha256:{digest}"), ("Payload-Length", size),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(body))]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        fields += [("WARC-Profile", _PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + body + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, min_revisit: int = 100,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives under ``folder``: (path, length, records) of each file.

    Among pages with equal payloads of at least ``min_revisit`` bytes the one
    with the smallest page_id is a response and the others revisit it. A null
    html is an empty payload; a page without an id is always a response, and so
    are repeated rows of a response. Files of failed task attempts may stay in
    the folder; the returned table names the valid ones.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256)).withColumn("size", F.octet_length("html"))
    first = pages.where(F.col("size") >= min_revisit).groupBy("digest").agg(F.min("page_id").alias("first"))
    jobs = pages.join(first, "digest", "left").select(
        "page_id", "url", "digest", "size", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to"),
        F.when(~F.coalesce(F.col("page_id") != F.col("first"), F.lit(False)), F.col("html")).alias("html"))

    def write(batches):
        files, path = None, f"{folder}/{uuid.uuid4().hex}.warc.gz"
        count = size = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if files is None:
                system, place = fs.FileSystem.from_uri(path)
                system.create_dir(place.rpartition("/")[0], recursive=True)
                files = system.open_output_stream(place, compression=None)
            rows = zip(*(batch.column(i).to_pylist() for i in range(5)), as_bytes(batch.column(5)))
            for page_id, url, digest, length, refers_to, html in rows:
                member = record(page_id, url, html, digest, length, refers_to, date)
                files.write(member)
                count, size = count + 1, size + len(member)
        if files is not None:
            files.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "length": [size], "records": [count]})

    return written(jobs.mapInArrow(write, "path string, length long, records long"), "archives")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(path, length) of the archives in a folder."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length")


def _member(file, at: int, size: int) -> tuple[bytes, int] | None:
    """Content and end of the gzip member at ``at``, or None if no archive record begins there."""
    unpacker, parts, end = zlib.decompressobj(31), [], at
    try:
        while not unpacker.eof:
            data = file.read_at(min(_READ, size - end), end)
            if not data:
                return None
            parts.append(unpacker.decompress(data))
            end += len(data)
            if len(parts) == 1 and not parts[0].startswith(b"WARC/1."):
                return None
    except zlib.error:
        return None
    end -= len(unpacker.unused_data)
    # Bytes inside a payload may look like a record, but no other member follows them.
    return (b"".join(parts), end) if end == size or file.read_at(3, end) == MAGIC else None


def _parse(content: bytes) -> tuple:
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    block = rest[:int(fields["Content-Length"])]
    kind = fields["WARC-Type"]
    payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
    size = len(payload) if payload is not None else int(fields["Payload-Length"]) if "Payload-Length" in fields else None
    named = fields.get("WARC-Payload-Digest", "")
    digest, intact = named.removeprefix("sha256:") or None, None
    if payload is not None:
        digest = hashlib.sha256(payload).hexdigest()
        intact = named == f"sha256:{digest}" if named.startswith("sha256:") else None
    return number("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, number("WARC-Refers-To"), size, digest, intact, payload


def read_range(file, start: int, stop: int, size: int):
    """The records that begin in the bytes from ``start`` to before ``stop``."""
    data = file.read_at(min(stop + len(MAGIC) - 1, size) - start, start)
    at = data.find(MAGIC)
    while at != -1:
        found = _member(file, start + at, size)
        if found:
            yield _parse(found[0])
        at = data.find(MAGIC, found[1] - start if found else at + 1)


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records of the archives in ``files`` (path, length): page_id, url, record_type, refers_to, payload_bytes, payload_digest, intact, payload.

    A response's digest is that of the payload as read; ``intact`` says whether
    its header names the same, and is null without a SHA-256 digest there. A
    revisit's payload is null; its size and digest are those of the payload it
    points to.
    """
    ranges = files.where("length > 0").select("path", "length", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start"))

    def read(batches):
        for batch in batches:
            for path, size, start in zip(*(batch.column(i).to_pylist() for i in range(3))):
                system, place = fs.FileSystem.from_uri(path)
                with system.open_input_file(place) as file:
                    rows, held = [], 0
                    for row in read_range(file, start, min(start + range_bytes, size), size):
                        rows.append(row)
                        held += len(row[-1] or b"")
                        if held > range_bytes:
                            yield _batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield _batch(rows)

    # The table of ranges is tiny; with a number given, it isn't merged into one task.
    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, _RECORD)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.binary())
    names = [field.split()[0] for field in _RECORD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)
