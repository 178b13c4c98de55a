"""WARC archives of pages: writing them, and reading even damaged ones.

The writer stores a page's payload once: of equal payloads of some size one
record is a response and the others revisit it.  Records are gzip members of
their own, as archive tools expect.

The reader checks every record (gzip checksum, version line, length, digest).
After a failed check it searches for the next place where a member or a version
line begins, goes on from there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelake.store import keep

SMALLEST = 1000
MEMBER = b"\x1f\x8b\x08"
#: A gzip member without content. Spark's text writer puts it after each record's member.
EMPTY_MEMBER = MEMBER + b"\x00" * 5 + b"\x00\xff\x03\x00" + b"\x00" * 8
PIECE = 1 << 16
FOUND = (
    "file string, offset long, length long, gap string, record_type string, record_id string, target_uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def record(kind: str, record_id: str, uri: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record of an HTTP response; a revisit has its head alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if kind == "response" else b"")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {' '.join(uri.split())}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a record for each row to gzip files in ``path``.

    Record ids are ``urn:page:`` and the key.  Of equal payloads of ``SMALLEST``
    bytes or more, the one with the largest key is the response; rows that tie
    for it are all responses.  NULL ``html`` is an empty payload; a row with a
    NULL key is a response with the id ``urn:page:``.
    """
    rows = pages.select(
        F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{url}`"), F.lit("")).alias("url"),
        F.coalesce(F.col(f"`{html}`"), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.when(F.octet_length("payload") >= SMALLEST, F.sha1("payload")))
    sizes = rows.where("digest is not null").groupBy(F.col("digest").alias("of")).agg(F.max("key").alias("first"), F.count("*").alias("n"))
    copies = keep(sizes.where("n > 1").select("of", "first"), "warc")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for k, uri, payload, first in zip(*[c.to_pylist() for c in batch.columns]):
                again = first is not None and k is not None and k != first
                name = f"urn:page:{'' if k is None else k}"
                data = record("revisit" if again else "response", name, uri, payload, f"urn:page:{first}" if again else None, date)
                packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                out.append(packer.compress(data) + packer.flush())
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["member"])

    known = rows.join(copies, F.col("digest") == F.col("of"), "left").select("key", "url", "payload", "first")
    members = known.mapInArrow(run, "member binary").select(F.col("member").cast("string"))
    # The text writer puts out the bytes as they are, on any file system Spark can write to.
    members.write.options(lineSep=EMPTY_MEMBER.decode("latin-1"), encoding="ISO-8859-1", maxRecordsPerFile=10_000).text(path)


def _inflate(data: bytes, at: int) -> tuple[bytes, int | None]:
    """The content of the gzip member at ``at``, and its end; on an error what came before it, and None."""
    stream, out = zlib.decompressobj(31), []
    try:
        for i in range(at, len(data), PIECE):
            out.append(stream.decompress(data[i : i + PIECE]))
            if stream.eof:
                return b"".join(out), min(i + PIECE, len(data)) - len(stream.unused_data)
    except zlib.error:
        pass
    return b"".join(out), None


def _parse(data: bytes, at: int) -> tuple[dict | str, int]:
    """The record at ``at`` and its end, or what is wrong with it."""
    if data[at : at + 7] != b"WARC/1.":
        return "no version line", at
    head = data.find(b"\r\n\r\n", at)
    if head < 0:
        return "header cut off", at
    fields = dict(line.partition(b":")[::2] for line in data[at:head].split(b"\r\n")[1:])
    fields = {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, v in fields.items()}
    size = fields.get("content-length", "")
    if not (size.isascii() and size.isdigit()):
        return "no length", at
    start, end = head + 4, head + 4 + int(size)
    if data[end : end + 4] != b"\r\n\r\n":
        return "wrong length", at
    http = data.find(b"\r\n\r\n", start, end) + 4 if fields.get("content-type", "").startswith("application/http") else start
    payload = data[max(start, http) : end]
    digest, n = hashlib.sha1(payload).digest(), len(payload)
    stated = fields.get("warc-payload-digest", "")
    if stated.startswith("sha1:"):
        try:
            told = base64.b32decode(stated[5:]) if len(stated) == 37 else bytes.fromhex(stated[5:])
        except ValueError:
            return "odd digest", at
        if fields.get("warc-type") == "revisit":  # its payload is elsewhere: digest and length are as stated
            lengths = [x.split(b":")[1] for x in data[start:end].lower().split(b"\r\n") if x.startswith(b"content-length:")]
            digest, n = told, int(lengths[0]) if lengths and lengths[0].strip().isdigit() else None
        elif told != digest:
            return "wrong digest", at
    named = {k: fields.get(f"warc-{w}", "").strip("<>") or None for k, w in (("record_id", "record-id"), ("target_uri", "target-uri"), ("refers_to", "refers-to"))}
    return {"record_type": fields.get("warc-type"), **named, "payload_digest": digest.hex(), "payload_bytes": n, "payload": payload}, end + 4


def salvage(data: bytes) -> Iterator[dict]:
    """All records of an archive and the gaps between them, in order, with ``offset`` and ``length`` in its bytes.

    A record within a member that holds several has the member's place.
    """
    at, gap, reason = 0, None, ""
    while at < len(data):
        found, end = [], None
        if data[at : at + 3] == MEMBER:
            content, end = _inflate(data, at)
            inner, wrong = 0, "" if end else "damaged member"
            while inner < len(content):
                parsed, after = _parse(content, inner)
                if isinstance(parsed, dict):
                    found.append(parsed)
                    inner = after
                else:
                    wrong = wrong or parsed
                    inner = content.find(b"WARC/1.", inner + 1)
                    if inner < 0:
                        break
            if wrong and end and found:  # part of a whole member is lost
                found.append({"gap": wrong})
        else:
            parsed, after = _parse(data, at)
            wrong = parsed if isinstance(parsed, str) else ""
            if not wrong:
                found, end = [parsed], after
        if found or end and not wrong:
            if gap is not None:
                yield {"offset": gap, "length": at - gap, "gap": reason}
                gap = None
            stop = end or at
            yield from ({"offset": at, "length": stop - at, **r} for r in found)
        if end and (found or not wrong):
            at = end
            continue
        if gap is None:
            gap, reason = at, wrong
        next_places = [p for p in (data.find(MEMBER, at + 1), data.find(b"WARC/1.", at + 1)) if p >= 0]
        at = min(next_places, default=len(data))
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "gap": reason}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """A row for each record, and for each gap with its reason in ``gap``.

    ``path`` holds WARC files, as they are or gzipped.  A revisit's digest and
    length are those of the payload it refers to.  Without ``payloads`` that
    column is NULL.  Memory: a few times the largest file.
    """
    schema = to_arrow_schema(StructType.fromDDL(FOUND))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                out = []
                for r in salvage(content.as_py()):
                    out.append({"file": file, **r} | ({} if payloads else {"payload": None}))
                    if len(out) == 500:
                        yield pa.RecordBatch.from_pylist(out, schema)
                        out = []
                yield pa.RecordBatch.from_pylist(out, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, FOUND)
