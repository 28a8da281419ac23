"""Web archives: a writer that stores equal payloads once, and a reader that salvages damaged files.

Archives are WARC 1.1 files with one gzip member for each record. Spark's text
writer stores them, so they can lie wherever Spark can write.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
ID = "urn:page:"
FIELDS = ("warc_type", "record_id", "refers_to", "target_uri", "payload_digest")
HEADERS = dict(zip(FIELDS, ("warc-type", "warc-record-id", "warc-refers-to", "warc-target-uri", "warc-payload-digest")))
SCHEMA = "file string, start bigint, length bigint, damage string, " + ", ".join(f"{f} string" for f in FIELDS) + ", payload_bytes bigint, payload binary"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit that refers to the page with the same payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{ID}{page}>", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{ID}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    """A gzip member that ends in a zero byte: one of 16 MB or more is followed by an empty member."""
    packer = zlib.compressobj(1, wbits=31)
    packed = packer.compress(data) + packer.flush()
    return packed if packed[-1] == 0 else packed + member(b"")


def write_archives(pages: DataFrame, path: str, date: str, least_bytes: int = 0, file_bytes: int = 32 << 20, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> None:
    """Write a record for each page to archives of about ``file_bytes`` under ``path``.

    Of pages with equal payloads of at least ``least_bytes`` that with the largest id is
    a response, and the others are revisits of it; shorter payloads are all responses.
    A null page has an empty payload. Repeated rows with the largest id are all responses,
    and a null id counts as the smallest.
    """
    rows = pages.select(F.col(id_column).cast("bigint").alias("id"), F.col(url_column).cast("string").alias("url"), F.coalesce(F.col(html_column).cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    shared = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.max("id").alias("last"), F.count("*").alias("n")).where("n > 1").drop("n")
    first = F.when(~F.col("id").eqNullSafe(F.col("last")), F.col("last"))

    def recorded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch in batches:
            out: list[bytes] = []
            parts: list[int] = []
            for page, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                out.append(member(record(page, url, payload, refers_to, date))[:-1])
                parts.append(written // file_bytes)
                written += len(out[-1])
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary()), pa.array(parts, pa.int32())], ["record", "part"])

    records = rows.join(shared, "digest", "left").select("id", "url", "payload", first.alias("refers_to")).mapInArrow(recorded, "record binary, part int")
    records.select(F.col("record").cast("string"), "part").write.partitionBy("part").text(path, lineSep="\0")


class Damage(Exception):
    pass


def _unpacked(data: bytes, start: int) -> tuple[bytes, int, str | None]:
    """What a member holds, where it ends, and its damage; a damaged one gives all that comes before the damage."""
    unpacker, out, at = zlib.decompressobj(31), [], start
    while not unpacker.eof:
        if at >= len(data):
            return b"".join(out), at, "member is cut short"
        try:
            out.append(unpacker.decompress(data[at : at + 65536]))
        except zlib.error:
            return b"".join(_before_damage(data, start, at)), at, "member can't be unpacked"
        at += 65536
    return b"".join(out), min(at, len(data)) - len(unpacker.unused_data), None


def _before_damage(data: bytes, start: int, bad: int) -> Iterator[bytes]:
    """Unpack again, from ``bad`` on byte by byte, since a failed call returns nothing."""
    unpacker = zlib.decompressobj(31)
    for at in range(start, bad, 65536):
        yield unpacker.decompress(data[at : at + 65536])
    try:
        for at in range(bad, len(data)):
            yield unpacker.decompress(data[at : at + 1])
    except zlib.error:
        return


def _parsed(data: bytes, start: int) -> tuple[dict, int]:
    """The record that starts at a version line, and where it ends; fails if a check fails."""
    if not data.startswith(VERSION, start):
        raise Damage("no version line")
    body = data.find(b"\r\n\r\n", start) + 4
    if body < 4:
        raise Damage("header has no end")
    lines = data[start:body].decode("utf-8", "replace").split("\r\n")[1:]
    header = {k.strip().lower(): v.strip() for k, colon, v in (x.partition(":") for x in lines) if colon}
    if not header.get("content-length", "").isdecimal():
        raise Damage("no content length")
    end = body + int(header["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise Damage("block doesn't end where it should")
    payload, size = data[body:end], None
    if header.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
    own = {f: header.get(name) for f, name in HEADERS.items()}
    if own["warc_type"] != "revisit" and (own["payload_digest"] or "").startswith("sha1:") and own["payload_digest"][5:] != digest(payload):
        raise Damage("payload doesn't match its digest")
    return own | {"payload": payload, "payload_bytes": int(size[1]) if size and own["warc_type"] == "revisit" else len(payload)}, end + 4


def _held(inner: bytes, damage: str | None) -> list[dict]:
    """Records of an unpacked member in turn, and each gap between them with its ``damage``."""
    rows: list[dict] = []
    place, gap, reason = 0, None, ""
    while place < len(inner):
        try:
            row, end = _parsed(inner, place)
        except Damage as error:
            if gap is None:
                gap, reason = place, str(error)
            place = inner.find(VERSION, place + 1)
            if place < 0:
                break
            continue
        if gap is not None:
            rows.append({"damage": f"{reason} (unpacked bytes {gap} to {place} of the member)"})
            gap = None
        rows.append(row)
        place = end
    if gap is not None or damage:
        rows.append({"damage": f"{damage or reason} (unpacked bytes from {len(inner) if gap is None else gap} of the member)"})
    return rows


def salvage(data: bytes) -> Iterator[dict]:
    """Records of an archive in turn, and each gap between them as a row with its ``damage``.

    After a failed check the search goes on at the next version line of the same member, or
    else at the next gzip member or version line. Records and gaps inside a member have the
    member's ``start`` and ``length``.
    """
    at, gap, damage = 0, None, ""
    while at < len(data):
        end, error = None, None
        if data.startswith(MEMBER, at):
            inner, end, error = _unpacked(data, at)
            found = _held(inner, error)
            if error:
                end = None
            if found and not any("record_id" in row for row in found):
                error, found = error or found[0]["damage"], []
        else:
            try:
                row, end = _parsed(data, at)
                found = [row]
            except Damage as failed:
                error, found = str(failed), []
        if end is None:
            starts = (data.find(MEMBER, at + 1), data.find(VERSION, at + 1))
            end = min((s for s in starts if s > at), default=len(data))
        if error and not found:
            if gap is None:
                gap, damage = at, error
            at = end
            continue
        if gap is not None:
            yield {"start": gap, "length": at - gap, "damage": damage}
            gap = None
        yield from (row | {"start": at, "length": end - at} for row in found)
        at = end
    if gap is not None:
        yield {"start": gap, "length": len(data) - gap, "damage": damage}


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Read archives, packed or plain, and report what can't be read.

    A row is a record, or a quarantined gap of bytes with the reason in ``damage``. A task
    holds one file at a time, so files should stay well under an executor's memory.
    ``payload=False`` leaves payloads out after their digests were checked.
    """
    schema = spark.createDataFrame([], SCHEMA).schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows, held = [], 0
                for row in salvage(content.as_py()):
                    held += len(row.get("payload") or b"") + 500
                    rows.append(row | {"file": name.as_py()} | ({} if payload else {"payload": None}))
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select("path", "content").mapInArrow(read, schema)
