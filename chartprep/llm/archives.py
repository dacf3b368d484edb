"""Legacy web archives (ARC, versions 1 and 2) turned into WARC archives, and WARC archives read."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.llm.common import join_counted, stored

#: Fields of a record's header line in version 1; a version block may name others.
ARC_FIELDS = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 4_000
#: Bytes of a gzipped archive unpacked at a time.
PART = 1 << 20
_GZIP = b"\x1f\x8b\x08"

_RECORD = pa.schema(
    [(name, pa.string()) for name in ("id", "type", "date", "uri", "ip", "content_type", "payload_digest", "refers_to", "error")]
    + [(name, pa.int64()) for name in ("number", "payload_bytes", "refers_to_number")]
    + [("head", pa.binary()), ("payload", pa.binary())]
)
RECORD_SCHEMA = ", ".join(
    f"{f.name} {({pa.string(): 'string', pa.int64(): 'bigint'}).get(f.type, 'binary')}" for f in _RECORD
)


class _Source:
    """The bytes of an archive, gzipped or not, to be read once, but for what is put back.

    A gzip member that breaks off is left there and the next one follows; `broken` counts
    them. A part of the archive is unpacked at a time.
    """

    def __init__(self, content: bytes):
        self.broken, self.ready, self.at = 0, b"", 0
        self.parts = self._members(content) if content[:2] == _GZIP[:2] else iter([content])

    def _members(self, content: bytes) -> Iterator[bytes]:
        start = 0
        while start >= 0 and start < len(content):
            member, at = zlib.decompressobj(31), start
            try:
                while not member.eof and at < len(content):
                    yield member.decompress(content[at : at + PART])
                    at += PART
            except zlib.error:
                pass
            if member.eof:
                start = min(at, len(content)) - len(member.unused_data)
                if content[start : start + 3] == _GZIP or not content[start:].strip(b"\0"):
                    continue
            self.broken += 1
            start = content.find(_GZIP, start + 1)

    def _more(self) -> bool:
        part = next(self.parts, None)
        if part is not None:
            self.ready, self.at = self.ready[self.at :] + part, 0
        return part is not None

    def read(self, size: int) -> bytes:
        while len(self.ready) - self.at < size and self._more():
            pass
        found = self.ready[self.at : self.at + size]
        self.at += len(found)
        return found

    def readline(self) -> bytes:
        while (end := self.ready.find(b"\n", self.at)) < 0 and self._more():
            pass
        return self.read((end + 1 if end >= 0 else len(self.ready)) - self.at)

    def back(self, data: bytes) -> None:
        """Put back what was just read, part of which may be gone from `ready`."""
        if len(data) <= self.at:
            self.at -= len(data)
        else:
            self.ready, self.at = data + self.ready[self.at :], 0

    def starts(self, is_start: Callable[[bytes], object]) -> bool:
        """Whether an empty line and the start of a record follow, or nothing."""
        passed = b""
        while (line := self.readline()) and not line.strip():
            passed += line
        self.back(passed + line)
        return not line or bool(passed and is_start(line))

    def skip(self, is_start: Callable[[bytes], object]) -> int:
        """Pass over lines until one starts a record; returns their bytes."""
        size = 0
        while (line := self.readline()) and not is_start(line):
            size += len(line)
        self.back(line)
        return size


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _iso(date: str) -> str:
    """A WARC date from an ARC one, whose missing end counts as the earliest; the epoch if it is none."""
    try:
        return datetime.strptime(date + "19700101000000"[len(date) :], "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return "1970-01-01T00:00:00Z"


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """The head of an HTTP response, blank line included, and its payload."""
    ends = [(at, len(mark)) for mark in (b"\r\n\r\n", b"\n\n") if (at := block.find(mark)) >= 0]
    at, size = min(ends, default=(len(block), 0))
    return block[: at + size], block[at + size :]


def _number(head: bytes, field: str | None) -> int | None:
    """The value of an HTTP header field if it is a whole number."""
    for line in head.splitlines() if field else ():
        name, _, value = line.partition(b":")
        if name.strip().lower() == field.lower().encode() and value.strip().isdigit():
            return int(value)
    return None


def _arc_header(line: bytes, fields: list[str], strict: bool = False) -> dict[str, str] | None:
    """The named fields of a header line; None if it is none. A `strict` look wants an address and a date too."""
    text = line.decode("utf-8", "replace").rstrip("\r\n")
    names = ["URL", "Archive-length"] if text.startswith("filedesc://") else fields
    values = text.rsplit(" ", len(names) - 1) if len(names) > 2 else [text.split(" ")[0], text.split(" ")[-1]]
    found = dict(zip(names, values))
    if len(values) != len(names) or not found.get("Archive-length", "").isdigit():
        return None
    sure = re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", text) and found.get("Archive-date", "0").isdigit()
    return None if strict and not sure else found


def _damage(archive: str, number: int, what: str) -> dict:
    return {"type": "damaged", "id": f"{archive}#{number}", "uri": archive, "error": f"record {number}: {what}"}


def arc_records(archive: str, content: bytes, number_field: str | None = None) -> Iterator[dict]:
    """The records of an ARC archive as WARC records.

    The version block names the fields of each header line, the last of which declares the
    record's length. HTTP answers become responses, the version block a warcinfo record,
    anything else a resource. Where a header line does not parse, or no header follows a
    record of the declared length, a row whose `error` says so stands for the record, and
    reading goes on at the next line that is surely a header, or at the next gzip member.
    """
    source, fields, count = _Source(content), ARC_FIELDS, 0
    surely = lambda line: _arc_header(line, fields, strict=True)
    while line := source.readline():
        if not line.strip():
            continue
        text, found = line.decode("utf-8", "replace").rstrip("\r\n"), _arc_header(line, fields)
        if found is None:
            yield _damage(archive, count, f"not a header line, {len(line) + source.skip(surely)} bytes passed over")
            count += 1
            continue
        size = int(found["Archive-length"])
        block = source.read(size)
        if text.startswith("filedesc://"):
            fields = (block.decode("utf-8", "replace").split("\n") + [""])[1].split() or ARC_FIELDS
        if len(block) < size or not source.starts(lambda line: _arc_header(line, fields)):
            source.back(block)
            what = "shorter than declared" if len(block) < size else "not of the declared length"
            yield _damage(archive, count, f"{what}, {source.skip(surely)} bytes passed over")
            count += 1
            continue
        if text.startswith("filedesc://"):
            found["Archive-date"] = text.split(" ")[2] if text.count(" ") > 2 else ""
            kind, head, payload = "warcinfo", b"", block
        elif block.startswith(b"HTTP/"):
            kind, (head, payload) = "response", _split_http(block)
        else:
            kind, head, payload = "resource", b"", block
        yield {
            "id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{count} {text}')}",
            "type": kind,
            "date": _iso(found.get("Archive-date", "")),
            "uri": found["URL"],
            "ip": found.get("IP-address"),
            "content_type": "application/http; msgtype=response" if kind == "response" else found.get("Content-type") or "text/plain",
            "number": _number(head, number_field),
            "payload_bytes": len(payload),
            "payload_digest": _digest(payload),
            "head": head,
            "payload": payload,
        }
        count += 1
    if source.broken:
        yield _damage(archive, count, f"{source.broken} gzip members broken")


def warc_records(archive: str, content: bytes, number_field: str | None = None) -> Iterator[dict]:
    """The records of a WARC archive. A response whose payload does not match its digest has an `error`.

    A record that breaks off or is not of the declared length becomes a row of type
    `damaged`, and reading goes on at the next record.
    """
    source, count = _Source(content), 0
    is_start = lambda line: line.startswith(b"WARC/")
    while line := source.readline():
        if not line.strip():
            continue
        fields, block = {}, b""
        if is_start(line):
            while (line := source.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.lower()] = value.strip()
        declared = fields.get("content-length", "")
        if declared.isdigit():
            block = source.read(int(declared))
        if not declared.isdigit() or len(block) < int(declared) or not source.starts(is_start):
            source.back(block)
            yield _damage(archive, count, f"not a whole record, {source.skip(is_start)} bytes passed over")
            count += 1
            continue
        count += 1
        kind = fields.get("warc-type")
        head, payload = _split_http(block) if kind in ("response", "revisit") else (b"", block)
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        whole = kind == "revisit" or not digest or digest == _digest(payload)
        number = lambda name: int(n) if (n := fields.get(name, "")).isdigit() else None
        size = number("payload-length")
        yield {
            "id": fields.get("warc-record-id", "").strip("<>"),
            "type": kind,
            "date": fields.get("warc-date"),
            "uri": fields.get("warc-target-uri"),
            "ip": fields.get("warc-ip-address"),
            "content_type": fields.get("content-type"),
            "payload_digest": digest or _digest(payload),
            "payload_bytes": len(payload) if size is None else size,
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "refers_to_number": number("refers-to-number"),
            "number": _number(head, number_field),
            "head": head,
            "payload": payload,
            "error": None if whole else "payload does not match its digest",
        }
    if source.broken:
        yield _damage(archive, count, f"{source.broken} gzip members broken")


def read_archives(
    spark: SparkSession, path: str, records: Callable, number_field: str | None = None, payloads: bool = True
) -> DataFrame:
    """A row for each record of the archives in `path`, read by `arc_records` or `warc_records`.

    Archives may be gzipped and are read whole, one at a time. `number_field` names an HTTP
    header field whose value becomes `number`. Without `payloads` that column is NULL.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, size = [], 0
        for batch in batches:
            for k in range(batch.num_rows):
                archive, content = batch.column(0)[k].as_py(), batch.column(1)[k].as_py()
                for record in records(archive.rsplit("/", 1)[-1], content, number_field):
                    size += len(record.get("payload") or b"") if payloads else 100
                    ready.append(record if payloads else {**record, "payload": None})
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(ready, _RECORD)
                        ready, size = [], 0
        yield pa.RecordBatch.from_pylist(ready, _RECORD)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(rows, RECORD_SCHEMA)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records (as `read_archives` gives them) as gzipped WARC archives, some thousand in each."""
    field = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")
    urn = lambda c: F.concat(F.lit("<"), F.col(c), F.lit(">"))
    revisit = F.col("type") == "revisit"
    body = F.when(revisit, F.lit("")).otherwise(F.coalesce("payload", F.lit(b"")).cast("string"))
    block = F.concat(F.coalesce("head", F.lit(b"")).cast("string"), body)
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.col("type")),
        field("WARC-Record-ID", urn("id")),
        field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.col("uri")),
        field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        field("Payload-Length", F.col("payload_bytes").cast("string")),
        field("WARC-Profile", F.when(revisit, F.lit(IDENTICAL))),
        field("WARC-Refers-To", urn("refers_to")),
        field("Refers-To-Number", F.col("refers_to_number").cast("string")),
        field("Content-Type", F.col("content_type")),
        field("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
        F.col("block"),
        F.lit("\r\n\r"),  # the writer ends each record with the last line feed
    )
    lines = records.withColumn("block", block).select(record.alias("value"))
    writer = lines.write.option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip")
    writer.option("zlib.compress.level", "BEST_SPEED").text(path)


def convert(spark: SparkSession, arc_path: str, warc_path: str, number_field: str | None = None) -> DataFrame:
    """Convert the ARC archives in `arc_path` to WARC archives in the new folder `warc_path`.

    Of responses with equal payloads, empty ones too, that with the largest `number` (a
    missing one is smallest; then the latest date, then the largest id) keeps it; the others become
    revisits of it. An empty folder gives no records. Returns the damaged places, which
    were passed over: archive and error.
    """
    about = ["id", "type", "date", "uri", "number", "payload_digest", "payload_bytes", "error"]
    records = stored(read_archives(spark, arc_path, arc_records, number_field, payloads=False).select(*about), "archived_records")
    last = F.max(F.struct("number", "date", "id"))
    key = ["type", "payload_digest", "payload_bytes"]
    copies = records.filter("type = 'response'").groupBy(key).agg(F.count("*").alias("n"), last.alias("last"))
    copies = stored(copies.filter("n > 1").select(*key, "last"), "equal_payloads")
    whole = read_archives(spark, arc_path, arc_records, number_field).filter("error is null")
    again = F.col("last.id") != F.col("id")
    rows = join_counted(whole, copies, key)
    write_warc(
        rows.withColumn("type", F.when(again, "revisit").otherwise(F.col("type")))
        .withColumn("refers_to", F.when(again, F.col("last.id")))
        .withColumn("refers_to_number", F.when(again, F.col("last.number"))),
        warc_path,
    )
    return records.filter("error is not null").select(F.col("uri").alias("archive"), "error")
