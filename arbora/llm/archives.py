"""Web archives (WARC 1.1): writing pages with revisit records for repeated
payloads, and a reader that salvages damaged archives.

The reader checks every record. Where a check fails it looks for the next gzip
member or version line that starts a valid record, goes on from there, and
reports the bytes between as a gap. A damaged gzip member is unpacked as far as it
goes, and what comes out is searched in the same way.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from arbora.llm.frames import mark_repeated, shared_folder

RECORDS_PER_FILE = 2_000
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_URI = "urn:page:"
GZIP_START = b"\x1f\x8b\x08"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
NEXT_START = re.compile(re.escape(GZIP_START) + b"|" + VERSION_LINE.pattern)
FIELDS = pa.schema({
    "path": pa.string(),
    "offset": pa.int64(),
    "length": pa.int64(),
    "valid": pa.bool_(),
    "record_type": pa.string(),
    "record_id": pa.string(),
    "target_uri": pa.string(),
    "refers_to": pa.string(),
    "payload_digest": pa.string(),
    "payload_bytes": pa.int64(),
    "payload": pa.binary(),
    "problem": pa.string(),
})


def sha1_base32(payload: Column) -> Column:
    """SHA-1 of ``payload`` in upper-case base 32, as archives write it."""
    digest = F.sha1(payload)
    groups = [F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 10).cast("int") for k in range(8)]
    letter = lambda group, shift: F.substring(F.lit(BASE32), F.shiftright(group, shift).bitwiseAND(31) + 1, F.lit(1))
    return F.concat(*[letter(g, shift) for g in groups for shift in (15, 10, 5, 0)])


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record per row of ``pages`` to archives in the new ``folder``.

    Of rows with equal payloads the one with the smallest ``key`` becomes a
    response, the others revisits that refer to it. A null payload is empty.
    Rows that repeat both key and payload are all responses. White space and
    control characters in addresses are written as %20.
    """
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("payload"))
    rows = rows.withColumn("bytes", F.octet_length("payload"))
    rows = mark_repeated(rows, F.xxhash64("payload"), "repeated").withColumn("digest", sha1_base32(F.col("payload")))
    first = rows.where("repeated").groupBy("digest").agg(F.min("id").alias("first"), F.max("bytes").alias("bytes"))
    # The length as a second key has both sides dealt anew, so a very frequent payload can be split.
    shared = rows.where("repeated").join(first, ["digest", "bytes"])
    columns = ["id", "url", "payload", "bytes", "digest", "first"]
    typed = rows.where("not repeated").withColumn("first", F.col("id")).select(*columns).unionByName(shared.select(*columns))

    revisit = F.coalesce(F.col("id") != F.col("first"), F.lit(False))
    body = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("bytes"),
        F.lit("\r\n\r\n"),
        F.when(revisit, F.lit("")).otherwise(F.col("payload")),
    )
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    name = lambda c: F.concat(F.lit(f"<{RECORD_URI}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("id")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", name("first")), line("WARC-Profile", F.lit(profile)))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length("body")),
        F.lit("\r\n"),
        F.col("body"),
    )
    records = typed.withColumn("body", body).select(record.alias("value"))
    records.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def _headers(block: bytes) -> dict[str, str]:
    pairs = (x.partition(":") for x in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_record(data: bytes, at: int) -> tuple[int, dict]:
    """The record that starts at ``at`` and the position after it. Raises
    ValueError where a check fails."""
    if not data[at : at + 10].startswith((b"WARC/1.0\r\n", b"WARC/1.1\r\n")):
        raise ValueError("no version line")
    top = data.find(b"\r\n\r\n", at)
    fields = _headers(data[at:top]) if top >= 0 else {}
    if data.count(b"\nWARC-Type:", at, max(top, at)) > 1:
        raise ValueError("two records' headers run together")
    size = fields.get("content-length", "")
    if not (size.isascii() and size.isdigit() and len(size) < 16):
        raise ValueError("no record length")
    start, end = top + 4, top + 4 + int(size)
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    payload, length = data[start:end], int(size)
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = payload.partition(b"\r\n\r\n")
        told = _headers(head).get("content-length", "")
        length = int(told) if told.isascii() and told.isdigit() and len(told) < 16 else len(payload)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    kind = fields.get("warc-type")
    if kind != "revisit":
        length = len(payload)
        real = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if digest and len(digest) == 32 and digest != real:
            raise ValueError("payload does not match its digest")
        digest = real
    return end + 4, {
        "record_type": kind,
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": digest or None,
        "payload_bytes": length,
        "payload": payload,
    }


def unpack_member(data: bytes, at: int) -> tuple[int, bytes, str | None]:
    """What the gzip member that starts at ``at`` holds, as far as it can be
    unpacked: the position after it, its bytes, and the problem that ended it."""
    unpack, parts, end = zlib.decompressobj(31), [], at
    while not unpack.eof:
        if end >= len(data):
            return end, b"".join(parts), "gzip member is cut off"
        before = unpack.copy()
        try:
            parts.append(unpack.decompress(data[end : end + 65536]))
        except zlib.error:
            # A failed call returns nothing, so what precedes the damage is unpacked byte by byte.
            while True:
                try:
                    parts.append(before.decompress(data[end : end + 1]))
                except zlib.error as error:
                    return end, b"".join(parts), f"gzip: {error}"
                end += 1
        end = min(end + 65536, len(data))
    return end - len(unpack.unused_data), b"".join(parts), None


def _next_start(data: bytes, at: int, end: int) -> int:
    """Where the next record or member may start after ``at``. Up to ``end``, which
    is unpacked already, only members count."""
    found = data.find(GZIP_START, at + 1, end + len(GZIP_START) - 1)
    if found < 0:
        match = NEXT_START.search(data, max(at + 1, end))
        found = match.start() if match else len(data)
    return found


def salvage(data: bytes) -> Iterator[dict]:
    """All valid records of an archive and the gaps between them, in order.

    Records of a gzip member have the member's place. So have gaps inside one,
    whose ``problem`` also names the unpacked bytes. A damaged member from which
    records were saved is followed by a gap from where unpacking ended."""
    at, gap, problem, unpacked = 0, None, None, 0
    while at < len(data):
        parts, damage, end = [], None, at
        try:
            if data[at : at + 2] == b"\x1f\x8b":
                end, text, damage = unpack_member(data, at)
                parts = list(_salvage_plain(text))
                lost = damage or next((p["problem"] for p in parts if not p["valid"]), None)
                if lost and not any(p["valid"] for p in parts):
                    raise ValueError(lost)
            else:
                end, record = read_record(data, at)
                parts = [{"valid": True, **record}]
        except ValueError as error:
            if gap is None:
                gap, problem = at, str(error)
            at = _next_start(data, at, unpacked)
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "valid": False, "problem": problem}
            gap = None
        unpacked = max(unpacked, end)
        following = _next_start(data, at, unpacked) if damage else end
        end = min(end, following)
        for part in parts:
            yield {"offset": at, "length": end - at, **part}
        if damage:
            gap, problem = end, damage
        at = following
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "valid": False, "problem": problem}


def _salvage_plain(text: bytes) -> Iterator[dict]:
    """The valid records of unpacked bytes and the problems between them."""
    at, gap, problem = 0, None, ""
    lost = lambda: {"valid": False, "problem": f"{problem} (unpacked bytes {gap} to {at})"}
    while at < len(text):
        try:
            end, record = read_record(text, at)
        except ValueError as error:
            if gap is None:
                gap, problem = at, str(error)
            found = VERSION_LINE.search(text, at + 1)
            at = found.start() if found else len(text)
            continue
        if gap is not None:
            yield lost()
            gap = None
        yield {"valid": True, **record}
        at = end
    if gap is not None:
        yield lost()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records and gaps of all archives in ``folder``, compressed by record or
    not. A gap has ``valid`` false, the ``problem`` met where it starts, and
    nulls for a record's columns. Each archive is read by one task, so it
    should fit in its memory."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, data in zip(batch["path"], batch["content"], strict=True):
                rows = [{"path": path.as_py(), **r} for r in salvage(data.as_py())]
                yield from pa.Table.from_pylist(rows, FIELDS).to_batches()

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(read, from_arrow_schema(FIELDS))


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """What does an archive of the pages hold for each page: its payload, or a
    reference to the page that had it first?"""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    archives = shared_folder(spark, "page-archives")
    write_archives(pages, archives)
    number = lambda c: F.regexp_extract(c, f"^{RECORD_URI}(-?[0-9]+)$", 1).try_cast("long")
    return read_archives(spark, archives).where("valid").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
