"""Web archives (WARC): writing pages, and reading archives that may be damaged."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.llm.common import saved, text_of

VERSION = b"WARC/1.1\r\n"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER = b"\x1f\x8b\x08"
ARCHIVE_BYTES = 64_000_000
WINDOW = 65_536
CUT = "cut gzip member"
RECORD_SCHEMA = ("archive string, place long, record_type string, page_id long, refers_to long, url string, "
                 "payload binary, payload_digest string, problem string, http_head binary")
BLOCK_DIGEST_HEADER = "warc-block-digest"
DIGEST_HEADER, PAGE_HEADER, REFERS_HEADER = "WARC-Payload-Digest", "X-Page-Id", "X-Refers-To-Page-Id"


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def member(record: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def archive_of(members: list[bytes]) -> bytes:
    """The members and an empty one, whose last byte, a zero, is left to the text writer's line end."""
    return b"".join(members) + member(b"")[:-1]


def read_member(data: bytes, start: int) -> tuple[bytes, int, str]:
    """(content, end, problem) of the gzip member at ``start``; a damaged one as far as it can be unpacked."""
    unpacker, parts, at = zlib.decompressobj(31), [], start
    while not unpacker.eof:
        if at >= len(data):
            return b"".join(parts), len(data), CUT
        before = unpacker.copy()
        try:
            parts.append(unpacker.decompress(data[at:at + WINDOW]))
        except zlib.error as error:
            # Byte by byte, the content before the error comes out too.
            while True:
                try:
                    parts.append(before.decompress(data[at:at + 1]))
                except zlib.error:
                    return b"".join(parts), at, str(error)
                at += 1
        at += WINDOW
    return b"".join(parts), min(at, len(data)) - len(unpacker.unused_data), ""


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record. A revisit names the record it repeats and has no payload of its own."""
    body = b"" if refers_to is not None else payload
    address = re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url or "")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {address} {digest}')}>",
        "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": address, DIGEST_HEADER: f"sha1:{digest}",
        PAGE_HEADER: "" if page_id is None else page_id, REFERS_HEADER: "" if refers_to is None else refers_to,
        "Content-Type": "text/html; charset=utf-8", "Content-Length": len(body),
    }
    return VERSION + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + body + b"\r\n\r\n"


def split_http(headers: dict[str, str], body: bytes) -> tuple[bytes | None, bytes]:
    """(HTTP head, payload) of a record's block; the head is None if the block is no HTTP message."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return None, body
    head, end, payload = body.partition(b"\r\n\r\n")
    return head + end, payload


def digest_fits(payload: bytes, label: str) -> bool:
    """Whether a digest such as ``sha1:...``, in base 32 or hexadecimal, is that of the payload. Unknown kinds pass."""
    kind, _, value = label.rpartition(":")
    kind = kind.lower().replace("-", "") or "sha1"
    if kind not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(kind, payload).digest()
    return value.upper().rstrip("=") in (base64.b32encode(digest).decode().rstrip("="), digest.hex().upper())


def parse_record(data: bytes, start: int) -> tuple[dict[str, str], bytes, int]:
    """(headers, body, end) of the record at ``start``; ValueError if any check fails."""
    head = data.find(b"\r\n\r\n", start)
    if not VERSION_LINE.match(data, start) or head < 0:
        raise ValueError("no record head")
    lines = data[start:head].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not headers.get("content-length", "").isdigit():
        raise ValueError("no content length")
    body = data[head + 4:head + 4 + int(headers["content-length"])]
    end = head + 4 + int(headers["content-length"]) + 4
    if data[end - 4:end] != b"\r\n\r\n":
        raise ValueError("wrong content length")
    digest = headers.get(DIGEST_HEADER.lower(), "")
    if digest and headers.get("warc-type") != "revisit" and not digest_fits(split_http(headers, body)[1], digest):
        raise ValueError("wrong payload digest")
    return headers, body, end


def member_records(text: bytes, damage: str) -> Iterator[tuple[dict[str, str] | None, bytes, str]]:
    """(headers, body, problem) of the records in a member's content, and of the stretches between with headers None.

    Where the member's own check failed, a record must prove itself by a digest.
    """
    at = good = 0
    problem = ""
    while at < len(text):
        try:
            headers, body, end = parse_record(text, at)
            if damage not in ("", CUT):
                block = headers.get(BLOCK_DIGEST_HEADER, "")
                own = headers.get(DIGEST_HEADER.lower()) and headers.get("warc-type") != "revisit"
                if not (digest_fits(body, block) if block else own):
                    raise ValueError(damage)
        except ValueError as error:
            problem = problem or str(error)
            following = VERSION_LINE.search(text, at + 1)
            at = following.start() if following else len(text)
            continue
        if good < at:
            yield None, text[good:at], problem
        yield headers, body, damage
        at = good = end
        problem = ""
    if good < len(text):
        yield None, text[good:], problem


def salvage(data: bytes) -> Iterator[tuple[int, dict[str, str] | None, bytes, str]]:
    """(place, headers, body, problem) of every record that can be read, and of every gap.

    At a failed check (of the gzip checksum, the record's head, its length or its digest) the reader
    looks for the next gzip member or version line that passes them all. The bytes between are one
    gap, with headers None and the bytes in quarantine as body. Padding zeros are no gap.

    In a gzip member of several records, the search goes on in the unpacked content: its sound records
    are kept, with the member's problem if it has one, and a gap there has the unpacked bytes as body
    and the member's place.
    """
    at = good = 0
    problem = ""
    while at < len(data):
        found, damage = None, ""
        try:
            if data.startswith(MEMBER, at):
                plain, end, damage = read_member(data, at)
                found = list(member_records(plain, damage))
                # A lone record is not sound if its member is damaged.
                if (damage and len(found) < 2) or (found and all(headers is None for headers, _, _ in found)):
                    raise ValueError(damage or found[0][2])
            elif VERSION_LINE.match(data, at):
                headers, body, end = parse_record(data, at)
                found = [(headers, body, "")]
            else:
                problem = problem or "no record"
        except ValueError as error:
            problem = problem or str(error)
            found, damage = None, ""
        if found is not None:
            if data[good:at].strip(b"\0"):
                yield good, None, data[good:at], problem
            yield from ((at, *record) for record in found)
            good, problem = end, damage
        if found is None or damage:
            # Unpacking may have run past the damage into the next member.
            starts = [x for x in (data.find(MEMBER, at + 1), data.find(b"WARC/1.", end if damage else at + 1)) if x > 0]
            at = min(starts, default=len(data))
        else:
            at = end
    if data[good:].strip(b"\0"):
        yield good, None, data[good:], problem


def write_archives(pages: DataFrame, location: str, min_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Writes a gzip-compressed record per page, in archives of about ``archive_bytes``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the largest page_id is a
    response and the others are revisits of it. ``pages`` needs page_id, url and html. Null html is an empty payload; a
    page without a page_id is a response of its own; rows that repeat a page_id and its payload
    are written alike, and rows that repeat a page_id with another payload keep that payload; an empty table gives no
    archives. Other columns are ignored.
    """
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         text_of("html").cast("binary").alias("html"))
    keyed = keyed.withColumn("key", F.sha2("html", 256))
    short = keyed.select("page_id", "key", F.octet_length("html").alias("bytes"))
    short = short.filter((F.col("bytes") >= min_bytes) & F.col("page_id").isNotNull())
    copied = short.groupBy("key").agg(F.max("page_id").alias("response"), F.min("page_id").alias("least"))
    copied = saved(copied.filter("response != least").drop("least"), "revisited")
    revisits = short.join(copied, "key").filter("page_id != response")
    revisits = revisits.select(F.col("page_id").alias("_page"), F.col("key").alias("_key"), F.col("response").alias("refers_to")).distinct()
    rows = keyed.join(revisits, (F.col("page_id") == F.col("_page")) & (F.col("key") == F.col("_key")), "left").drop("_page", "key", "_key")

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0
        for batch in batches:
            for page_id, url, text, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                body = text.as_py()
                members.append(member(record_bytes(page_id.as_py(), url.as_py(), body, digest_of(body), refers_to.as_py())))
                size += len(members[-1])
                if size >= archive_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([archive_of(members)], pa.binary())], names=["archive"])
                    members, size = [], 0
        if members:
            yield pa.RecordBatch.from_arrays([pa.array([archive_of(members)], pa.binary())], names=["archive"])

    files = rows.mapInArrow(archives, "archive binary").select(F.col("archive").cast("string"))
    files.write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(location)


def read_archives(spark: SparkSession, location: str, pattern: str = "*.{txt,warc,warc.gz}") -> DataFrame:
    """Every record of the archives in a folder, and every damaged stretch with record_type ``gap``.

    Archives are the files whose names fit ``pattern``: those of ``write_archives`` end in .txt. The
    payload of an HTTP record is what follows its HTTP headers, which are in ``http_head``.

    A gap's ``place`` is its first byte in the archive, its payload the bytes in quarantine and
    ``problem`` the check that failed. A task holds one archive at a time.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split(" ")[0] for part in RECORD_SCHEMA.split(", ")]
        number = lambda text: int(text) if text and text.lstrip("-").isdigit() else None
        for batch in batches:
            for row in range(len(batch)):
                path, rows = batch.column("path")[row].as_py(), []
                for place, headers, body, problem in salvage(batch.column("content")[row].as_py()):
                    headers = headers or {"warc-type": "gap"}
                    get = lambda name: headers.get(name.lower())
                    http_head, payload = split_http(headers, body)
                    rows.append((path, place, get("WARC-Type"), number(get(PAGE_HEADER)), number(get(REFERS_HEADER)), get("WARC-Target-URI"),
                                 payload, (get(DIGEST_HEADER) or "").removeprefix("sha1:") or None, problem or None, http_head))
                    if len(rows) == 1000:
                        yield _batch(rows, names)
                        rows = []
                if rows:
                    yield _batch(rows, names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(location)
    return files.select("path", "content").mapInArrow(records, RECORD_SCHEMA)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.string(), pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)


def archive_index(records: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of the pages in archives.

    A revisit has no payload of its own, so its size is that of the response with its digest that it names.
    """
    pages = records.filter("record_type in ('response', 'revisit')").select(
        "page_id", F.octet_length("payload").cast("long").alias("_bytes"), "payload_digest", "record_type", "refers_to")
    named = pages.filter("record_type = 'response'").join(
        pages.filter("refers_to is not null").select(F.col("refers_to").alias("page_id"), "payload_digest").distinct(), ["page_id", "payload_digest"], "left_semi")
    named = named.groupBy(F.col("page_id").alias("_page"), F.col("payload_digest").alias("_digest")).agg(F.max("_bytes").alias("_full"))
    out = pages.join(named, (F.col("refers_to") == F.col("_page")) & (F.col("payload_digest") == F.col("_digest")), "left")
    return out.select("page_id", F.coalesce("_full", "_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
