"""Web archives (WARC): written from pages by Spark, and read back with damaged parts left out.

The reader checks each record. After a failed check it looks for the next gzip member or version line, goes on
from there and reports the bytes in between, so one damaged record doesn't cost the rest of an archive.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyloom.llm.storage import new_folder, stored

ARCHIVE_BYTES = 160 << 20  # of pages in an archive at most, as it is read as one value; a longer page has its own
PAGE_BYTES = (32 << 10, 1 << 20, 32 << 20)  # pages up to these sizes share archives
GZIP_CHUNK = 64 << 10
_NEXT = re.compile(rb"WARC/1\.\d\r?\n|\x1f\x8b\x08")
_VERSION = re.compile(rb"WARC/1\.\d\r?\n")
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")
_ID = "urn:page:"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(data: Column) -> Column:
    """The SHA-1 of a binary column in base 32, as archives write it."""
    hexed = F.sha1(data)
    five = lambda i: F.conv(F.substring(hexed, i * 5 + 1, F.lit(5)), 16, 10).cast("int")  # 20 bits, four characters
    return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.transform(
        F.array(*map(F.lit, (15, 10, 5, 0))), lambda bits: F.substring(F.lit(_BASE32), F.call_function("shiftright", five(i), bits).bitwiseAND(31) + 1, F.lit(1))))), "")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to ``folder``.

    The payload is the page in UTF-8, empty if null. Of pages with equal payloads of ``least_bytes`` or more, the one with the largest page_id is
    stored as a response; the others are revisits of it, without payload. Rows with a null page_id are left out. Other columns are ignored.
    Pages of like size share archives, so that an archive holds at most ``ARCHIVE_BYTES`` of pages, or one page.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.where("page_id IS NOT NULL").select("page_id", "url", html.alias("html")).withColumn("digest", sha1_base32(F.col("html").cast("binary")))
    repeated = pages.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("kept"))
    # Few pages are copies, so this table is small, mostly small enough to be broadcast: then no page is shuffled.
    repeated = stored(repeated.where("first < kept").select("digest", "kept"), f"{new_folder(pages, 'warc')}/repeated")
    pages = pages.join(repeated, "digest", "left").withColumn("revisit", F.coalesce(F.col("kept") > F.col("page_id"), F.lit(False)))

    line = lambda *parts: F.concat(*(p if isinstance(p, Column) else F.lit(p) for p in parts), F.lit("\r\n"))
    http = F.concat(line("HTTP/1.1 200 OK"), line("Content-Type: text/html; charset=utf-8"), line("Content-Length: ", F.octet_length("html").cast("string")), line(""))
    block = F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("html")))
    url = F.regexp_replace(F.col("url").cast("string"), r"[\r\n]+", "%0A")
    record = F.concat(
        line("WARC/1.1"), line("WARC-Type: ", F.when(F.col("revisit"), "revisit").otherwise("response")),
        line(f"WARC-Record-ID: <{_ID}", F.col("page_id").cast("string"), ">"), line("WARC-Date: ", date),
        F.coalesce(line("WARC-Target-URI: ", url), F.lit("")), line("WARC-Payload-Digest: sha1:", F.col("digest")),
        F.when(F.col("revisit"), F.concat(line("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                                          line(f"WARC-Refers-To: <{_ID}", F.col("kept").cast("string"), ">"))).otherwise(""),
        line("Content-Type: application/http; msgtype=response"), line("Content-Length: ", F.octet_length(block).cast("string")), line(""), block)
    # Two line ends close a record, which makes an archive a text file with just that separator.
    size = sum((F.octet_length("html") > limit).cast("int") for limit in PAGE_BYTES)
    sizes = pages.agg(F.sort_array(F.collect_set(size))).first()[0] or [0]
    for k in sizes:
        records = ARCHIVE_BYTES // PAGE_BYTES[k] if k < len(PAGE_BYTES) else 1
        (pages.where(size == k).select(record.alias("value")).write.mode("errorifexists" if k == sizes[0] else "append")
         .option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records).text(folder))


def _head(data: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in data.decode("utf-8", "replace").splitlines())
    return {name.strip().lower(): value.strip() for name, colon, value in lines if colon}


def _gzip_member(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at ``at`` and where it ends; None if it is cut short. Only the member's own bytes are read."""
    unpack, parts = zlib.decompressobj(31), []
    while not unpack.eof and at < len(data):
        parts.append(unpack.decompress(data[at:at + GZIP_CHUNK]))
        at = min(at + GZIP_CHUNK, len(data))
    return (b"".join(parts), at - len(unpack.unused_data)) if unpack.eof else None


def parse_archive(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, dict[str, str], bytes]]:
    """(offset, length, record head, HTTP head, payload) of the records of an archive; the head is None for damaged bytes.

    Records may be plain or in gzip members. A record is valid if its head is complete, its length fits, line ends close it and a SHA-1
    of its payload, if given, is right. For records in a member, offset and length are those of the member.
    """
    at, bad = 0, None
    while at < len(data):
        found, end = None, at
        if data.startswith(b"\x1f\x8b\x08", at):
            try:
                if member := _gzip_member(data, at):
                    inside = list(parse_archive(member[0]))
                    if inside and all(r[2] is not None for r in inside):
                        end = member[1]
                        found = [(at, end - at, *r[2:]) for r in inside]
            except zlib.error:
                pass
        elif _VERSION.match(data, at) and (close := _END_OF_HEAD.search(data, at)):
            head = _head(data[at:close.start()])
            size = head.get("content-length", "")
            stop = close.end() + int(size) if size.isdecimal() else len(data) + 1
            if stop <= len(data) and (tail := _END_OF_HEAD.match(data, stop)):
                block, http = data[close.end():stop], {}
                if head.get("content-type", "").startswith("application/http") and (cut := _END_OF_HEAD.search(block)):
                    block, http = block[cut.end():], _head(block[:cut.start()])
                digest = head.get("warc-payload-digest", "")
                if head.get("warc-type") == "revisit" or not digest.startswith("sha1:") or digest[5:] == b32encode(sha1(block).digest()).decode():
                    end = tail.end()
                    found = [(at, end - at, head, http, block)]
        if found:
            if bad is not None:
                yield bad, at - bad, None, {}, b""
                bad = None
            yield from found
            at = end
        else:
            bad = at if bad is None else bad
            after = _NEXT.search(data, at + 1)
            at = after.start() if after else len(data)
    if bad is not None:
        yield bad, at - bad, None, {}, b""


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archives below ``folder``, and the damaged byte ranges between them.

    (path, offset, length, type, record_id, refers_to, url, payload_bytes, payload_digest, payload). ``type`` is ``damaged`` for a byte range that holds no valid record; only
    its place is given. For a revisit, length and digest are those of the page that it refers to. Without ``payloads`` that column is null.
    An archive is held in memory while it is read. An empty archive has no rows.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                rows = []
                path = batch.column(0)[k].as_py()
                for offset, length, head, http, payload in parse_archive(batch.column(1)[k].as_py()):
                    if head is None:
                        rows.append((path, offset, length, "damaged", *[None] * 6))
                        continue
                    revisit = head.get("warc-type") == "revisit"
                    size = http.get("content-length", "") if revisit else ""
                    digest = head.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else b32encode(sha1(payload).digest()).decode()
                    rows.append((path, offset, length, head.get("warc-type"), *(head.get(f"warc-{n}", "").strip("<>") or None for n in ("record-id", "refers-to", "target-uri")),
                                 int(size) if size.isdecimal() else len(payload), digest, payload if payloads else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(kinds), kinds.values())], names=list(kinds))

    text, whole = pa.string(), pa.int64()
    kinds = {"path": text, "offset": whole, "length": whole, "type": text, "record_id": text, "refers_to": text, "url": text,
             "payload_bytes": whole, "payload_digest": text, "payload": pa.binary()}
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "content")
    return files.mapInArrow(parse, "path string, offset long, length long, type string, record_id string, refers_to string, url string, "
                                   "payload_bytes long, payload_digest string, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list what the archives hold: per page its payload's size and digest, and which page it revisits."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archives = f"{new_folder(pages, 'archives')}/warc"
    write_archives(pages, archives)
    number = lambda c: F.regexp_extract(c, rf"^{_ID}(-?\d+)$", 1).try_cast("long")
    return (read_archives(spark, archives, payloads=False).where("type <> 'damaged'")
            .select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), number("refers_to").alias("refers_to")))
