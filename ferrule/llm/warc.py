"""Web archives: writing pages as WARC records and salvaging records from damaged files.

Pages are written with Spark's own writer, so files land on any shared file
system and a lost task is simply repeated. A page whose payload another page
already has becomes a revisit record without a body.

The reader checks the length and digest of every record. Where a check fails it
searches for the next version line or gzip member, goes on from there, and
reports the bytes in between as a gap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.llm.common import broadcast_within, durable
from ferrule.session import read_table, scratch_path

END = "\r\n\r\n"
# Payloads below this size are always stored in full.
SMALLEST_SHARED = 100
RECORDS_PER_FILE = 5000
# Bytes of payload that the reader hands on at a time.
BATCH_BYTES = 16 << 20

RECORD = (
    "file string, offset bigint, length bigint, type string, id string, refers_to string, uri string, "
    "digest string, payload_bytes bigint, payload binary, gap string"
)

_HEAD = re.compile(rb"[^\r\n]*+(?:\r\n[A-Za-z0-9-]++:[^\r\n]*+)*+")
_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")


def write_archive(pages: DataFrame, path: str) -> None:
    """Writes one record for each page (page_id, url, html) to files under ``path``.

    Of equal payloads of at least ``SMALLEST_SHARED`` bytes the smallest
    page_id is stored, the others point to it. A null html is an empty payload;
    a null url or page_id leaves its field out.
    """
    payload = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "url", payload.alias("body"), F.sha2(payload.cast("binary"), 256).alias("digest"), F.octet_length(payload).alias("size"))
    shared = sized.filter(F.col("size") >= SMALLEST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    known = broadcast_within(durable(shared.filter("n > 1").drop("n")), 100)
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(END))
    block = F.concat(http, F.when(again, F.lit("")).otherwise(F.col("body")))
    field = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"\r\n{name}: "), value)).otherwise(F.lit(""))
    urn = lambda page: F.concat(F.lit("<urn:page:"), page, F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, F.lit("revisit")).otherwise(F.lit("response")),
        field("WARC-Record-ID", urn(F.col("page_id").cast("string"))),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        field("WARC-Refers-To", F.when(again, urn(F.col("first").cast("string")))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        field("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2(F.col("block").cast("binary"), 256))),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block"), F.lit(END), F.col("block"),
    )
    records = sized.join(known, "digest", "left").withColumn("block", block).select(record.alias("value"))
    records.write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _fields(head: bytes) -> dict[str, str]:
    """Header fields below the first line; none if any line isn't a field, as where a header was cut off."""
    if not _HEAD.fullmatch(head):
        return {}
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _member(data: bytes, at: int) -> tuple[bytes, int] | str:
    """What the gzip member at ``at`` holds and where it ends, or what is wrong with it."""
    member = zlib.decompressobj(wbits=31)
    try:
        plain = member.decompress(memoryview(data)[at:])
    except zlib.error:
        return "broken gzip member"
    return (plain, len(data) - len(member.unused_data)) if member.eof else "cut gzip member"


def _record(data: bytes, at: int) -> tuple[dict, int] | str:
    """The record at ``at`` and where it ends, or what is wrong with it."""
    if not re.match(rb"WARC/1\.[01]\r\n", data[at : at + 10]):
        return "no version line"
    split = data.find(b"\r\n\r\n", at)
    fields = _fields(data[at:split]) if split >= 0 else {}
    if not fields.get("content-length", "").isdigit():
        return "no content length"
    start, end = split + 4, split + 4 + int(fields["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        return "wrong content length"
    block = data[start:end]
    said = fields.get("warc-block-digest", "")
    if said.startswith("sha256:") and said[7:] != hashlib.sha256(block).hexdigest():
        return "wrong digest"
    return fields | {"block": block}, end + 4


def salvage(data: bytes) -> Iterator[tuple[int, int, dict | None, str | None]]:
    """(start, end, record, None) for every sound record and (start, end, None, reason) for every gap.

    All records and gaps inside a gzip member have the member's start and end.
    """
    at, lost, reason = 0, None, None
    while at < len(data):
        packed = data[at : at + 3] == b"\x1f\x8b\x08"
        found = _member(data, at) if packed else _record(data, at)
        if isinstance(found, str):
            if lost is None:
                lost, reason = at, found
            onward = _START.search(data, at + 1)
            at = onward.start() if onward else len(data)
            continue
        if lost is not None:
            yield lost, at, None, reason
            lost = None
        if packed:
            for _, _, record, gap in salvage(found[0]):
                yield at, found[1], record, gap
        else:
            yield at, found[1], found[0], None
        at = found[1]
    if lost is not None:
        yield lost, len(data), None, reason


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every sound record of the files under ``path``, and a row with ``gap`` set for each damaged stretch.

    One task reads one file at a time; archives are usually cut at a gigabyte.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [x.split()[0] for x in RECORD.split(", ")]
        page = lambda urn: urn.removeprefix("<urn:page:").removesuffix(">") if urn else None
        for frame in frames:
            for file, data in zip(frame["path"], frame["content"], strict=True):
                rows, held = [], 0
                for start, end, r, gap in salvage(data):
                    if r is None:
                        rows.append((file, start, end - start, *[None] * 7, gap))
                        continue
                    http, _, body = r["block"].partition(b"\r\n\r\n")
                    size = _fields(http).get("content-length", "")
                    rows.append((
                        file, start, end - start, r.get("warc-type"), page(r.get("warc-record-id")), page(r.get("warc-refers-to")), r.get("warc-target-uri"),
                        r.get("warc-payload-digest", "").removeprefix("sha256:") or None, int(size) if size.isdigit() else len(body), body, None,
                    ))
                    held += len(body)
                    if held > BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(run, RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to a new archive in the shared scratch folder and describes what is read back."""
    path = scratch_path(spark, "warc")
    write_archive(read_table(spark, root, "pages"), path)
    records = read_archive(spark, path).filter("gap is null")
    digest = F.when(F.col("type") == "revisit", F.col("digest")).otherwise(F.sha2("payload", 256))
    return records.select(
        F.col("id").cast("bigint").alias("page_id"), "payload_bytes", digest.alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("refers_to").cast("bigint").alias("refers_to"),
    )
