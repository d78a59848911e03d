"""WARC archives of web pages: writing with revisit records, and a salvage reader.

Archives are written by Spark's text writer, so they land in any file system Spark
knows and a repeated task leaves no half-written file.  Every record is a gzip member of
its own, so damage costs no more than the records it touches.  Equal payloads are stored
once; the other records refer to that one.

The reader checks every record: version line, header, declared length, closing line
ends and block digest.  Where a check fails, it looks for the next version line (or
compressed member) that starts a valid record, goes on from there, and reports the
bytes in between as a gap.
"""

from __future__ import annotations

import logging
import re
import zlib
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aetriage.llm.texts import with_columns
from aetriage.session import work_dir

RECORD_SCHEMA = ("file string, member long, offset long, length long, problem string, "
                 "record_id string, record_type string, target_uri string, refers_to string, "
                 "payload_digest string, payload_length long, payload binary")

GAP_COLUMNS = ["file", "member", "offset", "length", "problem"]

log = logging.getLogger(__name__)

_MEMBER = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_HEADER_END = re.compile(rb"\r\n(?:\r\n|(?=WARC/1\.[01]\r\n))")


def _header(*fields: tuple[str, Column]) -> Column:
    """Header lines; a null value leaves its line out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"),
                                          F.lit("\r\n")), F.lit("")) for name, value in fields],
                    F.lit("\r\n"))


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(wbits=31)
    return packer.compress(data) + packer.flush()


def _compressed(batch: pa.RecordBatch) -> list[pa.Array]:
    """Every record as a gzip member without its last byte, a zero that the writer adds.

    A member ends with the high byte of its size, which is zero below 16 MB.  A larger
    record is followed by an empty member, which ends with a zero as well.
    """
    members = (_gzip(value.as_buffer()) for value in batch.column(0))
    return [pa.array([(m if m[-1] == 0 else m + _gzip(b""))[:-1] for m in members], pa.binary())]


def write_archives(spark: SparkSession, pages: DataFrame, folder: str,
                   date: str = "1970-01-01T00:00:00Z", least_shared: int = 1000,
                   records_per_file: int = 2000) -> None:
    """Write one gzip-compressed record per row of ``page_id, url, html`` to a new folder.

    A null page has an empty payload.  Of equal payloads of ``least_shared`` bytes or
    more, that of the largest ``page_id`` is stored, and the others become revisit
    records.  ``date`` is the capture time.  White space and control characters,
    which no address may hold, are percent-encoded or dropped.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id", F.regexp_replace(F.regexp_replace("url", r"[\x00-\x1f\x7f]", ""), " ", "%20")
        .alias("url"), payload.alias("payload"), F.octet_length(payload).alias("bytes"),
        F.sha1(F.encode(payload, "UTF-8")).alias("digest"))
    stored = f"{folder}-stored"
    rows.where(F.col("bytes") >= least_shared).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("page_id").alias("copies")).where(
        "copies > 1").select("digest", "original").write.parquet(stored)
    rows = rows.join(spark.read.parquet(stored), "digest", "left").withColumn(
        "original", F.when((F.col("original") != F.col("page_id"))
                           & (F.col("bytes") >= least_shared), F.col("original")))
    again = F.col("original").isNotNull()

    def name(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(page).cast("string"), F.lit(">"))

    block = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        _header(("Content-Type", F.lit("text/html; charset=utf-8")),
                ("Content-Length", F.col("bytes"))),
        F.when(again, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header(("WARC-Type", F.when(again, "revisit").otherwise("response")),
                ("WARC-Record-ID", name("page_id")), ("WARC-Date", F.lit(date)),
                ("WARC-Target-URI", F.col("url")),
                ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
                ("WARC-Block-Digest", F.concat(F.lit("sha1:"),
                                               F.sha1(F.encode("block", "UTF-8")))),
                ("WARC-Refers-To", F.when(again, name("original"))),
                ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/"
                                               "identical-payload-digest")),
                ("Content-Type", F.lit("application/http;msgtype=response")),
                ("Content-Length", F.octet_length("block"))),
        "block", F.lit("\r\n\r\n"))
    with_columns(rows.withColumn("block", block).select(record.alias("record")), "record",
                 "member binary", _compressed, keep=[]).select(
        F.col("member").cast("string")).write.option("compression", "none").option(
        "lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(folder)


def _members(data: bytes) -> Iterator[tuple[int, bytes, str | None, int]]:
    """Start, content, problem and end of every compressed member; plain data is one."""
    at = 0
    while at < len(data):
        if not data.startswith(_MEMBER, at):
            plain = _VERSION.match(data, at)
            following = data.find(_MEMBER, at + 1)
            while following >= 0 and not _opens(data, following):
                following = data.find(_MEMBER, following + 1)
            stop = len(data) if plain and at == 0 or following < 0 else following
            yield at, data[at:stop], None if plain else "no member or version line", stop
            at = stop
            continue
        reader, parts, problem = zlib.decompressobj(31), [], None
        position = at
        try:
            while position < len(data) and not reader.eof:
                parts.append(reader.decompress(data[position:position + (1 << 16)]))
                position += 1 << 16
            if not reader.eof:
                problem = "member cut short"
        except zlib.error as error:
            problem = str(error)
        stop = min(position, len(data)) - len(reader.unused_data)
        if problem:
            stop = data.find(_MEMBER, at + 1)
            while stop >= 0 and not _opens(data, stop):
                stop = data.find(_MEMBER, stop + 1)
            stop = stop if stop >= 0 else len(data)
        yield at, b"".join(parts), problem, stop
        at = stop


def _opens(data: bytes, at: int) -> bool:
    """Whether a compressed member with a version line starts here."""
    try:
        return bool(_VERSION.match(zlib.decompressobj(31).decompress(data[at:at + 4096], 64)))
    except zlib.error:
        return False


def _fields(head: bytes) -> dict[str, str]:
    lines = (x.partition(b":") for x in head.split(b"\r\n")[1:])
    return {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace")
            for k, _, v in lines}


def _record_at(data: bytes, at: int) -> tuple[dict[str, str], bytes, int] | str:
    """Header fields, block and end of the record that starts here, or what is wrong."""
    if not _VERSION.match(data, at):
        return "no version line"
    found = _HEADER_END.search(data, at)
    if not found or found.end() - found.start() < 4:
        return "header without end"
    head = found.start()
    fields = _fields(data[at:head])
    if not fields.get("content-length", "").isdecimal():
        return "no content length"
    stop = head + 4 + int(fields["content-length"])
    if data[stop:stop + 4] != b"\r\n\r\n":
        return "wrong content length"
    block = data[head + 4:stop]
    method, _, digest = fields.get("warc-block-digest", "").partition(":")
    if method == "sha1" and len(digest) == 40 and sha1(block).hexdigest() != digest.lower():
        return "wrong block digest"
    return fields, block, stop + 4


def salvage(data: bytes) -> Iterator[tuple]:
    """All valid records of one archive and the gaps between them, in order.

    Rows are those of ``RECORD_SCHEMA`` without the file.  Offsets count within the
    uncompressed content of the member that starts at ``member``.  A gap has a
    ``problem`` and no record fields.  Where a member itself is damaged, its gap has no
    offset, and its length counts bytes of the archive from ``member`` on.
    """
    for member, content, problem, end in _members(data):
        at = 0
        while at < len(content):
            found = _record_at(content, at)
            if isinstance(found, str):
                following = _VERSION.search(content, at + 1)
                while following and isinstance(_record_at(content, following.start()), str):
                    following = _VERSION.search(content, following.start() + 1)
                stop = following.start() if following else len(content)
                yield (member, at, stop - at, found, *[None] * 7)
                at = stop
                continue
            fields, block, stop = found
            head, _, payload = block.partition(b"\r\n\r\n")
            if not block.startswith(b"HTTP/"):
                head, payload = b"", block
            size = _fields(head).get("content-length", "")
            yield (member, at, stop - at, None, fields.get("warc-record-id"),
                   fields.get("warc-type"), fields.get("warc-target-uri"),
                   fields.get("warc-refers-to"), fields.get("warc-payload-digest"),
                   int(size) if size.isdecimal() else len(payload), payload)
            at = stop
        if problem:
            yield (member, None, end - member, problem, *[None] * 7)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records and gaps of all archives in a folder; a task holds one archive at a time."""
    schema = pa.schema([pa.field(n, {"string": pa.string(), "long": pa.int64(),
                                     "binary": pa.binary()}[t])
                        for n, t in (c.split() for c in RECORD_SCHEMA.split(", "))])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def run(batches):
        for batch in batches:
            for path, data in zip(batch.column(0), batch.column(1)):
                rows = []
                for row in salvage(data.as_py()):
                    rows.append((path.as_py(), *row))
                    if len(rows) == 1000:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)
    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(
        run, RECORD_SCHEMA)


def list_records(spark: SparkSession, folder: str) -> DataFrame:
    """What each page record of the archives in ``folder`` says, without its payload.

    Gaps are written to ``<folder>-gaps``, and their number is logged.
    """

    def page(field: str) -> Column:
        return F.regexp_extract(field, r"^<urn:page:(-?\d+)>$", 1).cast("bigint")

    revisit = F.col("record_type") == "revisit"
    read_archives(spark, folder).select(
        *GAP_COLUMNS, page("record_id").alias("page_id"),
        F.when(revisit, F.col("payload_length")).otherwise(F.octet_length("payload"))
        .cast("bigint").alias("payload_bytes"),
        F.when(revisit, F.substring_index("payload_digest", ":", -1)).otherwise(F.sha1("payload"))
        .alias("payload_digest"),
        "record_type", F.when(revisit, page("refers_to")).alias("refers_to")).write.parquet(
        f"{folder}-records")
    rows = spark.read.parquet(f"{folder}-records")
    rows.where("problem is not null").select(*GAP_COLUMNS).write.parquet(f"{folder}-gaps")
    gaps = spark.read.parquet(f"{folder}-gaps").count()
    if gaps:
        log.warning("%d gaps in the archives; see %s-gaps", gaps, folder)
    return rows.where("problem is null").drop(*GAP_COLUMNS)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list what each record says."""
    folder = work_dir(spark, "warc")
    write_archives(spark, spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return list_records(spark, folder)
