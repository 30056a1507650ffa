"""Web archives: writing pages as WARC records and reading archives back whole.

Long records are written in segments. The reader frames records by their
declared lengths, groups continuation records by the identifier of the record
they continue, orders them by segment number, checks the declared total length
and decodes chunked transfer framing. Archives go through Spark's own writer
and reader, so they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.llm.tables import read_table
from punchcard.session import scratch_path

# Shorter payloads are always stored in full.
LEAST_REVISIT_BYTES = 100
SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
RECORDS_PER_FILE = 5000
BATCH_BYTES = 4 << 20
SALTS = 16

CAPTURED = "2020-01-01T00:00:00Z"

PARSED_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
    "segment int, total_length long, block binary"
)


def chunked(payload: bytes) -> bytes:
    """A payload in HTTP/1.1 chunks."""
    parts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of an HTTP/1.1 chunked body; None if its framing is broken."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        at = end + 2
        if end < 0 or at + size > len(body):
            return None
        if not size:
            return b"".join(parts)
        parts.append(body[at : at + size])
        at += size + 2


def record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    """One WARC record with its closing blank lines."""
    lines = [b"WARC/1.1", *(f"{name}: {value}".encode() for name, value in fields), b"Content-Length: %d" % len(block)]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


def page_records(record_id: str, url: str, digest: str, payload: bytes, original: str | None) -> Iterator[bytes]:
    """A page as one response or revisit record, with continuation records if it is long."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    fields = [("WARC-Date", CAPTURED), ("WARC-Target-URI", url), ("WARC-Payload-Digest", f"sha256:{digest}")]
    http = ("Content-Type", "application/http; msgtype=response")
    if original is not None:
        profile = ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        known = [("WARC-Type", "revisit"), ("WARC-Record-ID", record_id), ("WARC-Refers-To", original), profile]
        yield record([*known, *fields, http], head)
        return
    block = head + chunked(payload)
    parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    number = [("WARC-Segment-Number", "1")] if len(parts) > 1 else []
    yield record([("WARC-Type", "response"), ("WARC-Record-ID", record_id), *fields, http, *number], parts[0])
    for k, part in enumerate(parts[1:], 2):
        continued = [
            ("WARC-Type", "continuation"),
            ("WARC-Record-ID", f"{record_id[:-1]}:{k}>"),
            ("WARC-Segment-Origin-ID", record_id),
            ("WARC-Segment-Number", str(k)),
            *fields[:2],
        ]
        if k == len(parts):
            continued.append(("WARC-Segment-Total-Length", str(len(block))))
        yield record(continued, part)


def record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """WARC records of pages (record_id, url, digest, payload, original), each without its last line feed."""
    for batch in batches:
        found, size = [], 0
        for page in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for written in page_records(*page):
                found.append(written[:-1])
                size += len(written)
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])
                found, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write pages as gzip-compressed WARC files into the new folder ``path``.

    Needs ``page_id``, ``url`` and ``html``; other columns are ignored, null html
    counts as empty. Of equal payloads of 100 bytes or more the page with the
    smallest page_id is stored in full and the others as revisits of it.
    Record identifiers hold the page_id and the payload's digest.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    digested = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    slim = digested.filter(F.octet_length("payload") >= LEAST_REVISIT_BYTES).select("page_id", "digest")
    # A payload's first page goes out once per salt: many pages may share one payload.
    firsts = slim.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    revisits = (
        slim.distinct()
        .withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
        .join(firsts.withColumn("salt", salts), ["digest", "salt"])
        .filter("page_id <> first_id")
        .select("page_id", "digest", "first_id")
    )

    def urn(page_id: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(":"), "digest", F.lit(">"))

    rows = digested.join(revisits, ["page_id", "digest"], "left").select(
        urn("page_id").alias("record_id"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20").alias("url"),
        "digest",
        "payload",
        F.when(F.col("first_id").isNotNull(), urn("first_id")).alias("original"),
    )
    lines = rows.mapInArrow(record_batches, "record binary").select(F.col("record").cast("string"))
    lines.write.option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parsed_records(data: bytes) -> Iterator[tuple]:
    """All records of one archive's bytes, in PARSED_SCHEMA's order; a cut-off last record is left out."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0 and (end := data.find(b"\r\n\r\n", at)) >= 0:
        fields = {}
        for line in data[at:end].decode("utf-8", "replace").split("\r\n")[1:]:
            name, _, value = line.partition(":")
            fields[name.strip().lower()] = value.strip()
        start = end + 4
        at = start + int(fields.get("content-length", 0))
        if at > len(data):
            return
        total = fields.get("warc-segment-total-length")
        yield (
            fields.get("warc-segment-origin-id", fields.get("warc-record-id")),
            fields.get("warc-type"),
            fields.get("warc-target-uri"),
            fields.get("warc-refers-to"),
            fields.get("warc-payload-digest"),
            int(fields.get("warc-segment-number", 0)),
            int(total) if total else None,
            data[start:at],
        )


def gunzipped(data: bytes) -> bytes:
    """Contents of a gzip file of any number of members; other data as it is."""
    parts = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data))
        data = member.unused_data
    return b"".join(parts) if parts else data


def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string()] * 5 + [pa.int32(), pa.int64(), pa.binary()]
    names = [field.split()[0] for field in PARSED_SCHEMA.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names)

    for batch in batches:
        for content in batch.column(0):
            rows, size = [], 0
            for row in parsed_records(gunzipped(content.as_py())):
                rows.append(row)
                size += len(row[-1])
                if size >= BATCH_BYTES:
                    yield batch_of(rows)
                    rows, size = [], 0
            yield batch_of(rows)


def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the HTTP message in the last column by its payload; null if its framing is broken."""
    for batch in batches:
        payloads = []
        for message in batch.column(batch.num_columns - 1).to_pylist():
            head, _, body = (message or b"").partition(b"\r\n\r\n")
            is_chunked = b"transfer-encoding: chunked" in head.lower()
            payloads.append(unchunked(body) if is_chunked and body else body)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(payloads, pa.binary())], batch.schema.names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files under ``path``, put together from their segments.

    Returns record_id, record_type, target_uri, refers_to, payload_digest (as
    declared), complete, payload. A record is complete when its segments are
    all there and add up to the declared total length; the payload of an
    incomplete record is null. Records stored twice come out twice. A file is
    read in one piece and so has to fit into a task's memory.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    parsed = files.mapInArrow(parse_batches, PARSED_SCHEMA)
    part = F.struct("segment", F.col("block").cast("string").alias("block"))
    first = F.col("segment") <= 1
    joined = parsed.groupBy("record_id").agg(
        *[F.max(F.when(first, F.col(c))).alias(c) for c in ("record_type", "target_uri", "refers_to", "payload_digest")],
        F.max("total_length").alias("total_length"),
        F.max("segment").alias("segments"),
        F.count_if(first).alias("copies"),
        F.array_sort(F.collect_set(part)).alias("parts"),
    )
    message = F.array_join("parts.block", "").cast("binary")
    found = joined.withColumn("message", message).withColumn(
        "complete",
        (F.greatest("segments", F.lit(1)) == F.size("parts"))
        & ((F.col("segments") == 0) | F.coalesce(F.octet_length("message") == F.col("total_length"), F.lit(False))),
    )
    named = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "complete"]
    one_each = found.select(
        *named, F.when(F.col("complete"), F.col("message")).alias("payload"), F.explode(F.expr("array_repeat(1, int(copies))"))
    ).drop("col")
    schema = ", ".join(f"{n} string" for n in named[:-1]) + ", complete boolean, payload binary"
    return one_each.mapInArrow(decode_batches, schema)


def page_of(record_id: str) -> Column:
    return F.regexp_extract(record_id, "^<urn:page:(-?[0-9]+):", 1).try_cast("bigint")


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole ``pages`` table, read the archives back and report every page's record."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    records = read_archives(spark, path).select(
        page_of("record_id").alias("page_id"),
        "record_id",
        "record_type",
        "refers_to",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    # A revisit holds no payload; its size and digest are those of the record that it refers to.
    # Other records are looked up by their own name, which spreads them over all tasks.
    originals = records.filter("record_type = 'response'").select(
        F.col("record_id").alias("holder"), F.struct("payload_bytes", "payload_digest").alias("original")
    )
    held = records.withColumn("holder", F.coalesce("refers_to", "record_id"))
    found = held.join(originals.dropDuplicates(["holder"]), "holder", "left")
    return found.select(
        "page_id",
        F.coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("original.payload_digest", "payload_digest").alias("payload_digest"),
        "record_type",
        page_of("refers_to").alias("refers_to"),
    )
