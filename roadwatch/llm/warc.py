"""Web archives: writing pages as WARC records and reading them back.

Long records are split into segments, and HTTP bodies use chunked transfer framing.  Reading groups
the continuation segments by the record they belong to, puts them in order, verifies the total length,
and decodes the framing.  A page whose payload equals another's is stored as a revisit: of equal
payloads, the one with the largest page id is kept as the response and the others refer to it.

Archives are written and read by Spark's own file sources, so they can lie on any storage that Spark
reaches.  A null page is archived as an empty one and a null address as an empty string.  Equal rows
come back as one page, and no pages give an empty result.  A record whose segments are incomplete, or
whose payload doesn't match its digest, raises an error that names it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.corpus import read_table
from roadwatch.session import run_folder

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
HEADER_BYTES = 1 << 10    # room for the header fields of a record, when files are limited by bytes
FILE_BYTES = 256 << 20    # records of an archive file before compression; each file is read as a whole

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_RECORDS = pa.schema([
    ("record_id", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
    ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("segment", pa.int32()), ("total_length", pa.int64()),
    ("block", pa.binary())])
_RECORDS_SQL = ("record_id string, page_id long, url string, record_type string, refers_to long, payload_digest string, "
                "segment int, total_length long, block binary")


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [b"%x\r\n%s\r\n" % (len(part), part) for at in range(0, len(payload), size) if (part := payload[at:at + size])]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        if len(parts[-1]) != size or body[line + 2 + size:line + 4 + size] != b"\r\n":
            raise ValueError("a chunk ends early")
        at = line + 4 + size


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items()] + [f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def page_records(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None,
                 segment_bytes: int = SEGMENT_BYTES) -> list[bytes]:
    """The WARC records of one page: a revisit, or a response in as many segments as it needs."""
    def name(page: int | None) -> str:
        return f"<urn:page:{'' if page is None else page}:{digest}>"

    fields = {"WARC-Type": "response", "WARC-Record-ID": name(page_id), "WARC-Target-URI": "".join(url.splitlines()),
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        return [_record(fields | {"WARC-Type": "revisit", "WARC-Refers-To": name(refers_to)},
                        _HTTP + b"Content-Length: %d\r\n\r\n" % len(payload))]
    block = _HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= segment_bytes:
        return [_record(fields, block)]
    cuts = [block[at:at + segment_bytes] for at in range(0, len(block), segment_bytes)]
    records = [_record(fields | {"WARC-Segment-Number": 1}, cuts[0])]
    for number, cut in enumerate(cuts[1:], 2):
        more = {"WARC-Type": "continuation", "WARC-Record-ID": f"{name(page_id)[:-1]}:{number}>",
                "WARC-Segment-Origin-ID": name(page_id), "WARC-Segment-Number": number}
        records.append(_record(more | ({"WARC-Segment-Total-Length": len(block)} if number == len(cuts) else {}), cut))
    return records


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES,
                   file_bytes: int = FILE_BYTES) -> None:
    """Write ``pages(page_id, url, html)`` as gzip-compressed WARC files under ``path``.

    Payloads shorter than ``least_revisit_bytes`` are always stored as responses.  A file ends after as many
    records as surely fit into ``file_bytes``, if need be between two segments of a page.
    """
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).cast("binary").alias("payload")
                         ).withColumn("digest", F.sha1("payload"))
    equal = (pages.where(F.octet_length("payload") >= least_revisit_bytes).groupBy("digest")
             .agg(F.max("page_id").alias("response"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))

    @F.arrow_udf("array<binary>")
    def records(*columns: pa.Array) -> pa.Array:
        rows = zip(*[c.to_pylist() for c in columns])
        return pa.array([page_records(page, url, payload, base64.b32encode(bytes.fromhex(digest)).decode(), other, segment_bytes)
                         for page, url, payload, digest, other in rows], pa.list_(pa.binary()))

    refers_to = F.when(F.col("response") != F.col("page_id"), F.col("response"))
    written = pages.join(equal, "digest", "left").select(records("page_id", "url", "payload", "digest", refers_to).alias("records")).select(
        F.explode("records").alias("record"))
    # Spark's text files end each value with a line feed, which is the last byte of a record.
    lines = written.select(F.substring("record", F.lit(1), F.octet_length("record") - 1).cast("string").alias("value"))
    most = max(1, file_bytes // (segment_bytes + HEADER_BYTES))
    lines.write.option("compression", "gzip").option("maxRecordsPerFile", most).text(path)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of each record."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def _page_of(record_id: str | None) -> int | None:
    page = (record_id or "").strip("<>").split(":")[2:3]
    return int(page[0]) if page and page[0] else None


def read_records(spark: SparkSession, path: str, segmented: bool) -> DataFrame:
    """The archives' whole records, or the segments of records that were split."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for fields, block in parse_records(gzip.open(io.BytesIO(content.as_buffer()))):
                    if ("warc-segment-number" in fields) != segmented:
                        continue
                    origin = fields.get("warc-segment-origin-id", fields["warc-record-id"])
                    total = fields.get("warc-segment-total-length")
                    rows.append({
                        "record_id": origin, "page_id": _page_of(origin), "url": fields.get("warc-target-uri"),
                        "record_type": fields["warc-type"], "refers_to": _page_of(fields.get("warc-refers-to")),
                        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                        "segment": int(fields.get("warc-segment-number", 1)), "total_length": int(total) if total else None, "block": block})
                    size += len(block)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, _RECORDS)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORDS)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, _RECORDS_SQL)


def reassembled(segments: DataFrame) -> DataFrame:
    """One record from the segments of each origin, in order; fails unless they have the total length."""
    ordered = F.array_sort(F.collect_set(F.struct("segment", "block")))
    whole = segments.groupBy("record_id").agg(
        *[F.max(c).alias(c) for c in ("page_id", "url")], F.lit("response").alias("record_type"), F.max("refers_to").alias("refers_to"),
        F.max("payload_digest").alias("payload_digest"), F.max("total_length").alias("total_length"), ordered.alias("parts"))
    found = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + F.octet_length(p["block"]))
    error = F.raise_error(F.concat(F.lit("segments are missing from "), "record_id"))
    block = F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p["block"])), ""))
    return whole.withColumn("block", F.when((found == F.col("total_length")).eqNullSafe(True), block).otherwise(error.cast("binary")))


def _payload(record: Column, block: Column, digest: Column, record_type: Column) -> Column:
    """Payload and its length; a revisit has the length that its HTTP header states."""
    @F.arrow_udf("struct<payload:binary,payload_bytes:bigint>")
    def of(*columns: pa.Array) -> pa.Array:
        payloads, sizes = [], []
        for record_id, data, stated, kind in zip(*[c.to_pylist() for c in columns]):
            head, _, body = data.partition(b"\r\n\r\n")
            fields = dict(line.lower().split(b": ", 1) for line in head.split(b"\r\n")[1:])
            if kind == "revisit":
                payloads.append(None)
                sizes.append(int(fields[b"content-length"]))
                continue
            payload = unchunked(body) if fields.get(b"transfer-encoding") == b"chunked" else body
            if stated and base64.b32encode(hashlib.sha1(payload).digest()).decode() != stated:
                raise ValueError(f"the payload of {record_id} doesn't match its digest")
            payloads.append(payload)
            sizes.append(len(payload))
        return pa.StructArray.from_arrays([pa.array(payloads, pa.binary()), pa.array(sizes, pa.int64())], ["payload", "payload_bytes"])

    return of(record, block, digest, record_type)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload)`` of each record."""
    columns = ["record_id", "page_id", "url", "record_type", "refers_to", "payload_digest", "block"]
    records = read_records(spark, path, segmented=False).select(columns).union(
        reassembled(read_records(spark, path, segmented=True)).select(columns))
    found = _payload(F.col("record_id"), F.col("block"), F.col("payload_digest"), F.col("record_type"))
    return records.withColumn("found", found).select(*columns[1:-1], "found.payload_bytes", "found.payload")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, and list what the archives hold."""
    path = f"{run_folder(spark, 'archives')}/warc"
    write_archives(read_table(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").distinct()
