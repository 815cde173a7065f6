"""Web archives: pages written as WARC records and assembled back into captures.

A capture is a transaction of three records. The response (or a revisit, if the
archive already holds an equal payload) has an id; the request and the metadata
record name that id in ``WARC-Concurrent-To``. Reading joins the three through
this id and gives one nested row per capture, wherever its records lie.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Shorter payloads are always stored, even if they repeat.
LEAST_REVISIT_BYTES = 1_000
#: Captures in one archive file at most, and about how many bytes of payloads. A reader
#: holds a file in memory as it is stored, compressed.
CAPTURES_PER_FILE = 2_000
BYTES_PER_FILE = 128 << 20
#: Bytes that are unpacked at a time, and payload bytes passed on at a time.
_PIECE_BYTES, _BATCH_BYTES = 1 << 18, 8 << 20

_END = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_FIELDS = (
    "record_type string, record_id string, concurrent_to string, target_uri string, "
    "payload_digest string, payload_bytes long, payload binary, page_id long, refers_to long, refers_to_record string"
)


def _urn(*parts: Column) -> Column:
    """A record id made from the parts."""
    name = F.md5(F.concat_ws("\n", *(F.coalesce(p.cast("string"), F.lit("")) for p in parts)))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(kind: Column | str, record_id: Column, headers: list[Column], block: Column) -> Column:
    """A record without the two line ends that close it. Null headers are left out."""
    kind = kind if isinstance(kind, Column) else F.lit(kind)
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: "), record_id),
        *headers,
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(_END), block)


def _captures_per_file(pages: DataFrame, most: int) -> int:
    """As many captures as give about ``BYTES_PER_FILE``.

    Pages are weighed by their size, so that files of mostly large pages stay small too.
    """
    size = F.octet_length("html").cast("double")
    typical = pages.agg(F.try_divide(F.sum(size * size), F.sum(size))).first()[0] or 1
    return max(1, min(most, int(BYTES_PER_FILE / typical)))


def write_archives(
    pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", captures_per_file: int = CAPTURES_PER_FILE
) -> None:
    """Write a request, a response or revisit, and a metadata record per page.

    ``pages`` has ``page_id``, ``url`` and ``html``; the payload is the html in
    UTF-8. Of the pages with an equal payload of ``LEAST_REVISIT_BYTES`` and
    more, the one with the largest id holds it and the others revisit it: they name
    its record in ``WARC-Refers-To``, and its page in their metadata.
    ``path`` is a folder that all executors reach. The files are gzip streams.

    A null html is an empty payload. A null url has no target; line ends in a
    url are percent-encoded. A page without an id never revisits. Rows equal in
    all three columns are one capture. An empty table writes no records.
    """
    html = F.coalesce("html", F.lit(""))
    plain = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")).alias("url"),
        html.alias("html"),
        F.sha1(html.cast("binary")).alias("digest"),
        F.octet_length(html).cast("long").alias("size"),
    )
    # Only payloads that repeat are joined: a partial count makes one row of each.
    holders = (
        plain.where(F.col("size") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max(F.struct("page_id", "url")).alias("held"), F.count("page_id").alias("times"))
        .where("times > 1")
        .select("digest", F.col("held.page_id").alias("holder"), _urn(F.col("held.page_id"), F.col("held.url"), F.col("digest")).alias("held_in"))
    )
    known = plain.join(holders, "digest", "left").withColumn(
        "refers_to", F.when(F.col("page_id") < F.col("holder"), F.col("holder"))
    )
    revisit = F.col("refers_to").isNotNull()
    response_id = _urn(F.col("page_id"), F.col("url"), F.col("digest"))
    target = F.concat(F.lit("WARC-Target-URI: "), F.col("url"))
    when = F.lit(f"WARC-Date: {date}")
    together = F.concat(F.lit("WARC-Concurrent-To: "), F.col("id"))
    http = F.lit("Content-Type: application/http")
    response_head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("size").cast("string"),
        F.lit(_END),
    )
    fields = F.concat_ws(
        "\r\n",
        F.concat(F.lit("page-id: "), F.col("page_id").cast("string")),
        F.concat(F.lit("refers-to-page-id: "), F.col("refers_to").cast("string")),
    )
    records = F.array(
        _record(
            "request",
            _urn(F.col("id"), F.lit("request")),
            [when, target, together, http],
            F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1"), F.lit(_END)),
        ),
        _record(
            F.when(revisit, "revisit").otherwise("response"),
            F.col("id"),
            [
                when,
                target,
                http,
                F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
                F.when(revisit, F.lit(f"WARC-Profile: {_REVISIT_PROFILE}")),
                F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), F.col("held_in"))),
            ],
            F.concat(response_head, F.when(revisit, "").otherwise(F.col("html"))),
        ),
        _record(
            "metadata",
            _urn(F.col("id"), F.lit("metadata")),
            [when, target, together, F.lit("Content-Type: application/warc-fields")],
            fields,
        ),
    )
    (
        known.withColumn("id", response_id)
        .select(F.explode(records).alias("value"))
        .write.option("lineSep", _END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", 3 * _captures_per_file(pages, captures_per_file))
        .text(path)
    )


def parse_records(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, in lower case, and block of each record. Content-Length rules.

    The archive comes in pieces of any size; only the current record is held.
    """
    pieces = iter(pieces)
    held = bytearray()

    def fill(size: int) -> bool:
        while len(held) < size:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while True:
        looked = 0
        while (head := held.find(_END.encode(), looked)) < 0:
            looked = max(0, len(held) - 3)
            if not fill(len(held) + 1):
                return
        lines = held[:head].decode("utf-8").split("\r\n")
        headers = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines[1:])}
        start = head + 4
        end = start + int(headers["content-length"])
        fill(end + 4)
        yield headers, bytes(held[start:end])
        del held[: end + 4]


def _unzip(data: bytes) -> Iterator[bytes]:
    """The content of one or several gzip members, or the data if it is plain."""
    view = memoryview(data)
    member = zlib.decompressobj(31) if data[:2] == b"\x1f\x8b" else None
    for at in range(0, len(view), _PIECE_BYTES):
        piece = bytes(view[at : at + _PIECE_BYTES])
        while member and piece:
            yield member.decompress(piece)
            piece = member.unused_data
            if member.eof:
                member = zlib.decompressobj(31)
        if not member:
            yield piece


def _measured(headers: dict[str, str], payload: bytes, size: int) -> str:
    """The payload's SHA-1. Fails if it or the size is not what the headers say."""
    sha1 = hashlib.sha1(payload)
    said = headers.get("warc-payload-digest", "")
    # Archives write the digest in base 16 or 32.
    known = sha1.hexdigest(), base64.b32encode(sha1.digest()).decode().lower()
    if len(payload) != size or said.startswith("sha1:") and said[5:].lower() not in known:
        raise ValueError(f"The payload of record {headers['warc-record-id']} is damaged")
    return sha1.hexdigest()


def _row(headers: dict[str, str], block: bytes) -> tuple:
    kind = headers["warc-type"]
    size = payload = page = refers = None
    if kind in ("response", "revisit"):
        head, _, payload = block.partition(b"\r\n\r\n")
        size = int(re.search(rb"(?i)\ncontent-length: *(\d+)", head)[1])
    if kind == "metadata":
        fields = dict(line.split(": ", 1) for line in block.decode().split("\r\n") if line)
        page, refers = (int(v) if (v := fields.get(k)) else None for k in ("page-id", "refers-to-page-id"))
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind == "response":
        digest, size = _measured(headers, payload, size), len(payload)
    else:
        payload = None
    return (
        kind, headers["warc-record-id"], headers.get("warc-concurrent-to"), headers.get("warc-target-uri"),
        digest, size, payload, page, refers, headers.get("warc-refers-to"),
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``.

    Digest and size of a response are measured on its payload; a damaged one is an error.
    """
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(n, kinds[t]) for n, t in (f.split() for f in _RECORD_FIELDS.split(", "))])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema)

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for headers, block in parse_records(_unzip(content.as_py())):
                    rows.append(_row(headers, block))
                    size += len(block)
                    if len(rows) == 500 or size > _BATCH_BYTES:
                        yield table(rows)
                        rows, size = [], 0
                if rows:
                    yield table(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(parse, _RECORD_FIELDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join request, response and metadata records into one row per capture.

    Columns: ``page_id``, ``target_uri``, ``request`` (its record id),
    ``response`` (record id, type, payload digest, size and payload, and the record
    that a revisit repeats) and ``refers_to``, the page of that record. A capture without
    a request or metadata record has nulls there.
    """
    whole = records.withColumn("capture", F.coalesce("concurrent_to", "record_id"))

    def of(column: str, *kinds: str) -> Column:
        return F.max(F.when(F.col("record_type").isin(*kinds), F.col(column)))

    held = ("response", "revisit")
    return (
        whole.groupBy("capture")
        .agg(
            of("page_id", "metadata").alias("page_id"),
            of("refers_to", "metadata").alias("refers_to"),
            of("record_id", "request").alias("request_id"),
            *(of(c, *held).alias(c) for c in ("target_uri", "record_type", "payload_digest", "payload_bytes", "payload", "refers_to_record")),
        )
        .where("record_type is not null")
        .select(
            "page_id",
            "target_uri",
            F.struct(F.col("request_id").alias("record_id")).alias("request"),
            F.struct(
                F.col("capture").alias("record_id"), "record_type", "payload_digest", "payload_bytes", "payload", "refers_to_record"
            ).alias("response"),
            "refers_to",
        )
    )
