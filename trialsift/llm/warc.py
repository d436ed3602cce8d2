"""Build WARC 1.1 records from pages, parse their header fields, and read and write WARC files.

In a DataFrame, a record is two binary columns. ``head`` holds the raw bytes of the WARC header and
the HTTP header, if present; ``payload`` holds the rest of the content block.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsift.operators.skew import LookupTable
from trialsift.sources.workspace import materialize

BLANK_LINE = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PAGE_URN_PREFIX = "urn:page:"
_GZIP_MAGIC = b"\x1f\x8b"
_RECORDS_PER_BATCH = 256


def build_page_records(
    pages: DataFrame,
    min_revisit_bytes: int = 100,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Build one record per row of ``page_id``, ``url`` and ``html``, with UTF-8 HTML as the payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest page id gets a response
    record and the others get revisit records. Smaller payloads are always responses. Null HTML
    becomes an empty payload, a null URL falls back to the page's URN, and whitespace in URLs is
    percent-encoded. A page with a null id becomes a revisit if any of its duplicates has an id.
    Duplicate rows produce duplicate records. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")
    hashed_pages = pages.select("page_id", "url", payload).withColumn(
        "digest", F.sha2("payload", 256)
    )
    originals = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
        .filter("n > 1 AND original IS NOT NULL")
    )
    pages_with_original = LookupTable(materialize(originals), ["digest"]).join(
        hashed_pages, "left", ["page_id"]
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    return pages_with_original.select(
        _build_record_head(is_revisit, captured_at).cast("binary").alias("head"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )


def _build_record_head(is_revisit: Column, captured_at: str) -> Column:
    def build_urn(id_column: str) -> Column:
        return F.concat_ws("", F.lit(_PAGE_URN_PREFIX), F.col(id_column).cast("string"))

    def format_header(first_line: str, fields: dict[str, Column]) -> Column:
        lines = [
            F.concat(F.lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        ]
        return F.concat(
            F.concat_ws("\r\n", F.lit(first_line), *lines), F.lit(BLANK_LINE)
        )

    target_uri = F.coalesce("url", build_urn("page_id"))
    for char in " \t\r\n":
        target_uri = F.replace(target_uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    payload_length = F.length("payload")
    content_type = F.lit("text/html; charset=utf-8")
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": content_type, "Content-Length": payload_length},
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.format_string("<%s>", build_urn("page_id")),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, F.format_string("<%s>", build_urn("original"))
        ),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(payload_length),
    }
    return F.concat(format_header("WARC/1.1", fields), http_header)


def record_bytes() -> Column:
    """Return the full record as serialized in a WARC file."""
    return F.concat("head", "payload", F.lit(BLANK_LINE.encode()))


def warc_header(record: Column) -> Column:
    """Extract the WARC header from a record or its ``head``, decoded as one character per byte."""
    return F.substring_index(F.decode(record, "ISO-8859-1"), BLANK_LINE, 1)


def field(header: Column, name: str) -> Column:
    """Return a field's value from a ``warc_header``, or null if it is missing or empty."""
    value = F.regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1)
    return F.nullif(F.rtrim(value), F.lit(""))


def extract_page_id(header: Column, name: str) -> Column:
    """Extract the page id from a field containing a record id from ``build_page_records``."""
    return F.regexp_extract(
        field(header, name), rf"<{_PAGE_URN_PREFIX}(-?\d+)>", 1
    ).try_cast("bigint")


def write_files(records: DataFrame, path: str, records_per_file: int = 20_000) -> None:
    """Write the records as gzipped WARC files to a new directory."""
    blocks = records.select(F.concat("head", "payload").cast("string"))
    writer = blocks.write.option("maxRecordsPerFile", records_per_file)
    writer.text(path, compression="gzip", lineSep=BLANK_LINE)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files, failing on malformed records.

    Each task holds a file's raw bytes in memory and decompresses and parses it record by record.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (file.as_py() for batch in batches for file in batch["content"]):
            stream = io.BytesIO(content)
            records = _parse_records(
                gzip.open(stream) if content.startswith(_GZIP_MAGIC) else stream
            )
            while batch_records := [
                record for _, record in zip(range(_RECORDS_PER_BATCH), records)
            ]:
                yield pa.RecordBatch.from_pylist(batch_records)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, "head binary, payload binary")


def _parse_records(stream: BinaryIO) -> Iterator[dict[str, bytes]]:
    blank_line = BLANK_LINE.encode()
    while header := stream.readline():
        while not header.endswith(blank_line) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"not a WARC header: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(blank_line)) != blank_line:
            raise ValueError(
                f"a WARC record does not end where it should: {header[:200]!r}"
            )
        is_http = re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header)
        payload_offset = (
            block.index(blank_line) + len(blank_line)
            if is_http and blank_line in block
            else 0
        )
        yield {
            "head": header + block[:payload_offset],
            "payload": block[payload_offset:],
        }
