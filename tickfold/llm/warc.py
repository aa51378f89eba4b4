"""Read web archives (WARC, ISO 28500) into one typed row per record."""

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    get,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    startswith,
    struct,
    substr,
    substring,
    substring_index,
    try_to_timestamp,
    when,
    zip_with,
)

_BLANK_LINE = "\r\n\r\n"
_HEADER_FIELD_PATTERN = r"\r\n([^:\s]+)[ \t]*:[ \t]*([^\r\n]*)"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 16 * 1024**2


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` into a binary ``record`` column.

    Each task holds one raw file (at most 2 GB) in memory and decompresses it record by record.
    Truncated or non-WARC files raise an error.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size_bytes = [], 0
        for content in (content for batch in batches for content in batch["content"]):
            for record in split_records(content.as_buffer()):
                records.append(record)
                if (size_bytes := size_bytes + len(record)) >= _BATCH_BYTES:
                    yield pa.record_batch({"record": records})
                    records, size_bytes = [], 0
        yield pa.record_batch({"record": pa.array(records, pa.binary())})

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(split_files, "record binary")


def split_records(content: bytes | pa.Buffer) -> Iterator[bytes]:
    """Split a WARC file into records using their Content-Length headers."""
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.open(stream)
    header = b""
    for line in stream:
        if line.strip():
            header += line
        elif header:
            length_match = _CONTENT_LENGTH_PATTERN.search(header)
            block = stream.read(int(length_match[1])) if length_match else b""
            if not (
                length_match
                and header.startswith(b"WARC/")
                and len(block) == int(length_match[1])
            ):
                break
            yield header + line + block
            header = b""
    if header:
        raise ValueError(f"incomplete WARC record: {header[:200]!r}")


def field(headers: Column | str, name: str) -> Column:
    """Return the first header value for the lowercase ``name``, or null if there is none."""
    return get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each ``record`` using only built-in Spark functions.

    The columns are ``record_id``, ``type``, ``url``, ``date``, ``warc_headers``, and for HTTP
    responses ``status``, ``headers`` and ``payload``. Headers are arrays of structs with a
    lowercase ``name`` and a ``value``. ``is_whole`` is false if the record is marked as truncated
    or is shorter than its Content-Length. Missing or malformed fields are null, so null and
    non-WARC records still produce a row.
    """
    warc_header = when(
        startswith("record", lit(b"WARC/")), _extract_header_block("record")
    )
    warc = records.select("record", warc_header.alias("head")).select(
        _fields("head").alias("warc_headers"),
        _extract_body("record", "head").alias("rest"),
    )
    content_length = field("warc_headers", "content-length").try_cast("int")
    is_truncated = isnotnull(field("warc_headers", "warc-truncated")) | (
        length("rest") < content_length
    )
    blocks = warc.select(
        "warc_headers",
        coalesce(~is_truncated, lit(False)).alias("is_whole"),
        substring("rest", 1, content_length).alias("block"),
    )
    http = blocks.withColumn(
        "head", when(startswith("block", lit(b"HTTP/")), _extract_header_block("block"))
    )
    return http.select(
        field("warc_headers", "warc-record-id").alias("record_id"),
        lower(field("warc_headers", "warc-type")).alias("type"),
        btrim(field("warc_headers", "warc-target-uri"), lit("<>")).alias("url"),
        try_to_timestamp(field("warc_headers", "warc-date")).alias("date"),
        "warc_headers",
        "is_whole",
        regexp_extract("head", r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        _fields("head").alias("headers"),
        _extract_body("block", "head").alias("payload"),
    )


def _extract_header_block(message_col: str) -> Column:
    return substring_index(col(message_col).cast("string"), _BLANK_LINE, 1)


def _extract_body(message_col: str, header_col: str) -> Column:
    return substr(message_col, octet_length(header_col) + len(_BLANK_LINE) + 1)


def _fields(header_col: str) -> Column:
    unfolded = regexp_replace(header_col, r"\r\n[ \t]+", " ")
    names, values = (
        regexp_extract_all(unfolded, lit(_HEADER_FIELD_PATTERN), group)
        for group in (1, 2)
    )
    return zip_with(
        names,
        values,
        lambda name, value: struct(
            lower(name).alias("name"), rtrim(value).alias("value")
        ),
    )
