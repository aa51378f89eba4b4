"""Tests for WARC reading and revisit resolution. All records, even malformed ones, are synthetic."""

import gzip
import random

import pytest
from pyspark.sql.functions import col, length

from tests.compare import assert_rows_equal, collect_tuples
from tests.llm.corpus import with_conflicting_columns
from tickfold.llm.revisits import resolve_revisits
from tickfold.llm.urls import canonical_url
from tickfold.llm.warc import parse_records, read_archives, split_records

PROFILE_HEADER_PREFIX = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"


def record(warc_type, record_id, url, seconds, http_lines, body=b"", more=()) -> bytes:
    block = "\r\n".join([*http_lines, "", ""]).encode() + body
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: 2026-01-01T00:{seconds // 60:02}:{seconds % 60:02}Z",
        f"Content-Length: {len(block)}",
        *more,
    ]
    return "\r\n".join([*warc_headers, "", ""]).encode() + block + b"\r\n\r\n"


def response(
    record_id, path, seconds, *headers, body=b"body", status=200, more=()
) -> bytes:
    http_lines = [f"HTTP/1.1 {status} OK", *headers]
    return record(
        "response",
        record_id,
        f"http://site.example/{path}",
        seconds,
        http_lines,
        body,
        more,
    )


def revisit(
    record_id, path, seconds, *headers, profile="server-not-modified", more=()
) -> bytes:
    http_lines, url = [
        "HTTP/1.1 304 Not Modified",
        *headers,
    ], f"https://WWW.site.example/{path}#part"
    return record(
        "revisit",
        record_id,
        url,
        seconds,
        http_lines,
        more=[PROFILE_HEADER_PREFIX + profile, *more],
    )


def resolved(spark, records):
    raw_df = spark.createDataFrame(
        [(raw,) for raw in records], "record binary"
    ).coalesce(3)
    return resolve_revisits(
        with_conflicting_columns(parse_records(with_conflicting_columns(raw_df)))
    )


def test_canonicalizes_urls(spark):
    cases = {
        "HTTP://me@WWW.Site.example:80?b=2&utm_source=x&a=1#top": "site.example/?a=1&b=2",
        "https://site.example:443/Path/?": "site.example/Path/",
        "https://site.example:80/a": "site.example:80/a",
        "http://[::1]:8080": "[::1]:8080/",
        "dns:site.example": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert_rows_equal(
        urls_df.withColumn("canonical", canonical_url("url")), cases.items()
    )


def test_splits_archives_by_content_length_and_preserves_bytes(spark, tmp_path):
    body = bytes(range(256)) + response("inner", "x", 0)
    records = [
        response("one", "a", 0, "X-Long: a", "\tb", body=body),
        revisit("two", "a", 1),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "zipped.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    parsed_df = parse_records(read_archives(spark, str(tmp_path)))
    actual_df = parsed_df.select("record_id", "status", col("headers.value"), "payload")
    assert_rows_equal(
        actual_df, [("one", 200, ["a b"], body), ("two", 304, [], b"")] * 2
    )
    with pytest.raises(ValueError, match="incomplete"):
        list(split_records(records[0][:-10]))


def test_classifies_each_revisit_outcome(spark):
    last_modified = "Last-Modified: Thu, 01 Jan 2026 00:00:00 GMT"
    records = [
        *[response("old", "a", 1, 'ETag: "1"', last_modified, body=b"x" * 2_000_000)]
        * 2,
        response("error", "a", 2, 'ETag: "1"', status=500),
        response("marked", "a", 2, 'ETag: "1"', more=["WARC-Truncated: length"]),
        response("cut", "a", 2, 'ETag: "1"')[:-6],
        response("new", "a", 5, 'ETag: "2"'),
        revisit("early", "a", 1, 'ETag: "1"'),
        *[revisit("weak", "a", 3, 'etag: W/"1"')] * 2,
        revisit("dated", "a", 5, last_modified),
        revisit("outranked", "a", 4, 'ETag: "9"', last_modified),
        revisit("stale", "a", 6, 'ETag: "1"'),
        revisit("silent", "a", 6),
        revisit("named", "a", 6, more=["WARC-Refers-To: new"]),
        revisit("elsewhere", "b", 6, 'ETag: "2"'),
        revisit("undated", "a", 9999, 'ETag: "2"'),
        revisit("other kind", "a", 6, profile="identical-payload-digest"),
        record("response", "unplaced", "", 1, ["HTTP/1.1 200 OK", 'ETag: "1"']),
        record("revisit", "nowhere", "", 2, ["HTTP/1.1 304", 'ETag: "1"']),
        *(None, b"", b"\xff no record"),
    ]
    assert_rows_equal(
        resolved(spark, records).select(
            "record_id", "outcome", "original_id", length("payload")
        ),
        [
            ("early", "no_original", None, None),
            *[("weak", "resolved", "old", 2_000_000)] * 2,
            ("dated", "resolved", "old", 2_000_000),
            ("outranked", "mismatch", "old", None),
            ("stale", "mismatch", "new", None),
            ("silent", "unverifiable", "new", None),
            ("named", "resolved", "new", 4),
            *(
                (record_id, "no_original", None, None)
                for record_id in ("elsewhere", "undated", "nowhere")
            ),
        ],
    )


def test_only_permitted_headers_are_updated(spark):
    stored = 'ETag: "1"', "Content-Length: 4", "Vary: a", "Vary: b", "Server: old"
    updates = (
        'ETag: "1"',
        "Content-Length: 0",
        "Vary: c",
        "Age: 5",
        "Connection: X-Hop",
        "X-Hop: 1",
    )
    result_df = resolved(
        spark, [response("r", "a", 0, *stored), revisit("v", "a", 1, *updates)]
    )
    [(headers,)] = collect_tuples(result_df.select("headers"))
    merged = [f"{header['name']}: {header['value']}" for header in headers]
    assert merged == [
        "content-length: 4",
        "server: old",
        'etag: "1"',
        "vary: c",
        "age: 5",
    ]


def test_resolves_latest_prior_response_with_skewed_urls(spark):
    rng = random.Random(0)
    visits = [
        (
            rng.randrange(300),
            f"{n:04}",
            max(rng.randrange(-20, 20), 0),
            rng.random() < 0.2,
        )
        for n in range(1500)
    ]
    records, expected = [], []
    for seconds, record_id, path, is_response in visits:
        if is_response:
            records.append(
                response(record_id, path, seconds, 'ETag: "1"', body=record_id.encode())
            )
            continue
        records.append(revisit(record_id, path, seconds, 'ETag: "1"'))
        prior_responses = [
            visit
            for visit in visits
            if visit[2:] == (path, True) and visit[0] < seconds
        ]
        expected.append(
            (record_id, max(prior_responses)[1].encode() if prior_responses else None)
        )
    assert_rows_equal(resolved(spark, records).select("record_id", "payload"), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(resolved(spark, []), [])
