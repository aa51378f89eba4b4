"""Resolve WARC "not modified" revisit records to their original content.

These revisits have headers but no body. An as-of join matches each one to the latest earlier full
response for the same canonical URL. If their cache validators match, the revisit inherits that
response's payload and headers, updated with its own headers per RFC 9111, sections 3.2 and 4.3.4.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_replace,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tickfold.llm.steps import broadcast_if_small, staged
from tickfold.llm.urls import canonical_url
from tickfold.llm.warc import field
from tickfold.operators.joins import lookup_join
from tickfold.operators.running import RunningAggregate, running
from tickfold.operators.slices import balanced_slices

# Headers that a revisit must not update: hop-by-hop headers, and those that describe the bytes of
# the stored body.
_FIXED_HEADERS = (
    "connection keep-alive proxy-authenticate proxy-authentication-info proxy-authorization "
    "proxy-connection te trailer transfer-encoding upgrade "
    "content-encoding content-length content-md5 content-range content-type"
).split()
_KEY_BYTES = 16


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the output of ``parse_records``.

    Each row has ``record_id``, ``url``, ``date``, ``canonical_url``, the ``original_id`` and
    ``original_date`` of the matched response, and an ``outcome``:

    - ``resolved``: ``headers`` holds the merged headers and ``payload`` the original payload.
    - ``mismatch``: the validators differ, so the revalidated version is not in the archive.
    - ``unverifiable``: the two records have no validator type in common.
    - ``no_original``: no earlier full response exists, or the revisit has no valid URL or date.

    Unresolved revisits keep their own headers and have a null payload. A full response is a
    complete response with status 200. It must be strictly earlier than the revisit, and timestamp
    ties go to the highest record ID. Duplicate revisits are each resolved, and duplicate responses
    count once. Payloads are never truncated. Extra columns are ignored, and the result is empty if
    there are no revisits.
    """
    has_profile = field("warc_headers", "warc-profile").endswith("/server-not-modified")
    is_revisit = (col("type") == "revisit") & coalesce(
        has_profile, col("status") == 304
    )
    is_full = (col("type") == "response") & (col("status") == 200) & col("is_whole")
    capture_hash = xxhash64("warc_headers", "headers", "payload")

    # Keep payloads out of the as-of join and fetch only the required ones afterwards.
    index = staged(
        records.select(
            "record_id",
            "url",
            "date",
            canonical_url("url").alias("canonical_url"),
            when(is_full, True).when(is_revisit, False).alias("is_full"),
            when(is_revisit, col("headers")).alias("headers"),
            _cache_validators().alias("validators"),
            capture_hash.alias("capture"),
        )
    ).dropna(subset="is_full")
    revisits = staged(_forward_fill_originals(index))
    resolvable = revisits.filter(col("outcome") == "resolved")
    capture_keys = broadcast_if_small(
        resolvable.select("capture"), resolvable.count() * _KEY_BYTES
    )
    originals = (
        records.select(
            capture_hash.alias("capture"), col("headers").alias("stored"), "payload"
        )
        .join(capture_keys, "capture", "left_semi")
        .dropDuplicates(["capture"])
    )
    resolved = lookup_join(resolvable, originals, ["capture"]).withColumn(
        "headers", _merge_headers()
    )
    unresolved = revisits.filter(col("outcome") != "resolved")
    return resolved.unionByName(unresolved, allowMissingColumns=True).drop(
        "capture", "stored"
    )


def _cache_validators() -> Column:
    """Return a record's cache validators, strongest first. ETags use weak comparison."""
    return array(
        regexp_replace(field("headers", "etag"), "^W/", ""),
        field("headers", "last-modified"),
        coalesce(field("warc_headers", "warc-refers-to"), _response_record_id()),
    )


def _response_record_id() -> Column:
    return when(col("type") == "response", col("record_id"))


def _forward_fill_originals(index: DataFrame) -> DataFrame:
    """Forward-fill the latest full response per URL, splitting hot URLs into slices."""
    is_original = col("is_full") & isnotnull("canonical_url") & isnotnull("date")
    original = when(is_original, struct("date", "record_id", "capture", "validators"))
    order_by = ["date", "is_full", "capture"]
    slices = balanced_slices(index, "canonical_url", *order_by)
    filled = running(
        index,
        ["canonical_url"],
        order_by,
        slices,
        {"original": RunningAggregate(F.max, original)},
    )

    comparisons = zip_with(
        "validators", "original.validators", lambda new, old: new == old
    )
    validators_match = get(array_compact(comparisons), 0)
    outcome = (
        when(isnull("original"), "no_original")
        .when(validators_match, "resolved")
        .when(~validators_match, "mismatch")
        .otherwise("unverifiable")
    )
    return filled.filter(~col("is_full")).select(
        "record_id",
        "url",
        "date",
        "canonical_url",
        col("original.record_id").alias("original_id"),
        col("original.date").alias("original_date"),
        "original.capture",
        outcome.alias("outcome"),
        "headers",
    )


def _merge_headers() -> Column:
    """Return the stored headers that aren't overridden, then the revisit's allowed updates."""
    connection = F.filter("headers", lambda header: header["name"] == "connection")[
        "value"
    ]
    hop_by_hop = split(lower(array_join(connection, ",")), r"\s*,\s*")
    excluded = concat(lit(_FIXED_HEADERS), hop_by_hop)
    updates = F.filter(
        "headers", lambda header: ~array_contains(excluded, header["name"])
    )
    retained = F.filter(
        "stored", lambda header: ~array_contains(updates["name"], header["name"])
    )
    return coalesce(concat(retained, updates), "stored")
