"""Tests for envelopes and feed profiling against plain Python. Malformed messages are synthetic."""

import json
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    FileStreamSource,
    at,
    create_bronze_df,
    create_df,
    message,
    ticker,
    raw_trade,
)
from tests.compare import assert_rows_equal, collect_dicts, collect_tuples
from tickfold.jobs.fan_out import silver_candles, silver_trades
from tickfold.jobs.landing import unroutable_events
from tickfold.jobs.publish import MessageFolder, publish, publish_envelopes
from tickfold.jobs.quarantine import trade_quarantine
from tickfold.plans.feed.profiling import (
    discover_fields,
    schema_discovery,
    schema_drift,
)
from tickfold.plans.feed.routing import dead_letters
from tickfold.plans.feed.silver import (
    TRADES,
    trades_table,
    typed_candles,
    typed_products,
)
from tickfold.schemas import (
    CANDLE_FIELDS,
    PAYLOAD_FIELDS,
    TRADE_FIELDS,
    WIDE_TRADE_TYPES,
)
from tickfold.sources.dataset import read_table


def parse_json_object(text) -> dict | None:
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def filter_objects(value) -> list[dict]:
    return (
        [item for item in value if isinstance(item, dict)]
        if isinstance(value, list)
        else []
    )


def tagged_messages(spark, data_dir):
    for row in collect_dicts(read_table(spark, data_dir, "topic_records")):
        envelope = parse_json_object(row["record_value"])
        if envelope and isinstance(envelope.get("event_type"), str):
            yield envelope, row["record_timestamp"]


def test_published_messages_round_trip_to_api_responses(spark, data_dir):
    expected = []
    for row in collect_dicts(read_table(spark, data_dir, "api_responses")):
        body = parse_json_object(row["body"])
        event_type = row["endpoint"]
        if (
            row["status_code"] != 200
            or body is None
            or event_type not in PAYLOAD_FIELDS
        ):
            continue
        raw_candles = filter_objects(body.get("candles"))
        candles = [
            {key: candle.get(key) for key in CANDLE_FIELDS} for candle in raw_candles
        ]
        header = {
            "event_type": event_type,
            "product_id": row["product_id"],
            "ingested_at": row["fetched_at"].isoformat(timespec="microseconds"),
        }
        for payload in candles if event_type == "candle" else [body]:
            start = payload["start"] if event_type == "candle" else None
            text = json.dumps({**header, "payload": payload}, sort_keys=True)
            expected.append(
                (row["response_id"], *header.values(), start and str(start), text)
            )

    published = [
        (*row[:-1], json.dumps(json.loads(row[-1]), sort_keys=True))
        for row in collect_tuples(publish_envelopes(spark, data_dir))
    ]
    assert sorted(published, key=repr) == sorted(expected, key=repr)


def test_publish_filters_by_product_and_returns_message_count(spark, tmp_path):
    common_fields = {"endpoint": "product", "fetched_at": at(), "status_code": 200}
    rows = [
        {"product_id": name, "body": '{\n"a": 1.10}', **common_fields}
        for name in ('A"}', "B", "C")
    ]
    sink = MessageFolder(str(tmp_path))
    assert (
        publish(create_df(spark, "api_responses", rows), sink, products=['A"}', "Z"])
        == 1
    )
    ((text,),) = collect_tuples(spark.read.parquet(sink.path).select("message"))
    assert json.loads(text)["product_id"] == 'A"}'
    assert text.endswith('"payload":{"a": 1.10}}')


def test_schema_discovery_matches_recursive_traversal(spark, data_dir):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def walk_fields(path, value):
        yield path, json_types.get(type(value), "number")
        if isinstance(value, dict):
            for key, member in value.items():
                yield from walk_fields(f"{path}.{key}", member)
        elif isinstance(value, list):
            for element in value:
                yield from walk_fields(f"{path}[]", element)

    seen_at = defaultdict(list)
    for envelope, timestamp in tagged_messages(spark, data_dir):
        for field in set(walk_fields("$", envelope)) - {("$", "object")}:
            seen_at[envelope["event_type"], *field].append(timestamp)
    expected = [
        (*key, len(timestamps), min(timestamps)) for key, timestamps in seen_at.items()
    ]
    assert_rows_equal(schema_discovery(spark, data_dir), expected)


def test_schema_discovery_ignores_json_inside_strings(spark):
    text = (
        '{"event_type": "x", "a\\"1": "\\": {\\"b\\": 2}", "\\u00e9" : [[-1.5e3], "k"]}'
    )
    fields_df = discover_fields(create_bronze_df(spark, text)).select(
        "field_path", "json_type"
    )
    nested = [
        ("$.é", "array"),
        ("$.é[]", "array"),
        ("$.é[]", "string"),
        ("$.é[][]", "number"),
    ]
    assert_rows_equal(
        fields_df, [("$.event_type", "string"), ('$.a"1', "string"), *nested]
    )


def test_schema_drift_matches_set_differences(spark, data_dir):
    def detect_drift(scope, actual, declared):
        yield from ((scope, key, "extra") for key in set(actual) - set(declared))
        yield from ((scope, key, "missing") for key in set(declared) - set(actual))

    seen_at = defaultdict(list)
    for envelope, timestamp in tagged_messages(spark, data_dir):
        event_type = envelope["event_type"]
        payload = envelope.get("payload")
        if event_type not in PAYLOAD_FIELDS or not isinstance(payload, dict):
            continue
        findings = set(detect_drift("payload", payload, PAYLOAD_FIELDS[event_type]))
        for trade in (
            filter_objects(payload.get("trades")) if event_type == "ticker" else []
        ):
            findings.update(detect_drift("trade", trade, TRADE_FIELDS))
        for finding in findings:
            seen_at[event_type, *finding].append(timestamp)
    expected = [
        (*key, len(timestamps), min(timestamps), max(timestamps))
        for key, timestamps in seen_at.items()
    ]
    assert_rows_equal(schema_drift(spark, data_dir), expected)


def test_event_type_is_matched_when_escaped_but_not_when_nested(spark):
    bronze_df = create_bronze_df(
        spark,
        '{"event_type": "c\\u0061ndle", "payload": {"close": 1}}',
        '{"payload": {"event_type": "candle", "close": 2}}',
        b'\xff{"event_type": "candle"}',
    )
    assert_rows_equal(typed_candles(bronze_df).select("close"), [(1.0,)])
    reasons_df = dead_letters(bronze_df).select("record_offset", "reason")
    assert_rows_equal(reasons_df, [(1, "untagged"), (2, "malformed")])


def test_product_id_comes_from_payload_except_for_candles(spark):
    payload = {"product_id": "INNER", "trades": [raw_trade(product_id="TRADE")]}
    bronze_df = create_bronze_df(
        spark, *(message(event_type, payload, "OUTER") for event_type in PAYLOAD_FIELDS)
    )
    assert_rows_equal(TRADES.typed(bronze_df).select("product_id"), [("TRADE",)])
    assert_rows_equal(typed_products(bronze_df).select("product_id"), [("INNER",)])
    assert_rows_equal(typed_candles(bronze_df).select("product_id"), [("OUTER",)])


def test_wide_types_avoid_overflow_and_rounding(spark):
    bronze_df = create_bronze_df(
        spark, ticker(raw_trade(size="100"), raw_trade(price="0.004"))
    )
    assert_rows_equal(TRADES.accepted(bronze_df).select("price", "size"), [(0, 1)])
    wide_df = trades_table(WIDE_TRADE_TYPES).accepted(bronze_df)
    assert_rows_equal(
        wide_df.select("price", "size"), [(10, 100), (Decimal("0.004"), 1)]
    )


def test_product_column_types_can_be_overridden(spark):
    bronze_df = create_bronze_df(spark, message("product", {"volume_24h": "1e9"}))
    assert_rows_equal(typed_products(bronze_df).select("volume_24h"), [(None,)])
    doubles_df = typed_products(bronze_df, types={"volume_24h": "double"})
    assert_rows_equal(doubles_df, [("product", at(), 1e9)])


def test_json_object_with_trailing_content_is_malformed(spark, tmp_path):
    suffixes = ['],"x":[1', '],"closed":true}', ",{}", ",{}]}", "]}", ",", ",null"]
    texts = [message("candle", {"close": "1"}) + suffix for suffix in suffixes]
    FileStreamSource(spark, tmp_path, "topic_records").publish(*texts)
    responses = (
        {"endpoint": "product", "status_code": 200, "body": text} for text in texts
    )
    FileStreamSource(spark, tmp_path, "api_responses").deliver(*responses)
    assert_rows_equal(silver_candles(spark, str(tmp_path)), [])
    assert_rows_equal(publish_envelopes(spark, str(tmp_path)), [])
    reasons_df = unroutable_events(spark, str(tmp_path)).select("reason")
    assert_rows_equal(reasons_df, [("malformed",)] * len(suffixes))


def test_duplicate_json_keys_and_non_object_elements_do_not_drop_trades(
    spark, tmp_path
):
    trades = (
        raw_trade("1"),
        42,
        json.dumps(raw_trade("2")),
        [],
        raw_trade("3", size="0"),
    )
    text = ticker(*trades).replace('"side"', '"side": "SELL", "side"')
    FileStreamSource(spark, tmp_path, "topic_records").publish(text)
    assert_rows_equal(unroutable_events(spark, str(tmp_path)), [])
    assert_rows_equal(
        trade_quarantine(spark, str(tmp_path)).select("trade_index", "trade_id"),
        [(1, None), (2, None), (3, None), (4, "3")],
    )
    with pytest.raises(StreamingQueryException, match="unique_trade"):
        silver_trades(spark, str(tmp_path))
