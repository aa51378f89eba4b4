"""Tests for strict JSON parsing and type conversion. All malformed inputs are synthetic."""

import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    coalesce,
    struct,
    when,
)

from tests.compare import collect_tuples
from tickfold.functions import times, wire
from tickfold.functions.json import is_object, parse_values, get_string_field


def evaluate(spark, build_expr, cases: dict) -> dict:
    df = spark.createDataFrame([(text,) for text in cases], "text string").coalesce(1)
    return dict(
        collect_tuples(df.select("text", build_expr(F.col("text")).alias("result")))
    )


def test_accepts_only_single_strict_json_object(spark):
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"a": 1, "a": 2}',
        '{"error": 1, "closed": 0}',
    ]
    invalid = [
        None,
        "",
        " ",
        "null",
        "[]",
        "[{}]",
        '"{}"',
        "7",
        "{",
        '{"a": 1',
        '{"a": 1,}',
        "{}x",
    ]
    invalid += [
        "{}{}",
        "{},{}",
        "{}]",
        "{}]}",
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": 01}',
    ]
    invalid += [
        '{"a": "\t"}',
        '{"a": "\\q"}',
        '{"a": {"b": tru}}',
        '{"a": 1} // note',
        "\ufeff{}",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert evaluate(spark, is_object, cases) == cases
    assert (
        evaluate(spark, lambda text: parse_values(text, "a string").isNotNull(), cases)
        == cases
    )


def test_parsing_fuzzed_messages_matches_python_json(spark):
    valid_json = '{"a": "x\\"1.5,", "p": [{"b": 1.50}, {"b": -2e3}], "z": {"y": [true, null, 0.5]}}'
    rng = random.Random(7)

    def fuzz_message():
        text = valid_json
        for _ in range(rng.randrange(1, 3)):
            start = rng.randrange(len(text))
            replacement = rng.choice(
                ["", "", *'{}[]",:.-0e\\ ', "{}", "[]", '"s"', "7"]
            )
            text = (
                text[:start]
                + replacement
                + text[start + rng.choice([0, 1, 1, 4, 11]) :]
            )
        return text

    def parse_with_python(text):
        try:
            value = json.loads(text, parse_float=str, parse_int=str)
        except ValueError:
            return None
        elements = value.get("p") if isinstance(value.get("p"), list) else []
        return [
            value.get("a"),
            *(item.get("b") for item in elements if isinstance(item, dict)),
        ]

    def parse_with_spark(text):
        parsed = parse_values(text, "a string, p array<struct<b string>>")
        nested_values = coalesce(array_compact(parsed["p"])["b"], array())
        return when(parsed.isNotNull(), array_prepend(nested_values, parsed["a"]))

    def as_text(value):
        return json.dumps(value) if isinstance(value, (dict, list)) else value

    expected = {
        text: parse_with_python(text)
        for text in (fuzz_message() for _ in range(20_000))
    }
    cases = {
        text: values and list(map(as_text, values)) for text, values in expected.items()
    }
    results = evaluate(spark, parse_with_spark, cases)
    assert [
        (text, results[text]) for text in cases if results[text] != cases[text]
    ] == []


def test_unquoted_numbers_preserve_original_text(spark):
    cases = {
        '{"a": 0.000000010}': "0.000000010",
        '{"a":1.00499999999999999999}': "1.00499999999999999999",
        '{"a" : -1E+2 }': "-1E+2",
        '{"a": 12345678901234567890}': "12345678901234567890",
        '{"b": [1.5, true], "a": "x\\": 1.50, y"}': 'x": 1.50, y',
        '{"b": 1.5, "a": 01.5}': None,
        '{"b": 1.5, 7: 1, "a": "x"}': None,
    }
    assert (
        evaluate(spark, lambda text: parse_values(text, "a string")["a"], cases)
        == cases
    )


def test_parses_large_message_with_unquoted_numbers(spark):
    text = '{"pad": [' + '"x\\n", ' * 50_000 + '"' + "\\t" * 50_000 + '"], "a": 1.10}'
    assert evaluate(spark, lambda col: parse_values(col, "a string")["a"], [text]) == {
        text: "1.10"
    }


def test_field_type_mismatch_does_not_affect_other_fields(spark):
    cases = {
        '{"p": 5, "a": "x"}': {"p": None, "a": "x"},
        '{"a": "x", "p": 5, "a": "x"}': {"p": None, "a": "x"},
        '{"p": "[{\\"b\\": 1}]", "a": "x"}': {"p": None, "a": "x"},
        '{"p": [3, {"b": 1.50}], "a": "x"}': {"p": [None, {"b": "1.50"}], "a": "x"},
    }
    schema = "p array<struct<b string>>, a string"
    assert evaluate(spark, lambda text: parse_values(text, schema), cases) == cases


def test_get_string_field_requires_top_level_json_string(spark):
    cases = {
        '{"t": "5"}': "5",
        '{"t": ""}': "",
        '{"t": 5}': None,
        '{"x": {"t": "a"}}': None,
    }
    assert evaluate(spark, lambda text: get_string_field(text, "t"), cases) == cases


@pytest.mark.parametrize(
    "data_type, readable, unreadable",
    [
        (
            "double",
            {"1.5": 1.5, "-2e-3": -0.002},
            ["", "NaN", "Infinity", "1d", "0x1p3", "1e999"],
        ),
        (
            "decimal(4,2)",
            {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01"), "4e-3": Decimal(0)},
            ["99.995", "1,5", "1e999999999", "٣", "1\n"],
        ),
        ("bigint", {"1800": 1800, "-7": -7}, ["1800.5", "1e3", "9" * 20]),
        ("boolean", {"true": True, "false": False}, ["yes", "1", ""]),
        (
            "timestamp",
            {
                "2026-03-08T02:30:00.1234567": datetime(2026, 3, 8, 2, 30, 0, 123456),
                "2026-01-01T05:30:00+05:30": datetime(2026, 1, 1),
                "2026-01-01T00:00-0100": datetime(2026, 1, 1, 1),
                "2026-01-01": datetime(2026, 1, 1),
            },
            [
                "2026",
                "12:30:00",
                "now",
                "2026-02-30T00:00:00Z",
                "0001-01-01T00:00:00+01:00",
            ],
        ),
    ],
)
def test_parse_as_type(spark, data_type, readable, unreadable):
    cases = readable | dict.fromkeys([*unreadable, None])
    assert (
        evaluate(spark, lambda text: wire.parse_as_type(text, data_type), cases)
        == cases
    )


def test_epoch_seconds_must_be_integers_within_timestamp_range(spark):
    cases = {
        "60": datetime(1970, 1, 1, 0, 1),
        "60.5": None,
        "1767225600000": None,
        "9" * 18: None,
    }
    assert evaluate(spark, wire.read_epoch_seconds, cases) == cases


def test_datetime_functions_use_utc_before_epoch_and_in_dst_gap(spark):
    texts = [
        "1969-12-31T23:59:59.999999",
        "2026-03-08T02:30:00.000000",
        "2026-11-01T04:00:00.000001",
    ]

    def to_utc_struct(text):
        ts = wire.read_timestamp(text)
        return struct(
            times.format_utc_timestamp(ts).alias("text"),
            times.utc_date(ts).alias("date"),
        )

    expected = {
        text: {"text": text, "date": date.fromisoformat(text[:10])} for text in texts
    }
    assert evaluate(spark, to_utc_struct, expected) == expected
