"""Feed profiling: schema discovery, schema drift detection and data quality reports."""

import json
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    flatten,
    inline,
    inline_outer,
    lit,
    make_valid_utf8,
    map_keys,
    pandas_udf,
    regexp_replace,
    struct,
    transform,
    when,
)

from tickfold.functions.json import (
    NUMBER_TOKEN,
    STRING_TOKEN,
    parse_shape,
    get_string_field,
)
from tickfold.operators.expectations import violation_report
from tickfold.operators.shipping import pickle_module_by_value
from tickfold.plans.feed.routing import events
from tickfold.plans.feed.silver import SILVER_TABLES
from tickfold.schemas import (
    KINDS,
    JSON_MAP_TYPE,
    MESSAGE_COLUMN,
    PAYLOAD_FIELDS,
    POSITION_COLUMNS,
    TICKER,
    TRADE_FIELDS,
)
from tickfold.sources.records import read_bronze

pickle_module_by_value(__name__)

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
    type(None): "null",
}


def _filter_tagged_messages(bronze: DataFrame) -> DataFrame:
    """Keep well-formed messages with any string ``event_type`` and add it as a column."""
    event_type = get_string_field(col(MESSAGE_COLUMN), "event_type")
    return bronze.withColumn("event_type", explode(array_compact(array(event_type))))


def _json_skeleton(json_text: Column) -> Column:
    """Normalize well-formed JSON: keep keys, empty strings and truncate numbers to one digit.

    Consecutive identical objects, such as a ticker's normalized trades, are collapsed into one,
    so their count doesn't affect the skeleton.
    """
    key_pattern = rf"({STRING_TOKEN}\s*+:)"
    string_pattern = rf'(?=(")){STRING_TOKEN}'
    number_pattern = rf"(?=-?(\d)){NUMBER_TOKEN}"
    normalized = regexp_replace(
        json_text, f"{key_pattern}|{string_pattern}|{number_pattern}", "$1$2$2$3"
    )
    repeated_objects_pattern = (
        rf'(\{{(?:[^{{}}"]++|{STRING_TOKEN})*+\}})(?:\s*+,\s*+\1)*+'
    )
    return regexp_replace(
        normalized, f"{repeated_objects_pattern}|({STRING_TOKEN})", "$1$2"
    )


def _extract_fields(skeleton: str) -> list[dict[str, str]]:
    fields = set()
    stack = [("$", json.loads(skeleton))]
    while stack:
        path, value = stack.pop()
        fields.add((path.encode(errors="replace").decode(), _JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            stack.extend((f"{path}.{key}", member) for key, member in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", element) for element in value)
    return [
        {"field_path": path, "json_type": json_type}
        for path, json_type in fields
        if path != "$"
    ]


def discover_fields(bronze: DataFrame) -> DataFrame:
    """Return the message count and first-seen time per event type, field path and JSON type.

    Messages are pre-aggregated by JSON skeleton, so the UDF only traverses the feed's few
    distinct skeletons.
    """

    @pandas_udf("array<struct<field_path string, json_type string>>")
    def extract_fields_udf(skeletons: pd.Series) -> pd.Series:
        return skeletons.map(_extract_fields)

    skeleton_counts = (
        _filter_tagged_messages(bronze)
        .groupBy("event_type", _json_skeleton(col(MESSAGE_COLUMN)).alias("skeleton"))
        .agg(
            count("*").alias("messages"), F.min("record_timestamp").alias("first_seen")
        )
    )
    return (
        skeleton_counts.select(
            "event_type",
            "messages",
            "first_seen",
            inline_outer(extract_fields_udf("skeleton")),
        )
        .groupBy("event_type", "field_path", "json_type")
        .agg(
            F.sum("messages").alias("messages"), F.min("first_seen").alias("first_seen")
        )
    )


def first_message_per_kind(bronze: DataFrame) -> DataFrame:
    """Return a deterministic sample (lowest position) and the message count per event type."""
    first_message = F.min(
        struct(*POSITION_COLUMNS, col(MESSAGE_COLUMN).alias("message"))
    )
    return (
        _filter_tagged_messages(bronze)
        .groupBy("event_type")
        .agg(first_message.alias("example"), count("*").alias("messages"))
        .select("event_type", "example.*", "messages")
        .withColumn("message", make_valid_utf8("message"))
    )


def _diff_keys(scope: str, actual_keys: Column, expected_keys: Column) -> Column:
    def label_drift(field_names: Column, drift_type: str) -> Column:
        return transform(
            field_names,
            lambda name: struct(
                lit(scope).alias("scope"),
                name.alias("field_name"),
                lit(drift_type).alias("drift"),
            ),
        )

    return concat(
        label_drift(array_except(actual_keys, expected_keys), "extra"),
        label_drift(array_except(expected_keys, actual_keys), "missing"),
    )


def _field_names_array(fields: Sequence[str]) -> Column:
    return lit(list(fields))


def detect_key_drift(bronze: DataFrame) -> DataFrame:
    """Report extra and missing payload and trade keys, with counts and first/last-seen times.

    A key with a null value counts as present. A message is counted once even if several of its
    trades drift. Messages are pre-aggregated by their key lists, which have low cardinality.
    """
    event_type = col("event_type")
    parsed_ticker = parse_shape(
        col(MESSAGE_COLUMN), f"payload struct<trades array<{JSON_MAP_TYPE}>>"
    )
    trade_keys = array_distinct(transform(parsed_ticker["payload"]["trades"], map_keys))
    key_list_counts = (
        events(
            bronze,
            KINDS,
            JSON_MAP_TYPE,
            keep=[MESSAGE_COLUMN, "record_timestamp"],
            parse=parse_shape,
        )
        .groupBy(
            event_type,
            map_keys("payload").alias("payload"),
            when(event_type == TICKER, trade_keys).alias("trades"),
        )
        .agg(
            count("*").alias("messages"),
            F.min("record_timestamp").alias("first_seen"),
            F.max("record_timestamp").alias("last_seen"),
        )
    )
    expected_keys = coalesce(
        *(
            when(event_type == name, _field_names_array(fields))
            for name, fields in PAYLOAD_FIELDS.items()
        )
    )
    trade_key_lists = coalesce(array_compact("trades"), array())
    key_diffs = array_union(
        _diff_keys("payload", col("payload"), expected_keys),
        flatten(
            transform(
                trade_key_lists,
                lambda keys: _diff_keys(
                    "trade", keys, _field_names_array(TRADE_FIELDS)
                ),
            )
        ),
    )
    return (
        key_list_counts.select("*", inline(key_diffs))
        .groupBy("event_type", "scope", "field_name", "drift")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def rule_violations(bronze: DataFrame) -> DataFrame:
    """Count the typed rows checked and the violations found for each silver rule."""
    reports = (
        violation_report(table.typed(bronze), table.rules).select(
            lit(table.subject).alias("table_name"), "*"
        )
        for table in SILVER_TABLES
    )
    return reduce(DataFrame.unionByName, reports)


def schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the JSON schema of each event type from all of its messages."""
    return discover_fields(read_bronze(spark, data_dir))


def sample_per_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one sample message per event type."""
    return first_message_per_kind(read_bronze(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload keys that are extra or missing relative to the declared schemas."""
    return detect_key_drift(read_bronze(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the eleven silver rules without dropping rows or failing the job."""
    return rule_violations(read_bronze(spark, data_dir))
