"""Route bronze messages by event type and parse their envelopes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    coalesce,
    col,
    explode,
    get,
    inline,
    lit,
    make_valid_utf8,
    size,
    transform,
    when,
)

from tickfold.functions.json import Parser, parse_exact, parse_shape, parse_values
from tickfold.functions.wire import read_timestamp
from tickfold.schemas import KINDS, MESSAGE_COLUMN, POSITION_COLUMNS, TICKER
from tickfold.sources.records import read_bronze

UNROUTED = "unrouted"


def route() -> Column:
    """Return a well-formed message's event type if it is exactly a known type, else 'unrouted'."""
    event_type = parse_exact(col(MESSAGE_COLUMN), "event_type string")["event_type"]
    matched_types = array_intersect(array(event_type), lit(list(KINDS)))
    return coalesce(get(matched_types, 0), lit(UNROUTED))


def events(
    bronze: DataFrame,
    event_types: Sequence[str],
    payload_type: str | None = None,
    keep: Sequence[str] = (),
    parse: Parser = parse_values,
) -> DataFrame:
    """Parse the well-formed messages of the given ``event_types``.

    Returns the ``keep`` columns, the envelope fields and, if ``payload_type`` is set, ``payload``.

    A substring prefilter drops most other messages before parsing. Only a Unicode escape could
    hide an event type from it, so those messages are parsed too. The exact match runs inside a
    generator expression because a DataFrame filter would parse every message again.
    """
    message = col(MESSAGE_COLUMN)
    prefilter = message.contains("\\u00")
    for event_type in event_types:
        prefilter = message.contains(f'"{event_type}"') | prefilter
    fields = "event_type string, product_id string, ingested_at string"
    envelope = parse(
        message, f"{fields}, payload {payload_type}" if payload_type else fields
    )
    matching = F.filter(
        array(envelope), lambda parsed: parsed["event_type"].isin(*event_types)
    )
    return (
        bronze.filter(prefilter)
        .select(*keep, inline(matching))
        .withColumn("ingested_at", read_timestamp(col("ingested_at")))
    )


def dead_letters(bronze: DataFrame) -> DataFrame:
    """Return records that produce no silver rows, with the first applicable rejection reason."""
    message = col(MESSAGE_COLUMN)
    envelope = parse_shape(
        message,
        "event_type string, payload struct<trades array<struct<trade_id string>>>",
    )

    def get_rejection_reason(parsed: Column) -> Column:
        event_type = parsed["event_type"]
        trades = parsed["payload"]["trades"]
        return (
            when(message.isNull() | (message == ""), "empty")
            .when(parsed.isNull(), "malformed")
            .when(event_type.isNull(), "untagged")
            .when(~event_type.isin(*KINDS), "unknown_kind")
            .when(
                (event_type == TICKER) & (trades.isNull() | (size(trades) == 0)),
                "no_trades",
            )
        )

    reasons = array_compact(transform(array(envelope), get_rejection_reason))
    return bronze.select(
        *POSITION_COLUMNS,
        "record_timestamp",
        explode(reasons).alias("reason"),
        make_valid_utf8(message).alias("message"),
    )


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic record's route, which identifies its target silver table, if any."""
    return read_bronze(spark, data_dir).select(
        *POSITION_COLUMNS, route().alias("route")
    )
