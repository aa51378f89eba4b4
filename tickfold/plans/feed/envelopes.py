"""Convert the exchange's HTTP responses into feed message envelopes."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    replace,
    rtrim,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from tickfold.functions.json import is_object, get_object_array
from tickfold.functions.times import format_utc_timestamp
from tickfold.schemas import CANDLE, CANDLE_FIELDS, PRODUCT, TICKER
from tickfold.sources.dataset import read_table

HTTP_OK = 200


def is_usable() -> Column:
    """Check whether a response succeeded and its body is a valid JSON object. Never null."""
    return col("status_code").eqNullSafe(HTTP_OK) & is_object(col("body"))


def _extract_payloads() -> Column:
    """Extract a response's events as an array of (``candle_start``, ``payload``) string structs."""

    def build_event(candle_start: Column, payload: Column) -> Column:
        return struct(
            candle_start.cast("string").alias("candle_start"), payload.alias("payload")
        )

    body, endpoint = col("body"), col("endpoint")
    # Embed the raw body to preserve its values. Literal line breaks are only whitespace in valid
    # JSON, so strip them to keep each message on a single line of a capture file.
    single_line_body = replace(replace(body, lit("\n")), lit("\r"))
    candle_events = transform(
        get_object_array(body, "candles", CANDLE_FIELDS),
        lambda candle: build_event(
            candle["start"], to_json(candle, {"ignoreNullFields": "false"})
        ),
    )
    return when(
        col("status_code") == HTTP_OK,
        when(endpoint == CANDLE, candle_events).when(
            endpoint.isin(TICKER, PRODUCT) & is_object(body),
            array(build_event(lit(None), single_line_body)),
        ),
    )


def build_envelopes(
    responses: DataFrame, product_ids: Collection[str] | None = None
) -> DataFrame:
    """Build one message per ticker or product response, and one per candle in a candle response.

    Failed and malformed responses are dropped. All event types are multiplexed in a single pass.
    If ``product_ids`` is given, only those products are included.
    """
    if product_ids is not None:
        responses = responses.filter(col("product_id").isin(list(product_ids)))
    events = responses.withColumn(
        "ingested_at", format_utc_timestamp("fetched_at")
    ).select(
        "response_id",
        col("endpoint").alias("event_type"),
        "product_id",
        "ingested_at",
        inline(_extract_payloads()),
    )
    header = to_json(struct("event_type", "product_id", "ingested_at"))
    message = concat(rtrim(header, lit("}")), lit(',"payload":'), "payload", lit("}"))
    return events.withColumn("message", message).drop("payload")


def cycle_counts(responses: DataFrame) -> DataFrame:
    """Count published events by type, and responses with no events, for each poll cycle."""
    event_count = col("events")
    counts_by_type = (
        F.sum(when(col("endpoint") == event_type, event_count).otherwise(0)).alias(
            f"{event_type}_events"
        )
        for event_type in (TICKER, PRODUCT, CANDLE)
    )
    return (
        responses.withColumn("events", zeroifnull(array_size(_extract_payloads())))
        .groupBy("cycle_id")
        .agg(
            F.min("fetched_at").alias("started_at"),
            count("*").alias("responses"),
            count_if(event_count == 0).alias("silent_responses"),
            *counts_by_type,
            F.sum(event_count).alias("total_events"),
        )
    )


def published_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of events published per poll cycle, by event type."""
    return cycle_counts(read_table(spark, data_dir, "api_responses"))
