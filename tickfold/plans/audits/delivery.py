"""Audits of ingestion from the exchange to silver: the poller, the broker and the output tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    lit,
    octet_length,
    row_number,
    struct,
    when,
)

from tickfold.functions.hashes import digest
from tickfold.functions.json import parse_exact
from tickfold.functions.times import HOUR, SECOND, bucket_start, elapsed_microseconds
from tickfold.functions.values import floor_div, all_not_null
from tickfold.operators.gaps import find_integer_gaps
from tickfold.operators.quantiles import exact_percentile, rank_histogram
from tickfold.operators.running import RunningAggregate, running
from tickfold.operators.slices import balanced_slices, fixed_slices
from tickfold.plans.feed.envelopes import is_usable
from tickfold.plans.feed.routing import events
from tickfold.schemas import KINDS, POSITION_COLUMNS
from tickfold.scratch import materialize
from tickfold.sources.dataset import read_table
from tickfold.sources.records import read_bronze

HTTP_TOO_MANY_REQUESTS = 429
_OFFSETS_PER_SLICE = 250_000


def broker_lag(bronze: DataFrame, target_lag_us: int = SECOND) -> DataFrame:
    """Compute exact poller-to-broker lag percentiles in microseconds, per event type and hour."""
    keys = ["event_type", "time_hour"]
    lag = col("lag")
    count = col("count")
    histogram = (
        events(bronze, KINDS, keep=["record_timestamp"], parse=parse_exact)
        .withColumn("time_hour", bucket_start("record_timestamp", HOUR))
        .groupBy(
            *keys, elapsed_microseconds("ingested_at", "record_timestamp").alias("lag")
        )
        .count()
    )

    def count_messages_if(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    return (
        rank_histogram(histogram, keys, "lag", "count")
        .groupBy(*keys)
        .agg(
            F.sum(count).alias("messages"),
            count_messages_if(lag.isNull()).alias("untimed"),
            count_messages_if(lag < 0).alias("negative_lags"),
            count_messages_if(lag >= target_lag_us).alias("slow_lags"),
            exact_percentile("lag", 50).alias("p50_us"),
            exact_percentile("lag", 99).alias("p99_us"),
            F.max(lag).alias("max_us"),
        )
    )


def _count_offset_gaps(records: DataFrame) -> DataFrame:
    slices = fixed_slices(floor_div("record_offset", _OFFSETS_PER_SLICE))
    return (
        find_integer_gaps(
            records.select(*POSITION_COLUMNS),
            ["record_partition"],
            "record_offset",
            slices,
        )
        .groupBy("record_partition")
        .agg(
            F.sum("missing_count").alias("missing_offsets"),
            F.count("*").alias("holes"),
            F.max("missing_count").alias("longest_hole"),
        )
    )


def partition_health(records: DataFrame) -> DataFrame:
    """Count offset gaps and duplicate messages per topic partition.

    Payloads are read once and shuffled as digests, with one row per digest and topic partition.
    """
    content_hash = when(octet_length("record_value") > 0, digest("record_value"))
    occurrences = records.groupBy(
        content_hash.alias("content"), "record_partition"
    ).agg(
        F.count("*").alias("copies"),
        F.min("record_timestamp").alias("first_at"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
    )
    arrival_window = Window.partitionBy("content").orderBy(
        "first_at", "record_partition"
    )
    original_count = when(row_number().over(arrival_window) == 1, 1).otherwise(0)
    partition_stats = (
        occurrences.withColumn(
            "resent", when(all_not_null("content"), col("copies") - original_count)
        )
        .groupBy("record_partition")
        .agg(
            F.sum("copies").alias("records"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("resent").alias("resent_records"),
        )
    )
    health = partition_stats.join(
        _count_offset_gaps(records), "record_partition", "left"
    ).fillna(0)
    return health.selectExpr("* EXCEPT (resent_records)", "resent_records")


def failure_runs(responses: DataFrame) -> DataFrame:
    """Summarise each run of consecutive failed requests, per product and endpoint.

    Failures are grouped into runs by the next successful request.
    """
    keys = ["product_id", "endpoint"]
    order = ["fetched_at", "response_id"]
    outcomes = materialize(
        responses.select(*keys, *order, "status_code", is_usable().alias("ok"))
    )
    next_success = {
        "recovery": RunningAggregate(F.min, when(col("ok"), struct(*order)))
    }
    slices = balanced_slices(outcomes, *keys, *order)
    return (
        running(outcomes, keys, order, slices, next_success, descending=True)
        .filter(~col("ok"))
        .groupBy(*keys, "recovery")
        .agg(
            F.min(struct(*order))["response_id"].alias("first_response_id"),
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("last_failed_at"),
            col("recovery.fetched_at").alias("recovered_at"),
            F.count("*").alias("failures"),
            count_if(isnull("status_code")).alias("timeouts"),
            count_if(col("status_code") == HTTP_TOO_MANY_REQUESTS).alias(
                "rate_limited"
            ),
        )
        .drop("recovery")
    )


def freshness(
    feeds: Mapping[str, DataFrame], stale_after_seconds: int = 3600
) -> DataFrame:
    """Report each feed's freshness for every product that appears in any of ``feeds``.

    Ages are relative to the latest ingestion time across all feeds, so reruns are deterministic.
    """
    tagged_feeds = (
        df.select("product_id", "ingested_at", lit(name).alias("feed"))
        for name, df in feeds.items()
    )
    feed_stats = (
        struct(
            lit(name).alias("feed"),
            count_if(col("feed") == name).alias("row_count"),
            F.max(when(col("feed") == name, col("ingested_at"))).alias(
                "last_ingested_at"
            ),
        )
        for name in feeds
    )
    products = materialize(
        reduce(DataFrame.unionByName, tagged_feeds)
        .groupBy("product_id")
        .agg(array(*feed_stats).alias("feeds"), F.max("ingested_at").alias("latest"))
    )
    reference_time = products.agg(F.max("latest")).scalar()
    status = (
        when(col("row_count") == 0, "absent")
        .when(isnull("age_seconds"), "untimed")
        .when(col("age_seconds") > stale_after_seconds, "stale")
        .otherwise("fresh")
    )
    return (
        products.filter(all_not_null("product_id"))
        .select("product_id", inline("feeds"))
        .withColumn(
            "age_seconds",
            floor_div(elapsed_microseconds("last_ingested_at", reference_time), SECOND),
        )
        .withColumn("status", status)
    )


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report poller-to-broker latency per event type and hour, against a one-second target."""
    return broker_lag(read_bronze(spark, data_dir))


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets and duplicate messages in each topic partition."""
    return partition_health(read_table(spark, data_dir, "topic_records"))


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs of consecutive failed requests, during which nothing was published."""
    return failure_runs(read_table(spark, data_dir, "api_responses"))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each product's trades, candles and snapshots are fresh, stale or absent."""
    tables = {
        "trades": "trade_history",
        "candles": "candle_history",
        "products": "product_history",
    }
    return freshness(
        {feed: read_table(spark, data_dir, name) for feed, name in tables.items()}
    )
