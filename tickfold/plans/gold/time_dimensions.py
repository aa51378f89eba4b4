"""Time dimensions for reporting, in UTC."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    dayofmonth,
    dayofweek,
    extract,
    lit,
    month,
    quarter,
    weekofyear,
    year,
)

from tickfold.functions.times import (
    MINUTE,
    bucket_start,
    utc_date,
    utc_hour,
    utc_minute,
)
from tickfold.functions.values import all_not_null
from tickfold.sinks.warehouse import Warehouse
from tickfold.sources.dataset import read_table

TRADE_TIME_PARTS = ("date", "year", "month", "day", "hour", "minute")


def calendar_parts(timestamp_column: str) -> dict[str, Column]:
    """Return a timestamp's calendar fields, keyed by name. Weekdays start at 1 for Sunday."""
    date = utc_date(timestamp_column)
    return {
        "date": date,
        "year": year(date),
        "quarter": quarter(date),
        "month": month(date),
        "day": dayofmonth(date),
        "weekday": dayofweek(date),
        "hour": utc_hour(timestamp_column),
        "minute": utc_minute(timestamp_column),
        "iso_year": extract(lit("YEAROFWEEK"), date),
        "iso_week": weekofyear(date),
    }


def trade_times(
    trades: DataFrame, parts: Sequence[str] = TRADE_TIME_PARTS
) -> DataFrame:
    """Return the ID, timestamp and selected ``calendar_parts`` for each row of ``trades``."""
    fields = calendar_parts("trade_timestamp")
    selected_fields = (fields[name].alias(name) for name in parts)
    return trades.select("trade_id", "trade_timestamp", *selected_fields)


def traded_minutes(trades: DataFrame) -> DataFrame:
    """Return one row per distinct minute with a trade, so joins on the minute never fan out."""
    minute = bucket_start("trade_timestamp", MINUTE).alias("minute_start")
    minutes = trades.filter(all_not_null("trade_timestamp")).select(minute).distinct()
    return minutes.withColumns(calendar_parts("minute_start"))


def gold_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the table of calendar fields for every delivered trade."""
    report = trade_times(read_table(spark, data_dir, "trade_history"))
    return Warehouse.of(spark).refresh("gold_dim_time", report)


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a time dimension with one row per traded minute, including weekday and ISO week."""
    return traded_minutes(read_table(spark, data_dir, "trade_history"))
