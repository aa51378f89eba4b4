"""Buy/sell metrics and VWAP at daily, hourly or 15-minute granularity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tickfold.functions.times import (
    HOUR,
    MINUTE,
    bucket_start,
    add_microseconds,
    utc_date,
)
from tickfold.functions.trades import BUY, SELL, amount_for_side, traded_value
from tickfold.functions.values import all_not_null, safe_divide
from tickfold.sinks.warehouse import Warehouse
from tickfold.sources.dataset import read_table


def _side_measures() -> list[Column]:
    """Build the buy and sell aggregate expressions.

    A side with no trades has a count of 0 and null amounts. Trades that are neither buys nor
    sells contribute only to the total volume.
    """
    total_volume = F.sum("size")
    buy_volume, sell_volume = (
        F.sum(amount_for_side(side, col("size"))) for side in (BUY, SELL)
    )
    return [
        count_if(col("side") == BUY).alias("buy_trades_count"),
        count_if(col("side") == SELL).alias("sell_trades_count"),
        total_volume.alias("total_volume"),
        buy_volume.alias("buy_volume"),
        sell_volume.alias("sell_volume"),
        F.sum(amount_for_side(BUY, traded_value())).alias("buy_trade_value"),
        F.sum(amount_for_side(SELL, traded_value())).alias("sell_trade_value"),
        safe_divide(buy_volume, total_volume).alias("buy_percentage"),
        safe_divide(sell_volume, total_volume).alias("sell_percentage"),
    ]


def _vwap() -> Column:
    return safe_divide(F.sum(traded_value()), F.sum("size")).alias("vwap")


def daily_summary(trades: DataFrame, *further_measures: Column) -> DataFrame:
    """Aggregate buy and sell counts, volumes, values and volume shares per product and UTC day.

    Trades with no timestamp are grouped under a null day. Prices and sizes may be decimals or
    doubles.
    """
    day = utc_date("trade_timestamp").alias("trade_day")
    return trades.groupBy("product_id", day).agg(*_side_measures(), *further_measures)


def merge_summaries(partial_summaries: DataFrame) -> DataFrame:
    """Merge partial ``daily_summary`` results by summing measures and recomputing shares."""
    share_columns = {f"{side}_percentage": f"{side}_volume" for side in ("buy", "sell")}
    group_keys = ["product_id", "trade_day"]
    sum_exprs = (
        F.sum(name).cast(data_type).alias(name)
        for name, data_type in partial_summaries.drop(
            *group_keys, *share_columns
        ).dtypes
    )
    totals = partial_summaries.groupBy(group_keys).agg(*sum_exprs)
    return totals.withColumns(
        {
            name: safe_divide(volume, "total_volume")
            for name, volume in share_columns.items()
        }
    )


def vwap(
    trades: DataFrame, bucket_width: int = HOUR, bucket_column: str = "time_hour"
) -> DataFrame:
    """Compute the volume-weighted average price per product and time bucket."""
    return (
        trades.filter(all_not_null("trade_timestamp"))
        .groupBy(
            "product_id",
            bucket_start("trade_timestamp", bucket_width).alias(bucket_column),
        )
        .agg(
            count("*").alias("trade_count"),
            F.sum("size").alias("total_volume"),
            F.sum(traded_value()).alias("trade_value"),
            _vwap(),
        )
    )


def trading_metrics(trades: DataFrame, bucket_width: int = 15 * MINUTE) -> DataFrame:
    """Compute the ``daily_summary`` measures, trade count and VWAP per product and time window."""
    return (
        trades.filter(all_not_null("trade_timestamp"))
        .withColumn("window_start", bucket_start("trade_timestamp", bucket_width))
        .groupBy("product_id", "window_start")
        .agg(
            add_microseconds("window_start", bucket_width).alias("window_end"),
            count("*").alias("trade_count"),
            *_side_measures(),
            _vwap(),
        )
    )


def gold_trade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the table of daily buy and sell metrics per product."""
    report = daily_summary(read_table(spark, data_dir, "trade_history"))
    return Warehouse.of(spark).refresh("gold_trade_summary", report)


def vwap_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the table of hourly VWAP per product."""
    report = vwap(read_table(spark, data_dir, "trade_history"))
    return Warehouse.of(spark).refresh("vwap_hourly", report)


def trading_metrics_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the fact table of trading metrics per product and 15-minute window."""
    report = trading_metrics(read_table(spark, data_dir, "trade_history"))
    return Warehouse.of(spark).refresh("trading_metrics_15m", report)
