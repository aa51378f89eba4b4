"""Tests for gold reports on worked examples, using doubles and only the required input columns."""

from datetime import date

from tests.builders import at, candle, create_df, trade
from tests.compare import assert_rows_equal
from tickfold.plans.gold.market import market_summary
from tickfold.plans.gold.ohlc import hourly_ohlc
from tickfold.plans.gold.time_dimensions import trade_times
from tickfold.plans.gold.trading import daily_summary
from tickfold.plans.trades.unique import deduplicate_trades

DAY = date(2026, 1, 1)


def test_daily_summary_aggregates_buys_and_sells(spark):
    rows = [
        trade(1, at(0), "100", "2"),
        trade(2, at(2), "110", "1", "SELL"),
        trade(3, at(4), "120", "3"),
    ]
    trades_df = create_df(spark, "trade_history", rows).selectExpr(
        "product_id", "trade_timestamp", "side", "double(price)", "double(size)"
    )
    expected = ("AAA-USD", DAY, 2, 1, 6.0, 5.0, 1.0, 560.0, 110.0, 5 / 6, 1 / 6)
    assert_rows_equal(daily_summary(trades_df), [expected])


def test_missing_side_is_null_and_unknown_side_counts_only_in_total(spark):
    trades_df = create_df(
        spark, "trade_history", [trade(1, at()), trade(2, at(), side="buy")]
    )
    assert_rows_equal(
        daily_summary(trades_df),
        [("AAA-USD", DAY, 1, 0, 2, 1, None, 10, None, 0.5, None)],
    )


def test_duplicate_trades_are_counted_unless_deduplicated(spark):
    trades_df = create_df(spark, "trade_history", [trade(1, at()), trade(1, at())])
    assert_rows_equal(daily_summary(trades_df).select("buy_trades_count"), [(2,)])
    assert_rows_equal(
        daily_summary(deduplicate_trades(trades_df)).select("buy_trades_count"), [(1,)]
    )


def test_market_summary_returns_latest_price_and_max_quotes(spark):
    products_df = spark.createDataFrame(
        [
            ("AAA", at(0), 600.0),
            ("AAA", at(5), 595.0),
            ("BBB", at(6), 20.0),
            ("CCC", at(), 1.0),
        ],
        ["product_id", "ingested_at", "price"],
    )
    quotes_df = spark.createDataFrame(
        [
            ("AAA", 594.0, 605.0),
            ("AAA", 596.0, 601.0),
            ("BBB", 19.0, 21.0),
            ("DDD", 1.0, 2.0),
        ],
        ["product_id", "best_bid", "best_ask"],
    )
    summary_df = market_summary(products_df, quotes_df)
    assert summary_df.columns == [
        "product_id",
        "updated_at",
        "price",
        "max_bid",
        "max_ask",
    ]
    expected = [("AAA", at(5), 595.0, 596.0, 605.0), ("BBB", at(6), 20.0, 19.0, 21.0)]
    assert_rows_equal(summary_df, expected)


def test_hourly_ohlc_uses_last_open_as_close_unless_overridden(spark):
    rows = [
        candle(at(0), 11.0, open=10.0),
        candle(at(59), 13.0, open=12.0),
        candle(at(60), 7.0),
    ]
    candles_df = create_df(spark, "candle_history", rows)
    columns = ["time_hour", "open_price", "close_price"]
    assert_rows_equal(
        hourly_ohlc(candles_df).select(columns),
        [(at(), 10.0, 12.0), (at(60), 7.0, 7.0)],
    )
    true_close_df = hourly_ohlc(candles_df, close_from="close")
    assert_rows_equal(
        true_close_df.select(columns), [(at(), 10.0, 13.0), (at(60), 7.0, 7.0)]
    )


def test_trade_times_are_utc_and_can_include_weekday(spark):
    trades_df = create_df(spark, "trade_history", [trade(1, at(61))])
    assert_rows_equal(trade_times(trades_df), [("1", at(61), DAY, 2026, 1, 1, 1, 1)])
    assert_rows_equal(trade_times(trades_df, ["weekday"]), [("1", at(61), 5)])
