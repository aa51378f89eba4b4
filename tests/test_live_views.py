"""Tests for the streaming views on small inputs, including across query restarts."""

import pytest

from tests.builders import FileStreamSource, at, candle, trade
from tests.compare import assert_rows_equal
from tickfold.streaming import candles, monitors, trades


def test_late_trade_merges_sessions_across_midnight(spark, warehouse, tmp_path):
    source = FileStreamSource(spark, tmp_path, "trade_history")
    for rows in (
        [trade(1, at(-4)), trade(3, at(6))],
        [trade(2, at(1)), trade(1, at(-4))],
    ):
        source.deliver(*rows)
        trades.start_sessions(warehouse, source.stream()).awaitTermination()
    sessions = warehouse.read(trades.SESSIONS).select(
        "session_start", "session_end", "trade_count"
    )
    assert_rows_equal(sessions, [(at(-4), at(6), 3)])


def test_vwap_routes_late_trades_to_separate_table(spark, warehouse, tmp_path):
    source = FileStreamSource(spark, tmp_path, "trade_history")
    ingestion_times = {1: at(60), 2: at(60, microseconds=1), 3: None}
    source.deliver(
        *(
            trade(trade_id, at(), ingested_at=time)
            for trade_id, time in ingestion_times.items()
        )
    )
    trades.start_sliding_vwap(warehouse, source.stream()).awaitTermination()
    assert_rows_equal(
        warehouse.read(trades.LATE_TRADES).select("trade_id"), [("2",), ("3",)]
    )
    assert_rows_equal(
        warehouse.read(trades.SLIDING_VWAP).select("trade_count"), [(1,)] * 3
    )


@pytest.mark.parametrize("candle_first", [True, False])
def test_trade_matches_previous_day_candle_across_batches(
    spark, warehouse, tmp_path, candle_first
):
    sources = [
        FileStreamSource(spark, tmp_path, name)
        for name in ("trade_history", "candle_history")
    ]
    for is_candle_batch in (candle_first, not candle_first):
        sources[0].deliver(*[] if is_candle_batch else [trade(1, at(seconds=10))])
        sources[1].deliver(*[candle(at(seconds=-30))] if is_candle_batch else [])
        candles.start_trade_matching(
            warehouse, *(source.stream() for source in sources)
        ).awaitTermination()
    matches = warehouse.read(candles.MATCHES).select("trade_id", "candle_start")
    assert_rows_equal(matches, [("1", at(seconds=-30))])


def test_larger_breach_updates_alert_without_raising_duplicate(
    spark, warehouse, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "candle_history")
    history = spark.sql("SELECT 'AAA-USD' product_id, 10D close")
    for row in (candle(at(30), 11.0), candle(at(10), 12.0)):
        source.deliver(row)
        monitors.start_price_alerts(
            warehouse, source.stream(), history
        ).awaitTermination()
    alerts = warehouse.read(monitors.PRICE_ALERTS)
    columns = ["first_start", "extreme_close", "raised_in_batch"]
    assert_rows_equal(alerts.select(columns), [(at(10), 12.0, 0)])
