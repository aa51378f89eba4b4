"""Tests for incremental gold refreshes, rule logging and failure recovery, using synthetic messages."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException
from pyspark.sql.functions import assert_true, col

from tests.builders import FileStreamSource, message, ticker, raw_trade
from tests.compare import assert_rows_equal, collect_tuples
from tickfold.jobs import gold, medallion
from tickfold.jobs.fan_out import load_silver, start_silver
from tickfold.jobs.named_tables import SQL_NAMES, register_views
from tickfold.jobs.rule_log import RuleLog
from tickfold.plans.feed.silver import SILVER_TABLES, TRADES
from tickfold.plans.gold.market import market_summary
from tickfold.plans.gold.ohlc import hourly_ohlc
from tickfold.plans.gold.time_dimensions import trade_times
from tickfold.plans.gold.trading import daily_summary
from tickfold.sinks.reports import ReportTable
from tickfold.sinks.warehouse import Warehouse
from tickfold.sources.dataset import BATCH_BYTES_SETTING
from tickfold.sources.records import to_bronze

CANDLE_MESSAGE = message("candle", {"start": "1767225600", "open": "1", "volume": "3"})


@pytest.fixture
def topic(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "topic_records")


def trade_on_day(day: int, **overrides) -> dict:
    return raw_trade(time=f"2026-01-0{day}T12:00:00Z", **overrides)


def product(product_id: str, price: str) -> str:
    return message("product", {"product_id": product_id, "price": price})


def gold_files(warehouse) -> set[Path]:
    return {
        path
        for path in Path(warehouse.tables_root).glob("gold_*/**/*")
        if path.is_file()
    }


def assert_gold_is_current(warehouse):
    trades, candles, products = (warehouse.read(table.name) for table in SILVER_TABLES)
    expected_tables = {
        gold.TRADE_SUMMARY.name: daily_summary(trades),
        gold.OHLC_HOURLY.name: hourly_ohlc(candles),
        gold.MARKET_SUMMARY.name: market_summary(products, trades),
        gold.DIM_TIME.name: trade_times(trades),
    }
    for name, expected_df in expected_tables.items():
        assert_rows_equal(
            warehouse.spark.table(SQL_NAMES[name]), collect_tuples(expected_df)
        )


def test_late_trade_rewrites_only_its_partition_and_idle_run_writes_nothing(
    spark, warehouse, topic
):
    trades = (
        trade_on_day(1),
        trade_on_day(2),
        raw_trade(time=None),
        trade_on_day(2, product_id="B"),
    )
    topic.publish(
        ticker(*trades), CANDLE_MESSAGE, product("AAA-USD", "1"), product("C", "1")
    )
    medallion.run(warehouse, topic.stream())
    initial_files = set(spark.table("gold_trade_summary").inputFiles())

    topic.publish(
        ticker(trade_on_day(1), trade_on_day(1, product_id="C"), best_ask="10"),
        product("B", "2"),
    )
    medallion.run(warehouse, topic.stream(), gold=False)
    medallion.run(warehouse, topic.stream())
    [replaced_file] = initial_files - set(
        spark.table("gold_trade_summary").inputFiles()
    )
    assert "2026-01-01" in replaced_file
    assert_gold_is_current(warehouse)

    files_before_idle_run = gold_files(warehouse)
    medallion.run(warehouse, topic.stream())
    assert gold_files(warehouse) == files_before_idle_run

    reader_session = spark.newSession()
    register_views(
        Warehouse(reader_session, warehouse.tables_root, warehouse.checkpoints_root)
    )
    assert reader_session.sql("SELECT * FROM gold_market_summary").count() == 3


def test_new_trades_are_aggregated_and_counted_without_extra_scans(
    warehouse, topic, capsys
):
    edge_cases = (
        trade_on_day(1),
        trade_on_day(1),
        trade_on_day(1, side=None),
        raw_trade(time=None, side="SELL"),
    )
    topic.publish(ticker(*edge_cases, trade_on_day(2)), CANDLE_MESSAGE)
    medallion.run(warehouse, topic.stream())

    silver_path = Path(warehouse.path(TRADES.name))
    original_contents = {
        file: file.read_bytes() for file in silver_path.rglob("*.parquet")
    }
    # Deliberately corrupt the existing files so the refresh fails if it rereads earlier trades.
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    topic.publish(ticker(*edge_cases, best_bid=None, best_ask="12"))
    medallion.run(warehouse, topic.stream())
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert_gold_is_current(warehouse)

    daily_totals = medallion.gold_daily_totals(warehouse, 2)
    daily_totals.explain()
    assert capsys.readouterr().out.count("FileScan") == len(gold.GOLD_TABLES) + len(
        SILVER_TABLES
    )
    first_day = date(2026, 1, 1)
    second_day = date(2026, 1, 2)
    assert_rows_equal(
        daily_totals,
        [
            (2, "gold_trade_summary", first_day, 3, 1, 40.0),
            (2, "gold_trade_summary", second_day, 0, 1, 10.0),
            (2, "gold_trade_summary", None, 1, 1, None),
            (2, "gold_dim_time", first_day, 3, 6, 0.0),
            (2, "gold_dim_time", second_day, 0, 1, 0.0),
            (2, "gold_dim_time", None, 1, 2, None),
            (2, "gold_ohlc_hourly", first_day, 0, 1, 1.0),
        ],
    )


def test_failed_refresh_keeps_old_rows_and_recovers_without_duplicates(
    warehouse, topic, monkeypatch
):
    topic.publish(ticker(trade_on_day(1)), product("AAA-USD", "1"))
    medallion.run(warehouse, topic.stream())
    topic.publish(ticker(trade_on_day(1), raw_trade(time=None)))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ReportTable, "replace_days", lambda *_: 1 / 0)
        medallion.run(warehouse, topic.stream())
    assert_rows_equal(
        warehouse.read("gold_trade_summary").select("buy_trades_count"), [(1,)]
    )

    medallion.run(warehouse, topic.stream())
    assert_gold_is_current(warehouse)


def test_readers_see_consistent_snapshot_during_and_after_failed_refresh(
    spark, warehouse
):
    snapshot_df = warehouse.refresh("report", spark.range(5))
    failing_df = spark.range(9).filter(assert_true(col("id") < 8).isNull())
    with pytest.raises(SparkRuntimeException):
        warehouse.refresh("report", failing_df)
    assert warehouse.read("report").count() == 5
    assert warehouse.refresh("report", spark.range(2)).count() == 2
    assert snapshot_df.count() == 5


def test_rule_log_includes_empty_batches(warehouse, topic, setting):
    setting(BATCH_BYTES_SETTING, "1")
    for text in (CANDLE_MESSAGE, CANDLE_MESSAGE, ticker(raw_trade()), CANDLE_MESSAGE):
        topic.publish(text)
    medallion.run(warehouse, topic.stream(), gold=False)
    log_df = RuleLog(warehouse, TRADES).read().filter("action = 'fail'")
    assert_rows_equal(
        log_df.select("batch_number", "checked_rows"), [(1, 0), (2, 0), (3, 1), (4, 0)]
    )


def test_rule_counts_survive_restarts_and_include_failed_batch_once(warehouse, topic):
    def load_without_monitoring():
        start_silver(warehouse, TRADES, to_bronze(topic.stream())).awaitTermination()

    topic.publish(ticker(raw_trade("1"), raw_trade("2", size="0")))
    load_without_monitoring()
    topic.publish(ticker(raw_trade("3")))
    load_without_monitoring()
    # Simulate a crash after the batch is written but before it is committed to the checkpoint.
    for commit_file in Path(warehouse.checkpoint(TRADES.name).path, "commits").glob(
        "*1*"
    ):
        commit_file.unlink()
    load_silver(warehouse, TRADES, to_bronze(topic.stream()))

    topic.publish(
        ticker(raw_trade(None, size="0"), raw_trade("4", size="0"), raw_trade("5"))
    )
    for _ in range(2):
        with pytest.raises(StreamingQueryException):
            load_silver(warehouse, TRADES, to_bronze(topic.stream()))

    size_rule_log = RuleLog(warehouse, TRADES).read().filter("rule_name = 'size_value'")
    assert_rows_equal(
        size_rule_log.select(
            "batch_number", "checked_rows", "failed_rows", "status", "stored_rows"
        ),
        [(1, 2, 1, "committed", 1), (2, 1, 0, "committed", 2), (3, 3, 2, "failed", 2)],
    )
