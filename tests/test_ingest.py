"""Tests for ingestion from Kafka and capture files to gold. Credentials and malformed input are synthetic."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import FileStreamSource, at, message, ticker, raw_trade
from tests.compare import assert_rows_equal, data_files, collect_tuples
from tickfold.jobs import gold, landing, medallion
from tickfold.jobs.fan_out import load_silver, start_silver
from tickfold.jobs.rule_log import RuleLog
from tickfold.plans.feed.silver import PRODUCTS, TRADES
from tickfold.sinks.warehouse import Warehouse
from tickfold.sources.dataset import BATCH_BYTES_SETTING
from tickfold.sources.kafka import SETTINGS_PREFIX, KafkaTopic, normalize_kafka_records
from tickfold.sources.records import to_bronze

CANDLE_MESSAGE = message(
    "candle", {"start": "1767225600", "open": "1", "close": "2", "volume": "3"}
)
PRODUCT_MESSAGE = message("product", {"product_id": "AAA-USD", "price": "10"})


@pytest.fixture
def topic(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "topic_records")


def test_kafka_options_use_session_config_and_escape_password(spark, setting):
    # The broker address and password are dummy values.
    settings = {"servers": "broker.invalid:9093", "topic": "feed", "password": 'a"b'}
    for name, value in settings.items():
        setting(SETTINGS_PREFIX + name, value)
    kafka = KafkaTopic.from_conf(spark)
    expected = {
        "kafka.bootstrap.servers": "broker.invalid:9093",
        "kafka.security.protocol": "SASL_SSL",
        "subscribe": "feed",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "4500",
        "failOnDataLoss": "true",
    }
    assert expected.items() <= kafka.read_options().items()
    assert kafka.write_options()["kafka.sasl.jaas.config"].endswith('password="a\\"b";')
    assert 'a"b' not in repr(kafka)
    assert (
        "kafka.sasl.jaas.config"
        not in KafkaTopic("broker.invalid", "feed").read_options()
    )


def test_bronze_preserves_kafka_record_fields(spark):
    kafka_df = spark.sql(
        "SELECT binary(NULL) key, X'41FF' value, 'feed' topic, 3 partition, 9L offset, "
        "TIMESTAMP '2026-01-01 00:00:00Z' timestamp, 1 timestampType"
    )
    assert_rows_equal(
        to_bronze(normalize_kafka_records(kafka_df)),
        [(None, b"A\xff", "feed", 3, 9, at(), 1, "A�")],
    )


def test_rule_counts_accumulate_across_batches_within_run(warehouse, topic, setting):
    def load_trades():
        return load_silver(warehouse, TRADES, to_bronze(topic.stream()))

    setting(BATCH_BYTES_SETTING, "1")
    topic.publish(ticker(raw_trade("1"), raw_trade("2", size="0", price=None)))
    topic.publish(ticker(raw_trade("3", side=None), raw_trade("4", product_id=None)))
    one_violation_per_rule = {rule.name: 1 for rule in TRADES.rules}
    assert load_trades() == one_violation_per_rule | {
        "checked_rows": 4,
        "unique_trade": 0,
    }
    topic.publish(ticker(raw_trade("5")))
    assert load_trades()["checked_rows"] == 1
    assert_rows_equal(
        warehouse.read(TRADES.name).select("trade_id"), [("1",), ("3",), ("5",)]
    )
    size_rule_log = RuleLog(warehouse, TRADES).read().filter("rule_name = 'size_value'")
    assert_rows_equal(
        size_rule_log.select("checked_rows", "failed_rows"), [(2, 1), (2, 0), (1, 0)]
    )


@pytest.mark.parametrize(
    "table, good, fatal, rule",
    [
        (
            TRADES,
            ticker(raw_trade()),
            ticker(raw_trade(None, size="0")),
            "unique_trade",
        ),
        (
            PRODUCTS,
            PRODUCT_MESSAGE,
            message("product", {"price": "0"}),
            "price_greater_than_zero",
        ),
    ],
    ids=["trades", "products"],
)
def test_fail_rule_aborts_entire_batch(warehouse, topic, table, good, fatal, rule):
    topic.publish(good)
    start_silver(warehouse, table, to_bronze(topic.stream())).awaitTermination()
    topic.publish(good)
    topic.publish(good, fatal)
    with pytest.raises(StreamingQueryException, match=rule):
        start_silver(warehouse, table, to_bronze(topic.stream())).awaitTermination()
    assert warehouse.read(table.name).count() == 1

    topic.files[-1].unlink()
    with pytest.raises(FileNotFoundError, match="vanished"):
        start_silver(warehouse, table, to_bronze(topic.stream()))


def test_stream_restarts_after_processed_input_is_deleted(warehouse, topic):
    topic.publish("a", None)
    landing.start_landing(warehouse, topic.stream()).awaitTermination()
    topic.publish("b")
    topic.files[0].unlink()
    landing.start_landing(warehouse, topic.stream()).awaitTermination()
    assert_rows_equal(
        warehouse.read(landing.BRONZE).select("trades"), [("a",), (None,), ("b",)]
    )


def test_stream_rejects_existing_table_with_different_schema(warehouse, topic):
    topic.publish("a")
    landing.start_landing(warehouse, topic.stream()).awaitTermination()
    with pytest.raises(ValueError, match="other columns"):
        medallion.run(warehouse, topic.stream())


def test_capture_files_are_ingested_once_regardless_of_age_or_name(warehouse, tmp_path):
    root = tmp_path / "capture é"
    (root / "a=1/b c").mkdir(parents=True)
    (root / "a=1/b c/1+1%.jsonl").write_bytes(b"x\r\n \t\n\nx\r{cut")
    (root / "empty.jsonl").touch()
    landing.land_files(warehouse, str(root))
    (root / "old.jsonl").write_text(" é\n", encoding="utf-8")
    os.utime(root / "old.jsonl", (1, 1))
    landing.land_files(warehouse, str(root))

    first_load_rows = [("a=1/b c/1+1%.jsonl", 13, line) for line in ("x", "x", "{cut")]
    bronze_df = warehouse.read(landing.BRONZE_FILES).dropna().drop("loaded_at")
    assert_rows_equal(bronze_df, [*first_load_rows, ("old.jsonl", 4, " é")])


def test_hidden_files_are_ingested_once_and_unchanged(warehouse, tmp_path):
    names = [
        "_x",
        ".x",
        "_dir/x",
        "a/.b/_c",
        "_a=1/x",
        "_metadata/x",
        "10:15:00-1",
        "_10:15/_:",
    ]
    for new_names in (names[:3], names[3:], []):
        for name in new_names:
            file = tmp_path / "capture" / name
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_text("\ufeff{}", encoding="utf-8")
        landing.land_files(warehouse, str(tmp_path / "capture"))
    bronze_df = warehouse.read(landing.BRONZE_FILES).drop("loaded_at")
    assert_rows_equal(bronze_df, [(name, 5, "\ufeff{}") for name in names])


def test_each_run_processes_and_logs_only_new_records(warehouse, topic):
    topic.publish(
        ticker(raw_trade("1"), raw_trade("2")), CANDLE_MESSAGE, PRODUCT_MESSAGE, "ping"
    )
    report = medallion.run(warehouse, topic.stream(), gold=False)
    assert report.rule_counts["silver_candles"]["high_valid"] == 1
    topic.publish(ticker(raw_trade("0", time="2025-12-01T00:00:00Z")))
    medallion.run(warehouse, topic.stream())
    totals = collect_tuples(medallion.control_totals(warehouse))
    assert ("gold_trade_summary", "AAA-USD", 2, 30.0) in totals

    assert medallion.run(warehouse, topic.stream()).run_number == 3
    assert_rows_equal(medallion.control_totals(warehouse), totals)
    assert_rows_equal(
        medallion.run_log(warehouse),
        [(1, 0, 4, 0, 3, 2, 1, 1), (2, 0, 1, 4, 4, 1, 0, 0)],
    )


def test_silver_failure_blocks_only_dependent_gold_tables(warehouse, topic):
    def list_gold_files():
        return {
            table.name: data_files(warehouse.report(table.name))
            for table in gold.GOLD_TABLES
        }

    topic.publish(ticker(raw_trade()), CANDLE_MESSAGE, PRODUCT_MESSAGE)
    medallion.run(warehouse, topic.stream())
    initial_files = list_gold_files()
    topic.publish(ticker(raw_trade("2"), raw_trade(None)), CANDLE_MESSAGE)
    with pytest.raises(medallion.SilverLoadError) as exc_info:
        medallion.run(warehouse, topic.stream())

    assert list(exc_info.value.report.failures) == ["silver_trades"]
    changed_tables = [
        name
        for name, files in list_gold_files().items()
        if files != initial_files[name]
    ]
    assert changed_tables == ["gold_ohlc_hourly"]
    assert_rows_equal(
        warehouse.read("gold_ohlc_hourly").select("hourly_volume"), [(6.0,)]
    )


def test_next_run_logs_rows_loaded_by_live_streams(spark, warehouse, topic):
    topic.publish(CANDLE_MESSAGE)
    live_warehouse = Warehouse(
        spark, warehouse.tables_root, warehouse.checkpoints_root, "200 milliseconds"
    )
    for query in medallion.start_live(live_warehouse, topic.stream()):
        query.processAllAvailable()
        query.stop()
    assert warehouse.read("silver_candles").count() == 1
    medallion.run(live_warehouse, topic.stream(), gold=False)
    assert_rows_equal(medallion.run_log(warehouse), [(1, 0, 1, 0, 0, 0, 1, 0)])
