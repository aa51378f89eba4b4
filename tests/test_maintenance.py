"""Tests for table maintenance, backfill and schema evolution jobs. Malformed messages are synthetic."""

import math
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    FileStreamSource,
    at,
    candle,
    create_df,
    message,
    record,
    snapshot,
    ticker,
    trade,
    raw_trade,
)
from tests.compare import assert_rows_equal, data_files, collect_dicts, collect_tuples
from tickfold.jobs import (
    archive,
    backfill,
    evolution,
    file_gate,
    landing,
    quarantine,
    replay,
)
from tickfold.jobs.daily_report import DailyReport
from tickfold.jobs.merges import CandleStore, TradeLedger
from tickfold.jobs.product_dimension import ProductDimension
from tickfold.plans.feed.silver import CANDLES, TRADES
from tickfold.sinks.tables import BatchedTable
from tickfold.sinks.warehouse import WAREHOUSE_SETTING, Warehouse
from tickfold.sources.dataset import read_table
from tickfold.sources.records import to_bronze
from tickfold.streaming.trades import SESSIONS, start_sessions


@pytest.fixture
def trades(spark):
    return lambda *rows: create_df(spark, "trade_history", list(rows))


def test_every_trade_is_accepted_or_quarantined_with_raw_text(
    spark, warehouse, tmp_path
):
    topic = FileStreamSource(spark, tmp_path, "topic_records")
    topic.publish(ticker(raw_trade("1", side="?"), raw_trade("2", price="1,5"), 42))
    for _ in range(2):
        quarantine.start_quarantine(
            warehouse, to_bronze(topic.stream())
        ).awaitTermination()
    assert_rows_equal(warehouse.read(quarantine.ACCEPTED).select("trade_id"), [("1",)])
    assert_rows_equal(
        warehouse.read(quarantine.QUARANTINE).select(
            "trade_index", "raw.price", "failed_rules"
        ),
        [
            (1, "1,5", "price_not_null"),
            (2, None, "unique_trade,product_not_null,price_not_null,size_value"),
        ],
    )


def test_file_load_is_atomic_and_idempotent(spark, warehouse, tmp_path):
    source = FileStreamSource(spark, tmp_path, "capture_files")

    def ingest_files(**contents):
        source.deliver(
            *({"file_path": path, "file_text": text} for path, text in contents.items())
        )
        file_gate.start_file_gate(warehouse, source.stream()).awaitTermination()

    def read_loaded_paths(table):
        return warehouse.read(file_gate.gated_table_name(table)).select("file_path")

    valid_text = f"{ticker(raw_trade())}\r{message('candle', {})}"
    ingest_files(good=valid_text, bad=f"{valid_text}\n{message('product', {})}")
    assert_rows_equal(
        read_loaded_paths(TRADES).union(read_loaded_paths(CANDLES)), [("good",)] * 2
    )

    ingest_files(good=valid_text, bad=valid_text)
    assert_rows_equal(read_loaded_paths(TRADES), [("good",), ("bad",)])
    assert_rows_equal(
        warehouse.read(file_gate.LEDGER_TABLE).select(
            "file_path", "status", "broken_rules"
        ),
        [
            ("good", "loaded", ""),
            ("bad", "rejected", "price_greater_than_zero"),
            ("bad", "loaded", ""),
        ],
    )


def test_api_response_backfill_is_idempotent(spark, warehouse, tmp_path):
    responses = FileStreamSource(spark, tmp_path, "api_responses")
    body = '{"trades": [{"trade_id": 1, "product_id": "A", "price": 1, "size": 1}]}'
    responses.deliver(
        {"endpoint": "ticker", "fetched_at": at(), "status_code": 200, "body": body}
    )
    for _ in range(2):
        report = backfill.backfill_responses(warehouse, responses.stream())
        assert_rows_equal(
            report.select("trade_day", "deliveries", "last_ingested_at"),
            [(None, 1, at())],
        )


def test_interrupted_or_repeated_replay_loads_rows_exactly_once(
    spark, warehouse, tmp_path, monkeypatch
):
    topic = FileStreamSource(spark, tmp_path, "topic_records")
    topic.publish(
        message("TICKER", {"trades": [raw_trade()]}), message(None, {"trades": [{}]})
    )
    landing.start_dead_letters(warehouse, to_bronze(topic.stream())).awaitTermination()
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchedTable, "_mark_applied", lambda *_: 1 / 0)
        replay.start_replay(warehouse).awaitTermination()
    for _ in range(2):
        replay.start_replay(warehouse).awaitTermination()
    replayed_df = warehouse.read(replay.replayed_table_name(TRADES))
    assert_rows_equal(replayed_df.select("event_type", "trade_id"), [("ticker", "1")])
    assert_rows_equal(
        warehouse.read(replay.OUTCOMES).select("status"), [("replayed",), ("rejected",)]
    )


def test_missing_message_is_recovered_once(spark, warehouse):
    ingested, missing, later = (
        message("candle", {"close": close}) for close in range(3)
    )
    records = create_df(spark, "topic_records", [record(0, ingested), record(1, None)])
    for lines in (
        [ingested, missing, missing],
        [ingested, missing, missing],
        [missing, later],
    ):
        files = create_df(
            spark, "capture_files", [{"file_path": "f", "file_text": "\n".join(lines)}]
        )
        recovered_df = backfill.recover_missing_messages(warehouse, files, records)
    assert_rows_equal(
        recovered_df.select("trades", "copies"), [(missing, 2), (later, 1)]
    )


def test_late_trade_rewrites_only_its_partition_without_rereading_history(
    warehouse, trades
):
    DailyReport(warehouse, trades(trade(1, at()), trade(2, at(days=1)))).load_history()
    report = DailyReport(
        warehouse, trades(trade(1, at())).filter("isnull(raise_error('reread'))")
    )
    report.load_history()
    initial_files = data_files(report.table, "trade_day=2026-01-02")
    for _ in range(2):
        report.add(0, trades(trade(3, at(5))))
    assert_rows_equal(
        report.table.read().select("trade_day", "buy_trades_count", "refreshed"),
        [(date(2026, 1, 1), 2, True), (date(2026, 1, 2), 1, False)],
    )
    assert data_files(report.table, "trade_day=2026-01-02") == initial_files


@pytest.mark.parametrize("compact_every", [1, 2])
def test_merge_deduplicates_trade_when_redelivery_changes_its_date(
    warehouse, trades, compact_every
):
    ledger = TradeLedger(warehouse, compact_every)
    ledger.load_history(trades(trade(1, at(days=1)), trade(2, None)))
    updates = trades(trade(1, at(days=3), "11"), trade(1, at(), "9"), trade(2, at()))
    for _ in range(2):
        ledger.merge(0, updates)
    assert_rows_equal(
        ledger.read().select(
            "trade_id", "price", "deliveries", "first_ingested_at", "seen_in"
        ),
        [("1", 11, 3, at(), "both"), ("2", 10, 2, at(), "both")],
    )


def test_merge_does_not_read_or_rewrite_existing_trades(warehouse, trades):
    ledger = TradeLedger(warehouse)
    ledger.load_history(trades(trade(1, at())))
    original_contents = {file: file.read_bytes() for file in data_files(ledger.table)}
    for file in original_contents:
        file.write_bytes(b"unreadable for the length of the merge")
    ledger.merge(0, trades(trade(1, at(1))))
    assert data_files(ledger.table) == original_contents.keys()
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert_rows_equal(ledger.read().select("deliveries"), [(2,)])


def test_interrupted_compaction_does_not_double_count_deliveries(
    warehouse, trades, monkeypatch
):
    ledger = TradeLedger(warehouse, compact_every=1)
    ledger.load_history(trades(trade(1, at())))
    monkeypatch.setattr(ledger.table, "_mark_applied", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        ledger.merge(0, trades(trade(1, at(1))))
    restarted_ledger = TradeLedger(warehouse)
    for batch_id in (0, 1):
        restarted_ledger.merge(batch_id, trades(trade(1, at(1))))
    assert_rows_equal(restarted_ledger.read().select("deliveries"), [(3,)])


def test_candle_upsert_leaves_other_partitions_unchanged(spark, warehouse):
    store = CandleStore(warehouse, compact_every=2)
    store.load_history(
        create_df(spark, "candle_history", [candle(at()), candle(at(days=1))])
    )
    initial_files = data_files(store.table, "candle_day=2026-01-02")
    for batch_id, close in enumerate([11.0, 12.0, 5.0]):
        store.merge(batch_id, create_df(spark, "candle_history", [candle(at(), close)]))
    assert_rows_equal(
        store.read().select("close", "merge_action", "previous_close"),
        [(12.0, "updated", 10.0), (10.0, "unchanged", None)],
    )
    assert_rows_equal(store.table.read().select("close"), [(12.0,), (10.0,)])
    assert data_files(store.table, "candle_day=2026-01-02") == initial_files


def test_late_trade_merges_sessions_without_rewriting_later_partitions(
    spark, warehouse, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "trade_history")
    sessions = warehouse.table(SESSIONS)
    source.deliver(trade(1, at(-6)), trade(2, at(4)), trade(3, at(days=2)))
    start_sessions(warehouse, source.stream()).awaitTermination()
    initial_files = data_files(sessions, "end_day=2026-01-03")
    source.deliver(trade(4, at(-1)))
    start_sessions(warehouse, source.stream()).awaitTermination()
    assert_rows_equal(
        sessions.read().select("session_start", "session_end", "trade_count"),
        [(at(-6), at(4), 3), (at(days=2), at(days=2), 1)],
    )
    assert data_files(sessions, "end_day=2026-01-03") == initial_files


def test_wide_replay_preserves_values_that_do_not_fit_narrow_types(
    spark, setting, tmp_path
):
    topic = FileStreamSource(spark, tmp_path, "topic_records")
    topic.publish(ticker(raw_trade(price="0.00412345", size="250")))
    setting(WAREHOUSE_SETTING, str(tmp_path / "warehouse"))
    backfill.trades_wide_replay(spark, str(tmp_path))
    wide_trades = Warehouse.of(spark).read(backfill.WIDE_TRADES.name)
    assert_rows_equal(
        wide_trades.select("price", "size"), [(Decimal("0.00412345"), 250)]
    )


def test_late_snapshot_splits_scd2_version(spark, warehouse):
    def create_snapshots(status, *days):
        rows = [snapshot("AAA-USD", at(days=day), status=status) for day in days]
        return create_df(spark, "product_history", rows)

    dimension = ProductDimension(warehouse)
    dimension.merge(0, create_snapshots("online", 0, 1, 3, 4))
    dimension.merge(1, create_snapshots("offline", 2))
    assert_rows_equal(
        dimension.read().select("version", "status", "valid_from", "valid_to"),
        [
            (1, "online", at(days=0), at(days=2)),
            (2, "offline", at(days=2), at(days=3)),
            (3, "online", at(days=3), None),
        ],
    )


def test_archive_rerun_preserves_all_rows_and_limits_rows_per_file(
    spark, warehouse, data_dir
):
    history = read_table(spark, data_dir, "trade_history")
    for _ in range(2):
        table = archive.archive_trades(warehouse, history, rows_per_file=1000)
    assert_rows_equal(table.read().drop("trade_day"), collect_tuples(history))

    def build_manifest_row(day, rows):
        times = [row["trade_timestamp"] for row in rows] if day else [None]
        trade_keys = {(row["product_id"], row["trade_id"]) for row in rows}
        volume = sum(row["size"] for row in rows)
        file_count = math.ceil(len(rows) / 1000)
        return (
            day,
            len(rows),
            len(trade_keys),
            volume,
            min(times),
            max(times),
            file_count,
        )

    rows_by_day = defaultdict(list)
    for row in collect_dicts(history):
        rows_by_day[row["trade_timestamp"] and row["trade_timestamp"].date()].append(
            row
        )
    assert_rows_equal(
        archive.manifest(table),
        [build_manifest_row(day, rows) for day, rows in rows_by_day.items()],
    )


def test_schema_evolution_adds_columns_without_rewriting_files(
    spark, warehouse, tmp_path
):
    topic = FileStreamSource(spark, tmp_path, "topic_records")
    table = warehouse.table(evolution.evolving_table_name(TRADES))

    def ingest_message(text):
        topic.publish(text)
        evolution.start_evolving_silver(
            warehouse, to_bronze(topic.stream())
        ).awaitTermination()

    ingest_message(ticker(raw_trade("1")))
    initial_files = data_files(table)
    ingest_message(
        ticker(raw_trade("2", Fee="a"), raw_trade("3", fee=0.5), **{"seq.no": 7})
    )
    ingest_message(ticker(raw_trade("4", fee="b", venue="x")))

    assert initial_files < data_files(table)
    added_columns = ["payload_seq_no", "trade_fee", "trade_fee_2", "trade_venue"]
    assert_rows_equal(
        table.read().select("trade_id", *added_columns),
        [
            ("1", None, None, None, None),
            ("2", "7", "a", None, None),
            ("3", "7", None, "0.5", None),
            ("4", None, None, "b", "x"),
        ],
    )
    catalog = evolution.column_catalog(
        warehouse, evolution.evolving_table_name(TRADES)
    ).dropna()
    assert_rows_equal(
        catalog.select("source_field", "added_in_batch", "filled_rows", "table_rows"),
        [
            ("payload.seq.no", 1, 2, 4),
            ("trade.Fee", 1, 1, 4),
            ("trade.fee", 1, 2, 4),
            ("trade.venue", 2, 1, 4),
        ],
    )


def test_schema_evolution_handles_many_new_fields(spark, tmp_path):
    fields = {f"field{i}": "x" for i in range(205)}
    FileStreamSource(spark, tmp_path, "topic_records").publish(
        message("candle", fields)
    )
    catalog = evolution.silver_schema_evolution(spark, str(tmp_path)).dropna()
    assert_rows_equal(
        catalog.select("column_name", "filled_rows"),
        [(f"payload_{name}", 1) for name in fields],
    )
