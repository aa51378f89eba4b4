"""Tests for the CLI, using synthetic messages."""

import json

import pytest

from tests.builders import FileStreamSource, message, ticker, raw_trade
from tests.compare import assert_rows_equal
from tickfold import cli
from tickfold.catalog import get_queries
from tickfold.sinks.warehouse import Warehouse
from tickfold.streaming.views import LIVE_VIEWS


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", spark.newSession)

    def run_and_capture(*args) -> str:
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_and_capture


@pytest.fixture
def stored(warehouse):
    return [
        "--tables",
        warehouse.tables_root,
        "--checkpoints",
        warehouse.checkpoints_root,
    ]


def test_list_prints_every_query(run):
    assert [line.split(maxsplit=1)[0] for line in run("list").splitlines()] == list(
        get_queries()
    )


def test_ingested_tables_feed_every_live_view(spark, run, stored, warehouse, tmp_path):
    topic = FileStreamSource(spark, tmp_path, "topic_records")
    topic.publish(
        ticker(raw_trade(), raw_trade()), message("candle", {"start": 60}), "ping"
    )
    report = json.loads(run("ingest", *stored, "--records", topic.folder, "--no-gold"))
    assert report["rule_counts"]["silver_trades"]["checked_rows"] == 2

    run("views", *stored, *LIVE_VIEWS)
    for table_name in (
        "dead_letters",
        "distinct_trades",
        "trade_sessions",
        "gold_live_ohlc_hourly",
    ):
        assert warehouse.read(table_name).count() == 1


def test_gate_files_loads_valid_and_rejects_invalid_capture_files(
    run, stored, warehouse, tmp_path
):
    capture_dir = tmp_path / "capture/day"
    capture_dir.mkdir(parents=True)
    (capture_dir / "good.jsonl").write_text(
        f"{ticker(raw_trade())}\n{ticker(raw_trade())}"
    )
    (capture_dir / "bad.jsonl").write_text(ticker(raw_trade(), raw_trade(None)))
    run("gate-files", *stored, capture_dir.parent)
    assert_rows_equal(
        warehouse.read("capture_ledger").select("file_path", "status", "trade_rows"),
        [("day/good.jsonl", "loaded", 2), ("day/bad.jsonl", "rejected", 0)],
    )


def test_query_persists_tables_and_rerun_is_idempotent(spark, run, odd_dir, tmp_path):
    command = [
        "query",
        "bronze_preview",
        "--data",
        odd_dir,
        "--keep",
        tmp_path,
        "--output",
    ]
    for output in ("first", "second"):
        run(*command, tmp_path / output)
    stored_df = Warehouse.at(spark, str(tmp_path / "bronze_preview")).read(
        "bronze_preview"
    )
    assert stored_df.count() == spark.read.parquet(str(tmp_path / "first")).count() > 0
