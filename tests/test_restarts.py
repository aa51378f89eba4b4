"""Tests that streaming queries produce correct results when every batch is interrupted and retried."""

from collections import defaultdict
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_data
from tests.compare import assert_matches_sql
from tests.overlap import run_cases_concurrently
from tickfold.catalog import get_queries, get_reference_sql
from tickfold.sinks.tables import BatchedTable
from tickfold.sinks.warehouse import WAREHOUSE_SETTING
from tickfold.sources.dataset import BATCH_BYTES_SETTING

RESTART_QUERIES = [
    "stream_route_counts",
    "stream_market_board",
    "stream_price_alerts",
    "stream_trade_dedup",
    "stream_sliding_vwap",
    "stream_trade_sessions",
    "stream_ohlc_hourly",
    "stream_trade_candle_join",
    "trade_summary_incremental",
    "trades_merge",
    "candles_upsert",
    "product_versions",
    "trade_quarantine",
]


@pytest.fixture(scope="module")
def restarts(request, spark, tmp_path_factory):
    """Retry each query to completion, failing every write once just before it is marked as applied."""
    data_dir = odd_data.write_dataset(
        tmp_path_factory.mktemp("data"), odd_data.tables(2), parts=2
    )
    root = tmp_path_factory.mktemp("warehouses")
    queries = get_queries()
    injected_failures = defaultdict(set)
    mark_applied = BatchedTable._mark_applied

    def fail_on_first_attempt(table, batch_id):
        query_name, *_, table_name = Path(table.folder.path).relative_to(root).parts
        if (table_name, batch_id) not in injected_failures[query_name]:
            injected_failures[query_name].add((table_name, batch_id))
            raise InterruptedError
        mark_applied(table, batch_id)

    def run_to_completion(name):
        session = spark.newSession()
        result = None
        attempts = 0
        session.conf.set(BATCH_BYTES_SETTING, "1")
        session.conf.set(WAREHOUSE_SETTING, str(root / name))
        while result is None:
            assert attempts == len(
                injected_failures[name]
            ), "an attempt failed without being stopped"
            attempts += 1
            with suppress(InterruptedError, StreamingQueryException):
                result = queries[name](session, data_dir)
        assert attempts > 2
        assert_matches_sql(result, get_reference_sql(queries[name]), data_dir)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchedTable, "_mark_applied", fail_on_first_attempt)
        yield from run_cases_concurrently(request, run_to_completion)


@pytest.mark.parametrize("name", RESTART_QUERIES)
def test_query_recovers_from_failure_between_batch_write_and_commit(restarts, name):
    restarts[name].result()
