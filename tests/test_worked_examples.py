"""Test each report on small synthetic boundary cases against hand-calculated results."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    at,
    candle,
    message,
    record,
    snapshot,
    ticker,
    trade,
    raw_trade,
)
from tests.compare import assert_rows_equal
from tests.odd_data import write_dataset
from tests.overlap import run_cases_concurrently
from tickfold.catalog import get_queries

AAA = "AAA-USD"
JAN_1, JAN_2 = date(2026, 1, 1), date(2026, 1, 2)
LN_2 = math.log(2)
EXAMPLES = {}


def example(name: str, columns: str, *expected: tuple, **tables: list[dict]) -> None:
    EXAMPLES[name] = columns.split(), expected, tables


def just_before(minutes: int):
    return at(minutes, microseconds=-1)


def response(number: int, status: int | None, body: str | None = "{}") -> dict:
    return {
        "response_id": number,
        "endpoint": "ticker",
        "product_id": AAA,
        "fetched_at": at(number),
        "status_code": status,
        "body": body,
    }


example(
    "vwap_hourly",
    "time_hour trade_count total_volume trade_value vwap",
    (at(0), 3, 4, 20, 5.0),
    (at(60), 1, 1, 7, 7.0),
    trade_history=[
        *[trade(1, at(0), "10")] * 2,
        trade(2, just_before(60), "0", "2", side=None),
        trade(3, at(60), "7"),
        trade(4, None),
    ],
)
example(
    "trading_metrics_15m",
    "window_start window_end trade_count sell_trades_count buy_percentage sell_volume vwap",
    (at(0), at(15), 2, 0, 0.25, None, 17.5),
    (at(15), at(30), 1, 1, None, 1, 10.0),
    trade_history=[
        trade(1, at(0)),
        trade(2, just_before(15), "20", "3", side="buy"),
        trade(3, at(15), side="SELL"),
    ],
)
example(
    "currency_conversion",
    "currency_id value_usd usd_per_unit converted_value",
    ("USD", 20, 1.0, 20.0),
    ("EUR", 20, 4.0, 5.0),
    ("GBP", 20, None, None),
    trade_history=[trade(1, at(), size="2"), trade(1, at(), product="AAA-USDC")],
    product_history=[
        snapshot("EUR-USD", *args) for args in ((at(), 2), (at(), 4), (None, 9))
    ],
    report_currencies=[{"currency_id": name} for name in ("USD", "EUR", "GBP")],
)
example(
    "candle_audit",
    "candles deliveries revised unfinished incomplete impossible",
    (4, 6, 1, 1, 1, 2),
    candle_history=[
        *[candle(at(0), ingested_at=at(1), volume=0.0)] * 2,
        candle(at(1), ingested_at=just_before(2)),
        candle(at(2)),
        candle(at(2), low=None, volume=-1.0, ingested_at=at(9)),
        candle(at(3), open=10.5),
    ],
)
example(
    "candle_gaps",
    "gap_start gap_end missing_minutes trades_inside",
    (at(-1), at(2), 3, 2),
    candle_history=[candle(at(-2, seconds=30)), candle(at(2)), candle(at(3))],
    trade_history=[trade(1, at(-1)), *[trade(2, just_before(2))] * 2, trade(3, at(2))],
)
example(
    "candle_trade_reconciliation",
    "minute_start status",
    *zip(
        map(at, range(6)),
        ["match", "short", "excess", "unusable", "no_candle", "no_trades"],
    ),
    trade_history=[
        trade(minute, at(minute), size=size)
        for minute, size in enumerate(["1.0000009", "0.999998", "1.000002", "1", "1"])
    ],
    candle_history=[
        candle(at(minute), volume=float(minute != 3)) for minute in (0, 1, 2, 3, 5)
    ],
)
example(
    "reported_volume_coverage",
    "reported_volume candle_volume coverage",
    (12, 6.0, 0.5),
    product_history=[snapshot(AAA, at(1440), volume_24h=Decimal(12))],
    candle_history=[
        candle(at(m), volume=2.0**n) for n, m in enumerate((0, 1, 1440, 1441))
    ],
)
example(
    "ingest_latency",
    "messages untimed negative_lags slow_lags p50_us p99_us max_us",
    (5, 1, 1, 1, 0, 1_000_000, 1_000_000),
    topic_records=[
        record(
            n,
            message("candle", {}, ingested_at=f"2026-01-01T00:00:{sec}"),
            0,
            at(seconds=10),
        )
        for n, sec in enumerate(["11", "10", "09.000001", "09", "??"])
    ],
)
example(
    "offset_audit",
    "record_partition records missing_offsets holes longest_hole resent_records",
    (0, 4, 4, 2, 3, 1),
    (1, 1, 0, 0, 0, 0),
    topic_records=[
        *map(record, (3, 4, 6, 10), ("a", "", "", "b")),
        record(1, "a", partition=1),
    ],
)
example(
    "poll_outages",
    "first_response_id last_failed_at recovered_at failures timeouts rate_limited",
    (1, at(3), at(4), 3, 1, 1),
    (5, at(5), None, 1, 0, 0),
    api_responses=[
        *map(response, range(3), (200, None, 429)),
        *map(response, range(3, 6), [200] * 3, ("[]", "{}", "{")),
    ],
)
example(
    "feed_freshness",
    "product_id feed age_seconds status",
    (AAA, "trades", 3600, "fresh"),
    (AAA, "candles", 3601, "stale"),
    (AAA, "products", None, "untimed"),
    ("B", "trades", None, "absent"),
    ("B", "candles", None, "absent"),
    ("B", "products", 0, "fresh"),
    trade_history=[trade(1, at(microseconds=1))],
    candle_history=[candle(at(), ingested_at=at())],
    product_history=[snapshot(AAA, None), snapshot("B", at(seconds=3601))],
)
example(
    "duplicate_inflation",
    "trade_day trade_count deliveries conflicting_trades true_volume delivered_volume inflation",
    (JAN_2, 2, 4, 1, 4, 6, 1.5),
    trade_history=[
        trade(1, at()),
        trade(1, at(1440), size="3"),
        *[trade(2, at(1441))] * 2,
    ],
)
example(
    "trade_id_gaps",
    "first_missing_id last_missing_id missing_count after_trade_at before_trade_at",
    (11, 12, 2, at(2), None),
    trade_history=[
        *map(trade, (9, 10, "010", "11x", 13), (at(0), at(1), at(2), at(3), None))
    ],
)
example(
    "price_outliers",
    "price median_price median_deviation",
    (Decimal("97.99"), 100, 0),
    trade_history=[
        *(
            trade(n, at(n), price)
            for n, price in enumerate(["100", "100", "100", "102", "97.99"])
        ),
        *(trade(n, at(n), price) for n, price in enumerate(["1", "1", "1", "500"], 60)),
    ],
)
example(
    "realized_volatility",
    "trade_day return_count volatility downside_volatility largest_move",
    (JAN_1, 2, 5 * LN_2, 4 * LN_2, 4 * LN_2),
    candle_history=[*map(candle, map(at, (-1, 0, 1, 3)), (2.0, 16.0, 1.0, 999.0))],
)
example(
    "max_drawdown",
    "product_id peak_at trough_at recovered_at drawdown",
    (AAA, at(0), at(2), at(4), 0.5),
    ("B", at(0), at(0), None, 0.0),
    candle_history=[
        *(
            candle(at(n), close)
            for n, close in enumerate([8.0, 8.0, 4.0, 7.0, 8.0, 20.0, 10.0])
        ),
        *(candle(at(n), n + 1.0, "B") for n in range(2)),
    ],
)
example(
    "market_beta",
    "product_id observations alpha beta r_squared",
    (AAA, 5, -LN_2 / 2, 0.5, 1.0),
    ("B", 5, LN_2, 2.0, 1.0),
    candle_history=[
        row
        for n, close in enumerate([1.0, 2.0, 1.0, 4.0, 2.0, 8.0])
        for row in (candle(at(n), close), candle(at(n), close**2 * 2**n, "B"))
    ],
)
example(
    "cross_rate_deviation",
    "start implied_price is_dislocated",
    (at(0), 5.0, False),
    (at(1), 5.0, True),
    candle_history=[
        *(
            candle(at(n), close, "AAA-EUR")
            for n, close in enumerate([5.015, 5.016, 9.0])
        ),
        *(candle(at(n), 10.0) for n in range(3)),
        *(candle(at(n), 2.0, "EUR-USD") for n in range(2)),
    ],
)
example(
    "ohlc_chart_intervals",
    "interval_minutes bar_start open_price high_price close_price candle_count",
    (5, at(0), 1.0, 3.0, 3.0, 2),
    (5, at(5), 2.0, 2.0, None, 1),
    *((minutes, at(0), 1.0, 3.0, None, 3) for minutes in (15, 60, 1440)),
    candle_history=[
        candle(at(0), 1.0),
        candle(at(4), 9.0, ingested_at=at(4)),
        candle(at(4), 3.0),
        candle(at(5), 2.0) | {"close": None},
    ],
)
example(
    "hourly_close_gap_fill",
    "time_hour close_price stale_hours",
    *((at(hours=hour), 2.0, hour) for hour in range(169)),
    (at(hours=171), 3.0, 0),
    candle_history=[
        *map(candle, (at(0), at(59), at(60), at(hours=171)), (1.0, 2.0, 0.0, 3.0))
    ],
)
example(
    "top_movers_daily",
    "direction place product_id price_ratio",
    ("gain", 1, "F", 3.0),
    *(("gain", rank, name, 2.0) for rank, name in enumerate("ABCD", 2)),
    ("loss", 1, "H", 0.5),
    candle_history=[
        candle(at(), close, name, open=10.0)
        for name, close in zip("ABCDEFGH", [20.0] * 5 + [30.0, 10.0, 5.0])
    ],
)
example(
    "repaired_candles",
    "start low volume origin fault",
    (at(0), 0.004, 1.0, "unrepaired", "unfinished"),
    (at(1), 10.0, 1.0, "exchange", None),
    (at(2), 7.0, 2.0, "trades", "impossible"),
    (at(3), 7.0, 2.0, "trades", "missing"),
    (at(4), None, None, "unrepaired", "missing"),
    (at(5), 5.0, 1.0, "exchange", None),
    (at(6), None, 1.0, "unrepaired", "incomplete"),
    candle_history=[
        candle(at(0), 0.004, ingested_at=at(0)),
        candle(at(1, seconds=30)),
        candle(at(2), high=math.nan, volume=math.inf),
        *(candle(at(5, seconds=n), close) for n, close in enumerate([0.0, 5.0, 6.0])),
        candle(at(6), low=None),
    ],
    trade_history=[trade(n, at(n), price, "2") for n, price in enumerate("07770")],
)
example(
    "activity_by_weekday_hour",
    "weekday hour trade_count active_days volume_share",
    (5, 0, 3, 2, 0.75),
    (4, 23, 1, 1, 0.25),
    trade_history=[*map(trade, range(4), (at(0), at(59), at(days=7), just_before(0)))]
    * 2,
)
example(
    "largest_trades_daily",
    "place trade_id volume_share",
    (1, "99", 0.5),
    *((rank, str(n), 0.05) for rank, n in enumerate([10, 2, 3, 4, 5, 6, 7, 8, 9], 2)),
    trade_history=[
        *(trade(n, at()) for n in range(2, 11)),
        trade(1, at(1)),
        trade(99, at(2), size="10"),
    ],
)
example(
    "volume_profile",
    "price_band trade_count is_peak",
    (0, 2, True),
    (1, 1, False),
    (19, 2, False),
    trade_history=[
        trade(price, at(), price) for price in ("10", "10.99", "11", "29", "30")
    ],
)
example(
    "trade_bars_1m",
    "bar_start open_price close_price volume net_volume",
    (at(0), 9, 11, 7, -1),
    (at(1), 10, 10, 1, 0),
    trade_history=[
        trade(10, at(), "10", "2", "SELL"),
        trade(9, at(), "9", "1"),
        trade(1, just_before(1), "11", "4", "sell"),
        trade(2, at(1), side=None),
    ],
)
example(
    "volume_bars",
    "bar_number opened_at closed_at volume",
    (0, at(0), at(1), 100),
    (1, at(2), at(3), 198),
    (2, at(4), at(4), 5),
    trade_history=[
        trade(n, at(n), size=size) for n, size in enumerate("60 40 99 99 5".split())
    ],
)
example(
    "running_vwap",
    "trade_id running_volume running_vwap",
    ("1", 1, 99.0),
    ("2", 4, 25.0),
    ("3", 4, 25.0),
    ("4", 5, 20.0),
    trade_history=[
        trade(1, just_before(0), "99"),
        trade(2, at(), "10"),
        *[trade(3, at(), "30", "3")] * 2,
        trade(4, at(1), "0"),
    ],
)
example(
    "trade_markouts",
    "side horizon_seconds trade_count marked_trades gaining_trades markout_value",
    ("BUY", 60, 1, 1, 1, 6),
    ("BUY", 300, 1, 1, 0, -4),
    ("SELL", 60, 1, 0, 0, None),
    ("SELL", 300, 1, 1, 1, 42),
    trade_history=[
        trade(1, at(0), "10", "2"),
        trade(9, at(1), "50", side="SELL"),
        trade(10, at(1), "13", side=None),
        trade(11, at(2, microseconds=1), "8", side=None),
    ],
)
example(
    "quote_spread_hourly",
    "time_hour covered_seconds twap_mid mean_spread",
    (at(0), 60.0, 10.0, 2.0),
    (at(60), 360.0, 20.0, 1 / 3),
    trade_history=[
        trade(1, at(59), best_bid=9.0, best_ask=11.0),
        trade(2, at(60), best_bid=12.0, best_ask=11.0),
        trade(3, at(61), best_bid=22.0, best_ask=22.0),
    ],
)
example(
    "market_regimes",
    "time_hour log_range log_return log_activity",
    (at(0), 3 * LN_2, 2 * LN_2, LN_2),
    (at(60), 0.0, 0.0, 0.0),
    candle_history=[candle(at(0), 2.0, low=1.0), candle(at(59), 8.0), candle(at(60))],
)
example(
    "dead_letter_replay",
    "record_offset reason event_type status silver_rows control_total",
    (0, "unknown_kind", "ticker", "replayed", 1, 2.0),
    (1, "untagged", "candle", "replayed", 1, None),
    (2, "unknown_kind", "product", "rejected", 0, None),
    (3, "untagged", "ticker", "rejected", 0, None),
    (4, "untagged", "ticker", "replayed", 0, None),
    (5, "unknown_kind", None, "unrepaired", 0, None),
    (6, "unknown_kind", None, "unrepaired", 0, None),
    (7, "malformed", None, "unrepaired", 0, None),
    (8, "no_trades", None, "unrepaired", 0, None),
    topic_records=[
        record(
            0,
            message(" Ticker ", {"trades": [raw_trade(size="2"), raw_trade(size="0")]}),
        ),
        record(1, '{"payload": {"base_currency_id": "A", "start": null}}\n'),
        record(2, message(" ", {"base_currency_id": "A", "price": "0"})),
        record(3, message(None, {"start": "0", "trades": [raw_trade(), 5]})),
        record(4, message(None, {"trades": []})),
        record(5, message("heartbeat", {"start": "0"})),
        record(6, message(7, {"start": "0"})),
        record(7, '{"payload": {"start": "0"'),
        record(8, ticker()),
    ],
)


@pytest.fixture(scope="module")
def worked(request, spark, tmp_path_factory):
    queries = get_queries()
    root = tmp_path_factory.mktemp("examples")

    def compare(name):
        columns, expected, tables = EXAMPLES[name]
        result = queries[name](spark.newSession(), write_dataset(root / name, tables))
        assert_rows_equal(result.select(columns), expected)

    yield from run_cases_concurrently(request, compare)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_calculated_result(worked, name):
    worked[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "trades_merge",
        "trade_summary_incremental",
        "stream_trade_dedup",
        "responses_to_gold",
        "trades_wide_replay",
    ],
)
def test_missing_trade_id_fails_query_even_if_row_would_be_dropped(
    spark, tmp_path, name
):
    tables = {
        "topic_records": [record(0, ticker(raw_trade(), raw_trade(None, size="0")))],
        "api_responses": [response(0, 200, '{"trades": [{"size": "0"}]}')],
    }
    with pytest.raises(StreamingQueryException, match="unique_trade"):
        get_queries()[name](spark, write_dataset(tmp_path, tables))
