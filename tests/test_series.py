"""Test indicators, correlations, rates and sketches against Python reference implementations."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import permutations
from statistics import correlation, pstdev

import pytest

from tests.builders import at, candle, create_df, snapshot
from tests.compare import assert_rows_equal, collect_dicts, collect_tuples
from tests.walks import (
    group_by_product,
    generate_random_walk_candles,
    returns_by_product,
)
from tickfold.plans.candles.correlation import find_most_correlated_peers
from tickfold.plans.candles.indicators import (
    compute_bollinger_bands,
    macd,
    compute_rsi_and_atr,
)
from tickfold.plans.candles.series import get_latest_candles
from tickfold.plans.products.rates import shortest_routes, usd_rate_routes
from tickfold.plans.trades import sketches
from tickfold.plans.trades.unique import deduplicate_trades
from tickfold.sources.dataset import read_table


def is_sound(*values):
    return all(value is not None and 0 < value < float("inf") for value in values)


@pytest.fixture
def candles(spark, odd_dir):
    """Return edge-case candles plus a series spanning multiple days and blocks."""
    long_series = create_df(
        spark, "candle_history", generate_random_walk_candles(["LONG"], minutes=9000)
    )
    return read_table(spark, odd_dir, "candle_history").unionByName(long_series)


def test_macd_matches_recursive_ema(candles):
    expected = []
    for product, rows in group_by_product(get_latest_candles(candles)).items():
        rows = [row for row in rows if is_sound(row["close"])]
        fast = rows[0]["close"]
        slow = rows[0]["close"]
        signal = 0.0
        for row in rows:
            fast += 2 / 13 * (row["close"] - fast)
            slow += 2 / 27 * (row["close"] - slow)
            signal += 2 / 10 * (fast - slow - signal)
            expected.append((product, row["start"], fast, slow, fast - slow, signal))
    assert_rows_equal(macd(candles), expected, tolerance=1e-11)


def test_rsi_and_atr_match_wilders_smoothing(candles):
    expected = []
    for product, rows in group_by_product(get_latest_candles(candles)).items():
        rows = [r for r in rows if is_sound(r["high"], r["low"], r["close"])]
        rows = [r for r in rows if r["high"] >= r["low"]]
        expected += [(product, row["start"], None, None) for row in rows[:14]]
        smoothed = [0.0, 0.0, 0.0]
        for period, (prev_row, row) in enumerate(zip(rows, rows[1:]), 1):
            prev = prev_row["close"]
            change = row["close"] - prev_row["close"]
            values = (
                max(change, 0),
                max(-change, 0),
                max(row["high"], prev) - min(row["low"], prev),
            )
            decay = 1 if period <= 14 else 13 / 14
            gain, loss, atr = smoothed = [
                decay * s + v / 14 for s, v in zip(smoothed, values)
            ]
            if period >= 14:
                expected.append(
                    (product, row["start"], 100 * gain / (gain + loss), atr)
                )
    assert_rows_equal(compute_rsi_and_atr(candles), expected)


def test_indicators_are_exact_for_constant_series(spark):
    flat_df = create_df(
        spark, "candle_history", [candle(at(n * 200), 0.1) for n in range(22)]
    )
    assert (
        collect_tuples(
            compute_bollinger_bands(flat_df).dropna().drop("product_id", "start")
        )
        == [(0.1,) * 4] * 3
    )
    assert (
        collect_tuples(compute_rsi_and_atr(flat_df).dropna().select("rsi", "atr"))
        == [(50.0, 0.0)] * 8
    )


def test_rsi_is_stable_over_days_of_unchanged_closes(spark):
    closes = [1.0, 1.03, *[1.02] * 8000]
    pegged_df = create_df(
        spark,
        "candle_history",
        [candle(at(n), close) for n, close in enumerate(closes)],
    )
    assert_rows_equal(
        compute_rsi_and_atr(pegged_df).dropna().select("rsi"),
        [(75.0,)] * (len(closes) - 14),
    )


def test_tiled_correlations_match_brute_force(spark):
    rows = generate_random_walk_candles(
        [f"P{n}" for n in range(9)], minutes=60, first=1410
    )
    copies = [
        {**row, "product_id": name} for row in rows[:50] for name in ("É", "Z", "a")
    ]
    doubling = [candle(at(1410 + n), 2.0**n, "STEADY") for n in range(60)]
    candles = create_df(spark, "candle_history", [*rows, *copies, *doubling])

    returns = returns_by_product(candles)
    peers = defaultdict(list)
    for product, peer in permutations(returns, 2):
        common_starts = sorted(returns[product].keys() & returns[peer].keys())
        x, y = (
            [returns[name][start] for start in common_starts]
            for name in (product, peer)
        )
        if len(common_starts) >= 5 and min(pstdev(x), pstdev(y)) > 1e-9:
            peers[product].append(
                (-round(correlation(x, y), 6), peer, len(x), correlation(x, y))
            )
    expected = [
        (product, peer, rank, observations, corr)
        for product, candidates in peers.items()
        for rank, (_, peer, observations, corr) in enumerate(sorted(candidates)[:5], 1)
    ]
    assert "STEADY" not in peers
    assert_rows_equal(find_most_correlated_peers(candles, block_products=4), expected)


def test_rates_match_breadth_first_search(spark, data_dir):
    latest_by_pair = {}
    for row in collect_dicts(read_table(spark, data_dir, "product_history")):
        pair = row["base_currency_id"], row["quote_currency_id"]
        if None not in (row["product_id"], *pair) and pair[0] != pair[1]:
            version = row["ingested_at"] or at(days=-9999), row["price"]
            latest_by_pair[pair] = max(latest_by_pair.get(pair, version), version)
    rates = {pair[::-1]: 1 / price for pair, (_, price) in latest_by_pair.items()}
    rates |= {pair: price for pair, (_, price) in latest_by_pair.items()}

    routes = {"USD": (0, None, 1.0)}
    for hops in range(len(rates)):
        for currency, via in sorted(rates):
            if currency not in routes and routes.get(via, (None,))[0] == hops:
                routes[currency] = hops + 1, via, routes[via][2] * rates[currency, via]
    currencies = {"USD", *(currency for currency, _ in rates)}
    expected = [(name, *routes.get(name, (None,) * 3)) for name in currencies]
    assert_rows_equal(usd_rate_routes(spark, data_dir), expected)


def test_direct_rate_takes_precedence_over_inverse_rate(spark):
    prices = {
        "A-USD": 2.0,
        "USD-A": 10.0,
        "USD-B": 4.0,
        "C-B": 8.0,
        "A-C": 5.0,
        "X-Y": 1.0,
    }
    products = create_df(
        spark, "product_history", [snapshot(k, at(), v) for k, v in prices.items()]
    )
    assert_rows_equal(
        shortest_routes(products),
        [
            ("USD", 0, None, 1.0),
            ("A", 1, "USD", 2.0),
            ("B", 1, "USD", 0.25),
            ("C", 2, "A", 0.4),
            ("X", None, None, None),
            ("Y", None, None, None),
        ],
    )


def test_approx_distinct_counts_are_within_tolerance_at_every_level(spark, data_dir):
    groups = defaultdict(list)
    for row in collect_dicts(
        read_table(spark, data_dir, "trade_history").dropna(subset="trade_timestamp")
    ):
        product = row["product_id"]
        day = row["trade_timestamp"].date()
        levels = {
            "product_day": (product, day),
            "product": (product, None),
            "day": (None, day),
        }
        for level, key in {**levels, "all": (None, None)}.items():
            groups[level, *key].append((product, row["trade_id"]))
    estimates = collect_tuples(sketches.approx_distinct_trades(spark, data_dir))
    assert Counter(row[:3] for row in estimates) == Counter(list(groups))
    for *key, delivery_count, estimate in estimates:
        trades = groups[tuple(key)]
        assert delivery_count == len(trades)
        assert estimate == pytest.approx(len(set(trades)), rel=0.05, abs=2)


def test_approx_size_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    trades = group_by_product(
        deduplicate_trades(read_table(spark, data_dir, "trade_history")), "size"
    )
    estimates = collect_tuples(sketches.approx_size_quantiles(spark, data_dir))
    assert len(estimates) == 4 * len(trades)
    for product, percentile, count, estimate in estimates:
        sizes = [row["size"] for row in trades[product]]
        assert count == len(sizes) and estimate in sizes
        assert bisect_left(sizes, estimate) <= (percentile / 100 + 0.005) * count + 1
        assert bisect_right(sizes, estimate) >= (percentile / 100 - 0.005) * count - 1


def test_approx_hot_products_finds_daily_heavy_hitters(spark, data_dir):
    daily_counts = defaultdict(Counter)
    for row in collect_dicts(read_table(spark, data_dir, "trade_history")):
        daily_counts[row["ingested_at"] and row["ingested_at"].date()][
            row["product_id"]
        ] += 1
    reported = {
        row[:2]: row[2:]
        for row in collect_tuples(sketches.approx_hot_products(spark, data_dir))
    }
    for day, counts in daily_counts.items():
        hot_products = (
            name for name, count in counts.items() if count >= 0.02 * counts.total()
        )
        assert all((day, name) in reported for name in hot_products)
    for (day, product), (estimate, daily_total) in reported.items():
        assert daily_total == daily_counts[day].total()
        assert daily_counts[day][product] >= 0.01 * daily_total
        assert abs(estimate - daily_counts[day][product]) <= 0.01 * daily_total
