"""Tests for model holdout accuracy, data leakage and agreement with brute-force results."""

import math
import random
from datetime import timezone

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from tests.builders import at, candle, create_df, trade
from tests.compare import assert_rows_equal, collect_dicts, collect_tuples
from tests.walks import (
    group_by_product,
    generate_random_walk_candles,
    returns_by_product,
)
from tickfold.models import anomalies, regimes
from tickfold.models.garch import fit_garch, volatility_model
from tickfold.models.sides import infer_sides, side_inference
from tickfold.models.training import DEFAULT_CUTOFF
from tickfold.models.volume import forecast_volume, volume_forecast
from tickfold.plans.candles.series import get_latest_candles
from tickfold.plans.trades.unique import get_timestamped_trades
from tickfold.sources.dataset import read_table

CUTOFF = DEFAULT_CUTOFF.replace(tzinfo=None)


def test_volume_model_outperforms_naive_baseline(spark, sample_dir):
    forecast = forecast_volume(read_table(spark, sample_dir, "candle_history"))
    actual, naive, predicted = np.array(
        [row[2:] for row in collect_tuples(forecast.predictions)]
    ).T
    assert forecast.error == pytest.approx(np.abs(predicted - actual).mean())
    assert forecast.naive_error == pytest.approx(np.abs(naive - actual).mean())
    assert forecast.error <= 0.85 * forecast.naive_error


def test_every_holdout_candle_with_predecessor_has_finite_forecast(spark, data_dir):
    expected = []
    candles_by_product = group_by_product(
        get_latest_candles(read_table(spark, data_dir, "candle_history"))
    )
    for product, rows in candles_by_product.items():
        valid_rows = (row for row in rows if 0 < (row["volume"] or 0) < math.inf)
        log_volumes = [(row["start"], math.log(row["volume"])) for row in valid_rows]
        pairs = zip(log_volumes, log_volumes[1:])
        expected += [
            (product, *current, previous[1])
            for previous, current in pairs
            if current[0] >= CUTOFF
        ]
    predictions = volume_forecast(spark, data_dir)
    assert_rows_equal(predictions.drop("predicted_log_volume"), expected)
    assert all(math.isfinite(row[-1]) for row in collect_tuples(predictions))


def test_volume_forecast_has_no_lookahead_bias(spark):
    rng = random.Random(5)
    rows = [candle(at(n * 30), volume=rng.uniform(1, 9)) for n in range(120)]
    modified_rows = rows[:100] + [{**row, "volume": 1e6} for row in rows[100:]]

    def get_early_forecasts(candles):
        cutoff = at(90 * 30).replace(tzinfo=timezone.utc)
        forecast = forecast_volume(create_df(spark, "candle_history", candles), cutoff)
        return [row[-1] for row in sorted(collect_tuples(forecast.predictions))[:11]]

    assert get_early_forecasts(modified_rows) == pytest.approx(
        get_early_forecasts(rows)
    )


def test_side_inference_is_accurate_without_label_leakage(spark, sample_dir):
    trades = read_table(spark, sample_dir, "trade_history")
    inference = infer_sides(trades)
    test_rows = [
        row for row in collect_dicts(inference.predictions) if row["subset"] == "test"
    ]
    correct_count = sum(row["side"] == row["predicted_side"] for row in test_rows)
    assert inference.accuracy == pytest.approx(correct_count / len(test_rows))
    assert inference.accuracy > 0.65

    masked_side = when(col("trade_timestamp") < DEFAULT_CUTOFF, col("side"))
    masked_predictions = infer_sides(trades.withColumn("side", masked_side)).predictions
    columns = ["product_id", "trade_id", "buy_probability"]
    assert_rows_equal(
        masked_predictions.select(columns),
        collect_tuples(inference.predictions.select(columns)),
        1e-6,
    )


def test_side_is_predicted_for_every_trade_outside_training_set(spark, data_dir):
    expected = [
        (
            row["product_id"],
            row["trade_id"],
            "test" if is_labeled else "unknown",
            row["side"],
        )
        for row in collect_dicts(
            get_timestamped_trades(read_table(spark, data_dir, "trade_history"))
        )
        if not (is_labeled := row["side"] in ("BUY", "SELL"))
        or row["trade_timestamp"] >= CUTOFF
    ]
    predictions = side_inference(spark, data_dir)
    assert_rows_equal(predictions.drop("buy_probability", "predicted_side"), expected)
    for *_, probability, side in collect_tuples(predictions):
        assert 0 <= probability <= 1 and side == (
            "BUY" if probability >= 0.5 else "SELL"
        )


def test_regime_clusters_are_compact_and_hours_match_nearest_centroid(
    spark, sample_dir
):
    rows = np.array(
        [row[2:] for row in collect_tuples(regimes.market_regimes(spark, sample_dir))]
    )
    points, labels = rows[:, :3], rows[:, 3].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == regime].mean(axis=0) for regime in range(4)])
    nearest_cluster = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_cluster == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (points**2).sum()


def test_identical_hours_form_one_regime(spark):
    candles = create_df(
        spark, "candle_history", [candle(at(hours=n)) for n in range(5)]
    )
    expected = [("AAA-USD", at(hours=n), 0.0, 0.0, 0.0, 0) for n in range(5)]
    assert_rows_equal(regimes.cluster_hours(candles), expected)


def test_garch_likelihood_matches_reference_and_is_no_worse_than_grid_search(
    spark, odd_dir
):
    def evaluate_garch(returns, alpha, beta):
        long_run_variance = variance = np.mean(np.square(returns))
        log_likelihood = 0.0
        for ret in returns:
            log_likelihood -= 0.5 * (np.log(2 * np.pi * variance) + ret**2 / variance)
            variance = (
                (1 - alpha - beta) * long_run_variance
                + alpha * ret**2
                + beta * variance
            )
        return long_run_variance, log_likelihood, np.sqrt(variance)

    extra_rows = generate_random_walk_candles(["LONG"], 5000) + [
        candle(at(n), product="FLAT") for n in range(30)
    ]
    edge_case_candles = read_table(spark, odd_dir, "candle_history")
    candles = edge_case_candles.union(create_df(spark, "candle_history", extra_rows))
    product_returns = {
        name: list(returns.values())
        for name, returns in returns_by_product(candles).items()
    }
    fits = {row[0]: row[1:] for row in collect_tuples(fit_garch(candles))}
    assert set(fits) == {
        name
        for name, returns in product_returns.items()
        if len(returns) >= 10 and any(returns)
    }

    grid = np.array([(a, b) for a in range(20) for b in range(20 - a)]).T / 20
    for product, (
        count,
        long_run_variance,
        alpha,
        beta,
        log_likelihood,
        volatility,
    ) in fits.items():
        returns = product_returns[product]
        assert count == len(returns) and min(alpha, beta) >= 0 and alpha + beta <= 0.999
        expected = pytest.approx(evaluate_garch(returns, alpha, beta), rel=1e-9)
        assert (long_run_variance, log_likelihood, volatility) == expected
        assert log_likelihood >= evaluate_garch(returns, *grid)[1].max() - 1e-6
    assert fits["LONG"][2:4] == pytest.approx((0.15, 0.8), abs=0.06)


def test_injected_anomaly_ranks_first_within_its_product(spark):
    rng, candles, trades = random.Random(6), [], []
    for product, scale in (("BIG-USD", 1e6), ("SMALL-USD", 1.0)):
        for hour in range(60):
            is_anomaly = (product, hour) == ("SMALL-USD", 17)
            volume = scale * rng.uniform(1, 2) * (500 if is_anomaly else 1)
            time, close = at(hours=hour), rng.uniform(99, 101)
            candles.append(
                candle(time, close, product, open=100.0, high=102.0, volume=volume)
            )
            quote = {"best_bid": 99.0, "best_ask": rng.uniform(100, 101)}
            side = rng.choice(["BUY", "SELL"])
            trades.append(trade(hour, time, side=side, product=product, **quote))
    features = anomalies.hourly_features(
        create_df(spark, "trade_history", trades),
        create_df(spark, "candle_history", candles),
    )
    first, second = collect_dicts(
        anomalies.score_hours(features).orderBy(desc("anomaly_score"))
    )[:2]
    assert (first["product_id"], first["time_hour"]) == ("SMALL-USD", at(hours=17))
    assert (first["place"], first["main_cause"]) == (1, "log_volume")
    assert first["anomaly_score"] > 3 * second["anomaly_score"]


def test_anomaly_scores_are_finite_and_ranked(spark, data_dir):
    for rows in group_by_product(
        anomalies.market_anomaly_scores(spark, data_dir), "place"
    ).values():
        scores = [row["anomaly_score"] for row in rows]
        assert [row["place"] for row in rows] == list(range(1, len(rows) + 1))
        assert all(map(math.isfinite, scores)) and scores == sorted(
            scores, reverse=True
        )


@pytest.mark.parametrize("query", [regimes.market_regimes, volatility_model])
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert_rows_equal(query(spark, empty_dir), [])
