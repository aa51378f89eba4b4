"""Helpers for generating synthetic price series and collecting series into Python objects."""

import math
import random
from collections import defaultdict
from datetime import timedelta

from tests.builders import at, candle
from tests.compare import collect_dicts
from tickfold.plans.candles.series import get_valid_closes


def generate_random_walk_candles(products, minutes: int, first: int = 0) -> list[dict]:
    """Generate candles with volatility clustering and about 10% of minutes missing."""
    rng, rows = random.Random(4), []
    for product in products:
        price, variance = 100.0, 1e-6
        for minute in range(first, first + minutes):
            log_ret = rng.gauss(0, math.sqrt(variance))
            price = price * math.exp(log_ret)
            variance = 5e-8 + 0.15 * log_ret**2 + 0.8 * variance
            if rng.random() < 0.9:
                rows.append(candle(at(minute), price, product, high=price * 1.001))
    return rows


def group_by_product(df, order: str = "start") -> dict[str, list[dict]]:
    series = defaultdict(list)
    for row in sorted(collect_dicts(df), key=lambda row: row[order]):
        series[row["product_id"]].append(row)
    return series


def returns_by_product(candles) -> dict[str, dict]:
    """Compute each product's one-minute log returns, keyed and ordered by candle start time."""
    returns, minute = {}, timedelta(minutes=1)
    for product, rows in group_by_product(get_valid_closes(candles)).items():
        prices = {row["start"]: row["close"] for row in rows}
        returns[product] = {
            start: math.log(price / prices[start - minute])
            for start, price in prices.items()
            if start - minute in prices
        }
    return returns
