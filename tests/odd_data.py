"""Generate a small synthetic dataset with frequent edge cases and invalid values.

Values have low cardinality, so ties, duplicates and boundary values are common. The data is
skewed, with over a third of the rows on one product. Messages are deliberately corrupted,
and rows are unordered.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from tests.builders import (
    FileStreamSource,
    at,
    candle,
    epoch_seconds,
    message,
    record,
    snapshot,
    trade,
    raw_trade,
)
from tickfold.schemas import TABLE_COLUMNS

INF, NAN = float("inf"), float("nan")
PRODUCTS = (
    ["AAA-USD"] * 5
    + ["EUR-USD", "AAA-EUR"] * 2
    + ["aaa-usd", "Ü-GBP", "PLAIN", "A-B-EUR"]
)
SIDES = ["BUY", "SELL"] * 4 + ["buy", "BUY ", None]


class _RandomDataGenerator(random.Random):
    def rarely(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.07 else default

    def minute(self):
        """Return a random minute near one of several day or hour boundaries, some a week apart."""
        hour = self.choice([0, 0, 1, 24, 24, 48, 49, 240])
        return at(hours=hour, minutes=self.randrange(-12, 12))

    def instant(self):
        return self.minute() + timedelta(
            seconds=self.choice([0, 0, 0.000001, 30, 59.999999])
        )

    def polled(self, event_time):
        delay = self.choice([0, 30, 60, 60, 300, 3600, 3600.000001, 90_000, -5])
        return self.rarely((event_time or at()) + timedelta(seconds=delay), None)

    def double(self):
        return self.rarely(
            self.randrange(90, 110) / 10, None, 0.0, -1.0, INF, -INF, NAN
        )

    def number_text(self):
        default = str(self.randrange(80, 120) / 10)
        return self.rarely(
            default, None, "", "n/a", "0", "-1", "100", "1.005", "2e-3", 7.25, "1e12"
        )

    def time_text(self):
        default = self.instant().isoformat() + self.choice(["", "Z", "+05:30"])
        return self.rarely(default, None, "", "pending")


def _random_trade(dice):
    trade_time = dice.rarely(dice.instant(), None)
    return trade(
        dice.rarely(dice.randrange(400), "007", "x-1", "9" * 18, "9" * 19, "5\n"),
        trade_time,
        dice.rarely(f"10.{dice.randrange(9):02}", "0.00", "90.00", "-3.00"),
        dice.choice(["0.0000000001", "1", "1", "25", "50", "99.9999999999"]),
        dice.choice(SIDES),
        dice.choice(PRODUCTS),
        best_bid=dice.double(),
        best_ask=dice.double(),
        ingested_at=dice.polled(trade_time),
    )


def _random_candle(dice):
    start = dice.rarely(dice.minute(), None, dice.instant(), dice.instant())
    ohlcv = {name: dice.double() for name in ("open", "high", "low", "close", "volume")}
    product = dice.rarely(dice.choice(PRODUCTS), None)
    return candle(start, product=product, ingested_at=dice.polled(start), **ohlcv)


def _random_settings(dice):
    return {
        "status": dice.choice(["online"] * 4 + ["offline", None]),
        "post_only": dice.rarely(False, True, None),
        "quote_min_size": dice.rarely("1", "1.0", None),
    }


def _random_snapshot(dice):
    product = dice.rarely(dice.choice(PRODUCTS), None)
    timestamp = dice.rarely(dice.instant(), None)
    row = snapshot(
        product, timestamp, dice.choice([0.5, 1.25, 10.0]), **_random_settings(dice)
    )
    return dice.rarely(
        row, {**row, "base_currency_id": None}, {**row, "base_min_size": NAN}
    )


def _random_payload(dice, event_type):
    if event_type == "ticker":
        trades = [
            raw_trade(
                str(dice.randrange(380, 420)),
                product_id=dice.rarely(dice.choice(PRODUCTS), None),
                price=dice.number_text(),
                size=dice.number_text(),
                time=dice.time_text(),
                side=dice.choice(SIDES),
                **dice.rarely({}, {"liquidity": "taker"}),
            )
            for _ in range(dice.randrange(5))
        ]
        quotes = {"best_bid": dice.number_text(), "best_ask": dice.number_text()}
        return {**quotes, "trades": dice.rarely(trades, None, "none")}
    if event_type == "candle":
        start = epoch_seconds(dice.minute())
        ohlcv = {
            name: dice.number_text()
            for name in ("open", "high", "low", "close", "volume")
        }
        return {"start": dice.rarely(str(start), start, None, f"{start}.5"), **ohlcv}
    return {
        "product_id": dice.rarely(dice.choice(PRODUCTS), None, ""),
        "price": dice.choice(["1.5", 2, "3e1"]),
        "base_max_size": dice.choice(["1800", "1800.5", 7]),
        "alias": dice.rarely("", "OLD-1", "OLD-2", None),
        "alias_to": dice.rarely([], [dice.choice(PRODUCTS), "", None], None),
        **_random_settings(dice),
        **dice.rarely(
            {}, {"margin": {"tiers": [{"rate": 1}, {"rate": "2"}, []]}}, {"Price": None}
        ),
    }


def _maybe_corrupt(dice, text):
    return dice.rarely(
        text, text[: len(text) // 2], text + "x", "", "ping", "[]", "42", "{}"
    )


def _random_message(dice):
    event_type = dice.choice(["ticker", "ticker", "candle", "candle", "product"])
    payload = _random_payload(dice, event_type)
    text = message(
        dice.rarely(
            event_type, event_type.upper(), f"{event_type} ", "", None, 5, "notice"
        ),
        (
            payload
            if event_type == "product"
            else dice.rarely(payload, None, json.dumps(payload), [])
        ),
        dice.rarely(dice.choice(PRODUCTS), None),
        dice.time_text(),
    )
    return _maybe_corrupt(dice, text)


def _random_response(dice, response_id):
    endpoint = dice.choice(["ticker", "candle", "product"])
    body = _random_payload(dice, endpoint)
    if endpoint == "candle":
        candles = [
            dice.rarely(_random_payload(dice, endpoint), None, 3, {})
            for _ in range(response_id % 4)
        ]
        body = {"candles": dice.rarely(candles, None, body)}
    return {
        "response_id": response_id,
        "cycle_id": response_id % 17,
        "endpoint": dice.rarely(endpoint, "book"),
        "product_id": dice.choice(PRODUCTS),
        "fetched_at": dice.instant(),
        "status_code": dice.choice([200] * 6 + [429, 500, None]),
        "body": dice.rarely(
            _maybe_corrupt(dice, json.dumps(body, indent=dice.choice([None, 2]))), None
        ),
    }


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    dice = _RandomDataGenerator(seed)

    def generate_with_duplicates(make_row, count):
        rows = [make_row(dice) for _ in range(count)]
        rows += dice.choices(rows, k=count // 4)
        return dice.sample(rows, len(rows))

    def generate_capture_file(index):
        lines = dice.choices([*messages, *["", " \t"] * 20], k=dice.randrange(12))
        lines += dice.choice([[], [], [], *([text] for text in fatal_messages)])
        text = "".join(
            line + dice.choice(["\n", "\r\n", "\r"]) for line in lines
        ).rstrip("\n")
        path = f"feed/{index % 3}/a b+{index}%.jsonl"
        return {"file_path": path, "modified_at": at(), "file_text": text}

    messages = generate_with_duplicates(_random_message, 500)
    fatal_messages = [
        message("ticker", {"trades": [raw_trade(None, size="0")]}),
        message("product", {"price": "0"}),
    ]
    offsets = dice.sample(range(700), 550)
    return {
        "trade_history": generate_with_duplicates(_random_trade, 900),
        "candle_history": generate_with_duplicates(_random_candle, 1200),
        "product_history": generate_with_duplicates(_random_snapshot, 150),
        "topic_records": [
            record(offset // 3, dice.rarely(text, None), offset % 3, dice.instant())
            for offset, text in zip(offsets, messages)
        ],
        "capture_files": [generate_capture_file(index) for index in range(25)],
        "api_responses": [_random_response(dice, index) for index in range(300)],
        "report_currencies": [
            {"currency_id": name} for name in ("USD", "EUR", "GBP", "AAA")
        ],
    }


def write_dataset(
    output_dir: Path, rows_by_table: dict[str, list[dict]], parts: int = 1
) -> str:
    """Write each table as a directory of ``parts`` files, empty if not in ``rows_by_table``."""
    for table_name in TABLE_COLUMNS:
        source = FileStreamSource(None, output_dir, table_name)
        for part in range(parts):
            source.deliver(*rows_by_table.get(table_name, [])[part::parts])
    return str(output_dir)
