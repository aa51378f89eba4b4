"""Test data builders for table rows and feed messages. All data is synthetic."""

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tickfold.schemas import TABLE_COLUMNS
from tickfold.sources.dataset import stream_parquet
from tickfold.sources.records import to_bronze

_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,8)": pa.decimal128(18, 8),
    "decimal(18,10)": pa.decimal128(18, 10),
    "decimal(12,10)": pa.decimal128(12, 10),
}


def at(minutes=0, **more) -> datetime:
    """Return a naive UTC datetime at the given offset from midnight on 2026-01-01."""
    return datetime(2026, 1, 1) + timedelta(minutes=minutes, **more)


def epoch_seconds(time: datetime) -> int:
    return int(time.replace(tzinfo=timezone.utc).timestamp())


def create_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of table ``name``. Missing columns default to null."""
    columns = (column.split(" ") for column in TABLE_COLUMNS[name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema((col, _TYPES[dtype]) for col, dtype in columns)
    )


def create_df(spark, name: str, rows: list[dict]):
    return spark.createDataFrame(create_arrow_table(name, rows))


def trade(
    trade_id, time, price="10", size="1", side="BUY", product="AAA-USD", **more
) -> dict:
    """Build a trade history row. ``ingested_at`` is the trade time unless set in ``more``."""
    return {
        "trade_id": str(trade_id),
        "product_id": product,
        "trade_timestamp": time,
        "side": side,
        "price": Decimal(price),
        "size": Decimal(size),
        "ingested_at": time,
        "event_type": "ticker",
        **more,
    }


def candle(start, close=10.0, product="AAA-USD", **more) -> dict:
    """Build a candle history row for a closed candle with identical OHLC prices."""
    return {
        "product_id": product,
        "start": start,
        **dict.fromkeys(("open", "high", "low", "close"), close),
        "volume": 1.0,
        "ingested_at": start and start + timedelta(minutes=2),
        "event_type": "candle",
        **more,
    }


def snapshot(product, time, price=1.0, **more) -> dict:
    """Build a product history row, parsing the base and quote currencies from the product id."""
    base, _, quote = (product or "").partition("-")
    return {
        "product_id": product,
        "base_currency_id": base,
        "quote_currency_id": quote,
        "price": price,
        "ingested_at": time,
        "event_type": "product",
        **more,
    }


def message(
    event_type, payload, product="AAA-USD", ingested_at="2026-01-01T00:00:00"
) -> str:
    envelope = {
        "event_type": event_type,
        "product_id": product,
        "ingested_at": ingested_at,
    }
    return json.dumps({**envelope, "payload": payload})


def raw_trade(trade_id="1", **more) -> dict:
    """Build one element of a ticker message's ``trades`` array."""
    return {
        "trade_id": trade_id,
        "product_id": "AAA-USD",
        "price": "10",
        "size": "1",
        "time": "2026-01-01T00:00:00Z",
        "side": "BUY",
        **more,
    }


def ticker(*trades, **payload) -> str:
    return message(
        "ticker", {"best_bid": "9", "best_ask": "11", "trades": trades, **payload}
    )


def record(offset: int, value: str | bytes | None, partition=0, time=None) -> dict:
    return {
        "record_offset": offset,
        "record_partition": partition,
        "topic": "feed",
        "record_timestamp": time or at(seconds=offset),
        "timestamp_type": 1,
        "record_value": value.encode() if isinstance(value, str) else value,
    }


def create_bronze_df(spark, *messages):
    """Build a bronze DataFrame from the given messages, with offsets starting at 0."""
    return to_bronze(
        create_df(
            spark, "topic_records", [record(*entry) for entry in enumerate(messages)]
        )
    )


class FileStreamSource:
    """A directory-backed streaming source. Each ``deliver`` call adds one Parquet file."""

    def __init__(self, spark, folder: Path, name: str):
        self.spark = spark
        self.name = name
        self.folder = folder / f"{name}.parquet"
        self.folder.mkdir(parents=True)
        self.files, self.rows = [], []

    def deliver(self, *rows: dict) -> None:
        self.files.append(self.folder / f"part-{len(self.files)}.parquet")
        self.rows += rows
        pq.write_table(create_arrow_table(self.name, list(rows)), self.files[-1])

    def publish(self, *messages: str) -> None:
        """Append messages as topic records, starting at the next offset."""
        self.deliver(*(record(*entry) for entry in enumerate(messages, len(self.rows))))

    def stream(self):
        return stream_parquet(self.spark, str(self.folder), self.name)
