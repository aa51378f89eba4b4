"""Silver layer: the three flat, typed tables derived from the feed, and their quality rules.

All transformations are stateless, require no shuffle, and support both batch and streaming input.
``keep`` lists bronze columns to pass through, such as a record's position or its source file.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode

from tickfold.functions.times import utc_date
from tickfold.functions.wire import (
    parse_as_type,
    parse_decimal,
    read_double,
    read_epoch_seconds,
    read_timestamp,
)
from tickfold.operators.expectations import Action, Rule, enforce
from tickfold.plans.feed.routing import events
from tickfold.schemas import (
    CANDLE,
    CANDLE_FIELDS,
    NARROW_TRADE_TYPES,
    PRODUCT,
    PRODUCT_TYPES,
    TICKER,
    TRADE_FIELDS,
    TradeTypes,
    string_struct_type,
)

# The eleven data quality rules. Counts are reported under these rule names.
TRADE_RULES = (
    Rule("unique_trade", "trade_id IS NOT NULL", Action.FAIL),
    Rule("product_not_null", "product_id IS NOT NULL", Action.DROP),
    Rule("price_not_null", "price IS NOT NULL", Action.DROP),
    Rule("size_value", "size > 0", Action.DROP),
    Rule("side_value", "side IN ('BUY', 'SELL')", Action.WARN),
)
CANDLE_RULES = (
    Rule("open_valid", "open IS NOT NULL", Action.WARN),
    Rule("close_valid", "close IS NOT NULL", Action.WARN),
    Rule("high_valid", "high IS NOT NULL", Action.WARN),
    Rule("low_valid", "low IS NOT NULL", Action.WARN),
)
PRODUCT_RULES = (
    Rule("product_id not null", "product_id IS NOT NULL", Action.WARN),
    Rule("price_greater_than_zero", "price > 0", Action.FAIL),
)


def raw_trades(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode tickers into one row per trade with a ``trade_index``. Trade fields stay strings."""
    payload_type = f"struct<best_ask string, best_bid string, trades array<{string_struct_type(TRADE_FIELDS)}>>"
    tickers = events(bronze, [TICKER], payload_type, keep).withColumns(
        {
            quote: read_double(col("payload")[quote])
            for quote in ("best_ask", "best_bid")
        }
    )
    ticker_columns = [*keep, "event_type", "ingested_at", "best_ask", "best_bid"]
    trades = tickers.select(
        *ticker_columns, posexplode("payload.trades").alias("trade_index", "trade")
    )
    fields = (col("trade")[name].alias(name) for name in sorted(TRADE_FIELDS))
    return trades.select(*ticker_columns, "trade_index", *fields)


def cast_trades(trades: DataFrame, types: TradeTypes = NARROW_TRADE_TYPES) -> DataFrame:
    """Cast the price and size of raw trades, and parse ``time`` into ``trade_timestamp``."""
    return trades.withColumns(
        {
            "price": parse_decimal(col("price"), types.price),
            "size": parse_decimal(col("size"), types.size),
            "trade_timestamp": read_timestamp(col("time")),
        }
    )


def typed_trades(
    bronze: DataFrame, keep: Sequence[str] = (), types: TradeTypes = NARROW_TRADE_TYPES
) -> DataFrame:
    """Return one typed row per delivered trade, with its message's best bid and ask.

    ``product_id`` comes from the trade, not the envelope.
    """
    return cast_trades(raw_trades(bronze, keep), types).drop("trade_index")


def typed_candles(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one typed row per delivered one-minute candle, with the envelope's ``product_id``."""

    def parse_field(name: str) -> Column:
        parser = read_epoch_seconds if name == "start" else read_double
        return parser(col("payload")[name]).alias(name)

    candles = events(bronze, [CANDLE], string_struct_type(CANDLE_FIELDS), keep)
    return candles.select(
        *keep,
        "event_type",
        "product_id",
        "ingested_at",
        *map(parse_field, sorted(CANDLE_FIELDS)),
    )


def typed_products(
    bronze: DataFrame,
    keep: Sequence[str] = (),
    types: Mapping[str, str] = PRODUCT_TYPES,
) -> DataFrame:
    """Return one row per product snapshot, with the payload fields listed in ``types``.

    ``product_id`` comes from the payload, not the envelope.
    """
    products = events(bronze, [PRODUCT], string_struct_type(types), keep)
    fields = (
        parse_as_type(col("payload")[name], data_type).alias(name)
        for name, data_type in types.items()
    )
    return products.select(*keep, "event_type", "ingested_at", *fields)


@dataclass(frozen=True)
class SilverTable:
    """A silver table's transformation from bronze, quality rules and daily partitioning."""

    subject: str
    kind: str
    typed: Callable[..., DataFrame]
    rules: Sequence[Rule]
    time_column: str
    day_column: str

    @property
    def name(self) -> str:
        """The name of the stored table."""
        return f"silver_{self.subject}"

    @property
    def history_name(self) -> str:
        """The name of the dataset's history table with the same schema."""
        return f"{self.subject.removesuffix('s')}_history"

    @property
    def row_label(self) -> str:
        """The label for this table's row count in logs, such as ``trade_rows``."""
        return f"{self.subject.removesuffix('s')}_rows"

    def accepted(self, bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return typed rows that pass the DROP rules. FAIL rule violations raise on evaluation."""
        return enforce(self.typed(bronze, keep), self.rules)

    def with_day(self, df: DataFrame) -> DataFrame:
        """Add the table's UTC date partition column."""
        return df.withColumn(self.day_column, utc_date(self.time_column))


def trades_table(
    types: TradeTypes = NARROW_TRADE_TYPES, subject: str = "trades"
) -> SilverTable:
    """Build the silver trades table definition with the given price and size types."""
    transform = partial(typed_trades, types=types)
    return SilverTable(
        subject, TICKER, transform, TRADE_RULES, "trade_timestamp", "trade_day"
    )


TRADES = trades_table()
CANDLES = SilverTable(
    "candles", CANDLE, typed_candles, CANDLE_RULES, "start", "candle_day"
)
PRODUCTS = SilverTable(
    "products", PRODUCT, typed_products, PRODUCT_RULES, "ingested_at", "snapshot_day"
)
SILVER_TABLES = (TRADES, CANDLES, PRODUCTS)
