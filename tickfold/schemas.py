"""Schemas for feed messages and dataset tables.

Every message is a JSON envelope ``{event_type, product_id, ingested_at, payload}``, where
``event_type`` identifies one of three payload types. Numbers and timestamps are encoded as strings.
"""

from collections.abc import Iterable
from dataclasses import dataclass

TICKER, CANDLE, PRODUCT = KINDS = ("ticker", "candle", "product")

# The bronze column with the raw message text. Despite the name, it holds every event type.
MESSAGE_COLUMN = "trades"

# The columns that identify a broker record.
POSITION_COLUMNS = ("record_partition", "record_offset")

# The type of a JSON object whose keys aren't known in advance.
JSON_MAP_TYPE = "map<string, string>"

# Fields of a ticker payload, its nested trades and a candle payload.
TICKER_FIELDS = ("best_bid", "best_ask", "trades")
TRADE_FIELDS = (
    "trade_id",
    "product_id",
    "price",
    "size",
    "time",
    "side",
    "bid",
    "ask",
    "exchange",
)
CANDLE_FIELDS = ("start", "low", "high", "open", "close", "volume")

# Product payload fields kept in the silver layer, with their target types.
PRODUCT_TYPES = {
    "approximate_quote_24h_volume": "decimal(18,2)",
    "base_currency_id": "string",
    "base_increment": "double",
    "base_max_size": "bigint",
    "base_min_size": "double",
    "base_name": "string",
    "new": "boolean",
    "new_at": "timestamp",
    "post_only": "boolean",
    "price": "double",
    "price_increment": "double",
    "price_percentage_change_24h": "decimal(18,8)",
    "product_id": "string",
    "product_type": "string",
    "product_venue": "string",
    "quote_currency_id": "string",
    "quote_display_symbol": "string",
    "quote_increment": "string",
    "quote_max_size": "string",
    "quote_min_size": "string",
    "quote_name": "string",
    "status": "string",
    "volume_24h": "decimal(18,10)",
    "volume_percentage_change_24h": "double",
    "watched": "boolean",
}

# Product payload fields that are expected but dropped.
PRODUCT_UNUSED_FIELDS = (
    "about_description",
    "alias",
    "alias_to",
    "auction_mode",
    "base_cbrn",
    "base_display_symbol",
    "best_ask_price",
    "best_bid_price",
    "cancel_only",
    "display_name",
    "display_name_overwrite",
    "fcm_trading_session_details",
    "high_24h",
    "icon_color",
    "icon_url",
    "is_alpha_testing",
    "is_disabled",
    "limit_only",
    "low_24h",
    "market_cap",
    "mid_market_price",
    "product_cbrn",
    "quote_cbrn",
    "trading_disabled",
    "view_only",
)

PAYLOAD_FIELDS = {
    TICKER: TICKER_FIELDS,
    CANDLE: CANDLE_FIELDS,
    PRODUCT: (*PRODUCT_TYPES, *PRODUCT_UNUSED_FIELDS),
}

# DDL schema of each dataset table. The three history tables use the silver schemas.
TABLE_COLUMNS = {
    "api_responses": (
        "response_id bigint, cycle_id bigint, endpoint string, product_id string, "
        "fetched_at timestamp, status_code int, body string"
    ),
    "topic_records": (
        "record_offset bigint, record_partition bigint, topic string, record_timestamp timestamp, "
        "timestamp_type int, record_key binary, record_value binary"
    ),
    "capture_files": "file_path string, modified_at timestamp, file_text string",
    "trade_history": (
        "trade_id string, product_id string, trade_timestamp timestamp, time string, side string, "
        "price decimal(18,2), size decimal(12,10), best_bid double, best_ask double, bid string, "
        "ask string, exchange string, ingested_at timestamp, event_type string"
    ),
    "candle_history": (
        "product_id string, start timestamp, open double, high double, low double, close double, "
        "volume double, ingested_at timestamp, event_type string"
    ),
    "product_history": (
        "".join(f"{name} {data_type}, " for name, data_type in PRODUCT_TYPES.items())
        + "ingested_at timestamp, event_type string"
    ),
    "report_currencies": "currency_id string, currency_name string",
}


@dataclass(frozen=True)
class TradeTypes:
    """The decimal types of a trade's price and size."""

    price: str
    size: str


# The stored history has prices in whole cents and can't hold a size of 100 or more.
NARROW_TRADE_TYPES = TradeTypes(price="decimal(18,2)", size="decimal(12,10)")
# A precision of 18 each is the maximum at which price * size stays exact.
WIDE_TRADE_TYPES = TradeTypes(price="decimal(18,8)", size="decimal(18,10)")


def string_struct_type(field_names: Iterable[str]) -> str:
    """Build a DDL struct type that reads the given JSON fields as strings."""
    return "struct<" + ", ".join(f"`{name}` string" for name in field_names) + ">"
