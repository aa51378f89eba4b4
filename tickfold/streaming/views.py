"""Registry of streaming views over a warehouse's bronze and silver tables."""

from pyspark.sql.streaming import StreamingQuery

from tickfold.jobs.evolution import start_evolving_silver
from tickfold.jobs.landing import BRONZE, start_dead_letters
from tickfold.jobs.quarantine import start_quarantine
from tickfold.plans.feed.silver import CANDLES, TRADES
from tickfold.sinks.warehouse import Warehouse
from tickfold.streaming.candles import start_hourly_bars, start_trade_matching
from tickfold.streaming.monitors import start_market_board, start_route_counts
from tickfold.streaming.trades import (
    start_deduplication,
    start_sessions,
    start_sliding_vwap,
)

# Maps each view name to its start function and source tables.
LIVE_VIEWS = {
    "dead_letters": (start_dead_letters, [BRONZE]),
    "quarantine": (start_quarantine, [BRONZE]),
    "evolving_silver": (start_evolving_silver, [BRONZE]),
    "route_counts": (start_route_counts, [BRONZE]),
    "market_board": (start_market_board, [BRONZE]),
    "distinct_trades": (start_deduplication, [TRADES.name]),
    "sliding_vwap": (start_sliding_vwap, [TRADES.name]),
    "sessions": (start_sessions, [TRADES.name]),
    "hourly_bars": (start_hourly_bars, [CANDLES.name]),
    "trade_matches": (start_trade_matching, [TRADES.name, CANDLES.name]),
}


def start_view(warehouse: Warehouse, name: str) -> StreamingQuery:
    """Start a view from ``LIVE_VIEWS``, resuming from its last checkpoint."""
    start_query, source_tables = LIVE_VIEWS[name]
    return start_query(warehouse, *map(warehouse.read_stream, source_tables))
