"""Trade deduplication. Polls overlap, so the same trade is delivered several times."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tickfold.functions.times import utc_date
from tickfold.functions.values import all_not_null
from tickfold.operators.ranking import max_row_per_key

# Ids repeat across products. trade_id is first: it sorts far faster than low-cardinality product_id.
TRADE_KEY = ("trade_id", "product_id")
# Keep the latest delivery; the remaining columns are tiebreakers.
DELIVERY_ORDER = ("ingested_at", "trade_timestamp", "price", "size", "side")


def deduplicate_trades(
    deliveries: DataFrame, /, also: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Return the latest delivery of each trade, including the extra columns in ``also``."""
    return max_row_per_key(
        deliveries, TRADE_KEY, [*DELIVERY_ORDER, *also], **aggregates
    )


def get_timestamped_trades(
    deliveries: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate trades, drop those with a null timestamp and add the UTC ``trade_day``."""
    trades = deduplicate_trades(deliveries, also).filter(
        all_not_null("trade_timestamp")
    )
    return trades.withColumn("trade_day", utc_date("trade_timestamp"))
