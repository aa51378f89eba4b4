"""Column expressions for trade data."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, when

BUY, SELL = "BUY", "SELL"
USD = "USD"
# Data type for summed trade sizes.
VOLUME_TYPE = "decimal(22,10)"


def traded_value() -> Column:
    """Return price times size, in the quote currency. The result is exact for decimals."""
    return col("price") * col("size")


def total_volume(volume_column: str) -> Column:
    """Sum trade sizes or subtotals without widening the decimal type at each aggregation."""
    return F.sum(volume_column).cast(VOLUME_TYPE)


def amount_for_side(side: str, amount: Column) -> Column:
    """Return ``amount`` for trades that match ``side`` exactly, otherwise null."""
    return when(col("side") == side, amount)


def signed_amount(amount: Column) -> Column:
    """Return ``amount`` for a buy, ``-amount`` for a sell, and null for any other side."""
    return amount_for_side(BUY, amount).when(col("side") == SELL, -amount)


def trade_sort_keys() -> list[Column]:
    """Return the keys that sort a product's trades chronologically.

    Trade IDs are strings, so they are compared by length first to put 9 before 10.
    """
    return [col("trade_timestamp"), length("trade_id"), col("trade_id")]


def usd_pair(currency: Column | str) -> Column:
    """Return the product ID of the USD pair for ``currency``."""
    return concat(currency, lit(f"-{USD}"))


def is_usd_quoted() -> Column:
    """Return whether the row's product is quoted in USD."""
    return col("product_id").endswith(f"-{USD}")
