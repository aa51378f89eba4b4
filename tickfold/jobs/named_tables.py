"""Expose stored tables as temp views for SQL and ``spark.table``. No metastore is needed."""

from pyspark.sql import DataFrame, SparkSession

from tickfold.plans.feed.silver import SILVER_TABLES
from tickfold.plans.gold.market import market_summary
from tickfold.plans.gold.ohlc import hourly_ohlc
from tickfold.plans.gold.time_dimensions import trade_times
from tickfold.plans.gold.trading import daily_summary
from tickfold.sinks.warehouse import Warehouse
from tickfold.sources.dataset import read_table

# Maps each stored table to its SQL view name.
SQL_NAMES = {
    "silver_trades": "trades_silver",
    "silver_candles": "candles_silver",
    "silver_products": "products_silver",
    "gold_trade_summary": "gold_trade_summary",
    "gold_ohlc_hourly": "gold_fact_market_ohlc_hourly",
    "gold_market_summary": "gold_market_summary",
    "gold_dim_time": "gold_dim_time",
}

DAILY_MARKET_REPORT = """
WITH
trading AS (SELECT *, trade_day AS report_day FROM gold_trade_summary),
bars AS (
    SELECT
        product_id,
        date_from_unix_date(int(floor(unix_seconds(time_hour) / 86400))) AS report_day,
        count(*) AS bar_count,
        min_by(open_price, time_hour) AS open_price,
        max(high_price) AS high_price,
        min(low_price) AS low_price,
        max_by(close_price, time_hour) AS close_price,
        sum(hourly_volume) AS candle_volume
    FROM gold_fact_market_ohlc_hourly
    GROUP BY ALL
)
SELECT
    product_id, report_day, base_name, quote_currency_id, status,
    total_volume, buy_percentage, sell_percentage, coalesce(bar_count, 0) AS bar_count,
    open_price, high_price, low_price, close_price, candle_volume
FROM trading
FULL JOIN bars USING (product_id, report_day)
LEFT JOIN gold_market_summary USING (product_id)
WHERE product_id IS NOT NULL AND report_day IS NOT NULL
"""


def register_views(warehouse: Warehouse) -> None:
    """Register a temp view over the current snapshot of each silver and gold table.

    The medallion pipeline calls this after every run. Other sessions call it to pick up new data.
    """
    for table_name, view_name in SQL_NAMES.items():
        if warehouse.has(table_name):
            warehouse.read(table_name).createOrReplaceTempView(view_name)


def daily_report_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold tables and query each product's daily trading, prices and status in SQL."""
    warehouse = Warehouse.of(spark)
    for table in SILVER_TABLES:
        history = read_table(spark, data_dir, table.history_name)
        history.createOrReplaceTempView(SQL_NAMES[table.name])
    trades, candles, products = (
        spark.table(SQL_NAMES[table.name]) for table in SILVER_TABLES
    )
    warehouse.refresh("gold_trade_summary", daily_summary(trades))
    warehouse.refresh("gold_ohlc_hourly", hourly_ohlc(candles))
    warehouse.refresh("gold_market_summary", market_summary(products, trades))
    warehouse.refresh("gold_dim_time", trade_times(trades))
    register_views(warehouse)
    return spark.sql(DAILY_MARKET_REPORT)
