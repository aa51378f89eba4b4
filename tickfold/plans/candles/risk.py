"""Risk metrics: realized volatility, maximum drawdown, market beta and cross-rate deviation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    count,
    covar_pop,
    get,
    least,
    lit,
    size,
    split,
    sqrt,
    struct,
    var_pop,
    when,
)

from tickfold.functions.trades import USD, is_usd_quoted, usd_pair
from tickfold.functions.values import safe_divide
from tickfold.operators.joins import lookup_join
from tickfold.operators.running import RunningAggregate, Span
from tickfold.plans.candles.series import (
    NEGLIGIBLE_SPREAD,
    with_running_measures,
    get_valid_closes,
    minute_returns,
)
from tickfold.sources.dataset import read_table


def daily_volatility(candle_history: DataFrame) -> DataFrame:
    """Compute the root sum of squared minute returns per product and day (not annualised)."""
    log_return = col("log_return")
    downside_return = least(log_return, lit(0.0))
    return (
        minute_returns(candle_history)
        .groupBy("product_id", "trade_day")
        .agg(
            count("*").alias("return_count"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
            sqrt(F.sum(downside_return * downside_return)).alias("downside_volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def compute_max_drawdowns(candle_history: DataFrame) -> DataFrame:
    """Compute each product's maximum drawdown and its recovery timestamp.

    A drawdown episode runs from one close at the running peak to the next. Grouping by episode
    finds both the trough and the recovery without a second pass over the candles.
    """
    close, start = col("close"), col("start")
    running_peaks = with_running_measures(
        get_valid_closes(candle_history),
        {
            "first_touch": RunningAggregate(
                F.min, struct((-close).alias("depth"), start)
            ),
            "episode": RunningAggregate(F.max, struct(close, start), Span.BEFORE),
        },
    )
    peak = -col("first_touch.depth")
    trough_candidate = struct(
        (close / peak).alias("level"),
        start.alias("trough_at"),
        close.alias("trough_price"),
        col("first_touch.start").alias("peak_at"),
        peak.alias("peak_price"),
    )
    episodes = running_peaks.groupBy(col("episode.start"), "product_id").agg(
        F.min(trough_candidate).alias("trough"),
        F.min(when(close == peak, start)).alias("recovered_at"),
    )
    max_drawdowns = episodes.groupBy("product_id").agg(
        F.min(struct("trough.*", "recovered_at")).alias("deepest")
    )
    return max_drawdowns.select("product_id", "deepest.*").select(
        "product_id",
        "peak_at",
        "trough_at",
        when(col("level") < 1, col("recovered_at")).alias("recovered_at"),
        "peak_price",
        "trough_price",
        (1 - col("level")).alias("drawdown"),
    )


def betas(candle_history: DataFrame, min_observations: int = 5) -> DataFrame:
    """Regress each product's minute returns on the mean return of all the other products.

    The leave-one-out mean subtracts the product's own return from the minute's total, which
    avoids a pairwise self-join.
    """
    returns = minute_returns(candle_history)
    product_return = col("log_return")
    minute_totals = returns.groupBy("start").agg(
        F.sum(product_return).alias("total"), count("*").alias("n")
    )
    market_return = (col("total") - product_return) / (col("n") - 1)
    moments = (
        lookup_join(returns, minute_totals.filter(col("n") > 1), ["start"])
        .groupBy("product_id")
        .agg(
            count("*").alias("observations"),
            avg(market_return).alias("market_mean"),
            avg(product_return).alias("own_mean"),
            var_pop(market_return).alias("market_variance"),
            var_pop(product_return).alias("own_variance"),
            covar_pop(market_return, product_return).alias("covariance"),
        )
        .filter(col("observations") >= min_observations)
        .filter(sqrt("market_variance") > NEGLIGIBLE_SPREAD)
    )
    beta = safe_divide("covariance", "market_variance")
    r_squared = safe_divide(beta * col("covariance"), "own_variance")
    return moments.select(
        "product_id",
        "observations",
        (col("own_mean") - beta * col("market_mean")).alias("alpha"),
        beta.alias("beta"),
        when(sqrt("own_variance") > NEGLIGIBLE_SPREAD, r_squared).alias("r_squared"),
    )


def implied_cross_rates(
    candle_history: DataFrame, tolerance: float = 0.003
) -> DataFrame:
    """Compare the close of each pair B-Q with B-USD / Q-USD, in minutes when all three traded."""
    currencies = split("product_id", "-")
    is_cross_pair = (size(currencies) == 2) & ~array_contains(currencies, USD)
    cross_pairs = get_valid_closes(candle_history.filter(is_cross_pair)).select(
        "product_id",
        "start",
        col("close").alias("direct_price"),
        usd_pair(get(currencies, 0)).alias("base_pair"),
        usd_pair(get(currencies, 1)).alias("quote_pair"),
    )
    usd_legs = get_valid_closes(candle_history.filter(is_usd_quoted()))
    within_tolerance = F.round("price_ratio", 9).between(
        round(1 - tolerance, 9), round(1 + tolerance, 9)
    )
    return (
        cross_pairs.join(
            usd_legs.toDF("base_pair", "start", "base_usd"), ["start", "base_pair"]
        )
        .join(
            usd_legs.toDF("quote_pair", "start", "quote_usd"), ["start", "quote_pair"]
        )
        .withColumn("implied_price", safe_divide("base_usd", "quote_usd"))
        .withColumn("price_ratio", safe_divide("direct_price", "implied_price"))
        .select("product_id", "start", "direct_price", "implied_price", "price_ratio")
        .withColumn("is_dislocated", ~within_tolerance)
    )


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's daily realized volatility from one-minute returns."""
    return daily_volatility(read_table(spark, data_dir, "candle_history"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's maximum peak-to-trough drawdown."""
    return compute_max_drawdowns(read_table(spark, data_dir, "candle_history"))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's beta relative to the rest of the market."""
    return betas(read_table(spark, data_dir, "candle_history"))


def cross_rate_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cross pair's price with the rate implied by its two USD pairs."""
    return implied_cross_rates(read_table(spark, data_dir, "candle_history"))
