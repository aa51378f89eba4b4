"""Backtests of moving-average crossover strategies, with fees, over each product's full history."""

import math
from collections.abc import Sequence
from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    inline,
    lag,
    lit,
    log,
    struct,
    when,
)

from tickfold.functions.times import DAY, bucket_index
from tickfold.models.training import DEFAULT_CUTOFF
from tickfold.operators.running import RunningAggregate, row_number, running
from tickfold.operators.slices import fixed_slices
from tickfold.operators.trailing import over_trailing_rows
from tickfold.plans.candles.series import with_running_measures, get_valid_closes
from tickfold.scratch import materialize
from tickfold.sources.dataset import read_table

STRATEGY_KEY = ("product_id", "fast_span", "slow_span")
# The fast moving average must exceed the slow one by more than floating-point error.
_MIN_CROSSOVER_RATIO = 1.000000001


def strategy_steps(
    candle_history: DataFrame,
    fast_spans: Sequence[int],
    slow_spans: Sequence[int],
    fee_rate: float,
) -> DataFrame:
    """Compute the ``is_order`` flag and log equity ``growth`` for each strategy and candle.

    A strategy is long while its fast simple moving average (SMA) is above its slow SMA.
    """
    spans = sorted({*fast_spans, *slow_spans})

    def build_signals(window: WindowSpec) -> dict[str, Column]:
        def compute_sma(span: int) -> Column:
            average = avg("close").over(window.rowsBetween(1 - span, 0))
            return when(col("number") >= span, average)

        def build_strategy(fast_span: int, slow_span: int) -> Column:
            is_long = coalesce(
                compute_sma(fast_span) > _MIN_CROSSOVER_RATIO * compute_sma(slow_span),
                lit(False),
            )
            was_long = lag(is_long, default=False).over(window)
            fields = {
                "fast_span": fast_span,
                "slow_span": slow_span,
                "holds": is_long,
                "held": was_long,
            }
            return struct(*(lit(value).alias(name) for name, value in fields.items()))

        return {
            "move": log("close") - log(lag("close").over(window)),
            "strategies": array(
                *(build_strategy(*pair) for pair in product(fast_spans, slow_spans))
            ),
        }

    numbered_closes = with_running_measures(
        get_valid_closes(candle_history), {"number": row_number()}
    )
    signals = over_trailing_rows(
        numbered_closes, ["product_id"], "number", max(spans), build_signals
    )
    is_order = col("holds") != col("held")
    gross_log_return = when(col("held"), col("move")).otherwise(0.0)
    net_log_return = gross_log_return + is_order.cast("int") * math.log1p(-fee_rate)
    return signals.select("product_id", "start", "move", inline("strategies")).select(
        *STRATEGY_KEY,
        "start",
        is_order.alias("is_order"),
        net_log_return.alias("growth")
    )


def backtest(
    candle_history: DataFrame,
    fast_spans: Sequence[int] = (5, 10),
    slow_spans: Sequence[int] = (20, 50, 200),
    fee_rate: float = 0.001,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Compute each strategy's order count, train equity, test growth and worst drawdown ratio.

    ``cutoff`` splits the train and test periods. ``is_chosen`` flags the strategy with the
    highest train equity for each product.
    """
    steps = materialize(
        strategy_steps(candle_history, fast_spans, slow_spans, fee_rate)
    )
    day_slices = fixed_slices(bucket_index("start", DAY))
    steps = running(
        steps,
        STRATEGY_KEY,
        ["start"],
        day_slices,
        {"equity": RunningAggregate(F.sum, col("growth"))},
    )
    steps = running(
        steps,
        STRATEGY_KEY,
        ["start"],
        day_slices,
        {"peak": RunningAggregate(F.max, col("equity"))},
    )

    def compound_growth(in_period: Column) -> Column:
        return exp(F.sum(when(in_period, col("growth")).otherwise(0.0)))

    results = steps.groupBy(*STRATEGY_KEY).agg(
        count_if("is_order").alias("orders"),
        compound_growth(col("start") < cutoff).alias("train_equity"),
        compound_growth(col("start") >= cutoff).alias("test_growth"),
        exp(F.min(col("equity") - col("peak"))).alias("worst_ratio"),
    )
    rank_window = Window.partitionBy("product_id").orderBy(
        F.round("train_equity", 9).desc(), "fast_span", "slow_span"
    )
    return results.withColumn("is_chosen", F.row_number().over(rank_window) == 1)


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest six crossover strategies per product using a chronological train/test split."""
    return backtest(read_table(spark, data_dir, "candle_history"))
