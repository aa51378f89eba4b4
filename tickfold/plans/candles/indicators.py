"""Technical indicators, computed in blocks but equivalent to a sequential pass per product."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tickfold.functions.times import DAY, bucket_index, bucket_offset
from tickfold.functions.values import is_finite_positive
from tickfold.operators.running import previous, row_number
from tickfold.operators.smoothing import DecayedSeries, decayed_sums
from tickfold.operators.trailing import over_trailing_rows
from tickfold.plans.candles.series import (
    with_running_measures,
    get_valid_closes,
    get_latest_candles,
)
from tickfold.sources.dataset import read_table


def trailing_stats(candle_history: DataFrame) -> DataFrame:
    """Compute the trailing 24-hour high, low, volume and price change for each candle.

    The window is split into today up to the candle and yesterday after the same time of day. Both
    parts are running aggregates, one ascending and one descending. This takes two updates per
    candle instead of 1,440 for a sliding frame, and never subtracts from a running sum.
    """
    is_today = col("days_ago") == 0
    day_window = Window.partitionBy("product_id", "day")
    today_window = day_window.orderBy(asc("time_of_day")).rangeBetween(
        Window.unboundedPreceding, 0
    )
    yesterday_window = day_window.orderBy(desc("time_of_day")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def aggregate_stats(condition: Column, window: WindowSpec) -> Column:
        measures = {
            "count": F.sum(when(condition, 1)),
            "high": F.max(when(condition, col("high"))),
            "low": F.min(when(condition, col("low"))),
            "volume": F.sum(when(condition, col("volume"))),
            "open": min_by("open", when(condition, col("start"))),
        }
        return struct(
            *(measure.over(window).alias(name) for name, measure in measures.items())
        )

    today = col("today")
    yesterday = col("yesterday")

    def sum_across_days(name: str) -> Column:
        return coalesce(today[name] + yesterday[name], today[name], yesterday[name])

    first_open = when(yesterday["count"] > 0, yesterday["open"]).otherwise(
        today["open"]
    )
    price_ratio = when(
        is_finite_positive("close", first_open), col("close") / first_open
    )
    return (
        get_latest_candles(candle_history)
        .withColumn("days_ago", explode(lit([0, 1])))
        .withColumn("day", bucket_index("start", DAY) + col("days_ago"))
        .withColumn("time_of_day", bucket_offset("start", DAY))
        .withColumn("today", aggregate_stats(is_today, today_window))
        .withColumn("yesterday", aggregate_stats(~is_today, yesterday_window))
        .filter(is_today)
        .select(
            "product_id",
            "start",
            "close",
            sum_across_days("count").alias("candles_24h"),
            greatest(today["high"], yesterday["high"]).alias("high_24h"),
            least(today["low"], yesterday["low"]).alias("low_24h"),
            sum_across_days("volume").alias("volume_24h"),
            price_ratio.alias("price_ratio_24h"),
        )
    )


def compute_bollinger_bands(
    candle_history: DataFrame, period: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute the ``period``-candle mean close and bands at ``num_stddevs`` standard deviations."""

    def compute_moments(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - period, 0)
        return {
            "mean": avg("close").over(frame),
            "spread": stddev_pop("close").over(frame),
        }

    numbered_closes = with_running_measures(
        get_valid_closes(candle_history), {"number": row_number()}
    )
    # Summing equal closes can introduce rounding error; a constant series must stay constant.
    mean = when(col("spread") == 0, col("close")).otherwise(col("mean"))
    moving_average = when(col("number") >= period, mean)
    band_offset = num_stddevs * col("spread")
    return over_trailing_rows(
        numbered_closes, ["product_id"], "number", period - 1, compute_moments
    ).select(
        "product_id",
        "start",
        "close",
        moving_average.alias("moving_average"),
        (moving_average + band_offset).alias("upper_band"),
        (moving_average - band_offset).alias("lower_band"),
    )


def macd(
    candle_history: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line and the signal line.

    By partial fractions, an EMA of an EMA is a weighted sum of the two individual EMAs. The signal
    line is therefore computed in the same pass, provided its span differs from the other two.
    """
    if signal in (fast, slow):
        raise ValueError("the signal span must differ from the fast and the slow span")

    def build_ema_series(span: int) -> DecayedSeries:
        alpha = 2 / (span + 1)
        weight = when(col("number") == 1, 1.0).otherwise(alpha)
        return DecayedSeries(col("close") * weight, 1 - alpha)

    def ema(span: int) -> Column:
        return col(f"ema_{span}")

    def smooth_ema(span: int) -> Column:
        return ((span - 1) * ema(span) - (signal - 1) * ema(signal)) / (span - signal)

    numbered_closes = with_running_measures(
        get_valid_closes(candle_history), {"number": row_number()}
    )
    ema_series = {
        f"ema_{span}": build_ema_series(span) for span in (fast, slow, signal)
    }
    return decayed_sums(numbered_closes, ["product_id"], "number", ema_series).select(
        "product_id",
        "start",
        ema(fast),
        ema(slow),
        (ema(fast) - ema(slow)).alias("macd"),
        (smooth_ema(fast) - smooth_ema(slow)).alias("signal_line"),
    )


def compute_rsi_and_atr(candle_history: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's RSI and ATR. Both are null until ``period`` price changes are available."""
    candles = get_latest_candles(candle_history).filter(
        is_finite_positive("high", "low", "close") & (col("high") >= col("low"))
    )
    numbered_candles = with_running_measures(
        candles, {"number": row_number(), "before": previous("start", "close")}
    )
    num_changes = col("number") - 1
    decay = (period - 1) / period

    def build_wilder_series(value: Column) -> DecayedSeries:
        # The series is seeded with a simple mean, so scale up early values to offset their decay.
        warmup_weight = F.pow(lit(decay), least(num_changes - period, lit(0)))
        return DecayedSeries(
            when(num_changes > 0, value * warmup_weight / period).otherwise(0.0), decay
        )

    prev_close = col("before.close")
    series = {
        "gain": build_wilder_series(greatest(col("close") - prev_close, lit(0.0))),
        "loss": build_wilder_series(greatest(prev_close - col("close"), lit(0.0))),
        "true_range": build_wilder_series(
            greatest("high", prev_close) - least("low", prev_close)
        ),
    }
    rsi = 100 * coalesce(try_divide("gain", col("gain") + col("loss")), lit(0.5))
    return decayed_sums(numbered_candles, ["product_id"], "number", series).select(
        "product_id",
        "start",
        when(num_changes >= period, rsi).alias("rsi"),
        when(num_changes >= period, col("true_range")).alias("atr"),
    )


def rolling_24h_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trailing 24-hour high, low, volume and price change for each candle."""
    return trailing_stats(read_table(spark, data_dir, "candle_history"))


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 20-candle moving average and its Bollinger Bands."""
    return compute_bollinger_bands(read_table(spark, data_dir, "candle_history"))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exponential moving averages with the MACD and signal lines."""
    return macd(read_table(spark, data_dir, "candle_history"))


def rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 14-candle relative strength index and average true range."""
    return compute_rsi_and_atr(read_table(spark, data_dir, "candle_history"))
