"""Quality checks for the exchange's candles, and reconciliation against captured trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    stack,
    timestamp_micros,
    when,
    zeroifnull,
)

from tickfold.functions.times import (
    DAY,
    MINUTE,
    bucket_index,
    bucket_start,
    add_microseconds,
    utc_date,
)
from tickfold.functions.values import (
    floor_div,
    is_finite_positive,
    all_not_null,
    safe_divide,
)
from tickfold.operators.asof import MATCH, asof_join
from tickfold.operators.gaps import find_integer_gaps
from tickfold.operators.ranking import has_multiple_values
from tickfold.operators.running import RunningAggregate, running
from tickfold.operators.slices import balanced_slices, fixed_slices
from tickfold.plans.candles.repair import fault_conditions
from tickfold.plans.candles.series import CANDLE_KEY, OHLCV_COLUMNS, get_latest_candles
from tickfold.plans.trades.unique import get_timestamped_trades
from tickfold.sources.dataset import read_table


def candle_faults(raw_candles: DataFrame) -> DataFrame:
    """Count candles that were revised or whose latest version is invalid, per product and day."""
    return (
        get_latest_candles(
            raw_candles,
            versions=count("*"),
            revised=has_multiple_values(*OHLCV_COLUMNS),
        )
        .groupBy("product_id", utc_date("start").alias("candle_day"))
        .agg(
            count("*").alias("candles"),
            F.sum("versions").alias("deliveries"),
            count_if("revised").alias("revised"),
            *(
                count_if(condition).alias(name)
                for name, condition in fault_conditions().items()
            ),
        )
    )


def find_candle_gaps(candles: DataFrame, trades: DataFrame) -> DataFrame:
    """Find runs of minutes without a candle. Trades within a gap indicate that candles were lost.

    To avoid a range join, only distinct trade minutes are matched to the gaps, and then only the
    few trades in those missing minutes are counted.
    """
    daily_slices = fixed_slices(floor_div("minute", DAY // MINUTE))
    candle_minutes = candles.filter(all_not_null(*CANDLE_KEY)).select(
        "product_id", bucket_index("start", MINUTE).alias("minute")
    )
    gaps = find_integer_gaps(
        candle_minutes.distinct(), ["product_id"], "minute", daily_slices
    ).select("product_id", col("first_missing").alias("minute"), "missing_count")
    trade_minutes = trades.filter(all_not_null("trade_timestamp")).select(
        "product_id",
        "trade_id",
        bucket_index("trade_timestamp", MINUTE).alias("minute"),
    )
    gap = col(MATCH)
    missing_minutes = asof_join(
        trade_minutes.drop("trade_id").distinct(),
        gaps,
        "product_id",
        "minute",
        daily_slices,
    ).filter(col("minute") < gap["minute"] + gap["missing_count"])
    gap_trade_counts = (
        trade_minutes.distinct()
        .join(missing_minutes, ["product_id", "minute"])
        .groupBy("product_id", gap["minute"].alias("minute"))
        .agg(count_distinct("trade_id").alias("trades"))
    )
    return gaps.join(gap_trade_counts, ["product_id", "minute"], "left").select(
        "product_id",
        timestamp_micros(col("minute") * MINUTE).alias("gap_start"),
        timestamp_micros((col("minute") + col("missing_count")) * MINUTE).alias(
            "gap_end"
        ),
        col("missing_count").alias("missing_minutes"),
        zeroifnull("trades").alias("trades_inside"),
    )


def reconcile_volumes(
    candles: DataFrame, trades: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Compare captured trade volume with candle volume, per product and minute."""
    trade_totals = (
        get_timestamped_trades(trades)
        .groupBy(bucket_start("trade_timestamp", MINUTE).alias("start"), "product_id")
        .agg(count("*").alias("trades"), F.sum("size").alias("traded"))
    )
    latest_candles = get_latest_candles(
        candles.withColumn("start", bucket_start("start", MINUTE)), up_to="volume"
    ).withColumn("has_candle", lit(True))
    trade_volume = col("traded")
    candle_volume = col("volume")
    status = (
        when(isnull("has_candle"), "no_candle")
        .when(trade_volume.isNull(), "no_trades")
        .when(candle_volume.isNull() | ~is_finite_positive(candle_volume), "unusable")
        .when(trade_volume < (1 - tolerance) * candle_volume, "short")
        .when(trade_volume > (1 + tolerance) * candle_volume, "excess")
        .otherwise("match")
    )
    return trade_totals.join(latest_candles, list(CANDLE_KEY), "full").select(
        "product_id",
        col("start").alias("minute_start"),
        zeroifnull("trades").alias("trade_count"),
        coalesce(
            trade_volume, lit(0).cast(trade_totals.schema["traded"].dataType)
        ).alias("trade_volume"),
        candle_volume.alias("candle_volume"),
        status.alias("status"),
    )


def volume_coverage(candles: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the fraction of each snapshot's reported 24-hour volume covered by stored candles.

    A candle's volume is added at its start and subtracted a day later, so one running sum gives
    every trailing total. The sum uses decimals so that the two entries cancel exactly.
    """
    reported_volumes = (
        products.filter(all_not_null("product_id", "ingested_at", "volume_24h"))
        .groupBy("product_id", col("ingested_at").alias("time"))
        .agg(F.max("volume_24h").alias("reported_volume"))
    )
    volume = col("volume").try_cast("decimal(28,10)")
    stacked_deltas = stack(
        lit(2), "start", volume, add_microseconds("start", DAY), -volume
    )
    volume_deltas = (
        get_latest_candles(candles, up_to="volume")
        .filter(is_finite_positive("volume"))
        .select("product_id", stacked_deltas.alias("time", "change"))
    )
    snapshot_times = products.select("product_id", col("ingested_at").alias("time"))
    event_times = snapshot_times.union(candles.select("product_id", "start"))
    totals = running(
        reported_volumes.unionByName(volume_deltas, allowMissingColumns=True),
        ["product_id"],
        ["time"],
        balanced_slices(event_times, "product_id", "time"),
        {"total": RunningAggregate(F.sum, col("change"))},
    )
    candle_volume = zeroifnull("total").cast("double")
    return totals.filter(all_not_null("reported_volume")).select(
        "product_id",
        col("time").alias("snapshot_at"),
        "reported_volume",
        candle_volume.alias("candle_volume"),
        safe_divide(candle_volume, "reported_volume").alias("coverage"),
    )


def _read_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("candle_history", "trade_history")
    ]


def candle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revised, unfinished, incomplete and invalid candles."""
    return candle_faults(read_table(spark, data_dir, "candle_history"))


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in the candle history and the number of trades in each."""
    return find_candle_gaps(*_read_tables(spark, data_dir))


def candle_trade_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile captured trades against the exchange's candles for each minute."""
    return reconcile_volumes(*_read_tables(spark, data_dir))


def reported_volume_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of the exchange's 24-hour volume covered by stored candles."""
    candles = read_table(spark, data_dir, "candle_history")
    return volume_coverage(candles, read_table(spark, data_dir, "product_history"))
