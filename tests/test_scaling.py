"""Tests for the physical plan properties needed to scale to large, skewed data."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, spark_partition_id, when

from tests.compare import assert_rows_equal, collect_tuples
from tickfold.catalog import get_queries
from tickfold.operators import asof
from tickfold.operators.joins import lookup_join
from tickfold.operators.running import running
from tickfold.operators.slices import SLICE
from tickfold.plans.feed.silver import TRADES
from tickfold.plans.gold.conversion import converted_daily_values
from tickfold.plans.gold.trading import vwap
from tickfold.plans.trades import execution
from tickfold.plans.trades.enrichment import with_asof_snapshot
from tickfold.plans.trades.execution import cumulative_vwap, markouts
from tickfold.plans.trades.unique import get_timestamped_trades
from tickfold.sources.dataset import read_table
from tickfold.sources.records import read_bronze


@pytest.fixture
def final_plan(capsys, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")

    def run_and_explain(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return run_and_explain


def test_silver_has_no_shuffle_and_parses_json_once(spark, sample_dir, final_plan):
    plan = final_plan(TRADES.accepted(read_bronze(spark, sample_dir)))
    assert "Exchange" not in plan and "ReadSchema: struct<record_value:binary>" in plan
    assert sum("from_json" in line for line in plan.splitlines()) == 1


def test_report_prunes_columns_and_shuffles_once(spark, sample_dir, final_plan):
    plan = final_plan(vwap(read_table(spark, sample_dir, "trade_history")))
    columns = re.findall(r"(\w+):", plan.partition("ReadSchema: ")[2])
    assert columns == ["product_id", "trade_timestamp", "price", "size"]
    assert "PushedFilters: [IsNotNull(trade_timestamp)]" in plan
    assert plan.count("Exchange") == 1


def test_currency_conversion_pushes_down_filter_without_cross_join(
    spark, sample_dir, final_plan
):
    table_names = ("trade_history", "product_history", "report_currencies")
    tables = (read_table(spark, sample_dir, name) for name in table_names)
    plan = final_plan(converted_daily_values(*tables))
    assert "StringEndsWith(product_id,-USD)" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize(
    "name", ["largest_trades_daily", "price_outliers", "rsi_atr", "market_beta"]
)
def test_plan_branches_reuse_scan_and_deduplication(
    spark, sample_dir, final_plan, name
):
    assert final_plan(get_queries()[name](spark, sample_dir)).count("FileScan") == 1


def test_non_broadcast_lookup_join_splits_skewed_partition(spark, setting, final_plan):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(0, 50_000, 1, 8).withColumn(
        "key", greatest("id", lit(40_000))
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert "skew=true" in final_plan(joined_df)
    assert "skew=true" in final_plan(joined_df.groupBy("key").sum("id", "count"))


def create_skewed_trades(spark, timestamp_expr: str, num_partitions: int):
    """Create 20,000 trades, 18,000 of which belong to a single product."""
    return spark.range(0, 20_000, 1, num_partitions).selectExpr(
        "string(id) AS trade_id",
        "if(id < 18000, 'HOT-USD', string(id)) AS product_id",
        f"{timestamp_expr} AS trade_timestamp",
        f"{timestamp_expr} AS ingested_at",
        "1.00BD AS price",
        "1.0BD AS size",
        "'BUY' AS side",
    )


@pytest.mark.parametrize("partitions", [2, 7, 16, 64])
def test_hot_product_minute_is_distributed_across_tasks(
    spark, sample_dir, setting, partitions
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    trades = create_skewed_trades(spark, "timestamp_millis(id)", partitions)
    products = read_table(spark, sample_dir, "product_history")
    for result in (cumulative_vwap(trades), with_asof_snapshot(trades, products)):
        partition_ids = result.withColumn("task", spark_partition_id()).toArrow()[
            "task"
        ]
        assert len(partition_ids) == 20_000
        assert max(partition_ids.value_counts().field("counts").to_pylist()) < 7_000


@pytest.mark.parametrize(
    "module, plan", [(execution, cumulative_vwap), (asof, markouts)]
)
def test_window_partitions_stay_small_with_skewed_timestamps(
    spark, monkeypatch, module, plan
):
    window_sizes = []

    def running_spy(df, keys, order, slices, measures):
        windows = (
            slices.number(df).groupBy(*keys, when(slices.is_cut, col(SLICE))).count()
        )
        window_sizes.append(windows.agg(F.max("count")).first()[0])
        return running(df, keys, order, slices, measures)

    monkeypatch.setattr(module, "running", running_spy)
    plan(create_skewed_trades(spark, "timestamp_millis(greatest(id, 18000))", 4))
    assert max(window_sizes) < 3_000


def test_running_sums_require_no_join(spark, final_plan):
    plan = final_plan(
        cumulative_vwap(create_skewed_trades(spark, "timestamp_millis(id DIV 3)", 4))
    )
    assert "Join" not in plan


@pytest.mark.parametrize(
    "time", ["id DIV 3", "greatest(id, 9000)", "id % 4 * 43200000"]
)
def test_running_sums_match_plain_window_with_skew_nulls_and_duplicates(spark, time):
    def inject_nulls(step: int, name: str):
        return when(col("trade_id").cast("int") % step != 1, col(name))

    steps = {
        "trade_id": 997,
        "product_id": 101,
        "trade_timestamp": 103,
        "price": 7,
        "size": 11,
    }
    trades = create_skewed_trades(spark, f"timestamp_millis({time})", 4)
    trades = trades.withColumns(
        {name: inject_nulls(step, name) for name, step in steps.items()}
    )
    deliveries = trades.union(trades.filter("trade_id LIKE '%5'"))

    window = Window.partitionBy("product_id", "trade_day").orderBy("trade_timestamp")
    volume, value = (
        F.sum(expr(amount)).over(window) for amount in ("size", "price * size")
    )
    vwap_col = value.cast("double") / volume.cast("double")
    valid = get_timestamped_trades(deliveries).filter("product_id IS NOT NULL")
    expected = valid.select(
        "product_id", "trade_id", "trade_timestamp", "price", volume, vwap_col
    )
    assert_rows_equal(cumulative_vwap(deliveries), collect_tuples(expected))
