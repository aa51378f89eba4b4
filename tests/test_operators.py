"""Tests comparing generic operators with brute-force results on small inputs that force partitioning."""

import random
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, timestamp_micros, when

from tests.compare import assert_rows_equal, collect_tuples
from tickfold.operators import joins
from tickfold.operators.asof import asof_join
from tickfold.operators.components import connected_components
from tickfold.operators.expectations import Action, Rule, enforce, violation_report
from tickfold.operators.running import RunningAggregate, Span, running
from tickfold.operators.slices import SLICE, balanced_slices
from tickfold.operators.smoothing import DecayedSeries, decayed_sums
from tickfold.operators.trailing import over_trailing_rows

RULES = (
    Rule("has id", "id IS NOT NULL", Action.FAIL),
    Rule("positive", "amount > 0", Action.DROP),
    Rule("small", "amount < 10", Action.WARN),
)


def test_skewed_key_with_identical_timestamps_is_split(spark):
    is_hot_key = col("id") < 15_000
    df = spark.range(20_000).select(
        when(is_hot_key, "hot").otherwise(col("id").cast("string")).alias("key"),
        timestamp_micros(when(is_hot_key, 1).otherwise(col("id"))).alias("time"),
        "id",
    )
    slices = balanced_slices(df, *df.columns)
    sliced_df = slices.number(df.filter(slices.is_cut)).orderBy(*df.columns)
    slice_ids = [slice_id for (slice_id,) in collect_tuples(sliced_df.select(SLICE))]
    assert len(slice_ids) == 15_000 and slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < 2_000


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_match_native_window_functions(spark, descending):
    rng = random.Random(1)
    rows = [
        (rng.choice([*"aaab", None]), n, rng.choice([None, -1, 2, n]))
        for n in range(900)
    ]
    df = spark.createDataFrame(rows, "key string, n int, value int")
    aggregates = {
        span.name: RunningAggregate(F.sum, col("value"), span) for span in Span
    }
    result = running(
        df, ["key"], ["n"], balanced_slices(df, "key", "n"), aggregates, descending
    )

    partition_window = Window.partitionBy("key")
    cumulative_window = partition_window.orderBy(desc("n") if descending else "n")
    windows = (
        cumulative_window,
        cumulative_window.rowsBetween(Window.unboundedPreceding, -1),
        partition_window,
    )
    expected_columns = (
        F.sum("value").over(window).alias(name)
        for name, window in zip(aggregates, windows)
    )
    assert_rows_equal(result, collect_tuples(df.select("*", *expected_columns)))


def test_asof_join_matches_brute_force_search(spark):
    rng = random.Random(2)

    def generate_rows(count):
        keys = ["a", "a", "b", "c", None]
        times = [None, *[20] * 20, *range(40)]
        return [(rng.choice(keys), rng.choice(times), i) for i in range(count)]

    def lookup_asof(key, time):
        candidates = (
            v[1:] for v in versions if None not in (key, time, v[1]) and v[0] == key
        )
        return max(
            (version for version in candidates if version[0] <= time),
            default=(None, None),
        )[1]

    rows = generate_rows(800)
    versions = generate_rows(25)
    left_df = spark.createDataFrame(rows, "key string, time int, id int")
    right_df = spark.createDataFrame(versions, "key string, time int, content int")
    joined_df = asof_join(
        left_df, right_df, "key", "time", balanced_slices(left_df, "key", "time", "id")
    )
    assert_rows_equal(
        joined_df.select("id", "match.content"),
        [(n, lookup_asof(k, t)) for k, t, n in rows],
    )


def test_trailing_windows_span_block_boundaries(spark):
    def sum_last_three_rows(window):
        return {"total": F.sum("id").over(window.rowsBetween(-2, 0))}

    df = spark.range(1, 30).withColumn("key", lit("a"))
    result = over_trailing_rows(df, ["key"], "id", 2, sum_last_three_rows, block_rows=4)
    assert_rows_equal(
        result, [(n, "a", sum(range(max(1, n - 2), n + 1))) for n in range(1, 30)]
    )


def test_decayed_sums_propagate_spike_across_many_blocks(spark):
    values = [1e250, *[1.0, 0.0, 3.0] * 400]
    df = spark.createDataFrame(
        [("a", *pair) for pair in enumerate(values, 1)], ["key", "n", "x"]
    )
    series = {
        "quick": DecayedSeries(col("x"), 0.1),
        "slow": DecayedSeries(col("x"), 0.5),
    }
    expected, fast_sum, slow_sum = [], 0.0, 0.0
    for n, x in enumerate(values, 1):
        fast_sum = 0.1 * fast_sum + x
        slow_sum = 0.5 * slow_sum + x
        expected.append(("a", n, x, fast_sum, slow_sum))
    assert_rows_equal(decayed_sums(df, ["key"], "n", series), expected)


def test_connected_components_handles_chain_star_and_small_components(spark, setting):
    # Small Arrow batches limit local contraction, so the shuffle steps are exercised.
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    chain = random.Random(3).sample(range(100, 140), 40)
    star_edges = [(250, leaf) for leaf in range(200, 300)]
    edges = [*zip(chain, chain[1:]), *star_edges, (7, 7), (8, 9), (9, 8)]
    expected = [(n, 100) for n in chain] + [(n, 200) for n in range(200, 300)]
    components = connected_components(spark.createDataFrame(edges, ["one", "other"]))
    assert_rows_equal(components, [*expected, (7, 7), (8, 8), (9, 8)])


@pytest.mark.parametrize("broadcast_rows", [100, 5])
def test_cross_join_returns_all_pairs_above_and_below_broadcast_threshold(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    joined_df = joins.cross_join_options(
        spark.range(3), spark.range(30).toDF("option"), "option", 30
    )
    assert_rows_equal(
        joined_df, [(row_id, option) for row_id in range(3) for option in range(30)]
    )


def test_warn_and_drop_rules_treat_null_as_violation(spark):
    df = spark.createDataFrame(
        [(1, 5), (2, 50), (3, 0), (4, None)], "id int, amount int"
    )
    assert_rows_equal(enforce(df, RULES), [(1, 5), (2, 50)])
    assert_rows_equal(
        violation_report(df, RULES),
        [("has id", "fail", 4, 0), ("positive", "drop", 4, 2), ("small", "warn", 4, 2)],
    )


def test_fail_rule_raises_even_if_row_is_dropped_and_filtered_downstream(spark):
    df = spark.createDataFrame([(1, 5), (None, 0)], "id int, amount int")
    with pytest.raises(SparkRuntimeException, match="has id"):
        enforce(df, RULES).filter("id = 1").count()
