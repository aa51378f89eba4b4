"""Load capture files into silver, rejecting the whole file if any row violates a FAIL rule."""

from collections.abc import Mapping
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if, when
from pyspark.sql.streaming import StreamingQuery

from tickfold.jobs.concurrency import run_concurrently
from tickfold.jobs.landing import run_capture_stream
from tickfold.operators.expectations import (
    Action,
    enforce,
    is_rejected,
    filter_rules_by_action,
)
from tickfold.plans.feed.silver import SILVER_TABLES, SilverTable
from tickfold.scratch import materialized
from tickfold.sinks.warehouse import Warehouse
from tickfold.sources.capture import split_lines
from tickfold.sources.dataset import stream_table

LEDGER_TABLE = "capture_ledger"
LOADED, REJECTED = "loaded", "rejected"


def gated_table_name(table: SilverTable) -> str:
    """Return the name of the silver table that stores rows from accepted files."""
    return f"{table.name}_from_files"


def validate_files(
    files: DataFrame, typed_dfs: Mapping[SilverTable, DataFrame]
) -> DataFrame:
    """Return each file's ``status``, violation count per FAIL rule and silver row counts."""
    counts, fail_rule_names = files.select("file_path"), []
    for table, df in typed_dfs.items():
        fail_rules = filter_rules_by_action(table.rules, Action.FAIL)
        fail_rule_names += [rule.name for rule in fail_rules]
        file_counts = df.groupBy("file_path").agg(
            count_if(~is_rejected(table.rules)).alias(table.row_label),
            *(count_if(rule.violated()).alias(rule.name) for rule in fail_rules),
        )
        counts = counts.join(file_counts, "file_path", "left")

    violated_rules = concat_ws(
        ",", *(when(col(name) > 0, name) for name in fail_rule_names)
    )
    is_valid = col("broken_rules") == ""
    labels = (table.row_label for table in typed_dfs)
    return (
        counts.fillna(0)
        .withColumn("broken_rules", violated_rules)
        .withColumn("status", when(is_valid, LOADED).otherwise(REJECTED))
        .withColumns(
            {label: when(is_valid, col(label)).otherwise(0) for label in labels}
        )
    )


def load_files(warehouse: Warehouse, batch_id: int, files: DataFrame) -> None:
    """Load a batch's valid files, skipping those already loaded, and record results in the ledger.

    A rejected file can be redelivered under the same path once it is fixed.
    """
    ledger = warehouse.append_table(LEDGER_TABLE)
    if not ledger.is_new():
        loaded_files = ledger.read_before(batch_id).filter(col("status") == LOADED)
        files = files.join(loaded_files, "file_path", "left_anti")

    with ExitStack() as stack:

        def parse_files(table: SilverTable) -> DataFrame:
            return stack.enter_context(
                materialized(table.typed(split_lines(files), ["file_path"]))
            )

        typed_dfs = dict(
            zip(
                SILVER_TABLES,
                run_concurrently(warehouse.spark, parse_files, SILVER_TABLES),
            )
        )
        validation_results = stack.enter_context(
            materialized(validate_files(files, typed_dfs))
        )
        rejected_files = validation_results.filter(col("status") == REJECTED)

        def load_table(table: SilverTable) -> None:
            valid_df = enforce(
                typed_dfs[table].join(rejected_files, "file_path", "left_anti"),
                table.rules,
            )
            target = warehouse.append_table(gated_table_name(table), table.day_column)
            target.append(batch_id, table.with_day(valid_df))

        run_concurrently(warehouse.spark, load_table, SILVER_TABLES)
        ledger.append(batch_id, validation_results)


def start_file_gate(warehouse: Warehouse, files: DataFrame) -> StreamingQuery:
    """Start validating and loading a stream of whole files (``file_path``, ``file_text``)."""
    return warehouse.for_each_batch(LEDGER_TABLE, files, partial(load_files, warehouse))


def gate_files(warehouse: Warehouse, capture_root: str) -> None:
    """Run each file under ``capture_root`` through the quality gate once."""
    run_capture_stream(
        warehouse, LEDGER_TABLE, capture_root, partial(start_file_gate, warehouse)
    )


def quality_fail_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate and return each capture file's status, violations and row counts."""
    warehouse = Warehouse.of(spark)
    start_file_gate(
        warehouse, stream_table(spark, data_dir, "capture_files")
    ).awaitTermination()
    return warehouse.read(LEDGER_TABLE).select(
        "file_path",
        "status",
        col("unique_trade").alias("null_trade_ids"),
        col("price_greater_than_zero").alias("bad_product_prices"),
        *(table.row_label for table in SILVER_TABLES),
    )
