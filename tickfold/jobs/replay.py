"""Replay dead letters with a missing or malformed ``event_type`` into silver, exactly once."""

import string
from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    col,
    concat,
    count_if,
    get,
    isnull,
    lit,
    map_from_arrays,
    map_keys,
    regexp_replace,
    translate,
    trim,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickfold.functions.json import parse_shape, get_string_field
from tickfold.jobs.concurrency import run_concurrently
from tickfold.jobs.landing import DEAD_LETTERS, start_dead_letters
from tickfold.jobs.medallion import CONTROL_TOTAL_EXPRESSIONS
from tickfold.operators.expectations import (
    Action,
    violates_any,
    enforce,
    is_rejected,
    filter_rules_by_action,
)
from tickfold.plans.feed.silver import SILVER_TABLES, SilverTable
from tickfold.schemas import (
    CANDLE,
    KINDS,
    JSON_MAP_TYPE,
    MESSAGE_COLUMN,
    POSITION_COLUMNS,
    PRODUCT,
    TICKER,
)
from tickfold.scratch import materialized
from tickfold.sinks.tables import BATCH
from tickfold.sinks.warehouse import Warehouse
from tickfold.sources.records import stream_bronze

OUTCOMES = "dead_letter_outcomes"
REPLAYED = "replayed"
REJECTED = "rejected"
UNREPAIRED = "unrepaired"
# Payload keys that identify the message kind, in order of precedence.
_KIND_BY_PAYLOAD_KEY = {"trades": TICKER, "start": CANDLE, "base_currency_id": PRODUCT}


def replayed_table_name(table: SilverTable) -> str:
    """Return the name of the silver table that stores rows from replayed messages."""
    return f"{table.name}_replayed"


def infer_message_kind() -> Column:
    """Infer a dead letter's kind from its normalized tag, or from its payload if it has no tag."""
    message = col("message")
    reason = col("reason")
    tag = trim(get_string_field(message, "event_type"))
    tag = translate(tag, string.ascii_uppercase, string.ascii_lowercase)
    payload_keys = map_keys(parse_shape(message, f"payload {JSON_MAP_TYPE}")["payload"])
    kind_by_key = map_from_arrays(
        lit(list(_KIND_BY_PAYLOAD_KEY)), lit(list(_KIND_BY_PAYLOAD_KEY.values()))
    )
    payload_kind = kind_by_key[
        get(array_intersect(map_keys(kind_by_key), payload_keys), 0)
    ]
    is_unknown_kind = reason == "unknown_kind"
    is_tag_missing = (reason == "untagged") | (is_unknown_kind & (tag == ""))
    return when(is_tag_missing, payload_kind).when(
        is_unknown_kind & tag.isin(*KINDS), tag
    )


def replay_batch(warehouse: Warehouse, batch_id: int, letters: DataFrame) -> None:
    """Load repaired dead letters that violate no FAIL rule, and record every message's outcome."""
    # The parser uses the last value of a duplicate JSON key, so appending the tag overrides it.
    unclosed_json = regexp_replace("message", r"\}\s*\z", "")
    repaired_message = concat(
        unclosed_json, lit(',"event_type":"'), "event_type", lit('"}')
    )
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(df))

        letters = materialize(letters.withColumn("event_type", infer_message_kind()))

        def load_table(table: SilverTable) -> DataFrame:
            repaired_df = letters.filter(col("event_type") == table.kind).withColumn(
                MESSAGE_COLUMN, repaired_message
            )
            typed_df = materialize(table.typed(repaired_df, POSITION_COLUMNS))
            rule_results_df = _count_rule_results(table, typed_df)
            non_fatal_df = typed_df.join(
                rule_results_df.filter("is_fatal"), list(POSITION_COLUMNS), "left_anti"
            )
            target = warehouse.append_table(
                replayed_table_name(table), table.day_column
            )
            target.append(batch_id, table.with_day(enforce(non_fatal_df, table.rules)))
            return rule_results_df

        rule_results_df = reduce(
            DataFrame.union,
            run_concurrently(warehouse.spark, load_table, SILVER_TABLES),
        )
        warehouse.append_table(OUTCOMES).append(
            batch_id, _build_replay_outcomes(letters, rule_results_df)
        )


def _count_rule_results(table: SilverTable, typed_df: DataFrame) -> DataFrame:
    is_accepted = ~is_rejected(table.rules)
    return typed_df.groupBy(*POSITION_COLUMNS).agg(
        bool_or(violates_any(filter_rules_by_action(table.rules, Action.FAIL))).alias(
            "is_fatal"
        ),
        count_if(is_accepted).alias("rows"),
        F.sum(when(is_accepted, col(CONTROL_TOTAL_EXPRESSIONS[table.name])))
        .cast("double")
        .alias("total"),
    )


def _build_replay_outcomes(letters: DataFrame, rule_results_df: DataFrame) -> DataFrame:
    status = when(isnull("event_type"), UNREPAIRED).when(col("is_fatal"), REJECTED)
    return letters.join(rule_results_df, list(POSITION_COLUMNS), "left").select(
        *POSITION_COLUMNS,
        "reason",
        "event_type",
        status.otherwise(REPLAYED).alias("status"),
        when(~col("is_fatal"), col("rows")).otherwise(0).alias("silver_rows"),
        when(~col("is_fatal"), col("total")).alias("control_total"),
    )


def start_replay(warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that replays the stored dead letters not processed by an earlier replay."""
    letters = warehouse.read_stream(DEAD_LETTERS)
    return warehouse.for_each_batch(OUTCOMES, letters, partial(replay_batch, warehouse))


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and replay the topic's dead letters, and return the outcome for each one."""
    warehouse = Warehouse.of(spark)
    start_dead_letters(warehouse, stream_bronze(spark, data_dir)).awaitTermination()
    start_replay(warehouse).awaitTermination()
    return warehouse.read(OUTCOMES).drop(BATCH)
