"""Data quality rules that warn about, drop or fail on invalid rows, for batch and streaming."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    format_string,
    inline,
    lit,
    raise_error,
    spark_partition_id,
    struct,
    when,
)

CHECKED_ROWS = "checked_rows"


class Action(StrEnum):
    """How to handle a violation: count it, drop the row, or fail the write."""

    WARN = "warn"
    DROP = "drop"
    FAIL = "fail"


@dataclass(frozen=True)
class Rule:
    """A named SQL condition that every row is expected to meet."""

    name: str
    condition: str
    action: Action

    def violated(self) -> Column:
        """Return whether a row violates the rule. A null condition counts as a violation."""
        return ~coalesce(expr(self.condition), lit(False))


def filter_rules_by_action(rules: Sequence[Rule], *actions: Action) -> list[Rule]:
    """Return the rules whose action is in ``actions``, preserving rule order."""
    return [rule for rule in rules if rule.action in actions]


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return whether a row violates at least one of ``rules``."""
    has_violation = lit(False)
    for rule in rules:
        has_violation |= rule.violated()
    return has_violation


def is_rejected(rules: Sequence[Rule]) -> Column:
    """Return whether a row violates a ``DROP`` or ``FAIL`` rule."""
    return violates_any(filter_rules_by_action(rules, Action.DROP, Action.FAIL))


def violated_rule_names(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of the rules that a row violates."""
    return concat_ws(",", *(when(rule.violated(), rule.name) for rule in rules))


def violation_counts(rules: Sequence[Rule]) -> list[Column]:
    """Build aggregates for ``agg`` or ``observe``: the row count, then violations per rule."""
    rule_counts = (count_if(rule.violated()).alias(rule.name) for rule in rules)
    return [count("*").alias(CHECKED_ROWS), *rule_counts]


def violation_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count checked and failed rows per rule in a single pass, without enforcing the rules."""
    entries = (
        struct(
            lit(rule.name).alias("rule_name"),
            lit(rule.action.value).alias("action"),
            col(CHECKED_ROWS),
            col(f"`{rule.name}`").alias("failed_rows"),
        )
        for rule in rules
    )
    return df.agg(*violation_counts(rules)).select(inline(array(*entries)))


def enforce(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Filter out rows that violate a ``DROP`` rule, and raise on any ``FAIL`` violation.

    ``FAIL`` takes precedence. Including the partition ID makes the filter non-deterministic, which
    stops the optimizer from pushing a later filter below it and hiding an invalid row.
    """
    fail_rules = filter_rules_by_action(rules, Action.FAIL)
    error_message = format_string(
        "quality rule violated: %s (in partition %d)",
        violated_rule_names(fail_rules),
        spark_partition_id(),
    )
    is_valid = ~violates_any(filter_rules_by_action(rules, Action.DROP))
    return df.filter(
        when(violates_any(fail_rules), raise_error(error_message)).otherwise(is_valid)
    )
