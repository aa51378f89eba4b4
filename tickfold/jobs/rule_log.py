"""A durable log of per-batch rule violation counts for a silver table.

Counts are normally collected as observed metrics while the batch is written, at no extra cost.
These metrics are never reported for a batch that violates a FAIL rule or commits just before the
stream stops. Its counts are recomputed from the input files listed in the stream's checkpoint.
"""

import json
import logging
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lead,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tickfold.files import Location
from tickfold.operators.expectations import (
    CHECKED_ROWS,
    Action,
    is_rejected,
    violation_counts,
    filter_rules_by_action,
)
from tickfold.plans.feed.silver import SilverTable
from tickfold.sinks.checkpoints import (
    batch_files,
    last_committed_batch,
    traceable_batches,
)
from tickfold.sinks.warehouse import Warehouse
from tickfold.sources.records import ensure_message_column

logger = logging.getLogger(__name__)

COMMITTED, FAILED = "committed", "failed"
_ACCEPTED_ROWS = "accepted_rows"
_ENTRY_SCHEMA = (
    "batch_id int, status string, added_rows bigint, counts map<string, bigint>"
)


class RuleLog:
    """The rule log for one silver table, stored beside it as one small JSON file per batch."""

    def __init__(self, warehouse: Warehouse, table: SilverTable):
        self._spark, self._table = warehouse.spark, table
        self._folder = Location(
            warehouse.spark, f"{warehouse.path(table.name)}/rule_counts"
        )
        self._checkpoint = warehouse.checkpoint(table.name)

    def observed(self, typed_df: DataFrame) -> DataFrame:
        """Attach observed metrics that report rule counts in the streaming query's progress."""
        return typed_df.observe(self._table.name, *self._aggregates())

    def follow(self, query: StreamingQuery) -> Counter:
        """Log the batches processed since the last call and return their total counts."""
        totals = Counter()
        recent_progress = query.recentProgress
        for progress in reversed(recent_progress):
            if self._entry(progress.batchId, COMMITTED).exists():
                break
            metrics = progress.observedMetrics.get(self._table.name)
            # After a restart, the sink skips the first batch without reading it if already written.
            if metrics and (
                progress.numInputRows or progress.batchId > recent_progress[0].batchId
            ):
                totals.update(
                    self._record(progress.batchId, COMMITTED, metrics.asDict())
                )
        if not query.isActive:
            totals.update(self.recount())
        return totals

    def recount(self) -> Counter:
        """Backfill missing entries for committed batches and any batch aborted by a FAIL rule."""
        totals = Counter()
        logged_files = set(self._folder.names())
        last_committed = last_committed_batch(self._checkpoint)
        fail_rules = filter_rules_by_action(self._table.rules, Action.FAIL)
        for batch_id in traceable_batches(self._checkpoint):
            status = COMMITTED if batch_id <= last_committed else FAILED
            if _file_name(batch_id, status) in logged_files:
                continue
            files = batch_files(self._checkpoint, batch_id)
            if not all(Location(self._spark, file).exists() for file in files):
                logger.warning(
                    "%s, batch %d: no input left to count", self._table.name, batch_id
                )
                continue
            counts = self._count(files)
            if status == COMMITTED or any(counts.get(rule.name) for rule in fail_rules):
                totals.update(self._record(batch_id, status, counts))
        return totals

    def read(self) -> DataFrame:
        """Return the counts, status and cumulative table size for each batch (1-based) and rule.

        A failed batch that committed after the rule was relaxed is reported as committed.
        """
        entries_df = self._spark.read.schema(_ENTRY_SCHEMA).json(
            self._folder.path, pathGlobFilter="*.json"
        )
        batch_window = Window.orderBy("batch_id", col("status") == COMMITTED)
        batches_df = entries_df.withColumns(
            {
                "stored_rows": F.sum("added_rows").over(batch_window),
                "next_id": lead("batch_id", default=-1).over(batch_window),
            }
        ).filter(col("batch_id") != col("next_id"))
        rule_structs = (
            struct(
                lit(rule.name).alias("rule_name"),
                lit(rule.action.value).alias("action"),
            )
            for rule in self._table.rules
        )
        return batches_df.select("*", inline(array(*rule_structs))).select(
            (col("batch_id") + 1).alias("batch_number"),
            lit(self._table.subject).alias("table_name"),
            "rule_name",
            "action",
            zeroifnull(col("counts")[CHECKED_ROWS]).alias(CHECKED_ROWS),
            zeroifnull(col("counts")[col("rule_name")]).alias("failed_rows"),
            "status",
            "stored_rows",
        )

    def _aggregates(self) -> list[Column]:
        rules = self._table.rules
        return [
            *violation_counts(rules),
            count_if(~is_rejected(rules)).alias(_ACCEPTED_ROWS),
        ]

    def _count(self, files: set[str]) -> dict[str, int]:
        if not files:
            return {}
        bronze_df = ensure_message_column(self._spark.read.parquet(*files))
        return self._table.typed(bronze_df).agg(*self._aggregates()).first().asDict()

    def _entry(self, batch_id: int, status: str) -> Location:
        return self._folder / _file_name(batch_id, status)

    def _record(
        self, batch_id: int, status: str, counts: dict[str, int]
    ) -> dict[str, int]:
        accepted_rows = counts.pop(_ACCEPTED_ROWS, 0)
        added_rows = accepted_rows if status == COMMITTED else 0
        entry = {
            "batch_id": batch_id,
            "status": status,
            "added_rows": added_rows,
            "counts": counts,
        }
        self._entry(batch_id, status).create(json.dumps(entry))
        logger.info("%s, batch %d %s: %s", self._table.name, batch_id, status, counts)
        return counts


def _file_name(batch_id: int, status: str) -> str:
    return f"{batch_id}-{status}.json"
