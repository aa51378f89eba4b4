"""Merge-on-read tables that upsert incoming records into one row per trade or candle.

Polls overlap, so nearly every batch affects existing date partitions, and rewriting them each time
would cause heavy write amplification. Instead, each batch is deduplicated by key and appended to a
change log. Pending changes are merged at read time and periodically compacted into the base table.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tickfold.functions.times import utc_date
from tickfold.operators.ranking import max_row_per_key, has_multiple_values
from tickfold.plans.candles.series import (
    CANDLE_KEY,
    OHLCV_COLUMNS,
    VERSION_ORDER,
    get_latest_candles,
)
from tickfold.plans.feed.silver import CANDLES, TRADES
from tickfold.plans.trades.unique import DELIVERY_ORDER, TRADE_KEY, deduplicate_trades
from tickfold.sinks.tables import BATCH
from tickfold.sinks.warehouse import Warehouse
from tickfold.sources.dataset import read_table
from tickfold.sources.records import stream_bronze

HISTORY = "history"


class KeyedTable(ABC):
    """A table with one row per ``KEY``, built from a historical load and incremental batches."""

    NAME: str
    KEY: Sequence[str]
    PARTITION: str

    def __init__(self, warehouse: Warehouse, compact_every: int = 32):
        self.warehouse = warehouse
        self.compact_every = compact_every
        self.table = warehouse.merge_table(self.NAME, self.PARTITION)
        self.changes = warehouse.append_table(f"{self.NAME}_changes")

    def load_history(self, history: DataFrame) -> None:
        """Seed the table with historical rows, unless they are already loaded."""
        if self.table.needs(HISTORY):
            self.table.commit(HISTORY, self._reduce(history, is_history=True))

    def merge(self, batch_id: int, batch_df: DataFrame) -> None:
        """Upsert a batch idempotently: replaying the same batch is a no-op."""
        self.table.recover()
        self.changes.append(batch_id, self._reduce(batch_df, is_history=False))
        if len(self._pending()) >= self.compact_every:
            self.compact()

    def compact(self) -> None:
        """Merge pending changes into the base table, rewriting only the affected partitions."""
        self.table.recover()
        if pending_ids := self._pending():
            changes = self._fold(self.changes.read_batches(pending_ids))
            self.table.merge(
                pending_ids[-1], self._at_stored_homes(changes), self.KEY, self._fold
            )

    def start(self, history: DataFrame, updates: DataFrame) -> StreamingQuery:
        """Load the history, then start upserting a stream of silver rows."""
        self.load_history(history)
        return self.warehouse.for_each_batch(self.NAME, updates, self.merge)

    def _pending(self) -> list[int]:
        last_compacted = max(self.table.numbered_batches(), default=-1)
        return [
            batch_id
            for batch_id in self.changes.numbered_batches()
            if batch_id > last_compacted
        ]

    def _current(self) -> DataFrame:
        pending_ids = self._pending()
        existing = self.table.read()
        if not pending_ids:
            return existing
        changes = self.changes.read_batches(pending_ids).drop(BATCH)
        unmatched, matched = (
            existing.join(changes, list(self.KEY), how) for how in ("anti", "semi")
        )
        return unmatched.unionByName(self._fold(matched.unionByName(changes)))

    def _at_stored_homes(self, changes: DataFrame) -> DataFrame:
        """Assign each change to the partition that already holds its key. A no-op by default."""
        return changes

    @abstractmethod
    def _reduce(self, source_df: DataFrame, is_history: bool) -> DataFrame:
        """Deduplicate source records by key and convert them to the table's schema."""

    @abstractmethod
    def _fold(self, df: DataFrame) -> DataFrame:
        """Merge rows already in the table's schema into one row per key."""


class TradeLedger(KeyedTable):
    """The latest version of each trade, with its delivery count and source.

    A trade stays in its original date partition even if a later delivery changes its timestamp.
    Compaction therefore scans the existing keys, but rewrites only the affected partitions.
    """

    NAME, KEY, PARTITION = "trade_ledger", TRADE_KEY, "home_day"

    def read(self) -> DataFrame:
        """Return the deduplicated trades, including pending changes."""
        return self._current().select(
            "product_id",
            "trade_id",
            *DELIVERY_ORDER,
            "deliveries",
            "first_ingested_at",
            "seen_in",
        )

    def _at_stored_homes(self, changes: DataFrame) -> DataFrame:
        join_keys = list(TRADE_KEY)
        existing = self.table.read().select(
            *join_keys, struct("home_day").alias("stored")
        )
        partition_day = when(isnull("stored"), col("home_day")).otherwise(
            col("stored.home_day")
        )
        matched = existing.join(changes, join_keys, "left_semi")
        return (
            changes.join(matched, join_keys, "left")
            .withColumn("home_day", partition_day)
            .drop("stored")
        )

    def _reduce(self, source_df: DataFrame, is_history: bool) -> DataFrame:
        source_label = lit(HISTORY if is_history else "topic")
        return deduplicate_trades(
            source_df, deliveries=count("*"), first_ingested_at=F.min("ingested_at")
        ).withColumns(
            {"seen_in": source_label, "home_day": utc_date("first_ingested_at")}
        )

    def _fold(self, df: DataFrame) -> DataFrame:
        return deduplicate_trades(
            df,
            deliveries=F.sum("deliveries"),
            first_ingested_at=F.min("first_ingested_at"),
            seen_in=when(has_multiple_values("seen_in"), "both").otherwise(
                F.min("seen_in")
            ),
            home_day=F.min("home_day"),
        )


class CandleStore(KeyedTable):
    """The latest candle per product and minute, with changes tracked against the historical load."""

    NAME, KEY, PARTITION = "current_candles", CANDLE_KEY, CANDLES.day_column

    def read(self) -> DataFrame:
        """Return the candles, marked as inserted, updated or unchanged since the historical load."""
        merge_action = (
            when(col("is_history"), "unchanged")
            .when(isnull("history"), "inserted")
            .otherwise("updated")
        )
        return self._current().select(
            "product_id",
            "start",
            *OHLCV_COLUMNS,
            "ingested_at",
            merge_action.alias("merge_action"),
            when(~col("is_history"), col("history.close")).alias("previous_close"),
        )

    def _reduce(self, source_df: DataFrame, is_history: bool) -> DataFrame:
        candles = get_latest_candles(source_df).withColumn(
            "is_history", lit(is_history)
        )
        historical_close = when(col("is_history"), struct("close"))
        return CANDLES.with_day(candles.withColumn("history", historical_close))

    def _fold(self, df: DataFrame) -> DataFrame:
        # Break ties in favor of the historical row, so a duplicate doesn't count as an update.
        order_by = [*VERSION_ORDER, "is_history"]
        return CANDLES.with_day(
            max_row_per_key(df, CANDLE_KEY, order_by, history=F.max("history"))
        )


def trades_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's trades into the historical trades and return one row per trade."""
    ledger = TradeLedger(Warehouse.of(spark))
    history = read_table(spark, data_dir, "trade_history")
    trades = TRADES.accepted(stream_bronze(spark, data_dir)).select(
        *TRADE_KEY, *DELIVERY_ORDER
    )
    ledger.start(history, trades).awaitTermination()
    return ledger.read()


def candles_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's candles into the historical candles and return the latest versions."""
    store = CandleStore(Warehouse.of(spark))
    history = read_table(spark, data_dir, "candle_history")
    store.start(
        history, CANDLES.accepted(stream_bronze(spark, data_dir))
    ).awaitTermination()
    return store.read()
