"""Table-backed log of a stream's processed rows, with lookups by event time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from tickfold.functions.times import HOUR, bucket_index, add_microseconds, utc_date
from tickfold.scratch import materialized
from tickfold.sinks.tables import BATCH
from tickfold.sinks.warehouse import Warehouse

_DAY, _HOUR = "event_day", "event_hour"


def _time_keys(time: str) -> dict[str, Column]:
    return {_DAY: utc_date(time), _HOUR: bucket_index(time, HOUR)}


def _build_hour_filter(hours: set[int]) -> str:
    """Build a SQL predicate with one range per run of consecutive hours.

    Parquet filter pushdown would widen a long IN list to a single min/max range.
    """
    starts = sorted(hour for hour in hours if hour - 1 not in hours)
    ends = sorted(hour for hour in hours if hour + 1 not in hours)
    ranges = (f"{_HOUR} BETWEEN {start} AND {end}" for start, end in zip(starts, ends))
    return " OR ".join([f"{_HOUR} IS NULL", *ranges])


class EventLog:
    """An append-only table partitioned by event day, with data skipping on event hour."""

    def __init__(self, warehouse: Warehouse, name: str, time: str):
        self.table = warehouse.append_table(name, _DAY)
        self.time = time

    def add(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append a batch idempotently and return its stored rows."""
        self.table.append(batch_id, df.withColumns(_time_keys(self.time)))
        return self.table.read_batch(batch_id).select(*df.columns)

    def add_unseen(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Deduplicate rows within and across batches, then append and return the new ones.

        Comparisons are null-safe. Replaying a batch after a restart returns the same rows.
        """
        if self.table.is_new() or self.table.has_applied(batch_id):
            return self.add(batch_id, df.distinct())
        with materialized(df.distinct()) as incoming_df:
            existing_df = self.around(incoming_df, self.time).filter(
                col(BATCH) < batch_id
            )
            conditions = [
                incoming_df[name].eqNullSafe(existing_df[name]) for name in df.columns
            ]
            return self.add(
                batch_id, incoming_df.join(existing_df, conditions, "left_anti")
            )

    def around(self, df: DataFrame, time: str, margin: int = 0) -> DataFrame:
        """Return logged rows, including ``batch``, for the event hours present in ``df[time]``.

        Also includes the hours of ``time + margin``, where ``margin`` must be under an hour.
        Only distinct hours are collected to the driver, so the number collected is bounded by the
        time span rather than the data volume.
        """
        times = df.select(
            explode(array(time, add_microseconds(time, margin))).alias(time)
        )
        hours = times.withColumns(_time_keys(time)).drop(time).distinct()
        time_keys = hours.withColumn(_DAY, col(_DAY).cast("string")).collect()
        logged_df = self.table.read_partitions(day for day, _ in time_keys)
        return logged_df.filter(
            _build_hour_filter({hour for day, hour in time_keys if day})
        ).drop(_DAY, _HOUR)

    def read(self) -> DataFrame:
        """Return all logged rows."""
        return self.table.read().drop(_DAY, _HOUR, BATCH)
