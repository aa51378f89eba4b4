"""Schema evolution for silver tables: add a column when the exchange sends a new field.

Each batch is scanned for undeclared fields and written with a column for every field seen so far.
Only the table's declared schema changes: older files are not rewritten and return null for new
columns. New columns are strings, as in the wire format, so later type changes remain compatible.
"""

import re
from collections.abc import Collection
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    struct,
    transform,
)
from pyspark.sql.streaming import StreamingQuery

from tickfold.functions.json import parse_values
from tickfold.jobs.concurrency import run_concurrently
from tickfold.operators.expectations import enforce
from tickfold.plans.feed.silver import (
    SILVER_TABLES,
    SilverTable,
    raw_trades,
    cast_trades,
)
from tickfold.schemas import (
    JSON_MAP_TYPE,
    MESSAGE_COLUMN,
    PAYLOAD_FIELDS,
    TICKER,
    TRADE_FIELDS,
)
from tickfold.scratch import materialized
from tickfold.sinks.tables import AppendTable
from tickfold.sinks.warehouse import Warehouse
from tickfold.sources.records import stream_bronze

OTHER_FIELDS = "other_fields"


def evolving_table_name(table: SilverTable) -> str:
    """Return the table name for the schema-evolving version of a silver table."""
    return f"{table.name}_evolving"


def _undeclared_fields(
    field_map: Column, prefix: str, declared_fields: Collection[str]
) -> Column:
    entries = F.filter(
        map_entries(field_map), lambda entry: ~entry["key"].isin(*declared_fields)
    )
    prefixed_entries = transform(
        entries,
        lambda entry: entry.withField("key", concat(lit(f"{prefix}."), entry["key"])),
    )
    return coalesce(prefixed_entries, array())


def with_other_fields(table: SilverTable, bronze: DataFrame) -> DataFrame:
    """Return the valid rows of ``table``, with undeclared fields as ``key``/``value`` structs."""
    bronze = bronze.withColumn(
        "members", parse_values(col(MESSAGE_COLUMN), f"payload {JSON_MAP_TYPE}")
    )
    payload = col("members.payload")
    extra_payload_fields = _undeclared_fields(
        payload, "payload", PAYLOAD_FIELDS[table.kind]
    )
    bronze = bronze.withColumn(OTHER_FIELDS, extra_payload_fields)
    if table.kind != TICKER:
        return table.accepted(bronze, [OTHER_FIELDS])
    extra_trade_fields = transform(
        from_json(payload["trades"], f"array<{JSON_MAP_TYPE}>"),
        lambda trade: _undeclared_fields(trade, "trade", TRADE_FIELDS),
    )
    trades = raw_trades(
        bronze.withColumn("in_trades", extra_trade_fields), [OTHER_FIELDS, "in_trades"]
    )
    extra_fields = concat(OTHER_FIELDS, get("in_trades", "trade_index"))
    typed_trades = (
        cast_trades(trades)
        .withColumn(OTHER_FIELDS, extra_fields)
        .drop("in_trades", "trade_index")
    )
    return enforce(typed_trades, table.rules)


def _unique_column_name(source_field: str, existing_names: Collection[str]) -> str:
    """Normalize a field name's case and punctuation, adding a numeric suffix on collision."""
    base_name = re.sub(r"[^a-z0-9]+", "_", source_field.lower())
    candidates = (
        base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
    )
    return next(name for name in candidates if name not in existing_names)


def append_with_schema_evolution(
    target: AppendTable, batch_id: int, df: DataFrame
) -> None:
    """Append ``df``, promoting each key in ``other_fields`` to a column, most frequent first."""
    added_columns = {
        column.name: column.metadata
        for column in target.schema() or ()
        if "source_field" in column.metadata
    }

    def get_field_value(source_field: str) -> Column:
        return get(
            F.filter(OTHER_FIELDS, lambda entry: entry["key"] == source_field), 0
        )["value"]

    has_column = col("key").isin(
        [meta["source_field"] for meta in added_columns.values()]
    )
    new_field_counts = (
        df.select(inline(OTHER_FIELDS)).filter(~has_column).groupBy("key").count()
    )
    for new_field in sorted(
        new_field_counts.collect(), key=lambda row: (-row["count"], row["key"])
    ):
        name = _unique_column_name(new_field["key"], [*df.columns, *added_columns])
        added_columns[name] = {
            "source_field": new_field["key"],
            "added_in_batch": batch_id,
        }

    evolved_df = df.select(
        *(name for name in df.columns if name != OTHER_FIELDS),
        *(
            get_field_value(meta["source_field"]).alias(name, metadata=meta)
            for name, meta in added_columns.items()
        ),
    )
    target.append(batch_id, evolved_df)


def start_evolving_silver(warehouse: Warehouse, bronze: DataFrame) -> StreamingQuery:
    """Start streaming bronze rows into the three schema-evolving silver tables."""

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        def load_table(table: SilverTable) -> None:
            target = warehouse.append_table(
                evolving_table_name(table), table.day_column
            )
            with materialized(table.with_day(with_other_fields(table, batch_df))) as df:
                append_with_schema_evolution(target, batch_id, df)

        run_concurrently(warehouse.spark, load_table, SILVER_TABLES)

    return warehouse.for_each_batch(
        "silver_evolving", bronze.select(MESSAGE_COLUMN), process_batch
    )


def column_catalog(warehouse: Warehouse, table_name: str) -> DataFrame:
    """List each column with its non-null count and the field and batch that added it, if any."""
    table = warehouse.table(table_name)
    entries = (
        struct(
            lit(table_name).alias("table_name"),
            lit(column.name).alias("column_name"),
            lit(column.dataType.simpleString()).alias("data_type"),
            lit(column.metadata.get("source_field"))
            .cast("string")
            .alias("source_field"),
            lit(column.metadata.get("added_in_batch"))
            .cast("bigint")
            .alias("added_in_batch"),
            F.count(column.name).alias("filled_rows"),
            F.count("*").alias("table_rows"),
        )
        for column in table.schema()
    )
    return table.read().agg(array(*entries).alias("columns")).select(inline("columns"))


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic into the evolving silver tables and return their column catalog."""
    warehouse = Warehouse.of(spark)
    start_evolving_silver(warehouse, stream_bronze(spark, data_dir)).awaitTermination()
    catalogs = (
        column_catalog(warehouse, evolving_table_name(table)) for table in SILVER_TABLES
    )
    return reduce(DataFrame.unionByName, catalogs)
