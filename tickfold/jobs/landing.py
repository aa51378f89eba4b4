"""Streaming ingestion of the raw feed into the bronze, preview and dead-letter tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, now
from pyspark.sql.streaming import StreamingQuery

from tickfold.files import Location
from tickfold.plans.feed.routing import dead_letters, route
from tickfold.schemas import MESSAGE_COLUMN
from tickfold.session import overridden
from tickfold.sinks.warehouse import Warehouse
from tickfold.sources.capture import CaptureFolder, split_lines
from tickfold.sources.dataset import stream_table
from tickfold.sources.records import to_bronze, preview_records, stream_bronze

BRONZE = "bronze_ingest"
BRONZE_FILES = "bronze_files"
PREVIEW = "bronze_preview"
DEAD_LETTERS = "dead_letters"
RUN_NUMBER = "run_number"
ROUTE = "route"

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_COPY_INTERVAL_SECONDS = 60


def start_landing(
    warehouse: Warehouse, records: DataFrame, run_number: int | None = None
) -> StreamingQuery:
    """Start a stream that appends broker records to bronze.

    Scheduled runs pass ``run_number``, which partitions the table by run and route so that each
    silver table reads only its own messages.
    """
    if run_number is None:
        return warehouse.append_stream(BRONZE, to_bronze(records))
    bronze = to_bronze(records).withColumns(
        {RUN_NUMBER: lit(run_number), ROUTE: route()}
    )
    return warehouse.append_stream(BRONZE, bronze, RUN_NUMBER, ROUTE)


def run_capture_stream(
    warehouse: Warehouse,
    name: str,
    root: str,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Stream the files under ``root`` into ``start_query`` and wait for the query to terminate."""
    spark = warehouse.spark
    capture = CaptureFolder(
        Location(spark, root), warehouse.checkpoint(f"{name}-copies")
    )
    capture.copy_hidden_files()
    # Cap listing parallelism; by default, Spark launches one listing task per small file.
    with overridden(
        spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    ):
        query = start_query(capture.stream_files())
    try:
        while not query.awaitTermination(_COPY_INTERVAL_SECONDS):
            capture.copy_hidden_files()
    finally:
        query.stop()


def land_files(warehouse: Warehouse, capture_root: str) -> None:
    """Ingest each capture file's lines once, with source file metadata and a load timestamp."""

    def start_query(files: DataFrame) -> StreamingQuery:
        lines = split_lines(files, ["file_size"]).toDF(
            "source_path", "source_bytes", MESSAGE_COLUMN
        )
        return warehouse.append_stream(
            BRONZE_FILES, lines.withColumn("loaded_at", now())
        )

    run_capture_stream(warehouse, BRONZE_FILES, capture_root, start_query)


def start_preview(warehouse: Warehouse, records: DataFrame) -> StreamingQuery:
    """Start a stream that appends decoded records, independently of bronze and its checkpoint."""
    return warehouse.append_stream(PREVIEW, preview_records(records))


def start_dead_letters(warehouse: Warehouse, bronze: DataFrame) -> StreamingQuery:
    """Start a stream that appends unroutable messages to the dead-letter table, with a reason."""
    return warehouse.append_stream(DEAD_LETTERS, dead_letters(bronze))


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole topic and return the bronze table."""
    warehouse = Warehouse.of(spark)
    start_landing(
        warehouse, stream_table(spark, data_dir, "topic_records")
    ).awaitTermination()
    return warehouse.read(BRONZE)


def bronze_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's records decoded as text, with their partitions and offsets."""
    warehouse = Warehouse.of(spark)
    start_preview(
        warehouse, stream_table(spark, data_dir, "topic_records")
    ).awaitTermination()
    return warehouse.read(PREVIEW)


def unroutable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the dead-letter table of messages that reach no silver table."""
    warehouse = Warehouse.of(spark)
    start_dead_letters(warehouse, stream_bronze(spark, data_dir)).awaitTermination()
    return warehouse.read(DEAD_LETTERS)
