"""Read a dataset folder that holds each table as a Parquet file or folder, ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tickfold.files import Location
from tickfold.schemas import TABLE_COLUMNS

DEFAULT_BATCH_BYTES = 4 * 1024**3
BATCH_BYTES_SETTING = "spark.tickfold.batchBytes"


def file_stream_options(spark: SparkSession, bounded: bool = True) -> dict[str, str]:
    """Return file source options that skip no file, however old. ``bounded`` limits batch size."""
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    return {
        **({"maxBytesPerTrigger": batch_bytes} if bounded else {}),
        "maxFileAge": "36500d",
        "ignoreMissingFiles": "false",
        "ignoreCorruptFiles": "false",
    }


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table using its declared schema."""
    return spark.read.schema(TABLE_COLUMNS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream a Parquet file or a folder of incoming files, with the schema of table ``name``."""
    if Location(spark, path).is_file():
        # The file source accepts a folder or a glob pattern, but not a plain file path.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(TABLE_COLUMNS[name]).options(
        **file_stream_options(spark)
    )
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a dataset table from the beginning."""
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", name)
