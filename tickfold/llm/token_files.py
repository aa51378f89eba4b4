"""Read and write a tokenized corpus as Parquet, with one list of token IDs per document.

The ``tokens`` directory holds consecutive *shards* in ascending ``doc_id`` order. Row groups and
pages are small and indexed, so range scans read little extra data, and queries for only lengths and
offsets skip the token IDs. The ``shards`` directory, written last, records each shard's start
offset in the global token stream.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, spark_partition_id

from tickfold.llm.arrays import chunks
from tickfold.llm.steps import broadcast_if_small, write_parquet
from tickfold.llm.text import text_key, sanitize_text
from tickfold.llm.tokenizer import CHUNK_BYTES, Encoder, Vocabulary

_ENCODED_SCHEMA = "doc_id long, shard_offset long, n_tokens long, token_ids array<int>"
_SHARD_BYTES = 32


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding settings, and the row group and page sizes that control data skipping."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 * 1024**2
    page_bytes: int = 512 * 1024
    page_documents: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, object]:
        """Return the options for Spark's Parquet writer, which always writes page indexes."""
        # Parquet v2 delta-encodes integers when dictionary encoding is disabled.
        version = {"dictionary": "PARQUET_1_0", "delta": "PARQUET_2_0"}[self.encoding]
        return {
            "compression": self.compression,
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.writer.version": version,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def write_token_files(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize each document, append the vocabulary's EOS token, and write a new corpus.

    Null or empty text encodes to just the EOS token, and long documents stay in a single row.
    Duplicate rows are preserved. Documents with the same ID are ordered by text hash, and null IDs
    sort last. Extra columns are ignored. Empty input produces a readable, empty corpus. There are
    at most ``spark.sql.shuffle.partitions`` shards.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens_written = Encoder(vocabulary), 0
        for batch in chunks(batches, "text", CHUNK_BYTES):
            token_ids = encoder.encode(batch["text"])
            offsets = token_ids.offsets.to_numpy().astype("int64") + tokens_written
            tokens_written = offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard_offset": offsets[:-1],
                    "n_tokens": offsets[1:] - offsets[:-1],
                    "token_ids": token_ids,
                }
            )

    order_by = asc_nulls_last("doc_id"), text_key()
    shards = (
        documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .mapInArrow(encode, _ENCODED_SCHEMA)
        .withColumn("shard", spark_partition_id())
    )
    write_parquet(shards, f"{path}/tokens", **layout.writer_options())
    write_parquet(
        _summarize_shards(_read_shards(documents.sparkSession, path)), f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids`` per document.

    Supports column pruning and predicate pushdown on ``doc_id``.
    """
    shards = spark.read.parquet(f"{path}/shards").select("shard", "shard_start")
    shards = broadcast_if_small(shards, shards.count() * _SHARD_BYTES)
    start = (col("shard_start") + col("shard_offset")).alias("start")
    documents = _read_shards(spark, path).join(shards, "shard")
    return documents.select("doc_id", start, "n_tokens", "token_ids")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_ENCODED_SCHEMA}, shard int").parquet(f"{path}/tokens")


def _summarize_shards(documents: DataFrame) -> DataFrame:
    shards = documents.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    shard_end = F.sum("n_tokens").over(Window.orderBy("shard"))
    return shards.withColumn("shard_start", shard_end - col("n_tokens"))
