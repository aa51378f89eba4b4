"""Publish fetched API responses to the multiplexed feed."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tickfold.plans.feed.envelopes import build_envelopes
from tickfold.scratch import scratch_folder
from tickfold.sources.dataset import read_table
from tickfold.sources.kafka import KafkaTopic

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MessageFolder:
    """A Parquet sink used in place of a Kafka topic. Messages retain their response id."""

    path: str

    def send(self, messages: DataFrame) -> None:
        """Append the messages to the Parquet directory."""
        messages.write.mode("append").parquet(self.path)


def publish(
    responses: DataFrame,
    destination: KafkaTopic | MessageFolder,
    products: Collection[str] | None = None,
) -> int:
    """Publish envelopes for ``products`` (all by default) and return the number sent."""
    metrics = Observation()
    destination.send(
        build_envelopes(responses, products).observe(metrics, count("*").alias("sent"))
    )
    logger.info("published %d messages", metrics.get["sent"])
    return metrics.get["sent"]


def publish_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived API responses to a scratch directory and return the messages."""
    folder = MessageFolder(scratch_folder(spark, "messages"))
    publish(read_table(spark, data_dir, "api_responses"), folder)
    return spark.read.parquet(folder.path)
