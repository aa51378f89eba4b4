"""Streaming source and batch sink for a Kafka-compatible topic."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

SETTINGS_PREFIX = "spark.tickfold.kafka."
DEFAULT_BATCH_RECORDS = 4500
PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"
# This username tells managed brokers that the password is a connection string.
CONNECTION_STRING_USER = "$ConnectionString"

# Consumer timeouts for managed brokers, in milliseconds.
CONSUMER_TIMEOUTS = {
    "kafka.request.timeout.ms": "60000",
    "kafka.session.timeout.ms": "45000",
    "kafka.heartbeat.interval.ms": "15000",
}


def normalize_kafka_records(records: DataFrame) -> DataFrame:
    """Rename and cast the seven Kafka source columns to the schema that all jobs expect."""
    return records.select(
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        "topic",
        col("partition").cast("bigint").alias("record_partition"),
        col("offset").alias("record_offset"),
        col("timestamp").alias("record_timestamp"),
        col("timestampType").alias("timestamp_type"),
    )


def _quote(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace('"', '\\"')
    return f'"{escaped}"'


@dataclass(frozen=True)
class KafkaTopic:
    """Connection settings for a topic. Setting ``password`` enables SASL/PLAIN over TLS."""

    servers: str
    topic: str
    username: str = CONNECTION_STRING_USER
    password: str | None = field(default=None, repr=False)
    batch_records: int = DEFAULT_BATCH_RECORDS
    login_module: str = PLAIN_LOGIN_MODULE

    @classmethod
    def from_conf(cls, spark: SparkSession) -> "KafkaTopic":
        """Read the ``spark.tickfold.kafka.*`` settings; ``servers`` and ``topic`` are required."""

        def get_setting(name: str, *default: str | None) -> str | None:
            return spark.conf.get(SETTINGS_PREFIX + name, *default)

        return cls(
            servers=get_setting("servers"),
            topic=get_setting("topic"),
            username=get_setting("username", cls.username),
            password=get_setting("password", None),
            batch_records=int(get_setting("batchRecords", str(cls.batch_records))),
            login_module=get_setting("loginModule", cls.login_module),
        )

    def _connection_options(self) -> dict[str, str]:
        options = {"kafka.bootstrap.servers": self.servers}
        if self.password is not None:
            credentials = (
                f"username={_quote(self.username)} password={_quote(self.password)}"
            )
            options["kafka.security.protocol"] = "SASL_SSL"
            options["kafka.sasl.mechanism"] = "PLAIN"
            options["kafka.sasl.jaas.config"] = (
                f"{self.login_module} required {credentials};"
            )
        return options

    def read_options(self) -> dict[str, str]:
        """Return options to read from the earliest offset, cap batch size and fail on data loss."""
        return {
            **self._connection_options(),
            **CONSUMER_TIMEOUTS,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.batch_records),
            "failOnDataLoss": "true",
        }

    def write_options(self) -> dict[str, str]:
        """Return producer options, with ``acks=all`` so acknowledged messages aren't lost."""
        return {**self._connection_options(), "topic": self.topic, "kafka.acks": "all"}

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream. Requires the spark-sql-kafka package on the classpath."""
        reader = spark.readStream.format("kafka").options(**self.read_options())
        return normalize_kafka_records(reader.load())

    def send(self, messages: DataFrame) -> None:
        """Publish the ``message`` column without a key, to avoid skew from high-volume products."""
        values = messages.select(col("message").alias("value"))
        values.write.format("kafka").options(**self.write_options()).save()
