"""Kafka-backed message log. Requires the ``spark-sql-kafka`` package on the classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from pagetide.functions.order import build_sequence_key
from pagetide.functions.times import to_timestamp_ntz

OFFSET_DIGITS = 19
# Cap the micro-batch size on a backlog to limit reprocessing after a restart.
MAX_RECORDS_PER_BATCH = 250_000_000


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``options`` are passed to the connector, e.g. for security and rate limits."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from the earliest offset, skipping offsets that are no longer available.

        A busy partition, or a topic's only one, is split into offset ranges to use every core.
        """
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": MAX_RECORDS_PER_BATCH,
            "minPartitions": spark.sparkContext.defaultParallelism,
            **self._connection(),
        }
        return to_topic_records(spark.readStream.load(format="kafka", **options))

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes ``msg_value`` to the topic with at-least-once delivery."""
        values = messages.select(col("msg_value").alias("value"))
        return values.writeStream.format("kafka").options(
            topic=self.name, **self._connection()
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def to_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka source rows to the message log schema.

    Kafka does not order records across partitions, so ``seq`` orders them by timestamp, partition
    and offset. It is unique and stable across replays.
    """
    seq = build_sequence_key(
        col("timestamp"), col("partition"), col("offset"), OFFSET_DIGITS
    )
    passthrough_cols = ["key", "value", "topic", "partition", "offset"]
    return kafka_df.select(
        seq.alias("seq"),
        *(col(name).alias(f"msg_{name}") for name in passthrough_cols),
        to_timestamp_ntz("timestamp").alias("msg_timestamp"),
        col("timestampType").alias("msg_timestamp_type"),
    )
