"""File-backed message log for running without a broker."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pagetide.schemas import TOPIC_RECORDS
from pagetide.sources.files import stream_folder
from pagetide.store.folders import Folder


@dataclass(frozen=True)
class LandingFolder:
    """A drop-in replacement for ``KafkaTopic`` that stores messages as Parquet files."""

    location: str

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages starting from the earliest, skipping expired files."""
        return stream_folder(spark, self.location, TOPIC_RECORDS, may_expire=True)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that appends exactly once. Readers see only committed batches."""
        Folder(messages.sparkSession, self.location).note_seq_of(messages)
        return messages.writeStream.format("parquet").option("path", self.location)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the messages published so far."""
        schema = Folder(spark, self.location).stored_schema(TOPIC_RECORDS)
        return spark.read.schema(schema).parquet(self.location)
