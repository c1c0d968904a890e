"""Batch and streaming readers for Parquet tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from pagetide import schemas
from pagetide.store.folders import Folder
from pagetide.tables import SERVING_TABLES

# Tables a data directory may contain, each as a file or directory named <table>.parquet.
TABLE_SCHEMAS = {
    "feed_records": schemas.FEED_RECORDS,
    "topic_records": schemas.TOPIC_RECORDS,
    "page_creations": schemas.PAGE_CREATIONS,
    "late_writes": schemas.LATE_WRITES,
    "read_requests": schemas.READ_REQUESTS,
    "report_runs": schemas.REPORT_RUNS,
    **{spec.name: spec.schema for spec in SERVING_TABLES},
}

# Cap the micro-batch size on a backlog to limit reprocessing after a restart.
BATCH_BYTES = 256 * 2**30
# The default maxFileAge would skip files moved in with a modification time over a week old.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    schema = _resolve_schema(spark, data_dir, name)
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table from ``data_dir``, starting at its earliest record."""
    # Streaming a single file requires a glob, but Spark only honors the commit log of another
    # stream's output directory when given a literal path.
    has_commit_log = Folder(spark, data_dir).exists(f"{name}.parquet/_spark_metadata")
    path = (
        f"{data_dir}/{name}.parquet"
        if has_commit_log
        else f"{data_dir}/{{{name}.parquet}}"
    )
    reader = _create_stream_reader(spark, None, may_expire=name == "topic_records")
    return reader.schema(_resolve_schema(spark, data_dir, name)).parquet(path)


def stream_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
    may_expire: bool = False,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``folder``.

    A file deleted before it is read raises an error unless ``may_expire`` is set. Set it for
    message logs whose records are subject to retention, like those of a Kafka topic.
    """
    reader = _create_stream_reader(spark, files_per_batch, may_expire)
    return reader.schema(Folder(spark, folder).stored_schema(schema)).parquet(folder)


def _resolve_schema(spark: SparkSession, data_dir: str, name: str) -> StructType:
    return Folder(spark, f"{data_dir}/{name}.parquet").stored_schema(
        TABLE_SCHEMAS[name]
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None, may_expire: bool
) -> DataStreamReader:
    reader = spark.readStream.options(
        **FILE_STREAM_OPTIONS, ignoreMissingFiles=may_expire
    )
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.option("maxFilesPerTrigger", files_per_batch)
