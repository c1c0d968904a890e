"""Tests for the Kafka source and sink. The connector is mocked because it needs a broker."""

from datetime import timezone
from unittest.mock import MagicMock

from pagetide.schemas import TOPIC_RECORDS
from pagetide.sources.kafka import KafkaTopic
from tests.support import at

CONNECTOR_COLUMNS = """key binary, value binary, topic string, partition int, offset bigint,
    timestamp timestamp, timestampType int"""
TOPIC = KafkaTopic("broker.example:9092", "pages", {"maxOffsetsPerTrigger": "1000"})
CONNECTION = {
    "kafka.bootstrap.servers": "broker.example:9092",
    "maxOffsetsPerTrigger": "1000",
}


def test_source_reads_from_earliest_offset_and_assigns_seq_in_arrival_order(spark):
    first_ts, second_ts = (
        at(time).replace(tzinfo=timezone.utc) for time in ("09 02:30", "09 02:31")
    )
    kafka_rows = [
        (None, b"e", "pages", 1, 0, second_ts, 0),
        (None, b"d", "pages", 1, 2**20, first_ts, 0),
        (None, b"c", "pages", 0, 2**63 - 1, first_ts, 0),
        (None, b"b", "pages", 0, 2**20, first_ts, 0),
        (None, b"a", "pages", 0, 2**20 - 1, first_ts, 0),
    ]
    mock_spark = MagicMock()
    mock_spark.readStream.load.return_value = spark.createDataFrame(
        kafka_rows, CONNECTOR_COLUMNS
    )

    records_df = TOPIC.stream(mock_spark)

    mock_spark.readStream.load.assert_called_once_with(
        format="kafka",
        subscribe="pages",
        startingOffsets="earliest",
        failOnDataLoss="false",
        minPartitions=mock_spark.sparkContext.defaultParallelism,
        **CONNECTION,
    )
    assert list(records_df.schema)[1:] == list(TOPIC_RECORDS)[1:]
    sorted_rows = records_df.orderBy("seq").collect()
    assert [bytes(row.msg_value) for row in sorted_rows] == [
        b"a",
        b"b",
        b"c",
        b"d",
        b"e",
    ]
    assert len({row.seq for row in sorted_rows}) == 5
    assert sorted_rows[0].msg_timestamp == at("09 02:30")


def test_sink_writes_messages_as_kafka_record_values(spark):
    mock_messages_df = MagicMock()
    TOPIC.writer(mock_messages_df)
    (value_col,) = mock_messages_df.select.call_args.args
    assert spark.createDataFrame([], TOPIC_RECORDS).select(value_col).dtypes == [
        ("value", "binary")
    ]
    mock_format = mock_messages_df.select.return_value.writeStream.format
    mock_format.assert_called_once_with("kafka")
    mock_format.return_value.options.assert_called_once_with(
        topic="pages", **CONNECTION
    )
