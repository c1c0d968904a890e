"""Test repartitioning rows across tasks, and slicing and grouping batches within a task."""

import pyarrow as pa
from pyspark.sql.functions import col, floor, spark_partition_id

from pagetide.llm.tasks import (
    repartition_by_index,
    iter_slice_bounds,
    iter_sorted_groups,
)
from pagetide.session import shuffle_partitions


def test_consecutive_indices_are_distributed_evenly_across_partitions(spark):
    num_partitions = shuffle_partitions(spark)
    df = spark.range(-5 * num_partitions, 5 * num_partitions).withColumn(
        "number", floor(col("id") / 5)
    )
    rows = (
        repartition_by_index(df, "number", "id")
        .withColumn("task", spark_partition_id())
        .collect()
    )

    assert [row.task for row in rows] == [
        partition for partition in range(num_partitions) for _ in range(10)
    ]
    assert all(row.task == row.number % num_partitions for row in rows)
    assert rows == sorted(rows, key=lambda row: (row.task, row.id))


def test_text_exceeding_slice_size_is_not_split():
    texts = pa.array(["ab", None, "c" * 20, "d", "e"])
    assert list(iter_slice_bounds(texts, 4)) == [(0, 3), (3, 5)]


def test_streams_groups_across_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3])]
    groups = iter_sorted_groups(batches, "key")
    assert {key: list(map(len, slices)) for key, slices in groups} == {
        1: [1],
        2: [1, 1, 1],
        3: [1],
    }
