"""Helpers for running NumPy code on bounded-size batches inside Spark tasks."""

from __future__ import annotations

import ctypes
import io
import sys
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from pagetide.session import new_folder, shuffle_partitions

# Text is processed in slices of this size so that the derived arrays fit in the CPU cache.
SLICE_BYTES = 2**20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package = weakref.WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, as ``--py-files`` would.

    Skipped if the package was loaded from an archive, since it was then shipped with the job.
    """
    sc = spark.sparkContext
    if sc in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
            )
    zip_path = f"{new_folder(spark, _PACKAGE_DIR.name)}.zip"
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(zip_path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = fs.create(hadoop_path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(fs.makeQualified(hadoop_path).toString())
    _contexts_with_package.add(sc)


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterable], schema: str
) -> DataFrame:
    """Apply ``func`` to the non-empty Arrow batches of each partition.

    ``func`` may yield record batches, dicts of columns, or lists of rows.
    """
    distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_output_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for output in func(batch for batch in batches if batch.num_rows):
            if isinstance(output, dict):
                yield pa.RecordBatch.from_pydict(output, schema=arrow_schema)
            elif isinstance(output, list):
                yield pa.RecordBatch.from_pylist(output, schema=arrow_schema)
            else:
                yield output

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from iter_output_batches(batches)
        _release_freed_memory()

    return df.mapInArrow(process_partition, schema)


def _release_freed_memory() -> None:
    """Return freed memory to the OS so that idle workers don't stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Wrap a function that takes Arrow arrays as a Spark UDF."""
    distribute_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def wrapper(*arrays: pa.Array) -> pa.Array:
        return pa.array(func(*arrays), arrow_type)

    return arrow_udf(wrapper, return_type)


def repartition_by_index(df: DataFrame, index_col: str, *sort_cols: str) -> DataFrame:
    """Repartition by an integer column, then sort each partition by it and ``sort_cols``.

    Consecutive indices map to consecutive partitions, which avoids the skew of hash partitioning.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    partitioned_df = df.repartitionById(
        num_partitions, pmod(index_col, lit(num_partitions)).cast("int")
    )
    return partitioned_df.sortWithinPartitions(index_col, *sort_cols)


def create_integer_df(
    spark: SparkSession, rows: list[tuple], column_names: Sequence[str]
) -> DataFrame:
    """Create a DataFrame from a bounded list of integer tuples."""
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(list(columns), names=list(column_names)))


def iter_slice_bounds(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Split ``texts`` into index ranges of about ``slice_bytes`` bytes, keeping each text whole."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(lengths) - lengths) // slice_bytes
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that each hold about ``SLICE_BYTES`` of ``column``."""
    for batch in batches:
        for start, end in iter_slice_bounds(batch[column]):
            yield batch[start:end]


def iter_array_chunks(
    arrays: Iterable[np.ndarray], chunk_size: int
) -> Iterator[list[np.ndarray]]:
    """Group arrays into non-empty chunks of about ``chunk_size`` entries."""
    chunk, num_entries = [], 0
    for array in arrays:
        chunk.append(array)
        num_entries += len(array)
        if num_entries >= chunk_size:
            yield chunk
            chunk, num_entries = [], 0
    if num_entries:
        yield chunk


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[object, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by ``key_col``, streaming each group rather than materializing it."""

    def iter_keyed_slices() -> Iterator[tuple[object, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key_col].to_numpy(zero_copy_only=False)
            boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            for start, end in pairwise([0, *boundaries.tolist(), len(keys)]):
                yield keys[start], batch[start:end]

    for key, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Convert 64-bit hashes to a list array, where list ``i`` spans ``bounds[i]:bounds[i + 1]``."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values.view(np.int64))


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened hashes and bounds of a list array. Inverse of ``to_list_array``."""
    bounds = list_array.offsets.to_numpy()
    return list_array.flatten().to_numpy().view(np.uint64), bounds - bounds[0]
