"""A size-bounded Bloom filter, built with Spark and probed with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from pagetide.llm.tasks import map_batches

# One 64-bit block per value, capped at 32 MB. More values only raise the false positive rate.
MAX_BLOCKS = 2**22
# With this many values, a maximum-size filter still rejects two thirds of non-members.
USEFUL_VALUES = 24 * MAX_BLOCKS


class BloomFilter:
    """A broadcast Bloom filter over a single-column DataFrame of ``count`` 64-bit hashes."""

    def __init__(self, hashes_df: DataFrame, count: int) -> None:
        num_blocks = min(2 ** count.bit_length(), MAX_BLOCKS)

        def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                block_ids, masks = _get_blocks_and_masks(
                    batch[0].to_numpy(), num_blocks
                )
                yield {"block": block_ids, "bits": masks}

        masks_df = map_batches(
            hashes_df.toDF("hash"), compute_masks, "block long, bits long"
        )
        block_masks = (
            masks_df.groupBy("block").agg(bit_or("bits").alias("bits")).toArrow()
        )
        table = np.zeros(num_blocks, np.int64)
        table[block_masks["block"].to_numpy()] = block_masks["bits"].to_numpy()
        self._table = hashes_df.sparkSession.sparkContext.broadcast(table)

    def may_hold(self, hashes: np.ndarray | pa.Array) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        block_ids, masks = _get_blocks_and_masks(
            np.asarray(hashes), len(self._table.value)
        )
        return self._table.value[block_ids] & masks == masks


def _get_blocks_and_masks(
    hashes: np.ndarray, num_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's block index and the mask of its three bit positions in that block."""
    hashes = hashes.view(np.int64)
    first_bit, second_bit, third_bit = (
        1 << (hashes >> shift & 63) for shift in (46, 52, 58)
    )
    return hashes & (num_blocks - 1), first_bit | second_bit | third_bit
