"""Packing tokenized documents into fixed-length training sequences by minimum bin slack.

    sequences = assemble_sequences(pack_documents(docs, tokenizer_file))

The packing is planned on the histogram of chunk lengths, which has at most ``capacity`` entries
regardless of corpus size. The chunks are then assigned to sequences in one shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from pagetide.llm.documents import unique_column_name, select_text_columns
from pagetide.llm.slack import (
    PackingPattern,
    find_minimum_slack_patterns,
    plan_packing_with_splits,
)
from pagetide.llm.tasks import map_batches, create_integer_df, iter_text_slices
from pagetide.llm.tokens import TOKEN, CachingEncoder, encoder_for
from pagetide.llm.words import counts_to_bounds, ranges
from pagetide.session import shuffle_partitions, checkpoint_to_parquet

CAPACITY = 2048
END_ID = 1
EOS_ID = 0
MAX_PADDING = 0.01
# Chunks of a frequent length are ranked in stripes (salt buckets), each a small part of a partition.
STRIPES_PER_PARTITION = 8


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    max_padding: float = MAX_PADDING,
    end_id: int = END_ID,
    payload: Sequence[Column | str] = ("doc_tokens", "token_ids"),
) -> DataFrame:
    """Return the chunks of all documents, each with its ``sequence_id`` and ``offset``.

    Rows are chunked as in ``tokenize_and_chunk`` and assigned as in ``assign_chunks_to_sequences``;
    an empty table yields no chunks. Documents that fit stay whole, unless padding would then exceed
    ``max_padding``, as when many fill just over half a sequence. In that case, those whose lengths
    pack poorly are split, which requires a second scan of the texts.

    ``payload`` lists what to keep besides ``doc_id``, ``start`` and ``length``: output columns of
    ``tokenize_and_chunk``, or expressions over them. Nothing else is checkpointed or shuffled.
    """
    chunks = tokenize_and_chunk(docs, tokenizer_file, capacity, end_id)
    columns = "doc_id", "start", "length", *payload
    checkpointed = checkpoint_to_parquet(chunks.select(*columns))
    patterns, splits = plan_packing_with_splits(
        _collect_length_histogram(checkpointed), capacity, max_padding
    )
    if splits:
        checkpointed = checkpoint_to_parquet(
            _split_chunks(chunks, splits).select(*columns)
        )
    return _assign_by_patterns(checkpointed, patterns)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split only documents longer than ``capacity``.

    Each chunk has its ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, and its ``token_ids`` as little-endian 32-bit integers. A null or empty text yields one
    chunk holding only the end id. Rows with null or duplicate ids are processed like any other.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def chunk_batch(batch: pa.RecordBatch, encoder: CachingEncoder) -> dict:
        token_ids, bounds = encoder.encode(batch["text"])
        token_ids = np.insert(token_ids, bounds[1:], end_id)
        doc_lengths = np.diff(bounds) + 1
        chunk_counts = -(-doc_lengths // capacity)
        row_idx = np.repeat(np.arange(len(batch)), chunk_counts)
        starts = ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
        lengths = np.minimum(doc_lengths[row_idx] - starts, capacity)
        offsets = (counts_to_bounds(lengths) * TOKEN.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)]
        return {
            "doc_id": batch["doc_id"].take(row_idx),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[row_idx],
            "token_ids": pa.Array.from_buffers(pa.binary(), len(row_idx), buffers),
        }

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        with encoder_for(tokenizer_bc.value) as encoder:
            yield from (
                chunk_batch(batch, encoder) for batch in iter_text_slices(batches)
            )

    schema = "doc_id long, start long, length long, doc_tokens long, token_ids binary"
    return map_batches(select_text_columns(docs), chunk_partition, schema)


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each chunk (``doc_id``, ``start``, ``length``).

    Sequences are numbered from 0 and filled contiguously from offset 0. Those with the longest
    chunks come first, so shuffle them before training. Extra columns pass through.
    """
    checkpointed = checkpoint_to_parquet(chunks)
    return _assign_by_patterns(
        checkpointed,
        find_minimum_slack_patterns(_collect_length_histogram(checkpointed), capacity),
    )


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int = CAPACITY, pad_id: int = EOS_ID
) -> DataFrame:
    """Concatenate chunks into ``token_ids`` per ``sequence_id``; ``length`` excludes padding.

    A sequence is padded to ``capacity`` unless its length is a power of two, which can be batched
    as is. ``pieces`` lists where each document begins, for attention masks.
    """
    chunk_struct = struct("offset", "doc_id", "start", "length", "token_ids")
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(chunk_struct)).alias("pieces"),
    )
    length = col("length")
    padded_length = when(length.bitwiseAND(length - 1) == 0, length).otherwise(capacity)
    token_ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array(pad_id, TOKEN).tobytes())
    return sequences.select(
        "sequence_id",
        "length",
        rpad(token_ids, (padded_length * TOKEN.itemsize).cast("int"), padding).alias(
            "token_ids"
        ),
        transform("pieces", lambda chunk: chunk.dropFields("token_ids")).alias(
            "pieces"
        ),
    )


def _collect_length_histogram(chunks: DataFrame) -> dict[int, int]:
    return dict(chunks.groupBy("length").count().collect())


def _split_chunks(chunks: DataFrame, splits: dict[int, list[int]]) -> DataFrame:
    """Split each chunk whose length is a key of ``splits`` into parts of the listed lengths."""
    part_rows = [
        (length, end - part_length, part_length)
        for length, part_lengths in splits.items()
        for part_length, end in zip(part_lengths, accumulate(part_lengths), strict=True)
    ]
    parts = create_integer_df(
        chunks.sparkSession, part_rows, ["length", "skipped", "part"]
    )
    part_offset = coalesce("skipped", lit(0))
    part_length = coalesce("part", "length")
    byte_offset, byte_length = (
        (tokens * TOKEN.itemsize).cast("int") for tokens in (part_offset, part_length)
    )
    return chunks.join(broadcast(parts), "length", "left").withColumns(
        {
            "start": col("start") + part_offset,
            "length": part_length,
            "token_ids": substr("token_ids", byte_offset + 1, byte_length),
        }
    )


def _assign_by_patterns(chunks: DataFrame, patterns: list[PackingPattern]) -> DataFrame:
    """Assign checkpointed chunks to slots in ``patterns``, which must match their lengths exactly."""
    slot_rows = list(_iter_pattern_slots(patterns))
    histogram = {length: end_rank for length, _, end_rank, *_ in slot_rows}
    rank_col = unique_column_name(chunks, "rank")
    slot_col = unique_column_name(chunks, "slot")
    slot_fields = (
        "length",
        "first_rank",
        "end_rank",
        "first_sequence",
        "per_sequence",
        "offset",
    )
    slots = create_integer_df(chunks.sparkSession, slot_rows, slot_fields).select(
        struct("*").alias(slot_col)
    )

    slot = col(slot_col)
    rank_in_slot = col(rank_col) - col(slot_col).first_rank
    join_condition = (
        (col("length") == slot["length"])
        & (rank_in_slot >= 0)
        & (col(rank_col) < slot.end_rank)
    )
    repeat_idx = call_function("div", rank_in_slot, slot.per_sequence)
    position_columns = {
        "sequence_id": slot.first_sequence + repeat_idx,
        "offset": slot.offset + rank_in_slot % slot.per_sequence * col("length"),
    }
    ranked = _rank_within_length(chunks, histogram, rank_col)
    return (
        ranked.join(broadcast(slots), join_condition)
        .withColumns(position_columns)
        .drop(rank_col, slot_col)
    )


def _iter_pattern_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Allocate consecutive rank ranges of each length to the patterns that contain it, in order."""
    next_rank, sequence_id = Counter(), 0
    for counts, repeats in patterns:
        offset = 0
        for length, count in counts.items():
            first_rank = next_rank[length]
            next_rank[length] += count * repeats
            yield length, first_rank, next_rank[length], sequence_id, count, offset
            offset += length * count
        sequence_id += repeats


def _rank_within_length(
    chunks: DataFrame, histogram: dict[int, int], rank_col: str
) -> DataFrame:
    """Rank the chunks of each length from 0, salting frequent lengths to avoid a single-task sort."""
    spark = chunks.sparkSession
    stripe_size = (
        sum(histogram.values()) // (STRIPES_PER_PARTITION * shuffle_partitions(spark))
        + 1
    )
    stripe_col = unique_column_name(chunks, "stripe")
    offset_col = unique_column_name(chunks, "before")
    stripe_counts = [
        (length, -(-count // stripe_size)) for length, count in histogram.items()
    ]
    striped = chunks.join(
        broadcast(create_integer_df(spark, stripe_counts, ["length", stripe_col])),
        "length",
    ).withColumn(stripe_col, pmod(xxhash64("doc_id", "start"), stripe_col))

    running_counts, offset_rows = Counter(), []
    for length, stripe_id, count in sorted(
        striped.groupBy("length", stripe_col).count().collect()
    ):
        offset_rows.append((length, stripe_id, running_counts[length]))
        running_counts[length] += count
    stripe_offsets = broadcast(
        create_integer_df(spark, offset_rows, ["length", stripe_col, offset_col])
    )
    stripe_window = Window.partitionBy("length", stripe_col).orderBy("doc_id", "start")
    return (
        striped.join(stripe_offsets, ["length", stripe_col])
        .withColumn(rank_col, col(offset_col) + row_number().over(stripe_window) - 1)
        .select(chunks["*"], rank_col)
    )
