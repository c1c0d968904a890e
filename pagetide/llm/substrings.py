"""Deduplicate paragraphs and substrings across a corpus with MinHash LSH.

Paragraphs whose MinHash bands collide are verified by exact Jaccard similarity and clustered into
connected components. A paragraph of any length is a duplicate unless it is in its component's
earliest document. Adjacent duplicates are removed if they total at least ``min_words`` words, so an
edited passage of short paragraphs is removed while an isolated licence line is kept.

Paragraph matching misses passages that were pasted into the middle of a paragraph or rewrapped. To
catch these, each sliding window of ``min_words`` words also gets a band with a single MinHash
value. Adjacent windows usually share that value, so each text needs few keys. Windows are verified
by exact match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    octet_length,
    regexp_count,
    row_number,
    sort_array,
    struct,
    when,
)

from pagetide.llm.components import find_connected_components, with_component_root
from pagetide.llm.documents import (
    checkpoint_selected_texts,
    sanitize_utf8,
    unique_column_name,
    text_hash,
    select_text_columns,
    join_findings,
)
from pagetide.llm.linking import (
    assign_cells,
    threshold_to_fraction,
    find_similarity_edges,
)
from pagetide.llm.routing import find_cross_component_edges, with_component_rank
from pagetide.llm.tallies import (
    records,
    reduce_by_token,
    count_shared_tokens,
    find_token_runs,
)
from pagetide.llm.tasks import (
    make_arrow_udf,
    map_batches,
    iter_slice_bounds,
    iter_text_slices,
)
from pagetide.llm.words import (
    TokenizedTexts,
    counts_to_bounds,
    compute_minhashes,
    mix64,
)
from pagetide.operators.joins import lookup_join
from pagetide.session import checkpoint, checkpoint_with_metrics

# Bytes per word, including the trailing space, in most languages. Only used to size shuffles.
TYPICAL_WORD_BYTES = 6
# Collisions are tracked per segment of this many words, and only flagged segments are verified.
SEGMENT_WORDS = 64
# Each collision type has its own bitmask range, so a common line doesn't flag nearby windows.
PARAGRAPH_PLACES = range(32)
WINDOW_PLACES = range(32, 64)
END_OF_TEXT = 2**31 - 1

# ``variant`` distinguishes texts with the same id. ``start`` and ``end`` are word offsets.
_SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("variant", "<u4"), ("start", "<u4"), ("end", "<u4")]
)
_WINDOW_DTYPE = np.dtype([("token", "<u8"), *_SPAN_DTYPE.descr[:-1]])
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_EDIT_SCHEMA = f"text string, spans {_SPANS_SCHEMA}"


@dataclass(frozen=True)
class LshConfig:
    """Duplicate detection thresholds and MinHash LSH parameters.

    A paragraph is a line with at least one word. Two paragraphs with a Jaccard similarity of
    exactly ``threshold`` collide with probability at least ``recall``, and the probability rises
    with similarity. Removed spans are at least ``min_words`` words long.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.75
    recall: float = 0.995
    max_hashes: int = 64

    def shape(self) -> tuple[int, int]:
        """Return the most selective (bands, rows per band) that meets the target recall."""
        for rows in range(self.max_hashes, 0, -1):
            collision_prob = self.threshold**rows
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - collision_prob) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"A recall of {self.recall} takes more than {self.max_hashes} hashes"
        )

    def paragraphs(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and word count of each paragraph."""
        lengths = np.diff(words.line_bounds)
        has_words = lengths > 0
        return words.line_bounds[:-1][has_words], lengths[has_words]

    def paragraph_bands(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a row of band keys for each set of shingles."""
        bands, rows = self.shape()
        signatures = mix64(compute_minhashes(shingles, bounds, bands * rows))
        return mix64(signatures.reshape(-1, bands, rows).sum(axis=2))

    def window_bands(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding-window band keys and their starting word indices.

        Consecutive equal keys are emitted once per segment. Shingles are half a window long, so a
        common phrase alone does not cause a collision.
        """
        shingle_words = (self.min_words + 1) // 2
        min_hashes = words.rolling.windows(shingle_words)
        covered = 1
        shingles_per_window = self.min_words - shingle_words + 1
        while covered < shingles_per_window:
            step = min(covered, shingles_per_window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        starts, counts = words.window_starts(self.min_words)
        keys = min_hashes[starts]
        is_run_start = (
            starts - np.repeat(words.bounds[:-1], counts)
        ) % SEGMENT_WORDS == 0
        is_run_start[1:] |= keys[1:] != keys[:-1]
        return mix64(keys[is_run_start]), starts[is_run_start]


def remove_repeats(docs: DataFrame, config: LshConfig = LshConfig()) -> DataFrame:
    """Remove passages that also occur in a document with a lower id, without dropping any rows.

    A span of at least ``min_words`` words is removed if each of its paragraphs is in the same
    similarity cluster as one from an earlier document, or if an earlier document has the same
    words, ignoring whitespace and ASCII case. Duplicates within a document are kept.
    ``removed_spans`` lists the spans (``start``, ``end``) as code point offsets into the original
    text, and ``removed_chars`` is their total length.

    Null texts stay null, and rows with a null id are excluded from matching. Rows that share an id
    count as one document, so they are not deduplicated against each other.
    """
    annotated, spans_col = join_findings(
        docs, _find_duplicate_spans(docs, config), col("spans")
    )
    remove_spans_udf = make_arrow_udf(
        docs.sparkSession, partial(_remove_spans, config.min_words), _EDIT_SCHEMA
    )
    edit_col = unique_column_name(annotated, "edit")
    removed_spans = col(edit_col)["spans"]
    removed_chars = aggregate(
        removed_spans,
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return (
        annotated.withColumn(
            edit_col,
            remove_spans_udf(
                when(isnotnull(spans_col), sanitize_utf8("text")), spans_col
            ),
        )
        .withColumns(
            {
                "text": coalesce(col(edit_col)["text"], "text"),
                "removed_spans": removed_spans,
                "removed_chars": removed_chars,
            }
        )
        .drop(spans_col, edit_col)
    )


def _find_duplicate_spans(docs: DataFrame, config: LshConfig) -> DataFrame:
    """Return the word ``spans`` to remove for each ``doc_id`` and ``text_hash`` with duplicates."""
    texts = select_text_columns(docs).filter("doc_id IS NOT NULL")
    line_count = regexp_count("text", lit("\n")) + 1
    text_stats = texts.select("doc_id", text_hash(), octet_length("text"), line_count)
    variant = row_number().over(Window.partitionBy("doc_id").orderBy("text_hash"))
    keys, metrics = checkpoint_with_metrics(
        text_stats.toDF("doc_id", "text_hash", "length", "lines")
        .groupBy("doc_id", "text_hash", "length", "lines")
        .agg(count("*").alias("rows"))
        .withColumn("variant", variant),
        length=F.sum("length"),
        lines=F.sum("lines"),
    )
    # Exact duplicates of an earlier text are removed in full and need no further matching.
    keys = _with_first_id(keys.drop("lines"), ["text_hash", "length"])
    full_span = {"start": lit(0), "end": lit(END_OF_TEXT)}
    exact_duplicates = keys.filter("doc_id > first_id").withColumns(full_span)

    word_count = (metrics["length"] or 0) // TYPICAL_WORD_BYTES
    collisions = _find_band_collisions(texts, config, word_count, metrics["lines"] or 0)
    candidates = checkpoint_selected_texts(
        texts, keys.filter("doc_id = first_id").join(collisions, "doc_id")
    )
    span_dfs = (
        exact_duplicates,
        _find_duplicate_paragraphs(candidates, config),
        _find_duplicate_windows(candidates, config),
    )
    spans_by_text = (
        reduce(
            DataFrame.union, (spans.select(*_SPAN_DTYPE.names) for spans in span_dfs)
        )
        .groupBy("doc_id", "variant")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
        .join(keys, ["doc_id", "variant"])
    )
    return spans_by_text.withColumn(
        "spans",
        make_arrow_udf(docs.sparkSession, _merge_overlapping_spans, _SPANS_SCHEMA)(
            "spans"
        ),
    )


def _with_first_id(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add ``first_id``, the minimum ``doc_id`` in each row's group. Handles skewed groups."""
    multi_doc_groups = (
        df.groupBy(*group_cols)
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter("first_id < last_id")
    )
    joined = lookup_join(df, multi_doc_groups.drop("last_id"), group_cols, "left")
    return joined.withColumn("first_id", coalesce("first_id", "doc_id"))


def _find_band_collisions(
    texts: DataFrame, config: LshConfig, word_count: int, line_count: int
) -> DataFrame:
    """Return each ``doc_id`` sharing a band key with another, and its ``places`` collision mask."""

    def emit_band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in iter_text_slices(batches):
            words = TokenizedTexts.of(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            paragraph_starts, lengths = config.paragraphs(words)
            shingle_sets = words.shingle_sets(
                config.shingle_words, paragraph_starts, lengths
            )
            bands = config.paragraph_bands(*shingle_sets)
            paragraph_keys = (
                bands.ravel(),
                np.repeat(paragraph_starts, bands.shape[1]),
                PARAGRAPH_PLACES,
            )
            window_keys = *config.window_bands(words), WINDOW_PLACES
            for keys, starts, bit_range in (paragraph_keys, window_keys):
                rows, bit_positions = _locate_words(words, starts, bit_range)
                yield keys, doc_ids[rows], bit_positions

    # Estimate one key per paragraph band, plus five MinHash changes per window length.
    key_count = line_count * config.shape()[0] + math.ceil(
        word_count * 5 / config.min_words
    )
    collisions = count_shared_tokens(texts, emit_band_keys, key_count)
    return collisions.select(col("owner").alias("doc_id"), "places")


def _locate_words(
    words: TokenizedTexts, starts: np.ndarray, bit_range: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's row index and bit position. Segments map to ``bit_range`` round-robin."""
    rows = words.text_of(starts)
    return rows, bit_range.start + (starts - words.bounds[rows]) // SEGMENT_WORDS % len(
        bit_range
    )


def _collision_mask(
    batch: pa.RecordBatch, words: TokenizedTexts, starts: np.ndarray, bit_range: range
) -> np.ndarray:
    rows, bit_positions = _locate_words(words, starts, bit_range)
    return (batch["places"].to_numpy()[rows] >> bit_positions & 1).astype(bool)


def _find_duplicate_paragraphs(candidates: DataFrame, config: LshConfig) -> DataFrame:
    """Return long runs of paragraphs whose clusters also occur in documents with lower ids."""

    def extract_paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in iter_text_slices(batches):
            words = TokenizedTexts.of(batch["text"])
            starts, lengths = config.paragraphs(words)
            has_collision = _collision_mask(batch, words, starts, PARAGRAPH_PLACES)
            starts = starts[has_collision]
            lengths = lengths[has_collision]
            rows = words.text_of(starts)
            byte_ranges = zip(
                words.starts[starts], words.ends[starts + lengths - 1], strict=True
            )
            normalized_texts = [words.folded[start:end] for start, end in byte_ranges]
            nodes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, normalized_texts), np.uint64
            )
            yield {
                "doc_id": batch["doc_id"].take(rows),
                "variant": batch["variant"].take(rows),
                "start": starts - words.bounds[rows],
                "end": starts - words.bounds[rows] + lengths,
                "node": nodes.view(np.int64),
                "text": normalized_texts,
            }

    schema = "doc_id long, variant int, start long, end long, node long, text binary"
    paragraphs = checkpoint(map_batches(candidates, extract_paragraphs, schema))
    roots = _cluster_paragraphs(
        checkpoint(paragraphs.select("node", "text").distinct()), config
    )
    clustered = with_component_root(paragraphs.drop("text"), roots, "node", "cluster")
    duplicates = _with_first_id(clustered, ["cluster"]).filter("doc_id > first_id")
    return _merge_adjacent_paragraphs(duplicates, config.min_words)


def _merge_adjacent_paragraphs(paragraphs: DataFrame, min_words: int) -> DataFrame:
    """Merge adjacent paragraphs into spans, and keep those of at least ``min_words`` words."""
    length = col("end") - col("start")
    cumulative_length = F.sum(length).over(
        Window.partitionBy("doc_id", "variant").orderBy("start")
    )
    # Gaps and islands: the count of skipped words is constant within a run and grows between runs.
    return (
        paragraphs.withColumn("left_out", col("end") - cumulative_length)
        .groupBy("doc_id", "variant", "left_out")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .filter(length >= min_words)
    )


def _cluster_paragraphs(paragraphs: DataFrame, config: LshConfig) -> DataFrame:
    """Return the connected components (``node``, ``root``) of verified LSH candidate pairs.

    Buckets too large for one cell are first matched within each cell. Members still in different
    components then go through an exact similarity join, so no candidate pair is missed.
    """
    similarity_args = threshold_to_fraction(config.threshold), config.shingle_words

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in iter_text_slices(batches):
            shingles, bounds = TokenizedTexts.of(batch["text"]).shingle_sets(
                config.shingle_words
            )
            bands = config.paragraph_bands(shingles, bounds)
            yield {
                "block": bands.ravel().view(np.int64),
                "node": np.repeat(batch["node"].to_numpy(), bands.shape[1]),
                "size": np.repeat(np.diff(bounds), bands.shape[1]),
            }

    buckets = map_batches(
        paragraphs, assign_buckets, "block long, node long, size long"
    )
    members, metrics = checkpoint_with_metrics(
        assign_cells(buckets), slices=F.max("slices")
    )
    intra_cell_edges = find_similarity_edges(
        paragraphs, members.withColumn("label", col("node")), *similarity_args
    )
    roots = find_connected_components(intra_cell_edges)
    if (metrics["slices"] or 1) == 1:
        return roots

    split_bucket_nodes = (
        members.filter("slices > 1")
        .groupBy("node", "size")
        .agg(F.min("block").alias("block"))
    )
    sets = checkpoint(
        with_component_root(split_bucket_nodes, roots, "node", "label").join(
            paragraphs, "node"
        )
    )
    merged_roots = find_connected_components(
        find_cross_component_edges(with_component_rank(sets), *similarity_args)
    )
    return (
        with_component_root(roots, merged_roots, "root", "root")
        .select("node", "root")
        .union(merged_roots)
    )


def _find_duplicate_windows(candidates: DataFrame, config: LshConfig) -> DataFrame:
    """Return the spans covered by sliding windows with an exact match in an earlier document."""
    window_size = config.min_words

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in iter_text_slices(batches):
            words = TokenizedTexts.of(batch["text"])
            starts, _ = words.window_starts(window_size)
            starts = starts[_collision_mask(batch, words, starts, WINDOW_PLACES)]
            rows = words.text_of(starts)
            text_keys = (batch[name].to_numpy()[rows] for name in ("doc_id", "variant"))
            hashes = words.rolling.of(starts, window_size)
            yield records(
                _WINDOW_DTYPE, hashes, *text_keys, starts - words.bounds[rows]
            )

    def deduplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keep each window's occurrences in its earliest document and merge the rest into spans."""
        run_starts, run_lengths = find_token_runs(windows["token"])
        min_doc_ids = np.minimum.reduceat(windows["doc_id"], run_starts)
        is_duplicate = windows["doc_id"] > np.repeat(min_doc_ids, run_lengths)
        duplicates = windows[is_duplicate]
        order = np.lexsort(
            (duplicates["start"], duplicates["variant"], duplicates["doc_id"])
        )
        doc_ids, variants, starts = (
            duplicates[name][order] for name in ("doc_id", "variant", "start")
        )
        is_span_start = np.ones(len(duplicates), bool)
        is_span_start[1:] = (
            (np.diff(doc_ids) != 0)
            | (np.diff(variants) != 0)
            | (np.diff(starts) >= window_size)
        )
        ends = starts[np.roll(is_span_start, -1)] + window_size
        return windows[~is_duplicate], records(
            _SPAN_DTYPE,
            doc_ids[is_span_start],
            variants[is_span_start],
            starts[is_span_start],
            ends,
        )

    word_count = (candidates.agg(F.sum("length")).first()[0] or 0) // TYPICAL_WORD_BYTES
    return reduce_by_token(
        candidates,
        hash_windows,
        deduplicate_windows,
        _WINDOW_DTYPE,
        _SPAN_DTYPE,
        word_count,
    )


def _merge_overlapping_spans(spans: pa.ListArray) -> pa.ListArray:
    """Merge overlapping spans within each sorted list."""
    counts = spans.value_lengths().to_numpy()
    row_offsets = np.repeat(np.arange(len(spans)), counts) * (END_OF_TEXT + 1)
    starts, ends = (
        row_offsets + field.to_numpy() for field in spans.flatten().flatten()
    )
    max_ends = np.maximum.accumulate(ends)
    is_span_start = starts >= np.concatenate([[0], max_ends[:-1]])
    fields = (starts - row_offsets)[is_span_start], (max_ends - row_offsets)[
        np.roll(is_span_start, -1)
    ]
    bounds = counts_to_bounds(is_span_start)[counts_to_bounds(counts)].astype(np.int32)
    return pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays(fields, ["start", "end"])
    )


def _remove_spans(min_words: int, texts: pa.Array, spans: pa.Array) -> list[dict]:
    """Remove word spans from texts, and convert the spans to code point offsets."""
    edits = []
    for slice_start, slice_end in iter_slice_bounds(texts):
        words = TokenizedTexts.of(texts[slice_start:slice_end])
        for row, row_spans in enumerate(spans[slice_start:slice_end].to_pylist()):
            if words.counts[row] < min_words:
                edits.append({"text": None, "spans": []})
                continue
            word_offset, byte_offsets = words.bounds[row], [words.origins[row]]
            for span in row_spans:
                end = min(span["end"], words.counts[row])
                byte_offsets += [
                    words.starts[word_offset + span["start"]],
                    words.ends[word_offset + end - 1],
                ]
            byte_offsets.append(words.origins[row + 1] - 1)
            parts = [
                words.raw[a:b].decode(errors="replace")
                for a, b in pairwise(byte_offsets)
            ]
            char_offsets = list(accumulate(map(len, parts)))
            removed_spans = [
                {"start": a, "end": b}
                for a, b in zip(char_offsets[0::2], char_offsets[1::2])
            ]
            edits.append({"text": "".join(parts[0::2]), "spans": removed_spans})
    return edits
