"""Benchmark contamination detection by greedy string tiling, robust to reordered passages.

Seeds are n-grams of ``min_match`` words. A size-bounded Bloom filter drops non-benchmark seeds
before the shuffle. The remaining seeds are joined to the benchmark items, and a document is tiled
against an item if their shared seeds could meet the coverage threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from pagetide.llm.bloom import BloomFilter
from pagetide.llm.documents import text_hash, select_text_columns, join_findings
from pagetide.llm.tasks import (
    to_list_array,
    from_list_array,
    map_batches,
    iter_text_slices,
)
from pagetide.llm.tiling import greedy_string_tiling
from pagetide.llm.words import (
    DROP_PUNCTUATION,
    TokenizedTexts,
    counts_to_bounds,
    distinct_per_group,
    group_sums,
)
from pagetide.operators.joins import lookup_join
from pagetide.session import checkpoint_with_metrics

MIN_MATCH = 4
MIN_COVERAGE = 0.5
# Seeds shared by at least this many items, such as template boilerplate, are not worth joining on.
TEMPLATE_ITEMS = 16
# Approximate word limit per row when collecting a document's candidate items.
ITEM_WORDS_PER_ROW = 2**18
# Typographic quotes, dashes and spaces.
UNICODE_PUNCTUATION = (
    r"[\x{a0}\x{a1}\x{ab}\x{bb}\x{bf}\x{2000}-\x{206f}\x{3000}-\x{3002}]"
)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    min_match: int = MIN_MATCH,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it contains.

    A document contains an item if tiles of at least ``min_match`` words cover ``min_coverage`` of
    the item's words, ignoring case and punctuation. Each row has ``doc_id``, ``item_id``,
    ``coverage`` and ``tiles`` (``item_word``, ``doc_word``, ``words``), with zero-based offsets.

    Null texts and texts shorter than ``min_match`` words never match. Null ids are passed through,
    and duplicate items count once.
    """
    return _find_matches(docs, benchmark, min_coverage, min_match).drop("text_hash")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    min_match: int = MIN_MATCH,
) -> DataFrame:
    """Drop documents in which ``find_benchmark_matches`` finds a benchmark item."""
    matches = _find_matches(docs, benchmark, min_coverage, min_match)
    return join_findings(docs, matches, lit(True), "anti")[0]


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float, min_match: int
) -> DataFrame:
    if not 0 < min_coverage <= 1 or min_match < 1:
        raise ValueError(
            "The coverage must be above 0 and at most 1, and a match one word or more"
        )

    def verify_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        for batch in iter_text_slices(batches):
            words = _tokenize_normalized(batch["text"])
            matches = []
            keys = batch.select(["doc_id", "text_hash"]).to_pylist()
            for key, (start, end), doc_items in zip(
                keys, pairwise(words.bounds), batch["items"]
            ):
                item_words, bounds = from_list_array(doc_items.values.field("words"))
                for item_id, (a, b) in zip(
                    doc_items.values.field("item_id"), pairwise(bounds.tolist())
                ):
                    tiles = greedy_string_tiling(
                        item_words[a:b], words.hashes[start:end], min_match
                    )
                    coverage = sum(tile.words for tile in tiles) / (b - a)
                    if coverage >= min_coverage:
                        match = {
                            "item_id": item_id.as_py(),
                            "coverage": coverage,
                            "tiles": tiles,
                        }
                        matches.append(key | match)
            yield matches

    texts = select_text_columns(docs)
    items, word_count = _tokenize_benchmark_items(benchmark, min_match)
    hits = _find_seed_hits(
        texts, BloomFilter(items.select(explode("seeds")), word_count), min_match
    )
    pairs = _promising_pairs(hits, items, min_coverage, min_match)
    item_bucket = pmod("item", lit(word_count // ITEM_WORDS_PER_ROW + 1))
    candidates = (
        lookup_join(pairs, items.drop("seeds"), ["item"])
        .groupBy("doc_id", "text_hash", item_bucket)
        .agg(collect_list(struct("item_id", "words")).alias("items"))
    )
    candidate_docs, items_col = join_findings(texts, candidates, col("items"), "inner")
    return map_batches(
        candidate_docs.withColumnRenamed(items_col, "items").withColumn(
            "text_hash", text_hash()
        ),
        verify_candidates,
        "doc_id long, text_hash long, item_id long, coverage double, "
        "tiles array<struct<item_word: int, doc_word: int, words: int>>",
    )


def _tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    cleaned = pc.replace_substring_regex(texts, UNICODE_PUNCTUATION, " ")
    return TokenizedTexts.of(pc.utf8_lower(cleaned), DROP_PUNCTUATION)


def _tokenize_benchmark_items(
    benchmark: DataFrame, min_match: int
) -> tuple[DataFrame, int]:
    """Return the ``words`` and ``seeds`` of each distinct ``item``, and the total word count."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in iter_text_slices(batches):
            words = _tokenize_normalized(batch["text"])
            starts, counts = words.window_starts(min_match)
            yield {
                "item": batch["item"],
                "item_id": batch["item_id"],
                "words": to_list_array(words.hashes, words.bounds),
                "seeds": to_list_array(
                    words.rolling.of(starts, min_match), counts_to_bounds(counts)
                ),
            }

    distinct_items = benchmark.select(col("item_id").cast("long"), "text").distinct()
    keyed = distinct_items.withColumn("item", xxhash64("item_id", "text"))
    items, metrics = checkpoint_with_metrics(
        map_batches(
            keyed,
            tokenize_batches,
            "item long, item_id long, words array<long>, seeds array<long>",
        ),
        words=F.sum(size("words")),
    )
    return items, metrics["words"] or 0


def _find_seed_hits(
    texts: DataFrame, seed_filter: BloomFilter, min_match: int
) -> DataFrame:
    """Return each document's distinct seeds that pass the Bloom filter.

    ``seeded`` counts the document words covered by those seeds, an upper bound for any tiling.
    """

    def probe_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in iter_text_slices(batches):
            words = _tokenize_normalized(batch["text"])
            starts, counts = words.window_starts(min_match)
            seeds = words.rolling.windows(min_match)[starts]
            is_hit = seed_filter.may_hold(seeds)
            hit_bounds = counts_to_bounds(group_sums(is_hit, counts_to_bounds(counts)))
            hits, bounds = distinct_per_group(seeds[is_hit], hit_bounds)
            row_indices = np.repeat(np.arange(len(batch)), np.diff(bounds))
            gaps = np.diff(starts[is_hit], append=len(words.hashes))
            yield {
                "doc_id": batch["doc_id"].take(row_indices),
                "text_hash": batch["text_hash"].take(row_indices),
                "seed": hits.view(np.int64),
                "seeded": group_sums(np.minimum(gaps, min_match), hit_bounds)[
                    row_indices
                ],
            }

    keyed = texts.withColumn("text_hash", text_hash())
    return map_batches(
        keyed, probe_seeds, "doc_id long, text_hash long, seed long, seeded long"
    )


def _promising_pairs(
    hits: DataFrame, items: DataFrame, min_coverage: float, min_match: int
) -> DataFrame:
    """Return candidate document-item pairs whose shared seeds could reach ``min_coverage``.

    Template seeds would cause a many-to-many join explosion. If they cannot reach the threshold for
    an item alone, they are excluded from the join and their words count as covered for every
    document. If they can, the ``seeded`` bound filters out documents that contain only a short
    phrase of the template.
    """
    seeds = items.select(
        "item", size("words").alias("size"), posexplode("seeds").alias("start", "seed")
    )
    template_seeds = (
        seeds.groupBy("seed")
        .agg((count_distinct("item") >= TEMPLATE_ITEMS).alias("is_template"))
        .filter("is_template")
    )
    covered_positions = explode(sequence("start", col("start") + min_match - 1))
    seeds = lookup_join(seeds, template_seeds, ["seed"], "left")
    template_coverage = (
        seeds.filter("is_template")
        .withColumn("word", covered_positions)
        .groupBy("item", "size")
        .agg(count_distinct("word").alias("credit"))
        .filter(col("credit") / col("size") < min_coverage)
    )
    join_seeds = (
        seeds.join(template_coverage, ["item", "size"], "left")
        .filter("is_template IS NULL OR credit IS NULL")
        .select(
            "seed", "item", "size", "start", coalesce("credit", lit(0)).alias("credit")
        )
    )
    return (
        lookup_join(hits, join_seeds, ["seed"])
        .filter(col("seeded") / col("size") >= min_coverage)
        .withColumn("word", covered_positions)
        .groupBy("doc_id", "text_hash", "item", "size", "credit")
        .agg(size(collect_set("word")).alias("touched"))
        .filter((col("touched") + col("credit")) / col("size") >= min_coverage)
        .select("doc_id", "text_hash", "item")
    )
