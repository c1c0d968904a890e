"""Operator entry points over a directory of Parquet tables, each a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from pagetide.llm.boosting import TreeEnsemble
from pagetide.llm.credentials import BASE_PATTERNS, find_secrets
from pagetide.llm.decontamination import find_benchmark_matches
from pagetide.llm.jaccard import jaccard_components
from pagetide.llm.neighbours import find_nearest_neighbours
from pagetide.llm.packing import pack_documents
from pagetide.llm.quality import MIN_SCORE, fit_quality_model, quality_score
from pagetide.llm.sharding import assign_shards, text_size
from pagetide.llm.substrings import remove_repeats

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}
TOKENIZER_NAME = "word_bpe_49k.json"
QUERY_STRIDE = 20
NUM_SHARDS = 16


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text without the paragraphs and passages duplicated from an earlier document."""
    deduplicated = remove_repeats(read_corpus_table(spark, data_dir, "documents"))
    has_repeats = (col("removed_chars") > 0).alias("has_repeats")
    return deduplicated.select(
        "doc_id", "text", has_repeats, "removed_chars", "removed_spans"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every twentieth embedding, searching all embeddings."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, with their positions."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_benchmark_matches(docs, read_corpus_table(spark, data_dir, "benchmark"))


def pack_with_checksums(
    docs: DataFrame, *extra_columns: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with an ``ids_crc32`` per chunk. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    payload = crc32("token_ids").alias("ids_crc32"), "doc_tokens", *extra_columns
    return pack_documents(
        docs, os.path.join(resolved_dir, TOKENIZER_NAME), payload=payload
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in sequences of 2048 tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_with_checksums(docs, tokenizer_dir=tokenizer_dir)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate component."""
    return jaccard_components(read_corpus_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the test split (a third of the ids). False for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> TreeEnsemble:
    """Fit the quality classifier on the labels of ``docs`` that are not held out."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and predicted quality, and whether its label was held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = quality_score(spark, train_quality_model(spark, docs, data_dir))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 16 shards of equal byte size.

    Adding a shard would move every shard boundary, so ``grown_shard`` is null.
    """
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), NUM_SHARDS
    ).select(
        "doc_id",
        text_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts and spans, treating its ``source`` as the owner.

    ``base_sha256`` is a hash of the base pattern spans. Each covers the full match, so the span of
    an assignment starts at its keyword. ``spans`` also includes a "live" span for the value of
    every secret that has few owners and looks real.
    """

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def build_spans(findings: Column, extra_kind: str | None = None) -> Column:
        def to_span(finding: Column, index: Column) -> Column:
            kind, start = (
                (lit(extra_kind), finding.start)
                if extra_kind
                else (finding.kind, finding.match_start)
            )
            text = concat_ws(":", kind, start, finding.end)
            sort_key = array(
                start, lit(int(bool(extra_kind))), finding.end if extra_kind else index
            )
            return struct(sort_key.alias("order"), text.alias("text"))

        return array_distinct(transform(findings, to_span))

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(spans)["text"], ",")

    base_spans = build_spans(filter_secrets("kind", *BASE_PATTERNS))
    live_spans = build_spans(filter_secrets("verdict", "live"), "live")
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(concat(base_spans, live_spans)).alias("spans"),
        size(live_spans).cast("long").alias("n_live"),
        size(build_spans(filter_secrets("verdict", "example"), "example"))
        .cast("long")
        .alias("n_example"),
    )
