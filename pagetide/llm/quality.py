"""A quality classifier: gradient-boosted trees over document-level text statistics."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, xxhash64

from pagetide.llm.boosting import GradientBoosting, TreeEnsemble
from pagetide.llm.documents import join_by_id, select_text_columns
from pagetide.llm.sampling import bounded_sample
from pagetide.llm.tasks import (
    make_arrow_udf,
    map_batches,
    iter_slice_bounds,
    iter_text_slices,
)
from pagetide.llm.words import (
    TokenizedTexts,
    counts_to_bounds,
    distinct_per_group,
    group_sums,
)

MAX_EXAMPLES = 50_000
MIN_SCORE = 0.5

# The fraction of a text's bytes in each of these classes is used as a feature.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stop": b".?",
    "pause": b",;:",
    "exclamation": b"!",
    "bracket": b"()[]{}<>",
    "separator": b"|/\\_-",
    "symbol": b"#$%&*+=@^~",
    "beyond_ascii": bytes(range(128, 256)),
}
SENTENCE_TERMINATORS = b".!?\"'"
LONG_WORD_BYTES = 20
SHORT_LINE_WORDS = 3


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute each statistic for every text. All are finite, and 0 for a null or empty text."""
    words = TokenizedTexts.of(texts)
    raw = np.frombuffer(words.raw, np.uint8)
    sizes = np.diff(words.origins) - 1
    byte_counts = [
        np.bincount(raw[a : b - 1], minlength=256) for a, b in pairwise(words.origins)
    ]
    byte_freqs = np.stack(byte_counts) / np.maximum(sizes, 1)[:, None]

    def per_word(totals: np.ndarray) -> np.ndarray:
        return totals / np.maximum(words.counts, 1)

    def word_mean(values: np.ndarray) -> np.ndarray:
        return per_word(group_sums(values, words.bounds))

    def duplicate_ngram_ratio(width: int) -> np.ndarray:
        starts, ngram_counts = words.window_starts(width)
        hashes = words.rolling.windows(width)[starts]
        return per_word(
            ngram_counts
            - np.diff(distinct_per_group(hashes, counts_to_bounds(ngram_counts))[1])
        )

    word_lengths = words.ends - words.starts
    bigram_starts, bigram_counts = words.window_starts(2)
    adjacent_repeats = group_sums(
        words.hashes[bigram_starts] == words.hashes[bigram_starts + 1],
        counts_to_bounds(bigram_counts),
    )
    line_ends = np.unique(words.line_bounds)
    line_bounds = np.searchsorted(line_ends, words.bounds)
    line_counts = np.maximum(np.diff(line_bounds), 1)
    is_sentence = np.isin(
        raw[words.ends[line_ends[1:] - 1] - 1], list(SENTENCE_TERMINATORS)
    )
    return {
        **{
            name: byte_freqs[:, list(byte_class)].sum(axis=1)
            for name, byte_class in BYTE_CLASSES.items()
        },
        "byte_entropy": -(
            byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))
        ).sum(axis=1),
        "words": words.counts,
        "word_length": word_mean(word_lengths),
        "word_length_variance": word_mean(word_lengths**2)
        - word_mean(word_lengths) ** 2,
        "one_byte_words": word_mean(word_lengths == 1),
        "long_words": word_mean(word_lengths > LONG_WORD_BYTES),
        "stutters": per_word(adjacent_repeats),
        "repeated_words": duplicate_ngram_ratio(1),
        "repeated_phrases": duplicate_ngram_ratio(4),
        "line_length": words.counts / line_counts,
        "short_lines": group_sums(np.diff(line_ends) <= SHORT_LINE_WORDS, line_bounds)
        / line_counts,
        "sentence_lines": group_sums(is_sentence, line_bounds) / line_counts,
    }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting: GradientBoosting = GradientBoosting(),
) -> TreeEnsemble:
    """Train on the ``labels`` (``doc_id``, ``quality`` 0 or 1) of at most ``max_examples`` texts.

    Texts are sampled by a hash of the id, and only their features are collected to the driver.
    Labels with a null field or no matching document are ignored, and multiple labels for one id are
    averaged. With no usable labels, the model scores every text 0.5.
    """
    mean_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(avg("quality").alias("label"))
    )
    label_sample = bounded_sample(mean_labels, xxhash64("doc_id"), max_examples)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in iter_text_slices(batches):
            features = list(_build_feature_matrix(batch["text"]))
            yield {
                "doc_id": batch["doc_id"],
                "label": batch["label"],
                "features": features,
            }

    labelled = join_by_id(
        select_text_columns(docs), label_sample, col("doc_id"), ["doc_id"]
    )
    featurized = map_batches(
        labelled, extract_features, "doc_id long, label double, features array<double>"
    )
    # An id may match any number of rows, so apply the sample limit again.
    sample = bounded_sample(
        featurized.distinct(), xxhash64("doc_id", "features"), max_examples
    )
    examples = sample.toArrow().sort_by("doc_id")
    features = np.array(examples["features"].to_numpy().tolist())
    return boosting.fit(features, examples["label"].to_numpy())


def quality_score(
    spark: SparkSession, model: TreeEnsemble, text: Column | str = "text"
) -> Column:
    """Return the probability that a text is high quality. A null text is scored as empty."""

    def score_texts(texts: pa.Array) -> np.ndarray:
        scores = np.zeros(len(texts))
        for start, end in iter_slice_bounds(texts):
            scores[start:end] = model.predict(_build_feature_matrix(texts[start:end]))
        return scores

    return make_arrow_udf(spark, score_texts, "double")(text)


def drop_low_quality(
    docs: DataFrame, model: TreeEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the documents whose text scores at least ``min_score``."""
    return docs.filter(quality_score(docs.sparkSession, model) >= min_score)


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values()))
