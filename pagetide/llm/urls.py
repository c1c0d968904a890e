"""Classify URLs using rules and logistic regression on character n-grams of the host and path."""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from pagetide.llm.boosting import sigmoid
from pagetide.llm.sampling import bounded_sample
from pagetide.llm.tasks import make_arrow_udf, iter_slice_bounds
from pagetide.llm.words import RollingHash, concat_utf8, ranges

NGRAM_LENGTHS = (3, 4, 5)
# The host and the path each have this many weights.
WEIGHTS_PER_PART = 2**17
MAX_EXAMPLES = 10_000
BLOCK_THRESHOLD = 0.5
# Group 1 captures the host and group 2 the path.
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and the path, or '' if absent."""
    host = coalesce(regexp_extract(url, URL_PARTS_PATTERN, 1), lit(""))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path without the query or fragment, or '' if absent."""
    return coalesce(regexp_extract(url, URL_PARTS_PATTERN, 2), lit(""))


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model over hashed n-grams, with "block" as the positive class."""

    weights: np.ndarray
    bias: float

    def predict(self, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
        """Return the probability that each (host, path) pair should be blocked."""
        logits = np.full(len(hosts), self.bias)
        for start, end in iter_slice_bounds(paths):
            rows, columns, values = _build_ngram_matrix(
                hosts[start:end], paths[start:end]
            )
            logits[start:end] += np.bincount(
                rows, values * self.weights[columns], end - start
            )
        return sigmoid(logits)


def fit_url_model(
    labelled_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    num_steps: int = 150,
    l2: float = 1e-5,
) -> UrlModel:
    """Fit on up to ``max_examples`` distinct (host, path) pairs from (``url``, ``blocked``) rows.

    Class weights are balanced. Null labels are ignored, and multiple labels for the same pair are
    averaged. If there are no labels, every score is 0.5, which blocks nothing.
    """
    examples_df = (
        labelled_df.filter("blocked IS NOT NULL")
        .groupBy(url_host("url").alias("host"), url_path("url").alias("path"))
        .agg(avg(col("blocked").cast("int")).alias("label"))
    )
    sample = bounded_sample(
        examples_df, xxhash64("host", "path"), max_examples
    ).toArrow()
    sample = sample.sort_by([("host", "ascending"), ("path", "ascending")])
    hosts, paths, labels = (column.combine_chunks() for column in sample.columns)
    if not len(labels):
        return UrlModel(np.zeros(2 * WEIGHTS_PER_PART, np.float32), 0.0)

    rows, columns, values = _build_ngram_matrix(hosts, paths)
    active_features, columns = np.unique(columns, return_inverse=True)
    pos_weights, neg_weights = (
        target / max(2 * target.sum(), 1)
        for target in (labels.to_numpy(), 1 - labels.to_numpy())
    )
    # Nesterov accelerated gradient descent, with the bias as the last weight. Row norms are
    # bounded, so a learning rate of 1 is stable.
    weights = lookahead = np.zeros(len(active_features) + 1)
    for step in range(num_steps):
        probs = sigmoid(
            np.bincount(rows, values * lookahead[columns], len(labels)) + lookahead[-1]
        )
        errors = neg_weights * probs - pos_weights * (1 - probs)
        gradient = np.append(
            np.bincount(columns, values * errors[rows], len(active_features)),
            errors.sum(),
        )
        weights, prev_weights = lookahead - gradient - l2 * lookahead, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)

    dense_weights = np.zeros(2 * WEIGHTS_PER_PART, np.float32)
    dense_weights[active_features] = weights[:-1]
    return UrlModel(dense_weights, float(weights[-1]))


def judge_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str] | None = None,
    threshold: float = BLOCK_THRESHOLD,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` columns based on ``url``.

    ``rules`` is a small set of manual overrides, such as ``{"example.com/de/": "block"}``. A rule
    matches by path prefix on its host and all subdomains, and the longest matching rule wins.
    If none matches, the verdict is "block" for scores above ``threshold`` and "allow" otherwise.
    A null URL, or one without ``://``, is scored with an empty host and path.
    """
    matched_rule = rule_verdict = lit(None).cast("string")
    for rule in sorted(rules or {}, key=lambda rule: (len(rule), rule)):
        if rules[rule] not in ("allow", "block"):
            raise ValueError(f"The rule {rule} must either allow or block")
        host, slash, path = rule.partition("/")
        host_matches = concat(lit("."), "host").endswith(f".{host.lower()}")
        rule_matches = host_matches & col("path").startswith(slash + path)
        matched_rule = when(rule_matches, rule).otherwise(matched_rule)
        rule_verdict = when(col("rule") == rule, rules[rule]).otherwise(rule_verdict)

    broadcast_model = pages_df.sparkSession.sparkContext.broadcast(model)
    score_udf = make_arrow_udf(
        pages_df.sparkSession,
        lambda *url_parts: broadcast_model.value.predict(*url_parts),
        "double",
    )
    model_verdict = when(col("block_score") > threshold, "block").otherwise("allow")
    return (
        pages_df.withColumns({"host": url_host("url"), "path": url_path("url")})
        .withColumns({"rule": matched_rule, "block_score": score_udf("host", "path")})
        .withColumn("verdict", coalesce(rule_verdict, model_verdict))
    )


def _build_ngram_matrix(hosts: pa.Array, paths: pa.Array) -> list[np.ndarray]:
    """Build a sparse matrix in COO format (rows, columns, values) with one entry per n-gram.

    The host and path are each scaled to about unit norm, so a long path cannot dominate the host.
    """
    entries = []
    for part_index, texts in enumerate((hosts, paths)):
        padded_bytes, bounds = concat_utf8(
            pc.binary_join_element_wise("\n", texts.cast("string"), "")
        )
        rolling_hash = RollingHash(
            np.frombuffer(padded_bytes, np.uint8).astype(np.uint64) + np.uint64(1)
        )
        counts = [
            np.maximum(np.diff(bounds) - length + 1, 0) for length in NGRAM_LENGTHS
        ]
        scales = np.maximum(sum(counts), 1) ** -0.5
        for length, count in zip(NGRAM_LENGTHS, counts, strict=True):
            rows = np.repeat(np.arange(len(texts)), count)
            hashes = rolling_hash.of(ranges(bounds[:-1], count), length) % np.uint64(
                WEIGHTS_PER_PART
            )
            entries.append(
                (
                    rows,
                    hashes.view(np.int64) + part_index * WEIGHTS_PER_PART,
                    scales[rows],
                )
            )
    return [np.concatenate(field) for field in zip(*entries, strict=True)]
