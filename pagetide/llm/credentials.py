"""Secret detection that separates live credentials from examples by ownership across the corpus.

A live credential appears under a single owner, though possibly in many of their repositories. A
value from documentation or tests appears under many owners and in different texts. Only hashes of
the values are shuffled or returned.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    count_distinct,
    isnotnull,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from pagetide.llm.documents import (
    sanitize_utf8,
    unique_column_name,
    text_hash,
    select_text_columns,
    join_findings,
)
from pagetide.llm.tasks import make_arrow_udf, map_batches, iter_text_slices
from pagetide.operators.joins import lookup_join
from pagetide.session import checkpoint

# Assignments, access keys and long hex strings. The first capture group is the secret.
BASE_PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
    r"([A-Za-z0-9+/_.=-]+)",
    "access": r"(AKIA[A-Z0-9]{12,})",
    "hex": r"([0-9a-f]{32,})",
}
# Vendor-prefixed tokens, bearer tokens, and passwords in URLs.
EXTRA_PATTERNS = {
    "vendor": r"\b((?:gh[opsu]_|glpat-|xox[abp]-|sk[-_]|AIza)[A-Za-z0-9_-]{16,})",
    "bearer": r"Bearer +([A-Za-z0-9+/_.=-]{16,})",
    "url": r"://[^\s/:@]+:([^\s/@]+)@",
}
PATTERNS = BASE_PATTERNS | EXTRA_PATTERNS
MIN_SECRET_CHARS = 8
# Keywords that mark a value as a placeholder rather than a real secret.
PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|changeme|placeholder|your|xxxx", re.IGNORECASE
)
REDACTION_MARKER = "<SECRET>"

_ANY_PATTERN = "|".join(PATTERNS.values())
_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in PATTERNS.items()
}


@dataclass(frozen=True)
class Ownership:
    """Document ownership columns and thresholds for classifying secrets.

    A value is an "example" if it has at least ``example_owners`` owners and appears in at least
    ``example_repositories`` repositories. Otherwise it is "live" if it has at least ``min_entropy``
    bits per character and is not a placeholder. All other values are "weak". Null counts as a
    single owner or repository.

    A value's repository count is capped at the number of distinct texts that contain it, so copies
    of a document don't cause a leaked secret to be classified as an example.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5
    min_entropy: float = 2.5


def find_secrets(docs: DataFrame, ownership: Ownership = Ownership()) -> DataFrame:
    """Add a ``secrets`` column of findings, sorted by ``start`` and then by pattern order.

    Each finding has a ``kind``, the value's ``start`` and ``end`` offsets in code points, its
    ``sha256``, its ``owners`` and ``repositories`` counts, and a ``verdict``. ``match_start`` is
    the offset of the full match, such as the keyword of an assignment. Matches of the same kind
    are leftmost and non-overlapping. Null or empty texts get an empty array.
    """
    joined, secrets_col = join_findings(
        docs, _aggregate_findings(docs, ownership), col("secrets")
    )
    return joined.withColumn("secrets", coalesce(secrets_col, array())).drop(
        secrets_col
    )


def redact_secrets(
    docs: DataFrame, ownership: Ownership = Ownership(), keep_examples: bool = False
) -> DataFrame:
    """Replace the secrets detected by ``find_secrets`` with a redaction marker, keeping all rows.

    Overlapping or adjacent findings share one marker. Null texts and texts with no findings are
    unchanged.
    """
    to_redact = F.filter(
        "secrets", lambda x: (x.verdict != "example") | (not keep_examples)
    )
    spans = transform(to_redact, lambda x: array(x.start, x.end))
    joined, spans_col = join_findings(docs, _aggregate_findings(docs, ownership), spans)
    redact_udf = make_arrow_udf(docs.sparkSession, _redact_spans, "string")
    redacted_col = unique_column_name(joined, "edit")
    return (
        joined.withColumn(
            redacted_col,
            redact_udf(when(isnotnull(spans_col), sanitize_utf8("text")), spans_col),
        )
        .withColumn("text", coalesce(redacted_col, "text"))
        .drop(spans_col, redacted_col)
    )


def _aggregate_findings(docs: DataFrame, ownership: Ownership) -> DataFrame:
    """Return the sorted ``secrets`` for each (``doc_id``, ``text_hash``) with findings."""
    candidates = checkpoint(_scan_candidates(docs, ownership))
    # Each step uses map-side aggregation, so even a value in a third of all rows causes no skew.
    ownership_counts = (
        candidates.select("sha256", "owner", "repository")
        .distinct()
        .groupBy("sha256", "owner")
        .count()
        .groupBy("sha256")
        .agg(F.count("*").alias("owners"), F.sum("count").alias("repositories"))
    )
    text_counts = candidates.groupBy("sha256").agg(
        count_distinct("text_hash").alias("texts")
    )
    secret_stats = ownership_counts.join(text_counts, "sha256").select(
        "sha256", "owners", least("repositories", "texts").alias("repositories")
    )
    is_example = (col("owners") >= ownership.example_owners) & (
        col("repositories") >= ownership.example_repositories
    )
    verdict = (
        when(is_example, "example").when(col("looks_live"), "live").otherwise("weak")
    )
    precedence = array_position(lit(list(PATTERNS)), col("kind")).alias("precedence")
    sort_fields = "start", precedence, "end", "match_start"
    finding = struct(
        *sort_fields, "kind", "verdict", "sha256", "owners", "repositories"
    )
    sorted_findings = sort_array(collect_set(finding))
    return (
        lookup_join(candidates, secret_stats, ["sha256"])
        .withColumn("verdict", verdict)
        .groupBy("doc_id", "text_hash")
        .agg(
            transform(sorted_findings, lambda x: x.dropFields("precedence")).alias(
                "secrets"
            )
        )
    )


def _scan_candidates(docs: DataFrame, ownership: Ownership) -> DataFrame:
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        for batch in iter_text_slices(batches):
            # A single Arrow regex pass filters out nearly all texts before they reach Python.
            candidates = batch.filter(
                pc.match_substring_regex(batch["text"], _ANY_PATTERN)
            )
            yield [
                row | match
                for row in candidates.to_pylist()
                for match in _iter_matches(row.pop("text"), ownership.min_entropy)
            ]

    def hash_column(column: str) -> Column:
        return xxhash64(col(column).cast("string"))

    texts = select_text_columns(
        docs,
        text_hash=text_hash(),
        owner=hash_column(ownership.owner),
        repository=hash_column(ownership.repository),
    )
    return map_batches(
        texts,
        scan_batches,
        "doc_id long, text_hash long, owner long, repository long, "
        "kind string, start long, end long, match_start long, sha256 string, looks_live boolean",
    )


def _iter_matches(text: str, min_entropy: float) -> Iterator[dict]:
    for kind, pattern in _COMPILED_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(value := match[1]) >= MIN_SECRET_CHARS:
                yield {
                    "kind": kind,
                    "start": match.start(1),
                    "end": match.end(1),
                    "match_start": match.start(),
                    "sha256": hashlib.sha256(value.encode()).hexdigest(),
                    "looks_live": _entropy(value) >= min_entropy
                    and not PLACEHOLDER_PATTERN.search(value),
                }


def _entropy(value: str) -> float:
    probs = (count / len(value) for count in Counter(value).values())
    return -sum(p * math.log2(p) for p in probs)


def _redact_spans(texts: pa.Array, spans: pa.Array) -> np.ndarray:
    redacted = np.full(len(texts), None)
    for row in np.flatnonzero(spans.is_valid()):
        text, segments, cursor = texts[row].as_py(), [], 0
        for start, end in spans[row].as_py():
            if start > cursor or not segments:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        redacted[row] = REDACTION_MARKER.join([*segments, text[cursor:]])
    return redacted
