"""From raw documents to packed training sequences, in five stages.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` holds ``documents``, ``labels`` and ``benchmark`` as Parquet. Each stage reads the full
output of the previous stage and is checkpointed to shared storage before the next one starts.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from pagetide.llm.credentials import REDACTION_MARKER, redact_secrets
from pagetide.llm.decontamination import drop_contaminated
from pagetide.llm.jaccard import drop_near_duplicates
from pagetide.llm.plans import (
    pack_with_checksums,
    train_quality_model,
    read_corpus_table,
)
from pagetide.llm.quality import drop_low_quality
from pagetide.session import build_session, checkpoint_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``labels``. Null text counts as empty."""
    return drop_low_quality(docs, train_quality_model(spark, docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping each group's lowest id and all rows without words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any ``benchmark`` item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and update ``n_chars`` for redacted rows, keeping all rows."""
    redacted_length = when(col("text").contains(REDACTION_MARKER), length("text"))
    return redact_secrets(docs).withColumn(
        "n_chars", redacted_length.otherwise(col("n_chars"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each chunk with its token ids and position."""
    return pack_with_checksums(docs, "token_ids")


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
