"""Prepare training data: apply one operator to Parquet tables or WARC files."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pagetide.llm import (
    credentials,
    decontamination,
    jaccard,
    neighbours,
    packing,
    quality,
    sharding,
    substrings,
    urls,
    warc,
)
from pagetide.session import build_session


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove paragraphs and passages that already appear in an earlier document."""
    return substrings.remove_repeats(docs)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = jaccard.THRESHOLD
) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return jaccard.drop_near_duplicates(docs, threshold)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, benchmark)


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a quality classifier on the labels and drop the documents it rejects."""
    return quality.drop_low_quality(docs, quality.fit_quality_model(docs, labels))


def redact_secrets(
    docs: DataFrame, owner: str = "source", repository: str = "doc_id"
) -> DataFrame:
    """Replace secrets with a placeholder. --owner and --repository name the ownership columns."""
    return credentials.redact_secrets(docs, credentials.Ownership(owner, repository))


def judge_urls(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Train a classifier on labelled URLs and add its prediction to each page."""
    return urls.judge_urls(pages, urls.fit_url_model(labelled))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20
) -> DataFrame:
    """Find the top-k vectors by inner product for each query."""
    return neighbours.find_nearest_neighbours(vectors, queries, k)


def pack(
    docs: DataFrame, tokenizer: str, capacity: int = packing.CAPACITY
) -> DataFrame:
    """Tokenize documents and pack them into padded sequences."""
    return packing.assemble_sequences(
        packing.pack_documents(docs, tokenizer, capacity), capacity
    )


def shard(docs: DataFrame, output: str, shards: int = 16) -> None:
    """Write documents to shards balanced by byte size."""
    sharding.write_shards(sharding.assign_shards(docs, shards), output)


def derive_warc(spark: SparkSession, archives: str, output: str) -> None:
    """Extract and write metadata and plain text from WARC response records."""
    warc.write_archives(
        warc.derive_records(warc.read_archives(spark, archives)), output
    )


COMMANDS = (
    derive_warc,
    judge_urls,
    drop_low_quality,
    drop_near_duplicates,
    remove_repeats,
    drop_contaminated,
    redact_secrets,
    pack,
    shard,
    nearest_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Its parameters map to CLI options, with DataFrames passed as Parquet paths."""
    parser = argparse.ArgumentParser(prog="pagetide.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in COMMANDS:
        _add_subcommand(subparsers, command)
    args = parser.parse_args(argv)

    spark = build_session(f"pagetide {args.command.__name__}")
    values = vars(args) | {"spark": spark}
    command_args = [
        (
            spark.read.parquet(values[name])
            if parameter.annotation == "DataFrame"
            else values[name]
        )
        for name, parameter in inspect.signature(args.command).parameters.items()
    ]
    if (result_df := args.command(*command_args)) is not None:
        result_df.write.parquet(args.output)


def _add_subcommand(choices, command: Callable) -> None:
    name = command.__name__.replace("_", "-")
    parser = choices.add_parser(name, help=command.__doc__, description=command.__doc__)
    parser.set_defaults(command=command)
    for parameter in inspect.signature(command).parameters.values():
        if (default := parameter.default) is not parameter.empty:
            parser.add_argument(
                f"--{parameter.name}", type=type(default), default=default
            )
        elif parameter.name not in ("spark", "output"):
            parser.add_argument(f"--{parameter.name}", required=True, metavar="PATH")
    parser.add_argument("--output", required=True, metavar="PATH", help="a new folder")


if __name__ == "__main__":
    main()
