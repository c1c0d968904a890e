"""Tests for the corpus operators' command-line interface."""

import os

import pytest

from pagetide.llm import __main__ as commands
from pagetide.llm.plans import TOKENIZER_NAME


@pytest.fixture
def run(spark, captures, tmp_path, monkeypatch):
    """Return a function that runs a command on the smallest sample corpus and reads its output."""
    monkeypatch.setattr(commands, "build_session", lambda name: spark)

    def run_command(name, *options):
        docs_path = f"{captures}/sf0.001/documents.parquet"
        output_path = str(tmp_path / name)
        commands.main([name, "--docs", docs_path, "--output", output_path, *options])
        return spark.read.parquet(output_path)

    return run_command


def test_options_are_passed_to_operator(run):
    assert {row.shard for row in run("shard", "--shards", "3").collect()} == {0, 1, 2}
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    sequences = run(
        "pack", "--tokenizer", tokenizer_path, "--capacity", "300"
    ).collect()
    assert max(sequence.length for sequence in sequences) == 300


def test_missing_table_argument_raises_usage_error(run, capsys):
    with pytest.raises(SystemExit):
        run("drop-contaminated")
    assert "--benchmark" in capsys.readouterr().err
