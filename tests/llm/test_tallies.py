"""Test shared hash counts against a pure Python reference."""

from collections import Counter

import numpy as np
import pytest

from pagetide.llm import tallies
from pagetide.llm.words import mix64


@pytest.mark.parametrize(("fan_out", "hops"), [(64, 1), (9, 2), (5, 3)])
def test_counts_are_exact_for_any_number_of_shuffle_hops(
    spark, monkeypatch, fan_out, hops
):
    rng = np.random.default_rng(0)
    # Each owner has token 0 plus 60 random tokens, about half of which are shared with other owners.
    tokens_by_owner = {
        owner: {0, *rng.integers(1, 25_000, 60).tolist()} for owner in range(300)
    }
    tokens_by_owner[300] = {10**6}
    owner_counts = Counter(
        token for tokens in tokens_by_owner.values() for token in tokens
    )
    shared_by_owner = {
        owner: [t for t in tokens if owner_counts[t] > 1]
        for owner, tokens in tokens_by_owner.items()
    }

    def extract_tokens(batches):
        for row in (row for batch in batches for row in batch.to_pylist()):
            tokens = np.array(row["tokens"], np.uint64)
            yield mix64(tokens + 1), np.full(len(tokens), row["owner"]), tokens % 63

    monkeypatch.setattr(tallies, "FAN_OUT", fan_out)
    monkeypatch.setattr(tallies, "CHUNK_ENTRIES", 500)
    rows = [(owner, sorted(tokens)) for owner, tokens in tokens_by_owner.items()]
    tokens_df = spark.createDataFrame(rows, "owner long, tokens array<long>")
    counts_df = tallies.count_shared_tokens(
        tokens_df, extract_tokens, owner_counts.total()
    )

    assert (
        counts_df._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow")
        == hops + 1
    )
    assert sorted(counts_df.collect()) == [
        (owner, len(tokens), sum({1 << token % 63 for token in tokens}))
        for owner, tokens in shared_by_owner.items()
        if tokens
    ]
