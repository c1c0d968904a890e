"""Bringing findings back to the rows of a corpus."""

import pytest
from pyspark.sql.functions import lit

from pagetide.llm.documents import text_hash, join_findings
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    with_colliding_columns,
)
from tests.support import to_multiset

ROWS = [
    (None, "a"),
    (None, None),
    (1, "a"),
    (1, "a"),
    (1, "b"),
    *((n, "c") for n in range(2, 99)),
]
JOIN_STRATEGIES = {
    "broadcast": [],
    "filtered shuffle": ["BROADCAST_BYTES"],
    "whole shuffle": ["BROADCAST_BYTES", "USEFUL_VALUES"],
}


@pytest.mark.parametrize("way", JOIN_STRATEGIES)
def test_a_finding_reaches_exactly_its_rows_by_every_way(spark, monkeypatch, way):
    for limit in JOIN_STRATEGIES[way]:
        monkeypatch.setattr(f"pagetide.llm.documents.{limit}", 0)
    docs = with_colliding_columns(documents(spark, ROWS))
    findings = documents(spark, [(None, "a"), (1, "a")]).withColumn(
        "text_hash", text_hash()
    )
    marked = [(*row, row[1] == "a" or None) for row in ROWS]

    for how, expected in {
        "left": marked,
        "inner": [row for row in marked if row[2]],
    }.items():
        joined, name = join_findings(docs, findings, lit(True), how)
        rows = joined.collect()
        assert to_multiset(
            (row.doc_id, row.text, row[name]) for row in rows
        ) == to_multiset(expected)
        assert_colliding_columns_preserved(rows)
    others = join_findings(docs, findings, lit(True), "anti")[0]
    assert to_multiset(others) == to_multiset(docs.filter("text IS DISTINCT FROM 'a'"))
