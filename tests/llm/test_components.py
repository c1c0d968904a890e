"""Tests for connected components against a depth-first search reference."""

import random

from pagetide.llm import components
from tests.llm.support import component_roots


def test_chunked_edges_produce_same_components_as_full_graph(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_CHUNK", 150)
    rng = random.Random(0)
    edges = [(rng.randrange(-500, 500), rng.randrange(-500, 500)) for _ in range(300)]
    edges += [(2**62, leaf) for leaf in range(1000, 1100)] + [(7, 7)]
    roots = component_roots({node for edge in edges for node in edge}, edges)
    actual = components.find_connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
