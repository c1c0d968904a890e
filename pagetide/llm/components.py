"""Connected components of a graph given as edges between integer ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from pagetide.llm.tasks import iter_array_chunks, map_batches
from pagetide.operators.graphs import connected_components
from pagetide.operators.joins import lookup_join
from pagetide.session import checkpoint, checkpoint_with_metrics

LINKS_PER_CHUNK = 2**18


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to ``root``, the lowest id in its component.

    Root nodes are omitted. Each chunk of edges is first contracted to star graphs with the same
    connectivity, which shortens paths and saves most iterations of the distributed algorithm.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        edges = (np.column_stack(batch.columns) for batch in batches)
        for chunk in iter_array_chunks(edges, LINKS_PER_CHUNK):
            yield dict(
                zip("ab", _find_local_components(np.concatenate(chunk)), strict=True)
            )

    links, metrics = checkpoint_with_metrics(links.select("a", "b"))
    if not metrics["count"]:
        return links.toDF("node", "root")
    chunked = links.coalesce(-(-metrics["count"] // LINKS_PER_CHUNK))
    return checkpoint(
        connected_components(map_batches(chunked, contract_edges, "a long, b long"))
    )


def with_component_root(
    df: DataFrame, roots: DataFrame, node: str, name: str
) -> DataFrame:
    """Add column ``name`` with the root of ``node``, or the node itself if not in ``roots``."""
    joined = lookup_join(df, roots.toDF(node, "_root"), [node], "left")
    return joined.withColumn(name, coalesce("_root", node)).drop("_root")


def _find_local_components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes in ``edges`` and the lowest id in each node's component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    endpoints = endpoints.reshape(-1, 2)
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(parents, endpoints.max(axis=1), endpoints.min(axis=1))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    return nodes, nodes[parents]
