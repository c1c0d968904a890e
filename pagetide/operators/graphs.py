"""Iterative join-based graph algorithms, checkpointed so executor loss costs only one iteration."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
)

from pagetide.operators.joins import lookup_join
from pagetide.session import checkpoint_with_metrics


def resolve_link_chains(links: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Resolve link chains to their final targets by pointer jumping, in O(log length) iterations.

    ``links`` has one row per ``node``, with its ``target`` and an ``ended`` flag that is true if
    the target is known to be terminal. ``scope_cols`` are part of the node key. The result has the
    final ``target`` and the ``hops`` to it; ``ended`` is false if the path runs into a cycle.

    Each iteration replaces a target with that target's target. The shortest unresolved acyclic
    path always resolves, so once an iteration resolves none, all remaining paths lead to cycles.
    """
    paths = links.select(
        *scope_cols, "node", "target", "ended", lit(1).cast("long").alias("hops")
    )
    paths, metrics = checkpoint_with_metrics(paths, ended=count_if("ended"))
    total_bytes, resolved_dfs = metrics["bytes"], []
    made_progress = True
    while made_progress and metrics["ended"] < metrics["count"]:
        next_hops = reduce(DataFrame.union, resolved_dfs, paths).select(
            *scope_cols,
            col("node").alias("target"),
            struct("target", "ended", "hops").alias("next"),
        )
        resolved_dfs.append(paths.filter("ended"))
        joined = lookup_join(
            paths.filter("NOT ended"),
            next_hops,
            [*scope_cols, "target"],
            "left",
            lookup_bytes=total_bytes,
            fact_rows=metrics["count"] - metrics["ended"],
        )
        is_terminal = isnull("next")
        paths = joined.select(
            *scope_cols,
            "node",
            when(is_terminal, col("target"))
            .otherwise(col("next.target"))
            .alias("target"),
            (is_terminal | col("next.ended")).alias("ended"),
            (col("hops") + coalesce("next.hops", lit(0))).alias("hops"),
        )
        paths, metrics = checkpoint_with_metrics(paths, ended=count_if("ended"))
        made_progress = metrics["ended"] > 0
    return reduce(DataFrame.union, resolved_dfs, paths)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with ``root``, its component's lowest node.

    Root nodes are omitted. Each round links every node to its lowest neighbour, contracts each
    resulting tree into its root, and recurses on the smaller graph. The number of nodes with
    edges at least halves every two rounds.
    """
    edges, metrics = checkpoint_with_metrics(
        edges.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
        .distinct()
    )
    if not metrics["count"]:
        return edges.toDF("node", "root")

    def map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
        joined = lookup_join(
            df, roots.toDF(column, "_root"), [column], "left", metrics["bytes"]
        )
        return joined.withColumn(column, coalesce("_root", column)).select(*df.columns)

    parent_links = edges.groupBy(col("a").alias("node")).agg(
        F.min("b").alias("target"), lit(False).alias("ended")
    )
    trees = resolve_link_chains(parent_links).select(
        "node", col("target").alias("root")
    )
    components = connected_components(
        map_to_roots(map_to_roots(edges, "a", trees), "b", trees)
    )
    return map_to_roots(trees, "root", components).union(components)
