"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from basinrank.operators.lookup import join_skewed
from basinrank.sources.scratch import pin, checkpoint_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected ``left``-``right`` edges to a ``component``, identified by one member.

    In each iteration, every node merges into the lowest-hash node among itself and its neighbours,
    and the edges are relabelled accordingly. This removes a constant fraction of the nodes each time,
    so even a long chain converges in a logarithmic number of iterations, and the edge table never
    grows. High-degree nodes are handled with an aggregation and a salted join, never by collecting
    their neighbours. Nodes that have only self-loops are excluded.
    """
    edges = checkpoint_as_table(_deduplicate_edges(edges))
    mappings = []
    for iteration in count():
        if edges.isEmpty():
            break
        mapping = _merge_with_neighbours(edges, iteration)
        mappings.append(mapping)
        edges = checkpoint_as_table(
            _deduplicate_edges(
                _relabel_nodes(_relabel_nodes(edges, "left", mapping), "right", mapping)
            )
        )
    if not mappings:
        return edges.toDF("node", "component")

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = checkpoint_as_table(
            _relabel_nodes(mapping, "component", components)
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    non_loops = edges.filter(col("left") != col("right"))
    return non_loops.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    ).distinct()


def _merge_with_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    candidates = (
        struct(xxhash64(lit(iteration), side).alias("hash"), col(side).alias("node"))
        for side in edges.columns
    )
    endpoints = edges.select(
        explode(array("left", "right")).alias("node"), least(*candidates).alias("best")
    )
    mapping = pin(
        endpoints.groupBy("node").agg(F.min("best")["node"].alias("component"))
    )
    # One round of pointer jumping shortens chains further at the cost of one extra join.
    return checkpoint_as_table(_relabel_nodes(mapping, "component", mapping))


def _relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmatched nodes unchanged."""
    joined_df = join_skewed(
        df, components.toDF(column, "_component"), [column], how="left"
    )
    return joined_df.withColumn(column, coalesce("_component", column)).select(
        *df.columns
    )
