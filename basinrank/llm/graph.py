"""Connected components, each labelled with its smallest node id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from basinrank.llm.frames import Batches, map_batches
from basinrank.operators.components import connected_components
from basinrank.operators.lookup import join_skewed
from basinrank.sources.scratch import checkpoint_as_table

EDGES_SCHEMA = "left long, right long"
# This many edges take up 4 MB, less than a single task handles in any shuffle.
MAX_TASK_LINKS = 2**18


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``left``-``right`` edges with its smallest reachable node, as ``component``.

    The edges are counted eagerly. Small graphs run in a single task; larger ones use distributed graph contraction.
    """
    edges = checkpoint_as_table(edges.filter(col("left") != col("right")))
    if edges.count() <= MAX_TASK_LINKS:
        return checkpoint_as_table(
            map_batches(
                edges.coalesce(1), _local_components, "node long, component long"
            )
        )
    members = connected_components(edges)
    component_stats = members.groupBy("component").agg(
        F.min("node").alias("smallest"), count("*").alias("size")
    )
    labelled_nodes = join_skewed(members, component_stats, ["component"], "size")
    return checkpoint_as_table(
        labelled_nodes.select("node", col("smallest").alias("component"))
    )


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into a copy of the union-find array ``roots``, which maps each index to its component's smallest."""
    roots = roots.copy()
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
    return roots


def _local_components(batches: Batches) -> Iterator[tuple]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        nodes, endpoints = np.unique(
            [edges["left"].to_numpy(), edges["right"].to_numpy()], return_inverse=True
        )
        yield nodes, nodes[
            merge_roots(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        ]
