"""Exact near-duplicate vector detection using dual cover tree traversal (Beygelzimer, Kakade and Langford, 2006).

Each node has a centre and a radius that covers its vectors. A node pair is pruned if its minimum possible distance
exceeds the threshold, and fully linked if its maximum possible distance is within it. Only the remaining pairs are
refined, so a large group of duplicates is never expanded into individual pairs.

The upper levels are DataFrames, which Spark splits and traverses with joins. Their leaves are cells of a few
megabytes, whose subtrees are traversed within tasks. Pruning depends on the data: uniformly distributed
high-dimensional vectors require comparing all pairs of cells, using blocked matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from basinrank.llm.arrays import (
    to_list_array,
    list_array_to_matrix,
    counts_to_offsets,
    group_sums,
)
from basinrank.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    Level,
    chord,
    build_tree_order,
    link_trees,
    build_epsilon_net,
)
from basinrank.llm.frames import Batches, deduplicate_by_key, map_batches, union_all
from basinrank.llm.graph import smallest_reachable
from basinrank.operators.lookup import join_skewed
from basinrank.sources.scratch import checkpoint_as_table

CELL_BYTES = 4 * 2**20
MAX_CENTRES = 128
# A node whose radius is at most this fraction of the distance threshold is hashed into cells without further splits.
_TIGHT_RADIUS_RATIO = 1 / 16
_UNIT_DIAMETER = 2.0


def find_near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.95
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each vector.

    Two ``embedding`` values are linked if their double-precision cosine similarity is at least ``min_cosine``. The
    search is exact. ``n_links`` counts a vector's direct links, ``component_id`` is the smallest id in its connected
    component, and ``kept`` is true for the vector with that id.

    Null, empty and zero vectors, and those with a null or non-finite element, have no links. Vectors of different
    dimensions are never linked. Rows with a null ``vec_id`` are dropped, duplicate ids are resolved by keeping
    the greatest vector, and other columns are ignored. Empty input produces empty output.
    """
    if not -1 < min_cosine < 1:
        raise ValueError("min_cosine must lie strictly between -1 and 1")
    vectors = vectors.select(
        "vec_id", col("embedding").cast("array<double>").alias("embedding")
    )
    vectors = deduplicate_by_key(vectors, "vec_id", "embedding")
    points = checkpoint_as_table(
        map_batches(vectors, _normalize_vectors, "vec_id long, point array<double>")
    )
    points, candidate_pairs, fully_linked_pairs = _traverse_upper_levels(
        points, float(chord(min_cosine))
    )
    links = _links_from_leaf_pairs(points, candidate_pairs, min_cosine).unionByName(
        _links_from_fully_linked_pairs(points, fully_linked_pairs)
    )
    links = checkpoint_as_table(links)

    link_counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    components = smallest_reachable(
        links.select(col("vec_id").alias("left"), col("reaches").alias("right"))
    )
    linked_vectors = link_counts.join(
        components.withColumnRenamed("node", "vec_id"), "vec_id"
    )
    component_id = coalesce("component", "vec_id")
    return vectors.join(linked_vectors, "vec_id", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _normalize_vectors(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        lengths = batch["embedding"].value_lengths().fill_null(0).to_numpy()
        values = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
        # Scale by the maximum absolute value first so that squaring cannot overflow. Nulls are NaN here.
        max_abs = np.zeros(len(lengths))
        max_abs[lengths > 0] = np.maximum.reduceat(
            np.abs(values), counts_to_offsets(lengths)[:-1][lengths > 0]
        )
        is_valid = np.isfinite(max_abs) & (max_abs > 0)
        values = values[np.repeat(is_valid, lengths)]
        lengths = lengths[is_valid]
        values /= np.repeat(max_abs[is_valid], lengths)
        values /= np.repeat(
            np.sqrt(group_sums(values * values, counts_to_offsets(lengths))), lengths
        )
        yield batch["vec_id"].filter(is_valid), to_list_array(
            values, counts_to_offsets(lengths)
        )


def _with_cell_counts(nodes: DataFrame) -> DataFrame:
    """Add a ``cells`` column with the number of cells needed to hold each node's vectors."""
    vectors_per_cell = greatest(floor(CELL_BYTES / 8 / size("centre")), lit(2))
    return nodes.withColumn("cells", ceil(col("size") / vectors_per_cell))


def _assign_cells(points: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the points of the given nodes, each assigned by hash to a ``cell`` within its node."""
    joined = join_skewed(
        points, nodes.select("node", "size", "cells"), ["node"], "size"
    )
    return joined.select(
        "vec_id",
        "point",
        "path",
        "node",
        pmod(xxhash64("vec_id"), col("cells")).alias("cell"),
    )


def _explode_cells(cell_count_col: str) -> Column:
    return explode(sequence(lit(0), col(cell_count_col) - 1))


def _traverse_upper_levels(
    points: DataFrame, max_distance: float
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split nodes until each fits in one cell or has a small enough radius, refining node pairs at each level.

    Returns the points with their leaf ``node``, ``cell`` and ``path`` from the root, the candidate leaf pairs
    still to compare, and the fully linked node pairs. There is one root per vector dimension.
    """
    points = points.withColumn("node", size("point").cast("long")).withColumn(
        "path", array("node")
    )
    nodes = points.groupBy("node").agg(
        count("*").alias("size"), F.min("vec_id").alias("first")
    )
    nodes = nodes.withColumn("centre", array_repeat(lit(0.0), col("node").cast("int")))
    nodes = checkpoint_as_table(
        _with_cell_counts(nodes.withColumn("radius", lit(_UNIT_DIAMETER)))
    )
    node_summary = struct("size", "node", "first", "cells")
    pairs = nodes.select(node_summary.alias("a"), node_summary.alias("b"))
    leaf_point_dfs = []
    fully_linked_dfs = [pairs.limit(0)]
    needs_split = (col("cells") > 1) & (
        col("radius") > max_distance * _TIGHT_RADIUS_RATIO
    )
    while not nodes.filter(needs_split).isEmpty():
        leaf_nodes = nodes.filter(~needs_split)
        leaf_point_dfs.append(_assign_cells(points, leaf_nodes))
        points, children = _split_nodes(points, nodes.filter(needs_split))
        nodes = checkpoint_as_table(
            children.unionByName(leaf_nodes.withColumn("parent", col("node")))
        )
        refined_pairs = checkpoint_as_table(
            _refine_node_pairs(
                pairs,
                nodes.select("parent", "centre", "radius", node_summary.alias("node")),
                max_distance,
            )
        )
        fully_linked_dfs.append(refined_pairs.filter("is_whole").select("a", "b"))
        pairs = refined_pairs.filter(~col("is_whole")).select("a", "b")
    return (
        union_all([*leaf_point_dfs, _assign_cells(points, nodes)]),
        pairs,
        union_all(fully_linked_dfs),
    )


def _split_nodes(points: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split nodes into children whose centres form an epsilon-net, at half the radius, over a sample of points.

    Points within half the radius of their nearest centre form one child and those beyond it form another, so every
    point is indexed regardless of the sample. Child radii are then computed from all points.
    """
    members = join_skewed(points, nodes.drop("centre", "parent"), ["node"], "size")
    is_sampled = pmod(xxhash64("node", "vec_id"), col("size")) < least(
        2 * col("cells"), lit(MAX_CENTRES)
    )
    sampled_points = checkpoint_as_table(
        members.filter(is_sampled | (col("vec_id") == col("first"))).drop("path")
    )

    def assign_nearest_centre(cell: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("vec_id")
        centres = list_array_to_matrix(candidates["point"])
        radius = candidates["radius"][0].as_py() / 2
        net_indices = np.unique(build_epsilon_net(centres, radius))
        cosines = (
            cell["point"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, centres.shape[1])
            @ centres[net_indices].T
        )
        distances = chord(cosines.max(axis=1))
        cell = cell.drop_columns("cell").append_column(
            "by", candidates["vec_id"].take(net_indices[cosines.argmax(axis=1)])
        )
        return cell.append_column("distance", [distances]).append_column(
            "is_near", [distances <= radius]
        )

    candidates_by_cell = sampled_points.withColumn(
        "cell", _explode_cells("cells")
    ).groupBy("node", "cell")
    schema = "vec_id long, point array<double>, path array<long>, node long, by long, distance double, is_near boolean"
    assigned = (
        _assign_cells(points, nodes)
        .groupBy("node", "cell")
        .cogroup(candidates_by_cell)
        .applyInArrow(assign_nearest_centre, schema)
    )
    assigned = assigned.withColumns(
        {"parent": col("node"), "node": xxhash64("node", "by", "is_near")}
    )
    assigned = checkpoint_as_table(
        assigned.withColumn("path", array_append("path", col("node")))
    )
    children = assigned.groupBy("parent", "node", "by").agg(
        count("*").alias("size"),
        F.min("vec_id").alias("first"),
        F.max("distance").alias("radius"),
    )
    centres = sampled_points.select(
        col("vec_id").alias("by"), col("point").alias("centre")
    )
    return assigned.select(*points.columns), _with_cell_counts(
        children.join(centres, "by").drop("by")
    )


def _refine_node_pairs(
    pairs: DataFrame, children: DataFrame, max_distance: float
) -> DataFrame:
    """Return the child pairs that may contain a link, with ``is_whole`` marking the fully linked ones."""
    child_pairs = pairs.select(
        col("a.node").alias("parent_a"), col("b.node").alias("parent_b")
    )
    for side in "ab":
        side_children = children.toDF(
            f"parent_{side}", f"centre_{side}", f"radius_{side}", side
        )
        child_pairs = child_pairs.join(side_children, f"parent_{side}")
    unique_pairs = child_pairs.filter(
        (col("parent_a") != col("parent_b")) | (col("a.node") <= col("b.node"))
    )
    squared_diffs = zip_with("centre_a", "centre_b", lambda x, y: (x - y) * (x - y))
    pair_distances = unique_pairs.withColumn(
        "distance", sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    )
    radius_sum = col("radius_a") + col("radius_b") + DISTANCE_TOLERANCE
    candidate_pairs = pair_distances.filter(
        col("distance") - radius_sum <= max_distance
    )
    return candidate_pairs.select(
        "a", "b", (col("distance") + radius_sum <= max_distance).alias("is_whole")
    )


def _links_from_fully_linked_pairs(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return per-vector ``n_links`` for fully linked node pairs, and enough ``reaches`` edges to connect them."""
    is_self_pair = col("a.node") == col("b.node")
    directed_pairs = pairs.union(pairs.filter(~is_self_pair).select("b", "a"))
    link_counts = directed_pairs.groupBy("a.node", "a.size", "a.first").agg(
        F.sum(col("b.size") - is_self_pair.cast("long")).alias("n_links")
    )
    members = join_skewed(
        points.select("vec_id", explode("path").alias("node")),
        link_counts,
        ["node"],
        "size",
    )
    inter_node_edges = pairs.select("a.first", lit(0), "b.first")
    return members.select("vec_id", "n_links", col("first").alias("reaches")).union(
        inter_node_edges
    )


def _links_from_leaf_pairs(
    points: DataFrame, pairs: DataFrame, min_cosine: float
) -> DataFrame:
    """Return per-vector ``n_links`` and ``reaches`` for candidate leaf pairs by traversing their cells' subtrees."""

    def build_subtree(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("vec_id")
        matrix = list_array_to_matrix(cell["point"])
        order, depths = build_tree_order(matrix)
        arrays = {
            "ids": cell["vec_id"].to_numpy()[order],
            "points": matrix[order],
            "depths": depths,
        }
        serialized_tree = {name: [values.tobytes()] for name, values in arrays.items()}
        return pa.table(
            {"node": cell["node"][:1], "cell": cell["cell"][:1], **serialized_tree}
        )

    schema = "node long, cell long, ids binary, points binary, depths binary"
    trees = (
        points.select("node", "cell", "vec_id", "point")
        .groupBy("node", "cell")
        .applyInArrow(build_subtree, schema)
    )
    trees = checkpoint_as_table(trees).select(
        "node", "cell", struct("ids", "points", "depths")
    )
    # Join the smaller cell first, because the first side is shuffled once for every cell it is paired with.
    cell_pairs = pairs.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    for side in "ab":
        cell_pairs = cell_pairs.select("*", col(f"{side}.node").alias(f"node_{side}"))
        cell_pairs = cell_pairs.withColumn(
            f"cell_{side}", _explode_cells(f"{side}.cells")
        ).drop(side)
    cell_pairs = cell_pairs.filter(
        (col("node_a") != col("node_b")) | (col("cell_a") <= col("cell_b"))
    )
    for side in "ab":
        side_trees = trees.toDF(f"node_{side}", f"cell_{side}", side).hint("merge")
        cell_pairs = cell_pairs.join(side_trees, [f"node_{side}", f"cell_{side}"])
    kernel = partial(_link_cells, min_cosine)
    return map_batches(
        cell_pairs.select("a", "b"), kernel, "vec_id long, n_links long, reaches long"
    )


def _link_cells(min_cosine: float, batches: Batches) -> Iterator[tuple]:
    def deserialize_tree(tree: pa.StructScalar) -> tuple[np.ndarray, list[Level]]:
        ids = np.frombuffer(tree["ids"].as_py(), np.int64)
        points = np.frombuffer(tree["points"].as_py()).reshape(len(ids), -1)
        return ids, Level.all_of(points, np.frombuffer(tree["depths"].as_py(), np.int8))

    for batch in batches:
        for (left_ids, left_tree), (right_ids, right_tree) in zip(
            map(deserialize_tree, batch["a"]), map(deserialize_tree, batch["b"])
        ):
            ids = np.concatenate((left_ids, right_ids))
            n_links, roots = link_trees(left_tree, right_tree, min_cosine)
            if left_ids[0] == right_ids[0]:
                # Comparing a cell with itself finds every link twice and matches each vector with itself.
                n_links = n_links[: len(left_ids)] - 1
            linked_indices = np.flatnonzero(n_links)
            yield ids[linked_indices], n_links[linked_indices], ids[
                roots[linked_indices]
            ]
