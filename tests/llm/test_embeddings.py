"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from basinrank.llm import cover_tree, embeddings
from basinrank.llm.cover_tree import Level, chord, build_tree_order, link_trees
from basinrank.llm.embeddings import find_near_duplicate_vectors
from basinrank.sources.summaries import create_summary_df
from tests.llm.corpora import reference_connected_components
from tests.support import collect_by_key

SCHEMA = "vec_id long, embedding array<double>"


def unit(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def make_clustered_embeddings(dimensions: int) -> np.ndarray:
    """Generate scattered points, exact duplicates, and clusters from very tight to about as wide as the threshold."""
    rng = np.random.default_rng(dimensions)
    clusters = [rng.normal(size=(300, dimensions))]
    for size, spread in [
        (150, 0.0),
        (200, 0.05),
        (150, 0.22),
        (40, 0.3),
        (2, 0.2),
        (3, 0.2),
    ]:
        noise = rng.normal(size=(size, dimensions)) * spread / math.sqrt(dimensions)
        clusters.append(unit(rng.normal(size=(1, dimensions))) + noise)
    return rng.permutation(np.vstack(clusters))


def brute_force_deduplicate(points: np.ndarray) -> dict:
    adjacency = unit(points) @ unit(points).T >= 0.95
    component_ids = reference_connected_components(
        range(len(points)), zip(*np.nonzero(adjacency))
    )
    return {
        row: (adjacency[row].sum() - 1, component_ids[row], component_ids[row] == row)
        for row in component_ids
    }


def found(vectors_df) -> dict:
    return collect_by_key(
        find_near_duplicate_vectors(vectors_df),
        "n_links",
        "component_id",
        "kept",
        key="vec_id",
    )


@pytest.mark.parametrize("dimensions", [3, 64])
def test_links_match_brute_force(spark, dimensions):
    points = make_clustered_embeddings(dimensions)
    assert found(
        create_summary_df(spark, enumerate(points.tolist()), SCHEMA)
    ) == brute_force_deduplicate(points)


def test_finds_all_links_across_small_cells(spark, large_data_plans, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_BYTES", 60 * 8 * 8)
    points = make_clustered_embeddings(8)
    assert found(
        create_summary_df(spark, enumerate(points.tolist()), SCHEMA)
    ) == brute_force_deduplicate(points)


def test_levels_are_nested_and_their_radii_halve():
    points = unit(make_clustered_embeddings(3))
    order, depths = build_tree_order(points)
    levels = Level.all_of(points[order], depths)
    assert sorted(order) == list(range(len(points))) == levels[-1].bounds[:-1].tolist()
    for depth, (parent, child) in enumerate(zip(levels, levels[1:])):
        assert set(parent.bounds) <= set(child.bounds)
        assert child.radii.max() <= 2.0**-depth


def test_links_tight_clusters_in_bulk_and_prunes_distant_ones(monkeypatch):
    noise = np.random.default_rng(0).normal(size=(2000, 16)) * 0.01
    points = unit(np.repeat(np.eye(16)[:2], 1000, axis=0) + noise)
    order, depths = build_tree_order(points)
    tree = Level.all_of(points[order], depths)
    comparison_counts = []
    monkeypatch.setattr(
        cover_tree,
        "chord",
        lambda cosines: comparison_counts.append(np.size(cosines)) or chord(cosines),
    )
    assert set(link_trees(tree, tree, 0.95)[0]) == {1000}
    assert sum(comparison_counts) < 10


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e299]),
        (3, [1e-320, 0.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    rows += [
        (5, [0.0, 1.0]),
        (5, [2.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = create_summary_df(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(("kept", "n_links", "node"), lit("extra"))
    )
    expected_singletons = {vec_id: (0, vec_id, True) for vec_id in range(10, 17)}
    expected_linked = {
        1: (2, 1, True),
        2: (2, 1, False),
        3: (2, 1, False),
        4: (1, 4, True),
        5: (1, 4, False),
    }
    assert found(vectors_df) == expected_singletons | expected_linked
