"""Tests for the random forest scorer: train/test split, holdout accuracy, published scores and explanations."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import concat, desc, lit

from basinrank import Settings
from basinrank.jobs.scoring import top_companies
from basinrank.models.validation import with_holdout_split
from basinrank.settings import ForestParams
from tests.support import collect_by_key

SMALL_FOREST_SETTINGS = Settings(forest=ForestParams(trees=60))


def symbols(spark, count):
    return spark.range(count).select(concat(lit("S"), "id").alias("symbol"))


@pytest.mark.parametrize(
    ("count", "held_out"), [(1, 1), (5, 3), (6, 3), (7, 3), (8, 2), (7_878, 1_970)]
)
def test_holdout_has_exact_size(spark, count, held_out):
    split_pdf = with_holdout_split(symbols(spark, count), seed=42).toPandas()
    assert (len(split_pdf), split_pdf["is_test"].sum()) == (count, held_out)
    assert set(zip(split_pdf["n_train"], split_pdf["n_test"])) == {
        (count - held_out, held_out)
    }


def test_holdout_depends_on_seed_but_not_partitioning_or_order(spark, large_data_plans):
    df = symbols(spark, 400)
    baseline = collect_by_key(with_holdout_split(df, seed=42), "is_test")
    assert (
        collect_by_key(
            with_holdout_split(
                df.repartition(3).sortWithinPartitions(desc("symbol")), seed=42
            ),
            "is_test",
        )
        == baseline
    )
    assert collect_by_key(with_holdout_split(df, seed=43), "is_test") != baseline


def test_default_forest_params():
    assert Settings().forest == ForestParams(trees=400, min_leaf_rows=3, seed=42)


def expected_tree_prediction(nodes, sample, known_features, node_index=0):
    """Return the tree's expected prediction given ``known_features``, averaging other splits by training weight."""
    node = nodes[node_index]
    if node["left"] < 0:
        return node["value"]
    if node["feature"] in known_features:
        return expected_tree_prediction(
            nodes,
            sample,
            known_features,
            node["left" if sample[node["feature"]] <= node["threshold"] else "right"],
        )
    children = (node["left"], node["right"])
    return (
        sum(
            nodes[child]["weight"]
            * expected_tree_prediction(nodes, sample, known_features, child)
            for child in children
        )
        / node["weight"]
    )


def brute_force_shapley_values(nodes, sample):
    split_features = sorted(set(nodes["feature"][nodes["left"] >= 0]))
    subsets = (
        frozenset(subset)
        for size in range(len(split_features) + 1)
        for subset in combinations(split_features, size)
    )
    subset_predictions = {
        subset: expected_tree_prediction(nodes, sample, subset) for subset in subsets
    }
    shapley_values = np.zeros(len(sample))
    for subset, baseline in subset_predictions.items():
        for feature in set(split_features) - subset:
            shapley_values[feature] += (
                (subset_predictions[subset | {feature}] - baseline)
                / len(split_features)
                / math.comb(len(split_features) - 1, len(subset))
            )
    return shapley_values
