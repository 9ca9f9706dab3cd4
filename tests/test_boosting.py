"""Tests for gradient-boosted trees: parity with an exact greedy reference and between the two training modes."""

from __future__ import annotations

import subprocess
import sys
from itertools import pairwise

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, lit
from pyspark.sql import udf

from basinrank import SummaryTooLargeError
from basinrank.models import boosting
from basinrank.models.histograms import compute_sample_mask
from basinrank.settings import BoostingParams
from basinrank.sources.summaries import create_summary_df

SCHEMA = "model long, inputs array<double>, label double, lot long"


def make_training_rows(
    model_id: int, num_rows: int, cardinality: int = 200
) -> list[tuple]:
    """Generate rows with high-cardinality, low-cardinality, binary and constant features."""
    rng = np.random.default_rng(abs(model_id))
    features = np.column_stack(
        [
            rng.integers(0, num_values, num_rows) / num_values - 0.5
            for num_values in (cardinality, 17, 2, 1)
        ]
    )
    labels = (
        np.sin(6 * features[:, 0]) * features[:, 2]
        + features[:, 1] ** 2
        + rng.normal(0, 0.1, num_rows)
    )
    return list(
        zip(
            [model_id] * num_rows,
            features.tolist(),
            labels.tolist(),
            rng.integers(-(2**63), 2**63, num_rows).tolist(),
        )
    )


def reference_tree_predictions(
    features: np.ndarray, residuals: np.ndarray, sample_mask: np.ndarray, depth: int
) -> np.ndarray:
    """Fit an exact greedy tree and return, for each row, the mean sampled residual of its leaf."""

    def squared_error(mask: np.ndarray) -> float:
        return residuals[sample_mask & mask].var() * (sample_mask & mask).sum()

    candidate_splits = (
        column <= threshold
        for column in features.T
        for threshold, _ in pairwise(np.unique(column[sample_mask]))
    )
    left_mask = (
        min(
            candidate_splits,
            key=lambda mask: round(squared_error(mask) + squared_error(~mask), 12),
            default=None,
        )
        if depth
        else None
    )
    predictions = np.full(len(features), residuals[sample_mask].mean())
    for mask in () if left_mask is None else (left_mask, ~left_mask):
        predictions[mask] = reference_tree_predictions(
            features[mask], residuals[mask], sample_mask[mask], depth - 1
        )
    return predictions


def boosters_to_tables(boosters: dict) -> dict:
    return {model_id: booster.to_table() for model_id, booster in boosters.items()}


def test_every_tree_matches_reference_implementation(spark):
    rows = make_training_rows(0, 400)
    params = BoostingParams(trees=25, learning_rate=0.2)
    df = create_summary_df(spark, rows, SCHEMA)
    boosters, (_, features, labels, sampling_keys) = boosting.fit_boosters(
        df, params
    ), map(np.array, zip(*rows))
    expected_stages = [np.full(len(rows), labels.mean())]
    for tree_index in range(params.trees):
        expected_stages.append(
            expected_stages[-1]
            + 0.2
            * reference_tree_predictions(
                features,
                labels - expected_stages[-1],
                compute_sample_mask(sampling_keys, tree_index, params),
                3,
            )
        )

    actual_stages = np.vstack(
        [staged for _, staged in boosters[0].trees.staged(features, boosters[0].mean)]
    )
    np.testing.assert_allclose(actual_stages.T, expected_stages, atol=1e-8)
    scores = df.select(
        boosting.predictions(boosters, col("model"), col("inputs"))
    ).collect()
    np.testing.assert_allclose(np.ravel(scores), expected_stages[-1], atol=1e-8)
    errors = (
        boosting.staged_errors(df, boosters).orderBy("n_trees").select("mse").collect()
    )
    np.testing.assert_allclose(
        np.ravel(errors), ((labels - expected_stages) ** 2).mean(axis=1), atol=1e-9
    )


def test_distributed_training_matches_single_task_training_and_shares_passes_across_models(
    spark, monkeypatch
):
    row_counts = {-3: 900, 4: 700, 5: 300, 19_000: 40, 7: 1}
    params = BoostingParams(trees=6, learning_rate=0.3, bins=64)
    df = create_summary_df(
        spark,
        [
            row
            for model_id, num_rows in row_counts.items()
            for row in make_training_rows(model_id, num_rows, 5000)
        ],
        SCHEMA,
    )
    expected = boosters_to_tables(boosting.fit_boosters(df, params))
    assert boosters_to_tables(
        boosting.fit_boosters(df.filter("model = 4"), params)
    ) == {4: expected[4]}

    captured_udfs = []
    original_wrap = udf._wrap_function
    monkeypatch.setattr(
        udf,
        "_wrap_function",
        lambda *args: captured_udfs.append(args[1]) or original_wrap(*args),
    )
    monkeypatch.setattr(boosting, "TASK_ROWS", 10)
    assert (
        boosters_to_tables(boosting.fit_boosters(df.repartition(5), params)) == expected
    )
    assert (
        sum(
            getattr(func, "func", None) is boosting._build_histograms
            for func in captured_udfs
        )
        == 6 * 3
    )

    unpickle_without_package = "import pickle, sys; sys.modules['basinrank'] = None; pickle.loads(sys.stdin.buffer.read())"
    subprocess.run(
        [sys.executable, "-c", unpickle_without_package],
        input=cloudpickle.dumps(captured_udfs),
        check=True,
        timeout=60,
    )


def test_trees_subsample_rows_independently_at_configured_rate():
    sampling_keys = np.random.default_rng(0).integers(-(2**63), 2**63, 100_000)
    first_mask, second_mask = (
        compute_sample_mask(sampling_keys, tree_index, BoostingParams())
        for tree_index in (0, 1)
    )
    assert [
        first_mask.mean(),
        second_mask.mean(),
        (first_mask & second_mask).mean(),
    ] == pytest.approx([0.8, 0.8, 0.64], abs=0.005)
    assert compute_sample_mask(sampling_keys, 0, BoostingParams(subsample=1)).all()


def test_boosting_edge_cases(spark):
    extreme_values = [-1.7e308, 1e300, float(np.nextafter(1e300, np.inf)), 1.7e308]
    rows = [
        (0, [5.0], 0.25, 1),
        *((1, [value], float(i % 2), i) for i, value in enumerate(extreme_values)),
    ]
    df = create_summary_df(spark, rows, SCHEMA)
    boosters = boosting.fit_boosters(
        df, BoostingParams(trees=1, learning_rate=1, subsample=1)
    )
    scores_df = df.select(
        *(
            boosting.predictions(boosters, model_col, df.inputs)
            for model_col in (df.model, lit(9))
        )
    )
    assert scores_df.collect() == [(label, None) for _, _, label, _ in rows]
    assert boosting.fit_boosters(df.limit(0), BoostingParams()) == {}
    with pytest.raises(SummaryTooLargeError, match="too many to fit together"):
        boosting.fit_boosters(df, BoostingParams(depth=20))
    with pytest.raises(ValueError, match="256 bins"):
        BoostingParams(bins=300)
