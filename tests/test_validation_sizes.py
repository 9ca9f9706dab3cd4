"""Cross-validation on large tables avoids redundant work, and the optimizations leave trees and ranks unchanged."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    explode,
    floor,
    lit,
    pmod,
    sin,
    xxhash64,
)

from basinrank.jobs.ranker import validate_and_save
from basinrank.models import boosting, histograms
from basinrank.models.histograms import BinnedRows, TreeSampler, TreeEnsemble
from basinrank.operators import ranking
from basinrank.settings import BoostingParams
from basinrank.sources.folder import Folder
from tests.support import configured, collect_by_key
from tests.test_boosting import boosters_to_tables
from tests.test_ranker import SMALL_RANKER_SETTINGS, create_synthetic_features


def create_correlated_features(spark, num_rows: int):
    """Create training rows with a base feature, an independent feature, and a square and a flag derived from the base."""
    base, independent = (
        pmod(xxhash64("id", lit(n)), n).cast("double") for n in (60, 200)
    )
    features = array(base, independent, (base - 9) ** 2, (base > 40).cast("double"))
    columns = {
        "inputs": features,
        "label": sin(base / 9) + independent / 99 + sin("id"),
        "lot": xxhash64("id"),
    }
    return spark.range(num_rows, numPartitions=3).withColumns(columns)


def test_each_company_is_passed_to_fit_once_with_its_model_ids(
    spark, tmp_path, monkeypatch
):
    model_ids = []
    original_fit = boosting.fit_boosters

    def spy_fit(train_df, params):
        model_ids.extend(row.model for row in train_df.collect())
        return original_fit(train_df, params)

    monkeypatch.setattr(boosting, "fit_boosters", spy_fit)
    validate_and_save(
        Folder(spark, tmp_path),
        create_synthetic_features(spark, [*"AAAABBBCCD"]),
        SMALL_RANKER_SETTINGS,
    )
    assert sorted(model_ids) == [[0, 1, 3]] * 2 + [[0, 2, 3]] * 3 + [[1, 2, 3]] * 4 + [
        [3]
    ]


def test_run_length_encoded_shared_rows_yield_same_trees_as_exploded_rows(
    spark, monkeypatch
):
    model_ids = array_remove(lit([0, 1, 2]), (col("id") % 2).cast("int"))
    train_df = create_correlated_features(spark, 6_000).withColumn("model", model_ids)
    params = BoostingParams(trees=2)
    monkeypatch.setattr(boosting, "TASK_ROWS", 0)
    expected = boosters_to_tables(
        boosting.fit_boosters(train_df.withColumn("model", explode("model")), params)
    )
    for name, limit in {
        "TASK_ROWS": 3_000,
        "BLOCK_ROWS": 100,
        "BAND_ROWS": 1_000,
    }.items():
        monkeypatch.setattr(boosting, name, limit)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}):
        assert boosters_to_tables(boosting.fit_boosters(train_df, params)) == expected


@pytest.mark.parametrize("level", [0, 1, 2])
def test_correlated_features_are_counted_once_per_run_with_identical_histograms(
    level, monkeypatch
):
    rng, num_rows = np.random.default_rng(5), 9_000
    base, independent = rng.integers(256, size=(2, num_rows))
    bins = np.array([base, independent, base**2 // 256, base > 99], np.uint8)
    rows = BinnedRows(
        bins,
        rng.normal(size=num_rows),
        rng.integers(2**63, size=num_rows),
        np.zeros(num_rows),
    )
    tree = TreeEnsemble(
        np.array([[1, 0, 3, 0, 0, 0, 0]]),
        np.array([[90, 30, 255, 0, 0, 0, 0]], np.uint8),
        np.zeros((1, 8)),
    )

    def build_histogram(block: BinnedRows) -> np.ndarray:
        return block.histogram(
            block.sample(TreeSampler.of(0, BoostingParams()), 2**-28),
            tree,
            level,
            range(2**level),
            256,
        )

    expected = build_histogram(rows)
    update_counts = np.zeros(len(bins), int)
    original_count = histograms._count_together

    def spy_count(bundle, lines, weights, cells):
        update_counts[list(bundle)] += len(weights)
        original_count(bundle, lines, weights, cells)

    monkeypatch.setattr(histograms, "_count_together", spy_count)
    np.testing.assert_array_equal(
        sum(map(build_histogram, rows.in_runs(4_000))), expected
    )
    assert update_counts[[0, 2, 3]].max() < num_rows / 10 < update_counts[1]


def test_quantile_band_count_depends_on_row_count_not_shuffle_partitions(
    spark, monkeypatch
):
    band_counts = []
    original_bands = ranking._quantile_bands
    monkeypatch.setattr(
        ranking,
        "_quantile_bands",
        lambda *args: band_counts.append(args[-1]) or original_bands(*args),
    )
    df = spark.range(50_000).select(
        "id", (col("id") % 2).alias("fold"), (floor(col("id") / 4) / 8).alias("x")
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "200"}):
        ranks = collect_by_key(
            ranking.with_ranks(df, {"x": {"rank": ranking.mean_rank}}, ["fold"]),
            "rank",
            key="id",
        )
    assert band_counts == [3]
    assert ranks == {row_id: row_id // 4 * 2 + 1.5 for row_id in range(50_000)}
