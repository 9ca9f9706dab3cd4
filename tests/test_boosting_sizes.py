"""Tests that large boosted models train in few Spark jobs and that memory limits do not affect the trees."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, pmod, sin, xxhash64

from basinrank.models import boosting, histograms
from basinrank.models.histograms import TreeBuilder, TreeEnsemble
from basinrank.settings import BoostingParams


def create_training_df(spark, num_rows: int, models: int = 1):
    """Create rows with a high- and a low-cardinality feature, labelled 1 when the former is at least 50."""
    high_cardinality, low_cardinality = (
        pmod(xxhash64("id", lit(n)), n).cast("double") for n in (200, 3)
    )
    columns = {
        "inputs": array(high_cardinality, low_cardinality),
        "label": (high_cardinality >= 50).cast("double"),
        "lot": xxhash64("id"),
    }
    return spark.range(num_rows, numPartitions=3).withColumns(
        {"model": col("id") % models, **columns}
    )


def test_600k_row_model_trains_without_per_level_jobs(spark, monkeypatch):
    monkeypatch.setattr(
        boosting,
        "_grow_in_shared_passes",
        lambda *_: pytest.fail("A job per level was started"),
    )
    (booster,) = boosting.fit_boosters(
        create_training_df(spark, 600_000), BoostingParams(trees=1, learning_rate=1)
    ).values()
    assert booster.trees.predict(
        np.array([[49.0, 0], [50.0, 0]]), booster.mean
    ) == pytest.approx([0, 1], abs=1e-8)


def test_histogram_is_built_only_for_smaller_sibling():
    trees = TreeEnsemble.blank(BoostingParams(trees=1, depth=2, bins=4))
    builder = TreeBuilder(trees, 0, 1.0)
    counts = np.array([5, 5, 1, 1])
    totals = np.array([0, 5, 50, 60])
    builder.split(np.array([[[counts]], [[totals]]]))
    assert builder.to_count.tolist() == [1]
    builder.split(np.array([[[counts]], [[totals]]]) * [0, 0, 1, 1])
    assert trees.steps.tolist() == [[0, 1, 50, 60]]


def test_bins_split_distinct_values_evenly_across_bands(spark, monkeypatch):
    monkeypatch.setattr(boosting, "BAND_ROWS", 50)
    df = create_training_df(spark, 600, models=2)
    expected = []
    for model_id, model_pdf in df.toPandas().groupby("model"):
        for feature, values in enumerate(
            map(np.unique, np.stack(model_pdf["inputs"]).T)
        ):
            bins = np.arange(len(values)) * 16 // max(len(values), 16)
            expected += [
                (
                    model_id,
                    feature,
                    bin_id,
                    min(values[bins == bin_id]),
                    max(values[bins == bin_id]),
                )
                for bin_id in np.unique(bins)
            ]
    assert (
        sorted(
            tuple(row.values())
            for row in boosting._compute_bin_ranges(df, 16, [300, 300]).to_pylist()
        )
        == expected
    )


def test_rows_are_shuffled_as_one_block_per_model_and_partition(spark):
    df = create_training_df(spark, 6000, models=12)
    blocks = boosting._build_binned_blocks(
        df, boosting._compute_initial_states(df, BoostingParams())
    ).collect()
    assert (
        len(blocks) == 12 * 3 and sum(len(block.bins) for block in blocks) == 6000 * 2
    )


def test_block_size_does_not_affect_trees(spark, monkeypatch):
    df = create_training_df(spark, 900).withColumn("label", sin("id"))
    params = BoostingParams(trees=5)
    expected = boosting.fit_boosters(df, params)[0].to_table()
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 70)
    assert boosting.fit_boosters(df, params)[0].to_table() == expected


def test_small_blocks_are_coalesced_up_to_row_limit(monkeypatch):
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 25)
    blocks = [
        boosting.BinnedRows(np.full((2, 10), i, np.uint8), *np.full((3, 10), i))
        for i in range(5)
    ]
    coalesced = list(boosting._coalesce_blocks(blocks))
    assert [block.bins.shape for block in coalesced] == [(2, 20), (2, 20), (2, 10)]
    assert all((block.bins == block.labels).all() for block in coalesced)


def test_distributed_pass_streams_blocks_into_one_histogram():
    params = BoostingParams(trees=1, subsample=1)
    labels = np.array([1.0, 2.0, 4.0])
    block = boosting.BinnedRows(
        np.array([[3, 3, 7]], np.uint8), labels, np.arange(3), np.zeros(3)
    )
    recent_trees = {0: (TreeEnsemble.blank(params), np.array([0]))}
    batches = iter([boosting._serialize_block(0, block)] * 10)
    (histogram,) = boosting._build_histograms(
        recent_trees, boosting.TreeSampler.of(0, params), 0, {0: 1.0}, params, batches
    )
    assert histogram.to_pydict() == {
        "model": [0, 0],
        "cell": [3, 7],
        "rows": [20, 10],
        "total": [30, 40],
    }


def test_large_batch_prediction_avoids_rows_by_trees_matrix(monkeypatch):
    rng = np.random.default_rng(4)
    trees = TreeEnsemble(
        rng.integers(3, size=(40, 7)),
        rng.choice([0, 1, 2, np.inf], (40, 7)),
        rng.normal(size=(40, 8)),
    )
    features = rng.integers(4, size=(5_000, 3)).astype(float)
    expected = np.concatenate(
        [trees.predict(batch, 0.3) for batch in np.split(features, 50)]
    )
    monkeypatch.setattr(
        TreeEnsemble,
        "descend",
        lambda *_: pytest.fail("Every row looked up every node"),
    )
    assert trees.predict(features, 0.3).tolist() == expected.tolist()


def test_binary_and_constant_features_share_histogram_pass_with_another_feature(
    monkeypatch,
):
    rng = np.random.default_rng(2)
    features_per_pass = []
    original_count = histograms._count_together
    monkeypatch.setattr(
        histograms,
        "_count_together",
        lambda *args: features_per_pass.append(set(args[0])) or original_count(*args),
    )
    bins = np.stack(
        [rng.integers(num_bins, size=3_000) for num_bins in (256, 1, 2, 256, 2)]
    ).astype(np.uint8)
    labels = rng.integers(-(2**32), 2**32, 3_000)
    params = BoostingParams(trees=1)
    block = boosting.BinnedRows(
        bins, labels.astype(float), rng.integers(2**63, size=3_000), np.zeros(3_000)
    )
    sample_mask, _ = sample = block.sample(boosting.TreeSampler.of(0, params), 1.0)
    (counts,), (totals,) = block.histogram(
        sample, TreeEnsemble.blank(params), 0, np.array([0]), 256
    )
    assert counts.tolist() == [
        np.bincount(feature_bins[sample_mask], minlength=256).tolist()
        for feature_bins in bins
    ]
    assert totals.tolist() == [
        np.bincount(feature_bins[sample_mask], labels[sample_mask], 256).tolist()
        for feature_bins in bins
    ]
    assert features_per_pass == [{0, 1, 2, 4}, {3}]


def test_sampling_reuses_previous_tree_buffer():
    rng = np.random.default_rng(3)
    params = BoostingParams()
    block = boosting.BinnedRows(
        np.zeros((1, 99), np.uint8),
        rng.random(99),
        rng.integers(2**63, size=99),
        np.ones(99),
    )
    previous_sample = block.sample(boosting.TreeSampler.of(0, params), 1 / 64)
    sampler = boosting.TreeSampler.of(1, params)
    sample_mask, packed_stats = block.sample(sampler, 1 / 64, previous_sample)
    assert (
        packed_stats is previous_sample[1]
        and sample_mask.tolist()
        == sampler.includes(block.lots).tolist()
        != previous_sample[0].tolist()
    )
    assert (
        packed_stats.tolist()
        == (sample_mask * (1 + 1j * np.rint((block.labels - 1) * 64))).tolist()
    )
