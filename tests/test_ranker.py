"""Tests for the gradient-boosted ranker: training, data leakage, scoring and publishing."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from basinrank import MissingInputError, Settings
from basinrank.jobs import ranker as jobs
from basinrank.models import validation
from basinrank.settings import BoostingParams
from basinrank.sources.folder import Folder
from basinrank.sources.tables import RANKER_FEATURES
from tests.support import (
    assert_same_table,
    read_csv_rows,
    read_json_record,
    collect_by_key,
    listing,
    write_inputs,
)

# The properties tested here hold for any number of trees, so a small model is enough.
SMALL_RANKER_SETTINGS = Settings(ranker=BoostingParams(trees=8, learning_rate=0.3))


def create_synthetic_features(spark, sectors: list[str]):
    """Create a feature DataFrame whose target is a noisy function of two features."""
    rng = np.random.default_rng(6)
    pdf = pd.DataFrame(rng.normal(size=(len(sectors), 9)), columns=RANKER_FEATURES)
    pdf["target_rank"] = (
        pdf["bm_z_sec"] - pdf["stress_sq"] + 0.3 * rng.normal(size=len(pdf))
    ).rank(pct=True)
    pdf.loc[::7, "roe_z_sec"] = np.nan
    pdf = pdf.assign(symbol=[f"S{i}" for i in pdf.index], sector=sectors)
    return spark.createDataFrame(pa.Table.from_pandas(pdf))


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("ranker")
    jobs.train_ranker(spark, sample_dir, output_dir, settings=SMALL_RANKER_SETTINGS)
    return output_dir


def test_default_ranker_hyperparameters():
    assert Settings().ranker == BoostingParams(
        trees=600, depth=3, learning_rate=0.03, subsample=0.8, seed=7
    )


def test_cross_validation_detects_signal_in_real_labels_but_not_shuffled_labels(
    spark, tmp_path
):
    features_df = create_synthetic_features(spark, list("ABCDEF") * 150)
    metrics = jobs.validate_and_save(
        Folder(spark, tmp_path), features_df, SMALL_RANKER_SETTINGS
    ).first()
    shuffled_df = features_df.withColumn(
        "target_rank", pmod(xxhash64("symbol"), lit(900)) / 900
    )
    shuffled_metrics = jobs.validate_and_save(
        Folder(spark, tmp_path), shuffled_df, SMALL_RANKER_SETTINGS
    ).first()
    assert (
        min(metrics["ic_cv_mean"], metrics["ic_sec_mean"]) > 0.85
        and 0.7 < metrics["r2_cv_mean"] < 1
    )
    assert (
        abs(shuffled_metrics["ic_cv_mean"]) < 0.1
        and shuffled_metrics["r2_cv_mean"] < 0.02
    )


def test_out_of_fold_models_are_not_trained_on_held_out_sectors(spark):
    def fit(train_df):
        train_sectors = sorted({row["sector"] for row in train_df.collect()})
        return lambda df: df.withColumn("seen", lit(train_sectors))

    sector_sizes = {"A": 246, "B": 107, "C": 1, "D": 100, "E": 7}
    folds = validation.assign_sector_folds(
        create_synthetic_features(
            spark, [name for name, n in sector_sizes.items() for _ in range(n)]
        ),
        max_folds=2,
    )
    assert folds.sizes == [246, 214]
    train_sectors = collect_by_key(
        validation.predict_out_of_fold(folds, fit).select("sector", "seen").distinct(),
        "seen",
        key="sector",
    )
    assert train_sectors == {"A": list("BDE"), "B": ["A"], "D": ["A"], "E": ["A"]}


def test_training_saves_features_and_metrics(spark, trained):
    metrics = read_json_record(trained / "ranker_metrics.json")
    assert (
        metrics["n_samples"]
        == spark.read.parquet(str(trained / "model_features.parquet")).count()
    )
    assert (metrics["features"], metrics["n_splits"], metrics["cv_skipped"]) == (
        list(RANKER_FEATURES),
        5,
        False,
    )
    assert 0 < metrics["ic_cv_mean"] < 1


def test_builds_leaderboard_from_saved_model(spark, sample_dir, trained, tmp_path):
    leaderboard = jobs.leaderboard(
        spark, sample_dir, tmp_path, model_path=str(trained / "ranker")
    ).toPandas()
    raw = leaderboard["ml_score_raw"]
    assert (
        raw.is_monotonic_decreasing
        and leaderboard["w_stress_weighted"].notna().all()
        and leaderboard["name"].notna().any()
    )
    np.testing.assert_allclose(
        leaderboard["ml_score"],
        100 * (raw - raw.min()) / (raw.max() - raw.min()),
        atol=1e-9,
    )
    np.testing.assert_array_equal(
        leaderboard["ml_score_pct"], (raw.rank(pct=True) * 100).round(2)
    )
    for filename in ("rankings.csv", "percentile_rankings.csv", "leaderboard.csv"):
        assert [row["symbol"] for row in read_csv_rows(tmp_path / filename)] == list(
            leaderboard["symbol"]
        )
    scores = spark.read.parquet(str(tmp_path / "raw_scores.parquet")).toPandas()
    assert ((scores["ml_score_raw"] - scores["target_rank"]) ** 2).mean() < scores[
        "target_rank"
    ].var(ddof=0)


def test_rankings_from_refitted_model_match_saved_model(spark, sample_dir, trained):
    rankings_df = jobs.ml_rankings(spark, sample_dir, settings=SMALL_RANKER_SETTINGS)
    assert_same_table(
        rankings_df,
        jobs.ml_rankings(spark, sample_dir, model_path=str(trained / "ranker")),
    )


def test_missing_required_inputs_raise_but_exposure_is_optional(
    spark, trained, tmp_path
):
    model_path, features_path, missing_path = (
        str(trained / name) for name in ("ranker", "model_features.parquet", "absent")
    )
    with pytest.raises(MissingInputError, match="saved ranker"):
        jobs.predict_rankings(spark, missing_path, features_path, tmp_path)
    with pytest.raises(MissingInputError, match="model_features"):
        jobs.predict_rankings(spark, model_path, missing_path, tmp_path)
    with pytest.raises(MissingInputError, match="rankings"):
        jobs.publish_leaderboard(spark, missing_path, tmp_path)
    rankings_df = jobs.predict_rankings(spark, model_path, features_path, tmp_path)
    leaderboard_df = jobs.publish_leaderboard(
        spark, tmp_path / "rankings.csv", tmp_path, exposure_path=missing_path
    )
    assert collect_by_key(leaderboard_df, "sector") == dict.fromkeys(
        collect_by_key(rankings_df, "ml_score")
    )


def test_unlabelled_companies_are_standardized_with_training_statistics(
    spark, trained, tmp_path
):
    companies = {
        "L1": ("A", 1),
        "L2": ("A", 2),
        "L3": ("A", 3),
        "HIGH": ("A", 7),
        "GAP": ("A", None),
        "NEW": ("B", 9),
    }
    input_dir = write_inputs(
        tmp_path,
        listings=list(map(listing, companies)),
        company_profiles=[
            {"symbol": symbol, "sector": sector}
            for symbol, (sector, _) in companies.items()
        ],
        fundamentals=[
            {"symbol": symbol, "roe": roe} for symbol, (_, roe) in companies.items()
        ],
        return_labels=[
            {"symbol": symbol, "target": 0.1} for symbol in ("L1", "L2", "L3")
        ]
        + [{"symbol": "GAP"}],
    )
    scored_df = jobs.score_unlabelled(
        spark, input_dir, model_path=str(trained / "ranker")
    )
    assert collect_by_key(scored_df, "roe_z_sec", "bm_z_sec") == {
        "HIGH": (5, 0),
        "GAP": (None, 0),
        "NEW": (0, 0),
    }
    raw_scores = collect_by_key(scored_df, "ml_score_raw")
    assert raw_scores["GAP"] == raw_scores["NEW"] and np.isfinite(raw_scores["HIGH"])


def test_features_require_labels_but_not_fundamentals(spark, tmp_path):
    input_dir = write_inputs(tmp_path, listings=[listing("A"), listing("B")])
    with pytest.raises(MissingInputError, match="return_labels"):
        jobs.model_features(spark, input_dir)
    (tmp_path / "return_labels.csv").write_text("symbol,target\nA,-0.5\nB,1e-3\n")
    assert collect_by_key(
        jobs.model_features(spark, input_dir), "roe_z_sec", "target_rank"
    ) == {"A": (0, 0.5), "B": (0, 1)}
