"""Feature engineering, training and leaderboard jobs for the gradient-boosted ranker.

``train_ranker``, ``predict_rankings`` and ``publish_leaderboard`` are the three production steps, each
reading the previous step's output. Jobs with an optional ``model_path`` load that saved ranker,
or train a new one if no path is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from basinrank.jobs.inputs import InputDir, Inputs
from basinrank.models import validation
from basinrank.models.fitting import RAW_SCORE
from basinrank.models.ranker import Ranker, Rankers
from basinrank.plans import features, publishing, universe
from basinrank.settings import DEFAULTS, BoostingParams, Settings
from basinrank.sources.folder import Folder
from basinrank.sources.readers import read_table
from basinrank.sources.scratch import pin
from basinrank.sources.tables import (
    EXPOSURE_FEATURES,
    LISTINGS,
    MODEL_FEATURES,
    RANKER_FEATURES,
    RANKINGS,
    RETURN_LABELS,
)

MODEL_FOLDER, METRICS = "ranker", "ranker_metrics"


def model_features(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the ranker's nine features and its within-sector rank target for every labelled company.

    Labels are required. If fundamentals are missing, their features are null. Writes ``model_features.parquet``.
    """
    features_df = Inputs(spark, input_dir, settings).ranker_table
    return Folder.for_output(spark, output_dir).write_parquet(
        MODEL_FEATURES.name, features_df
    )


def scaled_features(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute and standardise the ranker's features for models that need complete, scaled inputs."""
    return features.standardise_features(
        Inputs(spark, input_dir, settings).ranker_table
    )


def train_ranker(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cross-validate the ranker by sector, fit it on all labelled companies, and return its metrics.

    Writes ``model_features.parquet``, the model ``ranker`` and ``ranker_metrics.json``.
    """
    output = Folder.for_output(spark, output_dir)
    return validate_and_save(
        output,
        model_features(spark, input_dir, output.path, settings=settings),
        settings,
    )


def predict_rankings(
    spark: SparkSession,
    model_path: str,
    features_path: str,
    output_dir: str,
    *,
    listings_path: str | None = None,
) -> DataFrame:
    """Score a saved feature table with a saved ranker, joining company names if listings are provided.

    Writes ``raw_scores.parquet`` and ``rankings.csv``, the latter sorted by descending score.
    """
    features_df = read_table(spark, features_path, MODEL_FEATURES)
    output = Folder(spark, output_dir)
    scored = (
        Ranker.load(spark, model_path)
        .score(features_df)
        .select("symbol", "target_rank", RAW_SCORE)
    )
    company_names = universe.companies(
        read_table(spark, listings_path, LISTINGS.as_required(False))
    ).select("symbol", "name")
    rankings = publishing.with_published_score(
        output.write_parquet("raw_scores", scored), if_flat=100.0
    )
    rankings_with_names = rankings.join(company_names, "symbol", "left").select(
        *RANKINGS.columns
    )
    return output.write_csv(
        RANKINGS.name, rankings_with_names, order=publishing.best_first()
    )


def publish_leaderboard(
    spark: SparkSession,
    rankings_path: str,
    output_dir: str,
    *,
    exposure_path: str | None = None,
) -> DataFrame:
    """Convert saved rankings to percentiles and join each company's exposure, if that table exists.

    Writes ``percentile_rankings.csv`` and ``leaderboard.csv``, sorted by descending score.
    """
    percentiles = publishing.with_percentile(
        read_table(spark, rankings_path, RANKINGS).drop("target_rank")
    )
    leaderboard_df = publishing.with_exposure(
        percentiles, read_table(spark, exposure_path, EXPOSURE_FEATURES)
    )
    return write_leaderboard(Folder(spark, output_dir), leaderboard_df)


def ml_rankings(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    model_path: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score labelled companies from 0 to 100, running the pipeline from raw tables through ``predict_rankings``."""
    data = Inputs(spark, input_dir, settings)
    return _rank_companies(
        data, Folder.for_output(spark, output_dir), data.exposure, model_path
    )


def leaderboard(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    model_path: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build and publish the leaderboard of ranker percentiles and water exposure from the raw tables.

    Writes ``exposure_features.parquet`` plus the outputs of ``ml_rankings`` and ``publish_leaderboard``.
    """
    data = Inputs(spark, input_dir, settings)
    output = Folder.for_output(spark, output_dir)
    _rank_companies(
        data,
        output,
        output.write_parquet(EXPOSURE_FEATURES.name, data.exposure),
        model_path,
    )
    exposure_path = output.find(EXPOSURE_FEATURES.name)
    return publish_leaderboard(
        spark, output.find(RANKINGS.name), output.path, exposure_path=exposure_path
    )


def score_unlabelled(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    model_path: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score unlabelled listed companies relative to the labelled companies in the same sector."""
    data = Inputs(spark, input_dir, settings)
    output = Folder.for_output(spark, output_dir)
    labelled_df, unlabelled_df = features.split_by_label(
        data.ranker_inputs, data.read(RETURN_LABELS)
    )
    model_path = model_path or _fit_and_save(
        output, features.ranker_table(labelled_df), settings.ranker
    )
    return Ranker.load(spark, model_path).score(
        features.build_unlabelled_features(unlabelled_df, labelled_df)
    )


def validate_and_save(
    output: Folder, features_df: DataFrame, settings: Settings
) -> DataFrame:
    """Train the fold models and the final model in shared passes, saving the final model only if all succeed."""
    folds = validation.assign_sector_folds(features_df, settings.max_folds)
    final_model_index = len(folds.sizes)
    rankers = Rankers.fit(folds.training_rows(final_model_index), settings.ranker)
    ranker = rankers[final_model_index]
    predictions = rankers.score(folds.rows, col("fold"))
    summary = pin(
        validation.summarise_folds(validation.compute_fold_metrics(predictions))
    )
    metrics = summary.select(
        lit(features_df.count()).cast("long").alias("n_samples"),
        lit(len(RANKER_FEATURES)).cast("long").alias("n_features"),
        lit(list(RANKER_FEATURES)).alias("features"),
        lit(not folds.sizes).alias("cv_skipped"),
        nullif("n_splits", lit(0)).alias("n_splits"),
        *summary.drop("n_splits").columns,
    )
    ranker.save(output.spark, output.location(MODEL_FOLDER))
    return output.write_json(METRICS, metrics)


def write_leaderboard(output: Folder, leaderboard_df: DataFrame) -> DataFrame:
    """Write the leaderboard and the percentile rankings selected from it."""
    leaderboard_df = pin(leaderboard_df)
    percentiles = leaderboard_df.select(
        "symbol", "name", RAW_SCORE, "ml_score", "ml_score_pct"
    )
    output.write_csv("percentile_rankings", percentiles, order=publishing.best_first())
    return output.write_csv(
        "leaderboard", leaderboard_df, order=publishing.best_first()
    )


def _rank_companies(
    data: Inputs, output: Folder, exposure: DataFrame, model_path: str | None
) -> DataFrame:
    labelled_df = features.join_labels(
        features.ranker_inputs(exposure, data.fundamentals), data.read(RETURN_LABELS)
    )
    features_df = output.write_parquet(
        MODEL_FEATURES.name, features.ranker_table(labelled_df)
    )
    model_path = model_path or _fit_and_save(output, features_df, data.settings.ranker)
    features_path = output.find(MODEL_FEATURES.name)
    return predict_rankings(
        data.spark,
        model_path,
        features_path,
        output.path,
        listings_path=data.locate(LISTINGS),
    )


def _fit_and_save(
    output: Folder, features_df: DataFrame, params: BoostingParams
) -> str:
    path = output.location(MODEL_FOLDER)
    Ranker.fit(features_df, params).save(output.spark, path)
    return path
