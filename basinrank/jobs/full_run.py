"""End-to-end pipeline, from raw tables to a published leaderboard."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from basinrank.jobs import ranker
from basinrank.jobs.exposure import exposure_features
from basinrank.jobs.fundamentals import fundamentals_resume
from basinrank.jobs.inputs import InputDir, Inputs
from basinrank.jobs.labels import write_labels, write_summary
from basinrank.jobs.prices import return_anchors
from basinrank.plans import features, labels
from basinrank.settings import DEFAULTS, Settings
from basinrank.sources import files
from basinrank.sources.folder import Folder
from basinrank.sources.tables import (
    EXPOSURE_FEATURES,
    EXPOSURE_MEASURES,
    LISTINGS,
    MODEL_FEATURES,
    RANKINGS,
)

log = logging.getLogger(__name__)

DELIVERIES_FOLDER = "deliveries"


def full_scoring_run(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run exposure, fundamentals, returns, labels, training, scoring and ranking as of ``settings.as_of``.

    Each stage writes its usual output and downstream stages consume it, so previously stored labels are
    ignored. A rerun keeps the fundamentals already saved. A new directory is published under ``deliveries/``
    only after all stages succeed. It contains the leaderboard, the percentile rankings, the training
    metrics and the regression summary. Returns the leaderboard with each company's new label.
    """
    inputs = Inputs(spark, input_dir, settings)
    output = Folder.for_output(spark, output_dir)
    exposure_df = exposure_features(spark, input_dir, output.path, settings=settings)
    fundamentals_df = fundamentals_resume(
        spark, input_dir, output.path, settings=settings
    )
    anchors_df = return_anchors(spark, input_dir, output.path, settings=settings)

    regression = labels.fit_factor_regression(
        labels.with_factors(anchors_df, inputs.profiles, fundamentals_df)
    )
    adjusted_df, summary = write_labels(output, regression)
    targets_df = adjusted_df.select("symbol", "target")

    labelled_df = features.join_labels(
        features.ranker_inputs(exposure_df, fundamentals_df),
        labels.round_labels(targets_df),
    )
    features_df = output.write_parquet(
        MODEL_FEATURES.name, features.ranker_table(labelled_df)
    )
    metrics_df = ranker.validate_and_save(output, features_df, settings)

    model_path = output.location(ranker.MODEL_FOLDER)
    features_path = output.find(MODEL_FEATURES.name)
    ranker.predict_rankings(
        spark,
        model_path,
        features_path,
        output.path,
        listings_path=inputs.locate(LISTINGS),
    )
    leaderboard_df = ranker.publish_leaderboard(
        spark,
        output.find(RANKINGS.name),
        output.path,
        exposure_path=output.find(EXPOSURE_FEATURES.name),
    )

    _publish_delivery(
        output,
        f"{settings.as_of}_{datetime.now(UTC):%Y%m%dT%H%M%SZ}",
        leaderboard_df,
        metrics_df,
        summary,
    )
    result_df = leaderboard_df.join(targets_df, "symbol").join(
        features_df.select("symbol", "target_rank"), "symbol"
    )
    return result_df.select(
        "symbol",
        "sector",
        *EXPOSURE_MEASURES,
        "target",
        "target_rank",
        "ml_score_raw",
        "ml_score",
        "ml_score_pct",
    )


def _publish_delivery(
    output: Folder,
    name: str,
    leaderboard_df: DataFrame,
    metrics_df: DataFrame,
    summary: dict[str, DataFrame],
) -> None:
    """Write the delivery to a hidden staging directory, then rename it so readers never see partial output."""
    staging = Folder(output.spark, output.location(f"{DELIVERIES_FOLDER}/.{name}"))
    ranker.write_leaderboard(staging, leaderboard_df)
    staging.write_json(ranker.METRICS, metrics_df)
    write_summary(staging, summary)
    delivery_path = output.location(f"{DELIVERIES_FOLDER}/{name}")
    files.rename(output.spark, staging.path, delivery_path)
    log.info("Delivered %s", delivery_path)
