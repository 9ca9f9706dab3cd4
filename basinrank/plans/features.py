"""Feature tables for training the ranker and forest models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from basinrank.functions.factors import book_to_market, fill_unknown, profitability
from basinrank.functions.numeric import (
    ZERO_RANGE_TOLERANCE,
    clip,
    finite,
    fill_null,
    row_mean,
    tie_value,
)
from basinrank.operators.correlation import information_coefficients
from basinrank.operators.describe import exact_quantiles
from basinrank.operators.ranking import dense_share, with_ranks
from basinrank.operators.scaling import min_max_scale, with_z_scores
from basinrank.plans.exposure import get_default_exposure
from basinrank.settings import ExposureRules
from basinrank.sources.scratch import pin
from basinrank.sources.summaries import create_summary_df
from basinrank.sources.tables import EXPOSURE_MEASURES, INDICATORS, RANKER_FEATURES

PILLAR_SCORES = ("env_score", "social_score", "gov_score")
MIN_PILLAR_ROWS = 50
PILLAR_MEAN = "pillar_mean"
WATER_PROXY = "water_proxy"

_SECTOR_Z_SCORE_COLUMNS = {
    name: f"{name}_z_sec" for name in (*EXPOSURE_MEASURES, "bm", "roe", "profit_margin")
}
_MAX_STRESS = 5.0
# Water proxy weights for low stress, low high-stress share and low water intensity.
_STRESS_WEIGHT = 0.5
_SHARE_WEIGHT = 0.3
_INTENSITY_WEIGHT = 0.2


def filter_finite_labels(labels: DataFrame) -> DataFrame:
    """Return the labels with a finite ``target``."""
    return labels.select("symbol", "target").filter(finite("target").isNotNull())


def ranker_inputs(exposure: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Join each company's exposure and ratios, and derive the row-level features."""
    return exposure.join(fundamentals, "symbol", "left").select(
        *_base_feature_columns()
    )


def with_sector_z_scores(
    inputs: DataFrame, reference_df: DataFrame | None = None
) -> DataFrame:
    """Add the ranker's sector z-score features, using statistics from ``reference_df`` (by default, ``inputs``)."""
    return with_z_scores(
        inputs, _SECTOR_Z_SCORE_COLUMNS, by=["sector"], fitted_on=reference_df
    )


def build_monthly_features(monthly_df: DataFrame) -> DataFrame:
    """Build ranker features and label factors from monthly exposure and ratios, independently for each month."""
    inputs = monthly_df.select(
        "month_start", *_base_feature_columns(), profitability().alias("prof")
    )
    standardised_df = with_z_scores(
        inputs, _SECTOR_Z_SCORE_COLUMNS, by=["month_start", "sector"]
    )
    return standardised_df.select(
        "month_start", "symbol", "sector", *RANKER_FEATURES, "bm", "prof"
    )


def join_labels(inputs: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join the ranker inputs to their finite ``target`` labels."""
    return pin(inputs.join(filter_finite_labels(labels), "symbol"))


def split_by_label(inputs: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the inputs into labelled rows (as in ``join_labels``) and unlabelled rows, using a single join."""
    joined_df = pin(inputs.join(filter_finite_labels(labels), "symbol", "left"))
    has_label = col("target").isNotNull()
    return joined_df.filter(has_label), joined_df.filter(~has_label).drop("target")


def ranker_table(labelled_df: DataFrame) -> DataFrame:
    """Build the ranker's training features and ``target_rank``, the label's normalised dense rank within its sector."""
    ranked_df = with_ranks(
        labelled_df, {"target": {"target_rank": dense_share}}, by=["sector"]
    )
    return with_sector_z_scores(ranked_df, labelled_df).select(
        "symbol", "sector", *RANKER_FEATURES, "target_rank"
    )


def build_unlabelled_features(
    unlabelled_df: DataFrame, labelled_df: DataFrame
) -> DataFrame:
    """Build features for unlabelled companies, standardised against the ranker's labelled training data."""
    return with_sector_z_scores(unlabelled_df, labelled_df).select(
        "symbol", "sector", *RANKER_FEATURES
    )


def standardise_features(features_df: DataFrame) -> DataFrame:
    """Fill missing ranker features with 0, then scale them to mean 0 and population standard deviation 1."""
    filled_df = features_df.select("symbol", *RANKER_FEATURES).fillna(0.0)
    return with_z_scores(
        filled_df, {name: name for name in RANKER_FEATURES}, population=True
    )


def compute_feature_correlations(features_df: DataFrame) -> DataFrame:
    """Compute each feature's rank correlation with the target, overall and averaged across sectors."""
    unpivoted_df = features_df.unpivot(
        ["sector", "target_rank"], list(RANKER_FEATURES), "feature", "value"
    )
    rounded_df = unpivoted_df.withColumn("value", tie_value("value"))
    correlations = information_coefficients(
        rounded_df, "value", "target_rank", ["feature"]
    )
    feature_names = create_summary_df(
        features_df.sparkSession,
        [(name,) for name in RANKER_FEATURES],
        "feature string",
    )
    return feature_names.join(correlations, "feature", "left").fillna(
        0, ["n", "n_sectors"]
    )


def water_baseline() -> Column:
    """Return a water-only baseline prediction of the target rank; lower stress and vulnerability score higher."""
    return tie_value(1 - col("stress_x_vuln") / _MAX_STRESS)


def with_water_proxy(df: DataFrame, rules: ExposureRules) -> DataFrame:
    """Add ``proxy``, a score in [0, 1] that is higher for lower water stress and water intensity.

    Missing water intensity is imputed with the median.
    """
    df = pin(df)
    low, median, high = exact_quantiles(df, ["water_intensity_m3"], [0.0, 0.5, 1.0])[
        "water_intensity_m3"
    ]
    if median is None:
        low = median = high = 0.0
    stress, high_stress_share = (
        fill_null(name, default)
        for name, default in get_default_exposure(rules).items()
    )
    proxy = (
        _STRESS_WEIGHT * (1 - clip(stress / _MAX_STRESS, 0.0, 1.0))
        + _SHARE_WEIGHT * (1 - clip(high_stress_share, 0.0, 1.0))
        + _INTENSITY_WEIGHT * col("inverse_intensity")
    )
    return (
        df.withColumn("intensity", fill_null("water_intensity_m3", median))
        .withColumn(
            "inverse_intensity",
            min_max_scale("intensity", (low, high), False, ZERO_RANGE_TOLERANCE),
        )
        .withColumn("proxy", proxy)
    )


def join_profiles(companies: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return every company with its name, sector and indicators, leaving missing values null."""
    return companies.select("symbol", "name").join(
        profiles.select("symbol", "sector", *INDICATORS), "symbol", "left"
    )


def build_forest_table(inputs: DataFrame, rules: ExposureRules) -> DataFrame:
    """Build the forest's training table; ``y_target`` is the mean pillar score, or the proxy if too few rows have one."""
    inputs = pin(
        inputs.select("symbol", "name", "sector", *INDICATORS, *EXPOSURE_MEASURES)
    )
    if _has_enough_pillar_scores(inputs):
        df = inputs
        target = row_mean(PILLAR_SCORES)
        target_kind = PILLAR_MEAN
    else:
        df = with_water_proxy(inputs, rules)
        target = col("proxy")
        target_kind = WATER_PROXY
    return df.select(
        *inputs.columns, target.alias("y_target"), lit(target_kind).alias("target_kind")
    )


def find_symbols_with_target(symbols: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the symbols that get a target in ``build_forest_table``, without computing their exposure."""
    scores_df = pin(
        symbols.join(profiles, "symbol", "left").select("symbol", *PILLAR_SCORES)
    )
    eligible_df = (
        scores_df.dropna(how="all", subset=PILLAR_SCORES)
        if _has_enough_pillar_scores(scores_df)
        else scores_df
    )
    return eligible_df.select("symbol")


def _base_feature_columns() -> list[Column | str]:
    stress = col("w_stress_weighted")
    return [
        "symbol",
        fill_unknown("sector").alias("sector"),
        *EXPOSURE_MEASURES,
        book_to_market().alias("bm"),
        "roe",
        "profit_margin",
        (stress * col("water_vulnerability")).alias("stress_x_vuln"),
        (stress * stress).alias("stress_sq"),
        when(col("pct_ops_high_stress") > 0, 1.0).otherwise(0.0).alias("hs_flag"),
    ]


def _has_enough_pillar_scores(df: DataFrame) -> bool:
    return df.dropna(how="all", subset=PILLAR_SCORES).count() >= MIN_PILLAR_ROWS
