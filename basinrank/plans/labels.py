"""Training labels: forward returns with common effects regressed out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from basinrank.functions.factors import fill_unknown
from basinrank.functions.numeric import tie_value
from basinrank.operators.inference import RegressionReport
from basinrank.operators.ranking import dense_share, with_ranks
from basinrank.operators.regression import (
    FixedEffectsFit,
    fit_fixed_effects,
    with_two_way_residual,
)
from basinrank.operators.scaling import with_z_scores
from basinrank.plans.countries import CountryCodeResolver
from basinrank.plans.fundamentals import compute_factors
from basinrank.plans.profiles import with_sector
from basinrank.sources.scratch import pin

_FACTOR_Z_SCORE_COLUMNS = {"bm": "bm_z", "prof": "prof_z"}


def with_factors(
    df: DataFrame, profiles: DataFrame, fundamentals: DataFrame
) -> DataFrame:
    """Add each symbol's sector and its value and profitability factors."""
    return with_sector(df, profiles).join(
        compute_factors(fundamentals), "symbol", "left"
    )


def fit_factor_regression(
    returns: DataFrame, by: Sequence[str] = ()
) -> FixedEffectsFit:
    """Regress returns on their factor columns with sector fixed effects; the residual is the ``target`` label.

    Value and profitability are standardised over all rows before incomplete rows are dropped.
    """
    standardised_df = with_z_scores(
        returns, _FACTOR_Z_SCORE_COLUMNS, by, flat_range=0.0
    ).drop(*_FACTOR_Z_SCORE_COLUMNS)
    regressors = list(_FACTOR_Z_SCORE_COLUMNS.values())
    return fit_fixed_effects(
        standardised_df.dropna(subset=regressors),
        "ret_fwd_12m",
        regressors,
        "sector",
        "target",
        by,
    )


def build_regression_report(fit: FixedEffectsFit) -> RegressionReport:
    """Build the report for an ungrouped factor regression, with sector terms named ``sec_<sector>``."""
    return RegressionReport(fit, indicator_prefix="sec_")


def compute_country_neutral_returns(
    anchors: DataFrame, profiles: DataFrame, countries: CountryCodeResolver
) -> DataFrame:
    """Compute returns net of the market and of additive sector and home-country effects."""
    enriched_df = countries.with_code(
        anchors.join(profiles.select("symbol", "sector", "country"), "symbol", "left")
    )
    category_columns = ("sector", "country_code")
    df = enriched_df.select(
        "symbol",
        *(fill_unknown(name).alias(name) for name in category_columns),
        "ret_fwd_12m",
    )
    return with_two_way_residual(df, "ret_fwd_12m", category_columns, "target")


def compute_sector_neutral_targets(returns: DataFrame) -> DataFrame:
    """Compute each return's z-score and normalised dense rank in (0, 1] within its trade date and sector."""
    group_keys = ["trade_date", "sector"]
    df = pin(
        returns.select(
            "symbol",
            *group_keys,
            "ret_fwd_12m",
            tie_value("ret_fwd_12m").alias("tie_return"),
        )
    )
    ranked_df = with_ranks(df, {"tie_return": {"ret_rank": dense_share}}, group_keys)
    return with_z_scores(
        ranked_df, {"ret_fwd_12m": "ret_z_sec"}, group_keys, fitted_on=df
    ).select("symbol", *group_keys, "ret_fwd_12m", "ret_z_sec", "ret_rank")


def round_labels(labels: DataFrame) -> DataFrame:
    """Round newly computed labels to ten decimal places, so that equal returns and factors get the same rank."""
    return labels.withColumn("target", tie_value(col("target")))
