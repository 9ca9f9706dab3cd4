"""Jobs that build training labels from forward returns and report on the underlying regression.

A label's return window starts a year before the latest price, while fundamentals are current. The labels
therefore explain past returns; use ``walk_forward_backtest`` to evaluate their predictive power.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from basinrank.jobs.inputs import InputDir, Inputs
from basinrank.operators.inference import residual_tests
from basinrank.operators.regression import FixedEffectsFit
from basinrank.plans import fundamentals, labels, prices
from basinrank.plans.profiles import with_sector
from basinrank.settings import DEFAULTS, Settings
from basinrank.sources.folder import Folder
from basinrank.sources.scratch import pin
from basinrank.sources.tables import FUNDAMENTALS, RETURN_LABELS
from basinrank.sources.writers import write_csv

log = logging.getLogger(__name__)

SUMMARY_FOLDER = "label_regression"


def adjusted_labels(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Label each company with its latest residual return, controlling for sector, value and profitability.

    Writes the labels to ``return_labels.csv`` and the regression summary to ``label_regression/``.
    """
    fit = _fit_latest_regression(Inputs(spark, input_dir, settings))
    labelled_df, _ = write_labels(Folder.for_output(spark, output_dir), fit)
    return labelled_df


def label_coefficients(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the coefficient, t-test and 95% confidence interval for each term in the label regression."""
    return labels.build_regression_report(
        _fit_latest_regression(Inputs(spark, input_dir, settings))
    ).coefficients()


def label_fit_statistics(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report goodness-of-fit and conditioning statistics for the label regression."""
    return labels.build_regression_report(
        _fit_latest_regression(Inputs(spark, input_dir, settings))
    ).fit_statistics()


def label_residual_tests(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test the labels for normality and for autocorrelation when ordered by symbol."""
    return residual_tests(
        _fit_latest_regression(Inputs(spark, input_dir, settings)).residuals,
        "target",
        ["symbol"],
    )


def monthly_adjusted_labels(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a panel of labels by fitting a separate regression to each month's month-end returns."""
    fit = labels.fit_factor_regression(
        Inputs(spark, input_dir, settings).monthly_panel, by=["month_start"]
    )
    return fit.residuals.select(
        "month_start", "symbol", "sector", "trade_date", "ret_fwd_12m", "target"
    )


def country_neutral_labels(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each company with its latest residual return, controlling for market, sector and home country."""
    data = Inputs(spark, input_dir, settings)
    return labels.compute_country_neutral_returns(
        data.anchors, data.profiles, data.countries
    )


def daily_sector_return_ranks(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the z-score and rank of each company's forward return within its sector and trading day."""
    data = Inputs(spark, input_dir, settings)
    returns = prices.join_company_returns(
        data.investable_returns, with_sector(data.price_keys, data.profiles)
    )
    return labels.compute_sector_neutral_targets(returns)


def write_labels(
    output: Folder, fit: FixedEffectsFit
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Write a regression's labels and summary. Return the labelled rows and the summary tables keyed by name."""
    labelled_df = pin(
        fit.residuals.select(
            "symbol", "sector", "ret_fwd_12m", *fit.regressors, "target"
        )
    )
    write_csv(
        labelled_df.select(*RETURN_LABELS.columns),
        output.location(f"{RETURN_LABELS.name}.csv"),
    )
    report = labels.build_regression_report(replace(fit, residuals=labelled_df))
    summary = {
        "coefficients": report.coefficients(),
        "fit_statistics": report.fit_statistics(),
        "residual_tests": residual_tests(labelled_df, "target", ["symbol"]),
    }
    write_summary(output, summary)
    log.info("Labelled %d companies", labelled_df.count())
    return labelled_df, summary


def write_summary(output: Folder, summary: dict[str, DataFrame]) -> None:
    """Write each regression summary table as a single-partition CSV, since each has at most one row per term."""
    for name, df in summary.items():
        write_csv(df.coalesce(1), output.location(f"{SUMMARY_FOLDER}/{name}.csv"))


def _fit_latest_regression(data: Inputs) -> FixedEffectsFit:
    ratios = fundamentals.clean(data.read(FUNDAMENTALS.as_required()))
    return labels.fit_factor_regression(
        labels.with_factors(data.anchors, data.profiles, ratios)
    )
