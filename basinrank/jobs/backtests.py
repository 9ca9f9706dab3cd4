"""Jobs that backtest scores and exposure against forward returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basinrank.functions.numeric import snap_to_zero
from basinrank.jobs.inputs import InputDir, Inputs
from basinrank.models import walk_forward
from basinrank.plans import backtests, features, history, prices
from basinrank.plans.exposure import FEATURES
from basinrank.settings import DEFAULTS, Settings
from basinrank.sources.folder import Folder
from basinrank.sources.tables import (
    FUNDAMENTALS_HISTORY,
    RATIOS,
    SECTOR_HISTORY,
    SITE_HISTORY,
)


def quintile_backtest(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare the latest forward returns across rule-based score quintiles. Writes ``quintile_backtest.csv``."""
    inputs = Inputs(spark, input_dir, settings)
    quintiles_df = backtests.compute_quintile_returns(
        inputs.anchors.join(inputs.scores, "symbol"), "overall_score"
    )
    result_df = quintiles_df.select("quintile", "mean", "std", "n_symbols")
    return Folder.for_output(spark, output_dir).write_csv(
        "quintile_backtest", result_df, order=["quintile"]
    )


def daily_rank_ic(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the rank correlation (IC) between the rule-based score and forward returns for each trading day."""
    inputs = Inputs(spark, input_dir, settings)
    scored_df = inputs.price_keys.join(inputs.scores, "symbol").select(
        "symbol", "vendor_symbol", "overall_score"
    )
    return backtests.compute_daily_correlation(
        prices.join_company_returns(inputs.investable_returns, scored_df),
        "overall_score",
    )


def monthly_stress_quintiles(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare site owners' forward returns across water stress quintiles for each month."""
    inputs = Inputs(spark, input_dir, settings)
    owners_df = inputs.price_keys.join(
        inputs.owner_exposure.select("symbol", "w_stress_weighted"), "symbol"
    )
    returns_df = prices.join_company_returns(
        prices.get_month_end_returns(inputs.investable_returns), owners_df
    )
    quintiles_df = backtests.compute_quintile_returns(
        returns_df, "w_stress_weighted", by=["month_start"]
    )
    return quintiles_df.withColumnRenamed("mean_signal", "mean_stress")


def point_in_time_inputs(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconstruct each investable company's sector, ratios and exposure as of the start of each month.

    Covers ``settings.history_months``. Each month uses only data published before it began, so restatements
    never apply retroactively. The universe and the lookup tables are not point-in-time.
    """
    return _point_in_time_inputs(Inputs(spark, input_dir, settings))


def walk_forward_backtest(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train the ranker on point-in-time data at the start of each month and evaluate it on that month's returns.

    Features come from ``point_in_time_inputs``, and each company's return is measured from its first trading day of
    the month. Each month's model uses the full ``settings.ranker`` configuration and is fitted on all returns realised
    by then, with labels computed within that training set. This prevents look-ahead bias in its scores.

    Returns one row per labelled company for each month that has a model, with the features, return, label, score,
    and that month's training set size and metrics. Writes ``walk_forward_backtest.parquet``.
    """
    inputs = Inputs(spark, input_dir, settings)
    returns_df = prices.join_company_returns(
        prices.get_month_start_returns(inputs.investable_returns), inputs.price_keys
    )
    returns_df = returns_df.select("month_start", "symbol", "end_date", "ret_fwd_12m")
    panel_df = features.build_monthly_features(_point_in_time_inputs(inputs)).join(
        returns_df, ["month_start", "symbol"]
    )
    scored_df = walk_forward.run_backtest(panel_df, settings.ranker)
    return Folder.for_output(spark, output_dir).write_parquet(
        "walk_forward_backtest", scored_df
    )


def walk_forward_returns(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report the investment performance of the ``walk_forward_backtest`` scores for each month.

    Returns the rank correlation between score and raw return, overall and within sectors, and the mean returns of
    the top and bottom quintiles. Writes ``walk_forward_returns.csv`` alongside the backtest output.
    """
    output = Folder.for_output(spark, output_dir)
    monthly_df = walk_forward.compute_monthly_returns(
        walk_forward_backtest(spark, input_dir, output.path, settings=settings)
    )
    return output.write_csv("walk_forward_returns", monthly_df, order=["month_start"])


def _point_in_time_inputs(inputs: Inputs) -> DataFrame:
    months = history.MonthRange(*inputs.settings.history_months)
    sectors_df = inputs.read(SECTOR_HISTORY)
    ratios_df = inputs.read(FUNDAMENTALS_HISTORY)
    site_intervals_df = history.build_site_intervals(
        inputs.read(SITE_HISTORY), inputs.stress_of, months
    )
    symbols_df = inputs.investable_symbols.join(site_intervals_df, "symbol", "left")
    companies_df = history.with_monthly_exposure(
        history.build_monthly_profiles(symbols_df, sectors_df, ratios_df, months)
    )
    panel_df = inputs.with_defaults(companies_df).fillna(0, ["n_sites"])
    panel_df = panel_df.withColumns(
        {name: snap_to_zero(name) for name in (*RATIOS, *FEATURES)}
    )
    return panel_df.select(
        months.start_of("month").alias("month_start"),
        "symbol",
        "sector",
        *RATIOS,
        "n_sites",
        *FEATURES,
    )
