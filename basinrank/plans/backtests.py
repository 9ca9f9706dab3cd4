"""Backtests of company scores and exposure against forward returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, stddev_samp

from basinrank.functions.numeric import tie_value
from basinrank.operators.correlation import rank_correlation
from basinrank.operators.ordering import with_ntile

QUINTILES = 5


def compute_quintile_returns(
    returns: DataFrame, signal: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the size, mean signal and return statistics of each quintile, numbered by ascending signal.

    Ties are broken by symbol, so the quintiles stay equal in size even if most companies share a value.
    """
    df = returns.select(
        *by, "symbol", signal, "ret_fwd_12m", tie_value(signal).alias("tie_signal")
    )
    return (
        with_ntile(df, "quintile", QUINTILES, ["tie_signal", "symbol"], by)
        .groupBy(*by, "quintile")
        .agg(
            count("*").alias("n_symbols"),
            avg(signal).alias("mean_signal"),
            avg("ret_fwd_12m").alias("mean"),
            stddev_samp("ret_fwd_12m").alias("std"),
        )
    )


def compute_daily_correlation(returns: DataFrame, signal: str) -> DataFrame:
    """Compute the rank correlation between the signal and the forward return for each trade date."""
    rounded_df = returns.withColumns(
        {name: tie_value(name) for name in (signal, "ret_fwd_12m")}
    )
    return rank_correlation(rounded_df, signal, "ret_fwd_12m", ["trade_date"])
