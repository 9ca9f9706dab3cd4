"""Tests for features, validation metrics and backtests against hand-computed results for a few companies."""

from __future__ import annotations

import math
from datetime import date

import pytest

from basinrank import Settings
from basinrank.jobs import backtests, labels, ranker
from basinrank.settings import PriceRules
from tests.support import assert_rows, listing, make_price_series, table, write_inputs

ONE_DAY_HORIZON_SETTINGS = Settings(prices=PriceRules(horizon_rows=1))
JANUARY = date(2025, 1, 1)
LAST_OF_JANUARY = date(2025, 1, 31)
FEBRUARY = date(2025, 2, 1)
SQRT_2 = math.sqrt(2)
# Baseline water stress is 0 for AA, 1 for BB, and so on.
COUNTRIES = ["AA", "BB", "CC", "DD", "EE", "FF"]
WATER_STRESS_LOOKUP = table("country baseline_water_stress", *zip(COUNTRIES, "012345"))


@pytest.fixture(scope="module")
def two_sectors(tmp_path_factory):
    """Write inputs for two sectors, each with water stress values 1, 2 and 4.

    Mining has target ranks 1, 2/3, 1/3 and water baseline predictions 0.8, 0.6, 0.2. Power has target ranks
    1/3, 1, 2/3 and predictions 0.9, 0.8, 0.6.
    """
    symbols = ["M1", "M2", "M3", "P1", "P2", "P3"]
    profiles = zip(
        symbols, ["Mining"] * 3 + ["Power"] * 3, [0, 10, 30, 100, None, math.nan]
    )
    return write_inputs(
        tmp_path_factory.mktemp("two_sectors"),
        listings=list(map(listing, symbols)),
        company_profiles=table("symbol sector water_intensity_m3", *profiles),
        sites=table("symbol country", *zip(symbols, ["BB", "CC", "EE"] * 2)),
        fundamentals=table("symbol roe", *zip(symbols, [1, 2, 3, 1, None, 3])),
        return_labels=table(
            "symbol target", *zip(symbols, [0.3, 0.2, 0.1, 0.1, 0.3, 0.2])
        ),
        stress_lookup=WATER_STRESS_LOOKUP,
        sector_vulnerability=table(
            "sector water_vulnerability", ("Mining", "1"), ("Power", "0.5")
        ),
    )


def test_feature_scaling_includes_imputed_zeros(spark, two_sectors):
    unflagged_z = -1 / SQRT_2
    assert_rows(
        ranker.scaled_features(spark, two_sectors).select(
            "symbol", "roe_z_sec", "hs_flag", "bm_z_sec"
        ),
        *[
            ("M1", -SQRT_2, unflagged_z, 0),
            ("M2", 0, unflagged_z, 0),
            ("M3", SQRT_2, SQRT_2, 0),
        ],
        *[("P1", -1, unflagged_z, 0), ("P2", 0, unflagged_z, 0), ("P3", 1, SQRT_2, 0)],
    )


@pytest.fixture(scope="module")
def two_days(tmp_path_factory):
    """Write inputs for companies A to G with increasing rule scores and decreasing stress. G has no sector or site."""
    returns = zip(
        "ABCDEFG",
        [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7],
        [0.7, 0.6, 0.5, 0.4, 0.3, 0.1, 0.1],
    )
    series = (
        make_price_series(
            symbol, [1, 1 + ret1, (1 + ret1) * (1 + ret2)], LAST_OF_JANUARY
        )
        for symbol, ret1, ret2 in returns
    )
    return write_inputs(
        tmp_path_factory.mktemp("two_days"),
        listings=list(map(listing, "ABCDEFG")),
        company_profiles=table(
            "symbol sector env_score", *zip("ABCDEFG", [*"XXXYYY", None], range(7))
        ),
        fundamentals=table(
            "symbol pb roe",
            *zip("ABCDEFG", [1, 1, 1, 1, 1, 1, 2], [0, 0, 3, 0, 0, 0, 0]),
        ),
        sites=table("symbol country", *zip("FEDCBA", COUNTRIES)),
        stress_lookup=WATER_STRESS_LOOKUP,
        daily_prices=[row for rows in series for row in rows],
    )


def test_quintile_backtest(spark, two_days):
    pair_stddev = 0.1 / SQRT_2
    expected = [
        (1, 0.65, pair_stddev, 2),
        (2, 0.45, pair_stddev, 2),
        (3, 0.3, None, 1),
        (4, 0.1, None, 1),
        (5, 0.1, None, 1),
    ]
    assert_rows(
        backtests.quintile_backtest(spark, two_days, settings=ONE_DAY_HORIZON_SETTINGS),
        *expected,
    )


def test_daily_rank_ic_uses_average_rank_for_ties(spark, two_days):
    ic_df = backtests.daily_rank_ic(spark, two_days, settings=ONE_DAY_HORIZON_SETTINGS)
    assert_rows(ic_df, (LAST_OF_JANUARY, 7, 1), (FEBRUARY, 7, -math.sqrt(27.5 / 28)))


def test_monthly_stress_quintiles(spark, two_days):
    assert_rows(
        backtests.monthly_stress_quintiles(
            spark, two_days, settings=ONE_DAY_HORIZON_SETTINGS
        ).filter("quintile in (1, 5)"),
        *[(JANUARY, 1, 2, 0.5, 0.55, 0.1 / SQRT_2), (JANUARY, 5, 1, 5, 0.1, None)],
        *[(FEBRUARY, 1, 2, 0.5, 0.2, 0.2 / SQRT_2), (FEBRUARY, 5, 1, 5, 0.7, None)],
    )


def test_daily_sector_return_ranks(spark, two_days):
    ranks_df = labels.daily_sector_return_ranks(
        spark, two_days, settings=ONE_DAY_HORIZON_SETTINGS
    ).filter("symbol in ('A', 'E', 'G')")
    assert_rows(
        ranks_df,
        *[("A", LAST_OF_JANUARY, "X", 0.1, -1, 1 / 3), ("A", FEBRUARY, "X", 0.7, 1, 1)],
        *[
            ("E", LAST_OF_JANUARY, "Y", 0.5, 0, 2 / 3),
            ("E", FEBRUARY, "Y", 0.3, 1 / math.sqrt(21), 2 / 3),
        ],
        *[("G", LAST_OF_JANUARY, "UNK", 0.7, 0, 1), ("G", FEBRUARY, "UNK", 0.1, 0, 1)],
    )


def test_monthly_adjusted_labels_fit_separate_slope_per_month(spark, two_days):
    # Profitability varies only in sector X, where it fully explains C's return. Sector Y is only demeaned.
    labels_df = labels.monthly_adjusted_labels(
        spark, two_days, settings=ONE_DAY_HORIZON_SETTINGS
    ).orderBy("month_start", "symbol")
    january_targets = [-0.05, 0.05, 0, -0.1, 0, 0.1, 0]
    february_targets = [0.05, -0.05, 0, 4 / 30, 1 / 30, -5 / 30, 0]
    assert [row["target"] for row in labels_df.collect()] == pytest.approx(
        january_targets + february_targets
    )
