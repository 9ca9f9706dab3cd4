"""Tests that approximate aggregations stay within tolerance of the exact results."""

from __future__ import annotations

import numpy as np
import pytest

from basinrank.definitions import sql_definitions
from basinrank.jobs import prices, quality, scoring
from tests.support import collect_by_key, connect_duckdb


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_exact_query(input_dir, query_name):
    return connect_duckdb(input_dir).sql(sql_definitions()[query_name]).df()


def assert_quantiles(row, values):
    assert row["n"] == len(values)
    for name in row.__fields__[2:]:
        fraction = int(name[1:]) / 100
        assert np.sum(values < row[name]) <= (fraction + 0.001) * len(values) + 1
        assert np.sum(values <= row[name]) >= (fraction - 0.001) * len(values) - 1
    assert (
        values.min() <= row[2]
        and list(row[2:]) == sorted(row[2:])
        and row[-1] <= values.max()
    )


def test_return_quantiles(spark, folder):
    returns = run_exact_query(folder, "forward_returns")
    returns_by_month = returns["ret_fwd_12m"].groupby(
        returns["trade_date"].map(lambda day: day.date().replace(day=1))
    )
    actual = prices.approx_return_quantiles(spark, folder).collect()
    assert len(actual) == returns_by_month.ngroups
    for row in actual:
        assert_quantiles(row, returns_by_month.get_group(row["month_start"]))


def test_indicator_bounds(spark, folder):
    indicators = (
        run_exact_query(folder, "company_indicators")
        .dropna()
        .groupby("indicator")["value"]
    )
    actual = quality.approx_indicator_bounds(spark, folder).collect()
    assert len(actual) == 6
    for row in actual:
        assert_quantiles(row, indicators.get_group(row["indicator"]))


def test_price_coverage(spark, folder):
    exact_counts = connect_duckdb(folder).sql("""
        SELECT date_trunc('month', trade_date)::DATE, count(*), count(DISTINCT vendor_symbol),
            count(DISTINCT (vendor_symbol, trade_date))
        FROM daily_prices GROUP BY 1 ORDER BY 1
        """)
    estimates = sorted(prices.approx_price_coverage(spark, folder).collect())
    for actual, expected in zip(estimates, exact_counts.fetchall(), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_score_percentiles(spark, folder):
    ranks = run_exact_query(folder, "rule_leaderboard").set_index("symbol")["mean_rank"]
    actual = collect_by_key(
        scoring.approx_score_percentiles(spark, folder), "approx_pct"
    )
    assert actual == pytest.approx((100 * ranks / len(ranks)).to_dict(), abs=0.25)
