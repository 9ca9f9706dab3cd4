"""Tests for the rule-based score and its configuration, using hand-calculated expected values."""

from __future__ import annotations

import pytest

from basinrank import Settings
from basinrank.jobs import scoring
from basinrank.sources.tables import INDICATORS
from tests.support import read_csv_rows, collect_by_key, listing, write_inputs

PROFILES = {
    "BEST": (5, 0.1, 1, 1, 1, 1),
    "GOOD": (7, 0.2, 1, 5 / 6, 5 / 6, 0.8),
    "FAIR": (10, 0.5, 1, 0, 0, 0),
    "POOR": (20, 0.3, 0, 1 / 6, 1 / 6, 0.2),
}


@pytest.fixture
def folder(tmp_path):
    profiles = [
        {"symbol": symbol, **dict(zip(INDICATORS, values))}
        for symbol, values in PROFILES.items()
    ]
    return write_inputs(
        tmp_path,
        listings=list(map(listing, [*PROFILES, "NONE", "BLANK"])),
        company_profiles=profiles,
    )


def test_default_composite_score_is_sorted_by_rank(spark, folder):
    actual = (
        scoring.composite_score(spark, folder)
        .select("symbol", "water_score", "overall_score", "rank")
        .collect()
    )
    expected = [
        ("BEST", 0.8, 0.52, 1),
        ("GOOD", 0.690833, 0.4475, 2),
        ("FAIR", 0.433333, 0.26, 3),
        ("POOR", 0.125, 0.082, 4),
        ("BLANK", 0, 0, 5),
        ("NONE", 0, 0, 5),
    ]
    assert list(map(tuple, actual)) == [
        pytest.approx(row, abs=1e-6) for row in expected
    ]


def test_scores_listings_keyed_by_ticker_without_profiles(spark, tmp_path):
    (tmp_path / "listings.csv").write_text("ticker\nA\nB\n")
    scores_df = scoring.composite_score(spark, tmp_path)
    assert collect_by_key(
        scores_df, "basin_stress", "overall_score", "rank"
    ) == dict.fromkeys("AB", (None, 0.0, 1))
    leaderboard_df = scoring.rule_leaderboard(spark, tmp_path)
    assert collect_by_key(leaderboard_df, "score_0_100", "score_pct") == dict.fromkeys(
        "AB", (100, 75)
    )


def test_indicators_winsorization_and_scenarios_are_configurable(spark, tmp_path):
    write_inputs(tmp_path, listings=list(map(listing, "ABCDE")))
    (tmp_path / "company_profiles.csv").write_text(
        "symbol,spills\nA,0\nB,1\nC,2\nD,3\nE,1000\n"
    )
    spills_indicator = {
        "name": "few_spills",
        "column": "spills",
        "weight": 1,
        "higher_is_better": False,
    }
    scoring_config = {
        "pillars": [
            {
                "name": "safety",
                "column": "safety_score",
                "weight": 2,
                "indicators": [spills_indicator],
            }
        ],
        "clip_quantiles": [0.25, 0.75],
        "scenarios": {"upside_down": {"safety": -1}},
    }
    settings = Settings.from_mapping({"scoring": scoring_config})
    winsorized_df = scoring.winsorized_score(spark, tmp_path, settings=settings)
    assert winsorized_df.columns == ["symbol", "safety_score", "overall_score", "rank"]
    assert collect_by_key(winsorized_df, "overall_score") == dict(
        zip("ABCDE", [2, 2, 1, 0, 0])
    )
    sensitivity_df = scoring.pillar_sensitivity(spark, tmp_path, settings=settings)
    assert collect_by_key(sensitivity_df, "rank") == dict(zip("EDCBA", range(1, 6)))


def test_rankings_are_written_in_rank_order(spark, folder, tmp_path):
    scoring.top_companies(
        spark, folder, tmp_path / "out", settings=Settings(top_count=5)
    )
    scoring.covered_rankings(spark, folder, tmp_path / "out")
    assert [
        row["symbol"] for row in read_csv_rows(tmp_path / "out/top_companies.csv")
    ] == [*PROFILES, "BLANK"]
    assert [
        row["symbol"] for row in read_csv_rows(tmp_path / "out/covered_rankings.csv")
    ] == list(PROFILES)
