"""Tests for site stress and company exposure, using manually maintained CSV inputs and hand-computed results."""

from __future__ import annotations

import pytest

from basinrank import MissingInputError
from basinrank.jobs import exposure
from basinrank.sources.tables import EXPOSURE_MEASURES
from tests.support import read_csv_rows, collect_by_key, listing, write_inputs

WATER_STRESS_CSV = " country , region ,Baseline Water Stress\nUS,ANY,9\nusa,,2.0\nUS,AZ,4.8\nTW,NORTH,4.0\nMX,ANY,n/a\nMX,SON,5\n"
SITES_CSV = "symbol,site_id,country,region,weight\nA,1,US,az,3\nA,2,Taiwan,north,abc\nB,1,TW,north,0\nC,1,MX,son,\n"


@pytest.fixture
def folder(tmp_path):
    write_inputs(tmp_path, listings=[listing(symbol) for symbol in "ABCD"])
    (tmp_path / "stress_lookup.csv").write_text(WATER_STRESS_CSV)
    (tmp_path / "sites.csv").write_text(SITES_CSV)
    (tmp_path / "company_profiles.csv").write_text(
        "symbol,sector\nA,Mining\nA,Banks\nD,mining\n"
    )
    (tmp_path / "sector_vulnerability.csv").write_text(
        "sector,water_vulnerability\nMining,0.9\n"
    )
    return tmp_path


def test_exposure_applies_weights_and_defaults(spark, folder):
    exposure.exposure_features(spark, folder, folder / "out")
    assert collect_by_key(
        spark.read.parquet(str(folder / "out/exposure_features.parquet")),
        *EXPOSURE_MEASURES,
    ) == {
        "A": (2.5, 0.25, 0.9),
        "B": (0.0, 0.0, 0.3),
        "C": (2.5, 0.0, 0.3),
        "D": (2.5, 0.0, 0.3),
    }


def test_region_first_exposure_prefers_regional_values(spark, folder):
    actual = collect_by_key(
        exposure.exposure_region_first(spark, folder), "w_stress_weighted", "n_changed"
    )
    assert actual == {"A": (pytest.approx(4.6), 1), "B": (0.0, 0), "C": (5.0, 1)}


def test_only_listings_are_required(spark, tmp_path):
    with pytest.raises(MissingInputError, match="listings"):
        exposure.exposure_features(spark, tmp_path)
    features_df = exposure.exposure_features(
        spark, write_inputs(tmp_path, listings=[listing("A")])
    )
    assert list(map(tuple, features_df.collect())) == [("A", None, 0.3, 2.5, 0.0)]


def test_site_weight_defaults_to_one_when_column_is_missing(spark, tmp_path):
    (tmp_path / "sites.csv").write_text("symbol,site_id,country\nA,1,US\nA,2,\n")
    assert collect_by_key(
        exposure.site_stress(spark, tmp_path), "weight", "region", key="site_id"
    ) == dict.fromkeys("12", (1.0, "ANY"))


def test_duplicate_locations_are_reported(spark, folder, caplog):
    assert exposure.load_stress_lookup(spark, folder, folder / "out").count() == 5
    expected_duplicate = {
        "country_code": "US",
        "region": "ANY",
        "baseline_water_stress": "2.0",
        "n_rows": "2",
    }
    assert read_csv_rows(folder / "out/repeated_places.csv") == [expected_duplicate]
    assert "more than once in the stress lookup: 1," in caplog.text


def test_seeded_lookup_can_be_loaded(spark, folder):
    exposure.seed_stress_lookup(spark, folder, folder / "out")
    lookup_df = exposure.load_stress_lookup(spark, folder / "out")
    assert collect_by_key(lookup_df, "baseline_water_stress", key="country_code") == {
        "US": 2.0,
        "TW": 2.5,
        "MX": 2.5,
    }


def test_seeding_falls_back_to_input_lookup_without_sites(spark, tmp_path):
    (tmp_path / "stress_lookup.csv").write_text(WATER_STRESS_CSV)
    defaulted_by_country = collect_by_key(
        exposure.seed_stress_lookup(spark, tmp_path), "defaulted", key="country_code"
    )
    assert defaulted_by_country == {"US": False, "MX": True}
