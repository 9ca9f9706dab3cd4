"""Tests for master data and data quality reports against hand-computed results. Vendor responses are synthetic."""

from __future__ import annotations

import math
from datetime import UTC, datetime

from pyspark.sql.functions import unix_seconds

from basinrank.jobs import exposure, fundamentals, profiles, quality, scoring, universe
from basinrank.streaming.jobs import stream_feed_health
from tests.support import (
    FIRST_DAY,
    assert_rows,
    collect_by_key,
    listing,
    make_price_series,
    table,
    write_inputs,
)

FETCHED_AT = datetime(2025, 6, 1, tzinfo=UTC)
# Two unusual but valid JSON payloads, followed by three malformed ones that start with a valid object.
EDGE_CASE_PAYLOADS = [
    '{"sector":{"a":1,"a":2},"country":"US","priceToBook":{"x":{"a":1,"a":2},"profitMargins":9},"returnOnEquity":2}',
    '{"_end_of_payload":"x","_corrupt":1,"item":{},"sector":"7","priceToBook":3}',
    '{"sector":"X","priceToBook":1},{"_end_of_payload":true}]} junk {}',
    '{"sector":"X","priceToBook":1}} {}',
    '{"sector":"X","priceToBook":1}] {}',
]
WATER_STRESS_LOOKUP = table(
    "country region baseline_water_stress",
    ("AA", "ANY", "1"),
    ("BB", "north", "5"),
    ("CC", None, "n/a"),
)


def make_vendor_records(*payloads: str | None, feed: str = "info") -> list[dict]:
    return [
        {"symbol": "A", "feed": feed, "fetched_at": FETCHED_AT, "payload": payload}
        for payload in payloads
    ]


def test_clean_symbols(spark, tmp_path):
    usable = ["A", "brk.b", "AB-C", "TWELVECHARSX", "A-UX", "NULL"]
    unusable = [
        "",
        "THIRTEENCHARS",
        "-A",
        "ALL-p-J",
        "A.WTS",
        "a.pr",
        "A-U",
        "A-w",
        "A-WS",
        "A-WT",
        "A ",
        "A\n",
        "É",
    ]
    input_dir = write_inputs(
        tmp_path, listings=list(map(listing, [*usable, *unusable, "A", None]))
    )
    expected = dict.fromkeys(usable, True) | dict.fromkeys(unusable, False)
    assert (
        collect_by_key(universe.clean_symbols(spark, input_dir), "usable") == expected
    )


def test_company_identifiers(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        listings=[
            listing("A", isin="I1"),
            listing("B"),
            listing("C", exchange="XPAR"),
            listing("D", status="Gone"),
        ],
        issuer_registry=table(
            "cik ticker", (5, "A"), (30, "B"), (7, "B"), (7, "B"), (1, "c")
        ),
        exchange_country=table("exchange country", ("NYSE", "US")),
    )
    assert_rows(
        universe.company_identifiers(spark, input_dir),
        ("A", "NYSE", 5, "I1", "isin", "US"),
        ("B", "NYSE", 7, "7", "cik", "US"),
        ("C", "XPAR", None, "C", "ticker", None),
    )


def test_issuer_rankings(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        listings=[listing("A", isin="I"), listing("B", isin="I"), *map(listing, "CDE")],
        issuer_registry=table("cik ticker", (1, "B"), (1, "C")),
        company_profiles=table(
            "symbol env_score", ("A", 0), ("B", 50), ("C", 50), ("D", 100)
        ),
    )
    # The highest environmental score contributes 0.1 to a pillar with weight 0.15.
    issuers_df = scoring.issuer_rankings(spark, input_dir)
    assert_rows(
        issuers_df,
        ("A", "B", 3, 0.0075, 2),
        ("D", "D", 1, 0.015, 1),
        ("E", "E", 1, 0, 3),
    )


def test_extract_profiles(spark, tmp_path):
    padded_payload = '{"sector":" Mining\\t","country":"\\u00eele"}'
    records = make_vendor_records(
        padded_payload, '{"Sector":"X"}', '{"sector":7,"country":" "}', "[]"
    )
    records += make_vendor_records(
        '{"Country":"us","sector":"X"}', feed="overview"
    ) + make_vendor_records('{"sector":"X"}', feed="Info")
    input_dir = write_inputs(
        tmp_path, vendor_records=[*records, records[0] | {"seq": 0}]
    )
    profiles_df = profiles.extract_profiles(spark, input_dir)
    assert_rows(
        profiles_df, (0, "A", "info", "Mining", "ÎLE"), (4, "A", "overview", None, "US")
    )


def test_extract_fundamentals(spark, tmp_path):
    payload = '{"priceToBook":" 1e1 ","returnOnEquity":-0.5,"profitMargins":"N/A"}'
    records = make_vendor_records(
        payload, '{"x":{"priceToBook":1}}', payload[:-1], None
    ) + make_vendor_records(payload, feed="overview")
    fundamentals_df = fundamentals.extract_fundamentals(
        spark, write_inputs(tmp_path, vendor_records=records)
    )
    assert_rows(fundamentals_df, (0, "A", 10, -0.5, None), (1, "A", None, None, None))


def test_payload_validity_is_independent_of_keys_and_values(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path, vendor_records=make_vendor_records(*EDGE_CASE_PAYLOADS)
    )
    assert_rows(
        profiles.extract_profiles(spark, input_dir),
        (0, "A", "info", None, "US"),
        (1, "A", "info", "7", None),
    )
    assert_rows(
        fundamentals.extract_fundamentals(spark, input_dir),
        (0, "A", None, 2, None),
        (1, "A", 3, None, None),
    )
    assert_rows(
        stream_feed_health(spark, input_dir), ("info", FETCHED_AT.date(), 5, 3, 2)
    )


def test_reads_profile_files_with_different_schemas(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'seq,symbol,sector,country,gov_score\n1,NULL," Pulp, ""P""\nInc",NA,NaN\n'
    )
    (tmp_path / "b.csv").write_text('seq,ticker,sector\n2,B,""\n')
    (tmp_path / "c.csv").write_text(
        "gov_score,env_score,symbol,seq,remark\n7,n/a,B,3,x\n"
    )
    profiles_df = profiles.read_profile_files(spark, [tmp_path]).select(
        "seq", "symbol", "sector", "country", "gov_score"
    )
    assert_rows(
        profiles_df,
        (1, "NULL", ' Pulp, "P"\nInc', "NA", None),
        (2, "B", None, None, None),
        (3, "B", None, None, 7),
    )


def test_sector_factor_scores(spark, tmp_path):
    ratios = [
        ("A", math.e, 1, 9),
        ("B", 1, math.nan, 3),
        ("C", 1 / math.e, None, None),
        ("D", 0, 5, None),
    ]
    input_dir = write_inputs(
        tmp_path,
        fundamentals=table("symbol pb roe profit_margin", *ratios),
        company_profiles=table(
            "symbol sector", ("A", "X"), ("B", "X"), ("C", "X"), ("A", "Y")
        ),
    )
    assert_rows(
        fundamentals.sector_factor_scores(spark, input_dir),
        ("A", "X", -1, 1, -1, -1, -1, -(0.5**0.5)),
        ("B", "X", 0, 3, 0, 0, 0, 0.5**0.5),
        ("C", "X", 1, None, 1, None, 1, None),
        ("D", "UNK", None, 5, None, 1, 0, 0),
    )


def test_normalize_countries(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        sites=table("country", ["uk"], ["uk"], [" "], ["Cayman"], [None]),
        company_profiles=table("country", ["uk"], ["\xa0france\t"]),
        country_aliases=table("spelling country_code", ("UK", "GB"), ("FRANCE", "FR")),
    )
    assert_rows(
        exposure.normalize_countries(spark, input_dir),
        (" ", None, "blank", 1),
        ("Cayman", "CA", "cut", 1),
        ("uk", "UK", "code", 3),
        ("\xa0france\t", "FR", "alias", 1),
    )


def write_exposure_inputs(input_dir) -> str:
    """Write inputs where A has stress 2 (25% high-stress), B has 5 (100%), C has no sites and Z is unlisted."""
    sites = [
        ("A", "AA", None, "3"),
        ("A", "BB", "North", "1"),
        ("B", "BB", "north", "8"),
        ("B", "AA", None, "0"),
    ]
    return write_inputs(
        input_dir,
        listings=list(map(listing, "ABC")),
        company_profiles=table("symbol sector", ("A", "X"), ("B", "X")),
        sites=table("symbol country region weight", *sites, ("Z", "AA", None, None)),
        stress_lookup=WATER_STRESS_LOOKUP,
    )


def test_exposure_diagnostics(spark, tmp_path):
    high_stress_stats = (3, 5 / 12, (13 / 48) ** 0.5, 0, 0.125, 0.25, 0.625, 1)
    assert_rows(
        exposure.exposure_diagnostics(spark, write_exposure_inputs(tmp_path)),
        ("universe", "pct_ops_high_stress", *high_stress_stats),
        (
            "universe",
            "w_stress_weighted",
            3,
            9.5 / 3,
            (31 / 12) ** 0.5,
            2,
            2.25,
            2.5,
            3.75,
            5,
        ),
        ("with_sites", "pct_ops_high_stress", *high_stress_stats),
        (
            "with_sites",
            "w_stress_weighted",
            3,
            8 / 3,
            (13 / 3) ** 0.5,
            1,
            1.5,
            2,
            3.5,
            5,
        ),
    )


def test_sector_country_exposure(spark, tmp_path):
    exposure_df = exposure.sector_country_exposure(
        spark, write_exposure_inputs(tmp_path)
    )
    assert_rows(
        exposure_df, ("X", "AA", 1, 1, 0.75, 0, 1), ("X", "BB", 2, 2, 1.25, 1.25, 5)
    )


def test_stress_lookup_gaps(spark, tmp_path):
    locations = [
        ("A", "AA", "x"),
        ("A", None, None),
        ("A", "BB", "south"),
        ("A", "CC", "x"),
        ("A", "DD", None),
    ]
    sites = table(
        "symbol country region",
        *locations,
        ("A", "dd", "any"),
        ("B", "DD", None),
        (None, "DD", None),
    )
    assert_rows(
        exposure.stress_lookup_gaps(
            spark,
            write_inputs(tmp_path, sites=sites, stress_lookup=WATER_STRESS_LOOKUP),
        ),
        (None, "ANY", "no_country", 1, 1),
        ("BB", "SOUTH", "unknown_region", 1, 1),
        ("CC", "X", "no_value", 1, 1),
        ("DD", "ANY", "unknown_country", 4, 2),
    )


def test_sector_vulnerability_gaps(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        listings=list(map(listing, "ABCDEF")),
        company_profiles=table(
            "symbol sector",
            *zip("ABCDEZ", ["Mining", " mining", "Banks", "Toys", "Toys", "Tea"]),
        ),
        sector_vulnerability=table(
            "sector water_vulnerability", ("Mining", "0.3"), ("Banks", "tbd")
        ),
    )
    assert_rows(
        exposure.sector_vulnerability_gaps(spark, input_dir),
        (None, "no_sector", None, 1),
        (" mining", "other_spelling", "Mining", 1),
        ("Banks", "no_value", None, 1),
        ("Toys", "unknown_sector", None, 2),
    )


def test_pending_symbols(spark, tmp_path):
    retried_at = datetime(2025, 6, 9, tzinfo=UTC)
    failed, retried, other_feed = make_vendor_records(None, "{}") + make_vendor_records(
        "{}", feed="overview"
    )
    input_dir = write_inputs(
        tmp_path,
        listings=[
            listing("A"),
            listing("B"),
            listing("C-U"),
            listing("D", asset_type="ETF"),
        ],
        company_profiles=table("symbol", ["B"], [None]),
        fundamentals=table("symbol", ["A"], ["B"]),
        vendor_records=[
            failed,
            retried | {"fetched_at": retried_at},
            other_feed,
            failed | {"seq": 0},
        ],
    )
    pending_df = quality.pending_symbols(spark, input_dir).withColumn(
        "last_attempt", unix_seconds("last_attempt")
    )
    assert_rows(
        pending_df,
        ("fundamentals", "C-U", 0, None),
        ("profiles", "A", 2, retried_at.timestamp()),
        ("profiles", "D", 0, None),
    )


def test_coverage_counts(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        listings=[*map(listing, "AABD"), listing("C", asset_type="ETF")],
        company_profiles=table(
            "symbol sector", ("A", "X"), ("B", "X"), ("C", None), ("A", "Y"), ("Z", "Y")
        ),
        sites=table("symbol", ["A"], ["A"], ["Z"]),
        fundamentals=table("symbol", ["A"], ["B"]),
        return_labels=table("symbol target", ("A", math.nan), ("D", 0.1)),
        daily_prices=make_price_series("B.L", [1]) + make_price_series("C", [1]),
    )
    assert_rows(
        quality.coverage_counts(spark, input_dir),
        ("UNK", 2, 1, 0, 0, 1, 1, 0),
        ("X", 2, 2, 1, 2, 0, 2, 1),
    )


def test_describe_text_columns(spark, tmp_path):
    sites = table(
        "symbol site_id country weight",
        ("b", "1", "US", ""),
        ("B", "1", "US ", ""),
        (None, "2", "us", "1"),
    )
    assert_rows(
        quality.describe_text_columns(spark, write_inputs(tmp_path, sites=sites)),
        ("country", 3, 0, 3, "US", 1),
        ("region", 0, 3, 0, None, None),
        ("site_id", 3, 0, 2, "1", 2),
        ("symbol", 2, 1, 2, "B", 1),
        ("weight", 3, 0, 2, "", 2),
    )


def test_indicator_statistics(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        company_profiles=table("env_score", [1], [2], [3], [10], [math.inf], [None]),
        fundamentals=table("symbol pb", ("A", -4), ("B", math.nan)),
    )
    stats_df = quality.indicator_statistics(spark, input_dir)
    assert stats_df.count() == 9
    assert_rows(
        stats_df.filter("column_name in ('env_score', 'pb', 'roe')"),
        ("env_score", 4, 2, 4, (50 / 3) ** 0.5, 1, 1.75, 2.5, 4.75, 10),
        ("pb", 1, 1, -4, None, -4, -4, -4, -4, -4),
        ("roe", 0, 2, *[None] * 7),
    )


def test_price_feed_quality_does_not_filter_by_date(spark, tmp_path):
    old_date = FIRST_DAY.replace(year=2015)
    after_as_of = FIRST_DAY.replace(year=2026)
    closes = [
        *make_price_series("A", [1, 0], old_date),
        *make_price_series("A", [2], old_date, fetch=2),
    ]
    closes += [
        *make_price_series("A", [math.nan], after_as_of),
        *make_price_series("B", [5], old_date) * 2,
    ]
    assert_rows(
        quality.price_feed_quality(spark, write_inputs(tmp_path, daily_prices=closes)),
        ("A", 4, 3, old_date, after_as_of, 11 * 365 + 3 - 1, 2, 1),
        ("B", 2, 1, old_date, old_date, None, 0, 0),
    )
