"""Tests for column expressions and distributions against hand-computed values and Python's built-in parsers."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, concat, lit

from basinrank.functions import distributions, numeric, payloads, symbols, text
from basinrank.plans.countries import CountryCodeResolver, build_standard_aliases
from basinrank.sources.summaries import create_summary_df


def evaluate_expression(spark, expression, values, data_type="string"):
    df = create_summary_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def test_parse_decimal_accepts_only_finite_decimals(spark):
    valid = {"2": 2.0, "\t-1.5e1\xa0": -15.0, "+.5": 0.5, "3.": 3.0, "1E-2\n": 0.01}
    invalid = [
        "",
        "abc",
        "0,5",
        "12%",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "1e999",
        "1_0",
        ".",
        "1 2",
        "٣",
        None,
    ]
    assert_expression_results(
        spark, numeric.parse_decimal, valid | dict.fromkeys(invalid)
    )


def test_finite_and_clip_preserve_nulls(spark):
    assert evaluate_expression(
        spark, numeric.finite, [1e308, math.nan, -math.inf, None], "double"
    ) == [1e308, None, None, None]
    assert_expression_results(
        spark,
        lambda value: numeric.clip(value, 0.0, 1.0),
        {-1.0: 0.0, 0.4: 0.4, 7.0: 1.0, None: None},
        "double",
    )


def test_tie_value_rounds_away_floating_point_summation_error(spark):
    assert_expression_results(
        spark,
        numeric.tie_value,
        {0.1 + 0.2: 0.3, 0.3: 0.3, 1e-11: 0.0, 2e-10: 2e-10, 1e300: 1e300},
        "double",
    )


def test_row_mean_skips_nulls(spark):
    df = create_summary_df(
        spark, [(1.0, None, 4.0), (None, None, None)], "a double, b double, c double"
    )
    assert [
        row[0] for row in df.select(numeric.row_mean(["a", "b", "c"])).collect()
    ] == [2.5, None]


def test_iso_date_parsing_is_strict(spark):
    invalid = [
        "2017-02-30",
        "2016-2-9",
        "2016-02-09 ",
        "2016-02-09\n",
        "2016-02-09T00:00",
        "1998",
        "null",
        None,
    ]
    assert_expression_results(
        spark, text.iso_date, {"2016-02-29": date(2016, 2, 29)} | dict.fromkeys(invalid)
    )


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2025, 6, 1, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
    ]
    assert_expression_results(
        spark, text.utc_date, {ts: ts.date() for ts in timestamps}, "timestamp"
    )


def test_contains_word_matches_whole_ascii_words(spark):
    cases = {
        "Gold etf": True,
        "2Fund_x": True,
        "ÉFund": True,
        "Fundry": False,
        "Refund": False,
        None: False,
    }
    assert_expression_results(
        spark, lambda name: text.contains_word(name, ["ETF", "Fund"]), cases
    )
    assert_expression_results(
        spark, lambda name: text.contains_word(name, []), {"Gold, etf": False}
    )


def test_is_usable_accepts_only_well_formed_common_stock_symbols(spark):
    usable = ["BRK.B", "BF-B", "x-un", "ABCDEFGHIJKL"]
    unusable = [
        "ALL-P-J",
        "X-U",
        "x-ws",
        "A.PRB",
        "a.wt",
        "-AB",
        " AB",
        "AB\n",
        "A/B",
        "É",
        "",
        "ABCDEFGHIJKLM",
    ]
    assert_expression_results(
        spark,
        symbols.is_usable,
        dict.fromkeys(usable, True) | dict.fromkeys(unusable, False),
    )


@pytest.mark.parametrize(("strict", "unknown_code"), [(False, "CA"), (True, None)])
def test_standard_country_codes(spark, strict, unknown_code):
    cases = {
        " usa ": "US",
        "uk": "UK",
        "Côte d'Ivoire": "CI",
        "Cayman Islands": unknown_code,
        "\t": None,
        None: None,
    }
    df = create_summary_df(spark, [(name,) for name in cases], "country string")
    resolved_df = CountryCodeResolver(build_standard_aliases(spark), strict).with_code(
        df
    )
    assert dict(resolved_df.select("country", "country_code").collect()) == cases


def test_json_extractors_distinguish_value_types(spark):
    def make_field_parser(extractor):
        return lambda value: payloads.parse_json_object(
            concat(lit('{"k":'), value, lit("}")), {"v": "k"}, extractor
        )["v"]

    text_cases = {'" a\\u00e9\\t"': "aé", '"7"': "7", '1,"k":"last"': "last"}
    assert_expression_results(
        spark,
        make_field_parser(payloads.json_text),
        text_cases | dict.fromkeys(["7", "true", '{"a":"b"}', '["a"]', '" "', "null"]),
    )
    number_cases = {
        "1.5": 1.5,
        "-3": -3.0,
        "1e-7": 1e-7,
        "0.00000001": 1e-8,
        '" 2e1 "': 20.0,
    }
    assert_expression_results(
        spark,
        make_field_parser(payloads.json_number),
        number_cases | dict.fromkeys(["true", '"N/A"', '"Infinity"', "1e999", "[1]"]),
    )


def test_parse_json_object_matches_strict_parser(spark):
    # Synthetic response payload, randomly mutated below to fuzz the parser.
    valid_payload = '{"k": "a\\n\\u00e9", "n": [-1.5e3, true, null, {"k": 1}], "z": {}}'
    rng = random.Random(3)
    cases = [
        valid_payload,
        " {} ",
        "{}]",
        "{}]}",
        '{},{"_end_of_payload":true}',
        "{'k': 1}",
        '{"k": NaN}',
        '{"k": 1,}',
    ]
    cases += [valid_payload[:length] for length in range(len(valid_payload))]
    for _ in range(1_500):
        position = rng.randrange(len(valid_payload) + 1)
        cases.append(
            valid_payload[:position]
            + rng.choice(["", *'{}[]",:\\0e-. \tx'])
            + valid_payload[position + rng.randrange(2) :]
        )

    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload, parse_constant=int), dict)
        except ValueError:
            return False

    def is_parsed(payload):
        return payloads.parse_json_object(
            payload, {"v": "k"}, payloads.json_text
        ).isNotNull()

    assert_expression_results(
        spark, is_parsed, {payload: is_json_object(payload) for payload in cases}
    )


@pytest.mark.parametrize("t", [0.0, 0.01, 0.7, -2.5, 40.0])
def test_t_tails_match_closed_forms(t):
    assert distributions.t_two_sided_p_value(t, 1) == pytest.approx(
        1 - 2 * math.atan(abs(t)) / math.pi, rel=1e-12
    )
    assert distributions.t_two_sided_p_value(t, 2) == pytest.approx(
        1 - abs(t) / math.sqrt(2 + t * t), rel=1e-11
    )
    assert distributions.t_two_sided_p_value(t, 1e8) == pytest.approx(
        math.erfc(abs(t) / math.sqrt(2)), abs=1e-6
    )


@pytest.mark.parametrize(
    ("statistic", "df"), [(0.2, 3), (1.0, 349), (7.586, 349), (30.0, 100_000)]
)
def test_f_tail_matches_closed_form_for_two_numerator_dof(statistic, df):
    expected = (1 + 2 * statistic / df) ** (-df / 2)
    assert distributions.f_upper_tail(statistic, 2, df) == pytest.approx(
        expected, rel=1e-9, abs=0
    )


@pytest.mark.parametrize(
    ("df", "tabulated"), [(1, 12.7062047362), (10, 2.2281388520), (120, 1.9799304051)]
)
def test_t_critical_matches_tables(df, tabulated):
    assert distributions.t_critical(0.95, df) == pytest.approx(tabulated, rel=1e-9)
