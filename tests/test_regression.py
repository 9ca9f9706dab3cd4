"""Tests for regressions fitted from aggregates, compared with OLS on the full design matrix."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, sin, sqrt

from basinrank.definitions import sql_definitions
from basinrank.functions.distributions import (
    f_upper_tail,
    t_critical,
    t_two_sided_p_value,
)
from basinrank.jobs import labels
from basinrank.operators.inference import (
    RegressionReport,
    omnibus_statistic,
    residual_tests,
)
from basinrank.operators.regression import fit_fixed_effects, with_two_way_residual
from tests.support import collect_by_key, connect_duckdb

REGRESSORS = ["bm_z", "prof_z"]


def sample(size: int = 80) -> pd.DataFrame:
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(rng.normal(size=(size, 2)), columns=REGRESSORS)
    pdf["symbol"] = [f"S{i}" for i in rng.permutation(size)]
    pdf["sector"] = [*rng.choice(["Mining", "banks", "Énergie"], size - 1), "Alone"]
    return pdf.assign(ret_fwd_12m=0.3 * pdf["bm_z"] + rng.exponential(size=size))


CASES = {
    "ordinary": sample(),
    "value is constant": sample().assign(bm_z=0.0),
    "value follows the sector": sample().assign(
        bm_z=lambda pdf: pdf["sector"].str.len() / 3
    ),
    "profitability follows value": sample().assign(
        prof_z=lambda pdf: 0.7 * pdf["bm_z"] + pdf["sector"].str.len()
    ),
    "one sector": sample().assign(sector="Mining"),
}


def build_design_matrix(pdf: pd.DataFrame) -> pd.DataFrame:
    """Build the design matrix, dropping columns that are linearly dependent on earlier ones."""
    dummies = {
        f"sec_{name}": pdf["sector"] == name for name in sorted(set(pdf["sector"]))[1:]
    }
    design = pd.DataFrame({"const": 1.0, **dummies, **pdf[REGRESSORS]}).astype(float)
    independent_columns = []
    for name in design:
        if np.linalg.matrix_rank(design[[*independent_columns, name]]) > len(
            independent_columns
        ):
            independent_columns.append(name)
    return design[independent_columns]


def fit_reference_ols(
    design: pd.DataFrame, pdf: pd.DataFrame
) -> tuple[np.ndarray, pd.Series]:
    coefficients = np.linalg.lstsq(design, pdf["ret_fwd_12m"])[0]
    return coefficients, (pdf["ret_fwd_12m"] - design @ coefficients).set_axis(
        pdf["symbol"]
    )


def fit(spark, pdf: pd.DataFrame):
    df = spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False)
    ).repartition(3)
    return fit_fixed_effects(df, "ret_fwd_12m", REGRESSORS, "sector", "target")


def assert_coefficients(actual_df, pdf: pd.DataFrame):
    design = build_design_matrix(pdf)
    coefficients, residuals = fit_reference_ols(design, pdf)
    dof = len(design) - design.shape[1]
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design.T @ design)) * (residuals**2).sum() / dof
    )
    by_term = collect_by_key(actual_df, *actual_df.columns[1:], key="term")
    assert list(by_term) == list(design)
    for term, coef, std_error in zip(design, coefficients, std_errors):
        t = coef / std_error
        margin = t_critical(0.95, dof) * std_error
        assert by_term[term] == pytest.approx(
            (
                coef,
                std_error,
                t,
                t_two_sided_p_value(t, dof),
                coef - margin,
                coef + margin,
            )
        )


def assert_fit_statistics(actual_df, pdf: pd.DataFrame):
    design = build_design_matrix(pdf)
    (n, k), sse = design.shape, (fit_reference_ols(design, pdf)[1] ** 2).sum()
    r2 = 1 - sse / (pdf["ret_fwd_12m"].var(ddof=0) * n)
    f_stat = (r2 / (k - 1)) / ((1 - r2) / (n - k))
    log_likelihood = -n / 2 * (math.log(2 * math.pi) + math.log(sse / n) + 1)
    goodness_of_fit = (
        r2,
        1 - (1 - r2) * (n - 1) / (n - k),
        f_stat,
        f_upper_tail(f_stat, k - 1, n - k),
    )
    likelihood_stats = (
        log_likelihood,
        2 * k - 2 * log_likelihood,
        k * math.log(n) - 2 * log_likelihood,
    )
    assert tuple(actual_df.first()) == pytest.approx(
        (n, k - 1, n - k, *goodness_of_fit, *likelihood_stats, np.linalg.cond(design))
    )


def assert_residual_tests(actual_df, residuals: pd.Series):
    e = residuals.sort_index().to_numpy()
    n, (m2, m3, m4) = len(e), (np.mean((e - e.mean()) ** power) for power in (2, 3, 4))
    skew, kurtosis = m3 / m2**1.5, m4 / m2**2
    jarque_bera = n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)
    omnibus = omnibus_statistic(n, skew, kurtosis)
    normality_stats = (
        jarque_bera,
        math.exp(-jarque_bera / 2),
        omnibus,
        math.exp(-omnibus / 2),
    )
    durbin_watson = np.sum(np.diff(e) ** 2) / np.sum(e**2)
    assert tuple(actual_df.first()) == pytest.approx(
        (n, skew, kurtosis, *normality_stats, durbin_watson)
    )


@pytest.mark.parametrize("case", CASES)
def test_fit_and_report_match_reference_ols(spark, case):
    pdf = CASES[case]
    model = fit(spark, pdf)
    assert collect_by_key(model.residuals, "target") == pytest.approx(
        fit_reference_ols(build_design_matrix(pdf), pdf)[1].to_dict(), abs=1e-9
    )
    report = RegressionReport(model, "sec_")
    assert_coefficients(report.coefficients(), pdf)
    assert_fit_statistics(report.fit_statistics(), pdf)


def test_perfect_fit_returns_null_test_statistics(spark):
    model = fit(spark, sample()[:3].assign(sector="Mining"))
    report = RegressionReport(model, "sec_")
    assert set(collect_by_key(model.residuals, "target").values()) == {0.0}
    assert all(
        row[1] is not None and set(row[2:]) == {None}
        for row in report.coefficients().collect()
    )
    assert report.fit_statistics().first()[:-1] == (3, 2, 0, 1.0, *[None] * 6)
    assert tuple(residual_tests(model.residuals, "target", ["symbol"]).first()) == (
        3,
        *[None] * 7,
    )


def test_empty_input_returns_empty_report(spark):
    empty_df = fit(spark, sample()).residuals.drop("target").limit(0)
    report = RegressionReport(
        fit_fixed_effects(empty_df, "ret_fwd_12m", REGRESSORS, "sector", "target"),
        "sec_",
    )
    assert report.coefficients().count() == report.fit_statistics().count() == 0


def test_durbin_watson_spans_partition_boundaries(spark, large_data_plans):
    pdf = sample()
    actual_df = residual_tests(fit(spark, pdf).residuals, "target", ["symbol"])
    assert_residual_tests(
        actual_df, fit_reference_ols(build_design_matrix(pdf), pdf)[1]
    )


def test_omnibus_matches_known_values():
    # The first case is the worked example from D'Agostino, Belanger and D'Agostino (1990).
    assert omnibus_statistic(62, 1.0235, 4.5774) == pytest.approx(14.75, abs=0.01)
    assert omnibus_statistic(357, 6.469, 71.776) == pytest.approx(484.224, abs=0.02)
    assert omnibus_statistic(7, 0.5, 3.0) is None


def reference_two_way_residuals(pdf: pd.DataFrame) -> dict:
    return fit_reference_ols(
        pd.get_dummies(pdf[["sector", "country_code"]], dtype=float), pdf
    )[1].to_dict()


@pytest.mark.parametrize(
    "categories", [("sector", "country_code"), ("country_code", "sector")]
)
def test_two_way_residuals_with_redundant_and_disconnected_levels(spark, categories):
    pdf = sample().assign(
        country_code=np.random.default_rng(4).choice(["AA", "BB", "CC", "DD"], 80)
    )
    pdf.loc[pdf["sector"] == "banks", "country_code"] = "only banks"
    pdf.loc[0, "country_code"] = "alone"
    df = spark.createDataFrame(pa.Table.from_pandas(pdf))
    actual_df = with_two_way_residual(df, "ret_fwd_12m", categories, "target")
    assert collect_by_key(actual_df, "target") == pytest.approx(
        reference_two_way_residuals(pdf), abs=1e-9
    )


def test_two_way_residuals_with_too_many_levels_for_dense_matrix(
    spark, large_data_plans
):
    # In each 2x2 block of sectors and countries, the fixed effects absorb everything except the alternating sign.
    sector = floor(col("id") / 2)
    country = 2 * floor(col("id") / 4) + col("id") % 2
    sign = (sector + country) % 2 * 2 - 1
    columns = {
        "sector": sector,
        "country": country,
        "y": sin(sector) + sqrt(country) + sign,
    }
    actual_df = with_two_way_residual(
        spark.range(40_000).withColumns(columns), "y", ("sector", "country"), "target"
    )
    assert actual_df.where(F.abs(col("target") - sign) < 1e-9).count() == 40_000
    assert with_two_way_residual(
        actual_df.limit(0), "y", ("sector", "country"), "none"
    ).isEmpty()


def test_condition_number_with_high_cardinality_sector(spark):
    # With L sectors of two rows each, the extreme eigenvalues of X'X are twice the roots of x^2 - (L + 1) x + 1.
    columns = {
        "sector": (col("id") % 6000).cast("string"),
        "x": F.sign(col("id") - 5999.5) / 2,
        "y": sin("id"),
    }
    model = fit_fixed_effects(
        spark.range(12_000).withColumns(columns), "y", ["x"], "sector", "target"
    )
    condition_number = (
        RegressionReport(model, "sec_").fit_statistics().first()["condition_number"]
    )
    assert condition_number == pytest.approx(
        (6001 + math.sqrt(6001**2 - 4)) / 2, rel=1e-9
    )


def test_label_reports_match_reference_ols_on_sample_data(spark, sample_dir):
    pdf = connect_duckdb(sample_dir).sql(sql_definitions()["adjusted_labels"]).df()
    assert_coefficients(labels.label_coefficients(spark, sample_dir), pdf)
    assert_fit_statistics(labels.label_fit_statistics(spark, sample_dir), pdf)
    assert_residual_tests(
        labels.label_residual_tests(spark, sample_dir),
        fit_reference_ols(build_design_matrix(pdf), pdf)[1],
    )


def test_country_neutral_labels_on_edge_case_data(spark, awkward_dir):
    conn = connect_duckdb(awkward_dir)
    queries = sql_definitions()
    query_names = ("return_anchors", "current_profiles", "country_codes")
    anchors, profiles, codes = (conn.sql(queries[name]).df() for name in query_names)
    pdf = anchors.merge(profiles, "left", "symbol").merge(codes, "left", "country")
    pdf = pdf.fillna({"sector": "UNK", "country_code": "UNK"})
    actual_df = labels.country_neutral_labels(spark, awkward_dir)
    assert collect_by_key(actual_df, "sector", "country_code") == dict(
        zip(pdf.symbol, zip(pdf.sector, pdf.country_code))
    )
    assert collect_by_key(actual_df, "target") == pytest.approx(
        reference_two_way_residuals(pdf), abs=1e-9
    )


def test_negligible_p_values_are_reported_as_zero(spark):
    df = spark.range(1, 60).withColumns(
        {"sector": lit("A"), "y": col("id") + 50 / col("id")}
    )
    model = fit_fixed_effects(df, "y", ["id"], "sector", "target")
    report = RegressionReport(model, "sec_")
    diagnostics = residual_tests(model.residuals, "target", ["id"]).first()
    intercept, slope = report.coefficients().collect()
    assert 0 < t_two_sided_p_value(slope["t_value"], 57) < 1e-12 < intercept["p_value"]
    assert (
        slope["p_value"]
        == report.fit_statistics().first()["f_p_value"]
        == diagnostics["omnibus_p"]
        == 0
    )
