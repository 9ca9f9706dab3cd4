"""Statistical inference for a fitted regression: coefficients, goodness of fit and residual diagnostics."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    max_by,
    min_by,
    skewness,
    spark_partition_id,
    struct,
    var_pop,
)

from basinrank.functions.distributions import (
    f_upper_tail,
    t_critical,
    t_two_sided_p_value,
)
from basinrank.operators.regression import FixedEffectsFit
from basinrank.sources.scratch import pin
from basinrank.sources.summaries import collect_summary, create_summary_df

CONFIDENCE = 0.95

_COEFFICIENTS_SCHEMA = "term string, coef double, std_err double, t_value double, p_value double, ci_low double, ci_high double"
_FIT_STATISTICS_SCHEMA = (
    "n bigint, df_model bigint, df_resid bigint, r2 double, adj_r2 double, f_stat double, f_p_value double, "
    "log_likelihood double, aic double, bic double, condition_number double"
)
_RESIDUAL_TESTS_SCHEMA = (
    "n bigint, skew double, kurtosis double, jarque_bera double, jarque_bera_p double, "
    "omnibus double, omnibus_p double, durbin_watson double"
)
_VARIANCE_TOLERANCE = 1e-20
_MIN_REPORTED_P_VALUE = 1e-12
_MIN_OMNIBUS_ROWS = 8


class RegressionReport:
    """Summary statistics for one ungrouped regression, computed from its category means, SSE and SST.

    The terms are an intercept, an indicator for every category except the first in code point order, and
    the regressors that were not dropped as collinear. Undefined statistics are null.
    """

    def __init__(self, fit: FixedEffectsFit, indicator_prefix: str) -> None:
        self._spark = fit.residuals.sparkSession
        self._slopes = fit.slopes.get(())
        if self._slopes is None:
            return
        levels_df = fit.levels.select(fit.category, "_n", "_means")
        names, counts, means = zip(
            *sorted(collect_summary(levels_df, f"{fit.category} levels"))
        )
        kept_indices = self._slopes.kept
        self._terms = [
            "const",
            *(indicator_prefix + name for name in names[1:]),
            *(fit.regressors[i] for i in kept_indices),
        ]
        self._counts = np.array(counts, dtype=float)
        self._x_means = np.array(means)[:, kept_indices]
        self._y_means = np.array(means)[:, -1]
        residual = col(fit.residual)
        self._sse, self._sst = fit.residuals.agg(
            F.sum(residual * residual), var_pop(fit.response) * count("*")
        ).first()

    def coefficients(self) -> DataFrame:
        """Return each term's coefficient, standard error, two-sided t-test and confidence interval."""
        if self._slopes is None:
            return create_summary_df(self._spark, [], _COEFFICIENTS_SCHEMA)
        slopes = self._slopes.values[self._slopes.kept]
        intercepts = self._y_means - self._x_means @ slopes
        estimates = np.concatenate(
            [intercepts[:1], intercepts[1:] - intercepts[0], slopes]
        ).tolist()
        if self._sse == 0:
            estimate_only_rows = [
                (term, estimate, *[None] * 5)
                for term, estimate in zip(self._terms, estimates)
            ]
            return create_summary_df(
                self._spark, estimate_only_rows, _COEFFICIENTS_SCHEMA
            )

        df_resid = self._slopes.rows - self._slopes.terms
        std_errors = np.sqrt(self._variance_factors() * self._sse / df_resid).tolist()
        critical_value = t_critical(CONFIDENCE, df_resid)
        rows = []
        for term, estimate, std_error in zip(self._terms, estimates, std_errors):
            t_value = estimate / std_error
            margin = critical_value * std_error
            p_value = _round_small_p_value(t_two_sided_p_value(t_value, df_resid))
            rows.append(
                (
                    term,
                    estimate,
                    std_error,
                    t_value,
                    p_value,
                    estimate - margin,
                    estimate + margin,
                )
            )
        return create_summary_df(self._spark, rows, _COEFFICIENTS_SCHEMA)

    def fit_statistics(self) -> DataFrame:
        """Return R-squared, the F-test, information criteria and the design matrix's condition number."""
        if self._slopes is None:
            return create_summary_df(self._spark, [], _FIT_STATISTICS_SCHEMA)
        n = self._slopes.rows
        k = self._slopes.terms
        sse = self._sse
        sst = self._sst
        r2 = 1 - sse / sst if sst else None
        adj_r2 = 1 - sse / sst * (n - 1) / (n - k) if sst and n > k else None
        f_test = (None, None)
        criteria = (None, None, None)
        if sse and k > 1:
            f_stat = max(sst - sse, 0.0) / (k - 1) / (sse / (n - k))
            f_test = (f_stat, _round_small_p_value(f_upper_tail(f_stat, k - 1, n - k)))
        if sse:
            log_likelihood = -n / 2 * (math.log(2 * math.pi * sse / n) + 1)
            criteria = (
                log_likelihood,
                2 * k - 2 * log_likelihood,
                k * math.log(n) - 2 * log_likelihood,
            )
        row = (
            n,
            k - 1,
            n - k,
            r2,
            adj_r2,
            *f_test,
            *criteria,
            self._condition_number(),
        )
        return create_summary_df(self._spark, [row], _FIT_STATISTICS_SCHEMA)

    def _variance_factors(self) -> np.ndarray:
        """Return the diagonal of the inverse of X'X, using the fact that category means and slopes are uncorrelated."""
        inverse = np.linalg.inv(self._slopes.within)
        contrasts = np.vstack([self._x_means[:1], self._x_means[1:] - self._x_means[0]])
        mean_factors = 1 / self._counts[0] + np.concatenate(
            [[0.0], 1 / self._counts[1:]]
        )
        return np.concatenate(
            [
                mean_factors + ((contrasts @ inverse) * contrasts).sum(axis=1),
                np.diag(inverse),
            ]
        )

    def _condition_number(self) -> float:
        """Return sqrt(max eigenvalue / min eigenvalue) of X'X, in time linear in the number of categories.

        X'X is a bordered diagonal matrix: the indicator block is diagonal, and the intercept and regressors form
        the border. A shift below every diagonal entry is below all eigenvalues if and only if the small Schur
        complement is positive definite. The analogous test holds from above, and bisection finds both bounds.
        """
        borders = np.insert(self._x_means, 0, 1.0, axis=1)
        counts = self._counts[1:]
        within = np.pad(self._slopes.within, (1, 0))

        def schur_eigenvalues(shift: float) -> np.ndarray:
            weights = np.append(self._counts[0], counts * shift / (shift - counts))
            return np.linalg.eigvalsh(borders.T * weights @ borders + within) - shift

        def is_below_min_eigenvalue(shift: float) -> bool:
            return (
                shift < counts.min(initial=math.inf) and schur_eigenvalues(shift)[0] > 0
            )

        def is_below_max_eigenvalue(shift: float) -> bool:
            return shift <= counts.max(initial=0) or schur_eigenvalues(shift)[-1] > 0

        trace = float(
            self._counts @ (borders**2).sum(axis=1) + counts.sum() + within.trace()
        )
        return math.sqrt(
            _find_boundary(is_below_max_eigenvalue, trace)
            / _find_boundary(is_below_min_eigenvalue, trace)
        )


def residual_tests(
    rows: DataFrame, residual_col: str, order: Sequence[Column | str]
) -> DataFrame:
    """Return one row with normality tests and the Durbin-Watson statistic of the residuals sorted by ``order``."""
    rows = pin(rows).select(struct(*order).alias("place"), col(residual_col).alias("e"))
    residual = col("e")
    moments_df = rows.agg(
        count(residual),
        var_pop(residual),
        skewness(residual),
        F.kurtosis(residual),
        F.sum(residual * residual),
    )
    n, variance, skew, excess_kurtosis, sse = moments_df.first()
    if n == 0 or variance < _VARIANCE_TOLERANCE:
        return create_summary_df(
            rows.sparkSession, [(n, *[None] * 7)], _RESIDUAL_TESTS_SCHEMA
        )
    jarque_bera = n / 6 * (skew**2 + excess_kurtosis**2 / 4)
    omnibus = omnibus_statistic(n, skew, excess_kurtosis + 3)
    omnibus_p = (
        None if omnibus is None else _round_small_p_value(math.exp(-omnibus / 2))
    )
    jarque_bera_p = _round_small_p_value(math.exp(-jarque_bera / 2))
    durbin_watson = _sum_squared_differences(rows) / sse
    row = (
        n,
        skew,
        excess_kurtosis + 3,
        jarque_bera,
        jarque_bera_p,
        omnibus,
        omnibus_p,
        durbin_watson,
    )
    return create_summary_df(rows.sparkSession, [row], _RESIDUAL_TESTS_SCHEMA)


def omnibus_statistic(n: int, skew: float, kurtosis: float) -> float | None:
    """Return the K-squared statistic of D'Agostino, Belanger and D'Agostino (1990), or None if it is undefined."""
    if n < _MIN_OMNIBUS_ROWS:
        return None
    standardized_skew = skew * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta2 = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w_squared = math.sqrt(2 * (beta2 - 1)) - 1
    z_skew = math.asinh(standardized_skew * math.sqrt((w_squared - 1) / 2)) / math.sqrt(
        math.log(w_squared) / 2
    )

    kurtosis_std = math.sqrt(
        24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    )
    standardized_kurtosis = (kurtosis - 3 * (n - 1) / (n + 1)) / kurtosis_std
    sqrt_beta1 = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    dof = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + math.sqrt(1 + 4 / sqrt_beta1**2))
    denominator = 1 + standardized_kurtosis * math.sqrt(2 / (dof - 4))
    if denominator == 0:
        return None
    z_kurtosis = (
        1 - 2 / (9 * dof) - math.cbrt((1 - 2 / dof) / denominator)
    ) / math.sqrt(2 / (9 * dof))
    return z_skew**2 + z_kurtosis**2


def _sum_squared_differences(rows: DataFrame) -> float:
    """Sum the squared differences of consecutive ``e`` values, within and across range partitions of ``place``."""
    partitioned_df = rows.repartitionByRange("place").withColumn(
        "slice", spark_partition_id()
    )
    diffs_df = partitioned_df.withColumn(
        "step", col("e") - lag("e").over(Window.partitionBy("slice").orderBy("place"))
    )
    partition_stats = diffs_df.groupBy("slice").agg(
        F.sum(col("step") * col("step")).alias("within"),
        min_by("e", "place").alias("first"),
        max_by("e", "place").alias("last"),
    )
    partition_stats = sorted(collect_summary(partition_stats, "ranges"))
    boundary_sum = sum(
        (curr["first"] - prev["last"]) ** 2 for prev, curr in pairwise(partition_stats)
    )
    return sum(row["within"] or 0.0 for row in partition_stats) + boundary_sum


def _find_boundary(predicate: Callable[[float], bool], high: float) -> float:
    """Bisect (0, ``high``] for the point where ``predicate``, which is true just above zero, becomes false."""
    low = 0.0
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if predicate(middle) else (low, middle)
    return high


def _round_small_p_value(p_value: float) -> float:
    return 0.0 if p_value < _MIN_REPORTED_P_VALUE else p_value
