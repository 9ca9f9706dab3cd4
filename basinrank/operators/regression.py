"""Fixed-effects least squares, computed from aggregates instead of a design matrix.

Indicator columns are never materialized. By the Frisch-Waugh-Lovell theorem, the slopes follow from the
cross products of the variables centred on their category means. One aggregation computes these for any
number of separate regressions, and the residuals are then a plain column expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, covar_pop, lit
from pyspark.sql.types import StructType

from basinrank.functions.numeric import as_column, total, snap_to_zero
from basinrank.operators.lookup import join_skewed, broadcast_if_small, with_aggregates
from basinrank.sources.scratch import (
    pin,
    pin_result,
    checkpoint_as_table,
    release_checkpoint,
)
from basinrank.sources.summaries import collect_summary, create_summary_df

# A regressor is collinear if earlier terms leave at most this fraction of its sum of squares unexplained.
_COLLINEARITY_TOLERANCE = 1e-12
# Effects have converged once no level's mean residual exceeds this fraction of the largest absolute cell mean.
_CONVERGENCE_TOLERANCE = 1e-14


@dataclass(frozen=True)
class Slopes:
    """The slopes of one regression. Regressors whose index is not in ``kept`` are collinear and have slope 0."""

    values: np.ndarray
    kept: list[int]
    within: np.ndarray
    rows: int
    terms: int


@dataclass(frozen=True)
class FixedEffectsFit:
    """Fitted regressions: the input rows with their residuals, the category means and each group's slopes.

    ``levels`` holds the category, its row count ``_n`` and ``_means`` (the regressor means followed by
    the response mean). ``slopes`` is keyed by the values of the grouping columns.
    """

    response: str
    regressors: Sequence[str]
    category: str
    residual: str
    residuals: DataFrame
    levels: DataFrame
    slopes: dict[tuple, Slopes]


def fit_fixed_effects(
    df: DataFrame,
    response: str,
    regressors: Sequence[str],
    category: str,
    residual_col: str,
    by: Sequence[str] = (),
) -> FixedEffectsFit:
    """Regress ``response`` on ``regressors`` with one intercept per ``category``, separately for each ``by`` group.

    The columns used must not contain nulls. Only a few aggregates per regression are collected to the driver.
    """
    df = pin(df)
    variables = [*regressors, response]
    index_pairs = list(combinations_with_replacement(range(len(variables)), 2))
    levels_df = pin(
        df.groupBy(*by, category).agg(
            count("*").alias("_n"),
            array(*(avg(name) for name in variables)).alias("_means"),
            array(
                *(covar_pop(variables[i], variables[j]) for i, j in index_pairs)
            ).alias("_covariances"),
        )
    )
    n = col("_n")
    means = col("_means")
    covariances = col("_covariances")
    pooled_df = levels_df.groupBy(*by).agg(
        F.sum(n).alias("_rows"),
        count("*").alias("_levels"),
        array(
            *(F.sum(n * covariances[index]) for index in range(len(index_pairs)))
        ).alias("_within"),
        array(
            *(
                F.sum(n * means[index] * means[index])
                for index in range(len(regressors))
            )
        ).alias("_between"),
    )
    slopes = {
        tuple(row[: len(by)]): _solve_normal_equations(row, index_pairs)
        for row in collect_summary(pooled_df, "regressions")
        if row["_levels"]
    }

    schema = StructType(
        [df.schema[name] for name in by]
        + StructType.fromDDL("_slopes array<double>").fields
    )
    # A saturated model (as many terms as rows) fits exactly. Omit its slopes so that its residuals are exactly 0.
    slope_rows = [
        (*group, fit.values.tolist())
        for group, fit in slopes.items()
        if fit.rows > fit.terms
    ]
    params_df = levels_df.select(*by, category, "_means")
    if by:
        params_df = params_df.join(
            broadcast_if_small(create_summary_df(df.sparkSession, slope_rows, schema)),
            list(by),
            "left",
        )
    else:
        params_df = params_df.withColumn(
            "_slopes",
            lit(slope_rows[0][0] if slope_rows else None).cast("array<double>"),
        )
    centred = [col(name) - means[index] for index, name in enumerate(variables)]
    residual = centred[-1] - total(
        col("_slopes")[index] * centred[index] for index in range(len(regressors))
    )
    residuals_df = df.join(broadcast_if_small(params_df), [*by, category]).select(
        *df.columns, coalesce(snap_to_zero(residual), lit(0.0)).alias(residual_col)
    )
    return FixedEffectsFit(
        response, regressors, category, residual_col, residuals_df, levels_df, slopes
    )


def with_two_way_residual(
    df: DataFrame, response: str, categories: tuple[str, str], residual_col: str
) -> DataFrame:
    """Add the residual of ``response`` from an additive two-way fixed-effects model on two non-null categories.

    The effects depend only on the count and mean of each *cell* (an observed pair of levels). They are solved on
    the distributed cell table, which can be any size; only a few aggregates are collected to the driver. With
    collinear indicators the effects are not unique, but the residuals are.
    """
    df = pin(df)
    cells = (
        df.groupBy(*categories)
        .agg(count("*"), avg(response))
        .toDF("first", "second", "n", "mean")
    )
    fitted_df = pin_result(df.sparkSession, partial(_fit_additive_effects, cells)).toDF(
        *categories, "_n", "_fitted"
    )
    residual = snap_to_zero(col(response) - col("_fitted"))
    return join_skewed(df, fitted_df, categories, "_n").select(
        *df.columns, residual.alias(residual_col)
    )


def _solve_normal_equations(
    pooled_stats: Row, index_pairs: list[tuple[int, int]]
) -> Slopes:
    """Solve the normal equations, dropping any regressor that is collinear with the preceding terms."""
    num_regressors = len(pooled_stats["_between"])
    gram = np.zeros((num_regressors + 1, num_regressors + 1))
    for (i, j), cross_product in zip(index_pairs, pooled_stats["_within"]):
        gram[i, j] = gram[j, i] = cross_product
    kept_indices: list[int] = []
    for candidate in range(num_regressors):
        cross_products = gram[kept_indices, candidate]
        unexplained_ss = gram[candidate, candidate] - cross_products @ np.linalg.solve(
            gram[np.ix_(kept_indices, kept_indices)], cross_products
        )
        if unexplained_ss > _COLLINEARITY_TOLERANCE * (
            gram[candidate, candidate] + pooled_stats["_between"][candidate]
        ):
            kept_indices.append(candidate)
    within = gram[np.ix_(kept_indices, kept_indices)]
    coefficients = np.zeros(num_regressors)
    coefficients[kept_indices] = np.linalg.solve(
        within, gram[kept_indices, num_regressors]
    )
    return Slopes(
        coefficients,
        kept_indices,
        within,
        pooled_stats["_rows"],
        pooled_stats["_levels"] + len(kept_indices),
    )


def _fit_additive_effects(cells: DataFrame) -> DataFrame:
    """Fit each cell as a least-squares sum of two effects by preconditioned conjugate gradients (Hestenes and Stiefel, 1952).

    Centring within the second category absorbs its effects. The first category's effects are updated until each
    level's residual sum (``remainder``) is within tolerance of zero. This takes about a dozen iterations unless
    the levels are connected in long chains.
    """
    cells = checkpoint_as_table(cells)
    residual_sum = col("remainder")
    direction = col("direction")
    level_size = col("size")
    # Scale the effects by the largest absolute cell mean so that squaring cannot overflow.
    scale = cells.agg(F.max(F.abs("mean"))).first()[0] or 1.0
    count_exprs = [F.sum("n").alias("size"), count("*").alias("cells")]
    initial_state = [
        _weighted_sum("centred").alias("remainder"),
        lit(0.0).alias("effect"),
        lit(0.0).alias("direction"),
    ]
    levels_df = checkpoint_df = checkpoint_as_table(
        _with_centred_value(cells, col("mean") / scale)
        .groupBy("first")
        .agg(*count_exprs, *initial_state)
    )
    prev_norm_sq = math.inf
    while True:
        norm_sq, max_residual = levels_df.agg(
            F.sum(residual_sum * residual_sum / level_size),
            F.max(F.abs(residual_sum) / level_size),
        ).first()
        if not norm_sq or max_residual <= _CONVERGENCE_TOLERANCE:
            break
        levels_df = levels_df.withColumn(
            "direction", residual_sum / level_size + norm_sq / prev_norm_sq * direction
        )
        cell_directions_df = join_skewed(
            cells, levels_df.select("first", "cells", "direction"), ["first"], "cells"
        )
        products_df = (
            _with_centred_value(cell_directions_df, direction)
            .groupBy("first")
            .agg(_weighted_sum("centred").alias("product"))
        )
        prev_checkpoint_df = checkpoint_df
        checkpoint_df = checkpoint_as_table(levels_df.join(products_df, "first"))
        release_checkpoint(prev_checkpoint_df)
        step_size = (
            norm_sq / checkpoint_df.agg(F.sum(direction * col("product"))).first()[0]
        )
        prev_norm_sq = norm_sq
        if not 0 < step_size < math.inf:
            raise ArithmeticError(
                "The effects of the two categories cannot be found in double precision"
            )
        updates = {
            "effect": col("effect") + step_size * direction,
            "remainder": residual_sum - step_size * col("product"),
        }
        levels_df = checkpoint_df.withColumns(updates).drop("product")
    effects_df = join_skewed(
        cells, levels_df.select("first", "cells", "effect"), ["first"], "cells"
    )
    fitted = (col("mean") - col("centred")).alias("fitted")
    return _with_centred_value(effects_df, col("mean") - scale * col("effect")).select(
        "first", "second", "n", fitted
    )


def _with_centred_value(cells: DataFrame, value: Column) -> DataFrame:
    """Add a ``centred`` column: ``value`` minus its count-weighted mean within the cell's ``second`` level."""
    with_means_df = with_aggregates(
        cells, {"centre": _weighted_sum(value) / F.sum("n")}, ["second"]
    )
    return with_means_df.withColumn("centred", value - col("centre"))


def _weighted_sum(value: Column | str) -> Column:
    return F.sum(col("n") * as_column(value))
