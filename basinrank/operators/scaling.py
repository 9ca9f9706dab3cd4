"""Standardisation and min-max scaling, over the whole table or within groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop, stddev_samp, struct, when

from basinrank.functions.numeric import ZERO_RANGE_TOLERANCE, as_column, snap_to_zero
from basinrank.operators.lookup import with_aggregates
from basinrank.sources.scratch import pin

Bounds = tuple[float | None, float | None]


def with_z_scores(
    df: DataFrame,
    output_columns: Mapping[str, str],
    by: Sequence[str] = (),
    fitted_on: DataFrame | None = None,
    population: bool = False,
    flat_range: float = ZERO_RANGE_TOLERANCE,
) -> DataFrame:
    """Add z-score columns; ``output_columns`` maps each input column to its output name.

    Means and standard deviations (sample, unless ``population`` is set) ignore nulls and are computed on
    ``fitted_on``, which defaults to ``df``. Nulls are preserved, except that a constant group scores 0
    on all its rows. Constant groups are detected by their range, because floating-point error leaves the
    standard deviation of equal values slightly above zero.
    """
    df = pin(df) if fitted_on is None else df
    stddev_fn = stddev_pop if population else stddev_samp
    aggregates, z_scores = {}, {}
    for column, output_name in output_columns.items():
        mean_col = f"_mean_{column}"
        stddev_col = f"_spread_{column}"
        aggregates[mean_col] = avg(column)
        aggregates[stddev_col] = when(
            F.max(column) - F.min(column) > flat_range, stddev_fn(column)
        )
        z_score = snap_to_zero((col(column) - col(mean_col)) / col(stddev_col))
        z_scores[output_name] = when(col(stddev_col) > 0, z_score).otherwise(0.0)
    return (
        with_aggregates(df, aggregates, by, fitted_on)
        .withColumns(z_scores)
        .drop(*aggregates)
    )


def compute_column_bounds(df: DataFrame, columns: Sequence[str]) -> dict[str, Bounds]:
    """Return the minimum and maximum of each column, computed in a single pass."""
    bounds_row = df.agg(*(struct(F.min(name), F.max(name)) for name in columns)).first()
    return {name: tuple(bounds) for name, bounds in zip(columns, bounds_row)}


def min_max_scale(
    value: Column | str,
    bounds: Bounds,
    higher_is_better: bool = True,
    flat_range: float = 0.0,
) -> Column:
    """Scale to [0, 1], where 1 is best. Nulls are preserved, except that a zero range gives 0.5 on every row."""
    low, high = bounds
    if low is None:
        return lit(None).cast("double")
    if high - low <= flat_range:
        return lit(0.5)
    # Halving is exact and prevents the range from overflowing for extreme doubles.
    half_value = as_column(value) / 2
    return (half_value - low / 2 if higher_is_better else high / 2 - half_value) / (
        high / 2 - low / 2
    )


def with_0_to_100_scale(
    df: DataFrame, input_col: str, output_col: str, fallback: float
) -> DataFrame:
    """Add ``input_col`` scaled to [0, 100], or ``fallback`` on every row if all values are equal."""
    df = pin(df)
    low, high = compute_column_bounds(df, [input_col])[input_col]
    return df.withColumn(
        output_col,
        lit(fallback) if low == high else 100 * min_max_scale(input_col, (low, high)),
    )
