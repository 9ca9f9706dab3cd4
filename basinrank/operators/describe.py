"""Column profiling: counts, moments, exact or approximate quantiles and most frequent values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    floor,
    max_by,
    percentile_approx,
    stddev_samp,
    when,
)

from basinrank.functions.numeric import finite
from basinrank.operators.ranking import with_ranks
from basinrank.sources.summaries import create_summary_df

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# The rank error of an approximate quantile is at most the row count divided by this value.
SKETCH_ACCURACY = 4_000

_POSITIONS = {
    "_first": attrgetter("first"),
    "_last": attrgetter("last"),
    "_rows": attrgetter("rows"),
}


def unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into (``column_name``, ``value``) rows so they can be profiled in the same passes."""
    return df.unpivot([], list(columns), "column_name", "value")


def describe_unpivoted(
    unpivoted_df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return summary statistics of the finite values in each of the unpivoted ``columns``, one row per column.

    Quantiles are exact and linearly interpolated. They are computed from distributed ranks because Spark's
    exact ``percentile`` collects all distinct values in a single task.
    """
    summary_df = (
        with_ranks(
            unpivoted_df.withColumn("value", finite("value")),
            {"value": _POSITIONS},
            by=["column_name"],
        )
        .groupBy("column_name")
        .agg(
            count("value").alias("n"),
            count_if(col("value").isNull()).alias("n_missing"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("std"),
            F.min("value").alias("min_value"),
            *(
                _interpolate_quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ),
            F.max("value").alias("max_value"),
        )
    )
    return _fill_missing_summaries(summary_df, columns, counts=["n", "n_missing"])


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, tuple[float | None, ...]]:
    """Return the exact quantiles of each column. They are None for a column with no finite values."""
    if not columns:
        return {}
    quantiles = {
        f"q{index}": probability for index, probability in enumerate(probabilities)
    }
    summary_df = describe_unpivoted(
        unpivot_columns(df, columns), columns, quantiles
    ).select("column_name", *quantiles)
    return {column: tuple(values) for column, *values in summary_df.collect()}


def approximate_quantiles(
    df: DataFrame, value_col: str, quantiles: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Return the exact count ``n`` and approximate quantiles of ``value_col`` per group, shuffling only sketches."""
    percentiles = percentile_approx(
        value_col, list(quantiles.values()), SKETCH_ACCURACY
    )
    return df.groupBy(*by).agg(
        count(value_col).alias("n"),
        *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
    )


def describe_numeric_columns(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per ``column_name`` with the count and approximate quantiles of its finite values."""
    values_df = unpivot_columns(df, columns).withColumn("value", finite("value"))
    return _fill_missing_summaries(
        approximate_quantiles(values_df, "value", quantiles, ["column_name"]),
        columns,
        ["n"],
    )


def describe_string_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``column_name`` with exact counts and the most frequent value (the smallest on a tie)."""
    value_counts_df = (
        unpivot_columns(df, columns).groupBy("column_name", "value").count()
    )
    non_null_count = when(col("value").isNotNull(), col("count"))
    # Pre-aggregate to one value per frequency so the more expensive search for the mode runs on few rows.
    by_frequency_df = value_counts_df.groupBy(
        "column_name", non_null_count.alias("frequency")
    ).agg(
        F.sum("count").alias("rows"),
        count("value").alias("values"),
        F.min("value").alias("smallest"),
    )
    summary_df = by_frequency_df.groupBy("column_name").agg(
        F.sum(when(col("frequency").isNotNull(), col("rows"))).alias("n"),
        F.sum(when(col("frequency").isNull(), col("rows"))).alias("n_null"),
        F.sum("values").alias("n_unique"),
        max_by("smallest", "frequency").alias("top_value"),
        F.max("frequency").alias("top_count"),
    )
    return _fill_missing_summaries(
        summary_df, columns, counts=["n", "n_null", "n_unique"]
    )


def _fill_missing_summaries(
    summary_df: DataFrame, columns: Sequence[str], counts: list[str]
) -> DataFrame:
    """Ensure every column has a summary row, even for an empty input. Null ``counts`` are filled with 0."""
    column_names_df = create_summary_df(
        summary_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return column_names_df.join(broadcast(summary_df), "column_name", "left").fillna(
        0, counts
    )


def _interpolate_quantile(probability: float) -> Column:
    """Build an aggregate that interpolates between the two ranked values adjacent to the quantile's position."""
    position = probability * (col("_rows") - 1)

    def value_at(index: Column) -> Column:
        return F.max(
            when((index + 1).between(col("_first"), col("_last")), col("value"))
        )

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))
