"""Exact distributed ranking of a numeric column, globally or within groups of any size.

A ranking window sends each group to a single task. To avoid that, values are split at approximate
quantiles into range buckets (*bands*), ranked within each band, and offset by the row count of the lower
bands. Each split point gets its own band. Any value frequent enough to overload a task becomes a split
point, and since all rows in its band tie, they can be salted across tasks (the *lane* column holds the
salt). The split points affect only load balancing, never the result.

Values must be finite or null. A row with a null value or a null grouping column gets a null rank.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    rank,
    sequence,
    when,
)

from basinrank.functions.numeric import fill_null
from basinrank.operators.ordering import summary_window
from basinrank.session import get_shuffle_partitions
from basinrank.sources.scratch import pin

# Groups up to this size are faster to rank directly than to split.
SMALL_GROUP_ROWS = 20_000

# Bands are hash-partitioned, so using several per task balances the load.
_BANDS_PER_TASK = 4
_SAMPLES_PER_BAND = 100
_SKETCH_STEPS_PER_BAND = 20


@dataclass(frozen=True)
class RankStats:
    """Ascending rank statistics of a row among the non-null values of its group."""

    first: Column
    last: Column
    dense: Column
    rows: Column
    distinct: Column

    @property
    def mean(self) -> Column:
        """The average of the positions, ``first`` to ``last``, occupied by rows with this value."""
        return (self.first + self.last) / 2


RankMeasure = Callable[[RankStats], Column]


def mean_rank(standing: RankStats) -> Column:
    """Return the ascending rank, with tied rows getting the average of their positions."""
    return standing.mean


def dense_rank(standing: RankStats) -> Column:
    """Return the ascending dense rank, where the lowest value has rank 1."""
    return standing.dense


def dense_rank_from_top(standing: RankStats) -> Column:
    """Return the descending dense rank, where the highest value has rank 1."""
    return standing.distinct - standing.dense + 1


def dense_share(standing: RankStats) -> Column:
    """Return the dense rank divided by the number of distinct values, in (0, 1]."""
    return standing.dense / standing.distinct


def with_ranks(
    rows: DataFrame,
    measures: Mapping[str, Mapping[str, RankMeasure]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add rank columns. ``measures`` maps each input column to its output column names and their rank measures.

    For example ``with_ranks(rows, {"score": {"rank": dense_rank_from_top}}, by=["sector"])``. A plain window is
    used only if a count shows that every group is small or no larger than one task's even share of the rows.
    """
    rows = pin(rows)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    max_group_rows, total_rows = _count_group_sizes(rows, by)
    if by and max_group_rows <= max(SMALL_GROUP_ROWS, total_rows / num_partitions):
        for value, column_measures in measures.items():
            rows = _with_rank_measures(
                rows, value, by, column_measures, _rank_stats_in_group(value, by)
            )
        return rows

    # Each band grows the query plan and every group's offsets, so avoid bands smaller than a group worth splitting.
    num_bands = min(
        num_partitions * _BANDS_PER_TASK, total_rows // max(SMALL_GROUP_ROWS, 1) + 1
    )
    # As in range partitioning, split points come from a small sample per band. All rows are still ranked exactly.
    sample_df = rows.sample(
        min(1.0, num_bands * _SAMPLES_PER_BAND / max(total_rows, 1)), seed=0
    )
    ranked_df = rows
    bands_by_column = _quantile_bands(sample_df, list(measures), num_bands)
    for range_bands in bands_by_column.values():
        ranked_df = range_bands.with_lane(range_bands.with_band(ranked_df))
    for value, range_bands in bands_by_column.items():
        partition_cols = [*by, range_bands.band, range_bands.lane]
        offsets_df = range_bands.for_each_lane(
            _compute_band_offsets(rows, range_bands, by)
        )
        # Without groups there are at most 12 offset rows per shuffle partition, so broadcast them. With groups,
        # the join and the window share one shuffle.
        ranked_df = ranked_df.join(
            offsets_df if by else broadcast(offsets_df), partition_cols, "left"
        )
        ranked_df = _with_rank_measures(
            ranked_df,
            value,
            by,
            measures[value],
            _rank_stats_from_offsets(value, partition_cols),
        )
        ranked_df = ranked_df.drop(
            *(name for name in offsets_df.columns if name not in by)
        )
    return ranked_df


def with_approximate_percentile(
    rows: DataFrame, value: str, name: str, max_error: float
) -> DataFrame:
    """Add the mean-rank percentile of ``value``, accurate to ``max_error`` points, without shuffling the rows.

    Each row gets the midpoint rank of its band. Band counts are exact and a heavily tied value gets its
    own band, so the error is at most half of a regular band.
    """
    rows = pin(rows)
    range_bands = _quantile_bands(rows, [value], math.ceil(100 / max_error))[value]
    midpoint_rank = col("_rows_below") + (col("_band_rows") + 1) / 2
    percentile = (midpoint_rank / col("_group_rows") * 100).alias(name)
    percentiles_df = _compute_band_offsets(rows, range_bands, by=()).select(
        range_bands.band, percentile
    )
    # Safe to broadcast: there are at most two bands per split point, regardless of the row count.
    return (
        range_bands.with_band(rows)
        .join(broadcast(percentiles_df), range_bands.band, "left")
        .drop(range_bands.band)
    )


class _RangeBands:
    """Range buckets for one column. A value that appears n times in ``split_points`` gets its own band with n salts."""

    def __init__(
        self, value: str, split_points: Sequence[float], null_lanes: int
    ) -> None:
        self.value = value
        self.band = f"_band_{value}"
        self.lane = f"_lane_{value}"
        split_counts = Counter(split_points)
        self._edges = sorted(
            {
                -math.inf,
                0.0,
                math.inf,
                *split_counts,
                *(math.nextafter(split, math.inf) for split in split_counts),
            }
        )
        salts_per_band = _literal_array(
            [split_counts.get(edge, 1) for edge in self._edges], "int"
        )
        self._lanes = fill_null(get(salts_per_band, self.band), null_lanes)

    def with_band(self, rows: DataFrame) -> DataFrame:
        bucketizer = Bucketizer(
            splits=self._edges, inputCol="_value", outputCol="_bucket"
        )
        # Adding zero normalizes -0.0 to 0.0, which Bucketizer would otherwise treat as different values.
        banded_df = bucketizer.transform(
            rows.withColumn("_value", col(self.value) + 0.0)
        )
        return banded_df.select(
            *rows.columns, col("_bucket").cast("int").alias(self.band)
        )

    def with_lane(self, banded_df: DataFrame) -> DataFrame:
        # Row IDs of a checkpointed DataFrame are stable across task retries, so the salt is deterministic.
        return banded_df.withColumn(
            self.lane, pmod(F.hash(monotonically_increasing_id()), self._lanes)
        )

    def for_each_lane(self, per_band_df: DataFrame) -> DataFrame:
        return per_band_df.withColumn(
            self.lane, explode(sequence(lit(0), self._lanes - 1))
        )


def _count_group_sizes(rows: DataFrame, by: Sequence[str]) -> tuple[int, int]:
    """Return the row count of the largest group and the total row count."""
    max_group_rows, total_rows = (
        rows.groupBy(*by).count().agg(F.max("count"), F.sum("count")).first()
    )
    return max_group_rows or 0, total_rows or 0


def _quantile_bands(
    rows: DataFrame, values: Sequence[str], bands: int
) -> dict[str, _RangeBands]:
    probabilities = _literal_array([(i + 0.5) / bands for i in range(bands)], "double")
    accuracy = bands * _SKETCH_STEPS_PER_BAND
    quantiles = rows.agg(
        *(
            percentile_approx(col(value) + 0.0, probabilities, accuracy)
            for value in values
        )
    ).first()
    return {
        value: _RangeBands(value, split_points or [], null_lanes=bands)
        for value, split_points in zip(values, quantiles)
    }


def _literal_array(numbers: Sequence[float], kind: str) -> Column:
    """Build an array literal from SQL, since ``F.lit`` makes several JVM calls per element and there may be thousands."""
    return expr(f"array({', '.join(map(repr, numbers))})").cast(f"array<{kind}>")


def _compute_band_offsets(
    rows: DataFrame, range_bands: _RangeBands, by: Sequence[str]
) -> DataFrame:
    """For each group and band, count the rows and distinct values in the band, in lower bands and in the whole group."""
    band_counts_df = (
        range_bands.with_band(rows.filter(col(range_bands.value).isNotNull()))
        .groupBy(*by, range_bands.band)
        .agg(
            count("*").alias("_band_rows"),
            count_distinct(range_bands.value).alias("_band_values"),
            (F.min(range_bands.value) == F.max(range_bands.value)).alias(
                "_band_is_tie"
            ),
        )
    )
    band_window = summary_window(range_bands.band, by).orderBy(range_bands.band)
    preceding_window = band_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return band_counts_df.withColumns(
        {
            "_rows_below": fill_null(F.sum("_band_rows").over(preceding_window), 0),
            "_values_below": fill_null(F.sum("_band_values").over(preceding_window), 0),
            "_group_rows": F.sum("_band_rows").over(group_window),
            "_group_values": F.sum("_band_values").over(group_window),
        }
    )


def _rank_stats_in_group(value: str, by: Sequence[str]) -> RankStats:
    rank_window = Window.partitionBy(*by).orderBy(col(value).asc_nulls_last())
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    dense = F.dense_rank().over(rank_window).cast("long")
    return RankStats(
        first=rank().over(rank_window).cast("long"),
        last=count(value).over(rank_window),
        dense=dense,
        rows=count(value).over(group_window),
        distinct=F.max(when(col(value).isNotNull(), dense)).over(group_window),
    )


def _rank_stats_from_offsets(value: str, cell: Sequence[str]) -> RankStats:
    local_stats = _rank_stats_in_group(value, cell)
    # A single-value band may be salted across window partitions, so take its last position from the band's row count.
    last_in_band = when(col("_band_is_tie"), col("_band_rows")).otherwise(
        local_stats.last
    )
    return RankStats(
        first=col("_rows_below") + local_stats.first,
        last=col("_rows_below") + last_in_band,
        dense=col("_values_below") + local_stats.dense,
        rows=col("_group_rows"),
        distinct=col("_group_values"),
    )


def _with_rank_measures(
    rows: DataFrame,
    value: str,
    by: Sequence[str],
    measures: Mapping[str, RankMeasure],
    standing: RankStats,
) -> DataFrame:
    is_ranked = col(value).isNotNull()
    for name in by:
        is_ranked &= col(name).isNotNull()
    return rows.withColumns(
        {name: when(is_ranked, measure(standing)) for name, measure in measures.items()}
    )
