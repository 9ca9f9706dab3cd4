"""Distributed row numbering, ntile and top-N over a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from basinrank.operators.lookup import broadcast_if_small
from basinrank.sources.scratch import pin


def summary_window(non_negative_col: str, by: Sequence[str] = ()) -> WindowSpec:
    """Return a window partitioned by ``by``, for summaries whose groups are known to be small (e.g. one row per task).

    Without ``by``, it is partitioned by an always-true predicate on ``non_negative_col``. This only
    suppresses Spark's warning about moving all data to a single partition.
    """
    return Window.partitionBy(*(by or [col(non_negative_col) >= 0]))


def with_position(
    df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number within the group, and ``group_rows``, the group's row count.

    ``order`` must have no ties and the ``by`` columns must not be null. Range partitioning spreads a large
    group over as many tasks as it needs. Rows are numbered within each partition, then offset by the
    group's row count in the preceding partitions.
    """
    # Range partitioning reads its input twice, first to sample the range boundaries.
    numbered_df = pin(
        pin(df)
        .repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_stats_df = numbered_df.groupBy(*by, "_slice").agg(
        count("*").alias("_n"), F.min("_row").alias("_first_row")
    )
    running_window = summary_window("_slice", by).orderBy("_slice")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_count = F.sum("_n").over(running_window) - col("_n")
    offsets_df = partition_stats_df.select(
        *by,
        "_slice",
        (preceding_count - col("_first_row") + 1).alias("_shift"),
        F.sum("_n").over(group_window).alias("group_rows"),
    )
    # Without groups there is only one offset per shuffle partition, so broadcasting is always safe.
    joined_df = numbered_df.join(
        broadcast_if_small(offsets_df) if by else broadcast(offsets_df), [*by, "_slice"]
    )
    return joined_df.select(
        *df.columns, (col("_row") + col("_shift")).alias("position"), "group_rows"
    )


def with_ntile(
    df: DataFrame,
    output_col: str,
    num_tiles: int,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a SQL ``ntile`` column: consecutive tiles whose sizes differ by at most one, larger tiles first."""
    index = col("position") - 1
    base_size = _integer_divide(col("group_rows"), lit(num_tiles))
    num_large_tiles = col("group_rows") % num_tiles
    in_large_tile = index < num_large_tiles * (base_size + 1)
    tile = when(in_large_tile, _integer_divide(index, base_size + 1)).otherwise(
        _integer_divide(index - num_large_tiles, base_size)
    )
    return with_position(df, order, by).select(
        *df.columns, (tile + 1).alias(output_col)
    )


def top_n(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """Return the first ``n`` rows by ``order`` with their ``position``. Each task emits only its local top ``n``."""
    # Within a single partition, row IDs are consecutive and start at zero.
    top_df = df.orderBy(*order).limit(n).repartition(1).sortWithinPartitions(*order)
    return top_df.withColumn("position", monotonically_increasing_id() + 1)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
