"""Deduplication by key, and semi and anti joins of keyed tables.

Deduplication uses aggregations rather than windows. Each task partially aggregates its own rows first,
so even a hot key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by

from basinrank.operators.lookup import broadcast_if_small


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column | str
) -> DataFrame:
    """Return the row with the smallest ``order`` for each key. Null is treated as a regular key value.

    Rows with the same key and ``order`` must be exact duplicates. A row with a null ``order`` is never
    selected; wrap ``order`` in a struct to sort nulls first.
    """
    return _deduplicate_by_key(rows, keys, order, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column | str
) -> DataFrame:
    """Return the row with the largest ``order`` for each key. See ``first_per_key`` for null and tie handling."""
    return _deduplicate_by_key(rows, keys, order, max_by)


def distinct_keys(rows: DataFrame, key: str = "symbol") -> DataFrame:
    """Return the distinct non-null values of the ``key`` column."""
    return rows.select(key).filter(col(key).isNotNull()).distinct()


def anti_join(rows: DataFrame, other: DataFrame, key: str = "symbol") -> DataFrame:
    """Return the rows whose key has no match in ``other``."""
    return rows.join(distinct_keys(other, key), key, "left_anti")


def semi_join(rows: DataFrame, other: DataFrame, key: str = "symbol") -> DataFrame:
    """Return the rows whose key has a match in ``other``."""
    return rows.join(distinct_keys(other, key), key, "left_semi")


def null_safe_semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows with a null-safe match on ``keys`` in ``other``. Small key sets are broadcast to avoid a shuffle."""
    return _filter_by_keys(rows, other, keys, "left_semi")


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that ``null_safe_semi_join`` filters out."""
    return _filter_by_keys(rows, other, keys, "left_anti")


def _filter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys_df = broadcast_if_small(
        other.select(*(col(key).alias(f"_their_{key}") for key in keys))
    )
    return rows.join(
        other_keys_df, [col(key).eqNullSafe(col(f"_their_{key}")) for key in keys], how
    )


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column | str,
    agg_func: Callable[..., Column],
) -> DataFrame:
    # Aggregate each column separately, rather than as one struct, so Spark can prune unused columns.
    agg_exprs = [
        agg_func(name, order).alias(name) for name in rows.columns if name not in keys
    ]
    return rows.groupBy(*keys).agg(*agg_exprs)
