"""Joins against lookup tables of any size, including sparse joins and joins on skewed keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_size,
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    getbit,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from basinrank.functions.numeric import fill_null, total
from basinrank.session import get_shuffle_partitions
from basinrank.sources.scratch import pin, checkpoint_as_table

MAX_BROADCAST_BYTES = 32 * 2**20
# File sizes understate in-memory size, so Spark's estimate is trusted only when it is below the limit by this factor.
_SIZE_ESTIMATE_MARGIN = 32
_FIELD_BYTES = 16
# Salted keys hash to arbitrary tasks, so many small salt buckets are needed to balance the load.
_SALTS_PER_TASK = 16
# Words per Bloom filter block, and the size of a block as a broadcast row.
# The false positive rate is 0.3% at the usual number of keys per block and 16% at the maximum.
_BLOCK_WORDS, _BLOCK_BYTES = 4, 64
_USUAL_BLOCK_KEYS, _MOST_BLOCK_KEYS = 16, 64

_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Prepare ``lookup_df`` for a join, adding a broadcast hint if and only if it is small.

    Unless its source files are already tiny, the lookup is checkpointed and measured. If it is too large,
    it is shuffled instead. The checkpoint makes it reach the join through a plain shuffle, which is the plan
    shape that adaptive query execution (AQE) needs in order to split skewed partitions.
    """
    lookup_df, is_small = _check_broadcastable(lookup_df)
    return broadcast(lookup_df) if is_small else lookup_df


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is not in ``keys_df``, as far as possible without shuffling ``rows``.

    This is only an optimization and may keep false positives. The caller must still join with ``keys_df``.
    """
    keys_df, is_small = _check_broadcastable(keys_df)
    return (
        rows.join(broadcast(keys_df), key, "left_semi")
        if is_small
        else _split_by_bloom_filter(rows, keys_df, [key])[0]
    )


def join_sparse(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join wide ``rows`` to a lookup that matches only some of them (``inner``, ``left`` or ``left_anti``).

    A small lookup is broadcast. For a larger one, only a Bloom filter is broadcast, and the rows it rejects bypass
    the shuffle. Including those rows in the result takes a second scan, so ``rows`` must be deterministic.
    """
    if how not in ("inner", "left", "left_anti"):
        raise ValueError(f"A sparse join is inner, left or left_anti, not {how}")
    lookup_df, is_small = _check_broadcastable(lookup_df)
    if is_small:
        return rows.join(broadcast(lookup_df), list(keys), how)
    candidates_df, unmatched_df = _split_by_bloom_filter(rows, lookup_df, keys)
    joined_df = candidates_df.join(lookup_df, list(keys), how)
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def join_skewed(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    weight: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join on skewed keys. The lookup's ``weight`` column gives each key's relative row count in ``rows``.

    A small lookup is broadcast. Otherwise hot keys are salted and their lookup rows are replicated for each
    salt, which does not depend on AQE. Only keys with more than 1/16 of a task's share of the rows get
    multiple salts, so the list of hot keys is small enough to broadcast at any scale.
    Without ``weight``, the rows are counted per key, which takes an extra scan.
    """
    lookup_df, is_small = _check_broadcastable(lookup_df)
    if is_small:
        return rows.join(broadcast(lookup_df), list(keys), how)
    weights_df = (
        lookup_df.select(*keys, col(weight).alias("count"))
        if weight
        else pin(rows.groupBy(*keys).count())
    )
    total_weight = weights_df.agg(F.sum("count")).first()[0] or 1
    weight_per_salt = max(
        total_weight / (_SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)), 1
    )
    hot_keys_df = weights_df.select(
        *keys, ceil(col("count") / weight_per_salt).alias("_lanes")
    ).filter(col("_lanes") > 1)
    hot_keys_df = broadcast(hot_keys_df)
    num_salts = fill_null("_lanes", 1)
    # A recomputed row must get the same salt, so skip non-key doubles: floating-point sums are not deterministic.
    hash_cols = [
        name for name, dtype in rows.dtypes if "double" not in dtype or name in keys
    ]
    salted_df = rows.join(hot_keys_df, list(keys), "left").withColumn(
        "_lane", pmod(xxhash64(*hash_cols), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, list(keys), "left").withColumn(
        "_lane", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_lane"], how).drop("_lane", "_lanes")


def with_aggregates(
    rows: DataFrame,
    aggregates: Mapping[str, Column],
    by: Sequence[str] = (),
    source_df: DataFrame | None = None,
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows, without shuffling the rows as a window would.

    The aggregates are computed over ``source_df``, which defaults to ``rows``. They are null if the group is missing
    from it or a ``by`` column is null. Without ``by``, they are computed eagerly and added as literals.
    """
    grouped = (rows if source_df is None else source_df).groupBy(*by)
    agg_exprs = [agg.alias(name) for name, agg in aggregates.items()]
    if by:
        group_stats_df = grouped.agg(*agg_exprs, count("*").alias("_weight"))
        return join_skewed(rows, group_stats_df, by, "_weight", "left").drop("_weight")
    summary_df = grouped.agg(*agg_exprs)
    values = summary_df.first()
    return rows.withColumns(
        {
            field.name: lit(values[field.name]).cast(field.dataType)
            for field in summary_df.schema
        }
    )


def _split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches of the checkpointed ``lookup_df``.

    Uses a blocked Bloom filter, where each key sets one bit in each word of its block (Putze et al., 2007).
    The filter is capped at the broadcast limit. Above about 33 million keys it would reject few rows,
    so all rows are returned as possible matches.
    """

    def hash_keys(df: DataFrame) -> Column:
        return xxhash64(
            *(df[key].try_cast(lookup_df.schema[key].dataType) for key in keys)
        )

    num_keys = lookup_df.agg(approx_count_distinct(hash_keys(lookup_df))).first()[0]
    num_blocks = min(
        math.ceil(num_keys / _USUAL_BLOCK_KEYS), MAX_BROADCAST_BYTES // _BLOCK_BYTES
    )
    if num_keys >= num_blocks * _MOST_BLOCK_KEYS:
        return rows, rows.limit(0)

    def block_index(df: DataFrame) -> Column:
        return shiftrightunsigned(hash_keys(df), 6 * _BLOCK_WORDS) % num_blocks

    def bit_positions(df: DataFrame) -> dict[str, Column]:
        return {
            f"word_{n}": shiftright(hash_keys(df), 6 * n).bitwiseAND(63).cast("int")
            for n in range(_BLOCK_WORDS)
        }

    one = lit(1).cast("long")
    words = (
        bit_or(call_function("shiftleft", one, bit)).alias(word)
        for word, bit in bit_positions(lookup_df).items()
    )
    bloom_df = broadcast(
        checkpoint_as_table(
            lookup_df.groupBy(block_index(lookup_df).alias("block")).agg(*words)
        )
    )
    might_contain = [
        block_index(rows) == bloom_df["block"],
        *(
            getbit(bloom_df[word], bit) == 1
            for word, bit in bit_positions(rows).items()
        ),
    ]
    return rows.join(bloom_df, might_contain, "left_semi"), rows.join(
        bloom_df, might_contain, "left_anti"
    )


def _check_broadcastable(lookup_df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the lookup, checkpointed if it had to be measured, and whether it is small enough to broadcast."""
    if _estimate_plan_bytes(lookup_df) * _SIZE_ESTIMATE_MARGIN <= MAX_BROADCAST_BYTES:
        return lookup_df, True
    checkpointed_df = pin(lookup_df)
    if checkpointed_df not in _size_cache:
        _size_cache[checkpointed_df] = (
            checkpointed_df.agg(
                F.sum(
                    total(
                        _estimate_field_bytes(field) for field in checkpointed_df.schema
                    )
                )
            ).first()[0]
            or 0
        )
    return checkpointed_df, _size_cache[checkpointed_df] <= MAX_BROADCAST_BYTES


def _estimate_plan_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return fill_null(octet_length(field.name), 0).cast("long") + _FIELD_BYTES
    if isinstance(field.dataType, ArrayType):
        return (fill_null(array_size(field.name), 0).cast("long") + 1) * _FIELD_BYTES
    return lit(_FIELD_BYTES).cast("long")
