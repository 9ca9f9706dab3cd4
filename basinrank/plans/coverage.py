"""Data coverage by sector, and the symbols still missing from stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, count, count_if, lit

from basinrank.operators.keyed import anti_join
from basinrank.plans import vendor
from basinrank.plans.profiles import with_sector


def count_coverage_by_sector(
    symbols: DataFrame, profiles: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the symbols per sector and, in one column per entry in ``tables``, how many appear in that table.

    Each table sets one bit in a per-symbol bitmask, so all tables share one aggregation and one join.
    """
    table_bits = {name: 1 << index for index, name in enumerate(tables)}
    flagged_dfs = (
        table.select("symbol", lit(table_bits[name]).alias("bit"))
        for name, table in tables.items()
    )
    bitmasks = (
        reduce(DataFrame.unionByName, flagged_dfs)
        .groupBy("symbol")
        .agg(bit_or("bit").alias("bits"))
    )
    counts = (
        count_if(col("bits").bitwiseAND(bit) != 0).alias(name)
        for name, bit in table_bits.items()
    )
    return (
        with_sector(symbols, profiles)
        .join(bitmasks, "symbol", "left")
        .groupBy("sector")
        .agg(count("*").alias("n_symbols"), *counts)
    )


def find_pending_symbols(
    expected: Mapping[str, tuple[DataFrame, DataFrame]], records: DataFrame
) -> DataFrame:
    """Return the symbols missing from stored tables, with a summary of vendor attempts so far.

    ``expected`` maps each table name to a pair of its expected symbols and the stored table.
    """
    missing_dfs = (
        anti_join(symbols, stored).withColumn("missing_from", lit(name))
        for name, (symbols, stored) in expected.items()
    )
    return (
        reduce(DataFrame.unionByName, missing_dfs)
        .join(vendor.summarise_attempts(records, vendor.INFO), "symbol", "left")
        .fillna(0, ["n_attempts"])
        .select("missing_from", "symbol", "n_attempts", "last_attempt")
    )
