"""Incrementally maintain each vendor symbol's latest forward return from a bounded tail of recent closes.

A return depends only on closes from its start date onwards. So if any return starting within the tail is non-null,
the latest one is the symbol's ``anchor``, regardless of changes to older dates. The full history is needed only when
the tail has no non-null return and the new closes could affect earlier returns.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    get,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from basinrank.functions.numeric import finite
from basinrank.plans.prices import (
    last_fetched,
    plan_symbol_partitioning,
    filter_lookback_years,
)
from basinrank.settings import PriceRules
from basinrank.sources.summaries import create_summary_df

# Days retained beyond the horizon. This is how many returns can be invalidated without rereading the history.
SPARE_DAYS = 20

_CLOSES_TYPE = (
    "array<struct<trade_date: date, fetched_at: timestamp, adj_close: double>>"
)
# ``ahead`` buffers the closes after the as-of date, and ``is_cut`` is true if older days were truncated from the tail.
TAILS_SCHEMA = (
    f"vendor_symbol string, tail {_CLOSES_TYPE}, ahead {_CLOSES_TYPE}, is_cut boolean, "
    "anchor struct<trade_date: date, end_date: date, ret_fwd_12m: double>"
)


def build_tails(prices: DataFrame, as_of: date, horizon_rows: int) -> DataFrame:
    """Build tails with ``TAILS_SCHEMA`` from ``prices``, which must contain the full history of its symbols."""
    empty_tails = create_summary_df(prices.sparkSession, [], TAILS_SCHEMA)
    return extend_tails(empty_tails, prices, as_of, horizon_rows).drop(
        "needs_history", "arrived"
    )


def extend_tails(
    tails: DataFrame, prices: DataFrame, as_of: date, horizon_rows: int
) -> DataFrame:
    """Return the updated tail for each symbol in the new ``prices``. Rows flagged ``needs_history`` are not valid.

    The new closes are returned in ``arrived`` so that they are shuffled only once. Symbols are hash partitioned
    with a power-of-two partition count, so the closes are also aligned for writing to a hash-bucketed table.
    """
    n_tasks, is_hot = plan_symbol_partitioning(prices, horizon_rows + SPARE_DAYS)
    n_partitions = 1 << (n_tasks - 1).bit_length()
    close = struct(
        "trade_date", "fetched_at", finite("adj_close").alias("adj_close")
    ).alias("close")
    closes = (
        prices.filter(~is_hot)
        .unionByName(last_fetched(prices.filter(is_hot)))
        .select("vendor_symbol", close)
    )
    saved_state = tails.select(
        "vendor_symbol", struct("tail", "ahead", "is_cut", "anchor").alias("saved")
    )
    combined = closes.unionByName(saved_state, allowMissingColumns=True)
    combined = combined.withColumn(
        "lane", pmod(xxhash64("vendor_symbol"), n_partitions).cast("int")
    )
    grouped = combined.repartitionById(n_partitions, "lane").groupBy(
        "vendor_symbol", "lane"
    )
    updates = grouped.agg(
        collect_list("close").alias("arrived"),
        first("saved", ignorenulls=True).alias("saved"),
    )
    updates = updates.filter(size("arrived") > 0).withColumn(
        "arrived", sort_array("arrived")
    )
    non_null_arrays = {name: coalesce(name, array()) for name in ("tail", "ahead")}
    updates = (
        updates.select("vendor_symbol", "arrived", "saved.*")
        .withColumns(non_null_arrays)
        .fillna(False, ["is_cut"])
    )
    return advance_tails(
        updates.withColumn("ahead", concat("ahead", "arrived")),
        as_of,
        horizon_rows,
        "arrived",
    )


def advance_tails(
    tails: DataFrame, as_of: date, horizon_rows: int, *carry: str
) -> DataFrame:
    """Merge ``ahead`` closes up to ``as_of`` into each tail. Advancing the date alone never sets ``needs_history``."""
    tail = col("tail")
    days = col("days")
    anchor = col("anchor")

    def is_in_tail_range(entry: Column) -> Column:
        return ~col("is_cut") | (entry["trade_date"] >= get(tail, 0)["trade_date"])

    intermediate_cols = {
        "fetches": sort_array(concat(tail, F.filter("ahead", is_in_tail_range))),
        "closes": F.filter("fetches", _is_last_fetch),
        "days": F.filter("closes", lambda close: close["trade_date"] <= as_of),
        "latest": _latest_return(days, horizon_rows),
    }
    for name, expr in intermediate_cols.items():
        tails = tails.withColumn(name, expr)

    # A return that starts before the tail ends no later than the tail's first ``horizon_rows`` days.
    affects_older_returns = (
        array_min("ahead.trade_date") <= get(tail, horizon_rows - 1)["trade_date"]
    )
    anchor_may_be_stale = coalesce(
        affects_older_returns | is_in_tail_range(anchor), lit(False)
    )
    max_length = horizon_rows + SPARE_DAYS
    return tails.select(
        "vendor_symbol",
        F.slice(days, greatest(size(days) - max_length, lit(0)) + 1, max_length).alias(
            "tail"
        ),
        F.filter("closes", lambda close: close["trade_date"] > as_of).alias("ahead"),
        (col("is_cut") | (size(days) > max_length)).alias("is_cut"),
        coalesce("latest", when(~anchor_may_be_stale, anchor)).alias("anchor"),
        (col("is_cut") & col("latest").isNull() & anchor_may_be_stale).alias(
            "needs_history"
        ),
        *carry,
    )


def anchors(tails: DataFrame, as_of: date, rules: PriceRules) -> DataFrame:
    """Return the latest forward return of each symbol that has one within the ``history_years`` lookback."""
    return filter_lookback_years(
        tails.select("vendor_symbol", "anchor.*"), as_of, rules.history_years
    )


def _is_last_fetch(close: Column, place: Column) -> Column:
    return ~get("fetches", place + 1)["trade_date"].eqNullSafe(close["trade_date"])


def _latest_return(days: Column, horizon_rows: int) -> Column:
    def compute_forward_return(start: Column, place: Column) -> Column:
        end = days[place + horizon_rows]
        forward_return = finite(
            try_divide(end["adj_close"], start["adj_close"]) - 1
        ).alias("ret_fwd_12m")
        return struct(
            start["trade_date"].alias("trade_date"),
            end["trade_date"].alias("end_date"),
            forward_return,
        )

    returns = transform(
        F.slice(days, 1, greatest(size(days) - horizon_rows, lit(0))),
        compute_forward_return,
    )
    return try_element_at(
        F.filter(returns, lambda entry: entry["ret_fwd_12m"].isNotNull()), lit(-1)
    )
