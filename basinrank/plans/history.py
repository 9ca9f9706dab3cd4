"""Point-in-time company snapshots as of the start of each month, built from dated and restated records.

Each history is first aggregated to one row per key and month. The number of months therefore bounds the size of
every window partition and collected array, regardless of how often a company or site was restated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_max,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    year,
)

from basinrank.functions.numeric import finite
from basinrank.plans import exposure
from basinrank.sources.tables import RATIOS

_RECENCY_ORDER = ("known_on", "seq")
_TOTAL_COLUMN_TYPES = {
    "n_sites": "long",
    "total_weight": "double",
    "stress_sum": "double",
    "high_stress_weight": "double",
}


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of calendar months from ``first`` to ``last``, indexed from 0."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.count < 1:
            raise ValueError(f"There is no month from {self.first} to {self.last}")

    @property
    def count(self) -> int:
        """The number of months in the range."""
        return (
            12 * (self.last.year - self.first.year)
            + self.last.month
            - self.first.month
            + 1
        )

    def first_after(self, date_col: str) -> Column:
        """Return the index of the first month that starts after the date in ``date_col``."""
        month_offset = (
            12 * (year(date_col) - self.first.year)
            + F.month(date_col)
            - self.first.month
        )
        return greatest(month_offset + 1, lit(0))

    def start_of(self, index_col: str) -> Column:
        """Return the first day of the month whose index is in ``index_col``."""
        return add_months(lit(self.first.replace(day=1)), col(index_col))


def build_monthly_profiles(
    symbols: DataFrame, sectors: DataFrame, ratios: DataFrame, months: MonthRange
) -> DataFrame:
    """Expand ``symbols`` by ``month``, adding the latest known sector and the latest period's most recent ratios."""
    input_columns = symbols.columns
    sector_changes = _get_monthly_changes(
        sectors, ["symbol"], [*_RECENCY_ORDER, "sector"], months
    )
    ratio_changes = _get_monthly_changes(
        ratios, ["symbol"], ["period_end", *_RECENCY_ORDER, *RATIOS], months
    )
    for name, changes in (("sectors", sector_changes), ("ratios", ratio_changes)):
        change_arrays = changes.groupBy("symbol").agg(
            collect_list(struct("state", "since")).alias(name)
        )
        symbols = symbols.join(change_arrays, "symbol", "left")

    def get_state_as_of_month(changes_col: str) -> Column:
        return array_max(
            F.filter(changes_col, lambda change: change["since"] <= col("month"))
        )["state"].alias(changes_col)

    # Explode the months last to avoid shuffling the expanded rows here.
    exploded_df = symbols.withColumn(
        "month", explode(sequence(lit(0), lit(months.count - 1)))
    )
    snapshots = exploded_df.select(
        "month",
        *input_columns,
        get_state_as_of_month("sectors"),
        get_state_as_of_month("ratios"),
    )
    finite_ratios = (finite(f"ratios.{name}").alias(name) for name in RATIOS)
    return snapshots.select("month", *input_columns, "sectors.sector", *finite_ratios)


def build_site_intervals(
    sites: DataFrame, stress_fn: Callable[..., DataFrame], months: MonthRange
) -> DataFrame:
    """Build each owner's ``stretches`` array: totals of its open sites, grouped by validity interval.

    There is at most one entry per (``since``, ``until``) pair, regardless of how many sites the owner has.
    """
    keys = ["symbol", "site_id"]
    interval_columns = ["since", "until"]
    changes = _get_monthly_changes(
        sites, keys, [*_RECENCY_ORDER, "closed", "country", "region", "weight"], months
    )
    until = lead("since", default=months.count).over(
        Window.partitionBy(*keys).orderBy("since")
    )
    open_sites = changes.select(*keys, "since", until.alias("until"), "state.*").filter(
        ~col("closed")
    )
    totals = exposure.aggregate_owner_totals(
        stress_fn(open_sites, carry=interval_columns), interval_columns
    )
    intervals = sort_array(
        collect_list(struct(*interval_columns, *_TOTAL_COLUMN_TYPES))
    )
    return totals.groupBy("symbol").agg(intervals.alias("stretches"))


def with_monthly_exposure(df: DataFrame) -> DataFrame:
    """Replace each row's ``stretches`` with the exposure for its ``month``, or null if no site is open.

    This requires no shuffle. Unlike a running total of openings and closures, summing each month's active intervals
    leaves no residual floating-point error when a large site closes.
    """

    def add_totals(acc: Column, interval: Column) -> Column:
        return struct(
            *(
                coalesce(acc[name] + interval[name], interval[name]).alias(name)
                for name in _TOTAL_COLUMN_TYPES
            )
        )

    month = col("month")
    null_totals = struct(
        *(
            lit(None).cast(dtype).alias(name)
            for name, dtype in _TOTAL_COLUMN_TYPES.items()
        )
    )
    active_intervals = F.filter(
        "stretches",
        lambda interval: (interval["since"] <= month) & (month < interval["until"]),
    )
    totals = df.withColumn(
        "totals", aggregate(active_intervals, null_totals, add_totals)
    )
    return exposure.compute_weighted_exposure(
        totals.select(*df.drop("stretches").columns, "totals.*")
    )


def _get_monthly_changes(
    history: DataFrame, keys: Sequence[str], fields: Sequence[str], months: MonthRange
) -> DataFrame:
    """Return the maximum ``state`` struct, compared field by field, per key and effective month (``since``)."""
    filtered_df = history.filter(
        col("symbol").isNotNull() & (col("known_on") < months.last.replace(day=1))
    )
    grouped = filtered_df.groupBy(*keys, months.first_after("known_on").alias("since"))
    return grouped.agg(F.max(struct(*fields)).alias("state"))
