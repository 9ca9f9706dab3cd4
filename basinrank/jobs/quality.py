"""Data quality jobs that report on the completeness and plausibility of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basinrank.jobs.inputs import InputDir, Inputs
from basinrank.operators import describe
from basinrank.plans import coverage, features, prices, universe
from basinrank.settings import DEFAULTS, Settings
from basinrank.sources.scratch import pin
from basinrank.sources.tables import (
    DAILY_PRICES,
    INDICATORS,
    LISTINGS,
    RATIOS,
    RETURN_LABELS,
    SITES,
    VENDOR_RECORDS,
)

_BOUND_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def coverage_counts(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the listed companies covered by each dataset used for scoring, grouped by sector."""
    data = Inputs(spark, input_dir, settings)
    symbol_map = pin(data.symbol_map)
    datasets_by_metric = {
        "n_profiled": data.profile_rows,
        "n_with_sites": data.read(SITES),
        "n_with_fundamentals": data.fundamentals,
        "n_labelled": features.filter_finite_labels(
            data.read(RETURN_LABELS.as_required(False))
        ),
        "n_investable": symbol_map,
        "n_mapped": symbol_map.dropna(subset="vendor_symbol"),
    }
    return coverage.count_coverage_by_sector(
        data.symbols, data.profiles, datasets_by_metric
    )


def pending_symbols(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the symbols still missing a profile or fundamentals, with their vendor request counts."""
    data = Inputs(spark, input_dir, settings)
    completeness_checks = {
        "profiles": (
            universe.get_usable_symbols(data.read(LISTINGS)),
            data.profile_rows,
        ),
        "fundamentals": (data.investable_symbols, data.fundamentals),
    }
    return coverage.find_pending_symbols(completeness_checks, data.read(VENDOR_RECORDS))


def describe_text_columns(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile the site table's string columns: nulls, distinct values and the most frequent value."""
    string_columns = [
        name for name, dtype in SITES.columns.items() if dtype == "string"
    ]
    return describe.describe_string_columns(
        Inputs(spark, input_dir, settings).read(SITES), string_columns
    )


def indicator_statistics(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile every stored indicator and ratio: coverage, mean, standard deviation and exact quartiles."""
    data = Inputs(spark, input_dir, settings)
    unpivoted_df = describe.unpivot_columns(data.profile_rows, INDICATORS).unionByName(
        describe.unpivot_columns(data.fundamentals, RATIOS)
    )
    return describe.describe_unpivoted(unpivoted_df, [*INDICATORS, *RATIOS])


def approx_indicator_bounds(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Approximate each indicator's 5th, 50th and 95th percentiles across listed companies, without a sort."""
    bounds = describe.describe_numeric_columns(
        Inputs(spark, input_dir, settings).indicators,
        settings.scoring.columns,
        _BOUND_QUANTILES,
    )
    return bounds.withColumnRenamed("column_name", "indicator")


def price_feed_quality(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report staleness, gaps and restatements across all raw price series. Gaps lengthen row-based return horizons."""
    return prices.compute_feed_quality(
        Inputs(spark, input_dir, settings).read(DAILY_PRICES)
    )
