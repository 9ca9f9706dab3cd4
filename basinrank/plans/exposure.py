"""Water stress of sites, and its roll-up to companies, sectors and countries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    split,
    struct,
    try_divide,
    upper,
    when,
)

from basinrank.functions.numeric import fill_null, parse_decimal
from basinrank.functions.text import strip
from basinrank.operators.describe import QUARTILES, describe_unpivoted, unpivot_columns
from basinrank.operators.keyed import distinct_keys
from basinrank.operators.lookup import broadcast_if_small
from basinrank.plans.countries import CountryCodeResolver
from basinrank.plans.places import region_key
from basinrank.plans.profiles import WHOLE_COUNTRY, with_sector
from basinrank.settings import ExposureRules

FEATURES = ("water_vulnerability", "w_stress_weighted", "pct_ops_high_stress")

_DEFAULT_WEIGHT = 1.0
_ZERO_WEIGHT_EPSILON = 1e-9


def site_stress(
    sites: DataFrame,
    lookup: DataFrame,
    countries: CountryCodeResolver,
    rules: ExposureRules,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each site with its numeric weight and water stress. ``sites`` may be a streaming DataFrame.

    For ``stress``, a country-level lookup row takes precedence over a region-level one, even if its
    value is null. ``regional_stress`` instead uses the most specific non-null value.
    """
    entries = broadcast_if_small(
        lookup.select(
            "country_code", "region", struct("baseline_water_stress").alias("entry")
        )
    )
    region_lookup = entries.withColumnRenamed("entry", "of_region")
    country_lookup = (
        entries.filter(col("region") == WHOLE_COUNTRY)
        .drop("region")
        .withColumnRenamed("entry", "of_country")
    )
    joined_df = (
        countries.with_code(sites)
        .withColumn("region", region_key())
        .join(country_lookup, "country_code", "left")
        .join(region_lookup, ["country_code", "region"], "left")
    )
    country_entry = col("of_country")
    region_entry = col("of_region")
    country_first_stress = coalesce(country_entry, region_entry)[
        "baseline_water_stress"
    ]
    region_first_stress = coalesce(
        region_entry["baseline_water_stress"], country_entry["baseline_water_stress"]
    )
    stress = fill_null(country_first_stress, rules.default_stress)
    match_level = (
        when(country_entry.isNotNull(), "country")
        .when(region_entry.isNotNull(), "region")
        .otherwise("none")
    )
    return joined_df.select(
        "seq",
        "symbol",
        "site_id",
        "country_code",
        "region",
        fill_null(parse_decimal("weight"), _DEFAULT_WEIGHT).alias("weight"),
        match_level.alias("match_level"),
        stress.alias("stress"),
        country_first_stress.isNull().alias("defaulted"),
        (stress >= rules.high_stress).alias("high_stress"),
        fill_null(region_first_stress, rules.default_stress).alias("regional_stress"),
        *carry,
    )


def owner_exposure(stressed: DataFrame) -> DataFrame:
    """Compute each owner's weighted mean stress and share of weight under high stress. Supports streaming input."""
    return compute_weighted_exposure(aggregate_owner_totals(stressed))


def aggregate_owner_totals(stressed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each owner's site count and weight and stress sums. The totals are additive and can be re-aggregated."""
    return _filter_owned_sites(stressed).groupBy("symbol", *by).agg(*_site_aggregates())


def compute_weighted_exposure(totals: DataFrame) -> DataFrame:
    """Derive the two exposure measures from the output of ``aggregate_owner_totals``."""
    sum_columns = {
        "w_stress_weighted": "stress_sum",
        "pct_ops_high_stress": "high_stress_weight",
    }
    measures = {
        name: _weighted_mean(col(sum_col), col("total_weight"))
        for name, sum_col in sum_columns.items()
    }
    return totals.withColumns(measures).drop(*sum_columns.values())


def with_defaults(
    companies: DataFrame, vulnerability: DataFrame, rules: ExposureRules
) -> DataFrame:
    """Join water vulnerability on ``sector`` and fill null exposure measures with their defaults."""
    sector_lookup = vulnerability.select(
        "sector", parse_decimal("water_vulnerability").alias("water_vulnerability")
    )
    defaults = {
        "water_vulnerability": rules.default_vulnerability,
        **get_default_exposure(rules),
    }
    joined_df = companies.join(broadcast_if_small(sector_lookup), "sector", "left")
    return joined_df.withColumns(
        {name: fill_null(name, default) for name, default in defaults.items()}
    )


def get_default_exposure(rules: ExposureRules) -> dict[str, float]:
    """Return the default exposure measures for a company without sites."""
    return {"w_stress_weighted": rules.default_stress, "pct_ops_high_stress": 0.0}


def compare_with_previous(
    features: DataFrame,
    owners: DataFrame,
    previous_owners: DataFrame,
    rules: ExposureRules,
) -> DataFrame:
    """Add each company's pre-refresh stress (``stress_before``) and its ``site_source``: stored, default or none."""
    previous_stress = previous_owners.select(
        "symbol", col("w_stress_weighted").alias("stress_before")
    )
    had_sites = col("stress_before").isNotNull()
    has_sites = col("n_sites").isNotNull()
    return (
        features.join(previous_stress, "symbol", "left")
        .join(owners.select("symbol", "n_sites"), "symbol", "left")
        .select(
            *features.columns,
            fill_null("stress_before", rules.default_stress).alias("stress_before"),
            when(had_sites, "stored")
            .when(has_sites, "default")
            .otherwise("none")
            .alias("site_source"),
        )
    )


def compute_diagnostics(
    symbols: DataFrame, owners: DataFrame, rules: ExposureRules
) -> DataFrame:
    """Compute summary statistics of both exposure measures for the ``universe`` and ``with_sites`` scopes."""
    joined_df = symbols.withColumn("listed", lit(True)).join(owners, "symbol", "full")
    measures = {}
    for name, default in get_default_exposure(rules).items():
        measures[f"universe/{name}"] = when(col("listed"), fill_null(name, default))
        measures[f"with_sites/{name}"] = col(name)
    name_parts = split("column_name", "/")
    return describe_unpivoted(
        unpivot_columns(joined_df.withColumns(measures), list(measures)), list(measures)
    ).select(
        name_parts[0].alias("scope"),
        name_parts[1].alias("feature"),
        "n",
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def compare_region_first_exposure(
    stressed: DataFrame, rules: ExposureRules
) -> DataFrame:
    """Compute each owner's region-first exposure alongside its default country-first stress."""
    weight = col("weight")
    region_first_stress = col("regional_stress")
    country_first_stress = col("stress")
    high_stress_weight = when(
        region_first_stress >= rules.high_stress, weight
    ).otherwise(0.0)
    return (
        _filter_owned_sites(stressed)
        .groupBy("symbol")
        .agg(
            _weighted_mean(F.sum(region_first_stress * weight), F.sum(weight)).alias(
                "w_stress_weighted"
            ),
            _weighted_mean(F.sum(high_stress_weight), F.sum(weight)).alias(
                "pct_ops_high_stress"
            ),
            _weighted_mean(F.sum(country_first_stress * weight), F.sum(weight)).alias(
                "stress_country_first"
            ),
            count("*").alias("n_sites"),
            count_if(region_first_stress != country_first_stress).alias("n_changed"),
        )
    )


def compute_sector_footprints(
    symbols: DataFrame, profiles: DataFrame, stressed: DataFrame
) -> DataFrame:
    """Compute each sector's footprint by country, normalising each company's positive site weights to sum to 1."""
    # Pre-aggregate to one row per owner and country before partitioning by owner.
    country_totals = (
        _filter_owned_sites(stressed)
        .filter(col("weight") > 0)
        .groupBy("symbol", "country_code")
        .agg(*_site_aggregates())
    )
    sum_columns = ("total_weight", "stress_sum", "high_stress_weight")
    shares = (
        country_totals.join(with_sector(symbols, profiles), "symbol")
        .withColumn(
            "owner_weight", F.sum("total_weight").over(Window.partitionBy("symbol"))
        )
        .withColumns({name: col(name) / col("owner_weight") for name in sum_columns})
    )
    return shares.groupBy("sector", "country_code").agg(
        F.sum("n_sites").alias("n_sites"),
        count("*").alias("n_symbols"),
        F.sum("total_weight").alias("footprint"),
        F.sum("high_stress_weight").alias("high_stress_footprint"),
        try_divide(F.sum("stress_sum"), F.sum("total_weight")).alias("mean_stress"),
    )


def find_lookup_gaps(stressed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the locations whose sites fell back to the default stress, with the reason."""
    defaulted_locations = (
        stressed.filter("defaulted")
        .groupBy("country_code", "region", "match_level")
        .agg(count("*").alias("n_sites"), count_distinct("symbol").alias("n_symbols"))
    )
    known_countries = distinct_keys(lookup, "country_code").withColumn(
        "known", lit(True)
    )
    reason = (
        when(col("country_code").isNull(), "no_country")
        .when(col("match_level") != "none", "no_value")
        .when(col("known").isNull(), "unknown_country")
        .otherwise("unknown_region")
    )
    return defaulted_locations.join(
        broadcast_if_small(known_countries), "country_code", "left"
    ).select("country_code", "region", reason.alias("reason"), "n_sites", "n_symbols")


def find_vulnerability_gaps(
    symbols: DataFrame, profiles: DataFrame, vulnerability: DataFrame
) -> DataFrame:
    """Return the sectors that fall back to the default vulnerability, with the reason and any similar lookup entry."""
    sector_counts = (
        symbols.join(profiles, "symbol", "left")
        .groupBy("sector")
        .agg(count("*").alias("n_symbols"))
    )
    normalised_sector = upper(strip("sector")).alias("loose")
    entries = vulnerability.select(
        "sector", parse_decimal("water_vulnerability").isNotNull().alias("has_value")
    )
    similar_entries = (
        entries.filter("has_value")
        .groupBy(normalised_sector)
        .agg(F.min("sector").alias("similar_entry"))
    )
    reason = (
        when(col("sector").isNull(), "no_sector")
        .when(col("has_value").isNotNull(), "no_value")
        .when(col("similar_entry").isNotNull(), "other_spelling")
        .otherwise("unknown_sector")
    )
    return (
        sector_counts.join(entries, "sector", "left")
        .filter(~fill_null("has_value", False))
        .select("*", normalised_sector)
        .join(similar_entries, "loose", "left")
        .select("sector", reason.alias("reason"), "similar_entry", "n_symbols")
    )


def _filter_owned_sites(stressed: DataFrame) -> DataFrame:
    return stressed.filter(col("symbol").isNotNull())


def _site_aggregates() -> list[Column]:
    weight = col("weight")
    return [
        count("*").alias("n_sites"),
        F.sum(weight).alias("total_weight"),
        F.sum(col("stress") * weight).alias("stress_sum"),
        F.sum(when(col("high_stress"), weight).otherwise(0.0)).alias(
            "high_stress_weight"
        ),
    ]


def _weighted_mean(weighted_sum: Column, total_weight: Column) -> Column:
    return weighted_sum / when(total_weight == 0, _ZERO_WEIGHT_EPSILON).otherwise(
        total_weight
    )
