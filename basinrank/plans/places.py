"""Water stress lookup tables keyed by country and region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, max_by, upper

from basinrank.functions.numeric import fill_null, parse_decimal
from basinrank.operators.keyed import distinct_keys
from basinrank.plans.countries import CountryCodeResolver
from basinrank.plans.profiles import WHOLE_COUNTRY
from basinrank.sources.scratch import pin


def region_key() -> Column:
    """Normalise ``region`` to the lookup's join key. A null region maps to the whole country."""
    return fill_null(upper("region"), WHOLE_COUNTRY)


def stress_by_place(
    stress_lookup: DataFrame, countries: CountryCodeResolver
) -> DataFrame:
    """Deduplicate by country code and region, keeping the last value even if null; ``n_rows`` counts the source rows."""
    return (
        countries.with_code(stress_lookup)
        .filter(col("country_code").isNotNull())
        .groupBy("country_code", region_key().alias("region"))
        .agg(
            max_by(parse_decimal("baseline_water_stress"), "seq").alias(
                "baseline_water_stress"
            ),
            count("*").alias("n_rows"),
        )
    )


def build_seed_lookup(
    sites: DataFrame,
    lookup: DataFrame,
    countries: CountryCodeResolver,
    default_stress: float,
) -> DataFrame:
    """Build a country-level lookup for every country with a site, using the country-level values in ``lookup``.

    If no site has a country, fall back to all country-level rows of ``lookup``.
    """
    country_lookup = lookup.filter(col("region") == WHOLE_COUNTRY).select(
        "country_code", "baseline_water_stress"
    )
    site_countries = pin(
        distinct_keys(
            countries.with_code(distinct_keys(sites, "country")), "country_code"
        )
    )
    seed_df = (
        country_lookup
        if site_countries.isEmpty()
        else site_countries.join(country_lookup, "country_code", "left")
    )
    return seed_df.select(
        "country_code",
        lit(WHOLE_COUNTRY).alias("region"),
        fill_null("baseline_water_stress", default_stress).alias(
            "baseline_water_stress"
        ),
        col("baseline_water_stress").isNull().alias("defaulted"),
    )
