"""Jobs that measure each company's exposure to water stress from its site locations."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basinrank.jobs.inputs import InputDir, Inputs
from basinrank.jobs.profiles import populate_profiles
from basinrank.plans import countries, exposure, places
from basinrank.settings import DEFAULTS, Settings
from basinrank.sources.folder import Folder
from basinrank.sources.readers import read_table
from basinrank.sources.scratch import pin
from basinrank.sources.tables import (
    EXPOSURE_FEATURES,
    SECTOR_VULNERABILITY,
    SITES,
    STRESS_LOOKUP,
)

log = logging.getLogger(__name__)


def exposure_features(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute weighted water stress, high-stress share and sector vulnerability for every listed company.

    Only the listings table is required: a missing profile, site or lookup table is treated as empty, and the
    defaults in ``settings.exposure`` apply. Writes ``exposure_features.parquet``.
    """
    features_df = Inputs(spark, input_dir, settings).exposure
    return Folder.for_output(spark, output_dir).write_parquet(
        EXPOSURE_FEATURES.name, features_df
    )


def refreshed_exposure(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Populate profiles and sites from vendor records, then compare each company's new and previous exposure.

    Writes the ``populate_profiles`` tables and the updated ``exposure_features.parquet``.
    """
    inputs = Inputs(spark, input_dir, settings)
    output = Folder.for_output(spark, output_dir)
    previous_owners_df = inputs.owner_exposure
    profiles_df = populate_profiles(spark, input_dir, output.path, settings=settings)
    owners_df = pin(
        exposure.owner_exposure(
            inputs.stress_of(read_table(spark, output.find(SITES.name), SITES))
        )
    )
    features_df = output.write_parquet(
        EXPOSURE_FEATURES.name, inputs.exposure_of(profiles_df, owners_df)
    )
    return exposure.compare_with_previous(
        features_df, owners_df, previous_owners_df, settings.exposure
    )


def site_stress(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every site with its weight, its water stress and the source of that stress value."""
    return Inputs(spark, input_dir, settings).site_stress.drop("regional_stress")


def exposure_region_first(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show how exposure changes when regional stress takes precedence over the country average."""
    return exposure.compare_region_first_exposure(
        Inputs(spark, input_dir, settings).site_stress, settings.exposure
    )


def sector_country_exposure(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each sector's footprint by country, including the portion under high stress."""
    inputs = Inputs(spark, input_dir, settings)
    return exposure.compute_sector_footprints(
        inputs.symbols, inputs.profiles, inputs.site_stress
    )


def exposure_diagnostics(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise exposure for site owners and for the full universe, to show how much comes from default values."""
    inputs = Inputs(spark, input_dir, settings)
    return exposure.compute_diagnostics(
        inputs.symbols, inputs.owner_exposure, settings.exposure
    )


def normalize_countries(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every country spelling in the input with its code, so that aliases can be added for inferred codes."""
    inputs = Inputs(spark, input_dir, settings)
    return countries.summarise_country_spellings(
        inputs.profile_rows, inputs.read(SITES), inputs.countries
    )


def load_stress_lookup(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean the hand-kept stress file into one value per place. Reports rivals in ``repeated_places.csv``."""
    lookup_df = pin(Inputs(spark, input_dir, settings).stress_by_place)
    output = Folder.for_output(spark, output_dir)
    if duplicate_count := output.write_csv(
        "repeated_places", lookup_df.filter(col("n_rows") > 1)
    ).count():
        log.warning(
            "Places that occur more than once in the stress lookup: %d, listed in %s",
            duplicate_count,
            output.path,
        )
    return lookup_df


def seed_stress_lookup(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Start a country-level lookup that covers every country with a site. Writes ``stress_lookup.csv``."""
    inputs = Inputs(spark, input_dir, settings)
    default_stress = settings.exposure.default_stress
    lookup_df = places.build_seed_lookup(
        inputs.read(SITES), inputs.stress_by_place, inputs.countries, default_stress
    )
    return Folder.for_output(spark, output_dir).write_csv(
        STRESS_LOOKUP.name, lookup_df, order=["country_code"]
    )


def stress_lookup_gaps(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the locations whose sites fall back to the default stress, so maintainers can update the lookup."""
    inputs = Inputs(spark, input_dir, settings)
    return exposure.find_lookup_gaps(inputs.site_stress, inputs.stress_by_place)


def sector_vulnerability_gaps(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List sectors that fall back to the default vulnerability, distinguishing misspellings from missing entries."""
    inputs = Inputs(spark, input_dir, settings)
    return exposure.find_vulnerability_gaps(
        inputs.symbols, inputs.profiles, inputs.read(SECTOR_VULNERABILITY)
    )
