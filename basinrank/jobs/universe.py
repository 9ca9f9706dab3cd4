"""Jobs that build the company universe from the listing feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basinrank.jobs.inputs import InputDir, Inputs
from basinrank.plans import universe
from basinrank.settings import DEFAULTS, Settings
from basinrank.sources.folder import Folder
from basinrank.sources.summaries import create_summary_df
from basinrank.sources.tables import EXCHANGE_COUNTRY, ISSUER_REGISTRY, LISTINGS

_METADATA_SCHEMA = "asof date, rows bigint, sources array<string>"


def universe_snapshot(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Snapshot the symbols listed on ``settings.as_of``, with their issuer numbers.

    The feed usually lands as ``listings.csv`` and the registry as ``issuer_registry.json``; both are
    required. Writes ``universe.parquet`` and ``universe_metadata.json``.
    """
    inputs = Inputs(spark, input_dir, settings)
    output = Folder.for_output(spark, output_dir)
    universe_df = universe.build_snapshot(
        inputs.read(LISTINGS), inputs.read(ISSUER_REGISTRY), settings.as_of
    )
    snapshot = output.write_parquet("universe", universe_df)
    metadata = (
        settings.as_of,
        snapshot.count(),
        [inputs.locate(LISTINGS), inputs.locate(ISSUER_REGISTRY)],
    )
    output.write_json(
        "universe_metadata", create_summary_df(spark, [metadata], _METADATA_SCHEMA)
    )
    return snapshot


def investable_universe(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Filter the feed to active common equity according to ``settings.universe``, one row per security.

    Writes ``investable_universe.parquet``.
    """
    listings = Inputs(spark, input_dir, settings).investable
    return Folder.for_output(spark, output_dir).write_parquet(
        "investable_universe", listings
    )


def clean_symbols(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Screen for preferreds, units, warrants and invalid symbols, which would waste vendor requests."""
    return universe.screen_symbols(Inputs(spark, input_dir, settings).read(LISTINGS))


def company_identifiers(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve the most stable identifier and the exchange country for each investable listing."""
    inputs = Inputs(spark, input_dir, settings)
    return universe.resolve_identifiers(
        inputs.investable, inputs.read(ISSUER_REGISTRY), inputs.read(EXCHANGE_COUNTRY)
    )


def issuer_groups(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group each issuer's share classes, cross-listings and former symbols to avoid double counting."""
    inputs = Inputs(spark, input_dir, settings)
    return universe.build_issuer_groups(
        inputs.read(LISTINGS), inputs.read(ISSUER_REGISTRY)
    )
