"""Derive company snapshots, the investable universe, identifiers and issuer groups from the listing feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    min_by,
    struct,
    when,
)

from basinrank.functions.symbols import is_usable
from basinrank.functions.text import contains_word, iso_date
from basinrank.operators.components import connected_components
from basinrank.operators.keyed import distinct_keys, first_per_key
from basinrank.operators.lookup import broadcast_if_small, with_aggregates
from basinrank.settings import UniverseRules
from basinrank.sources.scratch import pin


def companies(listings: DataFrame) -> DataFrame:
    """Deduplicate listings to the first row per symbol in feed order."""
    return first_per_key(listings.filter(col("symbol").isNotNull()), ["symbol"], "seq")


def build_snapshot(listings: DataFrame, registry: DataFrame, as_of: date) -> DataFrame:
    """Return every company with parsed dates, and with its CIK if its ticker is in the registry."""
    return (
        companies(listings)
        .join(_get_cik_by_symbol(registry), "symbol", "left")
        .select(
            "symbol",
            "name",
            "exchange",
            "asset_type",
            iso_date("ipo_date").alias("ipo_date"),
            iso_date("delisting_date").alias("delisting_date"),
            "status",
            when(col("cik").isNotNull(), col("symbol")).alias("ticker"),
            "cik",
            lit(as_of).alias("asof_date"),
        )
    )


def investable(listings: DataFrame, rules: UniverseRules) -> DataFrame:
    """Filter listings by the rules, then deduplicate by ISIN, then by symbol and exchange.

    Duplicates are resolved in priority order: non-null ISIN, preferred asset type, smallest name, lowest ``seq``.
    """
    eligible = listings.filter(
        col("symbol").isNotNull()
        & col("status").isin(*rules.statuses)
        & col("asset_type").isin(*rules.asset_types)
        & col("exchange").isin(*rules.exchanges)
        & ~contains_word("name", rules.excluded_keywords)
    )
    priority = struct(
        col("isin").isNull(),
        ~col("asset_type").isin(*rules.preferred_asset_types),
        col("name").isNull(),
        "name",
        "seq",
    )
    listing = struct("symbol", "exchange", "name", "asset_type", "isin", "seq")
    preferred_listing = min_by(listing, priority).alias("winner")
    # Group listings without an ISIN by symbol and exchange, so they do not all fall under the null key.
    fallback_key = when(col("isin").isNull(), struct("symbol", "exchange"))
    per_security = (
        eligible.groupBy("isin", fallback_key).agg(preferred_listing).select("winner.*")
    )
    # Selecting the keys from outside the struct lets Spark prune this aggregation when only symbols are needed.
    per_listing = per_security.groupBy("symbol", "exchange").agg(preferred_listing)
    return per_listing.select(
        "symbol",
        "exchange",
        "winner.name",
        "winner.asset_type",
        "winner.isin",
        "winner.seq",
    )


def screen_symbols(listings: DataFrame) -> DataFrame:
    """Return the distinct symbols with a ``usable`` flag marking those valid for a vendor request."""
    return distinct_keys(listings).withColumn("usable", is_usable("symbol"))


def get_usable_symbols(listings: DataFrame) -> DataFrame:
    """Return the symbols that are valid for a vendor request."""
    return screen_symbols(listings).filter("usable").select("symbol")


def resolve_identifiers(
    universe: DataFrame, registry: DataFrame, exchange_country: DataFrame
) -> DataFrame:
    """Resolve each listing's canonical identifier (ISIN, else CIK, else ticker) and its exchange's country."""
    countries = exchange_country.select(
        "exchange", col("country").alias("listing_country")
    )
    id_kind = (
        when(col("isin").isNotNull(), "isin")
        .when(col("cik").isNotNull(), "cik")
        .otherwise("ticker")
    )
    return (
        universe.join(_get_cik_by_symbol(registry), "symbol", "left")
        .join(broadcast_if_small(countries), "exchange", "left")
        .select(
            "symbol",
            "exchange",
            "cik",
            coalesce("isin", col("cik").cast("string"), "symbol").alias("canonical_id"),
            id_kind.alias("id_kind"),
            "listing_country",
        )
    )


def build_issuer_groups(listings: DataFrame, registry: DataFrame) -> DataFrame:
    """Group symbols that are transitively connected through shared ISINs or CIKs.

    Each symbol gets an edge only to the smallest symbol sharing the identifier, which yields the same
    connected components as linking all pairs.
    """
    symbols = pin(distinct_keys(listings))
    isin_ids = listings.select(
        "symbol", concat(lit("isin:"), "isin").alias("identifier")
    )
    cik_ids = registry.select(
        col("ticker").alias("symbol"), concat(lit("cik:"), "cik").alias("identifier")
    )
    symbol_ids = pin(
        isin_ids.unionByName(cik_ids)
        .dropna()
        .distinct()
        .join(symbols, "symbol", "left_semi")
    )
    edges = with_aggregates(symbol_ids, {"right": F.min("symbol")}, by=["identifier"])
    components = connected_components(
        edges.select(col("symbol").alias("left"), "right")
    )
    members = pin(
        symbols.join(
            components.withColumnRenamed("node", "symbol"), "symbol", "left"
        ).select("symbol", coalesce("component", "symbol").alias("component"))
    )
    group_aggs = {"group_symbol": F.min("symbol"), "group_size": count("*")}
    return with_aggregates(members, group_aggs, by=["component"]).select(
        "symbol", *group_aggs
    )


def _get_cik_by_symbol(registry: DataFrame) -> DataFrame:
    return registry.groupBy(col("ticker").alias("symbol")).agg(
        F.min("cik").alias("cik")
    )
