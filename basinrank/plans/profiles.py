"""Company profiles and the default sites derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from basinrank.functions.factors import fill_unknown
from basinrank.functions.numeric import finite
from basinrank.operators.keyed import anti_join, distinct_keys, first_per_key
from basinrank.operators.lookup import prefilter_by_keys
from basinrank.operators.ordering import top_n
from basinrank.plans import vendor
from basinrank.sources.scratch import pin

STORED, ADDED = "stored", "added"
WHOLE_COUNTRY = "ANY"


def current_profiles(profiles: DataFrame) -> DataFrame:
    """Deduplicate to the first profile per symbol, replacing NaN and infinite indicators with null."""
    deduped = first_per_key(
        profiles.filter(col("symbol").isNotNull()), ["symbol"], "seq"
    ).drop("seq")
    return deduped.withColumns(
        {name: finite(name) for name, dtype in deduped.dtypes if dtype == "double"}
    )


def with_sector(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each symbol's sector from the current profiles, with a placeholder category for unknown sectors."""
    return df.join(profiles.select("symbol", "sector"), "symbol", "left").withColumn(
        "sector", fill_unknown("sector")
    )


def get_first_vendor_profiles(
    symbols: DataFrame, records: DataFrame, feed: str
) -> DataFrame:
    """Return the sector and country from each symbol's first ``feed`` response that contains either."""
    symbols = pin(symbols)
    first_records = first_per_key(
        vendor.profile_records(prefilter_by_keys(records, symbols, "symbol"), [feed]),
        ["symbol"],
        "seq",
    )
    return first_records.join(symbols, "symbol", "left_semi").select(
        "symbol", "sector", "country"
    )


def select_next_unprofiled(
    companies: DataFrame, profiles: DataFrame, quota: int
) -> DataFrame:
    """Return the first ``quota`` companies without a profile, with their ``position`` in feed order."""
    return top_n(
        anti_join(companies.select("symbol", "seq"), profiles), quota, ["seq"]
    ).drop("seq")


def report_quota_outcomes(
    requested: DataFrame, new_profiles: DataFrame, new_sites: DataFrame
) -> DataFrame:
    """Flag whether a profile and a site were added for each symbol requested under the quota."""
    return (
        requested.join(
            new_profiles.withColumn("profile_added", lit(True)), "symbol", "left"
        )
        .join(
            distinct_keys(new_sites).withColumn("site_added", lit(True)),
            "symbol",
            "left",
        )
        .fillna(False, ["profile_added", "site_added"])
    )


def stored_profiles(profiles: DataFrame) -> DataFrame:
    """Return the current profiles with ``origin`` set to ``STORED``."""
    return current_profiles(profiles).withColumn("origin", lit(STORED))


def stored_sites(sites: DataFrame) -> DataFrame:
    """Deduplicate to the first row per site and set ``origin`` to ``STORED``."""
    return (
        first_per_key(sites, ["symbol", "site_id"], "seq")
        .drop("seq")
        .withColumn("origin", lit(STORED))
    )


def mark_as_added(new_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Set ``origin`` to ``ADDED`` on the new rows, and add any missing ``stored`` columns as null."""
    return stored.limit(0).unionByName(
        new_rows.withColumn("origin", lit(ADDED)), allowMissingColumns=True
    )


def build_default_sites(profiles: DataFrame, sites: DataFrame) -> DataFrame:
    """Build one country-wide site for each current profile that has a home country but no sites."""
    return anti_join(profiles.filter(col("country") != ""), sites).select(
        "symbol",
        concat("symbol", lit(f"_{WHOLE_COUNTRY}_1")).alias("site_id"),
        "country",
        lit(WHOLE_COUNTRY).alias("region"),
        lit("1.0").alias("weight"),
    )
