"""Normalisation of free-text country names to two-letter codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, substring, upper, when

from basinrank.functions.text import strip
from basinrank.operators.lookup import broadcast_if_small
from basinrank.sources.summaries import create_summary_df
from basinrank.sources.tables import COUNTRY_ALIASES

_COUNTRY_CODE_PATTERN = r"\A\p{L}{2}\z"

# ISO 3166 codes of the country names that data vendors commonly use.
STANDARD_ALIASES = {
    "UNITED STATES": "US",
    "UNITED STATES OF AMERICA": "US",
    "USA": "US",
    "U.S.": "US",
    "UNITED KINGDOM": "GB",
    "GREAT BRITAIN": "GB",
    "SOUTH KOREA": "KR",
    "KOREA, REPUBLIC OF": "KR",
    "KOREA": "KR",
    "NORTH KOREA": "KP",
    "RUSSIA": "RU",
    "RUSSIAN FEDERATION": "RU",
    "CZECH REPUBLIC": "CZ",
    "VIET NAM": "VN",
    "VIETNAM": "VN",
    "TAIWAN": "TW",
    "REPUBLIC OF CHINA": "TW",
    "HONG KONG": "HK",
    "MACAU": "MO",
    "CHINA": "CN",
    "IVORY COAST": "CI",
    "COTE D'IVOIRE": "CI",
    "CÔTE D'IVOIRE": "CI",
    "TURKIYE": "TR",
    "TURKEY": "TR",
    "UAE": "AE",
    "UNITED ARAB EMIRATES": "AE",
    "SAUDI ARABIA": "SA",
    "JAPAN": "JP",
    "CANADA": "CA",
    "FRANCE": "FR",
    "GERMANY": "DE",
    "SPAIN": "ES",
    "ITALY": "IT",
    "NETHERLANDS": "NL",
    "BELGIUM": "BE",
    "SWEDEN": "SE",
    "NORWAY": "NO",
    "DENMARK": "DK",
    "FINLAND": "FI",
    "SWITZERLAND": "CH",
    "AUSTRALIA": "AU",
    "NEW ZEALAND": "NZ",
    "MEXICO": "MX",
    "BRAZIL": "BR",
    "ARGENTINA": "AR",
    "CHILE": "CL",
    "SOUTH AFRICA": "ZA",
    "INDIA": "IN",
    "INDONESIA": "ID",
    "MALAYSIA": "MY",
    "SINGAPORE": "SG",
    "THAILAND": "TH",
    "PHILIPPINES": "PH",
    "POLAND": "PL",
    "AUSTRIA": "AT",
    "IRELAND": "IE",
    "PORTUGAL": "PT",
    "GREECE": "GR",
    "HUNGARY": "HU",
    "ROMANIA": "RO",
    "BULGARIA": "BG",
    "CROATIA": "HR",
    "SLOVENIA": "SI",
    "SLOVAKIA": "SK",
    "LUXEMBOURG": "LU",
    "ISRAEL": "IL",
    "EGYPT": "EG",
    "MOROCCO": "MA",
    "TUNISIA": "TN",
    "COLOMBIA": "CO",
    "PERU": "PE",
    "URUGUAY": "UY",
    "PARAGUAY": "PY",
}


def build_standard_aliases(spark: SparkSession) -> DataFrame:
    """Build the default alias table, used when a run does not provide one."""
    return create_summary_df(spark, STANDARD_ALIASES.items(), COUNTRY_ALIASES.ddl)


class CountryCodeResolver:
    """Resolves trimmed, upper-cased country names to codes using the first matching rule.

    An empty value has no code (``blank``). A two-letter value is used as is (``code``). Otherwise the alias table
    provides the code (``alias``). Any other value is truncated to two characters (``cut``), which may collide with
    another country's code; in ``strict`` mode it resolves to null instead.
    """

    def __init__(self, aliases: DataFrame, strict: bool = False) -> None:
        self._aliases = broadcast_if_small(aliases)
        self._strict = strict

    def with_code(self, df: DataFrame) -> DataFrame:
        """Add the ``country_code`` resolved from the ``country`` column, and the matching rule as ``rule_used``."""
        spelling = col("spelling")
        alias_code = col("country_code")
        is_code = spelling.rlike(_COUNTRY_CODE_PATTERN)
        lookup_code = (
            alias_code
            if self._strict
            else coalesce(alias_code, substring(spelling, 1, 2))
        )
        code = when(is_code, spelling).when(spelling != "", lookup_code)
        rule = (
            when(spelling == "", "blank")
            .when(is_code, "code")
            .when(alias_code.isNotNull(), "alias")
            .otherwise("cut")
        )
        return (
            df.withColumn("spelling", upper(strip("country")))
            .join(self._aliases, "spelling", "left")
            .select(*df.columns, code.alias("country_code"), rule.alias("rule_used"))
        )


def summarise_country_spellings(
    profiles: DataFrame, sites: DataFrame, countries: CountryCodeResolver
) -> DataFrame:
    """Return each distinct country value in either table with its code, matching rule and row count."""
    spellings = profiles.select("country").unionByName(sites.select("country")).dropna()
    spelling_counts = spellings.groupBy("country").agg(count("*").alias("n_rows"))
    return countries.with_code(spelling_counts).select(
        "country", "country_code", "rule_used", "n_rows"
    )
