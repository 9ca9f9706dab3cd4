"""Parse the raw JSON responses from the two data vendors.

Parsing is row-wise, so it works for both batch and streaming DataFrames, and payloads are never
shuffled. Failed responses are skipped. Redelivered records are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, explode, upper, when

from basinrank.functions.payloads import json_number, parse_json_object, json_text
from basinrank.functions.text import utc_date

INFO, OVERVIEW = "info", "overview"

# Map output column names to the vendors' JSON keys.
PROFILE_KEYS = {
    INFO: {"sector": "sector", "country": "country"},
    OVERVIEW: {"sector": "Sector", "country": "Country"},
}
RATIO_KEYS = {
    "pb": "priceToBook",
    "roe": "returnOnEquity",
    "profit_margin": "profitMargins",
}


def profile_records(
    records: DataFrame, feeds: Sequence[str] = (INFO, OVERVIEW)
) -> DataFrame:
    """Return the records from ``feeds`` that contain a sector or a country."""
    responses = _parse_profile_responses(
        records.filter(col("feed").isin(*feeds)), feeds
    )
    return responses.filter(_has_profile()).select(
        "seq", "symbol", "feed", "sector", "country"
    )


def ratio_records(records: DataFrame) -> DataFrame:
    """Extract the financial ratios from every valid ``info`` response, even if all three are null."""
    responses = _with_response(
        records.filter(col("feed") == INFO),
        parse_json_object("payload", RATIO_KEYS, json_number),
    )
    return responses.filter(col("answer").isNotNull()).select(
        "seq", "symbol", "answer.*"
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Return the UTC fetch date and the ``failed`` and ``has_profile`` flags for records from any feed."""
    return _parse_profile_responses(records, list(PROFILE_KEYS)).select(
        "seq",
        "feed",
        utc_date("fetched_at").alias("fetch_date"),
        col("answer").isNull().alias("failed"),
        _has_profile().alias("has_profile"),
    )


def summarise_attempts(records: DataFrame, feed: str) -> DataFrame:
    """Return each symbol's request count and last request time for ``feed``, including failed requests."""
    return (
        records.filter(col("feed") == feed)
        .groupBy("symbol")
        .agg(
            count_distinct("seq").alias("n_attempts"),
            F.max("fetched_at").alias("last_attempt"),
        )
    )


def _parse_profile_responses(records: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Add the parsed response as ``answer`` (null on failure), plus sector and country for records from ``feeds``."""
    overview, info = (
        parse_json_object("payload", PROFILE_KEYS[feed], json_text)
        for feed in (OVERVIEW, INFO)
    )
    responses = _with_response(
        records, when(col("feed") == OVERVIEW, overview).otherwise(info)
    )
    is_selected_feed = col("feed").isin(*feeds)
    return responses.withColumns(
        {
            "sector": when(is_selected_feed, col("answer.sector")),
            "country": when(is_selected_feed, upper("answer.country")),
        }
    )


def _with_response(records: DataFrame, response: Column) -> DataFrame:
    # The generator blocks predicate pushdown. With a plain projection, each pushed filter would reparse the payload.
    return records.withColumn("answer", explode(array(response)))


def _has_profile() -> Column:
    return col("sector").isNotNull() | col("country").isNotNull()
