"""Loading, refreshing and factor scoring of the fundamentals table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from basinrank.functions.factors import book_to_market, profitability
from basinrank.functions.numeric import finite
from basinrank.operators.keyed import first_per_key, last_per_key
from basinrank.operators.scaling import with_z_scores
from basinrank.plans import vendor
from basinrank.plans.profiles import with_sector
from basinrank.sources.scratch import pin
from basinrank.sources.tables import RATIOS


def clean(fundamentals: DataFrame) -> DataFrame:
    """Replace NaN and infinite ratios with null."""
    return fundamentals.select("symbol", *(finite(name).alias(name) for name in RATIOS))


def get_earliest_ratios(records: DataFrame) -> DataFrame:
    """Return the ratios and ``seq`` of each symbol's earliest valid vendor record."""
    return first_per_key(vendor.ratio_records(records), ["symbol"], "seq").select(
        "symbol", *RATIOS, "seq"
    )


def get_latest_ratios(records: DataFrame) -> DataFrame:
    """Return the ratios and ``seq`` of each symbol's latest valid vendor record."""
    return last_per_key(vendor.ratio_records(records), ["symbol"], "seq").select(
        "symbol", *RATIOS, "seq"
    )


def upsert(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` by symbol, overwriting entire rows (including with nulls), and record the ``action`` taken."""
    old_df = stored.select("symbol", struct(*RATIOS).alias("old"))
    new_df = updates.select("symbol", "seq", struct(*RATIOS).alias("new"))
    action = (
        when(col("new").isNull(), "kept")
        .when(col("old").isNull(), "inserted")
        .otherwise("updated")
    )
    merged_df = old_df.join(new_df, "symbol", "full").withColumn(
        "ratios", coalesce("new", "old")
    )
    return merged_df.select("symbol", "ratios.*", "seq", action.alias("action"))


def compute_factors(fundamentals: DataFrame) -> DataFrame:
    """Compute each symbol's value (``bm``) and profitability (``prof``) factors from cleaned fundamentals."""
    return fundamentals.select(
        "symbol", book_to_market().alias("bm"), profitability().alias("prof")
    )


def compute_factor_scores(fundamentals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute market-wide and within-sector z-scores for both factors."""
    factors_df = pin(with_sector(compute_factors(fundamentals), profiles))
    market_scores_df = with_z_scores(factors_df, {"bm": "bm_z", "prof": "prof_z"})
    scores_df = with_z_scores(
        market_scores_df,
        {"bm": "bm_z_sec", "prof": "prof_z_sec"},
        by=["sector"],
        fitted_on=factors_df,
    )
    return scores_df.select(
        "symbol", "sector", "bm", "prof", "bm_z", "prof_z", "bm_z_sec", "prof_z_sec"
    )
