"""Jobs that build price histories and forward returns from raw price data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from basinrank.jobs.inputs import InputDir, Inputs
from basinrank.operators.describe import approximate_quantiles
from basinrank.operators.keyed import distinct_keys
from basinrank.plans import prices
from basinrank.settings import DEFAULTS, Settings
from basinrank.sources.folder import Folder
from basinrank.sources.readers import read_table
from basinrank.sources.scratch import pin
from basinrank.sources.tables import DAILY_PRICES, SYMBOL_MAP

log = logging.getLogger(__name__)

_RETURN_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def load_prices(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the last fetched close per symbol and day, for ``settings.prices.history_years`` up to ``settings.as_of``."""
    return prices.last_fetched(Inputs(spark, input_dir, settings).recent_prices)


def forward_returns(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the 12-month (252-row) forward return for each priced symbol and trading day."""
    return Inputs(spark, input_dir, settings).forward_returns


def resolve_symbols(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Map each investable symbol to the price vendor's symbol. Writes ``symbol_map.csv``."""
    resolved = Inputs(spark, input_dir, settings).symbol_map
    symbol_map = Folder.for_output(spark, output_dir).write_csv(
        SYMBOL_MAP.name, resolved
    )
    log.info(
        "Mapped %d of %d symbols",
        *symbol_map.agg(count("vendor_symbol"), count("*")).first(),
    )
    return symbol_map


def return_anchors(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    symbol_map_path: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Get the latest forward return for each investable company. Writes ``return_anchors.parquet``.

    Symbols are resolved on each run unless ``symbol_map_path`` points to a saved map. Unmapped symbols
    fall back to the listed symbol, as do all symbols if the map does not exist.
    """
    data = Inputs(spark, input_dir, settings)
    if symbol_map_path is None:
        keys = data.price_keys
    else:
        saved_map = read_table(spark, symbol_map_path, SYMBOL_MAP)
        keys = pin(
            prices.price_keys(data.investable_symbols.join(saved_map, "symbol", "left"))
        )
    latest_returns = pin(
        prices.get_latest_returns(data.closes_for(keys), settings.prices.horizon_rows)
    )
    priced_symbols = latest_returns.select("vendor_symbol", lit(True).alias("priced"))
    price_coverage = distinct_keys(keys, "vendor_symbol").join(
        priced_symbols, "vendor_symbol", "left"
    )
    counts = price_coverage.agg(
        count("priced"), count_if(col("priced").isNull())
    ).first()
    log.info("%d vendor symbols have prices and %d have none", *counts)
    return Folder.for_output(spark, output_dir).write_parquet(
        "return_anchors", prices.anchors(latest_returns, keys)
    )


def approx_return_quantiles(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate quantiles of forward returns by month."""
    returns = prices.with_month_start(
        Inputs(spark, input_dir, settings).forward_returns
    )
    return approximate_quantiles(
        returns, "ret_fwd_12m", _RETURN_QUANTILES, ["month_start"]
    )


def approx_price_coverage(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of distinct symbols and symbol-days per month in a single scan of the raw prices."""
    return prices.compute_monthly_coverage(
        Inputs(spark, input_dir, settings).read(DAILY_PRICES)
    )
