"""Input tables for a run and the derived datasets shared across jobs."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from basinrank.errors import MissingInputError
from basinrank.operators.keyed import distinct_keys
from basinrank.operators.lookup import prefilter_by_keys
from basinrank.plans import (
    exposure,
    features,
    fundamentals,
    labels,
    places,
    prices,
    profiles,
    scoring,
    universe,
)
from basinrank.plans.countries import CountryCodeResolver, build_standard_aliases
from basinrank.settings import Settings
from basinrank.sources import files, readers, tables
from basinrank.sources.folder import Folder
from basinrank.sources.scratch import pin
from basinrank.sources.tables import Table

# A single directory or an ordered search path, e.g. an upstream job's output followed by the raw data.
InputDir = str | Sequence[str]


class Inputs:
    """Lazily builds each dataset on first access, so a job reads only the tables it needs.

    ``folder_overrides`` maps a table name to the only folder searched for that table.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: InputDir,
        settings: Settings,
        folder_overrides: Mapping[str, Folder] | None = None,
    ) -> None:
        paths = [input_dir] if isinstance(input_dir, (str, os.PathLike)) else input_dir
        self.spark = spark
        self.settings = settings
        self._folders = [Folder(spark, path) for path in paths]
        self._homes = folder_overrides or {}
        self._tables: dict[Table, DataFrame] = {}

    def locate(
        self, table: Table, landed: bool = False, writing_to: Folder | None = None
    ) -> str | None:
        """Return the table's path, or None if it is optional and missing.

        If ``landed`` is set, only raw, unversioned files are considered. Table versions in the
        ``writing_to`` folder are always ignored, because they are the job's own output.
        """
        folders = (
            [self._homes[table.name]] if table.name in self._homes else self._folders
        )
        for folder in folders:
            skip_versions = landed or (
                writing_to and files.same(self.spark, folder.path, writing_to.path)
            )
            if path := (
                folder.find_landed(table.name)
                if skip_versions
                else folder.find(table.name)
            ):
                return path
        if table.required:
            searched_paths = ", ".join(folder.path for folder in folders)
            raise MissingInputError(
                f"Cannot find the table {table.name} as Parquet, CSV or JSON in {searched_paths}"
            )
        return None

    def read(self, table: Table) -> DataFrame:
        """Read an input table with its declared schema, without further cleaning."""
        if table not in self._tables:
            self._tables[table] = readers.read_table(
                self.spark, self.locate(table), table
            )
        return self._tables[table]

    @cached_property
    def symbols(self) -> DataFrame:
        """Distinct listed symbols."""
        return distinct_keys(self.read(tables.LISTINGS))

    @cached_property
    def companies(self) -> DataFrame:
        """Listings deduplicated by symbol, keeping the first listing."""
        return universe.companies(self.read(tables.LISTINGS))

    @cached_property
    def investable(self) -> DataFrame:
        """Listings filtered to the investable universe."""
        return universe.investable(self.read(tables.LISTINGS), self.settings.universe)

    @cached_property
    def investable_symbols(self) -> DataFrame:
        """Distinct symbols with an investable listing."""
        return distinct_keys(self.investable)

    @cached_property
    def profile_table(self) -> Table:
        """Profile table schema, extended with any extra indicator columns in the scoring config."""
        return tables.COMPANY_PROFILES.with_columns(
            **dict.fromkeys(self.settings.scoring.columns, "double")
        )

    @cached_property
    def profile_rows(self) -> DataFrame:
        """Stored profile rows, before deduplication."""
        return self.read(self.profile_table)

    @cached_property
    def profiles(self) -> DataFrame:
        """Profiles deduplicated to one row per symbol."""
        return profiles.current_profiles(self.profile_rows)

    @cached_property
    def fundamentals(self) -> DataFrame:
        """Stored financial ratios, with non-finite values set to null."""
        return fundamentals.clean(self.read(tables.FUNDAMENTALS))

    @cached_property
    def countries(self) -> CountryCodeResolver:
        """Country code resolver using the stored alias table, or the standard aliases if it is missing."""
        aliases_path = self.locate(tables.COUNTRY_ALIASES)
        aliases = (
            self.read(tables.COUNTRY_ALIASES)
            if aliases_path
            else build_standard_aliases(self.spark)
        )
        return CountryCodeResolver(aliases, self.settings.strict_countries)

    @cached_property
    def stress_by_place(self) -> DataFrame:
        """Cleaned water stress lookup table."""
        return places.stress_by_place(self.read(tables.STRESS_LOOKUP), self.countries)

    def stress_of(self, sites: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Enrich batch or streaming sites with water stress, passing through the ``carry`` columns."""
        return exposure.site_stress(
            sites, self.stress_by_place, self.countries, self.settings.exposure, carry
        )

    @cached_property
    def site_stress(self) -> DataFrame:
        """Stored sites enriched with water stress."""
        return self.stress_of(self.read(tables.SITES))

    @cached_property
    def owner_exposure(self) -> DataFrame:
        """Exposure aggregated by site owner, including unlisted owners."""
        return exposure.owner_exposure(self.site_stress)

    def with_defaults(self, companies: DataFrame) -> DataFrame:
        """Add sector vulnerability and impute missing exposure. Requires sector and site metric columns."""
        return exposure.with_defaults(
            companies, self.read(tables.SECTOR_VULNERABILITY), self.settings.exposure
        )

    def with_exposure(
        self, companies: DataFrame, owner_exposure: DataFrame
    ) -> DataFrame:
        """Add exposure features derived from each company's sector column and ``owner_exposure``."""
        joined = companies.join(owner_exposure, "symbol", "left")
        return self.with_defaults(joined).select(*companies.columns, *exposure.FEATURES)

    def exposure_of(
        self, current_profiles: DataFrame, owner_exposure: DataFrame
    ) -> DataFrame:
        """Compute exposure features for every listed company from the given profiles and owner exposure."""
        sectors = current_profiles.select("symbol", "sector")
        return self.with_exposure(
            self.symbols.join(sectors, "symbol", "left"), owner_exposure
        )

    @cached_property
    def exposure(self) -> DataFrame:
        """Exposure features for every listed company."""
        return self.exposure_of(self.profiles, self.owner_exposure)

    @cached_property
    def indicators(self) -> DataFrame:
        """Raw indicators for every listed company."""
        return scoring.indicators(self.symbols, self.profiles, self.settings.scoring)

    @cached_property
    def scores(self) -> DataFrame:
        """Rule-based score for every listed company."""
        return scoring.scores(self.indicators, self.settings.scoring)

    @cached_property
    def recent_prices(self) -> DataFrame:
        """Raw price rows within the configured lookback window."""
        raw_prices = self.read(tables.DAILY_PRICES)
        return prices.filter_lookback_years(
            raw_prices, self.settings.as_of, self.settings.prices.history_years
        )

    @cached_property
    def price_activity(self) -> DataFrame:
        """Price row count and recency per vendor symbol."""
        return prices.summarise_activity(
            self.read(tables.DAILY_PRICES), self.settings.as_of, self.settings.prices
        )

    @cached_property
    def forward_returns(self) -> DataFrame:
        """Non-null forward returns for all vendor symbols."""
        closes = prices.build_price_series(self.recent_prices, self.price_activity)
        return prices.forward_returns(closes, self.settings.prices.horizon_rows)

    @cached_property
    def symbol_map(self) -> DataFrame:
        """Mapping from each investable symbol to the vendor symbol that has its prices, or null if unresolved."""
        return prices.resolve_vendor_symbols(
            self.investable_symbols,
            self.price_activity,
            self.settings.as_of,
            self.settings.prices,
        )

    @cached_property
    def price_keys(self) -> DataFrame:
        """Investable symbols with the vendor symbol to use as the join key for prices."""
        return pin(prices.price_keys(self.symbol_map))

    def closes_for(self, keys: DataFrame) -> DataFrame:
        """Return cleaned price series for the vendor symbols in ``keys``. May include other symbols."""
        vendor_symbols = distinct_keys(keys, "vendor_symbol")
        return prices.build_price_series(
            prefilter_by_keys(self.recent_prices, vendor_symbols, "vendor_symbol"),
            self.price_activity,
        )

    @cached_property
    def investable_returns(self) -> DataFrame:
        """Forward returns for the vendor symbols of investable companies. May include other symbols."""
        return prices.forward_returns(
            self.closes_for(self.price_keys), self.settings.prices.horizon_rows
        )

    @cached_property
    def anchors(self) -> DataFrame:
        """Latest forward return for each investable company that has one."""
        latest_returns = prices.get_latest_returns(
            self.closes_for(self.price_keys), self.settings.prices.horizon_rows
        )
        return prices.anchors(latest_returns, self.price_keys)

    @cached_property
    def monthly_panel(self) -> DataFrame:
        """Month-end forward returns for each investable company, joined to its factors."""
        factors = labels.with_factors(self.price_keys, self.profiles, self.fundamentals)
        return prices.join_company_returns(
            prices.get_month_end_returns(self.investable_returns), factors
        ).drop("vendor_symbol")

    @cached_property
    def ranker_inputs(self) -> DataFrame:
        """Source columns for the ranker's features, for every listed company."""
        return features.ranker_inputs(self.exposure, self.fundamentals)

    @cached_property
    def ranker_table(self) -> DataFrame:
        """Features and target for training the ranker."""
        return features.ranker_table(
            features.join_labels(self.ranker_inputs, self.read(tables.RETURN_LABELS))
        )

    @cached_property
    def forest_inputs(self) -> DataFrame:
        """Name, indicators and exposure for every listed company."""
        return self.with_exposure(
            features.join_profiles(self.companies, self.profiles), self.owner_exposure
        )

    @cached_property
    def forest_table(self) -> DataFrame:
        """Inputs and target for training the forest model."""
        return features.build_forest_table(self.forest_inputs, self.settings.exposure)
