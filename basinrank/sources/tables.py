"""Declared schemas for all job input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

INDICATORS = (
    "water_intensity_m3",
    "baseline_water_stress",
    "has_water_targets",
    "env_score",
    "social_score",
    "gov_score",
)
RATIOS = ("pb", "roe", "profit_margin")
EXPOSURE_MEASURES = ("w_stress_weighted", "pct_ops_high_stress", "water_vulnerability")
RANKER_FEATURES = (
    "w_stress_weighted_z_sec",
    "pct_ops_high_stress_z_sec",
    "water_vulnerability_z_sec",
    "bm_z_sec",
    "roe_z_sec",
    "profit_margin_z_sec",
    "stress_x_vuln",
    "stress_sq",
    "hs_flag",
)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name and a mapping of column names to SQL types.

    Reading a missing table raises an error if it is ``required`` and returns an empty DataFrame otherwise.
    ``aliases`` maps a column name to an alternative source header.
    """

    name: str
    columns: Mapping[str, str]
    required: bool = True
    aliases: Mapping[str, str] = field(default_factory=lambda: {"symbol": "ticker"})

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def with_columns(self, **columns: str) -> Table:
        """Return a copy of this table definition with additional columns."""
        return replace(self, columns={**self.columns, **columns})

    def as_required(self, required: bool = True) -> Table:
        """Return a copy of this table definition marked as required or optional."""
        return replace(self, required=required)


def _columns_of_type(dtype: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, dtype)


LISTINGS = Table(
    "listings",
    {
        "seq": "bigint",
        **_columns_of_type(
            "string",
            "symbol",
            "name",
            "exchange",
            "asset_type",
            "ipo_date",
            "delisting_date",
            "status",
            "isin",
        ),
    },
)
ISSUER_REGISTRY = Table(
    "issuer_registry", {"cik": "bigint", "ticker": "string", "title": "string"}
)
COMPANY_PROFILES = Table(
    "company_profiles",
    {
        "seq": "bigint",
        **_columns_of_type("string", "symbol", "sector", "country"),
        **_columns_of_type("double", *INDICATORS),
    },
    required=False,
)
SITES = Table(
    "sites",
    {
        "seq": "bigint",
        **_columns_of_type("string", "symbol", "site_id", "country", "region"),
        **_columns_of_type("double", "lat", "lon"),
        "weight": "string",
    },
    required=False,
)
VENDOR_RECORDS = Table(
    "vendor_records",
    {
        "seq": "bigint",
        "symbol": "string",
        "feed": "string",
        "fetched_at": "timestamp",
        "payload": "string",
    },
)
FUNDAMENTALS = Table(
    "fundamentals",
    {"symbol": "string", **_columns_of_type("double", *RATIOS)},
    required=False,
)
DAILY_PRICES = Table(
    "daily_prices",
    {
        "vendor_symbol": "string",
        "trade_date": "date",
        "adj_close": "double",
        "fetched_at": "timestamp",
    },
)
RETURN_LABELS = Table("return_labels", {"symbol": "string", "target": "double"})
STRESS_LOOKUP = Table(
    "stress_lookup",
    {
        "seq": "bigint",
        **_columns_of_type("string", "country", "region", "baseline_water_stress"),
    },
    required=False,
    aliases={"country": "country_code"},
)
SECTOR_VULNERABILITY = Table(
    "sector_vulnerability",
    _columns_of_type("string", "sector", "water_vulnerability"),
    required=False,
)
EXCHANGE_COUNTRY = Table(
    "exchange_country",
    _columns_of_type("string", "exchange", "country"),
    required=False,
)
COUNTRY_ALIASES = Table(
    "country_aliases",
    _columns_of_type("string", "spelling", "country_code"),
    required=False,
)
_HISTORY_COLUMNS = {"seq": "bigint", "symbol": "string", "known_on": "date"}
SECTOR_HISTORY = Table(
    "sector_history", {**_HISTORY_COLUMNS, "sector": "string"}, required=False
)
FUNDAMENTALS_HISTORY = Table(
    "fundamentals_history",
    {**_HISTORY_COLUMNS, "period_end": "date", **_columns_of_type("double", *RATIOS)},
    required=False,
)
SITE_HISTORY = Table(
    "site_history",
    {
        **_HISTORY_COLUMNS,
        "site_id": "string",
        "closed": "boolean",
        **_columns_of_type("string", "country", "region", "weight"),
    },
    required=False,
)

# Job outputs that are read by downstream jobs.
SYMBOL_MAP = Table(
    "symbol_map", _columns_of_type("string", "symbol", "vendor_symbol"), required=False
)
EXPOSURE_FEATURES = Table(
    "exposure_features",
    {
        **_columns_of_type("string", "symbol", "sector"),
        **_columns_of_type("double", *EXPOSURE_MEASURES),
    },
    required=False,
)
MODEL_FEATURES = Table(
    "model_features",
    {
        **_columns_of_type("string", "symbol", "sector"),
        **_columns_of_type("double", *RANKER_FEATURES, "target_rank"),
    },
)
RANKINGS = Table(
    "rankings",
    {
        **_columns_of_type("string", "symbol", "name"),
        **_columns_of_type("double", "target_rank", "ml_score_raw", "ml_score"),
    },
)
