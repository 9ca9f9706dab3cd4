"""Run configuration: all rules, weights and model parameters, with their defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, is_dataclass, replace
from datetime import date
from typing import Any, get_args, get_origin, get_type_hints

MINMAX = "minmax"
WINSORIZED_MINMAX = "winsorized_minmax"


@dataclass(frozen=True)
class UniverseRules:
    """Criteria for investable listings. Keywords match whole words in the name, case-insensitively."""

    exchanges: tuple[str, ...] = (
        "NYSE",
        "NASDAQ",
        "NYSE AMERICAN",
        "XPAR",
        "XAMS",
        "XBRU",
        "XDUB",
        "XLIS",
        "XMIL",
        "XOSL",
    )
    asset_types: tuple[str, ...] = ("Stock", "Common Stock", "Equity")
    preferred_asset_types: tuple[str, ...] = ("Stock", "Common Stock")
    excluded_keywords: tuple[str, ...] = (
        "ETF",
        "ETN",
        "Fund",
        "Preferred",
        "Preference",
        "Warrant",
        "Certificate",
        "ADR",
        "Note",
        "Unit",
        "SPAC",
    )
    statuses: tuple[str, ...] = ("Active",)


@dataclass(frozen=True)
class PriceRules:
    """Price lookback windows, the forward return horizon, and the vendor's suffixes for foreign listings."""

    history_years: int = 5
    resolution_years: int = 3
    horizon_rows: int = 252
    # The price vendor's exchange suffixes, in priority order.
    suffixes: tuple[str, ...] = (
        ".TO",
        ".V",
        ".L",
        ".PA",
        ".AS",
        ".BR",
        ".MC",
        ".MI",
        ".DE",
        ".SW",
        ".VI",
        ".CO",
        ".OL",
        ".ST",
        ".HE",
        ".DK",
        ".SI",
        ".HK",
        ".NS",
        ".BO",
        ".AX",
        ".NZ",
        ".SA",
        ".MX",
    )


@dataclass(frozen=True)
class Indicator:
    """A profile ``column`` that is scaled to [0, 1], aliased as ``name``, and weighted into a pillar."""

    name: str
    column: str
    weight: float
    higher_is_better: bool = True
    normalizer: str = WINSORIZED_MINMAX

    def __post_init__(self) -> None:
        if self.normalizer not in (MINMAX, WINSORIZED_MINMAX):
            raise ValueError(
                f"Indicator {self.name} has the unknown normalizer {self.normalizer!r}"
            )


@dataclass(frozen=True)
class Pillar:
    """A weighted sum of indicators, output as ``column`` and weighted into the overall score."""

    name: str
    column: str
    weight: float
    indicators: tuple[Indicator, ...]


# The standard score: four pillars over six indicators. Weights are not renormalised.
STANDARD_PILLARS = (
    Pillar(
        "water",
        "water_score",
        0.60,
        (
            Indicator(
                "water_intensity", "water_intensity_m3", 0.35, higher_is_better=False
            ),
            Indicator(
                "basin_stress", "baseline_water_stress", 0.25, higher_is_better=False
            ),
            Indicator("water_targets", "has_water_targets", 0.20, normalizer=MINMAX),
        ),
    ),
    Pillar("env", "env_score_pillar", 0.15, (Indicator("env", "env_score", 0.10),)),
    Pillar(
        "social",
        "social_score_pillar",
        0.15,
        (Indicator("social", "social_score", 0.10),),
    ),
    Pillar("gov", "gov_score_pillar", 0.10, (Indicator("gov", "gov_score", 0.10),)),
)


@dataclass(frozen=True)
class ScoringRules:
    """Rule-based scoring configuration. ``scenarios`` maps each scenario name to its pillar weight overrides."""

    pillars: tuple[Pillar, ...] = STANDARD_PILLARS
    clip_quantiles: tuple[float, float] = (0.05, 0.95)
    scenarios: Mapping[str, Mapping[str, float]] | None = None

    @property
    def indicators(self) -> list[Indicator]:
        """The indicators of all pillars."""
        return [indicator for pillar in self.pillars for indicator in pillar.indicators]

    @property
    def columns(self) -> list[str]:
        """The distinct profile columns used for scoring."""
        return list(dict.fromkeys(indicator.column for indicator in self.indicators))

    def scenario_weights(self) -> Mapping[str, Mapping[str, float]]:
        """Return the configured scenarios, defaulting to the base case plus a leave-one-out scenario per pillar."""
        if self.scenarios is not None:
            return self.scenarios
        return {
            "base": {},
            **{f"no_{pillar.name}": {pillar.name: 0.0} for pillar in self.pillars},
        }


@dataclass(frozen=True)
class ExposureRules:
    """Fallback values for unknown locations and sectors, and the high-stress threshold (on a 0 to 5 scale)."""

    default_stress: float = 2.5
    high_stress: float = 4.0
    default_vulnerability: float = 0.3


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient-boosted regression trees with squared loss and up to ``bins`` bins per feature."""

    trees: int = 600
    depth: int = 3
    learning_rate: float = 0.03
    subsample: float = 0.8
    bins: int = 256
    seed: int = 7

    def __post_init__(self) -> None:
        if self.trees < 1 or self.depth < 1 or not 2 <= self.bins <= 256:
            raise ValueError(
                "Boosting needs at least one tree of at least one level, and from 2 to 256 bins"
            )


@dataclass(frozen=True)
class ForestParams:
    """Random forest regression hyperparameters. Depth is unlimited, but each leaf needs at least ``min_leaf_rows``."""

    trees: int = 400
    min_leaf_rows: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if self.trees < 1 or self.min_leaf_rows < 1:
            raise ValueError(
                "A forest needs at least one tree, and at least one row in a leaf"
            )


@dataclass(frozen=True)
class Settings:
    """Top-level configuration passed to every job."""

    as_of: date = date(2025, 6, 30)
    universe: UniverseRules = UniverseRules()
    prices: PriceRules = PriceRules()
    scoring: ScoringRules = ScoringRules()
    exposure: ExposureRules = ExposureRules()
    ranker: BoostingParams = BoostingParams()
    forest: ForestParams = ForestParams()
    strict_countries: bool = False
    max_folds: int = 5
    # The first and last month for which point-in-time inputs are rebuilt.
    history_months: tuple[date, date] = (date(2020, 6, 1), date(2025, 6, 1))
    top_count: int = 100
    profile_quota: int = 60
    symbols_per_batch: int = 1_000_000
    files_per_batch: int = 256

    @classmethod
    def from_mapping(cls, overrides: Mapping[str, Any]) -> Settings:
        """Build settings by merging nested ``overrides``, as parsed from YAML or JSON, into the defaults."""
        return _convert_setting(cls, overrides, cls())


DEFAULTS = Settings()


def _convert_setting(kind: Any, value: Any, default: Any = None) -> Any:
    """Recursively convert plain lists, mappings and strings to a setting's declared type."""
    if is_dataclass(kind):
        field_types = get_type_hints(kind)
        if unknown := sorted(set(value) - set(field_types)):
            raise ValueError(f"{kind.__name__} has no setting {', '.join(unknown)}")
        overrides = {
            name: _convert_setting(
                field_types[name], item, getattr(default, name, None)
            )
            for name, item in value.items()
        }
        return kind(**overrides) if default is None else replace(default, **overrides)
    if get_origin(kind) is tuple:
        if isinstance(value, str):
            raise ValueError(f"Expected a list, not the text {value!r}")
        return tuple(_convert_setting(get_args(kind)[0], item) for item in value)
    if kind is date and isinstance(value, str):
        return date.fromisoformat(value)
    return float(value) if kind is float else value
