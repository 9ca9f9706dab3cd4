"""Rule-based scoring: scale indicators, weight them into pillar and overall scores, and rank the results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    dense_rank,
    desc,
    inline,
    lit,
    struct,
    when,
)

from basinrank.functions.numeric import (
    clip,
    count_non_null,
    fill_null,
    rank_to_percentile,
    tie_value,
    total,
)
from basinrank.operators import ranking
from basinrank.operators.describe import exact_quantiles
from basinrank.operators.keyed import first_per_key
from basinrank.operators.lookup import broadcast_if_small
from basinrank.operators.ordering import summary_window, top_n
from basinrank.operators.scaling import (
    compute_column_bounds,
    min_max_scale,
    with_0_to_100_scale,
)
from basinrank.plans.universe import companies
from basinrank.settings import WINSORIZED_MINMAX, ScoringRules
from basinrank.sources.scratch import pin

# Temporary column holding the form of the overall score used for ranking and tie detection.
_TIE_SCORE_COLUMN = "tie_score"


def indicators(
    symbols: DataFrame, profiles: DataFrame, rules: ScoringRules
) -> DataFrame:
    """Return the raw indicators for all ``symbols``, with nulls for symbols without a profile."""
    return symbols.join(profiles.select("symbol", *rules.columns), "symbol", "left")


def scores(
    raw_indicators: DataFrame, rules: ScoringRules, winsorize: bool = False
) -> DataFrame:
    """Scale ``raw_indicators`` and weight them into pillar scores and ``overall_score``.

    A missing indicator counts as the worst value. With ``winsorize``, the indicators configured for it
    are first clipped to exact quantiles. The output includes the scaled indicators of multi-indicator pillars.
    """
    raw_indicators = pin(raw_indicators)
    winsorized = [
        item
        for item in rules.indicators
        if winsorize and item.normalizer == WINSORIZED_MINMAX
    ]
    min_max_bounds = compute_column_bounds(raw_indicators, rules.columns)
    quantiles = exact_quantiles(
        raw_indicators,
        sorted({item.column for item in winsorized}),
        rules.clip_quantiles,
    )

    scaled_cols = []
    for item in rules.indicators:
        bounds = (quantiles if item in winsorized else min_max_bounds)[item.column]
        value = clip(item.column, *bounds) if item in winsorized else item.column
        scaled_cols.append(
            min_max_scale(value, bounds, item.higher_is_better).alias(item.name)
        )
    pillar_cols = (
        total(
            item.weight * fill_null(item.name, 0.0) for item in pillar.indicators
        ).alias(pillar.column)
        for pillar in rules.pillars
    )
    output_indicators = [
        item.name
        for pillar in rules.pillars
        if len(pillar.indicators) > 1
        for item in pillar.indicators
    ]
    pillar_scores = raw_indicators.select("symbol", *scaled_cols).select(
        "symbol", *output_indicators, *pillar_cols
    )
    return pillar_scores.withColumn("overall_score", _overall_score(rules, {}))


def with_overall_rank(scored: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Add the dense ``rank`` of the overall score, where 1 is the highest score."""
    return ranking.with_ranks(
        _with_tie_score(scored),
        {_TIE_SCORE_COLUMN: {"rank": ranking.dense_rank_from_top}},
        by,
    ).drop(_TIE_SCORE_COLUMN)


def get_top_companies(scored: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` companies by score, with ``position`` and ``rank``.

    Any company that outscores a top company is also in the result, so ranking this subset alone gives
    the same ranks as ranking the whole universe.
    """
    top_companies = top_n(
        _with_tie_score(scored.select("symbol", "overall_score")),
        count,
        [desc(_TIE_SCORE_COLUMN), "symbol"],
    )
    rank = dense_rank().over(
        summary_window("position").orderBy(desc(_TIE_SCORE_COLUMN))
    )
    return top_companies.withColumn("rank", rank.cast("long")).drop(_TIE_SCORE_COLUMN)


def with_listing(top_companies: DataFrame, listings: DataFrame) -> DataFrame:
    """Add the name and exchange from each top company's first listing."""
    top_companies = broadcast_if_small(pin(top_companies))
    first_listings = companies(listings.join(top_companies, "symbol", "left_semi"))
    return first_listings.join(top_companies, "symbol").select(
        "symbol", "position", "name", "exchange", "overall_score", "rank"
    )


def deduplicate_by_issuer(scored: DataFrame, issuer_groups: DataFrame) -> DataFrame:
    """Keep and rank the highest-scoring symbol per issuer group, breaking ties by the smallest symbol."""
    members = _with_tie_score(scored.select("symbol", "overall_score")).join(
        issuer_groups, "symbol"
    )
    top_per_group = first_per_key(
        members, ["group_symbol"], struct(-col(_TIE_SCORE_COLUMN), "symbol")
    )
    return with_overall_rank(
        top_per_group.select("group_symbol", "symbol", "group_size", "overall_score")
    )


def score_scenarios(scored: DataFrame, rules: ScoringRules) -> DataFrame:
    """Compute every company's overall score and rank under each scenario's pillar weights."""
    scenario_scores = [
        struct(
            lit(name).alias("scenario"),
            _overall_score(rules, weights).alias("overall_score"),
        )
        for name, weights in rules.scenario_weights().items()
    ]
    rescored = scored.select("symbol", inline(array(*scenario_scores)))
    return with_overall_rank(rescored, by=("scenario",)).select(
        "scenario", "symbol", "overall_score", "rank"
    )


def rank_covered_companies(
    rankings: DataFrame,
    raw_indicators: DataFrame,
    sites: DataFrame,
    rules: ScoringRules,
) -> DataFrame:
    """Filter to ranked companies with at least one indicator or site, and add their ``covered_rank`` in that subset."""
    coverage = (
        raw_indicators.select(
            "symbol", count_non_null(rules.columns).alias("n_indicators")
        )
        .join(
            sites.groupBy("symbol").agg(F.count("*").alias("n_sites")), "symbol", "left"
        )
        .fillna(0, ["n_sites"])
        .filter((col("n_indicators") > 0) | (col("n_sites") > 0))
    )
    covered = coverage.join(
        rankings.select("symbol", "overall_score", "rank"), "symbol"
    )
    reranked = ranking.with_ranks(
        covered, {"rank": {"covered_rank": ranking.dense_rank}}
    )
    return reranked.select(*covered.columns, "covered_rank")


def compute_percentiles(scored: DataFrame) -> DataFrame:
    """Scale the overall score from 0 to 100, and compute its exact mean rank and percentile."""
    rank_metrics = {
        "mean_rank": ranking.mean_rank,
        "score_pct": lambda rank_stats: rank_to_percentile(
            rank_stats.mean, rank_stats.rows
        ),
        "all_tied": lambda rank_stats: rank_stats.distinct == 1,
    }
    scaled = with_0_to_100_scale(
        scored.select("symbol", "overall_score"), "overall_score", "score_0_100", 100.0
    )
    return ranking.with_ranks(
        _with_tie_score(scaled), {_TIE_SCORE_COLUMN: rank_metrics}
    ).select(
        "symbol",
        "overall_score",
        when(col("all_tied"), 100.0).otherwise(col("score_0_100")).alias("score_0_100"),
        "mean_rank",
        "score_pct",
    )


def compute_approximate_percentiles(
    scored: DataFrame, max_error: float = 0.25
) -> DataFrame:
    """Estimate the overall score's percentile to within ``max_error`` points, without a global sort."""
    tie_scores = _with_tie_score(scored.select("symbol", "overall_score"))
    return ranking.with_approximate_percentile(
        tie_scores, _TIE_SCORE_COLUMN, "approx_pct", max_error
    ).drop(_TIE_SCORE_COLUMN)


def _with_tie_score(scored: DataFrame) -> DataFrame:
    return scored.withColumn(_TIE_SCORE_COLUMN, tie_value("overall_score"))


def _overall_score(rules: ScoringRules, weights: Mapping[str, float]) -> Column:
    if unknown := sorted(set(weights) - {pillar.name for pillar in rules.pillars}):
        raise ValueError(f"There is no pillar named {', '.join(unknown)}")
    return total(
        weights.get(pillar.name, pillar.weight) * col(pillar.column)
        for pillar in rules.pillars
    )
