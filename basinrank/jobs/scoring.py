"""Jobs that rank the full universe by the configured rule-based score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basinrank.jobs.inputs import InputDir, Inputs
from basinrank.plans import scoring, universe
from basinrank.settings import DEFAULTS, Settings
from basinrank.sources.folder import Folder
from basinrank.sources.scratch import pin
from basinrank.sources.tables import ISSUER_REGISTRY, LISTINGS, SITES

_RANK_ORDER = ("rank", "symbol")


def composite_score(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score every listed company using the indicators and weights in ``settings.scoring``, sorted by rank."""
    return scoring.with_overall_rank(Inputs(spark, input_dir, settings).scores).orderBy(
        *_RANK_ORDER
    )


def winsorized_score(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute ``composite_score`` with each indicator winsorized as configured, so outliers do not compress its scale."""
    scores = scoring.scores(
        Inputs(spark, input_dir, settings).indicators, settings.scoring, winsorize=True
    )
    return scoring.with_overall_rank(scores).orderBy(*_RANK_ORDER)


def top_companies(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the top ``settings.top_count`` companies, breaking ties by symbol. Writes ``top_companies.csv``."""
    data = Inputs(spark, input_dir, settings)
    top_df = scoring.with_listing(
        scoring.get_top_companies(data.scores, settings.top_count), data.read(LISTINGS)
    )
    return Folder.for_output(spark, output_dir).write_csv(
        "top_companies", top_df, order=["position"]
    )


def covered_rankings(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the ranking without the companies about which nothing is known. Writes ``covered_rankings.csv``."""
    data = Inputs(spark, input_dir, settings)
    indicators = pin(data.indicators)
    rankings = scoring.with_overall_rank(
        scoring.scores(indicators, settings.scoring).select("symbol", "overall_score")
    )
    covered_df = scoring.rank_covered_companies(
        rankings, indicators, data.read(SITES), settings.scoring
    )
    return Folder.for_output(spark, output_dir).write_csv(
        "covered_rankings", covered_df, order=_RANK_ORDER
    )


def issuer_rankings(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank issuers instead of symbols, so that share classes do not crowd the list. Writes ``issuer_rankings.csv``."""
    data = Inputs(spark, input_dir, settings)
    issuers = scoring.deduplicate_by_issuer(
        data.scores,
        universe.build_issuer_groups(data.read(LISTINGS), data.read(ISSUER_REGISTRY)),
    )
    return Folder.for_output(spark, output_dir).write_csv(
        "issuer_rankings", issuers, order=_RANK_ORDER
    )


def rule_leaderboard(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rescale the rule-based score to 0-100 and compute its exact percentile."""
    return scoring.compute_percentiles(Inputs(spark, input_dir, settings).scores)


def approx_score_percentiles(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Approximate each company's score percentile to within 0.25 points, without a global sort."""
    return scoring.compute_approximate_percentiles(
        Inputs(spark, input_dir, settings).scores
    )


def pillar_sensitivity(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the universe under each of ``settings.scoring.scenarios`` to show sensitivity to pillar weights."""
    return scoring.score_scenarios(
        Inputs(spark, input_dir, settings).scores, settings.scoring
    )
