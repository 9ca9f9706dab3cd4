"""Walk-forward backtest: each month's companies are scored by a ranker trained only on earlier outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    trunc,
    unix_date,
    when,
)

from basinrank.models.fitting import RAW_SCORE
from basinrank.models.ranker import Rankers
from basinrank.models.validation import compute_fold_metrics
from basinrank.operators.correlation import information_coefficients
from basinrank.operators.lookup import broadcast_if_small
from basinrank.operators.ranking import dense_share, with_ranks
from basinrank.plans import backtests, labels
from basinrank.settings import BoostingParams
from basinrank.sources.scratch import pin, checkpoint_as_table
from basinrank.sources.summaries import collect_summary
from basinrank.sources.tables import RANKER_FEATURES

_KEY_COLUMNS = ["month_start", "symbol"]


def build_point_in_time_labels(panel_df: DataFrame) -> DataFrame:
    """Build point-in-time ``target`` and ``target_rank`` labels, with one row per monthly return and validity interval.

    A month's labels are factor-adjusted and ranked using only the returns realised so far. Otherwise, a return that
    ends later would leak into the other labels through the regression and ranks. Labels therefore change only when
    another return is realised, so each such cohort is computed once. It is valid from ``known_from`` (inclusive) to
    ``known_until`` (exclusive, null for the latest version).
    """
    first_known = add_months(trunc("end_date", "month"), 1).alias("first_known")
    panel_df = panel_df.select(
        *_KEY_COLUMNS, "sector", "bm", "prof", "ret_fwd_12m", first_known
    )
    cohorts_df = panel_df.select(
        "month_start", col("first_known").alias("known_from")
    ).distinct()
    known_until = lead("known_from").over(
        Window.partitionBy("month_start").orderBy("known_from")
    )
    members_df = panel_df.join(
        broadcast_if_small(cohorts_df.withColumn("known_until", known_until)),
        "month_start",
    )
    members_df = members_df.filter(col("first_known") <= col("known_from"))
    cohort_keys = ["month_start", "known_from"]
    adjusted_df = labels.round_labels(
        labels.fit_factor_regression(members_df, cohort_keys).residuals
    )
    ranked_df = with_ranks(
        adjusted_df, {"target": {"target_rank": dense_share}}, [*cohort_keys, "sector"]
    )
    return ranked_df.select(
        *_KEY_COLUMNS, "known_from", "known_until", "target", "target_rank"
    )


def holds_in(month: Column) -> Column:
    """Return whether a row from ``build_point_in_time_labels`` is valid as of the start of ``month``."""
    return (col("known_from") <= month) & coalesce(
        col("known_until") > month, lit(True)
    )


def run_backtest(panel_df: DataFrame, params: BoostingParams) -> DataFrame:
    """Score the labelled rows of each month that has a model, adding that month's training set size and metrics.

    ``panel_df`` has one row per month and symbol, with the sector, ranker features, label regression factors, and a
    return with its ``end_date``. A month has a model if at least one labelled return ended before it. All monthly
    models are trained in the same passes and evaluated against the final (ex-post) labels, which cover all returns.
    """
    panel_df = pin(panel_df)
    labelled_df = checkpoint_as_table(
        build_point_in_time_labels(panel_df).join(panel_df, _KEY_COLUMNS)
    )
    final_labels_df = labelled_df.filter(col("known_until").isNull())
    months = [
        month
        for (month,) in collect_summary(
            final_labels_df.select("month_start").distinct(), "months"
        )
    ]
    train_df = labelled_df.withColumn(
        "month", explode(F.filter(lit(months).cast("array<date>"), holds_in))
    )
    rankers = Rankers.fit(
        train_df.withColumn("model", unix_date("month")), params, _KEY_COLUMNS
    )

    sizes_df = train_df.groupBy(col("month").alias("month_start")).agg(
        count("*").alias("n_train")
    )
    test_df = final_labels_df.join(
        broadcast_if_small(sizes_df), "month_start"
    ).withColumn("fold", unix_date("month_start"))
    scored_df = pin(rankers.score(test_df, col("fold")))
    evaluated_df = scored_df.join(
        broadcast_if_small(compute_fold_metrics(scored_df)), "fold"
    )
    outcome_cols = ("end_date", "ret_fwd_12m", "target", "target_rank")
    return evaluated_df.select(
        *_KEY_COLUMNS,
        "sector",
        *RANKER_FEATURES,
        *outcome_cols,
        "n_train",
        RAW_SCORE,
        "r2",
        "ic",
        "ic_sector",
    )


def compute_monthly_returns(scored_df: DataFrame) -> DataFrame:
    """Summarise ``run_backtest`` output by month: IC against raw returns, top and bottom quintile returns, and spread."""
    scored_df = pin(scored_df.select(*_KEY_COLUMNS, "sector", "ret_fwd_12m", RAW_SCORE))
    bottom, top = (
        F.max(when(col("quintile") == quintile, col("mean")))
        for quintile in (1, backtests.QUINTILES)
    )
    spreads_df = (
        backtests.compute_quintile_returns(scored_df, RAW_SCORE, ["month_start"])
        .groupBy("month_start")
        .agg(
            top.alias("top_quintile_return"),
            bottom.alias("bottom_quintile_return"),
            (top - bottom).alias("spread"),
        )
    )
    ic_df = information_coefficients(
        scored_df, RAW_SCORE, "ret_fwd_12m", ["month_start"]
    )
    return ic_df.select(
        "month_start", col("n").alias("n_scored"), "ic", "ic_sector"
    ).join(spreads_df, "month_start")
