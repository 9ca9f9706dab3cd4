"""Sector-grouped cross-validation, holdout splits and evaluation metrics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    avg,
    ceil,
    col,
    count,
    explode,
    lit,
    min_by,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from basinrank.functions.numeric import tie_value, snap_to_zero
from basinrank.models.fitting import RAW_SCORE, run_concurrently
from basinrank.models.ranker import Rankers
from basinrank.operators.correlation import information_coefficients, r_squared
from basinrank.operators.lookup import broadcast_if_small
from basinrank.operators.ordering import with_position
from basinrank.sources.scratch import pin, pin_result
from basinrank.sources.summaries import collect_summary, create_summary_df

MIN_SECTOR_ROWS, MIN_SECTORS, MIN_ROWS = 2, 2, 6

_SUMMARY_METRIC_NAMES = {"r2": "r2_cv", "ic": "ic_cv", "ic_sector": "ic_sec"}

Scorer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Folds:
    """Cross-validation rows with their assigned ``fold``, the size of each fold, and any excluded rows."""

    rows: DataFrame
    sizes: list[int]
    left_out: DataFrame | None = None

    def training_rows(self, final: int | None = None) -> DataFrame:
        """Return each row once, with a ``model`` array of the IDs of the models that may train on it.

        A fold's model ID is its fold number. The ``final`` model, if given, trains on all rows, including those
        not assigned to a fold.
        """
        final_ids = [] if final is None else [final]
        model_ids = lit([*range(len(self.sizes)), *final_ids]).cast("array<bigint>")
        train_df = self.rows.withColumn(
            "model", array_remove(model_ids, col("fold"))
        ).drop("fold")
        if final is None or self.left_out is None:
            return train_df
        return train_df.unionByName(self.left_out.withColumn("model", lit(final_ids)))

    def training_sets(self) -> DataFrame:
        """Explode the training rows to one copy per fold ``model`` that may train on them."""
        return self.training_rows().withColumn("model", explode("model"))


def assign_sector_folds(df: DataFrame, max_folds: int) -> Folds:
    """Greedily assign whole sectors, largest first, to the fold that currently has the fewest rows.

    Single-company sectors are excluded because they have no ranking to validate. If too few sectors or
    rows remain, no folds are created.
    """
    df = pin(df)
    counts_df = df.groupBy("sector").count().filter(col("count") >= MIN_SECTOR_ROWS)
    sectors = sorted(
        collect_summary(counts_df, "sectors"),
        key=lambda sector: (-sector["count"], sector["sector"]),
    )
    if len(sectors) < MIN_SECTORS or sum(size for _, size in sectors) < MIN_ROWS:
        sectors = []
    fold_sizes = [0] * min(max_folds, len(sectors))
    assignments = []
    for sector, size in sectors:
        fold = fold_sizes.index(min(fold_sizes))
        fold_sizes[fold] += size
        assignments.append((sector, fold))
    lookup_df = broadcast_if_small(
        create_summary_df(df.sparkSession, assignments, "sector string, fold bigint")
    )
    excluded_df = df.join(lookup_df, "sector", "left_anti")
    return Folds(
        df.join(lookup_df, "sector").select(*df.columns, "fold"),
        fold_sizes,
        excluded_df,
    )


def predict_out_of_fold(folds: Folds, fit: Callable[[DataFrame], Scorer]) -> DataFrame:
    """Add ``ml_score_raw`` to each fold's rows, using a model that ``fit`` trains on the other folds only."""
    if not folds.sizes:
        return folds.rows.withColumn(RAW_SCORE, lit(None).cast("double"))

    def predict_fold(fold: int) -> DataFrame:
        scorer = fit(folds.rows.filter(col("fold") != fold))
        return scorer(folds.rows.filter(col("fold") == fold))

    # A model can be far larger than its training data, so delete it as soon as its fold is scored.
    spark = folds.rows.sparkSession
    tasks = [
        partial(pin_result, spark, partial(predict_fold, fold))
        for fold in range(len(folds.sizes))
    ]
    return reduce(DataFrame.unionByName, run_concurrently(spark, tasks))


def compute_learning_curve(folds: Folds, rankers: Rankers) -> DataFrame:
    """Compute train and test MSE per fold and tree count. ``is_best`` flags the count with the lowest mean test MSE."""
    splits = {
        "train": folds.training_sets(),
        "test": folds.rows.withColumnRenamed("fold", "model"),
    }
    train_errors_df, test_errors_df = (
        rankers.errors_by_tree(df).toDF("fold", "n_trees", f"n_{split}", f"{split}_mse")
        for split, df in splits.items()
    )
    curve_df = pin(train_errors_df.join(test_errors_df, ["fold", "n_trees"]))
    mean_errors_df = curve_df.groupBy("n_trees").agg(
        tie_value(avg("test_mse")).alias("error")
    )
    (best_n_trees,) = mean_errors_df.agg(
        min_by("n_trees", struct("error", "n_trees"))
    ).first()
    is_best = (col("n_trees") == lit(best_n_trees)).alias("is_best")
    return curve_df.select(
        "fold", "n_trees", "n_train", "n_test", "train_mse", "test_mse", is_best
    )


def compute_fold_metrics(
    predictions_df: DataFrame, prediction_col: str = RAW_SCORE
) -> DataFrame:
    """Compute per-fold R-squared and information coefficients (overall and within-sector) against ``target_rank``."""
    df = pin(predictions_df.select("fold", "sector", "target_rank", prediction_col))
    r2_df = df.groupBy("fold").agg(r_squared("target_rank", prediction_col).alias("r2"))
    ic_df = information_coefficients(df, prediction_col, "target_rank", ["fold"])
    return r2_df.join(ic_df, "fold").select(
        "fold", "n", "r2", "ic", "ic_sector", "n_sectors"
    )


def summarise_folds(metrics_df: DataFrame) -> DataFrame:
    """Return one row with the fold count and each metric's mean and population standard deviation across folds."""
    agg_exprs = (
        snap_to_zero(agg_fn(metric)).alias(f"{prefix}_{suffix}")
        for metric, prefix in _SUMMARY_METRIC_NAMES.items()
        for suffix, agg_fn in (("mean", avg), ("std", stddev_pop))
    )
    return metrics_df.agg(count("*").alias("n_splits"), *agg_exprs)


def with_holdout_split(df: DataFrame, seed: int) -> DataFrame:
    """Add ``is_test``, ``n_train`` and ``n_test`` columns, with ``is_test`` true for exactly ``n_test`` symbols.

    The test rows are those with the lowest seeded hash, so the split depends only on the set of
    symbols. The holdout fraction is 25%, or higher for very small tables.
    """
    n = col("group_rows")
    n_test = ceil(n * when(n >= 8, 0.25).when(n >= 6, 0.34).otherwise(0.5))
    shuffled_df = with_position(df, [xxhash64(lit(seed), "symbol"), "symbol"])
    return shuffled_df.select(
        *df.columns,
        (col("position") <= n_test).alias("is_test"),
        (n - n_test).alias("n_train"),
        n_test.alias("n_test"),
    )
