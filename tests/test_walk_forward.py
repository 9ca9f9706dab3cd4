"""Point-in-time correctness tests for the walk-forward backtest, with reference labels computed in pandas."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from basinrank.definitions import sql_definitions
from basinrank.jobs.backtests import walk_forward_backtest, walk_forward_returns
from basinrank.models import walk_forward
from basinrank.settings import BoostingParams
from basinrank.sources.tables import EXPOSURE_MEASURES, RANKER_FEATURES
from tests.support import collect_by_key, listing, connect_duckdb, write_inputs

KEY_COLUMNS = ["month_start", "symbol"]
SMALL_BOOSTING_PARAMS = BoostingParams(trees=3, learning_rate=0.3)


def monthly_panel(months: int) -> pd.DataFrame:
    """Build a monthly panel whose returns end 75 days after they start and track one feature, flipping sign in May."""
    rng = np.random.default_rng(9)
    features = pd.DataFrame(
        rng.normal(size=(120, 11)), columns=[*RANKER_FEATURES, "bm", "prof"]
    )
    features = features.assign(
        symbol=[f"S{i}" for i in features.index], sector=list("AB") * 60
    )
    panel = pd.concat(
        features.assign(
            month_start=date(2024, month, 1),
            end_date=date(2024, month, 1) + timedelta(75),
            ret_fwd_12m=features["stress_sq"] * (1 if month < 5 else -1),
        )
        for month in range(1, months + 1)
    )
    return panel.reset_index(drop=True)


def create_df(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def test_backtest_has_no_lookahead_across_regime_change(spark):
    scored_df = walk_forward.run_backtest(
        create_df(spark, monthly_panel(months=6)), SMALL_BOOSTING_PARAMS
    )
    counts_df = scored_df.groupBy(F.month("month_start"), "n_train").count()
    assert sorted(counts_df.collect()) == [(4, 120, 120), (5, 240, 120), (6, 360, 120)]
    april, may, june = (
        walk_forward.compute_monthly_returns(scored_df).orderBy("month_start").collect()
    )
    assert april["ic"] > 0.9 and april["spread"] > 0
    assert may["ic"] < -0.9 and june["ic"] < -0.9 and june["spread"] < 0


def test_unrealized_return_does_not_leak_into_other_labels_in_its_month(spark):
    panel = monthly_panel(months=1)
    panel.loc[0, "end_date"] = date(2024, 4, 1)

    def get_labels_as_of_april(late_return):
        panel.loc[0, "ret_fwd_12m"] = late_return
        labels_df = walk_forward.build_point_in_time_labels(create_df(spark, panel))
        assert labels_df.count() == 119 + 120
        return collect_by_key(
            labels_df.where(walk_forward.holds_in(lit(date(2024, 4, 1)))), "target_rank"
        )

    april_labels = get_labels_as_of_april(late_return=-0.9)
    assert len(april_labels) == 119 and april_labels == get_labels_as_of_april(
        late_return=500.0
    )


def z_score(values: pd.Series) -> pd.Series:
    has_variance = values.max() - values.min() > 1e-12
    return (
        (values - values.mean()) / values.std()
        if has_variance
        else pd.Series(0.0, values.index)
    )


def reference_panel(input_dir: str) -> pd.DataFrame:
    conn = connect_duckdb(input_dir)
    queries = sql_definitions()
    query_names = ("point_in_time_inputs", "forward_returns", "resolve_symbols")
    features, returns, symbol_map = (
        conn.sql(queries[name]).to_arrow_table().to_pandas() for name in query_names
    )
    features = features.assign(
        sector=features["sector"].fillna("UNK"),
        bm=-np.log(features["pb"].where(features["pb"] > 0)),
        prof=features["roe"].fillna(features["profit_margin"]),
        stress_x_vuln=features["w_stress_weighted"] * features["water_vulnerability"],
        stress_sq=features["w_stress_weighted"] ** 2,
        hs_flag=1.0 * (features["pct_ops_high_stress"] > 0),
    )
    for name in (*EXPOSURE_MEASURES, "bm", "roe", "profit_margin"):
        features[f"{name}_z_sec"] = features.groupby(["month_start", "sector"])[
            name
        ].transform(z_score)
    returns["month_start"] = [day.replace(day=1) for day in returns["trade_date"]]
    first_returns = returns.sort_values("trade_date").drop_duplicates(
        ["vendor_symbol", "month_start"]
    )
    return features.merge(
        symbol_map[["symbol", "vendor_symbol"]].fillna(
            {"vendor_symbol": symbol_map["symbol"]}
        )
    ).merge(first_returns)


def reference_labels(panel: pd.DataFrame) -> pd.DataFrame:
    months = []
    for _, month in panel.groupby("month_start"):
        month = month.assign(
            bm=z_score(month["bm"]), prof=z_score(month["prof"])
        ).dropna(subset=["bm", "prof"])
        design = np.column_stack(
            (pd.get_dummies(month["sector"], dtype=float), month["bm"], month["prof"])
        )
        month["target"] = (
            month["ret_fwd_12m"]
            - design @ np.linalg.lstsq(design, month["ret_fwd_12m"])[0]
        ).round(10)
        months.append(
            month.assign(
                target_rank=month.groupby("sector")["target"].rank("dense", pct=True)
            )
        )
    return pd.concat(months) if months else panel


def test_backtest_is_empty_without_realized_returns(spark, tmp_path):
    input_dir = write_inputs(tmp_path, listings=[listing("A")], daily_prices=[])
    assert walk_forward_returns(spark, input_dir, tmp_path / "out").isEmpty()
    assert spark.read.parquet(
        str(tmp_path / "out" / "walk_forward_backtest.parquet")
    ).isEmpty()
